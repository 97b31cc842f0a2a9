"""Where slow deliveries happen: place summaries, state rankings, distance bands and hubs.

All inputs are the analysis lines (item grain). Map "counts" are item rows,
except ``hub_candidates``, which counts distinct orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import place_label
from parcelscope.operators.geo import city_centroids, state_centroids
from parcelscope.operators.relational import cohorts
from parcelscope.plans.analysis import rank_rows, slow


def place_transit_summary(lines: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Item rows and mean transit per (role, level, cohort, place), with the place's centroid.

    One pass: each line is exploded into its four (role, level) places and its
    cohorts, then a single grouped aggregation (with map-side partial
    aggregation, so a hub state holding many rows is combined early). Places
    without a centroid for their exact text are left out.
    """
    places = F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.lit(level).alias("level"), F.col(f"{role}_{level}").alias("place"))
            for role in ("customer", "seller")
            for level in ("state", "city")
        ]
    )
    exploded = cohorts(lines.select("customer_state", "customer_city", "seller_state", "seller_city",
                                    "transit", "deliver"), slow(lines))
    exploded = exploded.select("cohort", "transit", F.explode(places).alias("p")).select(
        "p.role", "p.level", "cohort", "p.place", "transit"
    )
    summary = exploded.where(F.col("place").isNotNull()).groupBy("role", "level", "cohort", "place").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("transit").alias("avg_transit")
    )
    points = (
        state_centroids(geolocation).select(F.lit("state").alias("level"), F.col("state").alias("place"), "lat", "lng")
        .unionByName(
            city_centroids(geolocation).select(F.lit("city").alias("level"), F.col("city").alias("place"), "lat", "lng")
        )
    )
    return summary.join(points, ["level", "place"], "inner").select(
        "role", "level", "cohort", "place", "lat", "lng", "lines", "avg_transit"
    )


def map_place_labels(summary: DataFrame) -> DataFrame:
    """Hover text for every place of :func:`place_transit_summary`: its name, mean transit and item rows."""
    label = place_label("level", "place", "avg_transit", "lines")
    return summary.select("role", "level", "cohort", "place", "lat", "lng", label.alias("label"))


def map_layer_scale(summary: DataFrame) -> DataFrame:
    """Marker size (lines / 50) and the colour range per map layer.

    ``color_lo`` is the smallest place mean of the layer and ``color_hi`` the
    unweighted mean of the place means. The per-layer figures come from a
    grouped aggregation joined back (one row per layer), not a window.
    """
    layer = ["role", "level", "cohort"]
    ranges = summary.groupBy(*layer).agg(
        F.min("avg_transit").alias("color_lo"), F.avg("avg_transit").alias("color_hi")
    )
    # At most 8 layers (2 roles x 2 levels x 2 cohorts): broadcast rather than shuffle by layer keys.
    return summary.join(F.broadcast(ranges), layer).select(
        *layer,
        "place",
        "lat",
        "lng",
        (F.col("lines") / 50.0).alias("marker_size"),
        "avg_transit",
        "color_lo",
        "color_hi",
    )


def states_by_transit(lines: DataFrame) -> DataFrame:
    """Buyer states ranked by mean transit, fastest first (ties by state)."""
    per_state = lines.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("transit").alias("avg_transit")
    )
    return rank_rows(per_state, [F.col("avg_transit").asc(), F.col("customer_state")])


def states_by_distance(lines: DataFrame) -> DataFrame:
    """Buyer states ranked by mean seller distance, farthest first (nulls last, ties by state)."""
    per_state = lines.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("distance_km").alias("avg_distance_km")
    )
    return rank_rows(per_state, [F.col("avg_distance_km").desc_nulls_last(), F.col("customer_state")])


def _with_state_point(df: DataFrame, geolocation: DataFrame) -> DataFrame:
    points = state_centroids(geolocation).withColumnRenamed("state", "customer_state")
    return df.join(points, "customer_state", "left")


def extreme_transit_states(lines: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Map annotations: the 10 and 6 fastest and the 6 slowest buyer states by mean transit."""
    ranked = states_by_transit(lines)
    # One row per state, so this whole-frame window is small.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    labelled = ranked.withColumn("_n", F.max("rank").over(everything)).select(
        "customer_state",
        "avg_transit",
        "rank",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("rank") <= 10, F.lit("fastest10")),
                    F.when(F.col("rank") <= 6, F.lit("fast6")),
                    F.when(F.col("rank") > F.col("_n") - 6, F.lit("slow6")),
                )
            )
        ).alias("label"),
    )
    return _with_state_point(labelled, geolocation).select(
        "label", "customer_state", "avg_transit", "rank", "lat", "lng"
    )


def remote_states(lines: DataFrame, geolocation: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` buyer states farthest from their sellers on average, with centroids."""
    top = states_by_distance(lines).where(F.col("rank") <= k)
    return _with_state_point(top, geolocation).select("customer_state", "avg_distance_km", "rank", "lat", "lng")


def hub_candidates(lines: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Buyer states ranked by distinct slow orders, with mean transit, distance and centroid."""
    per_state = (
        lines.where(slow(lines))
        .groupBy("customer_state")
        .agg(
            F.countDistinct("order_id").alias("slow_orders"),
            F.avg("transit").alias("avg_transit"),
            F.avg("distance_km").alias("avg_distance_km"),
        )
    )
    ranked = rank_rows(per_state, [F.col("slow_orders").desc(), F.col("customer_state")])
    return _with_state_point(ranked, geolocation).select(
        "customer_state", "slow_orders", "avg_transit", "avg_distance_km", "lat", "lng", "rank"
    )


def distance_share_over_threshold(lines: DataFrame, all_km: int = 100, slow_km: int = 300) -> DataFrame:
    """Share of rows at least ``all_km`` apart overall and ``slow_km`` apart among slow rows.

    Rows with a null distance stay in the denominator.
    """
    d = F.col("distance_km")
    is_slow = slow(lines)
    return lines.agg(
        F.count(F.lit(1)).alias("_all_rows"),
        F.count_if(d >= all_km).alias("_all_at"),
        F.count_if(is_slow).alias("_slow_rows"),
        F.count_if(is_slow & (d >= slow_km)).alias("_slow_at"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("all").alias("cohort"), F.lit(all_km).alias("threshold_km"),
                         F.col("_all_rows").alias("rows"), F.col("_all_at").alias("at_least")),
                F.struct(F.lit("slow").alias("cohort"), F.lit(slow_km).alias("threshold_km"),
                         F.col("_slow_rows").alias("rows"), F.col("_slow_at").alias("at_least")),
            )
        ).alias("r")
    ).select("r.*").withColumn("pct", F.try_divide(F.col("at_least") * 100.0, F.col("rows")))


def transit_by_distance_band(lines: DataFrame, width: int = 250, bands: int = 13) -> DataFrame:
    """Mean transit in ``bands`` right-closed distance bands of ``width`` km; empty bands kept."""
    d = F.col("distance_km")
    top = width * bands
    binned = lines.where((d > 0) & (d <= top)).withColumn(
        "_band", (F.ceil(d / F.lit(float(width))) - 1).cast("int")
    )
    per_band = binned.groupBy("_band").agg(F.count(F.lit(1)).alias("lines"), F.avg("transit").alias("avg_transit"))
    dense = lines.sparkSession.range(bands).select(F.col("id").cast("int").alias("_band"))
    return dense.join(F.broadcast(per_band), "_band", "left").select(
        (F.col("_band") * width).cast("int").alias("band_lo"),
        ((F.col("_band") + 1) * width).cast("int").alias("band_hi"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        "avg_transit",
    )


def modal_distance_bin(lines: DataFrame, width: int = 100) -> DataFrame:
    """Per cohort, the fullest right-closed distance bin (ties: lowest bin) and its rows."""
    d = F.col("distance_km")
    binned = cohorts(lines.where(d > 0).select("distance_km", "deliver"), slow(lines)).withColumn(
        "_bin", (F.ceil(d / F.lit(float(width))) - 1).cast("long")
    )
    counts = binned.groupBy("cohort", "_bin").agg(F.count(F.lit(1)).alias("lines"))
    best = counts.groupBy("cohort").agg(
        F.min(F.struct((-F.col("lines")).alias("neg_lines"), F.col("_bin").alias("bin"))).alias("_b")
    )
    return best.select(
        "cohort",
        (F.col("_b.bin") * width).cast("int").alias("bin_lo"),
        ((F.col("_b.bin") + 1) * width).cast("int").alias("bin_hi"),
        (-F.col("_b.neg_lines")).cast("long").alias("lines"),
    )


TIERS = (("near", None, 300.0), ("mid", 300.0, 900.0), ("other", 900.0, 2000.0), ("long", 2000.0, None))


def distance_tier(d: F.Column) -> F.Column:
    """'near' < 300 km, 'mid' 300-900 km inclusive, 'other' up to 2000 km, 'long' from 2000 km."""
    return (
        F.when(d < 300, "near")
        .when(d <= 900, "mid")
        .when(d < 2000, "other")
        .when(d >= 2000, "long")
    )


def distance_tier_anomaly(lines: DataFrame) -> DataFrame:
    """Slow rows' mean transit against the whole tier's mean, for four distance tiers."""
    is_slow = slow(lines)
    per_tier = (
        lines.where(F.col("distance_km").isNotNull())
        .withColumn("tier", distance_tier(F.col("distance_km")))
        .groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("transit").alias("avg_transit"),
            F.count_if(is_slow).alias("slow_lines"),
            F.avg(F.when(is_slow, F.col("transit"))).alias("slow_avg_transit"),
        )
    )
    tiers = lines.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(t[0]) for t in TIERS])).alias("tier")
    )
    zero = F.lit(0).cast("long")
    return tiers.join(F.broadcast(per_tier), "tier", "left").select(
        "tier",
        F.coalesce("lines", zero).alias("lines"),
        "avg_transit",
        F.coalesce("slow_lines", zero).alias("slow_lines"),
        "slow_avg_transit",
        F.try_divide(F.col("slow_avg_transit"), F.col("avg_transit")).alias("ratio"),
    )


def state_lanes(lines: DataFrame) -> DataFrame:
    """Seller-state to buyer-state lanes: item rows, distinct orders, mean distance and transit, slow share.

    Distinct orders per lane come from a (lane, order) pre-aggregation, so a
    dominant lane is combined map-side before any shuffle by lane.
    """
    per_order = lines.groupBy("seller_state", "customer_state", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("distance_km").alias("_dist_sum"),
        F.count("distance_km").alias("_dist_n"),
        F.sum("transit").alias("_transit_sum"),
        F.count_if(slow(lines)).alias("_slow"),
    )
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.sum("_dist_sum"), F.sum("_dist_n")).alias("avg_distance_km"),
        (F.sum("_transit_sum") / F.sum("_lines")).alias("avg_transit"),
        (F.sum("_slow") * 100.0 / F.sum("_lines")).alias("slow_pct"),
    )
