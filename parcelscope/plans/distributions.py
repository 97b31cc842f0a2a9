"""The numbers behind the analysis charts: summaries, box plots, histograms, densities, correlations.

Exact quantiles and ranks use the distributed global ordering of
:mod:`parcelscope.operators.ranking` (no group is gathered in one task);
approximate variants use Spark's ``percentile_approx`` sketches for inputs too
large to order at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators.ranking import average_ranks
from parcelscope.operators.relational import cohorts
from parcelscope.operators.stats import (
    box_stats,
    exact_quantiles,
    gaussian_kde,
    place_values,
    quantiles_of_placed,
    left_closed_histogram,
    pearson,
    quantile_columns,
    right_closed_counts,
)
from parcelscope.plans.analysis import LINE_COLUMNS, LINE_KEY, slow
from parcelscope.plans.geography import states_by_distance
from parcelscope.sources import checkpoint_dir

MEASURES = (
    "delay",
    "deliver",
    "transit",
    "preprocessing",
    "price",
    "freight_value",
    "value",
    "review_score",
    "distance_km",
)

def _long_measures(lines: DataFrame, measures=MEASURES) -> DataFrame:
    """Unpivot measures to ``order_id, order_item_id, measure, value`` (a narrow step)."""
    return lines.select(*LINE_KEY, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        list(LINE_KEY), list(measures), "measure", "value"
    )


def describe_durations(lines: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per measure over its non-null values."""
    placed = place_values(_long_measures(lines), "value", ["measure"], list(LINE_KEY))
    basic = placed.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = quantile_columns(
        quantiles_of_placed(placed, "value", ["measure"], [0.25, 0.5, 0.75]),
        ["measure"],
        {0.25: "q25", 0.5: "q50", 0.75: "q75"},
    )
    names = lines.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"))
    return (
        names.join(basic, "measure", "left")
        .join(quart, "measure", "left")
        .select(
            "measure",
            F.coalesce("count", F.lit(0).cast("long")).alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def column_profile(lines: DataFrame) -> DataFrame:
    """Rows, declared type and non-null count of every column, for all rows and slow rows."""
    tagged = cohorts(lines, slow(lines))
    counts = tagged.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in LINE_COLUMNS]
    )
    names = lines.sparkSession.range(1).select(F.explode(F.array(F.lit("all"), F.lit("slow"))).alias("cohort"))
    counts = names.join(counts, "cohort", "left").fillna(0)
    stacked = counts.unpivot(["cohort", "rows"], LINE_COLUMNS, "column_name", "non_null")
    declared = {f.name: f.dataType.simpleString() for f in lines.schema.fields}
    types = F.create_map(*[x for c in LINE_COLUMNS for x in (F.lit(c), F.lit(declared[c]))])
    return stacked.select(
        "cohort", "column_name", types[F.col("column_name")].alias("data_type"), "rows", "non_null"
    )


def median_distance(lines: DataFrame) -> DataFrame:
    """Median distance per cohort, rounded to whole km with halves to even; null without values."""
    tagged = cohorts(lines.select(*LINE_KEY, "distance_km", "deliver"), slow(lines))
    med = quantile_columns(
        exact_quantiles(tagged, "distance_km", ["cohort"], [0.5], list(LINE_KEY)), ["cohort"], {0.5: "median"}
    )
    names = lines.sparkSession.range(1).select(F.explode(F.array(F.lit("all"), F.lit("slow"))).alias("cohort"))
    return names.join(med, "cohort", "left").select("cohort", F.bround("median", 0).alias("median_km"))


def distance_box(lines: DataFrame) -> DataFrame:
    """Box-plot numbers of distance for all rows and slow rows."""
    tagged = cohorts(lines.select(*LINE_KEY, "distance_km", "deliver"), slow(lines))
    return box_stats(tagged, "distance_km", ["cohort"], list(LINE_KEY))


def transit_box_by_state(lines: DataFrame) -> DataFrame:
    """Box-plot numbers of transit per buyer state."""
    return box_stats(lines, "transit", ["customer_state"], list(LINE_KEY))


def review_box_by_delivery_bin(view: DataFrame) -> DataFrame:
    """Box-plot numbers of review score per delivery-time bin of the order view."""
    rows = view.where(F.col("deliver_bin").isNotNull())
    return box_stats(rows, "review_score", ["deliver_bin"], ["order_id"])


def distance_bin_counts(lines: DataFrame, width: int = 100) -> DataFrame:
    """Right-closed 100 km bin counts up to each cohort's largest distance, empty bins kept."""
    tagged = cohorts(lines.select("distance_km", "deliver"), slow(lines))
    return right_closed_counts(tagged, "distance_km", width, ["cohort"])


def _histogram_cohorts(lines: DataFrame, all_width: int, slow_width: int) -> DataFrame:
    tagged = cohorts(lines.select("distance_km", "deliver"), slow(lines))
    return tagged.withColumn("width", F.when(F.col("cohort") == "all", all_width).otherwise(slow_width))


def distance_histogram(lines: DataFrame, all_width: int = 100, slow_width: int = 300) -> DataFrame:
    """Left-closed distance histograms: 100 km bins for all rows, 300 km bins for slow rows."""
    parts = []
    for cohort, width in (("all", all_width), ("slow", slow_width)):
        rows = lines if cohort == "all" else lines.where(slow(lines))
        h = left_closed_histogram(rows.select("distance_km").withColumn("cohort", F.lit(cohort)),
                                  "distance_km", width, ["cohort"])
        parts.append(h.select("cohort", F.lit(width).alias("width"), "bin_lo", "bin_hi", "lines"))
    return parts[0].unionByName(parts[1])


def distance_histogram_by_state(lines: DataFrame, slow_width: int = 300) -> DataFrame:
    """Per buyer state, counts of all its rows in the slow cohort's 300 km bins, states in farthest-first order.

    The number of bins is one scalar subquery (the slow cohort's largest
    distance), so no join is needed to share it. Rows beyond the last slow edge,
    or with a null distance, are not counted.
    """
    d = F.col("distance_km")
    nbins = (
        lines.where(slow(lines) & d.isNotNull())
        .agg(F.coalesce(F.ceil(F.max("distance_km") / F.lit(float(slow_width))), F.lit(0)).cast("int"))
        .scalar()
    )
    ranks = states_by_distance(lines).select("customer_state", F.col("rank").alias("state_rank"))
    binned = (
        lines.where(d.isNotNull() & (d >= 0) & (d <= nbins * slow_width))
        .withColumn("_bin", F.least(F.floor(d / F.lit(float(slow_width))).cast("int"), nbins - 1))
        .groupBy("customer_state", "_bin")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    dense = ranks.where(nbins > 0).select(
        "customer_state", "state_rank", F.explode(F.sequence(F.lit(0), nbins - 1)).alias("_bin")
    )
    return dense.join(binned, ["customer_state", "_bin"], "left").select(
        "customer_state",
        "state_rank",
        (F.col("_bin") * slow_width).cast("int").alias("bin_lo"),
        ((F.col("_bin") + 1) * slow_width).cast("int").alias("bin_hi"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
    )


def duration_density(joined: DataFrame, view: DataFrame, grid: int = 200) -> DataFrame:
    """Kernel densities of delay, deliver and transit (unfiltered rows) and of transit by lateness."""
    durations = joined.select("delay", "deliver", "transit").unpivot(
        [], ["delay", "deliver", "transit"], "curve", "value"
    )
    by_late = view.select(
        F.concat(F.lit("transit_late_"), F.col("is_late").cast("string")).alias("curve"),
        F.col("transit").alias("value"),
    )
    curves = durations.unionByName(by_late)
    return gaussian_kde(curves, "value", "curve", grid=grid, cut=3.0).select("curve", "point", "x", "density")


def distance_histogram_density(lines: DataFrame, all_width: int = 100, slow_width: int = 300,
                               grid: int = 200) -> DataFrame:
    """Histogram-scaled density (count per bin) of distance for all rows and slow rows."""
    tagged = _histogram_cohorts(lines, all_width, slow_width)
    kde = gaussian_kde(tagged, "distance_km", "cohort", grid=grid, cut=0.0)
    widths = F.when(F.col("cohort") == "all", all_width).otherwise(slow_width)
    return kde.select(
        "cohort", "point", "x", (F.col("density") * F.col("_n") * widths).alias("count_density")
    )


def distance_density_by_state(lines: DataFrame, slow_width: int = 300, grid: int = 200) -> DataFrame:
    """Per buyer state, the density curve that lies over its histogram of :func:`distance_histogram_by_state`.

    All distances of a state shape its curve. Its height follows the rows that the
    histogram counts, so a curve without a histogram is left out.
    """
    checkpoint_dir(lines.sparkSession)
    rows = lines.select("customer_state", "distance_km", "deliver").checkpoint(eager=True)
    counted = distance_histogram_by_state(rows, slow_width).groupBy("customer_state", "state_rank").agg(F.sum("lines").alias("_m"))
    curves = gaussian_kde(rows.where(F.col("customer_state").isNotNull()), "distance_km", "customer_state", grid=grid, cut=0.0)
    return curves.join(counted, "customer_state").select(
        "customer_state", "state_rank", "point", "x", (F.col("density") * F.col("_m") * slow_width).alias("count_density")
    )


def _pairs(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("distance_km").isNotNull() & F.col("transit").isNotNull())


def distance_transit_pearson(lines: DataFrame) -> DataFrame:
    """Pearson correlation of distance and transit over complete pairs."""
    pairs = _pairs(lines)
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"), pearson(F.col("distance_km"), F.col("transit")).alias("pearson")
    )


def distance_transit_spearman(lines: DataFrame) -> DataFrame:
    """Spearman correlation: Pearson of the average ranks of distance and transit."""
    pairs = _pairs(lines).select(*LINE_KEY, "distance_km", "transit")
    ranked = average_ranks(pairs, "distance_km", list(LINE_KEY), "_rx")
    ranked = average_ranks(ranked, "transit", list(LINE_KEY), "_ry")
    return ranked.agg(
        F.count(F.lit(1)).alias("pairs"), pearson(F.col("_rx"), F.col("_ry")).alias("spearman")
    )


def distribution_peaks(histogram: DataFrame, cohort: str = "slow", k: int = 2) -> DataFrame:
    """The ``k`` fullest local maxima of a cohort's histogram (ties: lower bin)."""
    h = histogram.where(F.col("cohort") == cohort)
    # One cohort's bins: a small frame ordered by bin.
    order = Window.orderBy("bin_lo")
    prev = F.lag("lines").over(order)
    nxt = F.lead("lines").over(order)
    peaks = h.withColumn(
        "_peak",
        (F.col("lines") > 0) & (prev.isNull() | (F.col("lines") > prev)) & (nxt.isNull() | (F.col("lines") >= nxt)),
    ).where("_peak")
    ranked = peaks.withColumn(
        "peak_rank", F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("bin_lo"))).cast("int")
    )
    return ranked.where(F.col("peak_rank") <= k).select("peak_rank", "bin_lo", "bin_hi", "lines")


# --- approximate variants for very large inputs ------------------------------------------


def approx_delivery_quantiles_by_state(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of deliver per buyer state (rank error <= 1/accuracy)."""
    return lines.where(F.col("deliver").isNotNull()).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("deliver", 0.5, accuracy).alias("p50"),
        F.percentile_approx("deliver", 0.9, accuracy).alias("p90"),
    )


APPROX_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distance_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate distance percentiles for all rows and slow rows."""
    tagged = cohorts(lines.where(F.col("distance_km").isNotNull()).select("distance_km", "deliver"), slow(lines))
    probs = F.array(*[F.lit(p) for p in APPROX_PROBS])
    per = tagged.groupBy("cohort").agg(F.percentile_approx("distance_km", probs, accuracy).alias("_q"))
    return per.select(
        "cohort", F.posexplode(F.col("_q")).alias("_i", "distance_km")
    ).select("cohort", F.element_at(probs, F.col("_i") + 1).alias("p"), "distance_km")
