"""The order fact and its marts.

Dependency order: ``geo_zip`` -> ``order_items_geo`` -> ``fact_order`` ->
``dim_customer_rfm``, ``agg_review_score``, ``agg_monthly``, ``agg_state``;
``dim_seller`` needs only sellers and ``geo_zip``.

Definitions kept deliberately as the marts define them (the analysis tables in
:mod:`parcelscope.plans.analysis` define some of the same ideas differently):

* delivery time runs from **approval** to arrival;
* "late" is a positive calendar-day difference between estimate and arrival;
* several reviews of one order collapse to the **maximum** score;
* every order status is kept, and orders without items stay (with null value);
* the observation window is ``[2017-01-01, 2018-07-01)`` on purchase time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import (
    calendar_days,
    elapsed_days,
    elapsed_hours,
    is_flag,
    line_value,
    money,
    round_half_up,
    year_month,
)
from parcelscope.operators.geo import attach_point, with_distance, zip_centroids
from parcelscope.operators.ranking import approx_ntile, global_ntile
from parcelscope.sources import TIME_COLUMNS, Sources, TableStore, checkpoint_dir, publish_concurrently, with_parsed_times

WINDOW_START = _dt.datetime(2017, 1, 1)
WINDOW_END = _dt.datetime(2018, 7, 1)  # exclusive
RFM_AS_OF = _dt.date(2018, 6, 30)
PROLONGED_DAYS = 30

FACT_COLUMNS = [
    "order_id",
    "customer_unique_id",
    "customer_state",
    "seller_state",
    "order_status",
    "order_purchase_ts",
    "order_ym",
    "is_canceled",
    "approving_time_h",
    "preprocessing_day",
    "transit_day",
    "delivery_days",
    "estimate_diff",
    "is_late",
    "is_prolonged",
    "order_value",
    "distance_km",
    "review_score",
]


def _ts(value: _dt.datetime) -> F.Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def purchases_between(orders: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Orders whose parsed purchase time lies in ``[start, end)``.

    The same bounds are first applied to the raw text: for well-formed
    ``YYYY-MM-DD HH:MM:SS`` text, string order is time order, so this superset
    filter reaches the Parquet scan (row-group statistics skip whole time ranges),
    and the exact test on the parsed time follows.
    """
    raw = F.col("order_purchase_timestamp")
    typed = orders.where((raw >= start.strftime("%Y-%m-%d")) & (raw < end.strftime("%Y-%m-%d %H:%M:%S")))
    typed = with_parsed_times(typed, TIME_COLUMNS["shop_orders"])
    ts = F.col("order_purchase_timestamp")
    return typed.where((ts >= _ts(start)) & (ts < _ts(end)))


def geo_zip(sources: Sources) -> DataFrame:
    """One point per zip prefix: the mean of all its geolocation rows (``zip, lat, lng``)."""
    return zip_centroids(sources.geolocation)


def items_with_distance(items: DataFrame, sellers: DataFrame, orders: DataFrame, zips: DataFrame) -> DataFrame:
    """Items of ``orders`` (which carry ``customer_zip_code_prefix``) with seller state and distance.

    Join order is chosen for large data: ``orders`` is already at order grain,
    so items meet it on ``order_id`` first and the result stays partitioned by
    ``order_id`` for the per-order roll-up; sellers and zip points are small
    dimensions that Spark broadcasts when their measured size allows (a sort-merge
    join with AQE skew splitting handles a hub seller otherwise).
    """
    joined = orders.join(items, "order_id").join(sellers, "seller_id")
    joined = attach_point(joined, zips, "seller_zip_code_prefix", "zip", "s")
    joined = attach_point(joined, zips, "customer_zip_code_prefix", "zip", "c")
    return with_distance(joined, "s", "c")


def order_items_geo(sources: Sources, zips: DataFrame | None = None) -> DataFrame:
    """Items with their seller's state and the seller-to-customer distance, all orders, any time.

    Inner joins to sellers, orders and customers; distance between the two zip
    centroids, null when either prefix has no geolocation rows.
    """
    zips = zips if zips is not None else geo_zip(sources)
    items = sources.items.select("order_id", "order_item_id", "seller_id", "price", "freight_value")
    sellers = sources.sellers.select("seller_id", "seller_state", "seller_zip_code_prefix")
    orders = sources.orders.select("order_id", "customer_id").join(
        sources.customers.select("customer_id", "customer_zip_code_prefix"), "customer_id"
    )
    return items_with_distance(items, sellers, orders, zips).select(
        "order_id", "order_item_id", "seller_id", "seller_state", "price", "freight_value", "distance_km"
    )


def item_rollup(items_geo: DataFrame) -> DataFrame:
    """Per order: exact value of all items, farthest distance, and the dearest item's seller state.

    One aggregation: the dearest item (ties: lowest item number) is the minimum
    of ``struct(-price, item_no, state)`` over rows with a state.
    """
    dearest = F.when(
        F.col("seller_state").isNotNull(),
        F.struct(-F.col("price"), F.col("order_item_id"), F.col("seller_state")),
    )
    return items_geo.groupBy("order_id").agg(
        F.sum(line_value("price", "freight_value")).cast("double").alias("order_value"),
        F.max("distance_km").alias("distance_km"),
        F.min(dearest).getField("seller_state").alias("seller_state"),
    )


def review_rollup(reviews: DataFrame, how: str = "max") -> DataFrame:
    """One score per order: ``max`` (marts) or ``mean`` (analysis) over all its review rows."""
    agg = F.max("review_score") if how == "max" else F.avg("review_score").cast("double")
    return reviews.groupBy("order_id").agg(agg.alias("review_score"))


def fact_order(
    sources: Sources,
    items_geo: DataFrame | None = None,
    start: _dt.datetime = WINDOW_START,
    end: _dt.datetime = WINDOW_END,
) -> DataFrame:
    """The order-grain fact for purchases in ``[start, end)`` with a known buyer.

    With a published ``items_geo`` the order's rows are taken from it; otherwise
    only the window's items are joined and measured, straight from the exports
    (the same rows: a fact order always has its buyer).
    """
    orders = purchases_between(sources.orders, start, end)
    customers = sources.customers.select(
        "customer_id", "customer_unique_id", "customer_state", "customer_zip_code_prefix"
    )
    base = orders.join(customers, "customer_id")
    if items_geo is not None:
        items = item_rollup(items_geo.join(base.select("order_id"), "order_id", "left_semi"))
        f = base.join(items, "order_id", "left")
    else:
        f = _orders_with_item_rollup(sources, base)
    reviews = review_rollup(sources.reviews.select("order_id", "review_score"), "max")
    f = f.join(reviews, "order_id", "left")
    purchase = "order_purchase_timestamp"
    approved = "order_approved_at"
    carrier = "order_delivered_carrier_date"
    arrived = "order_delivered_customer_date"
    estimate = "order_estimated_delivery_date"
    f = f.withColumns(
        {
            "order_purchase_ts": F.col(purchase),
            "order_ym": year_month(purchase),
            "is_canceled": is_flag(F.col("order_status") == "canceled"),
            "approving_time_h": elapsed_hours(purchase, approved),
            "preprocessing_day": elapsed_days(approved, carrier),
            "transit_day": elapsed_days(carrier, arrived),
            "delivery_days": elapsed_days(approved, arrived),
            "estimate_diff": calendar_days(arrived, estimate),
        }
    )
    f = f.withColumns(
        {
            "is_late": is_flag(F.col("estimate_diff") > 0),
            "is_prolonged": is_flag(F.col("delivery_days") >= PROLONGED_DAYS),
        }
    )
    return f.select(*FACT_COLUMNS)


def _orders_with_item_rollup(sources: Sources, base: DataFrame) -> DataFrame:
    """``base`` orders with their item roll-up, in one pass over the window's items.

    Items meet their sellers, then the orders on ``order_id`` (a left join, so
    orders without items stay); the roll-up groups by ``order_id`` plus the
    order's own columns, which the ``order_id`` partitioning already clusters,
    so no further shuffle is needed and the orders are read only once.
    """
    zips = geo_zip(sources)
    sold = sources.items.select("order_id", "order_item_id", "seller_id", "price", "freight_value").join(
        sources.sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_id"
    )
    spine = base.join(sold, "order_id", "left")
    spine = attach_point(spine, zips, "seller_zip_code_prefix", "zip", "s")
    spine = attach_point(spine, zips, "customer_zip_code_prefix", "zip", "c")
    spine = with_distance(spine, "s", "c")
    order_cols = [c for c in base.columns if c not in ("customer_zip_code_prefix",)]
    dearest = F.when(
        F.col("seller_state").isNotNull(),
        F.struct(-F.col("price"), F.col("order_item_id"), F.col("seller_state")),
    )
    return spine.groupBy(*order_cols).agg(
        F.sum(line_value("price", "freight_value")).cast("double").alias("order_value"),
        F.max("distance_km").alias("distance_km"),
        F.min(dearest).getField("seller_state").alias("seller_state"),
    )


def customer_rfm(fact: DataFrame, as_of: _dt.date = RFM_AS_OF, tiles: int = 10) -> DataFrame:
    """Per person: recency, frequency, first-order value, their scores and the repeat flag.

    Over delivered orders with a value. Monetary is the value of the person's
    earliest order (ties: lowest order id), picked by a struct minimum.
    ``r_score``/``m_score`` are exact global NTILE(10) values computed with the
    distributed ranking of :mod:`parcelscope.operators.ranking`; ties are
    ordered by ``customer_unique_id``.
    """
    base = fact.where((F.col("order_status") == "delivered") & F.col("order_value").isNotNull())
    first = F.min(F.struct("order_purchase_ts", "order_id", "order_value")).getField("order_value")
    people = base.groupBy("customer_unique_id").agg(
        F.datediff(F.lit(as_of), F.to_date(F.max("order_purchase_ts"))).alias("recency"),
        F.countDistinct("order_id").alias("frequency"),
        first.alias("monetary"),
        F.avg("review_score").alias("avg_review"),
        F.avg(F.when(F.col("transit_day") > 0, F.col("delivery_days"))).alias("avg_delivery"),
    )
    people = global_ntile(people, [F.col("recency").desc(), F.col("customer_unique_id")], tiles, "r_score")
    people = global_ntile(people, [F.col("monetary").asc(), F.col("customer_unique_id")], tiles, "m_score")
    freq = F.col("frequency")
    return people.select(
        "customer_unique_id",
        "recency",
        "frequency",
        "monetary",
        "avg_review",
        "avg_delivery",
        "r_score",
        F.when(freq >= 3, 3).when(freq == 2, 2).otherwise(1).alias("f_score"),
        "m_score",
        is_flag(freq >= 2).alias("is_repeat"),
    )


def approx_rfm_scores(fact: DataFrame, as_of: _dt.date = RFM_AS_OF, tiles: int = 10) -> DataFrame:
    """Recency and monetary scores from approximate cut points, for very large customer bases.

    Same persons, recency, frequency and monetary as :func:`customer_rfm`; the
    scores come from :func:`parcelscope.operators.ranking.approx_ntile`, which
    orders only the persons whose value lies on a tile edge.
    """
    base = fact.where((F.col("order_status") == "delivered") & F.col("order_value").isNotNull())
    first = F.min(F.struct("order_purchase_ts", "order_id", "order_value")).getField("order_value")
    people = base.groupBy("customer_unique_id").agg(
        F.datediff(F.lit(as_of), F.to_date(F.max("order_purchase_ts"))).alias("recency"),
        F.countDistinct("order_id").alias("frequency"),
        first.alias("monetary"),
    )
    # Each score reads the people several times.
    checkpoint_dir(fact.sparkSession)
    people = people.checkpoint(eager=True)
    uid = [F.col("customer_unique_id")]
    people = approx_ntile(people, -F.col("recency"), uid, tiles, "r_score")
    people = approx_ntile(people, F.col("monetary"), uid, tiles, "m_score")
    return people.select("customer_unique_id", "recency", "frequency", "monetary", "r_score", "m_score")


def _delivery_avg() -> F.Column:
    return F.avg(F.when((F.col("is_canceled") == 0) & (F.col("transit_day") > 0), F.col("delivery_days")))


def _value_sum(cond: F.Column | None = None) -> F.Column:
    v = money("order_value")
    return F.sum(F.when(cond, v) if cond is not None else v).cast("double")


def review_score_mart(fact: DataFrame) -> DataFrame:
    """Per review score: orders, cancellations, cancelled value, revenue, mean value and delivery."""
    canceled = F.col("is_canceled") == 1
    return (
        fact.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("total_order"),
            F.sum("is_canceled").cast("long").alias("canceled_order"),
            round_half_up(F.sum("is_canceled") / F.count(F.lit(1)) * 100.0, 2).alias("canceled_rate"),
            _value_sum(canceled).alias("canceled_value"),
            _value_sum().alias("total_revenue"),
            round_half_up(F.avg(money("order_value")), 1).alias("avg_monetary"),
            round_half_up(_delivery_avg(), 1).alias("avg_delivery"),
        )
    )


def monthly_mart(fact: DataFrame) -> DataFrame:
    """Per purchase month: mean review of uncancelled orders, mean delivery, cancelled revenue."""
    return fact.groupBy("order_ym").agg(
        round_half_up(F.avg(F.when(F.col("is_canceled") == 0, F.col("review_score"))), 2).alias("avg_review"),
        round_half_up(_delivery_avg(), 1).alias("avg_delivery"),
        _value_sum(F.col("is_canceled") == 1).alias("canceled_revenue"),
    )


def state_mart(fact: DataFrame, items_geo: DataFrame) -> DataFrame:
    """Per state: distinct buyers in the window and distinct sellers with any sale at any time.

    The state list is the union of both sides; a full outer join of the two
    grouped counts produces it without a separate distinct pass.
    """
    buyers = (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.countDistinct("customer_unique_id").alias("customer_cnt"))
    )
    sellers = (
        items_geo.where(F.col("seller_state").isNotNull())
        .groupBy(F.col("seller_state").alias("state"))
        .agg(F.countDistinct("seller_id").alias("seller_cnt"))
    )
    zero = F.lit(0).cast("long")
    return buyers.join(sellers, "state", "full").select(
        "state",
        F.coalesce("customer_cnt", zero).alias("customer_cnt"),
        F.coalesce("seller_cnt", zero).alias("seller_cnt"),
    )


def seller_dim(sources: Sources, zips: DataFrame | None = None) -> DataFrame:
    """Every seller with state, zip prefix and the prefix's centroid (null if unknown)."""
    zips = zips if zips is not None else geo_zip(sources)
    sellers = sources.sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("zip"))
    return attach_point(sellers, zips, "zip", "zip", "g").select(
        "seller_id", "seller_state", "zip", F.col("g_lat").alias("lat"), F.col("g_lng").alias("lng")
    )


# --- jobs: read sources from a folder, build, publish ---------------------------------

MART_ORDER = (
    "geo_zip",
    "order_items_geo",
    "fact_order",
    "dim_customer_rfm",
    "agg_review_score",
    "agg_monthly",
    "agg_state",
    "dim_seller",
)


def publish_fact(store: TableStore, fact: DataFrame) -> DataFrame:
    """Write the fact partitioned by month; ``rebalance`` lets AQE size the files per month."""
    return store.publish("fact_order", fact.hint("rebalance", "order_ym"), partition_by=["order_ym"])


def refresh_marts(sources: Sources, store: TableStore) -> dict[str, DataFrame]:
    """Rebuild the eight tables in dependency order; each reads its inputs back from the store.

    Each table is published as a new complete version, so a stop at any point
    leaves the previous versions readable and a rerun rebuilds everything.
    """
    out: dict[str, DataFrame] = {}
    out["geo_zip"] = store.publish("geo_zip", geo_zip(sources))
    out["order_items_geo"] = store.publish("order_items_geo", order_items_geo(sources, out["geo_zip"]))
    out["fact_order"] = publish_fact(store, fact_order(sources, out["order_items_geo"]))
    fact, items_geo, zips = out["fact_order"], out["order_items_geo"], out["geo_zip"]
    # The remaining five depend only on published tables and not on each other.
    out.update(
        publish_concurrently(
            store,
            {
                "dim_customer_rfm": lambda: customer_rfm(fact),
                "agg_review_score": lambda: review_score_mart(fact),
                "agg_monthly": lambda: monthly_mart(fact),
                "agg_state": lambda: state_mart(fact, items_geo),
                "dim_seller": lambda: seller_dim(sources, zips),
            },
        )
    )
    return out


def row_counts(tables: dict[str, DataFrame], name_col: str) -> DataFrame:
    """One row per table with its row count, as a lazy union of count aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_geo_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish ``geo_zip`` from the geolocation export."""
    return TableStore(spark).publish("geo_zip", geo_zip(Sources(spark, source_dir)))


def build_order_items_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish ``order_items_geo``."""
    return TableStore(spark).publish("order_items_geo", order_items_geo(Sources(spark, source_dir)))


def build_fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish ``fact_order`` partitioned by ``order_ym`` (a full new version each run)."""
    return publish_fact(TableStore(spark), fact_order(Sources(spark, source_dir)))


def build_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish ``dim_customer_rfm``."""
    s = Sources(spark, source_dir)
    return TableStore(spark).publish("dim_customer_rfm", customer_rfm(fact_order(s)))


def build_review_score_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish ``agg_review_score``."""
    s = Sources(spark, source_dir)
    return TableStore(spark).publish("agg_review_score", review_score_mart(fact_order(s)))


def build_monthly_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish ``agg_monthly``."""
    s = Sources(spark, source_dir)
    return TableStore(spark).publish("agg_monthly", monthly_mart(fact_order(s)))


def build_state_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish ``agg_state``."""
    s = Sources(spark, source_dir)
    items_geo = order_items_geo(s)
    return TableStore(spark).publish("agg_state", state_mart(fact_order(s, items_geo), items_geo))


def build_seller_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish ``dim_seller``."""
    return TableStore(spark).publish("dim_seller", seller_dim(Sources(spark, source_dir)))


def refresh_all_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: rebuild all eight mart tables in dependency order; returns ``mart_name, row_count``."""
    tables = refresh_marts(Sources(spark, source_dir), TableStore(spark))
    return row_counts({n: tables[n] for n in MART_ORDER}, "mart_name")
