"""The delivery analysis: cleaned item-grain lines, the order view and their summaries.

Definitions here follow the analysis side, which differs from the marts on purpose:

* delivery time (``deliver``) runs from **purchase** to arrival, in fractional days;
* "late" is any arrival after the estimate (``delay > 0``), even on the same day;
* several reviews of an order are **averaged** (4.5 is a possible score);
* only delivered orders whose products have a translated category are kept;
* rows with negative or missing stage durations are dropped (zero stays);
* the window is purchase in ``[2017-01-01 00:00:00, 2018-06-30 23:59:59]``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import elapsed_days, is_flag, line_value, money
from parcelscope.operators.geo import attach_point, with_distance, zip_centroids
from parcelscope.plans.marts import review_rollup
from parcelscope.sources import TIME_COLUMNS, Sources, with_parsed_times

LINES_START = _dt.datetime(2017, 1, 1, 0, 0, 0)
LINES_END = _dt.datetime(2018, 6, 30, 23, 59, 59)  # inclusive
SLOW_DAYS = 30
DELIVER_EDGES = (0, 10, 20, 30, 40, 50, 100)

LINE_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "seller_id",
    "seller_state",
    "seller_city",
    "category",
    "price",
    "freight_value",
    "value",
    "review_score",
    "delay",
    "deliver",
    "transit",
    "preprocessing",
    "customer_lat",
    "customer_lng",
    "seller_lat",
    "seller_lng",
    "distance_km",
]

ORDER_VIEW_COLUMNS = [
    "order_id",
    "customer_state",
    "review_score",
    "delay",
    "deliver",
    "transit",
    "preprocessing",
    "main_category",
    "order_value",
    "deliver_bin",
    "is_late",
]

LINE_KEY = ("order_id", "order_item_id")


def slow(df: DataFrame, days: float = SLOW_DAYS) -> Column:
    """Slow-delivery condition: ``deliver >= 30`` days."""
    return F.col("deliver") >= F.lit(float(days))


def joined_lines(sources: Sources, orders: DataFrame | None = None) -> DataFrame:
    """Items joined to their order, product, translated category, buyer and seller, with durations.

    Inner joins on exact keys, so items with a null or untranslated category drop
    out. Reviews are averaged per order. No status, window or duration filter.
    """
    orders = orders if orders is not None else sources.orders
    orders = with_parsed_times(orders, TIME_COLUMNS["shop_orders"])
    items = sources.items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    products = sources.products.select("product_id", "product_category_name")
    translation = sources.translation.select(
        "product_category_name", F.col("product_category_name_english").alias("category")
    )
    customers = sources.customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )
    sellers = sources.sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
    reviews = review_rollup(sources.reviews.select("order_id", "review_score"), "mean")
    # Order grain first (buyer, mean review), then expand to items on order_id;
    # products meet their (tiny) translation before they meet the items.
    categorised = products.join(translation, "product_category_name")
    df = (
        orders.join(customers, "customer_id")
        .join(reviews, "order_id", "left")
        .join(items, "order_id")
        .join(categorised, "product_id")
        .join(sellers, "seller_id")
    )
    estimate = "order_estimated_delivery_date"
    arrived = "order_delivered_customer_date"
    carrier = "order_delivered_carrier_date"
    return df.withColumns(
        {
            "value": line_value("price", "freight_value").cast("double"),
            "delay": elapsed_days(estimate, arrived),
            "deliver": elapsed_days("order_purchase_timestamp", arrived),
            "transit": elapsed_days(carrier, arrived),
            "preprocessing": elapsed_days("order_approved_at", carrier),
        }
    )


def analysis_lines(
    sources: Sources, start: _dt.datetime = LINES_START, end: _dt.datetime = LINES_END, extra: tuple[str, ...] = ()
) -> DataFrame:
    """The cleaned item-grain table of delivered orders in the window, with distance.

    ``extra`` names further columns of the order to keep, such as a stage's time.

    The window and status tests are applied to the raw order rows before the
    joins (the window also as a text range that reaches the Parquet scan).
    """
    raw = F.col("order_purchase_timestamp")
    orders = sources.orders.where(
        (F.col("order_status") == "delivered")
        & (raw >= start.strftime("%Y-%m-%d"))
        & (raw <= end.strftime("%Y-%m-%d %H:%M:%S"))
    )
    df = joined_lines(sources, orders)
    ts = F.col("order_purchase_timestamp")
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    df = df.where(
        (ts >= lo)
        & (ts <= hi)
        & F.col("deliver").isNotNull()
        & (F.col("transit") >= 0)
        & (F.col("preprocessing") >= 0)
    )
    zips = zip_centroids(sources.geolocation)
    df = attach_point(df, zips, "customer_zip_code_prefix", "zip", "customer")
    df = attach_point(df, zips, "seller_zip_code_prefix", "zip", "seller")
    return with_distance(df, "seller", "customer").select(*LINE_COLUMNS, *extra)


def deliver_bin(deliver: Column, edges: tuple[int, ...] = DELIVER_EDGES) -> Column:
    """Right-closed bin label ``'(lo,hi]'`` of ``deliver``; null at or below the first edge or above the last."""
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (deliver > lo) & (deliver <= hi)
        label = F.lit(f"({lo},{hi}]")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


FIRST_LINE_FIELDS = ["customer_state", "review_score", "delay", "deliver", "transit", "preprocessing"]


def order_view(lines: DataFrame) -> DataFrame:
    """One row per analysed order: first line's attributes, main category, value, bin and late flag.

    One shuffle: the lines are hash-partitioned by ``order_id`` once, and both
    aggregation levels (per order and category, then per order) are satisfied by
    that partitioning. "First line" and "main category" are struct minimums, so
    no order's rows are gathered by a window.
    """
    first_line = F.struct(F.col("order_item_id"), *[F.col(c) for c in FIRST_LINE_FIELDS])
    per_category = (
        lines.repartition("order_id")
        .groupBy("order_id", "category")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(money("value")).alias("_v"),
            F.min(first_line).alias("_first"),
        )
    )
    main = F.struct((-F.col("_n")).alias("n"), (-F.col("_v")).alias("v"), F.col("category"))
    per_order = per_category.groupBy("order_id").agg(
        F.min("_first").alias("_first"),
        F.min(main).getField("category").alias("main_category"),
        F.sum("_v").cast("double").alias("order_value"),
    )
    view = per_order.select(
        "order_id", *[F.col(f"_first.{c}").alias(c) for c in FIRST_LINE_FIELDS], "main_category", "order_value"
    )
    return view.withColumns(
        {"deliver_bin": deliver_bin(F.col("deliver")), "is_late": is_flag(F.col("delay") > 0)}
    ).select(*ORDER_VIEW_COLUMNS)


# --- summaries over the lines and the order view -------------------------------------


def duration_means(joined: DataFrame) -> DataFrame:
    """Mean delay, deliver, transit and preprocessing over item rows before any filter."""
    return joined.agg(
        F.avg("delay").alias("mean_delay"),
        F.avg("deliver").alias("mean_deliver"),
        F.avg("transit").alias("mean_transit"),
        F.avg("preprocessing").alias("mean_preprocessing"),
    )


def stages_by_review(lines: DataFrame) -> DataFrame:
    """Item-weighted mean deliver, preprocessing and transit per (mean) review score."""
    return (
        lines.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("deliver").alias("avg_deliver"),
            F.avg("preprocessing").alias("avg_preprocessing"),
            F.avg("transit").alias("avg_transit"),
        )
    )


def _bins_frame(view: DataFrame, edges: tuple[int, ...]) -> DataFrame:
    """The fixed delivery bins as a tiny frame: ``deliver_bin, bin_lo, bin_hi``."""
    rows = [
        F.struct(F.lit(f"({lo},{hi}]").alias("deliver_bin"), F.lit(lo).alias("bin_lo"), F.lit(hi).alias("bin_hi"))
        for lo, hi in zip(edges[:-1], edges[1:])
    ]
    return view.sparkSession.range(1).select(F.explode(F.array(*rows)).alias("b")).select("b.*")


def review_by_delivery_bin(view: DataFrame, edges: tuple[int, ...] = DELIVER_EDGES) -> DataFrame:
    """Mean review per delivery-time bin; all six bins are returned, empty ones with 0 orders."""
    per_bin = (
        view.where(F.col("deliver_bin").isNotNull())
        .groupBy("deliver_bin")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("review_score").alias("avg_review"))
    )
    return (
        _bins_frame(view, edges)
        .join(per_bin, "deliver_bin", "left")
        .select(
            "deliver_bin",
            "bin_lo",
            "bin_hi",
            F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
            "avg_review",
        )
    )


def late_share(view: DataFrame) -> DataFrame:
    """Orders, late orders and the late percentage (null with no orders)."""
    return view.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_late") == 1).alias("late_orders"),
    ).withColumn("late_pct", F.try_divide(F.col("late_orders") * 100.0, F.col("orders")))


def late_vs_on_time(view: DataFrame) -> DataFrame:
    """Orders, mean review and mean deliver for late (1) and on-time (0) orders."""
    return view.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_review"),
        F.avg("deliver").alias("avg_deliver"),
    )


def worst_review_states(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buyer states with the lowest mean review (nulls last, ties by state)."""
    per_state = view.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("review_score").alias("avg_review")
    )
    top = per_state.orderBy(F.col("avg_review").asc_nulls_last(), F.col("customer_state")).limit(k)
    return rank_rows(top, [F.col("avg_review").asc_nulls_last(), F.col("customer_state")])


def rank_rows(small: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a small, already-aggregated frame (one row per state or bin).

    The window has no partition key, so it runs in one task: callers only pass
    frames whose size is bounded by a dimension (states, bins), never raw rows.
    """
    return small.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def seller_handling_performance(lines: DataFrame) -> DataFrame:
    """Per seller: orders, item rows, mean handling and transit days, late share and mean review.

    Handling is approval to carrier hand-over (the seller's part of delivery).
    Each (seller, order) pair counts once, so multi-item orders do not weigh more;
    the pair pre-aggregation also combines a hub seller's rows before the
    shuffle by seller.
    """
    pairs = lines.groupBy("seller_id", "order_id").agg(
        F.first("seller_state").alias("seller_state"),
        F.count(F.lit(1)).alias("_lines"),
        F.first("preprocessing").alias("preprocessing"),
        F.first("transit").alias("transit"),
        F.first("delay").alias("delay"),
        F.first("review_score").alias("review_score"),
    )
    return pairs.groupBy("seller_id", "seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.avg("preprocessing").alias("avg_handling_days"),
        F.avg("transit").alias("avg_transit_days"),
        (F.avg(is_flag(F.col("delay") > 0)) * 100.0).alias("late_pct"),
        F.avg("review_score").alias("avg_review"),
    )
