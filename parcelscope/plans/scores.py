"""Chances of a late arrival and of a low review for orders after the observation window.

Models learn from orders purchased within the window. A fitted model is saved
under a name that holds a digest of the rows it learnt from: a later run over the
same history scores with it, and one over a changed history learns anew.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import calendar_days, elapsed_days, money
from parcelscope.operators.relational import pick_first
from parcelscope.plans.marts import WINDOW_END, WINDOW_START, order_items_geo, review_rollup
from parcelscope.plans.models import _classifier
from parcelscope.sources import TIME_COLUMNS, Sources, TableStore, checkpoint_dir, with_parsed_times

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
ARRIVED = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def _items(sources: Sources) -> DataFrame:
    """Per order with items: price, freight, number, farthest distance, dearest item's seller state and main category."""
    located = order_items_geo(sources)
    seller = F.min(F.struct(-F.col("price"), "order_item_id", "seller_state")).getField("seller_state")
    per_order = located.groupBy("order_id").agg(
        F.sum(money("price")).cast("double").alias("price"), F.sum(money("freight_value")).cast("double").alias("freight"),
        F.count(F.lit(1)).cast("double").alias("items"), F.max("distance_km").alias("distance_km"), seller.alias("seller_state"),
    )
    categories = (
        sources.items.select("order_id", "product_id").join(sources.products.select("product_id", "product_category_name"), "product_id")
        .groupBy("order_id", "product_category_name").agg(F.count(F.lit(1)).alias("n"))
    )
    main = pick_first(categories.where("product_category_name IS NOT NULL"), ["order_id"], [("n", False), ("product_category_name", True)], ["product_category_name"])
    return per_order.join(main.withColumnRenamed("product_category_name", "category"), "order_id", "full")


def _orders(sources: Sources) -> DataFrame:
    """Orders purchased since the window began, with parsed times, their buyer's state and their items, if known."""
    orders = sources.orders.where(F.col(PURCHASED) >= WINDOW_START.strftime("%Y-%m-%d"))
    orders = with_parsed_times(orders, TIME_COLUMNS["shop_orders"]).where(F.col(PURCHASED) >= _at(WINDOW_START))
    customers = sources.customers.select("customer_id", "customer_state")
    return orders.join(customers, "customer_id", "left").join(_items(sources), "order_id", "left")


def _at(time) -> Column:
    return F.lit(time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _complete(rows: DataFrame, numbers: list[str], names: list[str]) -> DataFrame:
    """Missing numbers become 0 with a mark beside them, missing names ``unknown``."""
    marks = {f"{c}_missing": F.col(c).isNull().cast("double") for c in numbers}
    return rows.withColumns(marks).withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numbers} | {c: F.coalesce(c, F.lit("unknown")) for c in names})


def _scored(store: TableStore, rows: DataFrame, label: str, numbers: list[str], names: list[str], output: str) -> DataFrame:
    """Chance that ``label`` is 1 for the rows after the window, learnt from those within it whose label is known."""
    checkpoint_dir(rows.sparkSession)
    features = [*numbers, *(f"{c}_missing" for c in numbers)]
    rows = _complete(rows, numbers, names).select("order_id", PURCHASED, label, *features, *names).checkpoint(eager=True)
    known = rows.where((F.col(PURCHASED) < _at(WINDOW_END)) & F.col(label).isNotNull()).select(label, *features, *names)
    later = rows.where(F.col(PURCHASED) >= _at(WINDOW_END))
    digest = F.sum(F.xxhash64(*known.columns).cast("decimal(38,0)"))
    n, positive, total = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0)), digest).first()
    if not 0 < positive < n:  # nothing to tell apart
        return later.select("order_id", F.lit((positive + 0.5) / (n + 1)).alias(output))
    name = f"model_{output}_{n}_{int(total) % 2**64:016x}"
    model = store.read_model(name) or store.publish_model(name, _fitted(_classifier(names, features, label, weight=None), known))
    return model.transform(later).select("order_id", vector_to_array("probability")[1].alias(output))


def _fitted(pipeline: Pipeline, rows: DataFrame):
    return pipeline.fit(rows)


def late_delivery_scores(sources: Sources, store: TableStore) -> DataFrame:
    """The chance that an order arrives after its estimate, from what is known at its purchase."""
    promised = calendar_days(ESTIMATE, PURCHASED).cast("double")
    rows = _orders(sources).withColumns(
        {
            "late": (F.col(ARRIVED) > F.col(ESTIMATE)).cast("int"),
            "promised_days": promised,
            "days_per_1000_km": F.try_divide(promised, F.greatest(F.col("distance_km"), F.lit(100.0)) / 1000),
            "mid_distance": F.col("distance_km").between(300, 900).cast("double"),
        }
    )
    numbers = ["promised_days", "distance_km", "days_per_1000_km", "mid_distance", "price", "freight", "items"]
    return _scored(store, rows, "late", numbers, ["customer_state", "seller_state", "category"], "late_probability")


def low_review_scores(sources: Sources, store: TableStore) -> DataFrame:
    """The chance that an order that has arrived gets one or two stars, from how its delivery went."""
    reviews = review_rollup(sources.reviews.select("order_id", "review_score"), "max")
    late = elapsed_days(ESTIMATE, ARRIVED)
    rows = _orders(sources).where(F.col(ARRIVED).isNotNull()).join(reviews, "order_id", "left").withColumns(
        {
            "low_review": (F.col("review_score") <= 2).cast("int"),
            "approval": elapsed_days(PURCHASED, APPROVED),
            "preprocessing": elapsed_days(APPROVED, CARRIER),
            "transit": elapsed_days(CARRIER, ARRIVED),
            "deliver": elapsed_days(PURCHASED, ARRIVED),
            "delay": late,
            "days_late": F.when(late > 0, F.least(late, F.lit(30.0))).when(late <= 0, 0.0),
            "is_late": (late > 0).cast("double"),
        }
    )
    numbers = ["approval", "preprocessing", "transit", "deliver", "delay", "days_late", "is_late", "distance_km", "price", "freight", "items"]
    return _scored(store, rows, "low_review", numbers, ["customer_state"], "low_review_probability")


def publish_late_delivery_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: score orders after the window for lateness and publish ``late_delivery_scores``."""
    store = TableStore(spark)
    return store.publish("late_delivery_scores", late_delivery_scores(Sources(spark, source_dir), store))


def publish_low_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: score arrivals after the window for low reviews and publish ``low_review_scores``."""
    store = TableStore(spark)
    return store.publish("low_review_scores", low_review_scores(Sources(spark, source_dir), store))
