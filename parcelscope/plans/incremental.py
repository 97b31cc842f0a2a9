"""Incremental refresh of the month-partitioned order fact.

Next to the fact, a small table keeps one fingerprint per purchase month and
source (orders, items, reviews): the row count and an order-independent sum of
row hashes (``xxhash64`` of every column, summed as a decimal so it never
overflows). An order's hash covers its buyer and an item's its seller, each with
the geolocation rows of its zip prefix.

A refresh recomputes the fingerprints from the current exports in one pass per
source, compares them with the stored ones, rebuilds the fact only for months
whose fingerprint changed and replaces just those month
partitions. Months that disappeared entirely trigger a full rebuild, since an
emptied partition cannot be replaced by rows. The fingerprints record the fact
version they describe. If another job has since published a new version, the
refresh computes the fact once and replaces the months whose rows differ.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import year_month
from parcelscope.plans.marts import WINDOW_END, WINDOW_START, fact_order, publish_fact, purchases_between
from parcelscope.sources import Sources, TableStore, checkpoint_dir
from parcelscope.sources.schemas import SCHEMAS

FACT = "fact_order"
FINGERPRINTS = "fact_order_fingerprints"


def _row_hash(table: str, alias: str) -> F.Column:
    cols = [F.col(f"{alias}.{c}") for c in SCHEMAS[table].fieldNames()]
    return F.xxhash64(*cols).cast("decimal(38,0)")


def _located(sources: Sources, table: str, key: str, zip_code: str) -> DataFrame:
    """``(key, party)``: a hash of each buyer's or seller's row and of the geolocation rows of its zip prefix."""
    places = sources.geolocation.alias("g").groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
    places = places.agg(F.sum(_row_hash("geolocation", "g")).alias("place"))
    rows = sources.table(table).alias("p").select(key, F.col(zip_code).alias("zip"), _row_hash(table, "p").alias("own"))
    return rows.join(places, "zip", "left").select(key, F.xxhash64("own", "place").alias("party"))


def month_fingerprints(sources: Sources) -> DataFrame:
    """Per purchase month in the window: count and hash sum of its orders, items and reviews."""
    orders = purchases_between(sources.orders, WINDOW_START, WINDOW_END).select(
        "order_id", year_month("order_purchase_timestamp").alias("order_ym")
    )
    buyers = _located(sources, "customers", "customer_id", "customer_zip_code_prefix")
    sellers = _located(sources, "sellers", "seller_id", "seller_zip_code_prefix")
    with_party = lambda table, alias: F.xxhash64(_row_hash(table, alias), "party").cast("decimal(38,0)").alias("h")
    rows = {
        "orders": sources.orders.alias("o").join(orders, "order_id").join(buyers, "customer_id", "left")
        .select("order_ym", with_party("shop_orders", "o")),
        "items": sources.items.alias("i").join(orders, "order_id").join(sellers, "seller_id", "left")
        .select("order_ym", with_party("order_items", "i")),
        "reviews": sources.reviews.alias("r").join(orders, "order_id")
        .select("order_ym", _row_hash("order_reviews", "r").alias("h")),
    }
    return reduce(DataFrame.unionByName, (_summed(df, name) for name, df in rows.items()))


def _summed(rows: DataFrame, source: str) -> DataFrame:
    """Count and hash sum per month of ``(order_ym, h)``."""
    return rows.groupBy("order_ym").agg(
        F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows"), F.sum("h").alias("hash_sum")
    )


def _content(fact: DataFrame, columns: list[str]) -> DataFrame:
    """Count and hash sum per month of the fact's own rows; fractions count to six places."""
    fractions = {name for name, kind in fact.dtypes if kind == "double"}
    values = [F.round(c, 6) if c in fractions else F.col(c) for c in columns]
    return _summed(fact.select("order_ym", F.xxhash64(*values).cast("decimal(38,0)").alias("h")), "fact")


def changed_months(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Months whose fingerprint of any source differs, appeared or disappeared."""
    key = ["order_ym", "source"]
    joined = current.alias("c").join(stored.alias("s"), key, "full")
    differs = (
        F.col("c.rows").isNull()
        | F.col("s.rows").isNull()
        | (F.col("c.rows") != F.col("s.rows"))
        | (F.col("c.hash_sum") != F.col("s.hash_sum"))
    )
    return joined.where(differs).select("order_ym").distinct()


def _record(store: TableStore, fingerprints: DataFrame) -> None:
    stamped = fingerprints.withColumn("fact_version", F.lit(store.current_version(FACT)))
    store.publish(FINGERPRINTS, stamped.coalesce(1))


def _rebuild(rows: DataFrame, store: TableStore, fingerprints: DataFrame) -> DataFrame:
    fact = publish_fact(store, rows)
    _record(store, fingerprints)
    return fact.groupBy("order_ym").agg(F.count(F.lit(1)).alias("row_count"))


def _stored_fingerprints(store: TableStore) -> DataFrame | None:
    """The stored fingerprints, if they describe the fact's current version."""
    if not (store.exists(FACT) and store.exists(FINGERPRINTS)):
        return None
    stored = store.read(FINGERPRINTS)
    if "fact_version" not in stored.columns:
        return None
    # At most one distinct value.
    versions = {r.fact_version for r in stored.select("fact_version").distinct().collect()}
    if versions != {store.current_version(FACT)}:
        return None
    return stored.drop("fact_version")


def _of_months(sources: Sources, months: list[str]) -> DataFrame:
    """The fact rows of some months. The scan reads purchases from the first to the last of them only."""
    first, last = (_dt.datetime.strptime(f"{m}-01", "%Y-%m-%d") for m in (min(months), max(months)))
    after = (last + _dt.timedelta(days=31)).replace(day=1)
    return fact_order(sources, start=max(first, WINDOW_START), end=min(after, WINDOW_END)).where(F.col("order_ym").isin(months))


def refresh_fact(sources: Sources, store: TableStore) -> DataFrame:
    """Bring the published fact up to date; returns ``order_ym, row_count`` per replaced month."""
    spark = sources.spark
    checkpoint_dir(spark)
    fingerprints = month_fingerprints(sources).checkpoint(eager=True)
    stored = _stored_fingerprints(store)
    fresh = fact_order(sources)
    if stored is None and not store.exists(FACT):
        return _rebuild(fresh, store, fingerprints)
    published = store.read(FACT)
    if stored is None:
        fresh = fresh.checkpoint(eager=True)
        if set(fresh.columns) != set(published.columns):
            return _rebuild(fresh, store, fingerprints)
        changed = changed_months(_content(fresh, fresh.columns), _content(published, fresh.columns))
    else:
        changed = changed_months(fingerprints, stored)
    # One row per month at most: the list of months to rebuild.
    months = [r.order_ym for r in changed.collect()]
    if not months:
        if stored is None:
            _record(store, fingerprints)
        return spark.createDataFrame([], "order_ym string, row_count bigint")
    stored_months = {r.order_ym for r in published.select("order_ym").distinct().collect()}
    live = fresh if stored is None else fingerprints.where(F.col("source") == "orders")
    if stored_months - {r.order_ym for r in live.select("order_ym").distinct().collect()}:
        return _rebuild(fresh, store, fingerprints)
    rebuilt = fresh.where(F.col("order_ym").isin(months)) if stored is None else _of_months(sources, months)
    fact = store.replace_partitions(FACT, rebuilt.hint("rebalance", "order_ym"), ["order_ym"])
    _record(store, fingerprints)
    return fact.where(F.col("order_ym").isin(months)).groupBy("order_ym").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def incremental_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: replace only the fact's month partitions whose orders, items, reviews, buyers or sellers changed."""
    return refresh_fact(Sources(spark, source_dir), TableStore(spark))
