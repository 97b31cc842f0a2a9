"""Streaming monthly order counters and late-delivery alerts from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import elapsed_days, parse_time, year_month
from parcelscope.sources.tables import TableStore, _FileSystem
from parcelscope.streaming.sources import stream_home, stream_table

MONTHLY_TABLE = "stream_monthly_order_counts"


def monthly_counts(orders: DataFrame) -> DataFrame:
    """Running orders, deliveries and cancellations per purchase month (unparsable purchases skipped)."""
    ts = parse_time("order_purchase_timestamp")
    return (
        orders.withColumn("order_ym", year_month(ts))
        .where(ts.isNotNull())
        .groupBy("order_ym")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("order_status") == "delivered").alias("delivered"),
            F.count_if(F.col("order_status") == "canceled").alias("canceled"),
        )
    )


def upsert_by_key(store: TableStore, name: str, updates: DataFrame, key: list[str]) -> None:
    """Replace the rows of ``updates``' keys in a small table and publish it as a new version.

    Used for per-month results, whose size is bounded by the number of months.
    """
    if store.exists(name):
        current = store.read(name)
        kept = current.join(updates.select(*key), key, "left_anti")
        merged = kept.unionByName(updates)
    else:
        merged = updates
    # A shuffle to one file: ``coalesce`` would run all partitions of the stream's state in one task.
    store.publish(name, merged.repartition(1))


def streaming_monthly_order_counts(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Job: keep per-month order counts current from the order stream; returns the counts table.

    The aggregation state lives in the stream's checkpoint, so a restart resumes
    without counting a file twice; each micro-batch's updated months replace
    their rows in the published table (update mode), so late rows update their
    own month in place.
    """
    home = stream_home(spark, "monthly_order_counts", source_dir)
    store = TableStore(spark, f"{home}/tables")
    counts = monthly_counts(stream_table(spark, source_dir, "shop_orders", files_per_batch))

    def apply(batch: DataFrame, _epoch: int) -> None:
        upsert_by_key(store, MONTHLY_TABLE, batch, ["order_ym"])

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not store.exists(MONTHLY_TABLE):
        return spark.createDataFrame([], "order_ym string, orders bigint, delivered bigint, canceled bigint")
    return store.read(MONTHLY_TABLE)


def late_alerts(orders: DataFrame) -> DataFrame:
    """One alert per order that arrived after its promised date, at any status or time."""
    arrived = parse_time("order_delivered_customer_date")
    estimated = parse_time("order_estimated_delivery_date")
    return (
        orders.select(
            "order_id",
            "customer_id",
            estimated.alias("estimated_ts"),
            arrived.alias("arrived_ts"),
        )
        .where(F.col("arrived_ts").isNotNull() & F.col("estimated_ts").isNotNull())
        .where(F.col("arrived_ts") > F.col("estimated_ts"))
        .withColumn("late_days", elapsed_days("estimated_ts", "arrived_ts"))
    )


def streaming_late_delivery_alerts(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Job: append an alert per late arrival to a Parquet sink; returns all alerts so far.

    The file sink records committed batches in its own log and the query's
    checkpoint records consumed files, so a restart emits no alert twice. Order
    ids are unique in the order export, so each order alerts once.
    """
    alerts = late_alerts(stream_table(spark, source_dir, "shop_orders", files_per_batch))
    return _append_alerts(spark, stream_home(spark, "late_delivery_alerts", source_dir), alerts)


def _append_alerts(spark: SparkSession, home: str, alerts: DataFrame) -> DataFrame:
    """Append a stream's rows to its Parquet sink until the sources are drained; returns all rows so far."""
    sink = f"{home}/alerts"
    query = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not _FileSystem(spark, home).exists(f"{sink}/_spark_metadata"):
        return spark.createDataFrame([], alerts.schema)
    return spark.read.schema(alerts.schema).parquet(sink)


def late_handovers(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One alert per item that its seller handed to the carrier after the shipping deadline.

    Works on streams: the join keeps items and orders until the other side comes,
    however late, and an item that arrives twice alerts once. Rows that can never
    alert are left out first, as everything else stays in the state.
    """
    handed = orders.select("order_id", parse_time("order_delivered_carrier_date").alias("handed_over_ts")).where("handed_over_ts IS NOT NULL")
    due = items.select("order_id", "order_item_id", "seller_id", parse_time("shipping_limit_date").alias("shipping_limit_ts"))
    return (
        due.where("shipping_limit_ts IS NOT NULL")
        .join(handed, "order_id")
        .where("handed_over_ts > shipping_limit_ts")
        .dropDuplicates(["order_id", "order_item_id"])
        .select("order_id", "order_item_id", "seller_id", "shipping_limit_ts", "handed_over_ts", elapsed_days("shipping_limit_ts", "handed_over_ts").alias("late_days"))
    )


def streaming_late_handover_alerts(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Job: append an alert per item handed over late, from the order and item streams; returns all alerts so far.

    An item may come long before or after its order, so there is no watermark and
    the join's state grows with both streams. On large streams keep it on disk:
    ``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB provider.
    """
    orders, items = (stream_table(spark, source_dir, name, files_per_batch) for name in ("shop_orders", "order_items"))
    return _append_alerts(spark, stream_home(spark, "late_handover_alerts", source_dir), late_handovers(orders, items))
