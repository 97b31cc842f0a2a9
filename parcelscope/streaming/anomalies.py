"""Streaming detection of unusual transit delays at mid distances (carrier incidents).

A baseline is taken once from history: the transit distribution of delivered
orders whose farthest item travels 300-900 km, summarised by sketch quantiles
(``percentile_approx``), giving an outer-fence threshold ``q3 + 3 * IQR`` and
the share of orders normally above it. The order stream is then joined to
each order's distance (a static table), and every arrival week of mid-distance
deliveries is aggregated with event-time windows: orders, orders above the
threshold, their share and mean transit. A week is an incident when at least
``min_flagged`` orders exceed the threshold and their share is at least
``factor`` times the baseline share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import elapsed_days, parse_time
from parcelscope.plans.marts import item_rollup, order_items_geo
from parcelscope.sources import Sources, TableStore, checkpoint_dir
from parcelscope.streaming.counters import upsert_by_key
from parcelscope.streaming.sources import stream_home, stream_table

MID_LOW_KM, MID_HIGH_KM = 300.0, 900.0
WINDOWS_TABLE = "delay_anomaly_windows"


def delivered_transit(orders: DataFrame) -> DataFrame:
    """Delivered orders with arrival time and transit days (carrier hand-over to arrival)."""
    arrived = parse_time("order_delivered_customer_date")
    carrier = parse_time("order_delivered_carrier_date")
    return orders.where(F.col("order_status") == "delivered").select(
        "order_id", arrived.alias("arrived_ts"), elapsed_days(carrier, arrived).alias("transit")
    ).where(F.col("arrived_ts").isNotNull() & F.col("transit").isNotNull())


def mid_distance(transit: DataFrame, distances: DataFrame) -> DataFrame:
    d = F.col("distance_km")
    return transit.join(distances, "order_id").where((d >= MID_LOW_KM) & (d <= MID_HIGH_KM))


def baseline(history: DataFrame) -> dict[str, float]:
    """Threshold and normal exceedance share of mid-distance transit, from sketch quantiles."""
    q = history.agg(F.percentile_approx("transit", [0.25, 0.75], 10000).alias("q")).first()["q"]
    if not q:
        return {"threshold": float("inf"), "share": 0.0}
    threshold = q[1] + 3.0 * (q[1] - q[0])
    share = history.agg(F.avg(F.when(F.col("transit") > threshold, 1.0).otherwise(0.0))).first()[0] or 0.0
    return {"threshold": float(threshold), "share": float(share)}


def weekly_windows(mid: DataFrame, threshold: float) -> DataFrame:
    """Per arrival week: orders, orders over the threshold, their share and mean transit.

    There is no watermark: the state is one row per week, so it stays small and
    an order counts however late its row arrives.
    """
    return (
        mid.withColumn("arrived_ts", F.col("arrived_ts").cast("timestamp"))
        .groupBy(F.window("arrived_ts", "7 days").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("mid_orders"),
            F.count_if(F.col("transit") > threshold).alias("flagged_orders"),
            F.avg("transit").alias("mean_transit"),
        )
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "mid_orders",
            "flagged_orders",
            (F.col("flagged_orders") / F.col("mid_orders")).alias("flagged_share"),
            "mean_transit",
        )
    )


def delay_anomaly_detection(
    spark: SparkSession, source_dir: str, factor: float = 3.0, min_flagged: int = 2,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Job: stream orders, flag weeks with unusual mid-distance transit; returns the weekly table."""
    static = Sources(spark, source_dir)
    # Each micro-batch joins to this table: materialise it once instead of re-running its joins per batch.
    checkpoint_dir(spark)
    distances = item_rollup(order_items_geo(static)).select("order_id", "distance_km").checkpoint(eager=True)
    base = baseline(mid_distance(delivered_transit(static.orders), distances))
    home = stream_home(spark, "delay_anomalies", source_dir)
    store = TableStore(spark, f"{home}/tables")
    stream = mid_distance(delivered_transit(stream_table(spark, source_dir, "shop_orders", files_per_batch)), distances)
    windows = weekly_windows(stream, base["threshold"])

    def apply(batch: DataFrame, _epoch: int) -> None:
        upsert_by_key(store, WINDOWS_TABLE, batch, ["window_start"])

    query = (
        windows.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not store.exists(WINDOWS_TABLE):
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, window_end timestamp_ntz, mid_orders bigint, flagged_orders bigint, "
            "flagged_share double, mean_transit double, threshold_days double, is_incident boolean"
        )
    result = store.read(WINDOWS_TABLE)
    return result.withColumn("threshold_days", F.lit(base["threshold"])).withColumn(
        "is_incident",
        (F.col("flagged_orders") >= min_flagged) & (F.col("flagged_share") >= factor * base["share"]),
    )
