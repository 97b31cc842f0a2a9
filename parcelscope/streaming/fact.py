"""Streaming upkeep of the order fact from order, item and review streams.

One streaming query reads the three exports as streams (oldest file first),
tags each row with its table and unions them. For every micro-batch:

1. the batch's rows are landed per table under the stream's folder, in a
   folder named by the batch id (a replayed batch overwrites its own folder,
   so landing is idempotent) and split into ``LANDING_BUCKETS`` hash buckets
   of ``order_id``;
2. the order ids touched by the batch are a small frame, and the buckets they
   fall in a short list (at most ``LANDING_BUCKETS`` values);
3. the fact rows of exactly those orders are recomputed with
   :func:`parcelscope.plans.marts.fact_order` over the landed rows of those
   buckets only (partition pruning), restricted to the touched ids, and the
   static buyers, sellers and geolocation;
4. only the month partitions holding those orders are read (pruned by a
   literal month list) and rewritten: their other rows are kept and the
   touched orders' rows replaced. The new months are first written whole to a
   folder of the batch. A batch replayed after a stop in the middle of the
   replacement puts those in place, so no order of a half-replaced month is lost.

Late rows (a second review, an extra item, an order arriving after its items)
simply touch their order again, so nothing is dropped. Progress is in the
query's checkpoint; a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from parcelscope.plans.marts import fact_order
from parcelscope.sources import SCHEMAS, Sources, TableStore, checkpoint_dir
from parcelscope.sources.tables import SUCCESS_MARKER, _FileSystem
from parcelscope.streaming.sources import stream_home, stream_table

STREAMED = ("shop_orders", "order_items", "order_reviews")
LANDING_BUCKETS = 64
FACT_TABLE = "stream_fact_order"
STREAM_FACT_COLUMNS = [
    "order_id",
    "customer_unique_id",
    "order_status",
    "order_ym",
    "transit_day",
    "delivery_days",
    "is_late",
    "is_prolonged",
    "order_value",
    "distance_km",
    "review_score",
]


def order_bucket(buckets: int = LANDING_BUCKETS) -> F.Column:
    """Landing bucket of a row: a hash of its order id."""
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of all rows, each tagged with its table in ``_table``."""
    out = None
    for table, df in streams.items():
        tagged = df.withColumn("_table", F.lit(table))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


class FactUpkeep:
    """Applies micro-batches of raw rows to the landing area and the fact table."""

    def __init__(self, spark: SparkSession, source_dir: str, home: str, buckets: int = LANDING_BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.static = Sources(spark, source_dir)
        self.home = home
        self.store = TableStore(spark, f"{home}/tables")
        self.fs = _FileSystem(spark, home)

    def landed(self, table: str, buckets: list[int]) -> DataFrame:
        path = f"{self.home}/landing/{table}"
        schema = SCHEMAS[table]
        if not self.fs.subfolders(path):
            return self.spark.createDataFrame([], schema)
        # The schema is stated because a table without rows so far has no file to infer it from.
        landed = StructType([*schema.fields, StructField("bucket", IntegerType())])
        return self.spark.read.schema(landed).parquet(path).where(F.col("bucket").isin(buckets)).drop("bucket", "batch")

    def land(self, batch: DataFrame, epoch: int) -> None:
        for table in STREAMED:
            rows = batch.where(F.col("_table") == table).select(*SCHEMAS[table].fieldNames())
            (
                rows.withColumn("bucket", order_bucket(self.buckets))
                .write.mode("overwrite")
                .partitionBy("bucket")
                .parquet(f"{self.home}/landing/{table}/batch={epoch}")
            )

    def apply(self, batch: DataFrame, epoch: int) -> None:
        prepared = f"{self.home}/months/batch={epoch}"
        if self.fs.exists(f"{prepared}/{SUCCESS_MARKER}"):
            self.store.replace_partitions(FACT_TABLE, self.spark.read.parquet(prepared), ["order_ym"])
            return
        self.land(batch, epoch)
        touched = batch.select("order_id").where(F.col("order_id").isNotNull()).distinct()
        # At most LANDING_BUCKETS values.
        buckets = [r.b for r in touched.select(order_bucket(self.buckets).alias("b")).distinct().collect()]
        if not buckets:
            return
        view = Sources(self.spark, self.static.folder)
        for table in ("customers", "sellers", "geolocation"):
            view.override(table, self.static.table(table))
        for table in STREAMED:
            view.override(table, self.landed(table, buckets).join(touched, "order_id", "left_semi"))
        checkpoint_dir(self.spark)
        fresh = fact_order(view).checkpoint(eager=True)
        # One value per purchase month at most.
        months = [r.order_ym for r in fresh.select("order_ym").distinct().collect()]
        if not months:
            return
        if self.store.exists(FACT_TABLE):
            current = self.store.read(FACT_TABLE)
            kept = current.where(F.col("order_ym").isin(months)).join(touched, "order_id", "left_anti")
            content = kept.unionByName(fresh.select(*current.columns))
            content.write.mode("overwrite").parquet(prepared)
            self.store.replace_partitions(FACT_TABLE, self.spark.read.schema(content.schema).parquet(prepared), ["order_ym"])
        else:
            self.store.publish(FACT_TABLE, fresh, partition_by=["order_ym"])

    def fact(self) -> DataFrame:
        if not self.store.exists(FACT_TABLE):
            return fact_order(self.static.override("shop_orders", self.static.orders.limit(0)))
        return self.store.read(FACT_TABLE)


def streaming_fact_order(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, buckets: int = LANDING_BUCKETS
) -> DataFrame:
    """Job: keep the order fact current from the order, item and review streams; returns the fact."""
    home = stream_home(spark, "fact_order", source_dir)
    upkeep = FactUpkeep(spark, source_dir, home, buckets)
    streams = {t: stream_table(spark, source_dir, t, files_per_batch) for t in STREAMED}
    query = (
        tagged_union(streams)
        .writeStream.foreachBatch(upkeep.apply)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return upkeep.fact().select(*STREAM_FACT_COLUMNS)
