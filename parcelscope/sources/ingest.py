"""Ingestion of the raw exports into typed tables, with a quarantine for unusable rows.

Each table is read with its declared schema. A row is quarantined when a key
column is null or blank (and, for orders, when the purchase time does not
parse); everything else loads, repeated rows included, with time text parsed
to ``timestamp_ntz`` (bad text becomes null and is counted). Per table, one
aggregation pass counts loaded rows and bad time cells, one write publishes the
typed rows, and quarantine counts come from the (small) quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.functions import parse_time
from parcelscope.sources.readers import Sources
from parcelscope.sources.schemas import KEY_COLUMNS, SCHEMAS, TABLES, TIME_COLUMNS
from parcelscope.sources.tables import TableStore

QUARANTINE = "ingested_quarantine"

STATS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
        T.StructField("bad_time_values", T.LongType()),
    ]
)


def quarantine_reason(table: str) -> F.Column:
    """Why a row of ``table`` cannot load, or null when it can."""
    reason = None
    for key in KEY_COLUMNS[table]:
        c = F.col(key)
        blank = c.isNull()
        if isinstance(SCHEMAS[table][key].dataType, T.StringType):
            blank = blank | (F.trim(c) == "")
        label = F.lit(f"missing {key}")
        reason = F.when(blank, label) if reason is None else reason.when(blank, label)
    if table == "shop_orders":
        bad = parse_time("order_purchase_timestamp").isNull()
        reason = reason.when(bad, F.lit("unparsable order_purchase_timestamp"))
    return reason


def bad_time_count(table: str) -> F.Column:
    """Per row, how many time cells hold non-empty text that is not a valid time."""
    total = F.lit(0)
    for c in TIME_COLUMNS.get(table, ()):
        bad = F.col(c).isNotNull() & (F.col(c) != "") & parse_time(c).isNull()
        total = total + F.when(bad, 1).otherwise(0)
    return total


def tag_rows(raw: DataFrame, table: str) -> DataFrame:
    return raw.withColumn("_reason", quarantine_reason(table)).withColumn("_bad_times", bad_time_count(table))


def loaded_rows(tagged: DataFrame, table: str) -> DataFrame:
    ok = tagged.where(F.col("_reason").isNull())
    typed = ok.withColumns({c: parse_time(c) for c in TIME_COLUMNS.get(table, ())})
    return typed


def quarantined_rows(tagged: DataFrame, table: str) -> DataFrame:
    cols = SCHEMAS[table].fieldNames()
    return tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*cols)).alias("row_json"),
    )


def ingest_tables(sources: Sources, store: TableStore, tables=TABLES) -> list[tuple]:
    """Load every table; return ``(table, read, loaded, quarantined, bad_times)`` per table."""
    stats = []
    bad_parts = []
    for table in tables:
        tagged = tag_rows(sources.table(table), table)
        ok = F.col("_reason").isNull()
        got = tagged.agg(
            F.count_if(ok).alias("rows"),
            F.coalesce(F.sum(F.when(ok, F.col("_bad_times"))), F.lit(0)).cast("long").alias("bad"),
        ).first()
        store.publish(f"ingested_{table}", loaded_rows(tagged, table).drop("_reason", "_bad_times"))
        bad_parts.append(quarantined_rows(tagged, table))
        stats.append([table, int(got["rows"]), int(got["bad"])])
    quarantine = bad_parts[0]
    for part in bad_parts[1:]:
        quarantine = quarantine.unionByName(part)
    published = store.publish(QUARANTINE, quarantine, partition_by=["table_name"])
    # At most one row per table: the quarantine's size per table.
    per_table = published.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {r["table_name"]: r["n"] for r in per_table}
    out = []
    for table, loaded, bad in stats:
        q = int(counts.get(table, 0))
        out.append((table, loaded + q, loaded, q, bad))
    return out


def ingest_raw_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Job: load the nine exports into typed tables and a quarantine; returns per-table counts."""
    rows = ingest_tables(Sources(spark, source_dir, fmt), TableStore(spark))
    return spark.createDataFrame(rows, STATS_SCHEMA)
