"""Shards of bounded size by extendible hashing.

A directory of hash prefixes says which shard a row belongs to. A prefix whose
rows exceed the byte limit is split on one more bit; the others stay as they
are. Only sums of bytes by prefix are needed, never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.workspace import Workspace, sent_if_small

#: Bytes of text in a shard at most.
SHARD_BYTES = 64 << 20
#: Leading bits that come from the key. The rest tell apart rows with equal keys, so that no key is too large for a shard.
KEY_BITS = 40
BITS = 62
#: Bits by which a prefix may grow before the bytes of its rows are summed anew.
BITS_PER_PASS = 8


def _place(key: Column, row: Column) -> Column:
    """62 bits: 40 of the key's hash, then 22 of the row's."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS), BITS - KEY_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row, F.lit(1)), 64 - BITS + KEY_BITS))


def _prefix(place: Column, depth: Column | int) -> Column:
    return F.call_function("shiftrightunsigned", place, (F.lit(BITS) - depth).cast("int"))


def assign_shards(docs: DataFrame, key: str = "doc_id", limit: int = SHARD_BYTES) -> DataFrame:
    """``(key, n_bytes, shard, depth, shard_bytes)`` per row.

    ``shard`` is the hash prefix as a string of ``depth`` bits, so a shard's name
    never changes unless it is split itself. Every shard fits ``limit`` unless it
    holds one row that alone exceeds it. A missing text has no bytes; missing
    keys count as equal keys; repeated rows are spread like others. The empty
    table has no shards.
    """
    work = Workspace(docs.sparkSession, "shards")
    size = F.octet_length(F.coalesce(F.col("text").cast("string"), F.lit("")))
    # The number of a row is not the same each time it is computed; written once, it is.
    rows = docs.select(F.col(key).alias("key"), size.cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row"))
    rows = work.keep(rows.select("key", "n_bytes", _place(F.coalesce(F.col("key").cast("string"), F.lit("")), F.col("row")).alias("place")))

    directory = None
    open_ = rows.select("place", "n_bytes")
    depth = 0
    while True:
        reach = min(BITS, depth + BITS_PER_PASS)
        cells = open_.groupBy(_prefix(F.col("place"), reach).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
        levels = cells.select(F.explode(F.sequence(F.lit(depth), F.lit(reach))).alias("depth"), "cell", "n_bytes", "n_rows")
        up = F.call_function("shiftrightunsigned", F.col("cell"), (F.lit(reach) - F.col("depth")).cast("int"))
        sums = work.keep(levels.groupBy("depth", up.alias("prefix")).agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("n_rows")))
        fits = (F.col("shard_bytes") <= limit) | (F.col("n_rows") == 1) | (F.col("depth") == BITS)
        above = sums.where(~fits).select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        first = sums.where(fits & (F.col("depth") == depth)) if depth == 0 else sums.limit(0)
        done = first.union(sums.where(fits).join(above, ["depth", "prefix"], "left_semi").select(*sums.columns))
        directory = done if directory is None else directory.union(done)
        full = sums.where(~fits & (F.col("depth") == reach)).select("prefix")
        if full.isEmpty():
            break
        open_ = work.keep(open_.withColumn("prefix", _prefix(F.col("place"), reach)).join(full, "prefix", "left_semi").select("place", "n_bytes"))
        depth = reach
    directory = work.keep(directory.select("depth", "prefix", "shard_bytes"))
    depths = [r.depth for r in directory.select("depth").distinct().collect()]
    tried = rows.withColumn("depth", F.explode(F.array(*map(F.lit, depths)).cast("array<int>"))).withColumn("prefix", _prefix(F.col("place"), F.col("depth")))
    found = tried.join(sent_if_small(directory), ["depth", "prefix"])
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), depth)"))
    return found.select(F.col("key").alias(key), "n_bytes", name.alias("shard"), "depth", "shard_bytes")
