"""Distributed global ordering: positions, NTILE and average ranks.

Spark plans a window with no ``PARTITION BY`` as a single task holding every
row. These helpers give the same results while keeping the work spread out:

1. range-partition the rows on a total order (the keys must be unique, so a
   heavily repeated value is split across partitions by the tie-breaker);
2. sort within each partition and number the rows locally
   (``monotonically_increasing_id`` minus the partition's base);
3. materialise once with ``checkpoint()`` so the sampled range bounds, and hence
   the numbering, are fixed for every later use;
4. add each partition's offset, a prefix sum over one row per partition,
   broadcast back (its size is the number of partitions, which we choose).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.sources.tables import checkpoint_dir

POSITION = "_pos"
TOTAL = "_total"


def default_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_positions(
    df: DataFrame, order: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """Add ``_pos`` (1-based position in the total order ``order``) and ``_total`` (row count).

    ``order`` must be unique per row: pass the natural key as trailing tie-breakers.
    """
    checkpoint_dir(df.sparkSession)
    n = partitions or default_partitions(df)
    pid = F.spark_partition_id().cast("long")
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", pid)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33) + 1)
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(F.max("_local").alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias(TOTAL),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(POSITION, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def ntile_of(position: Column, total: Column, k: int) -> Column:
    """NTILE(k) tile of a 1-based ``position`` among ``total`` rows.

    The first ``total mod k`` tiles hold one extra row, as SQL's NTILE does.
    """
    q = F.floor(total / k).cast("long")
    m = (total - q * k).cast("long")
    big = m * (q + 1)
    first = F.floor((position - 1) / (q + 1)) + 1
    rest = m + F.floor((position - 1 - big) / F.when(q > 0, q).otherwise(F.lit(1))) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column], k: int, name: str) -> DataFrame:
    """Add column ``name`` = NTILE(k) over the total order ``order`` (unique per row)."""
    ranked = global_positions(df, order)
    return ranked.withColumn(name, ntile_of(F.col(POSITION), F.col(TOTAL), k)).drop(POSITION, TOTAL)


def average_ranks(df: DataFrame, value: str, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = the average 1-based rank of ``value`` (ties share the mean of their ranks).

    ``keys`` make each row unique and only break ties inside the ordering.
    Null values are not ranked (callers drop them first).
    """
    ranked = global_positions(df, [F.col(value), *[F.col(k) for k in keys]])
    per_value = ranked.groupBy(value).agg(((F.min(POSITION) + F.max(POSITION)) / 2.0).alias(name))
    return ranked.drop(POSITION, TOTAL).join(per_value, on=value, how="inner")


def approx_ntile(df: DataFrame, value: Column, keys: Sequence[Column], k: int, name: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate NTILE(k) by the numeric ``value``, at most one tile off and never decreasing with it.

    The ``k - 1`` tile edges are sketch quantiles, merged across partitions, so
    rows between edges need no ordering. Rows whose value is an edge may belong
    to several tiles; only those are ordered, by the unique ``keys``, and take the
    tile of their exact position. Null values come last. ``df`` is read several
    times: pass a materialised table.
    """
    valued = df.withColumn("_value", F.coalesce(value.cast("double"), F.lit(float("inf"))))
    edges = valued.agg(F.percentile_approx("_value", [i / k for i in range(1, k)], accuracy)).first()[0]
    if not edges:
        return df.withColumn(name, F.lit(1))
    v, cuts = F.col("_value"), sorted(set(edges))
    at_edge = v.isin(cuts)
    lowest = sum((F.when(v > e, 1).otherwise(0) for e in edges), F.lit(1))
    highest = sum((F.when(v >= e, 1).otherwise(0) for e in edges), F.lit(1))

    counts = valued.agg(F.count("*"), *(f for c in cuts for f in (F.count_if(v < c), F.count_if(v == c)))).first()
    shift, ordered = F.lit(0), 0
    for i, cut in enumerate(cuts):
        below, equal = counts[1 + 2 * i], counts[2 + 2 * i]
        shift = F.when(v == cut, below - ordered).otherwise(shift)
        ordered += equal
    tied = global_positions(valued.where(at_edge), [v, *keys])
    exact = ntile_of(F.col(POSITION) + shift, F.lit(counts[0]), k)
    columns = [F.col(c) for c in df.columns]
    between = valued.where(~at_edge).select(*columns, lowest.cast("int").alias(name))
    return between.unionByName(tied.select(*columns, F.least(F.greatest(exact, lowest), highest).cast("int").alias(name)))
