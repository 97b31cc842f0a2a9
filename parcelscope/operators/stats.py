"""Distribution statistics computed as Spark jobs.

Exact quantiles avoid holding any group in memory: rows are placed in one
global order (see :mod:`parcelscope.operators.ranking`), each group's start
and size come from an aggregation, and the few rows sitting at the wanted
positions are fetched with an equi-join on the position. A group holding a
third of all rows is therefore spread over many partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.ranking import POSITION, TOTAL, global_positions
from parcelscope.sources.tables import checkpoint_dir

# exp(-z*z/2) underflows to exactly 0.0 in double precision beyond |z| = 38.6,
# so kernel terms farther than this many bandwidths add nothing to a density.
KERNEL_REACH = 39.0
SQRT_2PI = math.sqrt(2.0 * math.pi)


def place_values(df: DataFrame, value: str, groups: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Non-null values in one global order by (groups, value, keys), checkpointed, with ``_pos``.

    Later passes (quantile picks, whiskers, counts) read this materialised frame,
    so the input is not recomputed.
    """
    rows = df.where(F.col(value).isNotNull()).select(*groups, value, *keys)
    order = [F.col(g) for g in groups] + [F.col(value)] + [F.col(k) for k in keys]
    return global_positions(rows, order).drop(TOTAL)


def quantiles_of_placed(placed: DataFrame, value: str, groups: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles per group from a :func:`place_values` frame."""
    spans = placed.groupBy(*groups).agg(
        (F.min(POSITION) - 1).alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    wanted = (
        spans.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_at", (F.col("_n") - 1) * F.col("p"))
        .withColumn("_lo", F.floor("_at"))
        .withColumn("_frac", F.col("_at") - F.col("_lo"))
        .withColumn("_hi", F.ceil("_at"))
        .withColumn("_edge", F.explode(F.array(F.lit("lo"), F.lit("hi"))))
        .withColumn(
            POSITION,
            F.col("_start") + 1 + F.when(F.col("_edge") == "lo", F.col("_lo")).otherwise(F.col("_hi")),
        )
    )
    hits = wanted.join(placed.select(POSITION, value), on=POSITION, how="inner")
    return (
        hits.groupBy(*groups, "p")
        .agg(
            F.max(F.when(F.col("_edge") == "lo", F.col(value))).alias("_vlo"),
            F.max(F.when(F.col("_edge") == "hi", F.col(value))).alias("_vhi"),
            F.max("_frac").alias("_frac"),
        )
        .select(
            *groups,
            "p",
            (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("q"),
        )
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    groups: Sequence[str],
    probs: Sequence[float],
    keys: Sequence[str],
) -> DataFrame:
    """Linear-interpolation quantiles per group: position ``(n-1)p`` of the sorted non-null values.

    Returns ``groups..., p, q`` for every group with at least one value. ``keys``
    make rows unique (they only order ties, which have equal values).
    """
    return quantiles_of_placed(place_values(df, value, groups, keys), value, groups, probs)


def quantile_columns(quantiles: DataFrame, groups: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Pivot ``exact_quantiles`` output to one column per probability."""
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(n) for p, n in names.items()]
    if groups:
        return quantiles.groupBy(*groups).agg(*aggs)
    return quantiles.agg(*aggs)


def box_stats(df: DataFrame, value: str, groups: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Box-plot numbers per group: n, q1, median, q3, whiskers at 1.5 IQR, outlier count.

    Whiskers are the most extreme values inside the fences; values outside the
    whiskers are exactly those outside the fences, so one pass gives both.
    ``groups`` must not be empty (use a constant label column for one group);
    the per-group quartiles are broadcast, so groups are a small set such as
    cohorts, bins or state codes.
    """
    placed = place_values(df, value, groups, keys)
    quart = quantile_columns(
        quantiles_of_placed(placed, value, groups, [0.25, 0.5, 0.75]),
        groups,
        {0.25: "q1", 0.5: "median", 0.75: "q3"},
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = quart.withColumn("_lo_fence", F.col("q1") - 1.5 * F.col("iqr")).withColumn(
        "_hi_fence", F.col("q3") + 1.5 * F.col("iqr")
    )
    v = F.col(value)
    # One row per group (cohorts, bins or state codes): broadcast, so a group holding
    # most rows is not sent to one task by a shuffle join on the group key.
    out = placed.select(*groups, value).join(F.broadcast(fenced), on=list(groups), how="inner").groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("whisker_hi"),
        F.count_if((v < F.col("_lo_fence")) | (v > F.col("_hi_fence"))).alias("outliers"),
    )
    return out.select(*groups, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation aggregate; null for fewer than 2 pairs or a constant side.

    Callers drop pairs with a null first. ``corr`` itself raises on a constant column
    under ANSI mode, so the ratio is written out with ``try_divide``.
    """
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def left_closed_histogram(df: DataFrame, value: str, width: int, groups: Sequence[str]) -> DataFrame:
    """Histogram from 0 with ``[lo, lo+width)`` bins, the last bin closed, empty bins kept.

    The top edge is the smallest multiple of ``width`` >= the group's maximum. A group
    whose maximum is 0 or missing has no bins. ``groups`` must not be empty.
    Returns ``groups..., bin_lo, bin_hi, lines``.
    """
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(*groups, value)
    tops = rows.groupBy(*groups).agg(F.max(value).alias("_max")).withColumn(
        "_nbins", F.ceil(F.col("_max") / F.lit(float(width))).cast("int")
    )
    tops = tops.where(F.col("_nbins") > 0)
    # One row per group: broadcast instead of shuffling rows by a few group keys.
    binned = rows.join(F.broadcast(tops), on=list(groups), how="inner").withColumn(
        "_bin", F.least(F.floor(v / F.lit(float(width))).cast("int"), F.col("_nbins") - 1)
    ).where(v >= 0)
    counts = binned.groupBy(*groups, "_bin").agg(F.count(F.lit(1)).alias("lines"))
    dense = tops.select(*groups, F.explode(F.sequence(F.lit(0), F.col("_nbins") - 1)).alias("_bin"))
    return (
        dense.join(counts, on=[*groups, "_bin"], how="left")
        .select(
            *groups,
            (F.col("_bin") * width).cast("int").alias("bin_lo"),
            ((F.col("_bin") + 1) * width).cast("int").alias("bin_hi"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        )
    )


def right_closed_counts(df: DataFrame, value: str, width: int, groups: Sequence[str]) -> DataFrame:
    """Counts in ``(lo, lo+width]`` bins from 0 up to the group's maximum, empty bins kept.

    0 and null fall in no bin. Returns ``groups..., bin_lo, bin_hi, lines``.
    """
    v = F.col(value)
    rows = df.where(v > 0).select(*groups, value)
    binned = rows.withColumn("_bin", (F.ceil(v / F.lit(float(width))) - 1).cast("int"))
    counts = binned.groupBy(*groups, "_bin").agg(F.count(F.lit(1)).alias("lines"))
    tops = df.where(v.isNotNull()).groupBy(*groups).agg(
        F.ceil(F.max(value) / F.lit(float(width))).cast("int").alias("_nbins")
    ).where(F.col("_nbins") > 0)
    dense = tops.select(*groups, F.explode(F.sequence(F.lit(0), F.col("_nbins") - 1)).alias("_bin"))
    return dense.join(counts, on=[*groups, "_bin"], how="left").select(
        *groups,
        (F.col("_bin") * width).cast("int").alias("bin_lo"),
        ((F.col("_bin") + 1) * width).cast("int").alias("bin_hi"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
    )


def gaussian_kde(
    df: DataFrame, value: str, curve: str, grid: int = 200, cut: float = 3.0
) -> DataFrame:
    """Gaussian kernel density per curve with Scott's bandwidth ``h = s * n^(-1/5)``.

    The grid has ``grid`` points evenly from ``min - cut*h`` to ``max + cut*h``.
    Values are first reduced to (value, count); each distinct value then adds its
    kernel only to grid points within 39 bandwidths, beyond which the term is
    exactly 0 in double precision, and partial aggregation sums the terms.
    Curves with fewer than 2 values or no spread get no rows. The per-curve
    statistics are broadcast (one row per curve), so callers pass a small set
    of curve labels.
    Returns ``curve, point, x, density, _n``.
    """
    v = F.col(value)
    # The input is evaluated once: reduced to (curve, value, count) and materialised.
    checkpoint_dir(df.sparkSession)
    distinct = (
        df.where(v.isNotNull())
        .groupBy(curve, value)
        .agg(F.count(F.lit(1)).alias("_c"))
        .checkpoint(eager=True)
    )
    sums = distinct.groupBy(curve).agg(
        F.sum("_c").alias("_n"),
        (F.sum(F.col("_c") * v) / F.sum("_c")).alias("_mean"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    # Two-pass sample variance around the exact mean (one row per curve is broadcast back).
    spread = distinct.join(F.broadcast(sums.select(curve, "_mean")), on=curve).groupBy(curve).agg(
        F.sum(F.col("_c") * F.pow(v - F.col("_mean"), 2)).alias("_ss")
    )
    stats = (
        sums.join(spread, on=curve)
        .withColumn("_s", F.sqrt(F.try_divide(F.col("_ss"), (F.col("_n") - 1).cast("double"))))
        .where((F.col("_n") >= 2) & (F.col("_min") < F.col("_max")))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .withColumn("_lo", F.col("_min") - cut * F.col("_h"))
        .withColumn("_step", (F.col("_max") + cut * F.col("_h") - F.col("_lo")) / F.lit(float(grid - 1)))
    )
    # One row per curve: broadcast, since a shuffle join on a handful of curve keys would skew.
    near = distinct.join(F.broadcast(stats), on=curve, how="inner")
    first = F.greatest(F.lit(0), F.ceil((v - KERNEL_REACH * F.col("_h") - F.col("_lo")) / F.col("_step")).cast("int"))
    last = F.least(
        F.lit(grid - 1), F.floor((v + KERNEL_REACH * F.col("_h") - F.col("_lo")) / F.col("_step")).cast("int")
    )
    spread = near.where(first <= last).withColumn("point", F.explode(F.sequence(first, last)))
    g = F.col("_lo") + F.col("point") * F.col("_step")
    z = (g - v) / F.col("_h")
    terms = spread.groupBy(curve, "point").agg(F.sum(F.col("_c") * F.exp(-z * z / 2.0)).alias("_k"))
    points = stats.select(
        curve, "_n", "_h", "_lo", "_step", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point")
    )
    return points.join(terms, on=[curve, "point"], how="left").select(
        curve,
        F.col("point").cast("int").alias("point"),
        (F.col("_lo") + F.col("point") * F.col("_step")).alias("x"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("_n") * F.col("_h") * F.lit(SQRT_2PI))).alias("density"),
        "_n",
    )
