"""Relational building blocks: roll-ups, picks per key, anti-joins and stacking.

"First row per key" picks are written as aggregations of a struct (``min`` of
``struct(order..., payload...)``) rather than windows: an aggregation combines
partially on the map side, so a key holding a large share of all rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_first(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[tuple[str, bool]],
    payload: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """One row per ``key``: the ``payload`` of the row that sorts first by ``order``.

    ``order`` is a list of ``(column, ascending)``; descending numeric columns are
    negated so one ``min`` over a struct gives the pick. Rows failing ``where`` are
    skipped; keys with no qualifying row get null payloads.
    """
    parts = []
    for i, (c, asc) in enumerate(order):
        expr = F.col(c) if asc else -F.col(c)
        parts.append(expr.alias(f"_o{i}"))
    parts += [F.col(p).alias(p) for p in payload]
    packed = F.struct(*parts)
    if where is not None:
        packed = F.when(where, packed)
    picked = df.groupBy(*key).agg(F.min(packed).alias("_pick"))
    return picked.select(*key, *[F.col(f"_pick.{p}").alias(p) for p in payload])


def top_item_attribute(
    items: DataFrame, key: str, attr: str, price: str = "price", item_no: str = "order_item_id"
) -> DataFrame:
    """Per ``key``, ``attr`` of the dearest row (ties: lowest ``item_no``); null ``attr`` is skipped."""
    return pick_first(
        items, [key], [(price, False), (item_no, True)], [attr], where=F.col(attr).isNotNull()
    )


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` matches no ``parent`` row (a null key never matches).

    An anti-join never multiplies rows, so the parent keys need no de-duplication.
    """
    return child.join(parent.select(key), on=key, how="left_anti")


def distinct_counts_by_key(
    keys: DataFrame, key: str, counts: Mapping[str, tuple[DataFrame, str, str]]
) -> DataFrame:
    """For each row of ``keys``, distinct counts from other tables, 0 when nothing matches.

    ``counts`` maps an output name to ``(table, table_key_column, counted_column)``.
    Each count is a grouped ``count(DISTINCT)``, joined back on the key.
    """
    out = keys
    for name, (table, tkey, counted) in counts.items():
        agg = table.where(F.col(tkey).isNotNull()).groupBy(F.col(tkey).alias(key)).agg(
            F.countDistinct(counted).alias(name)
        )
        out = out.join(agg, on=key, how="left").withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))
    return out


def stack_layers(frames: Mapping[tuple[str, ...], DataFrame], names: Sequence[str]) -> DataFrame:
    """Stack same-shaped frames, tagging each with its labels under ``names``."""
    stacked = None
    for labels, df in frames.items():
        tagged = df.select(*[F.lit(v).alias(n) for n, v in zip(names, labels)], *df.columns)
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    return stacked


def cohorts(df: DataFrame, slow: Column, label: str = "cohort") -> DataFrame:
    """Duplicate slow rows into a second cohort: every row is in ``'all'``, slow rows also in ``'slow'``.

    Written as an ``explode`` of one or two labels, so it is a narrow step with no shuffle.
    """
    labels = F.when(slow, F.array(F.lit("all"), F.lit("slow"))).otherwise(F.array(F.lit("all")))
    return df.withColumn(label, F.explode(labels))


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (planned as a top-k, not a full sort)."""
    return df.orderBy(*_cols(order_by)).limit(n)
