"""Quality checks of the fact and marts, and the report that records them after a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import round_half_up
from parcelscope.operators.relational import orphans


def check_fact_primary_key(fact: DataFrame) -> DataFrame:
    """Rows of the fact against its distinct order ids; equal when the key holds."""
    return fact.agg(F.count(F.lit(1)).alias("rows_cnt"), F.countDistinct("order_id").alias("pk_cnt"))


def multi_item_counts(items: DataFrame) -> DataFrame:
    """Orders with more than one item row, with their row counts."""
    return (
        items.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("item_cnt"))
        .where(F.col("item_cnt") > 1)
    )


def check_multi_item_orders(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` smallest order ids (byte-wise) having more than one item row."""
    return multi_item_counts(items).orderBy("order_id").limit(k)


def check_orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose buyer id matches no buyer record (a null id is an orphan)."""
    return orphans(orders.select("customer_id"), customers, "customer_id").agg(
        F.count(F.lit(1)).alias("orphan_orders")
    )


def check_state_reconciliation(state_mart: DataFrame, fact: DataFrame) -> DataFrame:
    """Sum of per-state buyer counts against distinct buyers of the fact, and the gap.

    Two one-row aggregates combined as scalar subqueries, so no join is needed.
    """
    state_sum = state_mart.agg(F.coalesce(F.sum("customer_cnt"), F.lit(0)).cast("long")).scalar()
    return fact.agg(F.countDistinct("customer_unique_id").alias("fact_cust")).select(
        state_sum.alias("state_sum"), "fact_cust", (state_sum - F.col("fact_cust")).alias("gap")
    )


def check_fact_outliers(fact: DataFrame) -> DataFrame:
    """Fact rows with transit <= 0, with a null purchase time and with a null approval time."""
    return fact.agg(
        F.count_if(F.col("transit_day") <= 0).alias("bad_transit"),
        F.count_if(F.col("order_purchase_ts").isNull()).alias("null_purchase_ts"),
        F.count_if(F.col("approving_time_h").isNull()).alias("null_approval"),
    )


def repeat_rate(rfm: DataFrame) -> DataFrame:
    """Percentage of scored customers who bought more than once, to 2 places."""
    return rfm.agg(round_half_up(F.avg("is_repeat") * 100.0, 2).alias("repeat_rate_pct"))


def quality_report(
    fact: DataFrame, items: DataFrame, orders: DataFrame, customers: DataFrame, state_mart: DataFrame, rfm: DataFrame
) -> DataFrame:
    """All check figures as ``metric, value, passed`` rows (``passed`` null where no rule exists)."""
    pk = check_fact_primary_key(fact)
    rows_cnt, pk_cnt = pk.select("rows_cnt").scalar(), pk.select("pk_cnt").scalar()
    recon = check_state_reconciliation(state_mart, fact)
    outl = check_fact_outliers(fact)
    metrics = [
        ("fact_rows", rows_cnt, rows_cnt == pk_cnt),
        ("fact_distinct_orders", pk_cnt, rows_cnt == pk_cnt),
        ("multi_item_orders", multi_item_counts(items).agg(F.count(F.lit(1))).scalar(), None),
        ("orphan_orders", check_orphan_orders(orders, customers).scalar(), None),
        ("state_sum", recon.select("state_sum").scalar(), None),
        ("fact_customers", recon.select("fact_cust").scalar(), None),
        ("reconciliation_gap", recon.select("gap").scalar(), None),
        ("bad_transit", outl.select("bad_transit").scalar(), None),
        ("null_purchase_ts", outl.select("null_purchase_ts").scalar(), None),
        ("null_approval", outl.select("null_approval").scalar(), None),
        ("repeat_rate_pct", repeat_rate(rfm).scalar(), None),
    ]
    rules = {"orphan_orders": lambda v: v == 0, "reconciliation_gap": lambda v: v >= 0}
    rows = []
    for name, value, passed in metrics:
        if name in rules:
            passed = rules[name](value)
        rows.append(
            F.struct(
                F.lit(name).alias("metric"),
                value.cast("double").alias("value"),
                (passed if passed is not None else F.lit(None)).cast("boolean").alias("passed"),
            )
        )
    return fact.sparkSession.range(1).select(F.explode(F.array(*rows)).alias("m")).select("m.*")
