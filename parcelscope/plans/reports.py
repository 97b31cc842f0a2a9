"""Business reports over the marts, the order view and the payments.

These turn the dashboard calculations into tables: shares and ratios by review
score, the stage split of the delivery gap, RFM segment profiles, repurchase
rates, monthly trends, category and region breakdowns, payment roll-ups and
risk flags.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import calendar_days, money, year_month
from parcelscope.plans.marts import WINDOW_END, WINDOW_START
from parcelscope.sources import TIME_COLUMNS, with_parsed_times


def cancel_loss_share(review_mart: DataFrame) -> DataFrame:
    """Each review score's percentage of all cancelled value (five-row mart, one scalar total)."""
    total = review_mart.agg(F.sum(money("canceled_value"))).scalar()
    return review_mart.select(
        "review_score",
        "canceled_value",
        F.when(total != 0, F.try_divide(money("canceled_value").cast("double") * 100.0, total.cast("double")))
        .alias("share_pct"),
    )


def _base_row(df: DataFrame, key: str, base, cols: list[str]) -> dict[str, F.Column]:
    """Scalar subqueries reading ``cols`` from the row where ``key == base``."""
    row = df.where(F.col(key) == base)
    return {c: row.agg(F.max(c)).scalar() for c in cols}


def cancel_rate_ratio(fact: DataFrame, base_score: int = 5) -> DataFrame:
    """Cancellation rate and delivery time per score, unrounded, and as multiples of the base score's."""
    per = (
        fact.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(
            (F.sum("is_canceled") / F.count(F.lit(1))).alias("cancel_rate"),
            F.avg(
                F.when((F.col("is_canceled") == 0) & (F.col("transit_day") > 0), F.col("delivery_days"))
            ).alias("avg_delivery"),
        )
    )
    base = _base_row(per, "review_score", base_score, ["cancel_rate", "avg_delivery"])

    def ratio(c: str) -> F.Column:
        return F.when(base[c] != 0, F.try_divide(F.col(c), base[c]))

    return per.select(
        "review_score",
        "cancel_rate",
        ratio("cancel_rate").alias("rate_ratio"),
        "avg_delivery",
        ratio("avg_delivery").alias("delivery_ratio"),
    )


STAGES = ("preprocessing_day", "transit_day", "delivery_days")


def stage_gap_decomposition(fact: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Mean stage times at a low and a high score, their gap and each stage's share of the total gap."""
    done = fact.where((F.col("is_canceled") == 0) & (F.col("transit_day") > 0))
    means = done.agg(
        *[
            F.avg(F.when(F.col("review_score") == score, F.col(stage))).alias(f"{stage}__{tag}")
            for stage in STAGES
            for score, tag in ((low, "low"), (high, "high"))
        ]
    )
    rows = means.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(stage).alias("stage"),
                        F.col(f"{stage}__low").alias("mean_low"),
                        F.col(f"{stage}__high").alias("mean_high"),
                        (F.col(f"{stage}__low") - F.col(f"{stage}__high")).alias("gap"),
                        (F.col("delivery_days__low") - F.col("delivery_days__high")).alias("_total"),
                    )
                    for stage in STAGES
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows.select(
        "stage",
        "mean_low",
        "mean_high",
        "gap",
        F.when(F.col("_total") != 0, F.try_divide(F.col("gap") * 100.0, F.col("_total"))).alias("share_pct"),
    )


def rfm_segment_profile(rfm: DataFrame) -> DataFrame:
    """Customers, mean review, mean delivery and repeat share per R, F and M score."""
    long = rfm.select(
        "avg_review", "avg_delivery", "is_repeat", "r_score", "f_score", "m_score"
    ).unpivot(["avg_review", "avg_delivery", "is_repeat"], ["r_score", "f_score", "m_score"], "axis", "score")
    return long.where(F.col("score").isNotNull()).groupBy(
        F.substring("axis", 1, 1).alias("axis"), "score"
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("avg_review").alias("avg_review"),
        F.avg("avg_delivery").alias("avg_delivery"),
        (F.avg("is_repeat") * 100.0).alias("repeat_pct"),
    )


def repurchase_by_basis(fact: DataFrame) -> DataFrame:
    """Repeat and single-purchase rates of people: delivered orders with a value, and all orders.

    One grouped pass per person computes both bases' order counts.
    """
    delivered = (F.col("order_status") == "delivered") & F.col("order_value").isNotNull()
    people = fact.groupBy("customer_unique_id").agg(
        F.countDistinct(F.when(delivered, F.col("order_id"))).alias("_d"),
        F.countDistinct("order_id").alias("_a"),
    )
    sums = people.agg(
        F.count_if(F.col("_d") > 0).alias("d_persons"),
        F.count_if(F.col("_d") >= 2).alias("d_repeat"),
        F.count_if(F.col("_a") > 0).alias("a_persons"),
        F.count_if(F.col("_a") >= 2).alias("a_repeat"),
    )
    rows = sums.select(
        F.explode(
            F.array(
                F.struct(F.lit("delivered").alias("basis"), F.col("d_persons").alias("persons"),
                         F.col("d_repeat").alias("repeat_persons")),
                F.struct(F.lit("all").alias("basis"), F.col("a_persons").alias("persons"),
                         F.col("a_repeat").alias("repeat_persons")),
            )
        ).alias("r")
    ).select("r.*")
    pct = F.try_divide(F.col("repeat_persons") * 100.0, F.col("persons"))
    return rows.withColumn("repeat_pct", pct).withColumn("single_pct", 100.0 - F.col("repeat_pct"))


def repurchase_cohorts(fact: DataFrame, end: _dt.datetime = WINDOW_END) -> DataFrame:
    """Share of buyers who come back, by month of their first order, whether it was late, and months since then.

    Over delivered orders with a value, up to the last month before ``end``. Orders
    are first reduced to one row per person and month, so a person has as many
    rows as the window has months at most. Months in which nobody returned stay.
    """
    month = lambda ts: F.year(ts) * 12 + F.month(ts)
    last = end.year * 12 + end.month - 1
    months = last - (WINDOW_START.year * 12 + WINDOW_START.month) + 1
    orders = fact.where((F.col("order_status") == "delivered") & F.col("order_value").isNotNull())
    monthly = orders.groupBy("customer_unique_id", month("order_purchase_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("order_purchase_ts", "order_id", "order_ym", "is_late")).alias("first")
    )
    people = monthly.groupBy("customer_unique_id").agg(F.min("first").alias("first"), F.collect_list(F.struct("month", "n")).alias("months"))
    start = month("first.order_purchase_ts")
    again = F.filter("months", lambda m: (m.month > F.col("start")) | (m.n > 1))
    people = people.withColumn("start", start).withColumn("again", F.transform(again, lambda m: m.month - F.col("start")))
    returned = [F.count_if(F.array_contains("again", F.lit(k))).alias(f"_{k}") for k in range(months)]
    cohorts = people.groupBy(F.col("first.order_ym").alias("cohort_ym"), F.col("first.is_late").alias("first_is_late"), "start").agg(F.count(F.lit(1)).alias("persons"), *returned)
    return (
        cohorts.select("*", F.posexplode(F.array(*(f"_{k}" for k in range(months)))).alias("month_offset", "returned"))
        .where(F.col("start") + F.col("month_offset") <= last)
        .select("cohort_ym", "first_is_late", "month_offset", "persons", "returned", (F.col("returned") * 100.0 / F.col("persons")).alias("returned_pct"))
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of delivery time and review, and the slowest month.

    The monthly mart has one row per month, so ordering it in one window is cheap.
    """
    order = Window.orderBy("order_ym")
    slowest = monthly.where(F.col("avg_delivery").isNotNull()).agg(
        F.min(F.struct(-F.col("avg_delivery"), F.col("order_ym"))).getField("order_ym")
    ).scalar()
    return monthly.select(
        "order_ym",
        "avg_delivery",
        "avg_review",
        (F.col("avg_delivery") - F.lag("avg_delivery").over(order)).alias("delivery_change"),
        (F.col("avg_review") - F.lag("avg_review").over(order)).alias("review_change"),
        F.when(F.col("order_ym") == slowest, 1).otherwise(0).alias("is_slowest"),
    )


def multi_state_customers(fact: DataFrame) -> DataFrame:
    """People seen in more than one buyer state, with their state count and orders."""
    return (
        fact.groupBy("customer_unique_id")
        .agg(F.countDistinct("customer_state").alias("state_cnt"), F.count(F.lit(1)).alias("orders"))
        .where(F.col("state_cnt") > 1)
    )


def high_risk_orders(orders: DataFrame, days: int = 30) -> DataFrame:
    """Orders promised more than ``days`` calendar days after purchase, any status or time."""
    typed = with_parsed_times(orders, TIME_COLUMNS["shop_orders"])
    promised = calendar_days("order_estimated_delivery_date", "order_purchase_timestamp")
    return typed.select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("order_purchase_ts"),
        F.col("order_estimated_delivery_date").alias("estimated_ts"),
        promised.alias("promised_days"),
    ).where(F.col("promised_days") > days)


def _months(spark, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """The months of the window as a tiny frame of ``order_ym``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start.date()), F.date_sub(F.lit(end.date()), 1), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m")
    ).select(year_month("_m").alias("order_ym"))


def window_completeness(
    fact: DataFrame, start: _dt.datetime = WINDOW_START, end: _dt.datetime = WINDOW_END
) -> DataFrame:
    """Orders, deliveries and reviews for every month of the window, zeros for empty months."""
    per = fact.groupBy("order_ym").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered"),
        F.count(F.col("review_score")).alias("reviewed"),
    )
    zero = F.lit(0).cast("long")
    return _months(fact.sparkSession, start, end).join(per, "order_ym", "left").select(
        "order_ym",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("delivered", zero).alias("delivered"),
        F.coalesce("reviewed", zero).alias("reviewed"),
    )


def payment_totals_by_order(payments: DataFrame) -> DataFrame:
    """One row per order: payment rows, exact total, voucher part, most installments, payment types."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum(money("payment_value")).cast("double").alias("payment_value"),
        F.coalesce(
            F.sum(F.when(F.col("payment_type") == "voucher", money("payment_value"))), F.lit(0).cast("decimal(22,2)")
        ).cast("double").alias("voucher_value"),
        F.max("payment_installments").alias("max_installments"),
        F.countDistinct("payment_type").alias("payment_types"),
    )


def payment_value_mismatch(payments: DataFrame, items: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from items plus freight by more than ``tolerance``."""
    paid = payments.groupBy("order_id").agg(F.sum(money("payment_value")).alias("paid"))
    charged = items.groupBy("order_id").agg(F.sum(money("price") + money("freight_value")).alias("charged"))
    zero = F.lit(0).cast("decimal(22,2)")
    both = paid.join(charged, "order_id", "full").select(
        "order_id", F.coalesce("paid", zero).alias("paid"), F.coalesce("charged", zero).alias("charged")
    )
    diff = F.col("paid") - F.col("charged")
    return both.where(F.abs(diff) > tolerance).select(
        "order_id",
        F.col("paid").cast("double").alias("paid"),
        F.col("charged").cast("double").alias("charged"),
        diff.cast("double").alias("diff"),
    )


def _breakdown(view: DataFrame, payments: DataFrame, by: str) -> DataFrame:
    """Orders, value, payments, late rate and review per ``by`` of the order view.

    Payments are rolled up to one row per order first, so the join cannot fan out.
    """
    paid = payments.groupBy("order_id").agg(F.sum(money("payment_value")).alias("_paid"))
    joined = view.join(paid, "order_id", "left")
    return joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(money("order_value")).cast("double").alias("order_value"),
        F.coalesce(F.sum("_paid"), F.lit(0).cast("decimal(22,2)")).cast("double").alias("payment_value"),
        (F.avg("is_late") * 100.0).alias("late_pct"),
        F.avg("review_score").alias("avg_review"),
    )


def category_breakdown(view: DataFrame, payments: DataFrame) -> DataFrame:
    return _breakdown(view, payments, "main_category")


def region_breakdown(view: DataFrame, payments: DataFrame) -> DataFrame:
    return _breakdown(view, payments, "customer_state")
