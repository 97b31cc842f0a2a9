"""Delivery promises that a lane's earlier arrivals would have kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import calendar_days, parse_time, year_month
from parcelscope.sources import checkpoint_dir

#: A promise should be kept for this share of orders, in tenths.
KEPT_TENTHS = 9

LANE = ["seller_state", "customer_state"]


def lane_delivery_promises(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month and lane, the number of days within which nine in ten earlier orders arrived, and how it would have done.

    Only orders that had arrived before the month count, so later purchases never
    change its suggestion. The orders are reduced once, to a count per lane,
    month of purchase, month of arrival and number of days. Quantiles come from
    running counts over days, so no lane's orders are sorted.
    """
    arrived = parse_time("order_delivered_customer_date")
    times = orders.select("order_id", arrived.alias("_arrived"), parse_time("order_estimated_delivery_date").alias("_estimate"))
    rows = (
        fact.where((F.col("order_status") == "delivered") & F.col("seller_state").isNotNull())
        .select("order_id", "order_ym", "order_purchase_ts", *LANE)
        .join(times.where("_arrived IS NOT NULL AND _estimate IS NOT NULL"), "order_id")
        .select(
            "order_ym", *LANE, year_month("_arrived").alias("arrived_ym"),
            calendar_days("_arrived", "order_purchase_ts").alias("taken"), calendar_days("_estimate", "order_purchase_ts").alias("promised"),
        )
    )
    checkpoint_dir(fact.sparkSession)
    counts = rows.groupBy("order_ym", *LANE, "arrived_ym", "taken").agg(
        F.count(F.lit(1)).alias("n"), F.sum("promised").alias("promised"), F.count_if(F.col("taken") > F.col("promised")).alias("late")
    ).checkpoint(eager=True)

    arrivals = counts.groupBy(*LANE, "arrived_ym", "taken").agg(F.sum("n").alias("n"))
    earlier = counts.select("order_ym", *LANE).distinct().join(arrivals, LANE).where("arrived_ym < order_ym")
    per_day = earlier.groupBy("order_ym", *LANE, "taken").agg(F.sum("n").alias("n"))
    lane_month = Window.partitionBy("order_ym", *LANE)  # one row per number of days
    reached = per_day.withColumns({"_within": F.sum("n").over(lane_month.orderBy("taken")), "_all": F.sum("n").over(lane_month)})
    enough = F.when(10 * F.col("_within") >= KEPT_TENTHS * F.col("_all"), F.col("taken"))
    suggested = reached.groupBy("order_ym", *LANE).agg(F.sum("n").alias("history_orders"), F.min(enough).alias("suggested_days"))

    over = F.sum(F.when(F.col("taken") > F.col("suggested_days"), F.col("n")).otherwise(0))
    return (
        counts.join(suggested, ["order_ym", *LANE], "left")
        .groupBy("order_ym", *LANE, F.coalesce("history_orders", F.lit(0).cast("long")).alias("history_orders"), "suggested_days")
        .agg(
            F.sum("n").alias("orders"),
            (F.sum("promised") / F.sum("n")).alias("avg_promised"),
            F.sum("late").alias("late_orders"),
            F.when(F.col("suggested_days").isNotNull(), over).alias("late_if_suggested"),
        )
    )
