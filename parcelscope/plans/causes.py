"""What lies behind slow deliveries and low reviews: regression of the score, unusual factor values, seller shares.

Each question first reduces the lines or orders to a small table of counts and
sums, keeps it, and takes the overall figures from there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.relational import pick_first
from parcelscope.plans.analysis import order_view, slow
from parcelscope.sources import checkpoint_dir

DRIVERS = ("approval", "preprocessing", "transit", "delay", "is_late", "distance_km", "order_value")
DRIVERS_SCHEMA = "driver string, orders bigint, coefficient double, std_coefficient double, rank int"

#: Smallest eigenvalue of the drivers' correlations, as a share of the largest, at which they count as independent.
INDEPENDENT = 1e-10

MID_KM = (300.0, 900.0)


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def driver_rows(lines: DataFrame) -> DataFrame:
    """One row per reviewed order with its score and the seven drivers; the distance is that of its first item."""
    first = pick_first(lines, ["order_id"], [("order_item_id", True)], ["distance_km"])
    view = order_view(lines).join(first, "order_id")
    view = view.where(F.col("review_score").isNotNull() & F.col("delay").isNotNull() & F.col("distance_km").isNotNull())
    approval = F.col("deliver") - F.col("preprocessing") - F.col("transit")
    return view.withColumn("approval", approval).select("review_score", *(F.col(d).cast("double").alias(d) for d in DRIVERS))


def least_squares(rows: DataFrame, target: str, drivers: tuple[str, ...]) -> tuple[int, np.ndarray | None, np.ndarray | None]:
    """Rows, coefficients and standardised coefficients of a linear fit with intercept; none without a unique solution.

    Spark adds up means first and then products of differences from them, so that
    large values cost no precision. What reaches one machine is a matrix with a
    row for each column.
    """
    names = [*drivers, target]
    rows = _kept(rows.select(*names))
    sums = rows.agg(F.count(F.lit(1)), *(F.avg(c) for c in names), *(F.min(c) for c in names), *(F.max(c) for c in names)).first()
    n, k = sums[0], len(names)
    means, lows, highs = sums[1 : k + 1], sums[k + 1 : 2 * k + 1], sums[2 * k + 1 :]
    if n <= len(drivers) + 1 or any(low == high for low, high in zip(lows, highs)):
        return n, None, None
    apart = [F.col(c) - F.lit(m) for c, m in zip(names, means)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    products = rows.agg(*(F.sum(apart[i] * apart[j]) for i, j in pairs)).first()
    matrix = np.zeros((k, k))
    for (i, j), value in zip(pairs, products):
        matrix[i, j] = matrix[j, i] = value
    spread = np.sqrt(np.diag(matrix))
    related = matrix / np.outer(spread, spread)
    sizes = np.linalg.eigvalsh(related[:-1, :-1])
    if sizes[0] <= INDEPENDENT * sizes[-1]:
        return n, None, None
    standard = np.linalg.solve(related[:-1, :-1], related[:-1, -1])
    return n, standard * spread[-1] / spread[:-1], standard


def review_score_drivers(lines: DataFrame) -> DataFrame:
    """How much each driver moves the review score when the others stay the same.

    ``coefficient`` is in stars per day, kilometre or unit of money;
    ``std_coefficient`` compares drivers, in standard deviations of the score for
    one of the driver. Without a unique fit the figures are missing.
    """
    n, plain, standard = least_squares(driver_rows(lines), "review_score", DRIVERS)
    if plain is None:
        found = [(d, n, None, None, None) for d in DRIVERS]
    else:
        order = sorted(range(len(DRIVERS)), key=lambda i: (-abs(standard[i]), DRIVERS[i]))
        found = [(DRIVERS[i], n, float(plain[i]), float(standard[i]), rank + 1) for rank, i in enumerate(order)]
    return lines.sparkSession.createDataFrame(found, DRIVERS_SCHEMA)


def mid_distance_delay_causes(lines: DataFrame) -> DataFrame:
    """Sellers, categories, lanes and hand-over days with their slow rows at mid distance, against what chance would give.

    ``lines`` also carry ``order_delivered_carrier_date``. ``excess`` is the slow
    rows beyond the expected ones, and ``z_score`` the same in standard deviations.
    """
    factors = {
        "seller": F.col("seller_id"),
        "category": F.col("category"),
        "lane": F.concat("seller_state", F.lit(">"), "customer_state"),
        "handover_date": F.date_format("order_delivered_carrier_date", "yyyy-MM-dd"),
    }
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("factor"), value.alias("value")) for name, value in factors.items())))
    mid = lines.where(F.col("distance_km").between(*MID_KM)).select(slow(lines).alias("slow"), values.alias("v"))
    counts = _kept(mid.groupBy("v.factor", "v.value").agg(F.count(F.lit(1)).alias("lines"), F.count_if("slow").alias("slow_lines")))
    total = counts.where("factor = 'seller'").agg(F.sum("lines").alias("lines"), F.sum("slow_lines").alias("slow_lines")).first()
    p = (total["slow_lines"] or 0) / (total["lines"] or 1)
    excess = F.col("slow_lines") - F.col("lines") * F.lit(p)
    return counts.withColumns({"excess": excess, "z_score": F.try_divide(excess, F.sqrt(F.col("lines") * F.lit(p * (1 - p))))})


def seller_hub_share(lines: DataFrame) -> DataFrame:
    """Each seller's share of item rows and of slow ones, and mean delivery days with it and without it."""
    sellers = _kept(
        lines.groupBy("seller_id").agg(
            F.min("seller_state").alias("seller_state"), F.count(F.lit(1)).alias("lines"), F.count_if(slow(lines)).alias("slow_lines"), F.sum("deliver").alias("days")
        )
    )
    total = sellers.agg(F.sum("lines").alias("lines"), F.sum("slow_lines").alias("slow_lines"), F.sum("days").alias("days")).first()
    rows, slow_rows, days = (F.lit(total[c] or 0) for c in ("lines", "slow_lines", "days"))
    return sellers.select(
        "seller_id",
        "seller_state",
        "lines",
        (F.col("lines") * 100.0 / rows).alias("line_pct"),
        "slow_lines",
        F.try_divide(F.col("slow_lines") * 100.0, slow_rows).alias("slow_pct"),
        (F.col("days") / F.col("lines")).alias("avg_deliver"),
        F.try_divide(days - F.col("days"), rows - F.col("lines")).alias("others_avg_deliver"),
    )
