import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelscope.operators.ranking import approx_ntile, average_ranks, global_ntile, global_positions
from parcelscope.operators.relational import pick_first, preview
from parcelscope.operators.stats import (
    box_stats,
    exact_quantiles,
    gaussian_kde,
    left_closed_histogram,
    pearson,
    right_closed_counts,
)


@pytest.mark.parametrize("n", [1, 5, 9, 10, 11, 13, 27, 119])
def test_global_ntile_equals_sql_ntile_with_ties(spark, n):
    rng = random.Random(n)
    rows = [(f"id{i:04d}", rng.randint(0, 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, v int")
    ours = global_ntile(df, [F.col("v").desc(), F.col("k")], 10, "tile")
    builtin = df.withColumn("expected", F.ntile(10).over(Window.orderBy(F.col("v").desc(), F.col("k"))))
    joined = ours.join(builtin, ["k", "v"])
    assert joined.count() == n
    assert joined.where(F.col("tile") != F.col("expected")).count() == 0


def test_global_positions_are_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), F.col("id"))
    placed = global_positions(df, [F.col("g"), F.col("id")], partitions=6).toPandas()
    assert sorted(placed["_pos"]) == list(range(1, 5001))
    expected = placed.sort_values(["g", "id"])["_pos"].tolist()
    assert expected == list(range(1, 5001))


def test_approx_ntile_is_exact_when_the_edges_are(spark):
    rows = [(f"id{i:03d}", float(i % 17)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v double")
    ours = approx_ntile(df, F.col("v"), [F.col("k")], 10, "tile")
    builtin = df.withColumn("expected", F.ntile(10).over(Window.orderBy("v", "k")))
    assert ours.join(builtin, ["k", "v"]).where(F.col("tile") != F.col("expected")).count() == 0


def test_approx_ntile_is_close_and_monotone_with_coarse_edges_and_a_frequent_value(spark):
    df = spark.range(20_003).select(F.col("id").alias("k"), F.when(F.col("id") % 3 == 0, 500).otherwise(F.pmod(F.xxhash64("id"), F.lit(1000))).alias("v"))
    ours = approx_ntile(df, F.col("v"), [F.col("k")], 10, "tile", accuracy=200)
    both = ours.join(df.withColumn("exact", F.ntile(10).over(Window.orderBy("v", "k"))), ["k", "v"]).orderBy("v", "k").toPandas()
    assert len(both) == 20_003 and (abs(both.tile - both.exact) <= 1).all()
    assert both.tile.is_monotonic_increasing and set(both.tile) == set(range(1, 11))


def test_approx_ntile_puts_missing_values_last(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0), ("c", 2.0), ("d", None)], "k string, v double")
    assert {r.k: r.tile for r in approx_ntile(df, F.col("v"), [F.col("k")], 2, "tile").collect()} == {"b": 1, "c": 1, "a": 2, "d": 2}
    assert approx_ntile(df.limit(0), F.col("v"), [F.col("k")], 2, "tile").count() == 0


def test_average_ranks_match_pandas(spark):
    x = [1.0, 2.0, 2.0, 3.0, 10.0, 2.0, 7.0, 7.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x)], "id long, x double")
    got = average_ranks(df, "x", ["id"], "r").toPandas().sort_values("id")["r"].tolist()
    assert got == pd.Series(x).rank(method="average").tolist()


def test_pearson_and_spearman_examples(spark):
    pairs = [(0, 1.0, 1.0), (1, 2.0, 3.0), (2, 2.0, 2.0), (3, 3.0, 5.0), (4, 10.0, 4.0)]
    df = spark.createDataFrame(pairs, "id long, x double, y double")
    p = df.agg(pearson(F.col("x"), F.col("y"))).first()[0]
    assert p == pytest.approx(0.520266, abs=1e-6)
    rx = average_ranks(df, "x", ["id"], "rx")
    ry = average_ranks(rx, "y", ["id"], "ry")
    s = ry.agg(pearson(F.col("rx"), F.col("ry"))).first()[0]
    assert s == pytest.approx(0.872082, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(pearson(F.col("x"), F.col("y"))).first()[0] is None


def test_exact_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("hot", 900)):
        for i, v in enumerate(rng.integers(0, 40, size=n)):
            rows.append((g, f"{g}{i:04d}", float(v)))
    rows.append(("c", "null", None))
    df = spark.createDataFrame(rows, "g string, k string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "v", ["g"], probs, ["k"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "k", "v"]).dropna()
    for (g, p), q in got.set_index(["g", "p"])["q"].items():
        assert q == pytest.approx(np.percentile(pdf[pdf.g == g].v, p * 100, method="linear"))
    assert len(got) == 4 * len(probs)


def test_box_stats_example(spark):
    df = spark.createDataFrame([("x", i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "g string, k long, v double")
    r = box_stats(df, "v", ["g"], ["k"]).first()
    assert (r.n, r.q1, r.median, r.q3) == (4, 1.75, 2.5, 4.75)
    assert (r.whisker_lo, r.whisker_hi, r.outliers) == (1.0, 3.0, 1)


def test_histograms_closed_sides(spark):
    df = spark.createDataFrame([("c", 0.0), ("c", 100.0), ("c", 200.0), ("c", None)], "g string, x double")
    left = left_closed_histogram(df, "x", 100, ["g"]).orderBy("bin_lo").collect()
    right = right_closed_counts(df, "x", 100, ["g"]).orderBy("bin_lo").collect()
    assert [(r.bin_lo, r.bin_hi, r.lines) for r in left] == [(0, 100, 1), (100, 200, 2)]
    assert [(r.bin_lo, r.bin_hi, r.lines) for r in right] == [(0, 100, 1), (100, 200, 1)]
    zero = spark.createDataFrame([("z", 0.0)], "g string, x double")
    assert left_closed_histogram(zero, "x", 100, ["g"]).count() == 0


def test_kde_matches_numpy_formula(spark):
    x = [1.0, 2.0, 3.0, 10.0, 2.0]
    df = spark.createDataFrame([("c", v) for v in x] + [("flat", 5.0), ("flat", 5.0), ("one", 1.0)], "curve string, v double")
    got = gaussian_kde(df, "v", "curve", grid=200, cut=3.0).toPandas()
    assert set(got.curve) == {"c"}
    arr = np.array(x)
    n, s = len(arr), arr.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(arr.min() - 3 * h, arr.max() + 3 * h, 200)
    dens = np.exp(-(((grid[:, None] - arr[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = got.sort_values("point")
    assert np.allclose(got.x.to_numpy(), grid)
    assert np.allclose(got.density.to_numpy(), dens, rtol=1e-9, atol=1e-15)


def test_kde_bandwidth_example():
    arr = np.array([1.0, 2.0, 3.0, 10.0])
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    assert h == pytest.approx(3.093943, abs=1e-6)
    d = np.exp(-(((2.0 - arr) / h) ** 2) / 2).sum() / (len(arr) * h * math.sqrt(2 * math.pi))
    assert d == pytest.approx(0.094565, abs=1e-6)


def test_pick_first_orders_and_skips(spark):
    df = spark.createDataFrame(
        [("o", 1, 9.0, None), ("o", 2, 5.0, "B"), ("o", 3, 5.0, "A"), ("p", 1, 1.0, None)],
        "order_id string, item int, price double, state string",
    )
    got = pick_first(df, ["order_id"], [("price", False), ("item", True)], ["state"],
                     where=F.col("state").isNotNull())
    assert {r.order_id: r.state for r in got.collect()} == {"o": "B", "p": None}


def test_preview_is_a_top_k(spark):
    df = spark.range(100).withColumn("k", (F.col("id") * 37) % 100)
    got = preview(df, ["k"], 3)
    assert [r.k for r in got.collect()] == [0, 1, 2]


def test_distinct_counts_by_key_gives_zero_without_match(spark):
    from parcelscope.operators.relational import distinct_counts_by_key

    keys = spark.createDataFrame([("AA",), ("CC",)], "state string")
    buyers = spark.createDataFrame([("AA", "p1"), ("AA", "p1"), ("AA", "p2"), (None, "p3")], "st string, person string")
    got = distinct_counts_by_key(keys, "state", {"buyers": (buyers, "st", "person")})
    assert {r.state: r.buyers for r in got.collect()} == {"AA": 2, "CC": 0}


def test_stack_layers_tags_each_frame(spark):
    from parcelscope.operators.relational import stack_layers

    a = spark.createDataFrame([(1,)], "v int")
    b = spark.createDataFrame([(2,), (3,)], "v int")
    got = stack_layers({("customer", "state"): a, ("seller", "city"): b}, ["role", "level"])
    assert sorted(tuple(r) for r in got.collect()) == [("customer", "state", 1), ("seller", "city", 2), ("seller", "city", 3)]


def test_top_item_attribute_skips_null_and_breaks_ties_by_item(spark):
    from parcelscope.operators.relational import top_item_attribute

    rows = [("o", 1, 9.0, None), ("o", 2, 5.0, "B"), ("o", 3, 5.0, "A"), ("p", 1, 2.0, "C")]
    df = spark.createDataFrame(rows, "order_id string, order_item_id int, price double, seller_state string")
    got = top_item_attribute(df, "order_id", "seller_state")
    assert {r.order_id: r.seller_state for r in got.collect()} == {"o": "B", "p": "C"}


def test_command_line_runner_lists_every_job():
    from parcelscope.__main__ import job_names

    names = job_names()
    assert "refresh_all_marts" in names and "streaming_fact_order" in names and len(names) >= 80
