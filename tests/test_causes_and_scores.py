"""Regression, saved models, promises and streamed alerts, on small made-up rows and on the test exports."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope import jobs
from parcelscope.plans import causes, cities, marts, promises, scores
from parcelscope.plans.incremental import refresh_fact
from parcelscope.sources import SCHEMAS, Sources, TableStore
from parcelscope.streaming.counters import streaming_late_handover_alerts
from tests.conftest import make_sources


def test_least_squares_matches_numpy(spark):
    rnd = np.random.default_rng(4)
    x = rnd.normal(1e6, 3, (300, 3))
    y = x @ [0.5, -2, 0] + rnd.normal(0, 1, 300)
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, y double")
    n, plain, standard = causes.least_squares(rows, "y", ("a", "b", "c"))
    expected = np.linalg.lstsq(np.column_stack([x - x.mean(0), np.ones(300)]), y, rcond=None)[0][:3]
    assert n == 300 and np.allclose(plain, expected, rtol=1e-6)
    assert np.allclose(standard, expected * x.std(0, ddof=1) / y.std(ddof=1), rtol=1e-6)


@pytest.mark.parametrize("third", ["1.0", "a + 2 * b", "a"])
def test_no_unique_fit(spark, third):
    rows = spark.range(50).select(F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("y")).withColumn("c", F.expr(third))
    assert causes.least_squares(rows, "y", ("a", "b", "c"))[1] is None
    assert causes.least_squares(rows.withColumn("y", F.lit(5.0)), "y", ("a", "b"))[1] is None
    assert causes.least_squares(rows.limit(3), "y", ("a", "b"))[1] is None


def test_drivers_of_the_exports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = causes.driver_rows(jobs._lines(spark, folder)).toPandas()
    x = rows[list(causes.DRIVERS)].to_numpy(float)
    fit = np.linalg.lstsq(np.column_stack([x, np.ones(len(x))]), rows["review_score"].to_numpy(float), rcond=None)[0]
    got = {r.driver: r for r in jobs.review_score_drivers(spark, folder).collect()}
    assert np.allclose([got[d].coefficient for d in causes.DRIVERS], fit[:-1], rtol=1e-6, atol=1e-9)
    assert sorted(r.rank for r in got.values()) == list(range(1, 8)) and {r.orders for r in got.values()} == {len(rows)}


def test_causes_without_slow_rows(spark):
    schema = "seller_id string, category string, seller_state string, customer_state string, order_delivered_carrier_date timestamp_ntz, deliver double, distance_km double"
    lines = spark.createDataFrame([("s", "c", "AB", "CD", None, 3.0, 300.0), ("s", "c", "AB", "CD", None, 40.0, 900.5)], schema)
    rows = causes.mid_distance_delay_causes(lines.withColumn("order_delivered_carrier_date", F.lit("2018-01-02 03:04:05").cast("timestamp_ntz"))).collect()
    assert {(r.factor, r.value) for r in rows} == {("seller", "s"), ("category", "c"), ("lane", "AB>CD"), ("handover_date", "2018-01-02")}
    assert all((r.lines, r.slow_lines, r.excess, r.z_score) == (1, 0, 0.0, None) for r in rows)


def test_later_purchases_leave_earlier_promises(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    fact, orders = jobs._fact(spark, folder), Sources(spark, folder).orders
    everything = {tuple(r)[:5] for r in promises.lane_delivery_promises(fact, orders).where("order_ym < '2018-01'").collect()}
    earlier = {tuple(r)[:5] for r in promises.lane_delivery_promises(fact.where("order_ym < '2018-01'"), orders).collect()}
    assert everything == earlier and len(earlier) > 50


def test_spellings_of_one_city_meet(spark):
    typed = ["São  Paulo ", "SAO PAULO", "são paulo / sp", "são\tpaulo", "Ångström", " / xx", "Łódź"]
    names = spark.createDataFrame([(t,) for t in typed], "t string").select(cities.city_name(F.col("t"))).collect()
    assert [r[0] for r in names] == ["sao paulo"] * 4 + ["angstrom", "", "łodz"]
    s = make_sources(spark, sellers=[("s1", 1, "Sao Paulo", "AA"), ("s2", 1, "São Paulo", "BB")], geolocation=[(1, 2.0, 4.0, "SÃO PAULO", "AA"), (1, 4.0, 8.0, "SÃO PAULO", "AA")])
    rows = {tuple(r) for r in cities.city_dim(s).collect()}
    assert rows == {("AA", "sao paulo", 2, 0, 1, 3.0, 6.0), ("BB", "sao paulo", 1, 0, 1, None, None)}


def changed(sources, later_reviews):
    """The same exports where orders after the window never progressed, or their reviews are all bad."""
    later = F.col("order_purchase_timestamp") >= "2018-07-01"
    orders = sources.orders
    if later_reviews:
        ids = orders.where(later).select("order_id")
        rest = sources.reviews.join(ids, "order_id", "left_anti")
        bad = sources.reviews.join(ids, "order_id", "left_semi").withColumn("review_score", F.lit(1))
        return Sources(sources.spark, sources.folder).override("order_reviews", rest.select(*sources.reviews.columns).union(bad.select(*sources.reviews.columns)))
    stages = {c: F.when(~later, F.col(c)) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}
    return Sources(sources.spark, sources.folder).override("shop_orders", orders.withColumns(stages | {"order_status": F.when(later, "created").otherwise(F.col("order_status"))}))


@pytest.mark.parametrize("score", [scores.late_delivery_scores, scores.low_review_scores])
def test_scores_of_later_orders(spark, data_dir, tmp_path, score):
    sources = Sources(spark, os.path.join(data_dir, "sf0.1"))
    store = TableStore(spark, str(tmp_path))
    late = score is scores.late_delivery_scores
    got = dict(map(tuple, score(sources, store).collect()))
    later = sources.orders.where("order_purchase_timestamp >= '2018-07-01'")
    known = later.where("order_delivered_customer_date > '0'")
    assert len(got) == (later if late else known).count() and all(0 <= p <= 1 for p in got.values())

    label = known.selectExpr("order_id", "int(order_delivered_customer_date > order_estimated_delivery_date)")
    if not late:
        label = sources.reviews.groupBy("order_id").agg((F.max("review_score") <= 2).cast("int"))
    pairs = [(got[o], y) for o, y in label.collect() if o in got]
    bad, good = (np.array([p for p, y in pairs if y == k]) for k in (1, 0))
    assert len(bad) >= 200
    higher = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
    assert higher >= (0.65 if late else 0.57)
    assert not late or abs(np.mean([p for p, _ in pairs]) - len(bad) / len(pairs)) <= 0.03

    models = os.listdir(tmp_path)
    again = dict(map(tuple, score(changed(sources, later_reviews=not late), store).collect()))
    assert again == pytest.approx(got, abs=1e-12)
    assert os.listdir(tmp_path) == models  # the saved model was used again


@pytest.mark.parametrize("order_first", [True, False])
def test_handover_alerts_in_any_order(spark, tmp_path, order_first):
    tables = {
        "shop_orders": [[("o1", "c", "shipped", "2018-01-01 00:00:00", None, "2018-01-05 12:00:00", None, "2018-02-01 00:00:00")],
                        [("o2", "c", "shipped", "2018-01-01 00:00:00", None, "2018-01-03 00:00:00", None, "2018-02-01 00:00:00")]],
        "order_items": [[("o1", 1, "p", "s", "2018-01-05 00:00:00", 1.0, 1.0), ("o1", 2, "p", "s", "2018-01-06 00:00:00", 1.0, 1.0)],
                        [("o2", 1, "p", "s", "2018-01-01 00:00:00", 1.0, 1.0), ("o1", 1, "p", "s", "2018-01-05 00:00:00", 1.0, 1.0), ("o9", 1, "p", "s", "2018-01-01 00:00:00", 1.0, 1.0)]],
    }
    folder, staged = tmp_path / "exports", tmp_path / "staged"
    for name in tables:
        (folder / f"{name}.parquet").mkdir(parents=True)
    names = list(tables) if order_first else list(tables)[::-1]
    found = []
    for name, part in [(n, i) for n in names for i in (0, 1)]:
        spark.createDataFrame(tables[name][part], SCHEMAS[name]).coalesce(1).write.parquet(str(staged / f"{name}{part}"))
        file = next((staged / f"{name}{part}").glob("*.parquet"))
        shutil.copy(file, folder / f"{name}.parquet" / f"part-{part}.parquet")
        found = streaming_late_handover_alerts(spark, str(folder)).collect()  # each call is a restart
    assert sorted((r.order_id, r.order_item_id, r.late_days) for r in found) == [("o1", 1, 0.5), ("o2", 1, 2.0)]


def test_empty_fact_refreshes_to_a_full_one(spark, data_dir, tmp_path):
    store, full = TableStore(spark, str(tmp_path)), Sources(spark, os.path.join(data_dir, "sf0.001"))
    assert refresh_fact(make_sources(spark), store).count() == 0
    refresh_fact(full, store)
    expected = marts.fact_order(full)
    assert store.read("fact_order").count() == expected.count() > 0
    fewer = Sources(spark, full.folder).override("order_reviews", full.reviews.join(expected.where("order_ym = '2018-02'").select("order_id"), "order_id", "left_anti"))
    assert [r.order_ym for r in refresh_fact(fewer, store).collect()] == ["2018-02"]
    columns = expected.columns
    left = store.read("fact_order").select(*columns)
    assert left.where("order_ym = '2018-02' AND review_score IS NOT NULL").count() == 0
    assert left.where("order_ym <> '2018-02'").select("order_id", "review_score").exceptAll(expected.select("order_id", "review_score")).count() == 0
    assert left.count() == expected.count()


def test_empty_partitioned_table_can_be_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", spark.createDataFrame([], "a long, month string, b double"), partition_by=["month"])
    again = store.read("t")
    assert again.count() == 0 and again.dtypes == [("a", "bigint"), ("month", "string"), ("b", "double")]
    store.publish("t", spark.createDataFrame([(1, "m", 2.0)], "a long, month string, b double"), partition_by=["month"])
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "m", 2.0)]
