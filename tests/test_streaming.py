"""Streaming jobs fed file by file, with rows arriving late and out of order."""

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from parcelscope.plans.marts import fact_order, item_rollup, order_items_geo
from parcelscope.sources import Sources, TableStore
from parcelscope.streaming.anomalies import delay_anomaly_detection, delivered_transit, mid_distance
from parcelscope.streaming.counters import streaming_late_delivery_alerts, streaming_monthly_order_counts, upsert_by_key
from parcelscope.streaming.fact import STREAM_FACT_COLUMNS, FactUpkeep, streaming_fact_order, tagged_union

STREAMED = ("shop_orders", "order_items", "order_reviews")
STATIC = ("customers", "sellers", "geolocation", "products", "category_translation", "order_payments")


@pytest.fixture(scope="module")
def landing(data_dir):
    """Exports split into several files per streamed table; the last file holds a shuffled tail of old rows."""
    src = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for table in STATIC:
        shutil.copy(os.path.join(src, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    for table in STREAMED:
        rows = pq.read_table(os.path.join(src, f"{table}.parquet"))
        n = rows.num_rows
        out = os.path.join(folder, f"{table}.parquet")
        os.makedirs(out)
        late = rows.take(list(range(0, n, 7))[::-1])
        rest = rows.take([i for i in range(n) if i % 7])
        chunk = max(1, rest.num_rows // 3)
        for part, start in enumerate(range(0, rest.num_rows, chunk)):
            pq.write_table(rest.slice(start, chunk), os.path.join(out, f"part-{part:03d}.parquet"))
            os.utime(os.path.join(out, f"part-{part:03d}.parquet"), (1_000_000 + part, 1_000_000 + part))
        pq.write_table(late, os.path.join(out, "part-999.parquet"))
        os.utime(os.path.join(out, "part-999.parquet"), (2_000_000, 2_000_000))
    return folder


def test_streamed_fact_equals_batch_fact_and_survives_restart(spark, landing):
    streamed = streaming_fact_order(spark, landing, files_per_batch=1, buckets=8)
    batch = fact_order(Sources(spark, landing)).select(*STREAM_FACT_COLUMNS)
    assert streamed.count() == batch.count()
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0
    again = streaming_fact_order(spark, landing, files_per_batch=1, buckets=8)
    assert again.exceptAll(batch).count() == 0 and again.count() == batch.count()


def test_monthly_counts_count_each_row_once(spark, landing):
    got = {r.order_ym: (r.orders, r.delivered, r.canceled)
           for r in streaming_monthly_order_counts(spark, landing, files_per_batch=1).collect()}
    orders = Sources(spark, landing).orders_typed
    expected = {}
    for r in orders.where("order_purchase_timestamp IS NOT NULL").collect():
        ym = r.order_purchase_timestamp.strftime("%Y-%m")
        o, d, c = expected.get(ym, (0, 0, 0))
        expected[ym] = (o + 1, d + (r.order_status == "delivered"), c + (r.order_status == "canceled"))
    assert got == expected
    rerun = {r.order_ym: (r.orders, r.delivered, r.canceled)
             for r in streaming_monthly_order_counts(spark, landing, files_per_batch=1).collect()}
    assert rerun == expected


def test_updates_are_computed_in_parallel_and_written_to_one_file(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    for _ in range(2):
        upsert_by_key(store, "counts", spark.range(0, 8, 1, 4).withColumn("task", task("id")), ["id"])
        rows = store.read("counts")
        assert sorted(r.id for r in rows.collect()) == list(range(8))
        assert rows.select("task").distinct().count() == 4
        assert len(rows.inputFiles()) == 1


def test_late_alerts_once_per_order(spark, landing):
    alerts = streaming_late_delivery_alerts(spark, landing, files_per_batch=1)
    orders = Sources(spark, landing).orders_typed
    late = orders.where("order_delivered_customer_date > order_estimated_delivery_date")
    assert alerts.count() == late.count() == alerts.select("order_id").distinct().count()
    again = streaming_late_delivery_alerts(spark, landing, files_per_batch=1)
    assert again.count() == late.count()
    assert all(r.late_days > 0 for r in alerts.collect())


def test_delay_anomalies_cover_every_mid_distance_order(spark, landing):
    weeks = delay_anomaly_detection(spark, landing, files_per_batch=1).collect()
    assert weeks, "expected some weekly windows"
    assert all(0 <= w.flagged_orders <= w.mid_orders for w in weeks)
    starts = [w.window_start for w in weeks]
    assert len(starts) == len(set(starts))
    sources = Sources(spark, landing)
    distances = item_rollup(order_items_geo(sources)).select("order_id", "distance_km")
    assert sum(w.mid_orders for w in weeks) == mid_distance(delivered_transit(sources.orders), distances).count()


def test_streamed_fact_before_the_first_review(spark, landing, tmp_path):
    for name in os.listdir(landing):
        if name != "order_reviews.parquet":
            os.symlink(os.path.join(landing, name), tmp_path / name)
    reviews = Sources(spark, landing).table("order_reviews").limit(0)
    reviews.write.parquet(str(tmp_path / "order_reviews.parquet"))
    streamed = streaming_fact_order(spark, str(tmp_path), buckets=8)
    batch = fact_order(Sources(spark, str(tmp_path))).select(*STREAM_FACT_COLUMNS)
    assert streamed.count() == batch.count() > 0 and batch.exceptAll(streamed).count() == 0


def test_replayed_batch_restores_a_half_replaced_month(spark, landing, tmp_path, monkeypatch):
    upkeep = FactUpkeep(spark, landing, str(tmp_path), buckets=4)
    sources = Sources(spark, landing)
    tables = {t: sources.table(t) for t in STREAMED}
    upkeep.apply(tagged_union({t: df.where("order_id < '8'") for t, df in tables.items()}), 0)
    touched = tagged_union({t: df.where("order_id >= '8'") for t, df in tables.items()})
    replace = upkeep.store.replace_partitions

    def stopped(name, rows, by):
        # As a stop after the old month went and before the new one came.
        shutil.rmtree(glob.glob(f"{upkeep.store.current_path(name)}/order_ym=*")[0])
        raise KeyboardInterrupt

    monkeypatch.setattr(upkeep.store, "replace_partitions", stopped)
    with pytest.raises(KeyboardInterrupt):
        upkeep.apply(touched, 1)
    monkeypatch.setattr(upkeep.store, "replace_partitions", replace)
    upkeep.apply(touched, 1)
    full = fact_order(sources)
    current = upkeep.fact().select(*full.columns)
    assert full.count() == current.count() > 0 and full.exceptAll(current).count() == 0
