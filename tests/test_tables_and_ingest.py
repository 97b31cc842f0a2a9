import os

from pyspark.sql import functions as F

from parcelscope.plans.incremental import refresh_fact
from parcelscope.plans.marts import fact_order, publish_fact
from parcelscope.sources import Sources, TableStore
from parcelscope.sources.ingest import ingest_tables
from tests.conftest import make_sources


def test_publish_is_versioned_and_incomplete_versions_are_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    first = store.publish("t", spark.range(3))
    assert first.count() == 3
    # A version folder without a commit marker, as a stopped job leaves behind.
    os.makedirs(tmp_path / "tables" / "t" / "v99999999T000000000000-deadbeef")
    assert store.read("t").count() == 3
    store.publish("t", spark.range(5))
    assert store.read("t").count() == 5
    assert len(store.versions("t")) == 2


def test_ingest_quarantines_rows_without_keys_and_counts_bad_times(spark, tmp_path):
    # Made-up rows: one good order, one with a blank id, one with an unparsable purchase time,
    # one with a placeholder estimate.
    orders = [
        ("o1", "c1", "delivered", "2017-01-02 10:00:00", "", None, None, "2017-01-10 00:00:00"),
        ("  ", "c2", "delivered", "2017-01-02 10:00:00", None, None, None, "2017-01-10 00:00:00"),
        ("o3", "c3", "created", "2017-13-02 10:00:00", None, None, None, "2017-01-10 00:00:00"),
        ("o4", "c4", "created", "2017-01-02 10:00:00", None, None, None, "0000-00-00 00:00:00"),
    ]
    s = make_sources(spark, shop_orders=orders, customers=[("c1", "p1", 1, "x", "AA"), (None, "p2", 1, "x", "AA")])
    store = TableStore(spark, str(tmp_path / "tables"))
    stats = {row[0]: row[1:] for row in ingest_tables(s, store)}
    assert stats["shop_orders"] == (4, 2, 2, 1)
    assert stats["customers"] == (2, 1, 1, 0)
    loaded = store.read("ingested_shop_orders")
    assert loaded.where(F.col("order_estimated_delivery_date").isNull()).count() == 1
    assert store.read("ingested_quarantine").count() == 3


def test_incremental_refresh_matches_full_build(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, str(tmp_path / "tables"))
    old = Sources(spark, folder)
    old.override("order_reviews", old.reviews.limit(200))
    first = refresh_fact(old, store)
    assert first.count() >= 1
    new = Sources(spark, folder)
    replaced = refresh_fact(new, store).collect()
    assert replaced, "changed reviews should replace some months"
    full = fact_order(Sources(spark, folder))
    current = store.read("fact_order").select(*full.columns)
    assert full.exceptAll(current).count() == 0 and current.exceptAll(full).count() == 0
    assert refresh_fact(Sources(spark, folder), store).count() == 0
    # Another job publishes a fact from other sources: the next refresh must not trust old fingerprints.
    store.publish("fact_order", fact_order(old), partition_by=["order_ym"])
    assert refresh_fact(Sources(spark, folder), store).count() > 0
    current = store.read("fact_order").select(*full.columns)
    assert full.exceptAll(current).count() == 0 and current.exceptAll(full).count() == 0


def test_refresh_after_a_full_build_replaces_only_what_changed(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, str(tmp_path / "tables"))
    publish_fact(store, fact_order(Sources(spark, folder)))
    assert refresh_fact(Sources(spark, folder), store).count() == 0
    assert refresh_fact(Sources(spark, folder), store).count() == 0
    # One buyer gets another identity: only the month of their order is replaced.
    buyer = store.read("fact_order").orderBy("order_id").first()
    moved = Sources(spark, folder)
    order = moved.orders.where(F.col("order_id") == buyer.order_id).first()
    new_identity = F.when(F.col("customer_id") == order.customer_id, F.lit("someone-else")).otherwise(F.col("customer_unique_id"))
    moved.override("customers", moved.customers.withColumn("customer_unique_id", new_identity))
    assert [r.order_ym for r in refresh_fact(moved, store).collect()] == [buyer.order_ym]
    full = fact_order(moved)
    current = store.read("fact_order").select(*full.columns)
    assert full.exceptAll(current).count() == 0 and current.exceptAll(full).count() == 0


def test_csv_exports_give_the_same_fact_and_lines(spark, data_dir, tmp_path):
    from parcelscope.plans import analysis
    from parcelscope.sources import TABLES

    folder = os.path.join(data_dir, "sf0.001")
    parquet = Sources(spark, folder)
    for table in TABLES:
        (
            parquet.table(table).write.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(str(tmp_path / f"{table}.csv"))
        )
    csv = Sources(spark, str(tmp_path), fmt="csv")
    assert csv.reviews.count() == parquet.reviews.count()
    a, b = fact_order(parquet), fact_order(csv)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    la, lb = analysis.analysis_lines(parquet), analysis.analysis_lines(csv)
    assert la.exceptAll(lb).count() == 0 and lb.exceptAll(la).count() == 0
