"""Hand-made rows with known answers for the fact, marts and analysis tables.

All ids, names and values below are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from parcelscope.plans import analysis, distributions, marts, quality, reports
from parcelscope.sources import Sources
from tests.conftest import make_sources

CUSTOMERS = [
    ("c1", "p1", 100, "city a", "AA"),
    ("c2", "p2", 200, "city b", "BB"),
    ("c3", "p3", 100, "city a", "AA"),
    ("c4", "p1", 200, "city b", "BB"),  # the same person in a second state
]
SELLERS = [("s1", 100, "city a", "AA"), ("s2", 200, "city b", "BB"), ("s3", 300, "city c", "CC")]
GEO = [(100, 0.0, 0.0, "city a", "AA"), (200, 0.0, 1.0, "city b", "BB"), (200, 0.0, 1.0, "city b", "BB")]
PRODUCTS = [("toy", "brinquedos", None, None, None), ("book", "livros", None, None, None),
            ("odd", "sem_traducao", None, None, None), ("nocat", None, None, None, None)]
TRANSLATION = [("brinquedos", "toys"), ("livros", "books")]


def order(oid, cust, status="delivered", purchase="2017-03-01 10:50:00", approved="2017-03-01 12:10:00",
          carrier="2017-03-03 12:10:00", arrived="2017-03-10 15:00:00", estimate="2017-03-10 00:00:00"):
    return (oid, cust, status, purchase, approved, carrier, arrived, estimate)


def item(oid, n, product, seller, price, freight=0.0):
    return (oid, n, product, seller, "2017-03-02 00:00:00", price, freight)


def review(oid, score, rid=None):
    return (rid or f"r-{oid}-{score}", oid, score, None, None, "2017-03-11 00:00:00", "2017-03-12 00:00:00")


@pytest.fixture(scope="module")
def src(spark):
    orders = [
        order("o1", "c1"),
        order("o2", "c2", purchase="2017-01-01 00:00:00", approved="2017-01-02 00:00:00",
              carrier="2017-01-02 00:00:00", arrived="2017-01-31 00:00:00", estimate="2017-01-20 00:00:00"),
        order("o3", "c3", purchase="2018-06-30 23:59:59", arrived=None),
        order("o4", "c1", purchase="2018-07-01 00:00:00"),
        order("o5", "nobody"),
        order("o6", "c4", status="canceled", purchase="2017-05-01 00:00:00", approved="2017-05-01 00:00:00",
              carrier="2017-05-02 00:00:00", arrived="2017-05-02 00:00:00", estimate="2017-05-20 00:00:00"),
        order("o7", "c1", purchase="2017-02-01 00:00:00", approved="0000-00-00 00:00:00"),
    ]
    items = [
        item("o1", 1, "toy", "s1", 5.0, 0.0), item("o1", 2, "toy", "s1", 5.0, 0.0),
        item("o1", 3, "book", "s2", 100.0, 0.0), item("o1", 4, "nocat", "s2", 1.0, 0.0),
        item("o2", 1, "toy", "s3", 9.0), item("o2", 2, "book", "s2", 5.0), item("o2", 3, "book", "s1", 5.0),
        item("o6", 1, "odd", "s1", 10.0, 1.5),
    ]
    reviews = [review("o1", 4), review("o1", 5), review("o2", 1), review("o6", 2)]
    return make_sources(
        spark, shop_orders=orders, order_items=items, customers=CUSTOMERS, sellers=SELLERS,
        geolocation=GEO, products=PRODUCTS, category_translation=TRANSLATION, order_reviews=reviews,
    )


@pytest.fixture(scope="module")
def fact(src):
    return {r.order_id: r for r in marts.fact_order(src).collect()}


def test_window_and_customer_filter(fact):
    assert set(fact) == {"o1", "o2", "o3", "o6", "o7"}


def test_stage_durations_and_flags(fact):
    o1 = fact["o1"]
    assert o1.approving_time_h == 1
    assert o1.estimate_diff == 0 and o1.is_late == 0
    o2 = fact["o2"]
    assert o2.delivery_days == 29.0 and o2.is_prolonged == 0 and o2.is_late == 1
    o3 = fact["o3"]
    assert o3.transit_day is None and o3.delivery_days is None
    assert (o3.is_late, o3.is_prolonged) == (0, 0)
    assert fact["o7"].approving_time_h is None


def test_item_rollup(fact):
    o1, o2, o3 = fact["o1"], fact["o2"], fact["o3"]
    assert o1.order_value == 111.0
    assert o1.review_score == 5
    assert o1.distance_km == pytest.approx(111.194927, abs=1e-6)
    assert o2.seller_state == "CC"
    assert o3.order_value is None and o3.seller_state is None


def test_dearest_item_tie_takes_lowest_item_number(spark):
    rows = [("o", 1, "s", 9.0, None), ("o", 2, "s", 5.0, "B"), ("o", 3, "s", 5.0, "A")]
    items = spark.createDataFrame(rows, "order_id string, order_item_id int, seller_id string, price double, seller_state string")
    items = items.withColumn("freight_value", F.lit(0.0)).withColumn("distance_km", F.lit(None).cast("double"))
    assert marts.item_rollup(items).first().seller_state == "B"


def test_analysis_lines_definitions(src):
    lines = analysis.analysis_lines(src).collect()
    keys = sorted((r.order_id, r.order_item_id) for r in lines)
    # o1 item 4 has no category; o3 was never delivered; o6 is cancelled.
    assert keys == [("o1", 1), ("o1", 2), ("o1", 3), ("o2", 1), ("o2", 2), ("o2", 3)]
    o1 = [r for r in lines if r.order_id == "o1"][0]
    assert o1.review_score == 4.5
    assert o1.delay == pytest.approx(0.625)
    o2 = [r for r in lines if r.order_id == "o2" and r.order_item_id == 1][0]
    assert o2.distance_km is None  # seller zip 300 has no coordinates


def test_order_view_main_category_and_bins(src):
    view = {r.order_id: r for r in analysis.order_view(analysis.analysis_lines(src)).collect()}
    assert view["o1"].main_category == "toys"
    assert view["o1"].order_value == 110.0
    assert view["o1"].is_late == 1
    assert view["o2"].main_category == "books"
    assert view["o2"].deliver_bin == "(20,30]"


def test_rfm_first_order_value_and_repeat(spark, src):
    fact = marts.fact_order(src)
    rfm = {r.customer_unique_id: r for r in marts.customer_rfm(fact).collect()}
    assert set(rfm) == {"p1", "p2"}
    assert rfm["p1"].frequency == 1 and rfm["p1"].monetary == 111.0
    monthly = {r.order_ym: r for r in marts.monthly_mart(fact).collect()}
    assert monthly["2017-03"].canceled_revenue is None
    assert monthly["2017-05"].canceled_revenue == 11.5


def test_thirteen_equal_customers_split_like_ntile(spark):
    rows = [(f"p{i:02d}", "delivered", f"o{i:02d}", 10.0) for i in range(13)]
    fact = spark.createDataFrame(rows, "customer_unique_id string, order_status string, order_id string, order_value double")
    fact = (fact.withColumn("order_purchase_ts", F.lit("2018-06-01 00:00:00").cast("timestamp_ntz"))
            .withColumn("review_score", F.lit(5)).withColumn("transit_day", F.lit(1.0))
            .withColumn("delivery_days", F.lit(2.0)))
    got = [r.m_score for r in marts.customer_rfm(fact).orderBy("customer_unique_id").collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10]


def test_state_mart_and_reconciliation(src):
    s = src
    items_geo = marts.order_items_geo(s)
    fact = marts.fact_order(s, items_geo)
    states = {r.state: (r.customer_cnt, r.seller_cnt) for r in marts.state_mart(fact, items_geo).collect()}
    assert states["CC"] == (0, 1)
    # AA: p1 and p3; BB: p2 and p1 again (through buyer id c4).
    assert states["AA"] == (2, 1) and states["BB"] == (2, 1)
    recon = quality.check_state_reconciliation(marts.state_mart(fact, items_geo), fact).first()
    assert (recon.state_sum, recon.fact_cust, recon.gap) == (4, 3, 1)
    multi = reports.multi_state_customers(fact).collect()
    assert [(r.customer_unique_id, r.state_cnt) for r in multi] == [("p1", 2)]
    assert quality.check_orphan_orders(s.orders, s.customers).first().orphan_orders == 1


def test_checks_on_an_empty_fact_return_zeros(spark, src):
    empty = marts.fact_order(src).limit(0)
    r = quality.check_fact_outliers(empty).first()
    assert (r.bad_transit, r.null_purchase_ts, r.null_approval) == (0, 0, 0)


def test_column_profile_lists_the_slow_cohort_without_slow_rows(spark, data_dir):
    lines = analysis.analysis_lines(Sources(spark, os.path.join(data_dir, "sf0.001"))).where("deliver < 30")
    slow = distributions.column_profile(lines).where("cohort = 'slow'").collect()
    assert len(slow) == len(analysis.LINE_COLUMNS) and all(r.rows == r.non_null == 0 for r in slow)
