"""Invariants: tile sizes, shares, key uniqueness, and independence from input partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from parcelscope.plans import analysis, marts, reports
from parcelscope.sources import TABLES, Sources
from tests.conftest import assert_same


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_score_tiles_differ_in_size_by_at_most_one(spark, folder):
    rfm = marts.customer_rfm(marts.fact_order(Sources(spark, folder)))
    for score in ("r_score", "m_score"):
        sizes = [r["count"] for r in rfm.groupBy(score).count().collect()]
        assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_fact_key_is_unique_and_loss_shares_add_to_100(spark, folder):
    fact = marts.fact_order(Sources(spark, folder))
    assert fact.count() == fact.select("order_id").distinct().count()
    shares = reports.cancel_loss_share(marts.review_score_mart(fact))
    total = shares.agg(F.sum("share_pct")).first()[0]
    assert total == pytest.approx(100.0)


def test_results_do_not_depend_on_input_partitioning(spark, folder):
    plain = Sources(spark, folder)
    shuffled = Sources(spark, folder)
    for i, table in enumerate(TABLES):
        shuffled.override(table, plain.table(table).repartition(3 + i))
    for build in (
        lambda s: marts.fact_order(s),
        lambda s: marts.customer_rfm(marts.fact_order(s)),
        lambda s: analysis.order_view(analysis.analysis_lines(s)),
    ):
        # Equal up to floating-point rounding: double sums may add in another order.
        assert_same(build(shuffled).toPandas(), build(plain).toPandas())
