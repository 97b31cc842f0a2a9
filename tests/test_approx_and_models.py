import os

import numpy as np
from pyspark.sql import functions as F

from parcelscope import jobs
from parcelscope.plans import analysis, distributions, marts
from parcelscope.sources import Sources


def _lines(spark, data_dir):
    return analysis.analysis_lines(Sources(spark, os.path.join(data_dir, "sf0.01")))


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    lines = _lines(spark, data_dir)
    pdf = lines.select("customer_state", "deliver", "distance_km").toPandas()
    for r in distributions.approx_delivery_quantiles_by_state(lines).collect():
        v = np.sort(pdf[pdf.customer_state == r.customer_state].deliver.to_numpy())
        n = len(v)
        assert r.lines == n
        for p, q in ((0.5, r.p50), (0.9, r.p90)):
            ranks = np.nonzero(v == q)[0]
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1
    dist = np.sort(pdf.distance_km.dropna().to_numpy())
    for r in distributions.approx_distance_quantiles(lines).where(F.col("cohort") == "all").collect():
        ranks = np.nonzero(dist == r.distance_km)[0]
        assert len(ranks) and np.min(np.abs(ranks - r.p * len(dist))) <= 0.01 * len(dist) + 1


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = {r.customer_state: r.approx_customers for r in jobs.approx_distinct_customers_by_state(spark, folder).collect()}
    exact = {r.state: r.customer_cnt for r in jobs.build_state_mart(spark, folder).collect() if r.customer_cnt > 0}
    assert set(approx) == set(exact)
    assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_approx_rfm_scores_close_to_exact_and_monotone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    fact = marts.fact_order(Sources(spark, folder))
    exact = marts.customer_rfm(fact).select("customer_unique_id", F.col("r_score").alias("r"), F.col("m_score").alias("m"))
    approx = marts.approx_rfm_scores(fact).join(exact, "customer_unique_id").toPandas()
    assert (abs(approx.r_score - approx.r) <= 1).all() and (abs(approx.m_score - approx.m) <= 1).all()
    by_m = approx.sort_values(["monetary", "customer_unique_id"])
    assert (np.diff(by_m.m_score.to_numpy()) >= 0).all()
