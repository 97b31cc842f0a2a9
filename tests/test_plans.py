"""Physical-plan checks: built-in expressions only, filters at the scan, no single-task window over rows."""

import contextlib
import io
import os
import re

import pytest

from parcelscope import jobs
from parcelscope.operators.relational import preview
from parcelscope.plans import analysis, marts
from parcelscope.sources import Sources


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return Sources(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("build", ["fact", "lines", "view", "rfm_inputs"])
def test_core_plans_have_no_python_evaluation(sources, build):
    df = {
        "fact": lambda: marts.fact_order(sources),
        "lines": lambda: analysis.analysis_lines(sources),
        "view": lambda: analysis.order_view(analysis.analysis_lines(sources)),
        "rfm_inputs": lambda: marts.review_score_mart(marts.fact_order(sources)),
    }[build]()
    text = plan_text(df)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_window_bounds_reach_the_orders_scan(sources):
    text = plan_text(marts.fact_order(sources))
    scan = [block for block in text.split("\n\n") if "Scan parquet" in block and "shop_orders" in block]
    assert scan, "orders scan not found"
    assert any(re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(order_purchase_timestamp,2017-01-01\)", b) for b in scan)
    assert any("LessThan(order_purchase_timestamp,2018-07-01 00:00:00)" in b for b in scan)


def test_scans_read_only_needed_columns(sources):
    text = plan_text(analysis.late_share(analysis.order_view(analysis.analysis_lines(sources))))
    reviews = [b for b in text.split("\n\n") if "Scan parquet" in b and "order_reviews" in b]
    assert reviews and all("ReadSchema: struct<order_id:string,review_score:int>" in b for b in reviews)


def test_ranked_queries_window_only_over_partition_sizes(spark, data_dir):
    """Global ranks and quantiles order rows by range partitioning; the only window is the
    prefix sum over one row per partition."""
    folder = os.path.join(data_dir, "sf0.001")
    for job in ("distance_transit_spearman", "describe_durations", "transit_box_by_state", "rfm_segment_profile"):
        text = plan_text(getattr(jobs, job)(spark, folder))
        windows = [b for b in text.split("\n\n") if re.search(r"\) Window\n", b)]
        for block in windows:
            assert re.search(r"Input \[2\]: \[_pid#\d+L, _size#\d+L\]", block), block


def test_preview_plans_a_top_k(spark):
    assert "TakeOrderedAndProject" in plan_text(preview(spark.range(100), ["id"], 3))
