"""Property checks of the distributed ordering operators on random inputs with ties and nulls."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelscope.operators.ranking import global_ntile
from parcelscope.operators.stats import exact_quantiles

values = st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=values, groups=st.integers(min_value=1, max_value=3))
def test_exact_quantiles_match_numpy(spark, values, groups):
    rows = [(f"g{i % groups}", f"k{i:03d}", None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, "v", ["g"], probs, ["k"]).collect()}
    for g in {r[0] for r in rows}:
        vs = [r[2] for r in rows if r[0] == g and r[2] is not None]
        for p in probs:
            if vs:
                assert abs(got[(g, p)] - np.percentile(vs, p * 100, method="linear")) < 1e-9
            else:
                assert (g, p) not in got


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=40), k=st.integers(1, 12))
def test_global_ntile_matches_sql(spark, values, k):
    df = spark.createDataFrame([(f"id{i:03d}", v) for i, v in enumerate(values)], "id string, v int")
    ours = global_ntile(df, [F.col("v"), F.col("id")], k, "t")
    expected = df.withColumn("e", F.ntile(k).over(Window.orderBy("v", "id")))
    assert ours.join(expected, ["id", "v"]).where(F.col("t") != F.col("e")).count() == 0
