"""Kernel-density queries against a brute-force NumPy evaluation of the same formula."""

import math
import os

import duckdb
import numpy as np

from parcelscope import jobs
from parcelscope.plans.reference_sql import reference_query
from parcelscope.sources import TABLES


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _kde(values, grid, cut):
    x = np.asarray(values, dtype=float)
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    g = np.linspace(x.min() - cut * h, x.max() + cut * h, grid)
    dens = np.exp(-(((g[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return g, dens


def test_duration_density_matches_numpy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = _duck(folder)
    joined = con.execute(reference_query("joined_lines")).df()
    view = con.execute(reference_query("order_view")).df()
    curves = {c: joined[c].dropna().to_numpy() for c in ("delay", "deliver", "transit")}
    for late in (0, 1):
        curves[f"transit_late_{late}"] = view[view.is_late == late].transit.dropna().to_numpy()
    got = jobs.duration_density(spark, folder).toPandas()
    assert set(got.curve) == set(curves)
    for name, values in curves.items():
        g, d = _kde(values, 200, 3.0)
        part = got[got.curve == name].sort_values("point")
        assert np.allclose(part.x.to_numpy(), g, rtol=1e-9, atol=1e-9)
        assert np.allclose(part.density.to_numpy(), d, rtol=1e-7, atol=1e-15)


def test_distance_histogram_density_matches_numpy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lines = _duck(folder).execute(reference_query("analysis_lines")).df()
    got = jobs.distance_histogram_density(spark, folder).toPandas()
    for cohort, rows, width in (("all", lines, 100), ("slow", lines[lines.deliver >= 30], 300)):
        x = rows.distance_km.dropna().to_numpy()
        g, d = _kde(x, 200, 0.0)
        part = got[got.cohort == cohort].sort_values("point")
        assert np.allclose(part.x.to_numpy(), g, rtol=1e-9, atol=1e-9)
        assert np.allclose(part.count_density.to_numpy(), d * len(x) * width, rtol=1e-7, atol=1e-12)
