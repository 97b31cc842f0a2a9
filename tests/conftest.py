import math
import os
import tempfile

import numpy as np
import pandas as pd

import pytest
from pyspark.sql import SparkSession

from parcelscope.sources import SCHEMAS, Sources


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="parcelscope-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("parcelscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.parcelscope.tables.root", os.path.join(scratch, "tables"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


def make_sources(spark, **tables):
    """Sources backed by small in-memory rows; tables not given are empty."""
    s = Sources(spark, "/nonexistent")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        s.override(name, spark.createDataFrame(rows, schema))
    return s


def rows_of(df, order_by=None):
    if order_by:
        df = df.orderBy(*order_by)
    return [r.asDict() for r in df.collect()]


def _normalise(df):
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    return df.sort_values(list(df.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same(got, expected):
    expected = expected[list(got.columns)]
    got, expected = _normalise(got), _normalise(expected)
    assert len(got) == len(expected)
    for c in got.columns:
        x, y = got[c], expected[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            assert np.allclose(x.astype(float), y.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            xs = x.astype(str).where(x.notna(), "None").tolist()
            ys = y.astype(str).where(y.notna(), "None").tolist()
            assert xs == ys, c
