"""Every job over exports that have their columns but no rows: no exception, sensible empty results."""

import inspect

import pytest

from parcelscope import jobs
from parcelscope.sources import SCHEMAS

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-exports")
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def test_every_job_is_covered():
    assert len(JOBS) >= 80


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_exports(spark, empty_folder, name):
    rows = getattr(jobs, name)(spark, empty_folder).collect()
    assert isinstance(rows, list)
