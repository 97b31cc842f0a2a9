"""Run one job from the command line: ``python -m parcelscope JOB SOURCE_DIR [--show N]``.

Under ``spark-submit`` the session (master, resources, ``spark.checkpoint.dir``)
comes from the submit command; locally a default session is created.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from parcelscope import jobs
from parcelscope.session import get_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelscope", description="Run a parcelscope job over a folder of exports.")
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job name, e.g. refresh_all_marts")
    parser.add_argument("source_dir", help="folder holding one <table>.parquet per export")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print (0 prints none)")
    args = parser.parse_args(argv)
    spark = get_session()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.count()
    return 0


if __name__ == "__main__":
    sys.exit(main())
