"""Session helper for running jobs from the command line or an interactive session.

On a cluster the session normally comes from ``spark-submit``; this only fills
in settings that are unset, so a cluster's own configuration wins.
"""

from __future__ import annotations

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove reliable checkpoint files once their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "parcelscope", master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session; explicit ``settings`` win, and the defaults only fill in what nothing else sets."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if SparkSession.getActiveSession() is None:
        # Starts the JVM, which knows the settings of spark-submit and spark-defaults.conf.
        SparkContext._ensure_initialized()
        given = SparkConf()
        settings = {k: v for k, v in DEFAULTS.items() if not given.contains(k)} | settings
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
