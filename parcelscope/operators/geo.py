"""Geographic operators: centroids, coordinate lookups, distances and place summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import haversine_km


def centroids(geolocation: DataFrame, level: str, name: str) -> DataFrame:
    """Mean latitude and longitude of all geolocation points per ``level`` value.

    Repeated and far-off points count like any other; the key is matched as exact
    text (for cities the name alone, so one name in two states is one city).
    Returns ``name, lat, lng``.
    """
    return (
        geolocation.where(F.col(level).isNotNull())
        .groupBy(F.col(level).alias(name))
        .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One representative point per zip prefix: ``zip, lat, lng``."""
    return centroids(geolocation, "geolocation_zip_code_prefix", "zip")


def state_centroids(geolocation: DataFrame) -> DataFrame:
    return centroids(geolocation, "geolocation_state", "state")


def city_centroids(geolocation: DataFrame) -> DataFrame:
    return centroids(geolocation, "geolocation_city", "city")


def attach_point(df: DataFrame, points: DataFrame, key: str, point_key: str, prefix: str) -> DataFrame:
    """Left-join a point table, adding ``<prefix>_lat`` and ``<prefix>_lng`` (null when unknown).

    Point tables are keyed reference data (zip prefixes, states, cities) whose
    size does not grow with order volume; Spark broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    renamed = points.select(
        F.col(point_key).alias(f"_{prefix}_key"),
        F.col("lat").alias(f"{prefix}_lat"),
        F.col("lng").alias(f"{prefix}_lng"),
    )
    return df.join(renamed, df[key] == renamed[f"_{prefix}_key"], "left").drop(f"_{prefix}_key")


def with_distance(df: DataFrame, a: str, b: str, name: str = "distance_km") -> DataFrame:
    """Add the great-circle distance between points ``a`` and ``b`` (``<a>_lat`` ... columns)."""
    return df.withColumn(
        name, haversine_km(f"{a}_lat", f"{a}_lng", f"{b}_lat", f"{b}_lng")
    )
