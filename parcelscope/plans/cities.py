"""One row per real city, whatever the spellings of its name."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.sources import Sources, TableStore


@lru_cache(maxsize=1)
def _without_marks() -> tuple[str, str]:
    """Letters with accents and the plain letters they are made of, by Unicode's canonical decomposition."""
    pairs = []
    for code in range(0x80, sys.maxunicode + 1):
        letter = chr(code)
        plain = "".join(c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c))
        if len(plain) == 1 and plain != letter and code < 0x10000:
            pairs.append((letter, plain))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def city_name(typed: Column) -> Column:
    """A typed name up to its first slash, in lower case, without accents and needless white space."""
    accented, plain = _without_marks()
    name = F.translate(F.lower(F.substring_index(typed, "/", 1)), accented, plain)
    name = F.regexp_replace(name, r"\p{M}+", "")
    return F.trim(F.regexp_replace(name, r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]+", " "))


def city_dim(sources: Sources) -> DataFrame:
    """Per state and city: spellings, buyers, sellers, and the mean of its geolocation points.

    The three tables are stacked and grouped once, so a city that only one of them
    knows has its row too.
    """
    none = lambda kind: F.lit(None).cast(kind)
    customers = sources.customers.select(
        F.col("customer_state").alias("state"), F.col("customer_city").alias("typed"),
        F.col("customer_unique_id").alias("buyer"), F.lit(0).alias("seller"), none("double").alias("lat"), none("double").alias("lng"),
    )
    sellers = sources.sellers.select("seller_state", "seller_city", none("string"), F.lit(1), none("double"), none("double"))
    points = sources.geolocation.select("geolocation_state", "geolocation_city", none("string"), F.lit(0), "geolocation_lat", "geolocation_lng")
    rows = customers.union(sellers).union(points).withColumn("city", city_name(F.col("typed"))).where("city <> ''")
    return rows.groupBy("state", "city").agg(
        F.countDistinct("typed").alias("spellings"), F.countDistinct("buyer").alias("buyers"), F.sum("seller").alias("sellers"),
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
    )


def build_city_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: publish ``dim_city`` and return it."""
    return TableStore(spark).publish("dim_city", city_dim(Sources(spark, source_dir)))
