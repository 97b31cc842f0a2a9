"""Readers for the raw exports.

:class:`Sources` opens each table lazily from a folder holding one
``<table>.parquet`` (or ``<table>.csv``) per export and projects it onto its
declared schema, so column pruning and filters still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import parse_time
from parcelscope.sources.schemas import SCHEMAS, TIME_COLUMNS


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one CSV export with a header, as text, then cast to the declared schema.

    Columns are matched by header name, so extra or reordered columns are harmless;
    an empty field is missing. Free-text review comments may span lines.
    """
    schema = SCHEMAS[table]
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", table == "order_reviews")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one Parquet export and project it onto the declared schema."""
    schema = SCHEMAS[table]
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Sources:
    """The nine raw tables under one folder, opened lazily.

    ``fmt`` is ``'parquet'`` (``<dir>/<table>.parquet``) or ``'csv'``
    (``<dir>/<table>.csv``). Attributes return DataFrames with text times; the
    ``*_typed`` properties return the same rows with times parsed to
    ``timestamp_ntz``.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            path = f"{self.folder}/{name}.{self.fmt}"
            if self.fmt == "csv":
                self._frames[name] = read_csv_table(self.spark, path, name)
            else:
                self._frames[name] = scan_table(self.spark, path, name)
        return self._frames[name]

    def override(self, name: str, df: DataFrame) -> "Sources":
        """Use ``df`` for table ``name`` (for example a filtered or streamed copy)."""
        self._frames[name] = df
        return self

    orders = property(lambda self: self.table("shop_orders"))
    items = property(lambda self: self.table("order_items"))
    customers = property(lambda self: self.table("customers"))
    sellers = property(lambda self: self.table("sellers"))
    products = property(lambda self: self.table("products"))
    translation = property(lambda self: self.table("category_translation"))
    payments = property(lambda self: self.table("order_payments"))
    reviews = property(lambda self: self.table("order_reviews"))
    geolocation = property(lambda self: self.table("geolocation"))

    @property
    def orders_typed(self) -> DataFrame:
        return with_parsed_times(self.orders, TIME_COLUMNS["shop_orders"])


def with_parsed_times(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replace each text time column by its ``timestamp_ntz`` parse (bad text -> null)."""
    return df.withColumns({c: parse_time(c) for c in columns})
