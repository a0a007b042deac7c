"""Serving published summaries: ordered reads, JSON records, chart series.

Served tables are summaries whose size is bounded by their key domain (days,
years, brands), never by the facts, so ordering them or gathering one of
them into a single series row stays cheap at any fleet size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.sources.tables import SERVED_DAILY_SCHEMA, SERVED_YEARLY_SCHEMA


def _ordered(df: DataFrame, keys) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def read_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """Every published daily row, ``date, drive_count, drive_failures``, by date."""
    df = spark.read.schema(SERVED_DAILY_SCHEMA).parquet(path)
    return _ordered(df.select("date", "drive_count", "drive_failures"), ["date"])


def read_yearly_summary(spark: SparkSession, path: str) -> DataFrame:
    """Every published yearly row, ``year, drive_count, drive_failures``, null year first."""
    df = spark.read.schema(SERVED_YEARLY_SCHEMA).parquet(path)
    return _ordered(df.select("year", "drive_count", "drive_failures"), ["year"])


def read_ordered(spark: SparkSession, path: str, keys) -> DataFrame:
    """A published table in ascending key order, nulls first."""
    return _ordered(spark.read.parquet(path), keys)


def to_json_records(df: DataFrame) -> DataFrame:
    """One compact JSON object per row, keyed by column name in column order.

    Numbers stay JSON numbers, text is escaped as JSON strings and a null
    keeps its key with a null value. Row order is kept.
    """
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                       {"ignoreNullFields": "false"})
    return df.select(record.alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the records of ``to_json_records`` as JSON Lines text, replacing ``path``."""
    to_json_records(df).write.mode("overwrite").text(path)


def to_series(df: DataFrame, key: str, measures) -> DataFrame:
    """One row: the sorted key array and position-aligned measure arrays.

    Whole rows are gathered as structs and sorted by key (nulls first), so a
    null key or measure keeps its place and no array drops an element.
    """
    measures = list(measures)
    rows = F.sort_array(F.collect_list(F.struct(key, *measures)), asc=True)
    gathered = df.agg(rows.alias("rows"))
    return gathered.select(*[F.transform("rows", _field(c)).alias(c)
                             for c in [key] + measures])


def _field(name: str):
    """A one-argument lambda picking ``name`` from each element."""
    return lambda element: element.getField(name)
