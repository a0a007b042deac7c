"""Table layouts of the fleet data and a reader for tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 25 data columns of a drive-day snapshot, in the order they first appear
# as the snapshot header grows over the years.
DATA_COLUMNS = (
    "date", "serial_number", "model", "capacity_bytes", "failure",
    "smart_1_normalized", "smart_1_raw", "smart_5_raw", "smart_9_raw",
    "smart_12_raw", "smart_187_raw", "smart_188_raw", "smart_194_raw",
    "smart_197_raw", "smart_198_raw", "smart_241_raw", "smart_242_raw",
    "smart_173_raw", "smart_231_normalized", "datacenter", "cluster_id",
    "vault_id", "pod_id", "pod_slot_num", "is_legacy_format",
)

# Raw facts: where each row came from, then the data columns, all text.
SOURCE_COLUMNS = ("path", "member")
FACT_COLUMNS = SOURCE_COLUMNS + DATA_COLUMNS

RAW_FACTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FACT_COLUMNS])

DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("drive_count", T.LongType(), True),
    T.StructField("drive_failures", T.LongType(), True),
])

YEARLY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("drive_count", T.LongType(), True),
    T.StructField("drive_failures", T.LongType(), True),
])

# Serving layouts: what the published tables declare.
SERVED_DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.StringType(), True),
    T.StructField("drive_count", T.LongType(), True),
    T.StructField("drive_failures", T.LongType(), True),
])

SERVED_YEARLY_SCHEMA = YEARLY_SCHEMA

SERVED_YEARLY_BRAND_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("brand", T.StringType(), True),
    T.StructField("drive_failures", T.LongType(), True),
])


def string_schema(columns) -> T.StructType:
    """A schema of nullable text columns with the given names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

