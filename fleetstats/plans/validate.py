"""Validation job: split raw facts into clean rows and quarantined rows.

One pass over the facts labels every row and writes both outcomes in a
single job, partitioned by outcome, so the facts are never read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstats.operators.cleaning import label_quality

CLEAN = "clean"
QUARANTINE = "quarantine"


def quarantine_bad_rows(facts: DataFrame, dest: str) -> None:
    """Write ``facts`` to ``dest`` as two tables, replacing what was there.

    ``dest/outcome=clean`` holds the clean rows unchanged and
    ``dest/outcome=quarantine`` the bad rows with their ``reason``
    (``bad_date``, ``no_serial`` or ``bad_failure``, the first that
    applies). Together they hold every input row once.
    """
    labeled = label_quality(facts)
    outcome = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    (labeled.withColumn("outcome", outcome)
     .write.mode("overwrite").partitionBy("outcome").parquet(dest))


def _read_outcome(spark: SparkSession, dest: str, columns, outcome: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns]
        + [T.StructField("outcome", T.StringType(), True)])
    return (spark.read.schema(schema).parquet(dest)
            .where(F.col("outcome") == outcome).drop("outcome"))


def read_clean(spark: SparkSession, dest: str, columns) -> DataFrame:
    """The clean facts written by ``quarantine_bad_rows``."""
    return _read_outcome(spark, dest, list(columns) + ["reason"], CLEAN).drop("reason")


def read_quarantine(spark: SparkSession, dest: str, columns) -> DataFrame:
    """The quarantined rows, with their reason, written by ``quarantine_bad_rows``."""
    return _read_outcome(spark, dest, list(columns) + ["reason"], QUARANTINE)
