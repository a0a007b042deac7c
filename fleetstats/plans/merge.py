"""Incremental upkeep of the daily summary as archives are ingested.

The summary is kept with its per-archive contributions: counts per
(archive path, day), stored partitioned by path. Merging archives replaces
their partitions (dynamic partition overwrite) and re-sums the contributions
into the daily table, so a day present before gets the new counts added, a
new day is inserted, and merging the same archives again adds nothing. The
contributions are bounded by archives times days per archive, far smaller
than the facts, and a crash at any point is repaired by running the merge
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.functions import failure_flag, is_drive
from fleetstats.operators import summaries
from fleetstats.session import ensure_checkpoint_dir
from fleetstats.sources.tables import DAILY_SCHEMA

CONTRIBUTIONS = "contributions"
TABLE = "daily"


def archive_contributions(facts: DataFrame) -> DataFrame:
    """Drive-days and failures per (archive path, day) of ``facts``."""
    return (facts.select("path", summaries.day_column(facts).alias("date"),
                         is_drive("serial_number").alias("is_drive"),
                         failure_flag("failure").alias("failed"))
            .groupBy("path", "date")
            .agg(F.count_if("is_drive").alias("drive_count"),
                 F.sum("failed").cast("bigint").alias("drive_failures")))


def merge_daily_summary(spark: SparkSession, new_facts: DataFrame, summary_dir: str,
                        archives: DataFrame | None = None) -> None:
    """Merge the counts of ``new_facts`` into the daily summary at ``summary_dir``.

    ``summary_dir/daily`` is the daily table (``date, drive_count,
    drive_failures``); ``summary_dir/contributions`` holds the per-archive
    counts behind it. ``archives`` lists the archives (``path``) taken in
    again; those without any rows now lose their earlier counts too.
    """
    ensure_checkpoint_dir(spark)
    base = summary_dir.rstrip("/")
    counts = archive_contributions(new_facts)
    if archives is not None:
        # A row without counts makes the write replace the archive's partition.
        counts = counts.unionByName(archives.select("path").distinct(), allowMissingColumns=True)
    (counts.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("path").parquet(f"{base}/{CONTRIBUTIONS}"))
    contributions = spark.read.parquet(f"{base}/{CONTRIBUTIONS}").where("drive_count IS NOT NULL")
    daily = (contributions.groupBy("date")
             .agg(F.sum("drive_count").cast("bigint").alias("drive_count"),
                  F.sum("drive_failures").cast("bigint").alias("drive_failures")))
    daily.checkpoint(eager=True).write.mode("overwrite").parquet(f"{base}/{TABLE}")


def read_merged_daily(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The daily table kept by ``merge_daily_summary``."""
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{summary_dir.rstrip('/')}/{TABLE}")
