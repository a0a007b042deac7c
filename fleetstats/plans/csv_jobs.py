"""The step-by-step fleet job: enrich to CSV, summarise to CSV, publish.

Each step reads the previous step's folder, so steps can run as separate
applications and be rerun one at a time; every write replaces its target.
``pipeline.run_fleet_summaries`` does the same work in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstats.operators import summaries
from fleetstats.operators.cleaning import classify_brand
from fleetstats.operators.publish import publish_table
from fleetstats.sources.csv_files import scan_csv_raw, scan_parts, write_csv
from fleetstats.sources.tables import (
    DAILY_SCHEMA,
    SERVED_DAILY_SCHEMA,
    SERVED_YEARLY_BRAND_SCHEMA,
    SERVED_YEARLY_SCHEMA,
    YEARLY_SCHEMA,
)


def enrich_brand_facts(facts: DataFrame, out_dir: str) -> None:
    """Write the facts with their brand as headered CSV parts, replacing ``out_dir``."""
    write_csv(classify_brand(facts), out_dir)


def daily_summary_csv_job(spark: SparkSession, enriched_dir: str, out_dir: str) -> None:
    """Count drive-days and failures per day of the enriched CSV facts."""
    write_csv(summaries.daily_summary(scan_csv_raw(spark, enriched_dir)), out_dir)


def yearly_summary_csv_job(spark: SparkSession, enriched_dir: str, out_dir: str) -> None:
    """Count drive-days and failures per calendar year of the enriched CSV facts."""
    write_csv(summaries.yearly_summary(scan_csv_raw(spark, enriched_dir)), out_dir)


def read_daily_parts(spark: SparkSession, parts_dir: str) -> DataFrame:
    return scan_parts(spark, parts_dir, DAILY_SCHEMA)


def read_yearly_parts(spark: SparkSession, parts_dir: str) -> DataFrame:
    return scan_parts(spark, parts_dir, YEARLY_SCHEMA)


def publish_daily_summary(spark: SparkSession, parts_dir: str, table: str) -> None:
    """Publish the daily CSV parts as ``date STRING`` ('' for no date), counts BIGINT."""
    publish_table(read_daily_parts(spark, parts_dir), table, SERVED_DAILY_SCHEMA,
                  ["date"], fill_text=True)


def publish_yearly_summary(spark: SparkSession, parts_dir: str, table: str) -> None:
    """Publish the yearly CSV parts as ``year INT`` (null stays null), counts BIGINT."""
    publish_table(read_yearly_parts(spark, parts_dir), table, SERVED_YEARLY_SCHEMA, ["year"])


def publish_yearly_brand_failures(summary: DataFrame, table: str) -> None:
    """Publish failures per (year, brand), stored in (year, brand) order."""
    publish_table(summary, table, SERVED_YEARLY_BRAND_SCHEMA, ["year", "brand"])
