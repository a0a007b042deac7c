"""Publishing and serving jobs over a folder of fleet tables.

Each ``run_*`` function reads ``drive_days`` from ``tables_dir``, runs one
job of the fleet workflow into a fresh folder under the shared work root
(``spark.checkpoint.dir``) and returns what the job wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstats.operators import publish, serving, summaries
from fleetstats.plans import csv_jobs, pipeline
from fleetstats.plans.reports import drive_days
from fleetstats.session import new_work_dir
from fleetstats.sources.csv_files import scan_csv_raw, write_csv
from fleetstats.sources.tables import (
    SERVED_DAILY_SCHEMA,
    SERVED_YEARLY_SCHEMA,
    YEARLY_SCHEMA,
)


def _daily_parts(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Enrich the facts to CSV, then write the daily summary parts; return their folder."""
    csv_jobs.enrich_brand_facts(drive_days(spark, tables_dir), f"{work}/enriched")
    csv_jobs.daily_summary_csv_job(spark, f"{work}/enriched", f"{work}/daily_parts")
    return f"{work}/daily_parts"


def _yearly_parts(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Enrich the facts to CSV, then write the yearly summary parts; return their folder."""
    csv_jobs.enrich_brand_facts(drive_days(spark, tables_dir), f"{work}/enriched")
    csv_jobs.yearly_summary_csv_job(spark, f"{work}/enriched", f"{work}/yearly_parts")
    return f"{work}/yearly_parts"


def published_daily(spark: SparkSession, tables_dir: str) -> str:
    """Run the step-by-step job up to the published daily table; return its path."""
    work = new_work_dir(spark, "daily")
    csv_jobs.publish_daily_summary(spark, _daily_parts(spark, tables_dir, work),
                                   f"{work}/daily_summary")
    return f"{work}/daily_summary"


def published_yearly(spark: SparkSession, tables_dir: str) -> str:
    """Run the step-by-step job up to the published yearly table; return its path."""
    work = new_work_dir(spark, "yearly")
    csv_jobs.publish_yearly_summary(spark, _yearly_parts(spark, tables_dir, work),
                                    f"{work}/yearly_summary")
    return f"{work}/yearly_summary"


def served_daily(spark: SparkSession, tables_dir: str) -> str:
    """Publish the daily summary straight from the facts; return the table's path."""
    table = new_work_dir(spark, "served-daily")
    publish.publish_table(summaries.daily_summary(drive_days(spark, tables_dir)), table,
                          SERVED_DAILY_SCHEMA, ["date"], fill_text=True)
    return table


def served_yearly(spark: SparkSession, tables_dir: str) -> str:
    """Publish the yearly summary straight from the facts; return the table's path."""
    table = new_work_dir(spark, "served-yearly")
    publish.publish_table(summaries.yearly_summary(drive_days(spark, tables_dir)), table,
                          SERVED_YEARLY_SCHEMA, ["year"])
    return table


def published_yearly_brand(spark: SparkSession, tables_dir: str) -> str:
    """Publish failures per (year, brand) from the raw facts; return the table path."""
    work = new_work_dir(spark, "yearly-brand")
    csv_jobs.publish_yearly_brand_failures(
        summaries.yearly_brand_failures(drive_days(spark, tables_dir)),
        f"{work}/yearly_brand_failures")
    return f"{work}/yearly_brand_failures"


def run_enrich_brand_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the brand-labelled facts as headered CSV parts; return them read back as text."""
    work = new_work_dir(spark, "enriched")
    csv_jobs.enrich_brand_facts(drive_days(spark, tables_dir), work)
    return scan_csv_raw(spark, work)


def run_daily_summary_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich to CSV, then write the daily summary as CSV parts; return them typed."""
    work = new_work_dir(spark, "daily-csv")
    return csv_jobs.read_daily_parts(spark, _daily_parts(spark, tables_dir, work))


def run_yearly_summary_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich to CSV, then write the yearly summary as CSV parts; return them typed."""
    work = new_work_dir(spark, "yearly-csv")
    return csv_jobs.read_yearly_parts(spark, _yearly_parts(spark, tables_dir, work))


def run_publish_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily CSV parts as the typed, date-ordered serving table; return it."""
    return publish.read_table_at(spark, published_daily(spark, tables_dir), SERVED_DAILY_SCHEMA)


def run_publish_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the yearly CSV parts as the typed, year-ordered serving table; return it."""
    return publish.read_table_at(spark, published_yearly(spark, tables_dir),
                                 SERVED_YEARLY_SCHEMA)


def run_publish_yearly_brand_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish failures per (year, brand) as a typed serving table; return it."""
    return publish.read_table_at(spark, published_yearly_brand(spark, tables_dir))


def run_read_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published daily table read back for serving, in date order."""
    return serving.read_daily_summary(spark, served_daily(spark, tables_dir))


def run_read_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published yearly table read back for serving, null year first."""
    return serving.read_yearly_summary(spark, served_yearly(spark, tables_dir))


def run_serve_daily_summary_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published daily rows as compact JSON records, in date order."""
    return serving.to_json_records(run_read_daily_summary(spark, tables_dir))


def run_serve_yearly_summary_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published yearly rows as compact JSON records, in year order."""
    return serving.to_json_records(run_read_yearly_summary(spark, tables_dir))


def run_serve_yearly_brand_failures_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published yearly failures by brand as JSON records, by year then brand."""
    table = serving.read_ordered(spark, published_yearly_brand(spark, tables_dir),
                                 ["year", "brand"])
    return serving.to_json_records(table.select("year", "brand", "drive_failures"))


def run_daily_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published daily table as one row of date-ordered, aligned arrays."""
    table = serving.read_daily_summary(spark, served_daily(spark, tables_dir))
    return serving.to_series(table, "date", ["drive_count", "drive_failures"])


def run_yearly_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published yearly table as one row of year-ordered, aligned arrays."""
    table = serving.read_yearly_summary(spark, served_yearly(spark, tables_dir))
    return serving.to_series(table, "year", ["drive_count", "drive_failures"])


def run_to_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly failures by brand encoded as one compact JSON object per row."""
    return serving.to_json_records(summaries.yearly_brand_failures(drive_days(spark, tables_dir)))


def run_to_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand totals reshaped into one row of brand-ordered, aligned arrays."""
    totals = summaries.brand_totals(drive_days(spark, tables_dir))
    return serving.to_series(totals, "brand", ["drive_count", "drive_failures"])


def run_conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary conformed to the served daily schema (date as text)."""
    daily = summaries.daily_summary(drive_days(spark, tables_dir))
    return publish.conform_schema(daily, SERVED_DAILY_SCHEMA)


def run_cluster_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary laid out in ascending, disjoint date ranges."""
    return publish.cluster_by_key(summaries.daily_summary(drive_days(spark, tables_dir)), "date")


def run_publish_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the yearly summary as a typed, year-ordered table; return it read back."""
    work = new_work_dir(spark, "published")
    yearly = summaries.yearly_summary(drive_days(spark, tables_dir))
    publish.publish_table(yearly, work, YEARLY_SCHEMA, ["year"])
    return publish.read_table_at(spark, work, YEARLY_SCHEMA)


def run_write_csv_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw facts as headered CSV parts; return them read back as text."""
    work = new_work_dir(spark, "csv-parts")
    write_csv(drive_days(spark, tables_dir), work)
    return scan_csv_raw(spark, work)


def run_consolidate_raw_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the raw facts into one Parquet dataset; return it read back."""
    work = new_work_dir(spark, "raw-facts")
    publish.consolidate(drive_days(spark, tables_dir), work)
    return spark.read.parquet(work)


def run_fleet_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily, yearly and yearly-by-brand tables in one pass; return the daily table."""
    work = new_work_dir(spark, "fleet")
    return pipeline.run_fleet_summaries(spark, drive_days(spark, tables_dir), work)

