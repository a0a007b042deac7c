"""Summary and audit reports over a folder of fleet tables.

Each ``run_*`` function takes the session and the folder holding the fleet
tables as Parquet (``drive_days``, ``archive_members``, ``landed_archives``,
``ingest_ledger``) and returns the lazy result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.operators import (
    audits,
    cleaning,
    drive_history,
    failure_risk,
    fleet_health,
    ledger,
    rate_shifts,
    smart_quantiles,
    summaries,
)
from fleetstats.plans import validate
from fleetstats.session import new_work_dir
from fleetstats.sources import archives
from fleetstats.sources.tables import read_table


def drive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw drive-day snapshot rows."""
    return read_table(spark, tables_dir, "drive_days")


def run_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days and failed rows per snapshot day, with a null-day row for bad dates."""
    return summaries.daily_summary(drive_days(spark, tables_dir))


def run_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days and failed rows per calendar year of the snapshot day."""
    return summaries.yearly_summary(drive_days(spark, tables_dir))


def run_quarterly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days and failed rows per calendar quarter of the row's own date."""
    return summaries.quarterly_summary(drive_days(spark, tables_dir))


def run_daily_brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days and failed rows per (day, brand): the daily series split by brand."""
    return summaries.daily_brand_summary(drive_days(spark, tables_dir))


def run_yearly_brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days and failed rows per (year, brand), for fleet composition by brand."""
    return summaries.yearly_brand_summary(drive_days(spark, tables_dir))


def run_yearly_brand_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed rows per (year, brand), keeping observed pairs without failures."""
    return summaries.yearly_brand_failures(drive_days(spark, tables_dir))


def run_brand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days and failed rows per brand over the whole period."""
    return summaries.brand_totals(drive_days(spark, tables_dir))


def run_model_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days and failed rows per exact model text, with the model's brand."""
    return summaries.model_failures(drive_days(spark, tables_dir))


def run_failure_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed row with its source member, day, drive, model and brand."""
    return summaries.failure_events(drive_days(spark, tables_dir))


def run_distinct_drives_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drives seen and distinct drives failed per calendar year."""
    return summaries.distinct_drives_yearly(drive_days(spark, tables_dir))


def run_distinct_drives_yearly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct drives and failed drives per year."""
    return summaries.distinct_drives_yearly_approx(drive_days(spark, tables_dir))


def run_drive_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drive: first and last day seen, days observed, rows and whether it failed."""
    return summaries.drive_lifespans(drive_days(spark, tables_dir))


def run_classify_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its brand appended."""
    return cleaning.classify_brand(drive_days(spark, tables_dir))


def run_normalize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with missing-value tokens turned into nulls."""
    return cleaning.normalize_nulls(drive_days(spark, tables_dir))


def run_type_raw_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row in typed form: real dates, integer failure values, tokens as null."""
    return cleaning.type_raw_facts(drive_days(spark, tables_dir))


def run_failure_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0/1 failure flag of each distinct failure text."""
    return cleaning.failure_flags(drive_days(spark, tables_dir))


def run_fill_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with null text replaced by the empty string."""
    return cleaning.fill_empty(drive_days(spark, tables_dir))


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries listed inside each landed archive."""
    return read_table(spark, tables_dir, "archive_members")


def landed_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files found in the landing folders."""
    return read_table(spark, tables_dir, "landed_archives")


def ingest_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of earlier ingest runs."""
    return read_table(spark, tables_dir, "ingest_ledger")


def every_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed quarterly archives of every year and quarter."""
    return archives.scan_archives(landed_archives(spark, tables_dir))


def run_scan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives of 2019-2023, all four quarters, from the landing listing."""
    return archives.scan_archives(landed_archives(spark, tables_dir),
                                  years=range(2019, 2024), quarters=range(1, 5))


def run_new_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed quarterly archives without a 'done' ledger entry for their path."""
    return ledger.new_archives(every_archive(spark, tables_dir),
                               ingest_ledger(spark, tables_dir))


def run_filter_data_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive entries that are drive data files."""
    return archives.filter_data_members(archive_members(spark, tables_dir)).select(
        "path", "member")


def run_ledger_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive path in the ledger: latest status, entry counts, last entry time."""
    return ledger.ledger_latest_status(ingest_ledger(spark, tables_dir))


def run_member_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data member: header width and the rows, drive rows and failed rows taken from it."""
    return audits.member_row_audit(archive_members(spark, tables_dir),
                                   drive_days(spark, tables_dir))


def run_header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct data-member header with its width, members and the days it spans."""
    return audits.header_drift_report(archive_members(spark, tables_dir))


def run_null_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column, rows holding null or each missing-value token."""
    return audits.null_token_audit(drive_days(spark, tables_dir))


def run_late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed in a member dated after the row's own day, with the delay in days."""
    return audits.late_rows_report(drive_days(spark, tables_dir))


def run_duplicate_drive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days reported more than once, telling exact copies from conflicting readings."""
    return audits.duplicate_drive_days(drive_days(spark, tables_dir))


def run_archive_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed archive: calendar days of its quarter with a data member, and empty members."""
    return audits.archive_day_coverage(every_archive(spark, tables_dir),
                                       archive_members(spark, tables_dir),
                                       drive_days(spark, tables_dir))


def run_quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw facts into a fresh folder; return the quarantined rows."""
    facts = drive_days(spark, tables_dir)
    dest = new_work_dir(spark, "validated")
    validate.quarantine_bad_rows(facts, dest)
    return validate.read_quarantine(spark, dest, facts.columns)


def run_annualized_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per drive-year in percent, per calendar year and brand."""
    return summaries.annualized_failure_rate(drive_days(spark, tables_dir))


def run_model_annualized_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per drive-year in percent, per exact model text and calendar year."""
    return summaries.model_annualized_failure_rate(drive_days(spark, tables_dir))


def run_capacity_mix_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installed capacity in bytes per brand and calendar year, each drive once a year."""
    return fleet_health.capacity_mix_yearly(drive_days(spark, tables_dir))


def run_smart_outliers_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drives whose latest SMART readings lie far above the median of their model."""
    return fleet_health.smart_outliers_by_model(drive_days(spark, tables_dir))


def run_drive_survival_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand, the share of drives expected to outlast each year of age."""
    return failure_risk.drive_survival_by_age(drive_days(spark, tables_dir))


def run_failure_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of failing within 30 days for every drive still reporting."""
    return failure_risk.failure_risk_scores(drive_days(spark, tables_dir))


def slot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service log of drives put into and taken out of pod slots."""
    return read_table(spark, tables_dir, "slot_changes")


def run_slot_succession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drive that followed each drive in its pod slot, and how long the slot was empty."""
    return drive_history.slot_succession(slot_changes(spark, tables_dir))


def run_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drive's unbroken reporting spans and the days it missed between them."""
    return drive_history.reporting_gaps(drive_days(spark, tables_dir))


def run_fleet_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drives that stopped reporting: failed, taken out, or silent and to be looked for."""
    return drive_history.fleet_departures(drive_days(spark, tables_dir),
                                          slot_changes(spark, tables_dir))


def run_spare_drives_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures to expect within a year per model, from the drives in service and their ages."""
    return drive_history.spare_drives_forecast(drive_days(spark, tables_dir))


def run_failure_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of a steady failure rate per brand."""
    return rate_shifts.failure_rate_shifts(drive_days(spark, tables_dir))


def run_smart_quantiles_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and extreme SMART readings per model and year, from stored daily sketches."""
    folder = new_work_dir(spark, "smart-sketches")
    smart_quantiles.daily_smart_sketches(drive_days(spark, tables_dir)).write.parquet(folder)
    return smart_quantiles.quantiles_from_sketches(
        spark.read.parquet(folder), F.year("date").alias("year"))
