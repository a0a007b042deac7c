"""Physical plans: pruned scans, partial aggregation, no Python outside archive decoding."""

import contextlib
import io

import pytest

from fleetstats.operators.drive_history import current_fleet
from fleetstats.plans import reports


def _plan(df):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


REPORTS = [
    "run_daily_summary", "run_yearly_summary", "run_quarterly_summary",
    "run_daily_brand_summary", "run_yearly_brand_summary", "run_yearly_brand_failures",
    "run_brand_totals", "run_model_failures", "run_failure_events",
    "run_distinct_drives_yearly", "run_distinct_drives_yearly_approx", "run_drive_lifespans",
    "run_null_token_audit", "run_late_rows_report", "run_duplicate_drive_days",
    "run_member_row_audit", "run_header_drift_report", "run_archive_day_coverage",
    "run_type_raw_facts", "run_normalize_nulls", "run_classify_brand",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_reports(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.01"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_failure_events_needs_no_shuffle(spark, data_dir):
    assert "Exchange" not in _plan(reports.run_failure_events(spark, f"{data_dir}/sf0.01"))


@pytest.mark.parametrize("name", ["run_yearly_brand_failures", "run_null_token_audit",
                                  "run_brand_totals", "run_model_failures"])
def test_single_shuffle_after_partial_aggregation(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.01"))
    assert plan.count("Exchange") == 1
    assert "partial_" in plan


def test_brand_summaries_read_four_columns(spark, data_dir):
    plan = _plan(reports.run_yearly_brand_summary(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<date:string,serial_number:string,model:string,failure:string>" in plan


def test_exact_distinct_counts_without_distinct_aggregate(spark, data_dir):
    for name in ("run_distinct_drives_yearly", "run_drive_lifespans"):
        plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.01"))
        assert "Expand" not in plan
        assert plan.count("partial_") >= 2


def test_duplicate_report_shuffles_no_readings(spark, data_dir):
    """Even where the repeated keys are too many to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reports.run_duplicate_drive_days(spark, f"{data_dir}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "xxhash64" in plan
    assert "struct(date" not in plan and "named_struct(date" not in plan


def test_outlier_report_reads_the_facts_once(spark, data_dir):
    """Medians, spreads and readings come from stored records, one per drive."""
    assert "FileScan" not in _plan(reports.run_smart_outliers_by_model(spark, f"{data_dir}/sf0.01"))


def test_current_fleet_reads_each_date_once(spark, data_dir):
    """Once to leave out rows without a day, and once for all values that go by it."""
    facts = spark.read.parquet(f"{data_dir}/sf0.01/drive_days.parquet")
    assert 1 <= _plan(current_fleet(facts)).count("gettimestamp") <= 3
