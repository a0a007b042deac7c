"""Summaries and audits of a few rows against counts worked out by hand."""

import datetime as dt
from pathlib import Path

import pytest

from fleetstats.operators import audits, summaries
from tests.test_safe_ingest import landing

D1, D2 = dt.date(2020, 3, 31), dt.date(2020, 4, 1)
ROWS = [
    # path, member, date, serial_number, model, failure
    ("a.zip", "2020-03-31.csv", "2020-03-31", "S1", "ST1", "0"),
    ("a.zip", "2020-03-31.csv", "2020-03-31", "S1", "ST1", "0"),
    ("a.zip", "2020-03-31.csv", "2020-03-31", "NA", "ST1", "1"),
    ("b.zip", "x/2020-04-01.csv", "2020-04-01", "S2", "WDC 1", "1.0"),
    ("b.zip", "x/2020-04-03.csv", "2020-04-01", "S3", None, "2"),
    ("b.zip", "x/2020-04-01.csv", "2020-02-30", "S4", "st1", None),
]


@pytest.fixture()
def facts(spark):
    return spark.createDataFrame(ROWS, "path string, member string, date string,"
                                       " serial_number string, model string, failure string")


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_counts_per_period_and_brand(facts):
    assert _rows(summaries.quarterly_summary(facts)) == {
        (2020, 1, 2, 1), (2020, 2, 2, 1), (None, None, 1, 0)}
    assert _rows(summaries.daily_brand_summary(facts)) == {
        (D1, "Seagate", 2, 1), (D2, "Western Digital", 1, 1), (D2, "Others", 1, 0),
        (None, "Others", 1, 0)}
    assert _rows(summaries.brand_totals(facts)) == {
        ("Seagate", 2, 1), ("Western Digital", 1, 1), ("Others", 2, 0)}


def test_failures_per_drive_year(facts):
    # One failure in two drive-days is 182.5 failures a drive-year, or 18250 %.
    assert _rows(summaries.annualized_failure_rate(facts)) == {
        (2020, "Seagate", 2, 1, 18250.0), (2020, "Western Digital", 1, 1, 36500.0),
        (2020, "Others", 1, 0, 0.0), (None, "Others", 1, 0, 0.0)}
    by_model = summaries.model_annualized_failure_rate(facts)
    assert _rows(by_model.select("year", "model", "brand", "afr_percent")) == {
        (2020, "ST1", "Seagate", 18250.0), (2020, "WDC 1", "Western Digital", 36500.0),
        (2020, None, "Others", 0.0), (None, "st1", "Others", 0.0)}


def test_tokens_and_late_rows(facts):
    columns = ["serial_number", "model", "failure"]
    assert _rows(audits.null_token_audit(facts, columns)) == {
        ("serial_number", "NA", 1), ("model", None, 1), ("failure", None, 1)}
    assert _rows(audits.late_rows_report(facts)) == {
        ("b.zip", "x/2020-04-03.csv", "S3", D2, dt.date(2020, 4, 3), 2)}
