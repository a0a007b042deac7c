"""Survival and risk of failure against values worked out apart from Spark."""

import datetime as dt
import math

import numpy as np
import pytest

from fleetstats.operators.failure_risk import (
    ERROR_COUNTERS,
    drive_survival_by_age,
    failure_risk_scores,
)
from fleetstats.plans import reports
from tests.oracle import assert_same, sql_text

SCHEMA = ("date string, serial_number string, model string, failure string, smart_9_raw string, "
          + ", ".join(f"{c} string" for c in ERROR_COUNTERS))


def _row(day, serial, failure="0", errors=None, model="ST1", hours="0"):
    return (str(day), serial, model, failure, hours, errors, None, "NA", "-3", "1e999")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(reports.run_drive_survival_by_age(spark, tables), tables,
                sql_text("operators/drive_survival_by_age.sql"))


def test_survival_by_hand(spark):
    rows = [_row("bad", "A", hours="8759.9")] * 365 + [
        _row("2020-01-01", "A", "1", hours="17520")] + [_row("2020-01-01", "A", hours="17521")] * 729
    rows += [_row("2020-01-01", "A", "1", hours=h) for h in (None, "-1", "NA", "1e999", "x")]
    rows += [_row("2020-01-01", "", "1"), _row("2020-01-01", "A", "1", model="NA")]
    found = sorted(map(tuple, drive_survival_by_age(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [("Seagate", 0, 365, 0, 1.0),
                     ("Seagate", 2, 730, 1, pytest.approx(math.exp(-0.5)))]


def _best_weights(x, y, penalty=0.001):
    """Newton's method on the penalised mean log loss; the intercept is free."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0] + [2 * penalty] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + ridge @ w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge, slope)
    return w


def test_risk_is_that_of_the_best_fit(spark):
    start = dt.date(2020, 1, 1)
    rows, x, y = [], [], []
    for drive in range(12):
        fails = drive % 4 == 0
        for day in range(0, 81 if fails else 100, 5):
            errors = (day + drive) % 7 * (5 if fails else 1)
            rows.append(_row(start + dt.timedelta(day), f"S{drive}", "1" if fails and day == 80
                             else "0", str(errors)))
            if day <= 95 - 30:
                x.append([math.log1p(errors)])
                y.append(float(fails and day >= 50))
    rows += [_row(start + dt.timedelta(95), "S1", errors="500"), _row("bad", "S1", "1", "9"),
             _row(start, "GONE", errors="0")]
    x.append([0.0])
    y.append(0.0)
    bias, weight = _best_weights(np.array(x), np.array(y))
    found = {r["serial_number"]: r for r in
             failure_risk_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {f"S{i}" for i in range(12) if i % 4}
    for serial, row in found.items():
        errors = 500 if serial == "S1" else (95 + int(serial[1:])) % 7
        assert row["date"] == start + dt.timedelta(95)
        assert row["risk"] == pytest.approx(
            1 / (1 + math.exp(-bias - weight * math.log1p(errors))), abs=1e-5)


def test_risk_without_two_outcomes(spark):
    def risks(rows):
        return [tuple(r)[::2] for r in
                failure_risk_scores(spark.createDataFrame(rows, SCHEMA)).collect()]

    assert risks([]) == []
    assert risks([_row("2020-01-01", "A")]) == []
    assert risks([_row("2020-01-01", "A"), _row("2020-03-01", "A")]) == [("A", 0.0)]
    assert risks([_row("2020-01-01", "B", "1"), _row("2020-03-01", "A")]) == [("A", 1.0)]
