"""When a brand's failure rate changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetstats.functions import is_drive
from fleetstats.operators.failure_risk import DAYS_A_YEAR
from fleetstats.operators.summaries import daily_brand_summary
from fleetstats.session import ship_package


def steady_periods(rows: np.ndarray, failed: np.ndarray) -> list[int]:
    """Where periods of a steady rate start, for daily counts in order.

    A period of n rows with f failures costs ln(days) - f ln(f / n), and the
    cheapest split wins; with equal costs, the one with fewer periods and then
    with earlier starts. The best split of every end piece is found from the
    last day on.
    """
    days = len(rows)
    n, f = (np.concatenate(([0], np.cumsum(x))).astype(float) for x in (rows, failed))
    cost, periods, after = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for start in range(days - 1, -1, -1):
        fails, seen = f[start + 1:] - f[start], n[start + 1:] - n[start]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.where(fails > 0, fails * np.log(fails / seen), 0.0)
        total = np.log(days) - own + cost[start + 1:]
        best = total.min()
        near = np.flatnonzero(total <= best + 1e-9 * (1 + abs(best)))
        pick = near[periods[start + 1 + near].argmin()]
        cost[start], after[start] = total[pick], start + 1 + pick
        periods[start] = periods[after[start]] + 1
    starts = [0]
    while after[starts[-1]] < days:
        starts.append(int(after[starts[-1]]))
    return starts


def _split(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date").reset_index(drop=True)
    starts = steady_periods(days["drive_count"].to_numpy(), days["drive_failures"].to_numpy())
    period = np.searchsorted(starts, np.arange(len(days)), "right")
    out = days.groupby(period).agg(
        brand=("brand", "first"), first_date=("date", "min"), last_date=("date", "max"),
        drive_days=("drive_count", "sum"), drive_failures=("drive_failures", "sum"))
    out["failure_rate"] = 100 * out["drive_failures"] / (out["drive_days"] / DAYS_A_YEAR)
    return out


def failure_rate_shifts(df: DataFrame) -> DataFrame:
    """Per brand, periods of a steady failure rate, in percent per drive-year.

    Rows without a serial or a day are left out; repeated rows count every time.
    Spark counts rows per day and brand, and only these counts, one a calendar
    day at most, are split.
    """
    ship_package(df.sparkSession)
    counts = daily_brand_summary(df.where(is_drive("serial_number"))).where("date IS NOT NULL")
    return counts.groupBy("brand").applyInPandas(
        _split, "brand string, first_date date, last_date date, drive_days long,"
                " drive_failures long, failure_rate double")
