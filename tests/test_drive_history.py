"""Slots, gaps, departures, spares, quantiles and rate shifts on small invented rows."""

import datetime as dt
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from fleetstats.operators import drive_history, smart_quantiles
from fleetstats.operators.rate_shifts import failure_rate_shifts, steady_periods
from fleetstats.operators.fleet_health import smart_outliers_by_model
from fleetstats.plans import reports

FACTS = "date string, serial_number string, model string, failure string, smart_9_raw string"


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_slot_succession_with_ties_and_gaps(spark):
    def at(n, hour=12):
        return dt.datetime.combine(day(n), dt.time(hour))

    slot = ("dc", "1", "2", "3", "4")
    log = [(1, at(0), *slot, "A", "removed", "failed"), (3, at(5), *slot, " B ", "installed", None),
           (2, at(5), *slot, "B", "installed", None),  # the same entry again, in reverse order
           (4, at(7), *slot, "B", "removed", "reseated"), (5, at(7, 13), *slot, "B", "installed", None),
           (6, at(8), *slot, None, "removed", None), (7, at(9), *slot, "NA", "removed", None),
           (8, at(9), *slot, "C", "installed", None), (9, at(20), *slot, "C", "removed", None),
           (10, at(3), "dc", "1", "2", "3", "5", "D", "removed", "retired")]
    changes = spark.createDataFrame(log, "change_id long, logged_at timestamp_ntz, datacenter string, cluster_id"
                                    " string, vault_id string, pod_id string, pod_slot_num string,"
                                    " serial_number string, action string, reason string")
    got = {r["change_id"]: (r["serial_number"], r["last_logged_at"], r["reason"], r["next_serial_number"],
                            r["days_empty"]) for r in drive_history.slot_succession(changes).collect()}
    assert got == {1: ("A", at(0), "failed", "B", 5), 2: ("B", at(7, 13), None, "C", None),
                   8: ("C", at(20), None, None, None), 10: ("D", at(3), "retired", None, None)}


def test_gaps_ignore_days_without_any_row(spark):
    rows = [(str(day(n)), "A", "ST1", "0", "1") for n in (0, 1, 1, 3, 6)]
    rows += [(str(day(n)), " B", "ST1", "0", "1") for n in (0, 1, 3, 4, 5)]
    rows += [("2020/01/03", "A", "ST1", "0", "1"), (str(day(2)), "NA", "ST1", "0", "1")]
    got = {tuple(r) for r in drive_history.reporting_gaps(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == {("A", day(0), day(3), 3, 2), ("A", day(6), day(6), 1, None),
                   ("B", day(0), day(5), 5, None)}


def test_spares_count_drives_by_their_last_age(spark):
    rows = [(str(day(n)), "A", "ST1", "0", str(8760 * n)) for n in range(3)]
    rows += [(str(day(2)), "A", "ST0", "0", str(8760 * 2)), (str(day(2)), "B", "ST1", None, "17520"),
             ("bad", "C", "ST1", "1", "17520"), (str(day(2)), "C", "ST1", "0", "17520"),
             (str(day(2)), "D", "ST1", "0", "1e999"), (str(day(-60)), "E", "ST1", "0", "5")]
    got = {r["model"]: (r["brand"], r["drives"], r["expected_failures"])
           for r in drive_history.spare_drives_forecast(spark.createDataFrame(rows, FACTS)).collect()}
    chance = 1 - math.exp(-1 / (5 / 365))
    assert got == {"ST0": ("Seagate", 1, chance), "ST1": ("Seagate", 1, chance)}


def test_quantiles_stay_within_their_error(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    facts = reports.drive_days(spark, tables).where("smart_194_raw IS NOT NULL").select(
        "date", "model", "smart_194_raw", "smart_9_raw")
    sketches = smart_quantiles.daily_smart_sketches(facts, size=400)
    month = F.date_trunc("month", "date").alias("month")
    readings = {}
    for r in facts.collect():
        try:
            when = dt.date.fromisoformat(r["date"] or "").replace(day=1)
        except ValueError:
            continue
        for name in ("smart_194_raw", "smart_9_raw"):
            if (r[name] or "").replace(".", "").isdigit():
                readings.setdefault((r["model"], name, when), []).append(float(r[name]))
    checked = 0
    for r in smart_quantiles.quantiles_from_sketches(sketches, month).collect():
        values = np.array(readings[r["model"], r["attribute"], r["month"].date()])
        assert r["readings"] == len(values)
        for name, p in smart_quantiles.RANKS.items():
            assert r[name] in values
            assert (values < r[name]).mean() <= p + 0.02 and (values <= r[name]).mean() >= p - 0.02
            checked += 1
    assert checked > 300


def test_infinite_readings_are_no_outliers(spark):
    rows = [(str(day(0)), f"S{i}", "ST1", "0", v) for i, v in enumerate(["1", "2", "3", "1e999", "900"])]
    (row,) = smart_outliers_by_model(spark.createDataFrame(rows, FACTS)).collect()
    assert row["serial_number"] == "S4"


def cheapest(rows, failed):
    best = None
    for k in range(len(rows)):
        for cuts in itertools.combinations(range(1, len(rows)), k):
            bounds = [0, *cuts, len(rows)]
            cost = 0.0
            for i, j in zip(bounds, bounds[1:]):
                f = sum(failed[i:j])
                cost += math.log(len(rows)) - (f * math.log(f / sum(rows[i:j])) if f else 0)
            key = (round(cost, 7), len(bounds), bounds)
            best = key if best is None or key < best else best
    return best[2][:-1]


def test_periods_are_the_cheapest_split():
    rng = random.Random(6)
    for _ in range(150):
        n = rng.randint(1, 9)
        rows = [rng.randint(1, 6) for _ in range(n)]
        failed = [rng.choice([0, 0, r]) for r in rows]
        assert steady_periods(np.array(rows), np.array(failed)) == cheapest(rows, failed)


def test_planted_shift_is_found_and_a_steady_rate_is_left_alone(spark):
    days = spark.range(400).select(
        F.expr("cast(date_add(date'2020-01-01', cast(id % 200 as int)) as string)").alias("date"),
        F.lit("S").alias("serial_number"), F.when(F.col("id") < 200, "ST1").otherwise("CT1").alias("model"),
        F.when((F.col("id") % 20 == 0) | F.col("id").between(120, 199) & (F.col("id") % 2 == 0), "1")
        .alias("failure"))
    got = [(r["brand"], r["first_date"]) for r in failure_rate_shifts(days).collect()]
    assert sorted(got) == [("Crucial", day(0)), ("Seagate", day(0)), ("Seagate", day(120))]
