"""Properties of the summaries, checked against a plain-Python count."""

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetstats.operators import summaries
from fleetstats.sources.tables import string_schema

TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
          "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
RULES = [(("CT",), "Crucial"), (("DELLBOSS",), "Dell BOSS"), (("HGST",), "HGST"),
         (("Seagate", "ST"), "Seagate"), (("TOSHIBA",), "Toshiba"), (("WDC",), "Western Digital")]


def py_day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def py_failed(text):
    if text is None:
        return 0
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return 0
    return 1 if float(t) == 1.0 else 0


def py_brand(model):
    for prefixes, label in RULES:
        if model is not None and any(model.startswith(p) for p in prefixes):
            return label
    return "Others"


def py_drive(serial):
    return serial is not None and serial not in TOKENS


dates = st.one_of(st.none(), st.sampled_from(["2019-12-31", "2020-01-01", "2020-02-29",
                                              "2021-02-31", "2021/03/05", "NA", "", "2023-07-04"]))
serials = st.one_of(st.none(), st.sampled_from(["A1", "A2", "a1", " A1", "NA", "", "null", "B7"]))
models = st.one_of(st.none(), st.sampled_from(["ST400", "st400", " ST400", "Seagate X", "CT1",
                                               "DELLBOSS", "HGST 1", "Hgst 1", "TOSHIBA", "WDC",
                                               "WD 1", "Acme ST9", "null"]))
failures = st.one_of(st.none(), st.sampled_from(["0", "1", "1.0", " 1", "2", "NA", "", "1d",
                                                 "01", "1e0", "0.5"]))
rows = st.lists(st.tuples(dates, serials, models, failures), min_size=0, max_size=40)

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, data, parts=3):
    return spark.createDataFrame(
        data, string_schema(["date", "serial_number", "model", "failure"])).repartition(parts)


@SETTINGS
@given(data=rows)
def test_yearly_brand_summary_matches_brute_force(spark, data):
    want = Counter()
    for d, s, m, f in data:
        day = py_day(d)
        key = (day.year if day else None, py_brand(m))
        want[key + ("c",)] += py_drive(s)
        want[key + ("f",)] += py_failed(f)
    got = summaries.yearly_brand_summary(_df(spark, data)).collect()
    keys = {(d.year if (d := py_day(r[0])) else None, py_brand(r[2])) for r in data}
    assert {(r["year"], r["brand"]) for r in got} == keys
    for r in got:
        assert r["drive_count"] == want[(r["year"], r["brand"], "c")]
        assert r["drive_failures"] == want[(r["year"], r["brand"], "f")]


@SETTINGS
@given(data=rows)
def test_daily_sums_to_yearly_and_ignores_layout(spark, data):
    df = _df(spark, data, parts=4)
    daily = summaries.daily_summary(df)
    by_year = {(r["y"], r["c"], r["f"]) for r in daily.groupBy(F.year("date").alias("y")).agg(
        F.sum("drive_count").alias("c"), F.sum("drive_failures").alias("f")).collect()}
    yearly = {tuple(r) for r in summaries.yearly_summary(df).collect()}
    assert by_year == yearly
    shuffled = _df(spark, list(reversed(data)), parts=1).select(
        "failure", "model", "date", "serial_number")
    assert {tuple(r) for r in summaries.daily_summary(shuffled).collect()} == {
        tuple(r) for r in daily.collect()}


@SETTINGS
@given(data=rows)
def test_distinct_and_lifespans_match_brute_force(spark, data):
    df = _df(spark, data)
    seen, failed, days, count, ever = {}, {}, {}, Counter(), {}
    years = set()
    for d, s, m, f in data:
        day = py_day(d)
        year = day.year if day else None
        years.add(year)
        if py_drive(s):
            seen.setdefault(year, set()).add(s)
            if py_failed(f):
                failed.setdefault(year, set()).add(s)
            days.setdefault(s, set())
            if day:
                days[s].add(day)
            count[s] += 1
            ever[s] = ever.get(s, False) or bool(py_failed(f))
    got = {r["year"]: (r["drives"], r["failed_drives"])
           for r in summaries.distinct_drives_yearly(df).collect()}
    assert got == {y: (len(seen.get(y, ())), len(failed.get(y, ()))) for y in years}
    spans = {r["serial_number"]: tuple(r)[1:] for r in summaries.drive_lifespans(df).collect()}
    assert spans == {s: (min(days[s]) if days[s] else None, max(days[s]) if days[s] else None,
                         len(days[s]), count[s], ever[s]) for s in count}
