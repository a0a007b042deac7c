"""Edge rows: missing serials, odd failure texts, malformed dates, near-miss models."""

import datetime as dt

from pyspark.sql import functions as F

from fleetstats.functions import brand_of, failure_flag, failure_value
from fleetstats.operators import cleaning, summaries
from fleetstats.sources.tables import string_schema

# Invented snapshot rows covering every counting rule; an empty field is null.
EDGE_CSV = """\
2019-12-31,A1,ST400,0
2019-12-31,A2,Seagate 300,1
2019-12-31,A3,CT100,0
2019-12-31,A4,DELLBOSS 1,
2019-12-31,,HGST 200,1
2020-01-01,A1,ST400,1.0
2020-01-01,A1,ST400,1.0
2020-01-01,A5,TOSHIBA 500,2
2020-01-01,A6,WDC 600,0
2020-01-01,A7,st400,1
2020-02-29,A8,,0
2020-02-29,NA,WD 700,0
2020-03-01,,Acme ST900,1
,A9,ST800,1
2020-02-30,B1,CT100,0
"""


def edge_facts(spark):
    rows = [tuple(v if v != "" else None for v in line.split(","))
            for line in EDGE_CSV.strip().splitlines()]
    return spark.createDataFrame(rows, string_schema(["date", "serial_number", "model", "failure"]))


def D(text):
    return dt.date.fromisoformat(text) if text else None


def test_daily_summary_edge_rows(spark):
    got = {tuple(r) for r in summaries.daily_summary(edge_facts(spark)).collect()}
    assert got == {
        (None, 2, 1), (D("2019-12-31"), 4, 2), (D("2020-01-01"), 5, 3),
        (D("2020-02-29"), 1, 0), (D("2020-03-01"), 0, 1),
    }


def test_yearly_summary_edge_rows(spark):
    got = {tuple(r) for r in summaries.yearly_summary(edge_facts(spark)).collect()}
    assert got == {(None, 2, 1), (2019, 4, 2), (2020, 6, 4)}


def test_yearly_brand_failures_edge_rows(spark):
    got = {tuple(r) for r in summaries.yearly_brand_failures(edge_facts(spark)).collect()}
    assert got == {
        (None, "Crucial", 0), (None, "Seagate", 1),
        (2019, "Crucial", 0), (2019, "Dell BOSS", 0), (2019, "HGST", 1), (2019, "Seagate", 1),
        (2020, "Others", 2), (2020, "Seagate", 2), (2020, "Toshiba", 0),
        (2020, "Western Digital", 0),
    }


def test_brand_sums_equal_yearly(spark):
    facts = edge_facts(spark)
    by_brand = (summaries.yearly_brand_summary(facts).groupBy("year")
                .agg(F.sum("drive_count").alias("c"), F.sum("drive_failures").alias("f")))
    assert {tuple(r) for r in by_brand.collect()} == {
        tuple(r) for r in summaries.yearly_summary(facts).collect()}


def test_brand_rules(spark):
    models = ["CT250", "DELLBOSS VD", "HGST HMS", "Seagate Exos X18", "ST4000DM", "TOSHIBA MG",
              "WDC WUH", " ST4000", "st8000", "Hgst H", "WD 700", "Acme ST900", "null", None,
              "DELL BOSS"]
    df = spark.createDataFrame([(m,) for m in models], "model string")
    got = [r[0] for r in df.select(brand_of("model")).collect()]
    assert got == ["Crucial", "Dell BOSS", "HGST", "Seagate", "Seagate", "Toshiba",
                   "Western Digital", "Others", "Others", "Others", "Others", "Others",
                   "Others", "Others", "Others"]


def test_failure_texts(spark):
    texts = ["1", "1.0", " 1 ", "+1", "1e0", "0", "2", "1.5", "1d", "NA", "", "NaN", None, "01"]
    df = spark.createDataFrame([(t,) for t in texts], "failure string")
    rows = df.select(failure_flag("failure"), failure_value("failure")).collect()
    assert [r[0] for r in rows] == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    assert [r[1] for r in rows] == [1, 1, 1, 1, 1, 0, 2, None, None, None, None, None, None, 1]


def test_normalize_nulls_is_exact(spark):
    values = ["NA", " NA", "na", "null", "NULL", "", "n/a", "x", None, "#N/A N/A"]
    df = spark.createDataFrame([(v, 1) for v in values], "v string, n int")
    got = [tuple(r) for r in cleaning.normalize_nulls(df).collect()]
    assert [g[0] for g in got] == [None, " NA", "na", None, None, None, None, "x", None, None]
    assert all(g[1] == 1 for g in got)


def test_type_raw_facts_never_raises(spark):
    df = spark.createDataFrame(
        [("2021/03/05", "1.0"), ("2021-02-31", "x"), ("2021-03-05", "2"), ("2021-3-5", None)],
        "date string, failure string")
    got = [tuple(r) for r in cleaning.type_raw_facts(df).collect()]
    assert got == [(None, 1), (None, None), (D("2021-03-05"), 2), (None, None)]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(
        [("2021-02-31", None, "x"), ("2021-03-01", "NA", "0"), ("2021-03-01", "S1", "2"),
         ("2021-03-01", "S1", "1.0"), ("2021-03-01", "S2", "")],
        "date string, serial_number string, failure string")
    got = [r["reason"] for r in cleaning.label_quality(df).collect()]
    assert got == ["bad_date", "no_serial", "bad_failure", None, "bad_failure"]


def test_distinct_drives(spark):
    facts = edge_facts(spark)
    got = {tuple(r) for r in summaries.distinct_drives_yearly(facts).collect()}
    # 2020 drive rows: A1 (twice, failed), A5, A6, A7 (failed), A8; 'NA' is no serial.
    assert got == {(None, 2, 1), (2019, 4, 1), (2020, 5, 2)}


def test_lifespans(spark):
    facts = edge_facts(spark)
    got = {r["serial_number"]: tuple(r)[1:] for r in summaries.drive_lifespans(facts).collect()}
    assert got["A1"] == (D("2019-12-31"), D("2020-01-01"), 2, 3, True)
    assert got["A9"] == (None, None, 0, 1, True)
    assert "NA" not in got


def test_approx_distinct_close_to_exact(spark, data_dir):
    from fleetstats.plans import reports

    tables = f"{data_dir}/sf0.01"
    exact = {r["year"]: r for r in reports.run_distinct_drives_yearly(spark, tables).collect()}
    approx = {r["year"]: r for r in reports.run_distinct_drives_yearly_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for year, e in exact.items():
        for col in ("drives", "failed_drives"):
            if e[col] == 0:
                assert approx[year][col] == 0
            else:
                assert abs(approx[year][col] - e[col]) <= 0.1 * e[col]


def test_daily_sketches_merge_into_yearly_counts(spark, data_dir):
    from fleetstats.plans import reports

    tables = f"{data_dir}/sf0.01"
    facts = reports.drive_days(spark, tables)
    sketches = summaries.daily_drive_sketches(facts)
    merged = {r["year"]: r for r in summaries.distinct_drives_from_sketches(sketches).collect()}
    exact = {r["year"]: r for r in summaries.distinct_drives_yearly(facts).collect()}
    assert merged.keys() == exact.keys()
    for year, e in exact.items():
        for col in ("drives", "failed_drives"):
            assert abs(merged[year][col] - e[col]) <= max(0.1 * e[col], 0)


def test_nulls_are_normalized_whatever_tokens_and_columns_are_called(spark):
    df = spark.createDataFrame([("it's", "\\N"), ("its", "N"), (None, "")], ["smart.5`raw", "b"])
    tokens = ["it's", "\\N"]
    assert [tuple(r) for r in cleaning.normalize_nulls(df, tokens).collect()] == [
        (None, None), ("its", "N"), (None, "")]
    assert cleaning.normalize_nulls(df.select("b"), []).collect() == df.select("b").collect()
