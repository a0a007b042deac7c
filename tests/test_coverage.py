"""Archive day coverage: quarter days with a member, missing days, empty members."""

import datetime as dt

from fleetstats.operators.audits import archive_day_coverage
from fleetstats.sources.archives import scan_archives

T = dt.datetime(2020, 1, 1)


def test_coverage_counts(spark):
    # Invented listing: Q1 2020 has 91 days; members cover all but 2020-02-10,
    # one member is misfiled in April, one member has no rows.
    landed = spark.createDataFrame(
        [("l/data_Q1_2020.zip", "data_Q1_2020.zip"), ("l/data_Q2_2020.zip", "data_Q2_2020.zip")],
        "path string, name string")
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(91)]
    days = [d for d in days if d != dt.date(2020, 2, 10)] + [dt.date(2020, 4, 2)]
    members = spark.createDataFrame(
        [("l/data_Q1_2020.zip", f"q1/{d.isoformat()}.csv", 1, 1, T, "date,serial_number")
         for d in days] + [("l/data_Q1_2020.zip", "q1/", 0, 0, T, None)],
        "path string, member string, size_bytes long, compressed_bytes long, "
        "modified timestamp_ntz, header string")
    facts = spark.createDataFrame(
        [("l/data_Q1_2020.zip", f"q1/{d.isoformat()}.csv", d.isoformat(), "S1", "0")
         for d in days if d != dt.date(2020, 3, 1)],
        "path string, member string, date string, serial_number string, failure string")
    got = {r["path"]: tuple(r)[1:] for r in
           archive_day_coverage(scan_archives(landed), members, facts).collect()}
    assert got == {
        "l/data_Q1_2020.zip": (2020, 1, 91, 91, 1, 1),
        "l/data_Q2_2020.zip": (2020, 2, 91, 0, 91, 0),
    }


def test_member_audit_and_header_drift(spark):
    from fleetstats.operators.audits import header_drift_report, member_row_audit

    # Invented listing with junk entries that are not data members.
    h1, h2 = "date,serial_number,model,failure", "serial_number,date,failure,model,extra"
    members = spark.createDataFrame([
        ("a.zip", "d/2020-01-01.csv", 1, 1, T, h1),
        ("a.zip", "d/2020-01-02.csv", 1, 1, T, h1),
        ("a.zip", "2021-05-01.csv", 1, 1, T, h2),
        ("a.zip", "__MACOSX/d/._2020-01-01.csv", 1, 1, T, None),
        ("a.zip", "d/totals.CSV", 1, 1, T, "model,drive_count"),
        ("a.zip", "d/", 0, 0, T, None),
    ], "path string, member string, size_bytes long, compressed_bytes long, "
       "modified timestamp_ntz, header string")
    facts = spark.createDataFrame([
        ("a.zip", "d/2020-01-01.csv", "2020-01-01", "S1", "0"),
        ("a.zip", "d/2020-01-01.csv", "2020-01-01", "NA", "1"),
        ("a.zip", "2021-05-01.csv", "2021-05-01", "S2", "1.0"),
    ], "path string, member string, date string, serial_number string, failure string")
    audit = {r["member"]: tuple(r)[2:] for r in member_row_audit(members, facts).collect()}
    assert audit == {"d/2020-01-01.csv": (4, 2, 1, 1), "d/2020-01-02.csv": (4, 0, 0, 0),
                     "2021-05-01.csv": (5, 1, 1, 1)}
    drift = {r["header"]: tuple(r)[1:] for r in header_drift_report(members).collect()}
    assert drift == {h1: (4, 2, dt.date(2020, 1, 1), dt.date(2020, 1, 2)),
                     h2: (5, 1, dt.date(2021, 5, 1), dt.date(2021, 5, 1))}
