"""Quarterly archives: member selection, header drift, exactly-once reads, ledger."""

import io
import os
import zipfile

import pytest
from fleetstats.sources import archives

HEADER_A = "date,serial_number,model,failure,metric_a"
HEADER_B = "serial_number,date,failure,model,metric_b"


def _csv(header, rows):
    return (header + "\n" + "".join(r + "\n" for r in rows)).encode()


def make_landing(root):
    """Write invented archives: data members, junk entries and an unrequested period."""
    land = os.path.join(root, "landing")
    os.makedirs(land)
    with zipfile.ZipFile(os.path.join(land, "data_Q1_2019.zip"), "w") as zf:
        zf.writestr("q1/", b"")
        zf.writestr("q1/2019-01-01.csv", _csv(HEADER_A, [
            "2019-01-01,S1,ST400,0,7", '2019-01-01,S2,"Acme, ""big"" one",1,']))
        zf.writestr("q1/nested/2019-01-02.csv", _csv(HEADER_A, ["2019-01-02,S1, ST400 ,0,8"]))
        zf.writestr("__MACOSX/q1/._2019-01-01.csv", b"\x00\x05\x16\x07binary")
        zf.writestr("x__MACOSX/a.csv", _csv(HEADER_A, ["2019-01-03,S9,ST400,0,1"]))
        zf.writestr("q1/notes.txt", b"notes")
        zf.writestr("q1/UPPER.CSV", _csv(HEADER_A, ["2019-01-04,S9,ST400,0,1"]))
    with zipfile.ZipFile(os.path.join(land, "data_Q2_2019.zip"), "w") as zf:
        zf.writestr("2019-04-01.csv", _csv(HEADER_B, ["S1,2019-04-01,0,ST400,3",
                                                      "S3,2019-04-01,NA,WDC 1,"]))
        zf.writestr("n__MACOSX.csv", _csv(HEADER_B, ["S4,2019-04-02,0,HGST 2,4"]))
        zf.writestr("empty.csv", _csv(HEADER_B, []))
    with zipfile.ZipFile(os.path.join(land, "data_Q1_2020.zip"), "w") as zf:
        zf.writestr("2020-01-01.csv", _csv(HEADER_A, ["2020-01-01,S1,ST400,0,9"]))
    with open(os.path.join(land, "data_Q3_2019.zip.part"), "wb") as fh:
        fh.write(b"partial")
    return root


def landed(spark, root):
    names = sorted(os.listdir(os.path.join(root, "landing")))
    return spark.createDataFrame([(f"landing/{n}", n) for n in names], "path string, name string")


def test_scan_archives_parses_period(spark, scratch_dir):
    root = make_landing(scratch_dir)
    got = {tuple(r) for r in archives.scan_archives(landed(spark, root), [2019], [1, 2]).collect()}
    assert got == {("landing/data_Q1_2019.zip", "data_Q1_2019.zip", 2019, 1),
                   ("landing/data_Q2_2019.zip", "data_Q2_2019.zip", 2019, 2)}


def test_list_landed_files(spark, scratch_dir):
    root = make_landing(scratch_dir)
    files = archives.list_landed_files(spark, root)
    assert sorted(r["name"] for r in files.collect()) == sorted(os.listdir(f"{root}/landing"))


def test_expand_reads_each_data_member_once(spark, scratch_dir):
    root = make_landing(scratch_dir)
    chosen = archives.scan_archives(landed(spark, root), [2019], [1, 2])
    rows = archives.expand_archives(chosen, root)
    assert rows.columns == ["path", "member", "date", "serial_number", "model", "failure",
                            "metric_a", "metric_b"]
    got = rows.collect()
    assert len(got) == 6
    assert sum(r["metric_a"] is None for r in got) == 4
    assert sum(r["metric_b"] is None for r in got) == 4
    members = {r["member"] for r in got}
    assert members == {"q1/2019-01-01.csv", "q1/nested/2019-01-02.csv", "2019-04-01.csv",
                       "n__MACOSX.csv"}
    quoted = [r for r in got if r["serial_number"] == "S2"][0]
    assert quoted["model"] == 'Acme, "big" one'
    spaced = [r for r in got if r["member"] == "q1/nested/2019-01-02.csv"][0]
    assert spaced["model"] == " ST400 "
    na = [r for r in got if r["serial_number"] == "S3"][0]
    assert na["failure"] == "NA" and na["metric_b"] is None


def test_listing_matches_entries(spark, scratch_dir):
    root = make_landing(scratch_dir)
    chosen = archives.scan_archives(landed(spark, root), [2019], [1])
    listing = archives.list_archive_members(chosen, root)
    data = archives.filter_data_members(listing)
    assert sorted(r["member"] for r in data.collect()) == [
        "q1/2019-01-01.csv", "q1/nested/2019-01-02.csv"]
    assert listing.count() == 7


def test_truncated_archive_fails_with_its_name(spark, scratch_dir):
    root = make_landing(scratch_dir)
    # Deliberately corrupted: the invented archive is cut in half for the test.
    target = os.path.join(root, "landing", "data_Q1_2020.zip")
    data = open(target, "rb").read()
    with open(target, "wb") as fh:
        fh.write(data[: len(data) // 2])
    chosen = archives.scan_archives(landed(spark, root), [2020], [1])
    with pytest.raises(Exception, match="data_Q1_2020.zip"):
        archives.expand_archives(chosen, root).collect()


def test_header_text_is_parsed_like_csv():
    assert archives.header_names('a,"b,c",d') == ["a", "b,c", "d"]
    assert archives.union_columns(["a,b", "b,a,c", "d"]) == ["a", "b", "c", "d"]


def test_member_bytes_round_trip():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("x.csv", _csv(HEADER_A, ["2019-01-01,S1,ST400,0,7"]))
    assert zipfile.ZipFile(buf).read("x.csv").startswith(HEADER_A.encode())


def test_scan_archives_excludes_near_miss_names(spark):
    names = ["data_Q1_2020.zip", "data_Q2_2022 (1).zip", "data_Q3_2021.zip.part",
             "data_q1_2020.zip", "data_Q5_2020.zip", "data_Q1_20.zip", "checksums.md5",
             "README.txt", "xdata_Q1_2020.zip", "data_Q4_2023.ZIP"]
    listing = spark.createDataFrame([(f"v/{n}", n) for n in names], "path string, name string")
    got = [tuple(r) for r in archives.scan_archives(listing).collect()]
    assert got == [("v/data_Q1_2020.zip", "data_Q1_2020.zip", 2020, 1)]
