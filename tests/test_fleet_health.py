"""Capacity and SMART reports against values worked out by hand."""

from fleetstats.functions import failure_flag
from fleetstats.operators.fleet_health import capacity_mix_yearly, smart_outliers_by_model

SCHEMA = ("date string, serial_number string, model string, capacity_bytes string,"
          " failure string, smart_5_raw string")


def test_capacity_counts_a_drive_once_a_year(spark):
    rows = [
        ("2020-01-01", "A", "ST1", "100", "0", None), ("2020-06-01", "A", "WDC 1", "200", "0", None),
        ("2020-07-01", "A", None, "-1", "0", None), ("2021-01-01", "A", "ST1", "NA", "0", None),
        ("2020-01-01", "B", "ST1", "50", "0", None), ("2020-01-01", "B", "ST1", "70", "0", None),
        ("bad", "C", "ST1", "5", "0", None), ("bad", "C", "HGST", "9", "0", None),
        ("2020-01-01", "", "ST1", "999", "0", None), ("2020-01-01", "D", "NA", "1.5", "0", None),
        ("2020-01-01", "E", "NA", "7", "0", None)]
    found = {tuple(r) for r in capacity_mix_yearly(spark.createDataFrame(rows * 2, SCHEMA)).collect()}
    assert found == {(2020, "Western Digital", 1, 200), (2020, "Seagate", 1, 70),
                     (2020, "Others", 1, 7), (None, "HGST", 1, 9)}


def test_outliers_of_a_model(spark):
    rows = [("2020-01-01", f"S{i}", "ST1", None, "0", str(i)) for i in range(9)]
    rows += [("2020-01-01", "HIGH", "ST1", None, "1", "3"), ("2020-01-02", "HIGH", "ST1", None, "0", "90"),
             ("2020-01-03", "HIGH", "ST1", None, "0", "NA"), ("2020-01-01", "X", None, None, "0", "900"),
             ("bad", "S1", "ST1", None, "0", "900")]
    (row,) = smart_outliers_by_model(spark.createDataFrame(rows * 2, SCHEMA)).collect()
    # Ten readings 0 to 8 and 90: median 4.5, median distance 2.5.
    assert tuple(row)[:3] == ("ST1", "smart_5_raw", "HIGH")
    assert (str(row["reading_date"]), row["reading"], row["model_median"]) == ("2020-01-02", 90.0, 4.5)
    assert row["failed"] is True


def test_failure_flag_ignores_all_white_space(spark):
    rows = spark.createDataFrame([("\t1",), (" 1.0 \r\n",), ("1 1",), ("\t",)], "failure string")
    assert [r[0] for r in rows.select(failure_flag()).collect()] == [1, 1, 0, 0]
