"""Replacing archives: nothing old is lost early, nothing stale stays."""

import os
import zipfile

import pytest
from fleetstats.plans import merge
from fleetstats.sources import archives

HEADER = "date,serial_number,model,failure,new_metric\n"


def landing(spark, root, members):
    """Write invented archives given as {name: {member: text}} and list them."""
    os.makedirs(f"{root}/landing", exist_ok=True)
    for name, texts in members.items():
        with zipfile.ZipFile(f"{root}/landing/{name}", "w") as archive:
            for member, text in texts.items():
                archive.writestr(member, text)
    return spark.createDataFrame([(f"landing/{n}", n) for n in members], "path string, name string")


def test_merge_forgets_an_emptied_archive(spark, scratch_dir):
    schema = "path string, date string, serial_number string, failure string"
    rows = spark.createDataFrame([("a", "2020-01-01", "S1", "1"), ("b", "2020-01-01", "S2", "0")],
                                 schema)
    merge.merge_daily_summary(spark, rows, scratch_dir)
    merge.merge_daily_summary(spark, rows.limit(0), scratch_dir, rows.where("path = 'a'"))
    (day,) = merge.read_merged_daily(spark, scratch_dir).collect()
    assert (day["drive_count"], day["drive_failures"]) == (1, 0)


def test_repeated_column_names_the_file(spark, scratch_dir):
    text = "date,failure,failure\n2019-01-01,1,0\n"
    files = landing(spark, scratch_dir, {"data_Q1_2019.zip": {"2019-01-01.csv": text}})
    with pytest.raises(ValueError, match="2019-01-01.csv.*repeats the column failure"):
        archives.expand_archives(archives.scan_archives(files), scratch_dir)


def test_decoding_tasks_follow_the_bytes():
    assert archives.decoding_tasks(0, 0, 8) == 1
    assert archives.decoding_tasks(10, 100, 8) == 8
    assert archives.decoding_tasks(1000 * archives.TASK_BYTES, 50_000, 8) == 1000
    assert archives.decoding_tasks(1000 * archives.TASK_BYTES, 300, 8) == 300
