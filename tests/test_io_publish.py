"""CSV round trips, publishing, serving order, merging and the one-pass pipeline."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetstats.operators import serving, summaries
from fleetstats.plans import csv_jobs, merge, pipeline
from fleetstats.sources.tables import (
    YEARLY_SCHEMA,
    string_schema,
)
from tests.test_edge_rows import edge_facts


def test_header_only_parts_give_empty_summaries(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/facts")
    with open(f"{scratch_dir}/facts/part-0.csv", "w") as fh:
        fh.write("date,serial_number,model,failure\n")
    facts = spark.read.options(header=True).schema(
        string_schema(["date", "serial_number", "model", "failure"])).csv(f"{scratch_dir}/facts")
    assert facts.count() == 0
    assert summaries.daily_summary(facts).count() == 0
    csv_jobs.daily_summary_csv_job(spark, f"{scratch_dir}/facts", f"{scratch_dir}/daily")
    assert csv_jobs.read_daily_parts(spark, f"{scratch_dir}/daily").count() == 0


def test_json_keeps_null_keys(spark):
    df = spark.createDataFrame([(None, 2, 1)], YEARLY_SCHEMA)
    assert serving.to_json_records(df).first()["json"] == (
        '{"year":null,"drive_count":2,"drive_failures":1}')


def test_series_keeps_nulls_in_place(spark):
    df = spark.createDataFrame([(2020, 5, None), (None, 2, 1), (2019, 4, 0)], YEARLY_SCHEMA)
    row = serving.to_series(df, "year", ["drive_count", "drive_failures"]).first()
    assert row["year"] == [None, 2019, 2020]
    assert row["drive_count"] == [2, 4, 5]
    assert row["drive_failures"] == [1, 0, None]


def test_pipeline_rerun_leaves_tables_unchanged(spark, scratch_dir):
    facts = edge_facts(spark).withColumn("path", F.lit("p")).withColumn("member", F.lit("m"))
    first = [tuple(r) for r in pipeline.run_fleet_summaries(spark, facts, scratch_dir).collect()]
    yearly = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/yearly_summary").collect()}
    second = [tuple(r) for r in pipeline.run_fleet_summaries(spark, facts, scratch_dir).collect()]
    assert first == second
    assert yearly == {
        tuple(r) for r in spark.read.parquet(f"{scratch_dir}/yearly_summary").collect()}
    assert first[0] == ("", 2, 1)
    brand = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/yearly_brand_failures").collect()}
    assert (2020, "Seagate", 2) in brand and len(brand) == 10


def test_merge_adds_and_is_idempotent(spark, scratch_dir):
    facts = edge_facts(spark).withColumn("member", F.lit("m"))
    old = facts.where(F.col("date") < "2020").withColumn("path", F.lit("a1"))
    new = facts.where(~(F.col("date") < "2020") | F.col("date").isNull()).withColumn(
        "path", F.lit("a2"))
    merge.merge_daily_summary(spark, old, scratch_dir)
    merge.merge_daily_summary(spark, new, scratch_dir)
    merge.merge_daily_summary(spark, new, scratch_dir)
    got = {tuple(r) for r in merge.read_merged_daily(spark, scratch_dir).collect()}
    want = {tuple(r) for r in summaries.daily_summary(facts).collect()}
    assert got == want


def test_summary_plan_is_one_exchange_and_pruned(spark, data_dir):
    df = summaries.daily_summary(spark.read.parquet(f"{data_dir}/sf0.01/drive_days.parquet"))
    from tests.test_plans import _plan

    plan = _plan(df)
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<date:string,serial_number:string,failure:string>" in plan
    assert "Python" not in plan


def test_pipeline_reads_facts_once(spark, scratch_dir):
    base = edge_facts(spark).withColumn("path", F.lit("p")).withColumn("member", F.lit("m"))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf

    facts = base.mapInPandas(counted, base.schema)
    pipeline.run_fleet_summaries(spark, facts, scratch_dir).collect()
    assert seen.value == base.count()


def test_validation_splits_every_row_once(spark, scratch_dir):
    from fleetstats.plans import validate

    facts = edge_facts(spark)
    validate.quarantine_bad_rows(facts, f"{scratch_dir}/v")
    clean = validate.read_clean(spark, f"{scratch_dir}/v", facts.columns)
    bad = validate.read_quarantine(spark, f"{scratch_dir}/v", facts.columns)
    assert clean.columns == facts.columns
    assert clean.count() + bad.count() == facts.count()
    assert {r["reason"] for r in bad.collect()} == {"bad_date", "no_serial", "bad_failure"}
    assert clean.exceptAll(facts).count() == 0


def test_json_lines_file(spark, scratch_dir):
    df = spark.createDataFrame([(2019, 4, 2), (None, 2, 1)], YEARLY_SCHEMA)
    serving.write_json_lines(df, f"{scratch_dir}/j")
    lines = sorted(r[0] for r in spark.read.text(f"{scratch_dir}/j").collect())
    assert [json.loads(x) for x in lines] == [
        {"year": 2019, "drive_count": 4, "drive_failures": 2},
        {"year": None, "drive_count": 2, "drive_failures": 1}]
