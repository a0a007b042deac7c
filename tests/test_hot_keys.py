"""A key holding a third of all rows: results stay exact and whole."""

import datetime as dt

from pyspark.sql import functions as F

from fleetstats.operators import audits, summaries
from fleetstats.sources.tables import FACT_COLUMNS


def hot_facts(spark, n=9000):
    """Invented rows: every third row is the same drive-day copied (serial HOT)."""
    base = spark.range(n).select(
        F.lit("a.zip").alias("path"),
        F.concat(F.lit("2020-01-"), F.lpad(((F.col("id") % 28) + 1).cast("string"), 2, "0"),
                 F.lit(".csv")).alias("member"),
        F.when(F.col("id") % 3 == 0, F.lit("2020-01-05"))
        .otherwise(F.concat(F.lit("2020-01-"),
                            F.lpad(((F.col("id") % 28) + 1).cast("string"), 2, "0")))
        .alias("date"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .otherwise(F.concat(F.lit("S"), (F.col("id") % 500).cast("string"))).alias("serial_number"),
        F.when(F.col("id") % 3 == 0, F.lit("ST4000")).otherwise(F.lit("WDC 1")).alias("model"),
        F.when(F.col("id") % 300 == 0, F.lit("1")).otherwise(F.lit("0")).alias("failure"))
    rest = [F.lit(None).cast("string").alias(c) for c in FACT_COLUMNS if c not in base.columns]
    return base.select(*base.columns, *rest).select(*FACT_COLUMNS).repartition(8)


def test_hot_serial_lifespan_and_distinct(spark):
    facts = hot_facts(spark)
    spans = {r["serial_number"]: r for r in summaries.drive_lifespans(facts).collect()}
    assert spans["HOT"]["rows"] == 3000
    assert spans["HOT"]["observed_days"] == 1
    assert spans["HOT"]["first_date"] == dt.date(2020, 1, 5)
    assert spans["HOT"]["failed"] is True
    assert sum(r["rows"] for r in spans.values()) == 9000
    yearly = summaries.distinct_drives_yearly(facts).collect()
    assert [(r["year"], r["drives"]) for r in yearly] == [(2020, 501)]


def test_hot_copies_in_duplicates(spark):
    facts = hot_facts(spark)
    dups = {(r["date"], r["serial_number"]): r for r in audits.duplicate_drive_days(facts).collect()}
    hot = dups[(dt.date(2020, 1, 5), "HOT")]
    # The HOT rows differ only in their member name (28 days of files) and
    # failure flag, so readings are (failure 0/1) and sources are 28 members.
    assert hot["rows"] == 3000
    assert hot["members"] == 28
    assert hot["variants"] == 2


def test_hot_model_counts(spark):
    facts = hot_facts(spark)
    models = {r["model"]: (r["drive_count"], r["drive_failures"])
              for r in summaries.model_failures(facts).collect()}
    assert models == {"ST4000": (3000, 30), "WDC 1": (6000, 0)}
