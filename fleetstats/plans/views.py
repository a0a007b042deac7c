"""Fleet tables and summaries as temporary views for ``spark.sql``.

Analysts who prefer SQL get the same definitions as the DataFrame jobs: the
views are the library's lazy plans, so a query over ``daily_summary`` is
planned, pruned and aggregated exactly like ``summaries.daily_summary``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetstats.operators import cleaning, summaries
from fleetstats.sources.tables import read_table

RAW_TABLES = ("drive_days", "archive_members", "landed_archives", "ingest_ledger")


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Register the fleet tables and their summaries as temporary views.

    Raw tables keep their names; derived views are ``facts_typed``,
    ``facts_branded``, ``daily_summary``, ``yearly_summary``,
    ``quarterly_summary``, ``yearly_brand_summary``, ``yearly_brand_failures``,
    ``brand_totals``, ``model_failures`` and ``failure_events``. Returns the
    names registered, each with ``prefix`` in front.
    """
    names = []

    def put(name, df):
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)

    for t in RAW_TABLES:
        put(t, read_table(spark, tables_dir, t))
    facts = read_table(spark, tables_dir, "drive_days")
    put("facts_typed", cleaning.type_raw_facts(facts))
    put("facts_branded", cleaning.classify_brand(facts))
    put("daily_summary", summaries.daily_summary(facts))
    put("yearly_summary", summaries.yearly_summary(facts))
    put("quarterly_summary", summaries.quarterly_summary(facts))
    put("yearly_brand_summary", summaries.yearly_brand_summary(facts))
    put("yearly_brand_failures", summaries.yearly_brand_failures(facts))
    put("brand_totals", summaries.brand_totals(facts))
    put("model_failures", summaries.model_failures(facts))
    put("failure_events", summaries.failure_events(facts))
    return names
