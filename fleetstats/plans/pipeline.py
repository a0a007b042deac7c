"""One job from raw facts to the three published fleet tables.

The facts are read once: a single aggregation reduces them to counts per
(day, brand), which are checkpointed in the shared folder. That table is
bounded by days times brands, whatever the fleet size, and the daily, yearly
and yearly-by-brand tables are sums over it. Every run replaces all three
tables, so a rerun on the same facts leaves them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstats.operators import summaries
from fleetstats.operators.publish import publish_table
from fleetstats.operators.serving import read_daily_summary
from fleetstats.session import ensure_checkpoint_dir
from fleetstats.sources.tables import (
    SERVED_DAILY_SCHEMA,
    SERVED_YEARLY_BRAND_SCHEMA,
    SERVED_YEARLY_SCHEMA,
)

DAILY_TABLE = "daily_summary"
YEARLY_TABLE = "yearly_summary"
YEARLY_BRAND_TABLE = "yearly_brand_failures"


def run_fleet_summaries(spark: SparkSession, facts: DataFrame, out_dir: str) -> DataFrame:
    """Publish the daily, yearly and yearly-by-brand tables under ``out_dir``.

    Returns the published daily table, read back in date order.
    """
    ensure_checkpoint_dir(spark)
    rollup = summaries.day_brand_rollup(facts).checkpoint(eager=True)
    base = out_dir.rstrip("/")
    publish_table(summaries.daily_from_rollup(rollup), f"{base}/{DAILY_TABLE}",
                  SERVED_DAILY_SCHEMA, ["date"], fill_text=True)
    publish_table(summaries.yearly_from_rollup(rollup), f"{base}/{YEARLY_TABLE}",
                  SERVED_YEARLY_SCHEMA, ["year"])
    publish_table(summaries.yearly_brand_failures_from_rollup(rollup),
                  f"{base}/{YEARLY_BRAND_TABLE}", SERVED_YEARLY_BRAND_SCHEMA,
                  ["year", "brand"])
    return read_daily_summary(spark, f"{base}/{DAILY_TABLE}")
