"""Quantiles of SMART readings over any period, from small daily summaries.

The summaries are KLL sketches. They merge without losing accuracy, so a month
or a year is a merge of its days, and the facts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import null_if_token
from fleetstats.operators.failure_risk import finite_number
from fleetstats.operators.summaries import day_column

#: Size of a sketch. At 1000, ranks are off by less than 0.5 percent.
SKETCH_SIZE = 1000
RANKS = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def daily_smart_sketches(df: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """A sketch of the readings per ``model``, ``attribute`` and ``date``.

    Attributes are the columns ``smart_<n>_raw``; only finite numbers are
    readings. Rows without a day or a model are left out.
    """
    attributes = [c for c in df.columns if c.startswith("smart_") and c.endswith("_raw")]
    day, model = day_column(df), null_if_token("model")
    wide = (df.where(day.isNotNull() & model.isNotNull())
            .groupBy(model.alias("model"), day.alias("date"))
            .agg(*[F.kll_sketch_agg_double(finite_number(c), F.lit(size)).alias(c) for c in attributes]))
    return (wide.unpivot(["model", "date"], attributes, "attribute", "sketch")
            .where(F.kll_sketch_get_n_double("sketch") > 0))


def quantiles_from_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    """Readings and quantiles per model, attribute and ``period`` of the sketches' dates."""
    merged = sketches.groupBy("model", "attribute", period).agg(
        F.kll_merge_agg_double("sketch").alias("sketch"))
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, RANKS.values())))
    kept = [c for c in merged.columns if c != "sketch"]
    return (merged.select(*kept, F.kll_sketch_get_n_double("sketch").alias("readings"), found.alias("q"))
            .select(*kept, "readings", *[F.col("q")[k].alias(name) for k, name in enumerate(RANKS)]))
