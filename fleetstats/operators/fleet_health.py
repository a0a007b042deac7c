"""What single drives report: installed capacity and early signs of wear.

Both reports first reduce the facts to one row per drive (and year), with
partial aggregation before the only shuffle of raw rows, and work on that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import (
    brand_of,
    drive_serial,
    failure_flag,
    is_drive,
    null_if_token,
    numeric_value,
)
from fleetstats.operators.summaries import day_column
from fleetstats.session import ensure_checkpoint_dir

OUTLIER_SPREADS = 5


def _last(day: Column, value: Column) -> Column:
    """The value on the last day that has one, the largest where days tie."""
    return F.max(F.when(value.isNotNull(), F.struct(day.alias("day"), value.alias("value"))))


def _last_model(day: Column) -> Column:
    """The model on the last day that has one, the first in code-point order where days tie."""
    model = null_if_token("model")
    return F.min(F.when(model.isNotNull(), F.struct(
        (-F.unix_date(day)).alias("day"), model.alias("value"))))["value"]


def capacity_mix_yearly(df: DataFrame) -> DataFrame:
    """Drives and their capacity in bytes per calendar year and brand.

    A drive counts once a year, with its last reported capacity of the year;
    ``-1``, missing and unreadable values are no report, and a drive without
    any is left out of that year. Its brand follows from its last model of
    the year. Rows without a day form a null year.
    """
    day = day_column(df)
    number = F.when(numeric_value("capacity_bytes") > 0, F.btrim(
        F.col("capacity_bytes"), F.lit(" \t\n\r\f\v")).try_cast("decimal(38,10)"))
    capacity = F.when(number == F.floor(number), number.try_cast("bigint"))
    drives = (df.where(is_drive("serial_number"))
              .groupBy(F.year(day).alias("year"), drive_serial("serial_number").alias("serial"))
              .agg(_last(day, capacity)["value"].alias("capacity"),
                   _last_model(day).alias("model"))
              .where("capacity IS NOT NULL"))
    return drives.groupBy("year", brand_of("model").alias("brand")).agg(
        F.count(F.lit(1)).alias("drives"), F.sum("capacity").alias("capacity_bytes"))


def smart_outliers_by_model(df: DataFrame) -> DataFrame:
    """Drives whose latest SMART reading lies far above those of their model.

    Per model and attribute (every ``smart_<n>_raw`` column), the drives'
    latest readings give a median and a spread, the median distance from it,
    at least 1. Readings more than ``OUTLIER_SPREADS`` spreads above the median
    are returned. Rows without a serial or a day are not used, and neither
    are drives without a model.
    """
    attributes = [c for c in df.columns if c.startswith("smart_") and c.endswith("_raw")]
    # Text is read once per row here; the aggregation below uses each value several times.
    rows = (df.where(is_drive("serial_number"))
            .select("serial_number", "model", day_column(df).alias("day"),
                    failure_flag("failure").alias("failed"), *[numeric_value(c).alias(c) for c in attributes])
            .where("day IS NOT NULL")
            .select("serial_number", "model", "day", "failed", *[
                F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in attributes]))
    day = F.col("day")
    drives = (rows.groupBy(drive_serial("serial_number").alias("serial_number"))
              .agg(_last_model(day).alias("model"), (F.max("failed") == 1).alias("failed"),
                   *[_last(day, F.col(c)).alias(c) for c in attributes])
              .where("model IS NOT NULL"))
    # Medians, spreads and readings all come from these few rows, which are made once.
    ensure_checkpoint_dir(df.sparkSession)
    drives = drives.checkpoint()
    readings = (
        drives.select("model", "serial_number", "failed", F.explode(F.array(*[
            F.struct(F.lit(c).alias("attribute"), F.col(c).alias("last")) for c in attributes]))
            .alias("r"))
        .select("model", "serial_number", "failed", "r.attribute",
                F.col("r.last.day").alias("reading_date"), F.col("r.last.value").alias("reading"))
        .where("reading IS NOT NULL"))
    key = ["model", "attribute"]
    above = readings.join(
        readings.groupBy(*key).agg(F.median("reading").alias("model_median")), key)
    spread = above.groupBy(*key).agg(F.greatest(F.lit(1.0), F.median(
        F.abs(F.col("reading") - F.col("model_median")))).alias("spread"))
    return above.join(spread, key).where(
        F.col("reading") > F.col("model_median") + OUTLIER_SPREADS * F.col("spread")).select(
        "model", "attribute", "serial_number", "reading_date", "reading", "model_median", "failed")
