"""Fleet summaries: drive-days and failures per day, year, quarter and brand.

Both measures are additive: ``drive_count`` counts rows whose serial number
is present (drive-days, not distinct drives) and ``drive_failures`` counts
rows whose failure value is 1, whether or not the serial is present. Every
summary is one hash aggregation whose partial step runs before the shuffle,
so a key holding a third of all rows still sends one partial row per task.
Repeated rows count every time and days without rows are absent; rows
without a real date form one null-day group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstats.functions import (
    brand_of,
    day_of,
    drive_serial,
    failure_flag,
    is_drive,
    null_if_token,
)


def day_column(df: DataFrame, column: str = "date") -> Column:
    """The snapshot day of each row, whether ``column`` is text or a DATE."""
    if isinstance(df.schema[column].dataType, T.DateType):
        return F.col(column)
    return day_of(column)


def measured(df: DataFrame, with_brand: bool = False) -> DataFrame:
    """The narrow projection all summaries aggregate: day, flags, brand.

    Only ``date``, ``serial_number``, ``failure`` (and ``model``) are read,
    so a columnar scan decodes nothing else.
    """
    cols = [
        day_column(df).alias("day"),
        is_drive("serial_number").alias("is_drive"),
        failure_flag("failure").alias("failed"),
    ]
    if with_brand:
        cols.append(brand_of("model").alias("brand"))
    return df.select(cols)


def _measures() -> list[Column]:
    return [
        F.count_if(F.col("is_drive")).alias("drive_count"),
        F.sum(F.col("failed")).cast("bigint").alias("drive_failures"),
    ]


def daily_summary(df: DataFrame) -> DataFrame:
    """Per day: ``date DATE, drive_count BIGINT, drive_failures BIGINT``."""
    return (measured(df).groupBy(F.col("day").alias("date")).agg(*_measures()))


def yearly_summary(df: DataFrame) -> DataFrame:
    """Per calendar year: ``year INT, drive_count BIGINT, drive_failures BIGINT``."""
    return (measured(df).groupBy(F.year("day").alias("year")).agg(*_measures()))


def quarterly_summary(df: DataFrame) -> DataFrame:
    """Per calendar quarter of the row's own date (not of its archive)."""
    return (measured(df)
            .groupBy(F.year("day").alias("year"), F.quarter("day").alias("quarter"))
            .agg(*_measures()))


def daily_brand_summary(df: DataFrame) -> DataFrame:
    """Per (day, brand): the daily series split by brand."""
    return (measured(df, with_brand=True)
            .groupBy(F.col("day").alias("date"), "brand").agg(*_measures()))


def yearly_brand_summary(df: DataFrame) -> DataFrame:
    """Per (year, brand): drive-days and failures."""
    return (measured(df, with_brand=True)
            .groupBy(F.year("day").alias("year"), "brand").agg(*_measures()))


def yearly_brand_failures(df: DataFrame) -> DataFrame:
    """Failures per (year, brand); observed pairs without failures give 0."""
    return (measured(df, with_brand=True)
            .groupBy(F.year("day").alias("year"), "brand")
            .agg(F.sum("failed").cast("bigint").alias("drive_failures")))


def brand_totals(df: DataFrame) -> DataFrame:
    """Per brand over the whole period; rows with bad dates count too."""
    return (measured(df, with_brand=True).groupBy("brand").agg(*_measures()))


def model_failures(df: DataFrame) -> DataFrame:
    """Per exact model text (a missing model is one null group), with brand."""
    model = null_if_token("model")
    return (df.select(model.alias("model"),
                      is_drive("serial_number").alias("is_drive"),
                      failure_flag("failure").alias("failed"))
            .groupBy("model").agg(*_measures())
            .select("model", brand_of("model").alias("brand"),
                    "drive_count", "drive_failures"))


def failure_events(df: DataFrame) -> DataFrame:
    """Every failed row with its source, day, drive, model and brand.

    A filter and a projection: no shuffle, and repeated rows stay repeated.
    """
    model = null_if_token("model")
    return (df.where(failure_flag("failure") == 1)
            .select("path", "member", day_column(df).alias("date"),
                    null_if_token("serial_number").alias("serial_number"),
                    model.alias("model"), brand_of(model).alias("brand")))


def day_brand_rollup(df: DataFrame) -> DataFrame:
    """Counts per (day, brand): the small additive base of all summaries.

    Its size is bounded by days times brands, not by the facts, so it can be
    materialised once and summed into daily, yearly and brand tables without
    reading the facts again.
    """
    return (measured(df, with_brand=True)
            .groupBy("day", "brand").agg(*_measures()))


def daily_from_rollup(rollup: DataFrame) -> DataFrame:
    return (rollup.groupBy(F.col("day").alias("date"))
            .agg(F.sum("drive_count").cast("bigint").alias("drive_count"),
                 F.sum("drive_failures").cast("bigint").alias("drive_failures")))


def yearly_from_rollup(rollup: DataFrame) -> DataFrame:
    return (rollup.groupBy(F.year("day").alias("year"))
            .agg(F.sum("drive_count").cast("bigint").alias("drive_count"),
                 F.sum("drive_failures").cast("bigint").alias("drive_failures")))


def yearly_brand_failures_from_rollup(rollup: DataFrame) -> DataFrame:
    return (rollup.groupBy(F.year("day").alias("year"), "brand")
            .agg(F.sum("drive_failures").cast("bigint").alias("drive_failures")))


def distinct_drives_yearly(df: DataFrame) -> DataFrame:
    """Distinct serials seen, and distinct serials failed, per calendar year.

    Two aggregations instead of a distinct aggregate: (year, serial) pairs
    are first reduced with a partial aggregation, then counted per year.
    The second shuffle carries at most one row per drive and year. Rows
    without a serial fall into one null-serial pair per year, so a year that
    holds only such rows still gets a row, with zero drives.
    """
    pairs = (df.select(F.year(day_column(df)).alias("year"),
                       F.when(is_drive("serial_number"), drive_serial("serial_number"))
                       .alias("serial"),
                       failure_flag("failure").alias("failed"))
             .groupBy("year", "serial").agg(F.max("failed").alias("failed")))
    return pairs.groupBy("year").agg(
        F.count("serial").alias("drives"),
        F.count_if(F.col("serial").isNotNull() & (F.col("failed") == 1))
        .alias("failed_drives"))


def distinct_drives_yearly_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct drives and failed drives per year.

    One aggregation with fixed-size sketches per group: the shuffle carries a
    sketch per task and year whatever the number of drives. ``rsd`` is the
    relative standard deviation of each estimate (the default keeps a 10%
    error beyond five deviations); an empty set estimates 0.
    """
    serial = F.when(is_drive("serial_number"), drive_serial("serial_number"))
    failed_serial = F.when(failure_flag("failure") == 1, serial)
    return (df.select(F.year(day_column(df)).alias("year"),
                      serial.alias("serial"), failed_serial.alias("failed_serial"))
            .groupBy("year")
            .agg(F.approx_count_distinct("serial", rsd).alias("drives"),
                 F.approx_count_distinct("failed_serial", rsd).alias("failed_drives")))


def drive_lifespans(df: DataFrame) -> DataFrame:
    """Per serial: first and last day, days observed, rows and failure.

    Two aggregations, each with its partial step before its shuffle: rows
    fold into (serial, day) pairs, then pairs into serials. A serial that
    holds a large share of all rows (a placeholder serial, or a flood of
    copied rows) is collapsed to one row per task and day before the first
    shuffle and to one row per task before the second, so no task receives
    its raw rows. Distinct days are counted without a distinct aggregate.
    """
    per_day = (df.where(is_drive("serial_number"))
               .select(drive_serial("serial_number").alias("serial_number"),
                       day_column(df).alias("day"),
                       failure_flag("failure").alias("failed"))
               .groupBy("serial_number", "day")
               .agg(F.count("*").alias("rows"), F.max("failed").alias("failed")))
    return (per_day.groupBy("serial_number")
            .agg(F.min("day").alias("first_date"),
                 F.max("day").alias("last_date"),
                 F.count("day").alias("observed_days"),
                 F.sum("rows").cast("bigint").alias("rows"),
                 (F.max("failed") == 1).alias("failed")))


def annualized_failure_rate(df: DataFrame) -> DataFrame:
    """Failures per drive-year, in percent, per calendar year and brand.

    ``afr_percent`` = failed rows / (drive-days / 365) x 100, the usual
    reliability figure of a drive fleet; null when a group has no drive-days.
    Built on the same single aggregation as ``yearly_brand_summary``.
    """
    counts = yearly_brand_summary(df)
    rate = F.when(F.col("drive_count") > 0,
                  F.col("drive_failures") * F.lit(36500.0) / F.col("drive_count"))
    return counts.select("year", "brand", F.col("drive_count").alias("drive_days"),
                         "drive_failures", rate.alias("afr_percent"))


def model_annualized_failure_rate(df: DataFrame) -> DataFrame:
    """Failures per drive-year, in percent, per exact model text and calendar year.

    A missing model (null or token) is one null-model group. ``drive_days``
    lets a reader set aside models with too little exposure for a stable
    rate; nothing is filtered here.
    """
    model = null_if_token("model")
    counts = (df.select(F.year(day_column(df)).alias("year"), model.alias("model"),
                        is_drive("serial_number").alias("is_drive"),
                        failure_flag("failure").alias("failed"))
              .groupBy("year", "model").agg(*_measures()))
    rate = F.when(F.col("drive_count") > 0,
                  F.col("drive_failures") * F.lit(36500.0) / F.col("drive_count"))
    return counts.select("year", "model", brand_of("model").alias("brand"),
                         F.col("drive_count").alias("drive_days"), "drive_failures",
                         rate.alias("afr_percent"))


def daily_drive_sketches(df: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Mergeable HyperLogLog sketches of drives and failed drives per day.

    Stored once per day (a few kilobytes each), the sketches merge into any
    period with ``distinct_drives_from_sketches`` without reading the facts
    again, so distinct counts can be kept up to date as archives arrive.
    """
    serial = F.when(is_drive("serial_number"), drive_serial("serial_number"))
    failed_serial = F.when(failure_flag("failure") == 1, serial)
    return (df.select(day_column(df).alias("date"), serial.alias("serial"),
                      failed_serial.alias("failed_serial"))
            .groupBy("date")
            .agg(F.hll_sketch_agg("serial", lg_config_k).alias("drives_sketch"),
                 F.hll_sketch_agg("failed_serial", lg_config_k).alias("failed_sketch")))


def distinct_drives_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated distinct drives and failed drives per year from daily sketches."""
    return (sketches.groupBy(F.year("date").alias("year"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("drives_sketch")).alias("drives"),
                 F.hll_sketch_estimate(F.hll_union_agg("failed_sketch"))
                 .alias("failed_drives")))
