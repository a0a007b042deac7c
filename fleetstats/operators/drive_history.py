"""What became of each drive: reporting gaps, pod slots, departures and spares.

All reports reduce the facts to one row per drive and day, or per drive, before
anything else, so a serial with very many rows is folded inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.functions import brand_of, failure_flag, null_if_token, numeric_value
from fleetstats.operators.failure_risk import DAYS_A_YEAR, HOURS_A_YEAR, drive_survival_by_age
from fleetstats.operators.summaries import day_column

SLOT = ("datacenter", "cluster_id", "vault_id", "pod_id", "pod_slot_num")
#: Days without a row after which a drive counts as departed.
SILENT_DAYS = 30


def trimmed_serial(column: str = "serial_number") -> Column:
    """The serial without surrounding spaces, null when it is missing."""
    return null_if_token(F.trim(column))


def slot_succession(changes: DataFrame) -> DataFrame:
    """Every stay of a drive in a pod slot, and the drive that followed it.

    ``changes`` is the service log. A stay is a longest run of a slot's entries
    of one drive, by time and ``change_id``, so an entry that was logged twice
    and a drive that was taken out and put back start none. ``days_empty`` counts
    from a removal to the next stay; it is null where the last entry is no
    removal. Entries without a serial are left out.
    """
    slot = Window.partitionBy(*SLOT)
    order = F.struct("logged_at", "change_id")
    entries = (changes.withColumn("serial_number", trimmed_serial())
               .where("serial_number IS NOT NULL")
               .withColumn("before", F.lag("serial_number").over(slot.orderBy("logged_at", "change_id")))
               .withColumn("stay", F.count_if(~F.col("serial_number").eqNullSafe(F.col("before"))).over(
                   slot.orderBy("logged_at", "change_id"))))
    stays = entries.groupBy(*SLOT, "stay").agg(
        F.min_by("change_id", order).alias("change_id"), F.first("serial_number").alias("serial_number"),
        F.min("logged_at").alias("first_logged_at"), F.max("logged_at").alias("last_logged_at"),
        F.max_by("reason", order).alias("reason"), F.max_by("action", order).alias("action"))
    follower = slot.orderBy("stay")
    empty = F.date_diff(F.lead("first_logged_at").over(follower), "last_logged_at")
    return stays.select(
        "change_id", *SLOT, "serial_number", "first_logged_at", "last_logged_at", "reason",
        F.lead("serial_number").over(follower).alias("next_serial_number"),
        F.when(F.col("action") == "removed", empty).alias("days_empty"))


def reporting_gaps(df: DataFrame) -> DataFrame:
    """Each drive's unbroken reporting spans and the days missed after each.

    Days count only where any drive reported, so a day without a snapshot breaks
    no span. Rows without a serial or a day are left out; repeated rows and the
    member of a row do not matter. The last span of a drive has no missed days.
    """
    seen = (df.select(trimmed_serial().alias("serial_number"), day_column(df).alias("day"))
            .where("serial_number IS NOT NULL AND day IS NOT NULL").distinct())
    # One row for each calendar day at most.
    days = seen.select("day").distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("day")).cast("long"))
    drive = Window.partitionBy("serial_number")
    spans = (seen.join(days, "day")
             .withColumn("span", F.col("number") - F.row_number().over(drive.orderBy("number")))
             .groupBy("serial_number", "span")
             .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                  F.count(F.lit(1)).alias("days"), F.max("number").alias("last")))
    # The span number grows by the days missed.
    missed = F.lead("span").over(drive.orderBy("span")) - F.col("span")
    return spans.select("serial_number", "first_date", "last_date", "days", missed.alias("missed_days"))


def fleet_departures(df: DataFrame, changes: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """Every drive that stopped reporting: ``failed``, ``removed`` or ``silent``.

    A drive has departed when its latest day is at least ``days`` days before the
    latest of all. Its last entry in the service log tells whether it was taken
    out, when and why. Drives that occur only in the log are absent.
    """
    latest = df.agg(F.max(day_column(df))).first()[0]
    drives = (df.groupBy(trimmed_serial().alias("serial_number"))
              .agg(F.max(day_column(df)).alias("last_date"), F.max(failure_flag("failure")).alias("failed"))
              .where(F.col("serial_number").isNotNull()
                     & (F.col("last_date") <= F.date_sub(F.lit(latest).cast("date"), days))))
    log = (changes.groupBy(trimmed_serial().alias("serial_number"))
           .agg(F.max_by(F.struct("action", "logged_at", "reason"), F.struct("logged_at", "change_id"))
                .alias("entry")).where("serial_number IS NOT NULL"))
    removed = F.coalesce(F.col("entry.action") == "removed", F.lit(False))
    return drives.join(log, "serial_number", "left").select(
        "serial_number", "last_date",
        F.when(F.col("failed") == 1, "failed").when(removed, "removed").otherwise("silent").alias("status"),
        F.when(removed, F.col("entry.logged_at")).alias("removed_at"),
        F.when(removed, F.col("entry.reason")).alias("reason"))


def spare_drives_forecast(df: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """Per model, the drives in service and the failures to expect within a year.

    A drive fails with probability 1 - exp(-rate), where the rate is that of its
    brand at its age in failures per drive-year. In service are drives with a row
    in the last ``days`` days and no failed row. Model and age come from the last
    day that has both, the highest age and then the first model where rows tie;
    drives without such a row are left out.
    """
    hours, day, model = numeric_value("smart_9_raw"), day_column(df), null_if_token("model")
    age = F.when((hours >= 0) & (hours < float("inf")), F.floor(hours / HOURS_A_YEAR))
    drives = (df.groupBy(trimmed_serial().alias("serial_number"))
              .agg(F.max(day).alias("last_date"), F.max(failure_flag("failure")).alias("failed"),
                   F.min(F.when(day.isNotNull() & age.isNotNull() & model.isNotNull(), F.struct(
                       (-F.unix_date(day)).alias("day"), (-age).alias("age"), model.alias("model"))))
                   .alias("last"))
              .where("serial_number IS NOT NULL"))
    latest = drives.agg(F.max("last_date")).first()[0]
    serving = drives.where((F.col("last_date") > F.date_sub(F.lit(latest).cast("date"), days))
                           & (F.col("failed") == 0) & F.col("last").isNotNull())
    rates = drive_survival_by_age(df).select(
        "brand", "age_years", (F.col("drive_failures") / (F.col("drive_days") / DAYS_A_YEAR)).alias("rate"))
    return (serving.groupBy(F.col("last.model").alias("model"), (-F.col("last.age")).alias("age_years"))
            .agg(F.count(F.lit(1)).alias("drives")).withColumn("brand", brand_of("model"))
            .join(rates, ["brand", "age_years"]).groupBy("model", "brand")
            .agg(F.sum("drives").alias("drives"),
                 F.sum(F.col("drives") * (1 - F.exp(-F.col("rate")))).alias("expected_failures")))


def current_fleet(df: DataFrame) -> DataFrame:
    """One record per drive: its last day, model, brand and place, and whether it ever failed.

    The model and each part of the place are those of the drive's last day with
    a value in that column, the first one in text order where rows of that day
    differ. A late row so fills what is missing and replaces nothing newer. Rows
    without a serial or a real date are left out. One aggregation that also
    runs over a stream, whatever the order of arrival.
    """
    # Text is read once per row here; the aggregation below uses each value several times.
    rows = df.select(trimmed_serial().alias("serial_number"), day_column(df).alias("day"),
                     failure_flag("failure").alias("failed"),
                     *[null_if_token(c).alias(c) for c in ("model", *SLOT)])

    def latest(column: str) -> Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct(
            (-F.unix_date("day")).alias("day"), F.col(column).alias("value"))))

    drives = (rows.where("serial_number IS NOT NULL AND day IS NOT NULL").groupBy("serial_number")
              .agg(F.max("day").alias("last_date"), *[latest(c).alias(c) for c in ("model", *SLOT)],
                   F.max("failed").alias("failed")))
    return drives.select("serial_number", "last_date", F.col("model.value").alias("model"),
                         brand_of(F.col("model.value")).alias("brand"),
                         *[F.col(f"{c}.value").alias(c) for c in SLOT], (F.col("failed") == 1).alias("failed"))
