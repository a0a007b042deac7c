"""Ingest and data-quality audits over raw facts and archive listings.

Audits join small per-member or per-archive aggregates, never raw rows with
raw rows: the facts are first reduced by a partial aggregation to one row
per key, so the joins carry at most one row per member or archive and
adaptive execution may broadcast a side once it has measured it. The one
row-level join, in the duplicate report, is a semi join of rows against the
keys found repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import (
    MISSING_VALUE_TOKENS,
    day_of,
    drive_serial,
    failure_flag,
    is_drive,
    member_day,
)
from fleetstats.sources.archives import filter_data_members
from fleetstats.sources.tables import DATA_COLUMNS


def header_width(header: str = "header"):
    """Number of comma-separated names in a CSV header line (null stays null)."""
    h = F.col(header)
    return F.when(h.isNotNull(), F.size(F.split(h, ",", -1))).cast("int")


def member_counts(facts: DataFrame) -> DataFrame:
    """Rows, drive rows and failed rows per (path, member) of the facts."""
    return (facts.select("path", "member",
                         is_drive("serial_number").alias("is_drive"),
                         failure_flag("failure").alias("failed"))
            .groupBy("path", "member")
            .agg(F.count("*").alias("rows"),
                 F.count_if("is_drive").alias("drive_rows"),
                 F.sum("failed").cast("bigint").alias("failed_rows")))


def member_row_audit(members: DataFrame, facts: DataFrame) -> DataFrame:
    """Per data member: header width and the rows taken from it."""
    data = filter_data_members(members).select(
        "path", "member", header_width("header").alias("header_columns"))
    counts = member_counts(facts)
    return (data.join(counts, ["path", "member"], "left")
            .select("path", "member", "header_columns",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "drive_rows", "failed_rows")]))


def header_drift_report(members: DataFrame) -> DataFrame:
    """Each distinct data-member header: width, members and days spanned."""
    data = filter_data_members(members).select(
        "header", member_day("member").alias("day"))
    return (data.groupBy("header")
            .agg(F.count("*").alias("members"),
                 F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"))
            .select("header", header_width("header").alias("columns"),
                    "members", "first_day", "last_day"))


def null_token_audit(facts: DataFrame, columns=DATA_COLUMNS,
                     tokens=MISSING_VALUE_TOKENS) -> DataFrame:
    """Per (column, token): rows holding that missing-value token, or null.

    The columns are unpivoted inside the scan's stage and filtered to nulls
    and tokens before the partial aggregation, so only a handful of
    (column, token) counts per task are shuffled.
    """
    long = facts.select(*columns).unpivot(
        ids=[], values=list(columns), variableColumnName="column",
        valueColumnName="token")
    token = F.col("token")
    return (long.where(token.isNull() | token.isin(*tokens))
            .groupBy("column", "token").agg(F.count("*").alias("rows")))


def late_rows_report(facts: DataFrame) -> DataFrame:
    """Rows filed in a member dated after the row's own day."""
    day = day_of("date")
    mday = member_day("member")
    return (facts.select("path", "member", "serial_number",
                         day.alias("date"), mday.alias("member_date"))
            .where(F.col("date") < F.col("member_date"))
            .select("path", "member", "serial_number", "date", "member_date",
                    F.datediff("member_date", "date").cast("int").alias("days_late")))


def _digest(*columns: str) -> Column:
    """Two hashes of the columns' values and of which of them are null."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("one"), F.xxhash64(F.lit(2), *values).alias("two"))


def duplicate_drive_days(facts: DataFrame) -> DataFrame:
    """Drive-days reported more than once: copies versus conflicting readings.

    Repeated (day, serial) keys are found first from a narrow projection of
    the two key columns, so the shuffle over all rows carries only keys.
    Only the rows of repeated keys are then gathered; adaptive execution
    broadcasts the repeated keys when their measured size allows and falls back
    to a sort-merge join otherwise, which shuffles all rows. So members and
    readings travel as 128-bit digests, which tell nulls from any text.
    """
    day = day_of("date")
    rows = (facts.where(is_drive("serial_number") & day.isNotNull())
            .select(day.alias("date"),
                    drive_serial("serial_number").alias("serial_number"),
                    _digest("path", "member").alias("source"),
                    _digest(*DATA_COLUMNS).alias("reading")))
    repeated = (rows.groupBy("date", "serial_number").agg(F.count("*").alias("n"))
                .where(F.col("n") >= 2).select("date", "serial_number"))
    return (rows.join(repeated, ["date", "serial_number"], "left_semi")
            .groupBy("date", "serial_number")
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("source").alias("members"),
                 F.count_distinct("reading").alias("variants")))


def archive_day_coverage(archives: DataFrame, members: DataFrame,
                         facts: DataFrame) -> DataFrame:
    """Per archive: days of its quarter with a data member, and empty members.

    ``archives`` is the output of ``scan_archives``. A member covers the day
    in its file name when that day lies inside the archive's quarter.
    """
    a = archives.select(
        "path", "year", "quarter",
        F.make_date("year", (F.col("quarter") - 1) * 3 + 1, F.lit(1)).alias("q_start"))
    a = a.withColumn("q_end", F.add_months("q_start", 3))
    data = filter_data_members(members).select(
        "path", "member", member_day("member").alias("day"))
    seen = member_counts(facts).select("path", "member", F.lit(True).alias("has_rows"))
    per_member = (data.join(seen, ["path", "member"], "left")
                  .join(a.select("path", "q_start", "q_end"), "path"))
    in_quarter = (F.col("day") >= F.col("q_start")) & (F.col("day") < F.col("q_end"))
    stats = per_member.groupBy("path").agg(
        F.count("*").alias("data_members"),
        F.count_distinct(F.when(in_quarter, F.col("day"))).alias("covered_days"),
        F.count_if(F.col("has_rows").isNull()).alias("empty_members"))
    days = F.datediff("q_end", "q_start").cast("int")
    return (a.join(stats, "path", "left")
            .select("path", "year", "quarter", days.alias("calendar_days"),
                    F.coalesce("data_members", F.lit(0)).cast("bigint").alias("data_members"),
                    (days - F.coalesce("covered_days", F.lit(0))).cast("int")
                    .alias("missing_days"),
                    F.coalesce("empty_members", F.lit(0)).cast("bigint")
                    .alias("empty_members")))
