"""Archives that were delivered again: what changed, and taking them in anew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.operators.ledger import read_ledger
from fleetstats.operators.serving import read_daily_summary
from fleetstats.plans.facts_table import read_facts
from fleetstats.plans.ingest import archive_rows, reingest_archives, rows_of
from fleetstats.plans.pipeline import DAILY_TABLE
from fleetstats.plans.refresh import publish_latest
from fleetstats.session import ensure_checkpoint_dir
from fleetstats.sources.tables import DATA_COLUMNS

MEMBER = ["path", "member"]


def member_digests(rows: DataFrame, columns) -> DataFrame:
    """Per member, its number of rows and two sums of row hashes, whatever their order."""
    # A null is told apart from any text, and from a null in another column.
    values = [F.coalesce(F.col(c), F.lit("\0")) for c in columns]

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)"))

    return rows.groupBy(*MEMBER).agg(F.struct(
        F.count(F.lit(1)).alias("rows"), total(1).alias("one"), total(2).alias("two")).alias("digest"))


def changed_rows(before: DataFrame, after: DataFrame, columns=DATA_COLUMNS) -> DataFrame:
    """Every distinct row whose number of copies differs between two deliveries.

    Returns ``path``, ``member``, the data columns, ``change`` (``added`` or
    ``removed``) and ``copies``. Nulls equal each other, and the order of rows does
    not matter. Rows are compared only in members whose digests differ.
    """
    old, new = member_digests(before, columns), member_digests(after, columns)
    changed = (old.join(new.withColumnRenamed("digest", "now"), MEMBER, "full")
               .where(~F.col("digest").eqNullSafe(F.col("now"))).select(*MEMBER))
    both = (before.select(*MEMBER, *columns, F.lit(-1).alias("step"))
            .union(after.select(*MEMBER, *columns, F.lit(1).alias("step")))
            .join(changed, MEMBER, "left_semi"))
    return (both.groupBy(*MEMBER, *columns).agg(F.sum("step").alias("step")).where("step <> 0")
            .select(*MEMBER, *columns, F.when(F.col("step") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("step").alias("copies")))


def redelivered_archive_diff(spark: SparkSession, archives: DataFrame, facts_path: str,
                             root: str | None = None) -> DataFrame:
    """What archives that arrived again would change in the raw facts, row by row.

    ``archives`` are opened at ``root/path``. Their rows are stored once, since
    each archive is slow to read.
    """
    ensure_checkpoint_dir(spark)
    after = archive_rows(archives, root).checkpoint()
    before = rows_of(read_facts(spark, facts_path), archives)
    return changed_rows(before, after)


def restate_archives(spark: SparkSession, archives: DataFrame, facts_path: str, ledger_path: str,
                     out_dir: str, root: str | None = None) -> DataFrame:
    """Take corrected archives in again, publish anew and report the days that changed.

    Only the facts of ``archives`` are replaced. Returns ``date``, the published
    counts and those published before, for every day where they differ; a late
    row changes its own day. After a stop the job can run again: facts are
    replaced whole, and days are reported by the run that publishes them.
    """
    ensure_checkpoint_dir(spark)
    table = f"{out_dir.rstrip('/')}/{DAILY_TABLE}"
    before = read_daily_summary(spark, table).select(
        "date", F.col("drive_count").alias("drive_count_before"),
        F.col("drive_failures").alias("drive_failures_before")).checkpoint()
    reingest_archives(spark, archives, facts_path, ledger_path, root)
    publish_latest(spark, facts_path, read_ledger(spark, ledger_path), out_dir)
    counts = ["drive_count", "drive_failures"]
    joined = read_daily_summary(spark, table).join(before, "date", "full")
    same = F.lit(True)
    for c in counts:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_before"))
    return joined.where(~same).select(
        F.nullif("date", F.lit("")).cast("date").alias("date"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in (*counts, *(f"{c}_before" for c in counts))])
