"""The recurring job: from landed archives to published summaries."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.operators.ledger import read_ledger
from fleetstats.plans.ingest import ingest_new_archives, read_facts
from fleetstats.plans.pipeline import run_fleet_summaries
from fleetstats.session import is_missing_path

PUBLISHED_RUN = "published_run"


def _published_run(spark: SparkSession, out_dir: str) -> int | None:
    """The last ingest run whose facts are in the published tables."""
    try:
        return spark.read.schema("run_id long").parquet(f"{out_dir}/{PUBLISHED_RUN}").first()[0]
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return None


def refresh_from_landing(spark: SparkSession, landed: DataFrame, facts_path: str,
                         ledger_path: str, out_dir: str, root: str | None = None,
                         years=None, quarters=None) -> DataFrame:
    """Take in what has landed since the last run and publish the summaries.

    The first run takes in everything; later ones only archives without a
    ``done`` ledger entry. The tables of ``run_fleet_summaries`` are replaced
    when the ledger holds a run that they do not reflect yet, so a run that
    stopped before publishing is made up for and an idle one reads no facts.
    An unreadable archive fails the job by name and leaves facts and tables
    as they were. Returns the archives of this run.
    """
    taken = ingest_new_archives(spark, landed, facts_path, ledger_path, root, years, quarters)
    publish_latest(spark, facts_path, read_ledger(spark, ledger_path), out_dir)
    return taken


def publish_latest(spark: SparkSession, facts_path: str, ledger: DataFrame, out_dir: str) -> None:
    """Publish the summaries unless they reflect the last finished run already."""
    out_dir = out_dir.rstrip("/")
    latest = ledger.where("status = 'done'").agg(F.max("run_id")).first()[0]
    if latest is not None and latest != _published_run(spark, out_dir):
        run_fleet_summaries(spark, read_facts(spark, facts_path, every_column=False), out_dir)
        spark.createDataFrame([(latest,)], "run_id long").coalesce(1).write.mode(
            "overwrite").parquet(f"{out_dir}/{PUBLISHED_RUN}")
