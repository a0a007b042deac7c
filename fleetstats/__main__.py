"""Command line: ``python -m fleetstats <job> ...`` runs one fleet job on Spark.

Jobs:
  refresh    take in new landed archives and publish the summaries; run it regularly
  ingest     take in new landed archives (ledger-driven, restartable)
  summaries  publish the daily, yearly and yearly-by-brand tables in one pass
  validate   split raw facts into clean and quarantined rows
  audit      write the ingest audit reports as Parquet tables

The Spark session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _ints(text: str | None):
    return None if not text else [int(x) for x in text.split(",")]


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fleetstats",
                                     description="Hard-drive fleet jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("refresh", help="take in new archives and publish the summaries")
    p.add_argument("--landing", required=True, help="folder the archives land in")
    p.add_argument("--facts", required=True, help="raw facts table (Parquet, by archive)")
    p.add_argument("--ledger", required=True, help="ingest ledger table")
    p.add_argument("--out", required=True, help="folder of the serving tables")
    p = sub.add_parser("ingest", help="take in landed archives without a 'done' ledger entry")
    p.add_argument("--landing", required=True, help="folder the archives land in")
    p.add_argument("--facts", required=True, help="raw facts table (Parquet, by archive)")
    p.add_argument("--ledger", required=True, help="ingest ledger table")
    p.add_argument("--years", help="comma-separated, default every year")
    p.add_argument("--quarters", help="comma-separated, default every quarter")
    p.add_argument("--archives-per-job", type=int,
                   help="split a large backlog into jobs of about this many archives")
    p = sub.add_parser("summaries", help="publish daily, yearly and yearly-by-brand tables")
    p.add_argument("--facts", required=True, help="raw facts table")
    p.add_argument("--out", required=True, help="folder of the serving tables")
    p = sub.add_parser("validate", help="split raw facts into clean and quarantined rows")
    p.add_argument("--facts", required=True, help="raw facts table")
    p.add_argument("--out", required=True, help="folder of the two outcome tables")
    p = sub.add_parser("audit", help="write the ingest audit reports")
    p.add_argument("--facts", required=True, help="raw facts table")
    p.add_argument("--landing", required=True, help="folder the archives land in")
    p.add_argument("--out", required=True, help="folder of the audit tables")
    args = parser.parse_args(argv)

    from fleetstats.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"fleetstats-{args.job}").getOrCreate()
    apply_recommended_conf(spark)

    if args.job == "refresh":
        from fleetstats.plans.refresh import refresh_from_landing
        from fleetstats.sources.archives import list_landed_files

        refresh_from_landing(spark, list_landed_files(spark, args.landing), args.facts,
                             args.ledger, args.out)
    elif args.job == "ingest":
        from fleetstats.plans import ingest
        from fleetstats.sources.archives import list_landed_files

        landed = list_landed_files(spark, args.landing)
        ingest.ingest_new_archives(spark, landed, args.facts, args.ledger,
                                   years=_ints(args.years), quarters=_ints(args.quarters),
                                   archives_per_job=args.archives_per_job)
    elif args.job == "summaries":
        from fleetstats.plans import ingest, pipeline

        pipeline.run_fleet_summaries(spark, ingest.read_facts(spark, args.facts), args.out)
    elif args.job == "validate":
        from fleetstats.plans import ingest, validate

        validate.quarantine_bad_rows(ingest.read_facts(spark, args.facts), args.out)
    elif args.job == "audit":
        from fleetstats.operators import audits
        from fleetstats.plans import ingest
        from fleetstats.sources import archives

        facts = ingest.read_facts(spark, args.facts)
        landed = archives.list_landed_files(spark, args.landing)
        chosen = archives.scan_archives(landed)
        members = archives.list_archive_members(chosen)
        out = args.out.rstrip("/")
        audits.member_row_audit(members, facts).write.mode("overwrite").parquet(
            f"{out}/member_row_audit")
        audits.header_drift_report(members).write.mode("overwrite").parquet(
            f"{out}/header_drift_report")
        audits.archive_day_coverage(chosen, members, facts).write.mode("overwrite").parquet(
            f"{out}/archive_day_coverage")
        audits.null_token_audit(facts).write.mode("overwrite").parquet(
            f"{out}/null_token_audit")
        audits.duplicate_drive_days(facts).write.mode("overwrite").parquet(
            f"{out}/duplicate_drive_days")


if __name__ == "__main__":
    main()
