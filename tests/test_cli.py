"""The command line runs ingest, summaries, validation and audits end to end."""

from fleetstats.__main__ import main
from tests.test_archives import make_landing


def test_command_line_jobs(spark, scratch_dir):
    root = make_landing(scratch_dir)
    facts, ledger = f"{scratch_dir}/facts", f"{scratch_dir}/ledger"
    main(["ingest", "--landing", f"{root}/landing", "--facts", facts, "--ledger", ledger,
          "--years", "2019"])
    assert spark.read.parquet(facts).count() == 6
    main(["ingest", "--landing", f"{root}/landing", "--facts", facts, "--ledger", ledger])
    assert spark.read.parquet(facts).count() == 7
    main(["summaries", "--facts", facts, "--out", f"{scratch_dir}/serving"])
    daily = {r["date"]: r["drive_count"]
             for r in spark.read.parquet(f"{scratch_dir}/serving/daily_summary").collect()}
    assert daily["2019-01-01"] == 2 and daily["2020-01-01"] == 1
    main(["validate", "--facts", facts, "--out", f"{scratch_dir}/validated"])
    assert spark.read.parquet(f"{scratch_dir}/validated").count() == 7
    main(["audit", "--facts", facts, "--landing", f"{root}/landing",
          "--out", f"{scratch_dir}/audit"])
    audit = spark.read.parquet(f"{scratch_dir}/audit/member_row_audit").collect()
    assert sum(r["rows"] for r in audit) == 7
