"""SQL over the registered views gives the DataFrame jobs' results."""

from fleetstats.operators import summaries
from fleetstats.plans.views import register_views
from fleetstats.sources.tables import read_table


def test_sql_over_views(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    names = register_views(spark, tables, prefix="t_")
    assert "t_daily_summary" in names and "t_drive_days" in names
    total = spark.sql("SELECT sum(drive_count) AS c, sum(drive_failures) AS f "
                      "FROM t_daily_summary").first()
    yearly = spark.sql("SELECT sum(drive_count) AS c, sum(drive_failures) AS f "
                       "FROM t_yearly_summary").first()
    assert tuple(total) == tuple(yearly)
    facts = read_table(spark, tables, "drive_days")
    want = {tuple(r) for r in summaries.brand_totals(facts).collect()}
    assert {tuple(r) for r in spark.sql("SELECT * FROM t_brand_totals").collect()} == want
    top = spark.sql("SELECT brand, sum(drive_failures) AS f FROM t_yearly_brand_failures "
                    "GROUP BY brand ORDER BY f DESC, brand").first()
    assert top["brand"] in {r[0] for r in want}
