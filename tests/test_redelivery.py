"""Archives delivered again: listed changes lead from the first delivery to the later one."""

import datetime as dt
from collections import Counter

from fleetstats.plans import redelivery
from tests.test_safe_ingest import landing


def test_changes_lead_from_one_delivery_to_the_next(spark):
    schema = "path string, member string, a string, b string"
    before = [("p", "1", "x", None), ("p", "1", "x", None), ("p", "1", None, "x"), ("p", "2", "same", "y"),
              ("p", "3", "gone", "z")]
    after = [("p", "2", "same", "y"), ("p", "1", "x", None), ("p", "1", None, "x"), ("p", "1", None, "x"),
             ("p", "4", "new", None)]
    rows = redelivery.changed_rows(spark.createDataFrame(before, schema),
                                   spark.createDataFrame(after, schema), ["a", "b"]).collect()
    assert {tuple(r) for r in rows} == {
        ("p", "1", "x", None, "removed", 1), ("p", "1", None, "x", "added", 1),
        ("p", "3", "gone", "z", "removed", 1), ("p", "4", "new", None, "added", 1)}
    now = Counter(before)
    for r in rows:
        now[tuple(r)[:4]] += r["copies"] * (1 if r["change"] == "added" else -1)
    assert +now == Counter(after)
