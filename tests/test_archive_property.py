"""Archive decoding aligns columns by header name, whatever the order or subset."""

import csv
import io
import os
import tempfile
import zipfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetstats.sources import archives

COLUMNS = ["date", "serial_number", "model", "failure", "smart_9_raw"]
VALUE = st.one_of(st.just(""), st.text(alphabet=list('ab ,"1-N'), min_size=1, max_size=6))
MEMBER = st.tuples(st.permutations(COLUMNS).flatmap(
    lambda cols: st.integers(1, len(cols)).map(lambda k: cols[:k])),
    st.lists(st.lists(VALUE, min_size=5, max_size=5), max_size=6))


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(members=st.lists(MEMBER, min_size=1, max_size=5))
def test_expand_matches_python_csv(spark, members):
    # Invented archive contents, written for the test.
    root = tempfile.mkdtemp(prefix="zip-prop-")
    os.makedirs(f"{root}/landing")
    want = Counter()
    with zipfile.ZipFile(f"{root}/landing/data_Q1_2020.zip", "w") as zf:
        for i, (cols, rows) in enumerate(members):
            buf = io.StringIO()
            writer = csv.writer(buf, lineterminator="\n")
            writer.writerow(cols)
            for r in rows:
                writer.writerow(r[:len(cols)])
            name = f"d{i}/2020-01-{i + 1:02d}.csv"
            zf.writestr(name, buf.getvalue())
            for r in rows:
                values = dict(zip(cols, r[:len(cols)]))
                want[(name,) + tuple(values.get(c) or None for c in COLUMNS)] += 1
    landed = spark.createDataFrame([("landing/data_Q1_2020.zip", "data_Q1_2020.zip")],
                                   "path string, name string")
    rows = archives.expand_archives(archives.scan_archives(landed), root)
    present = [c for c in COLUMNS if c in rows.columns]
    got = Counter()
    for r in rows.collect():
        got[(r["member"],) + tuple(r[c] if c in present else None for c in COLUMNS)] += 1
    assert got == want
