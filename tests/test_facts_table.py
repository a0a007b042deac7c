"""The raw facts table keeps every row: removed archives, streamed loads and packing."""

import glob
import os

import pytest
from fleetstats.sources import archives
from tests.test_safe_ingest import landing

DAY = "2019-01-01,{},ST1,0,5\n"


def put(folder, name, text):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w") as out:
        out.write(text)


def test_decoding_is_balanced_by_bytes(spark):
    sizes = {("a", f"{i:03d}"): 1 for i in range(300)} | {("b", "big"): 900, ("c", "1"): 300, ("c", "2"): 300}
    members = spark.createDataFrame([(*k, s, "h") for k, s in sizes.items()] + [("b", "x", 10**6, None)],
                                    "path string, member string, size_bytes long, header string")
    rows = archives.with_offsets(members).where("header IS NOT NULL").collect()
    at = 0
    for r in sorted(rows, key=lambda r: (r["path"], r["member"])):
        assert r["offset"] == at
        at += r["size_bytes"]
