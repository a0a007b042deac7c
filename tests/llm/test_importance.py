"""Drawing documents that resemble a target, against a plain Python version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from fleetstats.llm import importance

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, buckets string"


def features(text, longest):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = WORD.findall(lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1)
                   for i in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, least_words, percent):
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1])

    s, t = count(text for _, text, *_ in docs), count(target)
    size_s, size_t = s.total(), t.total()
    rows = []
    for doc_id, text, *_ in docs:
        words, found = features(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (size_s + buckets)
                                            / ((s[b] + 1) * (size_t + buckets))))
                 for b in (zlib.crc32(f.encode()) % buckets for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(words), len(found), weight, weight + noise, None])
    pool = [r for r in rows if r[1] >= least_words]
    pool.sort(key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for k, row in enumerate(pool[:len(pool) * percent // 100]):
        row[5] = k + 1
    return sorted(map(tuple, rows), key=repr)


def test_draw_matches_plain_python(spark):
    rng = random.Random(4)
    words = ["Data", "data", "été", "日本", "x1", "RATE", "of", "ÀB", "😀", "w" * 300]
    docs = [(i, rng.choice([" ", "-", "\n", ", "]).join(rng.choices(words, k=rng.randint(1, 40))),
             "x", "y") for i in range(300)]
    docs += [(900, None, None, None), (901, "", "", ""), (902, "... --", "", ""), (None, "data " * 30, "", ""),
             (903, "long text " * 60_000, "", "")]
    target = ["data rate of x1", "of data", None, ""]
    frame = spark.createDataFrame(docs, SCHEMA)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets in ((1, 10_000), (3, 97)):
        got = importance.resample(frame, goal, longest=longest, buckets=buckets, least_words=5,
                                  percent=30)
        assert sorted(map(tuple, got.collect()), key=repr) == expected(
            docs, target, longest, buckets, 5, 30)
    taken = importance.take_resampled(frame, goal, least_words=5, percent=30)
    assert taken.columns == frame.columns
    assert taken.count() == sum(len(features(d[1], 1)[0]) >= 5 for d in docs) * 30 // 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert importance.resample(docs.limit(0), docs).count() == 0
    (row,) = importance.resample(docs, docs.limit(0), least_words=1, percent=100).collect()
    assert row["rank"] == 1
