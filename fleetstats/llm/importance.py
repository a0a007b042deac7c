"""Drawing documents that resemble a target collection.

Every run of consecutive words is a feature and falls into one of a fixed
number of buckets by its CRC-32. Buckets that are more frequent in the target
than in the corpus gain, others lose, and a document weighs as much as its
features gain on average. Documents are drawn without replacement in
proportion to exp(weight / 1000), by adding Gumbel noise and taking the
highest scores.

Words are looked up in an Aho-Corasick automaton of the distinct words of a
slice of texts, each bounded by delimiters and carrying its CRC and length. The
CRC of a run of words is composed from the payloads of its words, so no run is
ever built as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.llm.tables import full_text, saved
from fleetstats.session import ship_package
from fleetstats.sources.tables import read_table

#: Upper-case ASCII letters become lower-case, all other ASCII but digits a delimiter.
PLAIN = {c: chr(c).lower() if chr(c).isalnum() else " " for c in range(128)}
CRC_POLYNOMIAL = 0xEDB88320
#: Characters of text whose words share an automaton.
SLICE_CHARS = 4_000_000


@cache
def _zero_bytes(power: int) -> np.ndarray:
    """What 2**power zero bytes make of a CRC, as a table for each of its four bytes."""
    if power == 0:
        images = []
        for bit in range(32):
            value = 1 << bit
            for _ in range(8):
                value = value >> 1 ^ (CRC_POLYNOMIAL if value & 1 else 0)
            images.append(value)
    else:
        images = _extended(_zero_bytes(power - 1), _extended(
            _zero_bytes(power - 1), np.left_shift(1, np.arange(32), dtype=np.int64))).tolist()
    tables = np.zeros((4, 256), np.int64)
    for part in range(4):
        for bit in range(8):
            tables[part, np.arange(256) >> bit & 1 == 1] ^= images[8 * part + bit]
    return tables


def _extended(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (tables[0, crcs & 255] ^ tables[1, crcs >> 8 & 255]
            ^ tables[2, crcs >> 16 & 255] ^ tables[3, crcs >> 24])


def joined_crc(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """The CRC-32 of two texts in a row, from their own and the length of the second."""
    for power in range(int(second_bytes.max(initial=0)).bit_length()):
        first = np.where(second_bytes >> power & 1, _extended(_zero_bytes(power), first), first)
    return first ^ second


def word_automaton(lines: list[str]) -> ahocorasick.Automaton:
    """All distinct words of the lines; each brings its length and CRC as one number."""
    automaton = ahocorasick.Automaton()
    for word in set().union(*(line.split(" ") for line in lines)) - {""}:
        data = word.encode("utf-8", "replace")
        automaton.add_word(f" {word} ", min(len(data), (1 << 30) - 1) << 32 | zlib.crc32(data))
    automaton.make_automaton()
    return automaton


def run_crcs(payloads: np.ndarray, longest: int) -> np.ndarray:
    """The CRC of every run of 1 to ``longest`` words, joined by one space."""
    crcs, sizes = payloads & 0xFFFFFFFF, payloads >> 32
    space = np.full(len(crcs), zlib.crc32(b" "), np.int64)
    spaced = joined_crc(space, crcs, sizes) if longest > 1 else crcs
    runs, found = crcs, [crcs]
    for more in range(1, min(longest, len(crcs))):
        runs = joined_crc(runs[:-1], spaced[more:], sizes[more:] + 1)
        found.append(runs)
    return np.concatenate(found)


def _slices(texts: pd.Series) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(f" {text.translate(PLAIN)} ")
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def featured(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and the packed ``buckets`` of every row."""
    ship_package(docs.sparkSession)
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("n_words long, n_features long, buckets binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for lines in _slices(texts):
                words = word_automaton(lines)
                for line in lines:
                    payloads = np.fromiter(map(itemgetter(1), words.iter(line)), np.int64) if len(
                        words) else np.empty(0, np.int64)
                    found = run_crcs(payloads, longest) % buckets
                    rows.append((len(payloads), len(found), found.astype(kind).tobytes()))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "buckets"])

    return docs.select(F.col(id_col).alias("doc_id"), features(full_text(text_col)).alias("f")
                       ).select("doc_id", "f.*")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket.

    Tasks count for themselves, and only one sum a bucket reaches the driver.
    """
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for rows in batches:
            for packed in rows["buckets"]:
                total += np.bincount(np.frombuffer(packed, kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    sums = (features.select("buckets").mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for bucket, n in sums:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in target and corpus, one added to each count."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log(
        (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _weight(gains: np.ndarray) -> Column:
    kind = np.min_scalar_type(len(gains) - 1)

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(p, kind)].sum()) // (len(p) // kind.itemsize)
                          if p else 0 for p in packed], dtype="int64")

    return weight("buckets")


def ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the best ``percent`` of the eligible rows.

    Scores are whole numbers of a narrow range. The rows above a score are
    summed over the distinct scores, and rows are only numbered within one.
    """
    rows = scored.withColumn("eligible", F.coalesce(eligible, F.lit(False)))
    best_first = Window.orderBy(F.col("score").desc())
    above = (rows.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
             .select("score", (F.sum("n").over(best_first) - F.col("n")).alias("above")))
    wanted = rows.where("eligible").count() * percent // 100
    place = F.col("above") + F.row_number().over(
        Window.partitionBy("score", "eligible").orderBy(F.col("doc_id").asc_nulls_last()))
    return (rows.join(above, "score", "left")
            .withColumn("rank", F.when(F.col("eligible"), place))
            .select(*scored.columns, F.when(F.col("rank") <= wanted, F.col("rank")).cast("long")
                    .alias("rank")))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble ``target``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_features`` (runs of 1 to ``longest`` words), ``weight``, ``score`` and
    ``rank``, null for rows that are not drawn. Only rows with at least
    ``least_words`` words can be drawn, and their number sets the size of the
    draw. Equal scores go to the smaller id first, rows without an id last.

    A null text counts as empty; texts without a word weigh 0. Repeated rows
    are each returned and may each be drawn. Without target texts or
    documents all gains are finite, and an empty table gives an empty result.
    Other columns are not read. The noise of a row depends on its id and
    ``seed`` alone, so every run draws the same rows.
    """
    features = saved(featured(docs, id_col, text_col, longest, buckets))
    goal = featured(target.withColumn("__id", F.lit(0)), "__id", target_text_col, longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(goal, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2**32)))
    scored = saved(features.select("doc_id", "n_words", "n_features", _weight(gains).alias("weight"))
                   .withColumn("score", F.col("weight") + noise))
    return ranked(scored, F.col("n_words") >= least_words, percent)


def take_resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
                   **options) -> DataFrame:
    """The drawn rows of ``docs``, columns unchanged; rows that share an id stay together."""
    drawn = resample(docs, target, id_col, **options).where("rank IS NOT NULL")
    return docs.join(drawn.select(F.col("doc_id").alias("__drawn")).distinct(),
                     F.col(id_col).eqNullSafe(F.col("__drawn")), "left_semi")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much it resembles the benchmark and its place in the draw."""
    return resample(read_table(spark, tables_dir, "documents"),
                    read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
