"""Finding benchmark passages in training texts by the q-gram lemma.

A passage of m characters with at most k edits still shares m - q + 1 - k * q
of its character q-grams with the original, all near one diagonal (place in
the text less place in the passage). Texts and passages are joined on their
q-grams, which are counted in overlapping bands of diagonals; only regions that
reach the bound are aligned, to confirm the edit distance. The filter loses no
match.

Most q-grams of a text are in no passage. A table of one bit per hash, of a
fixed size, tells them from the others before the join, so little of the texts
is moved. The benchmark itself stays a table that is read in parts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.tables import full_text, rows_with, saved, sent_if_small
from fleetstats.session import ship_package
from fleetstats.sources.tables import read_table

Q = 12
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a hash that choose its place in the table of known q-grams: a 64-bit word, then a bit.
WORD_BITS, BIT_BITS = 20, 6
SPACE = 32
#: Characters of a text whose regions are aligned together.
PIECE = 20_000


@cache
def _letters_and_digits() -> np.ndarray:
    """Which code points are letters or digits."""
    return np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), bool)


def plain(text: str) -> np.ndarray:
    """Code points of the lower-case text, one space for all that is no letter or digit."""
    codes = np.frombuffer(f" {text.lower()}".encode("utf-32-le", "replace"), np.uint32)
    inside = _letters_and_digits()[codes]
    codes = np.where(inside, codes, SPACE)[1:][inside[1:] | inside[:-1]]
    return codes[:-1] if len(codes) and codes[-1] == SPACE else codes


def between_spaces(codes: np.ndarray) -> np.ndarray:
    """Plain code points with a space at both ends, so that every word has one on either side."""
    return np.concatenate(([SPACE], codes, [SPACE])).astype(np.uint32)


def as_text(codes: np.ndarray) -> str:
    return codes.astype(np.uint32).tobytes().decode("utf-32-le", "replace")


def as_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def qgram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of every 12 consecutive code points, built from halves."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    one = codes.astype(np.uint64) + np.uint64(1)
    p1 = BASE
    p2 = np.array([p1]) * p1
    p4 = p2 * p2
    two = one[:-1] * p1 + one[1:]
    four = two[:-2] * p2 + two[2:]
    eight = four[:-4] * p4 + four[4:]
    return (eight[:-4] * p4 + four[8:]) * BASE


def word_hashes(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all spaces with ``length`` code points from there on, and the hash of each such run."""
    at = np.flatnonzero(codes[:max(0, len(codes) - length + 1)] == SPACE)
    hashes = np.full(len(at), length, np.uint64)
    for k in range(length):
        hashes = (hashes ^ codes[at + k]) * BASE
        hashes ^= hashes >> np.uint64(29)
    return at, hashes * BASE


def occurs(codes: np.ndarray, passage: np.ndarray, low: int, high: int, budget: int) -> bool:
    """Whether the passage is in the text with at most ``budget`` edits, near some diagonals.

    Only alignments that touch a diagonal from ``low`` to ``high`` are sought,
    so no cell further than ``budget`` from these is visited. The text around
    the passage is free.
    """
    if low >= 0 and np.array_equal(codes[low:low + len(passage)], passage):
        return True
    start, width = low - budget, high - low + 2 * budget + 1
    steps = np.arange(width)
    region = np.full(len(passage) + width, -1, np.int64)
    inside = codes[max(0, start):max(0, start + len(region))]
    region[max(0, -start):max(0, -start) + len(inside)] = inside
    # cost[j]: best alignment of the passage so far that ends at region place i + j.
    cost = np.zeros(width, np.int64)
    for i, code in enumerate(passage.astype(np.int64)):
        swap = cost + (region[i:i + width] != code)
        drop = np.append(cost[1:] + 1, len(passage))
        # Extra characters of the text cost one each, from left to right.
        cost = np.minimum.accumulate(np.minimum(swap, drop) - steps) + steps
        if cost.min() > budget:
            return False
    return True


def passage_spans(size: int, length: int, excerpt: int) -> list[tuple[int, int]]:
    """Start and end of the passages that stand for an item of ``size`` characters.

    Long passages bear more edits in one place. The short ones start so close
    together that every ``excerpt`` characters of the item hold a whole one.
    """
    short = excerpt * 3 // 4
    spans = set()
    for window, stride in ((length, length // 2), (short, excerpt - short)):
        last = max(0, size - window)
        spans |= {(k, min(size, k + window)) for k in (*range(0, last, stride), last)}
    return sorted(spans)


def edit_budget(size: int, edit_share: float) -> int:
    """Edits that a passage of ``size`` characters may have and still share a q-gram."""
    return min(int(edit_share * size), (size - Q) // Q)


def passages_of(benchmark: DataFrame, item_col: str, text_col: str, edit_share: float, length: int,
                excerpt: int) -> DataFrame:
    """``item``, ``passage``, its ``edits``, the ``least`` q-grams to share, and if it is ``short``.

    An item with fewer characters than a q-gram is one short passage, with the
    spaces around it.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in batch.itertuples(index=False):
                codes = plain(text)
                if 0 < len(codes) < Q:
                    rows.append((item, as_text(between_spaces(codes)), 0, 1, True))
                elif len(codes):
                    for start, end in passage_spans(len(codes), length, excerpt):
                        edits = edit_budget(end - start, edit_share)
                        rows.append((item, as_text(codes[start:end]), edits,
                                     end - start - Q + 1 - edits * Q, False))
            yield pd.DataFrame(rows, columns=["item", "passage", "edits", "least", "short"])

    known = benchmark.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull())
    return known.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).mapInPandas(
        cut, "item long, passage string, edits int, least int, short boolean")


def grams_of(passages: DataFrame) -> DataFrame:
    """The ``hash`` and ``place`` of every q-gram of the passages, with the passage's bounds."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [word_hashes(codes[:-1], len(codes) - 1)[1] if short else qgram_hashes(codes)
                      for codes, short in zip(map(as_codes, batch["passage"]), batch["short"])]
            sizes = [len(h) for h in hashes]
            rows = batch[["number", "edits", "least"]].loc[batch.index.repeat(sizes)]
            yield rows.assign(hash=np.concatenate(hashes).view(np.int64),
                              place=np.concatenate([np.arange(n) for n in sizes]))

    return passages.select("number", "passage", "edits", "least", "short").mapInPandas(
        cut, "hash long, place int, number long, edits int, least int")


def known_hashes(grams: DataFrame) -> np.ndarray:
    """One bit for every hash prefix in use: 8 MB at most, however many q-grams there are."""
    word = F.shiftrightunsigned("hash", 64 - WORD_BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - WORD_BITS - BIT_BITS}) & 63 as int))")
    words = grams.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << WORD_BITS, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def among(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be known."""
    bits = table[(hashes >> np.uint64(64 - WORD_BITS)).view(np.int64)]
    return np.flatnonzero(bits >> (hashes >> np.uint64(64 - WORD_BITS - BIT_BITS) & np.uint64(63)) & np.uint64(1))


def crowded(at: np.ndarray, few: int, reach: int) -> np.ndarray:
    """The places, in ascending order, with ``few`` of them in some stretch of ``reach`` around."""
    starts = np.flatnonzero(at[few - 1:] - at[:max(0, len(at) - few + 1)] <= reach)
    change = np.zeros(len(at) + 1, np.int64)
    change[starts] += 1
    change[starts + few] -= 1
    return at[np.cumsum(change)[:-1] > 0]


def shared_grams(texts: DataFrame, passages: DataFrame, grams: DataFrame) -> DataFrame:
    """``text_md5``, ``hash`` and place ``at`` of the q-grams that may be in a passage.

    Those that stand too far apart for a match of any passage are left out.
    """
    bounds = passages.agg(
        F.min(F.when(~F.col("short"), F.col("least"))).alias("few"),
        F.max(F.when(~F.col("short"), F.length("passage") + F.col("edits"))).alias("reach"),
        F.collect_set(F.when(F.col("short"), F.length("passage") - 1)).alias("lengths")).first()
    few, reach, lengths = bounds
    table = texts.sparkSession.sparkContext.broadcast(known_hashes(grams))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for md5, text in batch.itertuples(index=False):
                codes = between_spaces(plain(text))
                if few:
                    hashes = qgram_hashes(codes)
                    at = crowded(among(hashes, table.value), few, reach)
                    found.append((md5, at, hashes[at]))
                for length in lengths:
                    at, hashes = word_hashes(codes[:-1], length)
                    # The character after the run decides whether its last word ends there.
                    known = among(hashes, table.value)
                    known = known[codes[at[known] + length] == SPACE]
                    found.append((md5, at[known], hashes[known]))
            found = [f for f in found if len(f[1])]
            if found:
                yield pd.DataFrame({"text_md5": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                                    "hash": np.concatenate([f[2] for f in found]).view(np.int64),
                                    "at": np.concatenate([f[1] for f in found])})

    return texts.mapInPandas(look, "text_md5 string, hash long, at int")


def crowded_regions(shared: DataFrame, grams: DataFrame, length: int) -> DataFrame:
    """Bands of diagonals, from ``low`` to ``high``, with enough q-grams of a passage.

    Every diagonal lies in two bands of twice the edit budget, so the shared
    q-grams of a match are together in one of them. A q-gram of the passage
    counts once in a band: the places seen are bits of a few numbers, which
    tasks put together before anything is moved.
    """
    step = 2 * F.col("edits") + 1
    band = F.floor((F.col("diagonal") + F.col("shift") * step) / (2 * step))
    bit = F.expr("shiftleft(1L, place % 64)")
    seen = [F.bit_or(F.when(F.floor(F.col("place") / 64) == k, bit)).alias(f"seen{k}")
            for k in range(length // 64 + 1)]
    count = sum((F.coalesce(F.bit_count(f"seen{k}"), F.lit(0)) for k in range(len(seen))), F.lit(0))
    return (shared.join(sent_if_small(grams, 50), "hash")
            .withColumn("diagonal", F.col("at") - F.col("place"))
            .withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("band", band)
            .groupBy("text_md5", "number", "edits", "least", "shift", "band")
            .agg(*seen, F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
            .where(count >= F.col("least")).select("text_md5", "number", "low", "high").distinct())


def confirmed(regions: DataFrame, passages: DataFrame, texts: DataFrame) -> DataFrame:
    """``text_md5`` and ``number`` of the passages that align with a region of the text.

    Only texts with a region are read again. Regions are aligned together by
    the part of the text that they start in.
    """
    @F.pandas_udf("array<long>")
    def align(texts: pd.Series, regions: pd.Series) -> pd.Series:
        found = []
        for text, sought in zip(texts, regions):
            codes, numbers = between_spaces(plain(text)), set()
            for r in sought:
                if r["number"] not in numbers and occurs(
                        codes, as_codes(r["passage"]), r["low"], r["high"], r["edits"]):
                    numbers.add(r["number"])
            found.append(sorted(numbers))
        return pd.Series(found, dtype="object")

    sought = (regions.join(sent_if_small(passages, 600), "number")
              .groupBy("text_md5", F.floor(F.col("low") / PIECE).alias("piece"))
              .agg(F.collect_list(F.struct("number", "passage", "low", "high", "edits")).alias("regions")))
    whole = rows_with(texts, regions, "text_md5").groupBy("text_md5").agg(F.first("text").alias("text"))
    return whole.join(sought, "text_md5").select("text_md5", F.explode(align("text", "regions")).alias("number"))


def add_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
              item_text_col: str = "text", edit_share: float = 0.06, length: int = 120,
              excerpt: int = 80, result_col: str = "item_ids") -> DataFrame:
    """The rows of ``docs`` with the sorted ids of the benchmark items in their whole text.

    An item is looked for in passages of up to ``length`` characters, so one
    that was copied in part is found too: every exact copy of ``excerpt`` or
    more characters of an item counts, wherever it starts, and a shorter item
    counts as a whole. A passage may differ by ``edit_share`` of its
    characters; case, punctuation and spacing never count. Items of fewer than 12 letters
    and digits are found as whole words without any edit. Null and empty texts
    hold no item, an item without a letter or digit is in no text, and items
    without an id or text are left out. Rows without an item get an empty list.
    ``result_col`` replaces a column of that name; all others stay.
    """
    ship_package(docs.sparkSession)
    spans = saved(passages_of(benchmark, item_col, item_text_col, edit_share, length, excerpt))
    # Stored, so the numbers stay the same when a task runs again.
    passages = saved(spans.drop("item").distinct().withColumn("number", F.monotonically_increasing_id()))
    grams = saved(grams_of(passages))
    text = full_text(text_col)
    texts = docs.select(F.md5(text).alias("text_md5"), text.alias("text"))
    regions = saved(crowded_regions(shared_grams(texts, passages, grams), grams, max(length, excerpt)))
    found = confirmed(regions, passages, texts).join(sent_if_small(passages, 600), "number")
    leaks = saved(found.join(spans, "passage").select(F.col("text_md5").alias("__leaky"), "item").distinct())
    items = sent_if_small(leaks, 100, leaks.groupBy("__leaky").agg(
        F.array_sort(F.collect_list("item")).alias("__items")))
    return (docs.join(items, F.md5(text) == F.col("__leaky"), "left")
            .withColumn(result_col, F.coalesce("__items", F.array().cast("array<long>"))).drop("__leaky", "__items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, columns unchanged."""
    return add_leaks(docs, benchmark, text_col, result_col="__leaks").where(F.size("__leaks") == 0).drop("__leaks")


def leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the benchmark items it gives away."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return add_leaks(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "item_ids", (F.size("item_ids") > 0).alias("contaminated"))
