"""Near-duplicate detection by SimHash fingerprints and covering anchors.

Fingerprints that differ in few bits are found through a covering code: a set
of anchor values such that every fingerprint lies within the covering radius
of one. Two fingerprints at most ``max_bits`` apart have a midpoint within
half that distance of both, and the anchor that covers the midpoint is within
radius plus half the distance of both. So each fingerprint is copied to every
anchor that near, and only fingerprints at a common anchor are compared.

The code joins two binary Golay codes of 23 bits (radius 3) and a Hamming code
of 15 bits (radius 1). All three are perfect, so each block has exactly one
covering anchor, and with 2**35 anchors few strangers meet at one. At a
distance of two bits a fingerprint goes to about 16 anchors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.components import connected_components
from fleetstats.llm.tables import full_text, saved
from fleetstats.session import ship_package
from fleetstats.sources.tables import read_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HASH_SEED = 42
#: Length and generator polynomial of the code of each block, lowest bits first.
CODES = ((23, 0b101011100011), (23, 0b101011100011), (15, 0b10011))
#: Hashes counted at a time, so that long texts need no more memory.
CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer."""
    words = WORD.findall(text.encode("utf-8", "replace").translate(LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, n, CHUNK):
        hashes = np.array([digest(line[i:j], HASH_SEED) for i, j in
                           zip(starts[k:k + CHUNK], stops[k:k + CHUNK])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(counts * 2 > n, bitorder="little")
    return int(packed.view(np.int64)[0])


def _remainder(value: int, generator: int) -> int:
    size = generator.bit_length()
    while value.bit_length() >= size:
        value ^= generator << (value.bit_length() - size)
    return value


@cache
def _patterns(length: int, generator: int, reach: int) -> dict[int, list[int]]:
    """By remainder, what turns a value into each anchor within radius + reach.

    The key is the remainder of the value by the generator polynomial; anchors
    are the multiples of it. Flipping at most ``reach`` bits leads to every
    value whose own anchor is wanted.
    """
    leader: dict[int, int] = {}
    weight = 0
    while len(leader) < 1 << (generator.bit_length() - 1):
        for bits in combinations(range(length), weight):
            error = sum(1 << b for b in bits)
            leader.setdefault(_remainder(error, generator), error)
        weight += 1
    flips = [sum(1 << b for b in bits) for w in range(reach + 1)
             for bits in combinations(range(length), w)]
    known = [(flip, _remainder(flip, generator)) for flip in flips]
    return {rest: sorted({flip ^ leader[rest ^ own] for flip, own in known}) for rest in leader}


def anchors(value: int, reach: int) -> list[int]:
    """The anchors of all values that differ from this one in ``reach`` bits or fewer."""
    value &= (1 << 64) - 1
    blocks, shift = [], 0
    for length, generator in CODES:
        part = value >> shift & (1 << length) - 1
        blocks.append((part, _remainder(part, generator), length, generator, shift))
        shift += length
    found: set[int] = set()
    for spent in product(range(reach + 1), repeat=len(blocks)):
        if sum(spent) == reach:
            choices = [[(part ^ p) << shift for p in _patterns(length, generator, r)[rest]]
                       for r, (part, rest, length, generator, shift) in zip(spent, blocks)]
            found.update(map(sum, product(*choices)))
    return sorted(found)


def simhash(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and 64-bit ``fingerprint`` of every row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    text = full_text(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       fingerprints(text).alias("fingerprint"))


def near_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints at most ``max_bits`` apart."""
    ship_package(fingerprints.sparkSession)
    reach = (max_bits + 1) // 2

    @F.pandas_udf("array<long>")
    def anchors_of(values: pd.Series) -> pd.Series:
        return pd.Series([anchors(v, reach) for v in values.tolist()], dtype="object")

    placed = fingerprints.select("fingerprint", F.explode(anchors_of("fingerprint")).alias("anchor"))
    a = placed.withColumnRenamed("fingerprint", "a")
    b = placed.withColumnRenamed("fingerprint", "b")
    return (a.join(b, "anchor").where("a < b").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b").distinct())


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The group of near copies that every row belongs to.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``
    and ``component_id``, the smallest id reachable over fingerprints that
    differ in at most ``max_bits`` bits. Texts without a word, null and empty
    ones included, have fingerprint 0 and are linked like any other. Rows
    with a null id belong to groups but do not name them; a group of such
    rows alone has a null ``component_id``. Repeated rows are each returned.
    An empty table gives an empty result; other columns are not read.
    Copies are folded into distinct fingerprints before any comparison.
    """
    rows = saved(simhash(docs, id_col, text_col, shingle_words))
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    links = connected_components(near_pairs(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(links, distinct["fingerprint"] == links["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` with one left of every group, columns unchanged.

    The row whose id names the group stays. Rows are matched by id and text.
    Where no row of a group has an id, all of them stay, and so do rows that
    repeat both the id and the text of the one that stays.
    """
    found = find_near_copies(docs, id_col, text_col, shingle_words, max_bits)
    extra = saved(found.where("doc_id IS NULL AND component_id IS NOT NULL"
                              " OR doc_id <> component_id")
                  .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")))
    return docs.join(extra, F.col(id_col).eqNullSafe(F.col("__id"))
                     & (F.xxhash64(full_text(text_col)) == F.col("__hash")), "left_anti")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return find_near_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
