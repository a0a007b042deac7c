"""Joining texts that share most of their word n-grams.

Every text becomes the set of its distinct shingles, and equal sets are folded
into one. Shingles are hashed into a fixed number of groups; the number of
shingles in each group makes a set a point. Two sets share at most the sum over
the groups of the smaller count, so an R-tree over the points skips whole
boxes whose summed minima are too small. Pairs that pass are verified on their
whole sets.

Counts of unrelated long texts lie close together, so one tree over everything
would skip little. The points are therefore divided first, by a property that
holds for any linked pair: sorted by one common order, both have a shingle in
common among the first few. Rare shingles come first in that order (by a table
of counts of fixed size, which only affects speed), and only sets of about the
same size meet at a shingle, so strangers seldom do.

A group of near copies meets at many shingles. Each set is first compared with
one pivot a shingle, which joins most of the group by a linear number of
pairs. The trees then look only for links between sets that are still apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.components import connected_components
from fleetstats.llm.tables import full_text, rows_with, saved
from fleetstats.session import ship_package
from fleetstats.sources.tables import read_table

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Counters of the table that tells common shingles from rare ones, and the rows it is sent in.
COUNTERS, CHUNKS = 1 << 22, 64
MIX = np.uint64(0x9E3779B97F4A7C15)
GROUPS = 64
LEAF = 32
#: Sets of one shingle that a tree holds at most on either side, and sets that a task takes at once.
BLOCK, TASK_ROWS = 4096, 20_000


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle."""
    # Bytes are split at spaces and at the control characters 9 to 13.
    found = text.encode("utf-8", "replace").translate(LOWER).split()
    size = min(words, len(found))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    mixed = np.full(max(0, len(found) - size + 1) if found else 0, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(32)
    mixed = np.sort(mixed.view(np.int64))
    return mixed[np.append(True, mixed[1:] != mixed[:-1])] if len(mixed) else mixed


def shingle_counters(docs: DataFrame, text_col: str, words: int) -> np.ndarray:
    """About how many texts hold a shingle, summed over the shingles that share a counter.

    Every task sends one table of fixed size, in chunks that are summed as they come.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(COUNTERS, np.int32)
        for rows in batches:
            for text in rows["text"]:
                np.add.at(table, shingles(text, words) & (COUNTERS - 1), 1)
        # One byte a counter: what is that common in one task is common enough.
        table = np.minimum(table, 255).astype(np.uint8)
        yield pd.DataFrame({"chunk": range(CHUNKS), "counts": [
            part.tobytes() for part in np.split(table, CHUNKS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for chunk, counts in rows.itertuples(index=False):
                sums[chunk] = sums.get(chunk, np.int64(0)) + np.frombuffer(counts, np.uint8)
        yield pd.DataFrame({"chunk": list(sums), "counts": [
            np.minimum(s, 2**31 - 1).astype(np.int32).tobytes() for s in sums.values()]})

    schema = "chunk int, counts binary"
    table = np.zeros((CHUNKS, COUNTERS // CHUNKS), np.int32)
    for chunk, counts in (docs.select(full_text(text_col).alias("text")).mapInPandas(count, schema)
                          .repartition(CHUNKS, "chunk").mapInPandas(add, schema).collect()):
        table[chunk] = np.frombuffer(counts, np.int32)
    return table.ravel()


def described(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``row``, ``text_md5``, set size ``n``, ``digest``, ``counts`` and ``first`` shingles."""
    ship_package(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast(shingle_counters(docs, text_col, words))

    @F.pandas_udf("n long, digest binary, counts array<int>, first array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, words)
            n = len(found)
            # A set that shares ``percent`` of its shingles has one of these.
            prefix = n - -(-percent * n // 100) + 1 if 100 * n >= percent * (n + 1) else 0
            order = np.lexsort((found, common.value[found & (COUNTERS - 1)]))
            rows.append((n, xxhash.xxh3_128_digest(found.tobytes()),
                         np.bincount(found >> 20 & (GROUPS - 1), minlength=GROUPS),
                         found[order[:prefix]]))
        return pd.DataFrame(rows, columns=["n", "digest", "counts", "first"])

    text = full_text(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       F.md5(text).alias("text_md5"), describe(text).alias("d")
                       ).select("doc_id", "row", "text_md5", "d.*")


def _enough(shared: Column, percent: int) -> Column:
    """Whether sets of ``n_a`` and ``n_b`` shingles that share so many are similar enough."""
    return shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """The columns of both sets of every pair, named ``<column>_a`` and ``<column>_b``."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), *[
            F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, text_col: str, words: int,
             percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough.

    Only the texts of sets in a pair are read again.
    """
    @F.pandas_udf("array<long>")
    def whole(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, words) for t in texts], dtype="object")

    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = sets.join(nodes, "node").select("node", "n", "text_md5")
    text = full_text(text_col)
    texts = (rows_with(docs.select(F.md5(text).alias("text_md5"), text.alias("text")), wanted, "text_md5")
             .groupBy("text_md5").agg(F.first("text").alias("text")))
    full = texts.join(wanted, "text_md5").select("node", "n", whole("text").alias("all"))
    both = _with_both(pairs, full, "n", "all")
    return both.where(_enough(F.size(F.array_intersect("all_a", "all_b")), percent)).select("a", "b")


class Box:
    """A node of the R-tree: its points, the largest count of each group and the smallest set."""

    def __init__(self, at: np.ndarray, counts: np.ndarray, sizes: np.ndarray, labels: np.ndarray):
        self.at, self.top, self.least = at, counts[at].max(axis=0), sizes[at].min()
        self.label = labels[at[0]] if (labels[at] == labels[at[0]]).all() else None
        self.parts: list[Box] = []
        if len(at) > LEAF:
            spread = np.ptp(counts[at], axis=0)
            order = at[np.lexsort((counts[at, spread.argmax()], sizes[at]))] if (
                np.ptp(sizes[at]) > spread.max()) else at[np.argsort(counts[at, spread.argmax()])]
            middle = len(at) // 2
            self.parts = [Box(half, counts, sizes, labels) for half in (order[:middle], order[middle:])]


def tree_pairs(counts: np.ndarray, sizes: np.ndarray, labels: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of points with different labels whose summed minima are large enough."""
    root = Box(np.arange(len(sizes)), counts, sizes, labels)
    open_boxes, left, right = [(root, root)], [], []
    while open_boxes:
        one, two = open_boxes.pop()
        if one.label is not None and one.label == two.label:
            continue
        if np.minimum(one.top, two.top).sum() * (100 + percent) < (one.least + two.least) * percent:
            continue
        if one is two and one.parts:
            first, second = one.parts
            open_boxes += [(first, first), (first, second), (second, second)]
        elif one.parts or two.parts:
            wide, other = (one, two) if len(one.at) >= len(two.at) else (two, one)
            open_boxes += [(part, other) for part in wide.parts]
        else:
            shared = np.minimum(counts[one.at, None], counts[None, two.at]).sum(axis=2)
            enough = shared * (100 + percent) >= (sizes[one.at, None] + sizes[two.at]) * percent
            i, j = np.nonzero(enough & (labels[one.at, None] != labels[two.at]))
            left.append(one.at[i])
            right.append(two.at[j])
    return (np.concatenate(left), np.concatenate(right)) if left else (root.at[:0], root.at[:0])


def meeting_points(sets: DataFrame, percent: int) -> DataFrame:
    """The ``token`` values at which each ``node`` meets the sets that it may be linked with.

    A token is a shingle and a class of set sizes. Linked sets are in the same
    class or in neighbouring ones. A set waits in its own class with all its
    first shingles and looks for larger partners in the next one, where fewer
    are enough: two sets share at least 2 p / (100 + p) of the smaller one.
    ``own`` tells the two cases apart.
    """
    # Slightly wider than the largest ratio, so that rounding parts no pair.
    width = max(math.log(100 / percent) * 1.0001, 0.001)
    size_class = F.floor(F.log("n") / width)
    least_shared = F.ceil(F.col("n") * 2 * percent / (100 + percent) - 1e-6)
    fewer = (F.col("n") - least_shared + 1).cast("int")
    tokens = F.concat(F.transform("first", lambda t: F.xxhash64(t, size_class)),
                      F.transform(F.slice("first", F.lit(1), fewer), lambda t: F.xxhash64(t, size_class + 1)))
    return sets.select("node", F.size("first").alias("waits"), F.posexplode(tokens).alias("place", "token")
                       ).select("node", "token", (F.col("place") < F.col("waits")).alias("own"))


def pairs_apart(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with a common first shingle and different labels that may be similar.

    A shingle of very many sets is divided into blocks, and every two blocks
    have a tree of their own.
    """
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")
                                          ).where("low < high").select("token")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    cells = saved(labelled.where("members > 2").join(mixed, "token").select(
        "node", "label", "token", own.alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("node", "label", F.xxhash64("token", F.least("own", "other"),
                                            F.greatest("own", "other")).alias("cell")))
    tasks = cells.count() // TASK_ROWS + 1

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell", kind="stable")
        counts = np.stack(rows["counts"].to_numpy()).astype(np.int64)
        node, size, label = (rows[c].to_numpy() for c in ("node", "n", "label"))
        cuts = np.flatnonzero(np.diff(rows["cell"].to_numpy())) + 1
        found = [np.empty((2, 0), np.int64)]
        for i, j in zip([0, *cuts], [*cuts, len(rows)]):
            a, b = tree_pairs(counts[i:j], size[i:j], label[i:j], percent)
            found.append(np.stack([node[i:j][a], node[i:j][b]]))
        pairs = np.sort(np.concatenate(found, axis=1), axis=0)
        return pd.DataFrame(pairs.T, columns=["a", "b"]).drop_duplicates()

    return (cells.join(sets.select("node", "n", "counts"), "node")
            .groupBy(F.pmod("cell", F.lit(tasks)).alias("task"))
            .applyInPandas(search, "a long, b long").distinct())


def find_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                 percent: int = 90) -> DataFrame:
    """The group of texts that every row belongs to, by the Jaccard similarity of word shingles.

    Two texts are linked when the shingles they share are at least ``percent``
    percent of those that either has. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the
    smallest id reachable over links. Case of A-Z and the kind of white space
    do not matter. A text of fewer than ``words`` words is one shingle; null
    texts and texts without a word have none, are linked with nothing and keep
    their own id. Rows with a null id belong to groups but do not name them.
    Repeated rows are each returned, an empty table gives an empty result, and
    other columns are not read.
    """
    rows = saved(described(docs, id_col, text_col, words, percent))
    sets = saved(rows.where("n > 0").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("least_id"),
        *[F.first(c).alias(c) for c in ("n", "text_md5", "counts", "first")]))
    tokens = meeting_points(sets, percent)
    # Where all members come from the class of smaller sets, they have met there.
    shared = tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("members"), F.max("own").alias("own"),
        F.min_by("node", F.xxhash64("token", "node")).alias("pivot")).where("members > 1 and own").drop("own")
    members = saved(tokens.drop("own").join(shared.hint("merge"), "token"))
    near = _with_both(members.where("node <> pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct(),
        sets, "n", "counts")
    minima = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    to_pivots = saved(near.where(_enough(minima, percent)).select("a", "b"))
    links = saved(verified(to_pivots, sets, docs, text_col, words, percent))
    joined = connected_components(links).select("node", F.col("root").alias("label"))
    apart = saved(pairs_apart(members, joined, sets, percent))
    more = saved(verified(apart, sets, docs, text_col, words, percent))
    if not more.isEmpty():
        joined = connected_components(links.union(more)).select("node", F.col("root").alias("label"))
    rooted = sets.join(joined, "node", "left").select(
        "digest", "least_id", F.coalesce("label", "node").alias("label"))
    named = rooted.groupBy("label").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(named, "label").select("digest", "component_id")
    return rows.join(groups, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles of every document and the group of documents that it is linked with."""
    return find_similar(read_table(spark, tables_dir, "documents"))
