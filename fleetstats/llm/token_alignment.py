"""Aligning the tokens of two tokenizers over the same texts.

Both token sequences of a text spell the same bytes. Each token start is looked
up among the starts of the other side (``merge_asof`` keyed by document), which
finds the token that covers it. The union of both directions is every pair of
tokens that overlap, a link. Places where tokens of both sides end cut the
text into groups, the smallest parts that both sides spell with whole tokens.

How often two ids are linked in the whole corpus tells which ids correspond.
Texts are taken in blocks of bounded size. A block stores its distinct id pairs
once, its documents refer to them by number, and only the pairs of blocks are
counted over the corpus and joined with the totals.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.tables import full_text
from fleetstats.session import new_work_dir, ship_package
from fleetstats.sources.tables import read_table

#: How byte-level vocabularies of this kind cut a text before they merge bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Longer runs of white space exceed the stack of the faster encoder.
LONG_SPACE = re.compile(r"\s{5000}")
#: Characters of text that are encoded at a time, and that share one list of id pairs.
PART_CHARS = 1_000_000
BLOCK_CHARS = 16_000_000
FIGURES = "doc_id long, n_a long, n_b long, n_groups long, n_links long"


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level token: printable ones stand for themselves."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelTokens:
    """A byte-level BPE tokenizer, from the text of its ``tokenizers`` file."""

    def __init__(self, config: str):
        model = json.loads(config)["model"]
        byte_of = _byte_of()
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))]
                  for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary are not in the order of its merges")
        known = set(merged)
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()
                 if i in known or len(token) == 1}
        self.fast = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})
        self.exact = tokenizers.Tokenizer.from_str(config)
        self.exact.encode_special_tokens = True
        self.data = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.data[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of a space and each text."""
        return [self.exact.encode(f" {t}", add_special_tokens=False).ids if LONG_SPACE.search(t)
                else self.fast.encode_ordinary(f" {t}") for t in texts]


class PieceTokens:
    """A SentencePiece tokenizer, which puts the space before a text by itself."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.pieces.get_piece_size())
        self.data = [
            bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i)
            else b"" if self.pieces.is_control(i) or self.pieces.is_unknown(i)
            else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.pieces.id_to_piece, ids))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode(texts, num_threads=1)


@dataclass
class Side:
    """The tokens of some texts in a row: document, id and place of every token."""

    doc: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, encoded: list[list[int]], sizes: np.ndarray) -> Side:
        counts = [len(ids) for ids in encoded]
        ids = np.fromiter((i for part in encoded for i in part), np.int64, sum(counts))
        ends = np.cumsum(sizes[ids])
        return cls(np.repeat(np.arange(len(encoded)), counts), ids, ends - sizes[ids], ends)


def links(a: Side, b: Side) -> pd.DataFrame:
    """Every pair of overlapping tokens: ``doc``, id ``a`` and id ``b``.

    Both sides must spell the same bytes, text by text.
    """
    left = pd.DataFrame({"doc": a.doc, "at": a.starts, "a": a.ids})
    right = pd.DataFrame({"doc": b.doc, "at": b.starts, "b": b.ids})
    # Where both start together, the second direction would repeat the link.
    fresh = ~np.isin(b.starts, a.starts, assume_unique=True)
    found = [pd.merge_asof(left, right, on="at", by="doc"),
             pd.merge_asof(right[fresh], left, on="at", by="doc")]
    return pd.concat([f[["doc", "a", "b"]] for f in found], ignore_index=True)


class Aligner:
    """Encodes and aligns texts with two tokenizers."""

    def __init__(self, config: str, model: bytes):
        self.a, self.b = ByteLevelTokens(config), PieceTokens(model)
        self.sizes_a = np.array([len(t) for t in self.a.data], np.int64)
        self.sizes_b = np.array([len(t) for t in self.b.data], np.int64)
        # An id with what can follow it in the written groups.
        self.names = np.array(
            [f"{i}{mark}" for marks, size in ((",|", len(self.a.data)), (",;", len(self.b.data)))
             for mark in marks for i in range(size)], object)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both sides, none where one does not spell the text."""
        first, second = self.a.encode(texts), self.b.encode(texts)
        for k, text in enumerate(texts):
            data = f" {text}".encode("utf-8", "replace")
            if not text or any(b"".join(map(side.data.__getitem__, ids)) != data
                               for side, ids in ((self.a, first[k]), (self.b, second[k]))):
                first[k] = second[k] = []
        return first, second

    def align(self, texts: list[str]) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Figures of every text, and all links as ``doc``, ``a`` and ``b``."""
        ids_a, ids_b = self.encode(texts)
        a, b = Side.of(ids_a, self.sizes_a), Side.of(ids_b, self.sizes_b)
        last_a = np.isin(a.ends, b.ends, assume_unique=True)
        last_b = np.isin(b.ends, a.ends, assume_unique=True)
        found = links(a, b)
        n = len(texts)
        figures = pd.DataFrame({
            "n_a": np.bincount(a.doc, minlength=n), "n_b": np.bincount(b.doc, minlength=n),
            "n_groups": np.bincount(a.doc[last_a], minlength=n),
            "n_links": np.bincount(found["doc"], minlength=n)})
        figures["groups"] = self.written(a, b, last_a, last_b, figures["n_a"] + figures["n_b"])
        return figures, found

    def written(self, a: Side, b: Side, last_a: np.ndarray, last_b: np.ndarray,
                sizes: pd.Series) -> list[str]:
        """The groups of every text as ``a1,a2|b1;a3|b2,b3``."""
        group_a = np.cumsum(last_a) - last_a
        group_b = np.cumsum(last_b) - last_b
        before_a = np.concatenate(([0], np.flatnonzero(last_b) + 1)).astype(np.int64)
        before_b = np.flatnonzero(last_a) + 1
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        order[np.arange(len(a.ids)) + before_a[group_a]] = a.ids + last_a * len(self.a.data)
        order[np.arange(len(b.ids)) + before_b[group_b]] = (
            b.ids + last_b * len(self.b.data) + 2 * len(self.a.data))
        names = self.names[order].tolist()
        stops = np.cumsum(sizes).tolist()
        return ["".join(names[i:j])[:-1] for i, j in zip([0, *stops], stops)]


@cache
def _aligner(config: str, model: bytes) -> Aligner:
    return Aligner(config, model)


def _parts(texts: list[str], most: int) -> Iterator[slice]:
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield slice(start, k + 1)
            start, size = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def align_block(aligner: Aligner, ids: list, texts: list[str]) -> pd.DataFrame:
    """One row per text, and a last one with the distinct id pairs of the block.

    A row of a text holds the numbers of its pairs in that last row.
    """
    figures, docs, pairs, times = [], [], [], []
    done = 0
    for part in _parts(texts, PART_CHARS):
        rows, found = aligner.align(texts[part])
        figures.append(rows)
        code, known = pd.factorize(found["a"].to_numpy() << 32 | found["b"].to_numpy())
        both, n = np.unique(found["doc"].to_numpy() * max(1, len(known)) + code, return_counts=True)
        docs.append(both // max(1, len(known)) + done)
        pairs.append(known[both % max(1, len(known))] if len(known) else both)
        times.append(n)
        done += len(rows)
    code, known = pd.factorize(np.concatenate(pairs))
    doc, n = np.concatenate(docs), np.concatenate(times)
    cuts = np.searchsorted(doc, np.arange(1, done))
    out = pd.concat(figures, ignore_index=True)
    out["doc_id"] = pd.array(ids, "Int64")
    out["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in out["groups"]]
    out["pairs"] = [p.tobytes() for p in np.split(code.astype(np.uint32), cuts)]
    out["times"] = [t.tobytes() for t in np.split(n.astype(np.uint32), cuts)]
    total = np.bincount(code, n, len(known)).astype(np.int64)
    block = pd.DataFrame({"pairs": [known.astype(np.int64).tobytes()], "times": [total.tobytes()]})
    return pd.concat([out.drop(columns="groups"), block], ignore_index=True)


def read_tokenizers(byte_level_path: str, piece_path: str) -> tuple[str, bytes]:
    """The two tokenizer files, which travel to the tasks with the code."""
    with open(byte_level_path, encoding="utf-8") as config, open(piece_path, "rb") as model:
        return config.read(), model.read()


def store_alignment(docs: DataFrame, files: tuple[str, bytes], folder: str, id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Align all texts and store figures and id pairs, block by block, in ``folder``."""
    ship_package(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*files.value)
        block = TaskContext.get().partitionId() << 32
        for rows in batches:
            ids, texts = rows["id"].tolist(), rows["text"].tolist()
            for part in _parts(texts, BLOCK_CHARS):
                found = align_block(aligner, ids[part], texts[part])
                found.insert(0, "block", block)
                block += 1
                yield found

    (docs.select(F.col(id_col).cast("long").alias("id"), full_text(text_col).alias("text"))
     .mapInPandas(run, f"block long, {FIGURES}, groups_sha256 string, pairs binary, times binary")
     .write.parquet(folder))


def _block_pairs(stored: DataFrame) -> DataFrame:
    """The id pairs of every block with their numbers and links."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block, pairs, times in rows.itertuples(index=False):
                pair = np.frombuffer(pairs, np.int64)
                yield pd.DataFrame({"block": block, "number": np.arange(len(pair)), "a": pair >> 32,
                                    "b": pair & 0xFFFFFFFF, "n": np.frombuffer(times, np.int64)})

    return stored.where("n_a IS NULL").select("block", "pairs", "times").mapInPandas(
        unpack, "block long, number long, a long, b long, n long")


def linked_ids(stored: DataFrame) -> DataFrame:
    """Ids ``a`` and ``b`` that overlap anywhere, their ``links`` and the most links of ``b``."""
    totals = _block_pairs(stored).groupBy("a", "b").agg(F.sum("n").alias("links"))
    return totals.join(totals.groupBy("b").agg(F.max("links").alias("most")), "b").select(
        "a", "b", "links", "most")


def _score(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """``n_best`` and ``count_sum`` of the documents of a block."""
    known = known.sort_values("number")
    links = known["links"].to_numpy()
    best = (known["links"] == known["most"]).to_numpy()
    rows = []
    for pairs, times in zip(docs["pairs"], docs["times"]):
        at, n = np.frombuffer(pairs, np.uint32), np.frombuffer(times, np.uint32).astype(np.int64)
        rows.append((int(n[best[at]].sum()), int((n * links[at]).sum())))
    docs[["n_best", "count_sum"]] = np.array(rows, np.int64).reshape(-1, 2)
    return docs.drop(columns=["block", "pairs", "times"])


def align_tokens(docs: DataFrame, files: tuple[str, bytes], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``files`` comes from ``read_tokenizers``. The first tokenizer reads a space
    and the text, the second puts the space there by itself; special tokens in
    a text are plain text. Returns one row per row of ``docs``: ``doc_id``,
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``groups_sha256`` of
    the groups as ``a1,a2|b1;a3|b2,b3``, ``n_best`` links whose ids are linked
    as often as the second id is with any, and ``count_sum``, how often the ids
    of all links are linked in the corpus.

    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and an empty ``groups_sha256``. Repeated rows are each returned and
    counted, ids may be null, an empty table gives an empty result, and other
    columns are not read.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "aligned")
    store_alignment(docs, files, folder, id_col, text_col)
    stored = spark.read.parquet(folder)
    known = _block_pairs(stored).join(linked_ids(stored), ["a", "b"]).select(
        "block", "number", "links", "most")
    return (stored.where("n_a IS NOT NULL").groupBy("block").cogroup(known.groupBy("block"))
            .applyInPandas(_score, f"{FIGURES}, groups_sha256 string, n_best long, count_sum long"))


def token_groups(docs: DataFrame, files: tuple[str, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_groups``: the ids of every group, empty where there are none."""
    ship_package(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast(files)

    @F.pandas_udf("string")
    def groups(texts: pd.Series) -> pd.Series:
        aligner, texts = _aligner(*files.value), texts.tolist()
        return pd.Series([g for part in _parts(texts, PART_CHARS)
                          for g in aligner.align(texts[part])[0]["groups"]], dtype="object")

    return docs.withColumn("token_groups", groups(full_text(text_col)))


def tokens_of_documents(spark: SparkSession, tables_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Every document aligned between a byte-level and a SentencePiece vocabulary.

    The two files lie in ``tokenizer_dir``, by default the folder that
    ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = read_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return align_tokens(read_table(spark, tables_dir, "documents"), files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
