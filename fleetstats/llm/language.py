"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: how often every byte followed the
four bytes before it, the three before it, and so on down to none. A byte that
a context has not seen escapes to the next shorter one, at a cost that the
context's own counts set; below the root all 256 bytes are equally likely. With
the counts frozen, every byte has an exact code length in each language, and a
text belongs to the language that encodes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.tables import bounded_sample, full_text
from fleetstats.session import ship_package
from fleetstats.sources.tables import read_table

UNKNOWN = "und"
#: Letters stay, all other ASCII characters count as a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
#: A node's key has the bytes of its string below this bit and their number above it.
LENGTH_BIT = 56
CHUNK = 1 << 20


def letter_bytes(text: str) -> np.ndarray:
    """The lower-case text in UTF-8 with one space between words and at both ends."""
    data = f" {text} ".lower().encode("utf-8", "replace").translate(LETTERS)
    codes = np.frombuffer(data, np.uint8)
    return codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]


def strings_of(text: str, length: int) -> np.ndarray:
    """For every byte of a text the string of ``length`` bytes that ends there, as a number.

    Spaces stand before the text.
    """
    codes = np.concatenate((np.full(length - 1, 32, np.uint8), letter_bytes(text)))
    strings = np.zeros(len(codes) - length + 1, np.int64)
    for k in range(length):
        strings = strings << 8 | codes[k:k + len(strings)]
    return strings


def node_keys(strings: np.ndarray, length: int) -> np.ndarray:
    """The keys of the last ``length`` bytes of strings."""
    return length << LENGTH_BIT | strings & ((1 << 8 * length) - 1)


def count_strings(docs: DataFrame, text_col: str, lang_col: str, context: int) -> pd.DataFrame:
    """How often each string of up to ``context`` + 1 bytes occurs in each language.

    Tasks count their own texts and Spark adds the counts up. Strings of three
    bytes or more that a language has only once are left out: they say little
    and would be most of what the driver gets.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in batch.itertuples(index=False):
                strings = strings_of(text, context + 1)
                for k in range(0, len(strings), CHUNK):
                    longest, times = np.unique(strings[k:k + CHUNK], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "string": longest, "n": times})

    longest = (docs.select(F.col(lang_col).alias("lang"), full_text(text_col).alias("text"))
               .mapInPandas(count, "lang string, string long, n long")
               .groupBy("lang", "string").agg(F.sum("n").alias("n")))
    keys = [F.col("string").bitwiseAND((1 << 8 * k) - 1).bitwiseOR(F.lit(k << LENGTH_BIT))
            for k in range(1, context + 2)]
    return (longest.select("lang", F.explode(F.array(*keys)).alias("key"), "n")
            .groupBy("lang", "key").agg(F.sum("n").alias("n"))
            .where((F.col("n") > 1) | (F.col("key") < 3 << LENGTH_BIT)).toPandas())


class LanguageModel:
    """Frozen context trees of some languages, over one set of nodes.

    A node is a string that some language has. It stands for its last byte
    after the bytes before it, and for the context that follows it. A text
    costs, for every byte, the code length at the longest node that ends there
    (``coded``) and the escapes from all longer contexts. Both ends of that
    range of contexts are nodes as well, so the escapes are the difference of
    two running sums (``escapes``), and a text's cost is a sum over its nodes.
    """

    def __init__(self, counts: pd.DataFrame, context: int = 4):
        self.longest = context + 1
        self.languages = sorted(counts["lang"].unique())
        # The first node is the empty string.
        self.keys = np.append(0, np.unique(counts["key"].to_numpy(np.int64)))
        length = self.keys >> LENGTH_BIT
        strings = self.keys & ((1 << LENGTH_BIT) - 1)
        seen = np.zeros((len(self.keys), len(self.languages)))
        seen[np.searchsorted(self.keys, counts["key"]),
             np.searchsorted(self.languages, counts["lang"])] = counts["n"]
        shorter = np.maximum(length - 1, 0)
        before = np.searchsorted(self.keys, shorter << LENGTH_BIT | strings >> 8)
        suffix = np.searchsorted(self.keys, shorter << LENGTH_BIT | strings & ((1 << 8 * shorter) - 1))

        total, kinds = np.zeros_like(seen), np.zeros_like(seen)
        np.add.at(total, before, seen)
        np.add.at(kinds, before, seen > 0)
        # An escape has the weight of the distinct bytes that followed a context.
        whole = np.maximum(total + kinds, 1)
        escape = np.where(kinds > 0, np.log2(whole / np.maximum(kinds, 1)), 0)
        bits, escapes = np.full_like(seen, 8), np.zeros_like(seen)
        for k in range(1, self.longest + 1):
            at = np.flatnonzero(length == k)
            bits[at] = np.where(seen[at] > 0, np.log2(whole[before[at]] / np.maximum(seen[at], 1)),
                                escape[before[at]] + bits[suffix[at]])
            escapes[at] = escape[at] + escapes[suffix[at]]
        bits[0] += escape[0]
        self.coded = (bits - escapes[before]).astype(np.float32)
        self.escapes = escapes[np.where(length == self.longest, suffix, np.arange(len(length)))
                               ].astype(np.float32)

    def nodes(self, strings: np.ndarray) -> np.ndarray:
        """The node of the longest known end of each string."""
        found = np.zeros(len(strings), np.int64)
        left = np.arange(len(strings))
        for length in range(self.longest, 0, -1):
            keys = node_keys(strings[left], length)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            found[left[known]] = at[known]
            left = left[~known]
        return found

    def code_lengths(self, text: str) -> np.ndarray:
        """The bits that the whole text takes in each language."""
        strings = strings_of(text, self.longest)
        # Every text begins and ends with a space; the first one is given.
        first, last = self.nodes(strings[[0, -1]])
        total = -(self.coded[first] + self.escapes[last]).astype(np.float64)
        for k in range(0, len(strings), CHUNK):
            part, times = np.unique(strings[k:k + CHUNK], return_counts=True)
            at = self.nodes(part)
            total += times @ (self.coded[at] + self.escapes[at]).astype(np.float64)
        return total

    def predict(self, text: str) -> tuple[str, float]:
        """The language of a text and its probability among those known."""
        if not self.languages:
            return UNKNOWN, 0.0
        total = self.code_lengths(text)
        best = int(total.argmin())
        return self.languages[best], float(1 / np.exp2(
            np.clip(total[best] - total, -1000, 0)).sum())


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", sample_docs: int = 1000,
                    context: int = 4) -> LanguageModel:
    """Fit a model on about ``sample_docs`` whole texts of each language.

    Contexts have up to ``context`` bytes, 6 at most. The model grows with the
    strings in the samples times the languages; with hundreds of languages,
    shorter contexts keep it small.
    """
    ship_package(docs.sparkSession)
    return LanguageModel(count_strings(
        bounded_sample(docs, lang_col, id_col, sample_docs), text_col, lang_col, context), context)


def predicted_language(model: LanguageModel, text_col: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for the whole text of a row.

    Texts that are null or have no letter get the language ``und`` and score
    0, and so does every text when the model has learned no language.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    found = predict(full_text(text_col))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.col(text_col).rlike(r"\p{L}"), found).otherwise(unknown)


def keep_known_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang") -> DataFrame:
    """The rows whose text has letters, columns unchanged.

    The model learns from the rows that name their language; rows that do not
    get the language found, which is ``und`` if no row names one.
    """
    found = predicted_language(learn_languages(docs, id_col, text_col, lang_col), text_col)
    return (docs.where(F.col(text_col).rlike(r"\p{L}")).withColumn("__found", found)
            .withColumn(lang_col, F.coalesce(F.col(lang_col), F.col("__found.lang")))
            .drop("__found"))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       predicted_language(model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
