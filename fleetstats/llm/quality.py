"""Text quality by compression against dictionaries of good and bad text.

Two Zstandard dictionaries are built from texts labelled good and bad. A text
resembles the side whose dictionary compresses it better: the difference of
the two compressed sizes, divided by their sum, is calibrated to the
probability of a good label.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.tables import bounded_sample, full_text
from fleetstats.session import ship_package
from fleetstats.sources.tables import read_table

#: Texts are compressed in pieces, so the dictionary helps along a whole text.
PIECE_BYTES = 1024


class CompressionModel:
    """Dictionaries of both classes and the calibration of their difference."""

    def __init__(self, good: bytes, bad: bytes, slope: float = 0.0, offset: float = 0.0):
        self.good, self.bad = good, bad
        self.slope, self.offset = slope, offset

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(
            level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(d))
            for d in (self.good, self.bad)]

    def difference(self, text: str) -> float:
        """Compressed size with the bad less the good dictionary, relative to both."""
        data = text.encode("utf-8", "replace")
        if not data:
            return 0.0
        good, bad = (sum(len(c.compress(data[k:k + PIECE_BYTES]))
                         for k in range(0, len(data), PIECE_BYTES)) for c in self.compressors)
        return (bad - good) / (bad + good)

    def score(self, text: str) -> float:
        power = -(self.slope * self.difference(text) + self.offset)
        return float(1 / (1 + np.exp(np.clip(power, -500, 500))))


def fit_logistic(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps.

    A slight pull towards zero keeps the slope finite when x separates the
    classes perfectly.
    """
    scale = x.std() or 1.0
    rows = np.stack([x / scale, np.ones_like(x)], axis=1)
    pull = np.diag([0.5, 1e-6])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (good - p)) - pull @ beta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + pull
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", sample_docs: int = 2000,
                  dictionary_bytes: int = 65_536, longest_bytes: int = 65_536) -> CompressionModel:
    """Fit a model on about ``sample_docs`` labelled texts of each class.

    ``labels`` holds 1 for good and 0 for bad; other values and nulls are left
    out. Half of the sample fills the dictionaries and the other half
    calibrates. Texts over ``longest_bytes`` are not used for learning. With
    labels of one class only, or none, every score is the share of good ones,
    or one half.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    # The sample is bounded by its size parameter, so it is small enough to broadcast.
    sample = F.broadcast(bounded_sample(known, "label", "__id", sample_docs))
    text = full_text(text_col)
    rows = (docs.select(F.col(id_col).alias("__doc"), text.alias("text"))
            .join(sample, F.col("__doc") == F.col("__id"))
            .where(F.octet_length("text") <= longest_bytes)
            .select("label", "text",
                    (F.pmod(F.xxhash64(F.lit("half"), "__id"), F.lit(2)) == 0).alias("first"))
            .toPandas())
    rows = rows[rows["text"] != ""].sort_values("text", kind="stable")
    split = [rows[rows["first"] & (rows["label"] == k)]["text"].tolist() for k in (1, 0)]
    rest = rows[~rows["first"]]
    if not split[0] or not split[1] or rest["label"].nunique() < 2:
        share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return CompressionModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    model = CompressionModel(*[_dictionary(texts, dictionary_bytes) for texts in split])
    good = rest["label"].to_numpy(float)
    drawn = {k: max(1, int((good == k).sum())) for k in (0, 1)}
    # Weights restore the shares that the classes have among all labels.
    weight = np.where(good == 1, counts[1] / drawn[1], counts[0] / drawn[0])
    x = np.array([model.difference(t) for t in rest["text"]])
    model.slope, model.offset = fit_logistic(x, good, weight * len(good) / weight.sum())
    return model


def _dictionary(texts: list[str], size: int) -> bytes:
    """A Zstandard dictionary of the pieces that all the texts consist of."""
    data = [t.encode("utf-8", "replace") for t in texts]
    pieces = [d[k:k + PIECE_BYTES] for d in data for k in range(0, len(d), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        # Too little text to choose from, so the texts themselves serve.
        return b"".join(pieces)[:size]


def quality_score(model: CompressionModel, text_col: str = "text") -> Column:
    """The probability, 0 to 1, that the whole text of a row is good.

    Null and empty texts resemble neither side and get the score of a
    difference of zero.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(full_text(text_col))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")

    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string")) % 3 == 1

    model = learn_quality(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"),
                       quality_score(model).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
