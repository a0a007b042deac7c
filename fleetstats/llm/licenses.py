"""License notices in texts, found by voting on diagonals.

Every run of two words in a text is hashed and joined to the places where it
stands in the license templates. Hits of one notice share a diagonal (place in
the text less place in the template), so hits are counted by diagonal. Inserted
or missing words move the rest of a notice to a neighbouring diagonal; those
are merged, and a span counts when it covers enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.llm.tables import full_text
from fleetstats.session import ship_package
from fleetstats.sources.tables import read_table

GRAM_WORDS = 2
PIECE_BYTES = 1 << 18
#: Digits, lower-case letters and all bytes beyond ASCII make up words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                   for b in range(256))


@dataclass(frozen=True)
class Template:
    """Words of a license text or phrase, and the label that they give.

    ``coverage`` is the share of the template's word pairs that must be found.
    A phrase must be found whole and in one piece.
    """

    label: str
    words: str
    coverage: float = 1.0


PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Opening words of common licenses and notices, as their authors word them.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy "
                    "of this software and associated documentation files", 0.6),
    Template("apache", "you may not use this file except in compliance with the license you may "
                       "obtain a copy of the license at", 0.6),
    Template("gpl", "this program is free software you can redistribute it and or modify it "
                    "under the terms of the gnu general public license", 0.6),
    Template("bsd", "redistribution and use in source and binary forms with or without "
                    "modification are permitted provided that the following conditions are met",
             0.6),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license",
             0.6),
    Template("cc-by-nc", "licensed under cc by nc", 1.0),
    Template("cc-by", "licensed under the creative commons attribution license", 0.7),
    Template("all-rights-reserved", "all rights reserved", 1.0),
)


def _word_hashes(data: bytes) -> np.ndarray:
    """A hash of every word of a piece of text that ends with a space.

    They come from sums over the piece so far, with each byte mixed with its
    place within the word.
    """
    codes = np.frombuffer(data, np.uint8)
    inside = codes != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        within = np.arange(len(codes)) - np.repeat(
            np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(codes)]))))
        mixed = (codes.astype(np.uint64) + (within.astype(np.uint64) << np.uint64(8))
                 + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mixed ^ mixed >> np.uint64(32), out=sums[1:])
        words = (sums[ends] - sums[starts]) * np.uint64(0x94D049BB133111EB)
        return words ^ words >> np.uint64(31)


def gram_hashes(text: str) -> tuple[np.ndarray, int]:
    """A hash of every two neighbouring words, and the number of words.

    Words are hashed piece by piece, so a very long text needs little more
    memory than its words.
    """
    data = f"{text} ".encode("utf-8", "replace").translate(WORD_BYTES)
    pieces, start = [], 0
    while start < len(data):
        # The piece ends with the word that reaches its full size.
        stop = data.find(b" ", min(start + PIECE_BYTES, len(data)) - 1) + 1
        pieces.append(_word_hashes(data[start:stop]))
        start = stop
    words = np.concatenate(pieces)
    with np.errstate(over="ignore"):
        grams = words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:]
    return grams.view(np.int64), len(words)


def template_places(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row for every word pair of every template, with its place."""
    rows = []
    for number, template in enumerate(templates):
        grams, _ = gram_hashes(template.words)
        rows += [(int(g), number, place) for place, g in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, place int")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """License phrases and notices in the whole text of every row.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``spans``, an
    array of (template, first_word, last_word, found), ordered by template and
    place. ``template`` is the position in ``templates``, words count from 0
    and ``found`` is the share of the template's word pairs in the span. Null
    and empty texts have no words and no spans; repeated rows and null ids
    are each reported; an empty table gives an empty result; other columns
    are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("grams array<long>, n_words long")
    def grams_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([gram_hashes(t) for t in texts], columns=["grams", "n_words"])

    places = template_places(spark, templates)
    rows = docs.select(F.monotonically_increasing_id().alias("row"),
                       F.col(id_col).alias("doc_id"), grams_of(full_text(text_col)).alias("t"))
    hits = (
        rows.select("row", "doc_id", F.col("t.n_words").alias("n_words"),
                    F.posexplode_outer("t.grams").alias("at", "gram"))
        # The templates are a fixed list of this module or a caller's own.
        .join(F.broadcast(places), "gram", "left")
        # The first pair of a text stays without a hit, to carry the row on.
        .where("template IS NOT NULL OR at = 0 OR at IS NULL")
        .withColumn("diagonal", F.col("at") - F.col("place")))
    lines = hits.groupBy("row", "doc_id", "n_words", "template", "diagonal").agg(
        F.count("template").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))

    pairs = F.element_at(F.array(*[F.lit(len(t.words.split()) - 1) for t in templates]),
                         F.col("template") + 1)
    coverage = F.element_at(F.array(*[F.lit(t.coverage) for t in templates]),
                            F.col("template") + 1)
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.when(coverage < 1, F.col("diagonal") - F.lag("diagonal").over(along) > 2
                   ).otherwise(True)
    spans = (
        lines.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy("row", "doc_id", "n_words", "template", "span").agg(
            F.sum("votes").alias("votes"), F.min("first").alias("first"),
            (F.max("last") + GRAM_WORDS - 1).alias("last"))
        .withColumn("found", F.least(F.lit(1.0), F.col("votes") / pairs)))
    span = F.struct("template", F.col("first").alias("first_word"),
                    F.col("last").alias("last_word"), "found")
    return spans.groupBy("row", "doc_id", "n_words").agg(F.sort_array(F.collect_list(
        F.when(F.col("found") >= coverage, span))).alias("spans")).drop("row")


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of license phrases and labels of all notices in every document.

    ``score`` is the share of the best-covered template.
    """
    templates = PHRASES + NOTICES
    labels = F.array(*[F.lit(t.label) for t in templates])

    def listed(spans) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(
            spans, lambda s: F.element_at(labels, s["template"] + 1)))), ",")

    phrases = F.filter("spans", lambda s: s["template"] < len(PHRASES))
    starts = F.transform(phrases, lambda s: s["first_word"].cast("long"))
    return scan_licenses(read_table(spark, tables_dir, "documents"), templates=templates).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(phrases).alias("base_labels"), listed(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["found"])), F.lit(0.0))
        .alias("score"))
