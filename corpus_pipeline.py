"""From raw documents to a training mix, stage by stage.

Each stage takes the session, the documents that the one before it kept and
the folder of the input tables. ``run`` writes every result to the shared
folder and reads it again, so a stage depends on no earlier computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstats.llm.decontaminate import drop_contaminated
from fleetstats.llm.exact_dedup import drop_exact_copies
from fleetstats.llm.language import keep_known_languages
from fleetstats.llm.mixing import take_mix
from fleetstats.llm.simhash import drop_near_copies
from fleetstats.session import new_work_dir
from fleetstats.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language and fill in missing languages."""
    return keep_known_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share, with the words to use of every document."""
    return take_mix(docs)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_copies),
    ("near_copies", drop_similar),
    ("benchmark_leaks", drop_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
