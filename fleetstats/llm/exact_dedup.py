"""Exact duplicate detection by a tree merge of sorted digest runs.

Every text is reduced to its SHA-256 digest, its length and an independent
MD5 digest. Each input partition sorts its digests into a run and folds
copies together. Neighbouring runs are then merged ``fan_in`` at a time, round
by round, until one sorted list is left. Runs are cut into ranges of digests
that no single task has to hold. Every entry carries
the row that stays and the number of copies below it, so a text with any
number of copies crosses each shuffle once per run, never once per row.
Entries are merged only when length and second digest agree too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.tables import full_text, saved
from fleetstats.sources.tables import read_table

TEXT_KEY = ["digest", "second_digest", "n_bytes"]


def merge_runs(digests: DataFrame, keep: str = "smallest", fan_in: int = 8) -> DataFrame:
    """One row per distinct text: its key, the row that stays and the copies.

    ``digests`` has the columns of ``TEXT_KEY``, ``doc_id`` and ``row``, a
    unique row number. The struct-valued aggregate makes Spark aggregate by
    sorting, so each task writes a run sorted by digest and merges runs.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    # A row without an id stays only when no copy has one.
    has_id = F.col("doc_id").isNull() if keep == "smallest" else F.col("doc_id").isNotNull()
    runs = digests.select(
        F.spark_partition_id().alias("run"), *TEXT_KEY,
        F.struct(has_id.alias("rank"), "doc_id", "row").alias("stays"),
        F.lit(1).cast("long").alias("copies"))
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    merged = False
    while left > 1 or not merged:
        runs = runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), *TEXT_KEY).agg(
            best("stays").alias("stays"), F.sum("copies").alias("copies"))
        left, merged = -(-left // fan_in), True
    return runs.select(*TEXT_KEY, F.col("stays.doc_id").alias("keep_id"),
                       F.col("stays.row").alias("keep_row"), F.col("copies").alias("group_size"))


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest", fan_in: int = 8) -> DataFrame:
    """Tell for every row which row of the same text stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the row
    that stays), ``group_size`` (rows with this text), ``kept`` (true for
    exactly one row of each text, also when rows repeat id and text) and
    ``text_sha256``. A null text counts as empty, and empty texts are copies
    of each other. A row with a null id stays only when no copy has an id.
    An empty table gives an empty result; other columns are not read.
    """
    text = full_text(text_col)
    digests = saved(docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.unhex(F.md5(text)).alias("second_digest"),
        F.octet_length(text).alias("n_bytes"),
        F.monotonically_increasing_id().alias("row")))
    # Stored groups are dealt anew for the join, so Spark can split the rows of
    # a text with very many copies over several tasks.
    groups = saved(merge_runs(digests, keep, fan_in))
    return digests.join(groups, TEXT_KEY).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` with one row left of every text, columns unchanged.

    Rows are matched by id and digest, so a repeated id with another text is
    untouched. Only rows that repeat both id and text need a further pass,
    which is planned when such rows exist.
    """
    found = saved(find_exact_copies(docs, id_col, text_col, keep))
    stays = found.where("kept").select(F.col("doc_id").alias("__id"),
                                       F.col("text_sha256").alias("__sha"))
    left = docs.join(stays, F.col(id_col).eqNullSafe(F.col("__id"))
                     & (F.sha2(full_text(text_col), 256) == F.col("__sha")), "left_semi")
    again = (found.where("group_size > 1 AND doc_id <=> keep_id")
             .groupBy("doc_id", "text_sha256").count().where("count > 1")
             .select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha")))
    if again.isEmpty():
        return left
    match = (F.col(id_col).eqNullSafe(F.col("__id"))
             & (F.sha2(full_text(text_col), 256) == F.col("__sha")))
    repeated = left.join(again, match, "left_semi").withColumn("__text", full_text(text_col))
    return left.join(again, match, "left_anti").unionByName(
        repeated.dropDuplicates([id_col, "__text"]).drop("__text"))


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy with the largest id, which stays."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")
