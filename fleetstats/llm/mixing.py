"""Mixing the sources of a corpus to target weights by apportioned blocks.

Each source gets a share of all words by its weight, at most ``max_repeat``
times its own size; what a full source cannot take is shared again among the
others by weight. The targets become whole blocks of equal length by the
Sainte-Laguë method (highest quotients votes / 1, 3, 5, ...), first between
sources and then between the shards of each source. Inside a shard, documents
stand in a seeded random order and the quota takes whole passes over them plus
one run of blocks that starts at a seeded place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.llm.tables import full_text, saved
from fleetstats.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: tuple[float, ...], max_repeat: int) -> DataFrame:
    """Add ``weight`` and ``target`` to the table of sources and their sizes.

    Sources take the weights in turn, in code-point order, null last. The
    sources that end at their cap are the first ones when ordered by cap per
    weight, so one running sum gives the level at which all caps and shares
    add up to the whole.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    everything = Window.partitionBy()
    rising = Window.orderBy("cap_per_weight", "source_no")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onwards = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    return (
        totals
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", F.col("source_size") * max_repeat)
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("cap").cast("double"),
                                      F.col("level") * F.col("weight")))
        .drop("cap", "cap_per_weight", "level"))


def apportion(parties: DataFrame, within: list[str], key: str, votes: str,
              seats: Column, name: str) -> DataFrame:
    """Share ``seats`` among the parties of each group by highest quotients.

    The result of the Sainte-Laguë method lies within bounds that follow from
    the number of parties, so the sure seats are given at once and only the
    few seats in question, about two for each party, compete by quotient.
    """
    group = Window.partitionBy(*within)
    bounds = (
        parties
        .withColumn("__seats", seats)
        .withColumn("__share", F.when(F.sum(votes).over(group) > 0,
                                      F.col(votes) / F.sum(votes).over(group)).otherwise(0.0))
        .withColumn("__half", F.count(F.lit(1)).over(group) / 2)
        .withColumn("__sure", F.greatest(F.lit(0), F.ceil(
            F.col("__share") * (F.col("__seats") - F.col("__half")) - 0.5) - 1).cast("long"))
        .withColumn("__most", F.when(F.col(votes) > 0, F.floor(
            F.col("__share") * (F.col("__seats") + F.col("__half")) + 0.5) + 1)
            .otherwise(F.lit(0)).cast("long"))
        .withColumn("__open", F.col("__seats") - F.sum("__sure").over(group)))
    quotient = F.col(votes) / (2 * F.col("__seat") - 1)
    by_quotient = group.orderBy(quotient.desc(), key, "__seat")
    won = (
        bounds.where("__most > __sure")
        .select(*within, key, votes, "__open",
                F.explode(F.sequence(F.col("__sure") + 1, F.col("__most"))).alias("__seat"))
        .withColumn("__place", F.row_number().over(by_quotient))
        .where("__place <= __open")
        .groupBy(*within, key).agg(F.count(F.lit(1)).alias("__won")))
    return (
        bounds.join(won, [*within, key], "left")
        .withColumn(name, F.col("__sure") + F.coalesce("__won", F.lit(0)))
        .drop("__seats", "__share", "__half", "__sure", "__most", "__open", "__won"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3),
                max_repeat: int = 3, block_words: int = 16, shard_words: int = 2_000_000,
                seed: int = 7) -> DataFrame:
    """Tell how many words the mix takes of every document, repeats counted.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``source``,
    ``size`` (words; null and empty texts have 0), ``source_size``, ``target``
    (of its source) and ``taken``, at most ``max_repeat`` times ``size``. A null source is a
    source of its own. The words taken of a source differ from its target by
    about one block. Rows that repeat are documents of their own. An empty
    table gives an empty result, and a table without words takes none.
    The same rows, parameters and seed give the same result on every run.
    """
    sizes = saved(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))
        .cast("long").alias("size"), F.xxhash64(full_text(text_col)).alias("text_hash")))
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(totals, weights, max_repeat)
    all_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    # A shard is bounded in words and rows, so one task can hold its order.
    sources = saved(
        apportion(targets.withColumn("all", F.lit(0)), ["all"], "source_no", "target",
                  all_blocks.cast("long"), "blocks")
        .withColumn("shards", F.ceil((F.col("source_size") + F.col("rows")) / shard_words))
        .select(F.col("source").alias("__source"), "source_no", "source_size", "target",
                "blocks", "shards"))
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    dealt = (
        sizes.join(sources, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("place", place)
        .withColumn("shard", F.pmod(F.xxhash64("place"), F.col("shards"))))
    shards = dealt.groupBy("source_no", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
    quotas = apportion(shards, ["source_no"], "shard", "shard_size", F.col("blocks"), "quota")

    start_block = F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"),
                         F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block_words)))
    quotas = (
        quotas
        .withColumn("words", F.least(F.col("quota") * block_words,
                                     F.col("shard_size") * max_repeat))
        .withColumn("passes", F.when(F.col("shard_size") > 0,
                                     F.floor(F.col("words") / F.col("shard_size"))).otherwise(0))
        .withColumn("rest", F.col("words") - F.col("passes") * F.col("shard_size"))
        .withColumn("start", start_block * block_words)
        .select("source_no", "shard", "shard_size", "passes", "rest", "start"))

    order = Window.partitionBy("source_no", "shard").orderBy("place", "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least("end", high) - F.greatest(
            F.col("end") - F.col("size"), low))

    stop = F.col("start") + F.col("rest")
    return (
        dealt.join(quotas, ["source_no", "shard"])
        .withColumn("end", end)
        # The run of blocks wraps around from the end of the shard to its start.
        .withColumn("taken", F.col("passes") * F.col("size") + overlap(F.col("start"), stop)
                    + overlap(F.lit(0), stop - F.col("shard_size")))
        .select("doc_id", "text_hash", "source", "size", "source_size", "target",
                F.col("taken").cast("long").alias("taken")))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """The rows that the mix takes, with ``taken_words`` beside their columns.

    A row is to be used as often as its taken words hold its text; the last
    time may be in part. Rows that repeat an id and its text count as one. A
    column ``taken_words`` of an earlier mix is replaced.
    """
    mixed = mix_sources(docs, id_col, text_col, source_col).groupBy("doc_id", "text_hash").agg(
        F.max("taken").alias("taken_words")).where("taken_words > 0").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "taken_words")
    return docs.drop("taken_words").join(mixed, F.col(id_col).eqNullSafe(F.col("__id"))
                     & (F.xxhash64(full_text(text_col)) == F.col("__hash"))).drop("__id", "__hash")


def mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents, sources weighing 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("text_hash")
