"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstats.session import ensure_checkpoint_dir

#: 64-bit words of the table that tells wanted rows from most others.
FILTER_WORDS = 1 << 17
#: Bytes up to which a table is sent to every task.
SMALL_BYTES = 50_000_000


def full_text(text_col: str) -> Column:
    """The text of a row, a null counting as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage of a narrow table by a checkpoint in the shared folder.

    What follows reads the stored rows, so the texts behind them are scanned
    once and a lost executor costs no recomputation of earlier steps.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def rows_with(docs: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows of ``docs`` whose ``column`` is among the ``wanted`` values.

    Most other rows are left out before the join moves any text, by a table of
    one bit per hash. It has a fixed size, so it is safe to broadcast; with very
    many values it only holds back fewer rows.
    """
    value = F.xxhash64(column)
    places = {"__word": F.shiftrightunsigned(value, 6).bitwiseAND(FILTER_WORDS - 1),
              "__bit": F.expr(f"shiftleft(1L, cast(pmod(xxhash64({column}), 64) as int))")}
    bits = wanted.withColumns(places).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    near = docs.withColumns(places).join(F.broadcast(bits), "__word").where(
        F.col("__bits").bitwiseAND(F.col("__bit")) != 0)
    # A semi join would be moved before the filter.
    return near.drop(*places, "__bits").join(wanted.select(column).distinct(), column)


def sent_if_small(stored: DataFrame, row_bytes: int, result: DataFrame | None = None) -> DataFrame:
    """Mark a stored table, or the ``result`` made from it, for a broadcast if it is small.

    Its size is its number of rows by ``row_bytes``. Larger ones are left as
    they are, to be joined by a shuffle.
    """
    result = stored if result is None else result
    return F.broadcast(result) if stored.count() * row_bytes <= SMALL_BYTES else result


def last_place(wanted: int, rows: int) -> int:
    """The signed 64-bit hash up to which ``wanted`` of ``rows`` hashes are expected."""
    return min(2**64, 2**64 * wanted // rows) - 2**63 - 1


def bounded_sample(df: DataFrame, class_col: str, id_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, chosen by a hash of the id.

    Classes with fewer rows are taken whole and rows without a class are left
    out. Only the row counts of the classes reach the driver, and the choice
    is a plain filter, which is the same on every run.
    """
    counts = df.where(F.col(class_col).isNotNull()).groupBy(class_col).count().collect()
    place = F.xxhash64(F.lit("sample"), F.col(id_col))
    chosen = F.lit(False)
    for name, rows in counts:
        chosen = chosen | ((F.col(class_col) == F.lit(name))
                           & (place <= last_place(per_class, rows)))
    return df.where(chosen)
