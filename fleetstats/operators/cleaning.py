"""Row-preserving operators that clean, type and label raw facts.

Each is a single projection, so Catalyst fuses it into the scan's generated
code and prunes whatever columns a later step does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstats.functions import (
    MISSING_VALUE_TOKENS,
    brand_of,
    day_of,
    failure_flag,
    failure_value,
    is_missing,
    null_if_token,
    numeric_value,
)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_nulls(df: DataFrame, tokens=MISSING_VALUE_TOKENS,
                    columns=None) -> DataFrame:
    """Turn missing-value tokens into nulls in every text column.

    A value equal to one of ``tokens`` (whole value, case-sensitive, white
    space counts) becomes null; all other values and all non-text columns
    pass unchanged. Rows are neither added nor removed.
    """
    listed = ", ".join("'" + token.replace("\\", "\\\\").replace("'", "\\'") + "'" for token in tokens)
    targets = set(_text_columns(df) if columns is None else columns) if listed else set()

    def known(column: str) -> Column:
        # As SQL text: a call for every token and column would take longer than a small batch.
        name = f"`{column.replace('`', '``')}`"
        return F.expr(f"CASE WHEN {name} NOT IN ({listed}) THEN {name} END").alias(column)

    return df.select([known(c) if c in targets else F.col(c) for c in df.columns])


def type_raw_facts(df: DataFrame) -> DataFrame:
    """Give raw facts their typed form.

    ``date`` becomes a DATE (null unless a real yyyy-MM-dd date), ``failure``
    an INT when its text is a whole number (else null), and every other text
    column keeps its text with missing-value tokens as null. Malformed values
    never raise.
    """
    out = []
    for c in df.columns:
        if c == "date":
            out.append(day_of("date").alias("date"))
        elif c == "failure":
            out.append(failure_value("failure").alias("failure"))
        elif isinstance(df.schema[c].dataType, T.StringType):
            out.append(null_if_token(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def classify_brand(df: DataFrame, model: str = "model", output: str = "brand",
                   **rules) -> DataFrame:
    """Append the brand of each row's model; an existing brand is replaced.

    Every row and column is kept. See ``fleetstats.functions.brand_of`` for
    the rules.
    """
    label = brand_of(model, **rules).alias(output)
    return df.select([F.col(c) for c in df.columns if c != output] + [label])


def failure_flags(df: DataFrame, column: str = "failure") -> DataFrame:
    """The 0/1 failure flag for each distinct failure text of ``df``.

    Distinct values are found with a partial aggregation, so only the few
    distinct texts per task cross the network.
    """
    return (df.select(F.col(column).alias("failure")).distinct()
            .select("failure", failure_flag("failure").cast("int").alias("failed")))


def fill_empty(df: DataFrame, value: str = "") -> DataFrame:
    """Replace nulls in text columns with ``value``; other types are untouched."""
    return df.select([
        (F.coalesce(F.col(c), F.lit(value)).alias(c)
         if isinstance(df.schema[c].dataType, T.StringType) else F.col(c))
        for c in df.columns
    ])


def reject_reason(date: str = "date", serial: str = "serial_number",
                  failure: str = "failure"):
    """Why a raw row cannot be trusted, or null for a clean row.

    The first reason that applies wins: ``bad_date`` when the day is not a
    real yyyy-MM-dd date, ``no_serial`` when the serial is missing and
    ``bad_failure`` when the failure value is missing or not 0 or 1.
    """
    value = numeric_value(failure)
    return (F.when(day_of(date).isNull(), F.lit("bad_date"))
            .when(is_missing(serial), F.lit("no_serial"))
            .when(is_missing(failure) | value.isNull() | ~value.isin(0.0, 1.0),
                  F.lit("bad_failure")))


def label_quality(df: DataFrame, reason: str = "reason") -> DataFrame:
    """All rows of ``df`` with a ``reason`` column, null for clean rows."""
    return df.withColumn(reason, reject_reason())
