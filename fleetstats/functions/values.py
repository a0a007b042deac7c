"""Column expressions that give raw drive-day text its meaning.

Every count in the library is built from these few expressions, so they are
defined once here and stay inside Spark's generated code: no Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens: the text values that stand for "no value" in the raw
# snapshots (the default missing-value list of the pandas CSV reader, in its
# own sorted order). Matching is on the whole value and case-sensitive.
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A plain decimal number, optionally signed, with an optional exponent.
# Spark's own text-to-double cast also accepts Java suffixes such as "1d",
# which are not numbers in a CSV file, so the text is checked first.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Snapshot days are written as ISO dates.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A daily data member is named after its day: "<yyyy-MM-dd>.csv", possibly
# inside folders.
_MEMBER_DAY = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is null or a missing-value token; never null."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_VALUE_TOKENS)


def null_if_token(c: str | Column) -> Column:
    """The value, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def day_of(c: str | Column) -> Column:
    """The snapshot day: a real calendar date written yyyy-MM-dd, else null.

    Malformed text such as ``2021/03/05`` or ``2021-02-31`` gives null and
    never raises, whatever the session's ANSI setting.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def member_day(member: str | Column) -> Column:
    """The day encoded in a data member's file name, or null."""
    text = F.regexp_extract(_col(member), _MEMBER_DAY, 1)
    return day_of(F.when(text != "", text))


def numeric_value(c: str | Column) -> Column:
    """The text read as a decimal number (surrounding white space ignored)."""
    t = F.btrim(_col(c), F.lit(" \t\n\r\f\v"))
    return F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))


def failure_flag(c: str | Column = "failure") -> Column:
    """1 when the failure text, read as a number, equals 1; else 0, never null.

    ``'1'`` and ``'1.0'`` are failures; null, tokens, ``'0'`` and ``'2'`` are
    not.
    """
    return F.when(numeric_value(c) == 1.0, F.lit(1)).otherwise(F.lit(0))


def failure_value(c: str | Column = "failure") -> Column:
    """The failure text as an integer when it is a whole number, else null."""
    v = numeric_value(c)
    whole = (v == F.floor(v)) & (v >= -2147483648.0) & (v <= 2147483647.0)
    return F.when(whole, v.cast("int"))


def is_drive(c: str | Column = "serial_number") -> Column:
    """A row is a drive-day when its serial number is present."""
    return ~is_missing(c)


def drive_serial(c: str | Column = "serial_number") -> Column:
    """The serial number of a drive row, or null for rows without one."""
    return null_if_token(c)
