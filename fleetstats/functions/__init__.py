"""Column-level functions: token handling, days, failure flags and brands."""

from fleetstats.functions.brand import BRAND_RULES, DEFAULT_BRAND, brand_of
from fleetstats.functions.values import (
    MISSING_VALUE_TOKENS,
    day_of,
    drive_serial,
    failure_flag,
    failure_value,
    is_drive,
    is_missing,
    member_day,
    null_if_token,
    numeric_value,
)

__all__ = [
    "BRAND_RULES",
    "DEFAULT_BRAND",
    "MISSING_VALUE_TOKENS",
    "brand_of",
    "day_of",
    "drive_serial",
    "failure_flag",
    "failure_value",
    "is_drive",
    "is_missing",
    "member_day",
    "null_if_token",
    "numeric_value",
]
