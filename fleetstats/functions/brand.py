"""Brand labels derived from the model text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brand rules: (model prefixes, brand), tried in this order; the first rule
# with a matching prefix wins. Prefixes are case-sensitive and untrimmed.
BRAND_RULES = (
    (("CT",), "Crucial"),
    (("DELLBOSS",), "Dell BOSS"),
    (("HGST",), "HGST"),
    (("Seagate", "ST"), "Seagate"),
    (("TOSHIBA",), "Toshiba"),
    (("WDC",), "Western Digital"),
)

# Label for every model no rule matches, including a null model.
DEFAULT_BRAND = "Others"


def brand_of(model: str | Column = "model", rules=BRAND_RULES,
             default: str = DEFAULT_BRAND) -> Column:
    """The brand of a model: the first rule whose prefix starts the text.

    The rules fold into one searched CASE expression, so labelling costs a
    few string comparisons per row inside generated code. The result is
    never null.
    """
    m = F.col(model) if isinstance(model, str) else model
    expr = None
    for prefixes, label in rules:
        cond = None
        for p in prefixes:
            test = m.startswith(p)
            cond = test if cond is None else (cond | test)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
