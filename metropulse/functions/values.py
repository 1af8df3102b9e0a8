"""Text value helpers for fields the feeds send as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts trim white space; a number with surrounding spaces is treated
# as bad, so the text must match one of these patterns exactly (``$`` would
# let a final newline pass).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes null; any other text, ``'0'`` included, is kept."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a plain integer that fits an INT."""
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number."""
    c = _col(c)
    return c.rlike(DECIMAL_PATTERN) & c.try_cast("double").isNotNull()
