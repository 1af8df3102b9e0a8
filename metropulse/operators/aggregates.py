"""Aggregations: distinct with first load time, conditional-max pivots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keep_first(df: DataFrame, stamp: str = "created_date") -> DataFrame:
    """One row per distinct combination of all columns but ``stamp``.

    Nulls group with nulls. ``stamp`` becomes the earliest among the copies.
    The hash aggregate combines map-side, so repeated readings shrink before
    the shuffle.
    """
    keys = [c for c in df.columns if c != stamp]
    return df.groupBy(*keys).agg(F.min(stamp).alias(stamp)).select(*df.columns)


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    codes: Mapping[str, str],
) -> DataFrame:
    """Long to wide: one column per code, the greatest value of that code.

    Written as one aggregate of ``max(CASE ...)`` so the plan has a single
    shuffle; groups with none of the codes keep a row of nulls.
    """
    aggs = [
        F.max(F.when(F.col(pivot_col) == F.lit(code), F.col(value_col))).alias(alias)
        for alias, code in codes.items()
    ]
    return df.groupBy(*keys).agg(*aggs)
