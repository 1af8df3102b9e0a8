"""Top-1 and top-n per key.

``row_number() = 1`` over a window lets Spark plan a partial WindowGroupLimit
before the shuffle, so a hot key sends one row per map task, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest(name: str) -> Column:
    """Sort key: greatest first, nulls lowest."""
    return F.col(name).desc_nulls_last()


def smallest(name: str, nulls_first: bool = True) -> Column:
    """Sort key: smallest first; nulls first unless told otherwise."""
    c = F.col(name)
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``."""
    return top_n_per_key(df, keys, order, 1, rank_col=None)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = "rank",
) -> DataFrame:
    """The first ``n`` rows per key under ``order``, optionally with their rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    tmp = "__row_number"
    ranked = df.withColumn(tmp, F.row_number().over(w)).where(F.col(tmp) <= n)
    if rank_col is None:
        return ranked.drop(tmp)
    return ranked.withColumnRenamed(tmp, rank_col)
