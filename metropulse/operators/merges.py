"""Merging a new batch into stored rows, as pure DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metropulse.operators.aggregates import distinct_keep_first
from metropulse.operators.ranking import latest_per_key

BATCH_FLAG = "__from_batch"


def merge_latest(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    lead: Sequence[Column],
    tail: Sequence[Column] = (),
) -> DataFrame:
    """One row per key over stored and new rows.

    Rows are ordered by ``lead``; on a tie the batch row beats the stored one,
    then ``tail`` decides. Merging the same batch twice gives the same rows.
    """
    cols = existing.columns
    both = existing.withColumn(BATCH_FLAG, F.lit(0)).unionByName(
        batch.select(*cols).withColumn(BATCH_FLAG, F.lit(1))
    )
    order = [*lead, F.col(BATCH_FLAG).desc(), *tail]
    return latest_per_key(both, keys, order).select(*cols)


def merge_distinct(existing: DataFrame, batch: DataFrame, stamp: str = "created_date") -> DataFrame:
    """Set union on all columns but ``stamp``, keeping the earliest ``stamp``."""
    return distinct_keep_first(existing.unionByName(batch.select(*existing.columns)), stamp)
