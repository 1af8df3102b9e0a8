"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metropulse.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later jobs read the files instead of computing ``df`` again, also after an
    executor is lost. The folder is new for each call.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str | Column) -> Column:
    """The 16-byte digest of a text, equal for exact copies; null for a null text."""
    return F.unhex(F.md5(F.col(text) if isinstance(text, str) else text))


def with_running_totals(df: DataFrame, block: Column, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, per row, the sums over all rows before it in one global order.

    ``totals`` maps each new column to the column it sums; ``block`` must rise
    with ``order``. Each block is summed on its own and shifted by the totals
    of the blocks before it, so a task sees one block of rows, or one row per
    block, never the whole table.
    """
    rows = df.withColumn("_block", block)
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("_block").agg(*[F.sum(source).alias(f"_{name}") for name, source in totals.items()])
        .select("_block", *[F.coalesce(F.sum(f"_{n}").over(earlier_blocks), F.lit(0)).alias(f"_{n}") for n in totals])
    )
    return rows.join(starts, "_block").select(
        *df.columns,
        *[
            (F.coalesce(F.sum(source).over(earlier_rows), F.lit(0)) + F.col(f"_{name}")).alias(name)
            for name, source in totals.items()
        ],
    )
