"""Token counts of a corpus for every context limit, from one exact length histogram."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.llm.common import stored, with_running_totals
from metropulse.llm.tokens import load_encoder, slices

LENGTHS_PER_BLOCK = 65_536


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document with its number of tokens; null and empty texts have none."""

    def count(batches):
        encoder = load_encoder(tokenizer_file)
        for batch in slices(batches):
            _, offsets = encoder.encode(batch["text"])
            yield pa.record_batch({"n_tokens": np.diff(offsets)})

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The corpus by encoded length, with sums that answer any context limit.

    One row per length that occurs: ``n_tokens``, ``n_docs`` of that length,
    ``docs_up_to`` and ``tokens_up_to`` that length, ``docs_longer``,
    ``truncated_tokens`` (what is left of the corpus when every document is
    cut to ``n_tokens``) and ``share_up_to`` (the quantile this length is).
    Documents without text count as length 0; no documents give no rows.
    """
    histogram = token_lengths(docs, tokenizer_file).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    histogram = histogram.withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    histogram = stored(histogram, "length-histogram")
    all_docs = F.lit(histogram.agg(F.sum("n_docs")).first()[0])
    before = with_running_totals(
        histogram, F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK), ["n_tokens"],
        {"docs_before": "n_docs", "tokens_before": "tokens"},
    )
    up_to = before.select(
        "n_tokens", "n_docs",
        (F.col("docs_before") + F.col("n_docs")).alias("docs_up_to"),
        (F.col("tokens_before") + F.col("tokens")).alias("tokens_up_to"),
    )
    longer = all_docs - F.col("docs_up_to")
    return up_to.select(
        "n_tokens", "n_docs", "docs_up_to", "tokens_up_to",
        longer.alias("docs_longer"),
        (F.col("tokens_up_to") + F.col("n_tokens") * longer).alias("truncated_tokens"),
        (F.col("docs_up_to") / all_docs).alias("share_up_to"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit`` tokens."""
    row = histogram.where(F.col("n_tokens") <= limit).orderBy(F.desc("n_tokens")).first()
    if row is None:
        shortest = histogram.orderBy("n_tokens").first()
        return limit * (shortest["docs_longer"] + shortest["n_docs"]) if shortest else 0
    return row["tokens_up_to"] + limit * row["docs_longer"]


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The shortest length that at least ``share`` of the documents do not exceed."""
    return histogram.where(F.col("share_up_to") >= share).agg(F.min("n_tokens")).first()[0]
