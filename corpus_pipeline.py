"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on everything its predecessor
kept and returns a DataFrame, which is written before the next stage reads it.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropulse.llm.common import stored
from metropulse.llm.decontamination import drop_contaminated
from metropulse.llm.near_duplicates import drop_near_duplicates
from metropulse.llm.packing import pack
from metropulse.llm.personal_data import redact_personal_data
from metropulse.llm.site_classifier import keep_good_documents
from metropulse.llm.tokens import tokenizer_path
from metropulse.sources.tables import read_table

END_ID = 2
SEQUENCE_TOKENS = 4096


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk and toxic documents."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and credentials by their kind, and count characters anew."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack(docs, tokenizer_path(), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
