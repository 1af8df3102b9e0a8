"""The text operators applied to the stored tables, one function per query.

Each takes ``(spark, folder)`` and reads whole tables of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropulse.llm.conversation_trie import conversation_trie
from metropulse.llm.decontamination import find_benchmark_items
from metropulse.llm.language_model import score_texts
from metropulse.llm.length_histogram import length_histogram
from metropulse.llm.near_duplicates import near_duplicate_classes
from metropulse.llm.packing import pack
from metropulse.llm.personal_data import BASE_KINDS, find_personal_data
from metropulse.llm.quality_rules import apply_quality_rules
from metropulse.llm.records import read_records, write_records
from metropulse.llm.repeated_spans import remove_repeated_spans
from metropulse.llm.site_classifier import judge_documents
from metropulse.llm.token_alignment import align_tokens
from metropulse.llm.tokens import tokenizer_path
from metropulse.session import new_work_dir
from metropulse.sources.tables import read_table


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    return length_histogram(read_table(spark, folder, "documents"), tokenizer_path())


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as binary token records and read them back, one row per document."""
    files = new_work_dir(spark, "token-records")
    index = write_records(read_table(spark, folder, "documents"), files, tokenizer_path(), end_id=1)
    return read_records(index, files).select(
        "doc_id", "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents packed into sequences of 4096 tokens, one row per piece."""
    return pack(read_table(spark, folder, "documents"), tokenizer_path(), end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the base and learned rules keep it."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rejected_by",
    )


def without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that another document has first."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chances to be junk, toxic or bad by all evidence, and the verdict."""
    judged = judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc.doc_id", "p_junk", "p_toxic", "p_bad", "rejected")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where the documents hold items of the benchmark, exactly or slightly edited."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts per kind, a digest of the pattern matches, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    places = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc.doc_id",
        *[
            F.size(F.filter("spans", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
    )


CONVERSATIONS_PER_BASE = 20
HEAD_LENGTHS = 4


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of conversations whose first turns come from the first of their twenty.

    How many turns a conversation takes over, none to three, follows from its id.
    """
    conversations = read_table(spark, folder, "conversations")
    conv = F.col("conv_id").cast("long")
    heads = conversations.select(conv.alias("conv_id")).distinct().select(
        "conv_id",
        (conv - F.pmod(conv, F.lit(CONVERSATIONS_PER_BASE))).alias("base_id"),
        (F.crc32(conv.cast("string")) % HEAD_LENGTHS).alias("head_turns"),
    )
    return conversation_trie(conversations, heads)


def text_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance by a language model learned from nine tenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(read_table(spark, folder, "documents"), held_out)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokenizer match in every document."""
    return align_tokens(
        read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )
