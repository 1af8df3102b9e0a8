"""Removing passages that repeat across documents, found as runs of sentences.

Every run of several consecutive sentences is hashed. A hash found more than
once marks repeated text: it stays in its first place (the lowest ``doc_id``,
and there the first position) and is removed from all others. So that text
without full stops, such as lists and menus, can be matched too, long sentences
also end at the word with the lowest hash among its neighbours. These words are
the same wherever the text is copied, also when its lines are broken elsewhere,
which is why line breaks themselves end nothing. In scripts written without
spaces each character counts as a word.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metropulse.llm.tokens import slices

RUN_SENTENCES = 3
RUN_WORDS = 20  # a run of short sentences goes on to at least this many words
BREAK_WITHIN = 8  # so many words in a row always hold the end of a sentence; a power of two

# Thai, Lao, Burmese, Khmer, Chinese and Japanese, with their punctuation
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\x20\x09-\x0D{UNSPACED}]*[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+")
SENTENCE_END = "[.!?\u2026\u3002\uff0e\uff01\uff1f\uff61\u061f\u06d4\u0964\u0965\u104b\u17d4\u1362\u0589]['\")\\]\u00bb\u201d\u2019]*$"
BASE = 0x9E3779B97F4A7C15  # odd, so powers of it have inverses modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def sentence_ends(hashes: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Whether each word ends a sentence: the ``marked`` ones, and the lowest hash of every window without any."""
    key = np.where(marked, np.uint64(0), hashes | np.uint64(1))
    lowest, width = key.copy(), 1
    while width < BREAK_WITHIN:  # of the window that starts at each word
        lowest[:-width] = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    highest, width = lowest, 1
    while width < BREAK_WITHIN:  # of the windows that hold each word
        highest = np.concatenate([highest[:width], np.maximum(highest[width:], highest[:-width])])
        width *= 2
    return marked | (key == highest)


def sentence_runs(texts: pa.Array) -> pd.DataFrame:
    """All runs of ``texts``: ``text`` (its index), ``begin``, ``end`` (in words) and ``run`` (the hash)."""
    lists = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.fill_null(texts, ""), f"([{UNSPACED}])", r"\1 "))
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    is_word = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends_sentence = pc.match_substring_regex(words, SENTENCE_END).to_numpy(zero_copy_only=False)

    code = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    code, text = code[is_word[code]], text[is_word[code]]
    if not len(code):
        return pd.DataFrame({"text": [], "begin": [], "end": [], "run": []}, dtype=np.int64)
    last_of_text = np.append(text[1:] != text[:-1], True)
    end = np.flatnonzero(sentence_ends(hashes[code], ends_sentence[code] | last_of_text)) + 1
    begin = np.concatenate([[0], end[:-1]])

    # A run goes on until it has enough sentences and enough words, within its text.
    stop = np.maximum(np.arange(len(begin)) + RUN_SENTENCES - 1, np.searchsorted(end, begin + RUN_WORDS))
    fits = stop < len(end)
    begin, stop = begin[fits], end[stop[fits]]
    fits = text[begin] == text[stop - 1]
    begin, stop = begin[fits], stop[fits]

    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes[code] * _powers(BASE, len(code))[:-1], dtype=np.uint64)])
    run = (running[stop] - running[begin]) * _powers(pow(BASE, -1, 1 << 64), len(code))[begin]
    first_word = np.searchsorted(text, text[begin])
    return pd.DataFrame({
        "text": text[begin], "begin": begin - first_word, "end": stop - first_word, "run": run.astype(np.int64),
    })


def remove_words(text: str, covered: np.ndarray) -> str:
    """``text`` without the words where ``covered`` is true and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    changes = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(int)))
    kept, position = [], 0
    for begin, end in changes.reshape(-1, 2):
        kept.append(text[position:starts[begin]])
        position = starts[end]
    return "".join([*kept, text[position:]])


def _identity() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """What to remove from each document that repeats anything.

    ``everywhere`` lists runs whose first place is in another document, ``later``
    those whose first place is here and stays.
    """

    def find(batches):
        for batch in slices(batches):
            runs = sentence_runs(batch["text"])
            runs["again"] = runs.duplicated(["text", "run"])
            runs = runs.drop_duplicates(["text", "run"], keep="last")
            yield pa.record_batch({
                "id": batch["id"].take(pa.array(runs["text"])),
                "run": pa.array(runs["run"]),
                "again": pa.array(runs["again"], pa.bool_()),
            })

    runs = docs.select(_identity(), "text").mapInArrow(find, "id long, run long, again boolean")
    repeated = (
        runs.groupBy("run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.max("again").alias("again"))
        .where("first_id != last_id or again").select(F.col("run").alias("repeated_run"), "first_id")
    )
    return (
        runs.join(repeated, (F.col("run") == F.col("repeated_run")) & ((F.col("id") != F.col("first_id")) | F.col("again")))
        .groupBy("id").agg(
            F.collect_set(F.when(F.col("id") != F.col("first_id"), F.col("run"))).alias("everywhere"),
            F.collect_set(F.when(F.col("id") == F.col("first_id"), F.col("run"))).alias("later"),
        )
    )


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated spans, and ``n_removed_words``, for every document.

    Null and empty texts stay as they are, as do texts shorter than one run.
    Rows that share a ``doc_id`` count as one document: what repeats only among
    them stays. A text may become empty if all of it is repeated.
    """

    def clean(batches):
        for batch in slices(batches):
            found = sentence_runs(batch["text"])
            texts, removed = batch["text"].to_pylist(), np.zeros(batch.num_rows, np.int64)
            everywhere, later = batch["everywhere"].to_pylist(), batch["later"].to_pylist()
            found["again"] = found.duplicated(["text", "run"])
            for i, runs in found.groupby("text"):
                hits = runs[runs["run"].isin(everywhere[i] or []) | (runs["again"] & runs["run"].isin(later[i] or []))]
                if len(hits):
                    covered = np.zeros(int(hits["end"].max()), bool)
                    for begin, end in zip(hits["begin"], hits["end"]):
                        covered[begin:end] = True
                    texts[i], removed[i] = remove_words(texts[i], covered), covered.sum()
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()), "n_removed_words": pa.array(removed),
            })

    rows = docs.select(_identity(), F.col("doc_id").cast("long"), "text")
    return (
        rows.join(repeated_runs(docs), "id", "left").select("doc_id", "text", "everywhere", "later")
        .mapInArrow(clean, "doc_id long, text string, n_removed_words long")
    )
