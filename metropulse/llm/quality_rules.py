"""Rule-based text filtering with cutoffs whose false rejections are bounded.

Fixed base rules come first. Further rules each score a document; where to cut
a score is decided per stratum (language) on labelled documents: cutoffs are
tested from the loosest to the strictest, each with an exact binomial test that
good documents are lost at no more than the allowed rate. Testing in a fixed
order needs no correction for the number of cutoffs; the error rate is divided
over all strata and rules. Any certified cutoff keeps the guarantee, so the one
that removes most bad documents for the good ones it costs is used.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metropulse.llm.common import stored
from metropulse.llm.tokens import slices
from metropulse.operators.joins import broadcast_if_small

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50

MAX_FALSE_REJECTION = 0.02  # of the good documents of a stratum, over all rules together
ERROR_RATE = 0.05  # chance that any bound of any stratum fails
GOOD_PER_BAD = 0.1  # good documents that removing one bad document may cost

# Scores, each higher for worse text, and the loosest and strictest cutoff tried.
SCORES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 4.0, 0.02),
    "capital_share": ("try_divide(n_capitals, word_chars)", 1.0, 0.02),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 1.0, 0.02),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 1.0, 0.02),
    "letters_per_word": ("try_divide(word_chars, n_words)", 40.0, 5.0),
}
CUTOFFS = 60

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each text's entries are flagged."""
    running = np.concatenate([[0], np.cumsum(flags)])
    return running[offsets[1:]] - running[offsets[:-1]]


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, lines and repeats for each text; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    word_lists = pc.ascii_split_whitespace(texts)
    coded = word_lists.flatten().dictionary_encode()
    is_word = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)
    code = coded.indices.to_numpy().astype(np.int64)
    offsets = word_lists.offsets.to_numpy().astype(np.int64) - word_lists.offsets[0].as_py()
    real = is_word[code] if len(code) else np.zeros(0, bool)
    n_words = _per_text(real, offsets)
    code, text = code[real], np.repeat(np.arange(len(texts)), n_words)

    repeated = np.zeros(len(code), bool)
    if len(code) > 2:
        # Number the pairs first, so that a window of three fits in one integer with its text.
        size = int(code.max()) + 1
        _, pair = np.unique(code[:-1] * size + code[1:], return_inverse=True)
        _, window = np.unique(pair[:-1] * size + code[2:], return_inverse=True)
        starts = np.flatnonzero(text[:-2] == text[2:])
        _, window, found = np.unique(
            (window * len(texts) + text[2:])[starts], return_inverse=True, return_counts=True
        )
        again = starts[found[window] > 1]
        for step in range(3):
            repeated[again + step] = True

    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    has_word = pc.greater(
        pc.binary_length(pc.replace_substring_regex(lines.dictionary, WHITE_SPACE + "+", "")), 0
    ).to_numpy(zero_copy_only=False)
    line_text = np.repeat(np.arange(len(texts)), np.diff(line_lists.offsets.to_numpy()))
    line = lines.indices.to_numpy().astype(np.int64)
    with_word = has_word[line]
    line, line_text = line[with_word], line_text[with_word]
    n_lines = np.bincount(line_text, minlength=len(texts))
    different = np.unique(line_text * (len(has_word) + 1) + line) // (len(has_word) + 1)

    def count(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(texts, pattern).to_numpy().astype(np.int64)

    return {
        "n_words": n_words,
        "word_chars": pc.utf8_length(texts).to_numpy().astype(np.int64) - count(WHITE_SPACE),
        "n_symbols": count(SYMBOLS),
        "n_dup_lines": n_lines - np.bincount(different, minlength=len(texts)),
        "n_repeat_words": _per_text(repeated, np.concatenate([[0], np.cumsum(n_words)])),
        "n_lines": n_lines,
        "n_capitals": count(r"\p{Lu}"),
    }


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` (the language, or empty) and the counts of each document."""

    def measure(batches):
        for batch in slices(batches):
            counts = text_counts(batch["text"])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "stratum": batch["stratum"],
                **{name: pa.array(counts[name].astype(np.int64)) for name in COUNTS},
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("stratum"), "text")
    return rows.mapInArrow(measure, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def binomial_tail(k: int, n: int, rate: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials."""
    if k >= n:
        return 1.0
    i = np.arange(k + 1)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    logs = log_factorial[n] - log_factorial[i] - log_factorial[n - i]
    return float(min(np.exp(logs + i * math.log(rate) + (n - i) * math.log1p(-rate)).sum(), 1.0))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, n_good: int, rate: float, error: float) -> int | None:
    """Which cutoff to use, or None.

    ``good[i]`` and ``bad[i]`` documents are rejected by cutoff ``i``; cutoffs
    run from the loosest to the strictest.
    """
    best, gain = None, 0.0
    for i, lost in enumerate(good):
        if binomial_tail(int(lost), n_good, rate) > error:
            break
        if GOOD_PER_BAD * bad[i] - lost > gain:
            best, gain = i, GOOD_PER_BAD * bad[i] - lost
    return best


def select_cutoffs(scored: DataFrame, n_strata: int) -> DataFrame:
    """``stratum``, ``score`` and ``cutoff`` for every cutoff that could be certified.

    ``scored`` holds labelled documents: ``stratum``, ``good`` and the scores.
    """
    rate, error = MAX_FALSE_REJECTION / len(SCORES), ERROR_RATE / (len(SCORES) * max(n_strata, 1))
    grids = {name: np.geomspace(loose, strict, CUTOFFS) for name, (_, loose, strict) in SCORES.items()}

    def choose(counts: pd.DataFrame) -> pd.DataFrame:
        stratum, score = counts["stratum"].iloc[0], counts["score"].iloc[0]
        rejected = {True: np.zeros(CUTOFFS + 1), False: np.zeros(CUTOFFS + 1)}
        for good, first, n in zip(counts["good"], counts["first"], counts["n"]):
            rejected[bool(good)][int(first)] += n
        index = certified_cutoff(
            rejected[True].cumsum()[:-1], rejected[False].cumsum()[:-1], int(rejected[True].sum()), rate, error
        )
        rows = [] if index is None else [(stratum, score, float(grids[score][index]))]
        return pd.DataFrame(rows, columns=["stratum", "score", "cutoff"])

    def first_rejecting(name: str) -> Column:
        """The loosest cutoff that rejects a document; all stricter ones do so too."""
        reached = F.filter(F.lit(grids[name].tolist()), lambda cutoff: cutoff >= F.col(name))
        return F.struct(F.lit(name).alias("score"), F.size(reached).alias("first"))

    counts = (
        scored.select("stratum", "good", F.explode(F.array(*map(first_rejecting, SCORES))).alias("s"))
        .groupBy("stratum", "good", "s.score", "s.first").agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("stratum", "score").applyInPandas(choose, "stratum string, score string, cutoff double")


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, judge and return every document.

    Columns: ``doc_id``, the counts, ``base_failed`` (too few words, or over
    half of them in repeated three-word windows), ``rejected_by`` (names of
    the learned rules that fired) and ``kept``. A null text counts as empty
    and fails the base rules; repeated rows are judged alike; a document
    without a language has a stratum of its own. Where labels are too few to
    certify a cutoff, that rule rejects nothing. A document labelled more than
    once is good only if all its labels say so.
    """
    counts = document_counts(docs).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    )
    counts = stored(counts, "quality-counts")
    scored = counts.where("not base_failed").select(
        "doc_id", "stratum", *[F.expr(score).alias(name) for name, (score, _, _) in SCORES.items()]
    )
    verdicts = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.min("quality") > 0).alias("good"))
    labelled = scored.join(verdicts.where("doc_id is not null and good is not null"), "doc_id")
    n_strata = counts.agg(F.countDistinct("stratum")).first()[0]
    cutoffs = stored(select_cutoffs(labelled, n_strata), "quality-cutoffs")
    per_stratum = cutoffs.groupBy("stratum").pivot("score", list(SCORES)).agg(F.max("cutoff"))
    per_stratum = per_stratum.select("stratum", *[F.col(n).alias(f"cutoff_{n}") for n in SCORES])
    fired = F.array_compact(F.array(*[
        F.when(~F.col("base_failed") & (F.expr(score) > F.col(f"cutoff_{name}")), F.lit(name))
        for name, (score, _, _) in SCORES.items()
    ]))
    return (
        counts.join(broadcast_if_small(per_stratum), "stratum", "left")
        .select("doc_id", *COUNTS, "base_failed", fired.alias("rejected_by"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
    )
