"""Judging documents by their text and by the company they keep.

A text classifier gives each document its own evidence: a logistic regression
over shape features finds junk, and the number of marker words finds toxic text.
Markers are words or parts of words, chosen for each language by a test, so that
compounds never seen before match too. Sites and their sections then get a posterior rate of bad documents.
The rate of a sparse site is shrunk toward the global rate, that of a section
toward its site, by a strength estimated from how much the groups really differ.
A document's verdict adds its section's log-odds to its own evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metropulse.llm.common import stored
from metropulse.llm.quality_rules import text_counts
from metropulse.llm.tokens import slices

MAX_LABELLED = 20_000  # labelled documents of a language used for fitting, chosen by a hash of their id
LEVELS = ("source", "lang")  # from the site down to its section
PARTS = ((0, 0), (0, None), (0, 4), (0, 6), (-4, None), (-6, None))  # nothing, the whole word, its beginnings and ends
WORDS_BY_CHANCE = 1e-6  # the chance that words of a harmless part gather in toxic texts like those of a marker
TEXTS_BY_CHANCE = 1e-2  # the same for the texts that hold it, so that no single text makes a marker
MIN_LIFT = 5.0  # how much more frequent a marker must be among the words of toxic texts
EVERY_WORD = int(pd.util.hash_array(np.array([""], object), categorize=False).view(np.int64)[0])  # the part that is nothing


class Markers:
    """The marker parts of each language, and those that hold for all of them."""

    def __init__(self, rows: pd.DataFrame, langs: list[str]):
        """``rows`` holds ``part`` and ``lang``, which is null for a marker of all languages."""
        self.langs = pa.array(langs, pa.string())
        self.parts, part = np.unique(rows["part"].to_numpy(np.int64), return_inverse=True)
        self.applies = np.zeros((len(self.parts), len(langs) + 1), bool)
        shared = rows["lang"].isna().to_numpy(bool)
        self.applies[part[shared]] = True
        self.applies[part[~shared], self.places(pa.array(rows["lang"][~shared], pa.string()))] = True

    def places(self, langs: pa.Array) -> np.ndarray:
        """The column of each language; unknown ones share the last."""
        return pc.fill_null(pc.index_in(langs, self.langs), len(self.langs)).to_numpy(zero_copy_only=False)

    def count(self, texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many different words of each text hold a marker of its language, and how many there are."""
        text, word, plain = distinct_words(texts)
        marked = np.zeros((len(plain), self.applies.shape[1]), bool)
        if len(self.parts):
            for part, codes in word_parts(plain):
                place = np.minimum(np.searchsorted(self.parts, part), len(self.parts) - 1)
                hit = (self.parts[place] == part)[codes]
                marked[hit] |= self.applies[place[codes[hit]]]
        hits = marked[word, self.places(langs)[text]]
        return np.bincount(text[hits], minlength=len(texts)), np.bincount(text, minlength=len(texts))


def marker_excess(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """The log-likelihood ratio of finding more markers than harmless text of that length has."""
    more = np.maximum(found, expected)
    return more * np.log(more / np.maximum(expected, 1e-12) + (more == 0)) - more + expected


@dataclass
class TextModel:
    """The fitted text classifier; ``logits`` gives both log-odds of each text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    markers: Markers
    clean_rates: np.ndarray  # markers per word of harmless text, for each language and for unknown ones
    toxic_weights: np.ndarray

    def logits(self, texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shape = (shape_features(texts) - self.mean) / self.scale
        junk = np.column_stack([np.ones(len(shape)), shape]) @ self.weights
        n_marked, n_words = self.markers.count(texts, langs)
        excess = marker_excess(n_marked, n_words * self.clean_rates[self.markers.places(langs)])
        return junk, self.toxic_weights[0] + self.toxic_weights[1] * excess


def shape_features(texts: pa.Array) -> np.ndarray:
    n = text_counts(texts)
    words, chars, lines = (np.maximum(n[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    repeated = n["n_repeat_words"] / words
    return np.column_stack([
        np.minimum(n["n_symbols"] / words, 2), n["n_capitals"] / chars,
        repeated, repeated ** 4,  # a short text may say a line twice; junk is nearly all repeats
        n["n_dup_lines"] / lines, np.minimum(chars / words, 30), np.log1p(n["n_words"]),
    ])


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(index of the text, index of the word) for its different words, and the words: letters only, in lower case."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"\P{L}+", "").dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    word = plain.indices.to_numpy()[coded.indices.to_numpy()]
    has_letters = pc.greater(pc.binary_length(plain.dictionary), 0).to_numpy(zero_copy_only=False)[word]
    n = max(len(plain.dictionary), 1)
    pairs = np.unique(text[has_letters] * n + word[has_letters])
    return pairs // n, pairs % n, plain.dictionary


def word_parts(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of part the hashes of the different parts, and which of them each word has."""
    for kind, (start, stop) in enumerate(PARTS):
        coded = pc.utf8_slice_codeunits(words, start, stop).dictionary_encode()
        hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        yield (hashes + np.uint64(kind)).view(np.int64), coded.indices.to_numpy()


def count_parts(texts: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of part: (part, group of texts, words with it, texts with it)."""
    text, word, plain = distinct_words(texts)
    for part, codes in word_parts(plain):
        n = max(len(part), 1)
        held, n_words = np.unique(text * n + codes[word], return_counts=True)
        keys, place = np.unique(group[held // n] * n + held % n, return_inverse=True)
        yield part[keys % n], keys // n, np.bincount(place, n_words, len(keys)).astype(np.int64), np.bincount(place, minlength=len(keys))


def fit_logistic(features: np.ndarray, bad: np.ndarray, ridge: float = 1e-2, rounds: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = ridge * len(x) * np.eye(x.shape[1]) / 100
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (bad - p) - penalty @ weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``lang``, ``junk``, ``toxic`` and ``half`` of about ``MAX_LABELLED`` documents of each language.

    Copies of a text are in the same half.
    """
    doc_id, lang = F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    known = (
        labels.where("doc_id is not null").groupBy(doc_id)
        .agg((F.min("quality") < 1).cast("int").alias("junk"), (F.max("toxic") > 0).cast("int").alias("toxic")).na.drop()
    )
    known = stored(docs.select(doc_id, lang).groupBy("doc_id").agg(F.min("lang").alias("lang")).join(known, "doc_id"), "labelled")
    share = F.lit(MAX_LABELLED) / F.count("lang")
    chosen = (
        known.join(F.broadcast(known.groupBy("lang").agg(share.alias("share"))), "lang")
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.col("share") * 1_000_003).select("doc_id", "junk", "toxic")
    )
    return docs.select(doc_id, "text", lang).join(F.broadcast(chosen), "doc_id").select(
        "text", "lang", "junk", "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half")
    )


def _gathers(toxic: Column, clean: Column, all_toxic: Column, all_clean: Column, chance: float) -> Column:
    """Whether so large a share in toxic text has at most this chance, by Chernoff's bound."""
    share = all_toxic / (all_toxic + all_clean)
    bound = toxic * F.log(toxic / (toxic + clean) / share) + F.when(
        clean > 0, clean * F.log(clean / (toxic + clean) / (1 - share))
    ).otherwise(0)
    return (toxic > (toxic + clean) * share) & (bound >= -float(np.log(chance)))


def find_markers(sample: DataFrame) -> pd.DataFrame:
    """``part`` and ``lang`` (null: all) of the markers, and whether they show in ``half_0``, in ``half_1`` and in ``both``."""

    def count(batches):
        for batch in slices(batches):
            langs = batch["lang"].dictionary_encode()
            kind = batch["half"].to_numpy() * 2 + batch["toxic"].to_numpy()
            for part, group, n_words, n_texts in count_parts(batch["text"], langs.indices.to_numpy() * 4 + kind):
                yield pa.record_batch({
                    "part": part, "lang": langs.dictionary.take(pa.array(group // 4)), "kind": pa.array(group % 4, pa.int32()),
                    "words": n_words, "texts": n_texts,
                })

    names = [f"{what}_{kind}" for what in ("words", "texts") for kind in range(4)]
    by_lang = (
        sample.mapInArrow(count, "part long, lang string, kind int, words long, texts long").groupBy("part", "lang")
        .agg(*[F.sum(F.when(F.col("kind") == int(n[-1]), F.col(n[:-2])).otherwise(0)).alias(n) for n in names])
    )
    shared = by_lang.groupBy("part").agg(F.lit(None).cast("string").alias("lang"), *[F.sum(n).alias(n) for n in names])
    counts = stored(by_lang.unionByName(shared).where("texts_1 + texts_3 >= 2"), "marker-counts")
    totals = counts.where(F.col("part") == EVERY_WORD).select(F.col("lang").alias("of"), *[F.col(n).alias(f"all_{n}") for n in names])

    def shows(*halves: int) -> Column:
        toxic, clean, all_toxic, all_clean = (
            {what: sum((F.col(f"{of}{what}_{2 * half + bad}") for half in halves), F.lit(0)) for what in ("words", "texts")}
            for of in ("", "all_") for bad in (1, 0)
        )
        often = (toxic["words"] + 0.5) * all_clean["words"] >= MIN_LIFT * (clean["words"] + 0.5) * all_toxic["words"]
        tests = [
            _gathers(toxic[what], clean[what], all_toxic[what], all_clean[what], chance)
            for what, chance in (("words", WORDS_BY_CHANCE), ("texts", TEXTS_BY_CHANCE))
        ]
        return F.coalesce((toxic["texts"] >= 2) & often & tests[0] & tests[1], F.lit(False))

    found = counts.join(F.broadcast(totals), F.col("lang").eqNullSafe(F.col("of"))).select(
        "part", "lang", shows(0).alias("half_0"), shows(1).alias("half_1"), shows(0, 1).alias("both")
    )
    return found.where("half_0 or half_1 or both").toPandas()


def measured(sample: DataFrame, markers: pd.DataFrame, langs: list[str]) -> pd.DataFrame:
    """One row per text of ``sample``: its shape, and its words that hold a marker found in the other half."""
    others = [Markers(markers[markers[half]], langs) for half in ("half_1", "half_0")]

    def measure(batches):
        for batch in slices(batches):
            features = shape_features(batch["text"])
            (first, n_words), (second, _) = (m.count(batch["text"], batch["lang"]) for m in others)
            yield pa.record_batch({
                **{name: batch[name] for name in ("lang", "junk", "toxic")},
                "n_marked": np.where(batch["half"].to_numpy() == 0, first, second), "n_words": n_words,
                **{f"f{i}": column for i, column in enumerate(features.T)},
            })

    shape = ", ".join(f"f{i} double" for i in range(shape_features(pa.array([""])).shape[1]))
    return sample.mapInArrow(measure, f"lang string, junk int, toxic int, n_marked long, n_words long, {shape}").toPandas()


def fit_text_model(docs: DataFrame, labels: DataFrame) -> TextModel:
    """Fit on labelled documents of every language.

    What a number of markers says is learned from texts that had no part in
    choosing them. Without labels the model finds nothing bad.
    """
    sample = labelled_documents(docs, labels)
    markers = find_markers(sample)
    langs = sorted(markers["lang"].dropna().unique())
    rows = measured(sample, markers, langs)
    features, junk, toxic = rows.filter(regex=r"^f\d").to_numpy(float), rows["junk"].to_numpy(float), rows["toxic"].to_numpy(float)
    chosen = Markers(markers[markers["both"]], langs)
    if not len(rows):
        empty = np.zeros(features.shape[1])
        return TextModel(empty, empty + 1, np.append(-10.0, empty), chosen, np.ones(1), np.array([-10.0, 0.0]))
    place, clean, width = chosen.places(pa.array(rows["lang"], pa.string())), toxic == 0, len(langs) + 1
    found, words = (np.bincount(place[clean], rows[n][clean], width) for n in ("n_marked", "n_words"))
    clean_rates = (found + 0.5) / (words + 1)
    excess = marker_excess(rows["n_marked"].to_numpy(float), rows["n_words"].to_numpy(float) * clean_rates[place])
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    return TextModel(
        mean, scale, fit_logistic((features - mean) / scale, junk), chosen, clean_rates, fit_logistic(excess[:, None], toxic),
    )


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrunken_rates(scored: DataFrame, levels: list[str]) -> DataFrame:
    """The posterior rate of bad documents for each group of the last level.

    ``scored`` holds ``levels`` and ``p``, each document's chance to be bad.
    Returns ``levels``, ``rate`` and the global rate ``prior``.
    """
    groups = stored(scored.groupBy(*levels).agg(F.count("p").alias("n"), F.sum("p").alias("bad")), "site-counts")
    total, bad = groups.agg(F.sum("n"), F.sum("bad")).first()
    prior = min(max((bad or 0) / max(total or 0, 1), 1e-4), 1 - 1e-4)
    rates = None
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        level = groups.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if rates is None:
            level = level.withColumn("parent", F.lit(prior))
        else:
            level = level.join(rates.withColumnRenamed("rate", "parent"), levels[:depth - 1])
        # Method of moments: the part of the spread between groups that sampling does not explain.
        spread, noise = level.agg(
            F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("parent")) ** 2) / F.sum("n"),
            F.sum(F.col("parent") * (1 - F.col("parent"))) / F.sum("n"),
        ).first()
        between = max((spread or 0) - (noise or 0), 1e-6)
        strength = prior * (1 - prior) / between
        rates = level.select(
            *keys, ((F.col("bad") + strength * F.col("parent")) / (F.col("n") + strength)).alias("rate")
        )
    return rates.withColumn("prior", F.lit(prior))


def judge_documents(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with ``p_junk``, ``p_toxic``, ``p_bad`` and ``rejected``.

    ``p_bad`` includes what is known of the document's site and section. Null
    and empty texts are judged as empty text, rows without a site share a
    group of their own, and repeated rows get the same verdict. The caller's
    columns stay untouched inside the struct, whatever their names.
    """
    model = fit_text_model(docs, labels)

    @F.arrow_udf("struct<junk: double, toxic: double>")
    def evidence(texts: pa.Array, langs: pa.Array) -> pa.Array:
        parts = [model.logits(piece["text"], piece["lang"]) for piece in slices([pa.record_batch({"text": texts, "lang": langs})])]
        junk, toxic = (np.concatenate([np.zeros(0), *side]) for side in zip(*parts)) if parts else ([], [])
        return pa.StructArray.from_arrays([pa.array(junk, pa.float64()), pa.array(toxic, pa.float64())], ["junk", "toxic"])

    groups = [f"level_{i}" for i in range(len(levels))]
    scored = docs.select(
        F.struct("*").alias("doc"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(g) for c, g in zip(levels, groups)],
        evidence("text", F.coalesce(F.col("lang").cast("string"), F.lit(""))).alias("e"),
    ).select(
        "doc", *groups, *[(1 / (1 + F.exp(-F.col(f"e.{side}")))).alias(f"p_{side}") for side in ("junk", "toxic")],
    ).withColumn("p", 1 - (1 - F.col("p_junk")) * (1 - F.col("p_toxic")))
    rates = shrunken_rates(scored.select(*groups, "p"), groups)
    own = F.least(F.greatest("p", F.lit(1e-9)), F.lit(1 - 1e-9))
    p_bad = 1 / (1 + F.exp(-(_logit(own) + _logit(F.col("rate")) - _logit(F.col("prior")))))
    return (
        scored.join(rates, groups).withColumn("p_bad", p_bad)
        .select("doc", "p_junk", "p_toxic", "p_bad", (F.col("p_bad") > 0.5).alias("rejected"))
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` does not reject."""
    return judge_documents(docs, labels).where("not rejected").select("doc.*")
