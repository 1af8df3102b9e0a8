"""Language-model scores against counts made by hand, and held-out accuracy. All texts are made up."""

import collections
import math
import random
import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metropulse.llm import language_model, maxent
from metropulse.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, score string, n int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Two made-up languages whose words never mix, and odd texts."""
    rng = random.Random(3)
    tongues = [[f"{a}{b}{end}" for a in "bdgkm" for b in "aeiou" for end in ends] for ends in (["x", "xar"], ["n", "nol"])]
    plain = [" ".join(rng.choices(tongues[i % 2], k=rng.randint(20, 60))) for i in range(300)]
    return plain + plain[:3] + [None, "", " \n\t ", "  Bax NOL\x0bÀB  bax ", "seldom " * 5000, "İx onlyhere"]


def test_counts_and_base_score_equal_brute_force(spark, texts):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    rows = [(None if i == 7 else i, text, "clash", 1) for i, text in enumerate(texts)] + [(9, texts[9], None, 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    counts, total = collections.Counter(), 0
    for doc_id, text, *_ in rows:
        if not held(doc_id):
            counts.update([*words(text), None])  # None is the end
    total = sum(counts.values())
    want = []
    for doc_id, text, *_ in rows:
        tokens = [*words(text), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        want.append((str(doc_id), held(doc_id), len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)))
    got = score_texts(table, F.crc32(F.col("doc_id").cast("string")) % 10 == 0).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)
    assert all(r.score < 0 for r in got)
    # After one word of a language only its own words follow, which counts alone don't know.
    unseen = [r for r in got if r.held_out and r.doc_id < 300]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    assert gain > 0.15


def test_chances_of_all_symbols_add_up_to_one():
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, maxent.SYMBOLS, 500).astype(np.uint16)
    weights = maxent.starting_weights(np.bincount(symbols, minlength=maxent.SYMBOLS))
    alone = 10 ** maxent.log10_chances(weights, np.arange(1, 3, dtype=np.uint16))
    assert alone[0] == pytest.approx((np.count_nonzero(symbols == 1) + 0.1) / (500 + 0.1 * maxent.SYMBOLS), rel=1e-3)
    maxent.learn(weights, np.zeros(maxent.ROWS, np.float32), symbols)
    before = symbols[:2]
    after = [10 ** maxent.log10_chances(weights, np.append(before, np.uint16(s)))[2] for s in range(maxent.SYMBOLS)]
    assert sum(after) == pytest.approx(1, abs=1e-4)


def test_learning_follows_the_gradient():
    """The step of one pass equals one worked out weight by weight."""
    symbols = np.array([5, 40, 5, 40, 700, 0, 5], np.uint16)
    weights = maxent.starting_weights(np.bincount(symbols, minlength=maxent.SYMBOLS))
    want, past = weights.astype(np.float64), np.zeros(maxent.ROWS)
    for _, rows, outcome in maxent.decisions(symbols):
        gradient = np.zeros_like(want)
        for features, result in zip(rows, outcome):
            chance = np.exp(want[features].sum(0))
            chance /= chance.sum()
            chance[result] -= 1
            for row in features:
                gradient[row] += chance
        past += (gradient ** 2).mean(1)
        want -= maxent.STEP * gradient / np.sqrt(past + 1)[:, None]
    maxent.learn(weights, np.zeros(maxent.ROWS, np.float32), symbols)
    assert np.allclose(weights, want, atol=1e-4)


def test_no_text_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b", "", 1), (2, None, "", 1)], SCHEMA)
    rows = score_texts(table, F.lit(True)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in rows) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert score_texts(table.limit(0), F.lit(False)).collect() == []


def test_gradient_steps_equal_plain_sums():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 40, 3000).astype(np.uint16)
    weights = maxent.starting_weights(np.bincount(symbols, minlength=maxent.SYMBOLS))
    want, past = weights.astype(np.float64), np.zeros(maxent.ROWS)
    for _, rows, outcome in maxent.decisions(symbols):
        scores = np.exp(want[rows].sum(1))
        error = scores / scores.sum(1, keepdims=True)
        error[np.arange(len(rows)), outcome] -= 1
        gradient = np.zeros_like(want)
        for feature in rows.T:
            np.add.at(gradient, feature, error)
        past += np.square(gradient).mean(1)
        want -= gradient * maxent.STEP / np.sqrt(past + 1)[:, None]
    maxent.learn(weights, np.zeros(maxent.ROWS, np.float32), symbols)
    assert np.allclose(weights, want, atol=1e-4)


def test_words_of_a_block_take_less_memory_than_its_texts(monkeypatch):
    """Splitting all texts of a block at once took more."""
    monkeypatch.setattr(language_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    text = " ".join(f"word{n}" for n in range(2000))
    size = 16 * 1024 * 1024
    texts = pa.array([text] * (size // len(text)))
    block = pa.record_batch({"doc_id": pa.array(range(len(texts))), "held_out": pa.array([False] * len(texts)), "text": texts})
    before, held, split = pa.total_allocated_bytes(), [], language_model.split_words

    def watched(part):
        words = split(part)
        held.append(pa.total_allocated_bytes() - before)
        return words

    monkeypatch.setattr(language_model, "split_words", watched)
    found = 0
    for batch in language_model.code_texts(iter([block])):
        found += sum(batch["n"].drop_null().to_pylist())
        held.append(pa.total_allocated_bytes() - before)
    assert found == 2000 * len(texts)
    assert max(held) < size


def test_chances_of_many_symbols_take_little_memory():
    """What comes before each symbol is worked out for a few thousand at a time."""
    symbols = np.ones(4_000_000, np.uint16)
    tracemalloc.start()
    try:
        collections.deque(maxent.decisions(symbols), maxlen=1)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < symbols.nbytes
