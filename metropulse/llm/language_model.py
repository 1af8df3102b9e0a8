"""Scoring texts by a language model learned from the same collection.

Texts are read as lower-case words and one end each. The most frequent words are
symbols of their own; all others are grouped by their spelling, which also covers words
never seen. ``maxent`` predicts the next symbol, and a word of a group then
has its share of the group's counts.

Counting covers every text to learn from: each slice of texts keeps its own list of words
with counts, these are added up over the collection, and every slice gets the
totals of its words back. So no task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.llm import maxent
from metropulse.llm.common import stored
from metropulse.llm.tokens import slices

GROUPS = 191  # groups of less frequent words, by their last two characters
FREQUENT = maxent.SYMBOLS - 1 - GROUPS
HELD_BACK = 0.75  # taken from each counted word of a group and left to its unseen words
LEARNING_ROUNDS = 2
# Texts that share a list of words; the longer they are together, the fewer words are listed more than once.
BLOCK_BYTES = 32 * 1024 * 1024
MODEL_PARTS = 64

CODED_SCHEMA = "block long, doc_id long, held_out boolean, ids binary, word string, place int, n long"
SYMBOL_SCHEMA = "doc_id long, held_out boolean, n_known long, base double, within double, symbols binary"
IDS = np.dtype("<u4")
SYMBOL = np.dtype("<u2")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, A-Z in lower case, and how many each text has; a null text has none."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = words.flatten()
    real = pc.greater(pc.binary_length(flat), 0)  # white space at either end leaves an empty piece
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = words.offsets.to_numpy()
    return flat.filter(real), np.diff(ends[offsets - offsets[0]])


def giving_back(batches: Iterator[pa.RecordBatch], task: Callable) -> Iterator[pa.RecordBatch]:
    """What ``task`` makes of ``batches``; then Arrow's free memory goes back to the system.

    Otherwise an idle worker process keeps the most that it ever used, beside all later stages.
    """
    yield from task(batches)
    pa.default_memory_pool().release_unused()


def code_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of texts: a row per text, as places in the slice's list of words, and a row per word of that list.

    ``n`` counts the word in the slice's texts to learn from. Only a few texts at a time are
    held as words; the others of the slice are kept as places.
    """
    block = TaskContext.get().partitionId() << 32
    for batch in slices(batches, slice_bytes=BLOCK_BYTES):
        block += 1
        pieces, counts, coded = list(slices([batch])), [], []
        for piece in pieces:
            words, count = split_words(piece["text"])
            counts.append(count)
            coded.append(words.dictionary_encode())
            del words  # else they are held while the next are split
        coded = pa.chunked_array(coded).unify_dictionaries().chunks
        different = coded[0].dictionary
        learned = np.zeros(len(different), np.int64)
        for piece, count, words in zip(pieces, counts, coded):
            places = words.indices.to_numpy()
            held_out = piece["held_out"].to_numpy(zero_copy_only=False).astype(bool)
            learned += np.bincount(places[np.repeat(~held_out, count)], minlength=len(different))
            data = pa.py_buffer(places.astype(IDS).tobytes())
            ends = np.concatenate([[0], np.cumsum(count)]) * IDS.itemsize
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(ends.astype(np.int64).tobytes()), data])
            yield _coded(len(ids), block=np.full(len(ids), block), doc_id=piece["doc_id"], held_out=piece["held_out"], ids=ids.cast(pa.binary()))
        yield _coded(
            len(learned), block=np.full(len(learned), block), word=different, n=learned,
            place=np.arange(len(learned), dtype=np.int32),
        )


def _coded(rows: int, **columns) -> pa.RecordBatch:
    kinds = {
        "block": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "ids": pa.binary(), "word": pa.string(),
        "place": pa.int32(), "n": pa.int64(),
    }
    arrays = [pa.array(columns[name], kind) if name in columns else pa.nulls(rows, kind) for name, kind in kinds.items()]
    return pa.record_batch(arrays, names=list(kinds))


def as_symbols(
    batches: Iterator[pa.RecordBatch], group_log: np.ndarray, unseen_log: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Turn coded texts into symbols; each block's words come before its texts.

    Also sums, per text, the logarithms that do not depend on the words before:
    of the smoothed counts, and of the shares of grouped words in their groups.
    """
    block, totals, symbols = None, None, None
    waiting: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        blocks = batch["block"].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1, [len(blocks)]])
        for start, end in zip(edges[:-1], edges[1:]):
            part = batch.slice(start, end - start)
            if len(part) and blocks[start] != block:
                block, waiting = blocks[start], []
            listed = part["ids"].null_count
            words = part.slice(0, listed)
            waiting.append(tuple(words[name].to_numpy() for name in ("place", "total", "symbol")))
            if listed == len(part):
                continue
            place, total, symbol = map(np.concatenate, zip(*waiting))
            waiting = []
            if len(place):
                totals, symbols = np.zeros(len(place), np.int64), np.zeros(len(place), SYMBOL)
                totals[place], symbols[place] = total, symbol
                base = np.log10(totals + 0.1)
                group = np.maximum(symbols.astype(np.int64) - FREQUENT - 1, 0)
                share = np.where(totals > 0, np.log10(np.maximum(totals - HELD_BACK, 0.1)), unseen_log[group])
                within = np.where(symbols > FREQUENT, share - group_log[group], 0.0)
            for texts in slices([part.slice(listed)], "ids"):
                done = []
                for doc_id, held_out, ids in zip(*(texts[name].to_pylist() for name in ("doc_id", "held_out", "ids"))):
                    ids = np.frombuffer(ids, IDS)
                    if len(ids):
                        sums = int(np.count_nonzero(totals[ids])), float(base[ids].sum()), float(within[ids].sum())
                        coded = np.append(symbols[ids], SYMBOL.type(maxent.END))
                    else:
                        sums, coded = (0, 0.0, 0.0), np.array([maxent.END], SYMBOL)
                    done.append((doc_id, held_out, *sums, coded.tobytes()))
                kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.float64(), pa.binary()]
                names = ["doc_id", "held_out", "n_known", "base", "within", "symbols"]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*done), kinds)], names=names)


def learn_part(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Take gradient steps over the task's texts, from the shared weights on; returns the new ones, times the symbols read."""
    weights, squares, read = model.value.copy(), np.zeros(maxent.ROWS, np.float32), 0
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch["symbols"].to_pylist()), SYMBOL)
        maxent.learn(weights, squares, symbols)
        read += len(symbols)
    if read:
        yield _weights({part: (rows * np.float32(read), read) for part, rows in enumerate(np.split(weights, MODEL_PARTS))})


def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the weights of each part of the model, one task's after another's."""
    sums: dict[int, tuple[np.ndarray, int]] = {}
    for batch in batches:
        for part, rows, read in zip(batch["part"].to_pylist(), batch["weights"], batch["n"].to_pylist()):
            old, before = sums.get(part, (np.float32(0), 0))
            sums[part] = old + np.frombuffer(rows.as_buffer(), np.float32), before + read
    yield _weights(sums)


def _weights(parts: dict[int, tuple[np.ndarray, int]]) -> pa.RecordBatch:
    return pa.record_batch({
        "part": pa.array(list(parts), pa.int32()),
        "weights": pa.array([rows.tobytes() for rows, _ in parts.values()], pa.binary()),
        "n": pa.array([read for _, read in parts.values()], pa.int64()),
    })


def trained_model(texts: DataFrame, symbol_counts: np.ndarray):
    """Learn from the symbols of ``texts``; returns the weights as a broadcast variable.

    In each round every task takes gradient steps over its share of the texts, and the
    tasks' weights are averaged. Every text is read once.
    """
    spark = texts.sparkSession
    model = spark.sparkContext.broadcast(maxent.starting_weights(symbol_counts))
    kind = "part int, weights binary, n long"
    for number in range(LEARNING_ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("symbols"), F.lit(LEARNING_ROUNDS)) == number).select("symbols")
        parts = share.mapInArrow(partial(giving_back, task=partial(learn_part, model=model)), kind)
        parts = parts.repartition("part").mapInArrow(partial(giving_back, task=add_parts), kind)
        rows = sorted(parts.collect())  # the model, whose size is fixed
        if rows:
            weights = np.concatenate([np.frombuffer(row["weights"], np.float32) / row["n"] for row in rows])
            model = spark.sparkContext.broadcast(weights.reshape(maxent.ROWS, maxent.WIDTH).astype(np.float32))
    return model


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """The chance of every text, learned from the texts that are not ``held_out`` (a column).

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (the words and one end), ``n_known`` (those that occur in
    the texts to learn from), ``train_tokens`` (all tokens learned from), ``base_score``
    and ``score``. The base score is the base-10 logarithm of the text's chance by smoothed counts alone,
    the score that by the model.

    A null or empty text has its end only. A row whose ``held_out`` is null, such
    as one without ``doc_id``, is learned from. Repeated rows are
    counted and returned as often as they occur. Other columns are ignored.
    """
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    coded = stored(docs.select(F.col("doc_id").cast("long"), held, "text").mapInArrow(partial(giving_back, task=code_texts), CODED_SCHEMA), "coded-texts")
    texts, words = coded.where("ids IS NOT NULL"), coded.where("word IS NOT NULL")

    counts = stored(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("total")), "word-counts")
    frequent = counts.orderBy(F.col("total").desc(), "word").limit(FREQUENT).collect()
    spark = docs.sparkSession
    # FREQUENT rows at most, as an Arrow table: a list of rows would start more Python processes on every executor.
    top = F.broadcast(spark.createDataFrame(pa.table({
        "word": pa.array([row["word"] for row in frequent], pa.string()),
        "total": pa.array([row["total"] for row in frequent], pa.int64()),
        "symbol": pa.array(range(1, len(frequent) + 1), pa.int32()),
    })))
    group = F.pmod(F.xxhash64(F.right("word", F.lit(2))), F.lit(GROUPS)).cast("int")
    grouped = counts.join(top.select("word"), "word", "left_anti").groupBy(group.alias("g")).agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("words")
    ).collect()  # GROUPS rows at most
    group_total, group_words = np.zeros(GROUPS), np.zeros(GROUPS)
    for row in grouped:
        group_total[row["g"]], group_words[row["g"]] = row["total"], row["words"]
    learned_texts = texts.where(~F.col("held_out")).count()
    train_tokens = int(sum(row["total"] for row in frequent) + group_total.sum()) + learned_texts
    vocabulary = len(frequent) + int(group_words.sum()) + (learned_texts > 0)

    totals = words.join(top, "word").select("block", "place", "total", "symbol").unionByName(
        words.join(top.select("word"), "word", "left_anti").join(counts, "word", "left").select(
            "block", "place", F.coalesce("total", F.lit(0)).alias("total"), (group + FREQUENT + 1).alias("symbol")
        )
    )
    beside = totals.unionByName(texts.select("block", "doc_id", "held_out", "ids"), allowMissingColumns=True)
    beside = beside.repartition("block").sortWithinPartitions("block", F.col("ids").isNotNull())
    # A group without counts has one unseen word in place of all.
    shares = partial(
        as_symbols, group_log=np.log10(np.maximum(group_total, HELD_BACK)),
        unseen_log=np.log10(HELD_BACK * np.maximum(group_words, 1)),
    )
    symbols = stored(beside.mapInArrow(partial(giving_back, task=shares), SYMBOL_SCHEMA), "symbols")

    symbol_counts = np.concatenate([[learned_texts], [row["total"] for row in frequent], np.zeros(FREQUENT - len(frequent)), group_total])
    model = trained_model(symbols.where(~F.col("held_out")), symbol_counts)
    scale = float(np.log10(train_tokens + 0.1 * (vocabulary + 1)))
    end_log = float(np.log10(learned_texts + 0.1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "symbols"):
            coded = batch["symbols"].to_pylist()
            lengths = np.array([len(one) // SYMBOL.itemsize for one in coded])
            logs = maxent.log10_chances(model.value, np.frombuffer(b"".join(coded), SYMBOL))
            score = np.add.reduceat(logs, np.cumsum(lengths) - lengths) + batch["within"].to_numpy()
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": pa.array(lengths, pa.int64()),
                "n_known": pc.add(batch["n_known"], int(learned_texts > 0)),
                "train_tokens": pa.array([train_tokens] * len(lengths), pa.int64()),
                "base_score": pa.array(batch["base"].to_numpy() + end_log - lengths * scale),
                "score": pa.array(score),
            })

    return symbols.mapInArrow(
        partial(giving_back, task=score), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
