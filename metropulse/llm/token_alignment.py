"""Which tokens of two tokenizers stand for the same text, counted over a whole collection.

Two tokens are linked where they stand in the same stretch of a text that both
tokenizers cut out. A pair counts once per document that holds it linked. The records of
pairs and documents are many times the text, so they are kept as compressed
sorted runs and never become rows:

1. each slice of texts makes one run per partition of first-side ids: its pairs in order,
   each with the number of its documents, and apart from these the documents;
2. a task merges the pairs of all runs of a partition by a heap. All pairs of a
   first-side id come together, so its highest count is known once they have passed, and each
   run gets the counts of its own pairs back;
3. beside its counts, each run adds up what its documents need.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import partial
from heapq import merge
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.llm.common import stored
from metropulse.llm.tokens import ragged_take, slices
from metropulse.llm.two_tokenizers import PAIR_SHIFT, cut_texts, load_aligner

TEXT_BYTES_PER_PARTITION = 256 * 1024 * 1024
FEWEST_PARTITIONS, MOST_PARTITIONS = 16, 4096
PAIRS_AT_ONCE = 4096

TOTALS = ["n_a", "n_b", "n_groups", "n_links"]
FIELDS = {
    "block": pa.int64(), "place": pa.int32(), "doc_id": pa.int64(), **{name: pa.int64() for name in TOTALS},
    "groups_sha256": pa.string(), "side": pa.int32(), "n_texts": pa.int32(),
    "pairs": pa.binary(), "n_docs": pa.binary(), "docs": pa.binary(), "times": pa.binary(),
}
CODED_SCHEMA = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "side int, n_texts int, pairs binary, n_docs binary, docs binary, times binary"
)


def packed(values: np.ndarray) -> bytes:
    """Numbers as a zstd block, equal bytes of all numbers side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _rows(n: int, **columns) -> pa.RecordBatch:
    arrays = [pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind) for name, kind in FIELDS.items()]
    return pa.record_batch(arrays, names=list(FIELDS))


def aligned_texts(batches: Iterator[pa.RecordBatch], byte_bpe: str, piece_bpe: str, partitions: int) -> Iterator[pa.RecordBatch]:
    """Per slice of texts: a row per text with its own totals, and a row per run of pairs and documents."""
    aligner = load_aligner(byte_bpe, piece_bpe)
    block = TaskContext.get().partitionId() << 32
    for batch in slices(batches):
        block += 1
        pieces = cut_texts(pc.fill_null(batch["text"], ""))
        coded = pieces.flatten().dictionary_encode()
        at = aligner.places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        offsets = pieces.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(aligner.counts[at], axis=0)])
        totals = sums[offsets[1:]] - sums[offsets[:-1]]
        lengths = np.diff(offsets)
        given = pc.greater(pc.fill_null(pc.binary_length(batch["text"]), 0), 0).to_numpy(zero_copy_only=False)
        exact = given & (totals[:, 4] == lengths)
        groups = aligner.groups
        digests = [
            hashlib.sha256(";".join([groups[i] for i in at[start:end].tolist()]).encode()).hexdigest() if good else ""
            for start, end, good in zip(offsets[:-1].tolist(), offsets[1:].tolist(), exact)
        ]
        n = len(exact)
        yield _rows(
            n, block=np.full(n, block), place=np.arange(n, dtype=np.int32), doc_id=batch["doc_id"], groups_sha256=digests,
            **{name: totals[:, i] * exact for i, name in enumerate(TOTALS)},
        )
        used = np.repeat(exact, lengths)
        runs = list(sorted_runs(aligner, at[used], np.repeat(np.arange(n), lengths)[used], n, partitions))
        if runs:
            names = ["side", "pairs", "n_docs", "docs", "times"]
            yield _rows(
                len(runs), block=np.full(len(runs), block), n_texts=np.full(len(runs), n, np.int32),
                **dict(zip(names, zip(*runs))),
            )


def sorted_runs(aligner, at: np.ndarray, texts: np.ndarray, n_texts: int, partitions: int) -> Iterator[tuple]:
    """The linked pairs of each text, as one packed run per partition of first-side ids.

    ``at`` is each piece's place in the aligner and ``texts`` its text.
    """
    if not len(at):
        return
    known, at = np.unique(at, return_inverse=True)
    starts = np.cumsum(aligner.n_pairs) - aligner.n_pairs
    n_pairs = aligner.n_pairs[known]
    pairs, pair_of = np.unique(ragged_take(aligner.pairs, starts[known], n_pairs), return_inverse=True)
    times = ragged_take(aligner.times, starts[known], n_pairs)
    first = np.cumsum(n_pairs) - n_pairs
    every = np.arange(n_pairs.sum())
    links = ragged_take(every, first[at], n_pairs[at])
    records = pair_of[links] * n_texts + np.repeat(texts, n_pairs[at])
    order = np.argsort(records)
    records = records[order]
    begins = np.flatnonzero(np.diff(records, prepend=-1))
    times = np.add.reduceat(times[links[order]], begins)
    pair, text = np.divmod(records[begins], n_texts)

    n_docs = np.bincount(pair, minlength=len(pairs))
    doc_starts = np.cumsum(n_docs) - n_docs
    side = ((pairs >> PAIR_SHIFT) * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(partitions)
    by_side = np.argsort(side, kind="stable")
    edges = np.flatnonzero(np.diff(side[by_side].astype(np.int64), prepend=-1, append=partitions))
    for start, end in zip(edges[:-1], edges[1:]):
        mine = by_side[start:end]
        docs = ragged_take(text, doc_starts[mine], n_docs[mine])
        yield (
            int(side[mine[0]]), packed(pairs[mine]), packed(n_docs[mine].astype(np.uint32)),
            packed(docs.astype(np.uint32)), packed(ragged_take(times, doc_starts[mine], n_docs[mine]).astype(np.uint32)),
        )


def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each partition, which come one after another, and give each run the counts of its pairs."""
    side, runs = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["side"] != side:
                if runs:
                    yield merged_counts(side, runs)
                side, runs = row["side"], []
            runs.append((row["block"], row["pairs"], row["n_docs"]))
    if runs:
        yield merged_counts(side, runs)


def read_run(run: int, pairs: bytes, n_docs: bytes) -> Iterator[tuple[int, int, int]]:
    """The pairs of a run in order, each with its documents and the run's number."""
    pairs, n_docs = unpacked(pairs, np.uint64), unpacked(n_docs, np.uint32)
    for start in range(0, len(pairs), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        yield from zip(pairs[part].tolist(), n_docs[part].tolist(), repeat(run))


def merged_counts(side: int, runs: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    """Per run, the document count of each of its pairs, doubled, plus one if no pair of the first-side id has more."""
    counts = [array("Q") for _ in runs]
    shift = int(PAIR_SHIFT)
    current, waiting = None, []

    def hand_back() -> None:
        highest = max((total for total, _ in waiting), default=0)
        for total, holders in waiting:
            for run in holders:
                counts[run].append(2 * total + (total == highest))

    in_order = merge(*[read_run(number, pairs, n_docs) for number, (_, pairs, n_docs) in enumerate(runs)])
    for pair, entries in groupby(in_order, itemgetter(0)):
        if pair >> shift != current:
            hand_back()
            current, waiting = pair >> shift, []
        total, holders = 0, []
        for _, n, run in entries:
            total += n
            holders.append(run)
        waiting.append((total, holders))
    hand_back()
    return pa.record_batch({
        "block": pa.array([block for block, *_ in runs], pa.int64()), "side": pa.array([side] * len(runs), pa.int32()),
        "counts": pa.array([packed(np.array(values, np.uint64)) for values in counts], pa.binary()),
    })


def totals_per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the counts of its linked pairs to each text.

    A block's runs come first, each followed by its counts, then its texts.
    """
    block, best, count_sum, run = None, None, None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["block"] != block:
                block, best, count_sum = row["block"], None, None
            if row["docs"] is not None:
                run = row
                if best is None:
                    best, count_sum = np.zeros(row["n_texts"], np.int64), np.zeros(row["n_texts"], np.int64)
            elif row["counts"] is not None:
                docs, times = unpacked(run["docs"], np.uint32), unpacked(run["times"], np.uint32).astype(np.int64)
                values = np.repeat(unpacked(row["counts"], np.uint64).astype(np.int64), unpacked(run["n_docs"], np.uint32))
                np.add.at(best, docs, times * (values & 1))
                np.add.at(count_sum, docs, times * (values >> 1))
            else:
                place = row["place"]
                counted = (0, 0) if best is None else (int(best[place]), int(count_sum[place]))
                done.append((row["doc_id"], *[row[name] for name in TOTALS], *counted, row["groups_sha256"]))
        columns = list(zip(*done)) or [[]] * 8
        kinds = [pa.int64()] * 7 + [pa.string()]
        yield pa.record_batch(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)],
            names=["doc_id", *TOTALS, "n_best", "count_sum", "groups_sha256"],
        )


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a piece BPE match in every text.

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of each; ``n_groups``, the stretches that
    both cut out; ``n_links``, the pairs of tokens within them; ``n_best``, the links whose pair is in as many
    documents as any other pair of its first token; ``count_sum``, the documents of each link's pair, added up; and
    ``groups_sha256``, the digest of all groups as ``a1,a2|b1;a3|b2``.

    A null or empty text, and one that a tokenizer does not give back byte by byte, has no
    tokens and an empty digest. Repeated rows are documents of their own. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = min(max(size // TEXT_BYTES_PER_PARTITION, FEWEST_PARTITIONS), MOST_PARTITIONS)
    align = partial(aligned_texts, byte_bpe=byte_bpe, piece_bpe=piece_bpe, partitions=partitions)
    coded = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, CODED_SCHEMA), "aligned-texts")

    runs = coded.where("side IS NOT NULL")
    merging = runs.select("side", "block", "pairs", "n_docs").repartition(partitions, "side").sortWithinPartitions("side", "block")
    counts = merging.mapInArrow(pair_counts, "block long, side int, counts binary")
    beside = (
        runs.select("block", "side", "n_texts", "n_docs", "docs", "times")
        .unionByName(counts, allowMissingColumns=True)
        .unionByName(coded.where("place IS NOT NULL").select("block", "place", "doc_id", *TOTALS, "groups_sha256"), allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", F.col("place").isNotNull(), "side", F.col("counts").isNotNull())
    )
    return beside.mapInArrow(
        totals_per_text,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
