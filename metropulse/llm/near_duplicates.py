"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Texts whose MinHash values agree on a whole band become candidates and are
gathered with all texts they are linked to. Within such a group, pairs compare
their MinHash values a few at a time; a pair is dropped once the posterior
chance that its similarity reaches the threshold is below a tolerance, and the
pairs left are verified on their exact n-gram sets. Large groups are split into
blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.llm.common import stored, text_key
from metropulse.llm.components import connected_components
from metropulse.llm.tokens import slices
from metropulse.operators.joins import broadcast_if_small

NGRAM = 5  # words
SIMILARITY = 0.8
BANDS, ROWS = 32, 6  # a pair at 0.8 shares no band with a chance of 6 in 100,000
STEP = 32  # MinHash values compared before each look at the posterior
TOLERANCE = 1e-5
BLOCK_TEXTS = 400
BLOCK_BYTES = 8 * 1024 * 1024

MULTIPLIERS = (np.random.default_rng(5).integers(0, 1 << 31, BANDS * ROWS, dtype=np.int64) * 2 + 1).astype(np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's word n-grams; a shorter text is one n-gram, an empty one has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    is_word = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)
    code = coded.indices.to_numpy()
    real = is_word[code]
    counts = np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    word = hashes[code[real]]
    gram = np.zeros(len(word), np.uint64)
    for i in range(NGRAM):
        gram[:len(word) - i] = gram[:len(word) - i] * MIX + word[i:]
        gram ^= gram >> np.uint64(31)
    sets = []
    for begin, end in zip(counts[:-1], counts[1:]):
        if end - begin >= NGRAM or begin == end:
            sets.append(np.unique(gram[begin:max(end - NGRAM + 1, begin)]))
        else:
            sets.append(np.bitwise_xor.reduce(word[begin:end] * MIX ** np.arange(1, end - begin + 1, dtype=np.uint64), keepdims=True))
    return sets


def minhash(ngrams: np.ndarray) -> np.ndarray:
    """One minimum per multiplier over a set of n-gram hashes."""
    short = (ngrams >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(len(MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 256):
        least = np.minimum(least, (short[i:i + 256] * MULTIPLIERS).min(axis=0))
    return least


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit hash per text and band."""
    bands = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        value = (value ^ bands[:, :, row]) * MIX
        value = value ^ (value >> np.uint64(29))
    return value.view(np.int64)


def matches_needed(n: int) -> int:
    """The fewest matches among ``n`` MinHash values that keep a pair.

    With a uniform prior, the chance that the similarity is at least s after m
    of n matches is the chance of at most m successes in n + 1 trials at rate s.
    """
    chance = 0.0
    for m in range(n + 1):
        chance += math.comb(n + 1, m) * SIMILARITY ** m * (1 - SIMILARITY) ** (n + 1 - m)
        if chance >= TOLERANCE:
            return m
    return n


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (left[i], right[i]), those at least ``SIMILARITY`` alike."""
    signatures = np.array([minhash(s) for s in sets])
    matches = np.zeros(len(left), np.int32)
    for begin in range(0, BANDS * ROWS, STEP):
        part = signatures[:, begin:begin + STEP]
        for i in range(0, len(left), 1 << 16):
            piece = slice(i, i + (1 << 16))
            matches[piece] += (part[left[piece]] == part[right[piece]]).sum(axis=1)
        alive = matches >= matches_needed(begin + STEP)
        left, right, matches = left[alive], right[alive], matches[alive]
    if not len(left):
        return left, right

    # Exact intersections of the sets still in play: products of 0/1 columns,
    # a few thousand n-grams at a time.
    used, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in used])
    owner = np.repeat(np.arange(len(used)), sizes)
    _, gram, count = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    owner, gram = owner[shared], np.unique(gram[shared], return_inverse=True)[1]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(used), len(used)), np.float32)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        begin, end = np.searchsorted(gram, [first, first + 4096])
        columns = np.zeros((len(used), 4096), np.float32)
        columns[owner[begin:end], gram[begin:end] - first] = 1
        common += columns @ columns.T
    a, b = place[:len(left)], place[len(left):]
    both = common[a, b]
    alike = both >= SIMILARITY * (sizes[a] + sizes[b] - both) - 1e-6
    return left[alike], right[alike]


def _candidates(texts: DataFrame) -> DataFrame:
    """``key`` and ``group`` (a number) of each different text that shares a band with another."""

    def bands(batches):
        for batch in slices(batches):
            sets = ngram_sets(batch["text"])
            found = [i for i, ngrams in enumerate(sets) if len(ngrams)]
            if found:
                hashes = band_hashes(np.array([minhash(sets[i]) for i in found]))
                yield pa.record_batch({
                    "key": batch["key"].take(pa.array(found)),
                    "bands": pa.array([row.tobytes() for row in hashes], pa.binary()),
                })

    signed = texts.mapInArrow(bands, "key binary, bands binary").dropDuplicates(["key"])
    signed = stored(signed.withColumn("id", F.monotonically_increasing_id()), "near-bands")

    def spread(batches):
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch["bands"].to_pylist()), np.int64)
            yield pa.record_batch({
                "id": batch["id"].take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS))), "band": hashes,
            })

    members = signed.select("id", "bands").mapInArrow(spread, "id long, band long")
    buckets = members.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a != last")
    linked = connected_components(members.join(buckets, "band").select("a", F.col("id").alias("b")))
    linked = linked.unionByName(linked.select(F.col("root").alias("node"), "root").distinct())
    return signed.join(broadcast_if_small(linked), F.col("id") == F.col("node")).select("key", F.col("root").alias("group"))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of one pair of blocks: for each linked text their number, and the smallest text it hangs together with."""
    keys, block = rows["key"].to_numpy(), rows["block"].to_numpy()
    left, right = np.triu_indices(len(rows), 1)
    if rows["one"].iloc[0] != rows["other"].iloc[0]:
        crossing = block[left] != block[right]
        left, right = left[crossing], right[crossing]
    left, right = similar_pairs(ngram_sets(pa.array(rows["text"])), left, right)
    n_links = np.bincount(np.concatenate([left, right]), minlength=len(rows))
    rank = np.argsort(np.argsort(keys))
    root = rank.copy()
    while True:  # spread the smallest rank along the links
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        if (root == before).all():
            break
    by_rank = np.sort(keys)
    linked = n_links > 0
    return pd.DataFrame({"key": keys[linked], "n_links": n_links[linked], "root": by_rank[root[linked]]})


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """``key``, ``n_links`` and ``root`` of each different text that has a near duplicate.

    ``key`` is the digest of the text, ``n_links`` the number of other texts
    linked to it, and ``root`` the same key for all texts that links connect.
    """
    texts = docs.select(text_key("text").alias("key"), "text").where("text is not null")
    group = stored(_candidates(texts), "near-groups")
    candidates = stored(
        texts.join(broadcast_if_small(group), "key").groupBy("key").agg(F.first("text").alias("text"), F.first("group").alias("group")),
        "near-texts",
    )
    blocks = candidates.groupBy("group").agg(
        F.ceil(F.greatest(F.count("key") / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)).alias("blocks")
    )
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    pairs = (
        candidates.join(blocks, "group").withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("group", "key", "text", "block", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("other"))
    )
    found = stored(
        pairs.groupBy("group", "one", "other").applyInPandas(_compare, "key binary, n_links long, root binary"),
        "near-links",
    )
    classes = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    return (
        found.groupBy("key").agg(F.sum("n_links").alias("n_links"))
        .join(classes.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "n_links", F.coalesce("root", "key").alias("root"))
    )


def _texts_by_class(docs: DataFrame) -> DataFrame:
    """Each different text with its ``n_copies``, ``first_id``, links and the ``class_id`` it shares."""
    copies = (
        docs.select(text_key("text").alias("key"), F.col("doc_id").cast("long")).where("key is not null")
        .groupBy("key").agg(F.count("key").alias("n_copies"), F.min("doc_id").alias("first_id"))
    )
    near = stored(near_duplicate_texts(docs), "near-classes")
    known = near.join(copies, "key")
    classes = known.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.min_by("key", F.struct("first_id", "key")).alias("kept_key")
    )
    members = known.join(classes, "root").select("key", "n_links", "class_id", "kept_key")
    return copies.join(members, "key", "left").select(
        "key", "n_copies", "first_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "first_id").alias("class_id"), F.coalesce("kept_key", "key").alias("kept_key"),
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for every document.

    ``class_id`` is the lowest ``doc_id`` among all exact copies and near
    duplicates the document is connected with, ``n_links`` the number of
    different texts at least 0.8 similar to its own, ``n_copies`` the number
    of documents with its very text. Null texts are alone in their class;
    texts without words are linked by exact copies only.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_key("text").alias("key"))
    return rows.join(_texts_by_class(docs), "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, that of the lowest ``doc_id``.

    Null texts and texts without words are no duplicates of anything and stay.
    """
    rows = docs.select(F.struct("*").alias("doc"), text_key("text").alias("key"))
    has_words = F.col("doc.text").rlike(r"[^\x20\x09-\x0D]")
    judged = stored(_texts_by_class(docs).where("n_copies > 1 or key != kept_key"), "near-verdicts")
    marked = rows.join(broadcast_if_small(judged), "key", "left")
    alone = F.col("n_copies").isNull() | ~has_words
    chosen = (F.col("key") == F.col("kept_key")) & F.col("doc.doc_id").cast("long").eqNullSafe(F.col("first_id"))
    # Repeated rows may share even the lowest id, so one of them is taken.
    first = marked.where(~alone & chosen).groupBy("key").agg(F.first("doc").alias("doc"))
    return marked.where(alone).select("doc.*").unionByName(first.select("doc.*"))
