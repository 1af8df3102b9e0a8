"""Packing documents into fixed-length training sequences as a cutting-stock problem.

The remainders of all documents (after whole sequences are cut off long ones)
are counted by length class. A linear program over patterns, each a way to
fill one sequence with classes, finds how often to use which pattern; a
knapsack program proposes patterns until none improves it. Each document then
looks up its place by its rank within its class. Class lengths are rounded
up, so packed sequences keep small gaps; a few documents are held back and cut
to fill exactly those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropulse.llm.common import stored, with_running_totals
from metropulse.llm.tokens import id_type, load_encoder, slices

UNITS = 64  # length classes per sequence
SEQUENCES_PER_BLOCK = 65_536
FILL_BLOCK = 1 << 20  # tokens


def best_pattern(values: np.ndarray, units: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``units`` with items of 1..units, by dynamic programming."""
    best, last = np.zeros(units + 1), np.zeros(units + 1, int)
    for room in range(1, units + 1):
        worth = best[room - 1::-1] + values[:room]
        item = int(np.argmax(worth))
        best[room], last[room] = worth[item], item + 1
    pattern, room = np.zeros(units), units
    while room > 0 and best[room] > 0:
        pattern[last[room] - 1] += 1
        room -= last[room]
    return best[units], pattern


def solve_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences follow each, from the linear program rounded down.

    ``demand[i]`` items have length ``i + 1``. The work depends on the number
    of classes alone, not on the number of items.
    """
    units = len(demand)
    used = np.flatnonzero(demand > 0)
    if not len(used):
        return []
    # One pattern per class to begin with; tiny different shifts of the demand
    # keep the simplex method from cycling between equal bases.
    basis = np.diag(units // (used + 1)).astype(float)
    target = demand[used] + 1e-6 * np.arange(1, len(used) + 1)
    while True:
        inverse = np.linalg.inv(basis)
        amounts = inverse @ target
        values = np.zeros(units)
        values[used] = np.maximum(inverse.sum(axis=0), 0)
        worth, pattern = best_pattern(values, units)
        if worth <= 1 + 1e-7:
            break
        pattern[values <= 0] = 0  # worthless items only fill room, and would let the method run in circles
        change = inverse @ pattern[used]
        ratios = np.full(len(used), np.inf)
        np.divide(amounts, change, out=ratios, where=change > 1e-9)
        basis[:, int(np.argmin(ratios))] = pattern[used]
    patterns = []
    for column, amount in zip(basis.T, amounts):
        count = int(np.floor(amount + 1e-9))
        if count > 0:
            pattern = np.zeros(units, int)
            pattern[used] = np.round(column)
            patterns.append((pattern, count))
    return patterns


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Each document's ids with the end id, stored once, under a row id of their own."""

    def encode(batches):
        encoder = load_encoder(tokenizer_file)
        kind = np.dtype(id_type(encoder.tokenizer, end_id))
        end, width = np.array([end_id], kind).tobytes(), kind.itemsize
        for batch in slices(batches):
            ids, offsets = encoder.encode(batch["text"])
            data = ids.astype(kind).tobytes()
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(np.diff(offsets) + 1, pa.int64()),
                "ids": pa.array([data[width * a:width * b] + end for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
            })

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")
    return stored(rows.withColumn("row_id", F.monotonically_increasing_id()), "packing-tokens")


def _places(spark: SparkSession, patterns: list[tuple[np.ndarray, int]]) -> DataFrame:
    """For each class, which ranks go to which sequences; at most a few rows per pattern."""
    rows, next_rank, first_sequence = [], {}, 0
    for pattern, count in patterns:
        for unit in np.flatnonzero(pattern):
            copies = int(pattern[unit])
            begin = next_rank.get(unit, 0)
            next_rank[unit] = begin + copies * count
            rows.append((int(unit) + 1, begin, next_rank[unit], copies, first_sequence))
        first_sequence += count
    return spark.createDataFrame(
        rows, "place_units int, from_rank long, to_rank long, copies int, first_sequence long"
    )


def _fill(pieces: DataFrame, gaps: DataFrame, block: int) -> DataFrame:
    """Cut ``pieces`` where the ``gaps`` end, both laid end to end on one line.

    Both sides tile the line, so each joins with its few neighbours only;
    ``block`` is the stretch of line whose pieces and gaps meet in one key.
    """
    def blocks(df: DataFrame, begin: str, size: str) -> DataFrame:
        end = F.col(begin) + F.col(size) - 1
        return df.withColumn(f"{begin}_block", F.explode(F.sequence(
            F.floor(F.col(begin) / block), F.floor(end / block)
        )))

    begin = F.greatest("piece_from", "gap_from")
    end = F.least(F.col("piece_from") + F.col("length"), F.col("gap_from") + F.col("gap"))
    return (
        blocks(pieces, "piece_from", "length").join(
            blocks(gaps, "gap_from", "gap"),
            (F.col("piece_from_block") == F.col("gap_from_block"))
            & (begin < end) & (F.floor(begin / block) == F.col("piece_from_block")),
        )
        .select(
            "row_id", (F.col("start") + begin - F.col("piece_from")).alias("start"),
            (end - begin).alias("length"), "sequence_id", (F.col("offset") + begin - F.col("gap_from")).alias("offset"),
        )
    )


def plan_pieces(lengths: DataFrame, sequence_tokens: int) -> DataFrame:
    """Where every token of every row goes: ``row_id, start, length, sequence_id, offset``.

    ``lengths`` holds ``row_id`` and ``n_tokens`` (at least 1). All sequences
    are full but for the last tokens, which form sequences of falling powers
    of two; if too few documents are held back, some gaps remain at the ends
    of sequences.
    """
    spark = lengths.sparkSession
    unit = sequence_tokens // UNITS
    rest = F.col("n_tokens") % sequence_tokens
    rows = lengths.select(
        "row_id", rest.alias("length"), F.lit(1).alias("one"),
        F.floor(F.col("n_tokens") / sequence_tokens).alias("whole"),
        F.ceil(rest / unit).cast("int").alias("units"),
    )
    histogram = rows.groupBy("units").agg(F.count("one"), F.sum("length"), F.sum("whole")).collect()  # UNITS + 1 rows
    docs, tokens = np.zeros(UNITS + 1, int), np.zeros(UNITS + 1, int)
    for units, n, total, _ in histogram:
        docs[units], tokens[units] = n, total
    gap = int((docs * np.arange(UNITS + 1) * unit - tokens).sum())
    held_back = gap / max(gap + int(tokens.sum()), 1)
    patterns = solve_patterns(np.floor(docs[1:] * (1 - held_back)))
    n_packed = sum(count for _, count in patterns)
    class_start = F.element_at(F.lit((np.cumsum(docs) - docs).tolist()), F.col("units") + 1)

    ranked = stored(with_running_totals(
        rows, F.col("units") * F.lit(1 << 31) + F.shiftright("row_id", 33), ["units", "row_id"],
        {"rank": "one", "whole_before": "whole"},
    ).withColumn("rank", F.col("rank") - class_start), "packing-ranks")

    whole = ranked.where("whole > 0").select(
        "row_id", F.posexplode(F.sequence(F.col("whole_before"), F.col("whole_before") + F.col("whole") - 1)),
    ).select(
        "row_id", (F.col("pos") * F.lit(sequence_tokens)).cast("long").alias("start"),
        F.lit(sequence_tokens).cast("long").alias("length"),
        (F.col("col") + n_packed).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    n_sequences = n_packed + sum(row[3] for row in histogram)

    placed = stored(ranked.where("length > 0").join(
        F.broadcast(_places(spark, patterns)),
        (F.col("units") == F.col("place_units"))
        & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")), "left",
    ).select(
        "row_id", "length", (F.col("whole") * sequence_tokens).alias("start"),
        (F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("copies"))).alias("sequence_id"),
    ), "packing-places")

    in_sequence = Window.partitionBy("sequence_id").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    packed = placed.where("sequence_id is not null")
    pieces = packed.select(
        "row_id", "start", "length", "sequence_id",
        F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset"),
    )

    held = with_running_totals(
        placed.where("sequence_id is null").drop("sequence_id"), F.shiftright("row_id", 33), ["row_id"], {"piece_from": "length"}
    )
    gaps = packed.groupBy("sequence_id").agg(F.sum("length").alias("offset"))
    gaps = with_running_totals(
        gaps.where(F.col("offset") < sequence_tokens).withColumn("gap", sequence_tokens - F.col("offset")),
        F.floor(F.col("sequence_id") / SEQUENCES_PER_BLOCK), ["sequence_id"], {"gap_from": "gap"},
    )
    is_held = F.col("sequence_id").isNull()
    in_place, to_cut = placed.agg(
        F.coalesce(F.sum(F.when(~is_held, F.col("length"))), F.lit(0)),
        F.coalesce(F.sum(F.when(is_held, F.col("length"))), F.lit(0)),
    ).first()
    to_fill = n_packed * sequence_tokens - in_place
    gaps = gaps.unionByName(_new_sequences(spark, n_sequences, to_fill, to_cut - to_fill, sequence_tokens))
    return pieces.unionByName(whole).unionByName(_fill(held, gaps, FILL_BLOCK))


def _new_sequences(spark: SparkSession, first: int, gap_from: int, tokens: int, sequence_tokens: int) -> DataFrame:
    """Empty sequences for ``tokens`` more tokens: full ones, then falling powers of two."""
    tokens = max(tokens, 0)
    full = tokens // sequence_tokens
    tail, sizes = tokens % sequence_tokens, []
    while tail:
        sizes.append(1 << (tail.bit_length() - 1))
        tail -= sizes[-1]
    last = F.element_at(F.lit(sizes or [0]), (F.greatest(F.col("id") - full, F.lit(0)) + 1).cast("int"))
    filled = F.aggregate(
        F.slice(F.lit(sizes or [0]), 1, F.greatest(F.col("id") - full, F.lit(0)).cast("int")),
        F.lit(0), lambda total, size: total + size,
    )
    return spark.range(full + len(sizes)).select(
        (F.col("id") + first).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.when(F.col("id") < full, sequence_tokens).otherwise(last).cast("long").alias("gap"),
        (gap_from + F.least("id", F.lit(full)) * sequence_tokens + filled).alias("gap_from"),
    )


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, sequence_tokens: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_tokens`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its
    document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (its place there, without holes) and ``ids``, the piece's token
    ids as binary data (unsigned 32-bit little-endian). Null and empty texts
    are packed as the end id alone; rows that share a ``doc_id`` are packed
    separately; no documents give no pieces.
    """
    tokens = tokenized(docs, tokenizer_file, end_id)
    pieces = plan_pieces(tokens.select("row_id", "n_tokens"), sequence_tokens)
    width = F.octet_length("ids") / F.col("n_tokens")
    ids = F.substring("ids", (width * F.col("start") + 1).cast("int"), (width * F.col("length")).cast("int"))
    cut = tokens.join(pieces, "row_id").select(
        "doc_id", "start", "length", F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset", ids.alias("ids"),
    )

    def widen(batches):
        for batch in batches:
            wide = [
                np.frombuffer(data, f"<u{len(data) // n}").astype("<u4").tobytes()
                for data, n in zip(batch["ids"].to_pylist(), batch["length"].to_pylist())
            ]
            yield batch.set_column(batch.num_columns - 1, "ids", pa.array(wide, pa.binary()))

    return cut.mapInArrow(widen, cut.schema)
