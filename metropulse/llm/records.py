"""Token ids as length-delimited binary records, with a separate offset index.

A shard file is a run of records, each framed as::

    length of the data   unsigned 64-bit little-endian
    checksum of length   unsigned 32-bit little-endian, masked
    data                 one byte, 2 or 4: the width of an id; then the token
                         ids, unsigned little-endian
    checksum of data     unsigned 32-bit little-endian, masked

Checksums are CRC-32, masked by a rotation and a constant so that data which
itself holds checksums keeps a good one. The index has one row per record;
any subset of it, in any order, can be handed to ``read_records``.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.llm.common import stored, with_running_totals
from metropulse.llm.tokens import id_type, load_encoder, slices

MASK_DELTA = 0xA282EAD8
HEADER = struct.Struct("<QI")
FOOTER = struct.Struct("<I")
OUTPUT_BYTES = 16 * 1024 * 1024

INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + FOOTER.pack(masked_crc(length)) + data + FOOTER.pack(masked_crc(data))


def read_frame(file, offset: int) -> bytes:
    """The data of the record at ``offset``; raises ValueError if it is damaged."""
    file.seek(offset)
    header = file.read(HEADER.size)
    if len(header) < HEADER.size or masked_crc(header[:8]) != HEADER.unpack(header)[1]:
        raise ValueError(f"damaged record length at offset {offset}")
    data = file.read(HEADER.unpack(header)[0])
    footer = file.read(FOOTER.size)
    if len(footer) < FOOTER.size or FOOTER.unpack(footer)[0] != masked_crc(data):
        raise ValueError(f"damaged record data at offset {offset}")
    return data


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path that a folder's address names; a plain path is local."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write every document's ids, closed by ``end_id``, in ascending ``doc_id`` order.

    Returns the index: ``doc_id``, ``shard``, ``file``, ``offset`` and
    ``n_tokens`` of each record, and ``start``, the ids of all documents before
    it. Documents without text are written with the end id alone; those
    without a ``doc_id`` come first; equal ids follow each other.

    A task writes one shard under a name of its own attempt, and only the
    index rows of the attempt that succeeded are kept, so a task that ran
    twice leaves an unused file but no repeated record.
    """

    def write(batches):
        encoder = load_encoder(tokenizer_file)
        shard = TaskContext.get().partitionId()
        file_system, root = filesystem(folder)
        file_system.create_dir(root, recursive=True)
        name = f"part-{shard:06d}-{uuid.uuid4().hex}.records"
        kind = np.dtype(id_type(encoder.tokenizer, end_id))
        width, end = bytes([kind.itemsize]), np.array([end_id], kind).tobytes()
        position = 0
        with file_system.open_output_stream(f"{root}/{name}") as out:
            for batch in slices(batches):
                ids, offsets = encoder.encode(batch["text"])
                data = ids.astype(kind).tobytes()
                starts = []
                for begin, stop in zip(offsets[:-1], offsets[1:]):
                    record = frame(width + data[kind.itemsize * begin:kind.itemsize * stop] + end)
                    out.write(record)
                    starts.append(position)
                    position += len(record)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"],
                    "shard": pa.array([shard] * len(starts), pa.int32()),
                    "file": pa.array([name] * len(starts), pa.string()),
                    "offset": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(np.diff(offsets) + 1, pa.int64()),
                })

    order = [F.col("doc_id"), F.xxhash64("text")]  # rows that share a doc_id may still part ways
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )
    index = stored(ordered.mapInArrow(write, INDEX_SCHEMA), "record-index")
    return with_running_totals(index, F.col("shard"), ["offset"], {"start": "n_tokens"})


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names and check their checksums.

    Returns ``doc_id``, ``start`` and ``ids``, the token ids as binary data
    (unsigned 32-bit little-endian).
    A damaged record fails the job.
    """

    def read(batches):
        file_system, root = filesystem(folder)
        name, file = None, None
        for batch in batches:
            columns = batch.select(["doc_id", "start", "file", "offset"]).to_pydict()
            rows, size = [], 0
            for doc_id, start, wanted, offset in zip(*columns.values()):
                if wanted != name:
                    if file is not None:
                        file.close()
                    name, file = wanted, file_system.open_input_file(f"{root}/{wanted}")
                data = read_frame(file, offset)
                ids = np.frombuffer(data, f"<u{data[0]}", offset=1)
                rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                size += len(rows[-1][2])
                if size > OUTPUT_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    shards = index.agg(F.countDistinct("file")).first()[0]
    spread = index.repartition(max(shards, 1), "file").sortWithinPartitions("file", "offset")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, data = zip(*rows)
    return pa.record_batch({
        "doc_id": pa.array(doc_ids, pa.int64()),
        "start": pa.array(starts, pa.int64()),
        "ids": pa.array(data, pa.binary()),
    })
