"""Web archive files, and finding damage in a replica by comparing hash trees.

Records are hashed at the places a catalog names; groups of neighbouring
records, each an ordered range of offsets, are hashed into nodes up to one root
per file. Two replicas whose roots agree need no further look; where they
differ, only the differing branches are followed down to the damaged records.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.llm.common import stored
from metropulse.llm.records import filesystem

FANOUT = 32  # children per node
READ_BYTES = 16 * 1024 * 1024  # read at a time
CATALOG_SCHEMA = "page_id long, url string, file string, position long, offset long, length long"


def warc_record(url: str, html: str, date: str) -> bytes:
    """One page as a gzipped ``resource`` record; equal pages give equal bytes."""
    body = html.encode("utf-8", "replace")
    head = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, url)}>\r\n"
        f"WARC-Date: {date}\r\nWARC-Target-URI: {url}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return gzip.compress(head.encode("utf-8", "replace") + body + b"\r\n\r\n", mtime=0)


def write_warc(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files and return their catalog.

    The catalog has one row per record: ``page_id``, ``url``, ``file``,
    ``position`` in the file, ``offset`` and ``length`` in bytes. Null urls and
    pages are written as empty ones.
    """

    def write(batches):
        file_system, root = filesystem(folder)
        file_system.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        offset = position = 0
        with file_system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html"))):
                    record = warc_record(url or "", html or "", date)
                    out.write(record)
                    rows.append((page_id, url, name, position, offset, len(record)))
                    offset, position = offset + len(record), position + 1
                if rows:
                    columns = dict(zip(("page_id", "url", "file", "position", "offset", "length"), zip(*rows)))
                    yield pa.record_batch({
                        c: pa.array(v, pa.string() if c in ("url", "file") else pa.int64()) for c, v in columns.items()
                    })

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return stored(rows.mapInArrow(write, CATALOG_SCHEMA), "warc-catalog")


def with_file_ends(catalog: DataFrame, *folders: str) -> DataFrame:
    """``catalog`` and, for each file in it or in one of ``folders``, a row for whatever follows its last record.

    In these rows ``page_id``, ``url`` and ``length`` are null; for a file that
    the catalog does not know they stand for the whole file.
    """
    files = catalog.select("file", (F.col("position") + 1).alias("position"), (F.col("offset") + F.col("length")).alias("offset"))
    for folder in folders:
        # The contents are not read: only the paths are asked for.
        paths = catalog.sparkSession.read.format("binaryFile").load(folder).select(F.regexp_extract("path", "[^/]+$", 0).alias("file"))
        files = files.unionByName(paths.select("file", F.lit(0).cast("long").alias("position"), F.lit(0).cast("long").alias("offset")))
    ends = files.groupBy("file").agg(F.max("position").alias("position"), F.max("offset").alias("offset"))
    return catalog.unionByName(ends, allowMissingColumns=True)


def hash_records(catalog: DataFrame, folder: str) -> DataFrame:
    """``file``, ``position`` and ``digest`` of each record as it lies in ``folder``.

    What a replica lacks, a whole file or the end of one, hashes like empty
    data. A null length stands for all that follows the offset.
    """

    def read(batches):
        file_system, root = filesystem(folder)
        name, file = None, None
        for batch in batches:
            digests = []
            for wanted, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if wanted != name:
                    if file is not None:
                        file.close()
                    exists = file_system.get_file_info(f"{root}/{wanted}").is_file
                    name, file = wanted, file_system.open_input_file(f"{root}/{wanted}") if exists else None
                digest = hashlib.sha256()
                if file is not None and offset < file.size():
                    file.seek(offset)
                    left = file.size() - offset if length is None else length
                    while left > 0 and (data := file.read(min(left, READ_BYTES))):
                        digest.update(data)
                        left -= len(data)
                digests.append(digest.hexdigest())
            yield pa.record_batch({"file": batch["file"], "position": batch["position"], "digest": digests})

    files = max(catalog.agg(F.countDistinct("file")).first()[0], 1)
    ordered = (
        catalog.select("file", "position", "offset", "length")
        .repartition(files, "file").sortWithinPartitions("file", "offset")
    )
    return ordered.mapInArrow(read, "file string, position long, digest string")


def hash_tree(leaves: DataFrame) -> list[DataFrame]:
    """The levels of each file's tree, leaves first and roots last: ``file``, ``position``, ``digest``."""
    levels = [stored(leaves, "hash-tree")]
    while (levels[-1].agg(F.max("position")).first()[0] or 0) > 0:
        children = F.sort_array(F.collect_list(F.struct("position", "digest")))  # at most FANOUT
        levels.append(stored(
            levels[-1].groupBy("file", F.floor(F.col("position") / FANOUT).alias("parent")).agg(
                F.sha2(F.array_join(F.transform(children, lambda child: child["digest"]), ""), 256).alias("digest")
            ).select("file", F.col("parent").alias("position"), "digest"),
            "hash-tree",
        ))
    return levels


def damaged_records(catalog: DataFrame, folder: str, replica: str) -> DataFrame:
    """The rows of ``catalog`` whose records differ between two folders.

    Data that only one folder has after a file's last record, or in a file that
    the catalog does not know, gives a row without ``page_id``, ``url`` and
    ``length``. Equal replicas give no rows.
    """
    catalog = stored(with_file_ends(catalog, folder, replica), "warc-audit")
    ours, theirs = hash_tree(hash_records(catalog, folder)), hash_tree(hash_records(catalog, replica))
    suspects = None
    for own, other in zip(reversed(ours), reversed(theirs)):
        if suspects is not None:
            own = own.withColumn("parent", F.floor(F.col("position") / FANOUT)).join(
                suspects.withColumnRenamed("position", "parent"), ["file", "parent"], "left_semi"
            )
        other = other.withColumnRenamed("digest", "other_digest")
        suspects = own.join(other, ["file", "position"]).where("digest != other_digest").select("file", "position")
    return catalog.join(suspects, ["file", "position"])
