"""Keeping loaded tables current from a stream of landed feed responses.

Responses arrive in any order and in any split; each micro-batch is added by
:class:`metropulse.plans.loading.LoadedTables`, whose result depends on neither.
Adding responses again changes nothing, so a micro-batch that is replayed after
a failure gives the same tables. The stream's checkpoint holds the progress and
the tables hold all other state, so late rows of any age are accepted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metropulse.plans.loading import LoadedTables
from metropulse.schemas import LANDING_SCHEMA


def read_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses in ``folder`` as a stream; new files are picked up as they appear."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_stream(
    source: DataFrame,
    process: Callable[[DataFrame, int], None],
    progress: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Hand every micro-batch of ``source`` to ``process``, resuming from the ``progress`` folder.

    By default the stream ends once it has caught up; with ``processing_time``,
    such as ``"1 minute"``, it keeps running.
    """
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", progress)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def run_landing_stream(source: DataFrame, tables: LoadedTables) -> None:
    """Add what ``source`` holds to ``tables`` until caught up; a rerun with the same tables resumes."""
    start_stream(source, tables.load, f"{tables.root}/_progress").awaitTermination()
