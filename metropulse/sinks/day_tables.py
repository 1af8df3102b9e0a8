"""Tables stored by day, whose changes take effect all at once or not at all.

A change writes the new contents of the days it touches into a folder of its
own and then creates a manifest, a small file that names, for every day, the
folder that holds it. Creating that file is one step, so a change that stops
earlier leaves the table as it was, readers see the days of one manifest only,
and running the change again completes it::

    <root>/data/write=<id>/stored_day=<day>/*.parquet
    <root>/manifest/<id>.json

Folders are never rewritten. Those that no manifest in use names can be
deleted by the storage's own retention rule; ``unused_folders`` lists them.
One job at a time may change a table.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropulse.sinks.files import list_names, read_text, write_text

STORED_DAY = "stored_day"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a day

Day = dt.date | None


def _day(value: str) -> Day:
    return None if value == NO_DAY else dt.date.fromisoformat(value)


def _new_id() -> str:
    """A name of its own; later ones sort last."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class DayTable:
    """The table under ``root``; ``dated_by`` is the date or timestamp column that gives a row's day."""

    spark: SparkSession
    root: str
    schema: T.StructType
    dated_by: str

    @property
    def data(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    @property
    def manifest(self) -> str:
        return f"{self.root.rstrip('/')}/manifest"

    def folders(self) -> dict[Day, str]:
        """The folder that holds each stored day now."""
        manifests = list_names(self.spark, self.manifest, folders=False)
        if not manifests:
            return {}
        folders = json.loads(read_text(self.spark, f"{self.manifest}/{manifests[-1]}"))
        return {_day(folder.rpartition("=")[2]): folder for folder in folders}

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """The stored rows, of all days or of ``days`` only; the files of other days are not read."""
        wanted = [folder for day, folder in self.folders().items() if days is None or day in days]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.data)
        return reader.parquet(*[f"{self.data}/{folder}" for folder in wanted]).select(*self.schema.fieldNames())

    def days_of(self, rows: DataFrame) -> set[Day]:
        """The different days that ``rows`` fall on."""
        return {row[0] for row in rows.select(F.to_date(self.dated_by)).distinct().collect()}

    def merge(self, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> set[Day]:
        """Set the days that ``batch`` touches to ``merge(stored rows of these days, batch)``; returns these days."""
        days = self.days_of(batch)
        if days:
            self.replace_days(merge(self.read(days), batch.select(*self.schema.fieldNames())), days)
        return days

    def replace_days(self, rows: DataFrame, days: Collection[Day]) -> None:
        """Make ``rows`` the whole contents of ``days``; a day without rows is emptied."""
        written = self._write(rows)
        if not written.keys() <= set(days):
            raise ValueError(f"rows outside the replaced days: {sorted(map(str, written.keys() - set(days)))}")
        kept = {day: folder for day, folder in self.folders().items() if day not in days}
        self._commit(kept | written)

    def replace_all(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole contents of the table."""
        self._commit(self._write(rows))

    def _write(self, rows: DataFrame) -> dict[Day, str]:
        """Write ``rows`` into a new folder and return where each day went."""
        write = f"write={_new_id()}"
        dated = rows.select(*self.schema.fieldNames()).withColumn(STORED_DAY, F.to_date(self.dated_by))
        # Rows of a day go to as few files as their size asks for; a large day is split.
        dated.hint("rebalance", STORED_DAY).write.partitionBy(STORED_DAY).parquet(f"{self.data}/{write}")
        days = list_names(self.spark, f"{self.data}/{write}")
        return {_day(name.rpartition("=")[2]): f"{write}/{name}" for name in days}

    def _commit(self, folders: dict[Day, str]) -> None:
        """Make ``folders`` the contents of the table, in one step."""
        write_text(self.spark, self.manifest, f"{_new_id()}.json", json.dumps(sorted(folders.values()), indent=0))

    def unused_folders(self) -> list[str]:
        """Folders of earlier or unfinished changes that hold no current day."""
        used = {folder.partition("/")[0] for folder in self.folders().values()}
        return [f"{self.data}/{name}" for name in list_names(self.spark, self.data) if name not in used]
