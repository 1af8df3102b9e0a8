"""Keeping the loaded tables equal to what has landed, whatever lands when.

:class:`LoadedTables` adds landed responses to the tables under one root
folder, in batch or as the micro-batches of a stream. The tables depend only on
the set of responses added so far, not on their order or split: a late page, a
late bad response or a repeated load leaves them as one load of everything
would. Each response is decoded once, when it is added.

Per table, the typed rows of all usable responses are kept by the day they
belong to, with the response and run they came from. Adding responses

1. stores the bad ones in the quarantine, which tells which runs are void;
2. adds the typed rows of the others;
3. rebuilds the days that got new rows, or lost rows to a run that became
   void, from the typed rows of these days.

Days without a change are neither read nor written. Every step can be repeated,
so a load that stopped midway is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropulse.operators.aggregates import distinct_keep_first
from metropulse.plans import ingest
from metropulse.plans.air import latest_air_per_day
from metropulse.plans.events import LISTING_SCHEMA, listings_per_day
from metropulse.plans.weather import latest_obs_version
from metropulse.schemas import (
    AIR_SCHEMA, EVENT_SCHEMA, FORECAST_SCHEMA, POPULATION_SCHEMA, QUARANTINE_SCHEMA, WARNING_SCHEMA, WEATHER_SCHEMA,
)
from metropulse.sinks.day_tables import Day, DayTable
from metropulse.sources.decode import checked_responses

ORIGIN_FIELDS = [T.StructField("response_id", T.LongType()), T.StructField("run_time", T.TimestampNTZType())]


@dataclass(frozen=True)
class Target:
    """One loaded table and how landed responses fill it.

    ``records`` types the checked responses of ``feed`` that are ``usable``;
    ``reduce`` turns the typed rows of whole days into the table's rows; without
    it they are the table's rows. With
    ``whole_runs`` a run adds nothing once one of its responses voids it; with
    ``newest_run`` the table holds the newest run only.
    """

    name: str
    feed: str
    schema: T.StructType
    dated_by: str
    records: Callable[[DataFrame], DataFrame]
    reduce: Callable[[DataFrame], DataFrame] | None = None
    usable: str = "reason IS NULL"
    whole_runs: bool = True
    newest_run: bool = False


def _distinct_rows(schema: T.StructType) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: distinct_keep_first(rows.select(*schema.fieldNames()))


def targets(stations: DataFrame | None = None) -> list[Target]:
    """The seven loaded tables, and the events listed each day; loading warnings needs the stations' districts."""
    return [
        Target("air_history", "air", AIR_SCHEMA, "created_date", ingest.air_records),
        Target("air_daily", "air", AIR_SCHEMA, "msr_date", ingest.air_records, latest_air_per_day),
        Target(
            "cultural_events", "events", EVENT_SCHEMA, "created_date", ingest.event_records, ingest.last_run,
            newest_run=True,
        ),
        Target("event_listings", "events", LISTING_SCHEMA, "first_run", ingest.listing_records, listings_per_day),
        Target(
            "population", "population", POPULATION_SCHEMA, "conn_time", ingest.crowd_records,
            _distinct_rows(POPULATION_SCHEMA), usable="crowd_ok",
        ),
        Target(
            "population_forecast", "population", FORECAST_SCHEMA, "conn_time", ingest.forecast_records,
            _distinct_rows(FORECAST_SCHEMA), usable="forecast_ok", whole_runs=False,
        ),
        Target("weather_obs", "weather", WEATHER_SCHEMA, "base_date", ingest.weather_records, latest_obs_version),
        Target(
            "weather_warnings", "warnings", WARNING_SCHEMA, "created_date",
            partial(ingest.warning_records, stations=stations), ingest.last_run, newest_run=True,
        ),
    ]


def _voids_run(feed: str) -> Column:
    """Whether a response voids its run; a bad forecast does not void the crowd readings beside it."""
    return ~F.col("crowd_ok") if feed == "population" else F.col("reason").isNotNull()


def _add_responses(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored and new rows; those of a response that is added again replace the stored ones."""
    return stored.join(new.select("response_id").distinct(), "response_id", "left_anti").unionByName(new)


class LoadedTables:
    """The loaded tables under ``root``, and the quarantine of the responses they reject."""

    def __init__(self, spark: SparkSession, root: str, loads: Sequence[Target], feeds: Collection[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.targets = {target.name: target for target in loads}
        self.feeds = sorted({target.feed for target in loads} | set(feeds))

    def rejected(self, feed: str) -> DayTable:
        """The bad responses of a feed, whether each voids its run and whether it has usable forecasts."""
        flags = [T.StructField("voids_run", T.BooleanType()), T.StructField("forecast_ok", T.BooleanType())]
        schema = T.StructType(QUARANTINE_SCHEMA.fields + flags)
        return DayTable(self.spark, f"{self.root}/quarantine/{feed}", schema, "run_time")

    def table(self, name: str) -> DayTable:
        target = self.targets[name]
        return DayTable(self.spark, f"{self.root}/{name}", target.schema, target.dated_by)

    def typed_rows(self, name: str) -> DayTable:
        """Every usable typed row of the table's feed, also of void runs."""
        target = self.targets[name]
        schema = T.StructType(ORIGIN_FIELDS + target.schema.fields)
        return DayTable(self.spark, f"{self.root}/{name}/typed_rows", schema, target.dated_by)

    def read(self, name: str) -> DataFrame:
        """The current rows of a loaded table."""
        target = self.targets[name]
        if target.reduce is None:
            return self._good_rows(target).select(*target.schema.fieldNames())
        return self.table(name).read()

    def quarantine(self) -> DataFrame:
        """Every rejected response with the first check it fails."""
        parts = [self.rejected(feed).read() for feed in self.feeds]
        return reduce(DataFrame.unionByName, parts).select(*QUARANTINE_SCHEMA.fieldNames())

    def skipped_forecasts(self) -> DataFrame:
        """The crowd responses without usable forecasts."""
        return self.rejected("population").read().where("NOT forecast_ok").select(*QUARANTINE_SCHEMA.fieldNames())

    def load(self, landed: DataFrame, epoch_id: int | None = None) -> None:
        """Add landed responses to the tables; ``epoch_id`` only makes this usable as a stream's batch function.

        The feeds share no table and are loaded side by side.
        """
        parts = {feed: landed.where(F.col("feed") == feed).dropDuplicates(["response_id"]) for feed in self.feeds}
        with ThreadPoolExecutor(len(parts)) as pool:
            load_feed = inheritable_thread_target(self.spark)(self._load_feed)
            loads = [pool.submit(load_feed, feed, part) for feed, part in parts.items()]
        for load in loads:
            load.result()

    def _load_feed(self, feed: str, landed: DataFrame) -> None:
        checked = checked_responses(landed, feed).withColumn("voids_run", _voids_run(feed))
        if feed != "population":
            checked = checked.withColumn("forecast_ok", F.lit(None).cast("boolean"))
        checked = checked.persist()
        try:
            self.rejected(feed).merge(checked.where("reason IS NOT NULL"), _add_responses)
            void = checked.where("voids_run").select("run_time").distinct()
            any_void = not void.isEmpty()
            for target in self.targets.values():
                if target.feed == feed:
                    self._update(target, checked, void if any_void and target.whole_runs else None)
        finally:
            checked.unpersist()

    def _update(self, target: Target, checked: DataFrame, new_void: DataFrame | None) -> None:
        typed = self.typed_rows(target.name)
        days = typed.merge(target.records(checked.where(target.usable)), _add_responses)
        if target.reduce is None:
            return
        if new_void is not None:
            days |= typed.days_of(typed.read().join(new_void, "run_time", "left_semi"))
        if not days:
            return
        if target.newest_run:
            self._refresh(target, days)
        else:
            self.table(target.name).replace_days(target.reduce(self._good_rows(target, days)), days)

    def _good_rows(self, target: Target, days: Collection[Day] | None = None) -> DataFrame:
        """The typed rows, of all days or of ``days``, that come from runs which are not void."""
        rows = self.typed_rows(target.name).read(days)
        if not target.whole_runs:
            return rows
        void = self.rejected(target.feed).read().where("voids_run").select("run_time").distinct()
        return rows.join(void, "run_time", "left_anti")

    def _refresh(self, target: Target, changed: Collection[Day]) -> None:
        """Replace the whole table by the newest run that has rows, searching back from the newest day."""
        table = self.table(target.name)
        current = max(table.folders(), default=None)
        if current is not None and max(changed) < current:
            return  # an older run never replaces a newer one
        for day in sorted(self.typed_rows(target.name).folders(), reverse=True):
            rows = target.reduce(self._good_rows(target, [day]))
            if not rows.isEmpty():
                table.replace_all(rows)
                return
        table.replace_all(self.spark.createDataFrame([], target.schema))
