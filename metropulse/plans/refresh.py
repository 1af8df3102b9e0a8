"""The hourly refresh of the seven loaded tables, and rebuilding them from what has landed.

:func:`refresh_all_feeds` is the hourly entry point: plan the run's requests,
fetch them, land them, then load what landed. :func:`backfill_from_landing`
loads the runs of a window of run times from the landing table alone, without
calling any feed service.

Tables under ``root``: ``air_history`` (append), ``air_daily`` (keep-latest
per district and day), ``cultural_events`` and ``weather_warnings`` (full
refresh), ``event_listings`` (all events ever listed, by day), ``population`` and ``population_forecast`` (distinct merge),
``weather_obs`` (keep-latest per observation) and ``quarantine`` (bad responses
with their reason).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropulse.plans.loading import LoadedTables, targets
from metropulse.sources.decode import require_ok
from metropulse.sources.fetch import Fetcher, land_responses, read_landing, run_window
from metropulse.sources.requests import plan_feed_requests

TABLE_MODES = {
    "air_history": "append",
    "air_daily": "keep_latest",
    "cultural_events": "full_refresh",
    "event_listings": "history",
    "population": "distinct_merge",
    "population_forecast": "distinct_merge",
    "weather_obs": "keep_latest",
    "weather_warnings": "full_refresh",
    "quarantine": "append",
}


def read_loaded(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Current contents of table ``name`` under ``root``."""
    tables = LoadedTables(spark, root, targets())
    return tables.quarantine() if name == "quarantine" else tables.read(name)


def load_landed_runs(
    spark: SparkSession, root: str, landed: DataFrame, stations: DataFrame, on_error: str = "quarantine"
) -> None:
    """Load every run in ``landed`` into the tables under ``root``.

    Loading runs again, in another order, or page by page leaves the same
    tables as loading all of them once. With ``on_error="quarantine"`` a
    run with a bad response adds nothing to the tables whose load rejects it,
    and the responses go to the quarantine; with ``"fail"`` a response whose
    status is not 200 stops the job before any table changes. Each feed is read
    from ``landed`` on its own, so pass a stored table rather than a plan that
    fetches.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    if on_error == "fail" and not landed.where(F.col("status") != 200).isEmpty():
        require_ok(landed).select("body").write.format("noop").mode("overwrite").save()
    LoadedTables(spark, root, targets(stations)).load(landed)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded table: its name, load mode and stored row count."""
    parts = [
        read_loaded(spark, root, name).select(
            F.lit(name).alias("table_name"), F.lit(mode).alias("load_mode")
        ).groupBy("table_name", "load_mode").agg(F.count(F.lit(1)).alias("rows"))
        for name, mode in TABLE_MODES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A table with no rows still gets its line.
    names = spark.createDataFrame(list(TABLE_MODES.items()), "table_name string, load_mode string")
    return names.join(out, ["table_name", "load_mode"], "left").select(
        "table_name", "load_mode", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def refresh_all_feeds(
    spark: SparkSession,
    root: str,
    landing_path: str,
    areas: DataFrame,
    grid: DataFrame,
    stations: DataFrame,
    run_time: dt.datetime,
    fetcher: Fetcher,
    on_error: str = "quarantine",
) -> DataFrame:
    """Fetch, land, validate and load one poll hour of all five feeds.

    The fetched responses are appended to ``landing_path`` first and the
    loads read them back from there, so every request is made once even if
    a load is retried. Returns the table summary after the load.
    """
    requests = plan_feed_requests(areas, grid, stations, run_time)
    land_responses(fetcher(requests, run_time), landing_path)
    landed = read_landing(spark, landing_path, *run_window(run_time))
    load_landed_runs(spark, root, landed, stations, on_error)
    return table_summary(spark, root)


def backfill_from_landing(
    spark: SparkSession,
    root: str,
    landed: DataFrame,
    stations: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    on_error: str = "quarantine",
) -> DataFrame:
    """Rebuild the tables under ``root`` from the runs landed in ``[start, end)``.

    No feed service is called. Either bound may be left open. Returns the
    table summary after the load.
    """
    window = F.lit(True)
    if start is not None:
        window = window & (F.col("run_time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        window = window & (F.col("run_time") < F.lit(end).cast("timestamp_ntz"))
    load_landed_runs(spark, root, landed.where(window), stations, on_error)
    return table_summary(spark, root)
