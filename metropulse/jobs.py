"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads ``<folder>/<table>.parquet`` and returns a DataFrame; the jobs
that keep tables current write them under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropulse.plans import air, crowd, events, live_board, merges, outlook, weather
from metropulse.schemas import AIR_SCHEMA
from metropulse.session import new_work_dir
from metropulse.sinks.tables import read_stored
from metropulse.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2025, 5, 15, 0, 0, 0)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---- weather ---------------------------------------------------------------

def district_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather.district_weather(_t(spark, folder, "weather_obs"), _t(spark, folder, "district_grid"))


def latest_obs_version(spark: SparkSession, folder: str) -> DataFrame:
    return weather.latest_obs_version(_t(spark, folder, "weather_obs"))


def latest_city_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather.latest_city_weather(_t(spark, folder, "weather_obs"))


def weather_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_corrections(_t(spark, folder, "weather_obs"))


# ---- air -------------------------------------------------------------------

def latest_air_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return air.latest_air_per_day(_t(spark, folder, "air_readings"))


# ---- crowd -----------------------------------------------------------------

def current_crowd_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.current_crowd_per_area(_t(spark, folder, "population"))


def population_with_district(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.population_with_district(_t(spark, folder, "population"), _t(spark, folder, "area_district"))


def distinct_population(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.distinct_population(_t(spark, folder, "population"))


def distinct_population_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.distinct_population_forecast(_t(spark, folder, "population_forecast"))


def forecast_bias_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.forecast_bias_per_area(_t(spark, folder, "population_forecast"), _t(spark, folder, "population"))


def latest_forecast_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.latest_forecast_per_area(_t(spark, folder, "population_forecast"))


def population_repeat_counts(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.population_repeat_counts(_t(spark, folder, "population"))


def top_crowded_areas_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.top_crowded_areas_per_day(_t(spark, folder, "population"))


def district_hourly_crowd(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.district_hourly_crowd(_t(spark, folder, "population"), _t(spark, folder, "area_district"))


def approx_distinct_areas_per_district_day(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.approx_distinct_areas_per_district_day(
        _t(spark, folder, "population"), _t(spark, folder, "area_district")
    )


def approx_crowd_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.approx_crowd_percentiles(_t(spark, folder, "population"), _t(spark, folder, "area_district"))


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.forecast_vs_actual(_t(spark, folder, "population_forecast"), _t(spark, folder, "population"))


def crowd_weather_hourly(spark: SparkSession, folder: str) -> DataFrame:
    from metropulse.plans.conditions import crowd_weather_hourly as plan

    return plan(
        _t(spark, folder, "population"), _t(spark, folder, "area_district"),
        _t(spark, folder, "district_grid"), _t(spark, folder, "weather_obs"),
    )


def district_day_conditions(spark: SparkSession, folder: str) -> DataFrame:
    from metropulse.plans.conditions import district_day_conditions as plan

    return plan(_t(spark, folder, "air_readings"), _t(spark, folder, "weather_obs"), _t(spark, folder, "district_grid"))


def crowd_level_model(spark: SparkSession, folder: str) -> DataFrame:
    from metropulse.plans.model import crowd_level_model as plan

    return plan(_t(spark, folder, "population"))


# ---- events ----------------------------------------------------------------

def active_events(spark: SparkSession, folder: str, as_of: dt.datetime = events.DEFAULT_AS_OF) -> DataFrame:
    return events.active_events(_t(spark, folder, "cultural_events"), as_of)


def active_events_through_end_day(
    spark: SparkSession, folder: str, as_of: dt.datetime = events.DEFAULT_AS_OF
) -> DataFrame:
    return events.active_events(_t(spark, folder, "cultural_events"), as_of, through_end_day=True)


def events_with_air(spark: SparkSession, folder: str, district: str = events.DEFAULT_DISTRICT) -> DataFrame:
    return events.events_with_air(_t(spark, folder, "cultural_events"), _t(spark, folder, "air_readings"), district)


def events_with_air_and_weather(
    spark: SparkSession, folder: str, district: str = events.DEFAULT_DISTRICT
) -> DataFrame:
    return events.events_with_air_and_weather(
        _t(spark, folder, "cultural_events"), _t(spark, folder, "air_readings"),
        _t(spark, folder, "weather_obs"), district,
    )


def events_with_air_and_weather_per_district(
    spark: SparkSession, folder: str, district: str = events.DEFAULT_DISTRICT
) -> DataFrame:
    return events.events_with_air_and_weather(
        _t(spark, folder, "cultural_events"), _t(spark, folder, "air_readings"),
        _t(spark, folder, "weather_obs"), district, grid=_t(spark, folder, "district_grid"),
    )


def event_population(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_population(
        _t(spark, folder, "population"), _t(spark, folder, "area_district"), _t(spark, folder, "cultural_events")
    )


def event_population_include_start_day(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_population(
        _t(spark, folder, "population"), _t(spark, folder, "area_district"),
        _t(spark, folder, "cultural_events"), include_start_day=True,
    )


def event_peak_crowd(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_peak_crowd(
        _t(spark, folder, "cultural_events"), _t(spark, folder, "population"), _t(spark, folder, "area_district")
    )


def warnings_during_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.warnings_during_events(_t(spark, folder, "cultural_events"), _t(spark, folder, "weather_warnings"))


def latest_warning_per_district(spark: SparkSession, folder: str) -> DataFrame:
    return events.latest_warning_per_district(_t(spark, folder, "weather_warnings"))


# ---- combined reports --------------------------------------------------------

def forecast_air(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.forecast_air(_t(spark, folder, "population_forecast"), _t(spark, folder, "air_readings"))


def forecast_air_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.forecast_air(
        _t(spark, folder, "population_forecast"), _t(spark, folder, "air_readings"), _t(spark, folder, "area_district")
    )


def event_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.event_outlook(
        _t(spark, folder, "population"), _t(spark, folder, "area_district"), _t(spark, folder, "cultural_events"),
        _t(spark, folder, "population_forecast"), _t(spark, folder, "air_readings"),
    )


def event_outlook_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.event_outlook(
        _t(spark, folder, "population"), _t(spark, folder, "area_district"), _t(spark, folder, "cultural_events"),
        _t(spark, folder, "population_forecast"), _t(spark, folder, "air_readings"), by_timestamp=True,
    )


def area_overview(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.area_overview(
        _t(spark, folder, "population"), _t(spark, folder, "area_district"), _t(spark, folder, "district_grid"),
        _t(spark, folder, "cultural_events"), _t(spark, folder, "weather_obs"),
    )


# ---- batch merges into stored tables ---------------------------------------

def merge_air_daily_batch(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the daily air table of loads before ``cutoff``, then merge the later loads into it in place."""
    readings = _t(spark, folder, "air_readings")
    before = F.col("created_date") < F.lit(cutoff).cast("timestamp_ntz")
    table = merges.air_daily_table(spark, new_work_dir(spark, "air_daily"))
    table.replace_all(air.latest_air_per_day(readings.where(before)))
    table.merge(readings.where(~before), merges.merge_air_daily)
    return table.read()


def upsert_weather_batch(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the observation table of loads before ``cutoff``, then upsert the later loads in place."""
    obs = _t(spark, folder, "weather_obs")
    before = F.col("created_date") < F.lit(cutoff).cast("timestamp_ntz")
    table = merges.weather_table(spark, new_work_dir(spark, "weather_obs"))
    table.replace_all(weather.latest_obs_version(obs.where(before)))
    table.merge(obs.where(~before), merges.upsert_weather)
    return table.read()


def merge_population_batch(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store distinct readings loaded before ``cutoff``, then merge the later loads in place."""
    pop = _t(spark, folder, "population")
    before = F.col("created_date") < F.lit(cutoff).cast("timestamp_ntz")
    path = new_work_dir(spark, "population")
    merges.merge_population_into(spark, path, crowd.distinct_population(pop.where(before)))
    merges.merge_population_into(spark, path, pop.where(~before))
    return merges.read_population(spark, path)


# ---- landed responses ----------------------------------------------------------

DEFAULT_RUN = dt.datetime(2025, 5, 15, 2, 0, 0)


def plan_feed_requests(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_RUN) -> DataFrame:
    from metropulse.sources.requests import plan_feed_requests as plan

    return plan(
        _t(spark, folder, "area_district"), _t(spark, folder, "district_grid"),
        _t(spark, folder, "station_district"), as_of,
    )


def quarantine_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """List rejected responses and append them to a quarantine table."""
    from metropulse.plans.ingest import quarantine_bad_responses as plan
    from metropulse.schemas import QUARANTINE_COLUMNS
    from metropulse.sinks.tables import load_append

    path = new_work_dir(spark, "quarantine")
    load_append(plan(_t(spark, folder, "feed_responses")), path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def feed_run_health(spark: SparkSession, folder: str) -> DataFrame:
    from metropulse.plans.ingest import feed_run_health as plan

    return plan(_t(spark, folder, "feed_responses"))


def ingest_air_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append every good air run to an air history table and return the table."""
    from metropulse.plans.ingest import ingest_air_history as plan
    from metropulse.sinks.tables import load_append

    path = new_work_dir(spark, "air_history")
    load_append(plan(_t(spark, folder, "feed_responses")), path)
    return read_stored(spark, path, AIR_SCHEMA)


def ingest_air_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a daily air table from the air runs; rewrites only the days the runs touch."""
    from metropulse.plans.ingest import ingest_air_daily as plan

    path = new_work_dir(spark, "air_daily")
    merges.merge_air_daily_into(spark, path, plan(_t(spark, folder, "feed_responses")))
    return merges.air_daily_table(spark, path).read()


def ingest_cultural_events(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the event table with the newest good run's active events."""
    from metropulse.plans.ingest import ingest_cultural_events as plan
    from metropulse.schemas import EVENT_SCHEMA
    from metropulse.sinks.tables import load_full_refresh, read_published

    path = new_work_dir(spark, "cultural_events")
    load_full_refresh(spark, plan(_t(spark, folder, "feed_responses")), path)
    return read_published(spark, path, EVENT_SCHEMA)


def ingest_weather_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warning table with the newest good run's bulletins."""
    from metropulse.plans.ingest import ingest_weather_warnings as plan
    from metropulse.schemas import WARNING_SCHEMA
    from metropulse.sinks.tables import load_full_refresh, read_published

    path = new_work_dir(spark, "weather_warnings")
    rows = plan(_t(spark, folder, "feed_responses"), _t(spark, folder, "station_district"))
    load_full_refresh(spark, rows, path)
    return read_published(spark, path, WARNING_SCHEMA)


def ingest_population(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the good crowd runs into a crowd table."""
    from metropulse.plans.ingest import ingest_population as plan

    path = new_work_dir(spark, "population")
    merges.merge_population_into(spark, path, plan(_t(spark, folder, "feed_responses")))
    return merges.read_population(spark, path)


def ingest_population_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Merge forecasts of good crowd responses into a table; skipped responses go to a quarantine."""
    from metropulse.plans.ingest import forecast_skipped, ingest_population_forecast as plan
    from metropulse.schemas import FORECAST_SCHEMA
    from metropulse.sinks.tables import load_append

    raw = _t(spark, folder, "feed_responses")
    root = new_work_dir(spark, "population_forecast")
    load_append(forecast_skipped(raw), f"{root}/quarantine")
    merges.merge_forecast_into(spark, f"{root}/table", plan(raw))
    return merges.read_forecast(spark, f"{root}/table").select(*FORECAST_SCHEMA.fieldNames())


def ingest_weather_obs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the good weather runs into an observation table."""
    from metropulse.plans.ingest import ingest_weather_obs as plan

    path = new_work_dir(spark, "weather_obs")
    merges.upsert_weather_into(spark, path, plan(_t(spark, folder, "feed_responses")))
    return merges.weather_table(spark, path).read()


def _loaded_from_landing(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    loaders = {
        "population": ingest_population,
        "population_forecast": ingest_population_forecast,
        "cultural_events": ingest_cultural_events,
        "air_daily": ingest_air_daily,
        "weather_obs": ingest_weather_obs,
    }
    # The loads share no table, so they run side by side.
    load = inheritable_thread_target(spark)(lambda name: loaders[name](spark, folder))
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(zip(names, pool.map(load, names)))


def event_outlook_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Load crowds, forecasts, events and daily air from landing, then build the event outlook."""
    t = _loaded_from_landing(spark, folder, ["population", "population_forecast", "cultural_events", "air_daily"])
    return outlook.event_outlook(
        t["population"], _t(spark, folder, "area_district"), t["cultural_events"],
        t["population_forecast"], t["air_daily"],
    )


def area_overview_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Load crowds, events and weather from landing, then build the area overview."""
    t = _loaded_from_landing(spark, folder, ["population", "cultural_events", "weather_obs"])
    return outlook.area_overview(
        t["population"], _t(spark, folder, "area_district"), _t(spark, folder, "district_grid"),
        t["cultural_events"], t["weather_obs"],
    )


# ---- hourly refresh, backfill and atomic publication ---------------------------

def latest_poll_hour(landed: DataFrame) -> dt.datetime:
    """Start of the newest poll hour in ``landed`` (a one-row aggregate)."""
    row = landed.agg(F.max(F.date_trunc("hour", "run_time")).cast("timestamp_ntz").alias("t")).first()
    return row["t"] if row and row["t"] else DEFAULT_RUN


def refresh_all_feeds(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Run the hourly refresh for one poll hour into fresh tables, answering requests from landing.

    Without network access the run is fetched by replaying the responses
    landed for that hour; ``run_time`` defaults to the newest landed hour.
    """
    from metropulse.plans.refresh import refresh_all_feeds as refresh
    from metropulse.sources.fetch import replay_fetcher

    landed = _t(spark, folder, "feed_responses")
    when = run_time or latest_poll_hour(landed)
    root = new_work_dir(spark, "refresh")
    return refresh(
        spark, f"{root}/tables", f"{root}/landing",
        _t(spark, folder, "area_district"), _t(spark, folder, "district_grid"),
        _t(spark, folder, "station_district"), when, replay_fetcher(landed),
    )


def backfill_from_landing(
    spark: SparkSession, folder: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Rebuild all loaded tables from the landed runs in ``[start, end)`` (default: every run)."""
    from metropulse.plans.refresh import backfill_from_landing as backfill

    root = new_work_dir(spark, "backfill")
    return backfill(
        spark, f"{root}/tables", _t(spark, folder, "feed_responses"), _t(spark, folder, "station_district"),
        start, end,
    )


def publish_table_atomically(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish the event list of the runs before ``cutoff``, then replace it with that of all runs.

    Each version is written in full before it becomes current, so a reader
    sees one whole version; returns the current version's rows with its name.
    """
    from metropulse.plans.ingest import ingest_cultural_events as plan
    from metropulse.schemas import EVENT_SCHEMA
    from metropulse.sinks.tables import current_version, publish, read_published

    raw = _t(spark, folder, "feed_responses")
    root = new_work_dir(spark, "cultural_events")
    publish(spark, plan(raw.where(F.col("run_time") < F.lit(cutoff).cast("timestamp_ntz"))), root)
    publish(spark, plan(raw), root)
    return read_published(spark, root, EVENT_SCHEMA).withColumn("version", F.lit(current_version(spark, root)))


# ---- operational and trend reports ---------------------------------------------

def feed_latency_per_run(spark: SparkSession, folder: str) -> DataFrame:
    from metropulse.plans.ingest import feed_latency_per_run as plan

    return plan(_t(spark, folder, "feed_responses"))


def crowd_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.crowd_level_changes(_t(spark, folder, "population"))


def air_grade_hours(spark: SparkSession, folder: str) -> DataFrame:
    return air.air_grade_hours(_t(spark, folder, "air_readings"))


def weather_cell_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_cell_gaps(_t(spark, folder, "weather_obs"), _t(spark, folder, "district_grid"))


def district_air_trend(spark: SparkSession, folder: str) -> DataFrame:
    return air.district_air_trend(_t(spark, folder, "air_readings"))


def event_crowd_forecast_peak(
    spark: SparkSession, folder: str, as_of: dt.datetime = events.DEFAULT_AS_OF
) -> DataFrame:
    return outlook.event_crowd_forecast_peak(
        _t(spark, folder, "cultural_events"), _t(spark, folder, "population_forecast"),
        _t(spark, folder, "area_district"), as_of,
    )


def area_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return crowd.area_weekday_profile(_t(spark, folder, "population"))


def warning_air_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return events.warning_air_overlap(_t(spark, folder, "weather_warnings"), _t(spark, folder, "air_readings"))


def event_weather_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_weather_exposure(
        _t(spark, folder, "cultural_events"), _t(spark, folder, "weather_obs"), _t(spark, folder, "district_grid")
    )


# ---- live board, history and rebuilds --------------------------------------------

def event_live_board(
    spark: SparkSession, folder: str, as_of: dt.datetime = live_board.DEFAULT_AS_OF
) -> DataFrame:
    """Each event running at ``as_of`` with the crowd, forecast, air, weather and warnings known around it then."""
    return live_board.event_live_board(
        _t(spark, folder, "cultural_events"), _t(spark, folder, "area_district"), _t(spark, folder, "population"),
        _t(spark, folder, "population_forecast"), _t(spark, folder, "air_readings"), _t(spark, folder, "weather_obs"),
        _t(spark, folder, "district_grid"), _t(spark, folder, "weather_warnings"), as_of,
    )


def event_crowd_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_crowd_uplift(
        _t(spark, folder, "cultural_events"), _t(spark, folder, "population"), _t(spark, folder, "area_district")
    )


def event_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the events listed by all landed runs into the history table and return every version ever listed."""
    from metropulse.plans.loading import LoadedTables, targets

    loads = [target for target in targets() if target.name == "event_listings"]
    tables = LoadedTables(spark, new_work_dir(spark, "event_listings"), loads)
    tables.load(_t(spark, folder, "feed_responses"))
    return events.event_listing_history(tables.read("event_listings"))


CITY_URL = "https://city.example.org"
WEATHER_URL = "https://weather.example.org"


def feed_request_urls(
    spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2025, 5, 15, 20, 45),
    city_url: str = CITY_URL, weather_url: str = WEATHER_URL,
) -> DataFrame:
    """The full address of every request of the run at ``as_of``, without credentials."""
    from metropulse.sources.requests import feed_templates, with_urls

    return with_urls(plan_feed_requests(spark, folder, as_of), feed_templates(city_url, weather_url))


def rebuild_all_tables(spark: SparkSession, folder: str, database: str = "metropulse") -> DataFrame:
    """Drop and create the seven loaded tables of ``database``, load all that has landed, and profile every column."""
    from metropulse.plans.ingest import all_loads
    from metropulse.sinks.catalog import profile_tables, rebuild_tables

    loads = all_loads(_t(spark, folder, "feed_responses"), _t(spark, folder, "station_district"))
    rebuild_tables(spark, database, new_work_dir(spark, "rebuilt"), loads)
    return profile_tables(spark, database, list(loads))
