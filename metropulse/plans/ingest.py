"""Loading tables from landed feed responses.

Each ``ingest_`` function replays all landed runs of one feed and returns the
table as its load mode leaves it after the last run: air history appends each
good run; the daily air table and the observation table keep the latest value
per key; crowd and forecast tables merge repeats keeping the first load time;
events and warnings are replaced in full by the newest good, non-empty run.

Each is made of two parts that incremental loads use on their own:
``*_records`` turns checked responses into typed rows, which keep the
``response_id`` and ``run_time`` they came from, and a reduction such as
``latest_air`` turns the typed rows of good runs into the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropulse.functions.timefmt import (
    COMPACT_DATE, COMPACT_MINUTE, COMPACT_TIME, FRACTION, MINUTE, parse_wall_clock, shift_hours,
)
from metropulse.functions.values import blank_to_null
from metropulse.operators.aggregates import distinct_keep_first
from metropulse.operators.joins import broadcast_if_small
from metropulse.plans.air import latest_air_per_day
from metropulse.plans.weather import latest_obs_version
from metropulse.schemas import (
    AIR_COLUMNS, AIR_SCHEMA, AIR_VALUES, EVENT_COLUMNS, EVENT_FIELDS, EVENT_SCHEMA, FORECAST_COLUMNS, FORECAST_SCHEMA,
    POPULATION_COLUMNS, POPULATION_SCHEMA, QUARANTINE_COLUMNS, WARNING_COLUMNS, WARNING_SCHEMA, WEATHER_SCHEMA,
)
from metropulse.sources.decode import (
    FEEDS, checked_responses, explode_records, forecast_rows, with_run_flag,
)

# Weather load times are stamped in local time, nine hours ahead of the run clock.
WEATHER_STAMP_SHIFT_HOURS = 9


# Where a typed row came from.
ORIGIN = ["response_id", "run_time"]


def _good_runs(raw: DataFrame, feed: str, bad: Column | None = None) -> DataFrame:
    """Checked responses of the runs in which no response is ``bad`` (by default: fails a check)."""
    checked = with_run_flag(checked_responses(raw, feed), F.col("reason").isNotNull() if bad is None else bad)
    return checked.where(~F.col("run_bad"))


# ---- air ----------------------------------------------------------------------

def air_records(responses: DataFrame) -> DataFrame:
    """Typed air readings."""
    r = F.col("r")
    t = parse_wall_clock(r["MSRDATE"], COMPACT_MINUTE)
    names = dict(zip(["msradmcode", "msrstename"] + AIR_VALUES[1:], ["MSRADMCODE", "MSRSTENAME"] + [c.upper() for c in AIR_VALUES[1:]]))
    return explode_records(responses).select(
        *ORIGIN,
        t.cast("date").alias("msr_date"),
        F.date_format(t, "HH:mm:ss").alias("msr_time"),
        *[blank_to_null(r[src]).alias(dst) for dst, src in names.items()],
        F.col("run_time").alias("created_date"),
    )


def ingest_air_history(raw: DataFrame) -> DataFrame:
    """Every record of every good air run; a run with a bad response adds nothing."""
    return air_records(_good_runs(raw, "air")).select(*AIR_COLUMNS)


def ingest_air_daily(raw: DataFrame) -> DataFrame:
    """Each district's latest reading per day over good air runs (later run wins a tie)."""
    return latest_air_per_day(air_records(_good_runs(raw, "air")))


# ---- events and warnings (full refresh) ------------------------------------------

def last_run(rows: DataFrame) -> DataFrame:
    """Rows of the newest run that has any; ``rows`` must carry ``run_time``."""
    newest = rows.agg(F.max("run_time").alias("run_time"))
    return rows.join(F.broadcast(newest), "run_time")  # one row


def event_records(responses: DataFrame) -> DataFrame:
    """The events that were running at the time of the run that listed them."""
    r = F.col("r")
    t = F.col("run_time")
    active = (parse_wall_clock(r["STRTDATE"], FRACTION) < t) & (parse_wall_clock(r["END_DATE"], FRACTION) >= t)
    return explode_records(responses).where(active).select(
        *ORIGIN, *[r[f.upper()].alias(f) for f in EVENT_FIELDS], t.alias("created_date")
    )


def listing_records(responses: DataFrame) -> DataFrame:
    """Every listed event, running or not, with the run that held it.

    A response that lists none gives one row without any field.
    """
    r = F.col("r")
    run = F.col("run_time")
    return responses.select(*ORIGIN, F.explode_outer("recs").alias("r")).select(
        *ORIGIN, *[r[f.upper()].alias(f) for f in EVENT_FIELDS],
        run.alias("first_run"), run.alias("last_run"), F.lit(1).cast("long").alias("runs"),
    )


def ingest_cultural_events(raw: DataFrame) -> DataFrame:
    """The events active at the newest good run that had any; each such run replaces the table."""
    return last_run(event_records(_good_runs(raw, "events"))).select(*EVENT_COLUMNS)


def warning_records(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Bulletins with the requested station's district."""
    r = F.col("r")
    rows = explode_records(responses).select(
        *ORIGIN,
        r["stnId"].alias("stnid"),
        F.col("request_key").try_cast("int").alias("stn_id"),
        r["title"].alias("title"),
        r["tmFc"].alias("tmfc"),
        F.col("run_time").alias("created_date"),
    )
    return rows.join(broadcast_if_small(stations.select("stn_id", "guname")), "stn_id", "left")


def ingest_weather_warnings(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Bulletins of the newest run without a non-JSON body that had any, with the requested station's district."""
    return last_run(warning_records(_good_runs(raw, "warnings"), stations)).select(*WARNING_COLUMNS)


# ---- crowd ------------------------------------------------------------------

def _crowd_record_columns(r):
    return [
        parse_wall_clock(r["PPLTN_TIME"], MINUTE).alias("conn_time"),
        r["AREA_NM"].alias("area_name"),
        r["AREA_CD"].alias("area_code"),
    ]


def crowd_records(responses: DataFrame) -> DataFrame:
    """Typed crowd readings."""
    r = F.col("r")
    return explode_records(responses).select(
        *ORIGIN,
        *_crowd_record_columns(r),
        r["AREA_CONGEST_LVL"].alias("area_congest"),
        r["AREA_CONGEST_MSG"].alias("area_congest_msg"),
        r["AREA_PPLTN_MIN"].try_cast("int").alias("area_population_min"),
        r["AREA_PPLTN_MAX"].try_cast("int").alias("area_population_max"),
        r["MALE_PPLTN_RATE"].try_cast("double").alias("male_rate"),
        r["FEMALE_PPLTN_RATE"].try_cast("double").alias("female_rate"),
        r["FCST_YN"].alias("fcst_yn"),
        F.col("run_time").alias("created_date"),
    )


def ingest_population(raw: DataFrame) -> DataFrame:
    """Crowd readings of good crowd runs, repeats across polls merged (first load time kept)."""
    good = _good_runs(raw, "population", ~F.col("crowd_ok"))
    return distinct_keep_first(crowd_records(good).select(*POPULATION_COLUMNS))


def forecast_skipped(raw: DataFrame) -> DataFrame:
    """Crowd responses the forecast load skips, with the first failing check."""
    # A response that fails no other check before its forecasts has the reason bad_record.
    return checked_responses(raw, "population").where(~F.col("forecast_ok")).select(*QUARANTINE_COLUMNS)


def forecast_records(responses: DataFrame) -> DataFrame:
    """One typed row per target hour of each crowd response."""
    f = F.col("f")
    return forecast_rows(explode_records(responses)).select(
        *ORIGIN,
        *_crowd_record_columns(F.col("r")),
        F.col("r")["FCST_YN"].alias("fcst_yn"),
        parse_wall_clock(f["FCST_TIME"], MINUTE).alias("fcst_time"),
        f["FCST_CONGEST_LVL"].alias("fcst_congest_level"),
        f["FCST_PPLTN_MIN"].try_cast("int").alias("min_predict_population"),
        f["FCST_PPLTN_MAX"].try_cast("int").alias("max_predict_population"),
        F.col("run_time").alias("created_date"),
    )


def ingest_population_forecast(raw: DataFrame) -> DataFrame:
    """One row per target hour of each good crowd response, repeats merged (first load time kept)."""
    good = checked_responses(raw, "population").where(F.col("forecast_ok"))
    return distinct_keep_first(forecast_records(good).select(*FORECAST_COLUMNS))


# ---- weather ------------------------------------------------------------------

def weather_records(responses: DataFrame) -> DataFrame:
    """Typed observations, read by field position and stamped with the run's local time."""
    v = F.map_values(F.col("r"))
    return explode_records(responses).select(
        *ORIGIN,
        parse_wall_clock(v[0], COMPACT_DATE).cast("date").alias("base_date"),
        F.date_format(parse_wall_clock(v[1], COMPACT_TIME), "HH:mm:ss").alias("base_time"),
        v[2].alias("category"),
        v[3].try_cast("int").alias("nx"),
        v[4].try_cast("int").alias("ny"),
        v[5].try_cast("double").alias("obsr_value"),
        shift_hours("run_time", WEATHER_STAMP_SHIFT_HOURS).alias("created_date"),
    )


def ingest_weather_obs(raw: DataFrame) -> DataFrame:
    """Observations of good weather runs; the latest run wins per key."""
    return latest_obs_version(weather_records(_good_runs(raw, "weather")))


# ---- validation reports ----------------------------------------------------------

def quarantine_bad_responses(raw: DataFrame) -> DataFrame:
    """Every landed response a load must reject, with its first failing check."""
    parts = [
        checked_responses(raw, feed).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_run_health(raw: DataFrame) -> DataFrame:
    """Per feed and poll run: responses, bad responses, records of the others and whether the load fails."""
    parts = []
    for feed in FEEDS:
        c = checked_responses(raw, feed)
        bad = F.col("reason").isNotNull()
        fails = F.max(bad.cast("int")) == 1
        parts.append(
            c.groupBy("feed", "run_time").agg(
                F.count(F.lit(1)).alias("responses"),
                F.count(F.when(bad, 1)).alias("bad"),
                F.coalesce(F.sum(F.when(~bad, F.col("n_records"))), F.lit(0)).cast("long").alias("records"),
                fails.alias("fails"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# A response fetched more than this many seconds after its run started is late.
LATE_FETCH_SECONDS = 300


def feed_latency_per_run(raw: DataFrame) -> DataFrame:
    """Per feed and poll run: responses, and the smallest, mean and largest fetch delay in seconds.

    The delay is ``fetched_at - run_time``; ``late`` counts responses slower
    than five minutes. Only mergeable aggregates, so a large run is combined
    map-side.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("run_time"), F.col("fetched_at")) / F.lit(1_000_000.0)
    return raw.select("feed", "run_time", delay.alias("d")).groupBy("feed", "run_time").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("d").alias("min_delay_s"),
        F.avg("d").alias("avg_delay_s"),
        F.max("d").alias("max_delay_s"),
        F.count(F.when(F.col("d") > LATE_FETCH_SECONDS, 1)).alias("late"),
    )


def all_loads(raw: DataFrame, stations: DataFrame) -> dict[str, tuple[T.StructType, DataFrame]]:
    """The seven loaded tables as all of ``raw`` leaves them: declared columns and rows."""
    return {
        "air_history": (AIR_SCHEMA, ingest_air_history(raw)),
        "air_daily": (AIR_SCHEMA, ingest_air_daily(raw)),
        "cultural_events": (EVENT_SCHEMA, ingest_cultural_events(raw)),
        "population": (POPULATION_SCHEMA, ingest_population(raw)),
        "population_forecast": (FORECAST_SCHEMA, ingest_population_forecast(raw)),
        "weather_obs": (WEATHER_SCHEMA, ingest_weather_obs(raw)),
        "weather_warnings": (WARNING_SCHEMA, ingest_weather_warnings(raw, stations)),
    }
