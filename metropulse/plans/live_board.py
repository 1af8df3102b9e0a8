"""What was known at a given moment about the events then running."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metropulse.functions.timefmt import COMPACT_MINUTE, parse_wall_clock
from metropulse.operators.ranking import greatest, latest_per_key, smallest
from metropulse.plans.air import latest_air_per_day
from metropulse.plans.crowd import current_crowd_per_area, latest_forecast_per_area
from metropulse.plans.events import SENTINEL_TITLE, active_events, latest_warning_per_district
from metropulse.plans.weather import latest_obs_version

DEFAULT_AS_OF = dt.datetime(2025, 5, 15, 14, 0, 0)
BOARD_EVENT = ["title", "guname", "place", "strtdate", "end_date"]
BOARD_COLUMNS = [
    *BOARD_EVENT, "area_name", "conn_time", "area_congest", "fcst_time", "fcst_congest_level", "air_time", "grade",
    "weather_time", "temp", "rn1", "warning_title",
]


def _moment(day: str, time: str) -> Column:
    """A date and a ``HH:mm:ss`` text as one timestamp."""
    return F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), time).try_cast("timestamp_ntz")


def event_live_board(
    events: DataFrame, areas: DataFrame, pop: DataFrame, fc: DataFrame, air: DataFrame,
    obs: DataFrame, grid: DataFrame, warnings: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Each event running at ``as_of`` with every crowd area of its district, and the state of things there.

    Only what had been both observed and loaded by ``as_of`` counts, so the board
    of a past moment stays what it was, whatever is loaded later. The newest
    forecast hour is shown only if it was still to come. An event in a district without areas has one row,
    and whatever is unknown is null.

    Every source is cut to the rows known then at the scan, and reduced to one row per area, district
    or cell before it meets the events.
    """
    now = F.lit(as_of).cast("timestamp_ntz")

    def known(table: DataFrame, taken: Column) -> DataFrame:
        return table.where((F.col("created_date") <= now) & (taken <= now))

    crowd = current_crowd_per_area(known(pop, F.col("conn_time"))).select("area_name", "conn_time", "area_congest")
    forecast = latest_per_key(
        latest_forecast_per_area(known(fc, F.col("conn_time"))), ["area_name"],
        [greatest("fcst_time"), smallest("fcst_congest_level")],
    ).where(F.col("fcst_time") > now).select("area_name", "fcst_time", "fcst_congest_level")

    measured = _moment("msr_date", "msr_time")
    daily_air = latest_air_per_day(known(air, measured))
    grade = latest_per_key(daily_air, ["msrstename"], [greatest("msr_date")]).select(
        F.col("msrstename").alias("guname"), measured.alias("air_time"), "grade"
    )

    observed = latest_obs_version(known(obs, _moment("base_date", "base_time")).where(F.col("category").isin("T1H", "RN1")))
    hours = observed.groupBy("nx", "ny", "base_date", "base_time").agg(
        F.count(F.when(F.col("category") == "T1H", 1)).alias("n"),
        F.max(F.when(F.col("category") == "T1H", F.col("obsr_value"))).alias("temp"),
        F.max(F.when(F.col("category") == "RN1", F.col("obsr_value"))).alias("rn1"),
    ).where("n > 0")
    weather = latest_per_key(hours, ["nx", "ny"], [greatest("base_date"), greatest("base_time")]).select(
        "nx", "ny", _moment("base_date", "base_time").alias("weather_time"), "temp", "rn1"
    )
    cells = grid.select(F.col("region").alias("guname"), "nx", "ny").join(weather, ["nx", "ny"]).drop("nx", "ny")

    bulletin = latest_warning_per_district(known(warnings, parse_wall_clock("tmfc", COMPACT_MINUTE))).select(
        "guname", F.col("title").alias("warning_title")
    )

    running = active_events(events, as_of).where(F.col("title") != F.lit(SENTINEL_TITLE)).select(*BOARD_EVENT).distinct()
    near = areas.select("area_name", "guname").join(crowd, "area_name", "left").join(forecast, "area_name", "left")
    board = running.join(near, "guname", "left")
    for side in (grade, cells, bulletin):
        board = board.join(side, "guname", "left")
    return board.select(*BOARD_COLUMNS)
