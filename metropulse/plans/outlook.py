"""Reports that combine crowds, forecasts, air, weather and events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.functions.timefmt import day_text, time_text
from metropulse.operators.joins import broadcast_if_small
from metropulse.operators.ranking import greatest, latest_per_key, smallest
from metropulse.plans.air import latest_air_per_day
from metropulse.plans.events import DEFAULT_AS_OF, SENTINEL_TITLE, active_events, event_outlook_sides

FORECAST_AIR_COLUMNS = [
    "area_name", "msrstename", "fcst_yn", "predict_date", "predict_time", "fcst_congest_level",
    "maxindex", "grade", "ozone", "pm10", "pm25",
]
OUTLOOK_COLUMNS = [
    "title", "guname", "place", "area_congest", "area_congest_msg", "is_free",
    "fcst_congest_level", "maxindex", "grade", "ozone", "pm10", "pm25", "seq",
]
AIR_REPORT = ["maxindex", "grade", "ozone", "pm10", "pm25"]


def _daily_air_by_hour(air: DataFrame) -> DataFrame:
    daily = latest_air_per_day(air).select("msr_date", "msr_time", "msrstename", *AIR_REPORT)
    return broadcast_if_small(daily, materialize=True)


def forecast_air(fc: DataFrame, air: DataFrame, areas: DataFrame | None = None) -> DataFrame:
    """Forecasts paired with the daily air reading of the same date and hour.

    Without ``areas`` every district's reading pairs with every forecast, as
    the default report does. With ``areas`` only the reading of the
    forecast area's own district pairs. The daily air table is one row per
    district and day, so it is broadcast and forecasts stay in place.
    """
    f = fc.where(F.col("fcst_time").isNotNull()).select(
        "area_name", "fcst_yn", "fcst_congest_level",
        F.to_date("fcst_time").alias("msr_date"), time_text("fcst_time").alias("msr_time"),
        day_text("fcst_time").alias("predict_date"), time_text("fcst_time").alias("predict_time"),
    )
    keys = ["msr_date", "msr_time"]
    if areas is not None:
        dim = broadcast_if_small(areas.select("area_name", F.col("guname").alias("msrstename")))
        f = f.join(dim, "area_name")
        keys = keys + ["msrstename"]
    return f.join(_daily_air_by_hour(air), keys).select(*FORECAST_AIR_COLUMNS)


def _best_forecast_air(fc: DataFrame, air: DataFrame, by_timestamp: bool) -> DataFrame:
    """Per (area_name, msrstename) the forecast-air row that ranks first."""
    f = (
        fc.where(F.col("fcst_time").isNotNull())
        .groupBy("area_name", "fcst_time")
        .agg(F.min(F.struct("fcst_congest_level")).alias("lvl"))
        .select(
            "area_name", F.col("lvl.fcst_congest_level").alias("fcst_congest_level"),
            F.to_date("fcst_time").alias("msr_date"), time_text("fcst_time").alias("msr_time"),
            day_text("fcst_time").alias("predict_date"), time_text("fcst_time").alias("predict_time"),
        )
    )
    p = f.join(_daily_air_by_hour(air), ["msr_date", "msr_time"])
    lead = (
        [greatest("predict_date"), greatest("predict_time")]
        if by_timestamp
        else [greatest("predict_time"), greatest("predict_date")]
    )
    order = lead + [smallest(c) for c in ["fcst_congest_level", *AIR_REPORT]]
    return latest_per_key(p, ["area_name", "msrstename"], order)


def event_outlook(
    pop: DataFrame,
    areas: DataFrame,
    events: DataFrame,
    fc: DataFrame,
    air: DataFrame,
    by_timestamp: bool = False,
) -> DataFrame:
    """One row per event title: its area's crowd, the latest forecast hour's level and the air then.

    Candidates pair event-crowd rows with forecast-air rows of the same area
    and district. Per title the first candidate wins: latest forecast time of
    day (or, ``by_timestamp``, latest date and time), then smallest values.
    Both sides are reduced to their best row per join key first, which picks
    the same winner because each side's sort keys come as one block.
    """
    e = event_outlook_sides(pop, areas, events)
    p = _best_forecast_air(fc, air, by_timestamp)
    cand = e.join(p, (e["area_name"] == p["area_name"]) & (e["guname"] == p["msrstename"])).drop(p["area_name"])
    lead = (
        [greatest("predict_date"), greatest("predict_time")]
        if by_timestamp
        else [greatest("predict_time"), greatest("predict_date")]
    )
    order = lead + [
        smallest(c)
        for c in [
            "area_name", "fcst_congest_level", *AIR_REPORT, "guname", "place",
            "area_congest", "area_congest_msg", "is_free",
        ]
    ]
    return latest_per_key(cand, ["title"], order).withColumn("seq", F.lit(1)).select(*OUTLOOK_COLUMNS)


AREA_OVERVIEW_COLUMNS = ["conn_time", "guname", "area_name", "area_congest", "temp", "codename", "title", "date", "place"]


def area_overview(
    pop: DataFrame, areas: DataFrame, grid: DataFrame, events: DataFrame, obs: DataFrame
) -> DataFrame:
    """One row per crowd area: newest crowd level, a temperature of its cell and one event.

    The ranking over crowd x event x temperature candidates is lexicographic
    with each source's keys in one block, so each source is reduced to its
    best row first (per area, per district, per cell) and the small results
    are joined. Areas without an event, a cell or a temperature are absent;
    an area whose chosen event is the placeholder title is dropped.
    """
    crowd = latest_per_key(
        pop.select("area_name", "conn_time", "area_congest"),
        ["area_name"],
        [greatest("conn_time"), smallest("area_congest", nulls_first=False)],
    ).join(broadcast_if_small(areas.select("area_name", "guname")), "area_name")
    temp = (
        obs.where(F.col("category") == F.lit("T1H"))
        .groupBy("nx", "ny")
        .agg(F.max(F.struct("base_date", "base_time", "obsr_value")).alias("w"))
        .select("nx", "ny", F.col("w.obsr_value").alias("temp"))
    )
    event = latest_per_key(
        events.select("guname", "title", "codename", "date", "place"),
        ["guname"],
        [smallest(c, nulls_first=False) for c in ("title", "codename", "date", "place")],
    )
    cells = broadcast_if_small(grid.select(F.col("region").alias("guname"), "nx", "ny"))
    out = crowd.join(cells, "guname").join(event, "guname").join(temp, ["nx", "ny"])
    return out.where(F.col("title") != F.lit(SENTINEL_TITLE)).select(*AREA_OVERVIEW_COLUMNS)


def event_crowd_forecast_peak(
    events: DataFrame, fc: DataFrame, areas: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per event running at ``as_of``: the largest forecast crowd in its district, where and when.

    Each area contributes the targets of its latest forecast issue at or
    before ``as_of``, so none if that issue has no forecast. Per district the peak is the greatest forecast maximum;
    ties go to the earliest target hour, then the smallest area name. Events
    without any forecast in their district keep null peak columns. Forecasts
    shrink to one row per district before they meet the events.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    issued = fc.where(F.col("conn_time") <= t)
    latest = issued.groupBy("area_name").agg(F.max("conn_time").alias("conn_time"))
    forecasts = issued.where((F.col("fcst_yn") == F.lit("Y")) & F.col("fcst_time").isNotNull()).select(
        "area_name", "conn_time", "fcst_time", "max_predict_population"
    )
    targets = forecasts.join(broadcast_if_small(latest, materialize=True), ["area_name", "conn_time"]).join(
        broadcast_if_small(areas.select("area_name", "guname")), "area_name"
    )
    pmax = F.col("max_predict_population")
    order = F.struct(pmax.isNull(), (-pmax.cast("long")), F.col("fcst_time"), F.col("area_name"))
    peaks = targets.groupBy("guname").agg(
        F.countDistinct("area_name").alias("areas"),
        F.max(pmax).alias("peak_population"),
        F.min_by(F.struct("area_name", "fcst_time"), order).alias("at"),
    )
    running = active_events(events, as_of).where(F.col("title") != F.lit(SENTINEL_TITLE)).select(
        "title", "guname", "strtdate", "end_date"
    ).distinct()
    out = running.join(broadcast_if_small(peaks, materialize=True), "guname", "left")
    has_peak = F.col("peak_population").isNotNull()
    return out.select(
        "title", "guname", "strtdate", "end_date", F.coalesce("areas", F.lit(0)).alias("areas"), "peak_population",
        F.when(has_peak, F.col("at.area_name")).alias("peak_area"),
        F.when(has_peak, F.col("at.fcst_time")).alias("peak_time"),
    )
