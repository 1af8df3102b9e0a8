"""Air and weather conditions by district, day and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.operators.joins import broadcast_if_small
from metropulse.plans.air import latest_air_per_day
from metropulse.plans.crowd import crowd_rows, distinct_population
from metropulse.plans.weather import REPORT_CODES, latest_obs_version

# Hourly city-cell observations above this many rows are joined by shuffle.
MAX_BROADCAST_OBS = 2_000_000


def _city_obs(obs: DataFrame, grid: DataFrame) -> DataFrame:
    """Latest observation versions at the grid's cells only."""
    cells = broadcast_if_small(grid.select("nx", "ny").distinct())
    return latest_obs_version(obs.join(cells, ["nx", "ny"], "left_semi"))


def district_day_conditions(air: DataFrame, obs: DataFrame, grid: DataFrame) -> DataFrame:
    """Per district and day: the day's last air reading and the day's highest T1H, RN1, REH at its cell."""
    g = broadcast_if_small(grid.select("region", "nx", "ny"))
    daily = latest_air_per_day(air).join(g, F.col("msrstename") == F.col("region"))
    highs = (
        _city_obs(obs, grid)
        .where(F.col("category").isin(*REPORT_CODES.values()))
        .groupBy("nx", "ny", F.col("base_date").alias("msr_date"))
        .agg(*[F.max(F.when(F.col("category") == c, F.col("obsr_value"))).alias(f"{a}_max") for a, c in REPORT_CODES.items()])
    )
    return daily.join(highs, ["nx", "ny", "msr_date"], "left").select(
        F.col("msrstename").alias("guname"), F.col("msr_date").alias("day"),
        "grade", "maxindex", "pm10", "pm25", "t1h_max", "rn1_max", "reh_max",
    )


def crowd_weather_hourly(pop: DataFrame, areas: DataFrame, grid: DataFrame, obs: DataFrame) -> DataFrame:
    """Each distinct reading with the temperature at its district's cell in the same hour."""
    rows = crowd_rows(distinct_population(pop), areas).select(
        "area_name", "conn_time", "guname", "area_congest", "area_population_max"
    )
    g = broadcast_if_small(grid.select(F.col("region").alias("guname"), "nx", "ny"))
    temps = (
        _city_obs(obs, grid)
        .where(F.col("category") == F.lit("T1H"))
        .select("nx", "ny", "base_date", "base_time", F.col("obsr_value").alias("temp"))
    )
    keyed = rows.join(g, "guname", "left").withColumn("base_date", F.to_date("conn_time")).withColumn(
        "base_time", F.date_format("conn_time", "HH:00:00")
    )
    return keyed.join(broadcast_if_small(temps, MAX_BROADCAST_OBS, materialize=True), ["nx", "ny", "base_date", "base_time"], "left").select(
        "area_name", "conn_time", "guname", "area_congest", "area_population_max", "temp"
    )

