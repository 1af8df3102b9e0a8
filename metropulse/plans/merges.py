"""Merging new batches into stored tables, all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metropulse.operators.merges import merge_distinct, merge_latest
from metropulse.operators.ranking import greatest
from metropulse.plans.air import AIR_DAY_KEY
from metropulse.schemas import AIR_SCHEMA, AIR_VALUES, FORECAST_SCHEMA, POPULATION_SCHEMA, WEATHER_KEY, WEATHER_SCHEMA
from metropulse.sinks.day_tables import DayTable


def air_daily_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, AIR_SCHEMA, "msr_date")


def weather_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, WEATHER_SCHEMA, "base_date")


def population_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, POPULATION_SCHEMA, "conn_time")


def forecast_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, FORECAST_SCHEMA, "conn_time")


def merge_air_daily(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest reading per district and day; on equal time the batch row wins."""
    return merge_latest(
        existing, batch, AIR_DAY_KEY, [greatest("msr_time")], [greatest("created_date")] + [greatest(c) for c in AIR_VALUES]
    )


def upsert_weather(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest load per observation; on equal load time the batch row wins."""
    return merge_latest(existing, batch, WEATHER_KEY, [greatest("created_date")], [greatest("obsr_value")])


def merge_air_daily_into(spark: SparkSession, path: str, batch: DataFrame) -> None:
    air_daily_table(spark, path).merge(batch, merge_air_daily)


def upsert_weather_into(spark: SparkSession, path: str, batch: DataFrame) -> None:
    weather_table(spark, path).merge(batch, upsert_weather)


def merge_population_into(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Add readings not yet stored; a stored reading keeps its earliest load time."""
    population_table(spark, path).merge(batch, merge_distinct)


def read_population(spark: SparkSession, path: str) -> DataFrame:
    return population_table(spark, path).read()


def merge_forecast_into(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Add forecast rows not yet stored; a stored row keeps its earliest load time."""
    forecast_table(spark, path).merge(batch, merge_distinct)


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    return forecast_table(spark, path).read()
