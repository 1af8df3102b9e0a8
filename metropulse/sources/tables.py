"""Reading stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


INPUT_TABLES = (
    "feed_responses", "population", "population_forecast", "air_readings", "weather_obs",
    "cultural_events", "weather_warnings", "area_district", "district_grid", "station_district",
)


def register_views(spark: SparkSession, folder: str, names: tuple[str, ...] = INPUT_TABLES) -> list[str]:
    """Register each present table of ``folder`` as a temporary view of the same name.

    Lets analysts run their own SQL with ``spark.sql`` over the same tables
    the jobs read. Returns the names registered.
    """
    from metropulse.sinks.files import path_exists

    done = []
    for name in names:
        path = table_path(folder, name)
        if path_exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            done.append(name)
    return done
