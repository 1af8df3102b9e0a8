"""Stream jobs over a folder of tables: each runs until the stream has caught up.

The landing streams read the table ``feed_responses``, the report streams
another stored table, each a single Parquet file or a folder of them.
Each job keeps its tables and stream progress in a fresh folder under the
session's shared folder and returns the table once the stream is idle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metropulse.plans.loading import LoadedTables, targets
from metropulse.schemas import POPULATION_SCHEMA, TABLE_SCHEMAS
from metropulse.session import new_work_dir
from metropulse.sinks.files import is_folder
from metropulse.sources.decode import FEEDS
from metropulse.sources.tables import read_table, table_path
from metropulse.streaming.feeds import run_landing_stream, start_stream
from metropulse.streaming.reports import CrowdAlertStream, CurrentCrowdStream, DistrictWeatherStream, new_readings


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder`` as a stream of its files.

    A file stream reads folders. A table stored as a folder, partitioned or
    not, is read as such; one stored as a single file is picked by its name
    from the folder that holds it.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _landing_job(spark: SparkSession, folder: str, name: str, stations: DataFrame | None = None) -> DataFrame:
    loads = [target for target in targets(stations) if target.name == name]
    tables = LoadedTables(spark, new_work_dir(spark, f"stream-{name}"), loads)
    run_landing_stream(read_table_stream(spark, folder, "feed_responses"), tables)
    return tables.read(name)


def stream_air_history(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_job(spark, folder, "air_history")


def stream_air_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_job(spark, folder, "air_daily")


def stream_cultural_events(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_job(spark, folder, "cultural_events")


def stream_population(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_job(spark, folder, "population")


def stream_population_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Also keeps the responses without usable forecasts in the quarantine."""
    return _landing_job(spark, folder, "population_forecast")


def stream_weather_obs(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_job(spark, folder, "weather_obs")


def stream_weather_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_job(spark, folder, "weather_warnings", read_table(spark, folder, "station_district"))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    tables = LoadedTables(spark, new_work_dir(spark, "stream-quarantine"), [], FEEDS)
    run_landing_stream(read_table_stream(spark, folder, "feed_responses"), tables)
    return tables.quarantine()


def _report_job(
    spark: SparkSession, folder: str, source: str, make_report: Callable[[str], object]
) -> DataFrame:
    """Run a report's stream over the table ``source`` until it has caught up."""
    root = new_work_dir(spark, f"stream-{source}")
    report = make_report(f"{root}/report")
    start_stream(read_table_stream(spark, folder, source), report.process, f"{root}/_progress").awaitTermination()
    return report.read()


def stream_district_weather(spark: SparkSession, folder: str) -> DataFrame:
    grid = read_table(spark, folder, "district_grid")
    return _report_job(spark, folder, "weather_obs", lambda root: DistrictWeatherStream(spark, root, grid))


def stream_current_crowd(spark: SparkSession, folder: str) -> DataFrame:
    return _report_job(spark, folder, "population", lambda root: CurrentCrowdStream(spark, root))


def stream_crowd_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts raised when an area becomes crowded and closed when the crowd clears."""
    return _report_job(spark, folder, "population", lambda root: CrowdAlertStream(spark, root))


def append_new_readings(source: DataFrame, output: str, progress: str, hours: int = 96) -> None:
    """Append each new reading of a stream to the table ``output`` until caught up; a rerun resumes."""
    writer = new_readings(source, hours).writeStream.format("parquet").option("checkpointLocation", progress)
    writer.trigger(availableNow=True).start(output).awaitTermination()


def stream_new_readings(spark: SparkSession, folder: str, hours: int = 96) -> DataFrame:
    """Every crowd reading once, as it first arrives, with bounded memory."""
    root = new_work_dir(spark, "stream-new_readings")
    append_new_readings(read_table_stream(spark, folder, "population"), f"{root}/readings", f"{root}/_progress", hours)
    return spark.read.schema(POPULATION_SCHEMA).parquet(f"{root}/readings")
