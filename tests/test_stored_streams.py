"""Stream jobs read tables stored as folders, and equal the batch jobs over them."""

import tempfile

import pytest
from pyspark.sql import functions as F

from metropulse import jobs
from metropulse.sources.tables import INPUT_TABLES, read_table, table_path
from metropulse.streaming import jobs as stream_jobs
from tests.compare import bag

PAIRS = {
    "stream_air_history": "ingest_air_history", "stream_air_daily": "ingest_air_daily",
    "stream_cultural_events": "ingest_cultural_events", "stream_population": "ingest_population",
    "stream_population_forecast": "ingest_population_forecast", "stream_weather_obs": "ingest_weather_obs",
    "stream_weather_warnings": "ingest_weather_warnings", "stream_quarantine": "quarantine_bad_responses",
    "stream_district_weather": "district_weather", "stream_current_crowd": "current_crowd_per_area",
}


@pytest.fixture(scope="module")
def folder(spark, sf0001):
    """The tables as folders of several files, the landed responses partitioned by feed and day."""
    out = tempfile.mkdtemp(prefix="folder-tables-")
    for name in INPUT_TABLES:
        table = read_table(spark, sf0001, name).repartition(3)
        if name == "feed_responses":
            table.withColumn("run_day", F.to_date("run_time")).where("run_time < '2025-04-08'").repartition(1).write.partitionBy(
                "feed", "run_day"
            ).parquet(table_path(out, name))
        else:
            table.write.parquet(table_path(out, name))
    return out


@pytest.mark.parametrize("stream, batch", PAIRS.items())
def test_stream_equals_batch_over_folder_tables(spark, folder, stream, batch):
    want = getattr(jobs, batch)(spark, folder)
    got = getattr(stream_jobs, stream)(spark, folder)
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())
    assert got.count() > 0 or want.count() == 0
