"""Streams over landed responses give the batch tables, in any split and after a restart."""

import tempfile

from pyspark.sql import functions as F

from metropulse.plans import ingest
from metropulse.plans.loading import LoadedTables, targets
from metropulse.sources.tables import read_table
from metropulse.streaming.feeds import read_landing_stream, run_landing_stream
from tests.compare import bag


def _write_landing(spark, folder: str, out: str, which) -> None:
    """Append the landed responses matching ``which`` as many files, newest runs first (runs arrive out of order)."""
    landed = read_table(spark, folder, "feed_responses").where(which)
    (
        landed.withColumn("part", F.dayofmonth("run_time") % 6)
        .repartition(12, "part", "feed")
        .sortWithinPartitions(F.col("run_time").desc())
        .drop("part")
        .write.mode("append").parquet(out)
    )


def test_landing_streams_equal_batch_loads_across_a_restart(spark, sf0001):
    source = tempfile.mkdtemp(prefix="landing-src-")
    late_half = F.dayofmonth("run_time") % 2 == 1
    _write_landing(spark, sf0001, source, ~late_half)
    raw = read_table(spark, sf0001, "feed_responses")
    stations = read_table(spark, sf0001, "station_district")
    batch = {
        "air_history": ingest.ingest_air_history(raw),
        "air_daily": ingest.ingest_air_daily(raw),
        "population": ingest.ingest_population(raw),
        "population_forecast": ingest.ingest_population_forecast(raw),
        "weather_obs": ingest.ingest_weather_obs(raw),
        "cultural_events": ingest.ingest_cultural_events(raw),
        "weather_warnings": ingest.ingest_weather_warnings(raw, stations),
        "quarantine": ingest.quarantine_bad_responses(raw),
    }
    root = tempfile.mkdtemp(prefix="stream-")

    def catch_up():
        tables = LoadedTables(spark, root, targets(stations))
        run_landing_stream(read_landing_stream(spark, source, max_files_per_trigger=2), tables)
        return tables

    def check(tables):
        for name, want in batch.items():
            got = tables.quarantine() if name == "quarantine" else tables.read(name)
            assert bag(got.collect()) == bag(want.collect()), name

    # First run sees half of the runs, then stops.
    catch_up()
    # The other half lands (older runs included) and the stream resumes from its saved progress.
    _write_landing(spark, sf0001, source, late_half)
    check(catch_up())

    # Another resume over files repeating responses already loaded adds nothing.
    raw.where(F.col("feed") == "population").limit(20).write.mode("append").parquet(source)
    check(catch_up())


def test_report_streams_equal_their_batch_reports(spark, sf0001):
    from metropulse import jobs
    from metropulse.streaming import jobs as stream_jobs

    assert bag(stream_jobs.stream_district_weather(spark, sf0001).collect()) == bag(
        jobs.district_weather(spark, sf0001).collect()
    )
    assert bag(stream_jobs.stream_current_crowd(spark, sf0001).collect()) == bag(
        jobs.current_crowd_per_area(spark, sf0001).collect()
    )
