"""Request planning, fetching, the hourly refresh and the backfill."""

import datetime as dt
import json
import os
import tempfile

import duckdb

from metropulse import jobs
from metropulse.plans.refresh import (
    TABLE_MODES, backfill_from_landing, read_loaded, refresh_all_feeds,
)
from metropulse.schemas import LANDING_SCHEMA
from metropulse.sources.fetch import http_fetcher
from metropulse.sources.requests import plan_feed_requests
from metropulse.sources.tables import read_table
from tests.compare import bag

RUN = dt.datetime(2025, 5, 15, 23, 30)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="refresh-")


def test_plan_matches_a_hand_computed_list(spark, sf001):
    con = duckdb.connect()
    areas = con.execute(f"SELECT DISTINCT area_name FROM '{sf001}/area_district.parquet'").fetchall()
    cells = con.execute(f"SELECT DISTINCT nx, ny FROM '{sf001}/district_grid.parquet'").fetchall()
    stations = con.execute(f"SELECT DISTINCT stn_id FROM '{sf001}/station_district.parquet'").fetchall()
    local = (RUN + dt.timedelta(hours=9)).strftime("%Y%m%d/%H%M")
    want = {("air", "1/25"), ("events", "1/1000")}
    want |= {("population", a) for (a,) in areas}
    want |= {("weather", f"{local}/{x}/{y}") for x, y in cells}
    want |= {("warnings", str(s)) for (s,) in stations}
    got = jobs.plan_feed_requests(spark, sf001, RUN).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
    assert local.startswith("20250516/0830")


def test_backfill_in_two_windows_equals_one(spark, sf0001):
    landed = read_table(spark, sf0001, "feed_responses")
    stations = read_table(spark, sf0001, "station_district")
    split = dt.datetime(2025, 5, 15)
    whole, parts = f"{_folder()}/tables", f"{_folder()}/tables"
    backfill_from_landing(spark, whole, landed, stations)
    backfill_from_landing(spark, parts, landed, stations, end=split)
    backfill_from_landing(spark, parts, landed, stations, start=split)
    for name in TABLE_MODES:
        a = bag(read_loaded(spark, whole, name).collect())
        b = bag(read_loaded(spark, parts, name).collect())
        assert a == b, name


def test_late_pages_and_repeated_or_older_runs_leave_the_same_tables(spark):
    """Made-up air runs of two pages each; the second page of a run lands after the first was loaded."""

    def page(hour, key, status=200):
        run = dt.datetime(2025, 5, 15, hour, 20)
        rows = [{"MSRDATE": f"20250515{hour:02d}00", "MSRADMCODE": f"{key}-{i}", "MSRSTENAME": f"{key}-{i}"} for i in range(2)]
        body = json.dumps({"ListAirQualityByDistrictService": {"row": rows}})
        return (hour * 10 + len(key), "air", key, run, run, status, body)

    pages = [page(h, key) for h in (1, 2, 3) for key in ("1/25", "26/50")]
    bad = page(2, "51/75!", 500)
    stations = spark.createDataFrame([], "stn_id int, guname string")

    def load(*parts):
        root = f"{_folder()}/tables"
        for part in parts:
            backfill_from_landing(spark, root, spark.createDataFrame(list(part), LANDING_SCHEMA), stations)
        return {name: bag(read_loaded(spark, root, name).collect()) for name in ("air_history", "air_daily", "quarantine")}

    whole = load(pages)
    assert sum(whole["air_history"].values()) == 12
    assert load(pages[4:], pages[:1], pages[1:4], pages[:2]) == whole
    # A late bad response takes back the run it belongs to, and only that.
    assert load(pages, [bad]) == load([bad], pages) == load([*pages, bad])
    assert sum(load(pages, [bad])["air_history"].values()) == 8


def test_backfill_equals_the_single_table_loads(spark, sf0001):
    root = f"{_folder()}/tables"
    backfill_from_landing(
        spark, root, read_table(spark, sf0001, "feed_responses"), read_table(spark, sf0001, "station_district")
    )
    for name, job in [
        ("air_daily", jobs.ingest_air_daily), ("population", jobs.ingest_population),
        ("weather_obs", jobs.ingest_weather_obs), ("weather_warnings", jobs.ingest_weather_warnings),
        ("cultural_events", jobs.ingest_cultural_events),
    ]:
        assert bag(read_loaded(spark, root, name).collect()) == bag(job(spark, sf0001).collect()), name


def test_http_fetcher_wraps_a_transport(spark):
    requests = spark.createDataFrame([("air", "1/25")], "feed string, request_key string")
    fetched = http_fetcher(lambda feed, key: (200, "{}"), partitions=1)(requests, RUN).collect()
    assert [(r.feed, r.status, r.body) for r in fetched] == [("air", 200, "{}")]


def test_fail_mode_stops_before_any_table_changes(spark, sf0001):
    import pytest

    from metropulse.sinks.files import path_exists

    landed = read_table(spark, sf0001, "feed_responses")
    assert landed.where("status != 200").count() > 0
    root = f"{_folder()}/tables"
    with pytest.raises(Exception, match="returned status"):
        backfill_from_landing(spark, root, landed, read_table(spark, sf0001, "station_district"), on_error="fail")
    assert not any(path_exists(spark, f"{root}/{name}") for name in TABLE_MODES)


def test_http_transport_quotes_keys_as_paths():
    from metropulse.sources.fetch import HttpTransport

    # Made-up service address; no request is sent.
    t = HttpTransport({"population": "https://city.example/api/json/citydata/1/5/{key}",
                       "weather": "https://weather.example/obs/{key}"})
    assert t.url("population", "광장 1") == "https://city.example/api/json/citydata/1/5/%EA%B4%91%EC%9E%A5%201"
    assert t.url("weather", "20250516/0830/60/127") == "https://weather.example/obs/20250516/0830/60/127"


def test_reports_from_landing_equal_reports_over_loaded_tables(spark, sf001):
    from metropulse.plans import ingest, outlook

    raw = read_table(spark, sf001, "feed_responses")
    areas, grid = read_table(spark, sf001, "area_district"), read_table(spark, sf001, "district_grid")
    crowd, events = ingest.ingest_population(raw), ingest.ingest_cultural_events(raw)
    want = outlook.event_outlook(crowd, areas, events, ingest.ingest_population_forecast(raw), ingest.ingest_air_daily(raw))
    assert bag(jobs.event_outlook_from_landing(spark, sf001).collect()) == bag(want.collect())
    want = outlook.area_overview(crowd, areas, grid, events, ingest.ingest_weather_obs(raw))
    assert bag(jobs.area_overview_from_landing(spark, sf001).collect()) == bag(want.collect())
