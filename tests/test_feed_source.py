"""The feeds as a data source, answered by a stand-in service made up for these tests."""

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

from metropulse.schemas import LANDING_SCHEMA
from metropulse.sources.feed_source import CityFeedSource, read_feeds

RUN = dt.datetime(2025, 5, 15, 2)


def answer(feed, key):
    """60 air stations, and an echo for any other feed."""
    if feed != "air":
        return 200, json.dumps({"key": key}, ensure_ascii=False)
    first, last = map(int, key.split("/"))
    return 200, json.dumps({"ListAirQualityByDistrictService": {"row": [{"n": n} for n in range(first, min(last, 60) + 1)]}})


class StandInFeed(CityFeedSource):
    @classmethod
    def name(cls):
        return "stand_in_feed"

    def transport(self):
        calls = self.options.get("calls")

        def ask(feed, key):
            if calls:
                log = Path(calls) / key.replace("/", "-")
                with log.open("a") as file:
                    file.write("x")
                if key == "old town" and log.stat().st_size == 1:
                    raise RuntimeError("this task dies")
            return answer(feed, key)

        return ask


REQUESTS = [("air", "1/25"), ("population", "광장 1"), ("population", "old town"), ("warnings", "108")]


def test_responses_of_all_requests(spark):
    spark.dataSource.register(StandInFeed)
    got = read_feeds(spark.createDataFrame(REQUESTS, "feed string, request_key string"), RUN, "stand_in_feed")
    assert got.schema.fieldNames() == LANDING_SCHEMA.fieldNames()
    rows = got.collect()
    assert sorted((r.feed, r.request_key) for r in rows) == sorted(REQUESTS + [("air", "26/50"), ("air", "51/75")])
    assert all(r.status == 200 and r.run_time == RUN and answer(r.feed, r.request_key)[1] == r.body for r in rows)


def test_credentials_come_from_the_environment(monkeypatch):
    monkeypatch.setenv("MADE_UP_KEY", "not a real key")
    source = CityFeedSource({"city_url": "https://city.example", "weather_url": "https://weather.example", "city_key": "MADE_UP_KEY"})
    transport = source.transport().transport
    assert transport.url("population", "a/b") == "https://city.example/KEY/json/citydata_ppltn/1/5/a%2Fb"
    assert transport.credentials == {feed: "not a real key" for feed in ("air", "events", "population")}
    assert "not a real key" not in repr(transport)


def test_only_the_failed_partition_is_read_again():
    """Runs in a session of its own, since only that can allow tasks a second attempt."""
    calls = tempfile.mkdtemp(prefix="calls-")
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run(
        [sys.executable, "-c", f"""
from metropulse.session import build_session
from metropulse.sources.feed_source import read_feeds
from tests.test_feed_source import REQUESTS, RUN, StandInFeed
spark = build_session("local[2,3]")
spark.dataSource.register(StandInFeed)
planned = spark.createDataFrame(REQUESTS, "feed string, request_key string")
assert len(read_feeds(planned, RUN, "stand_in_feed", calls={calls!r}).collect()) == 6
spark.stop()
"""], cwd=root, env=os.environ | {"PYTHONPATH": str(root)}, capture_output=True, text=True, timeout=200,
    )
    if done.returncode:
        pytest.fail(done.stderr[-2000:])
    assert {log.name: log.stat().st_size for log in Path(calls).iterdir()} == {
        "1-25": 1, "26-50": 1, "51-75": 1, "광장 1": 1, "old town": 2, "108": 1,
    }
