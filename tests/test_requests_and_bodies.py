"""Paged and keyed requests, and response bodies that only look right. All answers here are made up."""

import datetime as dt
import json

import pytest

from metropulse.functions.values import is_decimal_text, is_integer_text
from metropulse.plans.ingest import ingest_air_history, ingest_cultural_events, quarantine_bad_responses
from metropulse.schemas import LANDING_SCHEMA
from metropulse.sources.fetch import UNREACHABLE, HttpTransport, RetryingTransport, fetch_responses

RUN = dt.datetime(2025, 5, 15, 2)
TOTALS = {"air": 60, "events": 2500}
PATHS = {"air": "ListAirQualityByDistrictService", "events": "culturalEventInfo"}


def listing(feed, key):
    first, last = map(int, key.split("/"))
    rows = [{"n": i} for i in range(first, min(last, TOTALS[feed]) + 1)]
    return 200, json.dumps({PATHS[feed]: {"row": rows}})


def test_every_page_of_a_listing_is_fetched(spark):
    planned = spark.createDataFrame([("air", "1/25"), ("events", "1/1000")], "feed string, request_key string")
    landed = fetch_responses(planned, listing, RUN, partitions=2).collect()
    assert sorted(r.request_key for r in landed) == ["1/1000", "1/25", "1001/2000", "2001/3000", "26/50", "51/75"]
    for feed, total in TOTALS.items():
        numbers = [row["n"] for r in landed if r.feed == feed for row in json.loads(r.body)[PATHS[feed]]["row"]]
        assert sorted(numbers) == list(range(1, total + 1))


NO_DATA = json.dumps({"RESULT": {"CODE": "INFO-200", "MESSAGE": "no data"}})


def full_page(feed, key):
    """A service whose rows end exactly with the first range."""
    first, last = map(int, key.split("/"))
    row = {"MSRDATE": "202505150100", "MSRSTENAME": "A"} if feed == "air" else {
        "TITLE": "fair", "STRTDATE": "2025-05-01 00:00:00.0", "END_DATE": "2025-05-31 00:00:00.0",
    }
    rows = [row | {"MSRADMCODE": str(i), "PLACE": str(i)} for i in range(last)] if first == 1 else []
    return 200, json.dumps({PATHS[feed]: {"row": rows}})


@pytest.mark.parametrize("after_the_end", [
    lambda feed: (200, NO_DATA), lambda feed: (200, json.dumps({PATHS[feed]: {"row": []}})),
    lambda feed: (200, json.dumps({PATHS[feed]: {"row": None}})),
])
def test_listing_that_ends_with_a_full_page_loads_whole(spark, after_the_end):
    def service(feed, key):
        return full_page(feed, key) if key.startswith("1/") else after_the_end(feed)

    planned = spark.createDataFrame([("air", "1/25"), ("events", "1/1000")], "feed string, request_key string")
    landed = fetch_responses(planned, service, RUN, partitions=2).cache()
    assert sorted(r.request_key for r in landed.collect()) == ["1/1000", "1/25"]
    assert quarantine_bad_responses(landed).count() == 0
    assert ingest_air_history(landed).count() == 25
    assert ingest_cultural_events(landed).count() == 1000


@pytest.mark.parametrize("answer", [(500, ""), (200, '{"cut off')])
def test_broken_later_page_is_a_response_of_the_run(spark, answer):
    planned = spark.createDataFrame([("air", "1/25")], "feed string, request_key string")
    service = lambda feed, key: full_page(feed, key) if key == "1/25" else answer
    landed = fetch_responses(planned, service, RUN, partitions=1).cache()
    assert sorted((r.request_key, r.status) for r in landed.collect()) == [("1/25", 200), ("26/50", answer[0])]
    assert ingest_air_history(landed).count() == 0


def test_empty_first_page_is_landed_and_rejected(spark):
    planned = spark.createDataFrame([("air", "1/25")], "feed string, request_key string")
    landed = fetch_responses(planned, lambda feed, key: (200, NO_DATA), RUN, partitions=1)
    assert [r.reason for r in quarantine_bad_responses(landed).collect()] == ["no_records"]


def test_only_failed_requests_are_made_again():
    calls = []

    def service(feed, key):
        calls.append(key)
        if key == "broken once" and calls.count(key) == 1 or key == "always broken":
            raise ConnectionResetError
        return (500, "busy") if key == "busy" else (200, key)

    ask = RetryingTransport(service)
    assert ask("air", "fine") == (200, "fine")
    assert ask.answer("air", "broken once") == (2, 200, "broken once")
    assert ask.answer("air", "always broken") == (2, UNREACHABLE, "")
    assert ask.answer("air", "busy") == (2, 500, "busy")
    assert sorted(calls) == ["always broken"] * 2 + ["broken once"] * 2 + ["busy"] * 2 + ["fine"]


def test_weather_key_fills_its_parameters():
    template = "http://weather.example/obs?base_date={date}&base_time={time}&nx={nx}&ny={ny}"
    transport = HttpTransport({"weather": template, "population": "http://crowd.example/{key}"})
    assert transport.url("weather", "20250515/1100/60/127") == (
        "http://weather.example/obs?base_date=20250515&base_time=1100&nx=60&ny=127"
    )
    assert transport.url("population", "old town") == "http://crowd.example/old%20town"


def test_text_after_the_object_is_not_json(spark):
    good = json.dumps({PATHS["air"]: {"row": [{"MSRDATE": "202505150100"}]}})
    bodies = [good, good + " \n", good + "<html>busy</html>", good + good, good + "," + good, "[1]", None, good + ",0]", good + ',"x"]']
    rows = [(i, "air", "1/25", RUN, RUN, 200, body) for i, body in enumerate(bodies)]
    landed = spark.createDataFrame(rows, LANDING_SCHEMA)
    got = {r.response_id: r.reason for r in quarantine_bad_responses(landed).collect()}
    assert got == {i: "not_json" for i in range(2, 9)}


def test_final_newline_is_no_number(spark):
    texts = spark.createDataFrame([("10",), ("10\n",), (" 10",), ("-3",)], "t string")
    got = texts.select(is_integer_text("t"), is_decimal_text("t")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, False), (True, True)]
