"""The city feeds as a data source: ``spark.read.format("city_feed")``.

Every planned request is a partition of its own, so Spark spreads the calls over the
executors and repeats only the request of a task that failed. A listing is one
partition and asks for range after range.

    spark.dataSource.register(CityFeedSource)
    responses = read_feeds(requests, run_time, city_url="https://city.example.org", weather_url="...")

Land the result before using it: a DataFrame that is read twice calls the services twice.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from metropulse.sources.fetch import (
    FETCHED_SCHEMA, HttpTransport, RetryingTransport, Transport, fetch_listing, with_response_id,
)
from metropulse.sources.requests import CITY_PATHS, PAGED_FEEDS, feed_templates


@dataclass
class RequestPartition(InputPartition):
    feed: str
    request_key: str


class CityFeedSource(DataSource):
    """Responses of one poll run.

    Options: ``requests``, a JSON list of ``[feed, request_key]``; ``run_time`` in ISO form; ``city_url`` and
    ``weather_url``, the services' addresses; ``city_key`` and ``weather_key``, the names of environment
    variables that hold the credentials on the executors, so that no plan shows them; and
    ``attempts``, how often a failed request is made (2).
    """

    @classmethod
    def name(cls) -> str:
        return "city_feed"

    def schema(self) -> str:
        return FETCHED_SCHEMA

    def transport(self) -> Transport:
        """What answers a request; made anew in each task. A stand-in service can take its place in a subclass."""
        templates = feed_templates(self.options["city_url"], self.options["weather_url"])
        variables = {feed: self.options.get("city_key" if feed in CITY_PATHS else "weather_key") for feed in templates}
        credentials = {feed: os.environ[variable] for feed, variable in variables.items() if variable}
        return RetryingTransport(HttpTransport(templates, credentials), int(self.options.get("attempts", "2")))

    def reader(self, schema) -> DataSourceReader:
        return CityFeedReader(self)


class CityFeedReader(DataSourceReader):
    def __init__(self, source: CityFeedSource):
        self.source = source

    def partitions(self) -> list[RequestPartition]:
        return [RequestPartition(feed, key) for feed, key in json.loads(self.source.options["requests"])]

    def read(self, partition: RequestPartition) -> Iterator[tuple]:
        run_time = dt.datetime.fromisoformat(self.source.options["run_time"])
        feed, key, ask = partition.feed, partition.request_key, self.source.transport()
        answers = fetch_listing(feed, key, ask) if feed in PAGED_FEEDS else [(key, *ask(feed, key))]
        for asked, status, body in answers:
            yield feed, asked, run_time, dt.datetime.now(), status, body


def read_feeds(requests: DataFrame, run_time: dt.datetime, source: str = "city_feed", **options: str) -> DataFrame:
    """The responses to planned requests, a few hundred a run, in the layout of the landing table."""
    planned = json.dumps([[row["feed"], row["request_key"]] for row in requests.select("feed", "request_key").collect()])
    reader = requests.sparkSession.read.format(source).options(requests=planned, run_time=run_time.isoformat(), **options)
    return with_response_id(reader.load())
