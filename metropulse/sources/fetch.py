"""Fetching planned feed requests on executors and landing the raw responses.

A fetcher turns planned requests ``(feed, request_key)`` into landed rows in
the ``feed_responses`` layout. Two are provided:

* :func:`http_fetcher` calls the feed services from the executors. Requests
  are spread over ``partitions`` tasks, which bounds how many calls run at
  once; each call is made exactly once because the result is written to the
  landing table before anything decodes it.
* :func:`replay_fetcher` answers a run from responses landed earlier, so a
  run can be rebuilt without calling the services again.

Credentials are part of the URL template only; the stored request key never
holds them.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.schemas import LANDING_SCHEMA
from metropulse.sinks.tables import load_append
from metropulse.sources.decode import RECORD_PATHS
from metropulse.sources.requests import CREDENTIAL, KEY_PARTS, PAGED_FEEDS

# (feed, request_key) -> (status, body)
Transport = Callable[[str, str], tuple[int, str]]
Fetcher = Callable[[DataFrame, dt.datetime], DataFrame]

FETCHED_SCHEMA = (
    "feed string, request_key string, run_time timestamp_ntz, fetched_at timestamp_ntz, status int, body string"
)
# Status recorded when the service could not be reached at all.
UNREACHABLE = 599


def records_held(feed: str, body: str) -> int | None:
    """How many records a listing's answer holds; None when it is no JSON object.

    A well-formed answer without the record list, such as a "no data" message,
    holds none.
    """
    try:
        answer = json.loads(body)
    except ValueError:
        return None
    if not isinstance(answer, dict):
        return None
    for level in RECORD_PATHS[feed]:
        answer = answer.get(level) if isinstance(answer, dict) else None
    return len(answer) if isinstance(answer, list) else 0


def fetch_listing(feed: str, first_range: str, transport: Transport) -> Iterator[tuple[str, int, str]]:
    """Ask for range after range, such as ``1/25``, until one comes back short.

    Yields ``(range, status, body)``. A service answers the range after a full
    last one with no records or a "no data" message: that ends the listing and
    is not a response of the run. A failed or broken answer is one, since rows
    are missing then.
    """
    first, last = map(int, first_range.split("/"))
    size = last - first + 1
    while True:
        status, body = transport(feed, f"{first}/{last}")
        held = records_held(feed, body) if status == 200 else None
        if held == 0 and f"{first}/{last}" != first_range:
            return
        yield f"{first}/{last}", status, body
        if held is None or held < size:
            return
        first, last = last + 1, last + size


@dataclass(frozen=True)
class HttpTransport:
    """GET the feed's URL template, filled with the request key.

    A template may use ``{key}``, the whole key, or its parts by name
    (``KEY_PARTS``), such as ``?base_date={date}&base_time={time}&nx={nx}&ny={ny}``;
    ``requests.feed_templates`` has those of all feeds. The key is
    percent-encoded, but for the ``/`` between its parts. The word ``KEY`` in a
    template is replaced by the feed's entry in ``credentials`` when a request is sent.
    A non-2xx answer is returned with its status and body;
    a network failure gives status 599 and an empty body.
    """

    templates: Mapping[str, str]
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 30.0
    headers: Mapping[str, str] = field(default_factory=dict)

    def url(self, feed: str, key: str) -> str:
        quoted = urllib.parse.quote(key, safe="/" if feed in KEY_PARTS else "")
        return self.templates[feed].format(key=quoted, **dict(zip(KEY_PARTS.get(feed, ()), quoted.split("/"))))

    def __call__(self, feed: str, key: str) -> tuple[int, str]:
        url = self.url(feed, key)
        if feed in self.credentials:
            url = url.replace(CREDENTIAL, urllib.parse.quote(self.credentials[feed], safe=""), 1)
        request = urllib.request.Request(url, headers=dict(self.headers))
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return int(resp.status), resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return UNREACHABLE, ""


@dataclass(frozen=True)
class RetryingTransport:
    """Asks again, after ``pause`` seconds, for what got no answer or a status other than 200.

    Only the failed request is repeated, at most until it was made ``attempts``
    times; its last answer counts.
    """

    transport: Transport
    attempts: int = 2
    pause: float = 0.0

    def answer(self, feed: str, key: str) -> tuple[int, int, str]:
        """How often the request was made, and the status and body of the last answer."""
        for attempt in range(1, self.attempts + 1):
            try:
                status, body = self.transport(feed, key)
            except OSError:  # the connection broke
                status, body = UNREACHABLE, ""
            if status == 200 or attempt == self.attempts:
                return attempt, status, body
            time.sleep(self.pause)
        raise ValueError("attempts must be at least 1")

    def __call__(self, feed: str, key: str) -> tuple[int, str]:
        return self.answer(feed, key)[1:]


def with_response_id(fetched: DataFrame) -> DataFrame:
    """Add a stable 64-bit id from the response's identity and fetch time."""
    rid = F.xxhash64("feed", "request_key", "run_time", "fetched_at", "status", "body")
    return fetched.withColumn("response_id", rid).select(*LANDING_SCHEMA.fieldNames())


def fetch_responses(
    requests: DataFrame, transport: Transport, run_time: dt.datetime, partitions: int | None = None
) -> DataFrame:
    """Call ``transport`` for each request, on the executors.

    Listings are fetched range after range until complete; each range is a
    response of its own.

    ``partitions`` is the number of fetch tasks, so at most that many calls
    are in flight; it defaults to the cluster's default parallelism.
    """
    spark = requests.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for feed, key in zip(pdf["feed"], pdf["request_key"]):
                answers = fetch_listing(feed, key, transport) if feed in PAGED_FEEDS else [(key, *transport(feed, key))]
                rows += [(feed, asked, run_time, dt.datetime.now(), status, body) for asked, status, body in answers]
            yield pd.DataFrame(rows, columns=["feed", "request_key", "run_time", "fetched_at", "status", "body"])

    spread = requests.select("feed", "request_key").repartition(n, "feed", "request_key")
    return with_response_id(spread.mapInPandas(fetch, FETCHED_SCHEMA))


def http_fetcher(
    transport: Transport, partitions: int | None = None, attempts: int = 2, pause: float = 0.0
) -> Fetcher:
    """A fetcher calling ``transport`` for each planned request, and again for those that fail."""

    def run(requests: DataFrame, run_time: dt.datetime) -> DataFrame:
        return fetch_responses(requests, RetryingTransport(transport, attempts, pause), run_time, partitions)

    return run


def run_window(run_time: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """The poll hour holding ``run_time``: feeds poll at different minutes of it."""
    start = run_time.replace(minute=0, second=0, microsecond=0)
    return start, start + dt.timedelta(hours=1)


def replay_fetcher(landed: DataFrame) -> Fetcher:
    """A fetcher answering each run from ``landed`` responses of the same poll hour.

    Every landed response of a planned feed in that hour is returned, repeats
    included, as the run originally stored them. Requests with no landed
    answer return nothing.
    """

    def run(requests: DataFrame, run_time: dt.datetime) -> DataFrame:
        start, end = run_window(run_time)
        in_hour = (F.col("run_time") >= F.lit(start).cast("timestamp_ntz")) & (
            F.col("run_time") < F.lit(end).cast("timestamp_ntz")
        )
        feeds = requests.select("feed").distinct()
        return landed.where(in_hour).join(F.broadcast(feeds), "feed", "left_semi").select(*LANDING_SCHEMA.fieldNames())

    return run


# The landing table is partitioned by feed and run day, so a replay of a
# window of runs reads only the days in it.
LANDING_DAY = "run_day"


def land_responses(fetched: DataFrame, landing_path: str) -> None:
    """Append fetched responses to the landing table, partitioned by feed and run day."""
    rows = fetched.select(*LANDING_SCHEMA.fieldNames()).withColumn(LANDING_DAY, F.to_date("run_time"))
    load_append(rows, landing_path, ["feed", LANDING_DAY])


def read_landing(spark, landing_path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Landed responses with ``start <= run_time < end``; only the run days in range are read."""
    t0, t1 = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    days = (F.col(LANDING_DAY) >= F.lit(start.date())) & (F.col(LANDING_DAY) <= F.lit(end.date()))
    landed = spark.read.parquet(landing_path).where(days)
    return landed.where((F.col("run_time") >= t0) & (F.col("run_time") < t1)).select(*LANDING_SCHEMA.fieldNames())
