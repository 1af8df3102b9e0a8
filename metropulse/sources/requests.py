"""Planning the requests of one poll run from the key dimensions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feeds that list records in pages, and the first page asked for; a full page
# is followed by the next one when it is fetched.
PAGED_FEEDS = ("air", "events")
AIR_PAGE = "1/25"
EVENTS_PAGE = "1/1000"
# The weather service is asked for local time, nine hours ahead of the run clock.
WEATHER_LOCAL_SHIFT = dt.timedelta(hours=9)

# What the parts of a request key mean, for feeds whose service takes them apart.
KEY_PARTS = {
    "air": ("first", "last"),
    "events": ("first", "last"),
    "weather": ("date", "time", "nx", "ny"),
}
# Each feed's address below its service's own, as the services define them.
CITY_PATHS = {
    "air": "/KEY/json/ListAirQualityByDistrictService/{key}/",
    "events": "/KEY/json/culturalEventInfo/{key}",
    "population": "/KEY/json/citydata_ppltn/1/5/{key}",
}
WEATHER_PATHS = {
    "weather": "/getUltraSrtNcst?serviceKey=KEY&numOfRows=1000&pageNo=2&dataType=json"
               "&base_date={date}&base_time={time}&nx={nx}&ny={ny}",
    "warnings": "/getWthrWrnList?ServiceKey=KEY&stnId={key}&pageNo=1&dataType=json",
}
CREDENTIAL = "KEY"  # stands in every stored address; the real one is only put in on sending


def feed_templates(city_url: str, weather_url: str) -> dict[str, str]:
    """Each feed's address, with its request key or the key's parts left open."""
    return {feed: city_url + path for feed, path in CITY_PATHS.items()} | {
        feed: weather_url + path for feed, path in WEATHER_PATHS.items()
    }


def percent_encoded(text: Column) -> Column:
    """Text for use in an address: every UTF-8 byte but letters, digits and ``-._~`` as ``%`` and two hex digits."""
    form = F.url_encode(text)  # the encoding of web forms, which treats three characters in its own way
    return F.replace(F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def with_urls(requests: DataFrame, templates: dict[str, str]) -> DataFrame:
    """Add the full address of each planned request; the credential stays the word ``KEY``."""
    key = F.col("request_key")
    url = F.lit(None).cast("string")
    for feed, template in templates.items():
        parts = KEY_PARTS.get(feed, ())
        values = {name: F.split_part(key, F.lit("/"), F.lit(i + 1)) for i, name in enumerate(parts)}
        values["key"] = key if parts else percent_encoded(key)
        pieces = [
            values[piece[1:-1]] if piece.startswith("{") else F.lit(piece)
            for piece in re.split(r"(\{[a-z]+\})", template)
        ]
        url = F.when(F.col("feed") == feed, F.concat(*pieces)).otherwise(url)
    return requests.select("feed", "request_key", url.alias("url"))


def plan_feed_requests(
    areas: DataFrame, grid: DataFrame, stations: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """One row ``(feed, request_key)`` per request of the run at ``as_of``.

    Crowd areas are requested by name, weather cells as
    ``yyyyMMdd/HHmm/nx/ny`` in local time, warning stations by id. Repeated
    dimension rows give one request.
    """
    spark = areas.sparkSession
    local = (as_of + WEATHER_LOCAL_SHIFT).replace(second=0, microsecond=0).strftime("%Y%m%d/%H%M")
    paged = spark.createDataFrame([("air", AIR_PAGE), ("events", EVENTS_PAGE)], "feed string, request_key string")
    crowd = areas.select(F.lit("population").alias("feed"), F.col("area_name").alias("request_key"))
    weather = grid.select(
        F.lit("weather").alias("feed"),
        F.format_string("%s/%d/%d", F.lit(local), F.col("nx"), F.col("ny")).alias("request_key"),
    )
    warnings = stations.select(F.lit("warnings").alias("feed"), F.col("stn_id").cast("string").alias("request_key"))
    return paged.unionByName(crowd).unionByName(weather).unionByName(warnings).distinct()
