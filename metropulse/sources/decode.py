"""Decoding landed feed responses into typed records.

Every JSON leaf is read as text with the feed's exact key case and cast
afterwards. A response is checked in this order, and the first failing check
is its reason: ``status`` (not 200), ``not_json`` (the body is not one JSON
object), ``no_records`` (the record array is missing or not an array),
``bad_record`` (a record fails typing). Warnings are only checked for JSON.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropulse.functions.timefmt import (
    COMPACT_DATE, COMPACT_MINUTE, COMPACT_TIME, FRACTION, MINUTE, parse_wall_clock,
)
from metropulse.functions.values import is_decimal_text, is_integer_text
from metropulse.operators.joins import broadcast_if_small
from metropulse.schemas import EVENT_FIELDS

# Where each feed keeps its record array. The crowd feed's top-level key
# contains a literal dot; it is one key, not a path.
RECORD_PATHS = {
    "air": ("ListAirQualityByDistrictService", "row"),
    "events": ("culturalEventInfo", "row"),
    "population": ("CityRtd.area_ppltn",),
    "weather": ("response", "body", "items", "item"),
    "warnings": ("response", "body", "items", "item"),
}
FEEDS = tuple(RECORD_PATHS)

# Record fields as the feeds name them.
AIR_FIELDS = [
    "MSRDATE", "MSRADMCODE", "MSRSTENAME", "MAXINDEX", "GRADE", "POLLUTANT",
    "NITROGEN", "OZONE", "CARBON", "SULFUROUS", "PM10", "PM25",
]
EVENT_FEED_FIELDS = [f.upper() for f in EVENT_FIELDS]
CROWD_FIELDS = [
    "AREA_NM", "AREA_CD", "AREA_CONGEST_LVL", "AREA_CONGEST_MSG", "AREA_PPLTN_MIN", "AREA_PPLTN_MAX",
    "MALE_PPLTN_RATE", "FEMALE_PPLTN_RATE", "PPLTN_TIME", "FCST_YN", "FCST_PPLTN",
]
FORECAST_FIELDS = ["FCST_TIME", "FCST_CONGEST_LVL", "FCST_PPLTN_MIN", "FCST_PPLTN_MAX"]
WARNING_FIELDS = ["stnId", "title", "tmFc"]

RESPONSE_COLUMNS = ["response_id", "feed", "request_key", "run_time", "fetched_at", "status"]


def _strings(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _envelope(path: Sequence[str]) -> T.DataType:
    t: T.DataType = T.StringType()
    for key in reversed(path):
        t = T.StructType([T.StructField(key, t)])
    return t


# Follows a body when it is checked; random, so that no body can hold it.
END_MARK = uuid.uuid4().hex


def is_one_json_object(body: Column) -> Column:
    """True when the text is a single JSON object with nothing after it.

    JSON functions stop reading after the first value, so the text is also
    read as the first element of an array, which only then has the end mark second.
    """
    second = F.get_json_object(F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]')), "$[1]")
    return F.json_object_keys(body).isNotNull() & F.coalesce(second == END_MARK, F.lit(False))


def record_text(body: Column, path: Sequence[str]) -> Column:
    """The raw JSON text at ``path`` (null when any level is missing)."""
    c = F.from_json(body, _envelope(path))
    for key in path:
        c = c.getField(key)
    return c


def _optional_int(c: Column) -> Column:
    return c.isNull() | is_integer_text(c)


def _optional_decimal(c: Column) -> Column:
    return c.isNull() | is_decimal_text(c)


def _all(arr: Column, pred) -> Column:
    """True when every element satisfies ``pred``; false for a null array."""
    return F.coalesce(F.forall(arr, lambda x: F.coalesce(pred(x), F.lit(False))), F.lit(False))


def _crowd_fields_ok(r: Column) -> Column:
    return (
        parse_wall_clock(r["PPLTN_TIME"], MINUTE).isNotNull()
        & _optional_int(r["AREA_PPLTN_MIN"]) & _optional_int(r["AREA_PPLTN_MAX"])
        & _optional_decimal(r["MALE_PPLTN_RATE"]) & _optional_decimal(r["FEMALE_PPLTN_RATE"])
    )


def _forecasts(r: Column) -> Column:
    return F.from_json(r["FCST_PPLTN"], T.ArrayType(_strings(FORECAST_FIELDS)))


def _forecast_fields_ok(r: Column) -> Column:
    """PPLTN_TIME parses and, for flag ``Y``, a forecast array whose entries all parse."""
    fc = _forecasts(r)
    fc_ok = F.json_array_length(r["FCST_PPLTN"]).isNotNull() & _all(
        fc,
        lambda f: parse_wall_clock(f["FCST_TIME"], MINUTE).isNotNull()
        & _optional_int(f["FCST_PPLTN_MIN"]) & _optional_int(f["FCST_PPLTN_MAX"]),
    )
    flagged = F.coalesce(r["FCST_YN"] == F.lit("Y"), F.lit(False))
    return parse_wall_clock(r["PPLTN_TIME"], MINUTE).isNotNull() & (~flagged | fc_ok)


def _weather_item_ok(m: Column) -> Column:
    v = F.map_values(m)
    return (
        (F.size(m) == 6)
        & parse_wall_clock(v[0], COMPACT_DATE).isNotNull()
        & parse_wall_clock(v[1], COMPACT_TIME).isNotNull()
        & is_integer_text(v[3]) & is_integer_text(v[4])
        & _optional_decimal(v[5])
    )


RECORD_TYPES: dict[str, T.DataType] = {
    "air": _strings(AIR_FIELDS),
    "events": _strings(EVENT_FEED_FIELDS),
    "population": _strings(CROWD_FIELDS),
    "weather": T.MapType(T.StringType(), T.StringType()),
    "warnings": _strings(WARNING_FIELDS),
}


def _records_ok(feed: str, recs: Column) -> Column:
    if feed == "air":
        return _all(recs, lambda r: parse_wall_clock(r["MSRDATE"], COMPACT_MINUTE).isNotNull())
    if feed == "events":
        return _all(
            recs,
            lambda r: parse_wall_clock(r["STRTDATE"], FRACTION).isNotNull()
            & parse_wall_clock(r["END_DATE"], FRACTION).isNotNull(),
        )
    if feed == "population":
        return _all(recs, lambda r: _crowd_fields_ok(r) & _forecast_fields_ok(r))
    if feed == "weather":
        return _all(recs, _weather_item_ok)
    return F.lit(True)


def checked_responses(raw: DataFrame, feed: str) -> DataFrame:
    """Responses of one feed with their parsed records and their first failing check.

    Columns: the landing columns but the body, ``recs`` (array of records,
    null when absent or unparseable), ``n_records`` (length of the record
    array, null when there is none) and ``reason`` (null for a good response).
    Crowd responses also get ``crowd_ok`` and ``forecast_ok``.
    """
    path = RECORD_PATHS[feed]
    r = raw.where(F.col("feed") == F.lit(feed)).select(
        *RESPONSE_COLUMNS,
        is_one_json_object(F.col("body")).alias("is_json"),
        record_text(F.col("body"), path).alias("text"),
    )
    n = F.json_array_length("text")
    rtype = RECORD_TYPES[feed]
    if feed == "warnings":
        # The item level may hold one bulletin object or an array of them.
        recs = F.when(n.isNotNull(), F.from_json("text", T.ArrayType(rtype))).when(
            F.json_object_keys("text").isNotNull(), F.array(F.from_json("text", rtype))
        )
        n = F.when(n.isNotNull(), n).when(F.json_object_keys("text").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    else:
        recs = F.from_json("text", T.ArrayType(rtype))
    r = r.withColumn("recs", recs).withColumn("n_records", n).drop("text")
    if feed == "warnings":
        reason = F.when(~F.col("is_json"), F.lit("not_json"))
    else:
        reason = (
            F.when(F.col("status") != 200, F.lit("status"))
            .when(~F.col("is_json"), F.lit("not_json"))
            .when(F.col("n_records").isNull(), F.lit("no_records"))
            .when(~_records_ok(feed, F.col("recs")), F.lit("bad_record"))
        )
    r = r.withColumn("reason", reason)
    if feed == "population":
        base = (F.col("status") == 200) & F.col("is_json") & F.col("n_records").isNotNull()
        r = r.withColumn("crowd_ok", base & _all(F.col("recs"), _crowd_fields_ok)).withColumn(
            "forecast_ok", base & _all(F.col("recs"), _forecast_fields_ok)
        )
    return r


def with_run_flag(responses: DataFrame, bad: Column, name: str = "run_bad") -> DataFrame:
    """Mark every response of a poll run in which some response is bad.

    A run is all responses of one feed with one ``run_time``. The flag per
    run is an aggregate (combined map-side, one row per run), joined back by
    broadcast when small enough, so no run's responses, however many, are
    shuffled to one task.
    """
    runs = responses.groupBy("feed", "run_time").agg((F.max(bad.cast("int")) == 1).alias(name))
    return responses.join(broadcast_if_small(runs, materialize=True), ["feed", "run_time"]).select(*responses.columns, name)


def explode_records(responses: DataFrame) -> DataFrame:
    """One row per record, keeping the response columns."""
    return responses.select(*RESPONSE_COLUMNS, F.explode("recs").alias("r"))


def forecast_rows(records: DataFrame) -> DataFrame:
    """Flag ``Y``: one row per forecast (none for an empty array). Any other flag: one null row."""
    r = F.col("r")
    null_forecast = F.lit(None).cast(_strings(FORECAST_FIELDS))
    chosen = F.when(r["FCST_YN"] == F.lit("Y"), _forecasts(r)).otherwise(F.array(null_forecast))
    return records.select("*", F.explode(chosen).alias("f"))


def require_ok(raw: DataFrame) -> DataFrame:
    """Fail the job when any response has a status other than 200.

    For loads that must stop rather than quarantine. The check sits on the
    body, so it fires as soon as anything decodes a bad response.
    """
    failing = F.raise_error(F.format_string("feed %s request %s returned status %d", "feed", "request_key", "status"))
    return raw.withColumn("body", F.when(F.col("status") == 200, F.col("body")).otherwise(failing.cast("string")))
