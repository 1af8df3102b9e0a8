"""Column lists and StructTypes of the loaded tables and the landing table."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

# Air values in report order; all text as the feed sends them.
AIR_VALUES = [
    "msradmcode", "maxindex", "grade", "pollutant", "nitrogen",
    "ozone", "carbon", "sulfurous", "pm10", "pm25",
]
AIR_COLUMNS = ["msr_date", "msr_time", "msradmcode", "msrstename"] + AIR_VALUES[1:] + ["created_date"]

# The 22 event fields, lower-cased, in feed order.
EVENT_FIELDS = [
    "codename", "guname", "title", "date", "place", "org_name", "use_trgt", "use_fee",
    "player", "program", "etc_desc", "org_link", "main_img", "rgstdate", "ticket",
    "strtdate", "end_date", "themecode", "lot", "lat", "is_free", "hmpg_addr",
]
EVENT_COLUMNS = EVENT_FIELDS + ["created_date"]

POPULATION_COLUMNS = [
    "conn_time", "area_name", "area_code", "area_congest", "area_congest_msg",
    "area_population_min", "area_population_max", "male_rate", "female_rate",
    "fcst_yn", "created_date",
]
FORECAST_COLUMNS = [
    "conn_time", "area_name", "area_code", "fcst_yn", "fcst_time", "fcst_congest_level",
    "min_predict_population", "max_predict_population", "created_date",
]
WEATHER_KEY = ["base_date", "base_time", "category", "nx", "ny"]
WEATHER_COLUMNS = WEATHER_KEY + ["obsr_value", "created_date"]
WARNING_COLUMNS = ["stnid", "guname", "title", "tmfc", "created_date"]

AIR_SCHEMA = T.StructType(
    [T.StructField("msr_date", T.DateType()), T.StructField("msr_time", S)]
    + [T.StructField(c, S) for c in AIR_COLUMNS[2:-1]]
    + [T.StructField("created_date", TS)]
)
EVENT_SCHEMA = T.StructType([T.StructField(c, S) for c in EVENT_FIELDS] + [T.StructField("created_date", TS)])
POPULATION_SCHEMA = T.StructType([
    T.StructField("conn_time", TS), T.StructField("area_name", S), T.StructField("area_code", S),
    T.StructField("area_congest", S), T.StructField("area_congest_msg", S),
    T.StructField("area_population_min", T.IntegerType()), T.StructField("area_population_max", T.IntegerType()),
    T.StructField("male_rate", T.DoubleType()), T.StructField("female_rate", T.DoubleType()),
    T.StructField("fcst_yn", S), T.StructField("created_date", TS),
])
FORECAST_SCHEMA = T.StructType([
    T.StructField("conn_time", TS), T.StructField("area_name", S), T.StructField("area_code", S),
    T.StructField("fcst_yn", S), T.StructField("fcst_time", TS), T.StructField("fcst_congest_level", S),
    T.StructField("min_predict_population", T.IntegerType()),
    T.StructField("max_predict_population", T.IntegerType()), T.StructField("created_date", TS),
])
WEATHER_SCHEMA = T.StructType([
    T.StructField("base_date", T.DateType()), T.StructField("base_time", S), T.StructField("category", S),
    T.StructField("nx", T.IntegerType()), T.StructField("ny", T.IntegerType()),
    T.StructField("obsr_value", T.DoubleType()), T.StructField("created_date", TS),
])
WARNING_SCHEMA = T.StructType([T.StructField(c, S) for c in WARNING_COLUMNS[:-1]] + [T.StructField("created_date", TS)])

# Raw landed responses: one row per HTTP response of one poll run.
LANDING_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("feed", S),
    T.StructField("request_key", S), T.StructField("run_time", TS),
    T.StructField("fetched_at", TS), T.StructField("status", T.IntegerType()),
    T.StructField("body", S),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("feed", S),
    T.StructField("request_key", S), T.StructField("run_time", TS), T.StructField("reason", S),
])
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()

TABLE_SCHEMAS = {
    "air_readings": AIR_SCHEMA,
    "air_history": AIR_SCHEMA,
    "air_daily": AIR_SCHEMA,
    "cultural_events": EVENT_SCHEMA,
    "population": POPULATION_SCHEMA,
    "population_forecast": FORECAST_SCHEMA,
    "weather_obs": WEATHER_SCHEMA,
    "weather_warnings": WARNING_SCHEMA,
    "feed_responses": LANDING_SCHEMA,
}
