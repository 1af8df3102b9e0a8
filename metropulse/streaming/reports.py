"""Reports kept current from streams of stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropulse.plans.crowd import ALERT_SCHEMA, crowd_alerts, current_crowd_per_area, deciding_readings
from metropulse.plans.weather import REPORT_CODES, district_weather
from metropulse.schemas import POPULATION_SCHEMA
from metropulse.sinks.day_tables import DayTable
from metropulse.sinks.tables import publish, read_published

DISTRICT_WEATHER_SCHEMA = T.StructType([
    T.StructField("base_date", T.DateType()), T.StructField("base_time", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("t1h", T.DoubleType()),
    T.StructField("rn1", T.DoubleType()), T.StructField("reh", T.DoubleType()),
])


def new_readings(readings: DataFrame, hours: int = 96) -> DataFrame:
    """A stream of crowd readings, each passed on when it first arrives.

    For consumers that cannot take rows back. Copies loaded within ``hours`` of the one passed
    on are dropped. After that the reading is forgotten, which bounds the stream's state; a copy
    loaded later still is passed on again. A changed value makes another reading.
    """
    values = [name for name in POPULATION_SCHEMA.fieldNames() if name != "created_date"]
    return (
        readings.withColumn("loaded", F.col("created_date").cast("timestamp"))
        .withWatermark("loaded", f"{hours} hours")
        .dropDuplicatesWithinWatermark(values)
        .select(*POPULATION_SCHEMA.fieldNames())
    )


class DistrictWeatherStream:
    """The wide hourly district weather report, updated by each micro-batch of observations.

    A micro-batch is pivoted on its own, then merged into the stored days it
    touches by taking the greater value per column: the maximum over all rows
    is the maximum of the maxima, so late rows of any age raise it, and a
    replayed batch changes nothing.
    """

    keys = ["base_date", "base_time", "region"]

    def __init__(self, spark: SparkSession, root: str, grid: DataFrame):
        self.table = DayTable(spark, root, DISTRICT_WEATHER_SCHEMA, "base_date")
        self.grid = grid

    def read(self) -> DataFrame:
        return self.table.read()

    def process(self, batch: DataFrame, epoch_id: int | None = None) -> None:
        def greatest_values(stored: DataFrame, new: DataFrame) -> DataFrame:
            return stored.unionByName(new).groupBy(*self.keys).agg(*[F.max(c).alias(c) for c in REPORT_CODES])

        self.table.merge(district_weather(batch, self.grid), greatest_values)


class CurrentCrowdStream:
    """Each area's newest reading, updated by each micro-batch of readings.

    The stored table has one row per area; a batch's best row per area is
    compared with it under the same order, so an older late reading never
    replaces a newer one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def read(self) -> DataFrame:
        return read_published(self.spark, self.root, POPULATION_SCHEMA)

    def process(self, batch: DataFrame, epoch_id: int | None = None) -> None:
        merged = current_crowd_per_area(self.read().unionByName(current_crowd_per_area(batch)))
        publish(self.spark, merged, self.root)


class CrowdAlertStream:
    """The table of crowd alerts, updated by each micro-batch of readings.

    The reading that decides each area's level at each time is kept by day. A
    batch can change alerts only from its earliest day on, and an alert that
    was open when that day began: these are worked out again from the stored
    readings, all earlier ones stay. While readings arrive in time, that is the
    current day. Both tables end up the same however often a batch is replayed.
    """

    def __init__(self, spark: SparkSession, root: str):
        readings = T.StructType([
            POPULATION_SCHEMA[name]
            for name in ("area_name", "conn_time", "area_congest", "area_population_max", "created_date")
        ])
        self.readings = DayTable(spark, f"{root}/readings", readings, "conn_time")
        self.alerts = DayTable(spark, f"{root}/alerts", ALERT_SCHEMA, "started")

    def read(self) -> DataFrame:
        return self.alerts.read()

    def process(self, batch: DataFrame, epoch_id: int | None = None) -> None:
        days = self.readings.merge(batch, lambda stored, new: deciding_readings(stored.unionByName(new)))
        if not days:
            return
        begin = F.lit(dt.datetime.combine(min(days), dt.time())).cast("timestamp_ntz")
        open_then = (F.col("started") < begin) & (F.col("cleared").isNull() | (F.col("cleared") >= begin))
        reopened = self.alerts.read().where(open_then).select("area_name", F.col("started").alias("since"))
        first = reopened.agg(F.to_date(F.min("since"))).first()[0] or min(days)

        later = [day for day in self.readings.folders() if day >= first]
        since = F.coalesce(F.col("since"), begin)
        readings = self.readings.read(later).join(reopened, "area_name", "left").where(F.col("conn_time") >= since)
        stored_days = {day for day in self.alerts.folders() if day >= first}
        unchanged = self.alerts.read(stored_days).where((F.col("started") < begin) & ~open_then)
        self.alerts.replace_days(unchanged.unionByName(crowd_alerts(readings)), stored_days | set(later))
