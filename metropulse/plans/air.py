"""Air quality tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metropulse.functions.values import is_decimal_text
from metropulse.operators.ranking import greatest, latest_per_key
from metropulse.schemas import AIR_COLUMNS, AIR_VALUES

AIR_DAY_KEY = ["msr_date", "msrstename"]


def air_day_order() -> list:
    """Within a day the latest reading wins, then the latest load, then the greatest values."""
    return [greatest("msr_time"), greatest("created_date")] + [greatest(c) for c in AIR_VALUES]


def latest_air_per_day(air: DataFrame) -> DataFrame:
    """Each district's last reading of each day (district text compared exactly)."""
    return latest_per_key(air, AIR_DAY_KEY, air_day_order()).select(*AIR_COLUMNS)


# Air grades from best to worst, as the feed names them.
GRADES = ["좋음", "보통", "나쁨", "매우나쁨"]
BAD_GRADES = GRADES[2:]


def with_plain_district(air: DataFrame) -> DataFrame:
    """District names without the padding some stations send, for reports per district."""
    return air.withColumn("msrstename", F.trim("msrstename"))


def air_grade_hours(air: DataFrame) -> DataFrame:
    """Per district and day: readings, stations, the worst grade and hours with a bad grade.

    A reading hour counts as bad when any station of the district reported
    ``나쁨`` or worse at that time. Repeated loads of one reading count once.
    Everything is one aggregate per (district, day), so a hot district is
    combined map-side before the shuffle.
    """
    rank = F.array_position(F.array(*[F.lit(g) for g in GRADES]), F.col("grade"))
    readings = with_plain_district(air).select("msrstename", "msr_date", "msr_time", "msradmcode", "grade").distinct()
    worst = F.max(F.when(rank > 0, F.struct(rank.alias("r"), F.col("grade").alias("g"))))
    return readings.groupBy("msrstename", "msr_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("msradmcode").alias("stations"),
        worst["g"].alias("worst_grade"),
        F.countDistinct(F.when(F.col("grade").isin(*BAD_GRADES), F.col("msr_time"))).alias("bad_hours"),
    )


def _measure(name: str):
    """A pollutant value as a number; text that is not a plain decimal, blanks and ``점검중`` become null."""
    c = F.col(name)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def district_air_trend(air: DataFrame) -> DataFrame:
    """Per district and week (Monday start): mean PM10 and PM2.5 of the daily latest readings, and the change.

    ``days`` counts the days with a reading. The change is against the
    district's previous week with data; null for its first week. After the
    weekly aggregate there is one row per district and week, so the window
    per district orders a few dozen rows.
    """
    daily = latest_air_per_day(with_plain_district(air)).select(
        "msrstename", F.date_trunc("week", "msr_date").cast("date").alias("week"),
        _measure("pm10").alias("pm10"), _measure("pm25").alias("pm25"),
    )
    weekly = daily.groupBy("msrstename", "week").agg(
        F.count(F.lit(1)).alias("days"), F.avg("pm10").alias("pm10_mean"), F.avg("pm25").alias("pm25_mean"),
    )
    w = Window.partitionBy("msrstename").orderBy("week")
    return weekly.select(
        "msrstename", "week", "days", "pm10_mean", "pm25_mean",
        (F.col("pm10_mean") - F.lag("pm10_mean").over(w)).alias("pm10_change"),
        (F.col("pm25_mean") - F.lag("pm25_mean").over(w)).alias("pm25_change"),
    )
