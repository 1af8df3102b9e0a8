"""Weather observation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.operators.aggregates import pivot_max
from metropulse.operators.joins import broadcast_if_small
from metropulse.operators.ranking import greatest, latest_per_key
from metropulse.schemas import WEATHER_COLUMNS, WEATHER_KEY

# Measure codes reported side by side: temperature, rainfall, humidity.
REPORT_CODES = {"t1h": "T1H", "rn1": "RN1", "reh": "REH"}


def latest_obs_version(obs: DataFrame) -> DataFrame:
    """The last loaded version of each observation (ties: greatest value)."""
    return latest_per_key(obs, WEATHER_KEY, [greatest("created_date"), greatest("obsr_value")]).select(
        *WEATHER_COLUMNS
    )


def district_weather(obs: DataFrame, grid: DataFrame) -> DataFrame:
    """Hourly weather per district, wide: greatest T1H, RN1 and REH per hour.

    Every stored version counts. A cell shared by several districts repeats
    for each; cells outside the grid drop. The grid is a bounded dimension and
    is broadcast, so observations are not shuffled for the join.
    """
    joined = obs.join(broadcast_if_small(grid.select("region", "nx", "ny")), ["nx", "ny"])
    return pivot_max(joined, ["base_date", "base_time", "region"], "category", "obsr_value", REPORT_CODES).select(
        "base_date", "base_time", "region", *REPORT_CODES
    )


def city_weather_snapshot(obs: DataFrame) -> DataFrame:
    """One row: the newest T1H, RN1 and REH readings and the date and time they claim.

    Per code the row with greatest load time, then date, then time, then
    smallest cell, then greatest value wins; the date and the time are each
    maximised on their own over the winners. One aggregate per code, so the
    three hot codes combine map-side.
    """
    picked = (
        obs.where(F.col("category").isin(*REPORT_CODES.values()))
        .groupBy("category")
        .agg(
            F.max(
                F.struct(
                    F.col("created_date"), F.col("base_date"), F.col("base_time"),
                    (-F.col("nx").cast("long")).alias("neg_nx"), (-F.col("ny").cast("long")).alias("neg_ny"),
                    F.col("obsr_value"),
                )
            ).alias("w")
        )
    )
    aggs = [F.max(F.when(F.col("category") == code, F.col("w.obsr_value"))).alias(a) for a, code in REPORT_CODES.items()]
    return picked.agg(
        F.max("w.base_date").alias("latest_date"), F.max("w.base_time").alias("latest_time"), *aggs
    ).select("latest_date", "latest_time", *REPORT_CODES)


def latest_city_weather(obs: DataFrame) -> DataFrame:
    """The city's latest temperature, rainfall and humidity; one row, nulls if none."""
    return city_weather_snapshot(obs)


def weather_corrections(obs: DataFrame) -> DataFrame:
    """Observations whose value changed between loads, with first and last versions."""
    v = F.col("obsr_value")
    return (
        obs.groupBy(*WEATHER_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct(v).alias("distinct_values"),
            F.min_by(v, F.struct(F.col("created_date"), v.isNull(), v)).alias("first_value"),
            F.max_by(v, F.struct(F.col("created_date"), v)).alias("last_value"),
            F.min("created_date").alias("first_loaded"),
            F.max("created_date").alias("last_loaded"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def weather_cell_gaps(obs: DataFrame, grid: DataFrame) -> DataFrame:
    """Per city grid cell and day: hours with a temperature observation and hours without.

    Days run from the first to the last observation date of any cell, so a
    city cell with no observation on a day shows 24 missing hours. Corrections
    and repeats of one hour count once. The calendar expands each cell over
    the span's days; observations are reduced to one row per (cell, day)
    before they meet it.
    """
    t1h = obs.where((F.col("category") == F.lit("T1H")) & F.col("obsr_value").isNotNull()).select("nx", "ny", "base_date", "base_time").distinct()
    seen = t1h.groupBy("nx", "ny", "base_date").agg(F.count(F.lit(1)).alias("observed_hours"))
    # The span is two dates, read with one small aggregate and used as literals.
    lo, hi = obs.agg(F.min("base_date"), F.max("base_date")).first()
    if lo is None:
        return seen.select("nx", "ny", "base_date", F.lit(0).cast("long").alias("observed_hours"),
                           F.lit(24).cast("long").alias("missing_hours")).limit(0)
    calendar = grid.select("nx", "ny").distinct().select(
        "nx", "ny", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("base_date")
    )
    return calendar.join(seen, ["nx", "ny", "base_date"], "left").select(
        "nx", "ny", "base_date",
        F.coalesce("observed_hours", F.lit(0)).cast("long").alias("observed_hours"),
        (F.lit(24) - F.coalesce("observed_hours", F.lit(0))).cast("long").alias("missing_hours"),
    )
