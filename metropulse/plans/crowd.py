"""Crowd readings and crowd forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropulse.functions.timefmt import shift_hours, truncate_to_hour
from metropulse.operators.aggregates import distinct_keep_first
from metropulse.operators.joins import broadcast_if_small
from metropulse.operators.ranking import greatest, latest_per_key, smallest, top_n_per_key
from metropulse.schemas import FORECAST_COLUMNS, POPULATION_COLUMNS

CROWDED = "붐빔"  # the highest crowd level the feed reports


def current_crowd_per_area(pop: DataFrame) -> DataFrame:
    """The newest reading of each area; ties by latest load, then smallest values."""
    order = [greatest("conn_time"), greatest("created_date")] + [
        smallest(c)
        for c in (
            "area_congest", "area_congest_msg", "area_code", "area_population_min",
            "area_population_max", "male_rate", "female_rate", "fcst_yn",
        )
    ]
    return latest_per_key(pop, ["area_name"], order).select(*POPULATION_COLUMNS)


def population_with_district(pop: DataFrame, areas: DataFrame) -> DataFrame:
    """Every reading with its area's district; null for unknown areas."""
    dim = broadcast_if_small(areas.select("area_name", "guname"))
    return pop.join(dim, "area_name", "left").select(*POPULATION_COLUMNS, "guname")


def crowd_rows(pop: DataFrame, areas: DataFrame) -> DataFrame:
    """Readings of known areas with their district (unknown areas drop)."""
    dim = broadcast_if_small(areas.select("area_name", "guname"))
    return pop.join(dim, "area_name").select(*POPULATION_COLUMNS, "guname")


def distinct_population(pop: DataFrame) -> DataFrame:
    """Readings with repeats across loads removed, keeping the first load time."""
    return distinct_keep_first(pop.select(*POPULATION_COLUMNS))


def distinct_population_forecast(fc: DataFrame) -> DataFrame:
    """Forecast rows with repeats across loads removed, keeping the first load time."""
    return distinct_keep_first(fc.select(*FORECAST_COLUMNS))


def latest_forecast_per_area(fc: DataFrame) -> DataFrame:
    """Each area's newest forecast issue, one row per target hour.

    The newest issue time per area is a small aggregate (one row per area);
    joining it back first keeps the distinct step to the newest issues only.
    """
    newest = fc.groupBy("area_name").agg(F.max("conn_time").alias("conn_time"))
    return distinct_population_forecast(fc.join(broadcast_if_small(newest, materialize=True), ["area_name", "conn_time"]))


def population_repeat_counts(pop: DataFrame) -> DataFrame:
    """Per area: rows, distinct readings, distinct rows and the two repeat counts."""
    reading = [c for c in POPULATION_COLUMNS if c != "created_date"]
    per_row = pop.groupBy(*POPULATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_reading = per_row.groupBy(*reading).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("row_kinds"))
    return (
        per_reading.groupBy("area_name")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_readings"),
            F.sum("row_kinds").alias("distinct_rows"),
        )
        .select(
            "area_name", "rows", "distinct_readings", "distinct_rows",
            (F.col("rows") - F.col("distinct_readings")).alias("reloaded"),
            (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        )
    )


def top_crowded_areas_per_day(pop: DataFrame, n: int = 10) -> DataFrame:
    """For each day, the ``n`` areas with the largest peak crowd."""
    peaks = (
        pop.where(F.col("area_population_max").isNotNull())
        .groupBy(F.to_date("conn_time").alias("day"), "area_name")
        .agg(F.max("area_population_max").alias("peak_population"))
    )
    ranked = top_n_per_key(peaks, ["day"], [greatest("peak_population"), smallest("area_name")], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "area_name", "peak_population")


def district_hourly_crowd(pop: DataFrame, areas: DataFrame) -> DataFrame:
    """Per district and hour: areas reporting, readings, largest crowd, crowded areas."""
    rows = crowd_rows(distinct_population(pop), areas)
    return (
        rows.groupBy("guname", truncate_to_hour("conn_time").alias("hour"))
        .agg(
            F.countDistinct("area_name").alias("areas"),
            F.count(F.lit(1)).alias("readings"),
            F.max("area_population_max").alias("max_population"),
            F.countDistinct(F.when(F.col("area_congest") == CROWDED, F.col("area_name"))).alias("crowded_areas"),
        )
    )


def approx_distinct_areas_per_district_day(pop: DataFrame, areas: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per district and day: exact reading count and a sketch estimate of distinct areas.

    The HLL sketch keeps an exact coupon list while a group is small, so small
    counts come out exact; its states merge, so per-day sketches roll up.
    """
    rows = crowd_rows(pop, areas)
    return (
        rows.groupBy("guname", F.to_date("conn_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("area_name", lg_k).alias("sketch"))
        .select("guname", "day", "readings", F.hll_sketch_estimate("sketch").cast("double").alias("areas_estimate"))
    )


def approx_crowd_percentiles(pop: DataFrame, areas: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per district: approximate median and 90th percentile of the crowd maximum."""
    rows = crowd_rows(pop.where(F.col("area_population_max").isNotNull()), areas)
    q = F.percentile_approx("area_population_max", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("guname")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("guname", "readings", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def _horizon():
    """Whole hours from a forecast's issue hour to its target."""
    issued, target = truncate_to_hour("conn_time").cast("timestamp"), F.col("fcst_time").cast("timestamp")
    return F.floor((F.unix_micros(target) - F.unix_micros(issued)) / F.lit(3_600_000_000)).cast("int")


def forecast_vs_actual(fc: DataFrame, pop: DataFrame) -> DataFrame:
    """How often forecasts named the level later observed, per area and horizon.

    The actual level of a target hour is the earliest reading in
    [fcst_time, fcst_time + 1 hour). Readings are first reduced to one per
    (area, time), and targets to distinct (area, fcst_time), so the range join
    runs on two small sides keyed by (area, hour bucket).
    """
    forecasts = distinct_population_forecast(fc).where(
        (F.col("fcst_yn") == "Y") & F.col("fcst_time").isNotNull() & F.col("fcst_congest_level").isNotNull()
    )
    readings = latest_per_key(
        pop.where(F.col("area_congest").isNotNull()).select("area_name", "conn_time", "created_date", "area_congest"),
        ["area_name", "conn_time"],
        [greatest("created_date"), smallest("area_congest")],
    ).withColumn("bucket", truncate_to_hour("conn_time"))
    targets = forecasts.select("area_name", "fcst_time").distinct()
    # A target window [t, t+1h) touches the bucket of t and, when t is not on
    # the hour, the next one.
    probes = targets.withColumn(
        "bucket", F.explode(F.array(truncate_to_hour("fcst_time"), shift_hours(truncate_to_hour("fcst_time"), 1)))
    ).distinct()
    matched = probes.join(readings, ["area_name", "bucket"]).where(
        (F.col("conn_time") >= F.col("fcst_time")) & (F.col("conn_time") < shift_hours("fcst_time", 1))
    )
    actual = latest_per_key(
        matched, ["area_name", "fcst_time"], [smallest("conn_time"), greatest("created_date"), smallest("area_congest")]
    ).select("area_name", "fcst_time", F.col("area_congest").alias("actual"))
    scored = forecasts.join(actual, ["area_name", "fcst_time"]).select(
        "area_name", _horizon().alias("horizon"), (F.col("fcst_congest_level") == F.col("actual")).alias("hit")
    )
    return (
        scored.groupBy("area_name", "horizon")
        .agg(F.count(F.lit(1)).alias("forecasts"), F.count(F.when(F.col("hit"), 1)).alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("forecasts"))
    )


def crowd_level_changes(pop: DataFrame) -> DataFrame:
    """Per area and day: readings, level changes between consecutive readings, readings at the top level.

    Each (area, reading time) has one level: the latest load's, then the
    smallest text. Consecutive means ordered by reading time within the day;
    the window runs per (area, day), whose size is bounded by the readings of
    one day (one per five minutes), however large an area's share of rows.
    """
    levels = latest_per_key(
        pop.where(F.col("area_congest").isNotNull()).select("area_name", "conn_time", "created_date", "area_congest"),
        ["area_name", "conn_time"],
        [greatest("created_date"), smallest("area_congest")],
    ).withColumn("day", F.to_date("conn_time"))
    prev = F.lag("area_congest").over(Window.partitionBy("area_name", "day").orderBy("conn_time"))
    flagged = levels.withColumn("changed", F.coalesce((prev != F.col("area_congest")).cast("int"), F.lit(0)))
    return flagged.groupBy("area_name", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("changed").cast("long").alias("changes"),
        F.count(F.when(F.col("area_congest") == CROWDED, 1)).alias("crowded_readings"),
    )


# Crowd levels from quiet to crowded, and the output column of each one's share.
LEVEL_SHARES = {"여유": "quiet_share", "보통": "normal_share", "약간 붐빔": "busy_share", "붐빔": "crowded_share"}


def area_weekday_profile(pop: DataFrame) -> DataFrame:
    """Per area, weekday (0 = Monday) and hour of day: readings and the share at each crowd level.

    Each (area, reading time) counts once, with the latest load's level (then
    the smallest text). One aggregate per (area, weekday, hour), combined
    map-side, so a busy area's many readings shrink before the shuffle.
    """
    levels = latest_per_key(
        pop.where(F.col("area_congest").isNotNull()).select("area_name", "conn_time", "created_date", "area_congest"),
        ["area_name", "conn_time"],
        [greatest("created_date"), smallest("area_congest")],
    )
    n = F.count(F.lit(1))
    shares = [
        (F.count(F.when(F.col("area_congest") == F.lit(level), 1)) / n).alias(name)
        for level, name in LEVEL_SHARES.items()
    ]
    return levels.groupBy(
        "area_name", F.weekday("conn_time").alias("weekday"), F.hour("conn_time").alias("hour")
    ).agg(n.alias("readings"), *shares)


def forecast_bias_per_area(fc: DataFrame, pop: DataFrame) -> DataFrame:
    """Per area and horizon: how far forecasts run above or below the crowd later observed.

    An error is the midpoint of the forecast range minus that of the earliest
    reading within the target hour (ties: latest load, then smallest counts).
    Readings meet the distinct targets by area and clock hour, so the range
    condition only looks at readings of the same or the next clock hour.
    """
    forecasts = distinct_population_forecast(fc).where(
        (F.col("fcst_yn") == "Y") & F.col("fcst_time").isNotNull()
        & F.col("min_predict_population").isNotNull() & F.col("max_predict_population").isNotNull()
    )
    targets = forecasts.select("area_name", "fcst_time").distinct()
    hours = F.explode(F.array(truncate_to_hour("fcst_time"), shift_hours(truncate_to_hour("fcst_time"), 1)))
    counts = pop.where(F.col("area_population_min").isNotNull() & F.col("area_population_max").isNotNull()).select(
        "area_name", truncate_to_hour("conn_time").alias("hour"), F.col("conn_time").alias("seen"),
        "created_date", "area_population_min", "area_population_max",
    )
    in_hour = (F.col("seen") >= F.col("fcst_time")) & (F.col("seen") < shift_hours("fcst_time", 1))
    observed = latest_per_key(
        targets.withColumn("hour", hours).join(counts, ["area_name", "hour"]).where(in_hour),
        ["area_name", "fcst_time"],
        [smallest("seen"), greatest("created_date"), smallest("area_population_min"), smallest("area_population_max")],
    )

    def middle(low: str, high: str):
        return (F.col(low).cast("double") + F.col(high)) / 2

    error = middle("min_predict_population", "max_predict_population") - middle("area_population_min", "area_population_max")
    return (
        forecasts.drop("created_date").join(observed.drop("created_date"), ["area_name", "fcst_time"])
        .groupBy("area_name", _horizon().alias("horizon"))
        .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("mean_error"))
    )


ALERT_SCHEMA = T.StructType([
    T.StructField("area_name", T.StringType()), T.StructField("started", T.TimestampNTZType()),
    T.StructField("cleared", T.TimestampNTZType()), T.StructField("readings", T.LongType()),
    T.StructField("peak_population", T.IntegerType()),
])


def deciding_readings(pop: DataFrame) -> DataFrame:
    """One reading per area and time: the last load; ties by smallest level, then greatest crowd."""
    order = [greatest("created_date"), smallest("area_congest"), greatest("area_population_max")]
    return latest_per_key(pop, ["area_name", "conn_time"], order)


def crowd_alerts(pop: DataFrame) -> DataFrame:
    """Per area, every longest unbroken series of readings at the highest crowd level.

    ``cleared`` is the time of the area's next reading after the series, null
    while there is none. Gaps in time do not break a series.

    Readings are first reduced to series within each area's day, and only these
    are put in order per area, so an area with a long history is not sorted in
    one task reading by reading.
    """
    readings = deciding_readings(pop).select(
        "area_name", "conn_time", F.col("area_congest").eqNullSafe(CROWDED).alias("crowded"),
        "area_population_max",
    )
    in_day = Window.partitionBy("area_name", F.to_date("conn_time")).orderBy("conn_time")
    changed = F.col("crowded") != F.lag("crowded").over(in_day)
    day_series = (
        readings.withColumn("n", F.count(F.when(changed, 1)).over(in_day))
        .groupBy("area_name", F.to_date("conn_time").alias("day"), "n", "crowded")
        .agg(
            F.min("conn_time").alias("started"), F.count(F.lit(1)).alias("readings"),
            F.max("area_population_max").alias("peak_population"),
        )
    )
    in_area = Window.partitionBy("area_name").orderBy("started")
    calm_before = F.count(F.when(~F.col("crowded"), 1)).over(in_area)
    # The next calm series, if any, starts with the reading that clears the alert.
    next_start = F.lead("started").over(in_area)
    return (
        day_series.withColumns({"series": calm_before, "next_start": next_start})
        .where("crowded")
        .groupBy("area_name", "series")
        .agg(
            F.min("started").alias("started"), F.max_by("next_start", "started").alias("cleared"),
            F.sum("readings").alias("readings"), F.max("peak_population").alias("peak_population"),
        )
        .select(*ALERT_SCHEMA.fieldNames())
    )
