"""Learning an area's crowd level from its history.

A frequency model. For each area the level seen most often in training wins;
among equally frequent levels, the one seen most often at the same hour of
day, then the smallest text. Areas without training rows get the city's most
frequent level. On held-out later readings the area's overall frequency
predicts better than the hour's alone, whose counts are thin; the hour still
settles ties.

Training is grouped counts, so it scales with the number of (area, hour,
level) groups rather than rows; predicting is a lookup join on (area, hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.operators.ranking import greatest, latest_per_key, smallest
from metropulse.plans.crowd import distinct_population

DEFAULT_SPLIT = dt.datetime(2025, 6, 16, 0, 0, 0)


def fit_level_model(train: DataFrame) -> dict:
    """Predicted level per (area, hour of day), and the city-wide fallback level."""
    by_hour = train.groupBy("area_name", "hour", "area_congest").agg(F.count(F.lit(1)).alias("n_hour"))
    by_area = by_hour.groupBy("area_name", "area_congest").agg(F.sum("n_hour").alias("n_area"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    candidates = by_area.select("*", hours).join(by_hour, ["area_name", "hour", "area_congest"], "left")
    area_hour = latest_per_key(
        candidates.fillna(0, ["n_hour"]),
        ["area_name", "hour"],
        [greatest("n_area"), greatest("n_hour"), smallest("area_congest")],
    ).select("area_name", "hour", F.col("area_congest").alias("level"))
    # The city's most frequent level (ties: smallest text), one value read with a small aggregate.
    top = by_area.groupBy("area_congest").agg(F.sum("n_area").alias("n")).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "area_congest")).alias("m")
    ).first()["m"]
    overall = top["area_congest"] if top is not None else None
    return {"area_hour": area_hour, "overall": overall}


def predict_level(model: dict, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with ``area_name`` and ``hour``."""
    ah = model["area_hour"].withColumnRenamed("level", "l1")
    out = rows.join(ah, ["area_name", "hour"], "left")
    return out.withColumn("predicted", F.coalesce("l1", F.lit(model["overall"]).cast("string"))).drop("l1")


def crowd_level_model(pop: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Train on readings before ``split``; predict the level of the readings from then on.

    The district is not a feature: each area has exactly one, so it adds
    nothing once the area is known.
    """
    rows = distinct_population(pop).withColumn("hour", F.hour("conn_time"))
    t = F.lit(split).cast("timestamp_ntz")
    train = rows.where((F.col("conn_time") < t) & F.col("area_congest").isNotNull())
    test = rows.where(F.col("conn_time") >= t).select("area_name", "conn_time", "area_congest", "hour").distinct()
    model = fit_level_model(train)
    return predict_level(model, test).select("area_name", "conn_time", "area_congest", "predicted")
