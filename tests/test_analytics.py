"""Analytics without a fixed answer: held-out accuracy and sketch error against exact values."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

from metropulse import jobs

SPLIT = pd.Timestamp(dt.datetime(2025, 6, 16))


def _baseline_accuracy(folder: str) -> float:
    """Per (area, hour) most frequent training level; unseen pairs get the city's most frequent level."""
    con = duckdb.connect()
    pop = con.execute(
        f"""SELECT DISTINCT conn_time, area_name, area_code, area_congest, area_congest_msg, area_population_min,
                   area_population_max, male_rate, female_rate, fcst_yn
            FROM '{folder}/population.parquet'"""
    ).df()
    pop["hour"] = pop["conn_time"].dt.hour
    train = pop[(pop["conn_time"] < SPLIT) & pop["area_congest"].notna()]
    test = pop[pop["conn_time"] >= SPLIT][["area_name", "conn_time", "area_congest", "hour"]].drop_duplicates()
    counts = train.groupby(["area_name", "hour", "area_congest"]).size().reset_index(name="n")
    counts = counts.sort_values(["area_name", "hour", "n", "area_congest"], ascending=[True, True, False, True])
    mode = counts.drop_duplicates(["area_name", "hour"]).set_index(["area_name", "hour"])["area_congest"]
    overall = train.groupby("area_congest").size().reset_index(name="n").sort_values(
        ["n", "area_congest"], ascending=[False, True]
    )["area_congest"].iloc[0]
    keys = list(zip(test["area_name"], test["hour"]))
    predicted = np.array([mode.get(k, overall) for k in keys], dtype=object)
    return float(np.mean(predicted == test["area_congest"].to_numpy(dtype=object)))


def test_crowd_level_model_beats_the_baseline_on_held_out_rows(spark, sf001):
    out = jobs.crowd_level_model(spark, sf001).toPandas()
    assert out.columns.tolist() == ["area_name", "conn_time", "area_congest", "predicted"]
    assert set(out["predicted"]) <= {"여유", "보통", "약간 붐빔", "붐빔"}
    assert not out.duplicated(["area_name", "conn_time", "area_congest"]).any()
    accuracy = float((out["predicted"] == out["area_congest"]).mean())
    assert accuracy >= _baseline_accuracy(sf001) - 0.01


def test_distinct_area_estimate_is_close_to_exact(spark, sf001):
    got = jobs.approx_distinct_areas_per_district_day(spark, sf001).toPandas()
    exact = duckdb.connect().execute(
        f"""SELECT d.guname, CAST(p.conn_time AS DATE) AS day, COUNT(*) AS readings,
                   COUNT(DISTINCT p.area_name) AS areas
            FROM '{sf001}/population.parquet' p JOIN '{sf001}/area_district.parquet' d USING (area_name)
            GROUP BY ALL"""
    ).df()
    merged = got.merge(exact, left_on=["guname", "day"], right_on=["guname", pd.to_datetime(exact["day"]).dt.date])
    assert len(merged) == len(exact) == len(got)
    assert (merged["readings_x"] == merged["readings_y"]).all()
    assert (abs(merged["areas_estimate"] - merged["areas"]) <= 0.02 * merged["areas"] + 0.5).all()


def test_crowd_percentiles_are_close_to_exact_ranks(spark, sf001):
    got = jobs.approx_crowd_percentiles(spark, sf001).toPandas().set_index("guname")
    rows = duckdb.connect().execute(
        f"""SELECT d.guname, p.area_population_max AS v
            FROM '{sf001}/population.parquet' p JOIN '{sf001}/area_district.parquet' d USING (area_name)
            WHERE p.area_population_max IS NOT NULL"""
    ).df()
    for guname, group in rows.groupby("guname"):
        values = np.sort(group["v"].to_numpy())
        n = len(values)
        assert got.loc[guname, "readings"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            # Equal values share a range of ranks; q must fall in it, within the error.
            below = np.searchsorted(values, got.loc[guname, col], side="left") / n
            upto = np.searchsorted(values, got.loc[guname, col], side="right") / n
            assert below - 0.01 - 1.0 / n <= q <= upto + 0.01 + 1.0 / n, (guname, col)
