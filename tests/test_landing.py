"""Decoding landed responses, on hand-made bodies.

Every body below is made up for the test: small envelopes in the feeds'
layouts, with the faults the loads must catch.
"""

import datetime as dt
import json

from metropulse.plans import ingest
from metropulse.schemas import LANDING_SCHEMA

RUN = dt.datetime(2025, 5, 1, 10, 0)
LATER = dt.datetime(2025, 5, 1, 11, 0)


def _raw(spark, rows):
    """rows: (response_id, feed, request_key, run_time, status, body)."""
    return spark.createDataFrame(
        [(rid, feed, key, run, run + dt.timedelta(seconds=30), status, body) for rid, feed, key, run, status, body in rows],
        LANDING_SCHEMA,
    )


def _crowd(area, ppltn_time, flag, forecasts=None, minimum="10", with_array=True):
    rec = {
        "AREA_NM": area, "AREA_CD": "P1", "AREA_CONGEST_LVL": "보통", "AREA_CONGEST_MSG": "msg",
        "AREA_PPLTN_MIN": minimum, "AREA_PPLTN_MAX": "20", "MALE_PPLTN_RATE": "50.1",
        "FEMALE_PPLTN_RATE": "49.9", "PPLTN_TIME": ppltn_time, "FCST_YN": flag,
    }
    if with_array:
        rec["FCST_PPLTN"] = forecasts or []
    return json.dumps({"CityRtd.area_ppltn": [rec]}, ensure_ascii=False)


def _fc(t, lo="1", hi="2"):
    return {"FCST_TIME": t, "FCST_CONGEST_LVL": "여유", "FCST_PPLTN_MIN": lo, "FCST_PPLTN_MAX": hi}


def _air(msrdate, pm10=""):
    row = {"MSRDATE": msrdate, "MSRADMCODE": "111", "MSRSTENAME": "가구", "MAXINDEX": "30", "GRADE": "보통",
           "POLLUTANT": "오존", "NITROGEN": "0.01", "OZONE": "0.02", "CARBON": "0.3", "SULFUROUS": "0.002",
           "PM10": pm10, "PM25": "5"}
    return json.dumps({"ListAirQualityByDistrictService": {"row": [row]}}, ensure_ascii=False)


def _weather(items):
    return json.dumps({"response": {"body": {"items": {"item": items}}}})


def test_quarantine_reasons_in_order(spark):
    raw = _raw(spark, [
        (1, "air", "1/25", RUN, 500, _air("202505010900")),
        (2, "air", "1/25", RUN, 200, "{not json"),
        (3, "air", "1/25", RUN, 200, "{}"),
        (4, "air", "1/25", RUN, 200, _air("2025-05-01")),
        (5, "air", "1/25", RUN, 200, _air("202505010900")),
        (6, "warnings", "108", RUN, 500, "{}"),
        (7, "warnings", "108", RUN, 200, "[1, 2"),
        (8, "population", "광장", RUN, 200, _crowd("광장", "2025-05-01 09:55", "Y", with_array=False)),
        (9, "population", "광장", RUN, 200, _crowd("광장", "2025-05-01 09:55", "N", minimum=" 10")),
        (10, "weather", "x", RUN, 200, _weather([{"baseDate": "20250501", "baseTime": "0900", "category": "T1H",
                                                  "nx": 60, "ny": 127}])),
    ])
    got = {r.response_id: r.reason for r in ingest.quarantine_bad_responses(raw).collect()}
    assert got == {1: "status", 2: "not_json", 3: "no_records", 4: "bad_record", 7: "not_json",
                   8: "bad_record", 9: "bad_record", 10: "bad_record"}


def test_air_run_with_a_bad_response_adds_nothing_and_blanks_become_null(spark):
    raw = _raw(spark, [
        (1, "air", "1/25", RUN, 200, _air("202505010900", pm10="")),
        (2, "air", "1/25", LATER, 200, _air("202505011000", pm10="12")),
        (3, "air", "1/25", LATER, 500, "{}"),
    ])
    rows = ingest.ingest_air_history(raw).collect()
    assert [(r.msr_date, r.msr_time, r.pm10, r.created_date) for r in rows] == [
        (dt.date(2025, 5, 1), "09:00:00", None, RUN)
    ]


def test_forecast_flags(spark):
    raw = _raw(spark, [
        (1, "population", "a", RUN, 200, _crowd("a", "2025-05-01 09:55", "Y", [_fc("2025-05-01 11:00")])),
        (2, "population", "b", RUN, 200, _crowd("b", "2025-05-01 09:55", "Y", [])),
        (3, "population", "c", RUN, 200, _crowd("c", "2025-05-01 09:55", "N", [_fc("2025-05-01 11:00")])),
        (4, "population", "d", RUN, 200, _crowd("d", "2025-05-01 09:55", "Y", with_array=False)),
        (5, "population", "a", LATER, 200, _crowd("a", "2025-05-01 09:55", "Y", [_fc("2025-05-01 11:00")])),
    ])
    rows = ingest.ingest_population_forecast(raw).collect()
    got = sorted((r.area_name, r.fcst_yn, r.fcst_time, r.min_predict_population, r.created_date) for r in rows)
    assert got == [
        ("a", "Y", dt.datetime(2025, 5, 1, 11, 0), 1, RUN),
        ("c", "N", None, None, RUN),
    ]
    # The crowd table ignores the forecasts, so response 4 is good there; the
    # repeat of area a keeps its first load time.
    crowd = sorted((r.area_name, r.created_date) for r in ingest.ingest_population(raw).collect())
    assert crowd == [("a", RUN), ("b", RUN), ("c", RUN), ("d", RUN)]


def test_weather_items_are_read_by_position_and_latest_run_wins(spark):
    def item(value, run_order=("baseDate", "baseTime", "category", "nx", "ny", "obsrValue")):
        values = {"baseDate": "20250501", "baseTime": "0900", "category": "T1H", "nx": 60, "ny": 127,
                  "obsrValue": value}
        return {k: values[k] for k in run_order}

    renamed = {"d": "20250501", "t": "0900", "c": "REH", "x": 60, "y": 127, "v": "55"}
    raw = _raw(spark, [
        (1, "weather", "k", RUN, 200, _weather([item("12.5"), renamed])),
        (2, "weather", "k", LATER, 200, _weather([item("13.0")])),
    ])
    rows = sorted((r.category, r.obsr_value, r.created_date) for r in ingest.ingest_weather_obs(raw).collect())
    assert rows == [("REH", 55.0, RUN + dt.timedelta(hours=9)), ("T1H", 13.0, LATER + dt.timedelta(hours=9))]


def test_warnings_take_the_requested_stations_district(spark):
    stations = spark.createDataFrame([(133, "가구"), (108, "나구")], "stn_id int, guname string")
    bulletin = {"stnId": "108", "title": "특보", "tmFc": 202505010600, "tmSeq": 1}
    raw = _raw(spark, [
        (1, "warnings", "133", RUN, 200, _weather([bulletin])),
        (2, "warnings", "133", LATER, 200, json.dumps({"response": {}})),
    ])
    rows = ingest.ingest_weather_warnings(raw, stations).collect()
    assert [(r.stnid, r.guname, r.tmfc, r.created_date) for r in rows] == [("108", "가구", "202505010600", RUN)]


def test_require_ok_stops_on_a_failed_response(spark):
    import pytest

    from metropulse.sources.decode import require_ok

    good = _raw(spark, [(1, "air", "1/25", RUN, 200, _air("202505010900"))])
    assert len(ingest.ingest_air_history(require_ok(good)).collect()) == 1
    bad = _raw(spark, [(1, "air", "1/25", RUN, 200, _air("202505010900")), (2, "air", "1/25", RUN, 500, "{}")])
    with pytest.raises(Exception, match="returned status 500"):
        ingest.ingest_air_history(require_ok(bad)).collect()
