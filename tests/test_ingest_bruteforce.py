"""The ingest plans against plain-Python decoders of the landed responses.

Each decoder below reads every landed response with ``json`` and applies the
load's rules row by row; the Spark plan must give the same bag of rows.
"""

import datetime as dt
import json
import os
import re
from collections import defaultdict

import duckdb
import pytest

from metropulse import jobs
from tests.compare import bag

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FOLDERS = ["sf0.001", "odd"]


def _landed(folder):
    rows = duckdb.connect().execute(
        f"SELECT response_id, feed, request_key, run_time, status, body FROM '{folder}/feed_responses.parquet'"
    ).fetchall()
    return rows


def _obj(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def _path(doc, keys):
    for k in keys:
        if not isinstance(doc, dict) or k not in doc:
            return None
        doc = doc[k]
    return doc if isinstance(doc, list) else None


def _ts(text, fmt, pattern):
    if not isinstance(text, str) or not re.fullmatch(pattern, text):
        return None
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def _int_ok(v):
    t = _text(v)
    return t is None or (bool(INT.match(t)) and -(2**31) <= int(t) < 2**31)


def _dec_ok(v):
    t = _text(v)
    return t is None or bool(DEC.match(t))


def _good_runs(rows, feed, record_path, record_ok):
    """Records of runs in which every response is good, with their run_time."""
    runs = defaultdict(list)
    for rid, f, key, run, status, body in rows:
        if f == feed:
            runs[run].append((status, body))
    out = []
    for run, responses in runs.items():
        records, bad = [], False
        for status, body in responses:
            doc = _obj(body)
            recs = _path(doc, record_path) if doc is not None else None
            if status != 200 or recs is None or not all(isinstance(r, dict) and record_ok(r) for r in recs):
                bad = True
                break
            records.extend(recs)
        if not bad:
            out.extend((run, r) for r in records)
    return out


@pytest.mark.parametrize("sf", FOLDERS)
def test_air_history(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)

    def ok(r):
        return _ts(r.get("MSRDATE"), "%Y%m%d%H%M", r"\d{12}") is not None

    fields = ["MSRADMCODE", "MSRSTENAME", "MAXINDEX", "GRADE", "POLLUTANT", "NITROGEN", "OZONE", "CARBON",
              "SULFUROUS", "PM10", "PM25"]
    want = []
    for run, r in _good_runs(_landed(folder), "air", ["ListAirQualityByDistrictService", "row"], ok):
        t = _ts(r["MSRDATE"], "%Y%m%d%H%M", r"\d{12}")
        vals = [_text(r.get(f)) for f in fields]
        want.append((t.date(), t.strftime("%H:%M:%S"), *[None if v == "" else v for v in vals], run))
    got = jobs.ingest_air_history(spark, folder).collect()
    assert bag(got) == bag(want)


@pytest.mark.parametrize("sf", FOLDERS)
def test_weather_obs(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)

    def ok(item):
        v = list(item.values())
        return (
            len(v) == 6
            and _ts(_text(v[0]), "%Y%m%d", r"\d{8}") is not None
            and _ts(_text(v[1]), "%H%M", r"\d{4}") is not None
            and _text(v[3]) is not None and _int_ok(v[3])
            and _text(v[4]) is not None and _int_ok(v[4])
            and _dec_ok(v[5])
        )

    best = {}
    for run, item in _good_runs(_landed(folder), "weather", ["response", "body", "items", "item"], ok):
        v = list(item.values())
        key = (
            _ts(_text(v[0]), "%Y%m%d", r"\d{8}").date(),
            _ts(_text(v[1]), "%H%M", r"\d{4}").strftime("%H:%M:%S"),
            _text(v[2]), int(_text(v[3])), int(_text(v[4])),
        )
        value = None if v[5] is None else float(_text(v[5]))
        rank = (run, float("-inf") if value is None else value)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, value, run)
    want = [(*k, value, run + dt.timedelta(hours=9)) for k, (_, value, run) in best.items()]
    got = jobs.ingest_weather_obs(spark, folder).collect()
    assert bag(got) == bag(want)


@pytest.mark.parametrize("sf", FOLDERS)
def test_population(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)

    def ok(r):
        return (
            _ts(r.get("PPLTN_TIME"), "%Y-%m-%d %H:%M", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}") is not None
            and _int_ok(r.get("AREA_PPLTN_MIN")) and _int_ok(r.get("AREA_PPLTN_MAX"))
            and _dec_ok(r.get("MALE_PPLTN_RATE")) and _dec_ok(r.get("FEMALE_PPLTN_RATE"))
        )

    first = {}
    for run, r in _good_runs(_landed(folder), "population", ["CityRtd.area_ppltn"], ok):
        def num(k, cast, r=r):
            return None if _text(r.get(k)) is None else cast(_text(r.get(k)))

        key = (
            _ts(r["PPLTN_TIME"], "%Y-%m-%d %H:%M", r".*"), _text(r.get("AREA_NM")), _text(r.get("AREA_CD")),
            _text(r.get("AREA_CONGEST_LVL")), _text(r.get("AREA_CONGEST_MSG")),
            num("AREA_PPLTN_MIN", int), num("AREA_PPLTN_MAX", int),
            num("MALE_PPLTN_RATE", float), num("FEMALE_PPLTN_RATE", float), _text(r.get("FCST_YN")),
        )
        first[key] = min(first.get(key, run), run)
    want = [(*k, run) for k, run in first.items()]
    got = jobs.ingest_population(spark, folder).collect()
    assert bag(got) == bag(want)
