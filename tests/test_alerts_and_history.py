"""Crowd alerts, the live board, event uplift, listing history and table rebuilds on small made-up rows."""

import collections
import datetime as dt
import itertools
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from metropulse.plans import events as event_plans
from metropulse.plans.crowd import CROWDED
from metropulse.plans.events import event_crowd_uplift, event_listing_history
from metropulse.plans.live_board import event_live_board
from metropulse.plans.loading import LoadedTables, targets
from metropulse.schemas import EVENT_FIELDS, LANDING_SCHEMA, POPULATION_SCHEMA, TABLE_SCHEMAS
from metropulse.sinks.catalog import profile_table, rebuild_tables
from metropulse.streaming.jobs import append_new_readings
from metropulse.streaming.reports import CrowdAlertStream
from tests.rows import air, event, forecast, observation, reading

START = dt.datetime(2025, 5, 10, 22)


def expected_alerts(rows):
    """Alerts by walking through each area's deciding readings."""
    best = {}
    for row in rows:
        key = row["area_name"], row["conn_time"]
        people = row["area_population_max"]
        rank = (row["created_date"], [-ord(c) for c in row["area_congest"]], people is not None, people or 0)
        if key not in best or rank > best[key][0]:
            best[key] = rank, row
    alerts = []
    for area, group in itertools.groupby(sorted(best), key=lambda key: key[0]):
        series = None
        for key in group:
            row = best[key][1]
            if row["area_congest"] == CROWDED:
                if series is None:
                    series = [area, row["conn_time"], None, 0, None]
                    alerts.append(series)
                series[3] += 1
                series[4] = max((n for n in (series[4], row["area_population_max"]) if n is not None), default=None)
            elif series is not None:
                series[2], series = row["conn_time"], None
    return sorted(map(tuple, alerts))


def crowd_history(seed):
    """Readings of three areas over four days, with corrections and repeats, in random order."""
    rng = random.Random(seed)
    rows = []
    for _ in range(160):
        row = {
            "area_name": rng.choice(["square", "park", "market"]), "conn_time": START + dt.timedelta(hours=rng.randrange(80)),
            "area_congest": rng.choice([CROWDED, CROWDED, CROWDED, "보통"]), "created_date": START + dt.timedelta(hours=rng.randrange(3)),
            "area_population_max": rng.choice([None, 5, 70, 900]),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_alerts_do_not_depend_on_order_split_or_replay(spark, seed):
    rows = crowd_history(seed)
    root = tempfile.mkdtemp(prefix="alerts-")
    done = []
    for first in range(0, len(rows), 45):
        part = rows[first:first + 45]
        done += part
        batch = spark.createDataFrame([tuple(row.get(c) for c in POPULATION_SCHEMA.fieldNames()) for row in part], POPULATION_SCHEMA)
        stream = CrowdAlertStream(spark, root)  # as after a restart
        stream.process(batch)
        if first == 45:
            stream.process(batch)  # a replayed micro-batch
        assert sorted(map(tuple, stream.read().collect()), key=str) == sorted(expected_alerts(done), key=str)


def test_new_readings_are_passed_on_once_and_then_forgotten(spark):
    source, output, progress = (tempfile.mkdtemp(prefix=f"new-{name}-") for name in ("source", "output", "progress"))
    rng, copies = random.Random(8), []
    for day in range(12):
        loaded = START + dt.timedelta(days=day)
        fresh = [(START - dt.timedelta(hours=day), f"area {n}", None, "보통", "", None, n, None, 1.0, "N") for n in range(20)]
        again = [copy[:-1] for copy in rng.sample(copies, min(len(copies), 15))]
        rows = [row + (loaded + dt.timedelta(minutes=n),) for n, row in enumerate(fresh + again + fresh[:2])]
        copies += rows
        spark.createDataFrame(rows, POPULATION_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(POPULATION_SCHEMA).parquet(source)
        append_new_readings(stream, output, progress, hours=48)  # every day resumes from the saved progress
    passed = collections.defaultdict(list)
    for row in spark.read.schema(POPULATION_SCHEMA).parquet(output).collect():
        passed[tuple(row)[:-1]].append(row.created_date)
        assert tuple(row) in copies
    loads = collections.defaultdict(list)
    for copy in copies:
        loads[copy[:-1]].append(copy[-1])
    assert passed.keys() == loads.keys()
    limit = dt.timedelta(hours=48)
    for reading_, times in passed.items():
        times.sort()
        assert all(later - earlier > limit for earlier, later in zip(times, times[1:]))
        if max(loads[reading_]) - min(loads[reading_]) <= limit:
            assert len(times) == 1
    assert any(len(times) > 1 for times in passed.values())  # so readings are forgotten


def test_live_board_ignores_what_came_later(table):
    now = dt.datetime(2025, 5, 10, 14)
    later = {"created_date": now + dt.timedelta(hours=1)}
    events = table("cultural_events", event("fair", "2025-05-09", "2025-05-11"), event("fair", "2025-05-09", "2025-05-11"),
                   event("NONE", "2025-05-09", "2025-05-11"), event("over", "2025-05-01", "2025-05-02"),
                   event("far", "2025-05-09", "2025-05-11", "B"))
    areas = table("area_district", {"area_name": "square", "guname": "A"}, {"area_name": "park", "guname": "A"})
    crowd = table("population", reading("square", "2025-05-10", 10), reading("square", "2025-05-10", 13, **later),
                  reading("square", "2025-05-10", 15, area_congest=CROWDED))
    hour = dt.timedelta(hours=1)
    fc = table("population_forecast", forecast("square", now - hour, now + hour, "보통"), forecast("square", now - hour, now + hour, CROWDED),
               forecast("park", now - hour, now, "보통"), forecast("square", now + hour, now + 3 * hour, CROWDED))
    readings = table("air_readings", air("12:00:00", "좋음"), air("16:00:00", "나쁨"))
    obs = table("weather_obs", observation("T1H", 20.0), observation("RN1", 0.5), observation("RN1", 3.0, time="11:00:00"),
                observation("T1H", 25.0, loaded=9), observation("T1H", 9.0, time="15:00:00"))
    grid = areas.sparkSession.createDataFrame([("A", 60, 120)], "region string, nx int, ny int")
    warnings = table("weather_warnings", {"guname": "A", "stnid": "1", "title": "wind", "tmfc": "202505101300", "created_date": now},
                     {"guname": "A", "stnid": "1", "title": "rain", "tmfc": "202505101500", "created_date": now})
    got = {(r.title, r.area_name): tuple(r)[6:] for r in event_live_board(
        events, areas, crowd, fc, readings, obs, grid, warnings, now).collect()}
    district = (dt.datetime(2025, 5, 10, 12), "좋음", dt.datetime(2025, 5, 10, 10), 20.0, 0.5, "wind")
    assert got == {
        ("fair", "square"): (dt.datetime(2025, 5, 10, 10), "보통", now + hour, "보통", *district),
        ("fair", "park"): (None, None, None, None, *district),
        ("far", None): (None,) * 10,
    }


def test_uplift_equals_comparing_every_reading(spark, table):
    rng = random.Random(5)
    spans = [("fair", "2025-05-08", "2025-05-12"), ("show", "2025-05-11", "2025-05-25"), ("one day", "2025-05-12", "2025-05-12")]
    rows = [
        reading(area, f"2025-05-{rng.randint(5, 26):02d}", rng.choice([10, 11]), area_population_max=rng.choice([None, 0, 10, 300]))
        for area in ("square", "park") for _ in range(70)
    ]
    rows = [dict(t) for t in {tuple(sorted(r.items())) for r in rows}]
    usual = collections.defaultdict(dict)
    slot = lambda r: (r["area_name"], r["conn_time"].weekday(), r["conn_time"].hour)
    known = [r for r in rows if r["area_population_max"] is not None]
    for title, start, end in spans:
        own = [r for r in known if f"{start} 00:00:00.0" <= str(r["conn_time"].date()) <= f"{end} 00:00:00.0"]
        compared = []
        for r in own:
            others = [o["area_population_max"] for o in known if slot(o) == slot(r) and o not in own]
            if others:
                compared.append((r["area_population_max"], sum(others) / len(others)))
        if compared:
            mean, base = (sum(c) / len(compared) for c in zip(*compared))
            usual[title] = (len(compared), mean, base, mean / base if base else None)
    events = table("cultural_events", *[event(*span) for span in spans + spans[:1]])
    areas = table("area_district", {"area_name": "square", "guname": "A"}, {"area_name": "park", "guname": "A"})
    repeated = rows + [r | {"created_date": dt.datetime(2025, 6, 1)} for r in rows[:40]]
    got = {r.title: tuple(r)[4:] for r in event_crowd_uplift(events, table("population", *repeated), areas).collect()}
    assert got.keys() == usual.keys() and len(got) == 2
    for title, values in usual.items():
        assert got[title] == pytest.approx(values, rel=1e-9)


def test_uplift_is_dealt_over_more_tasks_with_more_areas(table, monkeypatch, capsys):
    monkeypatch.setattr(event_plans, "SUMS_PER_TASK", event_plans.HOURS_PER_WEEK)
    undated = {"title": "undated", "guname": "A", "strtdate": "2025-05-1", "end_date": "2025-05-2"}
    events = table("cultural_events", event("fair", "2025-05-09", "2025-05-12"), undated)
    for count in (3, 9):
        names = [f"square {i}" for i in range(count)]
        areas = table("area_district", *[{"area_name": name, "guname": "A"} for name in names])
        rows = [reading(name, day, area_population_max=p) for name in names for day, p in (("2025-05-10", 30), ("2025-05-03", 20))]
        uplift = event_crowd_uplift(events, table("population", *rows), areas)
        uplift.explain()
        assert f"{2 * count + 1}), REPARTITION_BY_NUM" in capsys.readouterr().out
        # As text, '2025-05-10' lies between '2025-05-1' and '2025-05-2', but '2025-05-03' does not.
        assert sorted((r.title, r.readings, r.mean_crowd, r.usual_crowd, r.uplift) for r in uplift.collect()) == [
            ("fair", count, 30.0, 20.0, 1.5), ("undated", count, 30.0, 20.0, 1.5),
        ]


def landed_events(runs):
    """Landed event responses; a run is (day, bodies), each body a list of listings or text."""
    rows = []
    for day, bodies in runs:
        time = dt.datetime(2025, 5, day, 2)
        for body in bodies:
            if not isinstance(body, str):
                dates = {"STRTDATE": "2025-05-01 00:00:00.0", "END_DATE": "2025-05-02 00:00:00.0"}
                body = json.dumps({"culturalEventInfo": {"row": [dates | listing for listing in body]}})
            rows.append((len(rows) + 100 * day, "events", "1/1000", time, time, 200, body))
    return rows


def test_listing_history_in_any_order(spark):
    a, b = {"TITLE": "fair", "PLACE": "hall"}, {"TITLE": "fair", "PLACE": "hall "}
    runs = [(1, [[a, a], [a]]), (2, [[a, b]]), (3, [[b], "busy"]), (4, [[b]])]  # run 3 is void
    want = {("hall", 1, 2, 2, False), ("hall ", 2, 4, 2, True)}
    target = [t for t in targets() if t.name == "event_listings"]

    def history(parts):
        tables = LoadedTables(spark, tempfile.mkdtemp(prefix="listings-"), target)
        for part in parts:
            tables.load(spark.createDataFrame(landed_events(part), LANDING_SCHEMA))
        rows = event_listing_history(tables.read("event_listings"))
        assert rows.columns == [*EVENT_FIELDS, "first_run", "last_run", "runs", "listed"]
        return {(r.place, r.first_run.day, r.last_run.day, r.runs, r.listed) for r in rows.collect()}

    assert history([runs]) == want
    assert history([runs[2:], runs[:2], runs[1:3]]) == want
    assert history([runs + [(5, [[]])]]) == {(*row[:4], False) for row in want}


def test_rebuild_leaves_no_trace_of_older_tables(spark):
    folder = tempfile.mkdtemp(prefix="rebuilt-")
    schema = TABLE_SCHEMAS["weather_warnings"]
    old = spark.createDataFrame([("leftover", 1)], "title string, n int")
    rebuild_tables(spark, "rebuild_test", folder, {"weather_warnings": (old.schema, old), "other": (old.schema, old)})
    failing = old.select(*[F.raise_error(F.lit("made to fail")).alias(name) for name in schema.fieldNames()])
    with pytest.raises(Exception, match="made to fail"):
        rebuild_tables(spark, "rebuild_test", folder, {"other": (old.schema, old.limit(0)), "weather_warnings": (schema, failing)})
    assert [tuple(r) for r in spark.table("rebuild_test.weather_warnings").collect()] == [("leftover", 1)]
    for rows in ([("1", None, "", "202505010000", START)], []):
        rebuild_tables(spark, "rebuild_test", folder, {"weather_warnings": (schema, spark.createDataFrame(rows, schema))})
        profile = [tuple(r)[1:] for r in profile_table(spark, "rebuild_test", "weather_warnings").collect()]
        filled = [1, 0, 1, 1, 1] if rows else [0] * 5
        types = ["string"] * 4 + ["timestamp_ntz"]
        assert profile == [(i + 1, name, types[i], len(rows), filled[i]) for i, name in enumerate(schema.fieldNames())]
    assert spark.table("rebuild_test.other").count() == 1
