"""Reports on small made-up rows, with results worked out by hand."""

import datetime as dt

from metropulse.plans.events import event_population, events_with_air_and_weather
from metropulse.plans.outlook import event_crowd_forecast_peak
from metropulse.plans.weather import latest_city_weather
from tests.rows import DAY, air, event, forecast, observation, reading

def test_event_population_counts_days_after_the_first(table):
    areas = table("area_district", {"area_name": "square", "guname": "A"}, {"area_name": "park", "guname": "B"})
    events = table(
        "cultural_events", event("fair", "2025-05-09", "2025-05-11"), event("one day", "2025-05-10", "2025-05-10"),
        event("ten years", "2020-01-01", "2030-01-01"), event("elsewhere", "2025-05-01", "2025-05-31", "C"),
        {"title": "undated", "guname": "A", "strtdate": "2025-05-1", "end_date": "2025-05-2"}, event("no district", "2025-05-01", "2025-05-31", None),
    )
    crowd = table(
        "population", reading("square", "2025-05-09"), reading("square", "2025-05-10"), reading("square", "2025-05-10"),
        reading("square", "2025-05-12"), reading("park", "2025-05-10"), reading("unknown", "2025-05-10"),
    )
    got = sorted((r.title, r.area_name) for r in event_population(crowd, areas, events).collect())
    # As text, '2025-05-10' lies between '2025-05-1' and '2025-05-2', as does '2025-05-12'.
    assert got == [("fair", "square")] * 2 + [("ten years", "square")] * 4 + [("undated", "square")] * 3
    got = sorted(r.title for r in event_population(crowd, areas, events, include_start_day=True).collect())
    assert got == ["fair"] * 3 + ["one day"] * 2 + ["ten years"] * 4 + ["undated"] * 3


def test_a_reading_looks_up_all_events_of_its_day_at_once(table, capsys):
    areas = table("area_district", {"area_name": "square", "guname": "A"})
    listed = [event(f"fair {i}", "2025-05-10", "2025-05-11") for i in range(5)]
    crowd = table("population", reading("square", "2025-05-10"), reading("square", "2025-05-11"), reading("square", "2025-05-11"))
    pairs = event_population(crowd, areas, table("cultural_events", *listed, listed[0]), include_start_day=True)
    assert sorted(r.title for r in pairs.collect()) == sorted([f"fair {i}" for i in range(5)] * 3 + ["fair 0"] * 3)
    pairs.explain()
    assert "Generate inline" in capsys.readouterr().out  # not a join row by row


def test_latest_city_weather_ranks_each_code_on_its_own(table):
    obs = table(
        "weather_obs", observation("T1H", 20.0, loaded=1), observation("T1H", 25.0, time="11:00:00"),
        observation("REH", 40.0, time="09:00:00", nx=61), observation("REH", 50.0, time="09:00:00"),
        observation("REH", None, time="09:00:00"), observation("PTY", 1.0, loaded=5, time="23:00:00"),
    )
    row = latest_city_weather(obs).collect()
    assert [tuple(r) for r in row] == [(DAY, "10:00:00", 20.0, None, 50.0)]
    assert [tuple(r) for r in latest_city_weather(obs.limit(0)).collect()] == [(None,) * 5]


def test_weather_joins_only_the_reading_of_its_moment(table):
    events = table("cultural_events", event("fair", "2025-05-09", "2025-05-11"), event("other", "2025-05-09", "2025-05-11", "B"))
    readings = table("air_readings", air("10:00:00", "좋음"), air("09:00:00", "나쁨"), air("11:00:00", "보통", date=dt.date(2025, 5, 9)))
    obs = table("weather_obs", observation("T1H", 20.0), observation("RN1", 0.5))
    rows = events_with_air_and_weather(events, readings, obs, "A").collect()
    assert sorted((r.title, r.grade, r.t1h, r.rn1, r.reh, r.latest_time) for r in rows if r.t1h is not None) == [
        ("fair", "좋음", 20.0, 0.5, None, "10:00:00")
    ]
    assert [(r.title, r.grade, r.latest_date) for r in rows if r.t1h is None] == [("fair", "보통", None)]


def test_forecast_peak_uses_the_latest_issue_even_if_it_forecasts_nothing(table):
    as_of = dt.datetime(2025, 5, 10, 9)
    events = table("cultural_events", event("fair", "2025-05-09", "2025-05-11"))
    areas = table("area_district", {"area_name": "square", "guname": "A"}, {"area_name": "park", "guname": "A"})
    forecasts = table(
        "population_forecast", forecast("square", as_of, None, None, None, "N"),
        forecast("square", as_of - dt.timedelta(hours=1), as_of, "붐빔", 900), forecast("park", as_of, as_of, "보통", 20),
    )
    row, = event_crowd_forecast_peak(events, forecasts, areas, as_of).collect()
    assert (row.areas, row.peak_population, row.peak_area) == (1, 20, "park")
