"""Physical plan shape of the reports: no product joins, no Python, top-1 limited before the shuffle."""

import contextlib
import io

import pytest

from metropulse import jobs

REPORTS = [
    "district_weather", "events_with_air", "events_with_air_and_weather", "event_population",
    "forecast_air", "event_outlook", "area_overview", "event_peak_crowd", "warnings_during_events",
    "crowd_weather_hourly", "district_day_conditions", "forecast_vs_actual", "district_hourly_crowd",
    "feed_latency_per_run", "crowd_level_changes", "air_grade_hours", "weather_cell_gaps", "district_air_trend",
    "event_crowd_forecast_peak", "area_weekday_profile", "warning_air_overlap", "event_weather_exposure",
    "crowd_level_model",
]
TOP_ONE = ["latest_air_per_day", "latest_obs_version", "current_crowd_per_area", "latest_warning_per_district"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_no_product_join_and_no_python(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


@pytest.mark.parametrize("name", TOP_ONE)
def test_top_one_is_limited_before_the_shuffle(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert text.count("WindowGroupLimit") >= 2


def test_district_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.events_with_air(spark, sf0001))
    assert "PushedFilters: [IsNotNull(guname), EqualTo(guname," in text
    assert "PushedFilters: [IsNotNull(msrstename), EqualTo(msrstename," in text


def test_weather_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.district_weather(spark, sf0001))
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema") and "category" in line]
    assert scan and "obsr_value" in scan[0] and "created_date" not in scan[0]
