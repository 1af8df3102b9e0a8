"""Made-up rows of the stored tables, by the columns that matter; all others are null."""

import datetime as dt

DAY = dt.date(2025, 5, 10)
LOADED = dt.datetime(2025, 5, 10, 12)


def event(title, start, end, guname="A", **more):
    return {"title": title, "guname": guname, "strtdate": f"{start} 00:00:00.0", "end_date": f"{end} 00:00:00.0", "place": "hall", "is_free": "무료", **more}


def reading(area, day, hour=10, **more):
    return {"area_name": area, "conn_time": dt.datetime.fromisoformat(f"{day} {hour:02d}:00"), "area_congest": "보통", "created_date": LOADED, **more}


def air(time, grade, guname="A", date=DAY):
    return {"msr_date": date, "msr_time": time, "msrstename": guname, "grade": grade, "created_date": LOADED}


def observation(category, value, loaded=0, time="10:00:00", nx=60, date=DAY):
    return {
        "base_date": date, "base_time": time, "category": category, "nx": nx, "ny": 120, "obsr_value": value,
        "created_date": LOADED + dt.timedelta(hours=loaded),
    }


def forecast(area, issued, target, level, people=10, flag="Y"):
    return {
        "area_name": area, "conn_time": issued, "fcst_yn": flag, "fcst_time": target, "fcst_congest_level": level,
        "min_predict_population": people, "max_predict_population": people, "created_date": LOADED,
    }
