"""Cultural events: the active filter, events with air and weather, events with crowds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropulse.functions.timefmt import COMPACT_MINUTE, FRACTION, day_text, parse_wall_clock
from metropulse.operators.aggregates import distinct_keep_first
from metropulse.operators.joins import broadcast_if_small
from metropulse.operators.ranking import greatest, latest_per_key, smallest
from metropulse.plans.air import latest_air_per_day
from metropulse.plans.weather import city_weather_snapshot
from metropulse.schemas import AIR_VALUES, EVENT_COLUMNS, EVENT_FIELDS, POPULATION_COLUMNS, WARNING_COLUMNS

DEFAULT_DISTRICT = "가람구"
DEFAULT_AS_OF = dt.datetime(2025, 5, 15, 2, 0, 0)
SENTINEL_TITLE = "NONE"  # the feed's placeholder title
HOURS_PER_WEEK = 7 * 24
SUMS_PER_TASK = 500_000  # of an event in an area at an hour of the week; about 200 bytes each


def _ts_literal(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def active_events(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, through_end_day: bool = False) -> DataFrame:
    """Events running at ``as_of``: started before it and not yet ended.

    With ``through_end_day`` an event ending at midnight stays in for all of
    its last day. Rows whose dates do not parse are left out.
    """
    start = parse_wall_clock("strtdate", FRACTION)
    end = parse_wall_clock("end_date", FRACTION)
    t = _ts_literal(as_of)
    if through_end_day:
        keep = (start < t) & (t < F.timestamp_add("DAY", F.lit(1), end))
    else:
        keep = (start < t) & (end >= t)
    return events.where(keep).select(*EVENT_COLUMNS)


def events_with_air(events: DataFrame, air: DataFrame, district: str = DEFAULT_DISTRICT) -> DataFrame:
    """A district's events, each paired with every stored day of its air quality."""
    ev = broadcast_if_small(events.where(F.col("guname") == F.lit(district)).select(*EVENT_COLUMNS))
    daily = latest_air_per_day(air).where(F.col("msrstename") == F.lit(district))
    pairs = ev.join(daily, ev["guname"] == daily["msrstename"])
    return pairs.select(
        *[ev[c] for c in EVENT_COLUMNS], "msr_date", "msr_time", *[daily[c] for c in AIR_VALUES]
    )


def events_with_air_and_weather(
    events: DataFrame,
    air: DataFrame,
    obs: DataFrame,
    district: str = DEFAULT_DISTRICT,
    grid: DataFrame | None = None,
) -> DataFrame:
    """Events with each day of air, plus the latest weather where its time equals the reading's.

    The snapshot is city-wide by default. Given ``grid``, it comes from the
    district's own cell only.
    """
    if grid is not None:
        cell = broadcast_if_small(grid.where(F.col("region") == F.lit(district)).select("nx", "ny"))
        obs = obs.join(cell, ["nx", "ny"], "left_semi")
    snap = F.broadcast(city_weather_snapshot(obs))  # exactly one row
    ev = broadcast_if_small(events.where(F.col("guname") == F.lit(district)).select(*EVENT_COLUMNS))
    daily = latest_air_per_day(air).where(F.col("msrstename") == F.lit(district))
    pairs = ev.join(daily, ev["guname"] == daily["msrstename"])
    out = pairs.join(
        snap, (pairs["msr_date"] == snap["latest_date"]) & (pairs["msr_time"] == snap["latest_time"]), "left"
    )
    return out.select(
        "latest_date", "latest_time", *[ev[c] for c in EVENT_COLUMNS], "t1h", "rn1", "reh",
        *[daily[c] for c in AIR_VALUES],
    )


def _day_condition(day: Column, start: Column, end: Column, include_start_day: bool) -> Column:
    if include_start_day:
        return (F.substring(start, 1, 10) <= day) & (day <= F.substring(end, 1, 10))
    return (start <= day) & (day <= end)


def join_event_days(
    crowd: DataFrame,
    events: DataFrame,
    covered: tuple[dt.date | None, dt.date | None],
    include_start_day: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Pairs of crowd rows and events of the same district on the event's days.

    ``crowd`` needs ``guname`` and ``day`` (``yyyy-MM-dd`` text); ``events``
    needs ``guname``, ``strtdate`` and ``end_date``. By default the rule is the
    text comparison ``strtdate <= day <= end_date``, which for stored
    timestamps excludes the start day; ``include_start_day`` compares the
    first ten characters instead.

    Events whose span parses are clipped to the ``covered`` days, the first and the last
    that crowd rows may have, and listed per (district, day). Each reading finds the list of its
    own day by one lookup and is repeated for each event in it. Events with unparseable dates are
    joined on the district with the text condition as a residual. Both paths re-apply the exact text rule;
    the two returned pair sets are disjoint and together are all pairs.
    """
    lo = parse_wall_clock(F.substring("strtdate", 1, 10), "yyyy-MM-dd").cast("date")
    hi = parse_wall_clock(F.substring("end_date", 1, 10), "yyyy-MM-dd").cast("date")
    ev = events.withColumn("__lo", lo).withColumn("__hi", hi)
    expandable = F.col("__lo").isNotNull() & F.col("__hi").isNotNull()
    first, last = covered
    clipped = ev.where(expandable).withColumns({
        "__lo": F.greatest("__lo", F.lit(first).cast("date")), "__hi": F.least("__hi", F.lit(last).cast("date")),
    })
    by_day = (
        clipped.where(F.col("__lo") <= F.col("__hi"))
        .withColumn("__day", F.explode(F.sequence("__lo", "__hi")))
        .withColumn("day", day_text("__day"))
        .drop("__lo", "__hi", "__day")
    )
    by_day = by_day.where(_day_condition(F.col("day"), F.col("strtdate"), F.col("end_date"), include_start_day))
    rest = ev.where(~expandable).drop("__lo", "__hi")
    c = crowd.alias("c")
    values = [name for name in events.columns if name != "guname"]
    lists = by_day.groupBy("guname", "day").agg(F.collect_list(F.struct(*values)).alias("__events"))
    day_pairs = crowd.join(broadcast_if_small(lists), ["guname", "day"]).select(*crowd.columns, F.inline("__events"))
    r = broadcast_if_small(rest.alias("e"))
    rest_pairs = c.join(
        r,
        (F.col("c.guname") == F.col("e.guname"))
        & _day_condition(F.col("c.day"), F.col("e.strtdate"), F.col("e.end_date"), include_start_day),
    ).drop(F.col("e.guname"))
    return day_pairs, rest_pairs


def _crowd_days(pop: DataFrame, areas: DataFrame) -> DataFrame:
    dim = broadcast_if_small(areas.select("area_name", "guname"))
    return pop.join(dim, "area_name").withColumn("day", day_text("conn_time"))


def _covered_days(pop: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The days of the first and the last reading."""
    return tuple(pop.agg(F.min("conn_time").cast("date"), F.max("conn_time").cast("date")).first())


EVENT_POPULATION_COLUMNS = [
    "title", "guname", "place", "strtdate", "end_date", "area_congest", "area_congest_msg", "is_free", "area_name",
]


def event_population(
    pop: DataFrame, areas: DataFrame, events: DataFrame, include_start_day: bool = False
) -> DataFrame:
    """Events with the crowd readings taken in their district on the days they ran."""
    crowd = _crowd_days(pop, areas).select("guname", "day", "area_congest", "area_congest_msg", "area_name")
    ev = events.select("guname", "title", "place", "strtdate", "end_date", "is_free")
    day_pairs, rest_pairs = join_event_days(crowd, ev, _covered_days(pop), include_start_day)
    cols = [F.col(c) for c in EVENT_POPULATION_COLUMNS]
    return day_pairs.select(*cols).unionByName(rest_pairs.select(*cols))


def event_outlook_sides(pop: DataFrame, areas: DataFrame, events: DataFrame) -> DataFrame:
    """Per (title, area_name, guname) the smallest (place, area_congest, area_congest_msg, is_free).

    Equal to reducing the event-crowd pairs, but the readings are first cut to
    one per (area, day): place and is_free are fixed per event, so the
    smallest pair takes the smallest reading of the event's days.
    """
    crowd = (
        _crowd_days(pop, areas)
        .groupBy("area_name", "guname", "day")
        .agg(F.min(F.struct("area_congest", "area_congest_msg")).alias("m"))
    )
    ev = events.select("guname", "title", "place", "strtdate", "end_date", "is_free")
    day_pairs, rest_pairs = join_event_days(crowd, ev, _covered_days(pop))
    pairs = day_pairs.select("title", "area_name", "guname", "place", "m", "is_free").unionByName(
        rest_pairs.select("title", "area_name", "guname", "place", "m", "is_free")
    )
    best = pairs.groupBy("title", "area_name", "guname").agg(
        F.min(F.struct("place", F.col("m.area_congest").alias("area_congest"),
                       F.col("m.area_congest_msg").alias("area_congest_msg"), "is_free")).alias("e")
    )
    return best.select("title", "area_name", "guname", "e.place", "e.area_congest", "e.area_congest_msg", "e.is_free")


def event_peak_crowd(events: DataFrame, pop: DataFrame, areas: DataFrame) -> DataFrame:
    """Per event: readings in its district while it ran, distinct areas, peak crowd and its time.

    Readings are first reduced per (district, day, area): count, peak and the
    earliest time of the peak; the day join then touches those groups only.
    """
    crowd = _crowd_days(distinct_keep_first(pop.select(*POPULATION_COLUMNS)), areas)
    pmax = F.col("area_population_max")
    per_day = crowd.groupBy("guname", "day", "area_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(pmax).alias("peak"),
        F.min_by(F.col("conn_time"), F.struct(pmax.isNull(), -pmax.cast("long"), F.col("conn_time"))).alias("t"),
    )
    ev = (
        events.where(F.col("title") != F.lit(SENTINEL_TITLE))
        .select("title", "guname", "strtdate", "end_date")
        .distinct()
    )
    day_pairs, rest_pairs = join_event_days(per_day, ev, _covered_days(pop))
    cols = ["title", "guname", "strtdate", "end_date", "area_name", "n", "peak", "t"]
    pairs = day_pairs.select(*cols).unionByName(rest_pairs.select(*cols))
    peak_key = F.struct(F.col("peak").isNull(), -F.col("peak").cast("long"), F.col("t"))
    out = pairs.groupBy("title", "guname", "strtdate", "end_date").agg(
        F.sum("n").alias("readings"),
        F.countDistinct("area_name").alias("areas"),
        F.max("peak").alias("peak_population"),
        F.min_by(F.col("t"), peak_key).alias("t_at_peak"),
    )
    return out.select(
        "title", "guname", "strtdate", "end_date", "readings", "areas", "peak_population",
        F.when(F.col("peak_population").isNotNull(), F.col("t_at_peak")).alias("peak_time"),
    )


def warnings_during_events(events: DataFrame, warnings: DataFrame) -> DataFrame:
    """Warnings issued for an event's district from its start until the end of its last day."""
    ev = (
        events.where(F.col("title") != F.lit(SENTINEL_TITLE))
        .select("title", "guname", "strtdate", "end_date")
        .distinct()
        .withColumn("start", parse_wall_clock("strtdate", FRACTION))
        .withColumn("end", parse_wall_clock("end_date", FRACTION))
        .where(F.col("start").isNotNull() & F.col("end").isNotNull())
    )
    wn = (
        warnings.select("stnid", "guname", F.col("title").alias("warning_title"), "tmfc")
        .distinct()
        .withColumn("issued", parse_wall_clock("tmfc", COMPACT_MINUTE))
        .where(F.col("issued").isNotNull())
    )
    # A bulletin only meets the events of its own day, so no district's bulletins and events all meet in one task.
    wn = wn.withColumn("day", F.to_date("issued"))
    first, last = wn.agg(F.min("day"), F.max("day")).first()
    next_day = F.timestamp_add("DAY", F.lit(1), F.col("end"))
    begins = F.greatest(F.to_date("start"), F.lit(first).cast("date"))
    ends = F.least(F.to_date(next_day), F.lit(last).cast("date"))
    ev_days = ev.where(begins <= ends).withColumn("day", F.explode(F.sequence(begins, ends)))
    pairs = wn.join(broadcast_if_small(ev_days), ["guname", "day"])
    return pairs.where((F.col("start") <= F.col("issued")) & (F.col("issued") < next_day)).select(
        "title", "guname", "strtdate", "end_date", "stnid", "warning_title", "tmfc"
    ).distinct()


def latest_warning_per_district(warnings: DataFrame) -> DataFrame:
    """Each district's most recent bulletin (text-ordered issue time)."""
    order = [greatest("tmfc"), greatest("created_date"), smallest("stnid"), smallest("title")]
    return latest_per_key(warnings, ["guname"], order).select(*WARNING_COLUMNS)


def warning_air_overlap(warnings: DataFrame, air: DataFrame) -> DataFrame:
    """Per district and day: distinct warning bulletins issued that day, the worst air grade and bad-grade hours.

    A day appears when it has a bulletin or an air reading. Warning days come
    from ``tmfc`` (bulletins whose time does not parse are left out). Both
    sides are first reduced to one row per (district, day), then joined.
    """
    from metropulse.plans.air import air_grade_hours

    issued = parse_wall_clock("tmfc", COMPACT_MINUTE)
    per_day = (
        warnings.select("guname", "stnid", "title", "tmfc", issued.cast("date").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
        .groupBy("guname", "day")
        .agg(F.count(F.lit(1)).alias("warnings"))
    )
    grades = air_grade_hours(air).select(
        F.col("msrstename").alias("guname"), F.col("msr_date").alias("day"), "worst_grade", "bad_hours"
    )
    return per_day.join(grades, ["guname", "day"], "full").select(
        "guname", "day", F.coalesce("warnings", F.lit(0)).alias("warnings"), "worst_grade", "bad_hours"
    )


def event_weather_exposure(events: DataFrame, obs: DataFrame, grid: DataFrame) -> DataFrame:
    """Per event: hours and days of its run with rain at its district's grid cell, and the largest hourly rainfall.

    The run is every day from the start date to the end date, both included.
    Rain is an ``RN1`` value above zero in the latest loaded version of each
    observation. Observations are reduced to one row per (cell, day) before
    they meet the events, which are expanded to one row per (cell, day).
    Events without rain keep zero counts and a null maximum.
    """
    from metropulse.plans.weather import latest_obs_version

    rain = (
        latest_obs_version(obs.where(F.col("category") == F.lit("RN1")))
        .where(F.col("obsr_value") > 0)
        .groupBy("nx", "ny", F.col("base_date").alias("day"))
        .agg(F.countDistinct("base_time").alias("hours"), F.max("obsr_value").alias("peak"))
    )
    start = parse_wall_clock("strtdate", FRACTION).cast("date")
    end = parse_wall_clock("end_date", FRACTION).cast("date")
    ev = (
        events.where(F.col("title") != F.lit(SENTINEL_TITLE))
        .select("title", "guname", "strtdate", "end_date")
        .distinct()
        .where(start.isNotNull() & end.isNotNull())
    )
    cells = broadcast_if_small(grid.select(F.col("region").alias("guname"), "nx", "ny"))
    ev_days = ev.join(cells, "guname").where(start <= end).withColumn("day", F.explode(F.sequence(start, end)))
    keys = ["title", "guname", "strtdate", "end_date"]
    exposure = ev_days.join(rain, ["nx", "ny", "day"]).groupBy(*keys).agg(
        F.sum("hours").alias("rain_hours"), F.count(F.lit(1)).alias("rain_days"), F.max("peak").alias("max_rn1")
    )
    return ev.join(exposure, keys, "left").select(
        *keys,
        F.coalesce("rain_hours", F.lit(0)).cast("long").alias("rain_hours"),
        F.coalesce("rain_days", F.lit(0)).cast("long").alias("rain_days"),
        "max_rn1",
    )


def event_crowd_uplift(events: DataFrame, pop: DataFrame, areas: DataFrame) -> DataFrame:
    """Per event: the crowd in its district's areas while it ran, against the usual crowd there.

    The usual crowd of a reading is the mean of its area, weekday and hour over
    all readings but the event's own. It is worked out by subtracting the event's
    sums from the area's totals, so events never meet the readings of other
    days. Readings without any other of their area, weekday and hour are left out.

    Readings are dealt by area, weekday and hour before they meet the events, in as many parts as
    there are sums to keep, so a task holds about ``SUMS_PER_TASK`` whatever the number of areas and events.
    """
    crowd = _crowd_days(distinct_keep_first(pop.select(*POPULATION_COLUMNS)), areas)
    event = ["title", "guname", "strtdate", "end_date"]
    slot = ["area_name", "weekday", "hour"]
    ev = events.where(F.col("title") != F.lit(SENTINEL_TITLE)).select(*event).distinct()
    met = ev.groupBy("guname").agg(F.count(F.lit(1)).alias("events")).join(
        areas.groupBy("guname").agg(F.count(F.lit(1)).alias("areas")), "guname"
    )
    sums = HOURS_PER_WEEK * (met.agg(F.sum(F.col("events") * F.col("areas"))).first()[0] or 0)
    total = Window.partitionBy(*slot)
    per_hour = (
        crowd.where(F.col("area_population_max").isNotNull())
        .groupBy("guname", "day", "area_name", F.weekday("conn_time").alias("weekday"), F.hour("conn_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("area_population_max").alias("people"))
        .repartition(sums // SUMS_PER_TASK + 1, *slot)
        .withColumns({"all_n": F.sum("n").over(total), "all_people": F.sum("people").over(total)})
    )
    others = F.col("all_n") - F.col("n")
    usual = (F.col("all_people") - F.col("people")) / others
    # Summed as decimals, the result does not depend on the order of the rows.
    usual_total = F.sum((F.col("n") * usual).cast("decimal(38,10)")).cast("double")

    def compared(pairs: DataFrame) -> DataFrame:
        own = pairs.groupBy(*event, *slot).agg(
            F.sum("n").alias("n"), F.sum("people").alias("people"),
            F.max("all_n").alias("all_n"), F.max("all_people").alias("all_people"),
        )
        return own.where(others > 0).groupBy(*event).agg(
            F.sum("n").alias("readings"),
            (F.sum("people") / F.sum("n")).alias("mean_crowd"),
            (usual_total / F.sum("n")).alias("usual_crowd"),
        )

    # An event has all its pairs in one of the two sets.
    day_pairs, rest_pairs = join_event_days(per_hour, ev, _covered_days(pop))
    cols = [*event, *slot, "n", "people", "all_n", "all_people"]
    uplift = F.when(F.col("usual_crowd") != 0, F.col("mean_crowd") / F.col("usual_crowd"))
    return compared(day_pairs.select(*cols)).unionByName(compared(rest_pairs.select(*cols))).withColumn("uplift", uplift)


LISTING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_FIELDS]
    + [T.StructField("first_run", T.TimestampNTZType()), T.StructField("last_run", T.TimestampNTZType())]
    + [T.StructField("runs", T.LongType())]
)


def listings_per_day(rows: DataFrame) -> DataFrame:
    """Per day and version of an event's listing: the day's first and last run that held it, and how many did."""
    return rows.groupBy(F.to_date("first_run").alias("day"), *EVENT_FIELDS).agg(
        F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"),
        F.countDistinct("first_run").alias("runs"),
    ).drop("day")


def event_listing_history(listings: DataFrame) -> DataFrame:
    """Every version of every event's listing, with the runs that held it, from the listings per day.

    ``listed`` tells whether the newest run still lists it. The listing without
    any field, which stands for a run that listed nothing, only counts there.
    """
    newest = F.broadcast(listings.agg(F.max("last_run").alias("newest_run")))  # one row
    versions = listings.where(F.col("strtdate").isNotNull()).groupBy(*EVENT_FIELDS).agg(
        F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"), F.sum("runs").alias("runs")
    )
    return versions.join(newest, F.col("last_run") == F.col("newest_run"), "left").select(
        *LISTING_SCHEMA.fieldNames(), F.col("newest_run").isNotNull().alias("listed")
    )
