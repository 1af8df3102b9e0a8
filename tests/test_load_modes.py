"""Load modes on small hand-made rows: merges, full refresh and atomic publication."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from metropulse.operators.merges import merge_distinct, merge_latest
from metropulse.operators.ranking import greatest
from metropulse.plans.merges import merge_population_into, read_population
from metropulse.schemas import POPULATION_SCHEMA
from metropulse.sinks.day_tables import DayTable

T0 = dt.datetime(2025, 5, 1, 10, 0)
T1 = dt.datetime(2025, 5, 1, 11, 0)
T2 = dt.datetime(2025, 5, 2, 11, 0)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="loads-")


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_latest_batch_wins_ties_and_is_idempotent(spark):
    schema = "k string, t int, v string"
    stored = spark.createDataFrame([("a", 1, "old"), ("b", 2, "keep")], schema)
    batch = spark.createDataFrame([("a", 1, "new"), ("b", 1, "older"), ("c", 5, "added")], schema)
    once = merge_latest(stored, batch, ["k"], [greatest("t")])
    assert _bag(once) == [("a", 1, "new"), ("b", 2, "keep"), ("c", 5, "added")]
    twice = merge_latest(once, batch, ["k"], [greatest("t")])
    assert _bag(twice) == _bag(once)


def test_merge_distinct_keeps_first_stamp_and_nulls_group(spark):
    schema = "k string, v int, created_date timestamp_ntz"
    stored = spark.createDataFrame([("a", None, T1), ("b", 1, T0)], schema)
    batch = spark.createDataFrame([("a", None, T0), ("b", 1, T2), ("b", 2, T2)], schema)
    out = merge_distinct(stored, batch)
    assert _bag(out) == [("a", None, T0), ("b", 1, T0), ("b", 2, T2)]
    assert _bag(merge_distinct(out, batch)) == _bag(out)


DATED = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("day", T.DateType()), T.StructField("v", T.IntegerType()),
])


def _keep_max(existing, batch):
    return merge_latest(existing, batch, ["k", "day"], [greatest("v")])


def test_merge_rewrites_only_touched_days(spark):
    table = DayTable(spark, os.path.join(_folder(), "t"), DATED, "day")
    assert table.read().collect() == [] and table.folders() == {}
    table.merge(spark.createDataFrame([("a", T0.date(), 1), ("a", T2.date(), 7), ("b", None, 3)], DATED), _keep_max)
    before = table.folders()
    table.merge(spark.createDataFrame([("a", T0.date(), 5)], DATED), _keep_max)
    assert _bag(table.read().where("k = 'a'")) == [("a", T0.date(), 5), ("a", T2.date(), 7)]
    assert _bag(table.read([None])) == [("b", None, 3)]
    after = table.folders()
    assert [day for day in before if before[day] != after[day]] == [T0.date()]
    assert table.merge(spark.createDataFrame([], DATED), _keep_max) == set() and table.folders() == after


class Interrupted(Exception):
    """Made up for these tests: the job dies."""


@pytest.mark.parametrize("step", ["_write", "_commit"])
def test_interrupted_merge_leaves_the_old_rows_and_its_rerun_completes(spark, step):
    class DyingTable(DayTable):
        """Dies after half of the new data is written, or just before the switch."""

        def _write(self, rows):
            written = super()._write(rows.where("k = 'a'") if step == "_write" else rows)
            if step == "_write":
                raise Interrupted
            return written

        def _commit(self, folders):
            raise Interrupted

    root = os.path.join(_folder(), "t")
    table = DayTable(spark, root, DATED, "day")
    table.replace_all(spark.createDataFrame([("a", T0.date(), 1), ("b", T0.date(), 1), ("c", T2.date(), 1)], DATED))
    old = _bag(table.read())
    batch = spark.createDataFrame([("a", T0.date(), 2), ("b", T0.date(), 2), ("d", T2.date(), 2)], DATED)
    with pytest.raises(Interrupted):
        DyingTable(spark, root, DATED, "day").merge(batch, _keep_max)
    assert _bag(table.read()) == old
    assert len(table.unused_folders()) == 1
    for _ in range(2):
        table.merge(batch, _keep_max)
        assert _bag(table.read()) == [("a", T0.date(), 2), ("b", T0.date(), 2), ("c", T2.date(), 1), ("d", T2.date(), 2)]


def test_reader_keeps_the_rows_it_started_with(spark):
    table = DayTable(spark, os.path.join(_folder(), "t"), DATED, "day")
    table.replace_all(spark.createDataFrame([("a", T0.date(), 1)], DATED))
    reader = table.read()
    table.replace_days(spark.createDataFrame([], DATED), [T0.date()])
    assert _bag(reader) == [("a", T0.date(), 1)] and table.read().collect() == []
    with pytest.raises(ValueError):
        table.replace_days(spark.createDataFrame([("a", T2.date(), 1)], DATED), [T0.date()])


def test_population_merge_drops_stored_readings(spark):
    path = os.path.join(_folder(), "population")
    row = (T0, "광장", "P1", "보통", "msg", 10, 20, 50.0, 50.0, "Y")
    merge_population_into(spark, path, spark.createDataFrame([row + (T0,)], POPULATION_SCHEMA))
    again = spark.createDataFrame([row + (T1,), (T1,) + row[1:] + (T1,)], POPULATION_SCHEMA)
    merge_population_into(spark, path, again)
    out = read_population(spark, path).orderBy("conn_time").collect()
    assert [(r.conn_time, r.created_date) for r in out] == [(T0, T0), (T1, T1)]
