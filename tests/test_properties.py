"""Properties of the merges: idempotent, independent of batch splits, row order and partition count."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metropulse.operators.merges import merge_distinct, merge_latest
from metropulse.operators.ranking import greatest
from tests.compare import bag

BASE = dt.datetime(2025, 5, 1)
SCHEMA = "k string, t int, v string, created_date timestamp_ntz"

row = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.integers(0, 3),
    st.sampled_from(["x", "y", None]),
    st.integers(0, 5).map(lambda h: BASE + dt.timedelta(hours=h)),
)
rows = st.lists(row, max_size=25)
# One row per (key, order value). The batch beats stored rows on an equal
# order value, so only such a batch can be split without changing the winner.
unique_rows = st.lists(row, max_size=25, unique_by=lambda r: (r[0], r[1]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _latest(existing, batch):
    return merge_latest(existing, batch, ["k"], [greatest("t")], [greatest("v"), greatest("created_date")])


@SETTINGS
@given(stored=rows, batch=unique_rows, cut=st.integers(0, 25), parts=st.integers(1, 5))
def test_keep_latest_merge(spark, stored, batch, cut, parts):
    s = spark.createDataFrame(stored, SCHEMA)
    whole = _latest(s, spark.createDataFrame(batch, SCHEMA))
    split = _latest(_latest(s, spark.createDataFrame(batch[:cut], SCHEMA)), spark.createDataFrame(batch[cut:], SCHEMA))
    shuffled = _latest(s.repartition(parts), spark.createDataFrame(list(reversed(batch)), SCHEMA).repartition(parts))
    expected = bag(whole.collect())
    assert bag(split.collect()) == expected
    assert bag(shuffled.collect()) == expected
    assert bag(_latest(whole, spark.createDataFrame(batch, SCHEMA)).collect()) == expected


@SETTINGS
@given(stored=rows, batch=rows, cut=st.integers(0, 25), parts=st.integers(1, 5))
def test_distinct_merge(spark, stored, batch, cut, parts):
    s = spark.createDataFrame(stored, SCHEMA)
    whole = merge_distinct(s, spark.createDataFrame(batch, SCHEMA))
    split = merge_distinct(
        merge_distinct(s, spark.createDataFrame(batch[:cut], SCHEMA)), spark.createDataFrame(batch[cut:], SCHEMA)
    )
    expected = bag(whole.collect())
    assert bag(split.collect()) == expected
    assert bag(merge_distinct(s.repartition(parts), spark.createDataFrame(batch, SCHEMA)).collect()) == expected
    assert bag(merge_distinct(whole, spark.createDataFrame(batch, SCHEMA)).collect()) == expected
    keys = {r[:3] for r in stored + batch}
    assert sum(expected.values()) == len(keys)
