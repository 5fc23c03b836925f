"""Property checks on generated inputs: change capture replays, merge is idempotent,
type-2 history equals a sequential fold and never overlaps."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larch.operators.changes import cdc_capture
from larch.operators.dml import merge_upsert
from larch.operators.scd import scd2_history

DDL = "k BIGINT, name STRING, city STRING"
names = st.sampled_from([None, "Ann", "Bo", "Cy"])
cities = st.sampled_from([None, "Oslo", "Rome"])
table = st.dictionaries(st.integers(0, 12), st.tuples(names, cities), max_size=10)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, d):
    return spark.createDataFrame([(k, *v) for k, v in d.items()], DDL)


def _rows(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@SETTINGS
@given(old=table, new=table)
def test_change_capture_replays_to_the_new_state(spark, old, new):
    changes = cdc_capture(_df(spark, old), _df(spark, new), ["k"], ["name", "city"]).collect()
    state = dict(old)
    for r in changes:
        if r._op == "delete":
            del state[r.k]
        elif r._op in ("insert", "update_after"):
            state[r.k] = (r.name, r.city)
    assert state == new
    assert all(r._op != "update_before" or old[r.k] != new[r.k] for r in changes)


@SETTINGS
@given(target=table, source=table)
def test_merge_is_idempotent(spark, target, source):
    once = merge_upsert(_df(spark, target), _df(spark, source), ["k"], ["name", "city"])
    twice = merge_upsert(once, _df(spark, source), ["k"], ["name", "city"])
    want = dict(target)
    want.update(source)
    assert _rows(once) == want == _rows(twice)


changes = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["INSERT", "UPDATE", "DELETE"]),
                             names, cities, st.integers(0, 40), st.integers(1, 3)), max_size=25)
START = dt.datetime(2024, 12, 1)


def _order(row):
    return tuple((x is None, str(x)) for x in row)


@SETTINGS
@given(initial=table, feed=changes)
def test_scd2_equals_sequential_fold(spark, initial, feed):
    rows = [(i, k, op, n, c, START + dt.timedelta(hours=h - 5), b) for i, (k, op, n, c, h, b) in enumerate(feed)]
    feed_df = spark.createDataFrame(rows, "change_id BIGINT, PatientID BIGINT, op STRING, Name STRING, "
                                          "City STRING, changed_at TIMESTAMP_NTZ, batch_id INT")
    init_df = spark.createDataFrame([(k, *v) for k, v in initial.items()], "PatientID BIGINT, Name STRING, City STRING")
    got = sorted(((r.PatientID, r.Name, r.City, r.valid_from, r.valid_to)
                  for r in scd2_history(init_df, feed_df, "PatientID", ["Name", "City"], START, partitions=3).collect()),
                 key=_order)
    # Plain-Python fold of the same rule.
    open_rows = {k: [k, n, c, START, None] for k, (n, c) in initial.items()}
    last = {k: START for k in initial}
    closed, deleted = [], {}
    for _, k, op, n, c, ts, b in sorted(rows, key=lambda r: (r[6], r[5], r[0])):
        if k in last and not ts > last[k] or k in deleted and ts < deleted[k]:
            continue
        cur = open_rows.get(k)
        if op == "DELETE":
            if cur:
                cur[4] = ts
                closed.append(open_rows.pop(k))
                deleted[k] = ts
            continue
        if cur:
            if (cur[1], cur[2]) == (n, c):
                continue
            cur[4] = ts
            closed.append(open_rows.pop(k))
        open_rows[k] = [k, n, c, ts, None]
        last[k] = ts
    want = sorted((tuple(x) for x in closed + list(open_rows.values())), key=_order)
    assert got == want
    current = [r[0] for r in got if r[4] is None]
    assert len(current) == len(set(current))


facts = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)), max_size=40)
dims = st.dictionaries(st.integers(0, 6), st.sampled_from(["a", "b", None]), max_size=6)


@SETTINGS
@given(fact_rows=facts, dim=dims, how=st.sampled_from(["inner", "left"]), buckets=st.integers(1, 4))
def test_skew_split_join_equals_plain_join(spark, fact_rows, dim, how, buckets):
    from larch.operators.relational import skew_split_join

    fact = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(fact_rows)], "fid BIGINT, k BIGINT, v INT")
    d = spark.createDataFrame(list(dim.items()), "k BIGINT, name STRING")
    want = sorted(map(tuple, fact.join(d, "k", how).select("fid", "k", "v", "name").collect()), key=_order)
    got = skew_split_join(fact, d, "k", how, hot_key_rows=2, salt_buckets=buckets)
    assert sorted(map(tuple, got.select("fid", "k", "v", "name").collect()), key=_order) == want


series = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.floats(-5, 5))),
                  min_size=1, max_size=60)


@SETTINGS
@given(rows=series, parts=st.integers(1, 9), n_back=st.integers(1, 3))
def test_split_ordered_scan_equals_window(spark, rows, parts, n_back):
    from pyspark.sql import functions as F

    from larch.operators.windows import ordered_scan
    from tests.brute import plain_scan

    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k BIGINT, t BIGINT, v DOUBLE")
    args = dict(key="k", order=[F.col("t").asc()], payload=["v"], n_back=n_back, sums=["v"])
    cols = ["k", "t", "_pos", *[f"_prev{j}" for j in range(1, n_back + 1)], "_run_cnt_v"]
    plain = plain_scan(df, **args)
    split = ordered_scan(df, partitions=parts, **args)
    a = sorted(map(tuple, plain.select(*cols).collect()), key=_order)
    b = sorted(map(tuple, split.select(*cols).collect()), key=_order)
    assert a == b
    sums_a = {(r.k, r.t): r._run_sum_v for r in plain.collect()}
    for r in split.collect():
        x, y = sums_a[(r.k, r.t)], r._run_sum_v
        assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x))
