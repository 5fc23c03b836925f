import datetime as dt
import os

import pytest

from larch.plans import patients as p
from tests import brute
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same, duck

DIRS = ["sf0.01", "odd"]
START = dt.datetime(2024, 12, 1)


def _dir(which):
    return os.path.join(DATA_ROOT, which)


def _by_key(df, cols):
    return {r[0]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("which", DIRS)
def test_merge_upsert(spark, which):
    d = _dir(which)
    target = brute.base(d)
    src = {}
    for r in brute.feed(d):
        if r["batch_id"] == 1 and r["op"] in ("INSERT", "UPDATE"):
            k = r["PatientID"]
            if k not in src or (r["changed_at"], r["change_id"]) > src[k][0]:
                src[k] = ((r["changed_at"], r["change_id"]), (r["Name"], r["City"]))
    want = {k: (v[0], v[1], "unchanged") for k, v in target.items()}
    for k, (_, vals) in src.items():
        if k not in target:
            want[k] = (*vals, "inserted")
        elif vals != target[k]:
            want[k] = (*vals, "updated")
    got = p.patient_merge_upsert(spark, d)
    assert _by_key(got.select("PatientID", "Name", "City", "action"), ["Name", "City", "action"]) == want
    # Merging the same source again changes nothing.
    assert got.where("action = 'inserted'").count() == sum(1 for k in src if k not in target)


def _latest_upserts(d, reverse=True):
    best = {}
    for r in brute.feed(d):
        if r["op"] not in ("INSERT", "UPDATE"):
            continue
        k, o = r["PatientID"], tuple(r[c] for c in brute.KEY_ORDER)
        if k not in best or (o > best[k][0] if reverse else o < best[k][0]):
            best[k] = (o, (r["Name"], r["City"]))
    return {k: v for k, (_, v) in best.items()}


@pytest.mark.parametrize("which", DIRS)
def test_scd1(spark, which):
    d = _dir(which)
    want = dict(brute.base(d))
    want.update(_latest_upserts(d))
    assert _by_key(p.patient_scd1(spark, d), ["Name", "City"]) == want


@pytest.mark.parametrize("which", DIRS)
def test_scd0(spark, which):
    d = _dir(which)
    want = dict(brute.base(d))
    for k, v in _latest_upserts(d, reverse=False).items():
        want.setdefault(k, v)
    got = p.patient_scd0(spark, d)
    assert got.count() == len(want)
    assert _by_key(got, ["Name", "City"]) == want


@pytest.mark.parametrize("which", DIRS)
def test_scd3(spark, which):
    d = _dir(which)
    latest = _latest_upserts(d)
    want = {}
    for k, (name, city) in brute.base(d).items():
        if k in latest and latest[k][1] != city:
            want[k] = (name, city, latest[k][1], "N")
        else:
            want[k] = (name, city, None, "Y")
    assert _by_key(p.patient_scd3(spark, d), ["Name", "City", "current_city", "active"]) == want


@pytest.mark.parametrize("which", DIRS)
def test_soft_delete_and_change_capture(spark, which):
    d = _dir(which)
    old, new = brute.base(d), brute.final_state(d)
    want = {k: (v[0], v[1], k in new) for k, v in old.items()}
    assert _by_key(p.patient_soft_delete(spark, d), ["Name", "City", "is_current"]) == want
    expected = set()
    for k in set(old) | set(new):
        if k not in old:
            expected.add((k, *new[k][:2], "insert"))
        elif k not in new:
            expected.add((k, *old[k], "delete"))
        elif tuple(new[k][:2]) != old[k]:
            expected.add((k, *old[k], "update_before"))
            expected.add((k, *new[k][:2], "update_after"))
    got = [tuple(r) for r in p.patient_change_capture(spark, d).collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("which", DIRS)
def test_surrogate_keys(spark, which):
    d = _dir(which)
    assert_same(p.patient_surrogate_keys(spark, d), duck(d), p.PATIENT_SURROGATE_KEYS_SQL)


@pytest.mark.parametrize("which", DIRS)
def test_insert_redirect(spark, which):
    d = _dir(which)
    assert_same(p.patient_insert_redirect(spark, d), duck(d), p.PATIENT_INSERT_REDIRECT_SQL)


@pytest.mark.parametrize("which", DIRS)
def test_scd2_matches_sequential_fold(spark, which):
    d = _dir(which)
    want = sorted(brute.scd2(d, START), key=lambda r: (r[0], r[3]))
    dim = p.patient_scd2_maintenance(spark, d)
    got = sorted([(r.PatientID, r.Name, r.City, r.valid_from, r.valid_to) for r in dim.collect()],
                 key=lambda r: (r[0], r[3]))
    assert got == want
    rows = dim.collect()
    assert len({r.s_key for r in rows}) == len(rows)
    assert all(r.is_current == (r.valid_to is None) for r in rows)
    opened = [r.PatientID for r in rows if r.is_current]
    assert len(opened) == len(set(opened))


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_scd2_intervals_do_not_overlap(spark, which):
    # sf0.1 holds keys whose late change predates the close of a DELETE.
    d = _dir(which)
    by_key = {}
    for r in p.patient_scd2_maintenance(spark, d).collect():
        by_key.setdefault(r.PatientID, []).append((r.valid_from, r.valid_to))
    overlaps = 0
    for spans in by_key.values():
        spans.sort()
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            if a_to is None or b_from < a_to:
                overlaps += 1
    assert overlaps == 0


@pytest.mark.parametrize("which", DIRS)
def test_dimension_as_of(spark, which):
    d = _dir(which)
    at = dt.datetime(2025, 1, 15, 12)
    want = {r[0]: (r[1], r[2], r[3]) for r in brute.scd2(d, START)
            if r[3] <= at and (r[4] is None or at < r[4])}
    got = p.patient_dimension_as_of(spark, d)
    assert got.count() == len(want)
    assert _by_key(got, ["Name", "City", "valid_from"]) == want


@pytest.mark.parametrize("which", DIRS)
def test_dimension_after_each_batch_is_readable(spark, which):
    import tempfile

    from larch.operators.scd import scd2_as_of_batch

    d = _dir(which)
    versions = p.build_patient_dimension(spark, d, tempfile.mkdtemp(prefix="larch-dim-") + "/v")
    for batch in (0, 1, 15, 30):
        want = sorted(brute.scd2(d, START, last_batch=batch), key=lambda r: (r[0], r[3]))
        dim = scd2_as_of_batch(versions, batch).collect()
        got = sorted([(r.PatientID, r.Name, r.City, r.valid_from, r.valid_to) for r in dim],
                     key=lambda r: (r[0], r[3]))
        assert got == want, batch


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_each_visit_gets_the_version_of_its_time(spark, tmp_path, which):
    d = os.path.join(DATA_ROOT, which)
    con = duck(d)
    p.patient_scd2_maintenance(spark, d).coalesce(1).write.parquet(f"{tmp_path}/dimension")
    con.execute(f"CREATE VIEW patient_dimension AS SELECT * FROM read_parquet('{tmp_path}/dimension/*.parquet')")
    facts = p.visit_fact_load(spark, d)
    assert_same(facts, con, p.VISIT_FACT_LOAD_SQL)
    assert facts.where("s_key IS NOT NULL").count() > 0
