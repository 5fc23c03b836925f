"""Jobs without a SQL statement of their result, checked against plain Python."""

import datetime as dt
import os
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from larch.plans import audit, quality, series, visits
from tests.conftest import DATA_ROOT

DIRS = ["sf0.01", "odd"]


def _rows(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def _parse(s):
    """Plain-Python reading of a typed date of birth."""
    if s is None:
        return None
    s = s.strip().replace("/", "-").replace(".", "-")
    parts = s.split("-")
    if len(parts) != 3 or not all(p.isdigit() and p.isascii() for p in parts):
        return None
    a, b, c = parts
    tries = []
    if len(a) == 4:
        tries.append((a, b, c))
    if len(c) == 4:
        tries += [(c, b, a), (c, a, b)]
    if len(c) == 2:
        tries.append((str(2000 + int(c)), a, b))
    for y, m, d_ in tries:
        try:
            return dt.date(int(y), int(m), int(d_))
        except ValueError:
            continue
    return None


@pytest.mark.parametrize("which", DIRS)
def test_birth_dates_and_age_bands(spark, which):
    d = os.path.join(DATA_ROOT, which)
    pats = _rows(d, "patients")
    want = {(r["PatientID"], r["DateOfBirth"]): _parse(r["DateOfBirth"]) for r in pats}
    got = {(r.PatientID, r.DateOfBirth): r.birth_date for r in quality.birth_date_standardize(spark, d).collect()}
    assert got == want
    bands = {}
    for r in pats:
        b, s = _parse(r["DateOfBirth"]), r["StartDate"]
        age = None if b is None or s is None else s.year - b.year - ((s.month, s.day) < (b.month, b.day))
        band = ("invalid" if age is None or age < 1 or age > 100 else
                "small" if age < 50 else "medium" if age <= 75 else "large")
        bands[r["PatientID"]] = (age, band)
    got = {r.PatientID: (r.age, r.band) for r in quality.patient_age_band(spark, d).collect()}
    assert got == bands


@pytest.mark.parametrize("which", DIRS)
def test_stay_business_days(spark, which):
    d = os.path.join(DATA_ROOT, which)
    hol = np.array(["2023-07-04", "2023-07-20"], dtype="datetime64[D]")
    got = {r.PatientID: r.business_days for r in quality.stay_business_days(spark, d).collect()}
    for r in _rows(d, "patients"):
        s, e = r["StartDate"], r["formatted_date"]
        want = (None if s is None or e is None else 0 if s > e else
                int(np.busday_count(np.datetime64(s), np.datetime64(e + dt.timedelta(days=1)), holidays=hol)))
        assert got[r["PatientID"]] == want


@pytest.mark.parametrize("which", DIRS)
def test_embedding_label_centroids(spark, which):
    d = os.path.join(DATA_ROOT, which)
    groups = {}
    for r in _rows(d, "embeddings"):
        groups.setdefault(r["label"], []).append(r["embedding"])
    got = {r.label: r for r in series.embedding_label_centroids(spark, d).collect()}
    assert set(got) == set(groups)
    for label, vecs in groups.items():
        g = got[label]
        assert g.n == len(vecs)
        if any(v is None for v in vecs) or len({len(v) for v in vecs}) > 1:
            assert g.vector_sum is None and g.centroid is None
            continue
        total = np.sum(np.array(vecs, dtype=np.float64), axis=0) if vecs[0] else np.array([])
        assert np.allclose(g.vector_sum, total, rtol=1e-9, atol=1e-9)
        assert np.allclose(g.centroid, total / len(vecs), rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("which", DIRS)
def test_notes_long_words(spark, which):
    d = os.path.join(DATA_ROOT, which)
    notes = {r["Notes"] for r in _rows(d, "visits") if r["Notes"] is not None}
    want = {n: " ".join(w for w in re.split(r"\s+", n) if len(w) >= 5) for n in notes}
    got = {r.Notes: r.long_words for r in visits.notes_long_words(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("which", DIRS)
def test_round_trips_keep_the_multiset(spark, which):
    d = os.path.join(DATA_ROOT, which)

    def key(row):
        return tuple("<null>" if v is None else v for v in row)

    want = Counter(key(tuple(r.values())) for r in _rows(d, "visits"))
    for fn in (visits.visits_compaction, visits.visits_csv_export):
        got = Counter(key(tuple(r)) for r in fn(spark, d).collect())
        assert got == want, fn.__name__
    inventory = visits.file_inventory(spark, d).collect()
    assert inventory and all(r.length > 0 for r in inventory)


@pytest.mark.parametrize("which", DIRS)
def test_staff_statement_audit(spark, which):
    d = os.path.join(DATA_ROOT, which)
    staffs = _rows(d, "staffs")
    known = {r["HospitalID"] for r in _rows(d, "hospitals")}
    on_leave = sum(1 for r in staffs if r["status"] == 2)
    orphans = sum(1 for r in staffs if r["HospitalID"] is not None and r["HospitalID"] not in known)
    orphans += 0 if 9001 in known else 1
    clock = dt.datetime(2025, 1, 1)
    got = sorted(tuple(r) for r in audit.staff_statement_audit(spark, d).collect())
    assert got == [
        (1, clock, "etl", None, None, None, None, 1),
        (2, None, None, clock, "etl", None, None, on_leave),
        (3, None, None, None, None, clock, "etl", orphans),
    ]


def test_csv_export_refuses_existing_folder(spark):
    import tempfile

    from larch.sources.sinks import write_csv, write_parquet

    folder = tempfile.mkdtemp(prefix="larch-csv-")
    df = spark.range(3)
    write_csv(df, f"{folder}/out")
    with pytest.raises(Exception):
        write_csv(df, f"{folder}/out")
    src = f"{folder}/src"
    write_parquet(df, src)
    with pytest.raises(ValueError):
        write_parquet(spark.read.parquet(src), src, mode="overwrite")
