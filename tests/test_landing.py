"""Landed text files: loads that outlast bad files, typed tables, copies and profiles. All content is made up."""

import math
import os
import random
import re

import pytest

from larch.operators.quality import correlations, raw_csv_profile
from larch.plans import landing
from larch.plans.apps import build_word_index, find_phrases
from larch.plans.supply import supply_negative_balances, supply_shortage_periods
from larch.sources.csv import read_csv_raw, read_csv_typed
from larch.sources.sinks import write_csv
from larch.sources.tables import SCHEMAS

ODD_TEXTS = ["", None, "a\r\nb", "\r", "x\r", "\n", "\r\n", " pad ", '"q"', 'a,"b"\nc', "é", "\\", 'a\\"b', "nan", '"', '""', ","]


def test_any_text_survives_csv(spark, tmp_path):
    rows = [(i, t, i / 2 if i % 3 else None) for i, t in enumerate(ODD_TEXTS)]
    for header in (True, False):
        path = f"{tmp_path}/{header}"
        write_csv(spark.createDataFrame(rows, "k INT, v STRING, d DOUBLE").repartition(3), path, header=header)
        got = read_csv_typed(spark, path, "k INT, v STRING, d DOUBLE", header=header).collect()
        assert sorted(tuple(r) for r in got) == rows


def test_records_need_a_published_parent(spark, tmp_path):
    tables = {
        "hospitals": "HospitalID,HospitalName,City,Beds\n1,North,,10\n,Nameless,,3\n",
        "staffs": "staffID,HospitalID,Role,status,StaffName,HireDate\n5,1,Nurse,1,Ann,2020-01-02\n6,9,Nurse,1,Bo,2020-01-02\n7,,Nurse,1,Cy,bad\n",
        "patients": "PatientID,Name,StartDate,formatted_date,DateOfBirth,Gender,City\n3,Di,,,,F,\n3,Di,,,,F,\n",
        "treatments": "TreatmentID,PatientID,TreatmentType,Cost,TreatmentDate\n8,3,Scan,1.50,2024-01-01\n9,4,Scan,1.50,2024-01-01\n",
        # A visit of a treatment and one of a staff member that were set aside, and two deliveries of one visit.
        "visits": "visitID,TreatmentID,staffID,Diagnosis,VisitDate,ingested_at,Notes\n"
                  "1,9,5,Flu,2024-01-01T00:00:00,2024-01-02T00:00:00,\n2,8,6,Flu,2024-01-01T00:00:00,2024-01-02T00:00:00,\n"
                  '3,8,7,Flu,2024-01-01T00:00:00,2024-01-02T00:00:00,"a\nb"\n3,8,,Cold,2024-01-01T00:00:00,2024-01-03T00:00:00,\n'}
    for name, text in tables.items():
        os.mkdir(tmp_path / name)
        (tmp_path / name / "part.csv").write_text(text)
    got = {r[0]: tuple(r)[1:] for r in landing.build_hospital_silver(spark, str(tmp_path)).collect()}
    assert got == {"hospitals": (2, 1, 0, 1), "staffs": (3, 2, 0, 1), "patients": (2, 1, 1, 0), "treatments": (2, 1, 0, 1),
                   "visits": (4, 1, 1, 2)}
    assert [(r.visitID, r.Diagnosis) for r in spark.table("larch.silver_visits").collect()] == [(3, "Cold")]
    assert [r.HireDate for r in spark.table("larch.silver_staffs").where("staffID = 7").collect()] == [None]
    assert sorted((r.visitID, r.reason) for r in spark.table("larch.quarantined_visits").collect()) == [
        ("1", "TreatmentID names no row of treatments"), ("2", "staffID names no row of staffs")]


def test_silver_counts_come_from_the_writes(spark, tmp_path):
    for name in landing.HOSPITAL_TABLES:
        os.mkdir(tmp_path / name)
        columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        (tmp_path / name / "part.csv").write_text(",".join(columns) + "\n")
    (tmp_path / "patients" / "more.csv").write_text("PatientID,Name,StartDate,formatted_date,DateOfBirth,Gender,City\n,Di,,,,F,\n")
    report = landing.build_hospital_silver(spark, str(tmp_path))
    assert report.inputFiles() == []
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        t: (1, 0, 0, 1) if t == "patients" else (0, 0, 0, 0) for t in landing.HOSPITAL_TABLES}


def test_copy_takes_only_new_and_changed_files(spark, tmp_path):
    folder, name, schema = tmp_path / "in", f"copy_{os.path.basename(tmp_path)}".replace("-", "_"), "k INT, v STRING"
    os.mkdir(folder)
    (folder / "a.csv").write_text("k,v\n1,x\n1,x\n")
    (folder / "b.csv").write_text("k,v\n")
    landing.copy_new_files(spark, str(folder), name, schema, run=1)
    (folder / "a.csv").write_text("k,v\n2,y\n")
    (folder / "c.csv").write_text("k,v\n3,z\n")
    os.chmod(folder / "b.csv", 0)
    landing.copy_new_files(spark, str(folder), name, schema, run=2)
    rows = landing.copy_new_files(spark, str(folder), name, schema, run=3)
    assert sorted(tuple(r) for r in rows.collect()) == [(2, "y", "a.csv"), (3, "z", "c.csv")]
    assert sorted(tuple(r) for r in landing.copied_files(spark, name).collect()) == [("a.csv", 1, 2, 1), ("b.csv", 1, 1, 0), ("c.csv", 2, 2, 1)]


def test_raw_profile_knows_header_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,n,none\n"x\ny",1,\n x,-2.5e3,\n')
    (tmp_path / "b.csv").write_text('name,n,none\n"x\ny","10,000+",\n" ",1\n,"1\n",\n')
    got = sorted(tuple(r) for r in raw_csv_profile(read_csv_raw(spark, str(tmp_path))).collect())
    assert got == [(0, "name", 4, 3, 0), (1, "n", 5, 4, 3), (2, "none", 0, 0, 0)]


def test_phrases_equal_a_plain_scan(spark, tmp_path):
    draw = random.Random(7)
    rows = [(draw.choice("AB"), "".join(draw.choice(["again", "Again", "to", "use", "fix"]) + draw.choice([" ", ", ", "\n", "-"])
                                        for _ in range(draw.randrange(12)))) for _ in range(120)]
    phrases = ["again again", "Fix", "to use", "use, to use", "again again", "...", "never said"]
    index = build_word_index(spark.createDataFrame(rows, "App STRING, Translated_Review STRING"), f"{tmp_path}/words")
    want = {}
    for phrase in phrases:
        asked = re.findall(r"\w+", phrase.lower())
        for app, text in rows:
            said = re.findall(r"\w+", text.lower())
            n = sum(said[i:i + len(asked)] == asked for i in range(len(said) - len(asked) + 1)) if asked else 0
            if n:
                old = want.get((phrase, app), (0, 0))
                want[phrase, app] = (old[0] + n, old[1] + 1)
    want = {k: (v[0] // phrases.count(k[0]), v[1] // phrases.count(k[0])) for k, v in want.items()}
    assert {(r.phrase, r.App): (r.occurrences, r.reviews) for r in find_phrases(index, phrases).collect()} == want


def test_open_shortages_are_the_negative_balances(spark, sf_dir):
    still = supply_shortage_periods(spark, sf_dir).where("short_until IS NULL").select("ProductID", "LocationID").collect()
    assert sorted(map(tuple, still)) == sorted((r.ProductID, r.LocationID) for r in supply_negative_balances(spark, sf_dir).collect())


def test_correlations_of_every_two_numeric_columns(spark):
    nan = float("nan")
    rows = [(1, 2.0, "a", 5, None), (2, 4.0, "b", 5, 1.0), (3, 7.0, "c", 5, nan), (4, None, "d", 5, 3.0)]
    got = {(r.column_a, r.column_b): (r.pairs, r.correlation) for r in correlations(
        spark.createDataFrame(rows, "a INT, b DOUBLE, t STRING, c BIGINT, d DOUBLE")).collect()}
    assert {k: v[0] for k, v in got.items()} == {("a", "b"): 3, ("a", "c"): 4, ("a", "d"): 2, ("b", "c"): 3, ("b", "d"): 1, ("c", "d"): 2}
    assert got["a", "b"][1] == pytest.approx(5 / math.sqrt(2 * 38 / 3)) and got["a", "d"][1] == pytest.approx(1)
    assert [got[k][1] for k in (("a", "c"), ("b", "c"), ("b", "d"), ("c", "d"))] == [None] * 4
