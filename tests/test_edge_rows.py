"""Rows that real feeds hold and the samples do not; all made up for the tests."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larch.functions.dates import whole_days_between
from larch.operators.relational import skew_split_join
from larch.operators.scd import scd2_history
from larch.plans.apps import review_word_frequency
from larch.plans.visits import PATIENT_CARE_EPISODES_SQL, PATIENT_VISIT_GAPS_SQL, patient_care_episodes, patient_diagnosis_map, patient_visit_gaps
from larch.sources.csv import read_csv_typed
from tests.oracle import assert_same, duck


def _day(n, hour=0):
    return dt.datetime(2024, 3, n, hour)


def test_insert_at_the_time_of_a_delete_opens_a_new_row(spark):
    start = spark.createDataFrame([(1, "Ada")], "k BIGINT, name STRING")
    feed = spark.createDataFrame([(10, 1, "DELETE", None, _day(5), 1), (11, 1, "INSERT", "Bea", _day(5), 1),
                                  (12, 1, "UPDATE", "Cleo", _day(4), 2)],
                                 "change_id BIGINT, k BIGINT, op STRING, name STRING, changed_at TIMESTAMP_NTZ, batch_id INT")
    rows = scd2_history(start, feed, "k", ["name"], _day(1)).collect()
    assert sorted((r.name, r.valid_from, r.valid_to) for r in rows) == [("Ada", _day(1), _day(5)), ("Bea", _day(5), None)]


def test_days_ignore_clock_changes(spark):
    rows = spark.createDataFrame([(_day(9, 12), _day(11, 12)), (_day(11, 12), _day(9, 13))], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.d for r in rows.select(whole_days_between(F.col("a"), F.col("b")).alias("d")).collect()] == [2, -2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_visit_with_two_treatments_counts_once(spark, tmp_path):
    at = _day(2)
    spark.createDataFrame([(7, 70, 1, "Influenza", at, at, None), (7, 71, 1, "Influenza", at, at, None)],
                          "visitID BIGINT, TreatmentID BIGINT, staffID BIGINT, Diagnosis STRING, VisitDate TIMESTAMP_NTZ, "
                          "ingested_at TIMESTAMP_NTZ, Notes STRING").write.parquet(f"{tmp_path}/visits.parquet")
    spark.sql("SELECT CAST(id AS BIGINT) TreatmentID, 5L PatientID, 'x' TreatmentType, CAST(1 AS DECIMAL(12,2)) Cost, "
              "DATE'2024-03-02' TreatmentDate FROM range(70, 72)").write.parquet(f"{tmp_path}/treatments.parquet")
    assert [(r.PatientID, r.diagnoses, r.lookup_count) for r in patient_diagnosis_map(spark, str(tmp_path)).collect()] == [
        (5, {"Influenza": 1}, 1)]


def test_words_are_cut_before_they_are_lower_cased(spark, tmp_path):
    spark.createDataFrame([("a", "\u0130stanbul Good good", None, None, None), ("a", "good", None, None, None)],
                          "App STRING, Translated_Review STRING, Sentiment STRING, Sentiment_Polarity DOUBLE, "
                          "Sentiment_Subjectivity DOUBLE").write.parquet(f"{tmp_path}/app_reviews.parquet")
    got = {r.word: (r.occurrences, r.n_reviews) for r in review_word_frequency(spark, str(tmp_path)).collect()}
    assert got == {"\u0130stanbul".lower(): (1, 1), "good": (3, 2)}


def test_quoted_line_break_stays_in_its_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text('k,v\n1,"two\nlines"\n2,one\n')
    assert [tuple(r) for r in read_csv_typed(spark, str(tmp_path), "k INT, v STRING").collect()] == [(1, "two\nlines"), (2, "one")]


def test_null_keys_are_spread_in_a_left_join(spark):
    facts = spark.createDataFrame([(None, i) for i in range(40)] + [(1, 99)], "k BIGINT, v BIGINT")
    names = spark.createDataFrame([(1, "one")], "k BIGINT, name STRING")
    got = skew_split_join(facts, names, "k", "left").collect()
    assert len(got) == 41 and [r.name for r in got if r.name] == ["one"]


@pytest.mark.parametrize("often", [0, 1])
def test_visits_of_a_crowded_patient(spark, tmp_path, often):
    """With ``often``, one patient has every second treatment. Some visits come twice or lack an id, a treatment or a patient."""
    patient = f"CASE WHEN id % 50 = 7 THEN NULL WHEN {often} = 1 AND id % 2 = 0 THEN 0L ELSE id div 5 + 1 END"
    treatments = spark.sql(f"SELECT id TreatmentID, {patient} PatientID, 'x' TreatmentType, CAST(IF(id % 9 = 0, NULL, id) AS DECIMAL(12,2)) Cost, "
                           "DATE'2024-03-02' TreatmentDate FROM range(6000)")
    visits = spark.sql("SELECT IF(id % 40 = 3, NULL, id % 11900) visitID, id * 7 % 6100 TreatmentID, 1L staffID, 'Flu' Diagnosis, "
                       "TIMESTAMP_NTZ'2020-01-01 00:00:00' + make_dt_interval(CAST(id * 37 % 2000 AS INT)) VisitDate, "
                       "TIMESTAMP_NTZ'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) ingested_at, 'n' Notes FROM range(12000)")
    for name, rows in (("treatments", treatments), ("visits", visits)):
        pq.write_table(rows.toArrow(), f"{tmp_path}/{name}.parquet")
    episodes = patient_care_episodes(spark, str(tmp_path))
    if not often:
        # By patient for both scans and the grouping, by treatment for its first episode, and for the result.
        assert episodes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    assert_same(episodes, duck(str(tmp_path)), PATIENT_CARE_EPISODES_SQL)
    assert_same(patient_visit_gaps(spark, str(tmp_path)), duck(str(tmp_path)), PATIENT_VISIT_GAPS_SQL)
