import datetime as dt
import tempfile

from pyspark.sql import functions as F

from larch.operators.changes import final_state, normalize_feed
from larch.streaming.patient_feed import applied_changes, maintain_patient_state

FEED_DDL = ("change_id BIGINT, PatientID BIGINT, op STRING, Name STRING, City STRING, "
            "changed_at TIMESTAMP_NTZ, batch_id INT")


def _t(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


# Made-up change rows for the test: redelivered copies, lower-case ops, a late
# change older than a delete, a key changed twice in one batch, nulls.
FEED = [
    (1, 1, "UPDATE", "Ann", "Oslo", _t(1), 1),
    (1, 1, "UPDATE", "Ann", "Oslo", _t(1), 1),
    (2, 2, "delete", None, None, _t(1, 5), 1),
    (3, 9, "INSERT", "Neo", None, _t(2), 2),
    (4, 9, "update", "Neo", "Rome", _t(2, 3), 2),
    (5, 3, "DELETE", None, None, _t(3, 12), 3),
    (6, 3, "UPDATE", "Late", "Bern", _t(3, 1), 4),
    (7, 4, "UPDATE", "Dee", None, _t(4), 4),
]
PATIENTS = [(1, "A", "X"), (2, "B", "Y"), (3, "C", "Z"), (4, "D", None), (5, "E", "W")]


def _land(spark, rows, folder):
    df = spark.createDataFrame(rows, FEED_DDL)
    for b in sorted({r[-1] for r in rows}):
        df.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{folder}/batch_{b:03d}")


def test_stream_equals_batch_and_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="larch-stream-test-")
    patients = spark.createDataFrame(PATIENTS, "PatientID BIGINT, Name STRING, City STRING")
    _land(spark, [r for r in FEED if r[-1] <= 2], f"{base}/landing")
    maintain_patient_state(spark, patients, f"{base}/landing/*", f"{base}/out", max_files_per_trigger=1)
    assert {r.PatientID for r in applied_changes(spark, f"{base}/out").collect()} == {1, 2, 9}
    # A restart reads only the files that landed since; one change is delivered again.
    _land(spark, [r for r in FEED if r[-1] > 2], f"{base}/landing")
    spark.createDataFrame(FEED[:1], FEED_DDL).write.parquet(f"{base}/landing/again")
    state = maintain_patient_state(spark, patients, f"{base}/landing/*", f"{base}/out", max_files_per_trigger=1)
    want = final_state(patients, normalize_feed(spark.createDataFrame(FEED, FEED_DDL)), "PatientID", ["Name", "City"])
    assert sorted(tuple(r) for r in state.collect()) == sorted(tuple(r) for r in want.collect())
    # Key 2 is deleted; key 3's late UPDATE is older than its DELETE, so it stays deleted.
    assert {r.PatientID for r in state.collect()} == {1, 4, 5, 9}
    assert applied_changes(spark, f"{base}/out").count() == len(set(FEED))


def test_late_change_cannot_resurrect_deleted_key(spark):
    base = tempfile.mkdtemp(prefix="larch-stream-test-")
    patients = spark.createDataFrame([(1, "A", "X")], "PatientID BIGINT, Name STRING, City STRING")
    rows = [(1, 1, "DELETE", None, None, _t(5), 1), (2, 1, "UPDATE", "Old", "Q", _t(4), 2)]
    _land(spark, rows, f"{base}/landing")
    state = maintain_patient_state(spark, patients, f"{base}/landing/*", f"{base}/out",
                                   max_files_per_trigger=1)
    assert state.count() == 0


def test_a_batch_writes_only_the_keys_it_changes(spark):
    base = tempfile.mkdtemp(prefix="larch-stream-test-")
    # A made-up roster; the first batch changes many patients, the second a single one.
    patients = spark.createDataFrame([(k, f"n{k}", "c") for k in range(200)], "PatientID BIGINT, Name STRING, City STRING")
    _land(spark, [(k, k, "UPDATE", "Old", "d", _t(2), 1) for k in range(100)], f"{base}/landing")
    maintain_patient_state(spark, patients, f"{base}/landing/*", f"{base}/out")
    _land(spark, [(900, 7, "UPDATE", "New", "d", _t(3), 2)], f"{base}/landing")
    got = {r.PatientID: r.Name for r in maintain_patient_state(spark, patients, f"{base}/landing/*", f"{base}/out").collect()}
    assert len(got) == 200 and (got[7], got[8], got[150]) == ("New", "Old", "n150")
    written = spark.read.parquet(f"{base}/out/decided").groupBy("batch").count().collect()
    assert sorted(r["count"] for r in written if r["count"]) == [1, 100]


def test_no_feed_leaves_the_patients_as_they_are(spark):
    base = tempfile.mkdtemp(prefix="larch-stream-test-")
    spark.createDataFrame([], FEED_DDL).write.parquet(f"{base}/landing/empty")
    patients = spark.createDataFrame([(1, "A", "X")], "PatientID BIGINT, Name STRING, City STRING")
    state = maintain_patient_state(spark, patients, f"{base}/landing/*", f"{base}/out")
    assert [tuple(r) for r in state.collect()] == [(1, "A", "X", None)]
