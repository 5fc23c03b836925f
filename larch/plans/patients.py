"""Patient dimension maintenance from the patient change feed.

The feed arrives as numbered batches of INSERT / UPDATE / DELETE rows, with
redelivered copies, mixed-case ``op`` values and late stamps. Every job starts
from the distinct patients rows as ``(PatientID, Name, City)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larch.functions.sql_functions import fold_accents
from larch.functions.strings import BLANKS_PATTERN
from larch.operators import scd
from larch.operators.changes import cdc_capture, final_state, normalize_feed, redirect_inserts, upserts
from larch.operators.dml import merge_upsert
from larch.operators.relational import latest_per_key, lookup_join
from larch.plans.visits import VISIT_LATEST_VERSION_SQL, visit_latest_version
from larch.session import run_dir
from larch.sources.sinks import publish_table, write_parquet
from larch.sources.tables import Tables

KEY = "PatientID"
ATTRS = ["Name", "City"]
FEED_ORDER = ["batch_id", "changed_at", "change_id"]
DIMENSION_START = "2024-12-01 00:00:00"
AS_OF_DEFAULT = "2025-01-15 12:00:00"
CLOCK = "2025-01-01 00:00:00"


def patient_base(t: Tables) -> DataFrame:
    return t.patients.select(KEY, *ATTRS).distinct()


def patient_feed(t: Tables) -> DataFrame:
    return normalize_feed(t.patient_feed)


def current_patients(t: Tables) -> DataFrame:
    """State after the whole feed: per key the change greatest in (changed_at, change_id)."""
    return final_state(patient_base(t), patient_feed(t), KEY, ATTRS)


def patient_merge_upsert(spark: SparkSession, data_dir: str, batch: int = 1) -> DataFrame:
    """MERGE one feed batch's upserts into the patient table, with the action taken."""
    t = Tables(spark, data_dir)
    src = upserts(patient_feed(t)).where(F.col("batch_id") == batch)
    latest = latest_per_key(src.select(KEY, *ATTRS, "changed_at", "change_id"), KEY,
                            ["changed_at", "change_id"])
    return merge_upsert(patient_base(t), latest.select(KEY, *ATTRS), [KEY], ATTRS,
                        action_col="action")


def patient_scd0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 0: existing patients never change; new keys enter from their first upsert."""
    t = Tables(spark, data_dir)
    return scd.scd0(patient_base(t), patient_feed(t), KEY, ATTRS, FEED_ORDER)


def patient_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1: the latest upsert per key overwrites; no history."""
    t = Tables(spark, data_dir)
    return scd.scd1(patient_base(t), patient_feed(t), KEY, ATTRS, FEED_ORDER).select(KEY, *ATTRS)


def patient_scd3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3: original City kept; the latest differing City in current_city."""
    t = Tables(spark, data_dir)
    return scd.scd3(patient_base(t), patient_feed(t), KEY, "City", "current_city", FEED_ORDER)


def patient_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients whose key is absent from the current feed state."""
    t = Tables(spark, data_dir)
    return scd.soft_delete_missing(patient_base(t), current_patients(t), KEY)


def patient_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate numbers after the current maximum for keys first inserted by the feed."""
    t = Tables(spark, data_dir)
    base = t.patients
    new_keys = (patient_feed(t).where(F.col("op") == "INSERT").select(KEY)
                .join(base.select(KEY), KEY, "left_anti"))
    top = base.select(F.max(KEY)).scalar()
    return scd.dense_numbering(new_keys, KEY, top, "dim_key")


PATIENT_SURROGATE_KEYS_SQL = """
WITH m AS (SELECT MAX(PatientID) AS m FROM patients),
k AS (SELECT DISTINCT PatientID FROM patient_feed WHERE upper(op) = 'INSERT'
      AND PatientID NOT IN (SELECT PatientID FROM patients WHERE PatientID IS NOT NULL))
SELECT PatientID, m.m + row_number() OVER (ORDER BY PatientID) AS dim_key FROM k, m
"""


def patient_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, deletes and update images between the patient table and its feed state."""
    t = Tables(spark, data_dir)
    return cdc_capture(patient_base(t), current_patients(t), [KEY], ATTRS)


def patient_insert_redirect(spark: SparkSession, data_dir: str, clock: str = CLOCK,
                            predicate: Column | None = None) -> DataFrame:
    """Divert incoming INSERT rows to the time-stamped table ``redirected_patient_inserts``.

    ``predicate`` picks the rows to divert, all by default. Only when it lets
    rows through is a patient table with them published, ``extended_patients``.
    """
    t = Tables(spark, data_dir)
    incoming = patient_feed(t).where(F.col("op") == "INSERT").select("change_id", KEY, *ATTRS)
    side, passed = redirect_inserts(incoming, F.lit(clock).cast("timestamp_ntz"), predicate)
    if predicate is not None and not passed.isEmpty():
        publish_table(t.patients.unionByName(passed.select(KEY, *ATTRS), allowMissingColumns=True),
                      "extended_patients")
    return publish_table(side, "redirected_patient_inserts")


PATIENT_INSERT_REDIRECT_SQL = """
SELECT DISTINCT change_id, PatientID, Name, City, TIMESTAMP '2025-01-01 00:00:00' AS InsertedAt
FROM (SELECT DISTINCT * FROM patient_feed) WHERE upper(op) = 'INSERT'
"""


# --------------------------------------------------------------------------
# Type 2 dimension
# --------------------------------------------------------------------------

def build_patient_dimension(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Apply the feed's batches in order and persist the dimension after each batch.

    One sorted pass folds every key's changes; the row versions are written
    partitioned by the batch that produced them, so the dimension after any
    batch ``b`` is readable (:func:`larch.operators.scd.scd2_as_of_batch`) and
    unchanged rows are never rewritten. Returns the written version table.
    """
    t = Tables(spark, data_dir)
    history = scd.scd2_history(patient_base(t), patient_feed(t), KEY, ATTRS, DIMENSION_START)
    write_parquet(scd.scd2_versions(history), out_dir, partition_by=["batch"])
    return spark.read.parquet(out_dir)


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = build_patient_dimension(spark, data_dir, f"{run_dir(spark, 'patient_scd2')}/versions")
    return scd.scd2_as_of_batch(versions)


def patient_scd2_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 patient dimension after all feed batches."""
    return _dimension(spark, data_dir).select(
        "s_key", KEY, *ATTRS, "valid_from", "valid_to", "is_current")


def patient_dimension_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF_DEFAULT) -> DataFrame:
    """Each patient's dimension row valid at ``at`` (half-open intervals)."""
    dim = _dimension(spark, data_dir)
    return scd.scd2_point_in_time(dim, at).select(KEY, *ATTRS, "valid_from")


def patient_dimension_after_batch(spark: SparkSession, data_dir: str, batch: int = 15) -> DataFrame:
    """The type-2 dimension as it stood after feed batch ``batch``, from the stored row versions.

    A number below the first batch gives the starting rows.
    """
    versions = build_patient_dimension(spark, data_dir, f"{run_dir(spark, 'patient_scd2')}/versions")
    return scd.scd2_as_of_batch(versions, max(batch, scd.START_BATCH)).select(
        KEY, *ATTRS, "valid_from", "valid_to", "is_current")


def patient_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of a patient's name, without accents and in lower case, with the patient's id."""
    names = Tables(spark, data_dir).patients.where("Name IS NOT NULL").select("Name", KEY).distinct()
    words = F.split(fold_accents("Name"), BLANKS_PATTERN)
    return names.select(F.explode(words).alias("word"), KEY).where("word <> ''").distinct()


def visit_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table ``visit_facts``: each visit with its hospital and the patient's version of that time.

    A visit before the patient's first version takes the first one; where no
    version was valid, as after a delete, the version's columns are null.
    """
    t = Tables(spark, data_dir)
    visits = visit_latest_version(spark, data_dir).select("visitID", "VisitDate", "TreatmentID", "staffID")
    known = lookup_join(visits, t.treatments.select("TreatmentID", KEY), "TreatmentID", "left", hot_source=t.visits)
    known = lookup_join(known, t.staffs.select("staffID", "HospitalID"), "staffID", "left", hot_source=t.visits)
    first = F.row_number().over(Window.partitionBy(KEY).orderBy("valid_from")) == 1
    versions = _dimension(spark, data_dir).select(F.col(KEY).alias("_key"), "s_key", "valid_from", "valid_to", "City", first.alias("_first"))
    valid = ((F.col(KEY) == F.col("_key")) & (F.col("_first") | (F.col("valid_from") <= F.col("VisitDate")))
             & (F.col("valid_to").isNull() | (F.col("VisitDate") < F.col("valid_to"))))
    facts = known.join(versions, valid, "left")
    return publish_table(facts.select("visitID", "VisitDate", "HospitalID", KEY, "s_key", "valid_from", "City"), "visit_facts")


# Over the dimension's rows as a table ``patient_dimension``.
VISIT_FACT_LOAD_SQL = f"""
WITH v AS ({VISIT_LATEST_VERSION_SQL}),
d AS (SELECT *, row_number() OVER (PARTITION BY PatientID ORDER BY valid_from) AS n FROM patient_dimension)
SELECT v.visitID, v.VisitDate, s.HospitalID, t.PatientID, d.s_key, d.valid_from, d.City
FROM v LEFT JOIN treatments t ON v.TreatmentID = t.TreatmentID LEFT JOIN staffs s ON v.staffID = s.staffID
LEFT JOIN d ON d.PatientID = t.PatientID AND (d.n = 1 OR d.valid_from <= v.VisitDate) AND (d.valid_to IS NULL OR v.VisitDate < d.valid_to)
"""
