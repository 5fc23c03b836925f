"""Jobs over the visit feed: clean-up, lateness, series, gaps, labels, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larch.functions.dates import to_minute, whole_days_between
from larch.functions.strings import long_words
from larch.operators.catalog import calendar_days
from larch.operators.layout import compact_files, file_inventory as list_files, TARGET_FILE_BYTES
from larch.operators.relational import earliest_per_key, latest_per_key, lookup_join
from larch.operators.windows import crowded_keys, is_crowded, ordered_scan
from larch.session import cut_lineage, run_dir
from larch.sources.csv import read_csv_typed
from larch.sources.files import append_text_archive, read_text_archive, write_text_archive
from larch.sources.sinks import publish_table, qualified, write_csv, write_parquet
from larch.sources.tables import SCHEMAS, Tables

VISIT_COLUMNS = ["visitID", "TreatmentID", "staffID", "Diagnosis", "VisitDate", "ingested_at", "Notes"]


def visit_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit id: the latest delivery; repeats and corrections resolved."""
    v = Tables(spark, data_dir).visits.where(F.col("visitID").isNotNull())
    latest = latest_per_key(v, "visitID", ["ingested_at", "Diagnosis", "Notes", "staffID",
                                           "TreatmentID", "VisitDate"])
    return latest.select(*VISIT_COLUMNS)


VISIT_LATEST_VERSION_SQL = """
SELECT visitID, TreatmentID, staffID, Diagnosis, VisitDate, ingested_at, Notes FROM (
  SELECT *, row_number() OVER (PARTITION BY visitID ORDER BY ingested_at DESC NULLS LAST,
        Diagnosis DESC NULLS LAST, Notes DESC NULLS LAST, staffID DESC NULLS LAST,
        TreatmentID DESC NULLS LAST, VisitDate DESC NULLS LAST) AS rn
  FROM visits WHERE visitID IS NOT NULL) WHERE rn = 1
"""


def late_visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: distinct visit rows that arrived over a day late, and the worst delay."""
    v = Tables(spark, data_dir).visits
    # The lateness filter is pushed below the distinct, so only late rows shuffle.
    late = v.distinct().where(F.col("ingested_at") > F.col("VisitDate") + F.expr("INTERVAL 1 DAY"))
    return (late.groupBy(F.to_date("ingested_at").alias("arrival_date"))
                .agg(F.count(F.lit(1)).alias("late_rows"),
                     F.max(whole_days_between(F.col("VisitDate"), F.col("ingested_at"))).alias("max_delay_days")))


LATE_VISIT_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS arrival_date, COUNT(*) AS late_rows,
       CAST(MAX(floor(epoch_us(ingested_at - VisitDate) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT * FROM visits) WHERE ingested_at > VisitDate + INTERVAL 1 DAY
GROUP BY 1
"""


def daily_visit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per calendar day over the whole span, empty days as 0, in date order."""
    v = Tables(spark, data_dir).visits.where(F.col("visitID").isNotNull())
    first = v.groupBy("visitID").agg(F.to_date(F.min("VisitDate")).alias("day"))
    counts = first.groupBy("day").agg(F.count(F.lit(1)).alias("visits"))
    return (calendar_days(counts, "day").join(counts, "day", "left")
                    .select("day", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"))
                    .orderBy("day"))


DAILY_VISIT_SERIES_SQL = """
WITH f AS (SELECT visitID, CAST(MIN(VisitDate) AS DATE) AS day FROM visits WHERE visitID IS NOT NULL GROUP BY 1),
c AS (SELECT day, COUNT(*) AS visits FROM f GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT cal.day, COALESCE(c.visits, 0) AS visits FROM cal LEFT JOIN c ON cal.day = c.day ORDER BY cal.day
"""


def _first_visits_with_patient(t: Tables) -> DataFrame:
    visits = t.visits.where(F.col("visitID").isNotNull()).select("visitID", "VisitDate", "TreatmentID")
    first = earliest_per_key(visits, "visitID", ["VisitDate", "TreatmentID"])
    owners = t.treatments.select("TreatmentID", "PatientID").where(F.col("PatientID").isNotNull())
    return lookup_join(first, owners, "TreatmentID", hot_source=t.visits)


def patient_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each visit of a patient, whole days since the patient's previous visit."""
    # Stored once, for the search for crowded patients and the scan itself.
    visits = cut_lineage(_first_visits_with_patient(Tables(spark, data_dir)).select("PatientID", "visitID", "VisitDate"))
    # A patient with very many visits is split across tasks (see ordered_scan).
    scanned = ordered_scan(visits, "PatientID", [F.col("VisitDate").asc(), F.col("visitID").asc()],
                           ["VisitDate"], n_back=1, crowded=crowded_keys(visits, "PatientID"))
    prev = F.to_date(F.col("_prev1.VisitDate"))
    return scanned.select("PatientID", "visitID", "VisitDate",
                          F.datediff(F.to_date("VisitDate"), prev).alias("gap_days"))


PATIENT_VISIT_GAPS_SQL = """
WITH f AS (SELECT visitID, arg_min(TreatmentID, (VisitDate, TreatmentID)) AS TreatmentID, MIN(VisitDate) AS VisitDate
           FROM visits WHERE visitID IS NOT NULL GROUP BY visitID),
p AS (SELECT t.PatientID, f.visitID, f.VisitDate FROM f JOIN treatments t ON f.TreatmentID = t.TreatmentID
      WHERE t.PatientID IS NOT NULL)
SELECT PatientID, visitID, VisitDate,
       CAST(date_diff('day', CAST(lag(VisitDate) OVER (PARTITION BY PatientID ORDER BY VisitDate, visitID) AS DATE),
                      CAST(VisitDate AS DATE)) AS INTEGER) AS gap_days
FROM p
"""


def _treated_episodes(visits: DataFrame, gap_days: int, crowded: list[int] | None) -> DataFrame:
    """Per patient, ``episode`` and treatment: ``first`` and ``last`` visit, number of visits and the treatment's cost."""
    order = [F.col("VisitDate").asc(), F.col("visitID").asc()]
    pause = F.datediff(F.to_date("VisitDate"), F.to_date("_prev1.VisitDate"))
    opened = ordered_scan(visits, "PatientID", order, ["VisitDate"], crowded=crowded).select(
        *visits.columns, F.coalesce(pause > gap_days, F.lit(True)).cast("int").alias("opens"))
    numbered = ordered_scan(opened, "PatientID", order, ["VisitDate"], sums=["opens"], crowded=crowded)
    return numbered.groupBy("PatientID", F.col("_run_sum_opens").cast("int").alias("episode"), "TreatmentID").agg(
        F.min("VisitDate").alias("first"), F.max("VisitDate").alias("last"), F.count(F.lit(1)).alias("n"), F.first("Cost").alias("Cost"))


def patient_care_episodes(spark: SparkSession, data_dir: str, gap_days: int = 30) -> DataFrame:
    """Episodes of care: a patient's visits with no more than ``gap_days`` between one and the next.

    Each treatment's cost counts once, in the episode of its first visit.
    """
    t = Tables(spark, data_dir)
    costs = t.treatments.where("PatientID IS NOT NULL").select("TreatmentID", "PatientID", "Cost")
    # Stored once, for the search for crowded patients and the scans.
    visits = cut_lineage(lookup_join(visit_latest_version(spark, data_dir).select("visitID", "TreatmentID", "VisitDate"), costs,
                                     "TreatmentID", hot_source=t.visits))
    crowded = crowded_keys(visits, "PatientID")
    # All other patients stay whole, so one shuffle serves both scans and the grouping. Such a task holds
    # sorted visits and their groups at once, so it gets half the usual share of rows.
    whole = visits.where(~is_crowded("PatientID", crowded)) if crowded else visits
    partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    treated = _treated_episodes(whole.repartition(partitions, "PatientID"), gap_days, crowded=[])
    if crowded:
        treated = treated.union(_treated_episodes(visits.where(is_crowded("PatientID", crowded)), gap_days, crowded=None))
    # Episodes are numbered in time order, so a treatment's first visit lies in its lowest one.
    lowest = F.min("episode").over(Window.partitionBy("TreatmentID"))
    counted = treated.withColumn("Cost", F.when(F.col("episode") == lowest, F.col("Cost")))
    return counted.groupBy("PatientID", "episode").agg(
        F.min("first").alias("first_visit"), F.max("last").alias("last_visit"), F.sum("n").alias("visits"),
        F.coalesce(F.sum("Cost"), F.lit(0)).cast("decimal(22,2)").alias("cost"))


PATIENT_CARE_EPISODES_SQL = f"""
WITH l AS ({VISIT_LATEST_VERSION_SQL}),
p AS (SELECT l.visitID, l.VisitDate, t.* FROM l JOIN treatments t ON l.TreatmentID = t.TreatmentID WHERE t.PatientID IS NOT NULL),
o AS (SELECT *, date_diff('day', CAST(lag(VisitDate) OVER w AS DATE), CAST(VisitDate AS DATE)) AS pause,
             row_number() OVER (PARTITION BY TreatmentID ORDER BY VisitDate, visitID) AS n
      FROM p WINDOW w AS (PARTITION BY PatientID ORDER BY VisitDate, visitID)),
e AS (SELECT *, SUM(CASE WHEN pause <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY PatientID ORDER BY VisitDate, visitID) AS episode FROM o)
SELECT PatientID, CAST(episode AS INTEGER) AS episode, MIN(VisitDate) AS first_visit, MAX(VisitDate) AS last_visit, COUNT(*) AS visits,
       CAST(COALESCE(SUM(Cost) FILTER (n = 1), 0) AS DECIMAL(22,2)) AS cost
FROM e GROUP BY PatientID, episode
"""


def first_visit_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest visit time per patient and the number of distinct visits at that time."""
    t = Tables(spark, data_dir)
    joined = lookup_join(t.visits.select("visitID", "TreatmentID", "VisitDate"),
                         t.treatments.select("TreatmentID", "PatientID").where(F.col("PatientID").isNotNull()),
                         "TreatmentID", hot_source=t.visits)
    # Two partial-aggregated steps: per (patient, time), then the earliest per patient.
    per_time = joined.groupBy("PatientID", "VisitDate").agg(F.count_distinct("visitID").alias("n"))
    best = per_time.groupBy("PatientID").agg(F.min(F.struct("VisitDate", "n")).alias("_b"))
    return best.select("PatientID", F.col("_b.VisitDate").alias("first_visit"),
                       F.col("_b.n").alias("visits_at_first"))


FIRST_VISIT_PER_PATIENT_SQL = """
WITH j AS (SELECT t.PatientID, v.visitID, v.VisitDate FROM visits v JOIN treatments t ON v.TreatmentID = t.TreatmentID
           WHERE t.PatientID IS NOT NULL),
m AS (SELECT PatientID, MIN(VisitDate) AS first_visit FROM j GROUP BY 1)
SELECT m.PatientID, m.first_visit,
       (SELECT COUNT(DISTINCT visitID) FROM j WHERE j.PatientID = m.PatientID AND j.VisitDate = m.first_visit) AS visits_at_first
FROM m
"""


def patient_diagnosis_map(spark: SparkSession, data_dir: str, lookup: str = "Influenza") -> DataFrame:
    """Per patient, a map from diagnosis to visit count and the count of one diagnosis."""
    from larch.functions.arrays import counts_lookup

    t = Tables(spark, data_dir)
    pairs = (t.visits.where(F.col("visitID").isNotNull() & F.col("Diagnosis").isNotNull())
               .select("visitID", "Diagnosis", "TreatmentID").distinct())
    owned = lookup_join(pairs, t.treatments.select("TreatmentID", "PatientID").where(F.col("PatientID").isNotNull()),
                        "TreatmentID", hot_source=t.visits)
    # A visit delivered with two treatments of one patient still counts once.
    counts = (owned.select("PatientID", "Diagnosis", "visitID").distinct()
              .groupBy("PatientID", "Diagnosis").agg(F.count(F.lit(1)).alias("n")))
    # One entry per distinct diagnosis of the patient: bounded by the diagnosis vocabulary.
    maps = counts.groupBy("PatientID").agg(
        F.map_from_entries(F.collect_list(F.struct("Diagnosis", "n"))).alias("diagnoses"))
    return maps.withColumn("lookup_count", counts_lookup(F.col("diagnoses"), lookup).cast("bigint"))


PATIENT_DIAGNOSIS_MAP_SQL = """
WITH pairs AS (SELECT DISTINCT visitID, Diagnosis, TreatmentID FROM visits WHERE visitID IS NOT NULL AND Diagnosis IS NOT NULL),
c AS (SELECT t.PatientID, p.Diagnosis, COUNT(DISTINCT p.visitID) AS n FROM pairs p JOIN treatments t ON p.TreatmentID = t.TreatmentID
      WHERE t.PatientID IS NOT NULL GROUP BY 1, 2)
SELECT PatientID, map_from_entries(list(struct_pack(k := Diagnosis, v := n))) AS diagnoses,
       COALESCE(SUM(n) FILTER (WHERE Diagnosis = 'Influenza'), 0) AS lookup_count
FROM c GROUP BY PatientID
"""


def staff_visit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit as 'StaffName @ yyyy-MM-dd HH:mm' from its earliest delivery."""
    t = Tables(spark, data_dir)
    # Among deliveries at the earliest time, one that names its staff member wins.
    visits = (t.visits.where(F.col("visitID").isNotNull())
               .select("visitID", "VisitDate", F.col("staffID").isNull().alias("_no_staff"), "staffID"))
    first = earliest_per_key(visits, "visitID", ["VisitDate", "_no_staff", "staffID"]).drop("_no_staff")
    named = lookup_join(first, t.staffs.select("staffID", "StaffName"), "staffID", how="left",
                        hot_source=t.visits)
    name = F.coalesce(F.col("StaffName"), F.lit("unknown"))
    return named.select("visitID", F.concat(name, F.lit(" @ "), to_minute(F.col("VisitDate"))).alias("label"))


STAFF_VISIT_LABELS_SQL = """
WITH f AS (SELECT visitID, VisitDate, staffID,
                  row_number() OVER (PARTITION BY visitID ORDER BY VisitDate, staffID NULLS LAST) AS rn
           FROM visits WHERE visitID IS NOT NULL)
SELECT f.visitID, COALESCE(s.StaffName, 'unknown') || ' @ ' || strftime(f.VisitDate, '%Y-%m-%d %H:%M') AS label
FROM f LEFT JOIN staffs s ON f.staffID = s.staffID WHERE f.rn = 1
"""


def notes_long_words(spark: SparkSession, data_dir: str, min_length: int = 5) -> DataFrame:
    """For each distinct note, its pieces of at least ``min_length`` characters, space-joined."""
    notes = Tables(spark, data_dir).visits.where(F.col("Notes").isNotNull()).select("Notes").distinct()
    return notes.withColumn("long_words", long_words(F.col("Notes"), min_length))


def visits_compaction(spark: SparkSession, data_dir: str,
                      target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the visit table's files as about bytes / target files in a new location."""
    t = Tables(spark, data_dir)
    dest = f"{run_dir(spark, 'visits_compaction')}/visits"
    return compact_files(spark, t.path("visits"), dest, target_file_bytes)


def visits_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export visits as headerless CSV (plus a Parquet copy) and read the CSV back."""
    t = Tables(spark, data_dir)
    base = run_dir(spark, "visits_export")
    visits = t.visits
    write_csv(visits, f"{base}/csv", header=False)
    write_parquet(visits, f"{base}/parquet")
    return read_csv_typed(spark, f"{base}/csv", SCHEMAS["visits"], header=False)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit table's files with path, size and modification time."""
    return list_files(spark, Tables(spark, data_dir).path("visits"))


def visit_archive_view(spark: SparkSession, data_dir: str, cutover: str = "2024-01-01 00:00:00") -> DataFrame:
    """The stored view ``visit_archive_report`` over an archive that gains its notes at ``cutover``.

    Visits before ``cutover`` are loaded into an empty typed table without
    notes; then the table gets the column and takes all other visits.
    """
    visits = Tables(spark, data_dir).visits
    before = F.coalesce(F.col("VisitDate") < F.lit(cutover).cast("timestamp_ntz"), F.lit(False))
    archive, view = qualified("visit_archive"), qualified("visit_archive_report")
    publish_table(spark.createDataFrame([], visits.drop("Notes").schema), "visit_archive")
    visits.where(before).drop("Notes").write.insertInto(archive)
    spark.sql(f"ALTER TABLE {archive} ADD COLUMNS (Notes STRING)")
    visits.where(~before).select(*spark.table(archive).columns).write.insertInto(archive)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS "
              f"SELECT visitID, Diagnosis, VisitDate, Notes FROM {archive} WHERE visitID IS NOT NULL")
    return spark.table(view)


VISIT_ARCHIVE_VIEW_SQL = """
SELECT visitID, Diagnosis, VisitDate, CASE WHEN VisitDate < TIMESTAMP '2024-01-01' THEN NULL ELSE Notes END AS Notes
FROM visits WHERE visitID IS NOT NULL
"""


def notes_text_archive(spark: SparkSession, data_dir: str, cutover: str = "2024-01-01 00:00:00") -> DataFrame:
    """Keep the visit notes as plain text in the archive ``visit_notes``, and count its different lines.

    Notes of visits before ``cutover`` replace an earlier archive, all others
    are appended, each as one line.
    """
    visits = Tables(spark, data_dir).visits
    older = F.coalesce(F.col("VisitDate") < F.lit(cutover).cast("timestamp_ntz"), F.lit(False))
    write_text_archive(visits.where(older).select("Notes"), "visit_notes")
    append_text_archive(visits.where(~older).select("Notes"), "visit_notes")
    return read_text_archive(spark, "visit_notes").groupBy("line").agg(F.count(F.lit(1)).alias("copies"))


NOTES_TEXT_ARCHIVE_SQL = r"""
SELECT regexp_replace(Notes, '\r\n|\r|\n', ' ', 'g') AS line, COUNT(*) AS copies FROM visits WHERE Notes IS NOT NULL GROUP BY line
"""
