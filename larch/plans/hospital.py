"""Reporting marts over the silver hospital tables.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the silver
tables as ``<name>.parquet``, and returns a lazy DataFrame. Joins to the staff
dimension go through :func:`lookup_join` because one staff member (the triage
desk) holds a large share of all visits. Aggregations rely on Spark's
map-side partial aggregation, so hot groups never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.operators.relational import lookup_join, min_per_group, top_n_per_group
from larch.sources.sinks import describe_table, publish_table, register_external_table, write_parquet
from larch.sources.tables import Tables
from larch.session import run_dir

GOLD_TABLE = "hospital_treatment_cost"
MONEY = "decimal(22,2)"


# --------------------------------------------------------------------------
# Gold table: treatment cost per hospital name and treatment type
# --------------------------------------------------------------------------

def visits_with_hospital(t: Tables, visit_cols: list[str]) -> DataFrame:
    """Visits (selected columns) with the HospitalID and HospitalName of their staff member."""
    visits = t.visits.select(*visit_cols).where(F.col("staffID").isNotNull())
    staffs = t.staffs.select("staffID", "HospitalID").where(F.col("HospitalID").isNotNull())
    hospitals = t.hospitals.select("HospitalID", "HospitalName")
    with_staff = lookup_join(visits, staffs, "staffID", hot_source=t.visits)
    return lookup_join(with_staff, hospitals, "HospitalID")


def gold_rows(t: Tables) -> DataFrame:
    """Sum of treatment cost over treatments ⋈ visits ⋈ staffs ⋈ hospitals.

    A treatment's cost counts once per joined visit row, as the published
    table has always computed it. Names and types are grouped as stored.
    """
    vh = visits_with_hospital(t, ["TreatmentID", "staffID"]).where(F.col("TreatmentID").isNotNull())
    treatments = t.treatments.select("TreatmentID", "TreatmentType", "Cost")
    joined = lookup_join(vh, treatments, "TreatmentID", hot_source=t.visits)
    return (joined.groupBy("HospitalName", "TreatmentType")
                  .agg(F.sum("Cost").cast(MONEY).alias("TreatmentCost")))


GOLD_TREATMENT_COST_SQL = """
SELECT h.HospitalName, t.TreatmentType, CAST(SUM(t.Cost) AS DECIMAL(22,2)) AS TreatmentCost
FROM treatments t
JOIN visits v ON t.TreatmentID = v.TreatmentID
JOIN staffs s ON v.staffID = s.staffID
JOIN hospitals h ON s.HospitalID = h.HospitalID
GROUP BY h.HospitalName, t.TreatmentType
"""


def hospital_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from the silver tables and publish it (replacing it)."""
    gold = gold_rows(Tables(spark, data_dir))
    return publish_table(gold, GOLD_TABLE)


def cheapest_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each treatment type, the hospitals with the lowest total cost (ties kept)."""
    gold = gold_rows(Tables(spark, data_dir))
    return min_per_group(gold, "TreatmentType", "TreatmentCost").select(
        "HospitalName", "TreatmentType", "TreatmentCost")


CHEAPEST_HOSPITAL_SQL = f"""
WITH gold AS ({GOLD_TREATMENT_COST_SQL}),
kept AS (SELECT * FROM gold WHERE TreatmentType IS NOT NULL AND TreatmentCost IS NOT NULL),
lowest AS (SELECT TreatmentType, MIN(TreatmentCost) AS TreatmentCost FROM kept GROUP BY TreatmentType)
SELECT k.HospitalName, k.TreatmentType, k.TreatmentCost
FROM kept k JOIN lowest l ON k.TreatmentType = l.TreatmentType AND k.TreatmentCost = l.TreatmentCost
"""


def treatment_cost_for_type(spark: SparkSession, data_dir: str,
                            treatment_type: str = "Surgery") -> DataFrame:
    """Gold rows of one treatment type, through SQL with a bound parameter."""
    gold = gold_rows(Tables(spark, data_dir))
    return spark.sql(
        "SELECT HospitalName, TreatmentType, min(TreatmentCost) AS TreatmentCost "
        "FROM {gold} WHERE TreatmentType = :ttype GROUP BY HospitalName, TreatmentType",
        args={"ttype": treatment_type}, gold=gold)


TREATMENT_COST_FOR_TYPE_SQL = f"""
WITH gold AS ({GOLD_TREATMENT_COST_SQL})
SELECT HospitalName, TreatmentType, MIN(TreatmentCost) AS TreatmentCost
FROM gold WHERE TreatmentType = 'Surgery' GROUP BY HospitalName, TreatmentType
"""


def gold_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the gold rows to a path, register an external table over it, read it by name.

    A catalog-managed copy is saved as well. Dropping the external table
    leaves its files in place.
    """
    gold = gold_rows(Tables(spark, data_dir))
    path = f"{run_dir(spark, 'gold_external')}/{GOLD_TABLE}"
    write_parquet(gold, path)
    publish_table(spark.read.parquet(path), f"{GOLD_TABLE}_managed")
    return register_external_table(spark, f"{GOLD_TABLE}_external", path)


def describe_gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the published gold table, in table order."""
    hospital_gold_build(spark, data_dir)
    return describe_table(spark, GOLD_TABLE)


# --------------------------------------------------------------------------
# Patient and treatment marts
# --------------------------------------------------------------------------

def patient_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per (PatientID, Name); patients without a treatment drop out."""
    t = Tables(spark, data_dir)
    patients = t.patients.select("PatientID", "Name")
    treatments = t.treatments.select("PatientID", "Cost")
    # Pre-aggregate the treatments per patient before the join: each copy of a
    # patient row then adds the same per-patient total, as the row-level join would.
    per_patient = (treatments.where(F.col("PatientID").isNotNull())
                   .groupBy("PatientID").agg(F.sum("Cost").alias("_cost")))
    per_copy = patients.join(per_patient, "PatientID")
    return (per_copy.groupBy("PatientID", "Name")
                    .agg(F.sum("_cost").cast(MONEY).alias("TotalTreatmentCost")))


PATIENT_TOTAL_COST_SQL = """
SELECT p.PatientID, p.Name, CAST(SUM(t.Cost) AS DECIMAL(22,2)) AS TotalTreatmentCost
FROM patients p JOIN treatments t ON p.PatientID = t.PatientID
GROUP BY p.PatientID, p.Name
"""


def average_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of discharge minus admission in days over all patient rows."""
    p = Tables(spark, data_dir).patients
    return p.agg(F.avg(F.datediff("formatted_date", "StartDate").cast("double"))
                 .alias("AverageLengthOfStay"))


AVERAGE_LENGTH_OF_STAY_SQL = """
SELECT AVG(CAST(date_diff('day', StartDate, formatted_date) AS DOUBLE)) AS AverageLengthOfStay
FROM patients
"""


def visits_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null visit ids per diagnosis over patients ⋈ treatments ⋈ visits."""
    t = Tables(spark, data_dir)
    # Copies of a patient row multiply its visits; count copies per patient first.
    patient_copies = (t.patients.where(F.col("PatientID").isNotNull())
                       .groupBy("PatientID").agg(F.count(F.lit(1)).alias("_copies")))
    treated = t.treatments.select("TreatmentID", "PatientID").join(patient_copies, "PatientID")
    visits = (t.visits.where(F.col("TreatmentID").isNotNull())
               .groupBy("TreatmentID", "Diagnosis")
               .agg(F.count("visitID").alias("_visits")))
    joined = visits.join(treated.select("TreatmentID", "_copies"), "TreatmentID")
    return (joined.groupBy("Diagnosis")
                  .agg(F.sum(F.col("_visits") * F.col("_copies")).cast("bigint").alias("visitFrequency")))


VISITS_BY_DIAGNOSIS_SQL = """
SELECT v.Diagnosis, COUNT(v.visitID) AS visitFrequency
FROM patients p JOIN treatments t ON p.PatientID = t.PatientID
JOIN visits v ON t.TreatmentID = v.TreatmentID
GROUP BY v.Diagnosis
"""


def cost_by_treatment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and total cost per treatment type, highest total first."""
    t = Tables(spark, data_dir).treatments
    return (t.groupBy("TreatmentType")
             .agg(F.avg("Cost").alias("AvgCost"), F.sum("Cost").cast(MONEY).alias("TotalCost"))
             .orderBy(F.desc_nulls_last("TotalCost"), F.asc_nulls_first("TreatmentType")))


COST_BY_TREATMENT_TYPE_SQL = """
SELECT TreatmentType, CAST(AVG(Cost) AS DECIMAL(16,6)) AS AvgCost,
       CAST(SUM(Cost) AS DECIMAL(22,2)) AS TotalCost
FROM treatments GROUP BY TreatmentType
ORDER BY TotalCost DESC NULLS LAST, TreatmentType ASC NULLS FIRST
"""


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete treatment rows, total cost per type, highest first."""
    t = Tables(spark, data_dir).treatments
    return (t.na.drop("any").groupBy("TreatmentType")
             .agg(F.sum("Cost").cast(MONEY).alias("total"))
             .orderBy(F.desc("total"), F.asc("TreatmentType")))


PRODUCT_SALES_RANKING_SQL = """
SELECT TreatmentType, CAST(SUM(Cost) AS DECIMAL(22,2)) AS total
FROM treatments
WHERE TreatmentID IS NOT NULL AND PatientID IS NOT NULL AND TreatmentType IS NOT NULL
  AND Cost IS NOT NULL AND TreatmentDate IS NOT NULL
GROUP BY TreatmentType ORDER BY total DESC, TreatmentType
"""


def complete_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment rows with no missing value."""
    return Tables(spark, data_dir).treatments.na.drop("any")


COMPLETE_TREATMENTS_SQL = """
SELECT * FROM treatments
WHERE TreatmentID IS NOT NULL AND PatientID IS NOT NULL AND TreatmentType IS NOT NULL
  AND Cost IS NOT NULL AND TreatmentDate IS NOT NULL
"""


def above_average_cost_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatments whose cost is strictly above the mean cost."""
    from larch.operators.relational import filter_above_average

    t = Tables(spark, data_dir).treatments.select("TreatmentID", "PatientID", "TreatmentType", "Cost")
    return filter_above_average(t, "Cost")


ABOVE_AVERAGE_COST_TREATMENTS_SQL = """
SELECT TreatmentID, PatientID, TreatmentType, Cost FROM treatments
WHERE Cost > (SELECT AVG(Cost) FROM treatments)
"""


def cost_by_clean_treatment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost totals after trimming white space and folding case in the type label."""
    from larch.functions.strings import strip_blanks

    t = Tables(spark, data_dir).treatments.where(F.col("TreatmentType").isNotNull())
    keyed = t.select(F.lower(strip_blanks(F.col("TreatmentType"))).alias("type_key"), "Cost")
    return keyed.groupBy("type_key").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("Cost").cast(MONEY).alias("total_cost"))


COST_BY_CLEAN_TREATMENT_TYPE_SQL = """
SELECT lower(trim(TreatmentType)) AS type_key, COUNT(*) AS n,
       CAST(SUM(Cost) AS DECIMAL(22,2)) AS total_cost
FROM treatments WHERE TreatmentType IS NOT NULL GROUP BY 1
"""


def monthly_cost_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment type by calendar month (any year) matrix of cost, gaps as 0.00."""
    t = Tables(spark, data_dir).treatments.where(F.col("TreatmentDate").isNotNull())
    months = list(range(1, 13))
    wide = (t.withColumn("_m", F.month("TreatmentDate"))
             .groupBy("TreatmentType").pivot("_m", months).agg(F.sum("Cost")))
    return wide.select("TreatmentType", *[
        F.coalesce(F.col(str(m)), F.lit(0)).cast(MONEY).alias(f"m{m:02d}") for m in months])


MONTHLY_COST_PIVOT_SQL = "SELECT TreatmentType, " + ", ".join(
    f"CAST(COALESCE(SUM(CASE WHEN month(TreatmentDate) = {m} THEN Cost END), 0) AS DECIMAL(22,2)) AS m{m:02d}"
    for m in range(1, 13)) + " FROM treatments WHERE TreatmentDate IS NOT NULL GROUP BY TreatmentType"


def cost_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost divided by distinct visits per treatment; zero visits give an error label."""
    from larch.functions.numbers import safe_divide

    t = Tables(spark, data_dir)
    per_treatment = (t.visits.where(F.col("visitID").isNotNull() & F.col("TreatmentID").isNotNull())
                      .groupBy("TreatmentID").agg(F.count_distinct("visitID").alias("n_visits")))
    joined = (t.treatments.select("TreatmentID", "Cost")
               .join(per_treatment, "TreatmentID", "left")
               .withColumn("n_visits", F.coalesce("n_visits", F.lit(0)).cast("bigint")))
    value, error = safe_divide(F.col("Cost").cast("double"), F.col("n_visits").cast("double"))
    return joined.select("TreatmentID", "n_visits", value.alias("cost_per_visit"), error.alias("error"))


COST_PER_VISIT_SQL = """
WITH n AS (SELECT TreatmentID, COUNT(DISTINCT visitID) AS n_visits FROM visits
           WHERE visitID IS NOT NULL GROUP BY TreatmentID)
SELECT t.TreatmentID, COALESCE(n.n_visits, 0) AS n_visits,
       CASE WHEN COALESCE(n.n_visits, 0) = 0 THEN NULL ELSE CAST(t.Cost AS DOUBLE) / n.n_visits END AS cost_per_visit,
       CASE WHEN COALESCE(n.n_visits, 0) = 0 THEN 'division by zero' END AS error
FROM treatments t LEFT JOIN n ON t.TreatmentID = n.TreatmentID
"""


# --------------------------------------------------------------------------
# Staff marts
# --------------------------------------------------------------------------

def _hospital_staff(t: Tables) -> DataFrame:
    return t.staffs.join(t.hospitals.select("HospitalID", "HospitalName"), "HospitalID")


def staffing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with a non-null role per hospital name."""
    hs = _hospital_staff(Tables(spark, data_dir))
    return hs.groupBy("HospitalName").agg(F.count("Role").alias("RoleCount"))


STAFFING_LEVELS_SQL = """
SELECT h.HospitalName, COUNT(s.Role) AS RoleCount
FROM hospitals h JOIN staffs s ON h.HospitalID = s.HospitalID GROUP BY h.HospitalName
"""


def staffing_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows per (Role, HospitalName); a null role is its own group."""
    hs = _hospital_staff(Tables(spark, data_dir))
    return hs.groupBy("Role", "HospitalName").count()


STAFFING_BY_ROLE_SQL = """
SELECT s.Role, h.HospitalName, COUNT(*) AS count
FROM hospitals h JOIN staffs s ON h.HospitalID = s.HospitalID GROUP BY s.Role, h.HospitalName
"""


def active_staff_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 × active rows / rows with a role, per hospital name (may pass 100)."""
    hs = _hospital_staff(Tables(spark, data_dir))
    grouped = hs.groupBy("HospitalName").agg(
        F.count("Role").alias("_with_role"),
        F.count_if(F.col("status") == 1).alias("_active"))
    pct = F.try_divide(F.col("_active").cast("double"), F.col("_with_role").cast("double")) * 100
    return grouped.select("HospitalName", pct.alias("ActiveStaffPercentage"))


ACTIVE_STAFF_PERCENTAGE_SQL = """
SELECT h.HospitalName,
       CASE WHEN COUNT(s.Role) = 0 THEN NULL
            ELSE CAST(COUNT(CASE WHEN s.status = 1 THEN 1 END) AS DOUBLE) / COUNT(s.Role) * 100 END
         AS ActiveStaffPercentage
FROM hospitals h JOIN staffs s ON h.HospitalID = s.HospitalID GROUP BY h.HospitalName
"""


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital: staff, active staff, distinct visits of its staff, cost of treatments touched."""
    t = Tables(spark, data_dir)
    staff_counts = t.staffs.groupBy("HospitalID").agg(
        F.count(F.lit(1)).alias("staff_count"),
        F.count_if(F.col("status") == 1).alias("active_staff"))
    vh = lookup_join(t.visits.select("visitID", "TreatmentID", "staffID").where(F.col("staffID").isNotNull()),
                     t.staffs.select("staffID", "HospitalID"), "staffID", hot_source=t.visits)
    visit_counts = (vh.where(F.col("visitID").isNotNull())
                      .groupBy("HospitalID").agg(F.count_distinct("visitID").alias("visits")))
    touched = vh.select("HospitalID", "TreatmentID").where(F.col("TreatmentID").isNotNull()).distinct()
    costs = (touched.join(t.treatments.select("TreatmentID", "Cost"), "TreatmentID")
                    .groupBy("HospitalID").agg(F.sum("Cost").cast(MONEY).alias("treated_cost")))
    return (t.hospitals.select("HospitalID", "HospitalName")
             .join(staff_counts, "HospitalID", "left")
             .join(visit_counts, "HospitalID", "left")
             .join(costs, "HospitalID", "left")
             .select("HospitalID", "HospitalName",
                     F.coalesce("staff_count", F.lit(0)).cast("bigint").alias("staff_count"),
                     F.coalesce("active_staff", F.lit(0)).cast("bigint").alias("active_staff"),
                     F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
                     "treated_cost"))


HOSPITAL_SCORECARD_SQL = """
WITH sc AS (SELECT HospitalID, COUNT(*) AS staff_count,
                   COUNT(CASE WHEN status = 1 THEN 1 END) AS active_staff
            FROM staffs GROUP BY HospitalID),
vh AS (SELECT v.visitID, v.TreatmentID, s.HospitalID FROM visits v JOIN staffs s ON v.staffID = s.staffID),
vc AS (SELECT HospitalID, COUNT(DISTINCT visitID) AS visits FROM vh GROUP BY HospitalID),
tc AS (SELECT d.HospitalID, CAST(SUM(t.Cost) AS DECIMAL(22,2)) AS treated_cost
       FROM (SELECT DISTINCT HospitalID, TreatmentID FROM vh) d
       JOIN treatments t ON d.TreatmentID = t.TreatmentID GROUP BY d.HospitalID)
SELECT h.HospitalID, h.HospitalName, COALESCE(sc.staff_count, 0) AS staff_count,
       COALESCE(sc.active_staff, 0) AS active_staff, COALESCE(vc.visits, 0) AS visits,
       tc.treated_cost
FROM hospitals h LEFT JOIN sc ON h.HospitalID = sc.HospitalID
LEFT JOIN vc ON h.HospitalID = vc.HospitalID LEFT JOIN tc ON h.HospitalID = tc.HospitalID
"""


def busiest_staff_per_hospital(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` staff by distinct visits in each hospital; ties by staffID."""
    t = Tables(spark, data_dir)
    # count_distinct per staffID shuffles on (staffID, visitID) first, so the
    # triage desk's visits spread over all tasks before the final count.
    per_staff = (t.visits.where(F.col("visitID").isNotNull() & F.col("staffID").isNotNull())
                  .groupBy("staffID").agg(F.count_distinct("visitID").alias("n_visits")))
    staffed = per_staff.join(t.staffs.select("staffID", "HospitalID"), "staffID")
    ranked = top_n_per_group(staffed, "HospitalID",
                             [F.desc("n_visits"), F.asc("staffID")], n)
    return ranked.select("HospitalID", "staffID", "n_visits", F.col("rank").cast("int"))


BUSIEST_STAFF_PER_HOSPITAL_SQL = """
WITH per_staff AS (SELECT staffID, COUNT(DISTINCT visitID) AS n_visits FROM visits
                   WHERE visitID IS NOT NULL GROUP BY staffID),
ranked AS (SELECT s.HospitalID, p.staffID, p.n_visits,
                  CAST(row_number() OVER (PARTITION BY s.HospitalID ORDER BY p.n_visits DESC, p.staffID) AS INTEGER) AS rank
           FROM per_staff p JOIN staffs s ON p.staffID = s.staffID)
SELECT * FROM ranked WHERE rank <= 3
"""


def diagnosis_cost_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits and cost of their distinct treatments, per hospital and diagnosis."""
    t = Tables(spark, data_dir)
    tuples = (t.visits.where(F.col("visitID").isNotNull() & F.col("staffID").isNotNull())
               .select("visitID", "TreatmentID", "staffID", "Diagnosis").distinct())
    staffed = lookup_join(tuples, t.staffs.select("staffID", "HospitalID"), "staffID", hot_source=t.visits)
    counts = (staffed.groupBy("HospitalID", "Diagnosis")
                     .agg(F.count_distinct("visitID").alias("visits")))
    touched = staffed.select("HospitalID", "Diagnosis", "TreatmentID").where(
        F.col("TreatmentID").isNotNull()).distinct()
    costs = (touched.join(t.treatments.select("TreatmentID", "Cost"), "TreatmentID")
                    .groupBy("HospitalID", "Diagnosis").agg(F.sum("Cost").cast(MONEY).alias("cost")))
    joined = counts.join(costs, (counts.HospitalID == costs.HospitalID)
                         & counts.Diagnosis.eqNullSafe(costs.Diagnosis), "left")
    result = joined.select(counts.HospitalID, counts.Diagnosis, counts.visits, costs.cost)
    return (result.join(t.hospitals.select("HospitalID", "HospitalName"), "HospitalID")
                  .select("HospitalID", "HospitalName", "Diagnosis", "visits", "cost"))


DIAGNOSIS_COST_BY_HOSPITAL_SQL = """
WITH tup AS (SELECT DISTINCT visitID, TreatmentID, staffID, Diagnosis FROM visits WHERE visitID IS NOT NULL),
g AS (SELECT s.HospitalID, h.HospitalName, tup.Diagnosis, tup.visitID, tup.TreatmentID
      FROM tup JOIN staffs s ON tup.staffID = s.staffID JOIN hospitals h ON s.HospitalID = h.HospitalID),
c AS (SELECT HospitalID, HospitalName, Diagnosis, COUNT(DISTINCT visitID) AS visits FROM g GROUP BY 1, 2, 3),
k AS (SELECT d.HospitalID, d.Diagnosis, CAST(SUM(t.Cost) AS DECIMAL(22,2)) AS cost
      FROM (SELECT DISTINCT HospitalID, Diagnosis, TreatmentID FROM g) d
      JOIN treatments t ON d.TreatmentID = t.TreatmentID GROUP BY 1, 2)
SELECT c.HospitalID, c.HospitalName, c.Diagnosis, c.visits, k.cost
FROM c LEFT JOIN k ON c.HospitalID = k.HospitalID AND c.Diagnosis IS NOT DISTINCT FROM k.Diagnosis
"""


def patient_journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per patient: treatments, cost, visits, first/last visit, stay length."""
    t = Tables(spark, data_dir)
    patients = (t.patients.where(F.col("PatientID").isNotNull())
                 .select("PatientID", "StartDate", "formatted_date").distinct())
    treatments = t.treatments.select("TreatmentID", "PatientID", "Cost").where(F.col("PatientID").isNotNull())
    t_agg = treatments.groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("n_treatments"), F.sum("Cost").alias("_cost"))
    visits = t.visits.select("visitID", "TreatmentID", "VisitDate").where(F.col("TreatmentID").isNotNull())
    # Pre-aggregate visits per treatment (min/max) and per (treatment, visit id),
    # then carry the small results to the patient level.
    per_treatment = visits.groupBy("TreatmentID").agg(
        F.min("VisitDate").alias("_first"), F.max("VisitDate").alias("_last"))
    visit_ids = visits.where(F.col("visitID").isNotNull()).select("TreatmentID", "visitID").distinct()
    owner = treatments.select("TreatmentID", "PatientID")
    v_dates = (per_treatment.join(owner, "TreatmentID").groupBy("PatientID")
                            .agg(F.min("_first").alias("first_visit"), F.max("_last").alias("last_visit")))
    v_counts = (lookup_join(visit_ids, owner, "TreatmentID", hot_source=t.visits).groupBy("PatientID")
                .agg(F.count_distinct("visitID").alias("n_visits")))
    return (patients.join(t_agg, "PatientID", "left")
                    .join(v_counts, "PatientID", "left")
                    .join(v_dates, "PatientID", "left")
                    .select("PatientID",
                            F.coalesce("n_treatments", F.lit(0)).cast("bigint").alias("n_treatments"),
                            F.coalesce("_cost", F.lit(0)).cast(MONEY).alias("total_cost"),
                            F.coalesce("n_visits", F.lit(0)).cast("bigint").alias("n_visits"),
                            "first_visit", "last_visit",
                            F.datediff("formatted_date", "StartDate").alias("stay_days")))


PATIENT_JOURNEY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT PatientID, StartDate, formatted_date FROM patients WHERE PatientID IS NOT NULL),
ta AS (SELECT PatientID, COUNT(*) AS n_treatments, SUM(Cost) AS cost FROM treatments
       WHERE PatientID IS NOT NULL GROUP BY PatientID),
va AS (SELECT t.PatientID, COUNT(DISTINCT v.visitID) AS n_visits, MIN(v.VisitDate) AS first_visit,
              MAX(v.VisitDate) AS last_visit
       FROM visits v JOIN treatments t ON v.TreatmentID = t.TreatmentID
       WHERE t.PatientID IS NOT NULL GROUP BY t.PatientID)
SELECT p.PatientID, COALESCE(ta.n_treatments, 0) AS n_treatments,
       CAST(COALESCE(ta.cost, 0) AS DECIMAL(22,2)) AS total_cost,
       COALESCE(va.n_visits, 0) AS n_visits, va.first_visit, va.last_visit,
       CAST(date_diff('day', p.StartDate, p.formatted_date) AS INTEGER) AS stay_days
FROM p LEFT JOIN ta ON p.PatientID = ta.PatientID LEFT JOIN va ON p.PatientID = va.PatientID
"""


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan and null reference counts for each link between the hospital tables."""
    from larch.operators.quality import orphan_report

    t = Tables(spark, data_dir)
    links = [
        ("staffs.HospitalID", t.staffs, "HospitalID", t.hospitals, "HospitalID"),
        ("treatments.PatientID", t.treatments, "PatientID", t.patients, "PatientID"),
        ("visits.TreatmentID", t.visits, "TreatmentID", t.treatments, "TreatmentID"),
        ("visits.staffID", t.visits, "staffID", t.staffs, "staffID"),
        ("patients.PatientID", t.patients, "PatientID", t.treatments, "PatientID"),
    ]
    return orphan_report(links)


REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'staffs.HospitalID' AS link,
  COUNT(*) FILTER (WHERE c.HospitalID IS NOT NULL AND c.HospitalID NOT IN (SELECT HospitalID FROM hospitals WHERE HospitalID IS NOT NULL)) AS orphans,
  COUNT(*) FILTER (WHERE c.HospitalID IS NULL) AS null_refs FROM staffs c
UNION ALL
SELECT 'treatments.PatientID',
  COUNT(*) FILTER (WHERE c.PatientID IS NOT NULL AND c.PatientID NOT IN (SELECT PatientID FROM patients WHERE PatientID IS NOT NULL)),
  COUNT(*) FILTER (WHERE c.PatientID IS NULL) FROM treatments c
UNION ALL
SELECT 'visits.TreatmentID',
  COUNT(*) FILTER (WHERE c.TreatmentID IS NOT NULL AND c.TreatmentID NOT IN (SELECT TreatmentID FROM treatments WHERE TreatmentID IS NOT NULL)),
  COUNT(*) FILTER (WHERE c.TreatmentID IS NULL) FROM visits c
UNION ALL
SELECT 'visits.staffID',
  COUNT(*) FILTER (WHERE c.staffID IS NOT NULL AND c.staffID NOT IN (SELECT staffID FROM staffs WHERE staffID IS NOT NULL)),
  COUNT(*) FILTER (WHERE c.staffID IS NULL) FROM visits c
UNION ALL
SELECT 'patients.PatientID',
  COUNT(*) FILTER (WHERE c.PatientID IS NOT NULL AND c.PatientID NOT IN (SELECT PatientID FROM treatments WHERE PatientID IS NOT NULL)),
  COUNT(*) FILTER (WHERE c.PatientID IS NULL) FROM patients c
"""


def staff_partition_layout(spark: SparkSession, data_dir: str, up_to: int = 20,
                           down_to: int = 5) -> DataFrame:
    """Rows per partition of the staff table after repartitioning, coalescing and caching it.

    The extract is spread round-robin over ``up_to`` partitions, merged into
    ``down_to`` without a shuffle, and kept in memory for the reports that
    reuse it; the result shows how evenly the rows landed.
    """
    from larch.operators.layout import partition_stats, reshape_and_cache

    staff = reshape_and_cache(Tables(spark, data_dir).staffs, up_to, down_to)
    return partition_stats(staff).withColumnRenamed("count", "rows")
