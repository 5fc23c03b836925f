"""Quality and preparation jobs over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.functions.dates import business_days, standardize_date, whole_years
from larch.functions.numbers import size_band
from larch.operators import quality as q
from larch.session import cut_lineage
from larch.sources.sinks import publish_table
from larch.sources.tables import Tables

STUDENT_NUMERIC = ["id", "latitude", "longitude", "age", "english_grade", "math_grade",
                   "sciences_grade", "language_grade", "portfolio_rating",
                   "coverletter_rating", "refletter_rating"]
DEFAULT_HOLIDAYS = ("2023-07-04", "2023-07-20")


def validated_treatment_load(spark: SparkSession, data_dir: str,
                             table: str = "validated_treatments") -> DataFrame:
    """Gate a treatments batch: publish it as ``table``, costs scaled to [0, 1], only if it has no issue.

    The issue report (missing values per column, outliers per numeric column)
    is returned in every case. It has at most two rows per column, so reading
    it on the driver to take the decision is bounded.
    """
    batch = Tables(spark, data_dir).treatments
    issues = q.batch_issues(batch, ["TreatmentID", "PatientID", "Cost"])
    issues = cut_lineage(issues)
    if issues.isEmpty():
        publish_table(q.minmax_scale(batch, "Cost", "Cost"), table)
    return issues


def visit_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in each visit column, with the table's row count."""
    return q.missing_profile(Tables(spark, data_dir).visits)


VISIT_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"COUNT(*) AS total_rows FROM visits"
    for c in ["visitID", "TreatmentID", "staffID", "Diagnosis", "VisitDate", "ingested_at", "Notes"])


def student_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond three sample deviations from the mean, per numeric student column."""
    return q.outlier_counts(Tables(spark, data_dir).students, STUDENT_NUMERIC)


STUDENT_OUTLIER_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT COUNT(*) FROM students, "
    f"(SELECT AVG({c}) AS mu, STDDEV_SAMP({c}) AS sd FROM students) s "
    f"WHERE s.sd IS NOT NULL AND s.sd <> 0 AND ABS({c} - s.mu) / s.sd > 3) AS outliers"
    for c in STUDENT_NUMERIC)


def student_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean, sample deviation, sum and count of each numeric student column."""
    return q.numeric_profile(Tables(spark, data_dir).students, STUDENT_NUMERIC)


STUDENT_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min_value, "
    f"CAST(MAX({c}) AS DOUBLE) AS max_value, AVG(CAST({c} AS DOUBLE)) AS mean_value, "
    f"STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev_value, SUM(CAST({c} AS DOUBLE)) AS sum_value, "
    f"COUNT({c}) AS non_null FROM students"
    for c in STUDENT_NUMERIC)


def patient_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of not-null (PatientID, Name), primary key (PatientID) and Name length 20."""
    p = Tables(spark, data_dir).patients
    return q.constraint_violations(p, not_null=["PatientID", "Name"], primary_key=["PatientID"],
                                   max_length={"Name": 20})


PATIENT_CONSTRAINT_CHECK_SQL = """
SELECT 'not_null_PatientID' AS constraint_name, COUNT(*) FILTER (WHERE PatientID IS NULL) AS violations FROM patients
UNION ALL SELECT 'not_null_Name', COUNT(*) FILTER (WHERE Name IS NULL) FROM patients
UNION ALL SELECT 'length_Name_20', COUNT(*) FILTER (WHERE length(Name) > 20) FROM patients
UNION ALL SELECT 'primary_key_PatientID', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT PatientID, COUNT(*) AS n FROM patients GROUP BY PatientID)
"""


def cost_minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment cost scaled to [0, 1] over the whole table."""
    t = Tables(spark, data_dir).treatments.select("TreatmentID", "Cost")
    return q.minmax_scale(t, "Cost", "cost_scaled").select("TreatmentID", "cost_scaled")


COST_MINMAX_NORMALIZE_SQL = """
SELECT TreatmentID, CASE WHEN s.hi <> s.lo THEN CAST(Cost - s.lo AS DOUBLE) / CAST(s.hi - s.lo AS DOUBLE) END AS cost_scaled
FROM treatments, (SELECT MIN(Cost) AS lo, MAX(Cost) AS hi FROM treatments) s
"""


def cost_zscore_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment cost standardised to mean 0 and sample deviation 1."""
    t = Tables(spark, data_dir).treatments.select("TreatmentID", "Cost")
    return q.zscore_scale(t, "Cost", "cost_z").select("TreatmentID", "cost_z")


COST_ZSCORE_STANDARDIZE_SQL = """
SELECT TreatmentID, CASE WHEN s.sd <> 0 THEN (CAST(Cost AS DOUBLE) - s.mu) / s.sd END AS cost_z
FROM treatments, (SELECT AVG(CAST(Cost AS DOUBLE)) AS mu, STDDEV_SAMP(CAST(Cost AS DOUBLE)) AS sd FROM treatments) s
"""


def birth_date_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of birth typed in mixed layouts, parsed into real dates."""
    p = Tables(spark, data_dir).patients.select("PatientID", "DateOfBirth").distinct()
    return p.withColumn("birth_date", standardize_date(F.col("DateOfBirth")))


def stay_business_days(spark: SparkSession, data_dir: str,
                       holidays: tuple[str, ...] = DEFAULT_HOLIDAYS) -> DataFrame:
    """Working days of each stay, both ends counted, weekday holidays excluded."""
    p = Tables(spark, data_dir).patients.select("PatientID", "StartDate", "formatted_date").distinct()
    return p.withColumn("business_days",
                        business_days(F.col("StartDate"), F.col("formatted_date"), holidays))


def patient_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at admission, banded small (< 50), medium (50-75), large (> 75) or invalid."""
    p = Tables(spark, data_dir).patients.distinct()
    age = whole_years(standardize_date(F.col("DateOfBirth")), F.col("StartDate"))
    return p.select("PatientID", age.alias("age")).withColumn("band", size_band(F.col("age")))


def cost_trend_line(spark: SparkSession, data_dir: str,
                    origin: str = "2022-01-01") -> DataFrame:
    """Least-squares line of cost against days since ``origin``."""
    t = (Tables(spark, data_dir).treatments
         .where(F.col("Cost").isNotNull() & F.col("TreatmentDate").isNotNull())
         .select(F.datediff("TreatmentDate", F.lit(origin).cast("date")).cast("double").alias("x"),
                 F.col("Cost").cast("double").alias("y")))
    stats = t.agg(F.regr_slope("y", "x").alias("_slope"), F.regr_intercept("y", "x").alias("_icpt"),
                  F.count(F.lit(1)).alias("n"), F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    varied = F.col("_lo") < F.col("_hi")
    return stats.select(F.when(varied, F.col("_slope")).alias("slope"),
                        F.when(varied, F.col("_icpt")).alias("intercept"), "n")


COST_TREND_LINE_SQL = """
WITH d AS (SELECT CAST(date_diff('day', DATE '2022-01-01', TreatmentDate) AS DOUBLE) AS x,
                  CAST(Cost AS DOUBLE) AS y
           FROM treatments WHERE Cost IS NOT NULL AND TreatmentDate IS NOT NULL)
SELECT CASE WHEN MIN(x) < MAX(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN MIN(x) < MAX(x) THEN regr_intercept(y, x) END AS intercept,
       COUNT(*) AS n FROM d
"""


VALIDATED_TREATMENT_LOAD_SQL = " UNION ALL ".join(
    [f"SELECT 'missing' AS check_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS violations "
     f"FROM treatments" for c in ["TreatmentID", "PatientID", "TreatmentType", "Cost", "TreatmentDate"]]
    + [f"SELECT 'outlier', '{c}', (SELECT COUNT(*) FROM treatments, "
       f"(SELECT AVG(CAST({c} AS DOUBLE)) AS mu, STDDEV_SAMP(CAST({c} AS DOUBLE)) AS sd FROM treatments) s "
       f"WHERE s.sd IS NOT NULL AND s.sd <> 0 AND ABS(CAST({c} AS DOUBLE) - s.mu) / s.sd > 3)"
       for c in ["TreatmentID", "PatientID", "Cost"]])
VALIDATED_TREATMENT_LOAD_SQL = f"SELECT * FROM ({VALIDATED_TREATMENT_LOAD_SQL}) WHERE violations > 0"
