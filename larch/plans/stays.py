"""Hospital stays: daily census, survival of stays, and the bill of each stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larch.operators.catalog import calendar_days
from larch.sources.tables import Tables


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions, discharges and patients present at the end of each calendar day.

    A patient discharged on the day of admission is never present. Stays
    without an admission date, or discharged before it, are left out.
    """
    stays = Tables(spark, data_dir).patients.distinct().where(
        F.col("StartDate").isNotNull() & F.coalesce(F.col("formatted_date") >= F.col("StartDate"), F.lit(True)))

    def move(day: str, admitted: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(admitted).alias("admitted"),
                        F.lit(1 - admitted).alias("discharged"))

    moves = (stays.select(F.inline(F.array(move("StartDate", 1), move("formatted_date", 0))))
             .where("day IS NOT NULL").groupBy("day")
             .agg(F.sum("admitted").alias("admitted"), F.sum("discharged").alias("discharged")))
    days = calendar_days(moves, "day").join(moves, "day", "left").na.fill(0, ["admitted", "discharged"])
    # One row a day: the running total is bounded by the date range, not by the patients.
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", "admitted", "discharged",
                       F.sum(F.col("admitted") - F.col("discharged")).over(until).alias("present"))


DAILY_INPATIENT_CENSUS_SQL = """
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM patients)
           WHERE StartDate IS NOT NULL AND (formatted_date IS NULL OR formatted_date >= StartDate)),
days AS (SELECT CAST(unnest(generate_series(MIN(StartDate), GREATEST(MAX(StartDate), MAX(formatted_date)), INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT day, (SELECT COUNT(*) FROM s WHERE StartDate = day) AS admitted,
       (SELECT COUNT(*) FROM s WHERE formatted_date = day) AS discharged,
       (SELECT COUNT(*) FROM s WHERE StartDate <= day AND (formatted_date > day OR formatted_date IS NULL)) AS present
FROM days
"""


def stay_survival_curve(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Kaplan-Meier share of patients still in hospital after each number of days.

    Patients not yet discharged count as at risk until ``as_of``.
    """
    end = F.coalesce("formatted_date", F.lit(as_of).cast("date"))
    lengths = (Tables(spark, data_dir).patients.distinct()
               .select(F.datediff(end, "StartDate").alias("days"), F.col("formatted_date").isNotNull().alias("ended"))
               .where("days >= 0").groupBy("days")
               .agg(F.count(F.lit(1)).alias("stays"), F.count_if("ended").alias("discharged")))
    # One row for each length of stay: bounded by the date range.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = lengths.withColumn("at_risk", F.sum("stays").over(longer)).where("discharged > 0")
    return curve.select("days", "at_risk", "discharged",
                        F.product(1 - F.col("discharged") / F.col("at_risk")).over(shorter).alias("still_in"))


STAY_SURVIVAL_CURVE_SQL = """
WITH s AS (SELECT COALESCE(formatted_date, DATE '2024-12-31') - StartDate AS days, formatted_date IS NOT NULL AS ended
           FROM (SELECT DISTINCT * FROM patients) WHERE StartDate IS NOT NULL),
k AS (SELECT * FROM s WHERE days >= 0),
r AS (SELECT d.days, (SELECT COUNT(*) FROM k WHERE k.days >= d.days) AS at_risk,
             (SELECT COUNT(*) FROM k WHERE k.days = d.days AND ended) AS discharged
      FROM (SELECT DISTINCT days FROM k WHERE ended) d)
SELECT CAST(days AS INTEGER) AS days, at_risk, discharged,
       product(1 - CAST(discharged AS DOUBLE) / at_risk) OVER (ORDER BY days) AS still_in FROM r
"""


def inpatient_stay_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatments and cost within each stay, and the patient's cost outside it.

    Treatments are summed by patient and day first, so a patient with very many
    of them brings one row a day to the join.
    """
    t = Tables(spark, data_dir)
    patients = t.patients.distinct()
    daily = (t.treatments.where("PatientID IS NOT NULL")
             .groupBy(F.col("PatientID").alias("owner"), "TreatmentDate")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("Cost").alias("cost")))
    in_stay = ((F.col("PatientID") == F.col("owner")) & (F.col("StartDate") <= F.col("TreatmentDate"))
               & (F.col("formatted_date").isNull() | (F.col("TreatmentDate") <= F.col("formatted_date"))))
    stays = (patients.join(daily, in_stay, "left").groupBy(*patients.columns)
             .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("stay_treatments"),
                  F.coalesce(F.sum("cost"), F.lit(0)).alias("stay_cost")))
    totals = daily.groupBy("owner").agg(F.sum("cost").alias("total"))
    other = F.coalesce("total", F.lit(0)) - F.col("stay_cost")
    return stays.join(totals, F.col("PatientID") == F.col("owner"), "left").select(
        "PatientID", "stay_treatments", F.col("stay_cost").cast("decimal(22,2)").alias("stay_cost"),
        other.cast("decimal(22,2)").alias("other_cost"))


INPATIENT_STAY_BILL_SQL = """
WITH p AS (SELECT row_number() OVER () AS r, * FROM (SELECT DISTINCT * FROM patients)),
j AS (SELECT p.r, p.PatientID, t.TreatmentID IS NOT NULL OR t.PatientID IS NOT NULL AS found, t.Cost,
             COALESCE(p.StartDate <= t.TreatmentDate AND (p.formatted_date IS NULL OR t.TreatmentDate <= p.formatted_date), false) AS inside
      FROM p LEFT JOIN treatments t ON p.PatientID = t.PatientID)
SELECT PatientID, COUNT(*) FILTER (WHERE found AND inside) AS stay_treatments,
       CAST(COALESCE(SUM(Cost) FILTER (WHERE inside), 0) AS DECIMAL(22,2)) AS stay_cost,
       CAST(COALESCE(SUM(Cost) FILTER (WHERE NOT inside), 0) AS DECIMAL(22,2)) AS other_cost
FROM j GROUP BY r, PatientID
"""
