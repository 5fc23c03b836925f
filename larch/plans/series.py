"""Ordered per-key series (moving averages, running totals) and vector jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larch.functions.arrays import euclidean_norm, scale
from larch.operators.catalog import calendar_days
from larch.operators.windows import mean_of, ordered_scan
from larch.sources.tables import Tables


def moving_average(df: DataFrame, key: str, order: list, value: str, n: int,
                   out: str = "moving_avg", sums: tuple[str, ...] = ()) -> DataFrame:
    """Mean of non-null ``value`` over the row and up to ``n - 1`` rows before it, per key.

    Runs through :func:`ordered_scan`, so a key holding a large share of the
    rows is split across tasks; ``sums`` adds running totals the same way.
    """
    scanned = ordered_scan(df, key, order, [value], n_back=n - 1, sums=sums)
    values = [F.col(value)] + [F.col(f"_prev{j}.{value}") for j in range(1, n)]
    total, count = mean_of(values)
    if isinstance(df.schema[value].dataType, T.DecimalType):
        # Same rounding as Spark's decimal avg: exact quotient, then half up to scale 6.
        t = df.schema[value].dataType
        mean = (total.cast(T.DecimalType(min(38, t.precision + 10), t.scale)) / count).cast(
            T.DecimalType(min(38, t.precision + 4), t.scale + 4))
    else:
        mean = total.cast("double") / count
    return scanned.withColumn(out, F.when(count > 0, mean))


def treatment_cost_moving_average(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per patient, mean cost of the current and ``n - 1`` preceding treatments by date."""
    t = Tables(spark, data_dir).treatments.where(F.col("PatientID").isNotNull())
    order = [F.col("TreatmentDate").asc_nulls_first(), F.col("TreatmentID").asc()]
    return moving_average(t, "PatientID", order, "Cost", n).select("PatientID", "TreatmentID", "moving_avg")


TREATMENT_COST_MOVING_AVERAGE_SQL = """
SELECT PatientID, TreatmentID,
       CAST(AVG(Cost) OVER (PARTITION BY PatientID ORDER BY TreatmentDate ASC NULLS FIRST, TreatmentID
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(16,6)) AS moving_avg
FROM treatments WHERE PatientID IS NOT NULL
"""


def user_spend_moving_average(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per user, in time order: moving mean of the last ``n`` values and the running total."""
    e = Tables(spark, data_dir).events.select("user_id", "event_id", "ts", "value")
    order = [F.col("ts").asc_nulls_first(), F.col("event_id").asc_nulls_first(),
             F.col("value").asc_nulls_first()]
    scanned = moving_average(e, "user_id", order, "value", n, sums=("value",))
    return scanned.select("user_id", "event_id", "ts", "moving_avg",
                          F.col("_run_sum_value").alias("running_total"))


USER_SPEND_MOVING_AVERAGE_SQL = """
SELECT user_id, event_id, ts,
       AVG(value) OVER w3 AS moving_avg, SUM(value) OVER wall AS running_total
FROM events
WINDOW w3 AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id ASC NULLS FIRST, value ASC NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       wall AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id ASC NULLS FIRST, value ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def embedding_label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise vector sum and mean of the embeddings of each label.

    Vectors are exploded to (label, position, value) and summed per position
    with partial aggregation; a label holding most vectors is split across all
    tasks. Only one entry per position is gathered back per label, bounded by
    the vector length. Ragged or null vectors make the label's arrays null.
    """
    e = Tables(spark, data_dir).embeddings
    shape = e.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("embedding").isNull()).alias("_nulls"),
        F.min(F.size("embedding")).alias("_lo"), F.max(F.size("embedding")).alias("_hi"))
    cells = (e.where(F.col("embedding").isNotNull())
              .select("label", F.posexplode("embedding").alias("pos", "x"))
              .groupBy("label", "pos").agg(F.sum(F.col("x").cast("double")).alias("s")))
    vectors = cells.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("pos", "s"))).alias("_cells"))
    j = shape.join(vectors, shape.label.eqNullSafe(vectors.label), "left").select(
        shape.label, "n", "_nulls", "_lo", "_hi", "_cells")
    regular = (F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi"))
    summed = F.coalesce(F.transform("_cells", lambda c: c["s"]), F.array().cast("array<double>"))
    vector_sum = F.when(regular, summed)
    return j.select("label", "n", vector_sum.alias("vector_sum"),
                    F.transform(vector_sum, lambda x: x / F.col("n")).alias("centroid"))


def embedding_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean length of each embedding and the embedding doubled, in double."""
    e = Tables(spark, data_dir).embeddings
    return e.select("vec_id", euclidean_norm(F.col("embedding")).alias("norm"),
                    scale(F.col("embedding"), 2.0).alias("doubled"))


EMBEDDING_NORMS_SQL = """
SELECT vec_id, sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm,
       list_transform(embedding, lambda x: CAST(x AS DOUBLE) * 2) AS doubled
FROM embeddings
"""


def daily_treatment_cost_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment cost per calendar day over the whole span, days without any as zero, in date order."""
    daily = (Tables(spark, data_dir).treatments.where("TreatmentDate IS NOT NULL")
             .groupBy(F.col("TreatmentDate").alias("day")).agg(F.sum("Cost").alias("total")))
    return (calendar_days(daily, "day").join(daily, "day", "left")
            .select("day", F.coalesce("total", F.lit(0)).cast("decimal(22,2)").alias("total_cost")).orderBy("day"))


DAILY_TREATMENT_COST_SERIES_SQL = """
WITH c AS (SELECT CAST(unnest(generate_series(MIN(TreatmentDate), MAX(TreatmentDate), INTERVAL 1 DAY)) AS DATE) AS day
           FROM treatments)
SELECT day, CAST(COALESCE(SUM(Cost), 0) AS DECIMAL(22,2)) AS total_cost
FROM c LEFT JOIN treatments ON TreatmentDate = day GROUP BY day ORDER BY day
"""
