"""Student roster as a versioned table: DML, restore, optimise, history, time travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.operators.history import OP, as_of, changes_to_restore, history, record_version, start_history
from larch.operators.layout import TARGET_FILE_BYTES, total_bytes, zorder_cluster
from larch.operators.quality import correlations
from larch.session import run_dir
from larch.sources.sinks import register_external_table, write_csv, write_parquet
from larch.sources.tables import Tables

RENAMED = "Renamed Student"
INSERTED = "New Student"
PLACE = ["latitude", "longitude"]


def student_lifecycle(spark: SparkSession, data_dir: str, last: int = 6) -> str:
    """Run the roster's lifecycle up to version ``last`` and return the folder of its history.

    0 CREATE (plus CSV copy and an external table over the files), 1 DELETE the
    smallest id, 2 UPDATE the second smallest id's name, 3 RESTORE version 1,
    4 INSERT id = largest + 1, 5 OPTIMIZE, 6 OPTIMIZE ZORDER BY (latitude, longitude).
    Optimised copies of the last state lie in ``optimized``.
    """
    root = run_dir(spark, "student_table")
    students = start_history(Tables(spark, data_dir).students, root)
    write_csv(students, f"{root}/csv_v0", header=True)
    register_external_table(spark, "students_v0", f"{root}/base")
    # The two smallest ids and the largest one; a bounded read on the driver.
    low, second = [r.id for r in students.select("id").orderBy("id").limit(2).collect()]
    top = students.agg(F.max("id")).first()[0]
    files = max(1, -(-total_bytes(spark, f"{root}/base") // TARGET_FILE_BYTES))

    def state(version: int) -> DataFrame:
        return as_of(spark, root, "id", version)

    def renamed() -> DataFrame:
        before = state(1).where(F.col("id") == second)
        return before.withColumn(OP, F.lit("update_before")).unionByName(
            before.withColumns({"name": F.lit(RENAMED), OP: F.lit("update_after")}))

    def added() -> DataFrame:
        row = spark.range(1).select(F.lit(top + 1).alias("id"), F.lit(INSERTED).alias("name"), F.lit("insert").alias(OP))
        return students.limit(0).withColumn(OP, F.lit("insert")).unionByName(row, allowMissingColumns=True)

    changes = {1: ("DELETE", lambda: state(0).where(F.col("id") == low).withColumn(OP, F.lit("delete"))),
               2: ("UPDATE", renamed),
               3: ("RESTORE", lambda: changes_to_restore(spark, root, "id", 2, to_version=1)),
               4: ("INSERT", added)}
    for version, (statement, rows) in changes.items():
        if version <= last:
            record_version(spark, root, version, statement, rows())
    if last >= 5:
        write_parquet(state(4).repartition(files), f"{root}/optimized/v5")
        record_version(spark, root, 5, "OPTIMIZE")
    if last >= 6:
        zorder_cluster(spark.read.parquet(f"{root}/optimized/v5"), PLACE, f"{root}/optimized/v6", files)
        record_version(spark, root, 6, f"OPTIMIZE ZORDER BY ({', '.join(PLACE)})")
    return root


def student_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of the roster's lifecycle: one row per version."""
    return history(spark, student_lifecycle(spark, data_dir))


def student_table_as_of(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """The roster as it stood at ``version`` of its lifecycle."""
    return as_of(spark, student_lifecycle(spark, data_dir, last=version), "id", version)


def student_table_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster after the restore and the insert (version 4)."""
    return student_table_as_of(spark, data_dir, 4).select("id", "name", "latitude", "longitude", "age")


def student_zorder_cluster(spark: SparkSession, data_dir: str, n_files: int | None = None,
                           target_file_bytes: int = TARGET_FILE_BYTES, min_files: int = 4) -> DataFrame:
    """Cluster the roster on (latitude, longitude) into a new location; rows unchanged.

    The file count follows the table's size (at least ``min_files``, so that
    clustering has files to tell apart).
    """
    t = Tables(spark, data_dir)
    students = t.students
    files = n_files or max(min_files, -(-total_bytes(spark, t.path("students")) // target_file_bytes))
    dest = f"{run_dir(spark, 'student_zorder')}/students"
    return zorder_cluster(students, PLACE, dest, files).select(
        "id", "latitude", "longitude", "name")


def student_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every two numeric columns of the roster, whichever it has."""
    return correlations(Tables(spark, data_dir).students)
