"""Tables whose every version can be read back: a first state and the changes since.

Below the table's folder, ``base`` holds the rows of version 0 and ``changes``
the row images of each later version, partitioned by version. The state at any
version is the latest image of each changed key plus the first state of all
others, so a statement writes only the rows it changes, and changes are few
enough to be joined to the table without shuffling it. The table needs a key
that is unique and never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larch.operators.changes import cdc_capture
from larch.operators.relational import latest_per_key
from larch.sources.sinks import write_parquet

OP, STATEMENT, VERSION = "_op", "_statement", "_version"


def start_history(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as version 0 of the table at ``root`` and return it."""
    write_parquet(df, f"{root}/base")
    record_version(df.sparkSession, root, 0, "CREATE")
    return df.sparkSession.read.parquet(f"{root}/base")


def record_version(spark: SparkSession, root: str, version: int, statement: str, changes: DataFrame | None = None) -> None:
    """Write the row images of a version, and the statement that made it.

    ``changes`` has the table's columns and ``_op``: ``insert``, ``delete``,
    ``update_before`` or ``update_after``. A version may change no row.
    """
    note = spark.range(1).select(F.lit(statement).alias(STATEMENT), F.lit("none").alias(OP))
    if changes is None:
        changes = spark.read.parquet(f"{root}/base").limit(0).withColumn(OP, F.lit("none"))
    write_parquet(changes.unionByName(note, allowMissingColumns=True), f"{root}/changes/{VERSION}={version}")


def _images(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/changes").where(f"{STATEMENT} IS NULL")


def as_of(spark: SparkSession, root: str, key: str, version: int) -> DataFrame:
    """The table's rows at ``version``; a number above the last version gives the last state."""
    base = spark.read.parquet(f"{root}/base")
    # The image before an update never stands for a state.
    images = _images(spark, root).where((F.col(VERSION) <= version) & (F.col(OP) != "update_before"))
    latest = latest_per_key(images.drop(STATEMENT), key, [VERSION])
    unchanged = base.join(images.select(key).distinct(), key, "left_anti")
    return unchanged.select(*base.columns).unionByName(latest.where(F.col(OP) != "delete").select(*base.columns))


def changes_to_restore(spark: SparkSession, root: str, key: str, version: int, to_version: int) -> DataFrame:
    """Row images that turn the state at ``version`` back into that at ``to_version``.

    Only keys changed in between can differ, so only they are compared.
    """
    touched = _images(spark, root).where((F.col(VERSION) > to_version) & (F.col(VERSION) <= version)).select(key).distinct()
    now, then = (as_of(spark, root, key, v).join(touched, key, "left_semi") for v in (version, to_version))
    return cdc_capture(now, then, [key], [c for c in now.columns if c != key])


def history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version: its statement, the rows it inserted, deleted and updated, and the table's size after it."""
    first = spark.read.parquet(f"{root}/base").count()
    created = F.when(F.col("version") == 0, first).otherwise(0)
    counts = spark.read.parquet(f"{root}/changes").groupBy(F.col(VERSION).cast("bigint").alias("version")).agg(
        F.max(STATEMENT).alias("operation"), *[F.count_if(F.col(OP) == op).alias(name) for op, name in (
            ("insert", "rows_inserted"), ("delete", "rows_deleted"), ("update_after", "rows_updated"))])
    # One row per version, so one task numbers them.
    size = F.sum(F.col("rows_inserted") - F.col("rows_deleted")).over(Window.orderBy("version"))
    return (counts.withColumn("rows_inserted", F.col("rows_inserted") + created).withColumn("row_count", size).orderBy("version"))
