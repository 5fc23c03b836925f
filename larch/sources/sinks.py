"""Sinks: Parquet and CSV files, managed and external catalog tables.

Writers never overwrite a path that the plan also reads; Spark would delete
the input before reading it. Publishing to the catalog goes through a
database whose location sits in the shared work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.session import shared_dir

DEFAULT_DATABASE = "larch"

# CSV options that round-trip any string: RFC 4180 quoting (doubled quotes),
# blanks kept, microsecond timestamps, and an empty field meaning null.
CSV_ROUND_TRIP = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# To read such files back: lines end with LF alone, so a CR stays in its text,
# and no text stands for null, so a quoted empty field stays an empty text.
CSV_READ_BACK = {**CSV_ROUND_TRIP, "lineSep": "\n", "nullValue": "\uffff"}


def _bare(path: str) -> str:
    """A local path without its ``file:`` scheme and with one leading slash."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
            break
    while path.startswith("//"):
        path = path[1:]
    return path.rstrip("/")


def refuse_overlap(df: DataFrame, dest: str) -> None:
    """Raise when ``dest`` is, contains, or lies inside an input of ``df``."""
    target = _bare(dest)
    for src in df.inputFiles():
        source = _bare(src)
        if source == target or source.startswith(target + "/") or target.startswith(source + "/"):
            raise ValueError(f"destination {dest} overlaps input {src}")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    refuse_overlap(df, path)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False,
              mode: str = "errorifexists", options: dict | None = None) -> None:
    """Write CSV (no header by default); fails if ``path`` exists."""
    refuse_overlap(df, path)
    opts = dict(CSV_ROUND_TRIP)
    opts.update(options or {})
    df.write.mode(mode).options(**opts).option("header", str(header).lower()).csv(path)


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Create the publishing database in the shared folder when it is missing.

    With a persistent metastore the database, and its tables, outlive the
    session and are reused. When the catalog is the session's own, a new
    session gets a location of its own, so it never meets the files of an
    earlier session's managed tables.
    """
    if not spark.catalog.databaseExists(database):
        app = spark.sparkContext.applicationId
        location = f"{shared_dir(spark)}/larch-warehouse/{app}/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return name if "." in name else f"`{database}`.`{name}`"


def publish_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE,
                  file_format: str = "parquet") -> DataFrame:
    """Replace a catalog-managed table with ``df`` and return it read by name."""
    spark = df.sparkSession
    ensure_database(spark, database)
    full = qualified(name, database)
    df.write.mode("overwrite").format(file_format).saveAsTable(full)
    return spark.table(full)


def append_to_log(df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Add ``df`` to a log table that keeps the rows of every run; return this run's rows.

    The log is partitioned by ``run_id``, so reading one run back does not scan
    the others.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    full, run_id = qualified(name, database), uuid.uuid4().hex
    (df.withColumn("run_id", F.lit(run_id)).write.mode("append").format("parquet")
       .partitionBy("run_id").saveAsTable(full))
    return spark.table(full).where(F.col("run_id") == run_id).drop("run_id")


def register_external_table(spark: SparkSession, name: str, path: str,
                            database: str = DEFAULT_DATABASE,
                            file_format: str = "parquet") -> DataFrame:
    """Register a table over files at ``path``; dropping it keeps the files."""
    ensure_database(spark, database)
    full = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} USING {file_format} LOCATION '{path}'")
    return spark.table(full)


def save_external_table(df: DataFrame, name: str, path: str,
                        database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write ``df`` to ``path`` and register an external table over it."""
    write_parquet(df, path)
    return register_external_table(df.sparkSession, name, path, database)


def describe_table(spark: SparkSession, name: str,
                   database: str = DEFAULT_DATABASE) -> DataFrame:
    """Column names and Spark SQL types of a catalog table, in table order."""
    desc = spark.sql(f"DESCRIBE TABLE {qualified(name, database)}")
    # DESCRIBE appends partition sections after a blank or '#' row; keep the columns.
    return (desc.where(~F.col("col_name").startswith("#") & (F.col("col_name") != ""))
                .select("col_name", "data_type"))
