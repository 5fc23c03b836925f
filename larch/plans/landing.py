"""Load landed text files into typed tables: feeds by manifest, the hospital tables, and incremental copies."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larch.operators.layout import file_inventory
from larch.operators.relational import latest_per_key, lookup_join
from larch.session import cut_lineage, run_dir
from larch.sources.csv import read_csv_header, read_csv_typed
from larch.sources.files import load_listed_files
from larch.sources.sinks import ensure_database, publish_table, qualified, write_parquet
from larch.sources.tables import SCHEMAS

# The hospital tables, parents first: key, the columns that refer to a parent, and the column
# whose greatest value decides between deliveries of one key.
HOSPITAL_TABLES: dict[str, tuple[str, dict[str, str], str | None]] = {
    "hospitals": ("HospitalID", {}, None),
    "staffs": ("staffID", {"HospitalID": "hospitals"}, None),
    "patients": ("PatientID", {}, None),
    "treatments": ("TreatmentID", {"PatientID": "patients"}, None),
    "visits": ("visitID", {"TreatmentID": "treatments", "staffID": "staffs"}, "ingested_at"),
}


def load_patient_feed(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Publish the feed files listed in ``manifest`` as ``patient_feed_loaded``; return each file's status and records."""
    records, report = load_listed_files(spark, folder, manifest, SCHEMAS["patient_feed"])
    publish_table(records, "patient_feed_loaded")
    return report


def _with_reason(landed: DataFrame, key: str, references: dict[str, str], silver: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Landed texts with the ``reason`` that keeps a record out of its table, null for usable ones.

    ``silver`` holds the published tables with their numbers of rows.
    """
    reason: Column = F.when(F.col(f"`{key}`").isNull(), F.lit(f"{key} is missing"))
    for column, parent in references.items():
        parent_key = HOSPITAL_TABLES[parent][0]
        rows, published = silver[parent]
        known = rows.select(F.col(parent_key).alias("_ref"), F.lit(True).alias(f"_known_{column}"))
        landed = lookup_join(landed.withColumn("_ref", F.col(column).try_cast("bigint")), known, "_ref", "left", dim_rows=published).drop("_ref")
        reason = reason.when(F.col(column).isNotNull() & F.col(f"_known_{column}").isNull(), F.lit(f"{column} names no row of {parent}"))
    return landed.withColumn("reason", reason).drop(*[f"_known_{c}" for c in references])


def build_hospital_silver(spark: SparkSession, landing: str) -> DataFrame:
    """Turn the landed CSV files of the hospital tables into typed tables, setting unusable records aside.

    ``landing`` holds one folder of header CSV files for each table. Tables are
    built parents first, since a reference counts only if it names a published
    row. Publishes ``silver_<table>`` and ``quarantined_<table>`` (the landed
    texts and the reason). Returns per table how many records landed and how
    many were published, superseded by another record of their key, or quarantined.
    """
    silver: dict[str, tuple[DataFrame, int]] = {}
    report = []
    row_count = F.count(F.lit(1)).alias("rows")
    for table, (key, references, newest) in HOSPITAL_TABLES.items():
        staged = f"{run_dir(spark, 'hospital_silver')}/{table}"
        # Both writes count their rows as they go, so no table is read again to be counted.
        landed, published = Observation(), Observation()
        checked = _with_reason(read_csv_header(spark, f"{landing}/{table}"), key, references, silver)
        write_parquet(checked.observe(landed, row_count, F.count("reason").alias("quarantined")), staged)
        records = spark.read.parquet(staged)
        publish_table(records.where("reason IS NOT NULL"), f"quarantined_{table}")
        types = spark.createDataFrame([], SCHEMAS[table]).schema
        typed = records.where("reason IS NULL").select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in types])
        latest = latest_per_key(typed, key, [newest] if newest else [])
        silver[table] = publish_table(latest.observe(published, row_count), f"silver_{table}"), published.get["rows"]
        total, kept, quarantined = landed.get["rows"], published.get["rows"], landed.get["quarantined"]
        report.append((table, total, kept, total - kept - quarantined, quarantined))
    return spark.createDataFrame(report, "table_name string, landed bigint, published bigint, superseded bigint, quarantined bigint")


def copy_new_files(spark: SparkSession, landing: str, name: str, schema: str, run: int) -> DataFrame:
    """Copy the header CSV files in ``landing`` that are new or were delivered anew since earlier runs.

    A file counts as delivered anew when its size or time of change differs from
    when it was last copied; all others stay unread. Rows go to the table
    ``<name>_rows`` and the files of each run to ``<name>_files``; a file's rows
    count only from its latest copy, so a run that stopped half-way leaves
    nothing behind and can be repeated. ``run`` numbers the runs upwards.
    Returns the copy as :func:`copied_rows` does.
    """
    rows_table, files_table = qualified(f"{name}_rows"), qualified(f"{name}_files")
    ensure_database(spark)
    found = file_inventory(spark, landing)
    if spark.catalog.tableExists(files_table):
        held = latest_per_key(spark.table(files_table), "path", ["run"])
        found = found.join(held, ["path", "length", "modificationTime"], "left_anti")
    # The driver lists the files of any read; these are the names of one run's.
    found = cut_lineage(found)
    paths = [r.path for r in found.select("path").collect()]
    if paths:
        copy_id = uuid.uuid4().hex
        rows = read_csv_typed(spark, paths, schema).select("*", F.col("_metadata.file_path").alias("_path"), F.lit(copy_id).alias("_copy"))
        rows.write.mode("append").format("parquet").partitionBy("_copy").saveAsTable(rows_table)
        found.select("*", F.lit(run).alias("run"), F.lit(copy_id).alias("copy_id")).write.mode("append").format("parquet").saveAsTable(files_table)
    return copied_rows(spark, name)


def copied_rows(spark: SparkSession, name: str) -> DataFrame:
    """The rows of all copied files, each from its latest copy, with their ``file_name``."""
    files = latest_per_key(spark.table(qualified(f"{name}_files")), "path", ["run"]).select(
        F.col("path").alias("_path"), F.col("copy_id").alias("_copy"))
    rows = spark.table(qualified(f"{name}_rows")).join(files, ["_path", "_copy"], "left_semi")
    return rows.withColumn("file_name", F.element_at(F.split("_path", "/"), -1)).drop("_path", "_copy")


def copied_files(spark: SparkSession, name: str) -> DataFrame:
    """Per copied file the first and last run that copied it and the ``records`` it holds in the copy."""
    file_name = F.element_at(F.split("path", "/"), -1).alias("file_name")
    runs = spark.table(qualified(f"{name}_files")).groupBy(file_name).agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"))
    records = copied_rows(spark, name).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    return runs.join(records, "file_name", "left").fillna(0, "records")
