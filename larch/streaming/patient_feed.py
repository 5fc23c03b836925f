"""Keep a current-state table and an audit table up to date from a change feed stream.

Per key, the change greatest in ``(changed_at, change_id)`` decides. Structured
Streaming keeps that change for every key in its own state store, so a late,
older change cannot bring back a deleted key, the result does not depend on the
order in which files arrive, and a micro-batch reads and writes only the keys
that it changes. Each batch writes the rows it decided to a folder of its
number, replacing what a failed attempt left there; the checkpoint makes a
restart resume after the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larch.operators.changes import DELETE
from larch.operators.relational import latest_per_key
from larch.sources.tables import SCHEMAS

KEY = "PatientID"
ATTRS = ["Name", "City"]
DECIDED = ("PatientID BIGINT, changed_at TIMESTAMP_NTZ, change_id BIGINT, op STRING, Name STRING, City STRING")


def _feed(spark: SparkSession, landing: str, max_files_per_trigger: int) -> DataFrame:
    stream = spark.readStream.schema(SCHEMAS["patient_feed"]).option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(landing).withColumn("op", F.upper("op"))


def _stream_state(feed: DataFrame, out_dir: str) -> StreamingQuery:
    """Write, batch by batch, the deciding change of every key that the batch changed."""
    change = F.struct("changed_at", "change_id", "op", *ATTRS)
    decided = feed.groupBy(KEY).agg(F.max(change).alias("last")).select(KEY, "last.*")

    def write(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{out_dir}/decided/batch={batch}")

    return (decided.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{out_dir}/_state").trigger(availableNow=True).start())


def _stream_audit(feed: DataFrame, out_dir: str) -> StreamingQuery:
    """Append every change as delivered; repeats are left to the reader, so this needs no state."""
    return (feed.writeStream.format("parquet").option("path", f"{out_dir}/audit")
            .option("checkpointLocation", f"{out_dir}/_audit").trigger(availableNow=True).start())


def current_state(spark: SparkSession, patients: DataFrame, out_dir: str) -> DataFrame:
    """The patients after all changes read so far: their last values, without deleted ones."""
    last = latest_per_key(spark.read.schema(f"{DECIDED}, batch INT").parquet(f"{out_dir}/decided"), KEY, ["batch"])
    base = patients.select(KEY, *ATTRS).distinct().join(last.select(KEY), KEY, "left_anti")
    return base.withColumn("last_changed_at", F.lit(None).cast("timestamp_ntz")).unionByName(
        last.where(F.col("op") != DELETE).select(KEY, *ATTRS, F.col("changed_at").alias("last_changed_at")))


def applied_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit table: every applied change with its feed batch, once however often it was delivered."""
    return spark.read.schema(SCHEMAS["patient_feed"]).parquet(f"{out_dir}/audit").distinct()


def maintain_patient_state(spark: SparkSession, patients: DataFrame, landing: str,
                           out_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Stream the feed files that landed since the last call into ``out_dir``, and return the current state."""
    # Before the first batch nothing is decided.
    spark.createDataFrame([], DECIDED).write.mode("ignore").parquet(f"{out_dir}/decided/batch=-1")
    feed = _feed(spark, landing, max_files_per_trigger)
    for query in [_stream_state(feed, out_dir), _stream_audit(feed, out_dir)]:
        query.awaitTermination()
    return current_state(spark, patients, out_dir)
