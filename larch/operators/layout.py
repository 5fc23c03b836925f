"""Physical layout jobs: compaction, Z-order clustering, partition statistics.

Each job reads one location and writes a new one; writing over the input is
refused, since Spark would delete the files it is about to read.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.functions.numbers import nan_to_null
from larch.sources.sinks import write_parquet

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Files below ``path`` with size and modification time (contents are not read)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select("path", "length", "modificationTime"))


def total_bytes(spark: SparkSession, path: str) -> int:
    row = file_inventory(spark, path).agg(F.coalesce(F.sum("length"), F.lit(0)).alias("b")).first()
    return int(row["b"])


def compact_files(spark: SparkSession, source: str, dest: str,
                  target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the Parquet files at ``source`` as about bytes / target files at ``dest``.

    The scan's splits are merged without a shuffle; only when more files are
    asked for than there are splits are the rows dealt anew. The rows, repeats
    included, are unchanged.
    """
    n_files = max(1, math.ceil(total_bytes(spark, source) / target_file_bytes))
    df = spark.read.parquet(source)
    merged = df.coalesce(n_files) if df.rdd.getNumPartitions() >= n_files else df.repartition(n_files)
    write_parquet(merged, dest)
    return spark.read.parquet(dest)


def zorder_value(df: DataFrame, columns: Sequence[str], bits: int = 8) -> DataFrame:
    """Add ``_z``: the bit-interleaved (Morton) code of the rows' bins in ``columns``.

    Each column is cut into ``2 ** bits`` bins of about equal row count, so an
    extreme value takes one bin and leaves the others their detail. A null or
    NaN goes to the first bin of its column alone.
    """
    numbers = [nan_to_null(F.col(c).cast("double")) for c in columns]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    # One row with a bounded number of limits, read once and used as literals.
    limits = df.agg(*[F.percentile_approx(n, shares, 10 << bits).alias(f"_{j}") for j, n in enumerate(numbers)]).first()
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(bits))])

    def bin_of(number: Column, edges: list[float]) -> Column:
        """How many limits lie at or below the value, found by halving their sorted list."""
        held = F.lit(edges).cast("array<double>") if edges else F.array().cast("array<double>")
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            F.try_element_at(held, at + step) <= number, at + step).otherwise(at))

    bins = df.withColumns({f"_bin{j}": F.coalesce(bin_of(n, sorted(set(limits[j] or []))), F.lit(0)) for j, n in enumerate(numbers)})
    code = reduce(Column.bitwiseOR, [F.shiftleft(F.bit_get(f"_bin{j}", F.lit(i)).cast("long"), i * len(columns) + j)
                                     for i in range(bits) for j in range(len(columns))])
    return bins.withColumn("_z", code).drop(*[f"_bin{j}" for j in range(len(columns))])


def zorder_cluster(df: DataFrame, columns: Sequence[str], dest: str, n_files: int) -> DataFrame:
    """Write ``df`` to ``dest`` clustered on a Z-order of ``columns``.

    Range partitioning on the Z code puts rows close in every column into the
    same file, so per-file min/max statistics of each column are narrow and
    range filters skip files. Rows are unchanged.
    """
    z = zorder_value(df, columns).withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns]))
    # The row hash breaks ties, so many rows sharing one code still spread over files.
    clustered = (z.repartitionByRange(n_files, F.col("_z"), F.col("_tie"))
                  .sortWithinPartitions("_z", "_tie").drop("_z", "_tie"))
    write_parquet(clustered, dest)
    return df.sparkSession.read.parquet(dest)


def partition_stats(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition."""
    return df.groupBy(F.spark_partition_id().alias("partition")).count()


def reshape_and_cache(df: DataFrame, up_to: int = 20, down_to: int = 5,
                      level: StorageLevel = StorageLevel.MEMORY_ONLY) -> DataFrame:
    """Round-robin into ``up_to`` partitions, coalesce to ``down_to``, persist."""
    return df.repartition(up_to).coalesce(down_to).persist(level)
