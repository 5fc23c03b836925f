"""Parallel reads from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str,
                          lower: int, upper: int, partitions: int,
                          properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on a numeric ``column``.

    ``lower`` and ``upper`` only set the stride; rows outside them still arrive
    (in the first and last ranges). Credentials belong in ``properties``,
    supplied by the caller's secret store, never in code.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, pushed down as one aggregate query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return int(row["lo"]), int(row["hi"])
