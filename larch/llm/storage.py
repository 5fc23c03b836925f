"""Intermediate tables in the shared folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larch.session import run_dir

# Largest table that is sent to every executor.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The result no longer depends on the steps before it, survives the loss of
    executors, and carries the table's true size, by which Spark picks joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df`` marked for a broadcast join when its rows, of about ``row_bytes``, surely fit.

    Pass a stored table: its rows are counted from the file footers. A larger
    table is joined by a shuffle instead, with the same result.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
