"""Change capture, change feeds and audit logs.

A change feed row carries the key, ``op`` (INSERT, UPDATE, DELETE; any case),
the new attribute values and an ordering stamp. All functions are lazy plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larch.operators.dml import null_safe_differs
from larch.operators.relational import latest_per_key

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Collapse redelivered copies and upper-case ``op``."""
    return feed.distinct().withColumn("op", F.upper(F.col("op")))


def upserts(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("op").isin(INSERT, UPDATE))


def final_state(initial: DataFrame, feed: DataFrame, key: str, attrs: Sequence[str],
                stamp: Sequence[str] = ("changed_at", "change_id"),
                stamp_out: str = "last_changed_at") -> DataFrame:
    """Current state after a feed, whatever order its batches arrived in.

    Per key, the change greatest in ``stamp`` decides: DELETE removes the key,
    INSERT or UPDATE sets ``attrs`` (nulls included). Keys without changes keep
    their ``initial`` values and a null ``stamp_out``. The rule is a maximum,
    hence order-independent, which is what lets a stream apply it batch by batch.
    """
    winners = latest_per_key(feed.select(key, "op", *attrs, *stamp), key, list(stamp))
    i = initial.select(key, *attrs).withColumn("_in_i", F.lit(True)).alias("i")
    w = winners.withColumn("_in_w", F.lit(True)).alias("w")
    j = i.join(w, F.col(f"i.{key}") == F.col(f"w.{key}"), "full_outer")
    has_w = F.col("w._in_w").isNotNull()
    out = j.where(~has_w | (F.col("w.op") != DELETE)).select(
        F.coalesce(F.col(f"w.{key}"), F.col(f"i.{key}")).alias(key),
        *[F.when(has_w, F.col(f"w.{a}")).otherwise(F.col(f"i.{a}")).alias(a) for a in attrs],
        F.when(has_w, F.col(f"w.{stamp[0]}")).alias(stamp_out))
    return out


def cdc_capture(old: DataFrame, new: DataFrame, keys: Sequence[str], cols: Sequence[str],
                op_col: str = "_op") -> DataFrame:
    """Row-level change feed between two states with unique keys.

    Key only in ``new``: 'insert' (new values). Only in ``old``: 'delete' (old
    values). In both and different null-safely: 'update_before' and
    'update_after'. Unchanged keys give nothing.
    """
    o = old.select(*keys, *cols).withColumn("_in_o", F.lit(True)).alias("o")
    n = new.select(*keys, *cols).withColumn("_in_n", F.lit(True)).alias("n")
    cond = None
    for k in keys:
        c = F.col(f"o.{k}") == F.col(f"n.{k}")
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full_outer")
    in_o, in_n = F.col("o._in_o").isNotNull(), F.col("n._in_n").isNotNull()
    changed = in_o & in_n & null_safe_differs([F.col(f"o.{c}") for c in cols],
                                              [F.col(f"n.{c}") for c in cols])

    def image(side: str, op: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in list(keys) + list(cols)],
                        F.lit(op).alias(op_col))

    images = (F.when(~in_o, F.array(image("n", "insert")))
               .when(~in_n, F.array(image("o", "delete")))
               .when(changed, F.array(image("o", "update_before"), image("n", "update_after"))))
    return j.where(images.isNotNull()).select(F.explode(images).alias("_c")).select("_c.*")


def audit_value_changes(table: DataFrame, updated: Column, key: str, column: str, new_value: Column,
                        clock: Column, old_col: str, new_col: str, date_col: str = "ChangeDate") -> DataFrame:
    """Key, old value, new value and time for each row that an update of ``column`` hits.

    ``updated`` is the update's own condition; a row counts whether or not its
    value moved. ``new_value`` sees the old values and takes the column's type.
    """
    kind = table.schema[column].dataType
    return table.where(updated).select(key, F.col(column).alias(old_col),
                                       new_value.cast(kind).alias(new_col), clock.alias(date_col))


def redirect_inserts(incoming: DataFrame, clock: Column, predicate: Column | None = None,
                     stamp_col: str = "InsertedAt") -> tuple[DataFrame, DataFrame]:
    """Split incoming rows: those matching ``predicate`` (default all) go to a side table.

    Returns ``(side_rows, passed_rows)``; side rows carry ``stamp_col``.
    """
    hit = F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))
    side = incoming.where(hit).withColumn(stamp_col, clock)
    passed = incoming.where(~hit)
    return side, passed


def statement_audit_row(trig_id: int, kind: str, affected: DataFrame, clock: Column,
                        user: Column) -> DataFrame:
    """One audit row for one statement, even when it changed no row.

    ``kind`` picks the column pair (insert → trig_, update → update_,
    delete → delete_) holding time and user; the others are null.
    """
    pairs = {"insert": "trig", "update": "update", "delete": "delete"}
    cols = [F.lit(trig_id).cast("bigint").alias("trig_id")]
    for k, prefix in pairs.items():
        on = k == kind
        cols.append((clock if on else F.lit(None)).cast("timestamp_ntz").alias(f"{prefix}_date"))
        cols.append((user if on else F.lit(None)).cast("string").alias(f"{prefix}_name"))
    # An ungrouped aggregate yields exactly one row, also for an empty change.
    counted = affected.agg(F.count(F.lit(1)).alias("rows_affected"))
    return counted.select(*cols, F.col("rows_affected").cast("bigint"))
