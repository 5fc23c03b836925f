"""Slowly changing dimensions (types 0-3), soft delete and surrogate keys.

In type 2 a change may be rejected or be a no-op depending on what came before.
For keys whose changes arrive in time order that is settled by windows over the
change before and after. Keys with a late change are folded as a sorted stream
of Arrow batches with the state carried across them, so that a history is never
collected, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larch.operators.changes import DELETE, upserts
from larch.operators.dml import merge_upsert
from larch.operators.relational import earliest_per_key, latest_per_key
from larch.session import cut_lineage


def scd0(dim: DataFrame, changes: DataFrame, key: str, attrs: Sequence[str],
         order: Sequence[str]) -> DataFrame:
    """Type 0: existing keys never change; a new key enters once, from its earliest change."""
    new = upserts(changes).join(dim.select(key), key, "left_anti")
    first = earliest_per_key(new.select(key, *attrs, *order), key, list(order))
    return dim.select(key, *attrs).unionByName(first.select(key, *attrs))


def scd1(dim: DataFrame, changes: DataFrame, key: str, attrs: Sequence[str],
         order: Sequence[str]) -> DataFrame:
    """Type 1: the latest change per key overwrites (nulls included); new keys are added."""
    latest = latest_per_key(upserts(changes).select(key, *attrs, *order), key, list(order))
    return merge_upsert(dim.select(key, *attrs), latest.select(key, *attrs), [key], list(attrs))


def scd3(dim: DataFrame, changes: DataFrame, key: str, tracked: str, current_col: str,
         order: Sequence[str], flag_col: str = "active") -> DataFrame:
    """Type 3: keep the original value; the latest differing value goes in ``current_col``.

    ``flag_col`` is 'N' for rows whose value moved, 'Y' otherwise. Keys only in
    the changes are not added.
    """
    latest = latest_per_key(upserts(changes).select(key, tracked, *order), key, list(order))
    latest = latest.select(key, F.col(tracked).alias("_new"), F.lit(True).alias("_seen"))
    j = dim.join(latest, key, "left")
    differs = F.col("_seen").isNotNull() & ~F.col(tracked).eqNullSafe(F.col("_new"))
    return j.select(*dim.columns, F.when(differs, F.col("_new")).alias(current_col),
                    F.when(differs, F.lit("N")).otherwise(F.lit("Y")).alias(flag_col))


def soft_delete_missing(dim: DataFrame, snapshot_keys: DataFrame, key: str,
                        flag_col: str = "is_current") -> DataFrame:
    """Flag rows whose key is absent from the source snapshot; nothing is removed."""
    present = snapshot_keys.select(key).distinct().withColumn("_present", F.lit(True))
    return (dim.join(present, key, "left")
               .withColumn(flag_col, F.col("_present").isNotNull()).drop("_present"))


def dense_numbering(keys: DataFrame, key: str, start_after, out: str,
                    partitions: int | None = None) -> DataFrame:
    """Number distinct ``key`` values 1, 2, ... in ascending order, offset by ``start_after``.

    No single task sees all keys: keys are range-partitioned, numbered within
    each partition, and shifted by the cumulative count of earlier partitions
    (one row per partition, so that table is bounded). The range-partitioned
    keys are checkpointed first so that partition membership is stable if a
    stage is recomputed. ``start_after`` may be a Column (e.g. a scalar subquery
    joined in) or a number.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    # Without a count, adaptive execution sizes the ranges; merged ranges stay in order.
    ranged = distinct.repartitionByRange(partitions, key) if partitions else distinct.repartitionByRange(key)
    ranged = cut_lineage(ranged.withColumn("_p", F.spark_partition_id()))
    sizes = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_p").orderBy(key)))
    base = start_after if not isinstance(start_after, (int, float)) else F.lit(start_after)
    return (numbered.join(F.broadcast(offsets), "_p")
                    .select(key, (base + F.col("_off") + F.col("_rn")).cast("bigint").alias(out)))


# --------------------------------------------------------------------------
# Type 2
# --------------------------------------------------------------------------

# Batch number of the rows that stood before the first feed batch.
START_BATCH = 0
SCD2_OUT_SCHEMA = ("s_key BIGINT, {key} BIGINT, {attrs}, valid_from TIMESTAMP_NTZ, "
                   "valid_to TIMESTAMP_NTZ, opened_batch INT, closed_batch INT")


def _scd2_fold(key: str, attrs: Sequence[str]):
    """Build the per-partition fold over rows sorted by (key, kind, batch, time, id)."""

    names = ["s_key", key, *attrs, "valid_from", "valid_to", "opened_batch", "closed_batch"]

    def frame(rows: list) -> pd.DataFrame:
        """Rows as a frame with explicit dtypes, so all-null columns still convert."""
        columns = list(zip(*rows)) if rows else [() for _ in names]
        data = {}
        for name, values in zip(names, columns):
            if name in ("valid_from", "valid_to"):
                data[name] = pd.to_datetime(pd.Series(list(values), dtype="object"))
            elif name in ("s_key", key, "opened_batch", "closed_batch"):
                data[name] = pd.Series(list(values), dtype="Int64")
            else:
                data[name] = pd.Series(list(values), dtype="object")
        return pd.DataFrame(data, columns=names)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key = None
        open_row = None      # [s_key, key, *attrs, valid_from, None, opened_batch, None]
        last_vf = closed = None
        for pdf in batches:
            done: list = []
            for rec in pdf.itertuples(index=False):
                k = getattr(rec, key)
                if k != cur_key:
                    if open_row is not None:
                        done.append(open_row)
                    cur_key, open_row, last_vf, closed = k, None, None, None
                if rec.ev_kind == 0:          # the key's open row before the changes
                    open_row = [int(rec.s_key), k, *[getattr(rec, a) for a in attrs],
                                rec.valid_from, None, int(rec.opened_batch), None]
                    last_vf = rec.last_vf
                    continue
                ts = rec.changed_at
                if last_vf is not None and not ts > last_vf:
                    continue                # not later than the key's last valid_from
                if closed is not None and ts < closed:
                    continue                # would overlap the row that a DELETE closed
                values = [getattr(rec, a) for a in attrs]
                if rec.op == DELETE:
                    if open_row is not None:
                        open_row[-3], open_row[-1] = ts, int(rec.batch_id)
                        done.append(open_row)
                        open_row = None
                        closed = ts         # the next row may start at the close, not before it
                    continue
                if open_row is not None:
                    same = all(_same(a, b) for a, b in zip(open_row[2:2 + len(attrs)], values))
                    if same:
                        continue
                    open_row[-3], open_row[-1] = ts, int(rec.batch_id)
                    done.append(open_row)
                open_row = [int(rec.change_id) * 2 + 1, k, *values, ts, None, int(rec.batch_id), None]
                last_vf = ts
            yield frame(done)
        if open_row is not None:
            yield frame([open_row])

    return fold


def _same(a, b) -> bool:
    a_null = a is None or (isinstance(a, float) and pd.isna(a))
    b_null = b is None or (isinstance(b, float) and pd.isna(b))
    if a_null or b_null:
        return a_null and b_null
    return a == b


def scd2_history(initial: DataFrame, changes: DataFrame, key: str, attrs: Sequence[str],
                 valid_from, partitions: int | None = None) -> DataFrame:
    """Full type-2 history after applying ``changes`` in (batch_id, changed_at, change_id) order.

    ``initial`` has one row per key (the open rows at ``valid_from``). A change
    is rejected unless ``changed_at`` is later than the key's last valid_from
    and not before the time a DELETE closed its row, so intervals never
    overlap; an upsert equal to the open row (null-safe) is a no-op;
    otherwise the open row closes at ``changed_at`` and a new one opens there.
    DELETE closes the open row. Each output row records the batch that opened and closed it
    (0 for the initial load). Where a
    key's changes come in time order, as most do, none is ever rejected and a
    look at the change before and after settles each row; only keys with a
    late change are folded one change after another.
    """
    attr_ddl = ", ".join(f"{a} {initial.schema[a].dataType.simpleString()}" for a in attrs)
    start = initial.select(
        (F.col(key) * 2).cast("bigint").alias("s_key"), key, *attrs,
        F.lit(valid_from).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(START_BATCH).alias("opened_batch"), F.lit(None).cast("int").alias("closed_batch"))
    state_events = start.select(
        key, F.lit(0).alias("ev_kind"), F.lit(-1).alias("batch_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(-1).cast("bigint").alias("change_id"),
        F.lit(None).cast("string").alias("op"), *attrs, "s_key", "valid_from", "opened_batch",
        F.col("valid_from").alias("last_vf"))
    change_events = changes.select(
        key, F.lit(1).alias("ev_kind"), F.col("batch_id").cast("int"), "changed_at",
        "change_id", "op", *attrs, F.lit(-1).cast("bigint").alias("s_key"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(-1).alias("opened_batch"),
        F.lit(None).cast("timestamp_ntz").alias("last_vf"))
    events = state_events.unionByName(change_events)
    # Without a count, adaptive execution sizes the shuffle to the data.
    events = events.repartition(partitions, key) if partitions else events.repartition(key)
    at = F.coalesce("changed_at", "valid_from")
    in_order = Window.partitionBy(key).orderBy("ev_kind", "batch_id", "changed_at", "change_id")
    events = events.withColumn("_before", F.lag(F.struct(at.alias("at"), "op", *attrs)).over(in_order))
    late = F.col("_before").isNotNull() & F.coalesce(at <= F.col("_before.at"), F.lit(True))
    events = events.withColumn("_late", F.max(late).over(Window.partitionBy(key)))
    settled = _settled_rows(events.where(~F.col("_late")), key, attrs, in_order)
    schema = SCD2_OUT_SCHEMA.format(key=key, attrs=attr_ddl)
    folded = (events.where("_late").drop("_before", "_late")
              .sortWithinPartitions(key, "ev_kind", "batch_id", "changed_at", "change_id").mapInPandas(_scd2_fold(key, attrs), schema))
    return settled.unionByName(folded)


def _settled_rows(events: DataFrame, key: str, attrs: Sequence[str], in_order: WindowSpec) -> DataFrame:
    """Dimension rows of keys whose changes come in time order.

    A change counts if it deletes an open row, opens one where none is, or
    differs from the change before. Each row lasts until the next that counts.
    """
    gone = F.coalesce(F.col("_before.op") == DELETE, F.lit(False)) | F.col("_before").isNull()
    differs = ~reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(f"_before.{a}")) for a in attrs])
    deletes = F.coalesce(F.col("op") == DELETE, F.lit(False))
    counting = events.where(F.when(deletes, ~gone).otherwise(gone | differs)).withColumn(
        "_next", F.lead(F.struct("changed_at", "batch_id")).over(in_order))
    first = F.col("ev_kind") == 0
    return counting.where(~deletes).select(
        F.when(first, F.col("s_key")).otherwise(F.col("change_id") * 2 + 1).alias("s_key"), key, *attrs,
        F.coalesce("changed_at", "valid_from").alias("valid_from"), F.col("_next.changed_at").alias("valid_to"),
        F.when(first, F.col("opened_batch")).otherwise(F.col("batch_id")).alias("opened_batch"), F.col("_next.batch_id").alias("closed_batch"))


def scd2_versions(history: DataFrame) -> DataFrame:
    """Row versions by the batch that wrote them: as opened, and as closed.

    The dimension after batch ``b`` is, per ``s_key``, the version with the
    greatest ``batch`` not above ``b``; writing this table partitioned by
    ``batch`` persists the dimension after every batch without rewriting
    unchanged rows.
    """
    opened = history.select("*", F.col("opened_batch").alias("batch")).withColumn(
        "valid_to", F.lit(None).cast("timestamp_ntz"))
    closed = history.where(F.col("closed_batch").isNotNull()).select(
        "*", F.col("closed_batch").alias("batch"))
    return opened.unionByName(closed).drop("opened_batch", "closed_batch")


def scd2_as_of_batch(versions: DataFrame, batch: int | None = None) -> DataFrame:
    """The dimension after ``batch`` (all batches when None), with ``is_current``."""
    v = versions if batch is None else versions.where(F.col("batch") <= batch)
    latest = latest_per_key(v, "s_key", ["batch"])
    return latest.drop("batch").withColumn("is_current", F.col("valid_to").isNull())


def scd2_point_in_time(dim: DataFrame, at) -> DataFrame:
    """Rows valid at ``at``: valid_from <= at < valid_to (open rows have no end)."""
    t = F.lit(at).cast("timestamp_ntz")
    return dim.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
