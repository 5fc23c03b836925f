"""Ordered per-key scans (previous rows, running sums) that survive a hot key.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. When
one key holds a large share of the rows, :func:`ordered_scan` instead
range-partitions on ``(key, order)`` (so the hot key's rows spread over many
partitions, each a contiguous slice of its order), computes the window inside
each (partition, key) slice, and stitches the slices together with a carry
table: for every key that spans partitions, the running totals and last few
rows of the slices before each one. Only keys that cross a partition boundary
appear there, so it has at most about two rows per partition and is broadcast.
Where :func:`crowded_keys` tells which keys hold that many rows, only those are
split, and all others take the plain window with its single shuffle.

The result is exact and the same as the plain window's, at every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from larch.session import cut_lineage


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def crowded_keys(df: DataFrame, key: str, partitions: int | None = None) -> list[int]:
    """Hashes of the keys that hold over half as many rows as a shuffle partition gets on average.

    There are fewer than two such keys per partition. As in range partitioning,
    a sample finds them: it decides how rows are spread over tasks, never what
    comes out. Keys of some 2000 rows or fewer are left whole.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = Observation()
    counts = (df.sample(0.01, seed=1).observe(seen, F.count(F.lit(1)).alias("rows"))
              .groupBy(F.xxhash64(key).alias("key")).agg(F.count(F.lit(1)).alias("n")))
    largest = counts.where("n > 20").orderBy(F.desc("n")).limit(2 * partitions).collect()
    return [r.key for r in largest if 2 * partitions * r.n > seen.get["rows"]]


def is_crowded(key: str, crowded: Sequence[int]) -> Column:
    """Whether a row's ``key`` is one of those that :func:`crowded_keys` found."""
    return F.xxhash64(key).isin(*crowded)


def _whole_keys_scan(df: DataFrame, key: str, order: Sequence[Column], payload: Sequence[str],
                     n_back: int, sums: Sequence[str]) -> DataFrame:
    """The columns of :func:`ordered_scan` by one window, each key in one task."""
    w = Window.partitionBy(key).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    packed = F.struct(*[F.col(c) for c in payload])
    out = {"_pos": F.row_number().over(w).cast("bigint")}
    for j in range(1, n_back + 1):
        out[f"_prev{j}"] = F.lag(packed, j).over(w)
    for c in sums:
        out[f"_run_sum_{c}"] = F.sum(c).over(run)
        out[f"_run_cnt_{c}"] = F.count(c).over(run)
    return df.select("*", *[v.alias(k) for k, v in out.items()])


def ordered_scan(df: DataFrame, key: str, order: Sequence[Column], payload: Sequence[str],
                 n_back: int = 1, sums: Sequence[str] = (), partitions: int | None = None,
                 crowded: Sequence[int] | None = None) -> DataFrame:
    """Per key, in ``order``: position, the ``n_back`` previous rows and running sums.

    Adds ``_pos`` (1-based position within the key), ``_prev1`` .. ``_prev<n>``
    (structs of ``payload`` of the preceding rows, null before the first) and,
    for each column in ``sums``, ``_run_sum_<c>`` (null while no value is
    non-null) and ``_run_cnt_<c>`` over the row and all rows before it.
    ``order`` must be a total order within each key for the result to be
    deterministic. ``crowded`` names the keys to split across tasks, as
    :func:`crowded_keys` finds them; without it every key may be split.
    """
    if crowded is not None:
        if not crowded:
            return _whole_keys_scan(df, key, order, payload, n_back, sums)
        split = is_crowded(key, crowded)
        whole = _whole_keys_scan(df.where(~split), key, order, payload, n_back, sums)
        parts = ordered_scan(df.where(split), key, order, payload, n_back, sums, partitions)
        return whole.union(parts.select(*[F.col(f.name).cast(f.dataType) for f in whole.schema]))
    base_cols = df.columns
    by = [F.col(key).asc_nulls_first(), *order]
    # Without a count, adaptive execution sizes the ranges (merged ranges stay in order).
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    ranged = ranged.withColumn("_p", F.spark_partition_id())
    w = Window.partitionBy("_p", key).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    packed = F.struct(*[F.col(c) for c in payload])
    local_cols = {"_li": F.row_number().over(w), "_lc": F.count(F.lit(1)).over(whole)}
    for j in range(1, n_back + 1):
        local_cols[f"_lag{j}"] = F.lag(packed, j).over(w)
    for c in sums:
        local_cols[f"_ls_{c}"] = F.sum(c).over(run)
        local_cols[f"_ln_{c}"] = F.count(c).over(run)
    # Checkpointed once: partition membership and the slice windows are then
    # fixed for the three uses below, and computed only once.
    local = cut_lineage(ranged.withColumns(local_cols))

    # Keys whose rows span several partitions; at most one per partition boundary.
    seg = local.groupBy("_p", key).agg(
        F.count(F.lit(1)).alias("_c"),
        *[a for c in sums for a in (F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}"))])
    spanning = seg.groupBy(key).agg(F.count(F.lit(1)).alias("_np")).where(F.col("_np") > 1).select(key)
    spanning_b = F.broadcast(spanning)
    seg_m = seg.join(spanning_b, _null_safe_on(seg, spanning, [key]), "left_semi")
    tails = (local.where(F.col("_li") > F.col("_lc") - n_back)
                  .join(spanning_b, _null_safe_on(local, spanning, [key]), "left_semi")
                  .groupBy("_p", key)
                  .agg(F.sort_array(F.collect_list(F.struct("_li", packed.alias("v")))).alias("_t")))
    carry = seg_m.join(tails, _null_safe_on(seg_m, tails, ["_p", key]), "left").select(
        seg_m["_p"], seg_m[key], "_c", *[f"_s_{c}" for c in sums], *[f"_n_{c}" for c in sums],
        F.transform(F.coalesce("_t", F.array()), lambda x: x["v"]).alias("_tail"))
    before = Window.partitionBy(key).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # The carry table is small (a few rows per partition), so this window is cheap.
    carry = carry.select(
        "_p", key, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_cc"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_cs_{c}") for c in sums],
        *[F.coalesce(F.sum(f"_n_{c}").over(before), F.lit(0)).alias(f"_cn_{c}") for c in sums],
        F.flatten(F.collect_list("_tail").over(before)).alias("_all"))
    carry = carry.select("_p", key, "_cc", *[f"_cs_{c}" for c in sums], *[f"_cn_{c}" for c in sums],
                         F.slice("_all", F.greatest(F.size("_all") - n_back + 1, F.lit(1)),
                                 n_back).alias("_ctail"))
    carry = carry.withColumnRenamed(key, "_ck").withColumnRenamed("_p", "_cp")
    joined = local.join(F.broadcast(carry),
                        (local["_p"] == carry["_cp"]) & local[key].eqNullSafe(carry["_ck"]), "left")
    li = F.col("_li")
    tail = F.coalesce(F.col("_ctail"), F.array())
    out = {"_pos": F.coalesce(F.col("_cc"), F.lit(0)) + li}
    for j in range(1, n_back + 1):
        from_tail = F.size(tail) - (F.lit(j) - li)
        out[f"_prev{j}"] = F.when(li > j, F.col(f"_lag{j}")).when(
            from_tail >= 1, F.element_at(tail, from_tail.cast("int")))
    for c in sums:
        out[f"_run_sum_{c}"] = F.when(F.coalesce(F.col(f"_cn_{c}"), F.lit(0)) + F.col(f"_ln_{c}") > 0,
                                      F.coalesce(F.col(f"_cs_{c}"), F.lit(0)) + F.coalesce(F.col(f"_ls_{c}"), F.lit(0)))
        out[f"_run_cnt_{c}"] = F.coalesce(F.col(f"_cn_{c}"), F.lit(0)) + F.col(f"_ln_{c}")
    return joined.select(*base_cols, *[v.alias(k) for k, v in out.items()])


def mean_of(values: Sequence[Column]) -> tuple[Column, Column]:
    """Sum and count of the non-null ``values`` (for a mean over a few columns)."""
    total = None
    count = None
    for v in values:
        s = F.coalesce(v, F.lit(0))
        c = F.when(v.isNotNull(), 1).otherwise(0)
        total = s if total is None else total + s
        count = c if count is None else count + c
    return total, count
