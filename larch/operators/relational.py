"""Relational building blocks: size-checked joins, per-group extremes, dedup.

Joins against a dimension are the place where a hot key (one staff member
holding a large share of all visits) would pin a shuffle partition to one
task. ``lookup_join`` broadcasts the dimension only after counting it; beyond
the bound it splits the hot keys off and salts them, so no single task receives
a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast; the count is the size check.
MAX_BROADCAST_ROWS = 1_000_000
# A key holding at least this many fact rows is treated as hot.
HOT_KEY_ROWS = 1_000_000
# Number of salt buckets a hot key's rows are spread over.
SALT_BUCKETS = 64


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def hot_keys(source: DataFrame, key: str, hot_key_rows: int | None = None) -> DataFrame:
    """Keys holding at least ``hot_key_rows`` rows of ``source``.

    A partial-aggregated count per key. There is at most one such key for every
    ``hot_key_rows`` rows, so the result is small enough to broadcast.
    """
    hot_key_rows = HOT_KEY_ROWS if hot_key_rows is None else hot_key_rows
    counts = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= hot_key_rows).select(key)


def skew_split_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                    hot_key_rows: int | None = None,
                    salt_buckets: int | None = None, hot_source: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``key`` that spreads each hot key's fact rows over many tasks.

    Fact rows of hot keys get a salt derived from the row's own values
    (deterministic on recomputation) and the dimension rows of those keys are
    replicated once per salt; all other rows carry salt 0. The join then runs
    on ``(key, salt)``, so a hot key is split across ``salt_buckets`` tasks
    while the fact side is read once. Hot keys are counted on ``hot_source``
    (a base table with the same key, cheaper than a derived fact) or on the
    fact itself. Null keys match nothing and are salted too, so a left join
    spreads them. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    salt_buckets = SALT_BUCKETS if salt_buckets is None else salt_buckets
    hot = hot_keys(fact if hot_source is None else hot_source, key, hot_key_rows)
    # Bounded by the row threshold, so broadcasting is safe.
    flags = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    salted_fact = (fact.join(flags, key, "left")
                       .withColumn("_salt", F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(
                           F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_buckets)))
                           .otherwise(F.lit(0).cast("long")))
                       .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))) \
              .otherwise(F.array(F.lit(0).cast("long")))
    salted_dim = dim.join(flags, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                max_broadcast_rows: int | None = None, dim_rows: int | None = None, **skew_options) -> DataFrame:
    """Join a fact table to a dimension on ``key``, choosing the strategy by size.

    The dimension is counted first, unless its number of rows is known and given
    as ``dim_rows``; when it has at most ``max_broadcast_rows`` rows it is
    broadcast (no shuffle of the fact side, immune to skew).
    Otherwise the join goes through :func:`skew_split_join`; pass
    ``hot_source`` to count hot keys on a base table instead of the fact.
    """
    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if (dim.count() if dim_rows is None else dim_rows) <= limit:
        return fact.join(F.broadcast(dim), key, how)
    return skew_split_join(fact, dim, key, how, **skew_options)


def min_per_group(df: DataFrame, by: str | Sequence[str], value: str) -> DataFrame:
    """Rows holding their group's minimum ``value``; ties are all kept.

    Rows whose group or value is null are dropped, as an equi-join back onto
    the group minimum would drop them. Planned as a rank filter, which Spark
    executes with a per-group limit instead of a second aggregation and join.
    """
    by = _cols(by)
    kept = df.where(F.col(value).isNotNull())
    for c in by:
        kept = kept.where(F.col(c).isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col(value).asc())
    return kept.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def top_n_per_group(df: DataFrame, by: str | Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (a strict order gives exactly n)."""
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def latest_per_key(df: DataFrame, keys: str | Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (nulls lowest), all columns kept.

    Expressed as ``max`` over a struct, a declarative aggregate with map-side
    partial aggregation, so a key with many rows never gathers them in one task.
    Rows tied on every ``order`` column and on all other columns are copies.
    """
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys])


def earliest_per_key(df: DataFrame, keys: str | Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Like :func:`latest_per_key` but keeps the row least in ``order`` (nulls lowest)."""
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys])


def filter_above_average(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of its non-null values."""
    # A scalar subquery: the mean is computed once and compared as a value.
    mean = df.select(F.avg(value)).scalar()
    return df.where(F.col(value) > mean)


def anti_join_not_in(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left_key NOT IN (SELECT right_key ...)`` with SQL's null rule.

    A null in the subquery makes ``NOT IN`` true for no row; a null probe key
    never qualifies either.
    """
    nulls = other.select(F.count_if(F.col(right_key).isNull())).scalar()
    base = df.where(F.col(left_key).isNotNull()).join(
        other.select(F.col(right_key).alias("_rk")).distinct(),
        F.col(left_key) == F.col("_rk"), "left_anti")
    return base.where(nulls == 0)
