"""Row changes as pure functions from DataFrames to the table's next state.

Plain Parquet tables have no UPDATE, DELETE or MERGE; each statement here
returns the new content, which the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, target: DataFrame) -> DataFrame:
    """Cast and order ``df``'s columns as ``target``'s; missing ones become null."""
    cols = []
    for field in target.schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows by name; columns they omit are null, types follow the table."""
    return table.unionByName(conform(rows, table))


def insert_select(table: DataFrame, query: DataFrame) -> DataFrame:
    """Append a query result by position, cast to the table's types."""
    renamed = query.toDF(*table.columns[: len(query.columns)])
    return insert_rows(table, renamed)


def update_where(table: DataFrame, assignments: Mapping[str, Column],
                 predicate: Column | None = None) -> DataFrame:
    """Assign on rows where ``predicate`` is true (all rows without one).

    Right-hand sides see the old values. A null predicate leaves the row as it is.
    """
    cols = []
    for f in table.schema.fields:
        if f.name in assignments:
            new = assignments[f.name].cast(f.dataType)
            expr = new if predicate is None else F.when(predicate, new).otherwise(F.col(f.name))
            cols.append(expr.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return table.select(*cols)


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a null predicate keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def add_column(table: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a column that is null in every existing row."""
    return table.withColumn(name, F.lit(None).cast(data_type))


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, treating two nulls as equal."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 compare: Sequence[str], update: Sequence[str] | None = None,
                 action_col: str | None = None) -> DataFrame:
    """MERGE: update changed matches, insert new keys, keep target-only rows.

    ``compare`` decides whether a match changed (null-safely); ``update`` are the
    columns copied from the source when it did (default: ``compare``). Source keys
    must be unique; presence markers, not key nullness, tell the sides apart.
    """
    update = list(update or compare)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    changed = in_t & in_s & null_safe_differs([F.col(f"t.{c}") for c in compare],
                                              [F.col(f"s.{c}") for c in compare])
    cols = []
    for name in target.columns:
        t_c, s_c = F.col(f"t.{name}"), F.col(f"s.{name}") if name in source.columns else F.lit(None)
        if name in keys:
            expr = F.when(in_t, t_c).otherwise(s_c)
        elif name in update:
            expr = F.when(~in_t, s_c).when(changed, s_c).otherwise(t_c)
        else:
            expr = F.when(in_t, t_c).otherwise(s_c)
        cols.append(expr.cast(target.schema[name].dataType).alias(name))
    if action_col:
        cols.append(F.when(~in_t, F.lit("inserted")).when(changed, F.lit("updated"))
                     .otherwise(F.lit("unchanged")).alias(action_col))
    return j.select(*cols)
