"""Data-quality checks and scaling.

Statistics come from one ungrouped aggregate: a single row, read once on the
driver (bounded) and used as literal values in the next pass, with no join.
Per-column results are unpivoted from one wide row, so one scan answers every
column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larch.functions.numbers import nan_to_null


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return c.isNull() | F.isnan(c) if _is_floating(df, name) else c.isNull()


def _unpivot(row: DataFrame, names: Sequence[str], fields: Sequence[str],
             name_col: str = "column_name") -> DataFrame:
    """Turn one wide row with ``<field>__<name>`` columns into one row per name."""
    parts = []
    for n in names:
        parts.append(F.struct(F.lit(n).alias(name_col),
                              *[F.col(f"`{f}__{n}`").alias(f) for f in fields]))
    return row.select(F.explode(F.array(*parts)).alias("_r")).select("_r.*")


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: rows with a null (or NaN) value, and the table's row count."""
    aggs = [F.count_if(_missing(df, c)).alias(f"missing__{c}") for c in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(f"`missing__{c}`").alias("missing"),
                      F.col("_total").alias("total_rows")) for c in df.columns]
    return row.select(F.explode(F.array(*parts)).alias("_r")).select("_r.*")


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: count, min, max, mean, sample deviation and sum per column (NaN skipped)."""
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"non_null__{c}"), F.min(v).alias(f"min_value__{c}"),
                 F.max(v).alias(f"max_value__{c}"), F.avg(v).alias(f"mean_value__{c}"),
                 F.stddev_samp(v).alias(f"stddev_value__{c}"), F.sum(v).alias(f"sum_value__{c}")]
    return df.agg(*aggs)


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Min, max, mean, sample deviation, sum and non-null count per numeric column."""
    columns = list(columns or numeric_columns(df))
    fields = ["min_value", "max_value", "mean_value", "stddev_value", "sum_value", "non_null"]
    return _unpivot(column_stats(df, columns), columns, fields)


def outlier_counts(df: DataFrame, columns: Sequence[str] | None = None,
                   threshold: float = 3.0) -> DataFrame:
    """Per column, values with |value - mean| / sample deviation above ``threshold``.

    A null or zero deviation flags nothing. Two passes: statistics, then counts.
    """
    columns = list(columns or numeric_columns(df))
    stats = df.agg(*[agg for c in columns for agg in (
        F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"mean_{c}"),
        F.stddev_samp(nan_to_null(F.col(c).cast("double"))).alias(f"std_{c}"))]).first()
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        std = F.lit(stats[f"std_{c}"]).cast("double")
        z = F.abs(v - F.lit(stats[f"mean_{c}"]).cast("double")) / std
        aggs.append(F.count_if(std.isNotNull() & (std != 0) & (z > threshold)).alias(f"outliers__{c}"))
    return _unpivot(df.agg(*aggs), columns, ["outliers"])


def minmax_scale(df: DataFrame, column: str, out: str) -> DataFrame:
    """``(x - min) / (max - min)`` as double; null when x is null or max equals min."""
    stats = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    kind = df.schema[column].dataType
    lo, hi = F.lit(stats["lo"]).cast(kind), F.lit(stats["hi"]).cast(kind)
    x = F.col(column)
    scaled = F.when(hi != lo, (x - lo).cast("double") / (hi - lo).cast("double"))
    return df.withColumn(out, scaled)


def zscore_scale(df: DataFrame, column: str, out: str) -> DataFrame:
    """``(x - mean) / sample deviation`` as double; null for a zero or undefined deviation."""
    xd = nan_to_null(F.col(column).cast("double"))
    stats = df.agg(F.avg(xd).alias("mu"), F.stddev_samp(xd).alias("sd")).first()
    mu, sd = F.lit(stats["mu"]).cast("double"), F.lit(stats["sd"]).cast("double")
    z = F.when(sd != 0, (xd - mu) / sd)
    return df.withColumn(out, z)


def batch_issues(df: DataFrame, numeric: Sequence[str] | None = None,
                 threshold: float = 3.0) -> DataFrame:
    """Issues of a batch: missing values per column and outliers per numeric column.

    One row per (check_name, column_name) with violations above zero; an empty
    result means the batch passes.
    """
    missing = (missing_profile(df).select(F.lit("missing").alias("check_name"), "column_name",
                                          F.col("missing").alias("violations")))
    outliers = (outlier_counts(df, numeric, threshold)
                .select(F.lit("outlier").alias("check_name"), "column_name",
                        F.col("outliers").alias("violations")))
    return missing.unionByName(outliers).where(F.col("violations") > 0)


def orphan_report(links: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """For each ``(name, child, child_col, parent, parent_col)``: orphan and null counts.

    The child side is first reduced to one row per value with its row count
    (partial aggregation, so a hot value costs nothing extra); only then is it
    anti-joined to the parent's distinct keys.
    """
    parts = []
    for name, child, child_col, parent, parent_col in links:
        values = child.groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        keys = (parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull())
                      .distinct().withColumn("_found", F.lit(True)))
        marked = values.join(keys, F.col("_v") == F.col("_k"), "left")
        orphan = F.col("_v").isNotNull() & F.col("_found").isNull()
        parts.append(marked.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        ).select(F.lit(name).alias("link"), "orphans", "null_refs"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def constraint_violations(df: DataFrame, not_null: Sequence[str] = (),
                          primary_key: Sequence[str] = (),
                          max_length: dict[str, int] | None = None) -> DataFrame:
    """Count rows violating declared not-null, primary-key and length constraints.

    Primary key: every row whose key occurs more than once counts (copies too).
    Length is in code points; null passes.
    """
    max_length = max_length or {}
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null]
    aggs += [F.count_if(F.length(F.col(c)) > n).alias(f"length_{c}_{n}") for c, n in max_length.items()]
    names = [f"not_null_{c}" for c in not_null] + [f"length_{c}_{n}" for c, n in max_length.items()]
    row = df.agg(*aggs) if aggs else None
    parts = []
    if row is not None:
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("constraint_name"), F.col(n).cast("bigint").alias("violations"))
            for n in names])).alias("_r")).select("_r.*"))
    if primary_key:
        dup = (df.groupBy(*primary_key).agg(F.count(F.lit(1)).alias("_n"))
                 .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                      .cast("bigint").alias("violations")))
        parts.append(dup.select(F.lit("primary_key_" + "_".join(primary_key)).alias("constraint_name"),
                                "violations"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# A decimal number as a whole text: sign, digits, fraction and exponent.
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def raw_csv_profile(raw: DataFrame) -> DataFrame:
    """Profile CSV read without names or types (``_c0``, ``_c1``, ...), header lines among the records.

    The first line names the columns; every record equal to it is a header line
    of another file and does not count. Per column: ``position``,
    ``column_name``, fields ``filled`` (not empty), ``distinct_values`` among
    them, and how many are ``numeric``. Values are counted per column first, so
    exact distinct counts of all columns take one pass and no large set.
    """
    header = raw.first()
    if header is None:
        return raw.sparkSession.createDataFrame([], "position int, column_name string, filled bigint, distinct_values bigint, numeric bigint")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(raw.columns, header)])
    values = (raw.where(~same).select(F.posexplode(F.array(*raw.columns)).alias("position", "value"))
              .where("value <> ''").groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = values.groupBy("position").agg(
        F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.when(F.col("value").rlike(NUMBER_PATTERN), F.col("n")).otherwise(0)).alias("numeric"))
    names = raw.sparkSession.createDataFrame(list(enumerate(header)), "position int, column_name string")
    return names.join(counts, "position", "left").fillna(0, ["filled", "distinct_values", "numeric"])


def correlations(df: DataFrame) -> DataFrame:
    """Pearson correlation of every two numeric columns, over the rows that hold both.

    ``column_a`` stands before ``column_b`` in the table; null and NaN count as
    missing. ``correlation`` is null with fewer than two such ``pairs`` or where
    a column has a single value in them. All pairs take one pass.
    """
    found, names = [], numeric_columns(df)
    for a, b in combinations(names, 2):
        x, y = (F.when(~_missing(df, c), F.col(c).cast("double")) for c in (a, b))
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        varied = (F.count(x) > 1) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        # ``corr`` itself divides by zero for a column of one value.
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        found.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.count(x).alias("pairs"),
                              F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation")))
    if not found:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, pairs bigint, correlation double")
    return df.agg(F.array(*found).alias("found")).select(F.inline("found"))
