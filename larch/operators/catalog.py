"""Catalog and dataset helpers: tables, views, session copies, dataset copies."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.session import cut_lineage
from larch.sources.sinks import DEFAULT_DATABASE, ensure_database, qualified, refuse_overlap


def from_records(spark: SparkSession, records: Sequence[Mapping] | Mapping[str, Sequence],
                 schema: str) -> DataFrame:
    """A table from a list of records or a dict of equal-length columns, with a declared schema."""
    if isinstance(records, Mapping):
        names = list(records)
        rows = list(zip(*[records[n] for n in names]))
    else:
        names = [f.strip().split(" ")[0] for f in schema.split(",")]
        rows = [tuple(r.get(n) for n in names) for r in records]
    return spark.createDataFrame(rows, schema)


def create_table(spark: SparkSession, name: str, ddl_columns: str,
                 database: str = DEFAULT_DATABASE, file_format: str = "parquet") -> DataFrame:
    """An empty typed catalog table (``CREATE TABLE ... USING parquet``)."""
    ensure_database(spark, database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(name, database)} ({ddl_columns}) USING {file_format}")
    return spark.table(qualified(name, database))


def create_view(spark: SparkSession, name: str, query: DataFrame) -> DataFrame:
    """A session view over a stored projection and filter; it follows its source."""
    query.createOrReplaceTempView(name)
    return spark.table(name)


def temp_table(df: DataFrame, name: str) -> DataFrame:
    """A session copy that does not follow its source: checkpointed, then named."""
    copy = cut_lineage(df)
    copy.createOrReplaceTempView(name)
    return copy


def copy_dataset(spark: SparkSession, source: str, source_format: str, dest: str,
                 dest_format: str = "parquet",
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 read_options: Mapping[str, str] | None = None) -> DataFrame:
    """Copy a dataset between formats with an optional transform; refuses to overwrite its input."""
    df = spark.read.format(source_format).options(**(read_options or {})).load(source)
    if transform is not None:
        df = transform(df)
    refuse_overlap(df, dest)
    df.write.format(dest_format).mode("errorifexists").save(dest)
    return spark.read.format(dest_format).load(dest)


def stamp_time_user(df: DataFrame, time_col: str = "stamped_at", user_col: str = "stamped_by",
                    clock: Column | None = None, user: Column | None = None) -> DataFrame:
    """Stamp rows with a time and a user (default: the session's local time and user)."""
    return df.withColumns({
        time_col: clock if clock is not None else F.localtimestamp(),
        user_col: user if user is not None else F.current_user(),
    })


def generate_series(spark: SparkSession, start: int, stop: int, step: int = 1,
                    name: str = "n") -> DataFrame:
    """Rows ``start, start + step, ...`` up to ``stop`` inclusive, generated in parallel."""
    return spark.range(start, stop + (1 if step > 0 else -1), step).withColumnRenamed("id", name)


def map_from_pairs(keys: Column, values: Column) -> Column:
    """Map from parallel arrays where a repeated key keeps its last value."""
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    # Keep an entry only if no later entry has the same key.
    last = F.filter(pairs, lambda p, i: ~F.exists(
        F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0))), lambda q: q["k"] == p["k"]))
    return F.map_from_entries(last)


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only the numeric columns."""
    from larch.operators.quality import numeric_columns

    return df.select(*numeric_columns(df))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to new types; a value that does not fit becomes null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def calendar_days(df: DataFrame, day: str) -> DataFrame:
    """One row for each date from the smallest to the largest ``day`` of ``df``; none when it has no date."""
    span = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).where("lo IS NOT NULL")
    return span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(day))
