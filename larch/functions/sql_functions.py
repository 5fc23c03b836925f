"""Functions registered in the session catalog, callable from SQL and DataFrames.

SQL-bodied functions are inlined by the analyzer, so they run as native
expressions; the Python function is the Arrow-batched fallback for logic SQL
cannot state.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_PRICE = "line_price"
TAG_NAME = "tag_name"
RAISE_AMOUNT = "raise_amount"
LOWER_AMOUNT = "lower_amount"
CUSTOMERS_OF_NATION = "customers_of_nation"


def register_line_price(spark: SparkSession) -> str:
    """``line_price(unit_price, quantity)``: their product as decimal(10,2), null if it overflows."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {LINE_PRICE}(unit_price DECIMAL(10,2), quantity INT)
        RETURNS DECIMAL(10,2)
        RETURN try_cast(unit_price * quantity AS DECIMAL(10,2))""")
    return LINE_PRICE


def register_tag_name(spark: SparkSession) -> str:
    """``tag_name(name, suffix)``: the name, one space and the suffix; null name gives null."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {TAG_NAME}(name STRING, suffix STRING)
        RETURNS STRING
        RETURN concat(name, ' ', suffix)""")
    return TAG_NAME


def register_raise_and_lower(spark: SparkSession) -> list[str]:
    """``raise_amount(x, amount)`` and ``lower_amount(x, amount)``: ``x`` plus and minus the amount, null for null."""
    for name, sign in ((RAISE_AMOUNT, "+"), (LOWER_AMOUNT, "-")):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x DOUBLE, amount DOUBLE) RETURNS DOUBLE RETURN x {sign} amount")
    return [RAISE_AMOUNT, LOWER_AMOUNT]


def register_customers_of_nation(spark: SparkSession, customer_view: str, nation_view: str) -> str:
    """Table function ``customers_of_nation(name)``: customers of the nation with that name."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {CUSTOMERS_OF_NATION}(nation_name STRING)
        RETURNS TABLE (c_custkey BIGINT, c_name STRING, c_acctbal DOUBLE, c_mktsegment STRING)
        RETURN SELECT c.c_custkey, c.c_name, c.c_acctbal, c.c_mktsegment
               FROM {customer_view} c JOIN {nation_view} n ON c.c_nationkey = n.n_nationkey
               WHERE n.n_name = nation_name""")
    return CUSTOMERS_OF_NATION


def call(name: str, *cols: Column | str) -> Column:
    """Call a registered function from the DataFrame side."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def python_suffix_udf(suffix: str):
    """Arrow-batched Python variant of the name tag (null in, null out)."""

    @F.pandas_udf(T.StringType())
    def tag(names: pd.Series) -> pd.Series:
        return names.where(names.isna(), names + " " + suffix)

    return tag


def register_python_suffix(spark: SparkSession, name: str, suffix: str) -> str:
    spark.udf.register(name, python_suffix_udf(suffix))
    return name


def register_all(spark: SparkSession, suffix: str = "bobby") -> list[str]:
    """Register the shared function library in one call.

    ``tag_name`` (name plus suffix), ``line_price``, ``raise_amount`` and
    ``lower_amount`` as SQL functions, and ``tag_name_py`` as the Arrow-batched
    Python variant of the tag with a fixed suffix.
    """
    return [register_tag_name(spark), register_line_price(spark), *register_raise_and_lower(spark),
            register_python_suffix(spark, "tag_name_py", suffix)]


@F.pandas_udf(T.StringType())
def fold_accents(texts: pd.Series) -> pd.Series:
    """Text without accents and in lower case; letters that have no decomposition stay, null stays null."""
    def fold(text: str | None) -> str | None:
        if text is None:
            return None
        parts = unicodedata.normalize("NFKD", text)
        return "".join(c for c in parts if unicodedata.category(c) != "Mn").lower()

    return texts.map(fold)
