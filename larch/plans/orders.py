"""Sales reports over the order star schema, and SQL-registered functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.functions import sql_functions as fx
from larch.sources.tables import Tables

MONEY4 = "decimal(19,4)"


def sales_totals(orders: DataFrame, customers: DataFrame, customer: int | None = None) -> DataFrame:
    """Sum of order totals (each as decimal(19,4), half up) per customer with an order."""
    o = orders.select("o_custkey", F.col("o_totalprice").cast(MONEY4).alias("_due"))
    c = customers.select("c_custkey")
    if customer is not None:
        o = o.where(F.col("o_custkey") == customer)
        c = c.where(F.col("c_custkey") == customer)
    per_customer = o.groupBy("o_custkey").agg(F.sum("_due").alias("totalsalesamount"))
    return (per_customer.join(c, per_customer.o_custkey == c.c_custkey)
                        .select(F.col("c_custkey").alias("CustomerID"), "totalsalesamount"))


def customer_sales_total(spark: SparkSession, data_dir: str, customer: int | None = None) -> DataFrame:
    """Total order value per customer (optionally one customer)."""
    t = Tables(spark, data_dir)
    return sales_totals(t.orders, t.customer, customer)


CUSTOMER_SALES_TOTAL_SQL = """
SELECT c.c_custkey AS CustomerID, SUM(CAST(o.o_totalprice AS DECIMAL(19,4))) AS totalsalesamount
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey GROUP BY c.c_custkey
"""


def product_quantity_in_range(spark: SparkSession, data_dir: str, start: str = "1995-01-01",
                              end: str = "1995-12-31") -> DataFrame:
    """Quantity ordered per product for orders whose calendar date is in [start, end]."""
    t = Tables(spark, data_dir)
    # Comparing the timestamp against day bounds keeps the predicate pushable to the scan.
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    kept = t.orders.where((F.col("o_orderdate") >= lo) & (F.col("o_orderdate") < hi)).select("o_orderkey")
    lines = t.lineitem.select("l_orderkey", "l_partkey", "l_quantity")
    joined = lines.join(kept, lines.l_orderkey == kept.o_orderkey, "left_semi")
    return joined.groupBy(F.col("l_partkey").alias("ProductID")).agg(F.sum("l_quantity").alias("total_quantity"))


PRODUCT_QUANTITY_IN_RANGE_SQL = """
SELECT l.l_partkey AS ProductID, SUM(l.l_quantity) AS total_quantity
FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey
WHERE CAST(o.o_orderdate AS DATE) BETWEEN DATE '1995-01-01' AND DATE '1995-12-31'
GROUP BY l.l_partkey
"""


def line_price_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price × quantity per order line through the registered SQL function."""
    t = Tables(spark, data_dir)
    fx.register_line_price(spark)
    return spark.sql(
        f"""SELECT l.l_orderkey, l.l_linenumber, u.unit_price, u.quantity,
                   {fx.LINE_PRICE}(u.unit_price, u.quantity) AS line_price
            FROM {{lineitem}} l JOIN {{part}} p ON l.l_partkey = p.p_partkey,
            LATERAL (SELECT try_cast(p.p_retailprice AS DECIMAL(10,2)) AS unit_price,
                            try_cast(l.l_quantity AS INT) AS quantity) u""",
        lineitem=t.lineitem, part=t.part)


LINE_PRICE_FUNCTION_SQL = """
SELECT l.l_orderkey, l.l_linenumber, CAST(p.p_retailprice AS DECIMAL(10,2)) AS unit_price,
       CAST(trunc(l.l_quantity) AS INTEGER) AS quantity,
       TRY_CAST(CAST(p.p_retailprice AS DECIMAL(10,2)) * CAST(trunc(l.l_quantity) AS INTEGER) AS DECIMAL(10,2)) AS line_price
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
"""


def customers_of_nation(spark: SparkSession, data_dir: str, nation: str = "NATION_0") -> DataFrame:
    """Customers of one nation through a registered table-valued SQL function."""
    t = Tables(spark, data_dir)
    t.customer.createOrReplaceTempView("larch_customer")
    t.nation.createOrReplaceTempView("larch_nation")
    fx.register_customers_of_nation(spark, "larch_customer", "larch_nation")
    return spark.sql(f"SELECT * FROM {fx.CUSTOMERS_OF_NATION}(:nation)", args={"nation": nation})


CUSTOMERS_OF_NATION_SQL = """
SELECT c.c_custkey, c.c_name, c.c_acctbal, c.c_mktsegment
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey WHERE n.n_name = 'NATION_0'
"""


def parameterized_staff_report(spark: SparkSession, data_dir: str,
                               roles: Sequence[str] = ("Nurse", "Doctor"),
                               suffix: str = "bobby") -> DataFrame:
    """Staff whose role is one of ``roles``, with names tagged by a registered function.

    Both parameters are bound values, never pasted into the SQL text.
    """
    staffs = Tables(spark, data_dir).staffs
    fx.register_tag_name(spark)
    return spark.sql(
        f"""SELECT staffID, Role, StaffName, {fx.TAG_NAME}(StaffName, :suffix) AS tagged_name
            FROM {{staffs}} WHERE array_contains(:roles, Role)""",
        args={"roles": F.array(*[F.lit(r) for r in roles]), "suffix": suffix}, staffs=staffs)


PARAMETERIZED_STAFF_REPORT_SQL = """
SELECT staffID, Role, StaffName, StaffName || ' ' || 'bobby' AS tagged_name
FROM staffs WHERE Role IN ('Nurse', 'Doctor')
"""


def shared_function_report(spark: SparkSession, data_dir: str, suffix: str = "bobby", amount: float = 10_000) -> DataFrame:
    """Customers with a tagged name, and their balance raised and lowered by ``amount``, from the shared functions."""
    fx.register_all(spark, suffix)
    raised = Tables(spark, data_dir).customer.select(
        "c_custkey", fx.call(fx.TAG_NAME, "c_name", F.lit(suffix)).alias("tagged_name"),
        fx.call(fx.RAISE_AMOUNT, "c_acctbal", F.lit(float(amount))).alias("raised_balance"), "c_acctbal")
    return spark.sql(f"""SELECT c_custkey, tagged_name, raised_balance, {fx.LOWER_AMOUNT}(c_acctbal, :amount) AS lowered_balance
                         FROM {{customers}}""", args={"amount": float(amount)}, customers=raised)


SHARED_FUNCTION_REPORT_SQL = """
SELECT c_custkey, c_name || ' bobby' AS tagged_name, c_acctbal + 10000 AS raised_balance, c_acctbal - 10000 AS lowered_balance
FROM customer
"""
