"""Audited updates: table statements that also log what they changed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.operators.changes import audit_value_changes, statement_audit_row
from larch.operators.dml import conform, delete_where, insert_rows, update_where
from larch.plans.orders import MONEY4, sales_totals
from larch.session import run_dir
from larch.sources.sinks import append_to_log, publish_table, write_parquet
from larch.sources.tables import Tables

CLOCK = "2025-01-01 00:00:00"


def _clock(clock: str):
    return F.lit(clock).cast("timestamp_ntz")


def audited_order_update(spark: SparkSession, data_dir: str, customer: int | None = None,
                         order: int | None = None, new_total: Decimal = Decimal("1000.0000"),
                         clock: str = CLOCK) -> DataFrame:
    """Report a customer's sales total, set one order's total due, return the logged change.

    Defaults: the smallest customer key with an order, and that customer's
    smallest order key. The updated orders are published as ``updated_orders``
    and the change is appended to the log ``order_total_changes``; its row is
    joined with the customer's total before the update.
    """
    t = Tables(spark, data_dir)
    orders, customers = t.orders, t.customer
    if customer is None:
        customer = (orders.join(customers, orders.o_custkey == customers.c_custkey, "left_semi")
                          .agg(F.min("o_custkey")).first()[0])
    if order is None:
        order = orders.where(F.col("o_custkey") == customer).agg(F.min("o_orderkey")).first()[0]
    total = sales_totals(orders, customers, customer)
    hit = F.col("o_orderkey") == F.lit(order)
    new_value = F.lit(new_total).cast(MONEY4)
    publish_table(update_where(orders, {"o_totalprice": new_value}, hit), "updated_orders")
    priced = orders.select("o_orderkey", F.col("o_totalprice").cast(MONEY4).alias("o_totalprice"))
    changes = audit_value_changes(priced, hit, "o_orderkey", "o_totalprice", new_value,
                                  _clock(clock), "OldTotalDue", "NewTotalDue")
    logged = (append_to_log(changes, "order_total_changes")
              .withColumn("CustomerID", F.lit(customer).cast("bigint")))
    return (total.join(logged, "CustomerID")
                 .select("CustomerID", "totalsalesamount", F.col("o_orderkey").alias("SalesOrderID"),
                         "OldTotalDue", "NewTotalDue", "ChangeDate"))


AUDITED_ORDER_UPDATE_SQL = """
WITH c AS (SELECT MIN(o_custkey) AS k FROM orders WHERE o_custkey IN (SELECT c_custkey FROM customer)),
o AS (SELECT MIN(o_orderkey) AS k FROM orders, c WHERE o_custkey = c.k)
SELECT c.k AS CustomerID,
       (SELECT SUM(CAST(o_totalprice AS DECIMAL(19,4))) FROM orders WHERE o_custkey = c.k) AS totalsalesamount,
       o.k AS SalesOrderID,
       (SELECT CAST(o_totalprice AS DECIMAL(19,4)) FROM orders WHERE o_orderkey = o.k) AS OldTotalDue,
       CAST(1000 AS DECIMAL(19,4)) AS NewTotalDue, TIMESTAMP '2025-01-01 00:00:00' AS ChangeDate
FROM c, o
"""


def treatment_cost_audit(spark: SparkSession, data_dir: str, treatment_type: str = "Surgery",
                         factor: str = "1.10", clock: str = CLOCK) -> DataFrame:
    """Raise one treatment type's cost by a factor and log every updated row's old and new cost.

    The treatments are published as ``repriced_treatments``, the changes are
    appended to the log ``treatment_cost_changes``; this run's are returned.
    """
    t = Tables(spark, data_dir)
    treatments = t.treatments
    hit = F.col("TreatmentType") == treatment_type
    raised = F.round(F.col("Cost") * F.lit(Decimal(factor)), 2)
    publish_table(update_where(treatments, {"Cost": raised}, hit), "repriced_treatments")
    changes = audit_value_changes(treatments, hit, "TreatmentID", "Cost", raised, _clock(clock),
                                  "OldCost", "NewCost")
    return append_to_log(changes, "treatment_cost_changes")


TREATMENT_COST_AUDIT_SQL = """
SELECT TreatmentID, Cost AS OldCost, CAST(round(Cost * 1.10, 2) AS DECIMAL(12,2)) AS NewCost,
       TIMESTAMP '2025-01-01 00:00:00' AS ChangeDate
FROM treatments WHERE TreatmentType = 'Surgery'
"""


def staff_statement_audit(spark: SparkSession, data_dir: str, clock: str = CLOCK,
                          user: str = "etl") -> DataFrame:
    """Run insert, update and delete statements on the staff table with one audit row each.

    The table is written after every statement and published at the end as
    ``audited_staffs``; each audit row is one ungrouped aggregate over the rows
    that statement changed.
    """
    t = Tables(spark, data_dir)
    base = run_dir(spark, "staff_statement_audit")
    now, who = _clock(clock), F.lit(user)

    s0 = t.staffs
    top = s0.agg(F.max("staffID")).first()[0] or 0
    new_row = conform(spark.range(1).select(
        F.lit(top + 1).alias("staffID"), F.lit(9001).alias("HospitalID"),
        F.lit("Nurse").alias("Role"), F.lit(1).alias("status")), s0)
    write_parquet(insert_rows(s0, new_row), f"{base}/v1")
    s1 = spark.read.parquet(f"{base}/v1")
    audit1 = statement_audit_row(1, "insert", new_row, now, who)

    on_leave = F.col("status") == 2
    write_parquet(update_where(s1, {"status": F.lit(0)}, on_leave), f"{base}/v2")
    s2 = spark.read.parquet(f"{base}/v2")
    audit2 = statement_audit_row(2, "update", s1.where(on_leave), now, who)

    known = t.hospitals.select(F.col("HospitalID").alias("_h"), F.lit(True).alias("_known"))
    marked = s2.join(known, s2.HospitalID == known._h, "left")
    # NOT IN over a key column without nulls: a null HospitalID stays (unknown, not true).
    orphan = F.col("HospitalID").isNotNull() & F.col("_known").isNull()
    publish_table(delete_where(marked, orphan).select(*s0.columns), "audited_staffs")
    audit3 = statement_audit_row(3, "delete", marked.where(orphan), now, who)
    return audit1.unionByName(audit2).unionByName(audit3)
