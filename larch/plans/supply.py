"""Hospital supply stock: apply transfers between stores and report shortfalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larch.operators.transfers import apply_transfers, negative_balances, rebalance_plan, shortage_periods
from larch.sources.sinks import publish_table
from larch.sources.tables import Tables


def supply_transfer_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stock after all transfers, and its negative pairs; return the stock.

    The tables are ``supply_stock`` and ``supply_shortfalls``.
    """
    t = Tables(spark, data_dir)
    stock = publish_table(apply_transfers(t.supply_stock, t.supply_transfers), "supply_stock")
    publish_table(negative_balances(stock), "supply_shortfalls")
    return stock


def supply_negative_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock pairs the transfers drive below zero, with the shortfall."""
    t = Tables(spark, data_dir)
    return negative_balances(apply_transfers(t.supply_stock, t.supply_transfers))


def supply_shortage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, how long and how deep each store ran short of a product while the transfers were carried out."""
    t = Tables(spark, data_dir)
    return shortage_periods(t.supply_stock, t.supply_transfers)


def supply_rebalance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that refill stores left below zero from stores that still have stock of the product."""
    t = Tables(spark, data_dir)
    return rebalance_plan(apply_transfers(t.supply_stock, t.supply_transfers))


SUPPLY_TRANSFER_APPLY_SQL = """
WITH tr AS (SELECT DISTINCT * FROM supply_transfers),
v AS (SELECT * FROM tr WHERE Quantity > 0 AND FromLocationID <> ToLocationID),
d AS (SELECT ProductID, LocationID, SUM(delta) AS net_change FROM (
        SELECT ProductID, FromLocationID AS LocationID, -CAST(Quantity AS BIGINT) AS delta FROM v
        UNION ALL SELECT ProductID, ToLocationID, CAST(Quantity AS BIGINT) FROM v) GROUP BY 1, 2)
SELECT COALESCE(s.ProductID, d.ProductID) AS ProductID, COALESCE(s.LocationID, d.LocationID) AS LocationID,
       s.Shelf, s.Bin, COALESCE(CAST(s.Quantity AS BIGINT), 0) + COALESCE(d.net_change, 0) AS Quantity,
       CAST(COALESCE(d.net_change, 0) AS BIGINT) AS net_change
FROM supply_stock s FULL OUTER JOIN d ON s.ProductID = d.ProductID AND s.LocationID = d.LocationID
"""

SUPPLY_NEGATIVE_BALANCES_SQL = f"""
SELECT ProductID, LocationID, Quantity, -Quantity AS shortfall FROM ({SUPPLY_TRANSFER_APPLY_SQL}) WHERE Quantity < 0
"""

SUPPLY_SHORTAGE_PERIODS_SQL = """
WITH v AS (SELECT DISTINCT * FROM supply_transfers WHERE Quantity > 0 AND FromLocationID <> ToLocationID),
m AS (SELECT ProductID, FromLocationID AS LocationID, requested_at AS moment, -CAST(Quantity AS BIGINT) AS delta FROM v
      UNION ALL SELECT ProductID, ToLocationID, requested_at, CAST(Quantity AS BIGINT) FROM v
      UNION ALL SELECT ProductID, LocationID, NULL, CAST(Quantity AS BIGINT) FROM supply_stock),
d AS (SELECT ProductID, LocationID, moment, SUM(delta) AS delta FROM m GROUP BY ALL),
b AS (SELECT *, SUM(delta) OVER (PARTITION BY ProductID, LocationID ORDER BY moment NULLS FIRST) AS balance FROM d),
s AS (SELECT *, LAG(balance) OVER w AS before, LEAD(moment) OVER w AS next_at, balance < 0 AS short FROM b
      WINDOW w AS (PARTITION BY ProductID, LocationID ORDER BY moment NULLS FIRST)),
g AS (SELECT *, SUM(CASE WHEN short AND (before IS NULL OR before >= 0) THEN 1 ELSE 0 END)
             OVER (PARTITION BY ProductID, LocationID ORDER BY moment NULLS FIRST) AS stretch FROM s)
SELECT ProductID, LocationID, arg_min_null(moment, coalesce(moment, TIMESTAMP '0001-01-01')) AS short_from,
       arg_max_null(next_at, coalesce(moment, TIMESTAMP '0001-01-01')) AS short_until, CAST(MIN(balance) AS BIGINT) AS lowest
FROM g WHERE short GROUP BY ProductID, LocationID, stretch
"""

SUPPLY_REBALANCE_PLAN_SQL = f"""
WITH b AS ({SUPPLY_TRANSFER_APPLY_SQL}),
l AS (SELECT ProductID, LocationID, Quantity > 0 AS spare, SUM(abs(Quantity)) OVER w AS stop, SUM(abs(Quantity)) OVER w - abs(Quantity) AS start
      FROM b WHERE Quantity <> 0 WINDOW w AS (PARTITION BY ProductID, Quantity > 0 ORDER BY LocationID))
SELECT g.ProductID, g.LocationID AS FromLocationID, t.LocationID AS ToLocationID,
       CAST(least(g.stop, t.stop) - greatest(g.start, t.start) AS BIGINT) AS Quantity
FROM l g JOIN l t ON g.ProductID = t.ProductID AND g.spare AND NOT t.spare AND greatest(g.start, t.start) < least(g.stop, t.stop)
"""
