"""Stock movements between locations, applied as signed deltas.

Each transfer becomes a debit row and a credit row; deltas are summed per
(product, location) with map-side partial aggregation, so a product that
dominates the transfers costs no more than the others. The sum of all deltas is
zero, which conserves the total quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larch.operators.windows import ordered_scan


def moves(transfers: DataFrame) -> DataFrame:
    """A debit and a credit (``delta``) at ``requested_at`` for each valid, distinct transfer."""
    valid = (transfers.distinct()
             .where((F.col("Quantity") > 0) & (F.col("FromLocationID") != F.col("ToLocationID"))))
    q = F.col("Quantity").cast("bigint")
    sides = F.array(F.struct(F.col("FromLocationID").alias("LocationID"), (-q).alias("delta")),
                    F.struct(F.col("ToLocationID").alias("LocationID"), q.alias("delta")))
    return valid.select("ProductID", "requested_at", F.inline(sides))


def transfer_deltas(transfers: DataFrame) -> DataFrame:
    """Signed quantity per (ProductID, LocationID) over valid, distinct transfers."""
    return moves(transfers).groupBy("ProductID", "LocationID").agg(F.sum("delta").alias("net_change"))


def apply_transfers(stock: DataFrame, transfers: DataFrame) -> DataFrame:
    """New stock: every stock pair and every pair a transfer touches, with its net change.

    No stock check is made; a balance may go negative. New pairs start at 0
    with null Shelf and Bin.
    """
    deltas = transfer_deltas(transfers)
    j = stock.join(deltas, ["ProductID", "LocationID"], "full_outer")
    return j.select("ProductID", "LocationID", "Shelf", "Bin",
                    (F.coalesce(F.col("Quantity").cast("bigint"), F.lit(0))
                     + F.coalesce("net_change", F.lit(0))).alias("Quantity"),
                    F.coalesce("net_change", F.lit(0)).cast("bigint").alias("net_change"))


def negative_balances(new_stock: DataFrame) -> DataFrame:
    return (new_stock.where(F.col("Quantity") < 0)
                     .select("ProductID", "LocationID", "Quantity", (-F.col("Quantity")).alias("shortfall")))


def shortage_periods(stock: DataFrame, transfers: DataFrame) -> DataFrame:
    """Unbroken stretches of time in which a (ProductID, LocationID) balance is below zero.

    Transfers take effect at ``requested_at``, those of one moment together; a
    pair opens with its stock, or 0. ``short_from`` is null if the pair opened
    below zero, ``short_until`` null if it never recovered; ``lowest`` is the
    smallest balance within. Running balances are stitched over range
    partitions, so one pair's transfers spread over many tasks.
    """
    pair = F.struct("ProductID", "LocationID").alias("pair")
    opening = stock.select(pair, F.lit(None).cast("timestamp_ntz").alias("at"), F.col("Quantity").cast("bigint").alias("delta"))
    changes = moves(transfers).groupBy(pair, F.col("requested_at").alias("at")).agg(F.sum("delta").alias("delta"))
    time = [F.col("at").asc_nulls_first()]
    balances = ordered_scan(opening.union(changes), "pair", time, ["at"], sums=["delta"])
    now, before = F.col("_run_sum_delta"), F.col("_run_sum_delta") - F.col("delta")
    # Rows below zero and the ones that end a stretch; each stretch is numbered by its first row.
    begins = (now < 0) & ((before >= 0) | (F.col("_pos") == 1))
    short = balances.where((now < 0) | ((before < 0) & (F.col("_pos") > 1))).select(
        "pair", "at", now.alias("balance"), begins.cast("long").alias("begins"))
    numbered = ordered_scan(short, "pair", time, ["at"], sums=["begins"])
    below = F.col("balance") < 0
    return numbered.groupBy("pair", "_run_sum_begins").agg(
        F.max(F.when(F.col("begins") == 1, F.col("at"))).alias("short_from"), F.max(F.when(~below, F.col("at"))).alias("short_until"),
        F.min("balance").alias("lowest")).select("pair.*", "short_from", "short_until", "lowest")


def rebalance_plan(stock: DataFrame) -> DataFrame:
    """Transfers that refill locations below zero from those with stock of the same product.

    Missing and spare units are each lined up by LocationID and matched one to
    one. Where either line passes from one location to the next is a cut;
    between two cuts a single location gives to a single other, so the work
    follows the number of locations, not of pairs or units.
    """
    product = Window.partitionBy("ProductID")
    up_to = F.sum(F.abs("Quantity")).over(product.orderBy("LocationID")).alias("cut")
    location, none = F.col("LocationID"), F.lit(None).cast("bigint")
    cuts = stock.where("Quantity > 0").select("ProductID", up_to, location.alias("giver"), none.alias("taker")).union(
        stock.where("Quantity < 0").select("ProductID", up_to, none, location))
    cuts = cuts.groupBy("ProductID", "cut").agg(F.max("giver").alias("giver"), F.max("taker").alias("taker"))
    ahead = product.orderBy("cut").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = cuts.select("ProductID", F.first("giver", ignorenulls=True).over(ahead).alias("FromLocationID"),
                         F.first("taker", ignorenulls=True).over(ahead).alias("ToLocationID"),
                         (F.col("cut") - F.coalesce(F.lag("cut").over(product.orderBy("cut")), F.lit(0))).alias("Quantity"))
    return pieces.where("FromLocationID IS NOT NULL AND ToLocationID IS NOT NULL")
