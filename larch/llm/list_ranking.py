"""Positions of the items of a linked list that is spread over a table.

In each step every item that draws a smaller number than both its neighbours
leaves the list and tells them of one another. About a third leave, none of
them adjacent, so the list shrinks fast while links stay whole. Once it is
short it is walked from its start, and those that left are placed behind the
item before them, last step first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larch.llm.storage import stored

# Items that one task walks, whatever the length of the list.
WALKED = 16_384
_NONE = -1


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    after, back, starts = {}, {}, []
    for batch in batches:
        for item, following, before, steps in zip(*(batch.column(c).to_pylist() for c in ("id", "next", "prev", "back"))):
            after[item], back[item] = following, steps
            if before == _NONE:
                starts.append(item)
    ids, positions = [], []
    for item in starts:
        position = 0
        while item != _NONE:
            position += back[item]
            ids.append(item)
            positions.append(position)
            item = after[item]
    yield pa.record_batch({"id": pa.array(ids, pa.int64()), "position": pa.array(positions, pa.int64())})


def _leaves(step: int) -> Column:
    """Whether an item leaves the list in this step: its number is below those of both neighbours."""
    def number(c: str) -> Column:
        return F.xxhash64(F.lit(step), F.col(c))
    last = F.col("next") == _NONE
    return (F.col("prev") != _NONE) & (number("id") < number("prev")) & (last | (number("id") < number("next")))


def list_positions(links: DataFrame) -> DataFrame:
    """(``id``, ``position``) of every item, counted from 0 at the start of its list.

    ``links`` has one row per item: a long ``id`` from 0 on, and ``next``, the
    id after it, null at the end. Several lists may share the table; each is
    counted on its own. Items of a ring have no start and get no position.
    """
    own, none = F.col("id"), F.lit(_NONE).cast("long")
    both = links.select("id", F.coalesce("next", none).alias("next"), none.alias("prev")).union(
        links.where("next IS NOT NULL").select("next", none, own))
    items = both.groupBy("id").agg(F.max("next").alias("next"), F.max("prev").alias("prev"))
    items = stored(items.withColumn("back", F.when(F.col("prev") == _NONE, 0).otherwise(1).cast("long")), "list-items")
    steps: list[DataFrame] = []
    while items.count() > WALKED:
        leaves, empty = _leaves(len(steps)), F.lit(None).cast("long")
        steps.append(items.where(leaves).select(F.col("id").alias("left"), F.col("prev").alias("id"), "back"))

        def tell(to: str, back: Column, **fields: Column) -> Column:
            return F.struct(F.col(to).alias("id"), back.alias("back"),
                            *[fields.get(c, empty).alias(c) for c in ("next", "prev", "new_next", "new_prev")])

        told = F.when(leaves, F.array(tell("prev", F.lit(0).cast("long"), new_next=F.col("next")),
                                      tell("next", F.col("back"), new_prev=F.col("prev")))).otherwise(
            F.array(tell("id", F.col("back"), next=F.col("next"), prev=F.col("prev"))))
        items = stored(items.select(F.inline(told)).where(own != _NONE).groupBy("id").agg(
            F.coalesce(F.max("new_next"), F.max("next")).alias("next"),
            F.coalesce(F.max("new_prev"), F.max("prev")).alias("prev"), F.sum("back").alias("back")), "list-items")
    placed = stored(items.coalesce(1).mapInArrow(_walk, "id bigint, position bigint"), "list-positions")
    for left in reversed(steps):
        behind = left.join(placed, "id").select(F.col("left").alias("id"), (F.col("position") + F.col("back")).alias("position"))
        placed = stored(placed.union(behind), "list-positions")
    return placed
