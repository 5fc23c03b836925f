"""A uniform shuffle into shards of exact size.

How many rows go from each partition to each shard is drawn first, from the
hypergeometric law that a shuffle of single rows would follow. Each partition
then deals its rows at random by these counts, rows are exchanged, and each
shard is permuted again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from larch.llm.storage import broadcast_if_small, stored
from larch.sources.tables import read_table

SHARDS = 24
SEED = 7
# A shard is permuted in blocks of about this many rows, so no task gets a whole large shard.
BLOCK_ROWS = 1_000_000
# Numpy's own draws take fewer items than this.
NUMPY_ITEMS = 1_000_000_000


def _log_factorial_ratio(a: int, b: int) -> float:
    """log(a! / b!), exact enough for the difference of two huge neighbours (Stirling's series)."""
    if min(a, b) < 30:
        return math.lgamma(a + 1) - math.lgamma(b + 1)
    x, y = a + 1, b + 1
    return (x - 0.5) * math.log1p((x - y) / y) + (x - y) * (math.log(y) - 1) + (1 / x - 1 / y) / 12


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` items drawn from ``good`` and ``bad`` ones are good, for numbers of any size.

    Numpy draws below a billion items. Above, candidates come from a flat top
    with exponential tails that covers any distribution of this shape, and are
    accepted by their true odds.
    """
    total = good + bad
    if total < NUMPY_ITEMS:
        return int(draw.hypergeometric(good, bad, taken)) if taken else 0
    low, high = max(0, taken - bad), min(good, taken)
    top = (taken + 1) * (good + 1) // (total + 2)

    def log_odds(k: int) -> float:
        """Log of the probability of ``k`` over that of ``top``."""
        return (_log_factorial_ratio(top, k) + _log_factorial_ratio(good - top, good - k)
                + _log_factorial_ratio(taken - top, taken - k) + _log_factorial_ratio(bad - taken + top, bad - taken + k))

    def log_ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    # Slightly too low a peak widens the cover, so rounding never lets the true odds reach above it.
    peak = math.exp(min(0.0, log_ways(good, top) + log_ways(bad, taken - top) - log_ways(total, taken)) - 0.3)
    width = 1 + peak / 2
    while True:
        tail = draw.random() > width / (1 + width)
        away = (width + draw.exponential() if tail else width * draw.random()) / peak
        k = top + int(round(away)) * (1 if draw.random() < 0.5 else -1)
        if low <= k <= high and math.log(1 - draw.random()) + min(0.0, width - peak * away) <= log_odds(k):
            return k


def _deal(draw: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` go to each shard, when every free place is equally likely."""
    if int(room.sum()) < NUMPY_ITEMS:
        return draw.multivariate_hypergeometric(room, rows, method="marginals")
    out, left = np.zeros(len(room), np.int64), int(room.sum())
    for shard, places in enumerate(room.tolist()):
        left -= places
        out[shard] = hypergeometric(draw, places, left, rows)
        rows -= int(out[shard])
    return out


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that go from each partition to each shard; shard totals differ by one at most."""
    draw = np.random.default_rng(seed)
    total = sum(partition_rows)
    room = np.full(shards, total // shards)
    room[:total % shards] += 1
    out = np.zeros((len(partition_rows), shards), np.int64)
    for i, rows in enumerate(partition_rows):
        out[i] = _deal(draw, room, rows)
        room -= out[i]
    return out


def _dealer(matrix: dict[int, np.ndarray], seed: int):
    """Give each row of a partition a shard, by what is left of the partition's counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw, left = {}, {}
        for batch in batches:
            # A task may hold several of the numbered partitions; each has its own counts and draws.
            part = batch.column("_part").to_numpy()
            shard, order = np.empty(len(part), np.int32), np.empty(len(part), np.int64)
            for p in np.unique(part).tolist():
                if p not in draw:
                    draw[p], left[p] = np.random.default_rng([seed, p]), matrix[p].copy()
                at = np.flatnonzero(part == p)
                counts = draw[p].multivariate_hypergeometric(left[p], len(at), method="marginals")
                left[p] -= counts
                shard[at] = draw[p].permutation(np.repeat(np.arange(len(counts)), counts))
                order[at] = draw[p].integers(0, 2**62, len(at))
            yield batch.append_column("_shard", pa.array(shard)).append_column("_order", pa.array(order))
    return run


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) to ``rows``.

    Every assignment with shard sizes at most one apart is equally likely.
    Values play no part, so nulls and repeated rows are dealt like others. The
    columns must not be called ``shard`` or ``slot``.
    """
    names = [F.col(f"`{c}`") for c in rows.columns]
    # Stored with its partition numbers, so that counts and draws stay true if tasks run again.
    held = stored(rows.select(*names, F.spark_partition_id().alias("_part")), "shuffle-input")
    counts = sorted(held.groupBy("_part").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    by_part = {p: row for (p, _), row in zip(counts, matrix)}
    schema = StructType([*held.schema, StructField("_shard", IntegerType()), StructField("_order", LongType())])
    sizes = matrix.sum(axis=0)
    blocks = int(max(1, -(-int(sizes.max(initial=0)) // BLOCK_ROWS)))
    dealt = held.mapInArrow(_dealer(by_part, seed), schema).withColumn("_block", F.col("_order") % blocks)
    dealt = stored(dealt, "shuffle-dealt")
    before = Window.partitionBy("_shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_shard", "_block").count().select(
        "_shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_shard", "_block").orderBy("_order")) - 1
    return (dealt.withColumn("_inside", inside).join(broadcast_if_small(stored(starts, "shard-blocks"), 40), ["_shard", "_block"])
            .select(*names, F.col("_shard").alias("shard"), (F.col("_start") + F.col("_inside")).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the law is that row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
