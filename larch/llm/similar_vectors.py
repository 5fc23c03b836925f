"""Link embeddings that point almost the same way, and group what is linked.

Vectors are normalised, so that a high cosine is a short distance, and hashed
by p-stable projections: a vector's products with random normal directions,
shifted and cut into cells of fixed width, name its bucket, and each table of
buckets has directions of its own. Close vectors share a bucket in some table
with a known probability, which sets the number of tables. Vectors that share
one are compared exactly.

Buckets with many vectors are cut into blocks, and each pair of blocks is
compared by a task of its own. Pairs are counted where they are found and never
listed: a pair counts only in the first table that brings it together, and what
a task passes on is one link per vector to the smallest one it is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from larch.llm.graph import connected_components
from larch.llm.storage import broadcast_if_small, stored
from larch.operators.relational import lookup_join
from larch.sources.tables import read_table

COSINE = 0.9
# Share of the pairs at exactly that cosine which must meet; closer pairs meet more surely.
RECALL = 0.97
# Width of a cell, chosen for unit vectors.
CELL = 2.25
# Unrelated vectors that a bucket holds on average, whatever the table's size.
STRANGERS = 400
# Most vectors of one block, and those of it compared at once.
BLOCK_VECTORS = 4096
_ROWS = 512


def collision(distance: float) -> float:
    """Chance that two vectors ``distance`` apart fall into the same cell of one projection."""
    x = CELL / distance
    return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))


def tables_for(vectors: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Number of tables, and of projections in each, for so many vectors.

    Vectors that fit into one bucket need no projection and are all compared.
    """
    if vectors <= STRANGERS:
        return 1, 0
    width = math.ceil(math.log(vectors / STRANGERS) / -math.log(collision(math.sqrt(2))))
    meet = collision(math.sqrt(2 - 2 * cosine)) ** width
    return math.ceil(math.log(1 - recall) / math.log(1 - meet)), width


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component goes first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Buckets:
    """The bucket of each vector in every table."""

    def __init__(self, tables: int, width: int):
        self.tables, self.width, self.drawn = tables, width, {}

    def __call__(self, units: np.ndarray) -> np.ndarray:
        size = units.shape[1]
        if size not in self.drawn:
            draw = np.random.default_rng(size)
            cells = self.tables * self.width
            self.drawn[size] = (draw.normal(size=(size, cells)), draw.random(cells) * CELL,
                                draw.integers(1, 2**63, (self.tables, self.width), np.uint64))
        directions, shift, factors = self.drawn[size]
        cells = np.floor((units @ directions + shift) / CELL).astype(np.int64).astype(np.uint64)
        return (cells.reshape(len(units), self.tables, self.width) * factors).sum(axis=2).astype(np.int64)


def _hashed(buckets: Buckets):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                raw = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                keys = buckets(unit(raw.astype(np.float64)))
                yield pa.record_batch({
                    "node": rows.column("node"), "copies": rows.column("copies"),
                    "vector": pa.array([v.tobytes() for v in raw], pa.binary()),
                    "buckets": pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * buckets.tables),
                                                        pa.array(keys.ravel()))})
    return run


def _unite(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``low`` names each position's class by its smallest member; the classes of ``a`` and ``b`` become one."""
    while True:
        x, y = low[a], low[b]
        apart = x != y
        if not apart.any():
            return low
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low[low] != low).any():
            low = low[low]


def compare(units: np.ndarray, copies: np.ndarray, side: np.ndarray, earlier: np.ndarray,
            cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector, and the first position that it is connected to.

    Left out are pairs that share a value in a column of ``earlier``, which
    another table has compared. Where both sides (0 and 1) are in use, only
    vectors of different sides are compared.
    """
    links, low = np.zeros(len(units), np.int64), np.arange(len(units))
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    for i in range(0, len(first), _ROWS):
        rows, others = first[i:i + _ROWS], second if len(second) else first[i:]
        near = units[rows] @ units[others].T
        # The last digits of a product depend on the rows around it, so close calls are made apart.
        a, b = np.nonzero(np.abs(near - cosine) < 1e-9)
        near[a, b] = (units[rows[a]] * units[others[b]]).sum(axis=1)
        a, b = np.nonzero(near >= cosine)
        a, b = rows[a], others[b]
        new = np.ones(len(a), bool) if len(second) else a < b
        for table in range(earlier.shape[1]):
            new &= earlier[a, table] != earlier[b, table]
        a, b = a[new], b[new]
        links += np.bincount(a, copies[b], len(units)).astype(np.int64) + np.bincount(b, copies[a], len(units)).astype(np.int64)
        low = _unite(low, a, b)
    return links, low


_GROUP = ["table", "bucket", "low_block", "high_block", "bytes"]


def _compared(cosine: float, kind: str):
    """Compare the rows of each group; they arrive sorted by group, then node."""
    def found(rows: pa.RecordBatch, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
        out = []
        for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if end - begin < 2:
                continue
            group = rows.slice(begin, end - begin)
            table, block = group.column("table")[0].as_py(), group.column("block").to_numpy()
            raw = np.frombuffer(b"".join(group.column("vector").to_pylist()), kind).reshape(len(block), -1)
            links, low = compare(unit(raw.astype(np.float64)), group.column("copies").to_numpy(),
                                 (block != group.column("low_block")[0].as_py()).astype(int),
                                 group.column("earlier").flatten().to_numpy().reshape(len(block), table), cosine)
            linked, node = np.flatnonzero(links), group.column("node").to_numpy()
            out.append((node[linked], links[linked], node[low[linked]]))
        if out:
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], names=["node", "links", "linked"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            keys = [rows.column(c).to_numpy() for c in _GROUP]
            begins = np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))
            held = rows.slice(begins[-1])
            yield from found(rows, begins)
        if held is not None:
            yield from found(held, np.array([0, held.num_rows]))
    return run


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def _links(nodes: DataFrame, cosine: float) -> DataFrame:
    """(``node``, ``links``, ``linked``) rows: links found by one task, and the smallest node they lead to."""
    kind = nodes.schema["vector"].dataType.elementType
    buckets = Buckets(*tables_for(nodes.count(), cosine))
    hashed = stored(nodes.mapInArrow(_hashed(buckets), "node bigint, copies bigint, vector binary, buckets array<bigint>"),
                    "hashed-vectors")
    each = hashed.select(F.posexplode("buckets").alias("table", "bucket"))
    full = each.groupBy("table", "bucket").count().where(F.col("count") > BLOCK_VECTORS).select(
        "table", "bucket", F.ceil(F.col("count") / BLOCK_VECTORS).alias("blocks"))
    full = broadcast_if_small(stored(full, "full-buckets"), 24)
    dealt = (hashed.select("*", F.posexplode("buckets").alias("table", "bucket")).join(full, ["table", "bucket"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("table", "bucket", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"),
                     F.length("vector").alias("bytes"), "node", "copies", "block", "vector",
                     F.slice("buckets", F.lit(1), F.col("table")).alias("earlier")))
    return dealt.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "node").mapInArrow(
        _compared(cosine, "<f4" if kind == FloatType() else "<f8"), "node bigint, links bigint, linked bigint")


def link_similar(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of floats or doubles;
    other columns are left out. Vectors of one length link where their cosine is
    ``cosine`` or more; ``n_links`` counts the other rows linked directly,
    repeated ones each, and ``component_id`` is the smallest ``vec_id`` reached
    by links. One row of each component is ``kept``. No link is reported below
    ``cosine``; about ``RECALL`` of those at the limit are found, and closer ones
    more surely. A vector that is null, empty or all zero, or that holds a null
    or a non-finite number, links with nothing, and so does a row without id.
    """
    vector = F.col("embedding")
    fit = F.coalesce(F.col("vec_id").isNotNull() & _usable(vector), F.lit(False))
    key = F.concat(F.hex(F.xxhash64(vector)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), vector)))
    rows = vectors.select("vec_id", F.when(fit, key).alias("key"), F.when(fit, vector).alias("vector"))
    # Equal vectors are compared once.
    nodes = stored(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")), "distinct-vectors")
    found = stored(_links(nodes, cosine), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    named = nodes.select("key", "node", "copies").join(links, "node", "left").join(components, "node", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return lookup_join(rows.select("vec_id", "key"), stored(named, "linked-vectors"), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all ``embeddings``, whatever their labels."""
    return link_similar(read_table(spark, data_dir, "embeddings"))
