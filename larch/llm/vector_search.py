"""Nearest neighbours by inner product through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed in its leaf.
A query walks the tree best bin first: a priority queue holds the nodes met so
far, and the one whose centre fits the query best is opened next. How many
leaves it visits is calibrated on held-out queries of the sample: visits widen
until they would have found the wanted share of true neighbours. Queries and
leaf contents then meet by a grouped exchange and are scored exactly.

Equal vectors are one entry with its smallest ids, so a vector that fills a
third of the table costs no more than any other, as does a repeated query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larch.llm.storage import stored
from larch.sources.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
# Vectors that the tree is fitted on, those of a leaf, and children of a node.
SAMPLE_VECTORS = 20_000
LEAF_VECTORS = 250
BRANCHES = 8
CALIBRATION_QUERIES = 300
RECALL = 0.98
# Distinct vectors that one task scores at once.
SHELF_VECTORS = 8192
ROUTED_ROWS = 2000


class Tree:
    """Centres of all nodes, the children of inner nodes, and the number of each leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        self.centres, self.children, self.leaf = [sample.mean(axis=0)], [[]], [-1]
        self.leaves = 0
        draw = np.random.default_rng(seed)
        work = [(0, sample)]
        while work:
            node, rows = work.pop()
            parts = self._split(rows, draw) if len(rows) > LEAF_VECTORS else []
            if len(parts) < 2:
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            for part in parts:
                self.children[node].append(len(self.centres))
                work.append((len(self.centres), part))
                self.centres.append(part.mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.stack(self.centres)

    @staticmethod
    def _split(rows: np.ndarray, draw: np.random.Generator) -> list[np.ndarray]:
        centres = rows[draw.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(10):
            own = np.argmax(rows @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
            centres = np.stack([rows[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(BRANCHES)])
        return [rows[own == k] for k in range(BRANCHES) if (own == k).any()]

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: at every node the child with the nearest centre."""
        out, work = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while work:
            node, at = work.pop()
            if not self.children[node]:
                out[at] = self.leaf[node]
                continue
            centres = self.centres[self.children[node]]
            own = np.argmax(rows[at] @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
            work.extend((child, at[own == k]) for k, child in enumerate(self.children[node]) if (own == k).any())
        return out

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        fit, queue, found = self.centres @ query, [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            for child in self.children[node]:
                heapq.heappush(queue, (-fit[child], child))
        return found


def calibrated_visits(tree: Tree, sample: np.ndarray, neighbours: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours within the sample lie in them."""
    leaf, ranks = tree.file(sample), []
    for i in np.linspace(0, len(sample) - 1, min(CALIBRATION_QUERIES, len(sample))).astype(int):
        near = np.argsort(-(sample @ sample[i]), kind="stable")[:neighbours + 1]
        place = np.empty(tree.leaves, np.int64)
        place[tree.visit(sample[i], tree.leaves)] = np.arange(tree.leaves)
        ranks.extend(place[leaf[near[near != i]]])
    return int(np.quantile(ranks, recall, method="higher")) + 1 if ranks else tree.leaves


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows that can be compared.

    Left out: a null id, and a vector that is null, empty or all zero, holds a
    null or non-finite component, or has another length than most vectors.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", vector.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    size = rows.groupBy(F.size("embedding").alias("size")).count().agg(F.max_by("size", "count")).first()[0]
    return rows.where(F.size("embedding") == (size or 0))


def _filed(tree: Tree):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.file(np.stack(batch["embedding"])))
    return run


def shelved(leaf_rows: dict[int, int]) -> dict[int, list[int]]:
    """Shelves of each leaf: small leaves share one, a leaf beyond ``SHELF_VECTORS`` is dealt over several."""
    out, shelf, filled = {}, 0, 0
    for leaf, n in sorted(leaf_rows.items()):
        parts = -(-n // SHELF_VECTORS)
        if filled and filled + n > SHELF_VECTORS:
            shelf, filled = shelf + 1, 0
        out[leaf] = list(range(shelf, shelf + parts))
        shelf, filled = shelf + parts - 1, filled + n if parts == 1 else SHELF_VECTORS
    return out


def _visited(tree: Tree, visits: int, shelves: dict[int, list[int]]):
    """A row for each query and shelf that holds leaves it visits."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query, vector in zip(batch["query"], batch["embedding"]):
                leaves: dict[int, list[int]] = {}
                for leaf in tree.visit(vector, visits):
                    for shelf in shelves.get(leaf, []):
                        leaves.setdefault(shelf, []).append(leaf)
                rows.extend((vector, query, shelf, held) for shelf, held in leaves.items())
                if len(rows) >= ROUTED_ROWS:
                    yield pd.DataFrame(rows, columns=["embedding", "query", "shelf", "leaves"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["embedding", "query", "shelf", "leaves"])
    return run


def _scored(neighbours: int, leaves: int):
    """Best ids of one shelf for each query that visits it."""
    def run(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(entries):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        held, leaf = np.stack(entries["embedding"]), entries["leaf"].to_numpy()
        ids, out, wanted = entries["ids"].to_list(), [], min(neighbours + 1, len(held))
        for start in range(0, len(queries), 128):
            some = queries.iloc[start:start + 128]
            asked, open_leaf = np.stack(some["embedding"]), np.zeros((len(some), leaves), bool)
            for i, visited in enumerate(some["leaves"]):
                open_leaf[i, visited] = True
            rough = np.where(open_leaf[:, leaf], asked @ held.T, -np.inf)
            bounds = np.partition(rough, -wanted, axis=1)[:, -wanted]
            for query, vector, row, least in zip(some["query"], asked, rough, bounds):
                # The matrix product picks rows with room for rounding; their sums are then taken alike.
                at = np.flatnonzero((row > -np.inf) & (row >= least - 1e-9 * max(1.0, abs(least)))
                                    if np.isfinite(least) else row > -np.inf)
                score = (held[at] * vector).sum(axis=1)
                best = sorted((-s, i) for s, a in zip(score.tolist(), at) for i in ids[a])[:neighbours + 1]
                out.extend((query, i, -s) for s, i in best)
        return pd.DataFrame(out, columns=["query", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: F.Column, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``neighbours`` rows with the largest inner product for each row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``embedding``. Candidates are all rows but
    those with the query's own id; ties go to the smaller id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Rows that cannot
    be compared (see :func:`usable`) take no part.
    """
    rows = stored(usable(vectors), "vectors")
    spark = rows.sparkSession
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = (rows.withColumn("place", first).where(F.col("place") <= neighbours + 1)
               .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    entries = stored(entries, "distinct-vectors")
    sample = entries.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_VECTORS).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = np.stack(sample["embedding"])
    tree = Tree(sample)
    visits = calibrated_visits(tree, sample, neighbours, recall)
    filed = stored(entries.mapInPandas(_filed(tree), "embedding array<double>, ids array<bigint>, leaf bigint"), "filed-vectors")
    shelves = shelved({leaf: n for leaf, n in filed.groupBy("leaf").count().collect()})
    plan = spark.createDataFrame(list(shelves.items()), "leaf bigint, shelves array<int>")
    # One row for each leaf of a tree that a bounded sample made.
    entries = filed.join(F.broadcast(plan), "leaf").withColumn(
        "shelf", F.get("shelves", F.pmod(F.xxhash64("embedding"), F.size("shelves")).cast("int"))).drop("shelves")
    asked = stored(rows.where(is_query).groupBy("embedding").agg(F.min("vec_id").alias("query")), "distinct-queries")
    routed = asked.mapInPandas(_visited(tree, visits, shelves),
                               "embedding array<double>, query bigint, shelf int, leaves array<int>")
    found = (routed.groupBy("shelf").cogroup(entries.groupBy("shelf"))
             .applyInPandas(_scored(neighbours, tree.leaves), "query bigint, vec_id bigint, score double"))
    order = [F.desc("score"), F.asc("vec_id")]
    best = (found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("place") <= neighbours + 1).groupBy("query")
            .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")))
    answers = stored(asked.join(best, "query").select("embedding", "found"), "neighbours")
    own = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").join(answers, "embedding")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    return own.select("query_id", F.posexplode(others).alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
