"""Near-duplicate documents by minwise hashing.

The distinct five-word shingles of a text arrive at the slots of a signature as
Poisson processes: an element has exponential gaps of mean 1 between its
arrivals, each arrival picks a slot at random, and the first element to reach a
slot owns it. An element stops as soon as its time passes the latest first
arrival, so long texts cost little more than one draw per shingle. Two
signatures agree in a slot with a probability equal to the Jaccard similarity
of the two shingle sets (ProbMinHash with equal weights). Repeats within a text
do not count, neither here nor when a pair is verified.

Equal texts are collapsed before anything else. Signatures are cut into bands;
texts that share a band meet in a bucket. A bucket never emits all its pairs:
it gives the edges of a maximum spanning tree over the estimated similarities
and each text's nearest partners. Each edge is then verified on the exact
shingle sets, and connected components of verified edges are the first classes.

Links can still be missing: an edge may fail its check while a weaker one would
hold, and a large bucket is compared in blocks. So every bucket that spans
several classes is searched again, all its texts outside its largest class
against all its texts, for the nearest partners in each other class. Where a
text has more candidates in a class than those, and none of them held, its
shingle set is compared with those of the whole class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.llm.graph import connected_components
from larch.llm.storage import broadcast_if_small, stored
from larch.llm.text import mix, shingle_hashes, slices, word_hashes
from larch.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A pair at the threshold misses every band with a chance of (1 - 0.8^4)^20, or 3 in 100,000.
BANDS = 20
BAND_SLOTS = 4
SLOTS = BANDS * BAND_SLOTS
# Members compared with one another at once; a larger bucket is split into blocks.
BLOCK_TEXTS = 1500
NEAREST = 3
# Edges are proposed down to this much below the threshold: four standard errors of the estimate.
SLACK = 0.18


def signatures(shingles: np.ndarray, text: np.ndarray, n_texts: int, slots: int = SLOTS) -> np.ndarray:
    """(texts, slots) array of 32-bit slot owners; texts without shingles have zeros."""
    key = shingles ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, at = np.unique(key, return_index=True)
    element, row = shingles[at], text[at]
    best = np.full(n_texts * slots, np.inf)
    owner = np.zeros(n_texts * slots, np.uint64)
    time = np.zeros(len(element))
    draw = 0
    while len(element):
        draw += 1
        bits = mix(element + mix(np.array([draw], np.uint64)))
        time = time - np.log1p((bits >> np.uint64(11)) * -(2.0**-53))
        cell = row * slots + (mix(bits) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(best, cell, time)
        first = best[cell] == time
        owner[cell[first]] = element[first]
        late = best.reshape(n_texts, slots).max(axis=1)
        on = time < late[row]
        element, row, time = element[on], row[on], time[on]
    return (owner >> np.uint64(32)).astype(np.uint32).reshape(n_texts, slots)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            words, counts = word_hashes(texts, "punctuation")
            made = signatures(*shingle_hashes(words, counts, SHINGLE_WORDS), len(texts))
            held = [None if not n else row.tobytes() for row, n in zip(made, counts)]
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(start, len(texts)),
                                   "text_key": batch.column("text_key").slice(start, len(texts)),
                                   "signature": pa.array(held, pa.binary())})


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            shingles, text = shingle_hashes(*word_hashes(texts, "punctuation"), SHINGLE_WORDS)
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            sets = [np.unique((shingles[a:b] >> np.uint64(32)).astype(np.uint32)).view(np.int32)
                    for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch({"text_key": batch.column("text_key").slice(start, len(texts)),
                                   "shingles": pa.array(sets, pa.list_(pa.int32()))})


def _agreement(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Part of the slots in which each row of ``x`` agrees with each row of ``y``."""
    alike = np.zeros((len(x), len(y)), np.float32)
    for a, b in zip(x.T, y.T):
        alike += a[:, None] == b[None, :]
    return alike / x.shape[1]


def spanning_edges(signature: np.ndarray, least: float, nearest: int = NEAREST) -> list[tuple[int, int]]:
    """Edges of a maximum spanning forest over estimated similarities, and to the nearest rows.

    Only edges estimated at ``least`` or more are given, so there are at most
    ``nearest + 1`` for each row.
    """
    n = len(signature)
    alike = _agreement(signature, signature)
    np.fill_diagonal(alike, -1)
    edges = set()
    inside = np.zeros(n, bool)
    reach, via = np.full(n, -1.0, np.float32), np.zeros(n, np.int64)
    at = 0
    for _ in range(n - 1):
        inside[at] = True
        closer = alike[at] > reach
        reach[closer], via[closer] = alike[at][closer], at
        at = int(np.argmax(np.where(inside, -2, reach)))
        if reach[at] >= least:
            edges.add((min(at, via[at]), max(at, via[at])))
    top = np.argsort(-alike, axis=1, kind="stable")[:, :nearest]
    for a in range(n):
        edges.update((min(a, b), max(a, b)) for b in top[a] if alike[a, b] >= least)
    return sorted(edges)


def _unpacked(signatures: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.uint32) for x in signatures])


def _edge_frame(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame([sorted(pair) for pair in zip(a, b)], columns=["a", "b"], dtype=object)


def _bucket_edges(group: pd.DataFrame) -> pd.DataFrame:
    keys = group["text_key"].to_numpy()
    edges = np.array(spanning_edges(_unpacked(group["signature"]), MIN_SIMILARITY - SLACK), np.int64).reshape(-1, 2)
    return _edge_frame(keys[edges[:, 0]], keys[edges[:, 1]])


def _asked_frame(text: np.ndarray, partner: np.ndarray, more: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"text_key": text, "partner": partner, "more": more})


def _edges_to_other_classes(group: pd.DataFrame) -> pd.DataFrame:
    """For each text that ``asks``, its nearest partners in each other class among the rest.

    ``more`` marks one partner in each class that holds further candidates.
    """
    kind = pd.factorize(group["component"])[0]
    asks = group["asks"].to_numpy(bool)
    if asks.all() or not asks.any():
        return _asked_frame(*np.empty((2, 0), object), np.empty(0, bool))
    keys, signature = group["text_key"].to_numpy(), _unpacked(group["signature"])
    alike = _agreement(signature[asks], signature[~asks])
    alike[kind[asks][:, None] == kind[~asks][None, :]] = 0
    row, column = np.nonzero(alike >= MIN_SIMILARITY - SLACK)
    other = kind[~asks][column]
    order = np.lexsort((-alike[row, column], other, row))
    row, column, other = row[order], column[order], other[order]
    # The first NEAREST of each run of one text and one class: those whose run began fewer places before.
    near, more = np.ones(len(row), bool), np.zeros(len(row), bool)
    near[NEAREST:] = (row[NEAREST:] != row[:-NEAREST]) | (other[NEAREST:] != other[:-NEAREST])
    more[:-NEAREST] = ~near[NEAREST:]
    # The first of a run stands for it.
    more[1:] &= (row[1:] != row[:-1]) | (other[1:] != other[:-1])
    return _asked_frame(keys[asks][row[near]], keys[~asks][column[near]], more[near])


def _links_to_class(group: pd.DataFrame) -> pd.DataFrame:
    """For each text that ``asks``, one of the rest that shares enough shingles, if there is any."""
    asks = group["asks"].to_numpy(bool)
    if asks.all() or not asks.any():
        return _edge_frame([], [])
    keys, sets = group["text_key"].to_numpy(), group["shingles"].to_numpy()
    members = keys[~asks]
    size = np.array([len(x) for x in sets[~asks]])
    known, place = np.unique(np.concatenate(sets[~asks]), return_inverse=True)
    start = np.cumsum(size) - size
    a, b = [], []
    for key, shingles in zip(keys[asks], sets[asks]):
        held = np.zeros(len(known), bool)
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        held[at[known[at] == shingles]] = True
        both = np.add.reduceat(held[place], start, dtype=np.int64)
        linked = both >= MIN_SIMILARITY * (size + len(shingles) - both)
        if linked.any():
            a.append(key)
            b.append(members[np.argmax(linked)])
    return _edge_frame(a, b)


def _buckets(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of texts alone in a bucket (``a``, ``b``), and the members of larger buckets of ``n`` texts."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        F.col("signature").substr(i * (4 * BAND_SLOTS) + 1, F.lit(4 * BAND_SLOTS)), i))
    rows = texts.where("signature IS NOT NULL").select("text_key", F.explode(bands).alias("bucket"))
    # Buckets with the same members say the same; one of them is enough.
    shared = (rows.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n"), F.min("text_key").alias("a"), F.max("text_key").alias("b"),
                   F.bit_xor(F.xxhash64("text_key")).alias("members"))
              .where("n > 1").groupBy("n", "a", "b", "members").agg(F.min("bucket").alias("bucket")))
    shared = stored(shared, "near-duplicate-buckets")
    members = stored(rows.join(shared.where("n > 2").select("bucket", "n"), "bucket"), "near-duplicate-members")
    return shared.where("n = 2").select("a", "b"), members


def _edges_within(members: DataFrame, texts: DataFrame) -> DataFrame:
    """A few edges for each member of a bucket that connect those alike."""
    block = F.pmod(F.xxhash64("text_key", "bucket"), F.ceil(F.col("n") / BLOCK_TEXTS))
    return (members.join(texts.select("text_key", "signature"), "text_key")
            .groupBy("bucket", block.alias("block")).applyInPandas(_bucket_edges, "a binary, b binary"))


def _blocks(of: str) -> Column:
    return F.ceil(F.col(of) / BLOCK_TEXTS).cast("int")


def _block(of: str, *key: str) -> Column:
    return F.pmod(F.xxhash64(*key), _blocks(of)).cast("int")


def _every_block(of: str) -> Column:
    return F.explode(F.sequence(F.lit(0), _blocks(of) - 1))


def _edges_between(members: DataFrame, texts: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs of texts that share a bucket but no component of ``parts`` (``text_key``, ``component``).

    Of two such texts one at least is outside the bucket's largest component.
    Those texts ask, in blocks, and meet every block of members. Returns
    ``text_key``, ``partner`` and ``more`` (see :func:`_edges_to_other_classes`).
    """
    # Smaller buckets have had all their pairs checked.
    members = members.where(F.col("n") > NEAREST + 1).join(parts, "text_key", "left").withColumn(
        "component", F.coalesce("component", "text_key"))
    sizes = members.groupBy("bucket", "n", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed = (sizes.groupBy("bucket", "n").agg(F.max(F.struct("size", "component")).alias("main"))
             .where("main.size < n").select("bucket", F.col("main.component").alias("main"),
                                            (F.col("n") - F.col("main.size")).alias("others")))
    mixed = stored(mixed, "near-duplicate-mixed-buckets")
    found = (members.join(broadcast_if_small(mixed, 80), "bucket")
             .join(texts.select("text_key", "signature"), "text_key"))

    row = ["bucket", "text_key", "component", "signature"]
    asking = found.where("component <> main").select(
        *row, F.lit(True).alias("asks"), _block("others", "text_key", "bucket").alias("asking"),
        _every_block("n").alias("asked"))
    asked = found.select(*row, F.lit(False).alias("asks"), _every_block("others").alias("asking"),
                         _block("n", "text_key", "bucket").alias("asked"))
    return asking.union(asked).groupBy("bucket", "asking", "asked").applyInPandas(
        _edges_to_other_classes, "text_key binary, partner binary, more boolean")


def _links_to_whole_classes(found: DataFrame, parts: DataFrame, keyed: DataFrame) -> DataFrame:
    """A link of each ``text_key`` of ``found`` to the component of its ``partner``, where one exists.

    Texts that ``parts`` has in that component already are left out. The others
    are compared, in blocks, with every text of the component.
    """
    of_partner = parts.select(F.col("text_key").alias("partner"), "component")
    own = parts.select("text_key", F.col("component").alias("own"))
    asking = (found.join(of_partner, "partner").join(own, "text_key", "left")
              .where("own IS NULL OR own <> component").select("text_key", "component").distinct())
    asking = stored(asking, "near-duplicate-asking")
    sizes = (asking.groupBy("component").agg(F.count(F.lit(1)).alias("others"))
             .join(parts.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component"))
    sizes = broadcast_if_small(stored(sizes, "near-duplicate-asked-classes"), 60)
    asked = parts.join(sizes, "component").select(
        "component", "text_key", F.lit(False).alias("asks"), _every_block("others").alias("asking"),
        _block("n", "text_key").alias("asked"))
    asking = asking.join(sizes, "component").select(
        "component", "text_key", F.lit(True).alias("asks"), _block("others", "text_key").alias("asking"),
        _every_block("n").alias("asked"))
    rows = stored(asking.union(asked), "near-duplicate-class-blocks")
    links = (rows.join(_stored_sets(rows.select("text_key").distinct(), keyed), "text_key")
             .groupBy("component", "asking", "asked").applyInPandas(_links_to_class, "a binary, b binary"))
    return stored(links, "near-duplicate-links")


def _stored_sets(wanted: DataFrame, keyed: DataFrame) -> DataFrame:
    """``text_key`` and ``shingles`` of the ``wanted`` texts."""
    wanted = stored(wanted, "near-duplicate-ends")
    sets = (keyed.join(broadcast_if_small(wanted, 100), "text_key", "left_semi")
            .mapInArrow(_shingle_sets, "text_key binary, shingles array<int>")
            .groupBy("text_key").agg(F.first("shingles").alias("shingles")))
    return stored(sets, "near-duplicate-shingles")


def _verified(edges: DataFrame, keyed: DataFrame) -> DataFrame:
    """Those of the stored ``edges`` whose texts share enough shingles."""
    sets = _stored_sets(edges.select(F.explode(F.array("a", "b")).alias("text_key")).distinct(), keyed)
    both = F.size(F.array_intersect("x", "y"))
    linked = (edges.join(sets.select(F.col("text_key").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("text_key").alias("b"), F.col("shingles").alias("y")), "b")
              .select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("sum"))
              .where(F.col("both") >= MIN_SIMILARITY * (F.col("sum") - F.col("both"))).select("a", "b"))
    return stored(linked, "near-duplicate-links")


def _components(texts: DataFrame, keyed: DataFrame) -> DataFrame:
    """``text_key`` and ``component`` of every text that is linked to another."""
    pairs, members = _buckets(texts)
    edges = stored(pairs.union(_edges_within(members, texts)).distinct(), "near-duplicate-edges")
    parts = stored(connected_components(_verified(edges, keyed)).withColumnRenamed("node", "text_key"),
                   "near-duplicate-components")
    found = stored(_edges_between(members, texts, parts).distinct(), "near-duplicate-found")
    more = found.select(F.least("text_key", "partner").alias("a"), F.greatest("text_key", "partner").alias("b"))
    more = stored(more.distinct().join(edges, ["a", "b"], "left_anti"), "near-duplicate-edges")
    if not more.isEmpty():
        parts = _joined(parts, _verified(more, keyed))
    rest = found.where("more").select("text_key", "partner")
    return parts if rest.isEmpty() else _joined(parts, _links_to_whole_classes(rest, parts, keyed))


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """Components of ``parts`` after the stored ``links`` between them."""
    if links.isEmpty():
        return parts
    return stored(connected_components(links.union(parts.select("text_key", "component")))
                  .withColumnRenamed("node", "text_key"), "near-duplicate-components")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of each distinct text of ``docs`` (columns ``doc_id``, ``text``; others are ignored).

    Returns ``text_key`` (128-bit digest of the text), ``class_id`` (smallest
    doc_id of the class), ``class_rows`` (rows of ``docs`` in the class) and
    ``keeper`` (true for the one text that holds the smallest doc_id). Texts
    are linked when the Jaccard similarity of their sets of five-word shingles
    is 0.8 or more; equal texts, empty ones too, are always one class. Rows
    with a null text have no key and are left out. A null doc_id counts as
    larger than any other.
    """
    keyed = docs.where("text IS NOT NULL").select(
        "doc_id", "text", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key"))
    signed = stored(keyed.mapInArrow(_sign, "doc_id bigint, text_key binary, signature binary"),
                    "near-duplicate-signatures")
    texts = signed.groupBy("text_key").agg(F.first("signature").alias("signature"),
                                           F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    texts = stored(texts, "near-duplicate-texts")
    joined = texts.join(_components(texts, keyed), "text_key", "left").select(
        "text_key", "first_id", "copies", F.coalesce("component", "text_key").alias("component"))
    first = F.struct(F.col("first_id").isNull().alias("last"), "first_id", "text_key")
    classes = joined.groupBy("component").agg(F.min(first).alias("first"), F.sum("copies").alias("class_rows"))
    return joined.join(classes, "component").select(
        "text_key", F.col("first.first_id").alias("class_id"), "class_rows",
        (F.col("text_key") == F.col("first.text_key")).alias("keeper"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of every near-duplicate class: the one with the smallest doc_id.

    All columns are kept. Rows with a null text stay.
    """
    classes = stored(near_duplicate_classes(docs).where("class_rows > 1")
                     .select(F.col("text_key").alias("_text_key"), "class_id", "keeper"), "near-duplicate-classes")
    names = docs.columns
    found = docs.withColumn("_text_key", F.unhex(F.md5(F.col("text").cast("binary"))))
    role = classes.select("_text_key", F.struct("class_id", "keeper").alias("_class"))
    found = found.join(broadcast_if_small(role, 150), "_text_key", "left")
    alone = found.where("_class IS NULL")
    kept = found.where("_class.keeper AND doc_id <=> _class.class_id").dropDuplicates(["_text_key"])
    return alone.unionByName(kept).select(*[F.col(f"`{c}`") for c in names])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``.

    ``doc_id``, ``class_id`` (smallest doc_id of the class, the document's own
    when it is alone), ``class_rows`` and ``duplicate`` (true if another row of
    the class stands for this one).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    classes = stored(near_duplicate_classes(docs), "near-duplicate-classes")
    keyed = docs.select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key"))
    return keyed.join(classes, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_rows", F.lit(1)).alias("class_rows"),
        F.coalesce(F.col("doc_id") != F.col("class_id"), F.lit(False)).alias("duplicate"))
