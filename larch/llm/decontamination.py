"""Test items that occur inside training documents.

Containment search by minwise hashing. Each item keeps the smallest hashes of
its five-word shingles as a sketch; a document that contains the item contains
them too, however long it is, so all shingles of every document are looked up
in the sketches. Sketches of items with few shingles hold all of them and must
match almost fully, those of larger items a fixed number, of which part may be
missing. Documents too short for an item are never paired with it. Each candidate is
verified on the exact shingle sets. Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.llm.storage import broadcast_if_small, stored
from larch.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
SKETCH_SIZE = 16
# Of a full sketch, a document that holds 80 % of the item misses this with a chance below 1 in 10,000.
SKETCH_MATCHES = 6


def with_shingles(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the set of hashes of all runs of five words, lower-cased, split at other characters.

    A null text, or one of fewer than five words, has an empty set.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def runs(held: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(held) - SHINGLE_WORDS),
                             lambda i: F.xxhash64(*[F.get(held, i + j) for j in range(SHINGLE_WORDS)]))
        return F.when(F.size(held) >= SHINGLE_WORDS, F.array_distinct(hashed)).otherwise(
            F.array().cast("array<bigint>"))

    # As a lambda's argument the words are split once, not again for every shingle.
    return df.withColumn(out, F.transform(F.array(words), runs)[0])


def _needed(shingles: Column) -> Column:
    """Sketch hashes that a document must hold to be a candidate."""
    return F.when(shingles <= SKETCH_SIZE, F.ceil(shingles * MIN_CONTAINMENT)).otherwise(F.lit(SKETCH_MATCHES))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of which a document holds at least 80 % of the five-word shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``text_key`` (digest of the document's
    text), ``item_id`` and ``containment``, each combination once. Items of
    fewer than five words cannot be told from chance and match nothing; null
    texts match nothing.
    """
    keyed = docs.where("text IS NOT NULL").select(
        "doc_id", "text", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key"))
    held = with_shingles(items.select("item_id", "text"), "text", "item_shingles").where("size(item_shingles) > 0")
    held = stored(held.select("item_id", "item_shingles").distinct(), "test-items")
    size = F.size("item_shingles")
    sketch = stored(held.select("item_id", size.alias("item_size"), _needed(size).alias("needed"), F.explode(F.slice(
        F.array_sort("item_shingles"), 1, SKETCH_SIZE)).alias("hash")), "test-item-sketches")
    probes = with_shingles(keyed, "text", "shingles").select(
        "doc_id", "text_key", F.size("shingles").alias("doc_size"), F.explode("shingles").alias("hash"))
    found = (probes.join(broadcast_if_small(sketch, 60), "hash")
             .where(F.col("doc_size") >= MIN_CONTAINMENT * F.col("item_size"))
             .groupBy("text_key", "item_id", "needed").agg(F.count_distinct("hash").alias("matches"))
             .where("matches >= needed").select("text_key", "item_id"))
    found = stored(found, "test-item-candidates")
    keys = found.select("text_key").distinct()
    texts = with_shingles(keyed.join(broadcast_if_small(keys, 100), "text_key", "left_semi"), "text", "shingles")
    both = F.size(F.array_intersect("shingles", "item_shingles")) / F.size("item_shingles")
    return (texts.select("doc_id", "text_key", "shingles").join(found, "text_key").join(held, "item_id")
            .select("doc_id", "text_key", "item_id", both.alias("containment"))
            .where(F.col("containment") >= MIN_CONTAINMENT).distinct())


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain an item; all columns and all other rows are kept."""
    found = stored(contained_items(docs, items).select(F.col("text_key").alias("_text_key")).distinct(),
                   "contaminated-texts")
    key = F.unhex(F.md5(F.col("text").cast("binary")))
    names = [F.col(f"`{c}`") for c in docs.columns]
    return docs.withColumn("_text_key", key).join(
        broadcast_if_small(found, 100), "_text_key", "left_anti").select(*names)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items of ``benchmark`` found in ``documents``: ``doc_id``, ``item_id``, ``containment``."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return contained_items(docs, items).select("doc_id", "item_id", "containment")
