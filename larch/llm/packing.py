"""Pack token ids into sequences of fixed length with next to no padding.

Documents are dealt at random to tasks, which pack them in groups of bounded
size. What a document has beyond whole sequences is packed first-fit
decreasing: a tournament tree over the free room of all bins finds the first
bin with enough room in logarithmic time. The gaps that remain are closed by
cutting up the emptiest bins, and the last bin of a group is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.llm.text import slices
from larch.llm.tokens import encode, load_tokenizer
from larch.sources.tables import read_table

SEQUENCE_TOKENS = 2048
GROUP_BYTES = 24 << 20
# Text encoded at once, which takes far more memory than the ids that come of it.
TEXT_BYTES = 4 << 20
PACKED = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")


def first_fit_decreasing(sizes: np.ndarray, room: int) -> list[list[int]]:
    """Bins (lists of positions in ``sizes``) of at most ``room``; every size is from 1 to ``room``."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    tree = [room] * (2 * leaves)
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node = 2 * node if tree[2 * node] >= size else 2 * node + 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins


def pack(lengths: np.ndarray, room: int = SEQUENCE_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold every token once.

    All sequences are full but the last ones, whose lengths are distinct powers
    of two. ``room`` is a power of two; each length is at least 1.
    """
    full = [[(d, s, room)] for d, n in enumerate(lengths.tolist()) for s in range(0, n - room + 1, room)]
    rest = lengths % room
    left = np.flatnonzero(rest)
    bins = [[(int(left[i]), int(lengths[left[i]] - rest[left[i]]), int(rest[left[i]])) for i in one]
            for one in first_fit_decreasing(rest[left], room)]
    used = [sum(p[2] for p in one) for one in bins]
    order = sorted(range(len(bins)), key=lambda i: -used[i])
    loose: list[tuple[int, int, int]] = []

    def take(amount: int) -> list[tuple[int, int, int]]:
        """Tokens from the emptiest bins, cutting the last piece taken if need be."""
        got = []
        while amount:
            if not loose:
                loose.extend(bins[order.pop()])
            d, s, n = loose.pop()
            part = min(n, amount)
            got.append((d, s, part))
            if part < n:
                loose.append((d, s + part, n - part))
            amount -= part
        return got

    total = sum(used)
    for i in range(total // room):
        if i < len(order):
            one = order[i]
            full.append(bins[one] + take(room - used[one]) if used[one] < room else bins[one])
            bins[one] = []
        else:
            full.append(take(room))
    for power in range(room.bit_length() - 2, -1, -1):
        if total % room & (1 << power):
            full.append(take(1 << power))
    return full


def _packer(path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in slices(batch.column("text"), GROUP_BYTES):
                coded = [encode(some, tokenizer) for _, some in slices(texts, TEXT_BYTES)]
                ids, counts = (np.concatenate(x) for x in zip(*coded))
                begins = np.cumsum(counts) - counts
                rows = []
                for pieces in pack(counts):
                    offset = 0
                    for d, start, length in pieces:
                        rows.append((d, start, length, sequence, offset))
                        offset += length
                    sequence += 1
                d, start, length, seq, offset = (np.array(x, np.int64) for x in zip(*rows))
                at = begins[d] + start
                yield pa.record_batch([
                    batch.column("doc_id").slice(first, len(texts)).take(pa.array(d)), pa.array(start), pa.array(length),
                    pa.array(counts[d].astype(np.int64)), pa.array(seq), pa.array(offset),
                    pa.array([ids[a:a + n].tobytes() for a, n in zip(at, length)], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        # The worker lives on for other steps, which may need what Arrow would keep for itself.
        pa.default_memory_pool().release_unused()
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row for each piece of a document in a training sequence.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and has
    its end id alone. A piece holds ``length`` ids (``ids``, little-endian
    unsigned 32-bit) from position ``start`` of its document's ``doc_tokens``,
    and stands at ``offset`` of ``sequence_id``. Repeated rows are packed each
    on its own.
    """
    key = F.xxhash64("doc_id", "text")
    # In a fixed order, so that a task run again packs its documents as before.
    dealt = docs.select("doc_id", "text").repartition(key).sortWithinPartitions(key, "doc_id")
    return dealt.mapInArrow(_packer(tokenizer_path), PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all ``documents``, with a checksum in place of the ids themselves."""
    packed = pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
