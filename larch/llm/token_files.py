"""Token ids in compact files: an adaptive context-mixing range coder.

Ids are written in blocks that know nothing of one another: each starts from a
fresh model and carries a checksum, so any block can be read alone and damage
stays within one. In a block each id gets one probability, mixed from three
predictions: the id that last followed the two before (order 2), the id that
last followed the one before (order 1), and the frequencies of all ids so far
(order 0). How much each counts is learned from how often it was right at its
present confidence.

A block is cut into lanes that are coded in step with one model, which makes
every step a few array operations over thousands of ids. The rows of a file
are blocks; Spark's own writer stores them, so retried tasks leave no traces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.llm.storage import broadcast_if_small, stored
from larch.llm.text import slices
from larch.llm.tokens import encode, load_tokenizer
from larch.session import run_dir
from larch.sources.tables import read_table

BLOCK_TOKENS = 1 << 20
LANE_TOKENS = 256
TEXT_BYTES = 12 << 20
_PAIRS = 1 << 18
# Shares dealt by frequency, and the most that one foretold id gets on top.
_SHARES, _MOST_SHARES = 1 << 20, 1 << 27
_U = np.uint64
_WORD = _U(1 << 32)
BLOCK_SCHEMA = ("part int, block int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, "
                "doc_tokens array<bigint>, checksum bigint, coded binary")


class _Mixture:
    """One probability for each id, mixed from what the last two ids, the last one and none foretell.

    The shares are kept as whole numbers: every id has one by its frequency
    (order 0), and the ids foretold by the last one and by the last two get
    more on top. How much more is learned from how often ids foretold with the
    same confidence came true.
    """

    def __init__(self, ids: int):
        # Cells hold the id that last held its ground in a context, times 4, plus how sure it is (0 to 3).
        self.pairs, self.singles = np.zeros(_PAIRS, np.int64), np.zeros(ids, np.int64)
        # For each state of confidence: foretold by two ids, by one alone, by neither.
        self.outcomes = np.ones((32, 3), np.int64)
        self.seen = np.zeros(ids, np.int64)

    def refresh(self, values: np.ndarray) -> None:
        """Renew the shares by frequency, with the ``values`` coded since the last time."""
        self.seen += np.bincount(values.ravel(), minlength=len(self.seen))
        self.share = 1 + self.seen * _SHARES // max(int(self.seen.sum()), 1)
        self.upto = np.append(0, np.cumsum(self.share))
        self.owner = None

    def foretell(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Take up the contexts of all lanes; returns the sum of shares in each."""
        self.context, self.last = (last * 40503 + before * 60493 + (before >> 5)) & (_PAIRS - 1), last
        self.cell_two, self.cell_one = self.pairs.take(self.context), self.singles.take(last)
        self.two, self.one = self.cell_two >> 2, self.cell_one >> 2
        self.state = (self.cell_two & 3) * 8 + (self.cell_one & 3) * 2 + (self.two == self.one)
        more = np.minimum(self.upto[-1] * self.outcomes[:, :2] // self.outcomes[:, 2:], _MOST_SHARES)
        # Where both foretell the same id, it gets its extra share once.
        more[1::2, 1] = 0
        self.more_two, self.more_one = more[:, 0].take(self.state), more[:, 1].take(self.state)
        return self.upto[-1] + self.more_two + self.more_one

    def part(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the shares of ``value`` begin in each lane, and how many they are."""
        self.by_two, self.by_one = self.two == value, self.one == value
        begin = self.upto.take(value) + self.more_two * (self.two < value) + self.more_one * (self.one < value)
        return begin, self.share.take(value) + self.more_two * self.by_two + self.more_one * self.by_one

    def holder(self, place: np.ndarray) -> np.ndarray:
        """The id that has the share at ``place`` in each lane."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(len(self.share)), self.share)
        swap = self.two < self.one
        first, second = np.where(swap, self.two, self.one), np.where(swap, self.one, self.two)
        more = np.where(swap, self.more_two, self.more_one)
        # Extra shares follow the id's own ones; taking them out leaves a place among the shares by frequency.
        place = place - np.clip(place + 1 - self.upto.take(first + 1), 0, more)
        place -= np.clip(place + 1 - self.upto.take(second + 1), 0, self.more_two + self.more_one - more)
        return self.owner.take(place)

    def learn(self, value: np.ndarray) -> None:
        """Take in the ids just coded, those that :meth:`part` was last asked for."""
        outcome = np.where(self.by_two, 0, 2 - self.by_one)
        self.outcomes += np.bincount(self.state * 3 + outcome, minlength=96).reshape(32, 3)
        self.pairs[self.context] = _learned(self.cell_two, self.by_two, value)
        self.singles[self.last] = _learned(self.cell_one, self.by_one, value)


def _learned(cell: np.ndarray, right: np.ndarray, value: np.ndarray) -> np.ndarray:
    sure = cell & 3
    return np.where(right, cell + (sure < 3), np.where(sure > 0, cell - 1, value * 4))


class _Ranges:
    """The range coder's state in all lanes. A range is 2**32 at least; 32 bits leave it at a time."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)

    def narrow(self, step: np.ndarray, begin: np.ndarray, size: np.ndarray) -> None:
        """Keep ``size`` steps of each range from ``begin`` on."""
        self.low += step * begin.view(np.uint64)
        self.range = step * size.view(np.uint64)
        at = np.flatnonzero(self.range < _WORD)
        if len(at):
            low = self.low[at]
            # A range across a border of the upper half is cut there, so that the upper half is settled.
            self.range[at] = np.minimum(self.range[at], _WORD - (low & (_WORD - _U(1)))) << _U(32)
            self.low[at] = low << _U(32)
            self.shift(at, low)


class _Writer(_Ranges):
    def __init__(self, ids: np.ndarray):
        super().__init__(len(ids))
        self.ids = np.ascontiguousarray(ids.T)
        self.words, self.count = np.zeros((len(ids), LANE_TOKENS + 2), "<u4"), np.zeros(len(ids), np.int64)

    def shift(self, lane: np.ndarray, low: np.ndarray) -> None:
        self.words[lane, self.count[lane]] = low >> _U(32)
        self.count[lane] += 1

    def code(self, at: int, model: _Mixture, total: np.ndarray) -> np.ndarray:
        value = self.ids[at]
        self.narrow(self.range // total.view(np.uint64), *model.part(value))
        return value

    def finish(self) -> bytes:
        every = np.arange(len(self.low))
        self.shift(every, self.low)
        self.shift(every, self.low << _U(32))
        return self.count.astype("<u2").tobytes() + self.words[np.arange(LANE_TOKENS + 2) < self.count[:, None]].tobytes()


class _Reader(_Ranges):
    def __init__(self, coded: bytes, lanes: int):
        super().__init__(lanes)
        counts = np.frombuffer(coded, "<u2", lanes).astype(np.int64)
        self.words = np.frombuffer(coded[2 * lanes:], "<u4").astype(np.uint64)
        self.next, self.value = np.cumsum(counts) - counts, np.zeros(lanes, np.uint64)
        for _ in range(2):
            self.shift(np.arange(lanes), self.low)

    def shift(self, lane: np.ndarray, low: np.ndarray) -> None:
        at = self.next[lane]
        self.value[lane] = (self.value[lane] << _U(32)) | self.words[at]
        self.next[lane] = at + 1

    def code(self, at: int, model: _Mixture, total: np.ndarray) -> np.ndarray:
        step = self.range // total.view(np.uint64)
        value = model.holder(((self.value - self.low) // step).view(np.int64))
        self.narrow(step, *model.part(value))
        return value


def _code(coder: _Writer | _Reader, lanes: int, ids: int) -> np.ndarray:
    """Run the model over all lanes; the same steps write and read."""
    out, model = np.zeros((LANE_TOKENS, lanes), np.int64), _Mixture(ids)
    last = before = np.zeros(lanes, np.int64)
    counted = 0
    for at in range(LANE_TOKENS):
        # Frequencies change less and less, so they are renewed at growing intervals.
        if at & (at - 1) == 0 or at % 32 == 0:
            model.refresh(out[counted:at])
            counted = at
        out[at] = coder.code(at, model, model.foretell(last, before))
        model.learn(out[at])
        before, last = last, out[at]
    return out.T


def compress(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ``ids`` (small numbers from 0) as one block."""
    lanes, size = max(1, -(-len(ids) // LANE_TOKENS)), int(ids.max(initial=0)) + 1
    filled = np.zeros(lanes * LANE_TOKENS, np.int64)
    filled[:len(ids)] = ids
    writer = _Writer(filled.reshape(lanes, LANE_TOKENS))
    _code(writer, lanes, size)
    return np.array([len(ids), size], "<u4").tobytes() + writer.finish()


def decompress(coded: bytes) -> np.ndarray:
    """The ids of one block."""
    length, size = np.frombuffer(coded, "<u4", 2).tolist()
    lanes = max(1, -(-length // LANE_TOKENS))
    return _code(_Reader(coded[8:], lanes), lanes, size).ravel()[:length].astype("<u4")


def _write_blocks(path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, block, done = load_tokenizer(path), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for first, texts in slices(batch.column("text"), TEXT_BYTES):
                ids, counts = encode(texts, tokenizer)
                ends, row = np.cumsum(counts), 0
                while row < len(counts):
                    begin = ends[row] - counts[row]
                    stop = max(row + 1, int(np.searchsorted(ends, begin + BLOCK_TOKENS, side="right")))
                    coded = compress(ids[begin:ends[stop - 1]])
                    tokens = int(ends[stop - 1] - begin)
                    held = batch.column("doc_id").slice(first + row, stop - row)
                    yield pa.RecordBatch.from_pylist([{
                        "part": part, "block": block, "first_token": done, "n_tokens": tokens,
                        "doc_ids": held.to_pylist(), "doc_tokens": counts[row:stop].tolist(),
                        "checksum": zlib.crc32(coded), "coded": coded}], schema=_ARROW)
                    row, block, done = stop, block + 1, done + tokens
    return run


_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("checksum", pa.int64()), ("coded", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Write the ids of all texts to ``path``, in ascending order of ``doc_id``.

    A null text counts as empty and has its end id alone; a null doc_id comes
    first; rows with the same doc_id are ordered by their text.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write_blocks(tokenizer_path), BLOCK_SCHEMA).write.parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            if zlib.crc32(row["coded"]) != row["checksum"]:
                raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
            ids, counts = decompress(row["coded"]), np.array(row["doc_tokens"], np.int64)
            ends = np.cumsum(counts)
            yield pa.record_batch({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["start"] + ends - counts),
                "n_tokens": pa.array(counts),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A block that fails its
    checksum ends the read.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals, begin, rows = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect(), 0, []
    for part, n in totals:
        rows.append((part, begin))
        begin += n
    starts = stored(spark.createDataFrame(rows, "part int, begin bigint"), "token-file-starts")
    placed = blocks.join(broadcast_if_small(starts, 40), "part").withColumn("start", F.col("begin") + F.col("first_token"))
    return placed.select("part", "block", "start", "doc_ids", "doc_tokens", "checksum", "coded").mapInArrow(
        _read_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all ``documents``, read the files back, and list what they hold."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
