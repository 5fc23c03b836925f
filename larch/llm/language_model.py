"""A two-level n-gram trie that scores texts.

Words are numbered by the order of their hashes. The second level holds, for
each context word, the words seen after it: one increasing sequence of
(context, word) in Elias-Fano code, searched relative to the context, beside
quantised probabilities. It is built and stored in segments of contexts, each
by its own task. Tasks map the files into memory and read only what they ask
for. The probability of a word after another is its discounted share of what
followed, plus the mass so freed times the word's own smoothed frequency.

The files lie below the shared folder (``spark.checkpoint.dir``), which every
executor must reach as a file path.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.llm.elias_fano import Sequence, get, put, write_sequence
from larch.llm.storage import stored
from larch.llm.text import slices, word_hashes
from larch.session import local_path, run_dir
from larch.sources.tables import read_table

DISCOUNT = 0.75
END_WORD = np.uint64(0x1F2E3D4C5B6A7988)
# Words of a vocabulary file and training tokens of a trie segment, about.
FILE_WORDS = 1 << 20
SEGMENT_TOKENS = 1 << 21
# Log probabilities are stored as multiples of this.
QUANTUM = 2.0**-11
_U = np.uint64


@dataclass
class Model:
    """Where the levels lie, and the totals that smoothing needs."""

    folder: str
    file_bits: int
    first_id: list[int]
    tokens: int
    words: int
    segments: int

    def file_of(self, word: np.ndarray) -> np.ndarray:
        return word >> _U(64 - self.file_bits) if self.file_bits else np.zeros(len(word), np.uint64)

    def segment_of(self, context: np.ndarray) -> np.ndarray:
        return context * self.segments // (self.words + 1)

    def first_context(self, segment: int) -> int:
        return -(-segment * (self.words + 1) // self.segments)


class Vocabulary:
    """Ids and counts of words by their hash, read in place."""

    def __init__(self, model: Model):
        self.model = model
        self.hashes = [get(f"{model.folder}/words-{i}.npy") if n else None for i, n in enumerate(np.diff(model.first_id))]
        self.counts = [get(f"{model.folder}/counts-{i}.npy") if n else None for i, n in enumerate(np.diff(model.first_id))]

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id (-1 if unknown) and count of each word; ``words`` is sorted."""
        ids, counts = np.full(len(words), -1, np.int64), np.zeros(len(words), np.int64)
        ends = np.searchsorted(self.model.file_of(words), np.arange(len(self.hashes) + 1))
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            if a < b and self.hashes[i] is not None:
                at = np.minimum(np.searchsorted(self.hashes[i], words[a:b]), len(self.hashes[i]) - 1)
                known = self.hashes[i][at] == words[a:b]
                ids[a:b] = np.where(known, at + self.model.first_id[i], -1)
                counts[a:b] = np.where(known, self.counts[i][at], 0)
        return ids, counts

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        """Counts of known ids, in any order."""
        file = np.searchsorted(self.model.first_id, ids, side="right") - 1
        out = np.zeros(len(ids), np.int64)
        for i in np.unique(file):
            at = np.flatnonzero(file == i)
            out[at] = self.counts[i][ids[at] - self.model.first_id[i]]
        return out


def _words_and_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, the end of each text included, and the tokens of each text."""
    words, counts = word_hashes(texts, "space")
    return np.insert(words, np.cumsum(counts), END_WORD), counts + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in slices(batch.column("text")):
            word, n = np.unique(_words_and_ends(texts)[0], return_counts=True)
            yield pa.record_batch({"word": pa.array(word.view(np.int64)), "n": pa.array(n)})


def _write_words(folder: str):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        word, file = group["word"].to_numpy().view(np.uint64), int(group["file"].iloc[0])
        order = np.argsort(word)
        put(f"{folder}/words-{file}.npy", word[order])
        put(f"{folder}/counts-{file}.npy", group["n"].to_numpy()[order])
        return pd.DataFrame({"file": [file], "n": [len(group)]})
    return run


def _tokens(vocabulary: Vocabulary, texts: pa.Array):
    """For each token: id, count, id of the word before (``words`` at a text's start), and text."""
    words, counts = _words_and_ends(texts)
    distinct, at = np.unique(words, return_inverse=True)
    ids, seen = vocabulary.look_up(distinct)
    word = ids[at]
    context = np.append(0, word[:-1])
    context[np.cumsum(counts) - counts] = vocabulary.model.words
    return word, seen[at], context, np.repeat(np.arange(len(counts)), counts)


def _count_pairs(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            for _, texts in slices(batch.column("text"), 16 << 20):
                word, _, context, _ = _tokens(vocabulary, texts)
                pair, n = np.unique(context << 32 | word, return_counts=True)
                segment = model.segment_of(pair >> 32)
                found, begin = np.unique(segment, return_index=True)
                spans = list(zip(begin, np.append(begin[1:], len(pair))))
                # Columns of their own compress far better than pairs do.
                yield pa.record_batch({
                    "segment": pa.array(found, pa.int32()),
                    "contexts": pa.array([(pair[a:b] >> 32).astype("<u4").tobytes() for a, b in spans], pa.binary()),
                    "words": pa.array([pair[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary()),
                    "counts": pa.array([n[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary())})
    return run


def _write_segment(model: Model):
    """Merge one segment's counts and write its part of the second level."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        segment = int(group["segment"].iloc[0])
        context, word, n = (np.frombuffer(b"".join(group[c]), "<u4").astype(np.int64) for c in ("contexts", "words", "counts"))
        pair, at = np.unique(context << 32 | word, return_inverse=True)
        n = np.bincount(at, n).astype(np.int64)
        first = model.first_context(segment)
        context, word = (pair >> 32) - first, pair & 0xFFFFFFFF
        width = model.first_context(segment + 1) - first
        followed, kinds = np.bincount(context, n, width), np.bincount(context, minlength=width)
        own = (Vocabulary(model).count_of(word) + 0.5) / (model.tokens + 0.5 * (model.words + 1))
        chance = (n - DISCOUNT + DISCOUNT * kinds[context] * own) / followed[context]
        path = f"{model.folder}/pairs-{segment}"
        write_sequence(path, (context * model.words + word).astype(np.uint64), width * model.words)
        put(f"{path}-chance.npy", np.minimum(-np.log10(chance) / QUANTUM, 65535).round().astype(np.uint16))
        freed = np.log10(DISCOUNT * np.maximum(kinds, 1) / np.maximum(followed, 1))
        put(f"{path}-freed.npy", np.where(kinds > 0, freed, 0).astype(np.float32))
        return pd.DataFrame({"segment": [segment], "n": [len(pair)]})
    return run


def train(texts: DataFrame) -> Model:
    """Build the trie from the column ``text`` of every row; nulls count as empty."""
    spark = texts.sparkSession
    folder = local_path(run_dir(spark, "language-model"))
    if "://" in folder:
        raise ValueError("spark.checkpoint.dir must be a mounted folder: the levels are mapped into memory")
    os.makedirs(folder)
    texts = texts.select("text")
    counts = stored(texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")),
                    "word-counts")
    words, tokens = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not words:
        return Model(folder, 0, [0, 0], 0, 0, 1)
    bits = (words // FILE_WORDS).bit_length()
    file = F.shiftrightunsigned("word", 64 - bits).cast("int") if bits else F.lit(0)
    sizes = dict(counts.withColumn("file", file).groupBy("file").applyInPandas(_write_words(folder), "file int, n bigint").collect())
    first = np.cumsum([0] + [sizes.get(i, 0) for i in range(1 << bits)]).tolist()
    model = Model(folder, bits, first, tokens, words, min(words, 1 + tokens // SEGMENT_TOKENS))
    pairs = texts.mapInArrow(_count_pairs(model), "segment int, contexts binary, words binary, counts binary")
    pairs.groupBy("segment").applyInPandas(_write_segment(model), "segment int, n bigint").agg(F.sum("n")).collect()
    return model


def _pair_scores(model: Model, segments: dict, context: np.ndarray, word: np.ndarray, own: np.ndarray) -> np.ndarray:
    """log10 of each word after its context; ``own`` is that of the word alone. Sorted by context."""
    out = own.copy()
    known = np.searchsorted(context, 0)
    of = model.segment_of(context[known:])
    for segment in np.unique(of).tolist():
        a, b = known + np.searchsorted(of, [segment, segment + 1])
        path = f"{model.folder}/pairs-{segment}"
        if segment not in segments:
            there = os.path.exists(f"{path}-freed.npy")
            segments[segment] = (Sequence(path), get(f"{path}-chance.npy"), get(f"{path}-freed.npy")) if there else None
        if segments[segment] is None:
            continue
        sequence, chance, freed = segments[segment]
        local = context[a:b] - model.first_context(segment)
        out[a:b] += freed[local]
        at = np.flatnonzero(word[a:b] >= 0)
        place = sequence.find((local[at] * model.words + word[a:b][at]).astype(np.uint64))
        hit = place >= 0
        out[a + at[hit]] = chance[place[hit]] * -QUANTUM
    return out


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, segments = Vocabulary(model), {}
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                word, seen, context, text = _tokens(vocabulary, texts)
                own = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
                # An unknown word's number is -1, and so is that of an unknown context.
                _, first, at = np.unique((context + 1) << 32 | (word + 1), return_index=True, return_inverse=True)
                scores = _pair_scores(model, segments, context[first], word[first], own[first])[at]
                n = len(texts)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(start, n), "held_out": batch.column("held_out").slice(start, n),
                    "n_tokens": pa.array(np.bincount(text, minlength=n)),
                    "n_known": pa.array(np.bincount(text, seen > 0, n).astype(np.int64)),
                    "train_tokens": pa.array(np.full(n, model.tokens)),
                    "base_score": pa.array(np.bincount(text, own, n)), "score": pa.array(np.bincount(text, scores, n))})
    return run


def score_texts(docs: DataFrame, held_out: F.Column) -> DataFrame:
    """log10 probabilities of all texts under a model of those not ``held_out``.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty, and a
    null in ``held_out`` as false. ``score`` is the trie's, ``base_score`` that
    of smoothed word frequencies alone. Words are what lies between blanks, in
    lower case; the end of a text is a token too.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(rows.where(~F.col("held_out")))
    return rows.mapInArrow(_score(model), "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                          "train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; those whose id has a checksum of 1 modulo 5 are held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_texts(read_table(spark, data_dir, "documents"), fold == 1)
