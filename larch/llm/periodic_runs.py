"""Find stretches of text that repeat themselves back to back, and collapse them.

A run is a stretch of consecutive words that repeats with some smallest period,
often enough, and that no neighbouring word extends. Runs are found by a
descending-LCP Kruskal over the suffixes of a text: two suffixes stand next to
each other in suffix order, and the words they have in common (their LCP) are
an edge between them. Edges are taken from the longest down; each unites two
classes of suffixes, kept as ordered sets of positions. Where two positions
become neighbours in such a set and lie no further apart than the edge is long,
the words between them are repeated right after, which seeds a run.

Only suffixes whose first words stand twice in the same text can have an edge
long enough for a run, so only stretches made of such words are sorted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larch.llm.text import mix, slices

# A run is at least so many words long and holds its period at least so many times.
RUN_WORDS = 6
REPEATS = 4
# Two suffixes one period apart in a run share at least so many words.
_COMMON = min(max(RUN_WORDS - q, (REPEATS - 1) * q) for q in range(1, RUN_WORDS + 1))
SLICE_BYTES = 4 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and how many each text has."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), np.bincount(text[real.to_numpy(zero_copy_only=False)], minlength=len(texts))


def _repeated(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Word positions inside any sequence of ``_COMMON`` words that stands twice in its text."""
    n = len(word) - _COMMON + 1
    if n < 1:
        return np.empty(0, np.int64)
    key = mix(text[:n].astype(np.uint64))
    for j in range(_COMMON):
        key = mix(key + word[j:j + n].astype(np.uint64))
    # Equal hashes of different words only add positions to sort.
    slot = (key & np.uint64((1 << max(16, n.bit_length() + 3)) - 1)).astype(np.int64)
    twice = np.flatnonzero((np.bincount(slot)[slot] > 1) & (text[:n] == text[_COMMON - 1:]))
    _, kind, count = np.unique(key[twice], return_inverse=True, return_counts=True)
    first = twice[count[kind] > 1]
    depth = np.bincount(first, minlength=len(word) + 1) - np.bincount(first + _COMMON, minlength=len(word) + 1)
    return np.flatnonzero(np.cumsum(depth[:-1]) > 0)


def _dense(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks from 1 of equal keys, and the order of the keys."""
    order = np.argsort(key)
    held = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.append(True, held[1:] != held[:-1]))
    return rank, order


def suffix_edges(letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order and the number of letters each two have in common.

    ``ends`` holds for each position the end of its sequence, where its suffix
    stops. Ranks of twice as long prefixes are made until all suffixes are told
    apart; the ranks of all lengths then give the common prefixes.
    """
    place, n = np.arange(len(letters)), len(letters)
    rank, order = _dense(letters)
    ranks, span, longest = [rank], 1, int((ends - place).max())
    while span < longest and ranks[-1].max() < n:
        after = place + span
        second = np.where(after < ends, ranks[-1][np.minimum(after, n - 1)], 0)
        rank, order = _dense(ranks[-1] * (n + 1) + second)
        ranks.append(rank)
        span *= 2
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y, span = a + common, b + common, 1 << level
        inside = (x + span <= ends[a]) & (y + span <= ends[b])
        same = inside & (ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)])
        common += same * span
    return a, b, common


def kruskal_seeds(at: np.ndarray, a: np.ndarray, b: np.ndarray, common: np.ndarray, repeats: int) -> np.ndarray:
    """(position, distance, common words) of suffixes that become neighbours close enough for a run.

    ``at`` is the position of each suffix. The smaller of two classes moves into
    the larger one, so a suffix moves no more often than its class doubles.
    """
    order = np.argsort(-common, kind="stable")
    at, seeds = at.tolist(), []
    class_of = {i: [at[i]] for i in np.union1d(a, b).tolist()}
    members = {i: [i] for i in class_of}
    owner = {i: i for i in class_of}
    for x, y, shared in zip(a[order].tolist(), b[order].tolist(), common[order].tolist()):
        x, y = owner[x], owner[y]
        if len(class_of[x]) < len(class_of[y]):
            x, y = y, x
        large, small, reach = class_of[x], class_of.pop(y), shared // (repeats - 1)
        for k, p in enumerate(small):
            i = bisect_left(large, p)
            if i and p - large[i - 1] <= reach and not (k and large[i - 1] == small[k - 1]):
                seeds.append((large[i - 1], p - large[i - 1], shared))
            if i < len(large) and large[i] - p <= reach and not (k + 1 < len(small) and small[k + 1] < large[i]):
                seeds.append((p, large[i] - p, shared))
            large.insert(i, p)
        moved = members.pop(y)
        members[x] += moved
        for i in moved:
            owner[i] = x
    return np.array(seeds, np.int64).reshape(-1, 3)


def find_runs(word: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (over all texts), length and period of all runs, by first word and period.

    ``word`` numbers the words of all texts one after another; equal numbers are equal words.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    kept = _repeated(word, text)
    if not len(kept):
        return (np.empty(0, np.int64),) * 3
    last = np.flatnonzero(np.append((np.diff(kept) > 1) | (np.diff(text[kept]) > 0), True))
    ends = np.repeat(last + 1, np.diff(last, prepend=-1))
    a, b, common = suffix_edges(text[kept] * (int(word.max()) + 1) + word[kept], ends)
    long = common >= _COMMON
    start, period, shared = kruskal_seeds(kept, a[long], b[long], common[long], REPEATS).T
    # A seed that the word before extends belongs to a run that starts earlier.
    before = np.maximum(start - 1, 0)
    first = (start == 0) | (text[before] != text[start]) | (word[before] != word[before + period])
    whole = first & (period + shared >= np.maximum(RUN_WORDS, REPEATS * period))
    start, period, length = start[whole], period[whole], (period + shared)[whole]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts))), values)


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column("text"), SLICE_BYTES):
            words, counts = _words(texts)
            word = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            start, length, period = find_runs(word, counts)
            begin = np.append(0, np.cumsum(counts))
            text = np.searchsorted(begin, start, side="right") - 1
            depth = np.bincount(start + period, minlength=len(word) + 1) - np.bincount(start + length, minlength=len(word) + 1)
            kept = np.cumsum(depth)[:len(word)] == 0
            left = np.diff(np.append(0, np.cumsum(kept))[begin])
            runs = pa.StructArray.from_arrays([pa.array(start - begin[text]), pa.array(length), pa.array(period)],
                                              ["start", "length", "period"])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(row, len(texts)),
                "runs": _lists(runs, np.bincount(text, minlength=len(texts))).cast(pa.list_(runs.type)),
                "collapsed": pc.binary_join(_lists(words.filter(pa.array(kept)), left), pa.scalar(" ", pa.large_string())).cast(pa.string())})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of its text, and the text with each run ``collapsed`` to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Words are
    told apart by blanks and the control characters from tab to carriage
    return, compared as they are, and joined by one blank in ``collapsed``.
    Runs are numbered in words from 0 and sorted by start, then period; they may
    overlap. A null or empty text has no run and collapses to the empty text.
    Rows are handled one by one, repeated ones too. A text is never cut: a task
    holds a few megabytes of texts, or a single longer one.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapsed, f"doc_id bigint, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest one, and checksums of all runs and of the collapsed text.

    Ties for the longest run go to the smallest start, then the smallest period.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
