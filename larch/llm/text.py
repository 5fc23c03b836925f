"""Vectorised word and shingle hashing for Arrow batches of texts.

The functions run inside tasks. They work on the UTF-8 bytes of a whole batch
at once, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once, which bounds the arrays made for it; a longer text is handled alone.
SLICE_BYTES = 8 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def byte_table(separators: str) -> np.ndarray:
    """256 entries that say which bytes end a word.

    ``space``: blank and the control characters from tab to carriage return.
    ``punctuation``: every ASCII character but letters and digits.
    """
    code = np.arange(256)
    if separators == "space":
        return (code == 32) | ((code >= 9) & (code <= 13))
    letters = ((code >= 48) & (code <= 57)) | ((code >= 65) & (code <= 90)) | ((code >= 97) & (code <= 122))
    return (code < 128) & ~letters


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) pieces of about ``max_bytes``; null texts become empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, column.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of each text (one more than texts)."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def word_hashes(texts: pa.Array, separators: str) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each text.

    A to Z count as lower case. ``texts`` is a large_string array without nulls.
    """
    raw, at = text_bytes(texts)
    n = len(raw)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = np.zeros(n + 8, np.uint8)
    data[:n] = lower[raw]
    inside = ~byte_table(separators)[raw]
    first = np.zeros(n + 1, bool)
    first[at] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:n]
    stops = inside
    stops[:-1] &= ~inside[1:] | first[1:n]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(stops) + 1 - starts
    counts = np.diff(np.searchsorted(starts, at))
    return _hash_spans(data, starts, lengths), counts


def _hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time; ``data`` has eight bytes of padding."""
    wide = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    keep = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
    out = mix((wide[starts] & keep[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _STEP)
    row = np.flatnonzero(lengths > 8)
    at, left = starts[row] + 8, lengths[row] - 8
    while len(row):
        out[row] = mix(out[row] * _STEP + (wide[at] & keep[np.minimum(left, 8)]))
        more = left > 8
        row, at, left = row[more], at[more] + 8, left[more] - 8
    return out


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text of each.

    A text of fewer words has one shingle of all its words; a text without
    words has none.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    n = len(words)
    total = np.zeros(n, np.uint64)
    power = _U(1)
    with np.errstate(over="ignore"):
        for j in range(min(size, n)):
            part = words[j:] * power
            same = text[j:] == text[:n - j]
            total[:n - j] += np.where(same, part, _U(0))
            power = power * _STEP
    place = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)
    whole = (place == 0) | (place + size <= counts[text])
    return mix(total[whole]), text[whole]
