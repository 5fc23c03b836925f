"""Elias-Fano coded increasing sequences in memory-mapped files.

Each value is split: the low bits are packed side by side, the high bits are
written in unary into one bit array. That takes about two bits a value beyond
the low ones, and finds a value, or the place of a position, without decoding
what lies before it.
"""

from __future__ import annotations

import os
import uuid

import numpy as np

_U = np.uint64


def put(path: str, values: np.ndarray) -> None:
    """Save an array under ``path`` in one step, so that a repeated task does no harm."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, path)


def get(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def write_sequence(path: str, values: np.ndarray, universe: int) -> None:
    """Save non-decreasing unsigned ``values`` below ``universe``."""
    n = len(values)
    low = max(0, (universe // max(n, 1)).bit_length() - 1)
    bits = ((values[:, None] >> np.arange(low, dtype=np.uint64)) & _U(1)).astype(bool)
    packed = np.append(np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8))
    unary = np.zeros(-(-(n + (universe >> low) + 2) // 64) * 64, bool)
    unary[(values >> _U(low)).astype(np.int64) + np.arange(n)] = True
    high = np.packbits(unary, bitorder="little").view("<u8")
    zeros = np.append(0, np.cumsum(64 - np.bitwise_count(high).astype(np.int64)))
    put(f"{path}-low.npy", packed)
    put(f"{path}-high.npy", high)
    put(f"{path}-zeros.npy", zeros.astype(np.uint32 if zeros[-1] < 2**32 else np.int64))
    put(f"{path}-size.npy", np.array([n, low]))


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Place of the set bit number ``rank`` (from 0) in each word, by halving."""
    place, rest = np.zeros(len(words), np.int64), rank.copy()
    for width in (32, 16, 8, 4, 2, 1):
        part = np.bitwise_count(words & _U((1 << width) - 1)).astype(np.int64)
        up = rest >= part
        rest = np.where(up, rest - part, rest)
        place += np.where(up, width, 0)
        words = np.where(up, words >> _U(width), words)
    return place


class Sequence:
    """A saved sequence, read in place."""

    def __init__(self, path: str):
        self.high, self.zeros = get(f"{path}-high.npy"), get(f"{path}-zeros.npy")
        self.n, self.low = get(f"{path}-size.npy").tolist()
        packed = get(f"{path}-low.npy")
        self.wide = np.ndarray(len(packed) - 7, "<u8", buffer=packed, strides=(1,))
        self.mask = _U((1 << self.low) - 1)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low
        return (self.wide[bit >> 3] >> (bit & 7).astype(np.uint64)) & self.mask

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part: those ahead of zero number ``high - 1``."""
        zero = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, zero.astype(self.zeros.dtype), side="right") - 1
        place = 64 * word + _select(~self.high[word], zero - self.zeros[word].astype(np.int64))
        return np.where(high == 0, 0, place - zero)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1 where the sequence does not hold it."""
        high, low = (values >> _U(self.low)).astype(np.int64), values & self.mask
        # A frequent context fills its part of the range densely, so runs of one high part may be long.
        at, end = self._before(high), self._before(high + 1)
        last, todo = end.copy(), np.flatnonzero(at < end)
        while len(todo):
            middle = (at[todo] + end[todo]) // 2
            less = self._low(middle) < low[todo]
            at[todo[less]], end[todo[~less]] = middle[less] + 1, middle[~less]
            todo = todo[at[todo] < end[todo]]
        inside = np.flatnonzero(at < last)
        out = np.full(len(values), -1, np.int64)
        hit = inside[self._low(at[inside]) == low[inside]]
        out[hit] = at[hit]
        return out
