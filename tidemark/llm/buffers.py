"""Texts as numpy views of Arrow's UTF-8 buffers, and hashes of their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes and at most so many rows.
SLICE_BYTES = 1_000_000
SLICE_ROWS = 4096
_BASE = 0x9E3779B97F4A7C15 | 5


class Slice(NamedTuple):
    """Some whole rows of a batch: ``data[ends[i] : ends[i + 1]]`` is text i."""

    rows: pa.RecordBatch
    data: np.ndarray
    ends: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut batches into runs of up to SLICE_ROWS whole rows with about ``size`` bytes of text.

    A NULL text has no bytes; a text longer than ``size`` is a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).fill_null("")
        wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            to = min(to, at + SLICE_ROWS)
            yield Slice(batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to


def byte_table(inside: Iterable[tuple[int, int]]) -> np.ndarray:
    """A table that is true for the bytes in the given ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in inside:
        table[low : high + 1] = True
    return table


def lower_table() -> np.ndarray:
    """A table that turns A-Z into a-z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def word_spans(data: np.ndarray, ends: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in ``data``, and each text's first word.

    A word is a longest run of word bytes inside one text.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    cuts = np.unique(ends[1:-1])
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # words that touch at the border of two texts
    change = inside[1:] != inside[:-1]
    bounds = np.flatnonzero(change)
    if len(joined):
        bounds = np.sort(np.concatenate([bounds, joined, joined]), kind="stable")
    starts, stops = bounds[::2], bounds[1::2]
    return starts, stops, np.searchsorted(starts, ends)


@cache
def _letters(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)


_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, from 0 up to n."""
    if len(_powers.get("up", ())) <= n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n + 1, SLICE_BYTES * 5 // 4), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Fingerprints:
    """64-bit hashes of any pieces of a buffer, in constant time each."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        up, self._down = _power(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters(seed)[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:stop]``; equal pieces have equal hashes."""
        return mix((self._sums[stops] - self._sums[starts]) * self._down[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Hashes of all pieces of ``width`` bytes, in order of their start."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._down[:count])
