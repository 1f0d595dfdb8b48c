"""Whole texts as flat byte arrays, for work on words inside Arrow tasks.

A block is a slice of an Arrow batch with a few megabytes of text, so a task's memory does not
grow with its partition. Texts are never cut: a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words of a block: byte ranges in ``data``, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``size`` bytes of text, one text at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array, after: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, each followed by ``after``, and their bounds.

    A null text is empty.
    """
    kind = pa.large_binary()
    texts = pc.fill_null(column.cast(pa.large_string()).cast(kind), pa.scalar(b"", kind))
    texts = pc.binary_join_element_wise(texts, pa.scalar(after, kind), pa.scalar(b"", kind))
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return _LOWER[data]


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Words of every text: runs of bytes other than space, tab and the line ends."""
    data, bounds = flat_bytes(column, after=b" ")
    if lower:
        data = _LOWER[data]
    solid = np.zeros(len(data) + 1, dtype=np.int8)
    solid[1:] = ~_SPACE[data]
    steps = np.diff(solid)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on all others."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    size = max(BLOCK_BYTES + BLOCK_BYTES // 4, 1 << int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            series = np.full(size, base, dtype=np.uint64)
            series[0] = 1
            both.append(np.cumprod(series, dtype=np.uint64))
        _POWERS[size] = (both[0], both[1])
    return _POWERS[size]


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte range, equal for equal bytes wherever they stand."""
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for each run of ``length`` consecutive codes."""
    n = max(0, len(codes) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + codes[k:k + n]
    return mix(total)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
