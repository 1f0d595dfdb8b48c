"""Remove byte strings that occur in earlier documents, by suffix sorting in buckets.

The suffixes of a bucket's text are grouped by bucket-pointer refinement (Schuermann and Stoye):
suffixes start in buckets by their first q bytes, and a bucket is split by sorting its suffixes on
the bucket numbers that the positions q bytes further on have. Every pass uses the numbers that
the pass before refined, so the compared depth doubles. Suffixes alone in a bucket are done, and
most are after the first pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm import blocks
from rainledger.llm.repeats import Method, Units, covered, earlier_spans, groups_of, minimisers, repeated_codes, with_spans

WINDOW_BYTES = 50
ANCHOR_BYTES = 8
FIRST_DEPTH = 32


def _units(data: np.ndarray, bounds: np.ndarray) -> Units:
    return Units(data, None, None, bounds)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    data = np.ascontiguousarray(data)
    return np.ndarray(max(0, len(data) - 7), dtype="<u8", buffer=data, strides=(1,)).astype(np.uint64)


def _anchors(units: Units) -> np.ndarray:
    return blocks.mix(_eight_bytes(units.data))


def _first_buckets(eight: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the positions, those whose next ``depth`` bytes occur more than once, and their numbers."""
    codes = eight[at]
    for k in range(8, depth, 8):
        codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + eight[at + min(k, depth - 8)]
    found, number = repeated_codes(blocks.mix(codes))
    return at[found], number


def refine_buckets(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of ``starts``, those whose next ``length`` bytes occur more than once, and their bucket numbers."""
    eight = _eight_bytes(data)
    depth = min(FIRST_DEPTH, length)
    live, number = _first_buckets(eight, starts, depth)
    if depth == length or not len(live):
        return live, number
    # Later offsets that the passes below look at; positions there need a bucket too.
    offsets, reach = {0}, depth
    while reach < length:
        step = min(reach, length - reach)
        offsets |= {offset + step for offset in offsets}
        reach += step
    wanted = np.zeros(len(data), dtype=bool)
    for offset in offsets:
        wanted[live + offset] = True
    asked = np.zeros(len(data), dtype=bool)
    asked[live] = True
    live, number = _first_buckets(eight, np.flatnonzero(wanted[:len(data) - depth + 1]), depth)
    while depth < length:
        step = min(depth, length - depth)
        bucket = np.zeros(len(data) + step, dtype=np.int64)  # 0: alone in its bucket
        bucket[live] = number
        live = live[bucket[live + step] > 0]
        own, further = bucket[live], bucket[live + step]
        order = np.argsort(own * (int(bucket.max()) + 1) + further, kind="stable")
        live, number = groups_of(live[order], own[order], further[order])
        depth += step
    return live[asked[live]], number[asked[live]]


def _may_repeat(data: np.ndarray, starts: np.ndarray, smallest: np.ndarray, length: int) -> np.ndarray:
    """Of the windows at ``starts``, all that repeat and few others.

    A window reaches far beyond its minimiser on one side at least. Equal windows agree there, so
    comparing that side of each minimiser rules out most windows, many at a time.
    """
    eight, half = _eight_bytes(data), (length - ANCHOR_BYTES) // 2
    smallest = smallest[starts]
    heads = np.flatnonzero(np.diff(smallest, prepend=~smallest[:1]))
    first, count = starts[heads], np.diff(heads, append=len(starts))
    places = (smallest[heads] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Of the windows of one minimiser, the first reach far before it and the others far behind it.
    early = np.clip(places - half - first + 1, 0, count)
    firsts, counts = np.stack([first, first + early], axis=1), np.stack([early, count - early], axis=1)
    for k, side in enumerate((-half, 0)):
        codes = np.zeros(len(places), dtype=np.uint64)
        for offset in [*range(0, half, 8), half]:
            at = np.clip(places + side + offset, 0, len(eight) - 1)
            codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + eight[at]
        shared = np.zeros(len(codes), dtype=bool)
        shared[repeated_codes(blocks.mix(codes))[0]] = True
        counts[~shared, k] = 0
    return blocks.ranges(firsts.ravel(), counts.ravel())


def _repeated(length: int):
    def find(units: Units, smallest: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        windows = np.maximum(np.diff(units.firsts) - length + 1, 0)
        starts = blocks.ranges(units.firsts[:-1], windows)
        if not len(starts):
            return starts, starts
        if smallest is None:
            smallest = minimisers(_anchors(units), length - ANCHOR_BYTES + 1)
        return refine_buckets(units.data, _may_repeat(units.data, starts, smallest, length), length)
    return find


def windows_of(length: int) -> Method:
    """Windows of ``length`` bytes that count as repeated if another document has them."""
    return Method(length, ANCHOR_BYTES, lambda column: _units(*blocks.flat_bytes(column)),
                  lambda data, lengths: _units(data, np.concatenate([[0], np.cumsum(lengths)])),
                  _anchors, _repeated(length), other_document=True)


def _kept_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks.blocks(batches):
        data, bounds = blocks.flat_bytes(block.column("text"))
        rows = []
        for i, (firsts, lengths) in enumerate(zip(block.column("firsts").to_pylist(), block.column("lengths").to_pylist())):
            own = data[bounds[i]:bounds[i + 1]]
            gone = covered(len(own), firsts, lengths)
            rows.append((len(own), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), own[~gone].tobytes()))
        n_bytes, n_removed, n_spans, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(n_bytes), pa.array(n_removed), pa.array(n_spans),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Texts without the byte strings that earlier documents hold.

    ``docs`` has doc_id (integer) and text, read as UTF-8 bytes. A byte goes if a string of
    ``window`` bytes (8 at least) that covers it also starts in a document with a smaller doc_id.
    Strings are judged on the input and never cross documents. Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 and kept, the remaining bytes, which need not be
    whole characters.

    Null texts are empty. Documents without a doc_id come last in order and count as one; so do
    repeated rows, which lose nothing to each other.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), F.col("text").cast("string").alias("text"))
    kept = with_spans(rows, earlier_spans(rows, windows_of(window))).mapInArrow(
        _kept_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return kept.withColumn("doc_id", F.nullif("doc_id", last))
