"""Passages that occur earlier in a corpus: the part shared by byte and word deduplication.

A window is a run of a fixed number of units (bytes or words) of one text. Each window belongs to
the smallest code among the short anchors inside it, its minimiser, so equal windows meet in one
bucket wherever they occur. Consecutive windows with one minimiser overlap almost wholly and travel
as one packed string. Before anything travels, windows that repeat within a task's block are
settled on the spot; a passage shared by very many texts leaves each block once.

Some minimisers are far more frequent than others, and their buckets grow with the corpus. A large
bucket is therefore divided again, by minimisers of another order, and compared part by part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm import blocks

# Bytes of text whose windows meet in one bucket, about.
BUCKET_BYTES = 1_500_000
# Packed strings that a task holds back, so that those of one bucket are compressed together.
_HELD_BYTES = 32_000_000
# Packed bytes that are compared at once, about: comparing takes some forty times their memory.
COMPARED_BYTES = 8_000_000
# Times that a bucket is divided. What is still large then consists of a few windows that repeat very often.
_MOST_DIVISIONS = 3
_SPANS = "doc_id long, first long, units long"


class Units(NamedTuple):
    """Texts cut into units: byte ranges in ``data``, and each text's first unit.

    Without ranges, every byte is a unit.
    """

    data: np.ndarray
    starts: np.ndarray | None
    ends: np.ndarray | None
    firsts: np.ndarray

    def bytes_of(self, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``count`` units start in ``data``, and their lengths."""
        if self.starts is None:
            return first, count
        return self.starts[first], self.ends[first + count - 1] - self.starts[first]


class Method(NamedTuple):
    """How windows of ``length`` units are cut, dealt out and compared.

    ``cut`` turns a text column into units; ``cut_packed`` does so for packed strings. ``anchors``
    gives a code for the ``anchor`` units from each unit on. ``repeated`` gives the windows that
    occur more than once and a group number for each; it is told the ``minimisers`` where they are
    known. A window may only follow one of another document if ``other_document`` is set.
    """

    length: int
    anchor: int
    cut: Callable[[pa.Array], Units]
    cut_packed: Callable[[np.ndarray, np.ndarray], Units]
    anchors: Callable[[Units], np.ndarray]
    repeated: Callable[[Units, np.ndarray | None], tuple[np.ndarray, np.ndarray]]
    other_document: bool


def repeated_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the codes that occur more than once, in order of code, and their group numbers."""
    shift = np.uint64(64 - max(8, int(len(codes)).bit_length() + 1))
    slots = (codes >> shift).astype(np.int64)
    crowded = np.flatnonzero(np.bincount(slots)[slots] > 1) if len(codes) else np.zeros(0, np.int64)
    crowded = crowded[np.argsort(codes[crowded], kind="stable")]
    return groups_of(crowded, codes[crowded])


def groups_of(at: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From places sorted by their keys, those whose keys repeat, and their group numbers."""
    if not len(at):
        return at, at
    fresh = np.ones(len(at) + 1, dtype=bool)
    fresh[1:-1] = False
    for key in keys:
        fresh[1:-1] |= key[1:] != key[:-1]
    shared = ~(fresh[:-1] & fresh[1:])
    return at[shared], np.cumsum(fresh[:-1])[shared]


def _later(at: np.ndarray, group: np.ndarray, docs: np.ndarray, places: np.ndarray,
           other_document: bool) -> np.ndarray:
    """Of the repeated windows, those that also occur earlier."""
    order = np.lexsort((places, docs, group))
    at, group, docs, places = at[order], group[order], docs[order], places[order]
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    head = np.repeat(heads, np.diff(heads, append=len(group)))
    later = docs > docs[head]
    if not other_document:
        later |= (docs == docs[head]) & (places > places[head])
    return at[later]


def _window_minima(anchors: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive anchors."""
    done = 1
    while done < width:
        step = min(done, width - done)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        done += step
    return anchors


def minimisers(anchors: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` anchors from each unit on: half its code, then its place.

    Of equal ones the first counts, so equal windows have theirs at the same distance.
    """
    high = np.uint64(0xFFFFFFFF << 32)
    return _window_minima((anchors & high) | np.arange(len(anchors), dtype=np.uint64), width)


def _runs(windows: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run of consecutive ones with equal keys."""
    breaks = np.diff(windows, prepend=-2) != 1
    for key in keys:
        breaks[1:] |= key[1:] != key[:-1]
    at = np.flatnonzero(breaks)
    return at, np.diff(at, append=len(windows))


def _span_batch(docs: np.ndarray, firsts: np.ndarray, windows: np.ndarray, length: int) -> dict:
    return {"doc_id": docs, "first": firsts, "units": windows + length - 1}


def _packed(units: Units, length: int, first: np.ndarray, count: np.ndarray,
            bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows by bucket: the bucket, their first windows, their lengths in bytes and these bytes."""
    order = np.argsort(bucket, kind="stable")
    first, count, bucket = first[order], count[order], bucket[order]
    starts, lengths = units.bytes_of(first, count + length - 1)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    packed = units.data[blocks.ranges(starts, lengths)]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        yield int(bucket[a]), first[a:b], lengths[a:b], packed[ends[a]:ends[b]]


def _deal(method: Method, buckets: int):
    """Pack each block's windows by bucket; windows that occur earlier in the block go as spans."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        held: dict[int, list[tuple]] = {}
        size = 0
        for block in blocks.blocks(batches):
            units = method.cut(block.column("text"))
            sizes = np.diff(units.firsts)
            if sizes.max() < method.length:
                continue
            ids = block.column("doc_id").to_numpy()
            owner = np.repeat(np.arange(len(block)), sizes)
            place = np.arange(len(owner)) - units.firsts[owner]
            smallest = minimisers(method.anchors(units), method.length - method.anchor + 1)
            at, group = method.repeated(units, smallest)
            at = np.sort(_later(at, group, ids[owner[at]], place[at], method.other_document))
            first, count = _runs(at, owner[at])
            spans = _span_batch(ids[owner[at[first]]], place[at[first]], count, method.length)
            yield _row(int(ids[0]) % buckets, None, spans, codec)

            fresh = place + method.length <= sizes[owner]
            fresh[at] = False
            windows = np.flatnonzero(fresh)
            if not len(windows):
                continue
            minima = smallest[windows] >> np.uint64(32)
            first, count = _runs(windows, owner[windows], minima)
            bucket = (blocks.mix(minima[first]) % np.uint64(buckets)).astype(np.int64)
            for to, run_firsts, lengths, packed in _packed(units, method.length, windows[first], count, bucket):
                held.setdefault(to, []).append((ids[owner[run_firsts]], place[run_firsts], lengths, packed))
                size += len(packed)
            if size > _HELD_BYTES:
                yield from _rows(held, codec)
                held, size = {}, 0
        yield from _rows(held, codec)
    return run


def _rows(held: dict[int, list[tuple]], codec: pa.Codec) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with all runs that are held for it."""
    for bucket, pieces in held.items():
        ids, firsts, lengths, packed = (np.concatenate(column) for column in zip(*pieces))
        yield _row(bucket, packed, {"doc_id": ids, "first": firsts, "bytes": lengths}, codec)


def _row(bucket: int, packed: np.ndarray | None, runs: dict, codec: pa.Codec) -> pa.RecordBatch:
    ids, *others = (np.asarray(column, dtype=np.int64) for column in runs.values())
    numbers = np.concatenate([np.diff(ids, prepend=0), *others])
    # Numbers by byte, highest bytes together, so that they compress.
    body = numbers.view(np.uint8).reshape(-1, 8).T.tobytes() + (b"" if packed is None else packed.tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket]), pa.array([len(numbers) // len(runs)]), pa.array([packed is None]), pa.array([len(body)]),
         pa.array([codec.compress(body, asbytes=True)], pa.binary())], names=["bucket", "runs", "settled", "size", "body"])


def _unpack(row: dict, codec: pa.Codec) -> tuple[np.ndarray, np.ndarray]:
    """The three numbers of every run, and the packed strings."""
    body = np.frombuffer(codec.decompress(row["body"], row["size"]), dtype=np.uint8)
    cut = row["runs"] * 3 * 8
    numbers = np.ascontiguousarray(body[:cut].reshape(8, -1).T).view(np.int64).reshape(3, -1)
    np.cumsum(numbers[0], out=numbers[0])
    return numbers, body[cut:]


def _parts(method: Method, numbers: np.ndarray, packed: np.ndarray,
           division: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs of a bucket in parts that fit a comparison; equal windows are in the same part."""
    if len(packed) <= COMPARED_BYTES or division > _MOST_DIVISIONS:
        yield numbers, packed
        return
    held: dict[int, list[tuple]] = {}
    parts = np.uint64(2 * len(packed) // COMPARED_BYTES + 1)
    ends = np.concatenate([[0], np.cumsum(numbers[2])])
    start = 0
    while start < len(ends) - 1:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + COMPARED_BYTES, "right")) - 1)
        ids, places, lengths = numbers[:, start:stop]
        units = method.cut_packed(packed[ends[start]:ends[stop]], lengths)
        anchors = method.anchors(units)
        for _ in range(division):  # every division has an order of its own
            anchors = blocks.mix(anchors + np.uint64(1))
        smallest = minimisers(anchors, method.length - method.anchor + 1) >> np.uint64(32)
        windows = blocks.ranges(units.firsts[:-1], np.maximum(np.diff(units.firsts) - method.length + 1, 0))
        part = (blocks.mix(smallest[windows]) % parts).astype(np.int64)
        first, count = _runs(windows, part)
        for to, run_firsts, sizes, strings in _packed(units, method.length, windows[first], count, part[first]):
            owner = np.searchsorted(units.firsts, run_firsts, "right") - 1
            runs = np.stack([ids[owner], places[owner] + run_firsts - units.firsts[owner], sizes])
            held.setdefault(to, []).append((runs, strings.copy()))
        start = stop
    del numbers, packed
    while held:
        runs, strings = zip(*held.popitem()[1])
        yield from _parts(method, np.concatenate(runs, axis=1), np.concatenate(strings), division + 1)


def _earlier(method: Method, numbers: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Spans of the windows in packed strings that also occur earlier."""
    ids, first, lengths = numbers
    units = method.cut_packed(packed, lengths)
    at, group = method.repeated(units, None)
    owner = np.searchsorted(units.firsts, at, "right") - 1
    at = np.sort(_later(at, group, ids[owner], first[owner] + at - units.firsts[owner], method.other_document))
    owner = np.searchsorted(units.firsts, at, "right") - 1
    start, count = _runs(at, owner)
    at, owner = at[start], owner[start]
    place = first[owner] + at - units.firsts[owner]
    return np.stack(list(_span_batch(ids[owner], place, count, method.length).values()))


def _compare(method: Method):
    """Spans of one bucket's windows that occur earlier in the corpus."""
    def run(bucket: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        spans, runs, strings = [np.zeros((3, 0), dtype=np.int64)], [], []
        for batch in bucket.to_batches(max_chunksize=100):
            for row in batch.to_pylist():
                numbers, packed = _unpack(row, codec)
                if row["settled"]:
                    spans.append(numbers)
                else:
                    runs.append(numbers)
                    strings.append(packed)
        if runs:
            numbers, packed = np.concatenate(runs, axis=1), np.concatenate(strings)
            runs, strings = [], []
            spans += [_earlier(method, *part) for part in _parts(method, numbers, packed)]
        found = np.concatenate(spans, axis=1)
        return pa.table(dict(zip(("doc_id", "first", "units"), found)))
    return run


def earlier_spans(docs: DataFrame, method: Method) -> DataFrame:
    """Runs of units that windows occurring earlier cover: doc_id, first, units.

    ``docs`` has doc_id (long, not null) and text. Spans of a document may overlap.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = docs.mapInArrow(_deal(method, total // BUCKET_BYTES + 1),
                             "bucket long, runs long, settled boolean, size long, body binary")
    return packed.groupBy("bucket").applyInArrow(_compare(method), _SPANS)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the column ``spans``: its spans' firsts and units, in no order."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "units")).alias("spans"))
    return docs.join(lists, "doc_id", "left").select("doc_id", "text", F.col("spans.first").alias("firsts"), F.col("spans.units").alias("lengths"))


def covered(size: int, firsts: list[int] | None, lengths: list[int] | None) -> np.ndarray:
    """Which of a text's units its spans cover."""
    steps = np.zeros(size + 1, dtype=np.int32)
    if firsts:
        firsts = np.minimum(np.array(firsts), size)
        np.add.at(steps, firsts, 1)
        np.add.at(steps, np.minimum(firsts + np.array(lengths), size), -1)
    return np.cumsum(steps[:-1]) > 0
