"""Importance resampling towards the word use of a target collection.

Every run of one to three words falls into one of ``BUCKETS`` hash buckets. A bucket's gain is the
log-ratio of its shares in the target and in the source collection; a document's weight is the sum
of its gains, read from one array. Gumbel noise on the weights makes the highest scores a draw
without replacement in proportion to the exponentials of the weights.

The draw sorts no table: a distributed quickselect finds the last key to be drawn. Each round takes
a few random keys as pivots, counts the rows before and at each in one pass, and goes on between the
two pivots that enclose the place looked for. Only the winners are then sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.ranking import global_rank
from rainledger.llm import blocks
from rainledger.llm.tables import written

BUCKETS = 10_000
# Documents with fewer words are scored but never drawn.
LEAST_WORDS = 20
# Pivots of one round of the selection: each round leaves about a sixteenth of the rows.
PIVOTS = 16

_LARGEST = 2**63 - 1
# Digits, small letters and all characters beyond ASCII make words.
_WORDED = np.zeros(256, dtype=bool)
_WORDED[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _byte_table() -> np.ndarray:
    """The CRC-32 register after one byte, for each value of its lowest eight bits."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_STEP = _byte_table()
# Words up to this length are hashed together, byte by byte.
_SHORT = 63


def _shift_tables() -> np.ndarray:
    """What 0 to ``_SHORT`` further bytes make of each byte of a checksum: length, place, value."""
    now = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32)[:, None] * 8)
    tables = [now]
    for _ in range(_SHORT):
        now = _STEP[now & 255] ^ (now >> 8)
        tables.append(now)
    return np.stack(tables)


_SHIFTS = _shift_tables()


def _shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    moved = _SHIFTS[lengths, 0, crc & 255]
    for place in (1, 2, 3):
        moved ^= _SHIFTS[lengths, place, (crc >> np.uint32(8 * place)) & 255]
    return moved


def _moved(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a text adds to the checksum of a longer one that goes on for ``lengths`` bytes after it."""
    moved = _shifted(crc, np.minimum(lengths, _SHORT))
    far = np.flatnonzero(lengths > _SHORT)
    left = lengths[far] - _SHORT
    while len(far):
        moved[far] = _shifted(moved[far], np.minimum(left, _SHORT))
        far, left = far[left > _SHORT], left[left > _SHORT] - _SHORT
    return moved


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every byte range."""
    order = np.argsort(starts - ends, kind="stable")  # from the longest down
    starts, lengths = starts[order], (ends - starts)[order]
    crc = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    long = int(np.searchsorted(-lengths, -_SHORT))
    for k in range(int(lengths[long]) if long < len(lengths) else 0):
        longer = slice(long, int(np.searchsorted(-lengths, -k)))
        crc[longer] = _STEP[(crc[longer] ^ data[starts[longer] + k]) & 255] ^ (crc[longer] >> 8)
    crc = ~crc
    for i in range(long):
        crc[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]])
    found = np.empty_like(crc)
    found[order] = crc
    return found


def feature_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of one to three words, the text each is in, and the words of every text."""
    data, bounds = blocks.flat_bytes(column, after=b" ")
    data = blocks.lower_case(data)
    steps = np.diff(np.concatenate([[False], _WORDED[data]]).astype(np.int8))
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    words = np.diff(np.searchsorted(starts, bounds))
    text = np.repeat(np.arange(len(words)), words)
    lengths = ends - starts
    run = single = word_checksums(data, starts, ends)
    spaced = single ^ _moved(np.full(len(single), zlib.crc32(b" "), dtype=np.uint32), lengths)
    codes, texts = [single], [text]
    for size in (2, 3):  # each run with the next word joined to it
        run = _moved(run[:-1], lengths[size - 1:] + 1) ^ spaced[size - 1:]
        inside = text[size - 1:] == text[:len(run)]
        codes.append(run[inside])
        texts.append(text[:len(run)][inside])
    return np.concatenate(codes) % BUCKETS, np.concatenate(texts), words


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for block in blocks.blocks(batches):
        total += np.bincount(feature_buckets(block.column("text"))[0], minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket. Each task sends one row a bucket at most."""
    counts = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_buckets, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    found = np.zeros(BUCKETS, dtype=np.int64)
    for row in counts:
        found[row.bucket] = row.n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())])


def _weigh(gains: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.blocks(batches):
            buckets, texts, words = feature_buckets(block.column("text"))
            weights = np.bincount(texts, weights=gains[buckets], minlength=len(block)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(words), pa.array(np.bincount(texts, minlength=len(block))), pa.array(weights)],
                names=["doc_id", "n_words", "n_features", "weight"])
    return run


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate drawn from a hash of the id, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def _key(*parts) -> Column:
    return F.struct(*(F.lit(p).cast("long").alias(f"k{i}") if isinstance(p, int) else p.alias(f"k{i}") for i, p in enumerate(parts)))


def key_at(rows: DataFrame, place: int) -> tuple[int, ...]:
    """The key at a place (from 1) in the ascending order of the struct column ``key``.

    ``rows`` is read once for each round of pivots and once for its counts, and has at least
    ``place`` rows. Equal keys count one by one.
    """
    low = high = None
    while True:
        inside = rows
        if low is not None:
            inside = inside.where(F.col("key") > _key(*low))
        if high is not None:
            inside = inside.where(F.col("key") < _key(*high))
        pivots = sorted({tuple(row.key) for row in inside.select("key").orderBy(F.rand()).limit(PIVOTS).collect()})
        counts = inside.agg(*(F.count_if(test) for p in pivots for test in (F.col("key") < _key(*p), F.col("key") == _key(*p)))).first()
        passed = 0
        for pivot, before, equal in zip(pivots, counts[::2], counts[1::2]):
            if place <= before:
                high = pivot
                break
            if place <= before + equal:
                return pivot
            low, passed = pivot, before + equal
        place -= passed


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Weight every document by its likeness to ``target`` and draw the highest noisy scores.

    ``docs`` has doc_id (integer) and text, ``target`` has text; other columns are ignored. Returns
    doc_id, n_features, weight, score and rank for every row: rank numbers the drawn documents from
    the highest score, ties to the smaller doc_id, and is null for all others. Of the documents with
    ``LEAST_WORDS`` words or more, ``percent`` in a hundred are drawn, rounded down.

    Null, empty and wordless texts weigh 0 and are never drawn. A null doc_id draws its noise from an
    empty id and comes last among equal scores. Repeated rows are drawn one by one. An empty target
    leaves all shares to the smoothing; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(rows), bucket_counts(target))
    weighed = rows.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    score = F.col("weight") + _noise(F.col("doc_id"), seed)
    scored = written(weighed.withColumn("score", score).withColumn(
        "key", _key(-F.col("score"), F.coalesce("doc_id", F.lit(_LARGEST)), F.col("n_features"))), "scored")
    eligible = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    won = eligible & (F.col("key") <= _key(*key_at(scored.where(eligible), drawn)))
    ranked = global_rank(scored.where(won), "key", "rank")
    # Rows equal to the last winner may stand beyond the last rank.
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.where(~won).select(*columns, F.lit(None).cast("long").alias("rank")))
