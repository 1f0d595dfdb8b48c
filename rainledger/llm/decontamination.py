"""Benchmark passages inside documents, found by greedy string tiling.

A document and a test item that share five-word seeds are tiled: the longest match of words that
no earlier match has used is marked, again and again, with running Karp-Rabin fingerprints (Wise's
RKR-GST). The share of the item's words that the tiles cover tells a leak, in whatever order its
passages stand in the document.

Documents are never shuffled. Each task tests its documents' seeds against a bitmap of all seeds
of the benchmark, whose size is fixed however large the benchmark is, and passes on only the words
under seeds that the bitmap knows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm import blocks
from rainledger.llm.tables import bitmap

SEED_WORDS = 5
COVERAGE = 0.8
# Bits of the seed bitmap, as a power of two: 4 MB. A fuller bitmap lets more words pass, no fewer.
BITMAP_BITS = 25


def _words_and_seeds(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, the texts' first words, the codes of runs of five words, and whether
    each run lies within one text."""
    text = blocks.words_of(column, lower=True)
    codes = blocks.fingerprints(text.data, text.starts, text.ends)
    seeds = blocks.sequence_codes(codes, SEED_WORDS)
    last = np.repeat(text.firsts[1:], np.diff(text.firsts))[:len(seeds)]
    return codes, text.firsts, seeds, np.arange(len(seeds)) + SEED_WORDS <= last


def _item_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks.blocks(batches):
        codes, firsts, seeds, whole = _words_and_seeds(block.column("text"))
        kept = np.concatenate([[0], np.cumsum(whole)])
        yield pa.RecordBatch.from_arrays(
            [block.column("item_id"), blocks.lists(codes.view(np.int64), firsts),
             blocks.lists(seeds[whole].view(np.int64), kept[np.minimum(firsts, len(seeds))])],
            names=["item_id", "words", "seeds"])


def _shared_words(known_seeds):
    """Per document with a known seed: its words under such seeds, 0 between separate runs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known_seeds.value, dtype=np.uint8)
        for block in blocks.blocks(batches):
            codes, firsts, seeds, whole = _words_and_seeds(block.column("text"))
            slots = seeds >> np.uint64(64 - BITMAP_BITS)
            hits = np.flatnonzero(whole & ((bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0))
            owners = np.searchsorted(firsts, hits, "right") - 1
            rows, words, known = [], [], []
            for doc in np.unique(owners):
                own = hits[owners == doc]
                under = np.unique((own[:, None] + np.arange(SEED_WORDS)).ravel())
                run_ends = np.flatnonzero(np.diff(under) > 1) + 1
                rows.append(doc)
                words.append(np.insert(codes[under].view(np.int64), run_ends, 0))
                known.append(np.unique(seeds[own]).view(np.int64))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(rows)), pa.array(words, pa.list_(pa.int64())),
                     pa.array(known, pa.list_(pa.int64()))], names=["doc_id", "shared", "seeds"])
    return run


def tile(text: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> np.ndarray:
    """Which words of ``item`` greedy tiles of at least ``least`` words cover in ``text``.

    Words are integer codes; 0 in ``text`` matches nothing.
    """
    free_text, free_item = text != 0, np.ones(len(item), dtype=bool)
    length = max(least, len(item) // 2)
    while True:
        matches = _matches(text, item, free_text, free_item, length)
        occluded = False
        for size, i, j in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if free_text[i:i + size].all() and free_item[j:j + size].all():
                free_text[i:i + size] = free_item[j:j + size] = False
            else:
                occluded = True
        if occluded and matches:
            continue  # what is left of an occluded match may still be long enough
        if length == least:
            return ~free_item
        length = max(least, length // 2)


def _matches(text, item, free_text, free_item, length) -> list[tuple[int, int, int]]:
    """Maximal common runs of free words with at least ``length`` words: size, text and item start."""
    if len(text) < length or len(item) < length:
        return []
    text_codes = blocks.sequence_codes(text.view(np.uint64), length)
    item_codes = blocks.sequence_codes(item.view(np.uint64), length)
    known: dict[int, list[int]] = {}
    for j, code in enumerate(item_codes.tolist()):
        if free_item[j:j + length].all():
            known.setdefault(code, []).append(j)
    found = []
    for i in np.flatnonzero(np.isin(text_codes, item_codes)).tolist():
        if not free_text[i:i + length].all():
            continue
        for j in known.get(int(text_codes[i]), ()):
            before = i and j and free_text[i - 1] and free_item[j - 1] and text[i - 1] == item[j - 1]
            if before or not (text[i:i + length] == item[j:j + length]).all():
                continue  # part of a match that starts earlier, or equal fingerprints only
            size = length
            while (i + size < len(text) and j + size < len(item) and free_text[i + size]
                   and free_item[j + size] and text[i + size] == item[j + size]):
                size += 1
            found.append((size, i, j))
    return found


def _covered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("shared"), batch.column("words"))
        covered = [int(tile(np.array(s.as_py(), np.int64), np.array(w.as_py(), np.int64)).sum()) for s, w in pairs]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"),
             pa.compute.list_value_length(batch.column("words")).cast(pa.int64()), pa.array(covered, pa.int64())],
            names=["doc_id", "item_id", "item_words", "covered_words"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold a test item: doc_id, item_id, item_words, covered_words, coverage.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. One row for each document and
    item whose words the document's tiles cover to at least ``coverage``. Words are lower-cased.
    Null and empty texts leak nothing, nor do items of fewer than five words, which no seed can
    find. Repeated rows of either table give one result.
    """
    doc_kind, item_kind = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    items = (benchmark.select("item_id", F.col("text").cast("string").alias("text"))
             .mapInArrow(_item_seeds, f"item_id {item_kind}, words array<long>, seeds array<long>"))
    # A seed that an item repeats stays repeated here: each place covers five words at most.
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    known = bitmap(seeds.select(F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("slot")), BITMAP_BITS)
    found = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
             .mapInArrow(_shared_words(known), f"doc_id {doc_kind}, shared array<long>, seeds array<long>"))
    pairs = (found.select("doc_id", "shared", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .groupBy("doc_id", "item_id", "shared").agg(F.count("*").alias("seeds")))
    tiled = (pairs.join(items.select("item_id", "words").distinct(), "item_id")
             .where(f"{SEED_WORDS} * seeds >= {coverage} * size(words)")
             .select("doc_id", "item_id", "shared", "words")
             .mapInArrow(_covered, f"doc_id {doc_kind}, item_id {item_kind}, item_words long, covered_words long"))
    return (tiled.groupBy("doc_id", "item_id")
            .agg(F.max_by("item_words", F.col("covered_words") / F.col("item_words")).alias("item_words"),
                 F.max_by("covered_words", F.col("covered_words") / F.col("item_words")).alias("covered_words"))
            .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
            .where(F.col("coverage") >= coverage))
