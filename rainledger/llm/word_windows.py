"""Remove passages of words that occur earlier in the corpus, by super-k-mer partitioning.

Consecutive word windows that share a minimiser travel to its bucket as one packed string. There
the windows are sorted by fingerprint, which brings all occurrences of a window together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm import blocks
from rainledger.llm.repeats import Method, Units, covered, earlier_spans, groups_of, repeated_codes, with_spans

WINDOW_WORDS = 20
ANCHOR_WORDS = 3


def _joined(words: blocks.Words) -> Units:
    """The words with one blank after each, whatever stood between them."""
    sizes = words.ends - words.starts + 1
    ends = np.cumsum(sizes)
    data = words.data[blocks.ranges(words.starts, sizes)]
    data[ends - 1] = ord(" ")
    return Units(data, ends - sizes, ends, words.firsts)


def _cut_packed(data: np.ndarray, lengths: np.ndarray) -> Units:
    ends = np.flatnonzero(data == ord(" ")) + 1
    starts = np.concatenate([[0], ends[:-1]])
    return Units(data, starts, ends, np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)])))


def _word_codes(units: Units) -> np.ndarray:
    return blocks.fingerprints(units.data, units.starts, units.ends)


def _anchors(units: Units) -> np.ndarray:
    return blocks.sequence_codes(_word_codes(units), ANCHOR_WORDS)


def _repeated(length: int):
    def find(units: Units, _: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur more than once. Two independent 64-bit codes must agree."""
        words = _word_codes(units)
        codes = blocks.sequence_codes(words, length)
        last = np.repeat(units.firsts[1:], np.diff(units.firsts))[:len(codes)]
        whole = np.flatnonzero(np.arange(len(codes)) + length <= last)
        at, _ = repeated_codes(codes[whole])
        at = whole[at]
        second = np.zeros(len(at), dtype=np.uint64)
        for k in range(length):
            second = second * np.uint64(0xD6E8FEB86659FD93) + (words[at + k] ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        order = np.lexsort((second, codes[at]))
        return groups_of(at[order], codes[at][order], second[order])
    return find


def windows_of(length: int) -> Method:
    """Windows of ``length`` words that count as repeated wherever they occur again."""
    return Method(length, ANCHOR_WORDS, lambda column: _joined(blocks.words_of(column)), _cut_packed, _anchors,
                  _repeated(length), other_document=False)


def _kept_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks.blocks(batches):
        units = _joined(blocks.words_of(block.column("text")))
        rows = []
        for i, (firsts, lengths) in enumerate(zip(block.column("firsts").to_pylist(), block.column("lengths").to_pylist())):
            a, b = units.firsts[i], units.firsts[i + 1]
            kept = ~covered(b - a, firsts, lengths)
            starts = units.starts[a:b][kept]
            text = units.data[blocks.ranges(starts, units.ends[a:b][kept] - starts)][:-1].tobytes().decode()
            rows.append((int(b - a), int(b - a - kept.sum()), text))
        n_words, n_removed, texts = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(n_words), pa.array(n_removed),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]), pa.array(texts, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Texts without the words of passages that occur earlier.

    ``docs`` has doc_id (integer) and text. A word goes if a window of ``window`` consecutive words
    that covers it also starts earlier: in a document with a smaller doc_id, or earlier in the same
    one. Windows are judged on the input. Returns doc_id, n_words, n_removed, kept_sha256 and
    kept_text, the kept words joined by single blanks.

    Null, empty and blank texts have no words. Documents without a doc_id come last in order and
    count as one; so do repeated rows, which lose nothing to each other.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), F.col("text").cast("string").alias("text"))
    kept = with_spans(rows, earlier_spans(rows, windows_of(window))).mapInArrow(
        _kept_words, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return kept.withColumn("doc_id", F.nullif("doc_id", last))
