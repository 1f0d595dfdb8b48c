"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A language's profile lists its most frequent byte n-grams by rank. A document's own list is
compared with each profile: every n-gram adds the distance between its two ranks, and one that the
profile lacks adds the profile's length. The language at the smallest total distance wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm import blocks
from rainledger.llm.tables import written

UNDETERMINED = "und"
PROFILE_LENGTH = 1000
# Labelled documents that profiles are learnt from, about, for each language.
SAMPLE_PER_LANGUAGE = 4000

# The texts of a block hold under 2**31 bytes, so their n-grams have under 2**20 different counts.
_CODE_BITS, _COUNT_BITS = 24, 20
# A to Z lower-cased; bytes of letters beyond ASCII stand for themselves; all others separate words.
_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def ngram_counts(column: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of the n-grams of one to three bytes by group of texts: groups, codes, counts.

    N-grams may hold the blank before or after a word but never run across one. Each text has a
    blank before it, and the next one's blank or the last byte ends it, so no text sees another.
    """
    data, bounds = blocks.flat_bytes(column, after=b" ")
    letters = np.concatenate([[ord(" ")], _LETTERS[data]]).astype(np.uint32)
    group = np.repeat(groups.astype(np.uint64) << np.uint64(_CODE_BITS), np.diff(bounds))
    blank = letters == ord(" ")
    pairs = (letters[:-1] << 8) | letters[1:]
    triples = (pairs[:-1] << 8) | letters[2:]
    keys = np.concatenate([
        (group + letters[:-1])[~blank[:-1]],
        (group + pairs)[~(blank[:-1] & blank[1:])],
        (group[:-1] + triples)[~blank[1:-1]]])
    keys.sort()
    firsts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts = np.diff(firsts, append=len(keys))
    keys = keys[firsts]
    return ((keys >> np.uint64(_CODE_BITS)).astype(np.int64),
            (keys & np.uint64((1 << _CODE_BITS) - 1)).astype(np.int64), counts)


def _labelled_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks.blocks(batches):
        langs = block.column("lang").dictionary_encode()
        groups, codes, counts = ngram_counts(block.column("text"), langs.indices.to_numpy())
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(groups)).cast(pa.string()), pa.array(codes), pa.array(counts)],
            names=["lang", "code", "n"])


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> dict[str, list[int]]:
    """Profile of each language: its ``PROFILE_LENGTH`` most frequent n-grams, by rank.

    ``labelled`` has doc_id, text and lang. About ``sample`` documents of each language are used,
    chosen by a hash of doc_id, so reruns agree. Rows without text or lang are ignored.
    """
    labelled = labelled.where("lang is not null and text is not null")
    # Once written, the totals have a known size, so Spark shuffles the texts only if they are many.
    totals = written(labelled.groupBy("lang").agg(F.count("*").alias("total")), "language_totals")
    chosen = (labelled.join(totals, "lang")
              .where(f"pmod(xxhash64(doc_id), 1000000) * total < {sample} * 1000000L")
              .select("lang", "text"))
    counts = (chosen.mapInArrow(_labelled_counts, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_LENGTH).collect()
    profiles: dict[str, list[int]] = {row.lang: [] for row in sorted(rows, key=lambda r: r.lang)}
    for row in sorted(rows, key=lambda r: r["rank"]):
        profiles[row.lang].append(row.code)
    return profiles


def lettered(text: Column) -> Column:
    """Whether a text has a letter; a null one has none."""
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def _identify(profiles: dict[str, list[int]], keep: Sequence[str]):
    names = np.array(list(profiles), dtype=object)
    tables = []
    for codes in profiles.values():
        order = np.argsort(codes)
        tables.append((np.array(codes)[order], order))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.blocks(batches):
            texts, codes, counts = ngram_counts(block.column("text"), np.arange(len(block)))
            # By text, then from the most frequent n-gram down.
            place = np.searchsorted(np.unique(-counts), -counts)
            order = (texts << (_COUNT_BITS + _CODE_BITS)) | (place << _CODE_BITS) | codes
            order.sort()
            texts, codes = order >> (_COUNT_BITS + _CODE_BITS), order & ((1 << _CODE_BITS) - 1)
            rank = np.arange(len(texts)) - np.searchsorted(texts, np.arange(len(block)))[texts]
            listed = rank < PROFILE_LENGTH
            texts, codes, rank = texts[listed], codes[listed], rank[listed]
            distances = np.empty((len(tables), len(block)))
            for k, (known, ranks) in enumerate(tables):
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                away = np.where(known[at] == codes, np.abs(ranks[at] - rank), PROFILE_LENGTH)
                distances[k] = np.bincount(texts, weights=away, minlength=len(block))
            best = distances.argmin(axis=0)
            worst = np.maximum(np.bincount(texts, minlength=len(block)), 1) * PROFILE_LENGTH
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(names[best], pa.string()),
                 pa.array(1 - distances.min(axis=0) / worst)],
                names=[*keep, "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predicted language of every document: the columns ``keep`` of ``docs``, lang_pred, score.

    Only the whole text is looked at. The score is 1 for n-grams ranked exactly as in the profile
    and 0 if the profile has none of them. A null text, one without a letter, or any text if there
    are no profiles gives ``und`` and 0. Ties go to the first language by name. Repeated rows give
    repeated results.
    """
    if not profiles:
        return docs.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*(c for c in keep if c != "text"), F.col("text").cast("string").alias("text"),
                       lettered(F.col("text")).alias("worded"))
    kinds = dict(rows.dtypes)
    found = rows.mapInArrow(_identify(profiles, [*keep, "worded"]), ", ".join(
        [*(f"{c} {kinds[c]}" for c in keep), "worded boolean, lang_pred string, score double"]))
    return found.select(*keep, F.when(F.col("worded"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("worded"), F.col("score")).otherwise(0.0).alias("score"))
