"""Importance resampling against a plain loop over all runs of words."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from corpus import SCHEMA, documents, words
from rainledger.llm.resampling import key_at, resample, word_checksums


def _features(text):
    found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _plain(docs, target, percent):
    counts = [np.bincount([b for text in texts for b in _features(text)[1]], minlength=10_000).tolist()
              for texts in ([d[1] for d in docs], target)]
    (s_all, t_all), rows = (sum(c) + 10_000 for c in counts), []
    gains = [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(*counts)]
    for doc_id, text, *_ in docs:
        n_words, buckets = _features(text)
        drawn = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None, n_words])
    eligible = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_draw_matches_plain_loop(spark, percent):
    docs = [*documents(), *((100 + i, " ".join(words(i, 15 + i % 30)), *[None] * 7) for i in range(150))]
    target = [" ".join(words(3, 200)), None, "Ünï-code 12"]
    found = resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _plain(docs, target, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).collect() == []
    assert len(resample(spark.createDataFrame(documents(), SCHEMA), none).collect()) == len(documents())


def test_selection_finds_every_place(spark):
    keys = sorted([7] * 30 + list(range(40)))
    rows = spark.createDataFrame([((k, 0),) for k in keys], "key struct<k0: long, k1: long>")
    assert [key_at(rows, place)[0] for place in (1, 8, 25, 38, 39, 70)] == [keys[p - 1] for p in (1, 8, 25, 38, 39, 70)]


def test_checksums_of_short_and_long_words():
    data = np.frombuffer("abc é ".encode() + b"x" * 500 + b" " + b"y" * 63 + b" z", dtype=np.uint8)
    starts = np.array([0, 4, 7, 508, 572, 573])
    ends = np.array([3, 6, 507, 571, 573, 573])
    assert word_checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]
