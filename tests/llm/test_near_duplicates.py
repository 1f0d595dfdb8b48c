"""Near-duplicate components against all pairs of shingle sets."""

import random

from corpus import SCHEMA, documents, words
from rainledger.llm import near_duplicates as near_duplicates_module
from rainledger.llm.near_duplicates import near_duplicates


def _shingles(text, size):
    found = (text or "").lower().split()
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def _components(texts, size, similarity):
    sets = {doc_id: _shingles(text, size) for doc_id, text in texts.items()}
    root = {doc_id: doc_id for doc_id in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_match_all_pairs(spark):
    texts = {doc_id: text for doc_id, text, *_ in documents() if doc_id is not None}
    rng, base = random.Random(9), words(20, 150)
    for copy in range(25):  # copies with a few changed words, some of them beyond the threshold
        changed = list(base)
        for _ in range(rng.randint(0, 7)):
            changed[rng.randrange(150)] = f"new{copy}"
        texts[100 + copy] = " ".join(changed)
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 5, 0.8).collect()
    assert {r.doc_id: r.component_id for r in rows} == _components(texts, 5, 0.8)
    assert {r.doc_id for r in rows if r.kept} == {r.component_id for r in rows}


def test_large_buckets_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "STRETCH", 7)
    rng, base = random.Random(4), words(21, 120)
    texts = {}
    for copy in range(60):  # copies that are often too far from the next one, but near others
        changed = list(base)
        for _ in range(rng.randint(0, 5)):
            changed[rng.randrange(120)] = f"new{copy}"
        texts[copy] = " ".join(changed)
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 5, 0.8).collect()
    assert {r.doc_id: r.component_id for r in rows} == _components(texts, 5, 0.8)


def test_odd_rows_and_empty_tables(spark):
    rows = near_duplicates(spark.createDataFrame(documents(), SCHEMA)).collect()
    assert len(rows) == len(documents())
    assert [r.kept for r in rows if r.doc_id is None] == [True]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
