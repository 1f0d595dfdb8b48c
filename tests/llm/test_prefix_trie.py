"""Conversation tries against plain dictionaries of all prefixes."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from rainledger.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _plain(rows, without=()):
    found = defaultdict(list, {c: [] for c in without})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    prefixes, children, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in found.items():
        said = tuple(t[2:] for t in sorted(turns))
        ends[said].append(conv)
        for depth in range(len(said) + 1):
            prefixes[said[:depth]].append(conv)
    for prefix in prefixes:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, set()
    for prefix in sorted(prefixes, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[b] for b in below) or 1
        saved[prefix] = sum(saved[b] for b in below) + (len(prefixes[prefix]) - 1) * len(prefix[-1][1] if prefix else "")
        ids = ",".join(map(str, sorted(ends[prefix])))
        out.add((min(prefixes[prefix]), len(prefix), min(prefixes[prefix[:-1]]) if prefix else None, len(prefixes[prefix]),
                 len(below), leaves[prefix], saved[prefix], hashlib.sha256(ids.encode()).hexdigest()))
    return out


def _conversations():
    """Made-up chats: few different turns, so that many share their openings, and one long chat twice."""
    rng, rows = random.Random(4), []
    for conv in range(120):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], rng.choice(["hi", "hé", ""]), "x"))
    rows += [(conv, turn, "user", str(turn % 7), "x") for conv in (500, 501) for turn in range(40)]
    rows += [(502, turn, "user", str(turn % 7), "x") for turn in range(17)]
    return [*rows, rows[0], (600, None, None, None, None), (600, 0, "user", "hi", None), (None, 0, "user", "lost", None)]


@pytest.mark.parametrize("bounds", [{}, {"stretch": 5, "shard_turns": 50}])
def test_trie_matches_all_prefixes(spark, bounds):
    rows = _conversations()
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(-3,), (None,)], "conv_id long"), **bounds).collect()
    assert {tuple(r) for r in found} == _plain(rows, without=[-3])
    assert len(found) == len({tuple(r) for r in found})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_minimal_and_perfect():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 40, (3000, 2)).astype(np.uint64)  # most of them repeat
    table, distinct = SlotTable(digests), np.unique(digests, axis=0)
    assert sorted(table.slots(distinct)) == list(range(len(distinct))) == list(range(table.size))
    assert (digests[table.rows[table.slots(digests)]] == digests).all()
    assert (table.slots(distinct + np.uint64(1000)) == -1).all()
