"""Chat formatting by exact round trips, vector search against all pairs."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm.chat import CONTROL_STRINGS, Message, escape, fold, format_conversations, parse, render, unescape
from rainledger.llm import nearest
from rainledger.llm.nearest import highest_products, integer_vectors

TEXTS = st.lists(st.sampled_from([*CONTROL_STRINGS, "\u2060", "<", "[", "|", "s>", "\n", "a", "é"])).map("".join)


@given(TEXTS)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


@given(st.lists(st.builds(Message, st.sampled_from(["user", "assistant", "", "odd\nrole"]), TEXTS)))
def test_conversations_read_back(messages):
    formatted, mask = render(messages)
    assert parse(formatted) == messages
    assert [unescape(formatted[a:b]) for a, b in mask] == [m.text for m in messages if m.role == "assistant"]


def test_events_fold_into_final_messages(spark):
    # A made-up log: a question is edited, and its answer streamed, dropped and streamed again.
    log = [(1, 0, 0, "message", "user", "helo"), (1, 1, 1, "delta", "assistant", "wrong"), (1, 2, 0, "edit", None, "hello"),
           (1, 3, 1, "regenerate", None, None), (1, 5, 1, "delta", None, "there"), (1, 4, 1, "delta", None, "hi "),
           (None, 0, 0, "message", None, None)]
    schema = "conv_id long, seq long, message long, kind string, role string, text string"
    rows = {r.conv_id: parse(r.formatted) for r in format_conversations(spark.createDataFrame(log, schema)).collect()}
    assert rows == {1: [("user", "hello"), ("assistant", "hi there")], None: [("", "")]}
    assert fold([]) == []


def test_search_over_many_pages_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAGE_ROWS", 40)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(5)
    # Groups of very different sizes, so that some pages hold fewer vectors than a query wants.
    middles = rng.normal(0, 0.5, (12, 6))
    vectors = (middles[np.minimum(rng.geometric(0.3, 900) - 1, 11)] + rng.normal(0, 0.05, (900, 6))).round(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += rows[:30]  # repeated rows, some of them queries
    ids = np.array([i for i, _ in rows])
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    found = highest_products(integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id % 4 = 0", 20)
    expected = []
    for query in range(0, 900, 4):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        expected += [(query, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_highest_products_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (300, 8)).round(3)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000, None), (1020, [None] * 8), (1040, [float("nan")] * 8)]
    found = highest_products(integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id % 20 = 0", 5)
    whole, expected = np.floor(64 * vectors).astype(int), set()
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found.collect()} == expected
    assert highest_products(integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")), "true").collect() == []
