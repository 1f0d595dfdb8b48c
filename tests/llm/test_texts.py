"""Operators that judge each text: language, personal data, benchmark leaks, scores and the mix."""

import collections
import math

import numpy as np
from pyspark.sql import functions as F

from corpus import SCHEMA, documents, words
from rainledger.llm.decontamination import benchmark_leaks, tile
from rainledger.llm.language_id import identify_languages, learn_profiles
from rainledger.llm.language_model import DEPTH, decision_chances, fit_levels, score_texts
from rainledger.llm.mixing import mix_sources
from rainledger.llm.personal_data import find_personal_data, redacted, span_list


def test_languages_of_held_out_texts(spark):
    english, german = "the house and the river with this thing ", "der Fluss und das Haus mit diesem Ding "
    rows = [(i, text * (1 + i % 5), lang) for i in range(40) for text, lang in ((english, "en"), (german, "de"))]
    profiles = learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(1, "this river and that house"), (2, "dieser Fluss und jenes Haus"), (3, None), (4, "12 !"), (5, "")]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), profiles).collect()}
    assert {k: r.lang_pred for k, r in found.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = identify_languages(spark.createDataFrame(documents(), SCHEMA), profiles)
    assert odd.count() == len(documents())
    assert identify_languages(spark.createDataFrame(documents(), SCHEMA), {}).where("lang_pred <> 'und'").isEmpty()


def test_languages_match_a_plain_comparison_in_any_order(spark):
    texts = [(i, text) for i, text in enumerate(
        ["e", "the", "E", "der", "the  end", " der", "é ü", "x", "the x the", *(" ".join(words(i, 30)) for i in range(20)), "the " * 5000 + "der"])]
    profiles = learn_profiles(spark.createDataFrame(
        [(i, text, lang) for i, (text, lang) in enumerate([("the end of the day", "en"), ("der Tag und das Ende", "de"), ("ü é ö", "fr")])],
        "doc_id long, text string, lang string"))

    def plain(text):
        letters = "".join(chr(b) if b >= 0x80 or chr(b).isalpha() else " " for b in text.encode()).translate(
            {c: c + 32 for c in range(65, 91)})
        counts = collections.Counter(gram for word in letters.split(" ") if word for size in (1, 2, 3)
                                     for gram in (f" {word} "[i:i + size] for i in range(len(word) + 3 - size)) if gram != " ")
        codes = {gram: int.from_bytes(gram.encode("latin-1"), "big") for gram in counts}
        order = sorted(codes.values(), key=lambda code: (-next(counts[g] for g in counts if codes[g] == code), code))[:1000]
        away = {lang: sum(abs(profile.index(code) - rank) if code in profile else 1000 for rank, code in enumerate(order))
                for lang, profile in profiles.items()}
        best = min(away, key=lambda lang: (away[lang], lang))
        return best, round(1 - away[best] / (1000 * len(order)), 9)

    expected = {i: plain(text) for i, text in texts}
    for rows in (texts, texts[::-1]):
        found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), profiles)
        assert {r.doc_id: (r.lang_pred, round(r.score, 9)) for r in found.collect()} == expected


def test_every_language_gets_a_profile(spark):
    # Made-up languages: each has words of its own.
    rows = [(i, " ".join(words(i, 8)), f"x{i}") for i in range(700)]
    docs = spark.createDataFrame([*rows, *((i + 1000, *row[1:]) for i, row in enumerate(rows[:600]))], "doc_id long, text string, lang string")
    profiles = learn_profiles(docs)
    assert set(profiles) == {lang for _, _, lang in rows}
    found = identify_languages(docs.where("doc_id between 600 and 699"), profiles).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: f"x{i}" for i in range(600, 700)}


def test_personal_data_is_found_checked_and_redacted(spark):
    # All of these are made up: addresses, and numbers that merely pass their checksums.
    text = "é write to a.b@c.example.org, pay by card 4111 1111 1111 1111 or DE89 3704 0044 0532 0130 00, call +49 30 1234567 at 10.0.0.1"
    texts = [(1, text), (2, "4111 1111 1111 1112 300.1.1.1 +1 23"), (3, None), (4, ""), (5, "a" * 100_000), (6, "1." * 50_000)]
    found = find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.select("doc_id", span_list(F.col("spans")).alias("found"), "spans",
                                              redacted(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert rows[1].clean == "é write to <email>, pay by card <card> or <iban>, call <phone> at <ip>"
    assert [text[s.start:s.end] for s in rows[1].spans][0] == "a.b@c.example.org"
    assert [rows[i].found for i in (2, 3, 4, 5)] == [""] * 4
    assert (rows[3].clean, rows[4].clean) == (None, "")


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up and sample account numbers that merely pass their checksums.
    accounts = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947",
                "PL61 1090 1014 0000 0712 1981 2874", "SE45 5000 0000 0583 9825 7466", "DE89 3704 0044 0532 0130 00"]
    accounts += [account.replace(" ", "") for account in accounts]
    after = ["", " Please pay", " I paid", " 2024", " BIC", " 2024 ABCD 1234 EFGH", ", thanks", " DE89 3704 0044 0532 0130 00"]
    texts = [f"é AB12 3456 {account}{end}" for account in accounts for end in after]
    # No number: a letter more, a digit changed, and a country's number at another country's length.
    texts += ["BE68539007547034x", "BE68539007547034_", "BE68 5390 0754 7035 Please", "BE68539007547034A", "AB12 " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "iban"] for r in find_personal_data(rows).collect()}
    wanted = [[account, *([end[1:]] if end.startswith(" DE") else [])] for account in accounts for end in after]
    assert [found[i] for i in range(len(texts))] == [*wanted, [], [], [], [], []]


def test_tiles_cover_reordered_passages():
    item = np.arange(1, 31)
    text = np.concatenate([item[15:], [99, 98], item[:15]])
    assert tile(text, item).all()
    assert tile(np.concatenate([item[:4], [99], item[20:26]]), item).sum() == 6


def test_benchmark_leaks_in_any_order_and_no_others(spark):
    item = words(30, 40)
    around = words(31, 30)
    docs = [(1, " ".join(around + item)), (2, " ".join(item[20:] + around + item[:20])), (3, " ".join(around + item[:10])),
            (4, None), (5, ""), (6, " ".join(item).upper())]
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "few words")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(1, 7, 1.0), (2, 7, 1.0), (6, 7, 1.0)]


def context_strings(text):
    """Every byte of a text and its end, each below its five bytes of context, nearest first."""
    data = b"\xfe" * DEPTH + (text or "").lower().encode() + b"\xff"
    return [int.from_bytes(data[i - DEPTH:i][::-1] + data[i:i + 1], "big") for i in range(DEPTH, len(data))]


def whole_tree(texts):
    codes, counts = np.unique(np.array([c for t in texts for c in context_strings(t)], dtype=np.uint64), return_counts=True)
    return fit_levels(codes, counts, range(DEPTH + 1))[0]


def test_chances_of_all_next_bytes_add_up_to_one():
    levels = whole_tree(row[1] for row in documents())
    for context in (b"nibal", b"\xfe" * 5, b"zzzzz"):
        every = np.array([int.from_bytes(context + bytes([byte]), "big") for byte in range(256)], dtype=np.uint64)
        chances = decision_chances(levels, range(DEPTH + 1), every)
        assert math.isclose(np.where(np.isnan(chances), 0.5, chances).prod(axis=1).sum(), 1, rel_tol=1e-9)


def test_scores_equal_those_of_one_whole_tree(spark, monkeypatch):
    monkeypatch.setattr("rainledger.llm.language_model._BUCKET_STRINGS", 500)
    monkeypatch.setattr("rainledger.llm.language_model._BLOCK_BYTES", 2000)
    docs = spark.createDataFrame(documents(), SCHEMA).withColumn("training", F.expr("doc_id < 13"))
    levels = whole_tree(row[1] for row in documents() if row[0] is not None and row[0] < 13)

    def score(text):
        chances = decision_chances(levels, range(DEPTH + 1), np.array(context_strings(text), dtype=np.uint64))
        return round(float(np.log10(np.where(np.isnan(chances), 0.5, chances)).sum()), 6)

    rows = score_texts(docs).collect()
    assert sorted((str(r.doc_id), round(r.score, 6)) for r in rows) == sorted((str(row[0]), score(row[1])) for row in documents())
    bits = {r.doc_id: r.bits_per_byte for r in rows}
    assert bits[10] < 2 < bits[19]


def test_scores_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string").withColumn("training", F.lit(False))
    assert {r.n_bytes: round(r.bits_per_byte, 6) for r in score_texts(docs).collect()} == {3: 8.0, 0: 8.0}
    assert score_texts(docs.where("false")).collect() == []


def test_unigram_baseline_counts(spark):
    rows = [(1, "A b a", True), (2, "a c", False), (3, None, True)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    # Training tokens: a twice, b once and two ends, so N = 5 and V = 3.
    assert (found[2].n_tokens, found[2].n_known, found[2].train_tokens) == (3, 2, 5)
    assert math.isclose(found[2].base_score, sum(math.log10((c + 1) / 9) for c in (2, 0, 2)))


def test_the_mix_meets_its_targets(spark):
    docs = [(i, "w " * (5 + i % 7), ("a", "b", "c", None)[i % 4]) for i in range(400)] + [(900, None, "a"), (901, "", None)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    source = {doc_id: name for doc_id, _, name in docs}
    taken = {}
    for row in rows:
        taken[source[row.doc_id]] = taken.get(source[row.doc_id], 0) + row.taken
        assert 0 <= row.taken <= 3 * row.size
    targets = {source[r.doc_id]: r.target for r in rows}
    total = sum(r.size for r in rows)
    assert {k: round(v) for k, v in targets.items()} == {k: round(total * w / 13) for k, w in {"a": 5, "b": 2, "c": 1, None: 5}.items()}
    assert all(abs(taken[name] - target) < 1 for name, target in targets.items())
    assert mix_sources(spark.createDataFrame(documents(), SCHEMA)).count() == len(documents())
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
