"""The stages from raw documents to a training mix, on small made-up tables."""

import corpus_pipeline
from corpus import words
from rainledger.llm.language_id import identify_languages, learn_profiles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def mixed(spark, folder, docs, item="an item that no document of these holds"):
    tables = {"documents": (docs, SCHEMA), "benchmark": ([(1, item)], "item_id long, text string"),
              "labels": ([(1, 1)], "doc_id long, quality int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_documents_without_id_or_language_reach_the_mix(spark, scratch_dir):
    texts = [" ".join(words(100 + i, 40)) for i in range(6)]
    docs = [(None if i < 4 else i, text, None, "a", 0) for i, text in enumerate([*texts, "12345 !", None])]
    rows = mixed(spark, scratch_dir, docs, item=texts[1])
    assert sorted((str(r.doc_id), r.text, r.lang) for r in rows) == sorted(
        (str(None if i < 4 else i), text, None) for i, text in enumerate(texts) if i != 1)


def test_documents_without_id_get_a_language(spark):
    text = " ".join(words(200, 40))
    docs = spark.createDataFrame([(1, text, "en", "a", 0), (None, text, None, "a", 0)], SCHEMA)
    assert [(r.text, r.lang) for r in corpus_pipeline.language(spark, docs, "").collect()] == [(text, "en")] * 2


def test_repeated_documents_reach_the_mix_once(spark, scratch_dir):
    first, second, third = (" ".join(words(300 + i, 40)) for i in range(3))
    docs = [(1, first, "en", "a", 0), (1, first, "en", "a", 0), (1, first, "en", "b", 0), (2, second, "en", "a", 0),
            (3, first, "en", "a", 0), (None, third, "en", "a", 0), (None, third, "en", "a", 0)]
    rows = mixed(spark, scratch_dir, docs)
    assert sorted((str(r.doc_id), r.text, r.source) for r in rows) == [("1", first, "b"), ("2", second, "a"), ("None", third, "a")]


def test_the_score_limit_parts_known_from_unknown_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = learn_profiles(docs)
    passing = f"score >= {corpus_pipeline.LEAST_LANGUAGE_SCORE}"
    worded = identify_languages(docs, profiles).where("lang_pred <> 'und'")
    assert worded.where(passing).count() == worded.count()
    for left_out in profiles:
        others = {lang: profile for lang, profile in profiles.items() if lang != left_out}
        texts = docs.where(docs.lang == left_out)
        assert identify_languages(texts, others).where(passing).count() < 0.1 * texts.count()
