"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.llm.byte_windows import remove_repeated_bytes
from rainledger.llm.decontamination import benchmark_leaks
from rainledger.llm.language_id import identify_languages, learn_profiles
from rainledger.llm.language_model import score_texts
from rainledger.llm.mixing import mix_sources, quality_weights
from rainledger.llm.near_duplicates import near_duplicates
from rainledger.llm.nearest import highest_products, integer_vectors
from rainledger.llm.personal_data import base_spans, count_kinds, find_personal_data, span_list
from rainledger.llm.resampling import resample
from rainledger.llm.word_windows import remove_repeated_words


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.expr("coalesce(pmod(crc32(cast(doc_id as string)), 4) = 2, false)")
    profiles = learn_profiles(docs.where(~held_out))
    found = identify_languages(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the base kinds' spans, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    return found.select("doc_id", *count_kinds(spans), F.sha2(span_list(base_spans(spans)), 256).alias("base_sha256"),
                        span_list(spans).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item that they cover."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mix_sources(_table(spark, folder, "documents"), quality_weights(_table(spark, folder, "labels")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, on four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, similarity=0.8)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that 50-byte strings of earlier documents cover."""
    return remove_repeated_bytes(_table(spark, folder, "documents")).drop("kept")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that 20-word windows found earlier cover."""
    return remove_repeated_words(_table(spark, folder, "documents")).drop("kept_text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return highest_products(integer_vectors(_table(spark, folder, "embeddings")), F.expr("vec_id % 20 = 0"), 20)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and unigram scores of every document, learnt from six sevenths of them."""
    held_out = F.expr("coalesce(pmod(crc32(cast(doc_id as string)), 7) = 2, false)")
    docs = _table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    return score_texts(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score", "bits_per_byte")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document towards the benchmark's word use, and a draw of 5 in 100."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
