"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the stage before it kept, and is written as Parquet before the
next one reads it, so a lost executor or a failed stage costs that stage alone:

1. language: drop texts in no known language, and fill in missing languages.
2. near_duplicates: keep one document of each group of near-duplicates.
3. decontamination: drop documents that hold a benchmark item.
4. personal_data: replace personal data with placeholders.
5. mixing: choose how many words the training mix takes of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.llm.decontamination import benchmark_leaks
from rainledger.llm.language_id import UNDETERMINED, identify_languages, learn_profiles, lettered
from rainledger.llm.mixing import mix_sources, quality_weights
from rainledger.llm.near_duplicates import near_duplicates
from rainledger.llm.personal_data import find_personal_data, redacted
from rainledger.llm.tables import written

# A text whose n-grams match its best profile less than this is in none of the known languages.
# Texts in known languages hardly ever score less, most in unknown ones do.
LEAST_LANGUAGE_SCORE = 0.4

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key``: the doc_id or, for those without one, a code of the text above all usual ids."""
    code = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("key", F.coalesce("doc_id", code))


def _by_key(docs: DataFrame) -> DataFrame:
    """Keyed documents with the key as their doc_id."""
    return docs.drop("doc_id").withColumnRenamed("key", "doc_id")


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language. Those without a lang get the predicted one.

    If no document has a lang, no language is known, and all texts with a letter stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(lettered(F.col("text"))).select(*COLUMNS)
    found = identify_languages(docs, profiles, COLUMNS)
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays: the last in the order of ``COLUMNS``, nulls first.
    """
    docs = _keyed(docs)
    dropped = near_duplicates(_by_key(docs)).where(~F.col("kept")).select(F.col("doc_id").alias("key")).distinct()
    single = docs.groupBy("key").agg(F.max(F.struct(*COLUMNS)).alias("row"))
    return single.join(dropped, "key", "left_anti").select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    docs = _keyed(docs)
    leaks = benchmark_leaks(_by_key(docs), benchmark).select(F.col("doc_id").alias("key")).distinct()
    return docs.join(leaks, "key", "left_anti").select(*COLUMNS)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in angle brackets."""
    found = find_personal_data(docs)
    clean = found.withColumn("text", redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the training mix, with ``taken``: how many of their words it uses."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = _keyed(docs)
    taken = (mix_sources(_by_key(docs), quality_weights(labels)).where("taken > 0")
             .groupBy(F.col("doc_id").alias("key")).agg(F.max("taken").alias("taken")))
    return docs.join(taken, "key").select(*COLUMNS, "taken")


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicate_groups),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table below ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
