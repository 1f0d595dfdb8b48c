"""Mix document sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget of words. Its documents are taken as often as the budget holds the whole
source, and the rest goes to documents in the order of exponential keys, which draws them without
replacement with chances in proportion to their quality weights. The last document drawn gives only
the words that the budget still holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm.tables import running_total, written

# Weights of the sources in order of their names, repeated.
SOURCE_WEIGHTS = (5, 2, 1)
# No document is taken more often than this.
MOST_EPOCHS = 3
# Quality weights by label; unlabelled documents weigh 1.
GOOD, BAD = 2.0, 0.5
# Documents of a source that are ordered in one task, about.
STRETCH = 5_000

WORD = r"[^\x20\x09-\x0D]+"


def budgets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to sources (source, source_size): their share of all words by weight.

    A target stops at ``MOST_EPOCHS`` times its source's size; the excess is shared by weight among
    the others until none is above. With sources sorted by the words they can give for a unit of
    weight, exactly a first part of them is capped, so running sums find all targets at once.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    sources = (sources.withColumn("nth", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(weights, F.col("nth") % len(SOURCE_WEIGHTS) + 1))
               .withColumn("most", MOST_EPOCHS * F.col("source_size")))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), "nth")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    # Words for a unit of weight if all earlier sources are capped and no later one.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    sources = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("most"))
    # The first source that isn't capped sets the level of all that follow.
    set_level = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "nth", "level"))).over(everything)["level"]
    return (sources.withColumn("set_level", set_level)
            .select("source", "source_size", "documents",
                    F.least(F.col("most").cast("double"), F.col("set_level") * F.col("weight")).alias("target")))


def quality_weights(labels: DataFrame) -> DataFrame:
    """Quality weight of each labelled document: doc_id, weight. Of repeated labels the best counts."""
    return (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
            .agg(F.when(F.max("quality") > 0, GOOD).otherwise(BAD).alias("weight")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Words that the mix takes of each document: doc_id, size, source_size, target, taken.

    ``docs`` has doc_id, source and text; ``weights`` optionally has one weight per doc_id. Size
    counts words; null and blank texts have none and are never taken. ``taken`` counts repeats: of a
    document taken one and a half times, all words are used once and the first half again. A source
    misses its target by less than one word. The draw depends on doc_id alone: reruns agree, and documents with equal keys stand in the order of doc_id and size. Documents
    without a source are a source of their own, last by name.
    """
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    if weights is not None:
        sized = sized.join(weights.select("doc_id", "weight"), "doc_id", "left")
    else:
        sized = sized.withColumn("weight", F.lit(1.0))
    sized = written(sized, "sizes")
    sources = budgets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")))
    rows = sized.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select(
        "d.*", "source_size", "target", "documents", _key().alias("key"))
    stretches = F.ceil(F.col("documents") / STRETCH)
    part = F.floor((1 - F.exp(-F.col("key"))) * stretches)
    rows = running_total(rows, ["source"], part, [F.col("key"), F.col("doc_id"), F.col("size")], F.col("size"), "up_to")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target") - epochs * F.col("source_size"))
    drawn = F.least("up_to", rest) - F.least(F.col("up_to") - F.col("size"), rest)
    return rows.select("doc_id", "size", "source_size", "target",
                       (epochs * F.col("size") + drawn).cast("long").alias("taken"))


def _key() -> Column:
    """Exponential key: the smaller, the earlier a document is drawn."""
    uniform = (F.expr("pmod(xxhash64(doc_id, 'mix'), 1L << 52)") + 0.5) / float(1 << 52)
    return -F.log(uniform) / F.coalesce(F.col("weight"), F.lit(1.0))
