"""Observation messages as a message broker delivers them.

A message is a row with broker coordinates (topic, partition, offset) and a binary JSON
payload. The same columns come from Kafka, from a Parquet copy of a topic, or from a
streaming read of either, so every operator downstream works on all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainledger.sources.tables import table_path

# The topics the weather job subscribes to.
SUBSCRIBED_TOPICS = ("CA", "TZ")

# Broker columns of a message table, as Spark's Kafka source produces them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def select_topics(messages: DataFrame, topics=SUBSCRIBED_TOPICS) -> DataFrame:
    """Keep messages of the given topics; on a Parquet scan the filter is pushed down."""
    return messages.where(F.col("topic").isin(list(topics)))


def read_messages(spark: SparkSession, base_dir: str, name: str = "weather_messages",
                  topics=SUBSCRIBED_TOPICS) -> DataFrame:
    """Batch read of a stored message table, restricted to ``topics`` (all if None)."""
    df = spark.read.parquet(table_path(base_dir, name))
    return select_topics(df, topics) if topics else df


def read_message_stream(spark: SparkSession, source: str = "kafka", options: dict | None = None,
                        path: str | None = None, topics=SUBSCRIBED_TOPICS,
                        max_records_per_trigger: int | None = 1_000_000) -> DataFrame:
    """Streaming read of observation messages, from the earliest available record.

    ``source="kafka"`` subscribes to ``topics`` (connection options such as
    ``kafka.bootstrap.servers`` come from ``options``) with at most
    ``max_records_per_trigger`` offsets per micro-batch. ``source="parquet"`` streams the
    files of a stored message table at ``path``, with ``maxFilesPerTrigger`` from
    ``options`` as its batch cap; the topic filter is applied to the rows.
    """
    options = dict(options or {})
    if source == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest"))
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()
    reader = spark.readStream.format(source).schema(MESSAGE_SCHEMA)
    for key, value in options.items():
        reader = reader.option(key, value)
    stream = reader.load(path)
    return select_topics(stream, topics) if topics else stream
