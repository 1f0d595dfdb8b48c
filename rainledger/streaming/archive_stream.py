"""Daily weather kept as a stored table that every batch of a message stream corrects.

A batch adds its latest reading of each station, date and variable to the table ``daily_readings``,
and readers take the latest of them all. So a correction counts however late it comes, and a batch that
is redone after a failure changes nothing. Once the table consists of many parts, the newest are
replaced by their latest readings, so readers never merge more than a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import daily
from rainledger.sources.messages import MESSAGE_SCHEMA
from rainledger.sources.named_tables import NamedTable

READINGS = "daily_readings"
ARCHIVE = "daily_archive"
# Parts of the table before the newest are merged into one.
MOST_PARTS = 20


class ArchiveStream:
    """The stored daily readings below ``store``, and the stream that corrects them."""

    def __init__(self, spark: SparkSession, store: str, checkpoint_dir: str, most_parts: int = MOST_PARTS):
        self.checkpoint_dir, self.most_parts = checkpoint_dir, most_parts
        self.readings = NamedTable(spark, store, READINGS)
        self.archive = NamedTable(spark, store, ARCHIVE)
        if not self.readings.exists():
            self.readings.replace(daily.daily_readings(spark.createDataFrame([], MESSAGE_SCHEMA)))

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch's readings, and merge the table if it has many parts."""
        self.readings.append(daily.daily_readings(batch))
        self.readings.merge(self.most_parts, daily.latest_readings)

    def run(self, messages: DataFrame) -> DataFrame:
        """Take in ``messages`` to the end of input; returns the archive, published anew."""
        query = (messages.writeStream.foreachBatch(self.handle_batch).option("checkpointLocation", self.checkpoint_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.archive.replace(daily.daily_archive(self.readings.read()))
