"""Restart-safe streaming rollups of observation messages.

Each micro-batch is decoded and filtered, aggregated to station-year partials (joined to
the stations) and country-year partials, and both are written under the batch's id.
Partials hold sums and counts, so finals are a merge of any set of batches.

Restart safety:

* The stream keeps a checkpoint, so a restart resumes after the last committed batch
  instead of the earliest offset.
* ``foreachBatch`` is at-least-once: a batch cut short is replayed with the same id. Each
  write overwrites its own ``batch_id=N`` folder, so a replay replaces what the cut run
  left, and a batch counts only once its ``committed/batch_id=N`` marker exists, which is
  written after both partial tables.
* Partials live below a folder named after a run id stored in the checkpoint folder. A
  restart on the same checkpoint reuses it; a new checkpoint gets a new one, so partials
  of a stale run are never merged into its finals.
"""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainledger.operators import observations, rollups
from rainledger.session import cut_lineage
from rainledger.sources.named_tables import NamedTable
from rainledger.sources.tables import listed, path_exists

DEFAULT_TRIGGER = "1 second"

STATION_PARTIALS = "station_year"
COUNTRY_PARTIALS = "country_year"
COMMITTED = "committed"
STATION_PARTIAL_SCHEMA = ("station_id string, country string, year int, value_sum bigint, value_count bigint, "
                          "latitude double, longitude double, elevation double")
COUNTRY_PARTIAL_SCHEMA = "country string, year int, value_sum bigint, value_count bigint"


class BatchLimitReached(RuntimeError):
    """Ends a stream at its batch limit, so that the batch beyond it is not committed."""


class RollupStream:
    """Streaming station-year and country-year rollups with restart-safe partials.

    ``stations`` is the distinct station table; ``target_dir`` receives partials and finals;
    ``checkpoint_dir`` is the stream's checkpoint. The stream runs to the end of its input, or
    with ``max_batches`` stops after so many batches; a later run continues from there.
    """

    def __init__(self, stations: DataFrame, target_dir: str, checkpoint_dir: str,
                 max_batches: int | None = None):
        self.stations = stations
        self.target_dir = target_dir.rstrip("/")
        self.checkpoint_dir = checkpoint_dir
        self.max_batches = max_batches
        self.query: StreamingQuery | None = None
        self.run_id: str | None = None
        self.batches_done = 0
        self.limit_reached = threading.Event()

    # Locations ---------------------------------------------------------------------------
    def run_dir(self, run_id: str) -> str:
        return os.path.join(self.target_dir, "partials", f"run-{run_id}")

    def partial_path(self, run_id: str, table: str, batch_id: int) -> str:
        return os.path.join(self.run_dir(run_id), table, f"batch_id={batch_id}")

    def resolve_run_id(self, spark: SparkSession) -> str:
        """The run id kept in the checkpoint folder, created on the first start."""
        path = os.path.join(self.checkpoint_dir, "rainledger_run")
        found = spark.read.parquet(path).first() if path_exists(spark, path) else None
        if found is None:
            spark.createDataFrame([(uuid.uuid4().hex,)], "run_id string").coalesce(1).write.mode("overwrite").parquet(path)
            found = spark.read.parquet(path).first()
        self.run_id = found.run_id
        return self.run_id

    # Batches -------------------------------------------------------------------------------
    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Roll up one micro-batch and record it as committed."""
        if self.max_batches is not None and batch_id >= self.max_batches:
            self.limit_reached.set()
            raise BatchLimitReached(f"stopped before batch {batch_id}")
        run_id = self.run_id
        # Only the batch's per-station sums are kept, in few files: both partial tables merge from them.
        sums = cut_lineage(rollups.station_year_sums(observations.kept_precipitation(batch)))
        self.write_partials(sums, run_id, batch_id)
        marker = batch.sparkSession.createDataFrame([(True,)], "done boolean")
        marker.coalesce(1).write.mode("overwrite").parquet(self.partial_path(run_id, COMMITTED, batch_id))
        self.batches_done += 1
        if self.max_batches is not None and batch_id + 1 >= self.max_batches:
            self.limit_reached.set()

    def write_partials(self, sums: DataFrame, run_id: str, batch_id: int) -> None:
        """Write the batch's station-year and country-year partials from its per-station
        sums (``rollups.station_year_sums``), replacing a replay's."""
        self.write_station_partials(sums, run_id, batch_id)
        self.write_country_partials(sums, run_id, batch_id)

    def write_station_partials(self, sums: DataFrame, run_id: str, batch_id: int) -> None:
        station = rollups.station_year_partials_from_sums(sums, self.stations)
        station.write.mode("overwrite").parquet(self.partial_path(run_id, STATION_PARTIALS, batch_id))

    def write_country_partials(self, sums: DataFrame, run_id: str, batch_id: int) -> None:
        country = rollups.country_year_partials_from_sums(sums)
        country.write.mode("overwrite").parquet(self.partial_path(run_id, COUNTRY_PARTIALS, batch_id))

    # Running -------------------------------------------------------------------------------
    def start(self, messages: DataFrame, available_now: bool = True,
              processing_time: str = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start the stream on ``messages`` (a streaming DataFrame of broker rows).

        ``available_now`` processes what is available and stops (end of input); otherwise
        a processing-time trigger runs until stopped.
        """
        self.resolve_run_id(messages.sparkSession)
        writer = (messages.writeStream.foreachBatch(self.handle_batch)
                  .option("checkpointLocation", self.checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        self.query = writer.start()
        return self.query

    def run_until_done(self, messages: DataFrame, timeout_s: float | None = None) -> str:
        """Run to end of input, or stop from this thread once ``max_batches`` are done.

        Returns the run id whose partials the run wrote.
        """
        query = self.start(messages, available_now=True)
        while query.isActive:
            if self.limit_reached.wait(0.2):
                query.stop()
                break
        try:
            query.awaitTermination(timeout_s)
        except StreamingQueryException:
            if not self._ended_at_limit(query):
                raise
        if query.exception() is not None and not self._ended_at_limit(query):
            raise query.exception()
        return self.run_id

    def _ended_at_limit(self, query: StreamingQuery) -> bool:
        return self.limit_reached.is_set() and BatchLimitReached.__name__ in str(query.exception())

    def run_until_limit(self, messages: DataFrame, processing_time: str = DEFAULT_TRIGGER,
                        timeout_s: float | None = None) -> str:
        """Run on a processing-time trigger until ``max_batches`` batches are rolled up (or
        ``timeout_s`` passes), then stop from this thread. Returns the run id."""
        query = self.start(messages, available_now=False, processing_time=processing_time)
        finished = self.limit_reached.wait(timeout_s)
        query.stop()
        if query.exception() is not None and not self._ended_at_limit(query):
            raise query.exception()
        if not finished:
            raise TimeoutError(f"fewer than {self.max_batches} batches within {timeout_s} s")
        return self.run_id

    # Finals --------------------------------------------------------------------------------
    def committed_partials(self, spark: SparkSession, run_id: str, table: str) -> DataFrame | None:
        """Partials of committed batches; None if no batch committed.

        Raises if the stream's checkpoint counts a batch as done whose marker is missing.
        """
        base = self.run_dir(run_id)
        marked = set(listed(spark, os.path.join(base, COMMITTED)))
        done = {int(name) for name in listed(spark, os.path.join(self.checkpoint_dir, "commits")) if name.isdigit()}
        if missing := sorted(batch for batch in done if f"batch_id={batch}" not in marked):
            raise FileNotFoundError(f"partials of committed batches are missing below {base}: {missing[:10]}")
        if not marked:
            return None
        ids = spark.read.parquet(os.path.join(base, COMMITTED)).select("batch_id").distinct()
        parts = spark.read.parquet(os.path.join(base, table))
        return parts.join(F.broadcast(ids), "batch_id", "left_semi")

    def finalize(self, spark: SparkSession, run_id: str) -> tuple[DataFrame, DataFrame]:
        """Merge committed partials and publish both finals, replacing older ones."""
        station_parts = self.committed_partials(spark, run_id, STATION_PARTIALS)
        country_parts = self.committed_partials(spark, run_id, COUNTRY_PARTIALS)
        if station_parts is None:
            station_parts = spark.createDataFrame([], STATION_PARTIAL_SCHEMA)
            country_parts = spark.createDataFrame([], COUNTRY_PARTIAL_SCHEMA)
        station = rollups.station_year_final(station_parts)
        country = rollups.country_year_final(country_parts)
        finals = os.path.join(self.target_dir, "finals")
        return (NamedTable(spark, finals, "station_year_final").replace(station),
                NamedTable(spark, finals, "country_year_final").replace(country))

    # Inspection ----------------------------------------------------------------------------
    def batch_partials(self, spark: SparkSession, run_id: str) -> DataFrame:
        """Both partial tables of committed batches in one frame, tagged by ``level``."""
        station = self.committed_partials(spark, run_id, STATION_PARTIALS)
        country = self.committed_partials(spark, run_id, COUNTRY_PARTIALS)
        if station is None:
            station = spark.createDataFrame([], STATION_PARTIAL_SCHEMA).withColumn("batch_id", F.lit(None).cast("int"))
            country = spark.createDataFrame([], COUNTRY_PARTIAL_SCHEMA).withColumn("batch_id", F.lit(None).cast("int"))
        station = station.select(F.lit(STATION_PARTIALS).alias("level"), F.col("batch_id").cast("int"),
                                 "country", "station_id", "year", "latitude", "longitude", "elevation",
                                 "value_sum", "value_count")
        country = country.select(F.lit(COUNTRY_PARTIALS).alias("level"), F.col("batch_id").cast("int"),
                                 "country", F.lit(None).cast("string").alias("station_id"), "year",
                                 *[F.lit(None).cast("double").alias(c) for c in ("latitude", "longitude", "elevation")],
                                 "value_sum", "value_count")
        return station.unionByName(country)


def stream_rollups(messages: DataFrame, stations: DataFrame, target_dir: str, checkpoint_dir: str,
                   max_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the streaming rollup to end of input (or ``max_batches``) and publish both finals.

    ``messages`` is a streaming DataFrame of broker rows (Kafka or a file source). Returns
    the published station-year and country-year tables.
    """
    job = RollupStream(stations, target_dir, checkpoint_dir, max_batches)
    run_id = job.run_until_done(messages)
    return job.finalize(messages.sparkSession, run_id)
