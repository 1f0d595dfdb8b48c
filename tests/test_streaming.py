"""The streaming rollup on a folder of message files: equal to the batch rollup, also after
a failure between the two partial writes and a restart on the same checkpoint."""

import json
import os

import pytest

from rainledger.operators import observations, rollups
from rainledger.sources.messages import MESSAGE_SCHEMA, read_message_stream
from rainledger.sources.stations import distinct_stations, parse_station_lines
from rainledger.streaming.rollup_stream import RollupStream, stream_rollups

STATIONS = ["CA000000001  48.8667 -123.2833    4.0", "TZ000000001  -6.8670   39.2000 -250.7"]


def _messages(spark, start, n):
    # Made-up observations: every seventh is a flagged reading, every fifth another station.
    rows = []
    for i in range(start, start + n):
        sid = "CA000000001" if i % 5 else "TZ000000009"
        payload = {"StationId": sid, "Date": 19900101 + (i % 3) * 10000, "Variable": "PRCP", "Value": i}
        if i % 7 == 0:
            payload["Q_Flag"] = "X"
        rows.append((None, json.dumps(payload).encode(), sid[:2], 0, i, None, 0))
    rows.append((None, b"not json", "CA", 1, start, None, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.fixture()
def landed(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    for k in range(3):
        _messages(spark, 100 * k, 40).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _stream(spark, folder):
    return read_message_stream(spark, source="parquet", path=folder, options={"maxFilesPerTrigger": "1"})


def _stations(spark):
    return distinct_stations(parse_station_lines(spark.createDataFrame([(s,) for s in STATIONS], "line string")))


def _batch(spark, folder):
    kept = observations.kept_precipitation(spark.read.parquet(folder).where("topic in ('CA', 'TZ')"))
    return (sorted(map(tuple, rollups.station_year_rollup(kept, _stations(spark)).collect()), key=repr),
            sorted(map(tuple, rollups.country_year_rollup(kept).collect()), key=repr))


def test_stream_equals_batch(spark, landed, scratch_dir):
    station, country = stream_rollups(_stream(spark, landed), _stations(spark),
                                      os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "ck"))
    assert (sorted(map(tuple, station.collect()), key=repr),
            sorted(map(tuple, country.collect()), key=repr)) == _batch(spark, landed)


class _FailsOnce(RollupStream):
    def write_partials(self, sums, run_id, batch_id):
        self.write_station_partials(sums, run_id, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up failure between the two writes")
        self.write_country_partials(sums, run_id, batch_id)


def test_restart_after_a_cut_batch_counts_every_message_once(spark, landed, scratch_dir):
    target, ck = os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "ck")
    with pytest.raises(Exception):
        _FailsOnce(_stations(spark), target, ck).run_until_done(_stream(spark, landed))
    job = RollupStream(_stations(spark), target, ck)
    run_id = job.run_until_done(_stream(spark, landed))
    station, country = job.finalize(spark, run_id)
    assert (sorted(map(tuple, station.collect()), key=repr),
            sorted(map(tuple, country.collect()), key=repr)) == _batch(spark, landed)


def test_new_checkpoint_never_merges_a_stale_run(spark, landed, scratch_dir):
    target = os.path.join(scratch_dir, "target")
    first = RollupStream(_stations(spark), target, os.path.join(scratch_dir, "ck1"))
    run1 = first.run_until_done(_stream(spark, landed))
    second = RollupStream(_stations(spark), target, os.path.join(scratch_dir, "ck2"))
    run2 = second.run_until_done(_stream(spark, landed))
    assert run1 != run2
    station, country = second.finalize(spark, run2)
    assert sorted(map(tuple, country.collect()), key=repr) == _batch(spark, landed)[1]


def test_processing_time_trigger_stops_at_the_batch_limit(spark, landed, scratch_dir):
    job = RollupStream(_stations(spark), os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "ck"),
                       max_batches=2)
    run_id = job.run_until_limit(_stream(spark, landed), processing_time="200 milliseconds", timeout_s=120)
    partials = job.batch_partials(spark, run_id)
    assert {r.batch_id for r in partials.select("batch_id").distinct().collect()} == {0, 1}
    _, country = job.finalize(spark, run_id)
    first_two = sum(r.value_count for r in partials.where("level = 'country_year'").collect())
    assert sum(r.total_count for r in country.collect()) == first_two


def test_batches_write_few_files(spark, scratch_dir):
    # Made-up observations of 200 stations, more than there are files to write.
    rows = [(None, json.dumps({"StationId": f"CA{i}", "Date": 19900101, "Variable": "PRCP", "Value": i}).encode(), "CA", 0, i, None, 0)
            for i in range(200)]
    stations = distinct_stations(parse_station_lines(spark.createDataFrame([(s,) for s in STATIONS], "line string")))
    job = RollupStream(stations, os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "checkpoint"))
    job.resolve_run_id(spark)
    written, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    job.write_partials = lambda sums, run_id, batch_id: written.extend([sums.count(), sums.rdd.getNumPartitions()])
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        job.handle_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert written[0] == 200 and written[1] <= 8


def test_an_escaped_variable_name_counts(spark):
    # Made-up payloads; in the first, the P is written as an escape.
    payloads = [b'{"StationId":"CA1","Date":19900101,"Variable":"\\u0050RCP","Value":3}',
                b'{"StationId":"CA1","Date":19900101,"Variable":"TMIN","Value":4}']
    rows = [(None, payload, "CA", 0, i, None, 0) for i, payload in enumerate(payloads)]
    kept = observations.kept_precipitation(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert [(row.station_id, row.year, row.value) for row in kept] == [("CA1", 1990, 3)]
