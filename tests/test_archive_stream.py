"""The streamed daily archive: equal to all messages read at once, also after a batch is redone."""

import datetime
import json
import os
import random

import pytest

from rainledger.operators import daily
from rainledger.sources.messages import MESSAGE_SCHEMA, read_message_stream
from rainledger.streaming.archive_stream import ArchiveStream


class _FailsOnce(ArchiveStream):
    def handle_batch(self, batch, batch_id):
        super().handle_batch(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up failure after the batch was stored")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_late_corrections_and_a_redone_batch(spark, scratch_dir):
    # Made-up readings: few dates, so that most are corrected, with broker times in no order.
    rng, landing, latest = random.Random(3), os.path.join(scratch_dir, "landing"), {}
    for part in range(4):
        rows = []
        for offset in range(100 * part, 100 * part + 60):
            reading = {"StationId": rng.choice(["CA1", "CA2"]), "Date": 20000228 + rng.randrange(3),
                       "Variable": rng.choice(["PRCP", "TMIN", "WIND"]), "Value": rng.choice([-9999, 1, 2, 3, 4, 5])}
            at = datetime.datetime(2021, 1, rng.randint(1, 5))
            rows.append((None, json.dumps(reading).encode(), "CA", 0, offset, at, 0))
            if reading["Date"] != 20000230 and reading["Variable"] != "WIND" and reading["Value"] != -9999:
                key = reading["StationId"], reading["Date"], reading["Variable"]
                latest[key] = max(latest.get(key, (at, -1, 0)), (at, offset, reading["Value"]))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def stream():
        return read_message_stream(spark, source="parquet", path=landing, options={"maxFilesPerTrigger": "1"})

    store, checkpoint = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "checkpoint")
    with pytest.raises(Exception, match="made-up failure"):
        _FailsOnce(spark, store, checkpoint).run(stream())
    job = ArchiveStream(spark, store, checkpoint, most_parts=2)
    archive = job.run(stream())
    assert job.readings.parts() <= 2
    assert _rows(archive) == _rows(daily.daily_archive(daily.daily_readings(spark.read.parquet(landing))))
    got = {(r.station_id, int(r.date.strftime("%Y%m%d")), name): r[column] for r in archive.collect()
           for name, column in daily.DAILY_VARIABLES.items() if r[column] is not None}
    assert got == {key: value for key, (_, _, value) in latest.items()}


def test_merging_leaves_large_old_parts_alone(spark, scratch_dir):
    def batch(offset):  # made-up readings of one station, a day each
        value = json.dumps({"StationId": "CA1", "Date": 20000101 + offset, "Variable": "PRCP", "Value": offset}).encode()
        return spark.createDataFrame([(None, value, "CA", 0, offset, datetime.datetime(2021, 1, 1), 0)], MESSAGE_SCHEMA)

    job, oldest = ArchiveStream(spark, scratch_dir, "", most_parts=3), []
    for offset in range(6):
        job.handle_batch(batch(offset), offset)
        files = job.readings.read().inputFiles()
        assert job.readings.parts() <= 3
        oldest.append(files)
    assert set(oldest[2]) <= set(oldest[5])
    assert sorted(row.value for row in job.readings.read().collect()) == list(range(6))
