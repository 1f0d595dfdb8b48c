"""Weather decoding, rollups and analyses: a hand-built case and whole-table comparisons
with the plain-Python versions in ``brute``."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from rainledger.operators import analysis, observations, rollups
from rainledger.plans import weather as W
from rainledger.sources.stations import distinct_stations, parse_station_lines

# Made-up stations and readings for the worked case.
STATION_TEXT = [
    "CA000000001  48.8667 -123.2833    4.0",
    "CA000000002  50.1000  -97.2500  399.9",
    "TZ000000001  -6.8670   39.2000 -250.7",
    "TZ000000002  -3.3500   37.3330 -199.9",
]

# (batch, station, date, variable, value, q_flag); None means the key is JSON null.
READINGS = [
    (0, "CA000000001", 20000101, "PRCP", 10, None),
    (0, "CA000000001", 20000102, "PRCP", 20, None),
    (0, "CA000000002", 20000101, "PRCP", 50, None),
    (0, "TZ000000001", 20000101, "PRCP", 8, None),
    (1, "CA000000001", 20000103, "PRCP", 60, None),
    (1, "CA000000001", 20000104, "PRCP", None, None),
    (1, "CA000000001", 20000105, "PRCP", 999, "X"),
    (1, "CA000000001", 20000106, "PRCP", 999, ""),
    (1, "CA000000001", 20000107, "TMAX", 999, None),
    (1, "CA000000009", 20000101, "PRCP", 100, None),
    (1, "TZ000000002", 20010101, "PRCP", 4, None),
    (1, "TZ000000001", 20010230, "PRCP", 7, None),
]


def message_rows():
    rows = []
    for i, (batch, sid, date, var, value, flag) in enumerate(READINGS):
        payload = json.dumps({"StationId": sid, "Date": date, "Variable": var, "Value": value, "Q_Flag": flag})
        rows.append((payload.encode(), sid[:2], 0, i, batch))
    rows.append((b"{oops", "CA", 0, 100, 1))
    rows.append((None, "TZ", 0, 101, 1))
    rows.append((b'{"StationId":"CA000000001","Date":20000101,"Variable":"PRCP","Value":5}', "US", 0, 102, 1))
    return rows


@pytest.fixture(scope="module")
def case(spark):
    messages = spark.createDataFrame(message_rows(), "value binary, topic string, partition int, offset bigint, batch int")
    lines = spark.createDataFrame([(t,) for t in STATION_TEXT], "line string")
    return messages, lines


def _stations(lines):
    return distinct_stations(parse_station_lines(lines))


def test_station_layout_truncates_longitude(case):
    _, lines = case
    rows = parse_station_lines(lines).orderBy("station_id").collect()
    assert rows[0].longitude == -123.283
    assert rows[0].elevation == 4.0


def test_worked_case_rollups(case):
    messages, lines = case
    kept = observations.kept_precipitation(messages.where(F.col("topic").isin("CA", "TZ")))
    sy = {(r.station_id, r.year): (r.total_sum, r.total_count, r.avg_value)
          for r in rollups.station_year_rollup(kept, _stations(lines)).collect()}
    assert sy == {("CA000000001", 2000): (90, 3, 30.0), ("CA000000002", 2000): (50, 1, 50.0),
                  ("TZ000000001", None): (7, 1, 7.0), ("TZ000000001", 2000): (8, 1, 8.0),
                  ("TZ000000002", 2001): (4, 1, 4.0)}
    cy = {(r.country, r.year): (r.total_sum, r.total_count, r.avg_value)
          for r in rollups.country_year_rollup(kept).collect()}
    assert cy == {("CA", 2000): (240, 5, 48.0), ("TZ", None): (7, 1, 7.0), ("TZ", 2000): (8, 1, 8.0),
                  ("TZ", 2001): (4, 1, 4.0)}


def test_partials_merge_to_the_same_finals_for_any_batch_split(case):
    messages, lines = case
    stations = _stations(lines)
    subscribed = messages.where(F.col("topic").isin("CA", "TZ"))
    whole = {tuple(r) for r in rollups.station_year_rollup(observations.kept_precipitation(subscribed), stations).collect()}
    parts = None
    for b in (0, 1):
        kept = observations.kept_precipitation(subscribed.where(F.col("batch") == b))
        p = rollups.station_year_partials(kept, stations)
        parts = p if parts is None else parts.unionByName(p)
    merged = {tuple(r) for r in rollups.station_year_final(parts).collect()}
    assert merged == whole
    cparts = None
    for b in (0, 1):
        p = rollups.country_year_partials(observations.kept_precipitation(subscribed.where(F.col("batch") == b)))
        cparts = p if cparts is None else cparts.unionByName(p)
    assert ({tuple(r) for r in rollups.country_year_final(cparts).collect()}
            == {tuple(r) for r in rollups.country_year_rollup(observations.kept_precipitation(subscribed)).collect()})


def test_worked_case_analyses(case):
    messages, lines = case
    kept = observations.kept_precipitation(messages.where(F.col("topic").isin("CA", "TZ")))
    sy = rollups.station_year_rollup(kept, _stations(lines))
    profile = [(r.elevation, r.avg_precipitation) for r in analysis.elevation_profile(sy).collect()]
    assert profile == [("-200-0", 7.5), ("0-200", 17.0), ("200-400", 50.0)]
    trend = [(r.year, r.avg_precipitation) for r in analysis.yearly_trend(rollups.country_year_rollup(kept)).collect()]
    assert trend == [(None, 7.0), (2000, 28.0), (2001, 4.0)]


def test_undecodable_and_unmatched(case):
    messages, lines = case
    q = analysis.unmatched_station_observations(
        observations.kept_precipitation(messages.where(F.col("topic").isin("CA", "TZ"))), parse_station_lines(lines))
    assert [tuple(r) for r in q.collect()] == [("CA000000009", "CA", 1, 1, 100)]
    bad = observations.undecodable_messages(messages.where(F.col("topic").isin("CA", "TZ")))
    assert sorted((r.offset, r.tombstone, r.payload) for r in bad.collect()) == [(100, False, "{oops"), (101, True, None)]


def _load(base, name):
    return pd.read_parquet(os.path.join(base, name + ".parquet"))


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_decode_matches_plain_python(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {(r.topic, r.partition, r.offset): r.asDict() for r in W.decode_observation_messages(spark, base).collect()}
    raw = _load(base, "weather_messages")
    raw = raw[raw.topic.isin(["CA", "TZ"])]
    assert len(got) == raw[["topic", "partition", "offset"]].drop_duplicates().shape[0]
    mismatches = 0
    for row in raw.itertuples(index=False):
        expected = brute.decode(row.value)
        actual = got[(row.topic, row.partition, row.offset)]
        if any(actual[k] != v for k, v in expected.items()):
            mismatches += 1
    assert mismatches == 0


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_station_year_rollup_matches_plain_python(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    raw = _load(base, "weather_messages")
    rows = brute.kept_rows(zip(raw.topic, raw.value))
    expected = brute.station_year(rows, list(_load(base, "station_lines").line))
    got = W.station_year_table(spark, base).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.country, r.station_id, r.year, r.latitude, r.longitude, r.elevation)]
        assert (r.total_sum, r.total_count) == e[:2]
        assert brute.close(r.avg_value, e[2])


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_country_year_and_trend_match_plain_python(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    raw = _load(base, "weather_messages")
    expected = brute.rollup(brute.kept_rows(zip(raw.topic, raw.value)), lambda r: (r[0], r[2]))
    got = {(r.country, r.year): (r.total_sum, r.total_count, r.avg_value) for r in W.country_year_table(spark, base).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:2] == v[:2] and brute.close(got[k][2], v[2])
    trend = W.yearly_precipitation_trend(spark, base).collect()
    years = [r.year for r in trend]
    assert years == sorted(years, key=lambda y: (y is not None, y))
    for r in trend:
        means = [v[2] for (c, y), v in expected.items() if y == r.year and v[2] is not None]
        assert brute.close(r.avg_precipitation, sum(means) / len(means) if means else None)


def test_series_is_sorted_and_filtered(spark, sf001):
    rows = W.country_precipitation_series(spark, sf001).collect()
    keys = [(r.country, r.year) for r in rows]
    assert keys == sorted(keys)
    assert all(c in ("CA", "TZ") and y >= 1990 for c, y in keys)


def test_quality_summary_adds_up(spark, odd):
    for r in W.message_quality_summary(spark, odd).collect():
        assert r.messages == r.undecodable + r.other_variable + r.flagged + r.kept
        assert r.unknown_station <= r.kept


def test_profile_orders_bands(spark, odd):
    rows = W.elevation_precipitation_profile(spark, odd).collect()
    froms = [r.band_from for r in rows]
    assert froms == sorted(froms, key=lambda b: (b is not None, b))
    for r in rows:
        if r.band_from is not None:
            assert r.elevation == f"{r.band_from}-{r.band_from + 200}"


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_quarantine_matches_plain_python(spark, which):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    raw = _load(base, "weather_messages")
    raw = raw[raw.topic.isin(["CA", "TZ"])]
    expected = set()
    for row in raw.itertuples(index=False):
        if all(v is None for v in brute.decode(row.value).values()):
            payload = None if row.value is None else row.value.decode("utf-8", errors="replace")
            expected.add((row.topic, row.partition, row.offset, row.value is None, payload))
    got = {tuple(r) for r in W.quarantine_undecodable_messages(spark, base).collect()}
    assert got == expected and expected


def test_rollup_reconciliation_adds_up_to_the_country_rollup(spark, odd):
    country = {(r.country, r.year): (r.total_count, r.total_sum) for r in W.country_year_table(spark, odd).collect()}
    rec = W.rollup_reconciliation(spark, odd).collect()
    assert {(r.country, r.year) for r in rec} == set(country)
    for r in rec:
        assert (r.total_count, r.total_sum) == country[(r.country, r.year)]
        assert r.listed_count + r.unlisted_count == r.total_count


def test_one_decode_publishes_both_rollups(spark, odd, scratch_dir):
    station, country = W.publish_batch_rollups(spark, odd, scratch_dir)
    assert sorted(map(tuple, station.collect()), key=repr) == sorted(map(tuple, W.station_year_table(spark, odd).collect()), key=repr)
    assert sorted(map(tuple, country.collect()), key=repr) == sorted(map(tuple, W.country_year_table(spark, odd).collect()), key=repr)
