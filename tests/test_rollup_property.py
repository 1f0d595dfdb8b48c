"""Any split of the readings into batches merges to the same final rollups."""

from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rainledger.operators import rollups
from rainledger.sources.stations import distinct_stations, parse_station_lines

# Made-up stations; TZ000000002 is listed twice at different places, CA000000009 not at all.
STATIONS = ["CA000000001  48.8667 -123.2833    4.0", "TZ000000002  -6.8670   39.2000 -250.7",
            "TZ000000002  -6.9000   39.3000 -250.0"]
IDS = ["CA000000001", "TZ000000002", "CA000000009", None]

readings = st.lists(st.tuples(st.sampled_from(IDS), st.sampled_from([1999, 2000, None]),
                              st.one_of(st.none(), st.integers(min_value=-5, max_value=50)),
                              st.integers(min_value=0, max_value=3)),
                    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings)
def test_batches_merge_to_the_single_pass(spark, rows):
    data = [(sid[:2] if sid else None, sid, year, value, batch) for sid, year, value, batch in rows]
    obs = spark.createDataFrame(data, "country string, station_id string, year int, value int, batch int")
    stations = distinct_stations(parse_station_lines(spark.createDataFrame([(s,) for s in STATIONS], "line string")))
    batches = [obs.where(f"batch = {b}") for b in range(4)]
    station_parts = reduce(lambda a, b: a.unionByName(b), [rollups.station_year_partials(b, stations) for b in batches])
    country_parts = reduce(lambda a, b: a.unionByName(b), [rollups.country_year_partials(b) for b in batches])

    def rows_of(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows_of(rollups.station_year_final(station_parts)) == rows_of(rollups.station_year_rollup(obs, stations))
    assert rows_of(rollups.country_year_final(country_parts)) == rows_of(rollups.country_year_rollup(obs))
    sums = rollups.station_year_sums(obs)
    station, country = rollups.rollups_from_sums(sums, stations)
    assert rows_of(country) == rows_of(rollups.country_year_rollup(obs))
    assert rows_of(station) == rows_of(rollups.station_year_rollup(obs, stations))
