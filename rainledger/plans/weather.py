"""Batch weather jobs over a folder of tables: each takes ``(spark, base_dir)``.

``base_dir`` holds ``weather_messages.parquet`` (broker rows of the observation topics) and
``station_lines.parquet`` (the fixed-width station file, one line per row). Jobs that
publish a table write it below the session's output folder (see ``rainledger.session``)
and return the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators import analysis, anomalies, daily, neighbours, observations, rollups
from rainledger.session import cut_lineage, new_run_dir, table_store
from rainledger.sources.messages import read_messages
from rainledger.sources.named_tables import NamedTable
from rainledger.sources.stations import distinct_stations, parse_station_lines as parse_lines
from rainledger.sources.tables import publish, read_jdbc, read_table, write_jdbc


def load_station_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station line parsed, blank and repeated lines included."""
    return parse_lines(read_table(spark, base_dir, "station_lines"))


def load_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct parsed stations."""
    return distinct_stations(load_station_rows(spark, base_dir))


def kept_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unflagged precipitation readings of the subscribed topics, with year and country."""
    return observations.kept_precipitation(read_messages(spark, base_dir))


def station_year_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final station-year rollup, computed from all messages at once (not published)."""
    return rollups.station_year_rollup(kept_readings(spark, base_dir), load_stations(spark, base_dir))


def country_year_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final country-year rollup, computed from all messages at once (not published)."""
    return rollups.country_year_rollup(kept_readings(spark, base_dir))


def publish_batch_rollups(spark: SparkSession, base_dir: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish ``station_year_final`` and ``country_year_final`` from one decode of all
    messages: the per-station sums are computed once and both tables merge from them."""
    store = store or table_store(spark, base_dir)
    sums = cut_lineage(rollups.station_year_sums(kept_readings(spark, base_dir)))
    station, country = rollups.rollups_from_sums(sums, load_stations(spark, base_dir))
    return (NamedTable(spark, store, "station_year_final").replace(station),
            NamedTable(spark, store, "country_year_final").replace(country))


def decode_observation_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of the subscribed topics decoded into the eight observation fields."""
    return observations.decode_observations(read_messages(spark, base_dir))


def filter_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages whose variable is exactly the precipitation code."""
    return observations.filter_variable(decode_observation_messages(spark, base_dir))


def filter_unflagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages without a quality flag (an empty flag counts as a flag)."""
    return observations.filter_quality(decode_observation_messages(spark, base_dir))


def derive_year_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages with the observation year and the country code."""
    obs = observations.derive_keys(decode_observation_messages(spark, base_dir))
    return obs.select("topic", "partition", "offset", "station_id", "date", "year", "country")


def parse_station_lines(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Parse the station file and write it as a table; returns the written rows."""
    target = target or os.path.join(new_run_dir(spark, "stations"), "stations")
    return publish(load_station_rows(spark, base_dir), target)


def batch_station_year_rollup(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Publish ``station_year_final`` from all messages at once, replacing the old table."""
    table = NamedTable(spark, store or table_store(spark, base_dir), "station_year_final")
    return table.replace(station_year_table(spark, base_dir))


def batch_country_year_rollup(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Publish ``country_year_final`` from all messages at once, replacing the old table."""
    table = NamedTable(spark, store or table_store(spark, base_dir), "country_year_final")
    return table.replace(country_year_table(spark, base_dir))


def elevation_precipitation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean station-year precipitation per 200 m elevation band, from raw messages."""
    return analysis.elevation_profile(station_year_table(spark, base_dir))


def yearly_precipitation_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean over countries of the country-year mean precipitation, per year."""
    return analysis.yearly_trend(country_year_table(spark, base_dir))


def country_precipitation_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-year series of the subscribed countries since 1990."""
    return analysis.country_series(country_year_table(spark, base_dir))


def select_country(spark: SparkSession, base_dir: str, country: str = "CA", since: int = analysis.SERIES_SINCE) -> DataFrame:
    """One country's annual series since a year, in year order and without the country column."""
    series = analysis.select_country(country_year_table(spark, base_dir), country)
    return analysis.filter_since(series, since).orderBy("year")


def neighbour_station_check(spark: SparkSession, base_dir: str, kilometres: float = neighbours.NEIGHBOUR_KM) -> DataFrame:
    """Each station-year's mean precipitation beside that of stations nearby, to find faulty stations."""
    return neighbours.compare_with_neighbours(cut_lineage(station_year_table(spark, base_dir)), kilometres)


def late_observation_report(spark: SparkSession, base_dir: str, days: int = 1) -> DataFrame:
    """Per batch of broker time, kept readings that an earlier final of their country and year missed."""
    kept = observations.kept_precipitation(read_messages(spark, base_dir), keep=("timestamp",))
    return analysis.late_observations(kept, days)


def monthly_rollup_revisions(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Publish ``country_year_final`` after every month of messages, and report what each publication changed.

    A month with kept readings replaces the table by the rollup of all messages up to its end; the last
    one stays. Readings are summed per month once, and only those sums are merged for each publication.
    """
    kept = observations.kept_precipitation(read_messages(spark, base_dir), keep=("timestamp",))
    months = cut_lineage(analysis.monthly_partials(kept))
    table = NamedTable(spark, store or table_store(spark, base_dir), "country_year_final")
    for row in months.select("month").distinct().orderBy("month").collect():
        table.replace(rollups.country_year_final(months.where(F.col("month") <= row.month)))
    return analysis.rollup_revisions(months)


def precipitation_anomaly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly precipitation anomaly from each station's own normal, averaged over map boxes."""
    return anomalies.yearly_anomalies(station_year_table(spark, base_dir))


def daily_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily weather per station, from all messages at once."""
    return daily.daily_archive(daily.daily_readings(read_messages(spark, base_dir)))


def precipitation_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly precipitation extremes per station, to judge drought and flood risk."""
    return daily.precipitation_extremes(daily_archive(spark, base_dir))


def unmatched_station_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept readings per station id that the station file does not list."""
    return analysis.unmatched_station_observations(kept_readings(spark, base_dir),
                                                   load_station_rows(spark, base_dir))


def message_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic (all topics), how many messages fall out of the rollups and why."""
    messages = read_messages(spark, base_dir, topics=None)
    return analysis.message_quality_summary(messages, load_station_rows(spark, base_dir))


def quarantine_undecodable_messages(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write messages of the subscribed topics that decode to nothing to a quarantine table."""
    target = target or os.path.join(new_run_dir(spark, "quarantine"), "undecodable_messages")
    return publish(observations.undecodable_messages(read_messages(spark, base_dir)), target)


def station_relocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station ids the station file lists at more than one location."""
    return analysis.station_relocations(load_station_rows(spark, base_dir))


def deduplicated_station_year_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station-year rollup with each payload counted once per topic, however often the
    broker delivered it (the plain rollup counts every copy)."""
    readings = observations.distinct_precipitation(read_messages(spark, base_dir))
    return rollups.station_year_rollup(readings, load_stations(spark, base_dir))


def rollup_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-year readings split into those of listed and of unlisted stations."""
    return analysis.rollup_reconciliation(kept_readings(spark, base_dir), load_station_rows(spark, base_dir))


def station_year_observation_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station id and year: readings, distinct observation dates and repeated readings."""
    obs = observations.decode_observations(read_messages(spark, base_dir), keep=())
    kept = observations.derive_keys(observations.filter_quality(observations.filter_variable(obs)))
    return analysis.observation_days(kept.select("country", "station_id", "year", "date", "value"))


def resent_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subscribed topic, payloads delivered more than once and their extra copies."""
    return analysis.resent_messages(read_messages(spark, base_dir))


def publish_rollups_jdbc(spark: SparkSession, base_dir: str, url: str, properties: dict | None = None,
                         station_table: str = "station_year_final",
                         country_table: str = "country_year_final") -> tuple[DataFrame, DataFrame]:
    """Write both finals to a relational database over JDBC, replacing earlier tables, and
    return them read back for the analyses.

    Connection options (driver, user, password, batch size) come from ``properties``. Reads
    back split on ``year`` when ``properties`` names bounds, so the scan runs in parallel.
    """
    options = dict(properties or {})
    bounds = {k: options.pop(k) for k in ("lowerBound", "upperBound", "numPartitions") if k in options}
    sums = cut_lineage(rollups.station_year_sums(kept_readings(spark, base_dir)))
    station, country = rollups.rollups_from_sums(sums, load_stations(spark, base_dir))
    write_jdbc(station, url, station_table, "overwrite", options)
    write_jdbc(country, url, country_table, "overwrite", options)
    split = {}
    if len(bounds) == 3:
        split = {"partition_column": "year", "lower_bound": int(bounds["lowerBound"]),
                 "upper_bound": int(bounds["upperBound"]), "num_partitions": int(bounds["numPartitions"])}
    return (read_jdbc(spark, url, station_table, options, **split),
            read_jdbc(spark, url, country_table, options, **split))


# SQL statements of what the queries above return, for DuckDB over the same tables
# registered as views under their names. Tests compare each query with its statement.

_DECODED_SQL = """
SELECT topic, "partition", "offset", j,
       CASE WHEN json_type(j, '$.StationId') = 'VARCHAR' THEN j ->> '$.StationId'
            WHEN json_type(j, '$.StationId') NOT IN ('NULL') THEN CAST(j -> '$.StationId' AS VARCHAR) END AS station_id,
       CASE WHEN json_type(j, '$.Date') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(j ->> '$.Date' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(j ->> '$.Date' AS INTEGER) END AS date,
       CASE WHEN json_type(j, '$.Variable') = 'VARCHAR' THEN j ->> '$.Variable'
            WHEN json_type(j, '$.Variable') NOT IN ('NULL') THEN CAST(j -> '$.Variable' AS VARCHAR) END AS variable,
       CASE WHEN json_type(j, '$.Value') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(j ->> '$.Value' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(j ->> '$.Value' AS INTEGER) END AS value,
       CASE WHEN json_type(j, '$.M_Flag') = 'VARCHAR' THEN j ->> '$.M_Flag'
            WHEN json_type(j, '$.M_Flag') NOT IN ('NULL') THEN CAST(j -> '$.M_Flag' AS VARCHAR) END AS m_flag,
       CASE WHEN json_type(j, '$.Q_Flag') = 'VARCHAR' THEN j ->> '$.Q_Flag'
            WHEN json_type(j, '$.Q_Flag') NOT IN ('NULL') THEN CAST(j -> '$.Q_Flag' AS VARCHAR) END AS q_flag,
       CASE WHEN json_type(j, '$.S_Flag') = 'VARCHAR' THEN j ->> '$.S_Flag'
            WHEN json_type(j, '$.S_Flag') NOT IN ('NULL') THEN CAST(j -> '$.S_Flag' AS VARCHAR) END AS s_flag,
       CASE WHEN json_type(j, '$.ObsTime') = 'VARCHAR' THEN j ->> '$.ObsTime'
            WHEN json_type(j, '$.ObsTime') NOT IN ('NULL') THEN CAST(j -> '$.ObsTime' AS VARCHAR) END AS obs_time
FROM (
  SELECT topic, "partition", "offset",
         CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM (SELECT topic, "partition", "offset", TRY(decode(value)) AS txt FROM {source})
)
"""

_DECODED_SUBSCRIBED = _DECODED_SQL.format(source="weather_messages WHERE topic IN ('CA', 'TZ')")
_DECODED_ALL_TOPICS = _DECODED_SQL.format(source="weather_messages")
# One message per distinct payload of a topic; broker coordinates are not needed after it.
_DECODED_DISTINCT_PAYLOADS = _DECODED_SQL.format(
    source="""(SELECT DISTINCT topic, 0 AS "partition", CAST(0 AS BIGINT) AS "offset", value
              FROM weather_messages WHERE topic IN ('CA', 'TZ'))""")

_YEAR_SQL = """CASE WHEN date BETWEEN 10000000 AND 99999999
     THEN year(TRY(make_date(date // 10000, date // 100 % 100, date % 100))) END"""

_STATIONS_SQL = """
SELECT substring(line, 1, 11) AS station_id,
       CASE WHEN regexp_full_match(trim(substring(line, 13, 8), ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(substring(line, 13, 8), ' ') AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(trim(substring(line, 22, 8), ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(substring(line, 22, 8), ' ') AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(trim(substring(line, 32, 6), ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(substring(line, 32, 6), ' ') AS DOUBLE) END AS elevation
FROM station_lines
"""

def _kept_sql(decoded: str) -> str:
    return f"""
SELECT substring(station_id, 1, 2) AS country, station_id, {_YEAR_SQL} AS year, value
FROM ({decoded}) WHERE variable = 'PRCP' AND q_flag IS NULL
"""


_KEPT_SQL = _kept_sql(_DECODED_SUBSCRIBED)

DECODED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", station_id, date, variable, value, m_flag, q_flag, s_flag, obs_time
FROM ({_DECODED_SUBSCRIBED})
"""

PRECIPITATION_MESSAGES_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE variable = 'PRCP'"

UNFLAGGED_MESSAGES_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE q_flag IS NULL"

MESSAGE_YEAR_COUNTRY_SQL = f"""
SELECT topic, "partition", "offset", station_id, date, {_YEAR_SQL} AS year,
       substring(station_id, 1, 2) AS country
FROM ({DECODED_MESSAGES_SQL})
"""

PARSED_STATIONS_SQL = _STATIONS_SQL

def _station_year_sql(kept: str) -> str:
    return f"""
WITH agg AS (
  SELECT country, station_id, year, CAST(sum(value) AS BIGINT) AS total_sum, count(value) AS total_count
  FROM ({kept}) GROUP BY country, station_id, year
), st AS (SELECT DISTINCT station_id, latitude, longitude, elevation FROM ({_STATIONS_SQL}))
SELECT a.country, a.station_id, a.year, s.latitude, s.longitude, s.elevation, a.total_sum, a.total_count,
       CAST(a.total_sum AS DOUBLE) / NULLIF(a.total_count, 0) AS avg_value
FROM agg a JOIN st s ON a.station_id = s.station_id
"""


STATION_YEAR_FINAL_SQL = _station_year_sql(_KEPT_SQL)

DEDUPLICATED_STATION_YEAR_SQL = _station_year_sql(_kept_sql(_DECODED_DISTINCT_PAYLOADS))

COUNTRY_YEAR_FINAL_SQL = f"""
SELECT country, year, CAST(sum(value) AS BIGINT) AS total_sum, count(value) AS total_count,
       CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_value
FROM ({_KEPT_SQL}) GROUP BY country, year
"""

ELEVATION_PROFILE_SQL = f"""
SELECT CAST(band_from AS VARCHAR) || '-' || CAST(band_from + 200 AS VARCHAR) AS elevation, band_from,
       avg(avg_value) AS avg_precipitation
FROM (SELECT CAST(trunc(elevation) AS INTEGER) - CAST(trunc(elevation) AS INTEGER) % 200 AS band_from, avg_value
      FROM ({STATION_YEAR_FINAL_SQL}))
GROUP BY band_from
"""

YEARLY_TREND_SQL = f"""
SELECT year, avg(avg_value) AS avg_precipitation FROM ({COUNTRY_YEAR_FINAL_SQL}) GROUP BY year
"""

COUNTRY_SERIES_SQL = f"""
SELECT country, year, total_sum, total_count, avg_value FROM ({COUNTRY_YEAR_FINAL_SQL})
WHERE country IN ('CA', 'TZ') AND year >= 1990
"""

UNMATCHED_STATIONS_SQL = f"""
SELECT station_id, substring(station_id, 1, 2) AS country, count(*) AS observations,
       count(value) AS value_count, CAST(sum(value) AS BIGINT) AS value_sum
FROM ({_KEPT_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM station_lines s WHERE substring(s.line, 1, 11) = k.station_id)
GROUP BY station_id
"""

MESSAGE_QUALITY_SQL = f"""
WITH d AS (
  SELECT topic, station_id, date, value,
         (station_id IS NULL AND date IS NULL AND variable IS NULL AND value IS NULL AND m_flag IS NULL
          AND q_flag IS NULL AND s_flag IS NULL AND obs_time IS NULL) AS undecodable,
         coalesce(variable = 'PRCP', false) AS is_var, q_flag
  FROM ({_DECODED_ALL_TOPICS})
), k AS (
  SELECT *, is_var AND q_flag IS NULL AS kept,
         station_id IS NULL OR NOT EXISTS (SELECT 1 FROM station_lines s WHERE substring(s.line, 1, 11) = d.station_id)
           AS unknown
  FROM d
)
SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE undecodable) AS undecodable,
       count(*) FILTER (WHERE NOT undecodable AND NOT is_var) AS other_variable,
       count(*) FILTER (WHERE is_var AND q_flag IS NOT NULL) AS flagged,
       count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE kept AND ({_YEAR_SQL}) IS NULL) AS invalid_date,
       count(*) FILTER (WHERE kept AND value IS NULL) AS null_value,
       count(*) FILTER (WHERE kept AND unknown) AS unknown_station
FROM k GROUP BY topic
"""

STATION_RELOCATIONS_SQL = f"""
SELECT station_id, count(DISTINCT (latitude, longitude, elevation)) AS locations, count(*) AS lines,
       min(latitude) AS min_latitude, min(longitude) AS min_longitude, min(elevation) AS min_elevation,
       max(latitude) AS max_latitude, max(longitude) AS max_longitude, max(elevation) AS max_elevation
FROM ({_STATIONS_SQL}) WHERE station_id IS NOT NULL
GROUP BY station_id HAVING count(DISTINCT (latitude, longitude, elevation)) > 1
"""

RESENT_MESSAGES_SQL = """
WITH copies AS (
  SELECT topic, value, count(*) AS copies FROM weather_messages
  WHERE topic IN ('CA', 'TZ') AND value IS NOT NULL GROUP BY topic, value
), parsed AS (
  SELECT topic, copies,
         CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM (SELECT topic, copies, TRY(decode(value)) AS txt FROM copies)
), flagged AS (
  SELECT topic, copies,
         coalesce(json_type(j, '$.Variable') = 'VARCHAR' AND (j ->> '$.Variable') = 'PRCP'
                  AND coalesce(json_type(j, '$.Q_Flag'), 'NULL') = 'NULL', false) AS kept
  FROM parsed
)
SELECT topic, count(*) AS payloads, count(*) FILTER (WHERE copies > 1) AS resent_payloads,
       CAST(sum(copies - 1) AS BIGINT) AS extra_copies,
       CAST(sum(CASE WHEN kept THEN copies - 1 ELSE 0 END) AS BIGINT) AS extra_kept
FROM flagged GROUP BY topic
"""

ROLLUP_RECONCILIATION_SQL = f"""
WITH per AS (
  SELECT country, station_id, year, count(value) AS n, CAST(sum(value) AS BIGINT) AS s
  FROM ({_KEPT_SQL}) GROUP BY country, station_id, year
), flagged AS (
  SELECT *, EXISTS (SELECT 1 FROM station_lines l WHERE substring(l.line, 1, 11) = per.station_id) AS listed FROM per
)
SELECT country, year, CAST(sum(n) AS BIGINT) AS total_count,
       CAST(sum(CASE WHEN listed THEN n ELSE 0 END) AS BIGINT) AS listed_count,
       CAST(sum(CASE WHEN NOT listed THEN n ELSE 0 END) AS BIGINT) AS unlisted_count,
       CAST(sum(s) AS BIGINT) AS total_sum,
       CAST(sum(CASE WHEN listed THEN s END) AS BIGINT) AS listed_sum,
       CAST(sum(CASE WHEN NOT listed THEN s END) AS BIGINT) AS unlisted_sum
FROM flagged GROUP BY country, year
"""

OBSERVATION_DAYS_SQL = f"""
WITH d AS (
  SELECT substring(station_id, 1, 2) AS country, station_id, {_YEAR_SQL} AS year, date
  FROM ({_DECODED_SUBSCRIBED}) WHERE variable = 'PRCP' AND q_flag IS NULL
), per_date AS (
  SELECT country, station_id, year, date, count(*) AS n FROM d GROUP BY country, station_id, year, date
)
SELECT country, station_id, year, CAST(sum(n) AS BIGINT) AS readings, count(date) AS observation_days,
       CAST(sum(n - 1) AS BIGINT) AS repeated_readings
FROM per_date GROUP BY country, station_id, year
"""

SELECTED_COUNTRY_SQL = f"""
SELECT year, total_sum, total_count, avg_value FROM ({COUNTRY_YEAR_FINAL_SQL}) WHERE country = 'CA' AND year >= 1990
"""

NEIGHBOUR_STATIONS_SQL = f"""
WITH r AS (
  SELECT * FROM ({STATION_YEAR_FINAL_SQL})
  WHERE year IS NOT NULL AND avg_value IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.station_id, a.year, a.latitude, a.longitude, a.elevation, a.avg_value,
       count(b.station_id) AS neighbours, avg(b.avg_value) AS neighbour_avg
FROM r a LEFT JOIN r b ON a.year = b.year AND a.station_id <> b.station_id
 AND 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
   + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 200
GROUP BY ALL
"""

LATE_OBSERVATIONS_SQL = f"""
WITH k AS (
  SELECT CAST(m.timestamp AS DATE) AS batch_date, substring(station_id, 1, 2) AS country, {_YEAR_SQL} AS year, d.value
  FROM ({_DECODED_SUBSCRIBED}) d JOIN weather_messages m USING (topic, "partition", "offset")
  WHERE variable = 'PRCP' AND q_flag IS NULL
), f AS (SELECT *, batch_date > min(batch_date) OVER (PARTITION BY country, year) AS late FROM k)
SELECT batch_date, count(*) AS observations, count(*) FILTER (WHERE late) AS late_observations,
       count(value) FILTER (WHERE late) AS late_count, CAST(sum(value) FILTER (WHERE late) AS BIGINT) AS late_sum
FROM f GROUP BY batch_date
"""

MONTHLY_REVISIONS_SQL = f"""
WITH k AS (
  SELECT CAST(date_trunc('month', m.timestamp) AS DATE) AS month, substring(station_id, 1, 2) AS country, {_YEAR_SQL} AS year, d.value
  FROM ({_DECODED_SUBSCRIBED}) d JOIN weather_messages m USING (topic, "partition", "offset")
  WHERE variable = 'PRCP' AND q_flag IS NULL
), p AS (
  SELECT m.month, country, year, CAST(sum(value) AS BIGINT) AS total_sum, count(value) AS total_count,
         CAST(sum(value) AS DOUBLE) / NULLIF(count(value), 0) AS avg_value
  FROM (SELECT DISTINCT month FROM k) m JOIN k ON k.month <= m.month GROUP BY m.month, country, year
), q AS (
  SELECT *, lag(total_count) OVER w AS previous_count, lag(avg_value) OVER w AS previous_avg, lag(total_sum) OVER w AS previous_sum
  FROM p WINDOW w AS (PARTITION BY country, year ORDER BY month)
)
SELECT month, country, year, total_sum, total_count, avg_value, previous_count, previous_avg FROM q
WHERE previous_count IS NULL OR previous_count <> total_count OR previous_sum IS DISTINCT FROM total_sum
"""

ANOMALY_SERIES_SQL = f"""
WITH r AS (
  SELECT station_id, latitude, longitude, elevation, year, avg_value FROM ({STATION_YEAR_FINAL_SQL})
  WHERE year IS NOT NULL AND avg_value IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), n AS (
  SELECT station_id, latitude, longitude, elevation, avg(avg_value) AS normal FROM r
  WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL HAVING count(*) >= 10
), b AS (
  SELECT year, least(floor(r.latitude / 5), 17) * 5 AS south,
         floor((CASE WHEN r.longitude = 180 THEN -180 ELSE r.longitude END) / 5) * 5 AS west,
         count(*) AS stations, avg(avg_value - normal) AS anomaly
  FROM r JOIN n ON r.station_id = n.station_id AND r.latitude = n.latitude AND r.longitude = n.longitude
   AND r.elevation IS NOT DISTINCT FROM n.elevation
  GROUP BY ALL
)
SELECT year, CAST(sum(stations) AS BIGINT) AS stations, count(*) AS boxes,
       sum(anomaly * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS anomaly
FROM b GROUP BY year
"""

DAILY_ARCHIVE_SQL = f"""
WITH r AS (
  SELECT station_id, TRY(make_date(date // 10000, date // 100 % 100, date % 100)) AS date, variable, d.value,
         row_number() OVER (PARTITION BY station_id, date, variable
                            ORDER BY m.timestamp DESC, topic DESC, "partition" DESC, "offset" DESC) AS age
  FROM ({_DECODED_SUBSCRIBED}) d JOIN weather_messages m USING (topic, "partition", "offset")
  WHERE q_flag IS NULL AND station_id IS NOT NULL AND date BETWEEN 10000000 AND 99999999 AND d.value <> -9999
   AND variable IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
)
SELECT station_id, date, max(value) FILTER (WHERE variable = 'PRCP') AS prcp, max(value) FILTER (WHERE variable = 'SNOW') AS snow,
       max(value) FILTER (WHERE variable = 'SNWD') AS snwd, max(value) FILTER (WHERE variable = 'TMAX') AS tmax,
       max(value) FILTER (WHERE variable = 'TMIN') AS tmin
FROM r WHERE age = 1 AND date IS NOT NULL GROUP BY station_id, date
"""

PRECIPITATION_EXTREMES_SQL = f"""
WITH d AS (SELECT station_id, year(date) AS year, date, prcp, prcp >= 10 AS wet FROM ({DAILY_ARCHIVE_SQL}) WHERE prcp IS NOT NULL),
five AS (
  SELECT a.station_id, a.year, a.date, sum(b.prcp) AS total FROM d a JOIN d b
   ON a.station_id = b.station_id AND a.year = b.year AND b.date BETWEEN a.date - 4 AND a.date
  GROUP BY ALL HAVING count(*) = 5
), starts AS (
  SELECT *, NOT coalesce(lag(date) OVER w = date - 1 AND lag(wet) OVER w = wet, false) AS starts
  FROM d WINDOW w AS (PARTITION BY station_id, year ORDER BY date)
), runs AS (
  SELECT station_id, year, wet, run, count(*) AS days
  FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY station_id, year ORDER BY date) AS run FROM starts) GROUP BY ALL
), longest AS (
  SELECT station_id, year, coalesce(max(days) FILTER (WHERE NOT wet), 0) AS longest_dry,
         coalesce(max(days) FILTER (WHERE wet), 0) AS longest_wet FROM runs GROUP BY ALL
), most AS (SELECT station_id, year, CAST(max(total) AS BIGINT) AS wettest_five_days FROM five GROUP BY ALL)
SELECT d.station_id, d.year, count(*) AS observed_days, count(*) FILTER (WHERE wet) AS wet_days, max(prcp) AS wettest_day,
       any_value(wettest_five_days) AS wettest_five_days, any_value(longest_dry) AS longest_dry, any_value(longest_wet) AS longest_wet
FROM d JOIN longest USING (station_id, year) LEFT JOIN most USING (station_id, year) GROUP BY d.station_id, d.year
"""
