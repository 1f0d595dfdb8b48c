"""Station-year and country-year precipitation rollups.

Partials hold a sum and a non-null count, never a mean, so any split of the input into
batches merges to the same finals. Aggregation runs before the station join: the map-side
partial aggregate shrinks even a station holding a large share of all rows to one row per
task before the shuffle, and only the small aggregate meets the station table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.scalars import mean_of

STATION_YEAR_KEYS = ["country", "station_id", "year"]
COUNTRY_YEAR_KEYS = ["country", "year"]
STATION_COLUMNS = ["latitude", "longitude", "elevation"]


def _sum_and_count(obs: DataFrame, keys: list[str]) -> DataFrame:
    return obs.groupBy(*keys).agg(F.sum("value").cast("bigint").alias("value_sum"),
                                  F.count("value").alias("value_count"))


def station_year_sums(obs: DataFrame) -> DataFrame:
    """Sum and non-null count of ``value`` per country, station id and year, before any
    station lookup. Both rollups merge from these: the station one after the join, the
    country one directly, so readings are decoded and aggregated once for both."""
    return _sum_and_count(obs, STATION_YEAR_KEYS)


def station_year_partials_from_sums(sums: DataFrame, stations: DataFrame) -> DataFrame:
    """Station-year partials from ``station_year_sums``, joined to the station rows.

    Inner join: readings of stations missing from ``stations`` drop out here (they still
    count per country). A station with several distinct rows matches each.
    ``stations`` should already be distinct.
    """
    return (sums.join(stations, "station_id", "inner")
            .select("station_id", "country", "year", "value_sum", "value_count", *STATION_COLUMNS))


def country_year_partials_from_sums(sums: DataFrame) -> DataFrame:
    """Country-year partials merged from ``station_year_sums``, every station id included."""
    return sums.groupBy(*COUNTRY_YEAR_KEYS).agg(F.sum("value_sum").cast("bigint").alias("value_sum"),
                                                F.sum("value_count").cast("bigint").alias("value_count"))


def station_year_partials(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum and non-null count of ``value`` per country, station and year, joined to stations."""
    return station_year_partials_from_sums(station_year_sums(obs), stations)


def country_year_partials(obs: DataFrame) -> DataFrame:
    """Sum and non-null count of ``value`` per country and year, stations not needed."""
    return _sum_and_count(obs, COUNTRY_YEAR_KEYS)


def _finalize(partials: DataFrame, keys: list[str]) -> DataFrame:
    merged = partials.groupBy(*keys).agg(F.sum("value_sum").cast("bigint").alias("total_sum"),
                                         F.sum("value_count").cast("bigint").alias("total_count"))
    return merged.withColumn("avg_value", mean_of(F.col("total_sum"), F.col("total_count")))


def station_year_final(partials: DataFrame) -> DataFrame:
    """Merge station-year partials into totals and the observation-weighted mean."""
    keys = ["country", "station_id", "year", *STATION_COLUMNS]
    return _finalize(partials, keys).select(*keys, "total_sum", "total_count", "avg_value")


def country_year_final(partials: DataFrame) -> DataFrame:
    """Merge country-year partials into totals and the observation-weighted mean."""
    return _finalize(partials, COUNTRY_YEAR_KEYS).select(*COUNTRY_YEAR_KEYS, "total_sum", "total_count", "avg_value")


def station_year_rollup(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Final station-year table from kept readings in one pass (a single batch)."""
    partial = _sum_and_count(obs, STATION_YEAR_KEYS)
    keys = ["country", "station_id", "year", *STATION_COLUMNS]
    return (partial.join(stations, "station_id", "inner")
            .select(*keys,
                    F.col("value_sum").alias("total_sum"),
                    F.col("value_count").alias("total_count"),
                    mean_of(F.col("value_sum"), F.col("value_count")).alias("avg_value")))


def country_year_rollup(obs: DataFrame) -> DataFrame:
    """Final country-year table from kept readings in one pass (a single batch)."""
    partial = _sum_and_count(obs, COUNTRY_YEAR_KEYS)
    return partial.select(*COUNTRY_YEAR_KEYS,
                          F.col("value_sum").alias("total_sum"),
                          F.col("value_count").alias("total_count"),
                          mean_of(F.col("value_sum"), F.col("value_count")).alias("avg_value"))


def rollups_from_sums(sums: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both final tables from one ``station_year_sums`` aggregate (a single batch)."""
    return (station_year_final(station_year_partials_from_sums(sums, stations)),
            country_year_final(country_year_partials_from_sums(sums)))
