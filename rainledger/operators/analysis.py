"""Analyses of the final rollups and data-quality reports on the raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.scalars import band_from, band_label, country_of, mean_of, utc_date, year_of_yyyymmdd
from rainledger.operators.observations import PRECIPITATION, decode_observations, is_undecodable, payload_digest

# Countries and first year of the per-country series.
SERIES_COUNTRIES = ("CA", "TZ")
SERIES_SINCE = 1990
# Width of an elevation band, in metres.
BAND_WIDTH = 200


def elevation_profile(station_year: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Unweighted mean of station-year means per elevation band, by ascending band.

    Elevation is truncated toward zero and the band starts at that value minus its signed
    remainder by ``width``: -199 to 199 share the band ``0-200``, -250 is in ``-200-0``.
    A null elevation forms one null band.
    """
    banded = station_year.select(band_from(F.col("elevation"), width).alias("band_from"), "avg_value")
    return (banded.groupBy("band_from").agg(F.avg("avg_value").alias("avg_precipitation"))
            .select(band_label(F.col("band_from"), F.col("band_from") + width).alias("elevation"),
                    "band_from", "avg_precipitation")
            .orderBy(F.col("band_from").asc_nulls_first()))


def yearly_trend(country_year: DataFrame) -> DataFrame:
    """Per year, the plain mean of the country means (each country weighs the same)."""
    return (country_year.groupBy("year").agg(F.avg("avg_value").alias("avg_precipitation"))
            .orderBy(F.col("year").asc_nulls_first()))


def filter_since(df: DataFrame, year: int) -> DataFrame:
    """Inclusive lower bound on ``year``; null years are dropped."""
    return df.where(F.col("year") >= F.lit(year))


def select_country(df: DataFrame, country: str) -> DataFrame:
    """One country's rows, without the country column."""
    return df.where(F.col("country") == F.lit(country)).drop("country")


def country_series(country_year: DataFrame, countries=SERIES_COUNTRIES, since: int = SERIES_SINCE) -> DataFrame:
    """Annual series of the chosen countries since ``since``, ordered by country and year."""
    rows = filter_since(country_year.where(F.col("country").isin(list(countries))), since)
    return (rows.select("country", "year", "total_sum", "total_count", "avg_value")
            .orderBy("country", "year"))


def unmatched_station_observations(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station id of kept readings that no station row carries: counts and value sum.

    Readings are aggregated per id before the anti join, so only one row per id meets the
    station table. A null id forms one row.
    """
    per_id = kept.groupBy("station_id").agg(F.count(F.lit(1)).alias("observations"),
                                             F.count("value").alias("value_count"),
                                             F.sum("value").cast("bigint").alias("value_sum"))
    known = stations.select("station_id").distinct()
    return (per_id.join(known, "station_id", "left_anti")
            .select("station_id", country_of(F.col("station_id")).alias("country"),
                    "observations", "value_count", "value_sum"))


def message_quality_summary(messages: DataFrame, stations: DataFrame, variable: str = PRECIPITATION) -> DataFrame:
    """Per topic: messages, undecodable, other variable, flagged and kept, and among kept
    rows those with an invalid date, a null value or an unknown station.

    Counted per (topic, station id) first, so the station lookup joins an aggregate
    rather than every message.
    """
    obs = decode_observations(messages, keep=("topic",))
    undecodable = is_undecodable()
    is_var = F.col("variable") == F.lit(variable)
    kept = is_var & F.col("q_flag").isNull()
    flags = obs.select(
        "topic", "station_id",
        undecodable.alias("undecodable"),
        (~undecodable & ~F.coalesce(is_var, F.lit(False))).alias("other_variable"),
        (F.coalesce(is_var, F.lit(False)) & F.col("q_flag").isNotNull()).alias("flagged"),
        F.coalesce(kept, F.lit(False)).alias("kept"),
        year_of_yyyymmdd(F.col("date")).isNull().alias("bad_date"),
        F.col("value").isNull().alias("null_value"),
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per_station = flags.groupBy("topic", "station_id").agg(
        F.count(F.lit(1)).alias("messages"),
        n(F.col("undecodable")).alias("undecodable"),
        n(F.col("other_variable")).alias("other_variable"),
        n(F.col("flagged")).alias("flagged"),
        n(F.col("kept")).alias("kept"),
        n(F.col("kept") & F.col("bad_date")).alias("invalid_date"),
        n(F.col("kept") & F.col("null_value")).alias("null_value"),
    )
    known = stations.select("station_id").distinct().withColumn("known", F.lit(True))
    joined = per_station.join(known, "station_id", "left")
    unknown = F.when(F.col("known").isNull(), F.col("kept")).otherwise(F.lit(0))
    return joined.groupBy("topic").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("undecodable").cast("bigint").alias("undecodable"),
        F.sum("other_variable").cast("bigint").alias("other_variable"),
        F.sum("flagged").cast("bigint").alias("flagged"),
        F.sum("kept").cast("bigint").alias("kept"),
        F.sum("invalid_date").cast("bigint").alias("invalid_date"),
        F.sum("null_value").cast("bigint").alias("null_value"),
        F.sum(unknown).cast("bigint").alias("unknown_station"),
    )


def station_relocations(stations: DataFrame) -> DataFrame:
    """Station ids listed at more than one distinct location (coordinates or elevation).

    Such a station matches each of its locations in the station-year rollup, so its
    readings appear once per location there. One row per id: distinct locations, lines
    naming it, and the spread of each coordinate.
    """
    located = stations.where(F.col("station_id").isNotNull())
    per_id = located.groupBy("station_id").agg(
        F.count_distinct(F.struct("latitude", "longitude", "elevation")).alias("locations"),
        F.count(F.lit(1)).alias("lines"),
        *[F.min(c).alias(f"min_{c}") for c in ("latitude", "longitude", "elevation")],
        *[F.max(c).alias(f"max_{c}") for c in ("latitude", "longitude", "elevation")])
    return per_id.where(F.col("locations") > 1)


def resent_messages(messages: DataFrame, variable: str = PRECIPITATION) -> DataFrame:
    """Per topic: payloads delivered more than once, and the extra copies the rollups count.

    Messages are decoded where they are read and grouped by a SHA-256 of their payload, so no
    payload is shuffled. Tombstones are left out. ``extra_kept`` counts extra copies of unflagged readings of ``variable``.
    """
    digests = messages.where(F.col("value").isNotNull()).withColumn("digest", payload_digest())
    reading = F.coalesce((F.col("variable") == F.lit(variable)) & F.col("q_flag").isNull(), F.lit(False))
    copies = (decode_observations(digests, keep=("topic", "digest")).select("topic", "digest", reading.alias("kept"))
              .groupBy("topic", "digest").agg(F.count(F.lit(1)).alias("copies"), F.max("kept").alias("kept")))
    kept, extra = F.col("kept"), F.col("copies") - 1
    return copies.groupBy("topic").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("resent_payloads"),
        F.sum(extra).cast("bigint").alias("extra_copies"),
        F.sum(F.when(kept, extra).otherwise(0)).cast("bigint").alias("extra_kept"))


def rollup_reconciliation(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """Per country and year: readings and value sums in total, from stations the station
    file lists, and from the rest.

    The country rollup counts every kept reading, while the station rollup keeps only
    listed stations (once per listed location); this splits the country totals so the two
    can be reconciled. Readings are summed per station id first, so only one row per id
    and year meets the station list.
    """
    per_station = kept.groupBy("country", "station_id", "year").agg(
        F.count("value").alias("n"), F.sum("value").cast("bigint").alias("s"))
    known = stations.select("station_id").distinct().withColumn("listed", F.lit(True))
    flagged = per_station.join(known, "station_id", "left")
    listed = F.col("listed").isNotNull()
    return flagged.groupBy("country", "year").agg(
        F.sum("n").cast("bigint").alias("total_count"),
        F.sum(F.when(listed, F.col("n")).otherwise(0)).cast("bigint").alias("listed_count"),
        F.sum(F.when(~listed, F.col("n")).otherwise(0)).cast("bigint").alias("unlisted_count"),
        F.sum("s").cast("bigint").alias("total_sum"),
        F.sum(F.when(listed, F.col("s"))).cast("bigint").alias("listed_sum"),
        F.sum(F.when(~listed, F.col("s"))).cast("bigint").alias("unlisted_sum"))


def observation_days(obs: DataFrame) -> DataFrame:
    """Per country, station id and year of kept readings: readings, distinct observation
    dates, and readings beyond one per date (resent or repeated observations).

    ``obs`` has ``country``, ``station_id``, ``year``, ``date`` and ``value``. Dates are made
    distinct per group first (a map-side partial distinct), so a hot station never brings
    all its readings to one task.
    """
    per_date = obs.groupBy("country", "station_id", "year", "date").agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy("country", "station_id", "year").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count("date").alias("observation_days"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated_readings"))


def late_observations(kept: DataFrame, days: int = 1) -> DataFrame:
    """Per batch of broker time: kept readings, and those whose country and year an earlier
    batch already held, so that a final published after that batch has missed them.

    ``kept`` has ``timestamp``, ``country``, ``year`` and ``value``. A batch is ``days`` UTC days
    long, counted from 1970, and named by its first day. Readings are summed per batch, country
    and year before anything is compared; null countries and years are groups like others.
    """
    day = F.unix_date(utc_date(F.col("timestamp")))
    batch = F.date_from_unix_date(day - F.pmod(day, F.lit(days)))
    groups = kept.groupBy(batch.alias("batch_date"), "country", "year").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("n_values"), F.sum("value").alias("total"))
    first = F.min("batch_date").over(Window.partitionBy("country", "year"))
    groups = groups.withColumn("late", F.col("batch_date") > first)

    def late(column: str) -> F.Column:
        return F.sum(F.when(F.col("late"), F.col(column)))

    return groups.groupBy("batch_date").agg(
        F.sum("n").cast("bigint").alias("observations"),
        F.coalesce(late("n"), F.lit(0)).cast("bigint").alias("late_observations"),
        F.coalesce(late("n_values"), F.lit(0)).cast("bigint").alias("late_count"),
        late("total").cast("bigint").alias("late_sum"))


def monthly_partials(kept: DataFrame) -> DataFrame:
    """Sum and non-null count of kept readings per UTC month of their messages, country and year."""
    month = F.trunc(utc_date(F.col("timestamp")), "month").alias("month")
    return kept.groupBy(month, "country", "year").agg(F.sum("value").cast("bigint").alias("value_sum"),
                                                      F.count("value").alias("value_count"))


def rollup_revisions(months: DataFrame) -> DataFrame:
    """What each monthly publication of the country-year rollup added or changed.

    ``months`` are ``monthly_partials``. A country and year whose month brought only null values is
    reported only if it is new. The months of one country and year are few, so they are ordered in one task.
    """
    order = Window.partitionBy("country", "year").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    published = months.select("month", "country", "year", F.sum("value_sum").over(so_far).cast("bigint").alias("total_sum"),
                              F.sum("value_count").over(so_far).cast("bigint").alias("total_count"))
    published = published.withColumn("avg_value", mean_of(F.col("total_sum"), F.col("total_count")))
    published = published.withColumns({"previous_count": F.lag("total_count").over(order), "previous_avg": F.lag("avg_value").over(order)})
    # Totals differ only if readings were added.
    return published.where(F.col("previous_count").isNull() | (F.col("previous_count") != F.col("total_count")))
