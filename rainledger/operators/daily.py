"""Daily weather per station: the latest reading of each variable, and yearly extremes of rain.

A reading is placed by its message's broker position. The latest one of a station, date and variable
counts, so readings can be merged in any order and any number of times with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.scalars import date_of_yyyymmdd
from rainledger.operators.observations import READING_FIELDS, decode_observations, filter_quality

# Variables of the daily archive, and their columns.
DAILY_VARIABLES = {"PRCP": "prcp", "SNOW": "snow", "SNWD": "snwd", "TMAX": "tmax", "TMIN": "tmin"}
# The value that stands for a missing one.
MISSING_VALUE = -9999
# Least precipitation of a wet day: 1 mm in tenths.
WET_DAY = 10
SPAN_DAYS = 5

READING_KEYS = ["station_id", "date", "variable"]
# What makes one message later than another.
POSITION = ["timestamp", "topic", "partition", "offset"]


def latest_readings(readings: DataFrame) -> DataFrame:
    """The latest reading of each station, date and variable, with its message's position."""
    latest = F.max(F.struct(*POSITION, "value")).alias("latest")
    return readings.groupBy(*READING_KEYS).agg(latest).select(*READING_KEYS, "latest.*")


def daily_readings(messages: DataFrame) -> DataFrame:
    """Latest unflagged readings of the daily variables in ``messages``, those of real dates and values."""
    obs = filter_quality(decode_observations(messages, POSITION, READING_FIELDS))
    used = (obs.where(F.col("variable").isin(list(DAILY_VARIABLES)) & F.col("station_id").isNotNull()
                      & (F.col("value") != MISSING_VALUE))
            .withColumn("date", date_of_yyyymmdd(F.col("date"))).where(F.col("date").isNotNull()))
    return latest_readings(used.select(*READING_KEYS, *POSITION, "value"))


def daily_archive(readings: DataFrame) -> DataFrame:
    """One row per station and date with a column for each variable, null where it was never read.

    ``readings`` may hold several readings of a station, date and variable; the latest counts.
    """
    def latest(variable: str) -> F.Column:
        reading = F.when(F.col("variable") == variable, F.struct(*POSITION, "value"))
        return F.max(reading)["value"].alias(DAILY_VARIABLES[variable])

    return readings.groupBy("station_id", "date").agg(*(latest(variable) for variable in DAILY_VARIABLES))


def precipitation_extremes(archive: DataFrame, wet_day: int = WET_DAY) -> DataFrame:
    """Per station and year: observed and wet days, wettest day and five days, longest dry and wet runs.

    Runs and five-day spans consist of successive calendar days of one year, all of them observed. One
    placement by station and year serves all steps, and no task sorts more than a year of a station.
    """
    year = Window.partitionBy("station_id", "year").orderBy("day")
    days = archive.where(F.col("prcp").isNotNull()).select(
        "station_id", F.year("date").alias("year"), F.unix_date("date").alias("day"), "prcp", (F.col("prcp") >= wet_day).alias("wet"))
    span = year.rangeBetween(1 - SPAN_DAYS, 0)
    # Within its kind, a day's number grows as fast as its place only while the run lasts.
    wet_before = F.sum(F.col("wet").cast("int")).over(year.rowsBetween(Window.unboundedPreceding, 0))
    place = F.when(F.col("wet"), wet_before).otherwise(F.row_number().over(year) - wet_before)
    runs = (days.withColumns({"run": F.col("day") - place,
                              "span_total": F.when(F.count("prcp").over(span) == SPAN_DAYS, F.sum("prcp").over(span))})
            .groupBy("station_id", "year", "wet", "run")
            .agg(F.count("*").alias("days"), F.max("prcp").alias("most"), F.max("span_total").alias("most_in_span")))
    wet_days, dry_days = F.when(F.col("wet"), F.col("days")), F.when(~F.col("wet"), F.col("days"))
    return runs.groupBy("station_id", "year").agg(
        F.sum("days").alias("observed_days"), F.coalesce(F.sum(wet_days), F.lit(0)).alias("wet_days"),
        F.max("most").alias("wettest_day"), F.max("most_in_span").alias("wettest_five_days"),
        F.coalesce(F.max(dry_days), F.lit(0)).alias("longest_dry"), F.coalesce(F.max(wet_days), F.lit(0)).alias("longest_wet"))
