"""Precipitation anomalies: how far each year lies from what is normal where it was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NORMAL_YEARS = (1991, 2020)
LEAST_YEARS = 10
BOX_DEGREES = 5

_STATION = ["station_id", "latitude", "longitude", "elevation"]


def yearly_anomalies(station_year: DataFrame, normal_years: tuple[int, int] = NORMAL_YEARS,
                     least_years: int = LEAST_YEARS, degrees: int = BOX_DEGREES) -> DataFrame:
    """Per year: stations, map boxes and the mean anomaly, each box weighed by its area.

    A station's anomaly is its mean of the year minus its own mean over ``normal_years``, so stations
    that open or close do not shift the series. Stations with fewer than ``least_years`` of those
    years, and rows without a year, a mean or valid coordinates, are left out. Anomalies are averaged
    in boxes of ``degrees`` first, so that densely measured regions do not outweigh the rest.
    """
    rows = station_year.where(F.col("year").isNotNull() & F.col("avg_value").isNotNull() & F.col("latitude").between(-90, 90)
                              & F.col("longitude").between(-180, 180))
    station = Window.partitionBy(*_STATION)
    usual = F.when(F.col("year").between(*normal_years), F.col("avg_value"))
    rows = (rows.withColumns({"normal": F.avg(usual).over(station), "years": F.count(usual).over(station)})
            .where(F.col("years") >= least_years))
    # The poles' and the 180th meridian's own points belong to the boxes beside them.
    south = F.least(F.floor(F.col("latitude") / degrees), F.lit(-(-90 // degrees) - 1)) * degrees
    west = F.floor(F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude")) / degrees) * degrees
    boxes = (rows.groupBy("year", south.alias("south"), west.alias("west"))
             .agg(F.count("*").alias("stations"), F.avg(F.col("avg_value") - F.col("normal")).alias("anomaly")))
    area = F.cos(F.radians(F.col("south") + degrees / 2))
    return boxes.groupBy("year").agg(F.sum("stations").alias("stations"), F.count("*").alias("boxes"),
                                     (F.sum(F.col("anomaly") * area) / F.sum(area)).alias("anomaly")).orderBy("year")
