"""The fixed-width station file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions.scalars import decimal_or_null

# Station file layout: column name, first character (1-based) and width.
# Longitude is read 8 wide, so a nine-character longitude such as -101.4567 loses its last digit.
STATION_LAYOUT = (
    ("station_id", 1, 11),
    ("latitude", 13, 8),
    ("longitude", 22, 8),
    ("elevation", 32, 6),
)


def slice_fixed_width(line: Column, layout) -> list[Column]:
    """Cut a text column into fields by (name, start, width); characters, not bytes, count."""
    return [F.substring(line, start, width).alias(name) for name, start, width in layout]


def parse_station_lines(lines: DataFrame, line_col: str = "line", layout=STATION_LAYOUT) -> DataFrame:
    """One row per text line: the id as is (untrimmed), and coordinates and elevation as doubles.

    A numeric field is trimmed of spaces and must be a plain decimal number, else it is null;
    sentinels such as -999.9 stay values. Blank and repeated lines keep their rows.
    """
    fields = slice_fixed_width(F.col(line_col), layout)
    sliced = lines.select(*fields)
    id_name = layout[0][0]
    numeric = [name for name, _, _ in layout[1:]]
    return sliced.select(F.col(id_name), *[decimal_or_null(F.col(n)).alias(n) for n in numeric])


def read_fixed_width(spark: SparkSession, path: str, layout=STATION_LAYOUT) -> DataFrame:
    """Read a fixed-width text file (one record per line) and parse it with ``layout``."""
    return parse_station_lines(spark.read.text(path), "value", layout)


def distinct_stations(stations: DataFrame) -> DataFrame:
    """Station rows for joining: identical parsed rows count once.

    A station listed twice with different coordinates keeps both rows, so it matches each.
    """
    return stations.select("station_id", "latitude", "longitude", "elevation").distinct()
