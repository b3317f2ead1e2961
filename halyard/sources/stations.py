"""Weather stations (fixed-width text) and daily observations (long form).

Station lines use 1-based character positions: sid 1-11, latitude 13-20,
longitude 22-30, elevation 32-37, name from 42 to the end of the line.
Observations are ``sid, date (yyyyMMdd), measure, value`` followed by optional
flag and time fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Station line layout: (field, 1-based start, length); the name runs to the end.
STATION_FIELDS = [("sid", 1, 11), ("lat", 13, 8), ("lon", 22, 9), ("elev", 32, 6)]
NAME_START = 42

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("sid", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)


# Casts also read "NaN" and "12.5D", which are no numbers in a station list.
NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def _field(line: Column, start: int, length: int) -> Column:
    return F.btrim(F.substring(line, start, length), F.lit(" \t"))


def parse_station_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Fixed-width station lines to ``sid, lat, lon, elev, name``.

    Fields are cut by position and trimmed of blanks and tabs.  Numbers that
    are absent, empty or not written in plain digits become NULL, and an empty
    name becomes NULL.  ``-999.9`` (unknown elevation) is kept as it is.
    """
    line = F.col(column)
    cols = [_field(line, *STATION_FIELDS[0][1:]).alias("sid")]
    for name, start, length in STATION_FIELDS[1:]:
        text = _field(line, start, length)
        cols.append(F.when(text.rlike(NUMBER), text.try_cast("double")).alias(name))
    name = F.btrim(F.substr(line, F.lit(NAME_START)), F.lit(" \t"))
    cols.append(F.nullif(name, F.lit("")).alias("name"))
    return lines.select(*cols)


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a fixed-width station list (one station per text line)."""
    return parse_station_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def compact_date(text: Column) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless it is exactly eight digits of a real day."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def read_observation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless observation CSV with a fixed schema.

    Records with fewer or more fields than the schema are tolerated
    (PERMISSIVE); the date stays text until :func:`parse_observations`.
    """
    return spark.read.schema(OBSERVATION_SCHEMA).option("header", False).option("mode", "PERMISSIVE").csv(path)


def parse_observations(raw: DataFrame) -> DataFrame:
    """Typed ``sid, date, measure, value``; invalid dates become NULL, rows are kept."""
    return raw.select("sid", compact_date(F.col("date")).alias("date"), "measure", "value")
