"""File sinks: CSV, JSON lines, and JSON arrays.

Sinks refuse to write over an existing target unless ``mode="overwrite"`` is
passed; jobs pass it for the folders they own, so a rerun replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: For writing and reading alike: blanks stay, quotes are doubled, and NULL is \\N, apart from empty text.
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Headered CSV that ``CSV_OPTIONS`` read back as it was; ``single_file`` funnels the output through one task."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """One JSON object per line."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).json(path)


def write_json_array(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as one JSON array, whose part files form one valid document when joined in name order.

    The first file opens the array and the last one closes it.  Rows lie in
    between in the order of their JSON text, each but the first after a comma.
    """
    rows = df.select(F.to_json(F.struct(*df.columns)).alias("json"))
    # The first range is never empty, so the row numbered 0 is the first one.
    placed = rows.repartitionByRange("json").sortWithinPartitions("json").withColumn("number", F.monotonically_increasing_id())
    lines = placed.select(F.concat(F.when(F.col("number") > 0, ",").otherwise(""), "json").alias("value"))
    opening, closing = (df.sparkSession.createDataFrame([(mark,)], "value string").coalesce(1) for mark in "[]")
    opening.union(lines).union(closing).write.mode(mode).text(path)
