"""Daily quote files: one headered CSV per symbol.

Each file holds ``Date,Open,High,Low,Close,Adj Close,Volume`` rows for one
symbol; a day without trading has the text ``null`` in all six figures.  The
symbol is not inside the file: it comes from the file's location, either a
Hive-style ``symbol=<SYMBOL>/`` folder or a file named ``<SYMBOL>.csv``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE_COLUMNS = ["symbol", "dt", "open", "high", "low", "close", "adj_close", "volume"]

QUOTE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("dt", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in QUOTE_COLUMNS[2:]]
)

# Header of a per-symbol quote file, in file order.
CSV_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]

_CSV_SCHEMA = T.StructType(
    [T.StructField("Date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in CSV_HEADER[1:]]
)


def _csv_reader(spark: SparkSession, schema: T.StructType):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "null")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "PERMISSIVE")
    )


def _typed(df: DataFrame, symbol: Column) -> DataFrame:
    return df.select(
        symbol.alias("symbol"),
        F.col("Date").alias("dt"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Adj Close").alias("adj_close"),
        F.col("Volume").alias("volume"),
    )


def read_quote_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every symbol's CSV below ``folder`` into one long quote table.

    Partitioned layouts (``symbol=<SYMBOL>/part-*.csv``) take the symbol from
    the folder; flat layouts (``<SYMBOL>.csv``) from the file name.  One scan
    reads all files in parallel, unlike one job per file.
    """
    schema = T.StructType(_CSV_SCHEMA.fields + [T.StructField("symbol", T.StringType())])
    df = _csv_reader(spark, schema).option("recursiveFileLookup", False).csv(folder)
    from_name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)
    symbol = F.coalesce(F.col("symbol"), F.nullif(from_name, F.lit("")))
    return _typed(df, symbol)


def read_quote_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Read ``{symbol: path}`` quote files with one scan, tagging rows by path."""
    if not files:
        return spark.createDataFrame([], QUOTE_SCHEMA)
    df = _csv_reader(spark, _CSV_SCHEMA).csv(list(files.values()))
    # Spark names files by encoded URI; both sides are compared as plain paths, a relative one by its last folders.
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)"
    read = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), scheme, "")
    paths = {re.sub("/+", "/", re.sub(scheme, "", path)).removeprefix("./"): symbol for symbol, path in files.items()}
    whole = F.create_map(*[F.lit(x) for path, symbol in paths.items() for x in (path, symbol)])
    relative = [F.when(read.endswith(f"/{path}"), F.lit(symbol)) for path, symbol in paths.items() if not path.startswith("/")]
    return _typed(df, F.coalesce(whole[read], *relative))


def write_quote_folder(quotes: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write a quote table as per-symbol CSV files (``symbol=<SYMBOL>/``)."""
    (
        quotes.select(
            "symbol",
            F.col("dt").alias("Date"),
            F.col("open").alias("Open"),
            F.col("high").alias("High"),
            F.col("low").alias("Low"),
            F.col("close").alias("Close"),
            F.col("adj_close").alias("Adj Close"),
            F.col("volume").alias("Volume"),
        )
        .write.mode(mode)
        .partitionBy("symbol")
        .option("header", True)
        .option("nullValue", "null")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(folder)
    )
