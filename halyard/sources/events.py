"""Event documents and the flat exports derived from them.

A feed file holds ``{"event_data": [EVENT, ...]}`` or a top-level array of such
wrappers.  Documents are parsed with an explicit nested schema; ``schedule`` is
read as a map so city names become data instead of struct fields, and the
schema never grows with the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.sources.sinks import CSV_OPTIONS

CONFIRMED_ENTRY = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("slots", T.LongType()),
    ]
)
WAITLIST_ENTRY = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("slots", T.LongType())]
)
RESERVED = T.StructType(
    [
        T.StructField("confirmed", T.ArrayType(CONFIRMED_ENTRY)),
        T.StructField("waitlist", T.ArrayType(WAITLIST_ENTRY)),
    ]
)
SCHEDULE_ENTRY = T.StructType(
    [T.StructField("cost", T.StringType()), T.StructField("date", T.StringType())]
)
SCHEDULE = T.MapType(T.StringType(), T.ArrayType(SCHEDULE_ENTRY))
EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("reserved", RESERVED),
        T.StructField("schedule", SCHEDULE),
    ]
)
WRAPPER = T.StructType([T.StructField("event_data", T.ArrayType(EVENT))])

# Flat reservation export: one row per event and city.
DETAIL = T.StructType([T.StructField("address", T.StringType()), T.StructField("slots", T.LongType())])
FLAT_RESERVATION = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("confirmed_city", T.StringType()),
        T.StructField("details", T.ArrayType(DETAIL)),
        T.StructField("total_confirmed_slots", T.LongType()),
        T.StructField("waitlist_city", T.StringType()),
        T.StructField("total_waitlist_slots", T.LongType()),
    ]
)
# Flat schedule export: every field stays text, so "010" keeps its zero.
FLAT_SCHEDULE = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("cost", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

# Rebuilt document: confirmed entries carry the city first.
NESTED_CONFIRMED = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("slots", T.LongType()),
    ]
)
NESTED_RESERVED = T.StructType(
    [
        T.StructField("confirmed", T.ArrayType(NESTED_CONFIRMED)),
        T.StructField("waitlist", T.ArrayType(WAITLIST_ENTRY)),
    ]
)
NESTED_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("reserved", NESTED_RESERVED),
        T.StructField("schedule", SCHEDULE),
    ]
)


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``valid`` and ``wrappers`` to a DataFrame of JSON document text.

    ``valid`` is true when the text parses and is either an object with an
    ``event_data`` list or an array of such objects; ``wrappers`` holds the
    wrapper objects of a valid document and is NULL otherwise.  The form is
    read from the first non-blank character and each document is parsed
    once, with the schema of its form; a malformed document parses to NULL
    fields in permissive mode and so comes out invalid.
    """
    first = F.regexp_extract(body, r"^\s*(\S)", 1)
    # The parser stops at the end of the first value.  Text after it would hide
    # the closing field, which so proves that the document is one value.  No
    # document can name that field itself.
    end = f"end-{uuid.uuid4().hex}"
    whole = F.concat(F.lit('{"document":'), F.col(body), F.lit(f',"{end}":true}}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def parse(kind: T.DataType) -> Column:
        value = F.from_json(whole, T.StructType().add("document", kind).add(end, T.BooleanType()), strict)
        return F.when(value[end], value["document"])

    parsed = docs.withColumns(
        {
            "_obj": F.when(first == "{", parse(WRAPPER)),
            "_arr": F.when(first == "[", parse(T.ArrayType(WRAPPER))),
        }
    )
    obj_ok = F.col("_obj.event_data").isNotNull()
    arr_ok = F.col("_arr").isNotNull() & F.forall(
        F.col("_arr"), lambda w: w.isNotNull() & w["event_data"].isNotNull()
    )
    return parsed.withColumns(
        {
            "valid": F.coalesce(obj_ok | arr_ok, F.lit(False)),
            "wrappers": F.when(obj_ok, F.array(F.col("_obj"))).when(arr_ok, F.col("_arr")),
        }
    ).drop("_obj", "_arr")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered JSON files whole, one row per file: ``file_name, body``.

    Each file is one multi-line document; reading it as text keeps malformed
    files as rows that can be reported instead of failing the scan.
    """
    # text() has its own wholetext argument, which takes precedence over an option.
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
    )


def read_json_document(spark: SparkSession, path: str, schema: T.StructType | None = WRAPPER) -> DataFrame:
    """Multi-line JSON files: a wrapper object, or a top-level array giving one row per element.

    Pass ``schema=None`` to infer the schema (an extra pass over the files).
    """
    reader = spark.read.option("multiLine", True)
    return (reader.schema(schema) if schema is not None else reader).json(path)


def read_flat_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat schedule CSV export with an all-text schema (no type inference)."""
    return spark.read.schema(FLAT_SCHEDULE).options(**CSV_OPTIONS, multiLine=True).csv(path)


def read_flat_reservations_json(spark: SparkSession, path: str) -> DataFrame:
    """Read flat reservations written as JSON lines or as JSON arrays."""
    df = spark.read.schema(FLAT_RESERVATION).option("multiLine", True).json(path)
    return df.select(*FLAT_RESERVATION.fieldNames())
