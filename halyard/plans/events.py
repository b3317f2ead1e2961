"""Event jobs over the ``event_feed`` documents and the flat exports.

``event_feed`` holds one row per delivered file (``file_name``, ``body``);
``reservation_rows`` and ``schedule_rows`` are the flat exports of another
system.  Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators import events as ev
from halyard.sources.events import FLAT_RESERVATION, FLAT_SCHEDULE, NESTED_EVENT
from halyard.sources.sinks import write_csv, write_json_array, write_json_lines
from halyard.sources.tables import job_folder, read_stored, read_table, table_path, work_root

UNWRAP_COLUMNS = ["file_name", "event_id", "reserved", "schedule"]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_feed").select("file_name", "body")


def elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.unwrap_events(feed(spark, data_dir))


def reservation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat reservation export, read with its declared schema."""
    return spark.read.schema(FLAT_RESERVATION).parquet(table_path(data_dir, "reservation_rows"))


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat schedule export, read with an all-text schema."""
    return spark.read.schema(FLAT_SCHEDULE).parquet(table_path(data_dir, "schedule_rows"))


def event_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    return elements(spark, data_dir).select(*UNWRAP_COLUMNS)


def flatten_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flatten_schedule(elements(spark, data_dir))


def confirmed_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confirmed_by_city(elements(spark, data_dir))


def waitlist_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.waitlist_by_city(elements(spark, data_dir))


def flatten_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flatten_reservations(elements(spark, data_dir), keep="all")


def flatten_reservations_confirmed_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flatten_reservations(elements(spark, data_dir), keep="confirmed")


def flatten_reservations_waitlist_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flatten_reservations(elements(spark, data_dir), keep="waitlist")


def event_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.validate_feed(feed(spark, data_dir))


def flatten_feed_to_files(
    spark: SparkSession, documents: DataFrame, out_dir: str, mode: str = "errorifexists"
) -> dict[str, str]:
    """Convert delivered documents to flat files below ``out_dir``.

    Writes ``schedule/`` (CSV with header), ``reservations_jsonl/`` (JSON
    lines), ``reservations_array/`` (one JSON array over part files) and
    ``quarantine/`` (names of files that are not valid documents).  Parsed
    elements are materialised once so the four outputs share one parse.
    ``mode="overwrite"`` replaces the output of an earlier run.
    """
    work_root(documents.sparkSession)  # checkpoints need its folder
    validation = ev.validate_feed(documents)
    parsed = ev.unwrap_events(documents).checkpoint()
    paths = {
        "schedule": posixpath.join(out_dir, "schedule"),
        "reservations_jsonl": posixpath.join(out_dir, "reservations_jsonl"),
        "reservations_array": posixpath.join(out_dir, "reservations_array"),
        "quarantine": posixpath.join(out_dir, "quarantine"),
    }
    write_json_lines(validation.where(~F.col("valid")).select("file_name"), paths["quarantine"], mode=mode)
    write_csv(ev.flatten_schedule(parsed), paths["schedule"], mode=mode)
    reservations = ev.flatten_reservations(parsed, keep="all")
    write_json_lines(reservations, paths["reservations_jsonl"], mode=mode)
    written = spark.read.schema(FLAT_RESERVATION).json(paths["reservations_jsonl"])
    write_json_array(written, paths["reservations_array"], mode=mode)
    return paths


def event_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion job: flat files out, flat reservations returned."""
    out = job_folder(spark, "event_feed_flatten", data_dir)
    paths = flatten_feed_to_files(spark, feed(spark, data_dir), out, mode="overwrite")
    return spark.read.schema(FLAT_RESERVATION).json(paths["reservations_jsonl"])


def nest_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.nest_schedule(schedule_rows(spark, data_dir))


def nest_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.nest_confirmed(reservation_rows(spark, data_dir))


def nest_waitlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.nest_waitlist(reservation_rows(spark, data_dir))


def nest_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.nest_reservations(reservation_rows(spark, data_dir), how="full")


def nested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    reserved = ev.nest_reservations(reservation_rows(spark, data_dir), how="full")
    schedule = ev.nest_schedule(schedule_rows(spark, data_dir))
    return ev.assemble_events(reserved, schedule, how="full")


def event_nest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild nested documents and write one JSON document per event."""
    out = posixpath.join(job_folder(spark, "event_nest_job", data_dir), "documents")
    write_json_lines(nested_events(spark, data_dir), out, mode="overwrite")
    return spark.read.schema(NESTED_EVENT).json(out)


def event_nest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.strict_events(nested_events(spark, data_dir))


def upsert_latest(spark: SparkSession, updates: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Merge event elements into a table with one row per ``event_id``, newest winning.

    The table is Parquet, split into ``buckets`` by a hash of the id (keep the
    number for the life of a table).  A merge replaces only the buckets that
    hold updated events.  Merging the same files again yields the same rows.
    """
    work_root(spark)  # checkpoints need its folder
    cols = ["event_id", "file_name", "wrapper_pos", "event_pos", "reserved", "schedule"]
    bucket = F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")
    merged = updates.select(*cols)
    schema = merged.withColumn("bucket", bucket).schema
    try:
        stored = spark.read.schema(schema).parquet(table)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        touched = updates.select(bucket.alias("bucket")).distinct()
        merged = merged.unionByName(stored.join(touched, "bucket", "leftsemi").select(*cols))
    # The checkpoint holds the merged rows while the files they came from are replaced.
    latest = ev.latest_events(merged).select(*cols, bucket.alias("bucket")).repartition("bucket").checkpoint()
    latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)
    return spark.read.schema(schema).parquet(table).drop("bucket")


def event_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    table = posixpath.join(job_folder(spark, "event_upsert_latest", data_dir), "events_latest")
    latest = upsert_latest(spark, elements(spark, data_dir), table)
    return latest.select("event_id", "file_name", "reserved", "schedule")


def keep_history(spark: SparkSession, updates: DataFrame, folder: str, buckets: int = 64) -> DataFrame:
    """Add event elements to the history below ``folder`` and return all versions of all events.

    ``deliveries`` holds every element once and ``history`` the versions, both split
    into ``buckets`` by a hash of the event id (keep the number for the life of a
    history).  Only buckets that hold updated events are replaced, so later files close
    current versions and add new ones, files that come out of order find their place,
    and files that were added before change nothing.
    """
    work_root(spark)  # checkpoints need its folder
    cols = ["event_id", "file_name", "wrapper_pos", "event_pos", "reserved", "schedule"]
    place = ["event_id", "file_name", "wrapper_pos", "event_pos"]
    bucket = F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")
    fresh = updates.where(F.col("event_id").isNotNull()).select(*cols, bucket.alias("bucket")).checkpoint()
    touched = fresh.select("bucket").distinct()
    deliveries, history = posixpath.join(folder, "deliveries"), posixpath.join(folder, "history")

    def replace(rows: DataFrame, path: str) -> None:
        rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

    stored = read_stored(spark, deliveries, fresh.schema)
    if stored is not None:
        older = stored.join(touched, "bucket", "leftsemi").join(fresh.select(*place), place, "left_anti").select(*fresh.columns)
        # The checkpoint holds the merged rows while the files they came from are replaced.
        fresh = fresh.unionByName(older).checkpoint()
    replace(fresh, deliveries)
    versions = ev.event_versions(fresh).withColumn("bucket", bucket)
    replace(versions, history)
    return spark.read.schema(versions.schema).parquet(history).drop("bucket")


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_history(spark, elements(spark, data_dir), posixpath.join(job_folder(spark, "event_version_history", data_dir), "events"))


def schedule_cost_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.schedule_cost_by_city(schedule_rows(spark, data_dir))


def city_slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.city_slot_totals(ev.latest_events(elements(spark, data_dir)))


# Expected-result SQL (DuckDB dialect, tables as views named after the inputs).
SCHEDULE_COST_BY_CITY_SQL = """
SELECT city_key, count(*) AS entries, count(cost_value) AS priced_entries, avg(cost_value) AS mean_cost,
       min(day) AS first_date, max(day) AS last_date
FROM (
  SELECT lower(trim(city)) AS city_key,
         TRY_CAST(replace(trim(cost), ',', '.') AS DOUBLE) AS cost_value,
         coalesce(
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(date), '%d/%m/%Y') AS DATE) END) AS day
  FROM schedule_rows WHERE city IS NOT NULL)
WHERE city_key <> ''
GROUP BY city_key
"""

# Feed documents in DuckDB: valid documents and their wrapper objects.
_DOCUMENTS_SQL = """
SELECT file_name, wrappers,
       wrappers IS NOT NULL
       AND len(wrappers) = len(list_filter(wrappers, lambda x: json_type(x) = 'OBJECT'
                                           AND json_type(x -> 'event_data') = 'ARRAY')) AS valid
FROM (SELECT file_name,
             CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN [CAST(body AS JSON)]
                  WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
                  THEN CAST(CAST(body AS JSON) AS JSON[]) END AS wrappers
      FROM event_feed)
"""

_ELEMENTS_SQL = f"""
SELECT file_name, unnest(CAST(wr -> 'event_data' AS JSON[])) AS ev
FROM (SELECT file_name, unnest(wrappers) AS wr FROM ({_DOCUMENTS_SQL}) WHERE valid)
"""

EVENT_FEED_VALIDATION_SQL = f"""
SELECT file_name, coalesce(valid, false) AS valid,
       CASE WHEN valid THEN CAST(list_sum(list_transform(wrappers, lambda x: json_array_length(x -> 'event_data')))
                                 AS BIGINT) END AS events,
       CASE WHEN valid THEN CAST(len(list_distinct(list_filter(flatten(list_transform(wrappers,
            lambda x: list_transform(CAST(x -> 'event_data' AS JSON[]), lambda e: e ->> 'event_id'))),
            lambda i: i IS NOT NULL))) AS BIGINT) END AS distinct_event_ids
FROM ({_DOCUMENTS_SQL})
"""

FLATTEN_SCHEDULE_SQL = f"""
SELECT event_id, city, entry ->> 'cost' AS cost, entry ->> 'date' AS date FROM (
  SELECT event_id, city,
         unnest(CAST(json_extract(sched, '/' || replace(replace(city, '~', '~0'), '/', '~1')) AS JSON[])) AS entry
  FROM (SELECT ev ->> 'event_id' AS event_id, ev -> 'schedule' AS sched,
               unnest(json_keys(ev -> 'schedule')) AS city
        FROM ({_ELEMENTS_SQL}) WHERE json_type(ev -> 'schedule') = 'OBJECT'))
"""

WAITLIST_BY_CITY_SQL = f"""
SELECT event_id, city, CAST(sum(slots) AS BIGINT) AS total_waitlist_slots FROM (
  SELECT ev ->> 'event_id' AS event_id, wl ->> 'city' AS city, CAST(wl ->> 'slots' AS BIGINT) AS slots
  FROM (SELECT ev, unnest(CAST(ev -> 'reserved' -> 'waitlist' AS JSON[])) AS wl FROM ({_ELEMENTS_SQL})))
GROUP BY event_id, city
"""

_SIDE_ENTRIES_SQL = f"""
SELECT ev ->> 'event_id' AS event_id, 'c' AS side, x ->> 'city' AS city, x ->> 'address' AS address,
       CAST(x ->> 'slots' AS BIGINT) AS slots
FROM (SELECT ev, unnest(CAST(ev -> 'reserved' -> 'confirmed' AS JSON[])) AS x FROM ({_ELEMENTS_SQL}))
UNION ALL
SELECT ev ->> 'event_id', 'w', x ->> 'city', NULL, CAST(x ->> 'slots' AS BIGINT)
FROM (SELECT ev, unnest(CAST(ev -> 'reserved' -> 'waitlist' AS JSON[])) AS x FROM ({_ELEMENTS_SQL}))
"""

CONFIRMED_BY_CITY_SQL = f"""
SELECT event_id, city,
       list({{'address': address, 'slots': slots}} ORDER BY address NULLS FIRST, slots NULLS FIRST) AS details,
       CAST(sum(slots) AS BIGINT) AS total_confirmed_slots
FROM ({_SIDE_ENTRIES_SQL}) WHERE side = 'c' GROUP BY event_id, city
"""

FLATTEN_RESERVATIONS_SQL = f"""
SELECT event_id,
       CASE WHEN has_c THEN city END AS confirmed_city,
       CASE WHEN has_c THEN details END AS details,
       total_confirmed_slots,
       CASE WHEN has_w THEN city END AS waitlist_city,
       total_waitlist_slots
FROM (
  SELECT event_id, city, bool_or(side = 'c') AS has_c, bool_or(side = 'w') AS has_w,
         list({{'address': address, 'slots': slots}} ORDER BY address NULLS FIRST, slots NULLS FIRST)
           FILTER (WHERE side = 'c') AS details,
         CAST(sum(slots) FILTER (WHERE side = 'c') AS BIGINT) AS total_confirmed_slots,
         CAST(sum(slots) FILTER (WHERE side = 'w') AS BIGINT) AS total_waitlist_slots
  FROM ({_SIDE_ENTRIES_SQL})
  GROUP BY event_id, city, CASE WHEN city IS NULL THEN side END)
"""

FLATTEN_RESERVATIONS_CONFIRMED_SIDE_SQL = f"SELECT * FROM ({FLATTEN_RESERVATIONS_SQL}) WHERE confirmed_city IS NOT NULL"
FLATTEN_RESERVATIONS_WAITLIST_SIDE_SQL = f"SELECT * FROM ({FLATTEN_RESERVATIONS_SQL}) WHERE waitlist_city IS NOT NULL"

_LATEST_SQL = f"""
SELECT ev FROM (
  SELECT file_name, wpos, generate_subscripts(CAST(wr -> 'event_data' AS JSON[]), 1) AS epos,
         unnest(CAST(wr -> 'event_data' AS JSON[])) AS ev
  FROM (SELECT file_name, generate_subscripts(wrappers, 1) AS wpos, unnest(wrappers) AS wr
        FROM ({_DOCUMENTS_SQL}) WHERE valid))
WHERE ev ->> 'event_id' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ev ->> 'event_id' ORDER BY file_name DESC, wpos DESC, epos DESC) = 1
"""

CITY_SLOT_TOTALS_SQL = f"""
SELECT city, CAST(coalesce(sum(slots) FILTER (WHERE side = 'c'), 0) AS BIGINT) AS confirmed_slots,
       CAST(coalesce(sum(slots) FILTER (WHERE side = 'w'), 0) AS BIGINT) AS waitlist_slots,
       count(DISTINCT event_id) AS events
FROM ({_SIDE_ENTRIES_SQL.replace(_ELEMENTS_SQL, _LATEST_SQL)})
WHERE city IS NOT NULL GROUP BY city
"""
