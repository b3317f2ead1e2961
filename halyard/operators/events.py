"""Event operators: nested documents to flat tables and back.

Flattening explodes the parsed documents and groups entries per event and
city; nesting groups flat rows per event into lists and maps.  Lists are
sorted (NULLs first) so results never depend on shuffle order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.sources.events import parse_documents

FLAT_COLUMNS = [
    "event_id",
    "confirmed_city",
    "details",
    "total_confirmed_slots",
    "waitlist_city",
    "total_waitlist_slots",
]


def validate_feed(feed: DataFrame) -> DataFrame:
    """Per delivered file: does it parse, how many events and distinct event ids.

    Purely per row (no shuffle).  ``events`` and ``distinct_event_ids`` are
    NULL for a file that is not a valid document.
    """
    parsed = parse_documents(feed)
    valid = F.col("valid")
    ids = F.flatten(F.transform(F.col("wrappers"), lambda w: F.transform(w["event_data"], lambda e: e["event_id"])))
    return parsed.select(
        "file_name",
        valid,
        F.when(valid, F.size(ids).cast("bigint")).alias("events"),
        F.when(valid, F.size(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))).cast("bigint")).alias(
            "distinct_event_ids"
        ),
    )


def unwrap_events(feed: DataFrame) -> DataFrame:
    """One row per event element of every valid document, repeats included.

    Adds ``wrapper_pos`` and ``event_pos`` (document order) next to
    ``file_name`` so that later deliveries can be told from earlier ones.
    Invalid documents contribute nothing.  The outer explode keeps Spark from
    inferring a pre-filter on the parsed column, which would parse each
    document a second time.
    """
    return (
        parse_documents(feed)
        .select("file_name", F.posexplode_outer("wrappers").alias("wrapper_pos", "wrapper"))
        .where(F.col("wrapper").isNotNull())
        .select("file_name", "wrapper_pos", F.posexplode("wrapper.event_data").alias("event_pos", "e"))
        .select(
            "file_name",
            "wrapper_pos",
            "event_pos",
            F.col("e.event_id").alias("event_id"),
            F.col("e.reserved").alias("reserved"),
            F.col("e.schedule").alias("schedule"),
        )
    )


def number_events(parsed: DataFrame) -> DataFrame:
    """One row per event element of parsed documents, with its ``position`` in the file.

    Positions start at 1 and count on through the wrappers of an array.
    """
    elements = F.flatten(F.transform("wrappers", lambda w: w["event_data"]))
    return (
        parsed.select("file_name", F.posexplode_outer(elements).alias("at", "e"))
        .where(F.col("at").isNotNull())
        .select("file_name", (F.col("at") + 1).cast("bigint").alias("position"), "e.event_id", "e.reserved", "e.schedule")
    )


def event_versions(deliveries: DataFrame) -> DataFrame:
    """The versions of each event: what it held, and between which files.

    Deliveries are ordered by file name and place in the file.  One starts a new
    version unless it holds the same as the one before it, whatever the order of
    the schedule's keys; going back to an older state is a new version.
    ``valid_to`` is NULL for the current version.  Rows are shuffled once, by event.
    """
    order = ["file_name", "wrapper_pos", "event_pos"]
    by_event = Window.partitionBy("event_id").orderBy(*order)
    state = F.to_json(F.struct("reserved", F.array_sort(F.map_entries("schedule")).alias("schedule")), {"ignoreNullFields": "false"})
    rows = deliveries.where(F.col("event_id").isNotNull()).withColumn("state", F.sha2(state, 256))
    started = F.when(F.lag("state").over(by_event) == F.col("state"), 0).otherwise(1)
    numbered = rows.withColumn("starts", started).withColumn("version", F.sum("starts").over(by_event).cast("int"))
    first = F.min_by(F.struct("file_name", "reserved", "schedule"), F.struct(*order))
    versions = numbered.groupBy("event_id", "version").agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
    next_from = F.lead("first.file_name").over(Window.partitionBy("event_id").orderBy("version"))
    return versions.select(
        "event_id", "version", F.col("first.file_name").alias("valid_from"), next_from.alias("valid_to"), "deliveries", "first.reserved", "first.schedule"
    )


def flatten_schedule(events: DataFrame) -> DataFrame:
    """One row per ``{cost, date}`` entry of each city of each event's schedule.

    Cities are map keys, so the output schema is fixed whatever cities occur.
    Empty city lists and empty or NULL schedules give no row.
    """
    return events.select("event_id", F.explode("schedule").alias("city", "entries")).select(
        "event_id", "city", F.inline("entries")
    )


def _side_entries(events: DataFrame) -> DataFrame:
    """Confirmed and waitlist entries of each event from one generator pass.

    ``side`` is ``'c'`` or ``'w'``; waitlist entries have a NULL address.
    """
    confirmed = F.transform(
        F.coalesce(F.col("reserved.confirmed"), F.array()),
        lambda c: F.struct(
            F.lit("c").alias("side"), c["city"].alias("city"), c["address"].alias("address"), c["slots"].alias("slots")
        ),
    )
    waitlist = F.transform(
        F.coalesce(F.col("reserved.waitlist"), F.array()),
        lambda w: F.struct(
            F.lit("w").alias("side"),
            w["city"].alias("city"),
            F.lit(None).cast("string").alias("address"),
            w["slots"].alias("slots"),
        ),
    )
    return events.select("event_id", F.inline(F.concat(confirmed, waitlist)))


def _confirmed_entries(events: DataFrame) -> DataFrame:
    return events.select("event_id", F.inline("reserved.confirmed"))


def _waitlist_entries(events: DataFrame) -> DataFrame:
    return events.select("event_id", F.inline("reserved.waitlist"))


def _sorted_details(side_is: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(side_is, F.struct("address", "slots"))))


def confirmed_by_city(events: DataFrame) -> DataFrame:
    """Per event and city: sorted ``{address, slots}`` list and the slot total."""
    return (
        _confirmed_entries(events)
        .groupBy("event_id", "city")
        .agg(
            F.sort_array(F.collect_list(F.struct("address", "slots"))).alias("details"),
            F.sum("slots").alias("total_confirmed_slots"),
        )
    )


def waitlist_by_city(events: DataFrame) -> DataFrame:
    """Per event and city: the total waitlisted slots."""
    return (
        _waitlist_entries(events)
        .groupBy("event_id", "city")
        .agg(F.sum("slots").alias("total_waitlist_slots"))
    )


def flatten_reservations(events: DataFrame, keep: str = "all") -> DataFrame:
    """Pair confirmed and waitlisted reservations city by city.

    One grouped pass over the union of both sides replaces two aggregates and
    a full outer join.  A NULL city forms a group per side and never pairs.
    ``keep`` selects which pairs to return: ``'all'`` (either side present),
    ``'confirmed'`` (cities with confirmed entries, the legacy
    export) or ``'waitlist'`` (cities with waitlist entries).
    """
    if keep not in ("all", "confirmed", "waitlist"):
        raise ValueError(f"keep must be 'all', 'confirmed' or 'waitlist', not {keep!r}")
    is_c, is_w = F.col("side") == "c", F.col("side") == "w"
    grouped = (
        _side_entries(events)
        .groupBy("event_id", "city", F.when(F.col("city").isNull(), F.col("side")).alias("null_side"))
        .agg(
            F.max(is_c).alias("has_c"),
            F.max(is_w).alias("has_w"),
            _sorted_details(is_c).alias("details"),
            F.sum(F.when(is_c, F.col("slots"))).alias("total_confirmed_slots"),
            F.sum(F.when(is_w, F.col("slots"))).alias("total_waitlist_slots"),
        )
    )
    if keep == "confirmed":
        grouped = grouped.where(F.col("has_c") & F.col("city").isNotNull())
    elif keep == "waitlist":
        grouped = grouped.where(F.col("has_w") & F.col("city").isNotNull())
    return grouped.select(
        "event_id",
        F.when(F.col("has_c"), F.col("city")).alias("confirmed_city"),
        F.when(F.col("has_c"), F.col("details")).alias("details"),
        "total_confirmed_slots",
        F.when(F.col("has_w"), F.col("city")).alias("waitlist_city"),
        "total_waitlist_slots",
    )


def latest_events(events: DataFrame) -> DataFrame:
    """The latest delivered element of each event id.

    Later means a greater ``file_name``, or the same file and a later position.
    A single grouped ``max_by`` keeps the winner without a sort of all rows.
    """
    order = F.struct("file_name", "wrapper_pos", "event_pos")
    payload = F.struct("file_name", "wrapper_pos", "event_pos", "reserved", "schedule")
    return (
        events.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.max_by(payload, order).alias("p"))
        .select("event_id", "p.file_name", "p.wrapper_pos", "p.event_pos", "p.reserved", "p.schedule")
    )


def city_slot_totals(latest: DataFrame) -> DataFrame:
    """Confirmed and waitlisted slots and event counts per city name.

    The grouping key is the city alone, which can be heavily skewed; partial
    aggregation combines each city's rows on the map side before the shuffle.
    """
    return (
        _side_entries(latest)
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.coalesce(F.sum(F.when(F.col("side") == "c", F.col("slots"))), F.lit(0)).alias("confirmed_slots"),
            F.coalesce(F.sum(F.when(F.col("side") == "w", F.col("slots"))), F.lit(0)).alias("waitlist_slots"),
            F.count_distinct("event_id").alias("events"),
        )
    )


def _usable(city: Column) -> Column:
    return city.isNotNull() & (city != "")


def nest_schedule(flat: DataFrame) -> DataFrame:
    """Flat schedule rows to one ``city -> [{cost, date}]`` map per event.

    Rows are shuffled once by event id; both grouping steps reuse that
    partitioning.  Lists are sorted by date then cost.
    """
    rows = flat.where(F.col("event_id").isNotNull() & _usable(F.col("city"))).repartition("event_id")
    per_city = rows.groupBy("event_id", "city").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("date", "cost"))),
            lambda x: F.struct(x["cost"].alias("cost"), x["date"].alias("date")),
        ).alias("entries")
    )
    return per_city.groupBy("event_id").agg(
        F.map_from_entries(F.collect_list(F.struct("city", "entries"))).alias("schedule")
    )


def nest_confirmed(flat: DataFrame) -> DataFrame:
    """Confirmed entries ``{city, address, slots}`` per event, sorted."""
    rows = flat.where(F.col("event_id").isNotNull() & _usable(F.col("confirmed_city")))
    return (
        rows.select("event_id", "confirmed_city", F.inline("details"))
        .groupBy("event_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col("confirmed_city").alias("city"), "address", "slots"))
            ).alias("confirmed")
        )
    )


def nest_waitlist(flat: DataFrame) -> DataFrame:
    """Waitlist totals ``{city, slots}`` per event, sorted."""
    rows = flat.where(F.col("event_id").isNotNull() & _usable(F.col("waitlist_city")))
    return rows.groupBy("event_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.col("waitlist_city").alias("city"), F.col("total_waitlist_slots").alias("slots"))
            )
        ).alias("waitlist")
    )


def _empty_if_null(c: Column, element_type: str) -> Column:
    return F.coalesce(c, F.array().cast(f"array<{element_type}>"))


_CONFIRMED_T = "struct<city:string,address:string,slots:bigint>"
_WAITLIST_T = "struct<city:string,slots:bigint>"


def nest_reservations(flat: DataFrame, how: str = "full") -> DataFrame:
    """Confirmed and waitlist lists per event in one ``reserved`` struct.

    ``how='full'`` keeps events with only one side (the missing list is
    empty); ``how='inner'`` keeps only events with both (legacy form).
    """
    joined = nest_confirmed(flat).join(nest_waitlist(flat), "event_id", how)
    return joined.select(
        "event_id",
        F.struct(
            _empty_if_null(F.col("confirmed"), _CONFIRMED_T).alias("confirmed"),
            _empty_if_null(F.col("waitlist"), _WAITLIST_T).alias("waitlist"),
        ).alias("reserved"),
    )


def assemble_events(reserved: DataFrame, schedule: DataFrame, how: str = "full") -> DataFrame:
    """One nested document per event from its reservations and schedule.

    With ``how='full'`` a missing side becomes empty lists or an empty map;
    ``how='inner'`` keeps only events present on both sides.
    """
    joined = reserved.join(schedule, "event_id", how)
    empty_reserved = F.struct(
        F.array().cast(f"array<{_CONFIRMED_T}>").alias("confirmed"),
        F.array().cast(f"array<{_WAITLIST_T}>").alias("waitlist"),
    )
    return joined.select(
        "event_id",
        F.coalesce(F.col("reserved"), empty_reserved).alias("reserved"),
        F.coalesce(F.col("schedule"), F.create_map().cast("map<string,array<struct<cost:string,date:string>>>")).alias(
            "schedule"
        ),
    )


def strict_events(nested: DataFrame) -> DataFrame:
    """Only events whose confirmed list, waitlist and schedule are all non-empty."""
    return nested.where(
        (F.size("reserved.confirmed") > 0) & (F.size("reserved.waitlist") > 0) & (F.size("schedule") > 0)
    )


def cost_value(cost: Column) -> Column:
    """Cost text as a number: ``120``, ``0120`` and ``120,00`` read as 120; empty or ``TBD`` is NULL."""
    return F.regexp_replace(F.btrim(cost), ",", ".").try_cast("double")


def schedule_date(text: Column) -> Column:
    """Schedule date text in ``yyyy-MM-dd`` or ``dd/MM/yyyy``; NULL when neither parses."""
    t = F.btrim(text)
    return F.coalesce(
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy")),
    )


def city_key(city: Column) -> Column:
    """City text folded for grouping: trimmed and lower-cased."""
    return F.lower(F.btrim(city))


def schedule_cost_by_city(flat: DataFrame) -> DataFrame:
    """Per normalised city: schedule entries, entries with a readable cost, mean cost, date range.

    Cities that differ only in case or surrounding blanks are one city.  The
    grouping key can be heavily skewed; every aggregate combines partially.
    """
    rows = flat.where(F.col("city").isNotNull()).select(
        city_key(F.col("city")).alias("city_key"),
        cost_value(F.col("cost")).alias("cost_value"),
        schedule_date(F.col("date")).alias("day"),
    )
    return rows.where(F.col("city_key") != "").groupBy("city_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("cost_value").alias("priced_entries"),
        F.avg("cost_value").alias("mean_cost"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
