"""Event jobs checked against a plain-Python reading of the same documents."""

import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halyard.operators import events as ev
from halyard.plans import events as jobs
from halyard.sources.events import read_flat_reservations_json
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _docs(d):
    t = pq.read_table(f"{d}/event_feed.parquet").to_pylist()
    out = []
    for r in t:
        try:
            doc = json.loads(r["body"])
        except (ValueError, TypeError):
            out.append((r["file_name"], None))
            continue
        if isinstance(doc, dict) and isinstance(doc.get("event_data"), list):
            out.append((r["file_name"], [doc]))
        elif isinstance(doc, list) and all(isinstance(w, dict) and isinstance(w.get("event_data"), list) for w in doc):
            out.append((r["file_name"], doc))
        else:
            out.append((r["file_name"], None))
    return out


def _elements(d):
    for f, wrappers in _docs(d):
        for wi, w in enumerate(wrappers or []):
            for ei, e in enumerate(w["event_data"]):
                yield f, wi, ei, e


def _sum(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) if vals else None


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_validation(spark, scale):
    d = data_dir(scale)
    want = {}
    for f, wrappers in _docs(d):
        if wrappers is None:
            want[f] = (False, None, None)
        else:
            ids = [e.get("event_id") for w in wrappers for e in w["event_data"]]
            want[f] = (True, len(ids), len({i for i in ids if i is not None}))
    got = {r.file_name: (r.valid, r.events, r.distinct_event_ids) for r in jobs.event_feed_validation(spark, d).collect()}
    assert got == want
    if scale == "sf0.1":
        assert any(not v[0] for v in want.values()), "expected some malformed files"


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_schedule(spark, scale):
    d = data_dir(scale)
    want = sorted(
        (e.get("event_id"), city, x.get("cost"), x.get("date"))
        for _, _, _, e in _elements(d)
        for city, lst in (e.get("schedule") or {}).items()
        for x in (lst or [])
    )
    got = sorted(tuple(r) for r in jobs.flatten_schedule(spark, d).collect())
    assert got == want


def _groups(d, side):
    g = defaultdict(list)
    for _, _, _, e in _elements(d):
        for x in ((e.get("reserved") or {}).get(side) or []):
            g[(e.get("event_id"), x.get("city"))].append(x)
    return g


def _detail_key(x):
    return ((x[0] is not None, x[0] or ""), (x[1] is not None, x[1] or 0))


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_reservations_all_modes(spark, scale):
    d = data_dir(scale)
    c, w = _groups(d, "confirmed"), _groups(d, "waitlist")
    rows = []
    for k in set(c) | set(w):
        eid, city = k
        if city is None:
            if k in c:
                rows.append((eid, None, tuple(sorted(((x.get("address"), x.get("slots")) for x in c[k]), key=_detail_key)),
                             _sum(x.get("slots") for x in c[k]), None, None))
            if k in w:
                rows.append((eid, None, None, None, None, _sum(x.get("slots") for x in w[k])))
            continue
        det = tuple(sorted(((x.get("address"), x.get("slots")) for x in c[k]), key=_detail_key)) if k in c else None
        rows.append((eid, city if k in c else None, det, _sum(x.get("slots") for x in c[k]) if k in c else None,
                     city if k in w else None, _sum(x.get("slots") for x in w[k]) if k in w else None))

    def norm(df):
        return sorted(
            ((r[0], r[1], tuple((x.address, x.slots) for x in r[2]) if r[2] is not None else None, r[3], r[4], r[5])
             for r in df.collect()), key=str)

    assert norm(jobs.flatten_reservations(spark, d)) == sorted(rows, key=str)
    assert norm(jobs.flatten_reservations_confirmed_side(spark, d)) == sorted(
        [r for r in rows if r[1] is not None], key=str)
    assert norm(jobs.flatten_reservations_waitlist_side(spark, d)) == sorted(
        [r for r in rows if r[4] is not None], key=str)
    # Slot totals are conserved.
    total = sum(x.get("slots") or 0 for g in (c, w) for lst in g.values() for x in lst)
    assert sum((r[3] or 0) + (r[5] or 0) for r in rows) == total


@pytest.mark.parametrize("scale", SCALES)
def test_latest_and_city_totals(spark, scale, tmp_path):
    d = data_dir(scale)
    latest = {}
    for f, wi, ei, e in _elements(d):
        eid = e.get("event_id")
        if eid is None:
            continue
        if eid not in latest or (f, wi, ei) > latest[eid][0]:
            latest[eid] = ((f, wi, ei), e)
    got = {r.event_id: r.file_name for r in jobs.event_upsert_latest(spark, d).collect()}
    assert got == {k: v[0][0] for k, v in latest.items()}
    # A second merge of the same files leaves the table unchanged.
    again = jobs.event_upsert_latest(spark, d)
    assert again.count() == len(latest)
    # The folder itself holds one row per event, and an older delivery never wins.
    table = str(tmp_path / "events")
    elements = jobs.elements(spark, d)
    for part in (elements, elements.where("file_name < 'm'"), elements):
        jobs.upsert_latest(spark, part, table)
        rows = spark.read.parquet(table).select("event_id", "file_name").collect()
        assert sorted(map(tuple, rows)) == sorted((k, v[0][0]) for k, v in latest.items())
    tot = defaultdict(lambda: [0, 0, set()])
    for eid, (_, e) in latest.items():
        for i, side in enumerate(("confirmed", "waitlist")):
            for x in ((e.get("reserved") or {}).get(side) or []):
                if x.get("city") is None:
                    continue
                tot[x["city"]][i] += x.get("slots") or 0
                tot[x["city"]][2].add(eid)
    want = {k: (v[0], v[1], len(v[2])) for k, v in tot.items()}
    got = {r.city: (r.confirmed_slots, r.waitlist_slots, r.events) for r in jobs.city_slot_totals(spark, d).collect()}
    assert got == want


def _flat(d):
    return pq.read_table(f"{d}/reservation_rows.parquet").to_pylist(), pq.read_table(f"{d}/schedule_rows.parquet").to_pylist()


def _nkey(t):
    return tuple((v is not None, v if v is not None else "") for v in t)


@pytest.mark.parametrize("scale", SCALES)
def test_nest_job(spark, scale):
    d = data_dir(scale)
    res, sch = _flat(d)
    conf, wait, sched = defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in res:
        if r["event_id"] is None:
            continue
        if r["confirmed_city"]:
            for x in r["details"] or []:
                conf[r["event_id"]].append((r["confirmed_city"], x["address"], x["slots"]))
        if r["waitlist_city"]:
            wait[r["event_id"]].append((r["waitlist_city"], r["total_waitlist_slots"]))
    for r in sch:
        if r["event_id"] is not None and r["city"]:
            sched[r["event_id"]][r["city"]].append((r["date"], r["cost"]))
    ids = set(conf) | set(wait) | set(sched)
    want = {
        i: (tuple(sorted(conf.get(i, []), key=_nkey)), tuple(sorted(wait.get(i, []), key=_nkey)),
            tuple(sorted((c, tuple((co, da) for da, co in sorted(v, key=_nkey))) for c, v in sched.get(i, {}).items())))
        for i in ids
    }
    got = {
        r.event_id: (tuple(tuple(x) for x in r.reserved.confirmed), tuple(tuple(x) for x in r.reserved.waitlist),
                     tuple(sorted((k, tuple(tuple(x) for x in v)) for k, v in r.schedule.items())))
        for r in jobs.event_nest_job(spark, d).collect()
    }
    assert got == want
    strict = {r.event_id for r in jobs.event_nest_strict(spark, d).collect()}
    assert strict == {i for i, v in want.items() if v[0] and v[1] and v[2]}
    assert {r.event_id for r in jobs.nest_reservations(spark, d).collect()} == set(conf) | set(wait)


def _array_rows(folder):
    """Rows of the one array that the part files form when joined in name order."""
    return json.loads("".join(part.read_text() for part in sorted(Path(folder).glob("part-*"))))


def test_flatten_job_files(spark, scratch_dir):
    d = data_dir("sf0.1")
    docs = jobs.feed(spark, d)
    paths = jobs.flatten_feed_to_files(spark, docs, f"{scratch_dir}/flat")
    expect = jobs.flatten_reservations(spark, d)
    expected_rows = sorted(expect.toJSON().collect())
    assert _array_rows(paths["reservations_array"]) == [json.loads(row) for row in expected_rows]
    from_lines = read_flat_reservations_json(spark, paths["reservations_jsonl"])
    assert from_lines.columns == expect.columns
    sched = spark.read.option("header", True).schema("event_id string, city string, cost string, date string").csv(
        paths["schedule"])
    assert sched.count() == jobs.flatten_schedule(spark, d).count()
    bad = {r.file_name for r in spark.read.json(paths["quarantine"]).collect()}
    assert bad == {f for f, w in _docs(d) if w is None}
    # A plain rerun refuses to write over the output; an overwrite run replaces it.
    with pytest.raises(Exception):
        jobs.flatten_feed_to_files(spark, docs, f"{scratch_dir}/flat")
    jobs.flatten_feed_to_files(spark, docs, f"{scratch_dir}/flat", mode="overwrite")
    assert len(_array_rows(paths["reservations_array"])) == len(expected_rows)


@pytest.mark.parametrize("rows", [0, 1, 2, 120_000])
def test_rows_form_one_json_array(spark, tmp_path, rows):
    from halyard.sources.sinks import write_json_array

    numbers = spark.range(rows, numPartitions=5).select("id", (F.col("id") % 3).cast("string").alias("text"))
    path = str(tmp_path / "array")
    write_json_array(numbers, path)
    assert sorted(r["id"] for r in _array_rows(path)) == list(range(rows))


def test_fixture_document(spark):
    # Made-up document with a cost that looks like JSON punctuation, an empty
    # city list, a NULL reservation block and a repeated waitlist city.
    body = json.dumps({"event_data": [
        {"event_id": "e1", "reserved": {
            "confirmed": [{"address": "1 Elm", "city": "Oslo", "slots": 2}, {"address": "2 Oak", "city": "Oslo", "slots": 3},
                          {"address": "3 Ash", "city": "Lima", "slots": 4}],
            "waitlist": [{"city": "Oslo", "slots": 1}, {"city": "Oslo", "slots": 6}, {"city": "Kyiv", "slots": 8}]},
         "schedule": {"Oslo": [{"cost": "010", "date": "2020-01-01"}, {"cost": "20", "date": "2020-01-02"}],
                      "St. Paul": [{"cost": "a]},{b", "date": "2020-02-01"}]}},
        {"event_id": "e2", "reserved": {"confirmed": [{"address": "4 Fir", "city": "Lima", "slots": 9}], "waitlist": []},
         "schedule": {"Lima": [{"cost": "5", "date": "2020-03-01"}], "Oslo": []}},
        {"event_id": "e3", "reserved": None, "schedule": None}]})
    feed = spark.createDataFrame([("f1", body), ("f2", body[:40])], "file_name string, body string")
    els = ev.unwrap_events(feed)
    assert els.count() == 3
    sched = sorted(tuple(r) for r in ev.flatten_schedule(els).collect())
    assert ("e1", "St. Paul", "a]},{b", "2020-02-01") in sched and len(sched) == 4
    flat = {(r.event_id, r.confirmed_city or r.waitlist_city): (r.total_confirmed_slots, r.total_waitlist_slots)
            for r in ev.flatten_reservations(els).collect()}
    assert flat == {("e1", "Oslo"): (5, 7), ("e1", "Lima"): (4, None), ("e1", "Kyiv"): (None, 8), ("e2", "Lima"): (9, None)}


@pytest.mark.parametrize("scale", SCALES)
def test_schedule_cost_by_city_against_sql(spark, scale):
    from tests.oracle import assert_same, duck

    d = data_dir(scale)
    assert_same(jobs.schedule_cost_by_city(spark, d), duck(d), jobs.SCHEDULE_COST_BY_CITY_SQL)


def test_cost_and_date_text(spark):
    # Made-up cost and date spellings seen in delivered schedules.
    rows = [("120", "2024-05-01"), ("0120", "01/05/2024"), ("120,00", "2024-5-1"), ("", "31/02/2024"), ("TBD", None)]
    df = spark.createDataFrame(rows, "cost string, date string")
    got = df.select(ev.cost_value(F.col("cost")).alias("c"), ev.schedule_date(F.col("date")).alias("d")).collect()
    import datetime as dt
    assert [r.c for r in got] == [120.0, 120.0, 120.0, None, None]
    assert [r.d for r in got] == [dt.date(2024, 5, 1), dt.date(2024, 5, 1), None, None, None]


def test_feed_read_from_delivered_files(spark, scratch_dir):
    import os

    from halyard.sources.events import read_feed_files

    d = data_dir("sf0.1")
    folder = f"{scratch_dir}/feed_files"
    os.makedirs(folder, exist_ok=True)
    bodies = {}
    for r in pq.read_table(f"{d}/event_feed.parquet").to_pylist():
        name = r["file_name"].replace("/", "_")
        bodies[name] = r["body"]
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    docs = read_feed_files(spark, folder)
    got = {os.path.basename(r.file_name): (r.valid, r.events) for r in ev.validate_feed(docs).collect()}
    want = {r.file_name.replace("/", "_"): (r.valid, r.events) for r in jobs.event_feed_validation(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_unwrap_and_per_city_groups(spark, scale):
    d = data_dir(scale)
    want_unwrap = sorted((f, e.get("event_id"), json.dumps(e.get("reserved"), sort_keys=True),
                          json.dumps(e.get("schedule"), sort_keys=True)) for f, _, _, e in _elements(d))

    def as_json(v):
        if v is None:
            return "null"
        return json.dumps(v.asDict(recursive=True) if hasattr(v, "asDict") else
                          {k: [x.asDict() for x in lst] for k, lst in v.items()}, sort_keys=True)

    got_unwrap = sorted((r.file_name, r.event_id, as_json(r.reserved), as_json(r.schedule))
                        for r in jobs.event_unwrap(spark, d).collect())
    assert got_unwrap == want_unwrap
    c, w = _groups(d, "confirmed"), _groups(d, "waitlist")
    want_c = {k: (sorted(((x.get("address"), x.get("slots")) for x in v), key=_detail_key), _sum(x.get("slots") for x in v))
              for k, v in c.items()}
    got_c = {(r.event_id, r.city): ([(x.address, x.slots) for x in r.details], r.total_confirmed_slots)
             for r in jobs.confirmed_by_city(spark, d).collect()}
    assert got_c == want_c
    want_w = {k: _sum(x.get("slots") for x in v) for k, v in w.items()}
    assert {(r.event_id, r.city): r.total_waitlist_slots for r in jobs.waitlist_by_city(spark, d).collect()} == want_w


@pytest.mark.parametrize("scale", SCALES)
def test_nest_parts(spark, scale):
    d = data_dir(scale)
    res, sch = _flat(d)
    sched = defaultdict(lambda: defaultdict(list))
    for r in sch:
        if r["event_id"] is not None and r["city"]:
            sched[r["event_id"]][r["city"]].append((r["date"], r["cost"]))
    want_s = {e: {c: [(co, da) for da, co in sorted(v, key=_nkey)] for c, v in m.items()} for e, m in sched.items()}
    got_s = {r.event_id: {k: [tuple(x) for x in v] for k, v in r.schedule.items()}
             for r in jobs.nest_schedule(spark, d).collect()}
    assert got_s == want_s
    conf, wait = defaultdict(list), defaultdict(list)
    for r in res:
        if r["event_id"] is None:
            continue
        if r["confirmed_city"]:
            conf[r["event_id"]] += [(r["confirmed_city"], x["address"], x["slots"]) for x in r["details"] or []]
        if r["waitlist_city"]:
            wait[r["event_id"]].append((r["waitlist_city"], r["total_waitlist_slots"]))
    got_c = {r.event_id: [tuple(x) for x in r.confirmed] for r in jobs.nest_confirmed(spark, d).collect()}
    assert got_c == {k: sorted(v, key=_nkey) for k, v in conf.items() if v}
    got_w = {r.event_id: [tuple(x) for x in r.waitlist] for r in jobs.nest_waitlist(spark, d).collect()}
    assert got_w == {k: sorted(v, key=_nkey) for k, v in wait.items()}


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
@pytest.mark.parametrize("name", ["event_feed_validation", "flatten_schedule", "waitlist_by_city", "confirmed_by_city",
                                  "flatten_reservations", "flatten_reservations_confirmed_side",
                                  "flatten_reservations_waitlist_side", "city_slot_totals"])
def test_feed_queries_against_sql(spark, scale, name):
    from tests.oracle import assert_same, duck

    d = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, d), duck(d), getattr(jobs, f"{name.upper()}_SQL"))
