"""Event files loaded once and event versions kept over several runs, on made-up documents."""

import json
import os
import random

from pyspark.sql import functions as F

from halyard.operators import events as ev
from halyard.plans.events import keep_history


def event(i, slots, cities=("Ayr", "Bo")):
    schedule = {city: [{"cost": "010", "date": "2024-01-01"}] for city in cities}
    return {"event_id": i, "reserved": {"confirmed": [{"address": "1 Way", "city": "Ayr", "slots": slots}], "waitlist": []}, "schedule": schedule}


def document(*events):
    return json.dumps({"event_data": list(events)})


def versions_of(files):
    """Versions of each event by reading the documents in order."""
    out = {}
    for name, body in sorted(files.items()):
        for e in json.loads(body)["event_data"]:
            state = (e.get("reserved"), e.get("schedule"))
            own = out.setdefault(e["event_id"], [])
            if own and own[-1][1] == state:
                own[-1][2] += 1
            else:
                own.append([name, state, 1])
    return {(i, n): (v[0], own[n][0] if n < len(own) else None, v[2]) for i, own in out.items() for n, v in enumerate(own, 1)}


def test_versions_follow_the_deliveries_in_any_order(spark, tmp_path):
    rng = random.Random(8)
    files = {}
    for number in range(12):
        events = []
        for i in rng.choices("ABCDE", k=4):
            e = event(i, rng.choice([1, 1, None]), rng.choice([("Ayr", "Bo"), ("Bo", "Ayr"), ()]))
            if rng.random() < 0.2:
                e["schedule"] = None
            events.append(e)
        files[f"f{number:02}"] = document(*events)
    names = sorted(files)
    runs = [names[:5], names[7:], names[5:7], names[3:9]]  # the third run's files belong between earlier ones
    folder, seen = str(tmp_path / "events"), {}
    for run in runs:
        seen |= {name: files[name] for name in run}
        feed = spark.createDataFrame([(name, files[name]) for name in run], "file_name string, body string")
        history = keep_history(spark, ev.unwrap_events(feed), folder, buckets=4)
        found = {(r.event_id, r.version): (r.valid_from, r.valid_to, r.deliveries) for r in history.collect()}
        assert found == versions_of(seen) and history.count() == len(found)
    latest = ev.latest_events(ev.unwrap_events(spark.createDataFrame(list(files.items()), "file_name string, body string")))
    current = history.where(F.col("valid_to").isNull())
    state = lambda r: (r.event_id, r.reserved, r.schedule)
    assert sorted(map(state, current.collect()), key=str) == sorted(map(state, latest.collect()), key=str)
