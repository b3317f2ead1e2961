"""Property tests over generated inputs: conservation, round trips, partition independence."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from halyard.operators import events as ev
from halyard.operators import market
from halyard.sources.events import FLAT_RESERVATION
from halyard.sources.quotes import QUOTE_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up city names, including case and blank variants and a non-ASCII name.
cities = st.sampled_from(["Oslo", "oslo", "Oslo ", "Lima", "Łomira", None])
slots = st.one_of(st.none(), st.integers(0, 50))
confirmed = st.lists(st.fixed_dictionaries({"address": st.sampled_from(["1 Elm", "2 Oak", None]),
                                            "city": cities, "slots": slots}), max_size=4)
waitlist = st.lists(st.fixed_dictionaries({"city": cities, "slots": slots}), max_size=4)
event = st.fixed_dictionaries({
    "event_id": st.sampled_from(["e1", "e2", "e3"]),
    "reserved": st.one_of(st.none(), st.fixed_dictionaries({"confirmed": confirmed, "waitlist": waitlist})),
    "schedule": st.one_of(st.none(), st.dictionaries(st.sampled_from(["Oslo", "Lima", "St. Paul"]),
                                                      st.lists(st.fixed_dictionaries(
                                                          {"cost": st.sampled_from(["010", "a]},{b", ""]),
                                                           "date": st.just("2024-01-01")}), max_size=2),
                                                      max_size=3)),
})
documents = st.lists(st.lists(event, max_size=4), min_size=1, max_size=3)


def _feed(spark, docs):
    rows = [(f"f{i}", json.dumps({"event_data": d})) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "file_name string, body string")


@SETTINGS
@given(docs=documents)
def test_slot_totals_are_conserved(spark, docs):
    els = ev.unwrap_events(_feed(spark, docs))
    flat = ev.flatten_reservations(els).collect()
    total = sum(x["slots"] or 0 for d in docs for e in d
                for side in ("confirmed", "waitlist") for x in ((e["reserved"] or {}).get(side) or []))
    assert sum((r.total_confirmed_slots or 0) + (r.total_waitlist_slots or 0) for r in flat) == total
    entries = sum(len(lst) for d in docs for e in d for lst in (e["schedule"] or {}).values())
    assert ev.flatten_schedule(els).count() == entries


@SETTINGS
@given(docs=documents)
def test_nest_after_flatten_keeps_confirmed_entries(spark, docs):
    els = ev.unwrap_events(_feed(spark, docs))
    flat = spark.createDataFrame(ev.flatten_reservations(els).collect(), FLAT_RESERVATION)
    nested = {r.event_id: [tuple(x) for x in r.confirmed] for r in ev.nest_confirmed(flat).collect()}
    want = {}
    for d in docs:
        for e in d:
            for x in ((e["reserved"] or {}).get("confirmed") or []):
                if x["city"]:
                    want.setdefault(e["event_id"], []).append((x["city"], x["address"], x["slots"]))
    assert {k: sorted(v, key=str) for k, v in nested.items()} == {k: sorted(v, key=str) for k, v in want.items()}


quote_rows = st.lists(st.tuples(st.sampled_from(["AAA", "BBB"]), st.integers(0, 40),
                                st.integers(0, 30), st.integers(1, 30)), min_size=1, max_size=30)


@SETTINGS
@given(rows=quote_rows, parts=st.integers(1, 5))
def test_market_results_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=d), float(o), float(o + 5), float(max(o - 5, 0)),
             float(c), float(c), 100.0) for s, d, o, c in rows]
    df = spark.createDataFrame(data, QUOTE_SCHEMA)
    one = market.clean_quotes(df.coalesce(1))
    many = market.clean_quotes(df.repartition(parts))
    def rows_of(df):
        return sorted(str(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in df.collect())

    for op in (market.intraday_volatility, market.overnight_volatility, market.monthly_returns, market.max_drawdown):
        assert rows_of(op(one)) == rows_of(op(many))
