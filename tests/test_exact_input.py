"""Readers and writers keep values as they are; all values are made up."""

import os

import pytest
from pyspark.sql import functions as F

from halyard.functions.text import mentions_word
from halyard.operators import events as ev
from halyard.sources.events import parse_documents, read_flat_schedule_csv
from halyard.sources.sinks import write_csv
from halyard.sources.stations import parse_station_lines
from halyard.sources.tables import read_table
from tests.conftest import data_root

GOOD = '{"event_data": []}'


@pytest.mark.parametrize(
    ("body", "valid"),
    [
        (GOOD, True),
        (f" \n{GOOD}\n", True),
        (f"[{GOOD}, {GOOD}]", True),
        (f"{GOOD} tail", False),
        (f"{GOOD}{GOOD}", False),
        (GOOD + ', "complete": true}', False),
        ("{'event_data': []}", False),
        (GOOD[:-1], False),
        ("", False),
        (None, False),
    ],
)
def test_only_one_whole_json_value_is_valid(spark, body, valid):
    docs = spark.createDataFrame([(body,)], "body string")
    assert parse_documents(docs).first().valid is valid


def test_schedule_csv_comes_back_as_it_was(spark, scratch_dir):
    documents = read_table(spark, os.path.join(data_root(), "sf0.01"), "event_feed")
    made_up = [(" e1 ", "", None, 'say "x", \\ y'), ("e2", "two\nlines", "", "  ")]
    rows = ev.flatten_schedule(ev.unwrap_events(documents)).select("event_id", "city", "cost", "date")
    rows = rows.unionByName(spark.createDataFrame(made_up, rows.schema)).checkpoint()
    path = os.path.join(scratch_dir, "schedule")
    write_csv(rows, path)
    back = read_flat_schedule_csv(spark, path)
    assert rows.exceptAll(back).isEmpty() and back.exceptAll(rows).isEmpty()


def test_station_numbers_are_plain_and_names_whole(spark):
    line = "{:<11} {:>8} {:>9} {:>6} {:<2} {}"
    lines = [line.format("AA000000001", "NaN", "12.5D", "-999.9", "", "N" * 1_100_000), line.format("AA000000002", "-1.5", "20", "3.", "", "B")]
    first, second = parse_station_lines(spark.createDataFrame([(x,) for x in lines], "line string")).orderBy("sid").collect()
    assert (first.lat, first.lon, first.elev, len(first.name)) == (None, None, -999.9, 1_100_000)
    assert (second.lat, second.lon, second.elev, second.name) == (-1.5, 20.0, 3.0, "B")


def test_keywords_are_plain_text(spark):
    texts = spark.createDataFrame([("I like C++ a lot",), ("only c here",), ("and Rust",), (None,)], "text string")
    assert [r[0] for r in texts.select(mentions_word(F.col("text"), "c++", "rust")).collect()] == [True, False, True, False]


def test_quote_files_are_told_apart_by_whole_path(spark, tmp_path):
    from halyard.sources.quotes import read_quote_files

    folder = tmp_path / "new quotes+100%"
    folder.mkdir()
    files = {"one": folder / "A.csv", "two": folder / "BA.csv"}
    for price, path in enumerate(files.values(), 1):  # made-up prices
        path.write_text(f"Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,{price},{price},{price},{price},{price},5\n")
    for scheme in ("", "file:", "file://"):
        rows = read_quote_files(spark, {symbol: f"{scheme}{path}" for symbol, path in files.items()}).collect()
        assert sorted((r.symbol, r.open) for r in rows) == [("one", 1.0), ("two", 2.0)]
