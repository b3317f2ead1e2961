"""Benchmark questions in a corpus, also with other numbers, names or units.

Texts and benchmark items are put into a canonical form in which numbers, names
and units are typed placeholders.  Windows of canonical words are matched by a
hash join, and a match counts if the values in its placeholders correspond one to
one, as they do when a question was only given new values.  A capital that opens a
sentence may or may not make a name, so windows are matched in both readings.
Runs of literal words are matched beside them, which finds copies of items that
are short or mostly numbers, and parts of long ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.words import hash_ranges, mix, run_hashes, slices, split_words

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer "
    "kilometers mg g kg t lb lbs oz gram grams kilogram kilograms ton tons pound pounds ounce ounces ml cl l litre litres liter liters "
    "gallon gallons s sec secs second seconds min mins minute minutes h hr hrs hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros usd eur percent mph kmh degrees celsius fahrenheit watt watts kw kwh volt volts joule joules"
).split()
NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))
_APART = np.array([not (i >= 128 or chr(i).isalnum()) for i in range(256)])
_STOPS = np.isin(np.arange(256), [ord(x) for x in ".!?:;\n\"("])
_DIGIT = np.isin(np.arange(256), [ord(x) for x in "0123456789"])
_UNITS = split_words(pa.array(UNITS)).hashes
BUCKETS = 1 << 20
#: Literal words in a row that make a copy; of a shorter item, all its words.
COPIED = 13


def canonical(column: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray, np.ndarray]:
    """Canonical words of each text in two readings, and its literal words in lower case.

    A reading is the form of each word and the hash of its value if it is a
    placeholder (else 0); in the second one capitals that open a sentence make
    names, too.  Then follow the index of each text's first canonical word, the
    literal words and the index of each text's first literal word.
    """
    words = split_words(column, separator=_APART)
    data, starts, ends = words.data, words.starts, words.ends
    if not len(starts):
        return [(words.hashes, words.hashes)] * 2, words.first, words.hashes, words.first
    lower = data.copy()
    lower[(data >= 65) & (data <= 90)] += 32
    literal = hash_ranges(lower, starts, ends)
    number = np.add.reduceat(np.append(_DIGIT[data], False).astype(np.int32), np.stack([starts, ends], axis=1).ravel())[::2] > 0
    begins = np.zeros(len(starts), bool)
    begins[words.first[:-1][words.counts > 0]] = True
    stops = np.concatenate([[0], np.cumsum(_STOPS[data])])
    opens = begins.copy()
    opens[1:] |= stops[starts[1:]] > stops[ends[:-1]]
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = number[:-1] & ~begins[1:]
    capital = (data[starts] >= 65) & (data[starts] <= 90) & ~number
    unit = after_number & np.isin(literal, _UNITS)
    keep = ~(number & after_number)  # 3,000 and 3.5 are one number, as 3 is
    readings = []
    for name in (capital & ~opens, capital):
        form = literal.copy()
        for mask, kind in ((name, NAME), (number, NUMBER), (unit, UNIT)):
            form[mask] = kind
        values = np.where(number | name | unit, literal | np.uint64(1), np.uint64(0))
        readings.append((form[keep], np.add.reduceat(values, np.flatnonzero(keep))))
    return readings, np.concatenate([[0], np.cumsum(keep)])[words.first], literal, words.first


def _windows(df: DataFrame, kept: list[str], size: int, known: DataFrame | None = None) -> DataFrame:
    """Windows of the texts: ``kept`` columns, window (a hash), at, slots and copied.

    Those of canonical words have ``size`` words, half of which are not
    placeholders, and copied is 0.  Runs of literal words have their length there.
    With ``known`` windows of items, only ones that may equal one of them are kept.
    """
    shared = None
    if known is not None:  # at most BUCKETS short rows and COPIED lengths, whatever the size of the benchmark
        buckets = known.select(F.shiftrightunsigned("window", 44).cast("int").alias("bucket")).distinct().toPandas()["bucket"].to_numpy()
        lengths = [r["copied"] for r in known.where("copied > 0").select("copied").distinct().collect()]
        shared = df.sparkSession.sparkContext.broadcast((buckets, lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.full(BUCKETS, shared is None)
        lengths = range(1, COPIED + 1)
        if shared is not None:
            wanted[shared.value[0]] = True
            lengths = shared.value[1]

        def whole(hashes: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
            """Mask of the runs that lie in one text and may be wanted."""
            return (rows[length - 1 :] == rows[: len(hashes)]) & wanted[(hashes >> np.uint64(44)).astype(np.int64)]

        for batch in batches:
            for part in slices(batch, "text"):
                readings, first, literal, first_literal = canonical(part.column("text"))

                def table(rows: np.ndarray, at: np.ndarray, window: np.ndarray, slots: list, copied: int, part: pa.RecordBatch = part) -> pa.RecordBatch:
                    columns = {c: part.column(c).take(pa.array(rows)) for c in kept}
                    columns |= {"window": window.astype(np.int64), "at": at, "slots": pa.array(slots, pa.list_(pa.int64())), "copied": np.full(len(at), copied)}
                    return pa.RecordBatch.from_pydict(columns)

                rows = np.repeat(np.arange(len(part)), np.diff(first))
                seen = None
                for form, values in readings:
                    hashes = run_hashes(form, size)
                    if not len(hashes):
                        break
                    slots = np.concatenate([[0], np.cumsum(values != 0)])
                    fits = whole(hashes, rows, size) & (2 * (slots[size:] - slots[:-size]) <= size)
                    at = np.flatnonzero(fits if seen is None else fits & (hashes != seen))
                    seen = hashes
                    filled = values[values != 0].astype(np.int64)
                    yield table(rows[at], at - first[rows[at]], hashes[at], [filled[slots[i] : slots[i + size]] for i in at.tolist()], 0)
                counts = np.diff(first_literal)
                rows = np.repeat(np.arange(len(part)), counts)
                for length in lengths:
                    hashes = run_hashes(literal, length)
                    if not len(hashes):
                        continue
                    at = np.flatnonzero(whole(hashes, rows, length))
                    if shared is None and length < COPIED:  # of an item, only the whole
                        at = at[counts[rows[at]] == length]
                    yield table(rows[at], at - first_literal[rows[at]], hashes[at], [[]] * len(at), length)

    schema = ", ".join(f"{c} bigint" for c in kept) + ", window bigint, at bigint, slots array<bigint>, copied bigint"
    return df.select(*kept, "text").mapInArrow(run, schema)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, size: int = 8, share: float = 0.5) -> DataFrame:
    """Documents (doc_id, text) that hold items of a benchmark (item_id, text): a row for each pair.

    Result: doc_id, text_key (a hash that tells texts with one id apart), item_id,
    matched (the share of the item's windows found) and exact (whether all values
    are the item's own).  A pair counts from ``share`` on, and whatever the share if
    the text has ``COPIED`` words of the item in a row, or all words of a shorter
    item.  Null and empty texts have no windows.  Repeated rows count once.
    """
    items = _windows(benchmark.withColumn("item_id", F.col("item_id").cast("bigint")).dropDuplicates(["item_id", "text"]), ["item_id"], size).checkpoint()
    places = lambda of: F.countDistinct(F.when(of, F.col("at")))
    totals = items.groupBy("item_id").agg(places(F.col("copied") == 0).alias("windows"), places(F.col("copied") > 0).alias("runs"))
    texts = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    found = _windows(texts, ["doc_id", "text_key"], size, items).drop("at", "copied")
    met = found.withColumnRenamed("slots", "values").join(items, "window")
    distinct = lambda column: F.size(F.array_distinct(column))
    one_to_one = (distinct(F.arrays_zip("values", "slots")) == distinct("values")) & (distinct("values") == distinct("slots"))
    return (
        met.where(one_to_one)
        .groupBy("doc_id", "text_key", "item_id", "copied", "at").agg(F.max(F.col("values") == F.col("slots")).alias("exact"))
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.count_if(F.col("copied") == 0).alias("found"), F.count_if(F.col("copied") > 0).alias("copies"), F.min("exact").alias("exact"))
        .join(totals, "item_id")
        .withColumn("matched", F.greatest(F.try_divide("found", "windows"), F.try_divide("copies", "runs")))
        .where((F.col("matched") >= share) | (F.col("copies") > 0)).select("doc_id", "text_key", "item_id", "matched", "exact")
    )
