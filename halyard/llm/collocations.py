"""Phrases whose words stand together more often than their parts alone would suggest.

Texts become a weighted de Bruijn graph.  Every word opens one edge, which holds
the word and up to three that follow it in the same piece of text; edges with
three words in common overlap in a node.  Only edges are counted over the corpus.
The count of a shorter phrase is the flow out of its node: the edges that begin
with it, and the edges cut short by the end of a piece.  Where nearly every way
through a phrase goes on to the same longer one, the path is compacted: only the
longer phrase stays.

No frequent phrase holds a rare pair of words, so an edge ends at a rare pair as at
the end of a piece.  The frequent pairs are counted first and marked in a bitmap of
fixed size.  Pairs that share a mark only leave some edges longer than need be.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halyard.llm.words import Words, hash_ranges, mix, slices, split_words
from halyard.sources.tables import work_root

LONGEST = 4
#: Text that a task takes at once; what is derived from it needs about 50 times as much memory.
SLICE_BYTES = 2 << 20
#: Bits that mark the frequent pairs: 32 MB, whatever the size of the corpus.
MARKS = 1 << 28
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[0x20, 0x09]] = True


def _distinct(values: np.ndarray) -> np.ndarray:
    """Small numbers that tell different values apart."""
    return pd.factorize(values)[0].astype(np.int64)


def _positions(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts, the number of each word's text, whether the next word follows in the same piece, and a hash of both."""
    words = split_words(batch.column("text"), lower=True, separator=_SEPARATORS)
    row = np.repeat(np.arange(len(batch)), words.counts)
    piece = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.starts] + row
    follows = np.append(piece[1:] == piece[:-1], False)[: len(row)]
    names = [x.encode() for x in batch.column("lang").to_pylist()]
    ends = np.cumsum([len(x) for x in names]).astype(np.int64)
    language = hash_ranges(np.frombuffer(b"".join(names), np.uint8), np.append(0, ends[:-1])[: len(names)], ends)
    pairs = mix(words.hashes * np.uint64(3) + np.append(words.hashes[1:], np.uint64(0))[: len(row)] + language[row])
    return words, row, follows, pairs


def count_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How often each pair of neighbouring words occurs in some texts, by its hash."""
    _, _, follows, pairs = _positions(batch)
    which, pairs = pd.factorize(pairs[follows])
    return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(np.bincount(which, minlength=len(pairs)), pa.int64())], ["pair", "n"])


def count_edges(batch: pa.RecordBatch, marks: np.ndarray) -> pa.RecordBatch:
    """The edges of some texts: language, the words joined by blanks, their number, and how often they occur."""
    words, row, follows, pairs = _positions(batch)
    n = len(row)
    place = pairs & np.uint64(MARKS - 1)
    goes_on = follows & (marks[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] = 1
    inside[words.ends] -= 1
    ends = pa.py_buffer(np.append(0, np.cumsum(words.ends - words.starts)))
    letters = pa.py_buffer(words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)])
    known = pa.Array.from_buffers(pa.large_string(), n, [None, ends, letters]).dictionary_encode()
    codes = np.append(known.indices.to_numpy().astype(np.int64) + 1, np.zeros(LONGEST, np.int64))
    goes_on = np.append(goes_on, np.zeros(LONGEST, bool))
    languages = batch.column("lang").dictionary_encode()
    path = languages.indices.to_numpy().astype(np.int64)[row]
    open_, follow = np.ones(n, bool), []
    for i in range(LONGEST):
        if i:
            open_ = open_ & goes_on[i - 1 : n + i - 1]
        follow.append(np.where(open_, codes[i : n + i], 0))
        path = _distinct(path * (len(known.dictionary) + 1) + follow[-1])
    counts = np.bincount(path)
    first = np.empty(len(counts), np.int64)
    first[path] = np.arange(n)
    parts = [known.dictionary.take(pa.array(word[first] - 1, mask=word[first] == 0)) for word in follow]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()), null_handling="skip")
    size = sum((word[first] > 0).astype(np.int32) for word in follow)
    lang = batch.column("lang").take(pa.array(row[first]))
    return pa.RecordBatch.from_arrays([lang, phrases.cast(pa.string()), pa.array(size, pa.int32()), pa.array(counts, pa.int64())], ["lang", "phrase", "size", "n"])


def _large_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition in slices of about ``SLICE_BYTES``."""
    waiting, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            waiting.append(part)
            size += part.nbytes
            if size >= SLICE_BYTES:
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting, size = [], 0
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def _marked_pairs(rows: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the pairs with ``least`` occurrences; its size does not depend on the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(count_pairs, _large_slices(batches))

    frequent = rows.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.col("pair").bitwiseAND(MARKS - 1)
    words = frequent.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pair & 63 as int))")).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks.view(np.uint8)


def phrase_edges(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 30) -> DataFrame:
    """The weighted edges of the graph: lang, phrase, size (its words) and n.  Each word of the corpus opens one."""
    rows = documents.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    marks = rows.sparkSession.sparkContext.broadcast(_marked_pairs(rows, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (count_edges(part, marks.value) for part in _large_slices(batches))

    return rows.mapInArrow(count, "lang string, phrase string, size int, n bigint").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def find_collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, fold_percent: int = 80, top: int = 2000) -> DataFrame:
    """The best phrases of two to four words of each language.

    Texts are lower-cased in A-Z and split at ``.,;:!?`` and line breaks into
    pieces, and these at blanks and tabs into words.  A phrase needs ``least``
    occurrences, a.  Cut in two, its parts occur l and r times; the phrase scores
    floor(2,000,000 a / (l + r)) at the cut with the lowest score, the earliest of
    equals.  A phrase is folded into a longer one that holds its words and reaches
    ``fold_percent`` of its occurrences.

    Result: lang, rank, phrase, a, l, r, n (all words of the language), score; the
    ``top`` ranks by score, then a, then phrase.  A null text has no words, a null
    language is ``und``, repeated rows count again, and other columns are ignored.
    """
    spark = documents.sparkSession
    folder = posixpath.join(work_root(spark), f"phrases-{uuid.uuid4().hex}")
    phrase_edges(documents, text, lang, least).write.parquet(posixpath.join(folder, "edges"))
    edges = spark.read.parquet(posixpath.join(folder, "edges"))
    flows = [
        edges.where(F.col("size") >= size).groupBy("lang", F.substring_index("phrase", " ", size).alias("phrase")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        for size in range(1, LONGEST)
    ]
    flows.append(edges.where((F.col("size") == LONGEST) & (F.col("n") >= least)).select("lang", "phrase", "n"))
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit(None).cast("string").alias("phrase"), "n")
    reduce(DataFrame.unionByName, [*flows, totals]).write.parquet(posixpath.join(folder, "flows"))
    stored = spark.read.parquet(posixpath.join(folder, "flows"))
    known = stored.where("phrase is not null")

    words = F.split("phrase", " ", -1)
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("cast(cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))

    # Every longer phrase tells the phrases inside it how often it occurs.
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: joined(start, length)),
    )))
    longer = phrases.where(F.size("words") > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    folded = F.expr(f"cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {int(fold_percent)}")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(folded, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(stored.where("phrase is null").select("lang", "n"), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
