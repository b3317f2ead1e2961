"""Removal of repeated passages with automata of recurring phrases.

Each window of words chooses one short phrase by its content alone, so equal
windows choose equal phrases.  Phrases that recur anywhere in the corpus are
compiled into an Aho-Corasick automaton for every shard of documents that has
them, which then reads the shard's texts and locates each occurrence.  Windows
around an occurrence are counted over the corpus, and the words of those that
recur are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.words import minimisers, run_hashes, single_spaced, split_words, whole_windows

PHRASE = 8


def text_column(table: pa.Table, name: str) -> pa.Array:
    """A string column of a table in one piece."""
    column = table.column(name).cast(pa.large_string()).combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


def recurring_keys(counted: DataFrame, key: str) -> DataFrame:
    """Keys that occur at least twice over all shards, for each shard that has them."""
    total = F.sum("n").over(Window.partitionBy(key))  # a key has one row for each shard at most
    return counted.withColumn("total", total).where("total > 1").select("_shard", key)


def remove_repeated_passages(df: DataFrame, text: str = "text", window: int = 35, shard_bytes: int = 4 << 20) -> DataFrame:
    """Remove every word that lies in a window of words which also begins somewhere else.

    Words are runs without blanks or line breaks.  A window is ``window``
    consecutive words of one text; it recurs if the same words begin at any other
    place, in the same text or another.  All windows are judged on the input.
    The text column then holds the kept words joined by one blank, and the columns
    n_words and n_removed (bigint) are added or replaced.  A null text has no
    words and becomes empty.  Repeated rows are repeats of each other, so those of
    ``window`` words or more lose all of them.

    Texts move once, into shards of about ``shard_bytes``; later steps read the
    same shuffle files and exchange only phrases and window hashes.
    """
    kept = [c for c in df.columns if c not in ("n_words", "n_removed")]
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(1, size // shard_bytes)
    sharded = df.select(*kept, F.pmod(F.xxhash64(*kept), F.lit(shards)).alias("_shard"))

    def phrases(table: pa.Table) -> pa.Table:
        words = split_words(text_column(table, text))
        chosen = minimisers(words, PHRASE, window)
        data, begins = single_spaced(text_column(table, text))
        raw, ends = data.tobytes(), np.append(begins, len(data))[chosen + PHRASE].tolist()
        found = pa.array([raw[a:b] for a, b in zip(begins[chosen].tolist(), ends, strict=True)], pa.binary())
        counts = found.value_counts()
        shard = pa.repeat(table.column("_shard")[0], len(counts))
        return pa.table({"_shard": shard, "phrase": counts.field("values"), "n": counts.field("counts")})

    def windows(texts: pa.Table, recurring: pa.Table) -> pa.Table:
        import ahocorasick

        empty = pa.table({"_shard": pa.array([], pa.int64()), "window": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        if not len(texts) or not len(recurring):
            return empty
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in recurring.column("phrase").to_pylist():
            automaton.add_word(" " + phrase.decode("latin-1"))  # one character for each byte
        automaton.make_automaton()
        words = split_words(text_column(texts, text))
        data, begins = single_spaced(text_column(texts, text))
        ends = np.fromiter((end for end, _ in automaton.iter(" " + data.tobytes().decode("latin-1"))), np.int64)
        after = np.searchsorted(begins, ends)  # the word after the phrase
        marks = np.zeros(len(begins) + 1, np.int64)
        np.add.at(marks, np.maximum(after - window, 0), 1)
        np.add.at(marks, after - PHRASE + 1, -1)
        near = np.flatnonzero((np.cumsum(marks[:-1]) > 0) & whole_windows(words, window))
        hashes, counts = np.unique(run_hashes(words.hashes, window)[near], return_counts=True)
        shard = pa.repeat(texts.column("_shard")[0], len(hashes))
        return pa.table({"_shard": shard, "window": hashes.astype(np.int64), "n": counts}) if len(hashes) else empty

    schema = T.StructType([sharded.schema[c] for c in kept if c != text]).add(text, T.StringType()).add("n_words", T.LongType()).add("n_removed", T.LongType())

    def remove(texts: pa.Table, recurring: pa.Table) -> pa.Table:
        column = text_column(texts, text)
        words = split_words(column)
        n = len(words.hashes)
        marks = np.zeros(n + 1, np.int64)
        if len(recurring) and n >= window:
            known = np.isin(run_hashes(words.hashes, window).astype(np.int64), recurring.column("window").to_numpy())
            starts = np.flatnonzero(known & whole_windows(words, window)[: len(known)])
            marks[starts] += 1
            marks[starts + window] -= 1
        gone = np.cumsum(marks[:-1]) > 0
        data, begins = single_spaced(column)
        stays = data[np.repeat(~gone, np.diff(np.append(begins, len(data))))].tobytes()
        sizes = np.concatenate([[0], np.cumsum(np.where(gone, 0, words.ends - words.starts + 1))])[words.first]
        texts_left = [stays[a : max(a, b - 1)].decode() for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True)]
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        columns = {c: texts.column(c) for c in kept if c != text}
        return pa.table(columns | {text: pa.array(texts_left, pa.string()), "n_words": words.counts, "n_removed": removed})

    by_shard = sharded.groupBy("_shard")
    counted = by_shard.applyInArrow(phrases, "_shard bigint, phrase binary, n bigint")
    located = by_shard.cogroup(recurring_keys(counted, "phrase").groupBy("_shard")).applyInArrow(windows, "_shard bigint, window bigint, n bigint")
    return by_shard.cogroup(recurring_keys(located, "window").groupBy("_shard")).applyInArrow(remove, schema).select(*kept, "n_words", "n_removed")
