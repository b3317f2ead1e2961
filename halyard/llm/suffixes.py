"""Passages that documents share, found from a sparse set of suffixes.

Only suffixes at words that a minimiser rule selects by content are kept, and of
those only ones whose first words recur.  Every shared passage holds such a
suffix, so only the windows of words around one are compared, by their hashes
over the whole corpus.  That finds every place of a passage, however often its
parts occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halyard.llm.repeated_phrases import recurring_keys, text_column
from halyard.llm.words import minimisers, run_hashes, split_words, whole_windows

PHRASE = 8


def shared_passages(documents: DataFrame, min_words: int = 50, shard_bytes: int = 4 << 20) -> DataFrame:
    """Runs of at least ``min_words`` words of a document (doc_id, text) that also stand in another one.

    Result: doc_id, begin_word and n_words, a row for each maximal run; overlapping
    and touching runs are one.  Words are runs without blanks or line breaks.
    Texts that are null, empty or shorter than ``min_words`` have no rows, nor has
    a text that only repeats itself.  Rows equal in doc_id and text are one document.

    Texts move once, into shards of about ``shard_bytes``; later steps read the
    same shuffle files and exchange only hashes.
    """
    before = min_words // 2 + PHRASE - 6  # a selected word comes at the latest after so many words of a passage
    common = min_words - before
    window = before + PHRASE
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    key = F.xxhash64("doc_id", "text")
    sharded = documents.select("doc_id", "text", key.alias("row"), F.pmod(key, F.lit(max(1, size // shard_bytes))).alias("_shard"))

    def selected(table: pa.Table) -> tuple:
        words = split_words(text_column(table, "text"))
        places = minimisers(words, PHRASE, window)
        places = places[whole_windows(words, common)[places]] if len(places) else places
        return words, places, run_hashes(words.hashes, common)[places].astype(np.int64)

    def beginnings(table: pa.Table) -> pa.Table:
        values, counts = np.unique(selected(table)[2], return_counts=True)
        return pa.table({"_shard": pa.repeat(table.column("_shard")[0], len(values)), "window": values, "n": counts})

    def windows(texts: pa.Table, recurring: pa.Table) -> pa.Table:
        """Each window around a suffix whose first words recur, with the least and the greatest key of the rows that hold it."""
        words, places, hashes = selected(texts)
        places = places[np.isin(hashes, recurring.column("window").to_numpy())]
        marks = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(marks, np.maximum(places - before, 0), 1)
        np.add.at(marks, places + 1, -1)
        near = np.flatnonzero((np.cumsum(marks[:-1]) > 0) & whole_windows(words, min_words))
        found = run_hashes(words.hashes, min_words)[near].astype(np.int64) if len(near) else near
        rows = texts.column("row").to_numpy()[np.searchsorted(words.first, near, side="right") - 1]
        order = np.lexsort((rows, found))
        found, rows = found[order], rows[order]
        first = np.flatnonzero(np.diff(found, prepend=found[:1] - 1))  # of each window
        last = np.append(first[1:], len(found))[: len(first)] - 1
        shard = pa.array(np.full(len(first), texts.column("_shard")[0].as_py() if len(texts) else 0))
        return pa.table({"_shard": shard, "window": found[first], "least": rows[first], "greatest": rows[last]})

    def runs(texts: pa.Table, shared: pa.Table) -> pa.Table:
        texts = texts.take(pa.array(np.unique(texts.column("row").to_numpy(), return_index=True)[1]))
        words = split_words(text_column(texts, "text"))
        n = len(words.hashes)
        marks = np.zeros(n + 1, np.int64)
        if len(shared) and n >= min_words:
            known = np.isin(run_hashes(words.hashes, min_words).astype(np.int64), shared.column("window").to_numpy())
            starts = np.flatnonzero(known & whole_windows(words, min_words)[: len(known)])
            marks[starts] += 1
            marks[starts + min_words] -= 1
        inside = np.cumsum(marks) > 0  # never after the last word
        opens = np.zeros(n + 1, bool)
        opens[words.first] = True
        begins = np.flatnonzero(inside & (opens | ~np.append(False, inside[:-1])))
        ends = np.flatnonzero(np.append(False, inside[:-1]) & (opens | ~inside))
        text = np.searchsorted(words.first, begins, side="right") - 1
        doc_ids = texts.column("doc_id").take(pa.array(text)).cast(pa.int64())
        return pa.table({"doc_id": doc_ids, "begin_word": begins - words.first[text], "n_words": ends - begins})

    by_shard = sharded.groupBy("_shard")
    recurring = recurring_keys(by_shard.applyInArrow(beginnings, "_shard bigint, window bigint, n bigint"), "window")
    located = by_shard.cogroup(recurring.groupBy("_shard")).applyInArrow(windows, "_shard bigint, window bigint, least bigint, greatest bigint")
    same = Window.partitionBy("window")  # a window has one row for each shard at most
    rows = located.withColumns({"first": F.min("least").over(same), "last": F.max("greatest").over(same)})
    shared = rows.where("first != last").select("_shard", "window")
    return by_shard.cogroup(shared.groupBy("_shard")).applyInArrow(runs, "doc_id bigint, begin_word bigint, n_words bigint")
