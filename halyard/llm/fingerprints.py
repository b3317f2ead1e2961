"""Document fingerprints: one-permutation MinHash with packed low-order bits.

The shingles of a text are hashed once and dealt into bins by their high bits;
each bin keeps its least value.  Empty bins copy a full one that a fixed
sequence of hashes picks (optimal densification), and each bin stores only its
lowest bits.  The share of equal bins, corrected for chance agreement of so few
bits, estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.words import mix, shingles, slices, split_words

BINS, BITS, SHINGLE = 512, 4, 5
_EMPTY = np.uint64(2**64 - 1)


def fingerprint_matrix(column: pa.Array) -> np.ndarray:
    """The kept bits of every bin, a row for each text; a text without words has -1 everywhere."""
    hashes, first = shingles(split_words(column), SHINGLE)
    n = len(column)
    least = np.full(n * BINS, _EMPTY)
    row = np.repeat(np.arange(n), np.diff(first))
    shift = np.uint64(64 - BINS.bit_length() + 1)
    np.minimum.at(least, row * BINS + (hashes >> shift).astype(np.int64), hashes)
    least = least.reshape(n, BINS)
    texts = np.flatnonzero(np.diff(first))
    full = least != _EMPTY
    rows, bins = np.nonzero(~full[texts])
    rows, attempt = texts[rows], 0
    filled = least.copy()
    while len(rows):
        attempt += 1
        pick = (mix((bins + BINS * attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        hit = full[rows, pick]
        filled[rows[hit], bins[hit]] = least[rows[hit], pick[hit]]
        rows, bins = rows[~hit], bins[~hit]
    # The bin takes part in the bits, or copies of one value would agree by chance all at once.
    out = (mix(filled + np.arange(BINS, dtype=np.uint64)) & np.uint64(2**BITS - 1)).astype(np.int8)
    out[np.diff(first) == 0] = -1
    return out


def pack(matrix: np.ndarray) -> list[bytes]:
    """Bins of each text packed two to a byte; no bytes for a text without words."""
    packed = (matrix[:, ::2].astype(np.uint8) << BITS | matrix[:, 1::2].astype(np.uint8) & 15).astype(np.uint8)
    return [row.tobytes() if bins[0] >= 0 else b"" for row, bins in zip(packed, matrix, strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the texts in equal rows of two matrices (two texts without words: 1)."""
    chance = 2.0**-BITS
    same = ((a == b).mean(axis=1) - chance) / (1 - chance)
    return np.where((a[:, 0] < 0) != (b[:, 0] < 0), 0.0, np.clip(same, 0.0, 1.0))


def fingerprint_texts(df: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint as binary; null and empty texts have an empty one.  Equal texts have equal ones."""
    kept = [c for c in df.columns if c != fingerprint]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, rows=1000):
                values = pa.array(pack(fingerprint_matrix(part.column(text))), pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), values], names=[*kept, fingerprint])

    return df.mapInArrow(run, T.StructType([df.schema[c] for c in kept]).add(fingerprint, T.BinaryType()))


_COMPARED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, "
    "edited_fingerprint binary, near_edited double, near_next double"
)


def _compare(ids: list, texts: list[str], after: list[str], own: np.ndarray, following: np.ndarray) -> pa.RecordBatch:
    """One output row for each text and the text that follows it."""
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, after, strict=True)]
    changed = fingerprint_matrix(pa.array(edited, pa.large_string()))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids, pa.int64()),
        "n_chars": pa.array(map(len, texts), pa.int64()),
        "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
        "fingerprint": pa.array(pack(own), pa.binary()),
        "edited_fingerprint": pa.array(pack(changed), pa.binary()),
        "near_edited": likeness(own, changed),
        "near_next": likeness(own, following),
    })


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Cut the batches of a sorted partition where another range begins; say whether one does."""
    last = None
    for batch in batches:
        parts = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(batch)]
        for at, to in zip(cuts, cuts[1:]):
            if to > at:
                yield batch.slice(at, to - at), parts[at] != last
                last = parts[at]


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted range with the next one; the range's last row is left out."""
    ids, texts, own = [], [], np.empty((0, BINS), np.int8)
    for batch, begins in _ranges(batches):
        if begins:
            ids, texts, own = [], [], own[:0]
        for part in slices(batch, "text", rows=1000):
            ids += part.column("doc_id").to_pylist()
            texts += [x or "" for x in part.column("text").to_pylist()]
            own = np.concatenate([own, fingerprint_matrix(part.column("text"))])
            if len(ids) > 1:
                yield _compare(ids[:-1], texts[:-1], texts[1:], own[:-1], own[1:])
            ids, texts, own = ids[-1:], texts[-1:], own[-1:]


def _first_and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last row of each range, with the range's number."""
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("text", pa.string()), ("first_text", pa.string())])
    first = last = None

    def edge() -> pa.RecordBatch:
        row = {"part": first["part"], "doc_id": last["doc_id"], "text": last["text"] or "", "first_text": first["text"] or ""}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch, begins in _ranges(batches):
        if begins and first:
            yield edge()
        if begins:
            first = batch.slice(0, 1).to_pylist()[0]
        last = batch.slice(len(batch) - 1).to_pylist()[0]
    if first:
        yield edge()


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", rows=1000):
            texts, after = part.column("text"), part.column("next_text")
            yield _compare(part.column("doc_id").to_pylist(), texts.to_pylist(), after.to_pylist(), fingerprint_matrix(texts), fingerprint_matrix(after))


def compare_with_next(documents: DataFrame, partitions: int | None = None) -> DataFrame:
    """How fingerprints react when half of a text is replaced, for every row of ``documents``.

    The last ``n // 2`` code points of each text (null: empty) give way to the
    first ones of the next document by descending ``doc_id``; the last document
    is followed by the first.  Null ids come last, repeated ids are ordered by a
    hash of their text.  Result: doc_id, n_chars, edited_sha256, both fingerprints
    (binary), near_edited and near_next, the likeness to the edited text and to
    the next document.

    Texts are shuffled once, into sorted ranges.  Only the last text of each
    range needs a text from another range; these few are paired by a join.  The
    borders are drawn once, so both uses of the ranges see the same ones.
    """
    spark = documents.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    shares = [i / partitions for i in range(1, partitions)]
    borders = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 100 * partitions)).first()[0] or [])) if shares else []
    # Ranges descend like the ids; null ids are alone in the last one.
    found = len(borders) - F.size(F.filter(F.array(*map(F.lit, borders)), lambda x: x < F.col("doc_id"))) if borders else F.lit(0)
    part = F.coalesce(found, F.lit(partitions)).cast("int")
    part = F.when(F.col("doc_id").isNull(), partitions).otherwise(part).alias("part")
    order: list[Column] = [F.col("part"), F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    ranges = rows.select(part, "doc_id", "text").repartition(partitions, "part").sortWithinPartitions(*order)
    inner = ranges.mapInArrow(_compare_sorted, _COMPARED)
    edges = ranges.mapInArrow(_first_and_last, "part int, doc_id bigint, text string, first_text string")
    ring = Window.orderBy("part")  # one short row for each range
    follows = edges.select("part").select("part", F.coalesce(F.lead("part").over(ring), F.first("part").over(ring)).alias("next_part"))
    firsts = edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("next_text"))
    pairs = edges.join(follows, "part").join(firsts, "next_part").select("doc_id", "text", "next_text")
    return inner.unionByName(pairs.mapInArrow(_compare_pairs, _COMPARED))
