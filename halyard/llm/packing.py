"""Token sequences of one length from texts of any length, with next to no padding.

Each partition keeps a fixed number of open windows.  What is left of a document
after its whole windows goes to the window that it fills best.  Where none has
room, the fullest is filled up with a part of it and leaves.  The windows still
open at the end of the partitions are merged in bounded groups.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.words import slices
from halyard.sources.tables import work_root

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Partitions whose open windows are merged in one task.
MERGED = 64
_CHUNK = 1 << 20
_PART_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
_LONG_BLANK = re.compile(r"\s{100000}")


@lru_cache(1)
def _encoder(path: str, content: str) -> Callable[[str], list[int]]:
    """Token ids of a text by a byte-level BPE file of the tokenizers library; special tokens count as plain text."""
    import tiktoken
    from tokenizers import Tokenizer

    # The file writes each byte as a printable character: itself, or the next free one from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    settings = json.loads(content)
    special = {x["content"] for x in settings["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_str(content)
    slow.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if len(text) >= 100_000 and _LONG_BLANK.search(text):  # more than the fast encoder's stack takes
            return slow.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def encode_text(text: str, encode: Callable[[str], list[int]], end_id: int) -> np.ndarray:
    """Token ids of a text and ``end_id``; long texts are encoded in parts that begin where a token must begin."""
    ids, at = [], 0
    while len(text) - at > _CHUNK and (cut := _PART_BOUNDARY.search(text, at + _CHUNK)):
        ids.append(np.array(encode(text[at : cut.start()]), "<u4"))
        at = cut.start()
    return np.concatenate([*ids, np.array([*encode(text[at:]), end_id], "<u4")])


class Packer:
    """Open windows of ``size`` tokens; pieces are (key, start, ids, doc_tokens)."""

    def __init__(self, size: int, windows: int, first_sequence: int):
        self.size, self.windows, self.sequence = size, windows, first_sequence
        self.open: list[tuple[int, list]] = []  # tokens and pieces of each window
        self.rows: list[tuple] = []

    def emit(self, pieces: list, closed: bool = True) -> None:
        """Write the pieces of a sequence one after the other."""
        offset = 0
        for key, start, ids, total in pieces:
            self.rows.append((*key, start, len(ids), ids.tobytes(), total, self.sequence, offset, closed))
            offset += len(ids)
        self.sequence += 1

    def add(self, key: tuple, start: int, ids: np.ndarray, total: int) -> None:
        """Place a piece."""
        while len(ids) >= self.size:
            self.emit([(key, start, ids[: self.size], total)])
            start, ids = start + self.size, ids[self.size :]
        while len(ids):
            fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
            if fits:
                used, i = max(fits)
            elif len(self.open) < self.windows:
                used, i = 0, len(self.open)
                self.open.append((0, []))
            else:
                used, i = max((used, i) for i, (used, _) in enumerate(self.open))
            part = ids[: self.size - used]
            self.open[i][1].append((key, start, part, total))
            self.open[i] = (used + len(part), self.open[i][1])
            if used + len(part) == self.size:
                self.emit(self.open.pop(i)[1])
            start, ids = start + len(part), ids[len(part) :]

    def leave_open(self) -> None:
        """Write the open windows, to be merged with others."""
        for _, pieces in self.open:
            self.emit(pieces, closed=False)
        self.open = []

    def close(self) -> None:
        """Join what is in the open windows into whole ones, and the rest into sequences of a power of two tokens."""
        waiting = deque(piece for _, pieces in self.open for piece in pieces)
        left = sum(used for used, _ in self.open)
        self.open = []
        while left:
            size = min(self.size, 1 << left.bit_length() - 1)
            left -= size
            pieces = []
            while size:
                key, start, ids, total = waiting.popleft()
                pieces.append((key, start, ids[:size], total))
                if len(ids) > size:
                    waiting.appendleft((key, start + size, ids[size:], total))
                size -= len(pieces[-1][2])
            self.emit(pieces)

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        """The rows written so far."""
        columns = list(zip(*self.rows, strict=True)) or [[] for _ in schema]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_documents(df: DataFrame, tokenizer_file: str, text: str = "text", keys: tuple[str, ...] = ("doc_id",), size: int = 2048, end_id: int = 1, windows: int = 64) -> DataFrame:
    """Cut and join texts into sequences of ``size`` tokens (a power of two).

    A document is the ids of its text and ``end_id``; a null text counts as empty,
    repeated rows are packed again, an empty table gives no rows.  Result, a row
    for each piece of a document: the key columns, start (tokens of the document
    before it), length, token_ids (unsigned 32-bit little-endian numbers),
    doc_tokens, sequence_id and offset.  Other columns are ignored; keys must not be
    named like the result's columns.  The few sequences left at the end of a group
    of partitions are shorter powers of two, so none needs padding.
    """
    spark = df.sparkSession
    with open(tokenizer_file, encoding="utf-8") as lines:
        shared = spark.sparkContext.broadcast(lines.read())
    schema = T.StructType([df.schema[k] for k in keys])
    for name, kind in (("start", T.LongType()), ("length", T.LongType()), ("token_ids", T.BinaryType()), ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType()), ("closed", T.BooleanType())):
        schema = schema.add(name, kind)

    def arrow_schema(batch: pa.RecordBatch) -> pa.Schema:
        kinds = [("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("closed", pa.bool_())]
        return pa.schema([batch.schema.field(k) for k in keys] + [pa.field(*x) for x in kinds])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file, shared.value)
        packer = Packer(size, windows, TaskContext.get().partitionId() << 32)
        columns = None
        for batch in batches:
            columns = arrow_schema(batch)
            for part in slices(batch, "_packed_text", 1 << 20):
                rows = zip(*(part.column(k).to_pylist() for k in keys), strict=True) if keys else ((),) * len(part)
                for key, value in zip(rows, part.column("_packed_text").to_pylist(), strict=True):
                    ids = encode_text(value or "", encode, end_id)
                    packer.add(key, 0, ids, len(ids))
                yield packer.take(columns)
        if columns:
            packer.leave_open()
            yield packer.take(columns)

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        first = (1 << 30) + (group["sequence_id"][0].as_py() >> 32) // MERGED
        packer = Packer(size, windows, first << 32)
        columns = arrow_schema(group.select(list(keys)))
        values = (group[c].to_pylist() for c in ("start", "token_ids", "doc_tokens"))
        rows = zip(*(group[k].to_pylist() for k in keys), strict=True) if keys else ((),) * len(group)
        for key, start, ids, total in zip(rows, *values, strict=True):
            packer.add(key, start, np.frombuffer(ids, "<u4"), total)
        packer.close()
        return pa.Table.from_batches([packer.take(columns)])

    folder = posixpath.join(work_root(spark), f"sequences-{uuid.uuid4().hex}")
    df.select(*keys, F.col(text).alias("_packed_text")).mapInArrow(pack, schema).write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    near = F.expr(f"shiftright(sequence_id, 32) div {MERGED}")
    merged = stored.where(~F.col("closed")).groupBy(near).applyInArrow(merge, schema)
    return stored.where("closed").unionByName(merged).drop("closed")
