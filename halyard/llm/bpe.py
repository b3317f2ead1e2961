"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without a regular expression: each code point is
looked up in a class table, classes become transition functions of a small
automaton, and a blocked associative scan composes the functions to tell where
a piece begins.  Each distinct piece is merged once per worker and cached.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from halyard.llm.words import slices, text_bytes

#: What one code point can be to the automaton.  "last" blanks stand before visible text.
LETTER, NUMBER, OTHER, QUOTE1, QUOTE2, LAST_SPACE, LAST_BLANK, BLANK, BREAK = range(9)
#: What the automaton is in after a code point.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, JOINING, LEFT1, LEFT2, DONE = range(8)


@lru_cache(1)
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, BLANK or OTHER for every code point, by the Unicode tables that tiktoken uses."""
    import tiktoken

    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)}
    table = np.full(0x110001, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        codec = tiktoken.Encoding("class", pat_str=f"{pattern}+", mergeable_ranks=single, special_tokens={})
        members = codec.decode(codec.encode_ordinary(every))
        table[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    table[0x110000] = BREAK
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a piece begins at the symbol."""
    if symbol == LETTER:
        if state == LEFT2:
            return LEFT1, False
        if state == LEFT1:
            return DONE, False
        return IN_LETTERS, state not in (IN_LETTERS, JOINING)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, JOINING)
    if symbol in (OTHER, QUOTE1, QUOTE2):
        if state in (IN_OTHERS, JOINING):
            return IN_OTHERS, False
        return {OTHER: IN_OTHERS, QUOTE1: LEFT1, QUOTE2: LEFT2}[symbol], True
    if symbol == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    return {LAST_SPACE: JOINING, LAST_BLANK: DONE, BREAK: DONE}[symbol], True


@lru_cache(1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transition functions that symbols generate: their composition table, their values by state, and piece starts by state and symbol."""
    found = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    at = 0
    while at < len(found):  # close the set under composition
        for g in found[:9]:
            if (f := tuple(g[state] for state in found[at])) not in found:
                found.append(f)
        at += 1
    then = np.array([[found.index(tuple(g[state] for state in f)) for g in found] for f in found], np.uint8)
    begins = np.array([[_step(state, symbol)[1] for symbol in range(9)] for state in range(8)])
    return then, np.array(found, np.uint8), begins


def piece_starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Mask of the code points that begin a piece; the value 0x110000 separates texts."""
    n = len(codes)
    if not n:
        return np.zeros(0, bool)
    symbols = classes[codes]
    after = np.append(symbols[1:], np.uint8(BREAK))
    last = (symbols == BLANK) & (after != BLANK) & (after != BREAK)
    symbols[last] = np.where(codes[last] == 0x20, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(codes == ord("'"))
    one, two = (np.append(codes, [0x110000] * 2)[quotes + i] for i in (1, 2))
    symbols[quotes[np.isin(one, [ord(x) for x in "stmd"])]] = QUOTE1
    for a, b in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(a)) & (two == ord(b))]] = QUOTE2

    # Consecutive code points run down the columns.  Each column composes its
    # functions, one pass links the columns, and one lookup gives every state.
    then, values, begins = _functions()
    rows = max(1, int(n**0.5) // 4)
    width = -(-n // rows)
    scan = np.full(rows * width, BREAK, np.uint8)
    scan[:n] = symbols
    scan = np.ascontiguousarray(scan.reshape(width, rows).T)
    for i in range(1, rows):
        scan[i] = then[scan[i - 1], scan[i]]
    entry, state, table = np.empty(width, np.uint8), DONE, values.tolist()
    for j, function in enumerate(scan[-1].tolist()):
        entry[j] = state
        state = table[function][state]
    before = np.empty(rows * width + 1, np.uint8)
    before[0] = DONE
    before[1:] = values[scan, entry].T.reshape(-1)
    return begins[before[:n], symbols]


class Vocabulary(dict):
    """Token ids of pieces, merged on first use, from the lines of a ``.tiktoken`` rank file."""

    def __init__(self, lines: list[bytes]):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            ids = (self.ranks[piece],)
        else:
            ids = tuple((self.merge_short if len(piece) < 50 else self.merge_long)(piece))
        self[piece] = ids
        return ids

    def merge_short(self, piece: bytes) -> list[int]:
        """Join the adjacent pair of lowest rank, leftmost first, until no pair has a rank."""
        rank, none = self.ranks.get, len(self.lengths)
        cuts = list(range(len(piece) + 1))
        pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(piece[cuts[i] : cuts[i + 2]], none)
            if i:
                pairs[i - 1] = rank(piece[cuts[i - 1] : cuts[i + 1]], none)
        return [self.ranks[piece[a:b]] for a, b in itertools.pairwise(cuts)]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same with a heap, whose time grows as n log n with the length of the piece."""
        ranks = self.ranks
        n = len(piece)
        right = list(range(1, n + 1))  # where the part that begins here ends; 0 once it is joined to the left
        left = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = right[i]
            if not 0 < middle < n or right[middle] != end:
                continue  # one of the two parts has changed since
            right[i], right[middle], left[end] = end, 0, i
            if end < n and (r := ranks.get(piece[i : right[end]])) is not None:
                heapq.heappush(heap, (r, i, right[end]))
            if (p := left[i]) >= 0 and (r := ranks.get(piece[p:end])) is not None:
                heapq.heappush(heap, (r, p, end))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : right[i]]])
            i = right[i]
        return out


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def _encode_column(column: pa.Array, vocabulary: Vocabulary, classes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Token ids of each text, and the byte offset in the text at which each token ends."""
    data, offsets = text_bytes(column)
    raw = data.tobytes()
    leads = np.flatnonzero((data & 0xC0) != 0x80)  # byte offset of each code point
    cuts = np.searchsorted(leads, offsets[1:-1])
    codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    mask = piece_starts(np.insert(codes, cuts, 0x110000), classes)
    starts = leads[np.delete(mask, cuts + np.arange(len(cuts)))]
    bounds = pa.py_buffer(np.append(starts, len(raw)))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(raw)]).dictionary_encode()
    merged = [vocabulary[piece] for piece in pieces.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, merged), np.int64, len(merged))
    distinct = np.fromiter(itertools.chain.from_iterable(merged), np.int64, int(sizes.sum()))
    which = pieces.indices.to_numpy()
    tokens = np.concatenate([[0], np.cumsum(sizes[which])])
    ids = distinct[np.repeat((np.cumsum(sizes) - sizes)[which] - tokens[:-1], sizes[which]) + np.arange(tokens[-1])]
    first = tokens[np.searchsorted(starts, offsets)]
    ends = np.cumsum(vocabulary.lengths[ids]) - np.repeat(offsets[:-1], np.diff(first))
    return _lists(ids, first), _lists(ends, first)


def _decode_column(ids: pa.Array, ends: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The bytes that the tokens of each row stand for, each put where its offset says."""
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    tokens, ends = ids.flatten().to_numpy(), ends.flatten().to_numpy().astype(np.int64)
    last = np.cumsum(counts)
    sizes = np.where(counts > 0, ends[np.maximum(last, 1) - 1] if len(ends) else 0, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    lengths = vocabulary.lengths[tokens]
    begin = ends - lengths + np.repeat(offsets[:-1], counts)
    source = np.repeat(vocabulary.offsets[tokens] - begin, lengths)
    out = vocabulary.data[source + np.arange(len(source))]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.binary())


def read_ranks(path: str) -> list[bytes]:
    """Lines of a rank file: a base64 token and its rank each."""
    with open(path, "rb") as lines:
        return lines.read().splitlines()


def _share(spark: SparkSession, rank_file: str) -> Broadcast:
    return spark.sparkContext.broadcast((read_ranks(rank_file), code_point_classes()))


@lru_cache(1)
def _vocabulary(shared: Broadcast) -> Vocabulary:
    """One vocabulary for all tasks of a Python worker, so that pieces merged by one task serve the next."""
    return Vocabulary(shared.value[0])


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids", ends: str = "token_ends", cache_size: int = 500_000) -> DataFrame:
    """Replace the text column by its token ids and the byte offset at which each token ends.

    Ids are those of tiktoken's ``encode_ordinary`` with the ranks in
    ``rank_file`` and the split pattern of byte-level BPE vocabularies.  A null
    or empty text has no tokens.  Other columns and repeated rows stay as they
    are, but for ones named like the new columns, which are replaced.  A worker
    forgets its merged pieces beyond ``cache_size``, which bounds its memory.
    """
    shared = _share(df.sparkSession, rank_file)
    kept = [c for c in df.columns if c not in (text, ids, ends)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, classes = _vocabulary(shared), shared.value[1]
        for batch in batches:
            for part in slices(batch, text, 4 << 20):
                if len(vocabulary) > cache_size:
                    vocabulary.clear()
                columns = _encode_column(part.column(text), vocabulary, classes)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], names=[*kept, ids, ends])

    schema = T.StructType([df.schema[c] for c in kept])
    for name in (ids, ends):
        schema = schema.add(name, T.ArrayType(T.IntegerType()))
    return df.mapInArrow(encode, schema)


def decode_tokens(df: DataFrame, rank_file: str, ids: str = "token_ids", ends: str = "token_ends", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of each row stand for; no tokens give no bytes."""
    shared = _share(df.sparkSession, rank_file)
    kept = [c for c in df.columns if c != decoded]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                out = _decode_column(part.column(ids), part.column(ends), vocabulary)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), out], names=[*kept, decoded])

    return df.mapInArrow(decode, T.StructType([df.schema[c] for c in kept]).add(decoded, T.BinaryType()))
