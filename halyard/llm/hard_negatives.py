"""Hard negatives: vectors of another label that lie almost as near to an anchor as its positives.

Vectors are sorted along a Hilbert curve and stored in blocks, each with the least
and greatest value of every dimension (its zone map).  By interval arithmetic a
zone map bounds the inner product of an anchor with everything in the block, which
tells the blocks that an anchor's score windows must read.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.sources.tables import work_root

#: Size of a block of rows and of a block of queries, and the zone maps compared at once.
BLOCK_BYTES, QUERY_BYTES, ZONES = 2 << 20, 1 << 18, 256
#: What a query asks for: scores from least to most, on behalf of goal.
WINDOW = ("least", "most", "goal")
_BLOCK = "block bigint, dims int, first_label bigint, last_label bigint, low binary, high binary, id binary, label binary, vectors binary"
_NO_BOUND = 2**62


def hilbert_keys(vectors: np.ndarray) -> list[bytes]:
    """The place of each vector's direction on a Hilbert curve with four steps a dimension, as sortable bytes."""
    n, dims = vectors.shape
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    even = vectors / np.where(length > 0, length, 1) * dims**0.5
    axes = np.digitize(even, [-0.67, 0.0, 0.67]).astype(np.uint8)  # quartiles of a normal distribution
    # Turn coordinates into the curve's digits: undo the rotations of each level, then the Gray code.
    for i in range(dims):
        upper = axes[:, i] & 2 > 0
        swap = np.where(upper, 0, (axes[:, 0] ^ axes[:, i]) & 1).astype(np.uint8)
        axes[:, 0] ^= swap | upper
        axes[:, i] ^= swap
    for i in range(1, dims):
        axes[:, i] ^= axes[:, i - 1]
    if dims:
        axes ^= (axes[:, -1:] >> 1) & 1
    digits = np.concatenate([axes >> 1, axes & 1], axis=1)
    return [row.tobytes() for row in np.packbits(digits, axis=1)]


def _numbers(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(data, kind)


def _matrix(row: dict) -> np.ndarray:
    return _numbers(row["vectors"], np.float64).reshape(-1, row["dims"]) if row["dims"] else np.zeros((len(row["label"]) // 8, 0))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the Hilbert key and the vector as bytes."""
    for batch in batches:
        column = batch.column("vector")
        sizes = np.diff(column.offsets.to_numpy())
        values = column.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        keys, data = [b""] * len(batch), [b""] * len(batch)
        for dims in np.unique(sizes):
            rows = np.flatnonzero(sizes == dims)
            vectors = values[starts[rows][:, None] + np.arange(dims)]
            for i, key, vector in zip(rows, hilbert_keys(vectors), vectors, strict=True):
                keys[i], data[i] = key, vector.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array(sizes, pa.int32()), pa.array(keys, pa.binary()), pa.array(data, pa.binary())],
            names=["id", "label", "dims", "curve", "data"],
        )


def _pack(limit: int, numbers: tuple[str, ...]):
    """Join consecutive rows of a partition with vectors of one size into blocks of about ``limit`` bytes."""

    def block(rows: pa.Table, name: int) -> pa.RecordBatch:
        rows = rows.sort_by("id")
        dims, labels = rows["dims"][0].as_py(), rows["label"].to_numpy()
        vectors = _numbers(b"".join(rows["data"].to_pylist()), np.float64).reshape(len(rows), dims)
        fields = {"block": name, "dims": dims, "first_label": labels.min(), "last_label": labels.max()}
        fields |= {"low": vectors.min(axis=0).tobytes(), "high": vectors.max(axis=0).tobytes()}
        fields |= {c: rows[c].to_numpy().tobytes() for c in ("id", "label")} | {"vectors": vectors.tobytes()}
        fields |= {c: rows[c].to_numpy().tobytes() for c in numbers}
        kinds = {bytes: pa.binary(), int: pa.int64()}
        columns = [pa.array([v], pa.int32() if c == "dims" else kinds.get(type(v), pa.int64())) for c, v in fields.items()]
        return pa.RecordBatch.from_arrays(columns, names=list(fields))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        waiting, size, dims = [], 0, None
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            rows, at = max(1, limit // (8 * int(sizes.max(initial=0)) + 16)), 0
            changes = [*(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            while at < len(batch):
                if waiting and (size >= rows or sizes[at] != dims):
                    yield block(pa.Table.from_batches(waiting), name)
                    name, waiting, size = name + 1, [], 0
                to = min(next(c for c in changes if c > at), at + rows - size)
                waiting.append(batch.slice(at, to - at))
                size, dims, at = size + to - at, sizes[at], to
        if waiting:
            yield block(pa.Table.from_batches(waiting), name)

    return pack


def _pack_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many zone maps in one row."""
    for batch in batches:
        zones = batch.to_struct_array()
        cuts = pa.array([*range(0, len(batch), ZONES), len(batch)], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(cuts, zones)], names=["zones"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of queries and zone map, the queries with a window that the block may hold rows for."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            queries = _matrix(row)
            up, down = np.maximum(queries, 0), np.minimum(queries, 0)
            least, most = _numbers(row["least"]), _numbers(row["most"])
            labels = _numbers(row["label"])
            for zone in row["zones"]:
                if zone["dims"] != row["dims"]:
                    continue
                low, high = _numbers(zone["low"], np.float64), _numbers(zone["high"], np.float64)
                if row["same"]:
                    wanted = (labels >= zone["first_label"]) & (labels <= zone["last_label"])
                else:
                    wanted = (labels != zone["first_label"]) | (labels != zone["last_label"])
                wanted &= (up @ high + down @ low >= least) & (up @ low + down @ high <= most)
                if wanted.any():
                    found.append((row["block"], zone["block"], np.flatnonzero(wanted).astype(np.int64).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*found, strict=True) if found else ([], [], []), (pa.int64(), pa.int64(), pa.binary()), strict=True)],
            names=["query_block", "block", "picked"],
        )


def _best_of_block(same: bool, wanted: int):
    """The best rows of a block for each query: highest scores first, ties by smaller id."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, labels, query = _numbers(row["id"]), _numbers(row["label"]), row["query"]
                picked = _numbers(query["picked"])
                anchors, own, least, most, goals = (_numbers(query[c])[picked] for c in ("id", "label", *WINDOW))
                several, first, which, windows = np.unique(anchors, return_index=True, return_inverse=True, return_counts=True)
                scores = (_matrix(query)[picked[first]] @ _matrix(row).T).astype(np.int64)
                low, high = np.full(len(several), _NO_BOUND), np.full(len(several), -_NO_BOUND)
                np.minimum.at(low, which, least)
                np.maximum.at(high, which, most)
                fits = (scores >= low[:, None]) & (scores <= high[:, None])
                fits &= (labels == own[first][:, None]) == same
                fits &= ids != several[:, None]
                if len(several) == len(anchors) and len(ids) > wanted:  # one window each: the best of the block will do
                    ranked = np.partition(np.where(fits, scores, -_NO_BOUND), -wanted, axis=1)
                    fits &= scores >= ranked[:, -wanted, None]
                a, v = np.nonzero(fits)
                # Every row that fits an anchor meets each of the anchor's windows.
                times = windows[a]
                turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                q = np.argsort(which, kind="stable")[np.repeat((np.cumsum(windows) - windows)[a], times) + turn]
                v, found = np.repeat(v, times), np.repeat(scores[a, v], times)
                inside = (found >= least[q]) & (found <= most[q])
                q, v, found = q[inside], v[inside], found[inside]
                order = np.lexsort((v, -found, q))  # ids ascend within a block
                q, v, found = q[order], v[order], found[order]
                top = np.arange(len(q)) - np.searchsorted(q, q) < wanted
                q, v, found = q[top], v[top], found[top]
                columns = (anchors[q], goals[q], most[q], ids[v], found)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "goal", "most", "id", "score"])

    return best


def _search(queries: DataFrame, blocks: DataFrame, same: bool, wanted: int) -> DataFrame:
    """The best rows in the window of each query, over all blocks that may hold some."""
    zone = ("block", "dims", "first_label", "last_label", "low", "high")
    zones = blocks.select(*zone).mapInArrow(_pack_zones, "zones array<struct<block: bigint, dims: int, first_label: bigint, last_label: bigint, low: binary, high: binary>>")
    # Queries in blocks against zone maps in blocks: a row for each pair of blocks, not of vectors.
    pairs = queries.select("block", "dims", "label", "vectors", "least", "most", F.lit(same).alias("same")).crossJoin(zones)
    chosen = pairs.mapInArrow(_choose, "query_block bigint, block bigint, picked binary")
    asked = queries.select(F.col("block").alias("query_block"), F.struct("dims", "id", "label", "vectors", *WINDOW).alias("asked"))
    read = chosen.join(asked, "query_block").select("block", F.col("asked").withField("picked", F.col("picked")).alias("query"))
    read = read.join(blocks.select("block", "dims", "id", "label", "vectors"), "block")
    best = read.mapInArrow(_best_of_block(same, wanted), "anchor bigint, goal bigint, most bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def find_hard_negatives(
    embeddings: DataFrame, anchor: Column, id: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: int = 256, positives: int = 5, negatives: int = 5, margin_percent: int = 80,
) -> DataFrame:
    """Negatives for each row that meets the condition ``anchor`` and each of its positives.

    Components become floor(scale * x), and the score of two rows is the inner
    product of these whole numbers, exact below 2**53.  An anchor's positives are
    the other rows of its label with the highest scores; a hard negative has another
    label and between ``margin_percent`` and 100 percent of the positive's score,
    highest first.  Ties go to the smaller id.

    Rows with a null id or label, a null vector, or a null or non-finite component
    take no part; vectors of different sizes are never compared, nor are rows of one
    id.  Other columns are ignored.  Result: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.
    """
    spark = embeddings.sparkSession
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    present = F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite
    rows = embeddings.where(present).select(F.col(id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), whole.alias("vector"), anchor.alias("anchor"))
    folder = posixpath.join(work_root(spark), f"vectors-{uuid.uuid4().hex}")
    along_curve = ("dims", "label", "curve", "id")

    def keyed(part: DataFrame) -> DataFrame:
        return part.select("id", "label", "vector").mapInArrow(_with_keys, "id bigint, label bigint, dims int, curve binary, data binary")

    def stored(part: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(folder, name)
        part.write.parquet(path)
        return spark.read.schema(part.schema).parquet(path)

    def packed(part: DataFrame, limit: int, name: str, numbers: tuple[str, ...] = ()) -> DataFrame:
        ranges = part.repartitionByRange(*along_curve).sortWithinPartitions(*along_curve)
        return stored(ranges.mapInArrow(_pack(limit, numbers), _BLOCK + "".join(f", {c} binary" for c in numbers)), name)

    def number(value: Column | int, name: str) -> Column:
        return (F.lit(value) if isinstance(value, int) else value).cast("bigint").alias(name)

    blocks = packed(keyed(rows), BLOCK_BYTES, "rows")
    anchors = stored(keyed(rows.where("anchor")), "anchors")
    asked = anchors.select("*", number(-_NO_BOUND, "least"), number(_NO_BOUND, "most"), number(0, "goal"))
    near = _search(packed(asked, QUERY_BYTES, "near", WINDOW), blocks, True, positives)
    near = stored(near.select(F.col("anchor").alias("id"), F.col("id").alias("goal"), F.col("score").alias("most")), "positives")
    asked = near.where("most >= 0").join(anchors, "id").select(*anchors.columns, number(F.expr(f"({margin_percent} * most + 99) div 100"), "least"), "most", "goal")
    hard = _search(packed(asked, QUERY_BYTES, "hard", WINDOW), blocks, False, negatives)
    return hard.select(
        F.col("anchor").alias("anchor_id"), F.col("goal").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("most").alias("positive_score"), F.col("score").alias("negative_score"),
    )
