"""Near-duplicate groups by a chosen-path similarity join.

Texts with the same set of word shingles form one class.  Every class has a
sketch of minwise values.  In several independent trees a class follows the
values that each node picks, so that similar classes meet in small nodes.  A node
that is too large is compared in random blocks and also branches again.

Members of a node whose sketches look alike join one loose group, which is wider than
the groups wanted.  The full shingle sets of each loose group are then compared.  Both
steps name one partner for each member, enough to connect a group, so their results
grow with the number of texts and not with the number of similar pairs.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.words import mix, shingles, slices, split_words
from halyard.sources.tables import work_root

#: Minwise values of a sketch, trees, and values that a class follows to its first node in each.
#: Of two texts of similarity 0.75, one such path keeps 56 % together, so all trees miss 1 pair in 20,000.
VALUES, ROOTS, ROOT_STEPS = 128, 12, 2
#: Paths on which a large node branches, and values that each of them follows.
PATHS, STEPS = 3, 3
#: Members of a node that are compared all with all, and how often larger nodes branch.
BLOCK, LEVELS = 4000, 3
#: Two classes join a loose group if their sketches look at most so many standard errors less alike than a link must be.
ERRORS = 4
#: Texts and shingles of a loose group that one task compares with as many others; larger groups are cut into such parts.
PART, PART_SHINGLES = 2000, 1 << 20
#: Large nodes and groups, of which only the numbers are broadcast, up to this count.
MOST_BROADCAST = 100_000


def stored(table: DataFrame) -> DataFrame:
    """The table, written to the shared work folder and read again: as safe as a checkpoint, but compressed and of known size."""
    spark = table.sparkSession
    path = posixpath.join(work_root(spark), f"near-duplicates-{uuid.uuid4().hex}")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def distinct_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text after folding A-Z, and the index of each text's first one."""
    hashes, first = shingles(split_words(column, lower=True), size)
    rows = np.repeat(np.arange(len(column)), np.diff(first))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def minwise_values(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of minwise values for each non-empty set, by one hash pass and a fill of the empty bins."""
    n = len(first) - 1
    empty = np.uint64(2**64 - 1)
    least = np.full(n * VALUES, empty)
    rows = np.repeat(np.arange(n), np.diff(first))
    np.minimum.at(least, rows * VALUES + (hashes // np.uint64(2**64 // VALUES)).astype(np.int64), hashes)
    least = least.reshape(n, VALUES)
    full, out = least != empty, least.copy()
    row, value = np.nonzero(~full & (np.diff(first) > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        pick = (mix((value + VALUES * attempt).astype(np.uint64)) % np.uint64(VALUES)).astype(np.int64)
        hit = full[row, pick]
        out[row[hit], value[hit]] = least[row[hit], pick[hit]]
        row, value = row[~hit], value[~hit]
    return (mix(out + np.arange(VALUES, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def _fixed(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = values.shape[1] * values.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values).tobytes())
    return pa.Array.from_buffers(pa.binary(width), len(values), [None, data]).cast(pa.binary())


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """The values of a column without nulls, all of one length, as rows of a matrix."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind).reshape(len(column), -1)


def _sketch(documents: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", rows=2000):
                hashes, first = distinct_shingles(part.column("text"), size)
                sums = [np.concatenate([[0], np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)])[first] for salt in (1, 2)]
                keys = np.stack([np.diff(s.astype(np.uint64)) for s in sums], axis=1)
                values = np.hstack([minwise_values(hashes, first), np.diff(first).astype(np.uint32)[:, None].view(np.uint16)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(np.diff(first)), _fixed(keys), _fixed(values)],
                    names=["doc_id", "text_key", "n_shingles", "id", "values"],
                )

    keyed = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(run, "doc_id bigint, text_key bigint, n_shingles bigint, id binary, values binary")


def _branch(members: DataFrame, level: int) -> DataFrame:
    """The child nodes of each member (node, id, values): (node, id, bits): 4 bits of each value, then the size of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = _matrix(batch.column("values"), np.uint16)
            nodes = batch.column("node").to_numpy().astype(np.uint64)
            bits = _bits(values)
            draw = mix(nodes + np.uint64(level))
            rows = np.arange(len(values))
            paths, steps = (PATHS, STEPS) if level else (ROOTS, ROOT_STEPS)
            for path in range(paths):
                child = nodes + np.uint64(path + 1)
                for step in range(steps):
                    at = (draw + np.uint64(5 * (path * steps + step))) % np.uint64(VALUES)  # other values for each path
                    child = mix(mix(child) + values[rows, at.astype(np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(child.astype(np.int64)), batch.column("id"), bits], names=["node", "id", "bits"])

    return members.mapInArrow(run, "node bigint, id binary, bits binary")


def _bits(values: np.ndarray) -> pa.Array:
    low = (values[:, :VALUES] & 15).astype(np.uint8)
    return _fixed(np.hstack([low[:, ::2] << 4 | low[:, 1::2], np.ascontiguousarray(values[:, VALUES:]).view(np.uint8)]))


def _whole(batches: Iterator[pa.RecordBatch], keys: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """The sorted rows cut anew, so that rows with equal keys stay together."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = int(_cuts(batch, keys)[-2])
        if last or (kept and any(kept[-1].column(c)[-1] != batch.column(c)[0] for c in keys)):
            yield pa.concat_batches([*kept, batch.slice(0, last)])
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield pa.concat_batches(kept)


def _cuts(batch: pa.RecordBatch, keys: tuple[str, str]) -> np.ndarray:
    """Where rows with new keys begin, and the end of the batch."""
    one, two = (batch.column(c).to_numpy() for c in keys)
    new = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(batch)]])


def _unite(label: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Labels (each the least row of its group) after the groups of each pair of rows are joined."""
    while True:
        a, b = label[one], label[other]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _star(ids: pa.Array, label: np.ndarray) -> pa.RecordBatch:
    """A link from each row to the first of its group."""
    rows = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(label[rows])), ids.take(pa.array(rows))], names=["a", "b"])


def _look_alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the members of each block whose sketches may belong to texts ``percent`` alike."""
    least = percent / 100
    for batch in _whole(batches, ("node", "block")):
        cuts = _cuts(batch, ("node", "block"))
        left = np.repeat(cuts[1:], np.diff(cuts)) - np.arange(len(batch))  # rows to the end of the block
        bits = _matrix(batch.column("bits"), np.uint8)
        words = np.ascontiguousarray(bits[:, : VALUES // 2]).view(np.uint64)
        sizes = np.ascontiguousarray(bits[:, VALUES // 2 :]).view(np.uint32)[:, 0].astype(float)
        drawn = VALUES * -np.expm1(-sizes / VALUES)  # values of small sets repeat each other
        likeness = least - ERRORS * np.sqrt(max(least * (1 - least), 0.05) / drawn)
        most = VALUES * 15 / 16 * (1 - likeness)  # differing values; one in 16 is equal by chance
        label = np.arange(len(batch))
        a = np.flatnonzero(left > 1)
        for step in range(1, int(left.max())):
            a = a[left[a] > step]
            one = a[label[a] != label[a + step]]
            other = one + step
            fit = 100 * np.minimum(sizes[one], sizes[other]) >= percent * np.maximum(sizes[one], sizes[other])
            one, other = one[fit], other[fit]
            differ = words[one] ^ words[other]
            differ |= differ >> np.uint64(2)
            differ |= differ >> np.uint64(1)
            count = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1)
            hit = count <= np.minimum(most[one], most[other])
            if hit.any():
                label = _unite(label, one[hit], other[hit])
        yield _star(batch.column("id"), label)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes from each start on, as many as its size says, one run after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _groups(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one of its group: sets are linked if they are ``percent`` alike.

    With every set sorted from rare to frequent hashes, two such sets share one of the
    first: those that a set could miss in the other, and one more.  So each member of a
    group is compared only with sets that have no group yet and share such a hash.
    """
    label, first = np.arange(len(sizes)), np.concatenate([[0], np.cumsum(sizes)])
    _, numbers, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    rows = np.repeat(label, sizes)
    order = np.lexsort((numbers, counts[numbers], rows))
    n_rare = sizes + percent * sizes // -100 + 1
    at = order[_runs(first[:-1], n_rare)]
    rare, first_rare = numbers[at], np.concatenate([[0], np.cumsum(n_rare)])
    holders = rows[at][np.argsort(rare, kind="stable")]
    n_holders = np.bincount(rare, minlength=len(counts))
    first_holder = np.cumsum(n_holders) - n_holders

    free, n_free = np.ones(len(sizes), bool), len(hashes)  # sets without a group, and all their hashes
    marked = np.zeros(len(counts), bool)
    for seed in range(len(sizes)):
        members = [seed] if free[seed] else []
        n_free -= int(sizes[members].sum())
        free[members] = False
        while members and n_free:
            row = members.pop()
            keys = rare[first_rare[row] : first_rare[row + 1]]
            if n_holders[keys].sum() < n_free:
                found = holders[_runs(first_holder[keys], n_holders[keys])]
                others = np.unique(found[free[found]])
            else:
                others = np.flatnonzero(free)
            others = others[100 * np.minimum(sizes[others], sizes[row]) >= percent * np.maximum(sizes[others], sizes[row])]
            if not len(others):
                continue
            own, n = numbers[first[row] : first[row + 1]], sizes[others]
            marked[own] = True
            common = np.add.reduceat(marked[numbers[_runs(first[others], n)]], np.cumsum(n) - n, dtype=np.int64)
            marked[own] = False
            hit = others[100 * common >= percent * (n + sizes[row] - common)]
            label[hit], free[hit] = seed, False
            n_free -= int(sizes[hit].sum())
            members.extend(hit.tolist())
    return label


def _alike(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the texts of each cell whose full shingle sets are ``percent`` alike."""
    for batch in _whole(batches, ("part", "cell")):
        parts = [distinct_shingles(piece.column("text"), size) for piece in slices(batch, "text", rows=2000)]
        hashes = np.concatenate([h for h, _ in parts])
        sizes = np.concatenate([np.diff(first) for _, first in parts])
        first = np.concatenate([[0], np.cumsum(sizes)])
        cuts = _cuts(batch, ("part", "cell"))
        label = [at + _groups(hashes[first[at] : first[to]], sizes[at:to], percent) for at, to in zip(cuts[:-1], cuts[1:], strict=True)]
        yield _star(batch.column("id"), np.concatenate(label))


_LINK = "a binary, b binary"


def _few(table: DataFrame) -> tuple[DataFrame, int]:
    """The table, to be broadcast if it is short, and its number of rows."""
    table = stored(table)
    n = table.count()
    return (F.broadcast(table) if n <= MOST_BROADCAST else table), n


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach (id, component), for links (a, b) in either direction.

    Each round takes the least label among neighbours and then the label of that
    label, so long chains shrink by half; tables are stored every round.
    """
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = stored(edges)
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component"))
    while True:
        heard = edges.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("heard"))
        lower = labels.join(heard, "id").select("id", F.col("component").alias("old"), F.least("component", "heard").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        moved = stored(lower.join(jump, "component").select("id", "old", F.least("component", "further").alias("component")))
        labels = moved.select("id", "component")
        if moved.where("old != component").isEmpty():
            return labels


def _loose_groups(classes: DataFrame, percent: int) -> DataFrame:
    """Groups (id, component) of the classes (id, values) that look alike; classes without any such partner are left out."""
    active, links = classes.select(F.lit(0).cast("bigint").alias("node"), "id", "values"), []
    for level in range(LEVELS + 1):
        members = _branch(active, level)
        large, n_large = _few(members.groupBy("node").count().where(F.col("count") > BLOCK).select("node", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
        placed = members.join(large, "node", "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64("node", "id"), "blocks"), F.lit(0)).cast("int"))
        by_block = placed.select("node", "block", "id", "bits").repartition("node", "block").sortWithinPartitions("node", "block", "id")
        links.append(stored(by_block.mapInArrow(partial(_look_alike, percent=percent), _LINK)))
        if not n_large:
            break
        active = members.join(large, "node").select("node", "id").join(classes.select("id", "values"), "id").select("node", "id", "values")
    return connected_components(reduce(DataFrame.unionByName, links))


def _links(documents: DataFrame, loose: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the texts of each loose group whose full shingle sets are ``percent`` alike.

    ``loose`` has the group of each class (id, component), the row of ``documents`` that
    holds its text (doc_id, text_key) and n_shingles.  A group above ``PART`` is cut into
    parts at random, and every two parts meet in a cell of their own.
    """
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART, F.sum("n_shingles") / PART_SHINGLES)).cast("int")
    large, _ = _few(loose.groupBy("component").agg(parts.alias("parts")).where("parts > 1"))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("own"))
    cell = lambda other: F.least("own", other).cast("bigint") * F.col("parts") + F.greatest("own", other)
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(F.transform(others, cell))
    wanted = (
        loose.join(large, "component", "left").withColumn("own", own)
        .select("id", "doc_id", "text_key", F.xxhash64("component").alias("part"), F.explode(cells).alias("cell"))
    )
    # Stored, so that Spark knows its size: a short list is then broadcast and only the texts on it are moved.
    wanted = stored(wanted).alias("w")
    rows = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text").alias("d")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_key") == F.col("w.text_key"))
    texts = rows.join(wanted, same_row).select("part", "cell", "id", "text").repartition("part", "cell")
    once = texts.dropDuplicates(["part", "cell", "id"]).sortWithinPartitions("part", "cell", "id")
    return stored(once.mapInArrow(partial(_alike, size=size, percent=percent), _LINK))


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The near-duplicate group of every row of ``documents`` (doc_id, text).

    Words are runs without blanks or line breaks, A-Z folded.  Two texts are
    linked if their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` or more; a text with fewer words is one shingle, and one without
    words (null, empty, blank) is linked with nothing.  Result: doc_id, text_key
    (a hash that tells texts with one id apart), n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether that is the row's own).  Repeated rows are equal texts; a null id
    has the group of its text and is kept only without a group that has an id.
    """
    sketches = stored(_sketch(documents, size))
    classes = stored(
        sketches.where("n_shingles > 0").groupBy("id")
        .agg(F.first("values").alias("values"), F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("row"))
        .select("id", "values", "n_shingles", "least_id", "row.*")
    )
    loose = _loose_groups(classes, percent).join(classes.select("id", "n_shingles", "doc_id", "text_key"), "id")
    teams = connected_components(_links(documents, stored(loose), size, percent))

    grouped = classes.select("id", "least_id").join(teams, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "component").select("id", "component_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "text_key", "n_shingles", "id").join(named, "id", "left")
        .select("doc_id", "text_key", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
