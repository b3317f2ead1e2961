"""A uniform shuffle of a table into shards of exact size.

Rows are put in random order inside each input block.  How many rows go from
each block to each shard is drawn exactly as a uniform permutation of the whole
table would have it (a hypergeometric communication matrix), so that every row
then moves once, and each shard is put in random order again.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.sources.tables import work_root


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(total: Column, marked: Column, taken: Column, uniform: Column) -> Column:
    """How many of ``taken`` rows out of ``total`` are among the ``marked`` ones: the exact quantile of ``uniform``.

    Probabilities are summed by their ratios over all counts that lie within
    nine standard deviations and forty of the mean; the rest has less weight
    than a double can tell from nothing.
    """
    mean = taken * marked / F.greatest(total, F.lit(1))
    reach = 9 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 40
    low = F.greatest(F.lit(0), taken + marked - total, F.floor(mean - reach)).cast("long")
    high = F.least(taken, marked, F.ceil(mean + reach)).cast("long")

    def ratio(k: Column) -> Column:
        return (marked - k).cast("double") * (taken - k) / ((k + 1).cast("double") * (total - marked - taken + k + 1))

    def pick(counts: Column) -> Column:
        weight = F.aggregate(
            counts,
            F.struct(F.lit(1.0).alias("next"), F.lit(0.0).alias("sum")),
            lambda a, k: F.struct((a["next"] * ratio(k)).alias("next"), (a["sum"] + a["next"]).alias("sum")),
        )["sum"]
        return F.aggregate(
            counts,
            F.struct(F.lit(1.0).alias("next"), (weight * uniform).alias("left"), F.lit(0).cast("long").alias("at")),
            lambda a, k: F.struct(
                (a["next"] * ratio(k)).alias("next"),
                (a["left"] - a["next"]).alias("left"),
                F.when(a["left"] >= 0, k).otherwise(a["at"]).alias("at"),
            ),
        )["at"]

    return _let(F.sequence(low, high), pick)


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) that the key alone decides."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(2**53))


def communication_matrix(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each block (block, rows), the first position of its rows that goes to each shard (block, starts).

    The list of blocks is halved again and again; each time the rows of the left
    half are dealt among the shards by one hypergeometric draw after another.
    """
    halvings = (blocks.count() - 1).bit_length()
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x["rows"])
    nodes = (
        blocks.agg(F.sort_array(F.collect_list(F.struct("block", "rows"))).alias("sizes"))  # one short entry for each block
        .where(F.size("sizes") > 0)
        .withColumn("wants", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((size + shards - 1 - s) / shards)))
    )
    for level in range(max(halvings, 0)):
        half = F.floor(F.size("sizes") / 2).cast("int")
        left = F.slice("sizes", F.lit(1), half)
        dealt = F.aggregate(
            F.transform("wants", lambda want, i: F.struct(want.alias("want"), i.alias("shard"))),
            F.struct(
                F.aggregate(left, F.lit(0).cast("long"), lambda a, x: a + x["rows"]).alias("taken"),
                size.alias("total"),
                F.expr("cast(array() as array<bigint>)").alias("out"),
            ),
            lambda a, x: _let(
                hypergeometric(a["total"], x["want"], a["taken"], _uniform(F.lit(seed), F.lit(level), F.col("sizes")[0]["block"], x["shard"])),
                lambda drawn: F.struct(
                    (a["taken"] - drawn).alias("taken"), (a["total"] - x["want"]).alias("total"), F.concat(a["out"], F.array(drawn)).alias("out")
                ),
            ),
        )["out"]
        nodes = nodes.withColumn("dealt", dealt).select(F.explode(F.array(
            F.struct(left.alias("sizes"), F.col("dealt").alias("wants")),
            F.struct(
                F.slice("sizes", half + 1, F.size("sizes")).alias("sizes"),
                F.zip_with("wants", "dealt", lambda a, b: a - b).alias("wants"),
            ),
        )).alias("node")).select("node.*").where(F.size("sizes") > 0)
        if level % 6 == 5:  # many nodes by now: spread them
            nodes = nodes.repartition(F.col("sizes")[0]["block"])
    starts = F.transform("wants", lambda _, i: F.aggregate(F.slice("wants", F.lit(1), i), F.lit(0).cast("long"), lambda a, x: a + x))
    return nodes.select(F.col("sizes")[0]["block"].alias("block"), starts.alias("starts"))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 7, rows_per_group: int = 5_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most, and every order of the rows is equally
    likely.  Equal rows, nulls and long values are rows like any other; columns
    named like the new ones are replaced.  The rows are first written below
    ``spark.checkpoint.dir``, so that a lost executor cannot change a draw; that
    copy is theirs who own the folder to remove.  A shard is ordered in groups of
    about ``rows_per_group`` rows, so no task holds a whole shard.
    """
    spark = df.sparkSession
    folder = posixpath.join(work_root(spark), f"shards-{uuid.uuid4().hex}")
    (
        df.drop("shard", "slot")
        .withColumn("_order", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .sortWithinPartitions("_order")
        .withColumn("_at", F.monotonically_increasing_id())
        .drop("_order")
        .write.parquet(posixpath.join(folder, "rows"))
    )
    block, position = F.shiftrightunsigned("_at", 33).alias("block"), F.col("_at").bitwiseAND((1 << 33) - 1)
    rows = spark.read.parquet(posixpath.join(folder, "rows"))
    blocks = rows.groupBy(block).agg(F.count("*").alias("rows"))
    communication_matrix(blocks, shards, seed).write.parquet(posixpath.join(folder, "matrix"))
    matrix = spark.read.parquet(posixpath.join(folder, "matrix"))

    groups = max(1, rows.count() // (shards * rows_per_group))
    placed = (
        rows.withColumn("block", block).join(matrix, "block")
        .withColumn("shard", (F.size(F.filter("starts", lambda start: start <= position)) - 1).cast("int"))
        .withColumn("_group", F.pmod(F.xxhash64(F.lit(seed + 1), "_at"), F.lit(groups)).cast("int"))
        .drop("block", "starts")
    )
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_group").count().select("shard", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("shard", "_group").orderBy(F.xxhash64(F.lit(seed + 2), "_at"), "_at")
    return (
        placed.withColumn("_rank", F.row_number().over(inside)).join(offsets, ["shard", "_group"])
        .withColumn("slot", F.col("_offset") + F.col("_rank") - 1)
        .select(*(c for c in df.columns if c not in ("shard", "slot")), "shard", "slot")
    )
