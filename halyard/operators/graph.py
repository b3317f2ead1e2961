"""Weighted graphs of things that occur together, and the rank of a node in one.

A node's score is 0.15 and 0.85 of what its neighbours pass on, each dividing its
own score by the weights of its links.  The scores solve a linear system whose
matrix resembles a symmetric one, so Chebyshev's iteration needs about a quarter of
the rounds that plain repetition does.  Each round is a join with the links, which
stay partitioned by node, and an aggregate; its result is stored, so neither the
plan nor a lost executor's work grows with the number of rounds.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.functions import text as tx
from halyard.sources.tables import work_root


def hashtags_of(text: Column) -> Column:
    """The different hashtags of a text."""
    return F.array_distinct(F.filter(tx.tokens(text), lambda t: t.startswith("#")))


def links_between(groups: DataFrame, members: str) -> DataFrame:
    """``node, other, weight``: how many rows hold both, for every two different values of the array column ``members``.

    Each link appears in both directions.  The pairs of a row are counted on the map
    side, so a pair that most rows share costs no more than another.
    """
    known = groups.select(F.array_distinct(members).alias("m")).where(F.size("m") > 1)
    pairs = known.select(F.explode("m").alias("node"), "m").select("node", F.explode("m").alias("other"))
    return pairs.where(F.col("node") != F.col("other")).groupBy("node", "other").agg(F.count(F.lit(1)).alias("weight"))


def centrality(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_rounds: int = 500) -> DataFrame:
    """``node, links, score`` for every node of a graph given as ``node, other, weight`` in both directions.

    Scores average 1.  The rounds end when no equation of the system is off by more
    than ``tolerance`` of its constant term, which bounds the relative error of every
    score by ``tolerance``.
    """
    spark = links.sparkSession
    folder = posixpath.join(work_root(spark), f"centrality-{uuid.uuid4().hex}")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(posixpath.join(folder, name))
        return spark.read.schema(df.schema).parquet(posixpath.join(folder, name))

    links = stored(links, "links")
    nodes = stored(links.groupBy("node").agg(F.sum("weight").alias("strength"), F.count(F.lit(1)).alias("links")), "nodes")
    passed = F.col("weight") / F.col("strength")
    shares = links.join(nodes, "node").select("node", "other", passed.alias("share")).repartition("node").persist(StorageLevel.DISK_ONLY)
    constant = 1 - damping
    scores = nodes.select("node", F.lit(1.0).alias("score"), F.lit(0.0).alias("before"))
    factor = 1.0
    for number in range(max_rounds):
        received = shares.join(scores.select("node", "score"), "node").groupBy("other").agg(F.sum(F.col("share") * F.col("score")).alias("received"))
        target = F.lit(constant) + damping * F.col("received")
        step = scores.join(received.withColumnRenamed("other", "node"), "node").select(
            "node",
            (F.lit(factor) * (target - F.col("before")) + F.col("before")).alias("score"),
            F.col("score").alias("before"),
            F.abs(target - F.col("score")).alias("off"),
        )
        step = stored(step, f"round-{number}")
        off = step.agg(F.max("off")).first()[0]
        if off is None or off <= tolerance * constant:
            # The equations held for the scores before this round.
            shares.unpersist()
            return nodes.join(step, "node").select("node", "links", F.col("before").alias("score"))
        scores = step.select("node", "score", "before")
        factor = 1 / (1 - damping**2 / 2) if number == 0 else 1 / (1 - damping**2 * factor / 4)
    raise RuntimeError(f"scores have not settled in {max_rounds} rounds")
