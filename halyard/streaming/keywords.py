"""A watch on keywords in a live feed of posts.

Posts go into a table split into buckets by a hash of their id, which keeps the
earliest-received copy of each.  A micro-batch rewrites only the buckets that its
posts fall into.  Merging the same posts again changes nothing, so a batch that is
repeated after a stop does no harm, and no post is too late to count.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators import posts as po
from halyard.sources.tables import read_stored, work_root
from halyard.streaming.posts import POST_SCHEMA


def read_json_lines(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of posts from the JSON-lines files that arrive in a folder."""
    return spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).json(landing)


def merge_posts(spark: SparkSession, posts: DataFrame, table: str, buckets: int = 64) -> None:
    """Add posts to ``table``, which holds each id once (keep ``buckets`` for the life of a table)."""
    work_root(spark)  # checkpoints need its folder
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int").alias("bucket")
    merged = po.dedupe_posts(posts).select("*", bucket)
    stored = read_stored(spark, table, merged.schema)
    if stored is not None:
        merged = merged.checkpoint()
        touched = merged.select("bucket").distinct()
        merged = merged.unionByName(stored.join(touched, "bucket", "leftsemi").select(*merged.columns))
        # The checkpoint holds the merged rows while the files they came from are replaced.
        merged = po.dedupe_posts(merged).select("*", bucket).checkpoint()
    merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)


def watch_keywords(spark: SparkSession, posts: DataFrame, work_dir: str, lexicon: DataFrame, keywords: list[str]) -> DataFrame:
    """Take in what has arrived on the stream ``posts`` and report on ``keywords`` over all posts so far.

    The checkpoint below ``work_dir`` makes a later run go on where this one ends.
    """
    table = posixpath.join(work_dir, "posts")
    writer = posts.writeStream.option("checkpointLocation", posixpath.join(work_dir, "checkpoint"))
    writer = writer.foreachBatch(lambda batch, _: merge_posts(spark, batch, table))
    writer.trigger(availableNow=True).start().awaitTermination()
    stored = read_stored(spark, table)
    known = spark.createDataFrame([], POST_SCHEMA) if stored is None else stored.drop("bucket")
    return po.keyword_sentiment_report(known, lexicon, keywords)
