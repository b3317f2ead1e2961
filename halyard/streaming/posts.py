"""Structured Streaming jobs over a feed of post files.

Posts arrive as Parquet files in a landing folder, read in arrival order
(oldest file first).  Every job first adds them to its own table of unique posts
(:func:`ingest_posts`), so a post that is delivered again, however late, counts
once.  Window jobs then stream that table: they put a watermark on ``ts`` that
tolerates ``lateness`` (3 hours by default, longer than any expected delay),
aggregate in append mode so each window is emitted once when it closes, and write every micro-batch to its own
``batch=<id>`` folder with overwrite, so a replayed batch replaces its own
output instead of adding to it.  The checkpoint makes a restart resume where
the last committed batch ended.

Stateful operators keep their partition count in the checkpoint; jobs start
with one state partition per core of the cluster (``defaultParallelism``), or
more if many posts are waiting at the first start, unless told otherwise,
instead of the session's batch shuffle setting.

A bounded replay can close all remaining windows with :func:`close_windows`,
which drops an end-of-input marker into the job's own control folder; the
marker moves the watermark but is never counted.  Posts that arrive after that are
refused with an error.
"""

from __future__ import annotations

import datetime as _dt
import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.functions import text as tx
from halyard.operators import posts as po
from halyard.sources.tables import read_stored

POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)
DEFAULT_LATENESS = "3 hours"
#: Files of a micro-batch: enough to keep a cluster busy, few enough to restart from.
FILES_PER_BATCH = 1000
#: Uncompressed posts, in bytes, that one task takes when a micro-batch is stored.
TASK_BYTES = 32 << 20
#: Posts present at the first start of a window job for which it gets one state partition.
STATE_POSTS = 500_000
END_MARKER = "_end_of_input"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# RocksDB looks up every key once more when it is written or removed, only to report the number of rows.
_COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
# Keeps operator state in RocksDB on local disk instead of on the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_partitions(
    spark: SparkSession, writer, partitions: int | None, state_store: str = ROCKSDB_PROVIDER, empty_batches: bool = True
):
    """Start a streaming query with ``partitions`` state partitions and the given state store.

    Both are fixed in the query's checkpoint at its first start.  The query does
    not count the rows of its state, which would double the reads.  It keeps its
    own copy of the session settings, so the session's values are restored right
    after the start.  Without ``empty_batches``, windows that the last rows closed
    stay in the state until the next run.
    """
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    settings = {_SHUFFLE_PARTITIONS: str(n), _STATE_PROVIDER: state_store, _COUNT_STATE_ROWS: "false", _EMPTY_BATCHES: str(empty_batches).lower()}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


class PostStreamJob:
    """One streaming job: landing folder in, per-batch Parquet table out.

    ``build`` turns the stream of unique posts into the stream to write;
    ``prepare`` (optional) adds columns to posts before they are stored;
    ``per_batch`` (optional) reshapes each emitted micro-batch before it is
    written, e.g. to rank the rows of closed windows.  State lives in RocksDB
    by default (bounded memory); small feeds may pass the heap-based provider
    class as ``state_store``.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        work_dir: str,
        build: Callable[[DataFrame], DataFrame],
        per_batch: Callable[[DataFrame], DataFrame] | None = None,
        time_col: str = "ts",
        lateness: str = DEFAULT_LATENESS,
        output_mode: str = "append",
        files_per_batch: int = FILES_PER_BATCH,
        state_partitions: int | None = None,
        state_store: str = ROCKSDB_PROVIDER,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.work_dir = work_dir
        self.build = build
        self.per_batch = per_batch
        self.time_col = time_col
        self.lateness = lateness
        self.output_mode = output_mode
        self.files_per_batch = files_per_batch
        self.state_partitions = state_partitions
        self.state_store = state_store
        self.prepare = prepare
        self.control = posixpath.join(work_dir, "control")
        self.checkpoint = posixpath.join(work_dir, "checkpoint")
        self.output = posixpath.join(work_dir, "output")

    def _source(self, schema: T.StructType) -> DataFrame:
        posts = (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(posixpath.join(self.work_dir, "posts", "output", "batch=*"))
            .withColumn(END_MARKER, F.lit(False))
        )
        control = self.spark.readStream.schema(POST_SCHEMA).parquet(self.control).withColumn(END_MARKER, F.lit(True))
        unioned = posts.unionByName(control, allowMissingColumns=True).withWatermark(self.time_col, self.lateness)
        # Naming the time keeps the filter behind the watermark, which markers must move first.
        return unioned.where(~F.col(END_MARKER) | F.col(self.time_col).isNull()).drop(END_MARKER)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        out = self.per_batch(batch) if self.per_batch else batch
        out.write.mode("overwrite").parquet(posixpath.join(self.output, f"batch={batch_id}"))

    def _has_ended(self) -> bool:
        """Whether the end of the input was declared; makes the control folder at the first start."""
        markers = read_stored(self.spark, self.control, POST_SCHEMA)
        if markers is None:
            self.spark.createDataFrame([], POST_SCHEMA).write.mode("append").parquet(self.control)
            return False
        return not markers.isEmpty()

    def run_available(self, close: bool = False) -> None:
        """Process every file that has arrived, then stop (checkpointed); with ``close``, declare the end of the input too."""
        posts = ingest_posts(
            self.spark, self.landing, posixpath.join(self.work_dir, "posts"), self.files_per_batch, self.prepare, ended=self._has_ended()
        )
        # The marker's micro-batch lets go of the windows that the last posts closed, so no pass of its own is needed before it.
        self._process(posts, empty_batches=not close)
        if close:
            self.close_windows()

    def _process(self, posts: DataFrame, empty_batches: bool = True) -> None:
        # A restart keeps the number of partitions in the checkpoint.
        if not self.state_partitions:
            self.state_partitions = max(self.spark.sparkContext.defaultParallelism, math.ceil(posts.count() / STATE_POSTS))
        writer = (
            self.build(self._source(posts.schema))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._write_batch)
            .trigger(availableNow=True)
        )
        start_with_partitions(self.spark, writer, self.state_partitions, self.state_store, empty_batches).awaitTermination()

    def close_windows(self, until: _dt.datetime | None = None) -> None:
        """Declare that no more posts older than ``until`` (default: now) will arrive.

        Writes a marker row into the job's control folder and processes it, so
        every window ending before ``until`` minus the lateness is emitted.
        A naive ``until`` is read in the session time zone.
        """
        until = until or _dt.datetime.now(_dt.timezone.utc)
        marker = self.spark.createDataFrame([(None, until, until, None, None)], POST_SCHEMA)
        marker.write.mode("append").parquet(self.control)
        # The marker batch moves the watermark; the run then evicts the closed windows.
        self._process(read_stored(self.spark, posixpath.join(self.work_dir, "posts", "output")).drop("batch"))

    def result(self, schema: T.StructType) -> DataFrame:
        """Everything written so far, without the batch column."""
        return self.spark.read.schema(schema).parquet(self.output).select(*schema.fieldNames())


def hashtag_counts_stream(length: str, slide: str = "5 seconds", time_col: str = "ts") -> Callable[[DataFrame], DataFrame]:
    def build(posts: DataFrame) -> DataFrame:
        return po.window_counts(po.extract_hashtags(posts, time_col), length, slide, time_col)

    return build


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("tag", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
TOP_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("window_tags", T.LongType()),
    ]
)
DISTINCT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("distinct_tags", T.LongType()),
        T.StructField("occurrences", T.LongType()),
    ]
)
SENTIMENT_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("posts", T.LongType()),
    ]
)
SENTIMENT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)


def _run_windows(job: PostStreamJob, schema: T.StructType, close: bool) -> DataFrame:
    job.run_available(close)
    return job.result(schema)


def hashtag_counts(
    spark: SparkSession, landing: str, work_dir: str, length: str, time_col: str = "ts", close: bool = False,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Every tag's count in each closed window of ``length`` sliding by 5 s."""
    job = PostStreamJob(spark, landing, work_dir, hashtag_counts_stream(length, time_col=time_col),
                        time_col=time_col, lateness=lateness)
    return _run_windows(job, COUNT_SCHEMA, close)


def trending_hashtags(
    spark: SparkSession, landing: str, work_dir: str, length: str, time_col: str = "ts", k: int = 10,
    close: bool = False, lateness: str = DEFAULT_LATENESS, files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Top ``k`` tags of each closed window, ranked inside each micro-batch.

    Append mode emits all tags of a window in the batch where it closes, so
    ranking per batch ranks whole windows (``row_number`` is not available
    on the stream itself).
    """
    job = PostStreamJob(
        spark, landing, work_dir, hashtag_counts_stream(length, time_col=time_col),
        per_batch=lambda b: po.top_tags(b, k), time_col=time_col, lateness=lateness, files_per_batch=files_per_batch,
    )
    return _run_windows(job, TOP_SCHEMA, close)


def distinct_hashtags(
    spark: SparkSession, landing: str, work_dir: str, length: str = "10 seconds", close: bool = False
) -> DataFrame:
    """Distinct tags and occurrences of each closed window."""
    job = PostStreamJob(spark, landing, work_dir, hashtag_counts_stream(length), per_batch=po.distinct_tags)
    return _run_windows(job, DISTINCT_SCHEMA, close)


def sentiment_windows(
    spark: SparkSession, landing: str, work_dir: str, lexicon: DataFrame, length: str = "1 minute", close: bool = False
) -> DataFrame:
    """Posts per sentiment label in each closed tumbling window of posting time."""
    job = PostStreamJob(
        spark, landing, work_dir, lambda posts: po.sentiment_window_counts(posts, length), prepare=lambda posts: po.score_sentiment(posts, lexicon)
    )
    return _run_windows(job, SENTIMENT_WINDOW_SCHEMA, close)


def keyword_sentiment(
    spark: SparkSession, landing: str, work_dir: str, lexicon: DataFrame, word: str = "india"
) -> DataFrame:
    """Sentiment of every post mentioning ``word``, stored as posts arrive, however late.

    Only posts with the word are scored: they are streamed from the table of unique
    posts and added to a table of their own.
    """
    posts = ingest_posts(spark, landing, work_dir, prepare=lambda new: new.withColumn("mentioned", tx.mentions_word(F.col("text"), word)))
    labelled = posixpath.join(work_dir, "labelled")
    columns = SENTIMENT_ROW_SCHEMA.fieldNames()
    files = len(posts.inputFiles())
    if not files:  # no file has arrived yet
        return spark.createDataFrame([], SENTIMENT_ROW_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        _deal_to_tasks(batch, min(files, FILES_PER_BATCH))  # a stored file holds the posts of one task
        scored = po.score_sentiment(batch, lexicon).select(*columns)
        scored.write.mode("overwrite").parquet(posixpath.join(labelled, "output", f"batch={batch_id}"))

    writer = (
        spark.readStream.schema(posts.schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(posixpath.join(work_dir, "output", "batch=*"))
        .where("mentioned")
        .select("post_id", "ts", "text")
        .writeStream.option("checkpointLocation", posixpath.join(labelled, "checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
    )
    start_with_partitions(spark, writer, None).awaitTermination()
    return spark.read.schema(SENTIMENT_ROW_SCHEMA).parquet(posixpath.join(labelled, "output")).select(*columns)


def _deal_to_tasks(batch: DataFrame, tasks: int) -> None:
    """Let shuffles of a micro-batch without state go to ``tasks`` tasks, or one per core if that is more."""
    session = batch.sparkSession
    session.conf.set(_SHUFFLE_PARTITIONS, str(max(session.sparkContext.defaultParallelism, tasks)))
    session.conf.set(_MERGED_BYTES, str(TASK_BYTES))  # else Spark merges tasks of this size again


def ingest_posts(
    spark: SparkSession,
    landing: str,
    work_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    ended: bool = False,
) -> DataFrame:
    """Stream arriving post files into a table holding each post id once.

    Each micro-batch keeps the earliest-received copy of every post id, then
    drops ids already stored by earlier batches, adds the columns of
    ``prepare`` and stores the rest.  A replayed batch ignores its own earlier
    output, so replays neither lose nor duplicate rows.  With ``ended``, new
    files raise an error.
    """
    table = posixpath.join(work_dir, "output")

    def write(batch: DataFrame, batch_id: int) -> None:
        if ended and not batch.isEmpty():
            raise ValueError(f"new posts in {landing} after the end of the input was declared")
        # No state is kept here, so a large batch may be dealt to more tasks than a small one.
        # Files of similar posts are compressed to a small part of what a shuffle moves, so posts are measured.
        size = batch.agg(F.sum(F.lit(64) + F.coalesce(F.octet_length("text"), F.lit(0)))).first()[0] or 0
        # Each task writes a file; window jobs must get all files of a batch at once, for their posts are in no order of time.
        _deal_to_tasks(batch, min(math.ceil(size / TASK_BYTES), files_per_batch))
        fresh = po.dedupe_posts(batch)
        stored = read_stored(spark, table)
        if stored is not None:
            known = stored.where(F.col("batch") < batch_id).select(F.col("post_id").alias("known"))
            fresh = fresh.join(known, F.col("post_id").eqNullSafe(F.col("known")), "left_anti")
        fresh = prepare(fresh) if prepare else fresh
        fresh.write.mode("overwrite").parquet(posixpath.join(table, f"batch={batch_id}"))

    writer = (
        spark.readStream.schema(POST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.option("checkpointLocation", posixpath.join(work_dir, "checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
    )
    start_with_partitions(spark, writer, None).awaitTermination()
    posts = read_stored(spark, table)
    if posts is None:  # no file has arrived yet
        empty = spark.createDataFrame([], POST_SCHEMA)
        return prepare(empty) if prepare else empty
    return posts.drop("batch")
