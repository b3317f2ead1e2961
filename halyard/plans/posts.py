"""Post jobs over the ``posts`` and ``lexicon`` tables.

Batch jobs take ``(spark, data_dir)``.  The streaming jobs read a landing
folder of post files; see :mod:`halyard.streaming.posts`.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions import seasonal as fs
from halyard.functions import text as tx
from halyard.operators import graph
from halyard.operators import posts as po
from halyard.operators import sentiment_model as sm
from halyard.sources.tables import job_folder, read_stored, read_table, work_root

TRENDING_TOP = 10


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.dedupe_posts(read_table(spark, data_dir, "posts"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.extract_hashtags(posts(spark, data_dir))


def india_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.filter_keyword(posts(spark, data_dir), "india")


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.score_sentiment(posts(spark, data_dir), lexicon(spark, data_dir)).select("post_id", "ts", "sentiment")


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.sentiment_by_hashtag(po.score_sentiment(posts(spark, data_dir), lexicon(spark, data_dir)))


def post_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.lateness_report(posts(spark, data_dir))


def approx_distinct_hashtags_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.hourly_distinct_tags(posts(spark, data_dir))


def approx_top_hashtags_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.hourly_top_tags(posts(spark, data_dir), TRENDING_TOP)


def rated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated sentences with ``is_test``, a keyed flag that depends on the text alone."""
    rated = read_table(spark, data_dir, "rated_sentences").where(F.col("rating").between(0, 4))
    return rated.select("sentence_id", F.col("text").alias("sentence"), F.col("rating").cast("int").alias("rating"), fs.is_test_row(F.col("text")).alias("is_test"))


def save_sentence_model(spark: SparkSession, data_dir: str) -> str:
    """Train the sentence model, save it and a report of its accuracy, and return its path.

    A model that this application has trained on the same data is used again.
    """
    folder = job_folder(spark, "sentence_model", data_dir)
    path, report = posixpath.join(folder, "model"), posixpath.join(folder, "accuracy")
    if read_stored(spark, report) is None:
        rated = rated_sentences(spark, data_dir)
        sm.train(rated.where(~F.col("is_test")).withColumnRenamed("rating", "label")).write().overwrite().save(path)
        tested = sm.classify(PipelineModel.load(path), rated.where("is_test"))
        sm.accuracy_per_class(tested).write.mode("overwrite").parquet(report)
    return path


def sentiment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentence model on readers' ratings, and return what it makes of the held-out sentences."""
    model = PipelineModel.load(save_sentence_model(spark, data_dir))
    return sm.classify(model, rated_sentences(spark, data_dir).where("is_test")).select("sentence_id", "rating", "predicted")


def sentiment_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every post with the saved sentence model; the last sentence decides.

    Another pretrained model can replace it through
    :func:`halyard.operators.posts.score_with_model`.
    """
    model = PipelineModel.load(save_sentence_model(spark, data_dir))
    return sm.apply(model, posts(spark, data_dir)).select("post_id", "ts", "sentiment", "confidence")


def emerging_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hashtags per ten minutes that rise fastest over the hour before."""
    work_root(spark)  # checkpoints need its folder
    return po.emerging_tags(posts(spark, data_dir))


def hashtag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags in the graph of tags used together: ``tag, links, score``."""
    tagged = posts(spark, data_dir).select(graph.hashtags_of(F.col("text")).alias("tags"))
    return graph.centrality(graph.links_between(tagged, "tags")).withColumnRenamed("node", "tag")


def hashtag_window_counts(spark: SparkSession, data_dir: str, length: str, time_col: str = "ts") -> DataFrame:
    """Batch form of the windowed tag counts, over the whole table."""
    return po.window_counts(po.extract_hashtags(posts(spark, data_dir), time_col), length, "5 seconds", time_col)


# Expected-result SQL (DuckDB dialect, tables as views named after the inputs) stating
# what the batch post jobs return; the test suite compares each job against it.
_POSTS_SQL = """
SELECT post_id, ts, received_at, user_id, text FROM posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, text IS NULL, text) = 1
"""

EXTRACT_HASHTAGS_SQL = f"""
SELECT post_id, ts, CAST(position AS INTEGER) AS position, tag FROM (
  SELECT post_id, ts, unnest(toks) AS tag, unnest(range(len(toks))) AS position
  FROM (SELECT post_id, ts, string_split(coalesce(text, ''), ' ') AS toks FROM ({_POSTS_SQL})))
WHERE starts_with(tag, '#')
"""

INDIA_POSTS_SQL = f"""
SELECT * FROM ({_POSTS_SQL})
WHERE regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{N}}])india([^\\p{{L}}\\p{{N}}]|$)')
"""

POST_LATENESS_REPORT_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start, count(*) AS posts,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 10000000) AS late_posts,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM ({_POSTS_SQL}) GROUP BY 1
"""

APPROX_TOP_HASHTAGS_HOURLY_SQL = f"""
SELECT hour_start, CAST(rank AS INTEGER) AS rank, tag, n FROM (
  SELECT hour_start, tag, n, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, tag) AS rank
  FROM (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, tag, count(*) AS n
        FROM ({EXTRACT_HASHTAGS_SQL}) GROUP BY 1, 2))
WHERE rank <= 10
"""

# Last-sentence lexicon sentiment per post (labels listed from score -2 to 2).
POST_SENTIMENT_LABELLED_SQL = rf"""
WITH p AS ({_POSTS_SQL}),
s AS (SELECT *, list_filter(string_split_regex(coalesce(text, ''), '[.!?]+'),
                            lambda x: regexp_matches(x, '[\p{{L}}\p{{N}}]')) AS sents FROM p),
w AS (SELECT post_id, unnest(regexp_extract_all(lower(sents[-1]), '[\p{{L}}\p{{N}}]+')) AS word
      FROM s WHERE len(sents) > 0),
sc AS (SELECT w.post_id, sum(coalesce(l.score, 0)) AS score FROM w LEFT JOIN lexicon l USING (word)
       GROUP BY w.post_id)
SELECT s.post_id, s.ts, s.received_at, s.user_id, s.text,
       CASE WHEN len(s.sents) > 0
            THEN ['Very Negative', 'Negative', 'Neutral', 'Positive', 'Very Positive']
                 [CAST(greatest(-2, least(2, coalesce(sc.score, 0))) AS INTEGER) + 3] END AS sentiment
FROM s LEFT JOIN sc USING (post_id)
"""

POST_SENTIMENT_SQL = f"SELECT post_id, ts, sentiment FROM ({POST_SENTIMENT_LABELLED_SQL})"

SENTIMENT_BY_HASHTAG_SQL = f"""
SELECT tag, sentiment, count(*) AS posts FROM (
  SELECT DISTINCT post_id, sentiment, unnest(string_split(coalesce(text, ''), ' ')) AS tag
  FROM ({POST_SENTIMENT_LABELLED_SQL}))
WHERE starts_with(tag, '#') GROUP BY tag, sentiment
"""

EMERGING_HASHTAGS_SQL = f"""
WITH t AS (SELECT CAST(floor(epoch(ts) / 600) AS BIGINT) AS slot, tag FROM ({EXTRACT_HASHTAGS_SQL})),
c AS (SELECT slot, tag, count(*) AS n FROM t GROUP BY ALL),
b AS (SELECT slot, tag, n, CAST(coalesce(sum(n) OVER (PARTITION BY tag ORDER BY slot RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS hour_before FROM c)
SELECT to_timestamp(slot * 600) AS slot_start,
       CAST(row_number() OVER (PARTITION BY slot ORDER BY 6 * n / (hour_before + 6) DESC, n DESC, tag) AS INTEGER) AS rank,
       tag, n, hour_before, 6 * n / (hour_before + 6) AS lift
FROM b WHERE slot >= (SELECT floor(epoch(min(ts)) / 600) FROM ({_POSTS_SQL})) + 6
QUALIFY rank <= 10
"""
