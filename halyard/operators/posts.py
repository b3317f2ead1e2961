"""Post operators: de-duplication, hashtags, keyword filter, sentiment, windows.

Every operator accepts a batch DataFrame; the per-row ones (hashtags, keyword
filter) also accept a streaming DataFrame and are reused
by :mod:`halyard.streaming`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halyard.functions import text as tx

POST_COLUMNS = ["post_id", "ts", "received_at", "user_id", "text"]


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: its earliest-received copy.

    Copies received at the same instant are ordered so that one with text
    wins over one without, then by text, so the choice never depends on
    input order.  A grouped ``min`` combines partially before the shuffle
    on post id, and moves each text once.
    """
    copy = F.struct("received_at", F.col("text").isNull().alias("no_text"), "text", "ts", "user_id")
    return (
        posts.groupBy("post_id")
        .agg(F.min(copy).alias("p"))
        .select("post_id", *[F.col(f"p.{c}").alias(c) for c in POST_COLUMNS[1:]])
    )


def extract_hashtags(posts: DataFrame, time_col: str = "ts") -> DataFrame:
    """One row per hashtag occurrence: ``post_id, <time_col>, position, tag``.

    Tokens come from splitting on single spaces; a token starting with ``#``
    is a tag, kept exactly (case, punctuation, a lone ``#``).
    """
    return (
        posts.select("post_id", time_col, F.posexplode(tx.tokens(F.col("text"))).alias("position", "tag"))
        .where(F.col("tag").startswith("#"))
        .select("post_id", time_col, F.col("position").cast("int"), "tag")
    )


def filter_keyword(posts: DataFrame, *words: str) -> DataFrame:
    """Posts mentioning one of ``words`` (by default India) as a whole word, in any letter case."""
    return posts.where(tx.mentions_word(F.col("text"), *(words or ("india",))))


def score_sentiment(posts: DataFrame, lexicon: DataFrame, key: str = "post_id", compat: bool = False) -> DataFrame:
    """Add ``sentiment``: the label of the post's last sentence.

    The score is the sum of the lexicon scores of the sentence's lower-cased
    words, clamped to -2..2.  Words are joined with the lexicon, whatever its
    size, and summed per post; ``key`` must be unique per row.
    ``compat=True`` labels text without a sentence Very Negative instead of NULL.
    """
    keyed = posts.withColumn("_sentence", tx.last_sentence(F.col("text")))
    scored = (
        keyed.select(F.col(key).alias("_key"), F.explode(tx.words(F.col("_sentence"))).alias("word"))
        .join(lexicon.select("word", F.col("score").cast("bigint").alias("score")), "word")
        .groupBy("_key")
        .agg(F.sum("score").alias("_score"))
    )
    score = F.coalesce(F.col("_score"), F.lit(0))
    return (
        keyed.join(scored, F.col(key).eqNullSafe(F.col("_key")), "left")
        .withColumn("sentiment", tx.label(score, F.col("_sentence").isNotNull(), compat))
        .drop("_sentence", "_key", "_score")
    )


def score_with_model(posts: DataFrame, scorer_factory) -> DataFrame:
    """Add ``sentiment`` from a sentence model applied to each post's last sentence.

    ``scorer_factory()`` is called once per task and returns a function from
    a pandas Series of sentences to a Series of class indices 0..4 (Very
    Negative .. Very Positive).  Sentences travel to Python in Arrow batches
    (an iterator Pandas UDF), so a model is loaded once per task, not per row.
    Posts without a sentence get NULL.
    """
    @F.pandas_udf("int")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = scorer_factory()
        for sentences in batches:
            out = pd.Series([None] * len(sentences), dtype="Int32")
            present = sentences.notna()
            if present.any():
                out[present] = pd.Series(score(sentences[present]), index=sentences[present].index).astype("Int32")
            yield out

    sentence = tx.last_sentence(F.col("text"))
    return posts.withColumn("sentiment", tx.class_label(classify(sentence)))


def window_counts(tags: DataFrame, length: str, slide: str = "5 seconds", time_col: str = "ts") -> DataFrame:
    """Occurrences of each tag in half-open, epoch-aligned sliding windows of ``time_col``."""
    return (
        tags.groupBy(F.window(time_col, length, slide).alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n")
    )


def top_tags(counts: DataFrame, k: int = 10, key: str = "window_start", extra: tuple[str, ...] = ("window_end",)) -> DataFrame:
    """The ``k`` most frequent tags per window (count desc, tag asc), with the window's tag count.

    One shuffle by window: each row is one distinct tag of a window, so a
    window's rows are bounded by its tag vocabulary, not by its posts, and the
    sort behind the ranking spills if it must.
    """
    w = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col("tag"))
    whole = Window.partitionBy(key)
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .withColumn("window_tags", F.count(F.lit(1)).over(whole))
        .where(F.col("rank") <= k)
        .select(key, *extra, "rank", "tag", "n", "window_tags")
    )


def distinct_tags(counts: DataFrame) -> DataFrame:
    """Per window: number of distinct tags and total occurrences, from per-tag counts."""
    return counts.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("distinct_tags"), F.sum("n").alias("occurrences")
    )


def sentiment_by_hashtag(scored: DataFrame) -> DataFrame:
    """Per tag and label: distinct posts carrying the tag with that label.

    Each scored post contributes each of its distinct tags once
    (``array_distinct`` within the row), so the count needs neither a join
    back to the posts nor a distinct pass; the grouped count combines on the
    map side, which keeps a tag used by a large share of posts cheap.
    """
    tags = F.array_distinct(F.filter(tx.tokens(F.col("text")), lambda t: t.startswith("#")))
    return (
        scored.select(F.explode(tags).alias("tag"), "sentiment")
        .groupBy("tag", "sentiment")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def lateness_report(posts: DataFrame, late_after_s: int = 10) -> DataFrame:
    """Per minute of posting time: posts, posts delayed more than ``late_after_s``, largest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)
    return (
        posts.select(tx.epoch_floor(F.col("ts"), 60).alias("minute_start"), delay.alias("delay"))
        .groupBy("minute_start")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("delay") > late_after_s).alias("late_posts"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def hourly_distinct_tags(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact post count and approximate distinct tags (HyperLogLog++, ``rsd`` error).

    Tags are exploded with their position; the first position (or a post
    without tags) counts the post, so one pass serves both numbers.
    """
    exploded = posts.select(
        tx.epoch_floor(F.col("ts"), 3600).alias("hour_start"),
        F.posexplode_outer(F.filter(tx.tokens(F.col("text")), lambda t: t.startswith("#"))).alias("pos", "tag"),
    )
    return exploded.groupBy("hour_start").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("posts"),
        F.approx_count_distinct("tag", rsd).alias("distinct_tags"),
    )


def hourly_top_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags per hour of posting time, ranked by count then tag.

    Counts are exact: a grouped count per (hour, tag) combines on the map
    side, so even a tag carrying a large share of all posts is cheap, and the
    ranking keeps only ``k`` rows per hour.
    """
    tags = extract_hashtags(posts).select(tx.epoch_floor(F.col("ts"), 3600).alias("hour_start"), "tag")
    counts = tags.groupBy("hour_start", "tag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("hour_start").orderBy(F.col("n").desc(), F.col("tag"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("hour_start", "rank", "tag", "n")
    )


def emerging_tags(posts: DataFrame, k: int = 10, slot_seconds: int = 600, before_seconds: int = 3600) -> DataFrame:
    """Per time slot the ``k`` hashtags used most beyond their own rate in the period before it.

    ``lift`` compares a tag's occurrences in the slot with its mean over the slots of
    the period before, each raised by one part of the period so that a new tag needs
    more than a single use.  Slots without a whole period before them give no row.
    Posts are counted into slots once; the comparison reads only these counts.
    """
    slots = before_seconds // slot_seconds
    slot = F.unix_seconds(tx.epoch_floor(F.col("ts"), slot_seconds)).alias("slot")
    tags = F.filter(tx.tokens(F.col("text")), lambda t: t.startswith("#"))
    counts = posts.select(slot, F.explode_outer(tags).alias("tag")).groupBy("slot", "tag").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first = counts.agg(F.min("slot").alias("first"))
    before = Window.partitionBy("tag").orderBy("slot").rangeBetween(-before_seconds, -1)
    compared = (
        counts.where(F.col("tag").isNotNull())
        .withColumn("hour_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(F.broadcast(first), F.col("slot") >= F.col("first") + before_seconds)
        .withColumn("lift", slots * F.col("n") / (F.col("hour_before") + slots))
    )
    best = Window.partitionBy("slot").orderBy(F.desc("lift"), F.desc("n"), "tag")
    return (
        compared.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.timestamp_seconds("slot").alias("slot_start"), "rank", "tag", "n", "hour_before", "lift")
    )


def keyword_sentiment_report(posts: DataFrame, lexicon: DataFrame, keywords: list[str]) -> DataFrame:
    """Per keyword and hour of posting time: the posts that mention it, and how many are negative, neutral and positive.

    Each post is searched for all keywords in one pass and scored once; only posts
    that mention one are scored.
    """
    mentioned = F.array_compact(F.array(*[F.when(tx.mentions_word(F.col("text"), k), F.lit(k)) for k in dict.fromkeys(keywords)]))
    found = posts.withColumn("keywords", mentioned).where(F.size("keywords") > 0)
    label = lambda *names: F.count_if(F.col("sentiment").isin(*names))
    return (
        score_sentiment(found, lexicon)
        .select(F.explode("keywords").alias("keyword"), tx.epoch_floor(F.col("ts"), 3600).alias("hour_start"), "sentiment")
        .groupBy("keyword", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            label(*tx.LABELS[:2]).alias("negative"),
            label(tx.LABELS[2]).alias("neutral"),
            label(*tx.LABELS[3:]).alias("positive"),
        )
    )


def sentiment_window_counts(scored: DataFrame, length: str = "1 minute") -> DataFrame:
    """Posts per sentiment label in tumbling windows of posting time."""
    return (
        scored.groupBy(F.window("ts", length).alias("w"), "sentiment")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sentiment", "posts")
    )
