"""Post jobs against a plain-Python reading of the same rules, and streams against batch."""

import datetime as dt
import hashlib
import json
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from halyard.operators import posts as po
from halyard.operators import sentiment_model as sm
from halyard.plans import posts as jobs
from halyard.streaming import keywords
from halyard.streaming import posts as streams
from tests.conftest import data_dir

LABELS = ["Very Negative", "Negative", "Neutral", "Positive", "Very Positive"]


def _posts(d):
    best = {}
    for r in pq.read_table(f"{d}/posts.parquet").to_pylist():
        k = r["post_id"]
        rank = (r["received_at"], r["text"] is None, r["text"] or "")
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    best = {k: v[1] for k, v in best.items()}
    return best


def _lexicon(d):
    return {r["word"]: r["score"] for r in pq.read_table(f"{d}/lexicon.parquet").to_pylist()}


def _sentiment(text, lex):
    pieces = regex.split(r"[.!?]+", text or "")
    sentences = [p for p in pieces if regex.search(r"[\p{L}\p{N}]", p)]
    if not sentences:
        return None
    s = sum(lex.get(w, 0) for w in regex.findall(r"[\p{L}\p{N}]+", sentences[-1].lower()))
    return LABELS[max(-2, min(2, s)) + 2]


def _tags(text):
    return [(i, t) for i, t in enumerate((text or "").split(" ")) if t.startswith("#")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hashtags_keyword_and_sentiment(spark, scale):
    d = data_dir(scale)
    posts, lex = _posts(d), _lexicon(d)
    want = sorted((p["post_id"], i, t) for p in posts.values() for i, t in _tags(p["text"]))
    got = sorted((r.post_id, r.position, r.tag) for r in jobs.extract_hashtags(spark, d).collect())
    assert got == want
    india = regex.compile(r"(?i)(?<![\p{L}\p{N}])india(?![\p{L}\p{N}])")
    want_ids = {k for k, p in posts.items() if p["text"] is not None and india.search(p["text"])}
    assert {r.post_id for r in jobs.india_posts(spark, d).collect()} == want_ids
    got_s = {r.post_id: r.sentiment for r in jobs.post_sentiment(spark, d).collect()}
    assert got_s == {k: _sentiment(p["text"], lex) for k, p in posts.items()}


def test_sentiment_examples(spark):
    # Made-up posts from the sentiment rules: the last sentence decides.
    lex = spark.createDataFrame([("good", 1), ("great", 2), ("bad", -1), ("awful", -2)], "word string, score int")
    texts = ["Great start. Bad end.", "good great", "good", "awful!", "plain words", "", None, "?!..."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")
    got = [r.sentiment for r in po.score_sentiment(df, lex).orderBy("post_id").collect()]
    assert got == ["Negative", "Very Positive", "Positive", "Very Negative", "Neutral", None, None, None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_reports(spark, scale):
    d = data_dir(scale)
    posts = _posts(d)
    counts, distinct = {}, {}
    for p in posts.values():
        h = p["ts"].replace(minute=0, second=0, microsecond=0)
        counts[h] = counts.get(h, 0) + 1
        distinct.setdefault(h, set()).update(t for _, t in _tags(p["text"]))
    got = {r.hour_start.replace(tzinfo=None): r for r in jobs.approx_distinct_hashtags_hourly(spark, d).collect()}
    for h, n in counts.items():
        g = got[h.replace(tzinfo=None) if h.tzinfo is None else h.astimezone(dt.timezone.utc).replace(tzinfo=None)]
        assert g.posts == n
        assert abs(g.distinct_tags - len(distinct[h])) <= 0.05 * len(distinct[h])


def _batch_top(spark, d, length, time_col="ts"):
    return po.top_tags(jobs.hashtag_window_counts(spark, d, length, time_col))


def _stage(spark, d, folder, slices=6):
    posts = spark.read.parquet(f"{d}/posts.parquet")
    lo, hi = posts.agg(F.min("received_at"), F.max("received_at")).first()
    width = (hi - lo).total_seconds() / slices + 1
    for i in range(slices):
        start = lo + dt.timedelta(seconds=i * width)
        end = lo + dt.timedelta(seconds=(i + 1) * width)
        (posts.where((F.col("received_at") >= start) & (F.col("received_at") < end))
         .repartition(1).sortWithinPartitions("received_at").write.parquet(f"{folder}/arrival-{i:03d}"))
    return f"{folder}/arrival-*"


def test_streams_equal_batch(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = _stage(spark, d, f"{work}/landing")
    top = streams.trending_hashtags(spark, land, f"{work}/top10", "10 seconds", close=True)
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, _batch_top(spark, d, "10 seconds").collect()))
    arrival = streams.trending_hashtags(spark, land, f"{work}/arr", "60 seconds", time_col="received_at", close=True)
    want = po.top_tags(jobs.hashtag_window_counts(spark, d, "60 seconds", "received_at"))
    assert sorted(map(tuple, arrival.collect())) == sorted(map(tuple, want.collect()))
    lex = jobs.lexicon(spark, d)
    sw = streams.sentiment_windows(spark, land, f"{work}/sw", lex, close=True)
    want_sw = po.sentiment_window_counts(po.score_sentiment(jobs.posts(spark, d), lex))
    assert sorted(map(str, sw.collect())) == sorted(map(str, want_sw.collect()))
    ingest = streams.ingest_posts(spark, land, f"{work}/ingest")
    assert sorted(map(tuple, ingest.collect())) == sorted(map(tuple, jobs.posts(spark, d).collect()))
    # A rerun over the same checkpoint neither repeats nor loses rows.
    again = streams.ingest_posts(spark, land, f"{work}/ingest")
    assert again.count() == ingest.count()
    top_again = streams.trending_hashtags(spark, land, f"{work}/top10", "10 seconds", close=True)
    assert top_again.count() == top.count()


def test_late_rows_and_open_windows(spark):
    # Made-up feed: three files in arrival order; '#late' arrives after the
    # watermark has passed its window and '#z' stays in open windows.
    base = dt.datetime(2024, 1, 1)
    files = [
        [(1, 1, "#a #b #a"), (2, 4, "#A x #a,"), (3, 5, "#b #"), (4, 12, "no tags")],
        [(5, 300, "#z")],
        [(6, 301, "#z")],
        [(7, 2, "#late")],
    ]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(files):
        data = [(pid, base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s), 1, t) for pid, s, t in rows]
        spark.createDataFrame(data, streams.POST_SCHEMA).repartition(1).write.parquet(f"{work}/landing/f-{i}")
    out = streams.trending_hashtags(spark, f"{work}/landing/f-*", f"{work}/job", "10 seconds",
                                    lateness="10 seconds", files_per_batch=1)
    got = {}
    for r in out.collect():
        got.setdefault(int((r.window_end - base).total_seconds()), []).append((r.tag, r.n, r.window_tags))
    assert got[5] == [("#a", 2, 4), ("#A", 1, 4), ("#a,", 1, 4), ("#b", 1, 4)]
    assert got[10] == [("#a", 2, 5), ("#b", 2, 5), ("#", 1, 5), ("#A", 1, 5), ("#a,", 1, 5)]
    assert got[15] == [("#", 1, 2), ("#b", 1, 2)]
    tags = {t for v in got.values() for t, _, _ in v}
    assert "#late" not in tags and "#z" not in tags


def test_large_batches_are_stored_by_more_tasks_however_well_they_compress(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "TASK_BYTES", 100_000)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, start, start, i, "made-up post " * 20) for i in range(10_000)]
    spark.createDataFrame(rows, streams.POST_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if each part were large
    try:
        stored = streams.ingest_posts(spark, str(tmp_path / "landing"), str(tmp_path / "work"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stored.count() == len(rows)
    assert len(stored.inputFiles()) > 30


def test_large_tasks_that_store_posts_are_not_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "TASK_BYTES", 2 << 20)
    noise = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(8)])  # made-up text that hardly compresses
    rows = spark.range(20_000).select(
        F.col("id").alias("post_id"), F.timestamp_seconds("id").alias("ts"), F.timestamp_seconds("id").alias("received_at"),
        F.col("id").alias("user_id"), noise.alias("text"))
    rows.write.parquet(str(tmp_path / "landing"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")  # as if there were few cores
    try:
        stored = streams.ingest_posts(spark, str(tmp_path / "landing"), str(tmp_path / "work"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
    assert stored.count() == 20_000
    assert len(stored.inputFiles()) >= 8


def test_a_batch_is_stored_in_no_more_files_than_window_jobs_take_at_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "TASK_BYTES", 1000)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, start, start, i, "made-up post") for i in range(10_000)]
    spark.createDataFrame(rows, streams.POST_SCHEMA).write.parquet(str(tmp_path / "landing"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if each part were large
    try:
        stored = streams.ingest_posts(spark, str(tmp_path / "landing"), str(tmp_path / "work"), files_per_batch=20)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stored.count() == len(rows)
    assert len(stored.inputFiles()) == 20


def test_many_waiting_posts_get_more_state_partitions_which_a_restart_keeps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "STATE_POSTS", 100)
    landing, work = tmp_path / "landing", tmp_path / "work"

    def deliver(first):
        ids = spark.range(first, first + 1000)
        times = F.timestamp_seconds(F.col("id") % 50)
        ids.select(F.col("id").alias("post_id"), times.alias("ts"), times.alias("received_at"), F.col("id").alias("user_id"),
                   F.lit("made-up #tag").alias("text")).write.mode("append").parquet(str(landing))

    deliver(0)
    streams.hashtag_counts(spark, str(landing), str(work), "10 seconds")
    deliver(1000)
    counts = streams.hashtag_counts(spark, str(landing), str(work), "10 seconds", close=True)
    assert len([p for p in (work / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]) == 10
    assert counts.agg(F.sum("n")).first()[0] == 2 * 2000


def test_state_rows_are_read_once_when_they_change(spark, tmp_path):
    # Made-up posts with 500 tags in one window.
    tags = spark.range(2000).select(F.timestamp_seconds(F.lit(1)).alias("ts"), F.concat(F.lit("#"), F.col("id") % 500).alias("tag"))
    tags.write.parquet(str(tmp_path / "tags"))
    stream = spark.readStream.schema(tags.schema).parquet(str(tmp_path / "tags")).withWatermark("ts", "1 hour")
    writer = (po.window_counts(stream, "5 seconds").writeStream.option("checkpointLocation", str(tmp_path / "checkpoint"))
              .format("noop").trigger(availableNow=True))
    query = streams.start_with_partitions(spark, writer, 2)
    query.awaitTermination()
    state = query.recentProgress[0]["stateOperators"][0]
    assert state["numRowsUpdated"] == 500
    assert state["customMetrics"]["rocksdbGetCount"] == 500


@pytest.mark.parametrize("files_per_batch,batches", [(1000, 3), (1, None)])
def test_the_end_of_the_input_takes_one_pass_less_over_the_windows(spark, tmp_path, files_per_batch, batches):
    # Made-up feed of ten hours; its oldest posts come last, one has no text and one comes twice.
    start = dt.datetime(2024, 1, 1)
    for i, hours in enumerate([(9, 10), (5, 6), (0, 1)]):
        rows = [(h, start + dt.timedelta(hours=h), start + dt.timedelta(hours=12, minutes=i), 1, f"#a #{h}") for h in hours]
        rows += [(20 + i, start, start + dt.timedelta(hours=12), 1, None), (9, start, start + dt.timedelta(hours=13), 1, "#again")]
        spark.createDataFrame(rows, streams.POST_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"landing/{i}"))
    job = streams.PostStreamJob(spark, str(tmp_path / "landing/*"), str(tmp_path / "job"), streams.hashtag_counts_stream("5 seconds"),
                                per_batch=po.distinct_tags, files_per_batch=files_per_batch, lateness="12 hours")
    job.run_available(close=True)
    got = sorted((r.window_start.hour, r.distinct_tags, r.occurrences) for r in job.result(streams.DISTINCT_SCHEMA).collect())
    assert got == [(h, 2, 2) for h in (0, 1, 5, 6, 9, 10)]
    if batches:
        assert len([*(tmp_path / "job/output").glob("batch=*")]) == batches


def test_only_posts_with_the_keyword_are_scored(spark, tmp_path, monkeypatch):
    # Made-up posts: one has no id, one no text, one comes again in the second delivery with other words.
    start, scored, score = dt.datetime(2024, 1, 1), [], po.score_sentiment
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, score int")
    monkeypatch.setattr(po, "score_sentiment", lambda posts, words: scored.append(posts.count()) or score(posts, words))

    def labels(*rows):
        spark.createDataFrame([(i, start, start, 1, text) for i, text in rows], streams.POST_SCHEMA).write.mode("append").parquet(str(tmp_path / "landing"))
        out = streams.keyword_sentiment(spark, str(tmp_path / "landing"), str(tmp_path / "work"), lexicon)
        assert out.schema == streams.SENTIMENT_ROW_SCHEMA
        return {r.post_id: r.sentiment for r in out.collect()}

    assert labels() == {}
    first = {1: "Positive", None: "Negative"}
    assert labels((1, "good India"), (None, "Bad. bad #india"), (2, "good Indiana"), (3, None), (4, "bad")) == first
    assert labels((2, "bad India"), (5, "INDIA good good"), (None, "good India")) == first | {5: "Very Positive"}
    assert sum(scored) == 3


def test_late_copies_restarts_and_a_declared_end(spark):
    # Made-up feed: the later copy of a post comes first in its file, and another copy comes 11 hours later.
    base = dt.datetime(2024, 1, 1)

    def deliver(name, rows):
        data = [(i, base + dt.timedelta(seconds=ts), base + dt.timedelta(seconds=at), 1, text) for i, ts, at, text in rows]
        spark.createDataFrame(data, streams.POST_SCHEMA).coalesce(1).write.parquet(f"{work}/landing/{name}")

    def counts(**options):
        out = streams.hashtag_counts(spark, f"{work}/landing/*", f"{work}/job", "5 seconds", time_col="received_at", **options)
        return sorted((r.tag, r.n) for r in out.collect())

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lexicon = spark.createDataFrame([("good", 1)], "word string, score int")
    deliver("1", [(1, 0, 9, "#later India"), (1, 0, 1, "#first India good")])
    counts()
    deliver("2", [(1, 0, 40_000, "#again"), (2, 1, 40_001, "#new late india")])
    assert counts(close=True) == [("#first", 1), ("#new", 1)]
    assert counts(close=True) == [("#first", 1), ("#new", 1)]
    scored = streams.keyword_sentiment(spark, f"{work}/landing/*", f"{work}/scored", lexicon)
    assert sorted((r.post_id, r.sentiment) for r in scored.collect()) == [(1, "Positive"), (2, "Neutral")]
    deliver("3", [(3, 2, 50_000, "#refused")])
    with pytest.raises(Exception, match="after the end of the input"):
        counts()


SQL_CASES = [
    ("extract_hashtags", jobs.EXTRACT_HASHTAGS_SQL),
    ("india_posts", jobs.INDIA_POSTS_SQL),
    ("post_lateness_report", jobs.POST_LATENESS_REPORT_SQL),
    ("approx_top_hashtags_hourly", jobs.APPROX_TOP_HASHTAGS_HOURLY_SQL),
    ("post_sentiment", jobs.POST_SENTIMENT_SQL),
    ("sentiment_by_hashtag", jobs.SENTIMENT_BY_HASHTAG_SQL),
    ("emerging_hashtags", jobs.EMERGING_HASHTAGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_against_sql(spark, scale, name, sql):
    from tests.oracle import assert_same, duck

    d = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql, digits=5)


def test_sentence_model_beats_the_commonest_rating(spark):
    d = data_dir("sf0.01")
    rated = jobs.rated_sentences(spark, d).collect()
    tested = {r.sentence_id: r for r in jobs.sentiment_model_training(spark, d).collect()}
    assert tested.keys() == {r.sentence_id for r in rated if r.is_test}
    for r in rated:
        assert r.is_test == (int(hashlib.md5(r.sentence.encode()).hexdigest()[:8], 16) % 100 < 20)
    commonest = Counter(r.rating for r in rated if not r.is_test).most_common(1)[0][0]
    share = lambda right: sum(map(right, tested.values())) / len(tested)
    assert share(lambda r: r.predicted == r.rating) >= share(lambda r: r.rating == commonest) + 0.2


def test_sentence_model_reads_negation_and_scores_posts(spark, tmp_path):
    # Made-up sentences: "good" is 3 and "bad" 1, a negation turns them round, an emphasis goes further.
    good = {"good": 3, "bad": 1, "not good": 1, "not bad": 3, "very good": 4, "very bad": 0, "plain": 2}
    rows = [(f"the {phrase} word{i}", rating) for phrase, rating in good.items() for i in range(20)]
    labelled = spark.createDataFrame([*rows, (None, 2), ("no rating", None)], "sentence string, label int")
    path = str(tmp_path / "model")
    sm.train(labelled).write().save(path)
    model = PipelineModel.load(path)
    asked = spark.createDataFrame([(f"A {phrase.upper()} day",) for phrase in good] + [("",)], "sentence string")
    assert [r.predicted for r in sm.classify(model, asked).collect()][:-1] == list(good.values())
    posts = spark.createDataFrame([(1, "bad. A very good day!"), (2, None), (3, "...")], "post_id long, text string")
    assert {r.post_id: r.sentiment for r in sm.apply(model, posts).collect()} == {1: "Very Positive", 2: None, 3: None}
    assert {r.rating: r.right for r in sm.accuracy_per_class(spark.createDataFrame([(1, 1), (1, 2), (0, 0)], "rating int, predicted int")).collect()} == {1: 1, 0: 1}


def test_model_scores_every_post(spark):
    d = data_dir("sf0.01")
    out = jobs.sentiment_model_scoring(spark, d)
    assert out.count() == jobs.posts(spark, d).count()
    assert out.where("(sentiment IS NULL) != (confidence IS NULL)").count() == 0


def test_keywords_are_plain_text_and_posts_count_once(spark, tmp_path):
    # Made-up posts; the second file repeats some and brings an earlier copy of one.
    at = lambda minute: f"2024-03-04T01:{minute:02}:00.000001Z"
    first = [(1, 0, 5, "Good c++ train"), (2, 1, 1, "trains restrain, sad"), (3, 2, 9, "bad TRAIN"), (4, 3, 3, None)]
    second = [(1, 0, 5, "Good c++ train"), (3, 2, 3, "good train"), (5, 59, 59, "rainy train-ride"), (6, 1, 1, "c+++ or cxx")]
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1), ("sad", -2)], "word string, score int")
    landing, counts = tmp_path / "landing", []
    landing.mkdir()
    for number, rows in enumerate((first, second, [])):
        lines = [json.dumps({"post_id": i, "ts": at(t), "received_at": at(r), "user_id": 1, "text": text}) for i, t, r, text in rows]
        if lines:
            (landing / f"{number}.json").write_text("\n".join(lines))
        stream = keywords.read_json_lines(spark, str(landing))
        report = keywords.watch_keywords(spark, stream, str(tmp_path / "work"), lexicon, ["train", "c++", "c++"])
        counts.append({r.keyword: (r.posts, r.negative, r.neutral, r.positive) for r in report.collect()})
    assert counts[0] == {"train": (2, 1, 0, 1), "c++": (1, 0, 0, 1)}
    assert counts[1] == counts[2] == {"train": (3, 0, 1, 2), "c++": (2, 0, 1, 1)}


def test_model_scorer_hook(spark):
    # Made-up scorer: class = number of exclamation marks, capped at 4.
    def factory():
        return lambda s: s.str.count("!").clip(upper=4)

    df = spark.createDataFrame([(1, "calm. loud!!!"), (2, ""), (3, "quiet")], "post_id long, text string")
    got = {r.post_id: r.sentiment for r in po.score_with_model(df, factory).collect()}
    # The last sentence of "calm. loud!!!" is " loud" (marks end it), so it scores 0.
    assert got == {1: "Very Negative", 2: None, 3: "Very Negative"}


def test_sentiment_compat_labels_empty_text(spark):
    # Made-up one-word lexicon and posts.
    lex = spark.createDataFrame([("good", 1)], "word string, score int")
    df = spark.createDataFrame([(1, ""), (2, "good")], "post_id long, text string")
    got = {r.post_id: r.sentiment for r in po.score_sentiment(df, lex, compat=True).collect()}
    assert got == {1: "Very Negative", 2: "Positive"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sentiment_by_hashtag(spark, scale):
    d = data_dir(scale)
    posts, lex = _posts(d), _lexicon(d)
    want = {}
    for p in posts.values():
        label = _sentiment(p["text"], lex)
        for tag in {t for _, t in _tags(p["text"])}:
            want[(tag, label)] = want.get((tag, label), 0) + 1
    got = {(r.tag, r.sentiment): r.posts for r in jobs.sentiment_by_hashtag(spark, d).collect()}
    assert got == want
