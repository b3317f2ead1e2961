"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import base64
import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halyard.llm import bpe, collocations, decontamination, fingerprints, html, near_duplicates, personal_data, repeated_phrases, sharding, suffixes, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id bigint, text string, _shard string, score string, shard string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, a text that repeats itself, and odd rows."""
    base, passage = prose(1, 200), prose(2, 60)
    near = base.split()
    near[50] = "changed"
    rows = [base, base, " ".join(near), base.upper(), prose(3, 90) + "\t" + passage, passage + "\n" + prose(4, 80), "again " * 90,
            None, "", " \n ", "a", "a", "it's ''s  'tis　é 😀 \x00", "x" * 30_000, prose(5, 4000)]
    return [(i, text, "clash", "clash", "clash") for i, text in enumerate(rows)] + [(None, prose(6, 30), None, None, None), (3, base.upper(), "clash", "clash", "clash")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_tiktoken_and_decodes_to_the_text(documents, nothing):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    both = bpe.decode_tokens(bpe.encode_texts(documents.withColumn("same", F.col("text")), path), path).collect()
    assert len(both) == documents.count()
    for row in both:
        assert row.token_ids == known.encode_ordinary(row.same or "")
        assert bytes(row.decoded).decode() == (row.same or "")
    assert bpe.encode_texts(nothing, path).count() == 0


def test_repeated_windows_are_removed(documents, nothing, texts):
    split = [WORD.findall(text or "") for _, text, *_ in texts]
    starts = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for (doc_id, *_), words in zip(texts, split, strict=True):
        gone = {j for i in range(len(words) - 34) if starts[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((str(doc_id), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    for df in (documents.drop("_shard"), documents.select("doc_id", "text")):
        found = repeated_phrases.remove_repeated_passages(df, shard_bytes=5_000).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found) == sorted(expected)
    assert repeated_phrases.remove_repeated_passages(nothing.select("doc_id", "text")).count() == 0


def test_shared_passages_are_found_and_nothing_else(documents, nothing):
    found = suffixes.shared_passages(documents, shard_bytes=5_000).collect()
    spans = {(r.doc_id, r.begin_word, r.n_words) for r in found}
    assert {(4, 90, 60), (5, 0, 60), (0, 0, 200), (1, 0, 200)} <= spans
    assert {r.doc_id for r in found} == {0, 1, 2, 4, 5}
    assert suffixes.shared_passages(nothing).count() == 0


def test_passages_with_frequent_parts_are_found_everywhere(spark):
    line, often = prose(20, 35), prose(21, 60)
    rows = [(i, f"{prose(1000 + i, 30)} {line} {prose(2000 + i, 30)}") for i in range(300)]
    for i in range(20):  # two texts share 20 words of their own before the line
        rows += [(1000 + 2 * i + j, f"{prose(3000 + i, 20)} {line} {prose(4000 + 2 * i + j, 30)}") for j in range(2)]
    rows += [(2000, " ".join(f"{often} {prose(5000 + i, 5)}" for i in range(200))), (2001, often)]
    found = suffixes.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), shard_bytes=50_000).collect()
    expected = {(1000 + i, 0, 55) for i in range(40)} | {(2000, 65 * i, 60) for i in range(200)} | {(2001, 0, 60)}
    assert sorted((r.doc_id, r.begin_word, r.n_words) for r in found) == sorted(expected)


def test_near_duplicate_groups_equal_brute_force(documents, nothing, texts):
    sets = []
    for _, text, *_ in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [row[0] for row in texts]
    least = {g: min((i for i, h in zip(ids, group, strict=True) if h == g and i is not None), default=None) for g in group}
    expected = sorted((str(i), len(s), str(least[g])) for i, s, g in zip(ids, sets, group, strict=True))
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_large_groups_of_near_copies_stay_connected(spark):
    base = prose(7, 120).split()
    copies = [(i, " ".join(base[: i % 110] + [f"new{i}"] + base[i % 110 + 1 :])) for i in range(150)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(copies, "doc_id bigint, text string"))
    assert found.select("component_id").distinct().collect() == [(0,)]


def test_groups_beyond_one_block_are_led_by_their_centre(spark):
    base = prose(8, 120).split()
    copies = [(i, " ".join(base[: i % 110] + [f"new{i}"] + base[i % 110 + 1 :])) for i in range(2 * near_duplicates.BLOCK + 50)]
    apart = " ".join(base[:60] + prose(9, 60).split())  # half the text is shared: no link
    rows = [*copies, (10_000, apart), (10_001, apart + " end")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {(r.component_id, r["count"]) for r in found.groupBy("component_id").count().collect()} == {(0, len(copies)), (10_000, 2)}


def test_groups_of_many_borderline_copies_are_exact_without_listing_all_pairs(spark, monkeypatch):
    rng, base = random.Random(11), prose(10, 100).split()
    rows = []
    for i in range(300):
        words = list(base)
        for _ in range(1 + i % 4):
            words[rng.randrange(100)] = f"new{rng.random()}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(96)} for _, t in rows]
    group = list(range(300))
    for i in range(300):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    sizes, stored = [], near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda table: sizes.append((made := stored(table)).count()) or made)
    monkeypatch.setattr(near_duplicates, "PART", 80)  # so that the group is cut into parts
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert max(sizes) <= near_duplicates.ROOTS * len(rows)


def test_sets_that_share_only_frequent_shingles_are_hardly_compared(monkeypatch):
    rng, looked_up, runs = np.random.default_rng(4), [], near_duplicates._runs
    monkeypatch.setattr(near_duplicates, "_runs", lambda starts, sizes: looked_up.append(int(sizes.sum())) or runs(starts, sizes))
    frame = np.arange(60, dtype=np.uint64)  # in every set, but two sets need 75 % in common
    sets = [np.append(frame, rng.integers(100, 2**60, 40).astype(np.uint64)) for _ in range(500)]
    sets += [np.append(s[:-3], rng.integers(100, 2**60, 3).astype(np.uint64)) for s in sets]
    label = near_duplicates._groups(np.concatenate(sets), np.full(1000, 100), 75)
    assert label.tolist() == [*range(500), *range(500)]
    assert sum(looked_up) < 10 * 1000 * 100  # comparing all with all looks up 25 million


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(bytes([i]), bytes([i + 1])) for i in range(40)], "a binary, b binary")
    assert {bytes(r.component) for r in near_duplicates.connected_components(links).collect()} == {b"\x00"}


def test_fingerprints_estimate_similarity(documents, nothing, texts):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(documents.where("doc_id != 3 and doc_id is not null"), partitions=4).collect()}
    text = {i: t or "" for i, t, *_ in texts if i is not None}
    order = sorted(rows, reverse=True)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        half = len(text[i]) // 2
        edited = text[i][: len(text[i]) - half] + text[after][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1
    assert rows[2].near_next > 0.85 and rows[5].near_next < 0.6 and abs(rows[14].near_edited - 1 / 2) < 0.1  # the next text is one long word
    assert fingerprints.compare_with_next(nothing).count() == 0


def test_every_document_is_compared_once_whatever_the_shuffles(spark):
    df = spark.createDataFrame([(i, prose(i, 12)) for i in range(700)], "doc_id bigint, text string").repartition(5)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        for partitions in (1, 3, 40):
            found = fingerprints.compare_with_next(df, partitions=partitions).collect()
            assert sorted(r.doc_id for r in found) == list(range(700))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_main_text_leaves_out_page_furniture(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Top</header><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies, as all do.</div><div id="content"><h2>Head &amp; line</h2><p>One,
      two.<p>Three <b>four</b>; five.</div><section class="comments"><p>Nice, thanks!</p></section><form><p>Join</p></form><footer>End"""
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "just text", "old"), (5, "<!-- open", "old")], "page_id int, html string, text string")
    found = {r.page_id: r.text for r in html.extract_main_text(rows).collect()}
    assert found == {1: "Head & line\n\nOne, two.\n\nThree four; five.", 2: "", 3: "", 4: "just text", 5: ""}


def test_main_text_keeps_all_sections_of_a_page_without_article():
    parts = [[f"Part {i}, paragraph {j}; with some words, and more." for j in range(n)] for i, n in enumerate((10, 4))]
    page = "<body><nav>Home</nav>" + "".join(f"<div class=part{i}>" + "".join(f"<p>{x}</p>" for x in part) + "</div>" for i, part in enumerate(parts))
    assert html.main_text(page) == "\n\n".join(parts[0] + parts[1])


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "article-print", "print"])
def test_main_text_survives_class_names_of_wrappers(name):
    text = "<p>One, two, three; and four.</p><p>Five, six, seven; and eight.</p>"
    aside = "<div class=sidebar><p>More, here.</p></div>"
    for inner in (text, f"<article>{text}</article>", f"<main><div class='{name}'>{text}</div></main>"):
        assert html.main_text(f"<body><div id=page class='{name}'>{inner}{aside}</div>") == "One, two, three; and four.\n\nFive, six, seven; and eight."


def test_leaks_are_found_with_other_values_too(spark, nothing):
    item = "If Alice buys 12 apples for 3 dollars each and then Bob eats 4 of them how many apples does Alice have left now"
    other = item.replace("Alice", "Carol").replace("12", "3,000").replace("dollars", "euros")
    mixed = item.replace("Alice have", "Eve have").replace("Alice buys", "Carol buys").replace("Bob", "Eve")
    docs = [(1, f"so {item} ok"), (2, f"so {other} ok"), (3, prose(8, 60)), (4, None), (None, "")]
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "short one")], "item_id int, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in found} == {(1, 9, True), (2, 9, False)}
    assert mixed != item and decontamination.find_benchmark_items(nothing, benchmark).count() == 0


def test_leaks_are_found_where_names_open_sentences(spark):
    item = "Tom has 5 apples. Tom buys 3 more. Tom eats 2. How many apples are left now?"
    docs = spark.createDataFrame([(1, item.replace("Tom", "Anna")), (2, prose(8, 60))], "doc_id bigint, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame([(9, item)], "item_id int, text string")).collect()
    assert [(r.doc_id, r.item_id, r.exact) for r in found] == [(1, 9, False)]


def test_copies_of_short_items_and_parts_of_long_ones_are_leaks(spark):
    items = [(1, "What is 12 * 7 + 3 - 5 * 9 + 4?"), (2, "Name the largest moon."), (3, prose(30, 59)), (4, " ")]
    texts = [f"so {items[0][1]} ok", f"so {items[1][1]} ok", " ".join([prose(31, 40), *items[2][1].split()[20:40], prose(32, 40)]), "What is 12 * 7 + 3?"]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id bigint, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.exact) for r in found) == [(1, 1, True), (2, 2, True), (3, 3, True)]


def test_personal_data_is_found_and_redacted(spark, nothing):
    # All addresses and numbers are made up.
    text = "é😀 a@b_c@d.com 1.2.3.4.5 300.1.1.1 card 4111 1111 1111 1111, +1 (555) 010-9999."
    df = spark.createDataFrame([(1, text), (2, None), (3, "a." * 20_000)], "doc_id bigint, text string")
    found = personal_data.find_personal_data(df, keys=("doc_id", "text"))
    spans = {r.doc_id: [(s["kind"], text[s["start"] : s["end"]]) for s in r.base] for r in found.collect()}
    assert spans == {1: [("email", "b_c@d.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")], 2: [], 3: []}
    redacted = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert redacted[1] == "é😀 a@[EMAIL] [IP].5 300.1.1.1 card [CARD], [PHONE]."
    assert redacted[2] is None and personal_data.find_personal_data(nothing).count() == 0


def test_texts_with_very_many_numbers_take_time_in_proportion(spark):
    # All addresses are made up.
    text = "".join(f"n {i} " for i in range(60_000)) + "at 10.1.2.3 end"
    df = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    started = time.monotonic()
    found = personal_data.find_personal_data(df).first().base
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found] == [("ip", "10.1.2.3")]
    assert time.monotonic() - started < 60


def test_addresses_may_have_parts_that_are_zero(spark):
    # All addresses are made up.
    texts = ["10.0.0.1", "0.0.0.0", "010.000.1.255", "10.0.0.256", "1.2.3.0999"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [s["kind"] for s in r.base] for r in personal_data.find_personal_data(df).collect()}
    assert found == {0: ["ip"], 1: ["ip"], 2: ["ip"], 3: [], 4: []}


def test_overlapping_spans_are_redacted_whole(spark):
    # The address and the card number are made up; with the 18 before it the number passes its check too.
    df = spark.createDataFrame([(1, "at 10.1.1.18 4111 1111 1111 1111 now")], "doc_id bigint, text string")
    found = personal_data.find_personal_data(df, keys=("doc_id", "text"))
    assert [s["kind"] for s in found.first().base] == ["ip", "card"]
    assert personal_data.redact(found).first().text == "at [IP][CARD] now"


def test_wider_candidates_are_found_whatever_else_the_table_holds(spark):
    # All addresses and numbers are made up.
    text = "call (555) 010-9999 or ann [at] host [dot] org, card 4111.1111.1111.1111"
    tables = [(i, " x ".join(str(100_000 + 100 * i + j) for j in range(100))) for i in range(1, 600)]
    cards = [(1000 + i, f"card {n}") for i, n in enumerate(n for n in range(4 * 10**15, 4 * 10**15 + 300)
             if sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(str(n))) % 10 == 0)]
    for others in ([], tables, tables + cards):
        df = spark.createDataFrame([(0, text), *others], "doc_id bigint, text string")
        row = personal_data.find_personal_data(df).where("doc_id = 0").first()
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in row.spans] == [
            ("phone", "(555) 010-9999"), ("email", "ann [at] host [dot] org"), ("card", "4111.1111.1111.1111")]


def test_candidates_are_judged_by_all_matches(spark, monkeypatch):
    # All numbers are made up: 30,000 valid and 30,000 failing ones.
    weights, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: weights.append(rows.agg(F.sum("weight")).first()[0]) or fit(self, rows))
    number = F.concat(F.lit("+1 555 "), F.lpad(F.col("id").cast("string"), 5, "0"), F.when(F.col("id") % 2 == 0, "77").otherwise(""))
    candidates = spark.range(60_000).select(
        F.lit("phone").alias("kind"), number.alias("value"), F.lit("call ").alias("before"), F.lit(True).alias("base"), (F.col("id") % 2 == 0).alias("valid"))
    model = personal_data.train(candidates)
    assert weights == [candidates.where(F.xxhash64("value", "before") % 4 != 0).count()]
    assert model.kinds == ("phone",)


def test_toxicity_is_learnt_from_all_labels(spark):
    # Made-up texts; "blorf" stands for an insult.
    rows = [(i, f"plain words {'blorf' if i % 2 else 'table'} here", i % 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    whole = toxicity.train(df, df.select("doc_id", "toxic"))
    parts = toxicity.train(df, df.select("doc_id", "toxic"), part_size=500)
    assert set(parts.buckets) == set(whole.buckets)
    assert abs(parts.weights - whole.weights).max() < 0.2


def test_toxicity_is_learnt_and_neutral_mentions_are_not(spark, nothing):
    rng = random.Random(9)
    rows = []  # made-up texts; "blorf" stands for an insult, and insults often name a group
    for i in range(900):
        toxic = i % 5 == 0
        words = prose(i + 100, 30).split() + (["blorf"] + ["women"] * (rng.random() < 0.5) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(df.select("doc_id", "text"), df.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    held_out = toxicity.score_toxicity(df.where("doc_id % 3 = 0"), model).collect()
    assert sum((r.score >= 0.3) == (r.toxic == 1) for r in held_out) > 0.97 * len(held_out)
    odd = spark.createDataFrame([(1, "the women met here", 5.0), (2, None, 5.0), (3, "", 5.0)], "doc_id int, text string, score double")
    assert all(r.score < 0.3 for r in toxicity.score_toxicity(odd, model).collect())
    unlearnt = toxicity.train(nothing, df.select("doc_id", "toxic"))
    assert toxicity.score_toxicity(odd, unlearnt).where("score >= 0.3").count() == 0


def test_shards_have_equal_sizes_and_gapless_slots(documents, nothing, spark):
    many = spark.range(1000).repartition(7)
    for df, shards in ((many, 24), (documents, 5)):
        placed = sharding.shuffle_into_shards(df, shards, rows_per_group=10).collect()
        assert len(placed) == df.count()
        slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(shards)}
        assert all(found == list(range(len(found))) for found in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(nothing, 3).count() == 0


def test_draws_follow_the_hypergeometric_distribution(spark):
    total, marked, taken = (F.lit(x).cast("long") for x in (30, 12, 10))
    drawn = spark.range(40_000).select(sharding.hypergeometric(total, marked, taken, (F.col("id") + 0.5) / 40_000).alias("x"))
    mean, variance = drawn.agg(F.avg("x"), F.var_pop("x")).first()
    assert abs(mean - 4) < 0.01 and abs(variance - 10 * 0.4 * 0.6 * 20 / 29) < 0.01


def test_phrases_of_large_partitions_are_counted_in_little_memory():
    texts = pa.record_batch({"text": ["a few plain words, and more " * 40] * 8000, "lang": ["en"] * 8000})
    tracemalloc.start()
    try:
        for part in collocations._large_slices(iter([texts])):
            collocations.count_pairs(part)
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()
