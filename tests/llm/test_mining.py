"""Phrase collocations, hard negatives and packed sequences against brute force, on rows made up here."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from halyard.llm import collocations, hard_negatives, packing


def brute_collocations(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = [p for p, c in f.items() if len(p) > 1 and c >= least]
        folded = {q[i:j] for q in frequent for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q) and 100 * f[q] >= 80 * f[q[i:j]]}
        scored = []
        for p in frequent:
            if p not in folded:
                score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(3, 2000), (2, 15)])
def test_collocations_equal_brute_force(spark, least, top):
    rng = random.Random(4)
    words = ["the", "Tea", "pot", "hot", "é", "is", "of", "x-y", "new"]
    phrases = [" ".join(rng.choice(words) for _ in range(3)) for _ in range(6)]
    rows = [("".join(rng.choice([*phrases, *words]) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\xa0"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(90)]
    rows += [(None, "en"), ("", None), (" ,. ", "fr"), ("hot pot " * 5000, "en"), rows[0], rows[0], ("a b c d e f " * 3, "xx")]
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, n int, phrase string").repartition(5)
    found = collocations.find_collocations(df, least=least, top=top).collect()
    assert sorted(map(tuple, found)) == brute_collocations(rows, least, top)
    assert collocations.find_collocations(df.limit(0)).count() == 0


def test_scores_pass_sixty_four_bits(spark):
    huge = 10**13
    expression = "cast(cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r) as bigint)"
    assert spark.range(1).select(F.lit(huge).alias("a"), F.lit(huge + 1).alias("l"), F.lit(huge + 2).alias("r")).selectExpr(expression).first()[0] == 2_000_000 * huge // (2 * huge + 3)


def brute_negatives(rows, anchor):
    rows = [(i, y, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, y, v in rows
            if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, y, v in rows:
        if a % anchor:
            continue
        scored = [(-int(v @ w), j, z) for j, z, w in rows if j != a and len(w) == len(v)]
        for s, p, _ in sorted(x for x in scored if x[2] == y)[:5]:
            fitting = sorted(x for x in scored if x[2] != y and 80 * -s <= 100 * -x[0] <= 100 * -s)[:5]
            out += [(a, p, r, j, -s, -t) for r, (t, j, _) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [600, 2 << 20])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hard_negatives, "QUERY_BYTES", block_bytes)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(4), [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(400 + i, i % 3, centres[0]) for i in range(60)]  # many equal vectors
    rows += [(500, None, centres[0]), (501, 1, None), (510, 1, [None] * 6), (520, 1, [float("nan")] * 6), (530, 1, [float("inf")] + [0.0] * 5), (540, 1, [1.0, 2.0]), (541, 1, [1.0, 2.0]), (542, 2, [1.0, 1.9]), (550, 2, []), (None, 1, centres[0])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id bigint, label int, embedding array<double>, score string")
    found = hard_negatives.find_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_negatives(rows, 10)
    assert hard_negatives.find_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_on_the_curve_are_near():
    corners = np.array([[x, y] for x in (-1.5, -0.3, 0.3, 1.5) for y in (-1.5, -0.3, 0.3, 1.5)])
    length = np.linalg.norm(corners, axis=1)
    keys = hard_negatives.hilbert_keys(np.repeat(corners, 2, axis=0))
    assert keys[::2] == keys[1::2] and len(set(keys)) > 4 and length.all()


def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    rng = random.Random(6)
    texts = [None, "", "a", "<|endoftext|>", "\n \t" * 50, " " * 400_000 + "x", "é😀 it's 'tis " * 3000, "word " * 300_000]
    texts += [" ".join(rng.choice(["tea", "pot", "12", "ß"]) for _ in range(rng.randint(0, 900))) for _ in range(300)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x", None)], "doc_id bigint, text string, start string").repartition(6)
    pieces = packing.pack_documents(df, path, size=512, windows=5).collect()

    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in [*enumerate(texts), (None, "x")]:
        expected = np.array([*known.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(documents[i], key=lambda p: p.start)
        assert b"".join(p.token_ids for p in own) == expected.tobytes()
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(expected)}
    short = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        sizes = [p.length for p in own]
        assert [p.offset for p in own] == np.cumsum([0, *sizes])[:-1].tolist()
        assert sum(sizes) <= 512 and sum(sizes) & (sum(sizes) - 1) == 0
        short += sum(sizes) < 512
    assert short <= 9
    checked = packing.pack_documents(df, path, size=512).select("token_ids", F.crc32("token_ids").alias("crc")).first()
    assert checked.crc == zlib.crc32(checked.token_ids)
    assert packing.pack_documents(df.limit(0), path).count() == 0
