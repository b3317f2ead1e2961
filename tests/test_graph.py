"""The graph of hashtags against a direct solution of its equations, on made-up posts."""

import random
from collections import Counter

import numpy as np
import pytest

from halyard.operators import graph


def solved(rows):
    weights = Counter()
    for tags in rows:
        for a in set(tags):
            weights.update((a, b) for b in set(tags) if a != b)
    names = sorted({a for a, _ in weights})
    place = {name: i for i, name in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for (a, b), n in weights.items():
        w[place[a], place[b]] = n
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * (w / w.sum(axis=1, keepdims=True)).T, np.full(len(names), 0.15))
    return {name: (int((w[i] > 0).sum()), scores[i]) for i, name in enumerate(names)}


def test_scores_solve_the_equations(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["#a", "#b", "#hub", "#C", "#", "#é", f"#t{rng.randrange(40)}", "word"]) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    texts += [None, "", "#alone #alone", "#twin1 #hub", "#twin2 #hub", "#far1 #far2"] + [f"#hub #leaf{i}" for i in range(200)]
    posts = spark.createDataFrame([(t,) for t in texts], "text string").select(graph.hashtags_of("text").alias("tags"))
    found = {r.node: (r.links, r.score) for r in graph.centrality(graph.links_between(posts, "tags")).collect()}
    expected = solved([[w for w in (t or "").split(" ") if w.startswith("#")] for t in texts])
    assert found.keys() == expected.keys() and "#alone" not in found
    for tag, (links, score) in expected.items():
        assert found[tag][0] == links
        assert found[tag][1] == pytest.approx(score, rel=1e-3)
    assert found["#twin1"][1] == pytest.approx(found["#twin2"][1], rel=1e-9)
    assert np.mean([s for _, s in found.values()]) == pytest.approx(1, rel=1e-4)


def test_no_links_give_no_scores(spark):
    posts = spark.createDataFrame([(["#a"],), ([],), (None,)], "tags array<string>")
    assert graph.centrality(graph.links_between(posts, "tags")).count() == 0
