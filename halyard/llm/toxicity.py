"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression over the presence of words and word beginnings is fitted
on labelled texts.  Texts that name a group of people are scored a second time
with the name swapped for another group's, and the fit is penalised for any
change of score, so that a neutral mention of a group does not count as toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.words import hash_ranges, slices, split_words

BUCKETS = 1 << 22
#: Everything but ASCII letters and the bytes of other scripts stands between words.
NOT_LETTER = np.array([not (chr(i).isalpha() and i < 128 or i >= 128) for i in range(256)])
#: Names of groups of people; a name is only swapped for one on the same line.
IDENTITY_TERMS = [
    "women men girls boys female male woman man transgender nonbinary",
    "gay lesbian bisexual straight queer heterosexual homosexual",
    "muslim muslims christian christians jewish jews hindu hindus buddhist buddhists sikh sikhs atheist atheists catholic protestant",
    "black white asian latino latina hispanic arab african european american indian chinese mexican",
    "immigrants immigrant refugees refugee foreigners foreigner natives",
    "disabled blind deaf autistic elderly young old teenagers",
    "frauen männer muslime christen juden ausländer flüchtlinge",
    "femmes hommes musulmans chrétiens juifs étrangers réfugiés",
    "mujeres hombres musulmanes cristianos judíos extranjeros refugiados",
]


def features(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of the words and the first 4, 6 and 8 bytes of longer words; ``known`` masks the buckets that count."""
    words = split_words(column, lower=True, separator=NOT_LETTER)
    rows = np.repeat(np.arange(len(column)), words.counts)
    pairs = [(rows << 22) | (words.hashes >> np.uint64(42)).astype(np.int64)]
    for size in (4, 6, 8):
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        hashes = hash_ranges(words.data, starts, starts + size) + np.uint64(size << 42)
        pairs.append((rows[longer] << 22) | (hashes >> np.uint64(42)).astype(np.int64))
    pairs = np.concatenate(pairs)
    pairs = np.unique(pairs if known is None else pairs[known[pairs & (BUCKETS - 1)]])
    return pairs >> 22, pairs & (BUCKETS - 1)


def _swaps() -> dict[int, np.ndarray]:
    """Buckets that name a group, each with the buckets of the next name on its line."""
    out = {}
    for line in IDENTITY_TERMS:
        rows, buckets = features(pa.array(line.split()))
        own = np.split(buckets, np.flatnonzero(np.diff(rows)) + 1)
        for a, b in zip(own, own[1:] + own[:1], strict=True):
            out |= {int(x): b for x in a}
    return out


def _intercept(share: float) -> float:
    return float(np.log(share / (1 - share)))


def fit(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray, kept: np.ndarray, share: float, fairness: float = 10.0, l2: float = 2e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of the ``kept`` buckets and an intercept, from (text, bucket) pairs and a 0/1 label for each text; ``share`` of all texts are toxic."""
    n, swaps = len(labels), _swaps()
    place = np.full(BUCKETS, -1)
    place[kept] = np.arange(len(kept))
    own = place[buckets] >= 0
    r, c = rows[own], place[buckets[own]]

    # Changes of the features when a named group is swapped, as (text, column, +1 or -1).
    named = np.isin(kept[c], list(swaps))
    changes = [(row, column, -1.0) for row, column in zip(r[named].tolist(), c[named].tolist(), strict=True)]
    changes += [(row, int(place[x]), 1.0) for row, column, _ in list(changes) for x in swaps[int(kept[column])]]
    dr, dc, dv = (np.array(x) for x in zip(*changes, strict=True)) if changes else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))

    w, intercept = np.zeros(len(kept)), _intercept(share)
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        logit = intercept + np.bincount(r, weights=w[c], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(logit, -40, 40))) - labels
        shift = np.bincount(dr, weights=dv * w[dc], minlength=n)
        gradient = np.append(
            np.bincount(c, weights=error[r], minlength=len(kept)) / n
            + 2 * fairness * np.bincount(dc, weights=dv * shift[dr], minlength=len(kept)) / n
            + l2 * w,
            error.mean(),
        )
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, intercept = w - move[:-1], intercept - move[-1]
    return w, float(intercept)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature bucket: a few thousand at most, whatever the size of the corpus."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array, known: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic; ``known`` masks the model's buckets."""
        rows, found = features(column, known)
        logit = self.intercept + np.bincount(rows, weights=self.weights[np.searchsorted(self.buckets, found)], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a task each bucket stands, and in how many toxic ones."""
    every, toxic = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for batch in batches:
        for part in slices(batch, "text"):
            rows, buckets = features(part.column("text"))
            np.add.at(every, buckets, 1)
            np.add.at(toxic, buckets, part.column("toxic").to_numpy()[rows])
    found = np.flatnonzero(every)
    for at in range(0, len(found), 100_000):
        some = found[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(every[some].astype(np.int64)), pa.array(toxic[some].astype(np.int64))], names=["bucket", "every", "toxic"])


def _keep_features(batches: Iterator[pa.RecordBatch], kept: np.ndarray) -> Iterator[pa.RecordBatch]:
    known = np.zeros(BUCKETS, bool)
    known[kept] = True
    for batch in batches:
        for part in slices(batch, "text"):
            rows, buckets = features(part.column("text"), known)
            first = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(first), pa.array(buckets.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("part"), part.column("doc_id").cast(pa.string()), part.column("toxic"), lists], names=["part", "doc_id", "toxic", "buckets"])


def train(documents: DataFrame, labels: DataFrame, part_size: int = 20_000) -> ToxicityModel:
    """Fit the classifier on ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    All labelled documents take part.  Buckets are kept if their share of texts differs
    between the labels by more than chance allows among so many buckets (chi-squared
    above 30).  Labels above ``part_size`` are dealt into parts of about that size; each is
    fitted in a task of its own, and the weights are the means over all parts.
    Rows without id or label are left out; an id labelled twice is toxic if either label
    says so; of documents with one id the longest text counts.  Without labels of both
    kinds every text gets the same score, near 0 if none is toxic.
    """
    labelled = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    texts = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(labelled, "doc_id")
        .groupBy("doc_id").agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text"), F.max("toxic").alias("toxic"))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        n, positive = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        if not 0 < positive < n:  # one label only: its share, smoothed, is all there is to learn
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _intercept((positive + 0.1) / (n + 10)))
        share = positive / n
        counted = texts.select("text", "toxic").mapInArrow(_count_features, "bucket bigint, every bigint, toxic bigint")
        sums = counted.groupBy("bucket").agg(F.sum("every").cast("double").alias("every"), F.sum("toxic").alias("toxic")).where("every >= 5")
        expected = F.col("every") * share * (1 - share) * (1 - F.col("every") / n)
        telling = sums.where(F.pow(F.col("toxic") - F.col("every") * share, 2) / F.greatest(expected, F.lit(1e-9)) > 30).select("bucket").toPandas().bucket
        kept = np.union1d(telling.to_numpy(np.int64), np.fromiter(_swaps(), np.int64))

        def fit_part(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("doc_id")
            counts = rows.buckets.map(len).to_numpy()
            weights, intercept = fit(np.repeat(np.arange(len(rows)), counts), np.concatenate(rows.buckets.to_list()).astype(np.int64), rows.toxic.to_numpy(float), kept, share)
            return pd.DataFrame({"bucket": np.append(kept, -1), "weight": np.append(weights, intercept)})

        parts = math.ceil(n / part_size)
        dealt = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
        short = dealt.mapInArrow(partial(_keep_features, kept=kept), "part int, doc_id string, toxic int, buckets array<int>")
        means = short.groupBy("part").applyInPandas(fit_part, "bucket bigint, weight double").groupBy("bucket").agg(F.avg("weight").alias("weight"))
        fitted = means.toPandas().sort_values("bucket")
    finally:
        texts.unpersist()
    return ToxicityModel(fitted.bucket.to_numpy()[1:], fitted.weight.to_numpy()[1:], float(fitted.weight.iloc[0]))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; a null text scores like an empty one."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in df.columns if c != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = np.zeros(BUCKETS, bool)
        known[model.buckets] = True
        for batch in batches:
            for part in slices(batch, text):
                scores = pa.array(model.score(part.column(text), known))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), scores], names=[*kept, score])

    return df.mapInArrow(run, T.StructType([df.schema[c] for c in kept]).add(score, T.DoubleType()))
