"""Column expressions over post text: hashtags, keyword mentions, lexicon sentiment.

All of these are built-in Spark expressions (split, regex, higher-order array
functions), so they run inside whole-stage code generation with no Python
worker in the loop.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters or digits.
WORD = r"[\p{L}\p{N}]+"
# Sentences end at any run of these marks.
SENTENCE_END = r"[.!?]+"
# Sentiment labels for clamped scores -2, -1, 0, 1, 2.
LABELS = ["Very Negative", "Negative", "Neutral", "Positive", "Very Positive"]


def tokens(text: Column) -> Column:
    """Text split on the single space character; empty tokens are kept, tabs and newlines do not split."""
    return F.split(F.coalesce(text, F.lit("")), " ", -1)


def mentions_word(text: Column, *words: str) -> Column:
    """True when one of ``words`` occurs, in any letter case, with no letter or digit on either side."""
    choice = "|".join(map(re.escape, words))
    pattern = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{choice})(?![\p{{L}}\p{{N}}])"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def last_sentence(text: Column) -> Column:
    """The last piece between sentence marks that holds a word; NULL when none does."""
    pieces = F.split(F.coalesce(text, F.lit("")), SENTENCE_END, -1)
    sentences = F.filter(pieces, lambda p: p.rlike(r"[\p{L}\p{N}]"))
    return F.when(F.size(sentences) > 0, F.element_at(sentences, -1))


def words(sentence: Column) -> Column:
    """Lower-cased words of a sentence."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(WORD), 0)


def label(score: Column, has_sentence: Column, compat: bool = False) -> Column:
    """Label for a score clamped to -2..2.

    Text without a sentence gets NULL, or ``Very Negative`` with
    ``compat=True`` (legacy form).
    """
    clamped = F.least(F.greatest(score, F.lit(-2)), F.lit(2))
    named = F.element_at(F.array(*[F.lit(x) for x in LABELS]), (clamped + 3).cast("int"))
    return F.when(has_sentence, named).otherwise(F.lit(LABELS[0]) if compat else F.lit(None).cast("string"))


def class_label(cls: Column) -> Column:
    """Label for a class index 0..4 (Very Negative .. Very Positive); NULL otherwise."""
    return F.when(cls.between(0, 4), F.element_at(F.array(*[F.lit(x) for x in LABELS]), (cls + 1).cast("int")))


def epoch_floor(ts: Column, seconds: int) -> Column:
    """``ts`` truncated to a multiple of ``seconds`` since the Unix epoch (time-zone free)."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
