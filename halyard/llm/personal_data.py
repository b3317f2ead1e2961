"""Personal data in texts: strict formats plus candidates judged by boosted trees.

Strict patterns with their checks give the base spans.  Wider patterns propose
further candidates, which may overlap: phone numbers without a country code,
written-out e-mail addresses, card numbers with other separators.  Gradient
boosted trees judge a candidate by its format and the words before it, and one
joins the base spans if its probability reaches a calibrated threshold.  For kinds
with too few examples a fixed rule decides: a candidate is taken if it passes the
check of its kind, which is Luhn's for card numbers and 10 to 15 digits for phone
numbers; written-out e-mail addresses always pass.

All work on texts is done by built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: What may begin only where a run of its first characters does, so that long runs are read once.
#: Possessive repeats match the same text as greedy ones here and need no stack.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDER = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?[\[(]\x20?at\x20?[\])]\x20?[a-z0-9-]{1,63}+(?:\x20?[\[(]\x20?dot\x20?[\])]\x20?[a-z0-9-]{1,63}+){1,5}+",
    "card": r"(?<![0-9.+-])[0-9]{4}[._/][0-9]{4}[._/][0-9]{4}[._/][0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9.+)-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20./-])[0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9]|[./-][0-9])",
}
#: Words that announce personal data, by kind.
ANNOUNCE = {
    "email": r"(?i)e-?mail|contact|write|address",
    "ip": r"(?i)\bip\b|host|server|address",
    "card": r"(?i)card|visa|master|credit|payment|pay",
    "phone": r"(?i)phone|\btel\b|call|mobile|cell|fax|contact|\bring\b",
}
CONTEXT = 30
#: Matches of a text that are placed together.
BLOCK = 256
FEATURES = ["announced", "digits", "separators", "brackets", "distinct", "luhn", "octets", "kind_number"]


def _found(text: Column, pattern: str, kind: str, base: bool) -> Column:
    """Every match of a pattern: kind, start, end (code points), value, the text before it, and whether it is a base pattern."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(matches.alias("value"), F.slice(between, F.lit(1), F.size(matches)).alias("gap"))
    # An array that grows match by match is copied each time, so it grows within short
    # blocks only.  One array around a value keeps it from being computed for each block.
    blocks = F.transform(F.array(found), lambda x: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(x) - 1) / BLOCK).cast("int")), lambda i: F.slice(x, i * BLOCK + 1, BLOCK)
    ))[0]
    length = lambda x: F.char_length(x["gap"]) + F.char_length(x["value"])
    begins = lambda blocks: F.aggregate(
        F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, x: n + length(x))),
        F.array(F.lit(0)),
        lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)),
    )
    placed = F.transform(F.array(blocks), lambda b: F.flatten(F.transform(
        F.arrays_zip(b.alias("items"), F.slice(begins(b), F.lit(1), F.size(b)).alias("at")),
        lambda block: F.aggregate(
            block["items"],
            F.struct(block["at"].alias("at"), F.expr("cast(array() as array<struct<start: int, end: int, value: string, before: string>>)").alias("out")),
            lambda a, x: F.struct(
                (a["at"] + length(x)).alias("at"),
                F.concat(a["out"], F.array(F.struct(
                    (a["at"] + F.char_length(x["gap"])).alias("start"),
                    (a["at"] + length(x)).alias("end"),
                    x["value"].alias("value"),
                    F.right(x["gap"], F.lit(CONTEXT)).alias("before"),
                ))).alias("out"),
            ),
        )["out"],
    )))[0]
    spans = F.transform(placed, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"], s["before"], F.lit(base).alias("base")))
    none = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, value: string, before: string, base: boolean>>)")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")


def _valid(span: Column) -> Column:
    """The check that goes with each kind of base pattern."""
    digits = _digits(span["value"])
    return (
        F.when(span["kind"] == "ip", _octets(span["value"]))
        .when(span["kind"] == "card", F.char_length(digits).between(14, 19) & _luhn(digits))
        .when(span["kind"] == "phone", F.char_length(digits).between(10, 15))
        .otherwise(True)
    )


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _with_features(candidates: DataFrame) -> DataFrame:
    """Format and context of each candidate as numbers."""
    digits = _digits(F.col("value"))
    announced = F.lit(False)
    for kind, words in ANNOUNCE.items():
        announced = F.when(F.col("kind") == kind, F.col("before").rlike(words)).otherwise(announced)
    number = lambda column: column.cast("double")
    return candidates.withColumns({
        "announced": number(announced),
        "digits": number(F.char_length(digits)),
        "separators": number(F.char_length(F.regexp_replace("value", r"[^\x20./_-]", ""))),
        "brackets": number(F.col("value").rlike(r"[\[(]")),
        "distinct": number(F.size(F.array_distinct(F.split(digits, "")))),
        "luhn": number(F.coalesce(_luhn(digits), F.lit(False))),
        "octets": number(_octets(F.col("value"))),
        "kind_number": number(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))),
    })


@dataclass(frozen=True)
class CandidateModel:
    """Boosted trees over candidates of some kinds, and the probability from which one is taken for personal data."""

    trees: GBTClassificationModel | None
    threshold: float
    kinds: tuple[str, ...]


def _probability(candidates: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_features(candidates))
    return trees.transform(vectors).withColumn("probability", vector_to_array("probability")[1])


def train(candidates: DataFrame, precision: float = 0.99) -> CandidateModel:
    """Fit the trees on all different matches of the base patterns, told apart by their checks.

    Matches with equal features are counted together, so the trees learn from a short
    table of weighted rows whatever the number of texts.  The threshold is the least
    probability, in steps of a hundredth, from which the share of valid matches in a
    held-out quarter reaches ``precision``.  The trees judge no kind with fewer than 20
    valid or 20 failing matches, and none at all if they do not reach ``precision``.
    """
    base = candidates.where("base").withColumn("key", F.xxhash64("value", "before"))
    rows = (
        _with_features(base).groupBy("kind", "valid", (F.col("key") % 4 == 0).alias("held_out"), *FEATURES)
        .agg(F.count_distinct("key").cast("double").alias("weight")).checkpoint()
    )
    counts = {(r["kind"], r["valid"]): r["n"] for r in rows.groupBy("kind", "valid").agg(F.sum("weight").alias("n")).collect()}
    kinds = tuple(kind for kind in KINDS if min(counts.get((kind, True), 0), counts.get((kind, False), 0)) >= 20)
    if not kinds:
        return CandidateModel(None, 1.0, ())
    labelled = rows.where(F.col("kind").isin(*kinds)).withColumn("label", F.col("valid").cast("double"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=7, weightCol="weight").fit(vectors.where("not held_out"))
    held_out = trees.transform(vectors.where("held_out")).withColumn("probability", vector_to_array("probability")[1])
    steps = (
        held_out.groupBy(F.floor(F.col("probability") * 100).alias("step"))
        .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).collect()
    )
    right = total = 0
    threshold = None
    for step in sorted(steps, key=lambda r: -r["step"]):
        right, total = right + step["right"], total + step["all"]
        if right >= precision * total:
            threshold = step["step"] / 100
    return CandidateModel(None, 1.0, ()) if threshold is None else CandidateModel(trees, max(threshold, 0.5), kinds)


def find_personal_data(df: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Spans of personal data in every row of ``df``: the key columns, ``base`` and ``spans``.

    Both are arrays of (start, rank, kind, end), sorted, in code points with
    exclusive ends; rank is the place of the kind in ``KINDS``.  ``spans`` holds the
    base spans and those that the trees or the fixed rule add where no base span is.  A null or empty
    text has none.  Repeated rows are kept.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = [_found(value, pattern, kind, True) for kind, pattern in BASE.items()] + [_found(value, pattern, kind, False) for kind, pattern in WIDER.items()]
    rows = df.select(*keys, F.concat(*found).alias("found")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    candidates = (
        rows.select("row", F.explode("found").alias("span")).select("row", "span.*", _valid(F.col("span")).alias("valid"))
    )
    span = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank"), "kind", "end")
    valid = F.filter("found", lambda s: s["base"] & _valid(s))
    position = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    base = F.sort_array(F.transform(valid, lambda s: F.struct(s["start"].alias("start"), position(s).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    rows = rows.select(*keys, "row", base.alias("base"))
    model = train(candidates)
    judged = F.col("kind").isin(*model.kinds)
    wider = candidates.where("not base")
    taken = wider.where(~judged & F.col("valid"))
    if model.trees is not None:
        likely = _probability(wider.where(judged), model.trees).where(F.col("probability") >= model.threshold)
        taken = taken.unionByName(likely.select(*taken.columns))
    added = taken.groupBy("row").agg(F.collect_set(span).alias("added"))
    fresh = F.filter("added", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return rows.join(added, "row", "left").select(*keys, "base", F.sort_array(F.concat("base", F.coalesce(fresh, F.slice("base", 1, 0)))).alias("spans"))


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Put ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of each span in the ``spans`` column; where two overlap, the later one begins at the end of the first."""
    value = F.col(text)
    cut = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out")),
        lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(a["out"], F.array(F.substring(value, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).alias("out"),
        )),
    )
    redacted = F.transform(F.array(cut), lambda c: F.concat(F.array_join(c["out"], ""), F.substring(value, c["at"] + 1, F.char_length(value))))[0]
    return df.withColumn(text, F.when(F.size("spans") > 0, redacted).otherwise(value))
