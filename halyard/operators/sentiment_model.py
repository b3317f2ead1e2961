"""A sentence-level sentiment model trained and applied with MLlib.

The model knows a sentence's words (letters and digits, lower-cased), and again each
word that follows a negation or an emphasis, since "not good" and "very good" mean
something else than "good".  Multinomial logistic regression predicts one of five
classes.  Training and scoring are distributed MLlib jobs; the fitted pipeline is
saved and loaded like any pretrained model.  Any other sentence model can be used
instead through :func:`halyard.operators.posts.score_with_model`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.functions import text as tx

VOCABULARY = 1 << 16
NEGATIONS = ("not", "never", "no", "hardly", "nor", "without")
EMPHASES = ("very", "really", "so", "extremely", "totally")


def _terms() -> str:
    """SQL for the terms of a sentence: its words, and those after a negation or an emphasis with a mark."""
    words = f"regexp_extract_all(lower(sentence), r'{tx.WORD}', 0)"
    marked = ", ".join(
        f"filter(transform(w, (x, i) -> if(i > 0 and w[greatest(i - 1, 0)] in ({', '.join(map(repr, before))}), concat('{mark} ', x), '')), x -> x != '')"
        for mark, before in (("not", NEGATIONS), ("very", EMPHASES))
    )
    return f"transform(array({words}), w -> concat(w, {marked}))[0]"


def sentence_pipeline(vocabulary: int = VOCABULARY, reg: float = 0.003, lasso: float = 0.7, max_iter: int = 60) -> Pipeline:
    """Terms of ``sentence``, their counts, and a 5-class logistic regression on ``label``.

    Only the ``vocabulary`` most frequent terms count, which bounds the model's size.
    """
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {_terms()} AS terms FROM __THIS__"),
            CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=vocabulary, minDF=2),
            LogisticRegression(
                featuresCol="counts", labelCol="label", family="multinomial", regParam=reg, elasticNetParam=lasso, maxIter=max_iter
            ),
        ]
    )


def train(labelled: DataFrame, **params) -> PipelineModel:
    """Fit on rows with ``sentence`` and an integer class ``label`` 0..4."""
    rows = labelled.where(F.col("sentence").isNotNull() & F.col("label").isNotNull())
    # The pipeline never sees NULL, whatever order the optimizer gives the filters.
    features = rows.select(F.coalesce("sentence", F.lit("")).alias("sentence"), F.col("label").cast("double"))
    return sentence_pipeline(**params).fit(features)


def classify(model: PipelineModel, sentences: DataFrame) -> DataFrame:
    """Add ``predicted``, the class 0..4 of the column ``sentence``, which alone decides it."""
    return model.transform(sentences).select(*sentences.columns, F.col("prediction").cast("int").alias("predicted"))


def accuracy_per_class(predicted: DataFrame) -> DataFrame:
    """Per rating: sentences, those predicted right, and their share."""
    right = F.count_if(F.col("predicted") == F.col("rating"))
    return predicted.groupBy("rating").agg(F.count(F.lit(1)).alias("sentences"), right.alias("right"), (right / F.count(F.lit(1))).alias("accuracy"))


def apply(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``sentiment`` and ``confidence`` (the predicted class probability) to posts.

    Scoring is row by row (no shuffle).  Posts whose text holds no sentence
    get NULL for both.
    """
    sentence = tx.last_sentence(F.col("text"))
    prepared = posts.withColumns(
        {"_has_sentence": sentence.isNotNull(), "sentence": F.coalesce(sentence, F.lit(""))}
    )
    scored = model.transform(prepared)
    has = F.col("_has_sentence")
    return scored.select(
        *posts.columns,
        F.when(has, tx.class_label(F.col("prediction").cast("int"))).alias("sentiment"),
        F.when(has, F.array_max(vector_to_array("probability"))).alias("confidence"),
    )
