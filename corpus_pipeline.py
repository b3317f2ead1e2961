"""A corpus from raw documents to token ids, in stages that each keep their result.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written
as Parquet and read again for the next one.  All but the last return the columns of
``docs``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import bpe, decontamination, near_duplicates, personal_data, toxicity
from halyard.llm.jobs import rank_file
from halyard.sources.tables import read_table, work_root


def _same_text(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` that have (leftsemi) or lack (leftanti) a row of the same id and text in ``keys`` (doc_id, text_key)."""
    match = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & F.xxhash64("d.text").eqNullSafe(F.col("k.text_key"))
    return docs.alias("d").join(keys.alias("k"), match, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the classifier gives a probability of 0.3 or more."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    score = "toxicity_score"
    return toxicity.score_toxicity(docs, model, score=score).where(F.col(score) < 0.3).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, once."""
    groups = near_duplicates.near_duplicate_groups(docs.select("doc_id", "text"))
    without_id = F.when(F.col("doc_id").isNull(), F.col("text_key"))
    stays = groups.where("kept").groupBy("doc_id", without_id).agg(F.min("text_key").alias("text_key"))
    return _same_text(docs, stays, "leftsemi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, also with other numbers, names or units."""
    return _same_text(docs, decontamination.find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")), "leftanti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    redacted = personal_data.redact(personal_data.find_personal_data(docs, keys=tuple(docs.columns)))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the texts by byte-level BPE token ids."""
    return bpe.encode_texts(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result stays in a new folder below ``spark.checkpoint.dir``."""
    folder = posixpath.join(work_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
