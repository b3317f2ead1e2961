"""Corpus jobs over whole tables: each runs one operator and reports a digest of what it made."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import bpe, collocations, decontamination, fingerprints, html, near_duplicates, packing, personal_data, repeated_phrases, sharding, suffixes, toxicity
from halyard.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*(columns or ("doc_id", "text")))


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode the ids again, with digests of both."""
    ranks = rank_file()
    encoded = bpe.encode_texts(_documents(spark, data_dir), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.decode_tokens(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labelled ids."""
    documents = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document before and after half of it is replaced, in hexadecimal."""
    compared = fingerprints.compare_with_next(_documents(spark, data_dir))
    return compared.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document in its place of a uniform shuffle over shards of equal row counts."""
    placed = sharding.shuffle_into_shards(_documents(spark, data_dir), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document is the one that stays."""
    return near_duplicates.near_duplicate_groups(_documents(spark, data_dir)).drop("text_key")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the rest."""
    rest = repeated_phrases.remove_repeated_passages(_documents(spark, data_dir))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shared_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that a document shares with another one."""
    return suffixes.shared_passages(_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that stands in it, perhaps with other values."""
    found = decontamination.find_benchmark_items(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "matched", "exact")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of e-mail and IP addresses, card and phone numbers in every document, and their places."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand strongest phrases of each language."""
    return collocations.find_collocations(_documents(spark, data_dir, "text", "lang"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens, with a checksum of its token ids."""
    packed = packing.pack_documents(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
