"""Jobs over a folder of stored tables, one for each operator: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm import (bpe, language_id, language_model, mixing, near_duplicates, packing, personal_data,
                            top_k, toxicity, vector_duplicates)
from gaugeworks.llm import repeated_passages as passages


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(parts: int):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents by four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), shingle_words=4)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take of each document so that sources meet their target weights."""
    docs = _table(spark, root, "documents").select(
        "doc_id", mixing.word_count().alias("size"), F.array("source").alias("sources"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector on a grid of 256 steps a unit."""
    vectors = top_k.usable_vectors(_table(spark, root, "embeddings"))
    grid = vectors.select("vec_id", F.transform("x", lambda v: F.floor(v * 256).cast("double")).alias("x"))
    found = top_k.top_k(grid.where("vec_id % 50 = 0"), grid, 5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    docs = _table(spark, root, "documents")
    model = language_model.fit_trigrams(docs.where(_fold(7) != 2))
    scored = language_model.score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"),
                         F.col("word_score").alias("base_score"), "score")


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts by kind and the places found."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text("base"), 256).alias("base_sha256"),
                        personal_data.span_text("spans").alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What all documents lose without their repeated strings of 400 bytes."""
    return passages.remove_repeated_passages(_table(spark, root, "documents")).drop("kept_text")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all embeddings that share a label."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, root, "embeddings"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents")
    train = docs.where(_fold(5) > 0)
    languages = language_id.fit_languages(train, per_language=1000)
    model = toxicity.fit_toxicity(train, _table(spark, root, "labels"), languages)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, languages)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the tokens of every document and of the text decoded from them."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = bpe.encode_and_decode(_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = language_id.fit_languages(docs.where(_fold(5) > 0))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of the tokenised documents lies in sequences of 1024 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(_table(spark, root, "documents"), vocabulary)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")
