"""From raw documents to a mixed, tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with
the columns of the ``documents`` table; the last one adds tokens. ``run`` applies
them in order, writing every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm import bpe, language_id, mixing, near_duplicates, personal_data
from gaugeworks.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language: those without letters go."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs))
    return found.where("lang_score > 0").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Of rows that repeat an id one
    stays; rows without an id all stay."""
    found = near_duplicates.near_duplicates(docs).where("kept").groupBy("doc_id").count()
    found = stored(found, "kept-documents")
    once = docs.join(found.where("count = 1"), "doc_id", "left_semi")
    repeated = docs.join(found.where("count > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or repeatedly."""
    sizes = docs.select("doc_id", mixing.word_count().alias("size"), F.array("source").alias("sources"))
    taken = (mixing.mix_sources(sizes).groupBy(F.col("doc_id").alias("taken_id"))
             .agg(F.max("copies").alias("copies")).where("copies > 0"))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ``ids`` of their tokens; ``text`` is what these decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_and_decode(docs, vocabulary)
    return encoded.withColumn("text", F.col("decoded")).drop("decoded").withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", to_target_weights),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
