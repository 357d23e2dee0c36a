"""Prepares a corpus for training: from raw documents to packed token sequences.

Stages, each of which works on all that the one before it kept: drop documents of low quality, drop
toxic ones, keep one of each group of near duplicates, replace personal data, and pack the tokens.
Every stage's result is written as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import near_duplicates, packing, private_data, quality_classifier, toxicity
from courtcast.llm.queries import GOOD_FROM, SURROGATE_KEY, TOXIC_FROM, table
from courtcast.session import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.fit_quality_model(docs, table(spark, data_dir, "labels"))
    scored = quality_classifier.score_quality(docs, model, score="_score")
    return scored.where(F.col("_score") >= GOOD_FROM).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.fit_toxicity_model(docs, table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, score="_score")
    return scored.where(F.col("_score") < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def hide_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data; ``n_chars`` follows the new text."""
    replaced = private_data.replace_private(docs, SURROGATE_KEY)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("private data", hide_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written to the shared folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
