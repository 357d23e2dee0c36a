"""Bounded samples of labelled documents, for operators that learn from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold kept for evaluation: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` labelled documents outside the held-out fold, as doc_id, text and label.

    Labels other than 0 and 1, and rows without an id, are left out. Of equal texts the one with the smallest id stays, so a
    group of copies counts once. The ids are picked by hash from the labels alone, hence the list
    that is broadcast to the documents never exceeds ``size`` rows.
    """
    picked = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    one = F.min(F.struct("doc_id", "label")).alias("_one")
    return texts.join(F.broadcast(picked), "doc_id").groupBy("text").agg(one).select("_one.*", "text")
