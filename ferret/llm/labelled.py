"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_OF = 5


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its key (null: no)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % HELD_OUT_OF == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: Column, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside the held-out fifth.

    The sample is chosen by a hash of the key, so it is random and repeatable; being bounded by
    ``rows``, it is broadcast, and only sampled texts leave the scan.
    """
    known = labels.select(labels[key].alias("_key"), label.cast("int").alias("_label")).where(
        F.col("_label").isNotNull() & F.col("_key").isNotNull() & ~held_out(F.col("_key")))
    sample = known.groupBy("_key").agg(F.max("_label").alias("_label")).orderBy(F.xxhash64("_key"), "_key").limit(rows)
    return docs.join(F.broadcast(sample), docs[key] == sample["_key"]).select(
        F.coalesce(docs[text], F.lit("")).alias("text"), F.col("_label").alias("label"))
