"""Build a tokenised training corpus from raw documents.

Each stage is a function of (spark, docs, tables folder); its result is written as Parquet
and read again as the next stage's documents.  All stages but the last return the columns
they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import new_output_dir, persist_table
from ferret.llm import byte_pairs, exact_dedup, mixing, near_dedup, toxicity
from ferret.llm.jobs import default_ranks, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that a model learned from the folder's labels finds toxic."""
    model = toxicity.learn(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Read every source as often as its target weight asks, in mixed order."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit integers)."""
    tokens = byte_pairs.tokenize(docs, default_ranks(), carry=("doc_id", "lang", "source"))
    return tokens.select("row.doc_id", "row.lang", "row.source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = persist_table(stage(spark, docs, tables_dir), new_output_dir(spark, f"corpus/{name.replace(' ', '_')}"))
    return docs
