"""The stored text of a collection, for showing documents that a search found."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import path_exists, work_root, write_text_file
from ferret.functions.html import summary
from ferret.operators.index import DOC_KEY, parse_documents

FIELDS = ("doc_name", "title", "summary", "body")
LISTED_FILES = 1000  # collection files that a lookup names in the scan's filter, at most


def write_store(corpus_files: DataFrame, location: str) -> None:
    """Write name, title and body of every document, sorted by key so that a lookup skips what it doesn't need."""
    docs, _ = parse_documents(corpus_files)
    docs.repartitionByRange(*DOC_KEY).sortWithinPartitions(*DOC_KEY).write.mode("overwrite").parquet(f"{location}/documents")
    write_text_file(corpus_files.sparkSession, f"{location}/complete", "")


def document_store(spark: SparkSession, corpus_files: DataFrame, identity: str) -> DataFrame:
    """The stored documents of a collection, written once for each ``identity`` of its files."""
    location = f"{work_root(spark)}/documents/{hashlib.sha1(identity.encode()).hexdigest()[:20]}"
    if not path_exists(spark, f"{location}/complete"):
        write_store(corpus_files, location)
    return spark.read.parquet(f"{location}/documents")


def with_fields(hits: DataFrame, store: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Attach stored fields to hits by their (path, record_no).

    Hits from few files name them in the scan's filter, so that only row groups that hold them
    are read; the result is the same without.  Columns that no field needs are not read either.
    """
    unknown = set(fields) - set(FIELDS)
    if unknown:
        raise ValueError(f"unknown fields {sorted(unknown)}; known: {FIELDS}")
    files = [r[0] for r in hits.select("path").distinct().limit(LISTED_FILES + 1).collect()]
    if len(files) <= LISTED_FILES:
        store = store.where(F.col("path").isin(files))
    stored = store.withColumn("summary", summary(F.col("title"), F.col("body"))).select(*DOC_KEY, *fields)
    return hits.join(stored, DOC_KEY)
