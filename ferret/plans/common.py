"""Table loading and the shared, persisted corpus index of a tables folder."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from ferret.context import work_root
from ferret.functions.text import DEFAULT_MAX_TOKENS, Analyzer
from ferret.operators.index import Index, build_index, index_exists, open_index


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` of a tables folder (one Parquet file or folder per table)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_identity(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location, modification time and size of a raw table, which change with its content."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    status = fs.getFileStatus(hpath)
    summary = fs.getContentSummary(hpath)
    return f"{fs.makeQualified(hpath).toString()}|{status.getModificationTime()}|{summary.getLength()}"


def analyzer_from(stop_words=None, stem: bool = True, max_tokens: int | None = DEFAULT_MAX_TOKENS) -> Analyzer:
    return Analyzer.of(stop_words, stem, max_tokens)


def corpus_index(
    spark: SparkSession,
    tables_dir: str,
    analyzer: Analyzer | None = None,
    fields=("body",),
    table: str = "corpus_files",
) -> Index:
    """The index of a folder's collection files, built once and reopened afterwards.

    Indexes live below the work root, keyed by the input file's identity
    (location, modification time, size) and the analysis parameters, so a
    changed input or analysis builds a new index and never reuses a stale one.
    """
    analyzer = analyzer or Analyzer()
    key = json.dumps(
        [table_identity(spark, tables_dir, table), list(analyzer.stop_words), analyzer.stem, analyzer.max_tokens, list(fields)]
    )
    location = f"{work_root(spark)}/index/{hashlib.sha1(key.encode()).hexdigest()[:20]}"
    if index_exists(spark, location):
        return open_index(spark, location)
    idx, _ = build_index(load(spark, tables_dir, table), location, analyzer, fields)
    return idx
