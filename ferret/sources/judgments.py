"""Relevance judgments (qrels) and submitted runs, one text line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferret.context import jtrim
from ferret.sources import Parsed


def read_qrels(qrel_lines: DataFrame) -> Parsed:
    """Parse judgment lines into (query_id, doc_name, relevant), one row per pair.

    Lines are ``topic iteration document grade`` separated by white space.  Blank
    lines, ``#`` comments and lines of fewer than four fields are skipped (and
    returned in ``rejected``).  A grade other than the string ``0`` is relevant,
    so ``-1`` counts; a pair judged twice is relevant when any line says so.
    """
    t = qrel_lines.select("path", "line_no", jtrim("line").alias("t"))
    t = t.select("path", "line_no", "t", F.split("t", r"\s+").alias("f"))
    reason = (
        F.when(F.col("t") == "", F.lit("blank"))
        .when(F.col("t").startswith("#"), F.lit("comment"))
        .when(F.size("f") < 4, F.lit("fewer than four fields"))
    )
    t = t.withColumn("reason", reason)
    rows = (
        t.where(F.col("reason").isNull())
        .select(
            F.col("f")[0].alias("query_id"),
            F.upper(F.col("f")[2]).alias("doc_name"),
            (F.col("f")[3] != "0").alias("rel"),
        )
        .groupBy("query_id", "doc_name")
        .agg(F.bool_or("rel").alias("relevant"))
    )
    rejected = t.where(F.col("reason").isNotNull()).select("path", "line_no", F.col("t").alias("line"), "reason")
    return Parsed(rows, rejected)


def read_run(run_lines: DataFrame) -> Parsed:
    """Parse run lines ``topic Q0 document rank score tag`` into typed hits.

    Lines without exactly six fields, or whose rank is not an integer or score
    not a number, are set aside in ``rejected``.  Repeated lines stay.
    """
    t = run_lines.select("path", "line_no", "line", F.split(jtrim("line"), r"\s+").alias("f"))
    t = t.select(
        "path",
        "line_no",
        "line",
        "f",
        F.expr("try_cast(f[3] as int)").alias("rank"),
        F.expr("try_cast(f[4] as double)").alias("score"),
    )
    reason = (
        F.when(F.size("f") != 6, F.lit("not six fields"))
        .when(F.col("rank").isNull(), F.lit("rank is not an integer"))
        .when(F.col("score").isNull(), F.lit("score is not a number"))
    )
    t = t.withColumn("reason", reason)
    rows = t.where(F.col("reason").isNull()).select(
        "path",
        "line_no",
        F.col("f")[0].alias("query_id"),
        F.upper(F.col("f")[2]).alias("doc_name"),
        "rank",
        "score",
        F.col("f")[5].alias("tag"),
    )
    rejected = t.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return Parsed(rows, rejected)
