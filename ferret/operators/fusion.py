"""Fusion of several ranked runs into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fuse_runs(hits: DataFrame) -> DataFrame:
    """Sum each document's normalised scores over the runs: (query_id, rank, doc_name, score).

    ``hits`` hold one row per (tag, query_id, doc_name).  Scores of a run and topic are scaled to 0
    for its lowest and 1 for its highest hit, or 1 for all if they are equal, so runs with
    scores of any size count alike.  A run adds nothing to documents that it lacks.  Sums that agree in
    9 decimals are ordered by name.
    """
    ends = hits.groupBy("tag", "query_id").agg(F.min("score").alias("lowest"), F.max("score").alias("highest"))
    width = F.col("highest") - F.col("lowest")
    norm = F.when(width == 0, F.lit(1.0)).otherwise((F.col("score") - F.col("lowest")) / width)
    fused = hits.join(ends, ["tag", "query_id"]).groupBy("query_id", "doc_name").agg(F.round(F.sum(norm), 9).alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_name")
    return fused.select("query_id", F.row_number().over(order).cast("int").alias("rank"), "doc_name", "score")
