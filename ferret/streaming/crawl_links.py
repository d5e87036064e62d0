"""Maintain the link graph of a web crawl while its archive records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import path_exists
from ferret.operators import graph as G
from ferret.sources.warc import read_web_responses
from ferret.streaming.common import run_to_end, table_stream


def stream_crawl_links(spark: SparkSession, source_dir: str, out_dir: str, table: str = "crawl_records",
                       files_per_batch: int | None = None) -> DataFrame:
    """Consume archive records as a stream and return the final distinct edges.

    Records are de-duplicated by record_id across batches (streaming state);
    each batch's edges are written under its batch id, so a replayed batch
    overwrites its own output.  When the stream is consumed, the edge table
    (distinct (src, dst)) and the node table (every src and dst) are written.
    """
    stream = table_stream(spark, source_dir, table, files_per_batch).dropDuplicates(["record_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        edges = G.build_link_graph(G.extract_links(read_web_responses(batch)))
        edges.write.mode("overwrite").parquet(f"{out_dir}/batches/batch={batch_id}")

    run_to_end(stream, handle, f"{out_dir}/checkpoint")
    if path_exists(spark, f"{out_dir}/batches"):
        all_edges = spark.read.parquet(f"{out_dir}/batches").select("src", "dst").distinct()
    else:
        all_edges = spark.createDataFrame([], "src string, dst string")
    all_edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
    edges = spark.read.parquet(f"{out_dir}/edges")
    nodes = edges.select(F.col("src").alias("url")).unionByName(edges.select(F.col("dst").alias("url"))).distinct()
    nodes.write.mode("overwrite").parquet(f"{out_dir}/nodes")
    return edges
