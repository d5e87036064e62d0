"""Shared pieces of the streaming jobs: file stream sources and batch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferret.context import is_folder


def table_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table found in ``source_dir`` (``<table>.parquet``).

    The table is a folder of files or a single file.  The schema is taken from the
    files present at start; files that arrive in the folder later are picked up.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler(batch_df, batch_id)`` over everything available now, then stop.

    Progress lives in ``checkpoint``: a restart continues after the last
    committed batch, and a replayed batch rewrites the same outputs.
    """
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
