"""Intermediate tables that are written, read again and removed when their job has its result."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ferret.context import new_output_dir, persist_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a table and read it back, like ``persist_table``; the shuffle files behind it are removed at once.

    Without that they stay until the driver collects garbage, and the steps of a long job add up on disk.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return persist_table(df, folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives ``keep(df, name)``, which writes a table into a new folder and reads it back.

    The folders made by ``keep`` are removed at the end of the block, so what leaves the block
    must not read them any more: write the result with ``write_table`` first.
    """
    made: list[str] = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(new_output_dir(spark, name))
        return write_table(df, made[-1])

    try:
        yield keep
    finally:
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
