"""Global positions (1, 2, 3, ...) of a sorted table without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferret.context import checkpoint_dir


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    The table is range-partitioned and sorted by the order, so partition i holds
    positions before those of partition i + 1.  The sorted table is checkpointed
    to fix its row ids; the per-partition counts (one row per partition) give
    each partition's offset, which joins back as a broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted(
        (r["_pid"], r["n"], r["m0"])
        for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("m0")).collect()
    )
    offsets = []
    total = 0
    for pid, cnt, m0 in counts:
        offsets.append((pid, total, m0))
        total += cnt
    if not offsets:
        return ordered.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("long"))
    off = spark.createDataFrame(offsets, "_pid int, _off long, _m0 long")
    return ordered.join(F.broadcast(off), "_pid").select(
        *[c for c in df.columns], (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long").alias(name)
    )
