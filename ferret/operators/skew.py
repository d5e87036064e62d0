"""Equi-joins whose key may hold a large share of all rows.

A join on a key that one value dominates (a popular item, a heavy user) sends
every row of that value to one task, and a self-join then builds all of its
pairs there.  ``salted_join`` finds such hot values, spreads the left rows of
each over several salts by a hash of their own identity and repeats the right
rows once per salt, so the same result is produced by many tasks.  Cold values
join as usual with a single salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A value is hot when it holds more than 1 / (HOT_SHARE * shuffle partitions) of
# the right side's rows, so at most HOT_SHARE * partitions values can be hot and
# their table is small enough to broadcast whatever the data size.
HOT_SHARE = 4


def hot_keys(right: DataFrame, key: str, least: int = 1) -> DataFrame:
    """(key, salts) for the values of ``key`` that hold more than their share of ``right``, and more than ``least`` rows."""
    spark = right.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = right.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    limit = max(least, total // (HOT_SHARE * parts))
    salts = F.least(F.ceil(F.col("_n") / F.lit(limit)), F.lit(parts)).cast("int")
    return counts.where(F.col("_n") > limit).select(key, salts.alias("_salts"))


def salted_join(left: DataFrame, right: DataFrame, key: str, left_identity: list[str] | Column,
                hot: DataFrame | None = None) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key`` with hot values split over several tasks.

    ``left_identity`` (columns of ``left``) picks each left row's salt, so a
    hot value's left rows spread evenly; its right rows are repeated once per
    salt.  The result equals ``left.join(right, key)``.
    """
    hot = F.broadcast(hot if hot is not None else hot_keys(right, key))
    ident = left_identity if isinstance(left_identity, Column) else F.xxhash64(*left_identity)
    lsalted = left.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(ident, F.col("_salts"))).cast("int")
    ).drop("_salts")
    rsalted = right.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return lsalted.join(rsalted, [key, "_salt"]).drop("_salt")
