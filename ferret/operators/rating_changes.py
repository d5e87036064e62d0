"""A change feed of ratings merged into the current ratings, in any order.

The last change of a (user, item) pair, or the user's last ``drop_user``, decides
the pair, by (changed_at, change_id).  Taking a maximum is commutative and
idempotent, so merging the feed needs no ordered replay: replays, duplicates
and late rows change nothing, and the feed can be merged in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferret.sources import Parsed

VALID_OPS = ("set", "remove", "drop_user")


def clean_changes(changes: DataFrame) -> Parsed:
    """Distinct changes with a normalised op; unknown ops and sets without a rating are rejected."""
    c = changes.dropDuplicates(["change_id"]).withColumn("op", F.lower(F.trim("op")))
    reason = (
        F.when(~F.col("op").isin(*VALID_OPS), F.lit("unknown op"))
        .when((F.col("op") == "set") & F.col("rating").isNull(), F.lit("set without rating"))
        .when((F.col("op") != "drop_user") & F.col("item_id").isNull(), F.lit("no item"))
    )
    c = c.withColumn("reason", reason)
    return Parsed(c.where(F.col("reason").isNull()).drop("reason"), c.where(F.col("reason").isNotNull()))


def change_state(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest pair event (user, item, at, op, rating) and latest drop per user (user, drop_at)."""
    at = F.struct(F.col("changed_at"), F.col("change_id"))
    pair = (
        changes.where(F.col("op") != "drop_user")
        .groupBy("user_id", "item_id")
        .agg(F.max_by(F.struct(at.alias("at"), "op", "rating"), at).alias("e"))
        .select("user_id", "item_id", F.col("e.at").alias("at"), F.col("e.op").alias("op"), F.col("e.rating").alias("rating"))
    )
    drops = changes.where(F.col("op") == "drop_user").groupBy("user_id").agg(F.max(at).alias("drop_at"))
    return pair, drops


def merge_states(a: tuple[DataFrame, DataFrame], b: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Combine two change states (the later event wins)."""
    pairs = a[0].unionByName(b[0]).groupBy("user_id", "item_id").agg(
        F.max_by(F.struct("at", "op", "rating"), "at").alias("e")
    ).select("user_id", "item_id", F.col("e.at").alias("at"), F.col("e.op").alias("op"), F.col("e.rating").alias("rating"))
    drops = a[1].unionByName(b[1]).groupBy("user_id").agg(F.max("drop_at").alias("drop_at"))
    return pairs, drops


def apply_state(base: DataFrame, pairs: DataFrame, drops: DataFrame) -> DataFrame:
    """(user_id, item_id, rating, source) after the changes; source is base or change."""
    b = base.select("user_id", "item_id", F.col("rating").alias("base_rating"))
    j = b.join(pairs, ["user_id", "item_id"], "full").join(drops, "user_id", "left")
    pair_wins = F.col("at").isNotNull() & (F.col("drop_at").isNull() | (F.col("at") > F.col("drop_at")))
    rating = F.when(pair_wins, F.when(F.col("op") == "set", F.col("rating"))).when(
        F.col("drop_at").isNull(), F.col("base_rating")
    )
    source = F.when(pair_wins, F.lit("change")).otherwise(F.lit("base"))
    return j.select("user_id", "item_id", rating.alias("rating"), source.alias("source")).where(
        F.col("rating").isNotNull()
    )


def apply_changes(base: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged ratings and the rejected changes."""
    parsed = clean_changes(changes)
    pairs, drops = change_state(parsed.rows)
    return apply_state(base, pairs, drops), parsed.rejected
