"""Apply the rating change feed as a stream to a maintained ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferret.context import path_exists
from ferret.operators import rating_changes as RC
from ferret.streaming.common import run_to_end, table_stream


def stream_rating_changes(spark: SparkSession, source_dir: str, base: DataFrame, out_dir: str,
                          table: str = "rating_changes", files_per_batch: int | None = None) -> DataFrame:
    """Merge the change feed, read as a stream, into ``base`` ratings; return the final table.

    Replayed change ids count once (streaming de-duplication); invalid changes
    are quarantined per batch.  Each batch reduces its changes to the latest
    event per pair and the latest drop per user; because the later event always
    wins, batches merge in any order, so late changes take their place by time.
    The maintained table is written when the stream is consumed.
    """
    stream = table_stream(spark, source_dir, table, files_per_batch).dropDuplicates(["change_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = RC.clean_changes(batch)
        parsed.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch={batch_id}")
        pairs, drops = RC.change_state(parsed.rows)
        pairs.write.mode("overwrite").parquet(f"{out_dir}/state/pairs/batch={batch_id}")
        drops.write.mode("overwrite").parquet(f"{out_dir}/state/drops/batch={batch_id}")

    run_to_end(stream, handle, f"{out_dir}/checkpoint")
    if path_exists(spark, f"{out_dir}/state/pairs"):
        state = (
            spark.read.parquet(f"{out_dir}/state/pairs").drop("batch"),
            spark.read.parquet(f"{out_dir}/state/drops").drop("batch"),
        )
        empty = (state[0].limit(0), state[1].limit(0))
        pairs, drops = RC.merge_states(state, empty)
        table_df = RC.apply_state(base, pairs, drops)
    else:
        table_df = base.selectExpr("user_id", "item_id", "rating", "'base' as source")
    table_df.write.mode("overwrite").parquet(f"{out_dir}/ratings")
    return spark.read.parquet(f"{out_dir}/ratings")
