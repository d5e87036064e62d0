"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of documents in a shuffled order.  A document finishes at
virtual time (words of its source up to it) / (target words of the source), so sources
advance in proportion to their targets.  Half of the document's own words count: a long
document at the end of a source's share is then taken exactly if that brings the source
closer to its target.  Documents of all
sources are taken by finish time until the total budget is spent; a source with a
target above its own size is read again, up to ``MAX_REPEATS`` times.  Where a long document
at the cut still leaves a small source off its target, single readings are added or taken back.

Running sums do not need a source in one task: shuffled documents fall into
buckets of a source, whose sums give every bucket its start, and rows are summed
within their bucket only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferret.context import new_output_dir
from ferret.scratch import write_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
TOLERANCE = 0.01  # share of its target that a source may be off without correction
CORRECTIONS = 4  # readings that are added to a source or taken back, at most


def word_count(text: Column) -> Column:
    """Words of a text as a long (null and blank: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(queue: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source: ``source_no``, ``source_size`` and ``target`` words.

    Sources in code point order (null last) take the weights in turn and share the total
    size.  A target stops at MAX_REPEATS times the source's size and the excess goes to the
    others by weight, so each target is min(cap, level * weight).  With the sources sorted by
    cap / weight, the level is the largest share per weight left after capping the first ones.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sizes.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    ).withColumn("cap", F.col("source_size").cast("double") * MAX_REPEATS)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return weighed.withColumn("level", level).select(
        "source", "source_no", "source_size",
        F.least("cap", F.max("level").over(every) * F.col("weight")).alias("target"),
    )


def queue_of(docs: DataFrame, key: str, text: str, source: str, carry: tuple[str, ...], seed: int) -> DataFrame:
    """The documents with their size and shuffled place; ``row`` holds the carried columns."""
    return docs.select(
        F.struct(*[docs[c] for c in carry] or [F.lit(None).alias("none")]).alias("row"),
        docs[key].alias("key"), docs[source].alias("source"), word_count(docs[text]).alias("size"),
        F.xxhash64(docs[key], F.lit(seed)).alias("place"),
    )


def finish_times(queue: DataFrame, targets: DataFrame, starts: DataFrame, bucket: Column) -> DataFrame:
    """Adds ``finish``: the finish times of a document's readings, first reading first."""
    in_bucket = Window.partitionBy("source_no", "bucket").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = queue.join(targets, queue.source.eqNullSafe(targets.source)).drop("source").withColumn("bucket", bucket)
    passed = F.col("start") + F.sum("size").over(in_bucket) - F.col("size") / 2
    return placed.join(starts, ["source_no", "bucket"]).withColumn("passed", passed).withColumn(
        "finish",
        F.when((F.col("target") > 0) & (F.col("size") > 0), F.transform(
            F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)),
            lambda n: (F.col("passed") + n * F.col("source_size")) / F.col("target"),
        )).otherwise(F.array().cast("array<double>")),
    )


def closing_time(timed: DataFrame, budget: int, steps: int) -> float:
    """The last finish time that still fits the budget when documents are taken by finish time.

    Steps of virtual time are summed first; only the step in which the budget runs out is
    then summed document by document.
    """
    readings = timed.select(F.explode("finish").alias("finish"), "size", "place", "key")
    step = F.floor(F.col("finish") * steps)
    sums = readings.groupBy(step.alias("step")).agg(F.sum("size").alias("size"))
    total = F.sum("size").over(Window.orderBy("step"))
    full = sums.withColumn("total", total).where(F.col("total") > budget).orderBy("step").first()
    if full is None:
        return math.inf
    running = F.sum("size").over(Window.orderBy("finish", "place", "key").rowsBetween(Window.unboundedPreceding, 0))
    last = (
        readings.where(step == full.step).withColumn("total", running + (full.total - full["size"]))
        .where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    )
    return full.step / steps if last is None else last


def readings_taken(close: float) -> Column:
    return F.size(F.filter("finish", lambda t: t <= F.lit(close)))


def corrections(timed: DataFrame, close: float) -> DataFrame:
    """Readings to add (``change`` 1) or take back (-1) where the cut leaves a source off its target.

    Returns (source_no, place, size, change).  Each step changes one reading a source, of the document
    whose size comes closest to what is missing or in excess.  Large sources are near their targets
    anyway, so only the documents of small ones are looked at.  Rows that agree in key and size stay as they are.
    """
    spark = timed.sparkSession
    keep = lambda df: write_table(df, new_output_dir(spark, "mixing_corrections"))
    named = ["source_no", "place", "size"]
    changes = spark.createDataFrame([], "source_no int, place long, size long, change int")
    gap = F.first("target") - F.sum(F.col("taken") * F.col("size"))
    counted = timed.withColumn("taken", readings_taken(close))
    gaps = keep(counted.groupBy("source_no").agg(gap.alias("gap"), F.first("target").alias("target")).where(F.abs("gap") > TOLERANCE * F.col("target")))
    if gaps.isEmpty():
        return changes
    near = keep(counted.where("size > 0").join(gaps.select("source_no"), "source_no").groupBy(*named).agg(
        F.count(F.lit(1)).alias("rows"), F.max("taken").alias("taken")).where("rows = 1"))
    for _ in range(CORRECTIONS):
        step = F.signum("gap").cast("int")
        fitting = near.join(gaps, "source_no").where((F.col("taken") + step).between(0, MAX_REPEATS) & (F.col("size") < 2 * F.abs("gap")))
        best = fitting.groupBy("source_no", "gap", "target").agg(F.min(F.struct(F.abs(F.abs("gap") - F.col("size")).alias("miss"), "place", "size")).alias("best"))
        chosen = keep(best.select("source_no", "best.place", "best.size", step.alias("change"), (F.col("gap") - step * F.col("best.size")).alias("gap"), "target"))
        if chosen.isEmpty():
            break
        changes = changes.union(chosen.select(changes.columns))
        near = near.join(chosen.select(named), named, "left_anti")
        gaps = chosen.select("source_no", "gap", "target").where(F.abs("gap") > TOLERANCE * F.col("target"))
    return changes


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        carry: tuple[str, ...] = (), weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """Every document with what the mix takes of it.

    Returns ``row`` (struct of the ``carry`` columns), the key, ``size``, ``source_size``,
    ``target``, ``finish`` (finish times of the readings taken) and ``taken`` (words, readings
    counted).  Documents without words are never taken.  The shuffle depends on the key and
    the seed alone, so reruns agree; null keys are allowed.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    queue = write_table(queue_of(docs, key, text, source, (), seed), new_output_dir(spark, "mixing_queue"))
    targets = write_table(source_targets(queue, weights), new_output_dir(spark, "mixing_targets"))
    rows, budget = queue.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    # About as many buckets per source as rows per bucket, so neither grows with the table's size alone.
    bits = max(4, math.ceil(math.log2(rows + 1) / 2))
    bucket = F.shiftright(F.col("place"), 64 - bits)
    sums = queue.join(targets, queue.source.eqNullSafe(targets.source)).groupBy("source_no", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = write_table(
        sums.select("source_no", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")),
        new_output_dir(spark, "mixing_starts"),
    )
    timed = write_table(finish_times(queue, targets, starts, bucket), new_output_dir(spark, "mixing_times"))
    close = closing_time(timed, budget, 2**bits)
    changes = corrections(timed, close)
    if carry:
        timed = finish_times(queue_of(docs, key, text, source, carry, seed), targets, starts, bucket)
    count = readings_taken(close) + F.coalesce("change", F.lit(0))
    return timed.join(changes, ["source_no", "place", "size"], "left").withColumn("finish", F.slice("finish", F.lit(1), count)).select(
        "row", F.col("key").alias(key), "size", "source_size", "target", "finish",
        (F.size("finish") * F.col("size")).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: documents in the order of their finish times, repeated as often as they are read."""
    return mix(docs, carry=tuple(docs.columns), **options).select("row", F.explode("finish").alias("at")).orderBy("at").select("row.*")
