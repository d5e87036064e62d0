"""Removal of word passages that occur more than once.

A window of consecutive words is repeated if its word sequence also starts anywhere else.  To
find all repeated windows without hashing every one, only positions of a difference cover are
anchored: whatever two places a passage starts at, one distance into it leads to anchored
positions in both, and from there the same shorter run of words follows.

1. Anchored runs that occur once are in no repeated window and drop out.
2. If all occurrences of a run also agree in the words around it, as far as any window with the
   run reaches, all those windows are repeated.
3. Elsewhere a passage may end within reach.  The windows around such anchors are hashed
   whole, with 128 bits, and counted.

Occurrences are counted and joined by value, never compared pair by pair; the occurrences of
a frequent run spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ferret.context import new_output_dir, ship_package
from ferret.scratch import scratch_tables, write_table
from ferret.llm.shingles import CASED_BYTE_HASH, mix64, powers, text_slices, word_hashes
from ferret.operators.skew import HOT_SHARE, salted_join

# Positions to anchor, by period: every distance modulo the period lies between two of them.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
LEFT, RIGHT, SECOND = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def cover_period(window: int) -> int:
    """The longest period that leaves anchored runs two fifths of a window, so that they seldom repeat by chance."""
    return max(p for p in COVERS if p == 1 or 5 * (window - p + 1) >= 2 * window)


def run_hashes(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function that hashes the runs of words from ``start`` to before ``end``."""
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return lambda start, end: mix64((sums[end] - sums[start]) * down[start])


def anchored_runs(window: int):
    """Function that lists the anchored runs of texts, each with a hash of the words within a window's reach."""
    period = cover_period(window)
    covered, length = np.isin(np.arange(period), COVERS[period]), window - period + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                words, rows = word_hashes(data, offsets, CASED_BYTE_HASH)
                counts = np.diff(rows)
                place = np.arange(len(words)) - np.repeat(rows[:-1], counts)
                left = np.repeat(counts, counts) - place
                at = np.flatnonzero(covered[place % period] & (left >= length) & (place + left >= window))
                before, after = np.minimum(place[at], period - 1), np.minimum(left[at], window) - length
                hashed = run_hashes(words)
                around = hashed(at - before, at + length + after) + before.astype(np.uint64) * LEFT + after.astype(np.uint64) * RIGHT
                of = np.repeat(np.arange(len(counts)), counts)[at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of + first)), pa.array(place[at].astype(np.int32)),
                     pa.array(hashed(at, at + length).view(np.int64)), pa.array(mix64(around).view(np.int64))],
                    ["key", "place", "run", "around"])

    return run


def doubtful_windows(window: int):
    """Function that hashes the windows around anchored runs (``doubtful``) near which a passage may end."""
    period = cover_period(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column(2)
            for first, data, offsets in text_slices(batch.column(1)):
                words, rows = word_hashes(data, offsets, CASED_BYTE_HASH)
                counts = np.diff(rows)
                part = anchors.slice(first, len(counts))
                held = part.value_lengths().to_numpy(zero_copy_only=False)
                of = np.repeat(np.arange(len(counts)), held)
                # Every window that holds an anchored run, once.
                starts = part.flatten().to_numpy(zero_copy_only=False)[:, None] - np.arange(period)
                inside = (starts >= 0) & (starts <= (counts[of] - window)[:, None])
                at = np.unique((starts + rows[:-1][of][:, None])[inside])
                of = np.searchsorted(rows, at, "right") - 1
                hashes = np.stack([run_hashes(words)(at, at + window), run_hashes(mix64(words ^ SECOND))(at, at + window)], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of + first)), pa.array((at - rows[of]).astype(np.int32)),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(at), [None, pa.py_buffer(hashes.tobytes())]).cast(pa.binary())],
                    ["key", "place", "run"])

    return run


def repeated(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """The runs that ``counts`` (``run``, ``n`` and what else is known of it) lists."""
    parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = max(1, (counts.agg(F.sum("n")).first()[0] or 0) // (HOT_SHARE * parts))
    hot = counts.where(F.col("n") > limit).select("run", F.least(F.ceil(F.col("n") / limit), F.lit(parts)).cast("int").alias("_salts"))
    return salted_join(runs, counts.drop("n"), "run", ["key", "place"], hot)


def kept_words(window: int):
    """Function that drops the words of windows that start at ``starts`` or hold the runs anchored at ``anchors``."""
    period = cover_period(window)

    def keep(text: str, anchors: np.ndarray, starts: np.ndarray) -> tuple[str, int, int]:
        words = text.encode().split()  # of bytes, split() takes just space and U+0009..U+000D as white space
        edges = np.zeros(len(words) + 1, np.int64)
        last = len(words) - window
        if last >= 0 and len(anchors) + len(starts):
            np.add.at(edges, np.concatenate([np.maximum(anchors - period + 1, 0), starts]), 1)
            np.add.at(edges, np.concatenate([np.minimum(anchors, last), starts]) + window, -1)
        free = np.cumsum(edges)[:-1] == 0
        return b" ".join(compress(words, free)).decode(), len(words), len(words) - int(free.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        lists = lambda column, at: none if column[at].as_py() is None else column[at].values.to_numpy(zero_copy_only=False).astype(np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [keep(text.as_py() or "", lists(part.column(2), i), lists(part.column(3), i)) for i, text in enumerate(part.column(1))]
                texts, words, removed = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                    ["row", "kept_text", "n_words", "n_removed"])

    return run


def drop_repeated_passages(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] | None = None) -> DataFrame:
    """Remove every word that lies in a repeated window of ``window`` words, all occurrences alike.

    Words are runs of characters other than space and U+0009..U+000D, compared unchanged.  Windows
    are judged on the texts as given, and repeat within a document as well as between documents.

    Returns ``row`` (a struct of the ``carry`` columns, by default all, so names never clash),
    ``kept_text`` (the words left, joined by one space), ``n_words`` and ``n_removed``.  Null and empty
    texts have no words; texts shorter than a window stay whole.  Repeated rows repeat each other's
    windows and lose them all.  Keys are expected to be unique: different texts that share one lose
    words at each other's positions too.  A null key is a key like any other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    runs = texts.mapInArrow(anchored_runs(window), f"key {kind}, place int, run long, around long")
    same_key = lambda df, other: df["key"].eqNullSafe(other["key"])
    with scratch_tables(spark) as keep:
        counts = keep(
            runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
            .where("n > 1").select("run", "n", (F.col("least") == F.col("most")).alias("certain")), "repeated_runs")
        anchors = keep(repeated(runs.drop("around"), counts).groupBy("key").agg(
            F.collect_list(F.when(F.col("certain"), F.col("place"))).alias("certain"),
            F.collect_list(F.when(~F.col("certain"), F.col("place"))).alias("doubtful")), "repeated_anchors")
        doubtful = anchors.where(F.size("doubtful") > 0)
        windows = keep(
            texts.join(doubtful, same_key(texts, doubtful)).select(texts["key"], "text", "doubtful")
            .mapInArrow(doubtful_windows(window), f"key {kind}, place int, run binary"), "doubtful_windows")
        counts = keep(windows.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated_windows")
        starts = repeated(windows, counts).groupBy("key").agg(F.collect_list("place").alias("starts"))
        found = keep(
            anchors.join(starts, same_key(anchors, starts), "left").select(anchors["key"], "certain", "starts"), "passages")
        rows = docs.select(F.struct(*carry or docs.columns).alias("row"), docs[key].alias("key"), docs[text].alias("text"))
        rows = rows.join(found, same_key(rows, found), "left").select("row", "text", "certain", "starts")
        result = StructType([rows.schema["row"], StructField("kept_text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
        return write_table(rows.mapInArrow(kept_words(window), result), new_output_dir(spark, "kept_texts"))
