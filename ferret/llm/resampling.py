"""Draw documents so that their word use comes close to that of a target text collection.

Features are runs of consecutive words, hashed into buckets by CRC-32.  A document weighs as
much as its features are commoner in the target than among all documents, and noise of its
own (Gumbel) turns the best scores into a weighted draw without replacement.

Words are found by an Aho-Corasick automaton over the distinct words at hand, each bounded by
delimiters so that only whole words match.  A match emits the word's CRC and length; those of
neighbours compose into the CRC of a run, so no run is ever put together as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ferret.context import new_output_dir, ship_package
from ferret.scratch import write_table
from ferret.operators.ordering import global_positions

# Letters and digits of ASCII and all bytes beyond it make words; A-Z are lower-cased, everything else delimits.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
TEXT_AT_ONCE = 1 << 22  # bytes of texts that share a dictionary; a longer text has its own


@lru_cache(1 << 12)
def crc_shift(length: int) -> np.ndarray:
    """What each of the 32 bits of a CRC turns into when ``length`` bytes follow."""
    follow = bytes(length)
    return np.array([zlib.crc32(follow, 1 << bit) ^ zlib.crc32(follow) for bit in range(32)], np.uint32)


def follow_up(crcs: np.ndarray, then: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs of texts followed by further ones, from the CRCs of both and the lengths of the latter."""
    joined = then.copy()
    for length in np.unique(lengths):
        at = lengths == length
        for bit, image in enumerate(crc_shift(int(length))):
            joined[at] ^= np.where(crcs[at] >> np.uint32(bit) & np.uint32(1), image, np.uint32(0))
    return joined


def word_payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word of the texts in order, and the number of words of each text."""
    texts = [b" " + t.translate(FOLDED) + b" " for t in texts]
    words = sorted(set().union(*(t.split() for t in texts)))
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    automaton = ahocorasick.Automaton()
    for place, word in enumerate(words):
        automaton.add_word(f" {word.decode()} ", place)
    automaton.make_automaton()
    found = [np.fromiter((place for _, place in automaton.iter(t.decode())), np.int64) for t in texts]
    at = np.concatenate(found)
    crcs, lengths = np.array([zlib.crc32(w) for w in words], np.uint32), np.array([len(w) for w in words])
    return crcs[at], lengths[at], np.array([len(f) for f in found])


def feature_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every run of 1 to ``longest`` words, and the number of words of each text."""
    crcs, lengths, counts = word_payloads(texts)
    of = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(crcs))  # words from here to the end of the text
    spaced = follow_up(np.full(len(crcs), zlib.crc32(b" "), np.uint32), crcs, lengths) if longest > 1 else crcs
    runs, texts_of, found = crcs, [of], [crcs % np.uint32(buckets)]
    starts = np.arange(len(crcs))
    for more in range(1, longest):
        fits = left[starts] > more
        starts, runs = starts[fits], runs[fits]
        runs = follow_up(runs, spaced[starts + more], lengths[starts + more] + 1)
        texts_of.append(of[starts])
        found.append(runs % np.uint32(buckets))
    return np.concatenate(texts_of), np.concatenate(found).astype(np.int64), counts


def slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts with the place of the first one; null reads as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ends = np.cumsum([0, *map(len, values)])
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + TEXT_AT_ONCE, "right")) - 1)
        yield first, values[first:last]
        first = last


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts (the table's only column) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                counts += np.bincount(feature_buckets(part, longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(counts[held], pa.int64())], ["bucket", "n"])

    rows = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share in the target and in the documents, one feature added to each."""
    all_held, all_wanted = int(held.sum()) + len(held), int(wanted.sum()) + len(held)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_held / ((s + 1.0) * all_wanted))) for s, t in zip(held.tolist(), wanted.tolist(), strict=True)], np.int64)


def importance(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text", longest: int = 1, buckets: int = 10_000,
               carry: tuple[str, ...] | None = None) -> DataFrame:
    """Weigh every document by how much commoner its features are in ``target`` than in ``docs``.

    Returns ``row`` (a struct of the ``carry`` columns, by default all, so names never clash),
    ``n_words``, ``n_features`` (runs of 1 to ``longest`` words, repeats counted) and ``weight`` (the
    sum of their buckets' gains in thousandths).  Null texts and texts without words have no features
    and weigh 0.  An empty target makes the documents' rarest features the most wanted; an empty
    table of documents gives an empty result.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs.select(text), longest, buckets), bucket_counts(target.select(target_text), longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(1)):
                of, found, words = feature_buckets(part, longest, buckets)
                sums = np.zeros(len(part), np.int64)
                np.add.at(sums, of, gains[found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array(words, pa.int64()), pa.array(np.bincount(of, minlength=len(part)), pa.int64()), pa.array(sums)],
                    ["row", "n_words", "n_features", "weight"])

    rows = docs.select(F.struct(*carry or docs.columns).alias("row"), docs[text].alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["row"], *[StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]]))


def draw(weighted: DataFrame, key: str = "doc_id", percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, heavier ones likelier.

    Adds ``score`` (the weight and noise that depends on the key and ``seed`` alone, so reruns agree)
    and ``rank`` (1 for the first drawn, null if not drawn; equal scores go to the smaller key).  Rows
    that share a key share its noise; rows without one are drawn like a row with an empty key.
    """
    spark = weighted.sparkSession
    name = F.coalesce(F.col(f"row.{key}").cast("string"), F.lit(""))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296)))
    scored = write_table(weighted.withColumn("score", F.col("weight") + noise), new_output_dir(spark, "document_scores"))
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    # The documents that take part come first, so their positions are their ranks.
    placed = global_positions(scored, [F.when(fit, 0).otherwise(1), F.desc("score"), F.col(f"row.{key}")], "rank")
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
