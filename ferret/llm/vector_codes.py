"""Compression of vectors into short codes, with codebooks learned by Lloyd's rounds.

Components become integers, so every distance and mean is exact and a result never
depends on how the rows were dealt.  A vector is cut into parts; each part is coded by the
nearest entry of its position's codebook.

The rounds keep each part's entry and its exact distance.  A part whose entry stayed where
it was can only do better with an entry that moved, so it is compared with those alone;
only parts whose entry moved scan the whole codebook.  As the rounds settle, few entries
move and little is left to compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ferret.context import new_output_dir, ship_package
from ferret.scratch import scratch_tables, write_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LARGEST = 1 << 26  # integer components are held within this, so that squared distances fit into 64 bits


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the integer rows of a and of b."""
    if a.shape[1] * (int(np.abs(a).max(initial=0)) + int(np.abs(b).max(initial=0))) ** 2 < 2**53:
        a, b = a.astype(np.float64), b.astype(np.float64)  # still exact, and much faster to multiply
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
    """Bring the entries and distances of the parts ``x`` up to date after some entries of ``book`` moved.

    Ties go to the lower index.
    """
    lost = moved[entry]
    stale, settled, active = np.flatnonzero(lost), np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(stale):
        found = squared_distances(x[stale], book)
        entry[stale], distance[stale] = found.argmin(1), found.min(1)
    if len(settled) and len(active):
        found = squared_distances(x[settled], book[active])
        near, to = found.min(1), active[found.argmin(1)]
        better = (near < distance[settled]) | ((near == distance[settled]) & (to < entry[settled]))
        entry[settled[better]], distance[settled[better]] = to[better], near[better]


def rows_of(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A list column of equal lengths as rows of 64-bit integers."""
    values = batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(batch.num_rows, -1) if batch.num_rows else values.reshape(0, 0)


def list_column(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel(), kind))


def coded(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The state with every part's entry and distance under ``books`` (parts x entries x width)."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = rows_of(batch, "x").reshape(batch.num_rows, parts, width)
            entries, distances = rows_of(batch, "entries"), rows_of(batch, "distances")
            for p in range(parts):
                reassign(x[:, p], books[p], moved[p], entries[:, p], distances[:, p])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("x"), list_column(entries, pa.int32()), list_column(distances, pa.int64())],
                ["row", "x", "entries", "distances"])

    lists = [StructField("x", ArrayType(IntegerType())), StructField("entries", ArrayType(IntegerType())), StructField("distances", ArrayType(LongType()))]
    return state.mapInArrow(run, StructType([state.schema["row"], *lists]))


def moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the componentwise floor of the mean of its parts; unused ones stay.

    Tasks add up their own parts, so what reaches the driver is one number per codebook component.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x, at = rows_of(batch, "x").reshape(batch.num_rows, parts, width), rows_of(batch, "entries")
                for p in range(parts):
                    np.add.at(sums[p, :, :width], at[:, p], x[:, p])
                    sums[p, :, width] += np.bincount(at[:, p], minlength=entries)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(sums.ravel()[slots], pa.int64())], ["slot", "total"])

    totals = state.select("x", "entries").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    sums = sums.reshape(parts, entries, width + 1)
    held = sums[:, :, width:]
    return np.where(held > 0, sums[:, :, :width] // np.maximum(held, 1), books)


def compress(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", carry: tuple[str, ...] | None = None,
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: float = SCALE) -> list[tuple[np.ndarray, DataFrame]]:
    """Codebooks and coded vectors, one pair for each vector length that occurs.

    A component x counts as floor(scale * x).  The codebooks (parts x entries x width) start as the
    parts of the vectors with the smallest keys and are moved ``rounds`` times.  The table holds
    ``row`` (a struct of the ``carry`` columns, by default all, so names never clash), ``entries`` (the
    code: one index per part) and ``error`` (the squared distance that the code leaves).

    Left out are vectors that are null or hold null or non-finite components.  Zero vectors, repeated
    rows and repeated or null keys are coded like any other (null keys start no codebook before others).  Lengths that
    ``parts`` doesn't divide are filled up with zeros.  Components beyond 2**26 / scale count as
    that bound.  Fewer vectors than ``entries`` give smaller codebooks; an empty table gives no pair.
    """
    if not 0 < entries <= ENTRIES:
        raise ValueError(f"entries must lie between 1 and {ENTRIES}")
    spark = vectors.sparkSession
    ship_package(spark)
    whole = lambda v: F.floor(F.least(F.greatest(v.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int")
    finite = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    usable = vectors.where(F.coalesce(finite, F.lit(False))).select(
        F.struct(*carry or vectors.columns).alias("row"), F.col(key).alias("key"), F.transform(embedding, whole).alias("x"))
    found = []
    for (size,) in sorted(usable.select(F.size("x")).distinct().collect()):
        fill = F.array_repeat(F.lit(0), -size % parts)
        fit = usable.where(F.size("x") == size).withColumn("x", F.concat("x", fill))
        first = fit.orderBy(F.col("key").asc_nulls_last(), "x").limit(entries).select("x").toArrow()["x"].to_pylist()
        books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
        found.append(settle(fit.select("row", "x"), books, rounds))
    return found


def settle(fit: DataFrame, books: np.ndarray, rounds: int) -> tuple[np.ndarray, DataFrame]:
    """Move the codebooks ``rounds`` times and code the vectors with the last ones."""
    spark, parts = fit.sparkSession, len(books)
    nothing = lambda kind: F.array_repeat(F.lit(0).cast(kind), parts)
    state = fit.withColumn("entries", nothing("int")).withColumn("distances", nothing("long"))
    moved = np.ones(books.shape[:2], bool)
    with ExitStack() as written:
        for left in reversed(range(rounds + 1)):
            # Each round's table replaces the one before it, which is removed once its successor is written.
            with ExitStack() as previous:
                previous.push(written.pop_all())
                keep = written.enter_context(scratch_tables(spark))
                state = keep(coded(state, books, moved), "vector_codes")
            if left:
                new = moved_books(state, books)
                moved, books = (new != books).any(2), new
                if not moved.any():
                    break
        error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
        return books, write_table(state.select("row", "entries", error.alias("error")), new_output_dir(spark, "vector_codes"))
