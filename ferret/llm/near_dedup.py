"""Near-duplicate documents by bottom-k sketches of their word shingles.

The sketch of a document holds the k smallest values that one hash function gives
its shingles.  Two sets of similarity s share about s * k of the k smallest values of
their union, so pairs that matter share many retained values:

1. Documents with equal shingle sets form one class; one document stands for it.
2. Inverted lists of the retained values find overlaps.  A pair that must share t of
   k values shares one of the k - t + 1 rarest of either side, so only those are
   listed, and values that a single class holds use up places without a list.  A
   passage that many documents quote is frequent and falls out of the lists of all
   documents that consist of more than it.
3. For pairs that meet in a list, the overlap of wider sketches estimates the similarity
   and drops pairs below the threshold.  Lists and estimate leave 5.4 standard deviations,
   so about one true link in ten million is missed.
4. The shingle sets themselves decide each remaining pair.

Large groups of near copies do not expand into pairs.  First every list is compared
with its most central document only, and the links found are contracted; then only
documents outside their list's main group are compared with the rest of the list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferret.context import new_output_dir, ship_package
from ferret.llm.components import connected_components
from ferret.scratch import scratch_tables, write_table
from ferret.llm.shingles import mix64, shingle_sets

SKETCH = 64  # retained values that are listed
WIDE_SKETCH = 256  # retained values that estimate a similarity; smaller sets are compared whole
DEVIATIONS = 5.4
CENTRES = 2  # list centres that a document is compared with in the first pass


def least_overlap(size: Column, similarity: float) -> Column:
    """Retained values that a sketch of ``size`` values shares with one of a similar set, but for rare chance."""
    spread = DEVIATIONS * math.sqrt(similarity * (1 - similarity))
    return F.greatest(F.lit(1), F.floor(size * similarity - spread * F.sqrt(size))).cast("int")


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, sketch): the set's size, 128-bit fingerprint and smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, sketches = [], [], [], []
            for values in shingle_sets(batch.column(1), width):
                sizes.append(len(values))
                first.append(int(values.sum()) if len(values) else 0)
                second.append(int(mix64(values ^ np.uint64(0x9E3779B97F4A7C15)).sum()) if len(values) else 0)
                sketches.append(values[:SKETCH].view(np.int64))
            ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
            flat = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(first, np.uint64).view(np.int64)), pa.array(np.array(second, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): the whole shingle set of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            done = 0
            for values in shingle_sets(batch.column(1), width):
                rows.append(values.view(np.int64))
                held += len(values)
                if held > 1 << 20:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(rows)), pa.array(rows, pa.list_(pa.int64()))], ["doc_id", "shingles"])
                    done, rows, held = done + len(rows), [], 0
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(rows)), pa.array(rows, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles array<long>")


def listed_values(classes: DataFrame, similarity: float, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Classes that may have a partner: (id, n, sketch, least, own, listed).

    ``least`` is the overlap a partner must reach, ``own`` the number of values no other class
    retains and ``listed`` the rarest shared values, enough to meet every partner in one list.
    """
    held = classes.select("id", F.explode("sketch").alias("value"))
    shared = keep(held.groupBy("value").count().where("count > 1"), "shared_values")
    by_class = held.join(shared, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"))
    size = F.size("sketch")
    return (
        classes.join(by_class, "id")
        .withColumn("least", least_overlap(size, similarity)).withColumn("own", size - F.size("shared"))
        .withColumn("places", size - F.col("least") + 1 - F.col("own")).where("places > 0")
        .select("id", "n", "sketch", "least", "own", F.transform(F.slice("shared", F.lit(1), F.col("places")), lambda x: x["value"]).alias("listed"))
    )


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether two set sizes and wide sketches allow the similarity; sets that fit their sketches are compared whole."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    shared = F.size(F.array_intersect(f"{a}.sketch", f"{b}.sketch"))
    whole = F.greatest(n_a, n_b) <= WIDE_SKETCH
    enough = F.when(whole, 100 * (shared + 1) >= percent * (n_a + n_b - shared - 1)).otherwise(shared >= F.least(f"{a}.least", f"{b}.least"))
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & enough


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    left, right = sets.toDF("a", "set_of_a"), sets.toDF("b", "set_of_b")
    both = F.size(F.array_intersect("set_of_a", "set_of_b"))
    union = F.size("set_of_a") + F.size("set_of_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by 100 * shared shingles >= percent * shingles of either.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (whether that is the document itself).
    Documents without words link with nothing.  A null key gets a null component and stays;
    rows that repeat a key count as one document.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with scratch_tables(spark) as keep:
        return write_table(group_documents(docs, key, text, width, percent, keep), new_output_dir(spark, "near_duplicates"))


def group_documents(docs: DataFrame, key: str, text: str, width: int, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The result of ``near_duplicates``; it reads intermediate tables that ``keep`` has written."""
    similarity = percent / 100
    texts = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
    sketches = keep(sketch_documents(texts, width), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    heads = keep(filled.groupBy(*same_set).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")), "set_classes")
    classes = sketches.join(heads, (sketches.doc_id == heads.id) & (sketches.n_shingles == heads.n_shingles) & (sketches.set_a == heads.set_a)).select(
        "id", sketches.n_shingles.alias("n"), "sketch").dropDuplicates(["id"])
    active = keep(listed_values(keep(classes, "class_sketches"), similarity, keep), "active_classes")
    sets = keep(full_sets(texts.join(active.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), width).dropDuplicates(["doc_id"]), "shingle_sets")

    # 31 bits of a hash are enough to estimate with and halve what moves; the full sets decide.
    wide = F.transform(F.slice("shingles", 1, WIDE_SKETCH), lambda v: v.bitwiseAND(F.lit(2**31 - 1)).cast("int"))
    active = keep(
        active.drop("sketch", "least").join(sets.select(F.col("doc_id").alias("id"), wide.alias("sketch")), "id")
        .withColumn("least", least_overlap(F.size("sketch"), similarity)), "wide_sketches")

    lists = active.select("id", "own", F.explode("listed").alias("value"))
    centres = lists.groupBy("value").agg(F.min(F.struct("own", "id"))["id"].alias("centre"))
    # Each document is first compared with the centres it shares most lists with, whatever the size of the lists.
    met = lists.join(centres, "value").where("id <> centre").groupBy("id", "centre").count()
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("count", "centre")), asc=False), 1, CENTRES)
    spokes = met.groupBy("id").agg(nearest.alias("near")).select("id", F.explode("near.centre").alias("centre")).select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    first, second = active.select("id", "n", "sketch", "least").alias("x"), active.select("id", "n", "sketch", "least").alias("y")
    likely = spokes.join(first, F.col("a") == F.col("x.id")).join(second, (F.col("b") == F.col("y.id")) & may_match("x", "y", percent))
    links = keep(confirm(likely.select("a", "b"), sets, percent), "centre_links")
    grouped = connected_components(links)

    placed = keep(active.join(grouped, "id", "left").select("id", "n", "sketch", "least", "listed", F.coalesce("component", "id").alias("group")), "placed_classes")
    members = placed.select("id", "group", F.explode("listed").alias("value"))
    mains = members.join(centres.join(placed.select(F.col("id").alias("centre"), F.col("group").alias("main")), "centre"), "value")
    split = keep(
        mains.groupBy("value", "main").agg(F.count_if(F.col("group") != F.col("main")).alias("outside")).where("outside > 0").drop("outside"), "open_lists")
    open_lists = placed.select("id", "group", "n", "sketch", "least", "listed", F.explode("listed").alias("value")).join(split, "value")
    x, y = open_lists.where("group <> main").alias("x"), open_lists.alias("y")
    inside_or_later = (F.col("y.group") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    # Values are listed in one order, so a pair can be left to the first open list that it shares.
    first_met = F.col("x.value") == F.array_intersect("x.listed", "y.listed")[0]
    rest = x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.group") != F.col("y.group")) & inside_or_later & first_met & may_match("x", "y", percent))
    pairs = rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    all_links = links.union(confirm(pairs, sets, percent))
    # A class whose head shares its key with a row of another class stays one document.
    components = connected_components(all_links)

    by_head = heads.join(components, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.drop("sketch").join(by_head, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near copies: one of each linked group stays."""
    dropped = near_duplicates(docs, key, text, **options).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[key] == dropped["_dropped"], "left_anti")
