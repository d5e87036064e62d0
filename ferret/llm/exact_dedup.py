"""Exact document deduplication by content-defined chunk recipes.

A text is cut into chunks at sentence or line ends, so where a chunk ends depends
on the text and not on its offset.  Each chunk gets a short identifier, and a
document becomes its recipe: the ordered list of its chunk identifiers.  Equal
texts have equal recipes, so groups are formed by moving recipes (some bytes per
kilobyte of text) and never the texts.

Short identifiers are verified first: within the deduplicated chunks, no
identifier may stand for two different SHA-256 digests.  If one does, recipes are
built from the digests themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferret.context import new_output_dir
from ferret.scratch import write_table

# A chunk ends at the first sentence or line end after MIN characters, at MAX at the latest.
MIN_CHUNK, MAX_CHUNK = 1024, 16384
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?\n]|.{{1,{MAX_CHUNK}}}"


def fold_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def content_chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they give the text back, an empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def short_identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def digest(chunk: Column) -> Column:
    return F.sha2(chunk, 256)


def clashing_identifiers(docs: DataFrame, text: str, identifier: Callable[[Column], Column]) -> DataFrame:
    """Identifiers that stand for more than one distinct chunk."""
    chunks = docs.select(F.explode(content_chunks(fold_ascii(F.col(text)))).alias("chunk"))
    distinct = chunks.select(identifier(F.col("chunk")).alias("id"), digest(F.col("chunk")).alias("digest")).distinct()
    return distinct.groupBy("id").count().where("count > 1")


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = (),
                 identifier: Callable[[Column], Column] = short_identifier) -> DataFrame:
    """Group equal texts (A-Z read as a-z, null as empty) and choose the row that stays.

    Returns one row per input row: ``row`` (a struct of the ``carry`` columns, so their
    names never clash with the others), the key, ``keep_id`` (largest key of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.  Exactly one row
    of a group is kept, also when rows repeat a key or have none (a null key loses
    against any other).  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    if clashing_identifiers(docs, text, identifier).head(1):
        identifier = digest
    folded = docs.select(
        F.struct(*[docs[c] for c in carry] or [F.lit(None).alias("none")]).alias("row"),
        docs[key].alias("key"), fold_ascii(docs[text]).alias("folded"),
    )
    recipes = write_table(
        folded.select(
            "row", "key", F.monotonically_increasing_id().alias("row_no"),
            F.transform(content_chunks(F.col("folded")), identifier).alias("recipe"),
            digest(F.col("folded")).alias("text_sha256"),
        ),
        new_output_dir(spark, "chunk_recipes"),
    )
    # Partial aggregation leaves one row per group and task, whatever the size of a group.
    groups = write_table(
        recipes.groupBy("recipe").agg(
            F.max("key").alias("keep_id"),
            F.max_by("row_no", F.coalesce("key", F.lit(-(2**63)))).alias("keep_row"),
            F.count(F.lit(1)).alias("group_size"),
        ).where("group_size > 1"),
        new_output_dir(spark, "copy_groups"),
    )
    alone = F.col("group_size").isNull()
    return recipes.join(groups, "recipe", "left").select(
        "row", F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row_no") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies: of each group of equal texts the row with the largest key.

    Groups are formed and decided without the texts, which move once, to meet the decisions.  That
    join is the same at every size.  Of rows that agree in key and text, an arbitrary one stays.
    """
    # Keys are plain text here, null a blank, so that the join and the window share one shuffle.
    named = lambda column: F.coalesce(column.cast("string"), F.lit(" ")).alias("key")
    kept = group_copies(docs, key, text).where("kept").select(F.col("text_sha256").alias("digest"), named(F.col(key)))
    rows = docs.select(F.struct(*docs.columns).alias("row"), digest(fold_ascii(docs[text])).alias("digest"), named(docs[key]))
    stay = rows.join(kept.hint("merge"), ["digest", "key"], "left_semi")
    first = Window.partitionBy("digest", "key").orderBy("digest")
    return stay.withColumn("copy", F.row_number().over(first)).where("copy = 1").select("row.*")
