"""Index upkeep: deleting, merging, joining fields and incremental updates.

The documents table holds each document's term counts, so every maintained
index is rebuilt from its kept documents with the same column functions as a
fresh build: postings, lexicon and statistics then equal a rebuild exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import jtrim
from ferret.operators.index import DOC_KEY, Index, analyze_documents, document_table, index_tables, parse_documents


def name_table(spark: SparkSession, names: list[str] | DataFrame) -> DataFrame:
    """Distinct document names (``doc_name``), trimmed and upper-cased, from a list or a table's column ``doc_name``."""
    table = names if isinstance(names, DataFrame) else spark.createDataFrame([(n,) for n in names], "doc_name string")
    return table.select(F.upper(jtrim("doc_name")).alias("doc_name")).where("doc_name is not null").distinct()


def deletion_matches(index: Index, names: list[str] | DataFrame, terms: list[str]) -> tuple[DataFrame, DataFrame]:
    """Documents to delete, and per listed name or term the number of documents it matched.

    ``names`` may be a table with a column ``doc_name``; it is joined and never collected.
    """
    spark = index.documents.sparkSession
    names, terms = name_table(spark, names), sorted(set(terms))
    by_name = index.documents.join(names, "doc_name").select(*DOC_KEY, F.lit("name").alias("kind"), F.col("doc_name").alias("value"))
    by_term = index.field_postings().where(F.col("term").isin(terms)).select(*DOC_KEY, F.lit("term").alias("kind"), F.col("term").alias("value"))
    hits = by_name.unionByName(by_term)
    listed = names.select(F.lit("name").alias("kind"), F.col("doc_name").alias("value")).unionByName(
        spark.createDataFrame([("term", t) for t in terms], "kind string, value string"))
    counts = hits.groupBy("kind", "value").agg(F.count_distinct(*DOC_KEY).alias("deleted"))
    report = listed.join(counts, ["kind", "value"], "left").select(
        "kind", "value", F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted")
    )
    return hits.select(*DOC_KEY).distinct(), report


def without_documents(index: Index, deleted: DataFrame) -> Index:
    """The index over its documents minus ``deleted`` (lazy; ``save`` persists it)."""
    kept = index.documents.join(deleted, DOC_KEY, "left_anti")
    return index_tables(kept, index.analyzer, index.fields)


def merge_indexes(indexes: list[Index]) -> Index:
    """Union of indexes of disjoint document sets; clashing (path, record_no) raise an error."""
    if not indexes:
        raise ValueError("nothing to merge")
    docs = indexes[0].documents
    for other in indexes[1:]:
        docs = docs.unionByName(other.documents, allowMissingColumns=True)
    clashes = docs.groupBy(*DOC_KEY).count().where(F.col("count") > 1).limit(1).count()
    if clashes:
        raise ValueError("indexes share document identities (path, record_no); merge needs disjoint inputs")
    return index_tables(docs, indexes[0].analyzer, indexes[0].fields)


def join_field_indexes(indexes: list[Index]) -> DataFrame:
    """(field, term, path, record_no, tf): each field's postings from the first index holding it.

    All inputs must hold the same documents.
    """
    base = indexes[0].documents.select(*DOC_KEY)
    for other in indexes[1:]:
        o = other.documents.select(*DOC_KEY)
        if base.join(o, DOC_KEY, "left_anti").limit(1).count() or o.join(base, DOC_KEY, "left_anti").limit(1).count():
            raise ValueError("indexes hold different documents")
    seen: list[str] = []
    out = None
    for idx in indexes:
        for fld in idx.fields:
            if fld in seen:
                continue
            seen.append(fld)
            p = idx.field_postings(fld).select(F.lit(fld).alias("field"), "term", *DOC_KEY, "tf")
            out = p if out is None else out.unionByName(p)
    return out


def update_index(index: Index, added_files: DataFrame, removed_names: list[str] | DataFrame) -> tuple[Index, DataFrame]:
    """The index after adding files and removing names, and per-cause deletion counts.

    An added document whose name already exists replaces every earlier document of that name,
    and an added file whose path is already indexed replaces that file's documents.  Removed
    names (a list, or a table with a column ``doc_name``) delete all their documents.
    """
    spark = index.documents.sparkSession
    docs, _ = parse_documents(added_files)
    new_docs = document_table(analyze_documents(docs, index.analyzer, index.fields), index.fields)
    new_docs = new_docs.persist()
    removed = name_table(spark, removed_names)
    old = index.documents
    same_name = old.join(new_docs.select("doc_name").distinct(), "doc_name", "left_semi").select(*DOC_KEY)
    same_path = old.join(added_files.select("path").distinct(), "path", "left_semi").select(*DOC_KEY)
    replaced = same_name.unionByName(same_path).distinct()
    dropped = old.join(removed, "doc_name", "left_semi").select(*DOC_KEY)
    kept_old = old.join(replaced.unionByName(dropped).distinct(), DOC_KEY, "left_anti")
    kept_new = new_docs.join(removed, "doc_name", "left_anti")
    merged = kept_old.unionByName(kept_new.select(*old.columns))
    counts = spark.createDataFrame(
        [("replaced", replaced.count()), ("removed", dropped.count())], "cause string, deleted long"
    )
    return index_tables(merged, index.analyzer, index.fields), counts
