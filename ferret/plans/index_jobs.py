"""Collection parsing, text analysis and index jobs over the collection files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import new_output_dir, persist_table
from ferret.functions.html import html_meta, html_text, summary
from ferret.functions.porter import stem
from ferret.functions.text import Analyzer, chunks, length_column, term_offsets
from ferret.operators import maintenance as M
from ferret.operators import search as S
from ferret.operators.index import DOC_KEY, Index, build_index as build, parse_documents
from ferret.plans.common import corpus_index, load
from ferret.plans.search_jobs import bm25_top_k
from ferret.sources.judgments import read_qrels, read_run
from ferret.sources.trec import read_topics, read_trec_docs
from ferret.sources.warc import read_web_responses


# ---- sources ---------------------------------------------------------------------
def trec_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Document records of the collection files; records without a name are quarantined."""
    out_dir = out_dir or new_output_dir(spark, "read_trec_docs")
    parsed = read_trec_docs(load(spark, tables_dir, "corpus_files"))
    parsed.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return parsed.rows


def topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic: id, title and description."""
    return read_topics(load(spark, tables_dir, "topic_files"))


def qrels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One relevance flag per (topic, document); skipped lines are counted in a report."""
    out_dir = out_dir or new_output_dir(spark, "read_qrels")
    parsed = read_qrels(load(spark, tables_dir, "qrel_lines"))
    parsed.rejected.groupBy("reason").count().write.mode("overwrite").parquet(f"{out_dir}/skipped")
    return parsed.rows


def run_hits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed hits of the submitted run lines; malformed lines are quarantined."""
    out_dir = out_dir or new_output_dir(spark, "read_run")
    parsed = read_run(load(spark, tables_dir, "run_lines"))
    parsed.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return parsed.rows


# ---- text --------------------------------------------------------------------------
def documents_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, _ = parse_documents(load(spark, tables_dir, "corpus_files"))
    return docs


def tokenize_corpus(spark: SparkSession, tables_dir: str, stop_words=None) -> DataFrame:
    """Lower-cased letter tokens of every body with their positions (stop words removed)."""
    analyzer = Analyzer.of(stop_words, stem=False, max_tokens=None)
    docs = documents_with_text(spark, tables_dir)
    return docs.select(*DOC_KEY, F.posexplode(analyzer.tokens(F.col("body"))).alias("pos", "token")).select(
        *DOC_KEY, F.col("pos").cast("int"), "token"
    )


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter stem of every distinct corpus token."""
    tokens = tokenize_corpus(spark, tables_dir).select("token").distinct()
    return tokens.select("token", stem("token").alias("stem"))


def analyze_topics(spark: SparkSession, tables_dir: str, stop_words=None, stem: bool = True) -> DataFrame:
    """Query terms of the topic titles with their counts, analysed like document bodies."""
    return S.analyze_topics(topics(spark, tables_dir), Analyzer.of(stop_words, stem))


def chunk_documents(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    """Bodies split at white space into pieces of about ``size`` characters, named name_n."""
    docs = documents_with_text(spark, tables_dir)
    return docs.select(*DOC_KEY, "doc_name", F.posexplode(chunks("body", size)).alias("i", "text")).select(
        *DOC_KEY,
        (F.col("i") + 1).cast("int").alias("chunk_no"),
        F.concat(F.col("doc_name"), F.lit("_"), (F.col("i") + 1).cast("string")).alias("chunk_name"),
        "text",
    )


def positional_postings(spark: SparkSession, tables_dir: str, stop_words=None, stem: bool = True,
                        max_tokens: int | None = 10_000) -> DataFrame:
    """Sorted token positions and first-letter offsets of each term in each document."""
    analyzer = Analyzer.of(stop_words, stem, max_tokens)
    docs = documents_with_text(spark, tables_dir)
    occ = docs.select(*DOC_KEY, F.posexplode(term_offsets(analyzer, "body")).alias("pos", "o")).select(
        *DOC_KEY, F.col("o.term").alias("term"), F.col("pos").cast("int").alias("pos"), F.col("o.start").alias("start")
    )
    grouped = occ.groupBy("term", *DOC_KEY).agg(F.array_sort(F.collect_list(F.struct("pos", "start"))).alias("p"))
    return grouped.select(
        "term", *DOC_KEY, F.col("p.pos").alias("positions"), F.col("p.start").alias("starts")
    )


# ---- the index ---------------------------------------------------------------------
def _index(spark, tables_dir, stop_words=None, stem=True, max_tokens=10_000) -> Index:
    return corpus_index(spark, tables_dir, Analyzer.of(stop_words, stem, max_tokens))


def build_index(spark: SparkSession, tables_dir: str, stop_words=None, stem: bool = True,
                max_tokens: int | None = 10_000, location: str | None = None) -> DataFrame:
    """Build and persist the body index of the collection; returns its postings.

    Writes documents (name, title, term counts), postings sorted by term,
    lexicon, collection statistics and the quarantined records, then reopens
    the saved index.
    """
    location = location or new_output_dir(spark, "build_index")
    idx, _ = build(load(spark, tables_dir, "corpus_files"), location, Analyzer.of(stop_words, stem, max_tokens))
    return idx.field_postings().select("term", *DOC_KEY, "tf")


def build_lexicon(spark: SparkSession, tables_dir: str, stop_words=None, stem: bool = True) -> DataFrame:
    """Document and collection frequency of every indexed term."""
    return _index(spark, tables_dir, stop_words, stem).field_lexicon().select("term", "df", "ctf")


def document_lengths(spark: SparkSession, tables_dir: str, lengths: str = "exact", stop_words=None,
                     stem: bool = True) -> DataFrame:
    """Token count and scoring length of each document (exact or quantized)."""
    return _index(spark, tables_dir, stop_words, stem).document_lengths(lengths)


def collection_stats(spark: SparkSession, tables_dir: str, lengths: str = "exact", stop_words=None,
                     stem: bool = True) -> DataFrame:
    """Documents, total length and average length of the indexed collection."""
    idx = _index(spark, tables_dir, stop_words, stem)
    col = "cl_exact" if lengths == "exact" else "cl_quantized"
    return idx.stats.where(F.col("field") == "body").select(
        F.col("n_docs").cast("long"),
        F.col(col).alias("cl"),
        F.when(F.col("n_docs") > 0, F.col(col) / F.col("n_docs")).otherwise(F.lit(0.0)).alias("avg_dl"),
    )


def field_statistics(spark: SparkSession, tables_dir: str, lengths: str = "exact", stop_words=None, stem: bool = True) -> DataFrame:
    """Documents, documents with text, total and average length of the body and the title field."""
    total = F.col("cl_exact" if lengths == "exact" else "cl_quantized")
    found = None
    for field, terms in (("body", "terms"), ("title", "title_terms")):
        index = corpus_index(spark, tables_dir, Analyzer.of(stop_words, stem), fields=(field,))
        held = index.documents.agg(F.count_if(F.size(terms) > 0).alias("n_with_field"))
        row = index.stats.where(F.col("field") == field).join(held).select(
            "field", F.col("n_docs").cast("long"), "n_with_field", total.alias("total_length"), F.try_divide(total, "n_docs").alias("avg_length"))
        found = row if found is None else found.union(row)
    return found


def term_vectors(spark: SparkSession, tables_dir: str, fields=("body",), stop_words=None,
                 stem: bool = True) -> DataFrame:
    """Each document's term-frequency map (summed over the fields) and total words."""
    fields = tuple(fields)
    if fields == ("body",):
        docs = _index(spark, tables_dir, stop_words, stem).documents
        vec = docs.where(F.size("terms") > 0).select(
            *DOC_KEY, F.map_from_entries(F.transform("terms", lambda p: F.struct(p["term"], p["tf"]))).alias("vector")
        )
    else:
        idx = corpus_index(spark, tables_dir, Analyzer.of(stop_words, stem), fields=tuple(sorted(set(fields))))
        summed = idx.postings.where(F.col("field").isin(list(fields))).groupBy(*DOC_KEY, "term").agg(
            F.sum("tf").cast("int").alias("tf")
        )
        vec = summed.groupBy(*DOC_KEY).agg(F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("vector"))
    return vec.select(*DOC_KEY, "vector", F.aggregate(F.map_values("vector"), F.lit(0).cast("long"), lambda a, x: a + x).alias("total_words"))


def write_submission(spark: SparkSession, tables_dir: str, run_name: str = "ferret", run: DataFrame | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write a ranked run (default: BM25 top 1,000) in the fixed-width submission layout.

    Each line is ``query_id Q0 doc_name rank-1 score run_name`` with the name
    padded to at least 20 characters and the score at four decimals.
    """
    out_dir = out_dir or new_output_dir(spark, "write_submission")
    run = run if run is not None else bm25_top_k(spark, tables_dir)
    lines = run.select(
        "query_id",
        "rank",
        F.format_string("%s Q0 %-20s %d %.4f %s", "query_id", "doc_name", F.col("rank") - 1, "score", F.lit(run_name)).alias("line"),
    )
    lines = persist_table(lines, f"{out_dir}/lines")
    lines.orderBy(F.col("query_id"), "rank").select(F.col("line").alias("value")).write.mode("overwrite").text(
        f"{out_dir}/submission"
    )
    return lines


# ---- pages ---------------------------------------------------------------------------
def html_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response bodies of type text/html."""
    return read_web_responses(load(spark, tables_dir, "crawl_records")).where(F.col("content_type") == "text/html")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and plain-text body of every archived HTML page."""
    pages = html_pages(spark, tables_dir)
    return pages.select("record_id", html_text("body").alias("t")).select(
        "record_id", F.col("t.title").alias("title"), F.col("t.body").alias("body")
    )


def extract_page_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meta tags of each archived HTML page as a name to content map."""
    pages = html_pages(spark, tables_dir)
    return pages.select("record_id", html_meta("body").alias("meta")).where(F.col("meta").isNotNull())


def summarize_pages(spark: SparkSession, tables_dir: str, length: int = 200) -> DataFrame:
    """A short summary of each page: its leading text, or its title."""
    return extract_page_text(spark, tables_dir).select("record_id", summary(F.col("title"), F.col("body"), length).alias("summary"))


# ---- upkeep --------------------------------------------------------------------------
def delete_documents(spark: SparkSession, tables_dir: str, names: list[str] | DataFrame, terms: list[str],
                     out_dir: str | None = None) -> DataFrame:
    """Delete documents by name or contained term; writes the index without them.

    Returns one row per listed name or term with the number of documents it matched.
    """
    out_dir = out_dir or new_output_dir(spark, "delete_documents")
    idx = _index(spark, tables_dir)
    deleted, report = M.deletion_matches(idx, names, terms)
    M.without_documents(idx, deleted).save(f"{out_dir}/index")
    return report


def merge_indexes(spark: SparkSession, indexes: list[Index], out_dir: str | None = None) -> DataFrame:
    """Merge indexes of disjoint file batches; writes the merged index and returns its lexicon."""
    out_dir = out_dir or new_output_dir(spark, "merge_indexes")
    merged = M.merge_indexes(indexes).save(f"{out_dir}/index")
    return merged.field_lexicon().select("term", "df", "ctf")


def join_field_indexes(spark: SparkSession, indexes: list[Index]) -> DataFrame:
    """Postings of a multi-field index combined from indexes of different fields."""
    return M.join_field_indexes(indexes)


def update_index_incrementally(spark: SparkSession, index: Index, added_files: DataFrame, removed_names: list[str] | DataFrame,
                               out_dir: str | None = None) -> DataFrame:
    """Apply added, replaced and removed documents to a saved index, written to a new location."""
    out_dir = out_dir or new_output_dir(spark, "update_index_incrementally")
    updated, counts = M.update_index(index, added_files, removed_names)
    saved = updated.save(f"{out_dir}/index")
    counts.write.mode("overwrite").parquet(f"{out_dir}/deleted_counts")
    return saved.field_postings().select("term", *DOC_KEY, "tf")
