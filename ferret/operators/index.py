"""Inverted indexes as Parquet tables.

An index holds, for one or more fields of a document collection:

* ``documents``: one row per document: (path, record_no, doc_name, title,
  n_tokens, sumsq, terms) where ``terms`` is the document's term-frequency list
  (array of struct(term, tf)) of its body, and ``sumsq`` the sum of squared
  frequencies (the vector norm squared).
* ``postings``: (field, term, path, record_no, tf, n_tokens, sumsq), written
  range-partitioned and sorted by term so a term lookup reads only the row
  groups whose statistics can hold it.  Document lengths travel with each
  posting, so scoring needs no join with the document table.
* ``lexicon``: (field, term, df, ctf).
* ``stats``: one row per field: (field, n_docs, cl_exact, cl_quantized).

Term frequencies are counted inside each document's row (sort the terms, cut
the runs), so building postings shuffles nothing; only the lexicon aggregates
across documents, with partial aggregation before its shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import spread_rows, path_exists, persist_table, read_text_file, write_text_file
from ferret.functions.html import html_text
from ferret.functions.text import Analyzer, length_column, quantize_length
from ferret.sources.trec import read_trec_docs

DOC_KEY = ["path", "record_no"]


def term_counts(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: array<struct(term, tf)> of the terms array ``src``, counted in the row.

    The sorted array is materialised as a column first, so the run-cutting
    lambdas index into it in constant time.
    """
    tmp = f"_{dst}_sorted"
    out = df.withColumn(tmp, F.array_sort(F.col(src)))
    s = F.col(tmp)
    n = F.size(s)
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == 1) | (F.element_at(s, i) != F.element_at(s, i - 1)),
    )
    out = out.withColumn(f"_{dst}_starts", F.when(n > 0, starts).otherwise(F.array().cast("array<int>")))
    st = F.col(f"_{dst}_starts")
    ends = F.concat(F.slice(st, 2, 1 << 30), F.array(n + 1))
    counted = F.zip_with(
        st, ends, lambda a, b: F.struct(F.element_at(s, a).alias("term"), (b - a).cast("int").alias("tf"))
    )
    empty = F.array().cast("array<struct<term:string,tf:int>>")
    return out.withColumn(dst, F.when(n > 0, counted).otherwise(empty)).drop(tmp, f"_{dst}_starts")


def sum_squares(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, p: acc + p["tf"].cast("long") * p["tf"])


@dataclass
class Index:
    """An opened index: its tables and the analysis that built them."""

    documents: DataFrame
    postings: DataFrame
    lexicon: DataFrame
    stats: DataFrame
    analyzer: Analyzer
    fields: tuple[str, ...] = ("body",)
    location: str | None = None
    _stats_cache: dict = field(default_factory=dict, repr=False)

    # ---- views ----------------------------------------------------------
    def field_postings(self, fld: str = "body") -> DataFrame:
        return self.postings.where(F.col("field") == fld).drop("field")

    def field_lexicon(self, fld: str = "body") -> DataFrame:
        return self.lexicon.where(F.col("field") == fld).drop("field")

    def collection(self, fld: str = "body", lengths: str = "exact") -> dict:
        """Scalars N, CL and avg_dl of a field (one tiny read, cached)."""
        key = (fld, lengths)
        if key not in self._stats_cache:
            row = self.stats.where(F.col("field") == fld).first()
            if row is None:
                n, cl = 0, 0.0
            else:
                n = int(row["n_docs"])
                cl = float(row["cl_exact"] if lengths == "exact" else row["cl_quantized"])
            self._stats_cache[key] = {"N": n, "CL": cl, "avg_dl": (cl / n) if n else 0.0}
        return self._stats_cache[key]

    def document_lengths(self, lengths: str = "exact") -> DataFrame:
        return self.documents.select(
            *DOC_KEY, F.col("n_tokens").cast("long").alias("n_tokens"), length_column(F.col("n_tokens"), lengths).alias("dl")
        )

    # ---- persistence ----------------------------------------------------
    def save(self, location: str, documents_written: bool = False) -> "Index":
        """Write every table below ``location`` and return the index reopened from there."""
        spark = self.documents.sparkSession
        if not documents_written:
            self.documents.write.mode("overwrite").parquet(f"{location}/documents")
        (
            # Ranges over the whole key split the postings of a frequent term over several tasks.
            self.postings.repartitionByRange("field", "term", *DOC_KEY)
            .sortWithinPartitions("field", "term", *DOC_KEY)
            .write.mode("overwrite")
            .parquet(f"{location}/postings")
        )
        self.lexicon.write.mode("overwrite").parquet(f"{location}/lexicon")
        self.stats.coalesce(1).write.mode("overwrite").parquet(f"{location}/stats")
        meta = {
            "stop_words": list(self.analyzer.stop_words),
            "stem": self.analyzer.stem,
            "max_tokens": self.analyzer.max_tokens,
            "fields": list(self.fields),
        }
        write_text_file(spark, f"{location}/_index.json", json.dumps(meta))
        return open_index(spark, location)


def open_index(spark: SparkSession, location: str) -> Index:
    """Reopen an index written by :meth:`Index.save`."""
    text = read_text_file(spark, f"{location}/_index.json")
    if text is None:
        raise FileNotFoundError(f"no index at {location}")
    meta = json.loads(text)
    analyzer = Analyzer(tuple(meta["stop_words"]), bool(meta["stem"]), meta["max_tokens"])
    return Index(
        documents=spark.read.parquet(f"{location}/documents"),
        postings=spark.read.parquet(f"{location}/postings"),
        lexicon=spark.read.parquet(f"{location}/lexicon"),
        stats=spark.read.parquet(f"{location}/stats"),
        analyzer=analyzer,
        fields=tuple(meta["fields"]),
        location=location,
    )


def index_exists(spark: SparkSession, location: str) -> bool:
    return path_exists(spark, f"{location}/_index.json")


# ---- building ----------------------------------------------------------------
def parse_documents(corpus_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of the collection files with their page text: (path, record_no, doc_name, title, body)."""
    parsed = read_trec_docs(spread_rows(corpus_files))
    docs = parsed.rows.select(*DOC_KEY, "doc_name", html_text("markup").alias("t")).select(
        *DOC_KEY, "doc_name", F.col("t.title").alias("title"), F.col("t.body").alias("body")
    )
    return docs, parsed.rejected


def analyze_documents(docs: DataFrame, analyzer: Analyzer, fields=("body",)) -> DataFrame:
    """Documents with per-field term counts: adds ``terms`` (body) and ``<field>_terms``."""
    names = {fld: "terms" if fld == "body" else f"{fld}_terms" for fld in fields}
    # The analysed arrays are columns of their own, all made before any is counted: a Python
    # function's result may not appear inside the counting lambdas.
    out = docs.select("*", *[analyzer.terms(F.col(fld)).alias(f"_{name}_raw") for fld, name in names.items()])
    for name in names.values():
        out = term_counts(out, f"_{name}_raw", name).drop(f"_{name}_raw")
    if "body" not in fields:
        out = out.withColumn("terms", F.array().cast("array<struct<term:string,tf:int>>"))
    return out


def document_table(analyzed: DataFrame, fields=("body",)) -> DataFrame:
    """The ``documents`` table of analysed documents: adds n_tokens and sumsq of the body."""
    return analyzed.select(
        *DOC_KEY,
        "doc_name",
        "title",
        F.aggregate("terms", F.lit(0).cast("long"), lambda a, p: a + p["tf"]).alias("n_tokens"),
        sum_squares(F.col("terms")).alias("sumsq"),
        "terms",
        *[f"{f}_terms" for f in fields if f != "body"],
    )


def index_tables(documents: DataFrame, analyzer: Analyzer, fields=("body",)) -> Index:
    """Postings, lexicon and statistics of a ``documents`` table (lazily; ``save`` persists)."""
    postings = None
    stats = None
    for fld in fields:
        col = "terms" if fld == "body" else f"{fld}_terms"
        per_doc = documents.select(*DOC_KEY, F.col(col).alias("c")).select(
            *DOC_KEY,
            "c",
            F.aggregate("c", F.lit(0).cast("long"), lambda a, p: a + p["tf"]).alias("n_tokens"),
            sum_squares(F.col("c")).alias("sumsq"),
        )
        p = per_doc.select(
            F.lit(fld).alias("field"), *DOC_KEY, "n_tokens", "sumsq", F.explode("c").alias("p")
        ).select("field", F.col("p.term").alias("term"), *DOC_KEY, F.col("p.tf").alias("tf"), "n_tokens", "sumsq")
        s = per_doc.agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("double").alias("cl_exact"),
            F.coalesce(F.sum(length_column(F.col("n_tokens"), "quantized")), F.lit(0)).cast("double").alias("cl_quantized"),
        ).select(F.lit(fld).alias("field"), "*")
        postings = p if postings is None else postings.unionByName(p)
        stats = s if stats is None else stats.unionByName(s)
    lexicon = postings.groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("ctf")
    )
    return Index(documents, postings, lexicon, stats, analyzer, tuple(fields))


def build_index(
    corpus_files: DataFrame,
    location: str,
    analyzer: Analyzer | None = None,
    fields=("body",),
) -> tuple[Index, DataFrame]:
    """Parse, analyse and invert a collection; persist it at ``location``.

    Returns the reopened index and the records set aside for lacking a name.
    The analysed documents are written once; postings, lexicon and statistics
    are then derived from that table, so parsing and stemming run only once.
    """
    analyzer = analyzer or Analyzer()
    spark = corpus_files.sparkSession
    docs, rejected = parse_documents(corpus_files)
    rejected.write.mode("overwrite").parquet(f"{location}/rejected")
    documents = persist_table(
        document_table(analyze_documents(docs, analyzer, fields), fields), f"{location}/documents"
    )
    saved = index_tables(documents, analyzer, fields).save(location, documents_written=True)
    return saved, spark.read.parquet(f"{location}/rejected")


__all__ = [
    "Index",
    "build_index",
    "open_index",
    "index_exists",
    "parse_documents",
    "analyze_documents",
    "index_tables",
    "document_table",
    "term_counts",
    "quantize_length",
]
