"""Search jobs: rank every topic against the indexed collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import local_copy, new_output_dir, persist_table
from ferret.functions.text import Analyzer
from ferret.operators import search as S
from ferret.operators.document_store import document_store, with_fields
from ferret.operators.feedback import expanded_query, feedback_terms
from ferret.operators.index import DOC_KEY
from ferret.plans.common import corpus_index, load, table_identity
from ferret.sources.trec import read_topics


def topics_and_terms(spark: SparkSession, tables_dir: str, analyzer: Analyzer) -> tuple[DataFrame, DataFrame]:
    """Topics and their analysed query terms, both held as small local tables.

    Topic sets are small and fixed in size, so parsing them once and keeping the
    rows spares every later stage from re-running the analysis.
    """
    topics = local_copy(read_topics(load(spark, tables_dir, "topic_files")))
    return topics, local_copy(S.analyze_topics(topics, analyzer))


def _ranked(spark, tables_dir, model, k=S.DEFAULT_DEPTH, lengths="exact", stop_words=None, stem=True):
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    _, terms = topics_and_terms(spark, tables_dir, analyzer)
    return S.search(index, terms, model, k, lengths)


def bm25_top_k(spark: SparkSession, tables_dir: str, k: int = S.DEFAULT_DEPTH, k1: float = 1.6, b: float = 0.5,
               lengths: str = "exact", stop_words=None, stem: bool = True) -> DataFrame:
    """Best k documents per topic under BM25 (k1 = 1.6, b = 0.5)."""
    return _ranked(spark, tables_dir, S.bm25(k1, b), k, lengths, stop_words, stem)


def tfidf_top_k(spark: SparkSession, tables_dir: str, k: int = S.DEFAULT_DEPTH, lengths: str = "exact",
                stop_words=None, stem: bool = True) -> DataFrame:
    """Best k documents per topic under TF-IDF: (tf/dl)·log2(N/df)."""
    return _ranked(spark, tables_dir, S.tfidf(), k, lengths, stop_words, stem)


def dirichlet_top_k(spark: SparkSession, tables_dir: str, k: int = S.DEFAULT_DEPTH, mu: float = 1000.0,
                    lengths: str = "exact", stop_words=None, stem: bool = True) -> DataFrame:
    """Best k documents per topic under the Dirichlet-smoothed language model."""
    return _ranked(spark, tables_dir, S.dirichlet(mu), k, lengths, stop_words, stem)


def search_with_feedback(spark: SparkSession, tables_dir: str, fb_docs: int = 10, fb_terms: int = 10, mix: float = 0.5,
                         k: int = S.DEFAULT_DEPTH, mu: float = 1000.0, lengths: str = "exact", stop_words=None, stem: bool = True) -> DataFrame:
    """Search again with telling words of each topic's first hits, to find documents that word the topic differently.

    The ``fb_terms`` best words of the ``fb_docs`` best hits take the share ``mix`` of the new query; 0 leaves the ranking as it is.
    """
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    _, terms = topics_and_terms(spark, tables_dir, analyzer)
    first = persist_table(S.search(index, terms, S.dirichlet(mu), fb_docs, lengths), new_output_dir(spark, "first_hits"))
    query = expanded_query(index, terms, feedback_terms(index, first, fb_terms, lengths), mix)
    answered = query.join(first.select("query_id").distinct(), "query_id", "left_semi")
    return S.search(index, local_copy(answered), S.dirichlet(mu), k, lengths)


def jelinek_mercer_top_k(spark: SparkSession, tables_dir: str, k: int = S.DEFAULT_DEPTH, lam: float = 0.1,
                         lengths: str = "exact", stop_words=None, stem: bool = True) -> DataFrame:
    """Best k documents per topic under the Jelinek-Mercer smoothed language model."""
    return _ranked(spark, tables_dir, S.jelinek_mercer(lam), k, lengths, stop_words, stem)


def risk_logit_top_k(spark: SparkSession, tables_dir: str, k: int = S.DEFAULT_DEPTH, a: float = 0.0,
                     lengths: str = "exact", stop_words=None, stem: bool = True) -> DataFrame:
    """Best k documents per topic under the Beta-posterior risk model M - a·sqrt(V)."""
    return _ranked(spark, tables_dir, S.risk_logit(a), k, lengths, stop_words, stem)


def risk_linear_top_k(spark: SparkSession, tables_dir: str, k: int = S.DEFAULT_DEPTH, a: float = 0.0,
                      lengths: str = "exact", stop_words=None, stem: bool = True) -> DataFrame:
    """Best k documents per topic under the linear risk variant ln(m - a·sqrt(v))."""
    return _ranked(spark, tables_dir, S.risk_linear(a), k, lengths, stop_words, stem)


def vector_space_top_k(spark: SparkSession, tables_dir: str, k: int = S.DEFAULT_DEPTH, lengths: str = "exact",
                       stop_words=None, stem: bool = True) -> DataFrame:
    """Best k documents per topic by cosine of raw term-frequency vectors."""
    return _ranked(spark, tables_dir, S.vector_space(), k, lengths, stop_words, stem)


def score_custom_model(spark: SparkSession, tables_dir: str, weight=None, zero_when_absent: bool = True,
                       k: int = S.DEFAULT_DEPTH, lengths: str = "exact", stop_words=None, stem: bool = True) -> DataFrame:
    """Rank topics with a caller's per-term weight of :class:`TermStats`.

    The default weight is a log-scaled TF-IDF, ``(1 + ln tf)·ln(1 + N/df)``, which
    shows the shape a weight function takes.
    """
    if weight is None:
        def weight(s: S.TermStats):
            return (1 + F.ln(s.tf)) * F.ln(1 + s.N / s.df)
    return _ranked(spark, tables_dir, S.custom("custom", weight, zero_when_absent), k, lengths, stop_words, stem)


def mean_variance_scores(spark: SparkSession, tables_dir: str, k: int = 2000, a: float = 0.0,
                         order_by: str = "score", lengths: str = "exact", stop_words=None,
                         stem: bool = True) -> DataFrame:
    """Best 2,000 documents per topic with risk score, summed posterior mean and variance."""
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    _, terms = topics_and_terms(spark, tables_dir, analyzer)
    return mean_variance_hits(index, terms, k, a, order_by, lengths)


def mean_variance_hits(index, terms, k=2000, a=0.0, order_by="score", lengths="exact") -> DataFrame:
    def weight(s):
        _, _, M, V = S.beta_moments(s)
        return F.struct(S._finite(M - a * F.sqrt(V)).alias("w"), S._finite(M).alias("M"), S._finite(V).alias("V"))

    # Score, mean and variance are three sums over the same matched terms, built in one pass.
    names = ("score", "mean", "variance")
    models = [(n, S.Model(names[n], lambda s, pick=pick: weight(s)[pick], zero_when_absent=False)) for n, pick in enumerate(("w", "M", "V"))]
    sums = S.score_candidates_multi(index, terms, models, lengths, key="part")
    scored = sums.groupBy("query_id", *DOC_KEY).agg(*[F.max(F.when(F.col("part") == n, F.col("score"))).alias(name) for n, name in enumerate(names)])
    if order_by == "score":
        key = F.col("score")
    elif order_by == "mean_risk":
        key = F.col("mean") - a * F.sqrt("variance")
    else:
        raise ValueError("order_by must be 'score' or 'mean_risk'")
    scored = scored.withColumn("_key", key)
    hits = S.top_k(scored, k, score="_key")
    return hits.select("query_id", F.col("rank").cast("int"), *DOC_KEY, "score", "mean", "variance")


def per_term_contributions(spark: SparkSession, tables_dir: str, model: str = "tfidf", k: int = S.DEFAULT_DEPTH,
                           lengths: str = "exact", stop_words=None, stem: bool = True, **model_params) -> DataFrame:
    """Each top hit's score broken into its query terms' contributions."""
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    _, terms = topics_and_terms(spark, tables_dir, analyzer)
    return S.per_term_contributions(index, terms, S.model_named(model, **model_params), k, lengths)


def hit_summary(spark: SparkSession, tables_dir: str, model: str = "tfidf", lengths: str = "exact",
                stop_words=None, stem: bool = True, **model_params) -> DataFrame:
    """Per topic, the number of scored candidates and the best score."""
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    topics, terms = topics_and_terms(spark, tables_dir, analyzer)
    return S.hit_summary(index, topics, terms, S.model_named(model, **model_params), lengths)


def sort_hits_by_fields(spark: SparkSession, tables_dir: str, keys=(("doc_name", False),), model: str = "tfidf",
                        k: int = S.DEFAULT_DEPTH, lengths: str = "exact", stop_words=None, stem: bool = True,
                        **model_params) -> DataFrame:
    """Top k hits per topic ordered by document fields (default: document name)."""
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    _, terms = topics_and_terms(spark, tables_dir, analyzer)
    return S.sort_hits_by_fields(index, terms, S.model_named(model, **model_params), list(keys), k, lengths)


def match_candidates(spark: SparkSession, tables_dir: str, stop_words=None, stem: bool = True) -> DataFrame:
    """For every topic, the documents holding at least one query term."""
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    _, terms = topics_and_terms(spark, tables_dir, analyzer)
    return S.match_candidates(index, terms)


def range_filter(spark: SparkSession, tables_dir: str, lower: str | None = "a", upper: str | None = "m",
                 lower_inclusive: bool = True, upper_inclusive: bool = False, k: int = S.DEFAULT_DEPTH,
                 lengths: str = "exact", stop_words=None, stem: bool = True) -> DataFrame:
    """BM25 search restricted to documents holding a term in [lower, upper)."""
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    _, terms = topics_and_terms(spark, tables_dir, analyzer)
    allowed = S.range_allowed(index, lower, upper, lower_inclusive, upper_inclusive)
    hits = S.search(index, terms, S.bm25(), k, lengths, allowed=allowed)
    return hits.select("query_id", "rank", *DOC_KEY, "score")


def list_search_results(spark: SparkSession, tables_dir: str, fields=("doc_name", "title", "summary"), model: str = "tfidf",
                        k: int = S.DEFAULT_DEPTH, lengths: str = "exact", stop_words=None, stem: bool = True,
                        out_dir: str | None = None, **model_params) -> DataFrame:
    """Each topic's hits with the stored fields that a reader needs (doc_name, title, summary, body).

    The hits are written first, so the stored text is looked up for them alone and choosing other
    fields changes neither hits nor order.
    """
    out_dir = out_dir or new_output_dir(spark, "list_search_results")
    hits = _ranked(spark, tables_dir, S.model_named(model, **model_params), k, lengths, stop_words, stem)
    hits = persist_table(hits.drop("doc_name"), f"{out_dir}/hits")
    store = document_store(spark, load(spark, tables_dir, "corpus_files"), table_identity(spark, tables_dir, "corpus_files"))
    return with_fields(hits, store, tuple(fields)).select("query_id", "rank", *DOC_KEY, "score", *fields)


def search_with_set_lengths(spark: SparkSession, tables_dir: str, set_lengths: DataFrame, k: int = S.DEFAULT_DEPTH,
                            k1: float = 1.6, b: float = 0.5, lengths: str = "exact", stop_words=None,
                            stem: bool = True) -> DataFrame:
    """BM25 search in which chosen documents have a length set by the caller.

    ``set_lengths`` (path, record_no, length) is laid over the saved index while it is read: a smaller
    length favours a document, a greater one holds it back.  The index itself and its averages stay as they are.
    """
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    _, terms = topics_and_terms(spark, tables_dir, analyzer)
    return S.search(index, terms, S.bm25(k1, b), k, lengths, set_lengths=set_lengths)


def lookup_terms(spark: SparkSession, tables_dir: str, terms=None, start: str | None = None, n: int | None = None,
                 stop_words=None, stem: bool = True) -> DataFrame:
    """Postings of given terms, or an ordered lexicon scan from a start term.

    Without parameters it fetches the postings of the topics' query terms.
    """
    analyzer = Analyzer.of(stop_words, stem)
    index = corpus_index(spark, tables_dir, analyzer)
    if terms is None and start is None:
        _, qt = topics_and_terms(spark, tables_dir, analyzer)
        terms = sorted({r[0] for r in qt.select("term").distinct().collect()})
    return S.lookup_terms(index, terms, start, n)


def write_run_file(hits: DataFrame, out_dir: str, tag: str) -> str:
    """Write a run as ``query_id Q0 doc_name rank score tag`` lines (rank from 0)."""
    lines = hits.orderBy("query_id", "rank").select(
        F.concat_ws(
            "\t", "query_id", F.lit("Q0"), "doc_name", (F.col("rank") - 1).cast("string"),
            F.col("score").cast("string"), F.lit(tag)
        ).alias("value")
    )
    path = f"{out_dir}/run-{tag}"
    lines.write.mode("overwrite").text(path)
    return path


def output_dir(spark: SparkSession, job: str) -> str:
    return new_output_dir(spark, job)
