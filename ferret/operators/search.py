"""Scoring, candidate matching and ranking of topics against an index.

All topics are scored in one plan.  Matching postings are read with the query
terms pushed into the Parquet scan (the postings are sorted by term, so only row
groups that may hold a query term are read) and joined with the bounded table of
known query terms.  One shuffle groups the matches by (topic, document); each
group carries a map of at most the query's length, and the model is evaluated
over the query's full term list there, so terms a document lacks get the model's
weight at tf = 0 without any cross product.  The cut is a ranking window per
topic, which Spark limits per task before its shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferret.context import bounded_rows
from ferret.functions.text import Analyzer, length_column
from ferret.operators.index import DOC_KEY, Index

# Smallest positive double's natural log: the weight of a non-positive argument.
LOG_MIN_DOUBLE = -744.4400719213812
DEFAULT_DEPTH = 1000


@dataclass
class TermStats:
    """Column inputs of a per-term weight: the standard term and document statistics."""

    tf: Column
    df: Column
    ctf: Column
    qtf: Column
    dl: Column
    avg_dl: Column
    N: Column
    CL: Column
    sumsq: Column
    qnorm: Column

    @property
    def idf(self) -> Column:
        return F.log2(self.N / self.df)

    @property
    def p(self) -> Column:
        return self.ctf / self.CL


@dataclass
class Model:
    """A scoring model: a per-term weight and whether an absent term weighs zero."""

    name: str
    weight: Callable[[TermStats], Column]
    zero_when_absent: bool = True


def _finite(c: Column) -> Column:
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def tfidf() -> Model:
    return Model("tfidf", lambda s: (s.tf / s.dl) * F.log2(s.N / s.df))


def bm25(k1: float = 1.6, b: float = 0.5) -> Model:
    def w(s: TermStats) -> Column:
        idf = F.log2((s.N - s.df + 0.5) / (s.df + 0.5))
        return idf * s.tf * (k1 + 1) / (s.tf + k1 * (1 - b + b * s.dl / s.avg_dl))

    return Model("bm25", w)


def dirichlet(mu: float = 1000.0) -> Model:
    return Model("dirichlet", lambda s: F.ln((s.tf + mu * s.p) / (s.dl + mu)), zero_when_absent=False)


def jelinek_mercer(lam: float = 0.1) -> Model:
    return Model(
        "jelinek_mercer", lambda s: F.ln((1 - lam) * F.try_divide(s.tf, s.dl) + lam * s.p), zero_when_absent=False
    )


def beta_moments(s: TermStats, l: float = 0.1) -> tuple[Column, Column, Column, Column]:
    """(m, v, M, V) of a term's Beta posterior probability in a document."""
    u = s.dl * l / (1 - l)
    c = s.dl + u
    m = F.try_divide(s.tf + u * s.p, c)
    v = F.try_divide(m * (1 - m), c + 1)
    V = F.try_divide(v, m * m * (1 - m) * (1 - m))
    M = F.ln(F.try_divide(m, 1 - m)) + (2 * m - 1) * V / 2
    return m, v, M, V


def risk_logit(a: float = 0.0) -> Model:
    def w(s: TermStats) -> Column:
        _, _, M, V = beta_moments(s)
        return _finite(M - a * F.sqrt(V))

    return Model("risk_logit", w, zero_when_absent=False)


def risk_linear(a: float = 0.0) -> Model:
    def w(s: TermStats) -> Column:
        m, v, _, _ = beta_moments(s)
        x = m - a * F.sqrt(v)
        return F.when(x > 0, F.ln(x)).otherwise(F.lit(LOG_MIN_DOUBLE))

    return Model("risk_linear", w, zero_when_absent=False)


def vector_space() -> Model:
    return Model("vector_space", lambda s: s.tf / (s.qnorm * F.sqrt(s.sumsq.cast("double"))))


def custom(name: str, weight: Callable[[TermStats], Column], zero_when_absent: bool = True) -> Model:
    """A user-supplied model: ``weight`` maps :class:`TermStats` columns to a Column."""
    return Model(name, weight, zero_when_absent)


MODELS: dict[str, Callable[..., Model]] = {
    "tfidf": tfidf,
    "bm25": bm25,
    "dirichlet": dirichlet,
    "jelinek_mercer": jelinek_mercer,
    "risk_logit": risk_logit,
    "risk_linear": risk_linear,
    "vector_space": vector_space,
}


def model_named(name: str, **params) -> Model:
    if name not in MODELS:
        raise ValueError(f"unknown model {name!r}; known: {sorted(MODELS)}")
    return MODELS[name](**params)


# ---- queries ------------------------------------------------------------------
def analyze_topics(topics: DataFrame, analyzer: Analyzer, text: str = "title") -> DataFrame:
    """(query_id, term, qtf) of topic titles (or another text column), analysed like document bodies."""
    return (
        topics.select("query_id", F.explode(analyzer.terms(F.col(text))).alias("term"))
        .groupBy("query_id", "term")
        .agg(F.count(F.lit(1)).cast("int").alias("qtf"))
    )


def known_query_terms(index: Index, query_terms: DataFrame, fld: str = "body") -> tuple[DataFrame, list[str], int]:
    """Known query terms (with df and ctf), their distinct list, and the number of topics with one.

    Query terms are bounded by the topics' titles, so they are brought to the
    driver once: the term list is pushed into the postings scan as an ``IN``
    filter and the known terms become a small local table for broadcast joins.
    """
    spark = query_terms.sparkSession
    rows = bounded_rows(query_terms.select("query_id", "term", "qtf"))
    terms = sorted({r["term"] for r in rows})
    lex = index.field_lexicon(fld).where(F.col("term").isin(terms)) if terms else index.field_lexicon(fld).limit(0)
    lex_rows = {r["term"]: (r["df"], r["ctf"]) for r in lex.select("term", "df", "ctf").collect()}
    known_rows = [
        (r["query_id"], r["term"], r["qtf"], int(lex_rows[r["term"]][0]), int(lex_rows[r["term"]][1]))
        for r in rows
        if r["term"] in lex_rows
    ]
    weight = query_terms.schema["qtf"].dataType.simpleString()  # a count, or a real number in weighted queries
    known = spark.createDataFrame(known_rows, f"query_id string, term string, qtf {weight}, df long, ctf long")
    return known, sorted(lex_rows), len({r[0] for r in known_rows})


def matched_postings(index: Index, known: DataFrame, terms: list[str], fld: str = "body") -> DataFrame:
    """Postings of query terms joined with their queries: (query_id, doc, term, tf, qtf, n_tokens, sumsq)."""
    post = index.field_postings(fld)
    post = post.where(F.col("term").isin(terms)) if terms else post.limit(0)
    return post.join(F.broadcast(known.select("query_id", "term", "qtf")), "term")


def _stats_for(t: Column, tf: Column, dl: Column, sumsq: Column, qnorm: Column, coll: dict) -> TermStats:
    return TermStats(
        tf=tf.cast("double"),
        df=t["df"].cast("double"),
        ctf=t["ctf"].cast("double"),
        qtf=t["qtf"].cast("double"),
        dl=dl,
        avg_dl=F.lit(float(coll["avg_dl"])),
        N=F.lit(float(coll["N"])),
        CL=F.lit(float(coll["CL"])),
        sumsq=sumsq,
        qnorm=qnorm,
    )


def _term_weight(model: Model, stats: TermStats) -> Column:
    w = model.weight(stats)
    if model.zero_when_absent:
        w = F.when(stats.tf > 0, w).otherwise(F.lit(0.0))
    return w


def _candidates(index: Index, query_terms: DataFrame, lengths: str, fld: str = "body", set_lengths: DataFrame | None = None) -> DataFrame:
    """Every (topic, candidate) pair with the topic's terms, the document's counts of them and its length.

    Columns: query_id, path, record_no, n_tokens, sumsq, tfs, dl, qterms, qnorm.
    """
    known, terms, _ = known_query_terms(index, query_terms, fld)
    per_doc = matched_postings(index, known, terms, fld).groupBy("query_id", *DOC_KEY).agg(
        F.first("n_tokens").alias("n_tokens"),
        F.first("sumsq").alias("sumsq"),
        F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("tfs"),
    ).withColumn("dl", length_column(F.col("n_tokens"), lengths))
    if set_lengths is not None:
        changed = set_lengths.select(*DOC_KEY, F.col("length").cast("double").alias("_length"))
        per_doc = per_doc.join(changed, DOC_KEY, "left").withColumn("dl", F.coalesce("_length", "dl")).drop("_length")
    qarr = known.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("term", "qtf", "df", "ctf"))).alias("qterms"),
        F.sqrt(F.sum(F.col("qtf") * F.col("qtf"))).alias("qnorm"),
    )
    return per_doc.join(F.broadcast(qarr), "query_id")


def _contribution(model: Model, t: Column, coll: dict) -> Column:
    """What the query term ``t`` adds to a candidate's score."""
    tf = F.coalesce(F.element_at(F.col("tfs"), t["term"]), F.lit(0))
    st = _stats_for(t, tf, F.col("dl"), F.col("sumsq"), F.col("qnorm"), coll)
    return st.qtf * _term_weight(model, st)


def _score(model: Model, coll: dict) -> Column:
    return F.aggregate(F.transform(F.col("qterms"), lambda t: _contribution(model, t, coll)), F.lit(0.0), lambda acc, c: acc + c)


def score_candidates(
    index: Index,
    query_terms: DataFrame,
    model: Model,
    lengths: str = "exact",
    fld: str = "body",
    with_terms: bool = False,
    set_lengths: DataFrame | None = None,
) -> DataFrame:
    """Score every (topic, candidate) pair: (query_id, path, record_no, n_tokens, score[, contributions]).

    Candidates are documents holding at least one known query term in the field.  ``score``
    is null when a term's weight is not a finite number.  With ``with_terms``,
    ``contributions`` is the array of struct(term, contribution) over the known
    query terms.  ``set_lengths`` (path, record_no, length) replaces the lengths of
    the documents that it lists; the collection's statistics stay as saved.
    """
    coll = index.collection(fld, lengths)
    cols = ["query_id", *DOC_KEY, "n_tokens", _score(model, coll).alias("score")]
    if with_terms:
        named = lambda t: F.struct(t["term"].alias("term"), _contribution(model, t, coll).alias("contribution"))
        cols.append(F.transform(F.col("qterms"), named).alias("contributions"))
    return _candidates(index, query_terms, lengths, fld, set_lengths).select(*cols)


def top_k_columns(index: Index, query_terms: DataFrame, models: dict[str, Model], by: str, k: int | None,
                  lengths: str = "exact", rank: str = "rank") -> DataFrame:
    """The best ``k`` candidates per topic under the model named ``by``, with their score under every model, one column each.

    Candidates are ranked first, so only hits are scored by the other models.
    """
    coll = index.collection("body", lengths)
    hits = top_k(_candidates(index, query_terms, lengths).withColumn(by, _score(models[by], coll)), k, score=by, rank=rank)
    scores = [by if name == by else _score(model, coll).alias(name) for name, model in models.items()]
    return hits.select("query_id", *DOC_KEY, "n_tokens", *scores, rank)


def score_candidates_multi(
    index: Index,
    query_terms: DataFrame,
    models: list[tuple[float, Model]],
    lengths: str = "exact",
    key: str = "param",
) -> DataFrame:
    """Score candidates under several models at once: (key, query_id, path, record_no, score).

    The matched postings are read and grouped once; each group evaluates every
    model over the query's terms, so a parameter sweep costs one scoring pass.
    """
    coll = index.collection("body", lengths)
    arr = F.array(*[F.struct(F.lit(float(v)).alias(key), _score(m, coll).alias("score")) for v, m in models])
    return _candidates(index, query_terms, lengths).select("query_id", *DOC_KEY, "n_tokens", F.explode(arr).alias("s")).select(
        F.col(f"s.{key}").alias(key), "query_id", *DOC_KEY, "n_tokens", F.col("s.score").alias("score")
    )


# Depth up to which Spark cuts a ranking within each task before the shuffle, and the parts that deeper ones are cut in.
TASK_LIMITED_DEPTH = 1000
GROUP_PARTS = 64


def top_k(df: DataFrame, k: int | None, group="query_id", score: str = "score", rank: str = "rank") -> DataFrame:
    """Best ``k`` rows per group by score rounded to 9 places, ties to the lower (path, record_no).

    Rows with a null score are not ranked.  ``k = None`` ranks every row.
    """
    groups = [group] if isinstance(group, str) else list(group)
    order = [F.desc(F.round(score, 9)), *DOC_KEY]
    df = df.where(F.col(score).isNotNull())
    if k is not None and k > TASK_LIMITED_DEPTH:
        # A first cut within parts of a group, so that no task ranks all of its rows.
        part = Window.partitionBy(*groups, F.pmod(F.xxhash64(*DOC_KEY), F.lit(GROUP_PARTS))).orderBy(*order)
        df = df.withColumn(rank, F.row_number().over(part)).where(F.col(rank) <= k).drop(rank)
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked if k is None else ranked.where(F.col(rank) <= k)


def with_doc_names(hits: DataFrame, index: Index) -> DataFrame:
    """Attach doc_name to a cut result list; Spark chooses the join by the measured size of the hits."""
    return index.documents.select(*DOC_KEY, "doc_name").join(hits, DOC_KEY)


def search(
    index: Index,
    query_terms: DataFrame,
    model: Model,
    k: int | None = DEFAULT_DEPTH,
    lengths: str = "exact",
    allowed: DataFrame | None = None,
    fld: str = "body",
    set_lengths: DataFrame | None = None,
) -> DataFrame:
    """Top-k hits per topic: (query_id, rank, path, record_no, doc_name, score).

    ``allowed`` (path, record_no) restricts the hits before the cut without
    changing any statistic.  ``set_lengths`` is that of :func:`score_candidates`.
    """
    scored = score_candidates(index, query_terms, model, lengths, fld, set_lengths=set_lengths)
    if allowed is not None:
        scored = scored.join(allowed.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi")
    hits = top_k(scored, k).select("query_id", "rank", *DOC_KEY, "score")
    return with_doc_names(hits, index).select("query_id", F.col("rank").cast("int"), *DOC_KEY, "doc_name", "score")


def match_candidates(index: Index, query_terms: DataFrame) -> DataFrame:
    """(query_id, path, record_no, matched): documents holding any query term."""
    known, terms, _ = known_query_terms(index, query_terms)
    return (
        matched_postings(index, known, terms)
        .groupBy("query_id", *DOC_KEY)
        .agg(F.count(F.lit(1)).cast("int").alias("matched"))
    )


def hit_summary(index: Index, topics: DataFrame, query_terms: DataFrame, model: Model, lengths: str = "exact") -> DataFrame:
    """Per topic: candidates with a score before the cut, and the best score (-inf without hits)."""
    scored = score_candidates(index, query_terms, model, lengths).where(F.col("score").isNotNull())
    agg = scored.groupBy("query_id").agg(F.count(F.lit(1)).alias("total_hits"), F.max("score").alias("max_score"))
    return topics.select("query_id").join(agg, "query_id", "left").select(
        "query_id",
        F.coalesce("total_hits", F.lit(0)).cast("long").alias("total_hits"),
        F.coalesce("max_score", F.lit(-math.inf)).alias("max_score"),
    )


def per_term_contributions(
    index: Index, query_terms: DataFrame, model: Model, k: int = DEFAULT_DEPTH, lengths: str = "exact"
) -> DataFrame:
    """Each top hit's score split over its topic's analysed title terms.

    Unknown terms contribute 0; ``norm_score`` is the score over the summed qtf
    of all title terms, unknown ones included.
    """
    scored = score_candidates(index, query_terms, model, lengths, with_terms=True)
    hits = top_k(scored, k)
    qlen = query_terms.groupBy("query_id").agg(F.sum("qtf").alias("qlen"))
    per = hits.select("query_id", "rank", "score", F.map_from_entries("contributions").alias("cm"))
    per = per.join(F.broadcast(qlen), "query_id")
    terms = query_terms.select("query_id", "term")
    out = per.join(F.broadcast(terms), "query_id").select(
        "query_id",
        F.col("rank").cast("int"),
        "term",
        F.coalesce(F.element_at("cm", F.col("term")), F.lit(0.0)).alias("contribution"),
        (F.col("score") / F.col("qlen")).alias("norm_score"),
    )
    return out


def sort_hits_by_fields(
    index: Index,
    query_terms: DataFrame,
    model: Model,
    keys: list[tuple[str, bool]],
    k: int = DEFAULT_DEPTH,
    lengths: str = "exact",
    allowed: DataFrame | None = None,
) -> DataFrame:
    """Top k hits with score > 0 ordered by (field, reverse) keys, then (path, record_no).

    Keys are ``score``, ``doc_name``, ``title`` or ``n_tokens``.  Strings compare
    by code point and nulls sort last in either direction.
    """
    scored = score_candidates(index, query_terms, model, lengths).where(F.col("score") > 0)
    if allowed is not None:
        scored = scored.join(allowed.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi")
    need = {name for name, _ in keys} & {"doc_name", "title"}
    if need:
        docs = index.documents.select(*DOC_KEY, *sorted(need))
        scored = scored.join(docs, DOC_KEY)
    order = []
    for name, reverse in keys:
        c = F.round("score", 9) if name == "score" else F.col(name)
        order.append(c.desc_nulls_last() if reverse else c.asc_nulls_last())
    w = Window.partitionBy("query_id").orderBy(*order, *DOC_KEY)
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), *DOC_KEY, "score")
    )


def range_allowed(index: Index, lower: str | None, upper: str | None, lower_inclusive=True, upper_inclusive=True) -> DataFrame:
    """Documents with a posting whose term lies in the range (code-point order)."""
    cond = F.lit(True)
    if lower is not None:
        cond = cond & ((F.col("term") >= lower) if lower_inclusive else (F.col("term") > lower))
    if upper is not None:
        cond = cond & ((F.col("term") <= upper) if upper_inclusive else (F.col("term") < upper))
    return index.field_postings().where(cond).select(*DOC_KEY).distinct()


def lookup_terms(index: Index, terms: list[str] | None = None, start: str | None = None, n: int | None = None) -> DataFrame:
    """Postings of listed terms, or the ``n`` lexicon terms from ``start`` in order."""
    if terms is not None:
        return index.field_postings().where(F.col("term").isin(list(terms))).select(
            "term", *DOC_KEY, "tf", F.lit(None).cast("long").alias("df"), F.lit(None).cast("long").alias("ctf")
        )
    lex = index.field_lexicon().where(F.col("term") >= start).orderBy("term").limit(int(n))
    return lex.select(
        "term",
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("int").alias("record_no"),
        F.lit(None).cast("int").alias("tf"),
        F.col("df").cast("long"),
        F.col("ctf").cast("long"),
    )
