"""Evaluation of ranked runs against relevance judgments.

Each (run, topic) is reduced once to its hit count and the sorted ranks of its
relevant hits (at most the run's depth); every metric is then a column function
of that row, the topic's number of relevant documents R, and the cut-offs.
So a whole evaluation is one join with the judgments and one aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferret.context import bounded_rows
from ferret.functions.statistics import two_sided_t

PRECISION_CUTOFFS = list(range(1, 21)) + [1000]
NDCG_CUTOFFS = [1, 5, 10, 15, 20, 35, 50, 70, 100, 200, 250, 400, 500, 600, 700, 1000]
KCALL_KS = list(range(1, 11))
# Cut-offs reported for submitted runs.
SUBMITTED_PRECISION = [5, 10, 20]
SUBMITTED_NDCG = [10]


def normalize_submitted(run: DataFrame) -> DataFrame:
    """Order a submitted run per (tag, topic) and renumber it 1, 2, ...

    Hits are ordered by the given rank, then score descending, then document
    name; a repeated document keeps its first position and the score given there.
    """
    key = ["tag", "query_id"]
    w = Window.partitionBy(*key).orderBy("rank", F.desc("score"), "doc_name")
    ordered = run.withColumn("_pos", F.row_number().over(w))
    first = ordered.groupBy(*key, "doc_name").agg(F.min("_pos").alias("_pos"), F.min_by("score", "_pos").alias("score"))
    w2 = Window.partitionBy(*key).orderBy("_pos")
    return first.withColumn("rank", F.row_number().over(w2).cast("int")).select(*key, "rank", "doc_name", "score")


def judge(hits: DataFrame, qrels: DataFrame) -> DataFrame:
    """Add ``relevant``: true when (query_id, doc_name) is judged relevant."""
    rel = qrels.where(F.col("relevant")).select("query_id", "doc_name", F.lit(True).alias("_rel"))
    return hits.join(rel, ["query_id", "doc_name"], "left").withColumn(
        "relevant", F.coalesce(F.col("_rel"), F.lit(False))
    ).drop("_rel")


def relevant_counts(qrels: DataFrame) -> DataFrame:
    """R per topic: (query_id, r)."""
    return qrels.groupBy("query_id").agg(F.count_if(F.col("relevant")).cast("long").alias("r"))


def validate_judgments(topics: DataFrame, qrels: DataFrame) -> DataFrame:
    """Topics without a relevant judgment, and relevant judgments of unknown topics."""
    relevant = qrels.where(F.col("relevant"))
    no_rel = topics.select("query_id").join(relevant.select("query_id").distinct(), "query_id", "left_anti").select(
        F.lit("no_relevant").alias("kind"), "query_id", F.lit(None).cast("string").alias("doc_name")
    )
    unknown = relevant.join(topics.select("query_id"), "query_id", "left_anti").select(
        F.lit("unknown_topic").alias("kind"), "query_id", "doc_name"
    )
    return no_rel.unionByName(unknown)


def summarize_hits(judged: DataFrame, group: list[str]) -> DataFrame:
    """Per group: n_hits and rel_ranks, the sorted ranks of the relevant hits."""
    return judged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.sort_array(F.collect_list(F.when(F.col("relevant"), F.col("rank")))).alias("rel_ranks"),
    )


def evaluation_grid(summary: DataFrame, topics: DataFrame, r: DataFrame, run_keys: list[str], runs: DataFrame | None = None) -> DataFrame:
    """Every (run, topic) pair with its summary (0 hits where the run lacks the topic) and R.

    ``runs`` lists the runs by their keys; without it, runs that found nothing at all are unknown and left out.

    The topic set is bounded by design (a topic file), so its ids are brought to
    the driver once, with a size check, and every run row is expanded over them;
    the summaries join onto that grid.
    """
    base = topics.select("query_id").distinct()
    if run_keys:
        ids = sorted(r[0] for r in bounded_rows(base))
        runs = (summary if runs is None else runs).select(*run_keys).distinct()
        base = runs.withColumn("query_id", F.explode(F.array(*[F.lit(q) for q in ids]).cast("array<string>")))
    g = base.join(summary, [*run_keys, "query_id"], "left").join(F.broadcast(r), "query_id", "left")
    return g.select(
        *run_keys,
        "query_id",
        F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
        F.coalesce("rel_ranks", F.array().cast("array<int>")).alias("rel_ranks"),
        F.coalesce("r", F.lit(0)).cast("long").alias("r"),
    )


def _count_le(k) -> Column:
    return F.size(F.filter(F.col("rel_ranks"), lambda x: x <= k))


def precision_at(k: int) -> Column:
    return _count_le(F.lit(k)) / F.lit(float(k))


def recall_value() -> Column:
    return F.when(F.col("r") > 0, F.size("rel_ranks") / F.col("r")).otherwise(F.lit(0.0))


def rr_value(standard: bool = False) -> Column:
    first = F.try_element_at(F.col("rel_ranks"), F.lit(1))
    ok = first.isNotNull() if standard else (first.isNotNull() & (first <= 5))
    return F.when(ok, 1.0 / first).otherwise(F.lit(0.0))


def k_call_value(k: int, standard: bool = False) -> Column:
    enough = _count_le(F.lit(10)) >= k
    if not standard:
        enough = enough & (F.col("n_hits") >= 10)
    return F.when(enough, F.lit(1)).otherwise(F.lit(0))


def _ideal(k: int) -> float:
    return sum(1.0 / math.log(1 + i) for i in range(1, k + 1))


def ndcg_at(k: int, standard: bool = False) -> Column:
    gain = F.aggregate(
        F.filter(F.col("rel_ranks"), lambda x: x <= k), F.lit(0.0), lambda acc, x: acc + 1.0 / F.ln(1 + x)
    )
    if not standard:
        return F.when(F.col("n_hits") >= k, gain / F.lit(_ideal(k))).otherwise(F.lit(0.0))
    ideals = F.array(*[F.lit(_ideal(i)) for i in range(0, k + 1)])
    div = F.try_element_at(ideals, F.least(F.col("r"), F.lit(k)).cast("int") + 1)
    return F.when(F.col("r") > 0, gain / div).otherwise(F.lit(0.0))


def ap_value() -> Column:
    terms = F.transform(F.col("rel_ranks"), lambda x, i: (i + 1) / x)
    total = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.col("r") > 0, total / F.col("r")).otherwise(F.lit(0.0))


def _entry(metric: str, k: int, value: Column) -> Column:
    return F.struct(F.lit(metric).alias("metric"), F.lit(k).alias("k"), value.cast("double").alias("value"))


def metric_rows(
    grid: DataFrame,
    keys: list[str],
    precision=PRECISION_CUTOFFS,
    ndcg=NDCG_CUTOFFS,
    kcall=KCALL_KS,
    recall: bool = True,
    rr: bool = True,
    ap: bool = True,
    standard: bool = False,
) -> DataFrame:
    """Long-form metrics (keys..., metric, k, value) of an evaluation grid."""
    entries = [_entry("precision", k, precision_at(k)) for k in precision]
    if recall:
        entries.append(_entry("recall", 0, recall_value()))
    if rr:
        entries.append(_entry("rr", 0, rr_value(standard)))
    entries += [_entry("k_call", k, k_call_value(k, standard)) for k in kcall]
    entries += [_entry("ndcg", k, ndcg_at(k, standard)) for k in ndcg]
    if ap:
        entries.append(_entry("ap", 0, ap_value()))
    return grid.select(*keys, F.explode(F.array(*entries)).alias("m")).select(
        *keys, F.col("m.metric").alias("metric"), F.col("m.k").cast("int").alias("k"), F.col("m.value").alias("value")
    )


def with_means(rows: DataFrame, run_keys: list[str]) -> DataFrame:
    """Add rows with query_id 'all': the mean of each (run, metric, k)."""
    means = rows.groupBy(*run_keys, "metric", "k").agg(F.avg("value").alias("value")).select(
        *run_keys, F.lit("all").alias("query_id"), "metric", "k", "value"
    )
    return rows.unionByName(means)


def paired_comparison(values: DataFrame, tags: DataFrame) -> DataFrame:
    """Compare every pair of runs topic by topic: wins, mean difference and a paired t-test.

    ``values`` (tag, query_id, value) hold one value per run and topic.  Returned are tag_a < tag_b,
    n_topics, mean_diff, wins_a, wins_b, ties, t and p_value (two-sided, not corrected for several
    pairs).  Differences below 1e-9 count as none.  t and p_value are null with fewer than
    two topics or differences that are all alike.
    """
    a, b = (values.select("query_id", F.col("tag").alias(f"tag_{x}"), F.col("value").alias(x)) for x in "ab")
    d = F.col("a") - F.col("b")
    found = (
        a.join(b, "query_id").where(F.col("tag_a") < F.col("tag_b"))
        .select("tag_a", "tag_b", F.when(F.abs(d) < 1e-9, F.lit(0.0)).otherwise(d).alias("d"))
        .groupBy("tag_a", "tag_b").agg(
            F.count("d").alias("n_topics"), F.avg("d").alias("mean_diff"), F.stddev_samp("d").alias("s"),
            F.count_if(F.col("d") > 0).alias("wins_a"), F.count_if(F.col("d") < 0).alias("wins_b"), F.count_if(F.col("d") == 0).alias("ties"))
    )
    pairs = tags.select(F.col("tag").alias("tag_a")).join(tags.select(F.col("tag").alias("tag_b")), F.col("tag_a") < F.col("tag_b"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    t = F.when((F.col("n_topics") > 1) & (F.col("s") >= 1e-12), F.col("mean_diff") / (F.col("s") / F.sqrt("n_topics")))
    rows = pairs.join(found, ["tag_a", "tag_b"], "left").select(
        "tag_a", "tag_b", count("n_topics"), "mean_diff", count("wins_a"), count("wins_b"), count("ties"), t.alias("t"))
    return rows.withColumn("p_value", F.when(F.col("t").isNotNull(), two_sided_t(F.col("t"), F.col("n_topics") - 1)))
