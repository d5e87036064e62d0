"""Evaluation jobs: judge submitted runs and report the standard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import local_copy, new_output_dir, persist_table
from ferret.operators import evaluate as E
from ferret.operators import fusion
from ferret.plans.common import load
from ferret.sources.judgments import read_qrels, read_run
from ferret.sources.trec import read_topics, read_trec_docs

RUN_KEYS = ["tag"]


def _inputs(spark: SparkSession, tables_dir: str):
    topics = local_copy(read_topics(load(spark, tables_dir, "topic_files")))
    qrels = read_qrels(load(spark, tables_dir, "qrel_lines")).rows
    return topics, qrels


def submitted_runs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Submitted runs renumbered per (tag, topic), and the lines set aside."""
    parsed = read_run(load(spark, tables_dir, "run_lines"))
    return E.normalize_submitted(parsed.rows), parsed.rejected


def judged_submitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, _ = submitted_runs(spark, tables_dir)
    _, qrels = _inputs(spark, tables_dir)
    return E.judge(runs, qrels)


def _grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    topics, qrels = _inputs(spark, tables_dir)
    runs, _ = submitted_runs(spark, tables_dir)
    summary = E.summarize_hits(E.judge(runs, qrels), ["tag", "query_id"])
    return E.evaluation_grid(summary, topics, E.relevant_counts(qrels), RUN_KEYS)


def judge_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of every submitted run, marked relevant or not."""
    return judged_submitted(spark, tables_dir).select("tag", "query_id", "rank", "doc_name", "relevant")


def validate_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics without relevant documents and relevant judgments of unknown topics."""
    topics, qrels = _inputs(spark, tables_dir)
    return E.validate_judgments(topics, qrels)


def precision_at_k(spark: SparkSession, tables_dir: str, cutoffs=tuple(E.PRECISION_CUTOFFS)) -> DataFrame:
    """Precision at each cut-off for every run and topic."""
    g = _grid(spark, tables_dir)
    rows = E.metric_rows(g, ["tag", "query_id"], precision=list(cutoffs), ndcg=[], kcall=[], recall=False, rr=False, ap=False)
    return rows.select("tag", "query_id", "k", "value")


def recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrieved, relevant retrieved, R and recall for every run and topic."""
    g = _grid(spark, tables_dir)
    return g.select(
        "tag",
        "query_id",
        F.col("n_hits").cast("long").alias("retrieved"),
        F.size("rel_ranks").cast("long").alias("relevant_retrieved"),
        "r",
        E.recall_value().alias("recall"),
    )


def recall_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank and running count of relevant hits at each relevant hit."""
    judged = judged_submitted(spark, tables_dir)
    s = E.summarize_hits(judged, ["tag", "query_id"])
    return s.select("tag", "query_id", F.posexplode("rel_ranks").alias("i", "rank")).select(
        "tag", "query_id", F.col("rank").cast("int"), (F.col("i") + 1).cast("int").alias("found")
    )


def reciprocal_rank(spark: SparkSession, tables_dir: str, standard: bool = False) -> DataFrame:
    """Reciprocal rank of the first relevant hit (within the first five unless standard)."""
    g = _grid(spark, tables_dir)
    return g.select("tag", "query_id", E.rr_value(standard).alias("value"))


def k_call(spark: SparkSession, tables_dir: str, standard: bool = False) -> DataFrame:
    """1 when at least k of the first ten hits are relevant, k = 1..10."""
    g = _grid(spark, tables_dir)
    arr = F.array(*[F.struct(F.lit(k).alias("k"), E.k_call_value(k, standard).alias("value")) for k in E.KCALL_KS])
    return g.select("tag", "query_id", F.explode(arr).alias("m")).select(
        "tag", "query_id", F.col("m.k").cast("int").alias("k"), F.col("m.value").cast("int").alias("value")
    )


def ndcg_at_k(spark: SparkSession, tables_dir: str, standard: bool = False) -> DataFrame:
    """NDCG at the fixed cut-offs for every run and topic."""
    g = _grid(spark, tables_dir)
    rows = E.metric_rows(g, ["tag", "query_id"], precision=[], kcall=[], recall=False, rr=False, ap=False, standard=standard)
    return rows.select("tag", "query_id", "k", "value")


def _average_precisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AP per run and topic with R > 0; 0 for a topic that the run skipped."""
    return _grid(spark, tables_dir).where(F.col("r") > 0).select("tag", "query_id", E.ap_value().alias("value"))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AP per run and topic with R > 0, and MAP per run (query_id 'all')."""
    per = _average_precisions(spark, tables_dir)
    means = per.groupBy("tag").agg(F.avg("value").alias("value")).select("tag", F.lit("all").alias("query_id"), "value")
    return per.unionByName(means)


def summarize(rows: DataFrame, run_keys: list[str]) -> DataFrame:
    """Mean of each (run, metric, k) over topics, with the number of topics."""
    return rows.groupBy(*run_keys, "metric", "k").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_topics")
    )


def write_report(df: DataFrame, path: str, decimals: int = 3) -> None:
    """Write a metric table as CSV with values at a fixed number of decimals."""
    out = df.withColumn("value", F.format_number(F.col("value"), decimals).alias("value")) if decimals is not None else df
    out = out.withColumn("value", F.regexp_replace("value", ",", ""))
    # The metric tables are small (runs x topics x metrics); one file keeps the report readable.
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def summarize_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Macro-averaged metrics per run over topics with relevant documents; writes the report."""
    g = _grid(spark, tables_dir).where(F.col("r") > 0)
    rows = E.metric_rows(g, ["tag", "query_id"])
    out_dir = out_dir or new_output_dir(spark, "summarize_metrics")
    summary = persist_table(summarize(rows, ["tag"]), f"{out_dir}/summary_table")
    write_report(summary.orderBy("tag", "metric", "k"), f"{out_dir}/summary")
    return summary


def evaluate_submitted_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standard metrics per submitted run and topic, with each run's mean; writes the reports."""
    out_dir = out_dir or new_output_dir(spark, "evaluate_submitted_runs")
    _, rejected = submitted_runs(spark, tables_dir)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected_lines")
    g = _grid(spark, tables_dir).where(F.col("r") > 0)
    rows = E.metric_rows(g, ["tag", "query_id"], precision=E.SUBMITTED_PRECISION, ndcg=E.SUBMITTED_NDCG, kcall=[])
    result = persist_table(E.with_means(rows, ["tag"]), f"{out_dir}/metrics_table")
    write_report(result.orderBy("tag", "query_id", "metric", "k"), f"{out_dir}/metrics")
    return result


def compare_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every pair of submitted runs: who wins how many topics, and a paired t-test of their average precision."""
    out_dir = out_dir or new_output_dir(spark, "compare_runs")
    values = persist_table(_average_precisions(spark, tables_dir), f"{out_dir}/average_precision")
    tags = read_run(load(spark, tables_dir, "run_lines")).rows.select("tag").distinct()
    return E.paired_comparison(values, tags)


def run_fusion(spark: SparkSession, tables_dir: str, tags: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Combine submitted runs (default: all) by their summed normalised scores and evaluate the result.

    Writes the fused run and returns its metrics per topic and their means.
    """
    from ferret.plans.search_jobs import write_run_file

    out_dir = out_dir or new_output_dir(spark, "run_fusion")
    topics, qrels = _inputs(spark, tables_dir)
    hits = read_run(load(spark, tables_dir, "run_lines")).rows.where(~F.isnan("score") & (F.abs("score") < float("inf")))
    if tags is not None:
        hits = hits.where(F.col("tag").isin(list(tags)))
    fused = persist_table(fusion.fuse_runs(E.normalize_submitted(hits)), f"{out_dir}/fused_hits")
    write_run_file(fused, out_dir, "fused")
    summary = E.summarize_hits(E.judge(fused, qrels), ["query_id"])
    grid = E.evaluation_grid(summary, topics, E.relevant_counts(qrels), []).where(F.col("r") > 0)
    return E.with_means(E.metric_rows(grid, ["query_id"], precision=E.SUBMITTED_PRECISION, ndcg=E.SUBMITTED_NDCG, kcall=[]), [])


def build_judgment_pool(spark: SparkSession, tables_dir: str, depth: int = 100) -> DataFrame:
    """Documents that assessors still have to judge: ranked at ``depth`` or better by any run, without a judgment."""
    runs, _ = submitted_runs(spark, tables_dir)
    topics, qrels = _inputs(spark, tables_dir)
    known = read_trec_docs(load(spark, tables_dir, "corpus_files")).rows.select("doc_name").distinct()
    pooled = runs.where(F.col("rank") <= depth).groupBy("query_id", "doc_name").agg(
        F.count_distinct("tag").alias("n_runs"), F.min("rank").cast("int").alias("best_rank"))
    return (
        pooled.join(topics.select("query_id"), "query_id", "left_semi").join(qrels, ["query_id", "doc_name"], "left_anti")
        .join(known, "doc_name", "left_semi").select("query_id", "doc_name", "n_runs", "best_rank")
    )
