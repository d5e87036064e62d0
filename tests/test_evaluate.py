"""Evaluation metrics on hand-built runs: ten hits with relevant ranks 2, 3 and 7, R = 4."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferret.operators import evaluate as E


@pytest.fixture(scope="module")
def grid(spark):
    hits = [("A", "q1", i, f"D{i}") for i in range(1, 11)]
    hits += [("A", "q2", i, f"E{i}") for i in range(1, 8)]  # first relevant at rank 6
    qrels = [("q1", n, True) for n in ("D2", "D3", "D7", "X1")] + [("q1", "D5", False)]
    qrels += [("q2", "E6", True), ("q4", "Z", False), ("q9", "Y", True)]
    run = spark.createDataFrame(hits, "tag string, query_id string, rank int, doc_name string")
    q = spark.createDataFrame(qrels, "query_id string, doc_name string, relevant boolean")
    topics = spark.createDataFrame([("q1",), ("q2",), ("q3",), ("q4",)], "query_id string")
    summary = E.summarize_hits(E.judge(run, q), ["tag", "query_id"])
    g = E.evaluation_grid(summary, topics, E.relevant_counts(q), ["tag"])
    return g, topics, q


def metrics(g, **kw):
    rows = E.metric_rows(g, ["tag", "query_id"], **kw).collect()
    return {(r["query_id"], r["metric"], r["k"]): r["value"] for r in rows}


def test_fixture_values(grid):
    g, _, _ = grid
    m = metrics(g)
    want = {
        ("precision", 5): 0.4, ("precision", 10): 0.3, ("precision", 20): 0.15, ("recall", 0): 0.75,
        ("rr", 0): 0.5, ("k_call", 3): 1, ("k_call", 4): 0, ("ap", 0): 0.398810,
        ("ndcg", 5): 0.383566, ("ndcg", 10): 0.322272, ("ndcg", 15): 0.0,
    }
    for (metric, k), v in want.items():
        assert m[("q1", metric, k)] == pytest.approx(v, abs=1e-6), (metric, k)
    std = metrics(g, standard=True)
    assert std[("q1", "ndcg", 10)] == pytest.approx(0.571619, abs=1e-6)


def test_edge_topics(grid):
    g, _, _ = grid
    m = metrics(g)
    assert m[("q2", "rr", 0)] == 0.0  # first relevant beyond rank 5
    assert metrics(g, standard=True)[("q2", "rr", 0)] == pytest.approx(1 / 6)
    assert m[("q3", "precision", 1)] == 0.0 and m[("q3", "recall", 0)] == 0.0  # no hits, R = 0
    assert m[("q2", "k_call", 1)] == 0  # fewer than ten hits
    rows = {r["query_id"]: r for r in g.collect()}
    assert rows["q3"]["n_hits"] == 0 and rows["q4"]["r"] == 0


def test_validate(grid):
    _, topics, q = grid
    got = {(r["kind"], r["query_id"], r["doc_name"]) for r in E.validate_judgments(topics, q).collect()}
    assert got == {("no_relevant", "q3", None), ("no_relevant", "q4", None), ("unknown_topic", "q9", "Y")}


def test_normalize_submitted(spark):
    run = spark.createDataFrame(
        [("T", "q", 0, 1.0, "B"), ("T", "q", 0, 2.0, "A"), ("T", "q", 1, 0.5, "A"), ("T", "q", 2, 0.1, "C")],
        "tag string, query_id string, rank int, score double, doc_name string",
    )
    got = [(r["rank"], r["doc_name"]) for r in E.normalize_submitted(run).orderBy("rank").collect()]
    assert got == [(1, "A"), (2, "B"), (3, "C")]


def test_grid_gives_every_run_every_topic(spark):
    run = spark.createDataFrame([("A", "q1", 1, "D1"), ("B", "q2", 1, "D2")],
                                "tag string, query_id string, rank int, doc_name string")
    q = spark.createDataFrame([("q1", "D1", True), ("q2", "D2", True)], "query_id string, doc_name string, relevant boolean")
    topics = spark.createDataFrame([("q1",), ("q2",), ("q3",)], "query_id string")
    summary = E.summarize_hits(E.judge(run, q), ["tag", "query_id"])
    g = E.evaluation_grid(summary, topics, E.relevant_counts(q), ["tag"])
    got = {(r["tag"], r["query_id"]): (r["n_hits"], r["r"]) for r in g.collect()}
    assert got == {("A", "q1"): (1, 1), ("A", "q2"): (0, 1), ("A", "q3"): (0, 0),
                   ("B", "q1"): (0, 1), ("B", "q2"): (1, 1), ("B", "q3"): (0, 0)}
