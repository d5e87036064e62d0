"""PageRank and graph operators on the five-node fixture graph."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferret.context import list_dirs
from ferret.plans import graph_jobs

FIXTURE = ["a\tb\tc", "b\tc\td", "c\ta", "e\te\tc"]
NORMALISED = {"a": 0.303709, "b": 0.180974, "c": 0.296248, "d": 0.128812, "e": 0.090257}


def test_link_resolution():
    from ferret.functions.urls import resolve_link

    page = "http://example.com/a/b"
    got = [resolve_link(page, l) for l in ["../c?x=1", "b", "d#top", "mailto:x@example.com", "?q=1"]]
    assert got == ["http://example.com/c", None, "http://example.com/a/d#top", None, "http://example.com/a/b?q=1"]


def _brute_force_redistributed(rounds):
    """Plain-Python iteration of the redistributing rule on the fixture graph."""
    out = {}
    for line in FIXTURE:
        src, *dst = line.split("\t")
        out.setdefault(src, []).extend(dst)
    nodes = sorted(set(out) | {d for ds in out.values() for d in ds})
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        lost = sum(r[v] for v in nodes if not out.get(v))
        nxt = {v: 0.0 for v in nodes}
        for s, ds in out.items():
            for d in ds:
                nxt[d] += r[s] / len(ds)
        r = {v: 0.15 / n + 0.85 * (nxt[v] + lost / n) for v in nodes}
    return r


def _surfer(edges, rounds):
    """Plain PageRank over a list of (source, target) links."""
    nodes = {v for e in edges for v in e}
    out = {v: [d for s, d in edges if s == v] for v in nodes}
    r = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(rounds):
        nxt = dict.fromkeys(nodes, 0.15 / len(nodes))
        for s, targets in out.items():
            for d in targets:
                nxt[d] += 0.85 * r[s] / len(targets)
        r = nxt
    return r


def test_job_resumes_by_default(spark, tmp_path):
    lines = [("f", 1, "1\t2\t3"), ("f", 2, "2\t1"), ("f", 3, "3\t1\t77")]
    spark.createDataFrame(lines, "path string, line_no long, line string").write.parquet(f"{tmp_path}/graph_lines.parquet")
    first = {r["node"]: r["score"] for r in graph_jobs.pagerank_job(spark, str(tmp_path)).collect()}
    root = graph_jobs._state_root(spark)
    kept = {name: list_dirs(spark, f"{root}/{name}") for name in list_dirs(spark, root)}
    again = {r["node"]: r["score"] for r in graph_jobs.pagerank_job(spark, str(tmp_path)).collect()}
    assert again == first and kept == {name: list_dirs(spark, f"{root}/{name}") for name in list_dirs(spark, root)}
