"""Scoring models against the five-document fixture (no stop words, no stemming)."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from sample_files import topic_file, trec_file

from ferret.functions.text import Analyzer
from ferret.operators import search as S
from ferret.operators.index import build_index
from ferret.sources.trec import read_topics

DOCS = [
    ("D1", "cat dog cat"),
    ("D2", "dog fish"),
    ("D3", "bird fish fish fish"),
    ("D4", "cat bird frog frog frog frog frog frog frog"),
    ("D5", "frog newt"),
]


@pytest.fixture(scope="module")
def fixture_index(spark, tmp_path_factory):
    when = datetime.datetime(2024, 1, 1)
    corpus = spark.createDataFrame([("c/1.sgml", when, trec_file(DOCS))], "path string, modified_at timestamp, content string")
    loc = str(tmp_path_factory.mktemp("idx"))
    idx, rejected = build_index(corpus, loc, Analyzer.of(stem=False))
    assert rejected.count() == 0
    topics = spark.createDataFrame([("t/1", topic_file([("1", "cat fish")]))], "path string, content string")
    terms = S.analyze_topics(read_topics(topics), idx.analyzer)
    return idx, terms


def scores(idx, terms, model, lengths="quantized"):
    rows = S.search(idx, terms, model, 10, lengths).collect()
    return {r["doc_name"]: r["score"] for r in rows}


EXPECTED = {
    "tfidf": (S.tfidf(), [0.881285, 0.660964, 0.991446, 0.165241]),
    "bm25": (S.bm25(), [0.735585, 0.568248, 0.815649, 0.362237]),
    "dirichlet": (S.dirichlet(), [-3.397375, -3.403229, -3.397806, -3.413594]),
    "jm": (S.jelinek_mercer(), [-4.345580, -4.901197, -4.510742, -5.914196]),
    "logit0": (S.risk_logit(0.0), [-8.617702, -13.954395, -8.856735, -8.441777]),
    "logit1": (S.risk_logit(1.0), [-12.951550, -19.539275, -13.226409, -11.607798]),
    "cosine": (S.vector_space(), [0.632456, 0.500000, 0.670820, 0.099015]),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_fixture_scores(fixture_index, name):
    idx, terms = fixture_index
    model, want = EXPECTED[name]
    got = scores(idx, terms, model)
    assert sorted(got) == ["D1", "D2", "D3", "D4"]
    for doc, w in zip(["D1", "D2", "D3", "D4"], want):
        assert got[doc] == pytest.approx(w, abs=1e-6), (name, doc)


def test_collection_stats(fixture_index):
    idx, _ = fixture_index
    q = idx.collection("body", "quantized")
    assert q == {"N": 5, "CL": 19.0, "avg_dl": 3.8}
    e = idx.collection("body", "exact")
    assert e["CL"] == 20.0


def test_ranks_and_ties(fixture_index):
    idx, terms = fixture_index
    rows = S.search(idx, terms, S.bm25(), 2, "quantized").orderBy("rank").collect()
    assert [r["doc_name"] for r in rows] == ["D3", "D1"]
    assert [r["rank"] for r in rows] == [1, 2]


def test_only_hits_are_scored_by_further_models(fixture_index):
    idx, terms = fixture_index
    # D4 is a candidate with the length 9 that BM25 ranks last.
    long_fails = S.custom("dl", lambda s: F.when(s.dl > 8, F.raise_error(F.lit("not a hit")).cast("double")).otherwise(s.dl))
    rows = S.top_k_columns(idx, terms, {"length": long_fails, "bm25": S.bm25()}, "bm25", 3, "exact", "place").collect()
    want = {r["record_no"]: (r["rank"], r["score"]) for r in S.top_k(S.score_candidates(idx, terms, S.bm25()), 3).collect()}
    assert len(want) == 3 and {r["record_no"]: (r["place"], r["bm25"]) for r in rows} == want
    assert [r["length"] for r in sorted(rows, key=lambda r: r["place"])] == [4.0, 3.0, 2.0]
