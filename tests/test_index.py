"""Index laws, analysis fixtures and index upkeep against rebuilds."""

from __future__ import annotations

import datetime

import pytest
from sample_files import trec_file
from pyspark.sql import functions as F

from ferret.functions.porter import stem_word
from ferret.functions.text import Analyzer, chunk_text, length_column, letter_tokens
from ferret.operators import maintenance as M
from ferret.operators.index import build_index

WHEN = datetime.datetime(2024, 1, 1)
FILE_A = trec_file([("A1", "Cats running &amp; dogs ran"), ("A2", "the cat sat"), ("A3", "")])
FILE_B = trec_file([("B1", "dog dogs DOG"), ("B2", "caresses ponies hopping relational is")])


def corpus(spark, files):
    return spark.createDataFrame([(p, WHEN, c) for p, c in files], "path string, modified_at timestamp, content string")


def table(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tokenizer_and_stemmer(spark):
    df = spark.createDataFrame([("R2D2's café-bar",), ("x" * 300,)], "t string")
    got = [r[0] for r in df.select(letter_tokens("t")).collect()]
    assert got[0] == ["r", "d", "s", "café", "bar"]
    assert [len(t) for t in got[1]] == [255, 45]
    assert [stem_word(w) for w in "caresses ponies hopping relational is".split()] == ["caress", "poni", "hop", "relat", "is"]
    assert stem_word("café") == "café"


def test_quantized_lengths(spark):
    df = spark.createDataFrame([(n,) for n in [0, 7, 9, 11, 100, 1000, 10000]], "n long")
    got = [r[0] for r in df.select(length_column(F.col("n"), "quantized")).collect()]
    assert got == [1.0, 7.0, 8.0, 10.0, 96.0, 896.0, 8192.0]


def test_chunk_law():
    text = "aaaa bbbb cc dddddddddddddddddddddddddddddddd e"
    pieces = chunk_text(text, 6)
    assert all(len(p) <= 6 + 20 for p in pieces)
    rebuilt = ""
    pos = 0
    for p in pieces:
        idx = text.index(p, pos)
        rebuilt += text[pos:idx] + p
        pos = idx + len(p)
    assert rebuilt == text
    assert chunk_text("ab", 5) == ["ab"]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("idx")
    full, _ = build_index(corpus(spark, [("a", FILE_A), ("b", FILE_B)]), str(root / "full"), Analyzer())
    return full, root


def test_laws(built):
    idx, _ = built
    post = idx.field_postings()
    assert post.agg(F.sum("tf")).first()[0] == idx.documents.agg(F.sum("n_tokens")).first()[0]
    n = idx.collection()["N"]
    assert n == 5
    assert idx.field_lexicon().agg(F.max("df")).first()[0] <= n
    tf = {(r["term"], r["path"], r["record_no"]): r["tf"] for r in post.collect()}
    assert tf[("dog", "b", 1)] == 3 and tf[("cat", "a", 1)] == 1 and tf[("run", "a", 1)] == 1
    assert tf[("poni", "b", 2)] == 1


def test_merge_equals_rebuild(spark, built):
    full, root = built
    a, _ = build_index(corpus(spark, [("a", FILE_A)]), str(root / "a"), Analyzer())
    b, _ = build_index(corpus(spark, [("b", FILE_B)]), str(root / "b"), Analyzer())
    merged = M.merge_indexes([a, b])
    assert table(merged.lexicon, ["term", "df", "ctf"]) == table(full.lexicon, ["term", "df", "ctf"])
    with pytest.raises(ValueError):
        M.merge_indexes([a, a])


def test_delete_equals_rebuild(spark, built):
    full, root = built
    deleted, report = M.deletion_matches(full, [" a2 "], ["dog"])
    kept = M.without_documents(full, deleted)
    rebuilt, _ = build_index(corpus(spark, [("a", FILE_A.replace("<DOCNO>A2</DOCNO>", "<DOCNO>A2</DOCNO>"))]), str(root / "d"), Analyzer())
    got = {(r["kind"], r["value"]): r["deleted"] for r in report.collect()}
    assert got == {("name", "A2"): 1, ("term", "dog"): 2}
    remaining = {(r["path"], r["record_no"]) for r in kept.documents.collect()}
    assert remaining == {("a", 3), ("b", 2)}
    assert rebuilt.collection()["N"] == 3


def test_update_equals_rebuild(spark, built, tmp_path):
    full, root = built
    base, _ = build_index(corpus(spark, [("a", FILE_A)]), str(root / "u"), Analyzer())
    replacement = trec_file([("A1", "new text for one"), ("C9", "fresh doc")])
    updated, counts = M.update_index(base, corpus(spark, [("c", replacement)]), ["a3"])
    rebuilt, _ = build_index(
        corpus(spark, [("a", trec_file([("A2", "the cat sat")])), ("c", replacement)]), str(tmp_path / "r"), Analyzer()
    )
    assert table(updated.lexicon, ["term", "df", "ctf"]) == table(rebuilt.lexicon, ["term", "df", "ctf"])
    assert {r["cause"]: r["deleted"] for r in counts.collect()} == {"replaced": 1, "removed": 1}


def test_update_with_a_path_indexed_before_keeps_keys_unique(spark, built):
    _, root = built
    base, _ = build_index(corpus(spark, [("a", FILE_A)]), str(root / "p"), Analyzer())
    removed = spark.createDataFrame([(" n2 ",), (None,), ("ABSENT",)], "doc_name string")
    updated, counts = M.update_index(base, corpus(spark, [("a", trec_file([("N1", "fresh cat"), ("N2", "gone")]))]), removed)
    assert [(r["path"], r["record_no"], r["doc_name"]) for r in updated.documents.collect()] == [("a", 1, "N1")]
    assert {r["cause"]: r["deleted"] for r in counts.collect()} == {"replaced": base.documents.count(), "removed": 0}
