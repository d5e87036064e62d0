"""Removed passages against a count of every window, on made-up texts with planted repeats."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest

from ferret.llm import passages


def plain_removal(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    for words in split:
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(window)}
        yield " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)


def planted_texts(window, seed):
    rng = random.Random(seed)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    shared = [new(n) for n in (window - 1, window, window + 1, 2 * window, 5 * window)]
    texts = [None, "", " \t ", "a " * 300, "a b " * 200, " ".join(shared[4])]
    for _ in range(60):
        words = new(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = rng.choice(["changed", passage[0].upper()])
            words += passage[rng.randrange(3) :] + new(rng.randrange(60))
        texts.append(rng.choice([" ", "\n", "    "]).join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("window,seed", [(35, 1), (35, 2), (8, 3), (2, 4), (50, 5)])
def test_removal_matches_a_count_of_every_window(spark, window, seed):
    texts = planted_texts(window, seed)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(4)
    found = {r.row.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in passages.drop_repeated_passages(docs, window).collect()}
    assert found == dict(enumerate(plain_removal(texts, window)))


@pytest.mark.parametrize("period", passages.COVERS)
def test_anchors_meet_at_every_distance(period):
    cover = passages.COVERS[period]
    assert {(a - b) % period for a, b in product(cover, cover)} == set(range(period))


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short text"), (None, None), (2, "b " * 20)], "doc_id long, text string")
    rows = passages.drop_repeated_passages(docs).orderBy("row.doc_id", "n_words").collect()
    assert [(r.row.doc_id, r.n_words, r.n_removed) for r in rows] == [(None, 0, 0), (None, 2, 0), (1, 40, 40), (1, 40, 40), (2, 20, 0)]
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0
