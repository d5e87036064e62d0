"""Codes, errors and codebooks against plain Lloyd's rounds that compare everything every time."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ferret.llm import vector_codes


def plain_rounds(vectors, parts, entries, rounds):
    """{id: (entries, error)} and the codebooks, by exhaustive comparison with Python integers."""
    usable = {i: [math.floor(1024 * c) for c in v] for i, v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    width = len(next(iter(usable.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(usable[i], p) for i in sorted(usable)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for last in [False] * rounds + [True]:
        codes = {i: [min(range(len(books[p])), key=lambda e: (distance(cut(v, p), books[p][e]), e)) for p in range(parts)] for i, v in usable.items()}
        if last:
            return {i: (c, sum(distance(cut(usable[i], p), books[p][c[p]]) for p in range(parts))) for i, c in codes.items()}, books
        for p in range(parts):
            for e in range(len(books[p])):
                held = [cut(usable[i], p) for i, c in codes.items() if c[p] == e]
                if held:
                    books[p][e] = [sum(column) // len(held) for column in zip(*held, strict=True)]


@pytest.mark.parametrize("entries,rounds", [(4, 4), (16, 3), (256, 4)])
def test_codes_match_exhaustive_rounds(spark, entries, rounds):
    rng = random.Random(entries)
    # Few distinct values, so that many distances tie; ids out of order; some vectors unusable.
    rows = [(i, [rng.choice([-0.5, -0.25, 0.0, 0.25, 1.0]) + (i % 3) / 1024 for _ in range(8)]) for i in rng.sample(range(1000), 150)]
    rows += [(2000, None), (-1, [float("nan")] + [0.0] * 7), (-2, [None] + [0.0] * 7), (-3, [math.inf] + [0.0] * 7), (2001, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("error", vector_codes.F.lit("clash")).repartition(5)
    [(books, coded)] = vector_codes.compress(table, entries=entries, rounds=rounds)
    codes, expected = plain_rounds(rows, 4, entries, rounds)
    assert books.tolist() == expected
    assert {r.row.vec_id: (r.entries, r.error) for r in coded.collect()} == codes


def test_only_entries_that_moved_are_compared_for_settled_parts():
    rng = np.random.default_rng(5)
    x, book = rng.integers(-9, 9, (300, 3)), rng.integers(-9, 9, (20, 3))
    entry, distance = np.zeros(300, np.int64), np.zeros(300, np.int64)
    vector_codes.reassign(x, book, np.ones(20, bool), entry, distance)
    moved = np.arange(20) % 6 == 0
    book[moved] += rng.integers(-4, 4, (moved.sum(), 3))
    vector_codes.reassign(x, book, moved, entry, distance)
    every = ((x[:, None] - book) ** 2).sum(2)
    assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert vector_codes.compress(spark.createDataFrame([], schema)) == []
    # Lengths that occur together, one not divisible by four, huge components, repeated and null keys.
    rows = [(1, [1.0] * 4), (1, [1.0] * 4), (None, [1e300, -1e300, 0.0, 0.0]), (3, [0.5] * 6), (4, [])]
    found = {books.shape[2]: coded.collect() for books, coded in vector_codes.compress(spark.createDataFrame(rows, schema))}
    assert {width: len(coded) for width, coded in found.items()} == {0: 1, 1: 3, 2: 1}
    assert all(r.error == 0 for coded in found.values() for r in coded)
    far = spark.createDataFrame([(1, [1e300] * 4), (2, [-1e300] * 4)], schema)
    [(_, coded)] = vector_codes.compress(far, entries=1, rounds=0)
    assert [r.error for r in coded.orderBy("row.vec_id").collect()] == [0, 4 * (2 * vector_codes.LARGEST) ** 2]
