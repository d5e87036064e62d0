"""The salted join equals the plain join, hot keys included."""

from __future__ import annotations

from ferret.operators.skew import hot_keys, salted_join


def test_salted_join_matches_plain_join(spark):
    # Key 1 holds most rows on both sides, so it is split; key 3 has no partner; nulls never match.
    left = [(1, i) for i in range(40)] + [(2, 100), (3, 101), (None, 102)]
    right = [(1, 1000 + i) for i in range(60)] + [(2, 2000), (2, 2001), (4, 4000), (None, 5000)]
    l = spark.createDataFrame(left, "k long, a long")
    r = spark.createDataFrame(right, "k long, b long")
    hot = {row["k"]: row["_salts"] for row in hot_keys(r, "k").collect()}
    assert 1 in hot and hot[1] > 1 and 2 not in hot
    got = sorted(tuple(x) for x in salted_join(l, r, "k", ["a"]).select("k", "a", "b").collect())
    want = sorted(tuple(x) for x in l.join(r, "k").select("k", "a", "b").collect())
    assert got == want and len(got) == 40 * 60 + 2
