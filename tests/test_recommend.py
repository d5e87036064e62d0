"""Neighbourhood recommenders and the rating change merge on small fixtures."""

from __future__ import annotations

import datetime
import random
import re

import pytest
from pyspark.sql import functions as F

from ferret.context import session_settings
from ferret.operators import rating_changes as RC
from ferret.operators import recommend as R

RATINGS = {
    1: {1: 5, 2: 3, 3: 4},
    2: {1: 4, 2: 2, 3: 5, 4: 4},
    3: {1: 1, 2: 5, 4: 2},
    4: {1: 5, 2: 1, 3: 3, 4: 5},
    5: {5: 3},
}


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(u, i, float(r)) for u, items in RATINGS.items() for i, r in items.items()]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def test_user_similarity(ratings):
    sims = {(r["user_a"], r["user_b"]): r["sim"] for r in R.user_similarity(ratings).collect()}
    for v, want in [(2, 0.653197), (3, -0.986394), (4, 0.956183)]:
        assert sims[(1, v)] == pytest.approx(want, abs=1e-6)
        assert sims[(v, 1)] == pytest.approx(want, abs=1e-6)
    assert (1, 5) not in sims


def test_item_similarity(ratings):
    sims = {(r["item_a"], r["item_b"]): r["sim"] for r in R.item_similarity(ratings).collect()}
    for j, want in [(1, 0.913902), (2, -0.900390), (3, -0.213697)]:
        assert sims[(4, j)] == pytest.approx(want, abs=1e-6)
    assert (4, 5) not in sims


def test_predictions(ratings, spark):
    req = spark.createDataFrame([(1, 4), (1, 5), (1, 4), (9, 1)], "user_id long, item_id long")
    u = {(r["user_id"], r["item_id"]): r["prediction"] for r in R.predict_user_knn(ratings, req).collect()}
    i = {(r["user_id"], r["item_id"]): r["prediction"] for r in R.predict_item_knn(ratings, req).collect()}
    assert len(u) == 3
    assert u[(1, 4)] == pytest.approx(4.992664, abs=1e-6) and u[(1, 5)] == pytest.approx(4.0)
    assert i[(1, 4)] == pytest.approx(5.0) and i[(1, 5)] == pytest.approx(4.0)
    assert u[(9, 1)] is None and i[(9, 1)] is None


@pytest.mark.parametrize("last", [2, 1024])
@pytest.mark.parametrize("predict", [R.predict_user_knn, R.predict_item_knn])
def test_trying_neighbours_in_ranges_misses_none(spark, monkeypatch, predict, last):
    monkeypatch.setattr(R, "FIRST_TRIED", 2)
    monkeypatch.setattr(R, "LAST_TRIED", last)
    draw = random.Random(5)
    rows = [(u, i, draw.randint(1, 5) / 1.0) for u in range(1, 41) for i in range(1, 13) if draw.random() < (0.9 if i == 1 else 0.2)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    requests = spark.createDataFrame([(u, i) for u in range(1, 43, 2) for i in range(1, 14, 3)], "user_id long, item_id long")
    got = {(r.user_id, r.item_id): (r.prediction, r.used) for r in predict(ratings, requests, k=2).collect()}
    want = {(r.user_id, r.item_id): (r.prediction, r.used) for r in predict(ratings, requests, k=2, most_items=True).collect()}
    assert got.keys() == want.keys() and max(used for _, used in got.values()) == 2
    for key, (prediction, used) in want.items():
        assert got[key][1] == used and got[key][0] == (prediction if prediction is None else pytest.approx(prediction, abs=1e-9))


def test_common_ratings_travel_as_lists(spark, monkeypatch):
    monkeypatch.setattr(R, "RATINGS_PER_LIST", 2)
    rated = [(i, k, float(i - k)) for i in range(1, 9) for k in range(10) if k % i < 2]
    rows = spark.createDataFrame(rated, "id long, key long, c double")
    pairs = [(a, b) for a in range(1, 9) for b in range(a + 1, 9)]
    want = sorted((a, b, k, ca, cb) for a, k, ca in rated for b, other, cb in rated if a < b and k == other)
    with session_settings(spark, R.LARGE_JOINS):
        lists = R._rating_lists(rows, rows.groupBy("id").agg(F.count("*").alias("n")))
        common = R._common_ratings(rows, lists, spark.createDataFrame(pairs + pairs[:3], "a long, b long"))
        plan = R._cosines(common)._jdf.queryExecution().executedPlan().toString()
        assert sorted(tuple(r) for r in common.select("a", "b", "key", "ca", "cb").collect()) == want
    # Neither the ratings of a pair nor its sums are shuffled by more than one id.
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert "Broadcast" not in plan and not any(re.search(r"\bb#\d+L?, key#|\ba#\d+L?, b#", s) for s in shuffles)


def test_recommend_lists_unrated_items(ratings, spark):
    users = spark.createDataFrame([(1,), (9,)], "user_id long")
    rows = R.recommend(ratings, users, None, "user").orderBy("position").collect()
    assert [(r["position"], r["item_id"]) for r in rows] == [(1, 4), (2, 5)]


def test_rating_changes_order_free(spark, ratings):
    def t(d):
        return datetime.datetime(2025, 1, d)

    feed = [
        (1, 1, 1, "SET", 2.0, t(1)),
        (2, 1, 1, " remove", None, t(3)),
        (3, 1, 1, "set", 1.5, t(2)),
        (4, 2, None, "drop_user", None, t(5)),
        (5, 2, 4, "set", 3.0, t(6)),
        (6, 3, 9, "set", None, t(1)),
        (7, 3, 9, "bogus", 1.0, t(1)),
        (5, 2, 4, "set", 3.0, t(6)),
    ]
    schema = "change_id long, user_id long, item_id long, op string, rating double, changed_at timestamp"
    merged, rejected = RC.apply_changes(ratings, spark.createDataFrame(feed, schema))
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["source"]) for r in merged.collect()}
    assert (1, 1) not in got and got[(1, 2)] == (3.0, "base")
    assert [k for k in got if k[0] == 2] == [(2, 4)] and got[(2, 4)] == (3.0, "change")
    assert rejected.count() == 2
    again, _ = RC.apply_changes(ratings, spark.createDataFrame(list(reversed(feed)) * 2, schema))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def _cut_grid(ratings, users, n, method):
    full = R.recommend(ratings, users, None, method).where(f"position <= {n}")
    return sorted((r["user_id"], r["position"], r["item_id"], round(r["prediction"], 9)) for r in full.collect())


@pytest.mark.parametrize("method", ["user", "item"])
@pytest.mark.parametrize("n", [1, 2, 10])
def test_top_n_equals_cut_grid_on_fixture(ratings, spark, method, n):
    users = spark.createDataFrame([(1,), (3,), (5,), (9,)], "user_id long")
    got = R.recommend(ratings, users, n, method).collect()
    assert sorted((r["user_id"], r["position"], r["item_id"], round(r["prediction"], 9)) for r in got) == _cut_grid(
        ratings, users, n, method
    )
