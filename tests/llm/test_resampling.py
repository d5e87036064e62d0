"""Features, weights and draws against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ferret.llm import resampling

TEXTS = [
    None, "", " .,! ", "One two, TWO-three", "é É 漢字 \U0001f600 x1", "a a  a a", "tab\tand\x00null\x7fend", "it's [bracket]_under`tick{brace}",
    "long " * 3000, "x" * 70_000, *[f"word{i} word{i % 7} common words of text {i}" * (1 + i % 9) for i in range(60)],
]
TARGET = [None, "common words", "two three two", "word3 common x1"]


def plain_features(text, longest):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_weights(texts, target, longest, buckets):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    features = [plain_features(t, longest) for t in texts]
    s = Counter(bucket(f) for _, found in features for f in found)
    t = Counter(bucket(f) for text in target for f in plain_features(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    return [(n, len(found), sum(gain(bucket(f)) for f in found)) for n, found in features]


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 50)])
def test_weights_match_plain_counting(spark, longest, buckets):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, weight string").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = {r.row.doc_id: (r.n_words, r.n_features, r.weight) for r in resampling.importance(docs, target, longest=longest, buckets=buckets).collect()}
    assert found == dict(enumerate(plain_weights(TEXTS, TARGET, longest, buckets)))


def test_draw_takes_the_best_scores(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    rows = resampling.draw(resampling.importance(docs, target), percent=30).collect()
    noise = lambda i: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))
    assert all(r.score == r.weight + noise(r.row.doc_id) for r in rows)
    fit = sorted((r for r in rows if r.n_words >= 20), key=lambda r: (-r.score, r.row.doc_id))
    ranks = {r.row.doc_id: n for n, r in enumerate(fit[: len(fit) * 30 // 100], 1)}
    assert len(ranks) > 5 and {r.row.doc_id: r.rank for r in rows if r.rank} == ranks and len(rows) == len(TEXTS)


def test_draw_prefers_documents_like_the_target(spark):
    docs = spark.createDataFrame([(i, ("river boat " if i % 4 else "stone wall ") * 12) for i in range(400)], "doc_id long, text string")
    drawn = resampling.draw(resampling.importance(docs, spark.createDataFrame([("stone wall",)], "text string"))).where("rank is not null")
    assert drawn.count() == 40 and drawn.where("row.doc_id % 4 = 0").count() == 40


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (1, "b"), (1, "b")], "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.draw(resampling.importance(docs, none), least_words=0, percent=100).where("rank between 1 and 4").count() == 4
    assert resampling.draw(resampling.importance(none, docs)).count() == 0
