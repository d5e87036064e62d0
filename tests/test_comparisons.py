"""Run comparison, fusion, pools and learned rankings against plain Python on made-up runs."""

from __future__ import annotations

import datetime
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sample_files import topic_file, trec_file

from ferret.functions.statistics import two_sided_t
from ferret.functions.text import Analyzer
from ferret.operators import evaluate as E
from ferret.operators import learning
from ferret.plans import eval_jobs, search_jobs
from ferret.plans.common import corpus_index


def student_tail(t, n):
    """Two-sided tail of Student's distribution by integrating its density over the angle atan(t / sqrt(n))."""
    angle = np.linspace(math.atan(abs(t) / math.sqrt(n)), math.pi / 2, 200_001)
    whole = np.linspace(0, math.pi / 2, 200_001)
    area = lambda a: np.trapezoid(np.cos(a) ** (n - 1), a)
    return area(angle) / area(whole)


def test_student_distribution(spark):
    cases = [(t, n) for n in (1, 2, 3, 10, 79, 2000) for t in (0.0, 0.01, -0.7, 2.0, 5.5, 40.0)]
    rows = spark.createDataFrame(cases, "t double, n long").withColumn("p", two_sided_t(F.col("t"), F.col("n"))).collect()
    for r in rows:
        assert r.p == pytest.approx(student_tail(r.t, r.n), rel=1e-6, abs=1e-12), (r.t, r.n)
        if r.n == 2:
            assert r.p == pytest.approx(1 - abs(r.t) / math.sqrt(2 + r.t**2), abs=1e-12)


def test_paired_comparison(spark):
    rng = random.Random(3)
    values = {tag: {q: rng.choice([0.0, 0.25, rng.random()]) for q in range(12)} for tag in "abC"}
    values["copy of a"] = {q: v + 1e-12 for q, v in values["a"].items()}
    rows = [(tag, str(q), v) for tag, by in values.items() for q, v in by.items()]
    tags = spark.createDataFrame([(t,) for t in [*values, "no topics"]], "tag string")
    found = {(r.tag_a, r.tag_b): r for r in E.paired_comparison(spark.createDataFrame(rows, "tag string, query_id string, value double"), tags).collect()}
    assert set(found) == {(a, b) for a in [*values, "no topics"] for b in [*values, "no topics"] if a < b}
    for (a, b), r in found.items():
        if "no topics" in (a, b):
            assert (r.n_topics, r.mean_diff, r.wins_a, r.t, r.p_value) == (0, None, 0, None, None)
            continue
        d = [x if abs(x := values[a][q] - values[b][q]) >= 1e-9 else 0.0 for q in range(12)]
        assert (r.n_topics, r.wins_a, r.wins_b, r.ties) == (12, sum(x > 0 for x in d), sum(x < 0 for x in d), d.count(0.0))
        if any(d):
            t = statistics.mean(d) / (statistics.stdev(d) / math.sqrt(12))
            assert r.t == pytest.approx(t) and r.p_value == pytest.approx(student_tail(t, 11), rel=1e-6)
        else:
            assert r.t is None and r.p_value is None


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A small collection, topics, judgments and three submitted runs, made up for the tests."""
    rng = random.Random(1)
    folder = str(tmp_path_factory.mktemp("tables"))
    names = [f"D{i}" for i in range(40)]
    docs = [(n, " ".join(rng.choice(["cat", "dog", "bird", "fish", "frog", f"word{i}"]) for _ in range(rng.randrange(3, 30)))) for i, n in enumerate(names)]
    when = datetime.datetime(2024, 1, 1)
    topics = [("1", "cat"), ("2", "dog fish"), ("3", "frog"), ("4", "no such words"), ("5", "bird cat")]
    judged = {(q, n): int(rng.random() < 0.4) for q, _ in topics[:3] for n in rng.sample(names, 20)} | {("4", "D1"): 0, ("5", "ELSEWHERE"): 1}
    runs = []
    for tag, scale in (("x", 1.0), ("y", -100.0), ("z", 0.0)):
        for q, _ in topics[:4]:
            hits = rng.sample([*names, "UNKNOWN"], 15)
            runs += [f"{q} Q0 {n.lower()} {i} {scale * (20 - i) + (tag == 'y') * i * 200} {tag}" for i, n in enumerate(hits, 1)]
    runs += [runs[3], "1 Q0 D2 99 nan x", "1 Q0 D3 99 Infinity y"]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write([("c/1", when, trec_file(docs[:25])), ("c/2", when, trec_file(docs[25:]))], "path string, modified_at timestamp, content string", "corpus_files")
    write([("t/1", topic_file(topics))], "path string, content string", "topic_files")
    write([("q", i, f"{q} 0 {n} {g}") for i, ((q, n), g) in enumerate(judged.items())], "path string, line_no long, line string", "qrel_lines")
    write([("r", i, line) for i, line in enumerate(runs)], "path string, line_no long, line string", "run_lines")
    return folder, names, judged, runs


def submitted(runs, finite=True):
    """{(tag, topic): {name: (rank, score)}} as a plain reader of the made-up lines sees it."""
    hits = defaultdict(list)
    for line in runs:
        q, _, name, rank, score, tag = line.split()
        if not finite or math.isfinite(float(score)):
            hits[tag, q].append((int(rank), -float(score), name.upper()))
    found = {}
    for key, rows in hits.items():
        first = {}
        for _, score, name in sorted(rows):
            first.setdefault(name, -score)
        found[key] = {name: (i, score) for i, (name, score) in enumerate(first.items(), 1)}
    return found


@pytest.fixture(scope="module")
def worded(spark, tmp_path_factory):
    """A made-up collection of a few common and many rare words, and topics."""
    rng = random.Random(6)
    folder = str(tmp_path_factory.mktemp("worded"))
    rare = [f"q{a}{b}" for a in "bcdfghjk" for b in "bcdfgh"]
    docs = [(f"D{i}", " ".join(rng.choice(["cat", "dog", "bird", "fish", "frog", *rng.sample(rare, 4)]) for _ in range(rng.randrange(3, 30)))) for i in range(60)]
    corpus = spark.createDataFrame([("c/1", datetime.datetime(2024, 1, 1), trec_file(docs))], "path string, modified_at timestamp, content string")
    corpus.write.parquet(f"{folder}/corpus_files.parquet")
    topics = [("1", "cat"), ("2", "Dog fish"), ("3", "frog unheard"), ("4", "unheard"), ("5", "bird cat")]
    spark.createDataFrame([("t/1", topic_file(topics))], "path string, content string").write.parquet(f"{folder}/topic_files.parquet")
    return folder


@pytest.mark.parametrize("mix", [0.0, 0.5, 1.0])
def test_search_with_feedback(spark, worded, mix):
    index = corpus_index(spark, worded, Analyzer())
    docs = {r.doc_name: (r.n_tokens, {t.term: t.tf for t in r.terms}) for r in index.documents.collect()}
    total, df, ctf = sum(n for n, _ in docs.values()), Counter(), Counter()
    for _, terms in docs.values():
        df.update(terms.keys())
        ctf.update(terms)

    def rank(query):
        score = lambda n, terms: sum(w * math.log((terms.get(t, 0) + 1000 * ctf[t] / total) / (n + 1000)) for t, w in query.items())
        return {name: score(n, terms) for name, (n, terms) in docs.items() if terms.keys() & query.keys()}

    found = defaultdict(dict)
    for r in search_jobs.search_with_feedback(spark, worded, fb_docs=5, fb_terms=3, mix=mix).collect():
        found[r.query_id][r.doc_name] = r.score
    topics = {"1": ["cat"], "2": ["dog", "fish"], "3": ["frog"], "5": ["bird", "cat"]}
    assert set(found) == set(topics)
    hits = defaultdict(dict)
    for r in search_jobs.dirichlet_top_k(spark, worded, k=5).collect():
        hits[r.query_id][r.doc_name] = r.score
    for topic, words in topics.items():
        first = hits[topic]
        likelihood, feedback = sum(map(math.exp, first.values())), Counter()
        for name, score in first.items():
            for term, tf in docs[name][1].items():
                if df[term] <= len(docs) / 10:
                    feedback[term] += math.exp(score) / likelihood * tf / docs[name][0]
        best = sorted(feedback.items(), key=lambda x: (-round(x[1], 9), x[0]))[:3]
        assert len(best) == 3
        query = Counter({w: (1 - mix) / len(words) for w in words})
        for term, value in best:
            query[term] += mix * value / sum(v for _, v in best)
        assert found[topic] == pytest.approx(rank({t: w for t, w in query.items() if w > 0}))


def test_fused_run(spark, tables, out_dir):
    folder, _, judged, runs = tables
    sums = defaultdict(lambda: defaultdict(float))
    for (_, q), hits in submitted(runs).items():
        scores = [s for _, s in hits.values()]
        for name, (_, score) in hits.items():
            sums[q][name] += 1.0 if min(scores) == max(scores) else (score - min(scores)) / (max(scores) - min(scores))
    order = {q: sorted(by, key=lambda n: (-round(by[n], 9), n)) for q, by in sums.items()}
    rows = eval_jobs.run_fusion(spark, folder, out_dir=out_dir).collect()
    written = spark.read.parquet(f"{out_dir}/fused_hits").orderBy("query_id", "rank").collect()
    assert {q: [r.doc_name for r in written if r.query_id == q] for q in order} == order
    ap = {}
    for q in ("1", "2", "3", "5"):
        relevant = {n for (topic, n), g in judged.items() if topic == q and g}
        ranks = [i for i, n in enumerate(order.get(q, []), 1) if n in relevant]
        ap[q] = sum(i / rank for i, rank in enumerate(ranks, 1)) / len(relevant)
    found = {r.query_id: r.value for r in rows if r.metric == "ap"}
    assert found == pytest.approx(ap | {"all": statistics.mean(ap.values())})


def test_judgment_pool(spark, tables):
    folder, names, judged, runs = tables
    for depth in (1, 5, 100):
        ranks = defaultdict(list)
        for (_, q), hits in submitted(runs, finite=False).items():
            for name, (rank, _) in hits.items():
                if rank <= depth and (q, name) not in judged and name in names:
                    ranks[q, name].append(rank)
        found = {(r.query_id, r.doc_name): (r.n_runs, r.best_rank) for r in eval_jobs.build_judgment_pool(spark, folder, depth).collect()}
        assert found == {key: (len(by), min(by)) for key, by in ranks.items()}


def hits_of_topics(spark, relevant, topics=30, seed=2):
    rng = random.Random(seed)
    rows = []
    for q in range(topics):
        for rank in range(1, 21):
            good = relevant(q, rank, rng)
            rows.append((str(q), rank, good, 30.0 - rank, rng.gauss(3.0 if good else 0.0, 1.0), None))
    return spark.createDataFrame(rows, "query_id string, bm25_rank int, relevant boolean, old double, telling double, missing double")


def ranking(hits):
    return {(r.query_id, r.bm25_rank): (r.new_rank, r.score) for r in learning.learned_ranking(hits, ["old", "telling", "missing"], "bm25_rank").collect()}


def test_learned_ranking_finds_the_telling_score(spark):
    hits = hits_of_topics(spark, lambda q, rank, rng: rng.random() < 0.2)
    found = ranking(hits)
    assert found == ranking(hits.repartition(7))
    mean = lambda rows: statistics.mean(rows)
    relevant = [(r.query_id, r.bm25_rank) for r in hits.where("relevant").collect()]
    assert mean(found[key][0] for key in relevant) < 4 < 8 < mean(rank for _, rank in relevant)
    # A topic's own judgments never change its ranking.
    flipped = hits.withColumn("relevant", F.when(F.col("query_id") == "7", ~F.col("relevant")).otherwise(F.col("relevant")))
    again = ranking(flipped)
    assert [again["7", i] for i in range(1, 21)] == [found["7", i] for i in range(1, 21)] and again != found


@pytest.mark.parametrize("relevant", [True, False])
def test_learned_ranking_without_contrast_keeps_the_order(spark, relevant):
    found = ranking(hits_of_topics(spark, lambda q, rank, rng: relevant, topics=6))
    assert all(new == old for (_, old), (new, _) in found.items())
