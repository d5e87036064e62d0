"""Tokens, secrets, vectors, archives, page text and classifiers on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ferret.llm import archives, byte_pairs, jobs, page_text, quality, secrets, toxicity, vectors

ODD_TEXTS = [None, "", "It's 12³ ½ Ⅷ\x1c \x1d x_y", "a" * 700, " " * 300 + "x", "　日本語 😀😀\n\n  end ", "%%%" * 90]


def test_tokens_equal_the_reference_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "ids long, text string")
    for r in byte_pairs.tokenize(docs, path).collect():
        text = ODD_TEXTS[r.row.ids] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_secrets_found_through_the_index(spark):
    # Made-up credentials.
    texts = [None, "", "é Token = 'abc.DEF' x", "password: short", "AKIA" + "Q" * 16, "AKIA123", "ff" * 12, "see https://me:hunter22@host.example/"]
    found = secrets.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert [spans[i] for i in (0, 1, 3, 5)] == [[], [], [], []]
    assert spans[2] == [("assign", 2, 18)] and spans[4] == [("access", 0, 20)] and spans[6] == [("hex", 0, 24)] and spans[7][0][0] == "url_login"


def test_the_index_hides_no_secret(spark):
    # Made-up texts of pieces of credentials in random order, so that many nearly match.
    pieces = ["password", "PassWd", "api_key", "apikey", "Token", "secret", "=", ":", " ", "'", '"', "AKIA", "Q7" * 9, "abc", "0f" * 13, "é", "\n", "x.y=z-", "bearer "]
    rng = np.random.default_rng(4)
    texts = ["".join(pieces[i] for i in rng.integers(0, len(pieces), 12)) for _ in range(1500)]
    found = secrets.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    for r in found.collect():
        spans = [(m.start(), order, m.end()) for order, rule in enumerate(rules)
                 for m in re.finditer(rule.pattern, texts[r.doc_id], re.ASCII) if len(m[rule.group]) >= rule.shortest]
        assert [(s.start, s.kind, s.end) for s in r.spans] == [(a, rules[o].kind, b) for a, o, b in sorted(spans)]


def test_url_logins_of_any_length_are_found(spark):
    # A made-up token.
    url = f"https://{'u' * 100}:{'t0' * 100}@"
    found = secrets.find_spans(spark.createDataFrame([(1, f"see {url}host.example/")], "doc_id long, text string")).first()
    assert ("url_login", 4, 4 + len(url)) in [(s.kind, s.start, s.end) for s in found.spans]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(150, 16)), 4, 0) + rng.normal(scale=0.12, size=(600, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0])]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95) & ~np.eye(600, dtype=bool)
    found = {r.vec_id: r.n_links for r in vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {i: int(n) for i, n in enumerate(links.sum(1))} | dict.fromkeys(range(900, 905), 0)


def test_nearest_centres_hold_few_distances_at_once():
    rows, centres = np.random.default_rng(3).normal(size=(20_000, 8)), np.random.default_rng(4).normal(size=(2_000, 8))
    tracemalloc.start()
    found = vectors.nearest(rows, centres)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # all distances together take 320 MB
    assert (found[-50:] == ((rows[-50:, None] - centres) ** 2).sum(2).argmin(1)).all()


def test_vectors_of_extreme_components_link(spark):
    rows = [(1, [1e-200, 2e-200]), (2, [1e200, 2e200]), (3, [1.0, 2.0]), (4, [5e-324, 0.0]), (5, [1e308, 1e-308]), (6, [-1e308, 0.0])]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_vectors_link_within_each_dimension(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [3.0, 0.1, 0.0]), (6, [1.0])]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (0, 2), 3: (1, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_vector_components_match_brute_force_on_chains_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 48)
    rng = np.random.default_rng(5)
    # Chains of five points on arcs, neighbours linked and others not, under ids in random order.
    ends = np.linalg.qr(rng.normal(size=(120, 16, 2)))[0]
    angles = np.arange(5) * 0.3
    points = (np.cos(angles)[:, None] * ends[:, None, :, 0] + np.sin(angles)[:, None] * ends[:, None, :, 1]).reshape(-1, 16)
    points = points[rng.permutation(600)]
    links = points @ points.T >= 0.95
    component = np.arange(600)
    for _ in range(600):
        component = np.where(links, component, 600).min(1)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (int(links[i].sum()) - 1, int(component[i]), component[i] == i) for i in range(600)}


@pytest.mark.parametrize("range_bytes", [64, 1 << 20])
def test_archives_round_trip_for_any_split(spark, tmp_path, range_bytes):
    pages = [(i, f"http://h.example/{i}", t) for i, t in enumerate([None, "", "short", "short", "é" * 80, "é" * 80, "<p>" + "x" * 5000])]
    files = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/warc")
    read = {r.page_id: r for r in archives.read_archives(files, f"{tmp_path}/warc", range_bytes).collect()}
    assert {i: r.refers_to for i, r in read.items()} == {0: None, 1: None, 2: None, 3: None, 4: None, 5: 4, 6: None}
    assert all(bytes(r.payload).decode() == (pages[i][2] or "") for i, r in read.items() if r.record_type == "response")
    payloads = {i: (text or "").encode() for i, _, text in pages}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in read.items()} == {
        i: (len(p), hashlib.sha256(p).hexdigest()) for i, p in payloads.items()}


def test_page_text_keeps_the_article_only(spark):
    def page(i):
        said = " ".join(f"w{i}x{j}" for j in range(30))
        return f"<html><title>t</title><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>T {i}</h1><p>A &amp; {said}<p>{said}</article><footer>F</footer>"

    pages = spark.createDataFrame([(i, "u", page(i)) for i in range(40)] + [(99, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages, page_text.learn_nodes(pages)).collect()}
    assert found[99] == "" and re.fullmatch(r"T 7\nA & (w7x\d+ ?)+\n(w7x\d+ ?)+", found[7])


@pytest.mark.parametrize("code", ["for(i=0;i<n;i++){f()}", "s='<!--'", "s=\"<p title='\"", ""])
def test_text_after_a_script_is_read(code):
    page = page_text.Page(f"<body><script>{code}</script><article><p>Some text</article><style>a<b{{}}</style><p>More")
    assert page.blocks(np.ones(len(page.tags), bool)) == "Some text\nMore"


@pytest.mark.parametrize(("source", "text"), [
    ("<html><head><title>T</title><body><p>Some<br>text", "Some text"),
    ("<head><meta charset=utf-8><script>x</script><h1>Some</h1>text", "Some\ntext"),
    ("<head><title>T</title>Some text", "Some text"),
    ("<head><noscript><img src=x></noscript><style>a</style></head>Some <b>text</b> <i>here</i><div>More</div> end", "Some text here\nMore\nend"),
    ("Some text", "Some text"), ("", ""), ("  \n ", ""),
])
def test_pages_without_optional_tags_are_read(source, text):
    page = page_text.Page(source)
    assert page.blocks(np.ones(len(page.tags), bool)) == text


def test_links_straight_in_the_body_are_dropped(spark):
    said = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    page = lambda i, around="": f"<html><body>{around}<nav><a href=/>Home</a></nav><article><p>{said(i)}<p>{said(-i)}</article>{around}</body>"
    rows = [(i, "u", page(i)) for i in range(40)] + [(99, "u", page(99, "<a href=/>Home</a> | <a href=/a>About us</a>")), (100, "u", said(100))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages, page_text.learn_nodes(pages)).collect()}
    assert found[99] == f"{said(99)}\n{said(-99)}" and found[100] == said(100)


def test_lexicon_accepts_one_edit():
    lexicon = toxicity.Lexicon(["clown", "bad"])
    kinds = {w: lexicon[w] for w in ("clown", "clwn", "cloown", "clawn", "clow", "lown", "clo", "bad", "bat", "", "other")}
    assert kinds == {"clown": 1, "clwn": 2, "cloown": 2, "clawn": 2, "clow": 2, "lown": 2, "clo": 0, "bad": 1, "bat": 0, "": 0, "other": 0}


def test_lexicon_keeps_frequent_insults_and_leaves_out_copies(spark):
    # Made-up texts: an insult that follows three words only, and copies of one toxic text.
    rng = np.random.default_rng(2)
    said = lambda n: " ".join(f"w{chr(97 + i // 20)}{chr(97 + i % 20)}" for i in rng.integers(0, 400, n))
    rows = [(f"{said(5)} {('you', 'an', 'such')[i % 3]} idiot {said(5)}", 1) for i in range(60)]
    rows += [("never seen elsewhere but often sent", 1)] * 40 + [(f"{said(6)} you an such {said(6)}", 0) for _ in range(400)]
    assert toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int")) == ["idiot"]


def test_grades_are_learned_in_order():
    rng = np.random.default_rng(3)
    x = rng.random((600, 20)).astype(np.float32)
    grades = np.digitize(x[:, 0], [0.3, 0.7])
    model = quality.fit_grades(x[:400], grades[:400], 2)
    tails = model.tails(x[400:])
    assert (np.diff(model.thresholds) > 0).all() and ((tails > 0.5).sum(1) == grades[400:]).mean() > 0.85


def held_out_rows(spark, data_dir, scored, label):
    """(score, label) of the labelled documents that no model learns from."""
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = scored.join(labels, "doc_id").where("label is not null and crc32(cast(doc_id as string)) % 5 = 0").select("score", "label").collect()
    return np.array(rows, float).T


def test_toxicity_on_held_out_labels(spark, data_dir):
    score, toxic = held_out_rows(spark, data_dir, jobs.toxicity_scores(spark, f"{data_dir}/sf0.1"), "toxic")
    found = score >= 0.5
    assert toxic.sum() > 50 and toxic[found].mean() > 0.9 and found[toxic == 1].mean() > 0.9


def test_quality_on_held_out_labels(spark, data_dir):
    graded = jobs.quality_grades(spark, f"{data_dir}/sf0.1").withColumnRenamed("good_chance", "score")
    score, good = held_out_rows(spark, data_dir, graded, "quality")
    kept = score >= 0.5
    assert (good == 0).sum() > 50 and kept[good == 1].mean() > 0.95 and kept[good == 0].mean() < 0.35
