"""Result listings, set lengths, field statistics, rating errors and ranked crawl pages on made-up tables."""

from __future__ import annotations

import datetime
import math
import statistics

import pytest
from pyspark.sql import functions as F
from sample_files import topic_file

from ferret.functions.html import page_meta, page_text
from ferret.plans import graph_jobs, index_jobs, search_jobs

WHEN = datetime.datetime(2024, 1, 1)


def record(name, title, body):
    return f"<DOC>\n<DOCNO>{name}</DOCNO>\n<TITLE>{title}</TITLE>\n<TEXT>\n{body}\n</TEXT>\n</DOC>\n"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    one = record("A", "Cats &amp; Dogs", "cat dog cat") + record("SAME", "", "Fish and CAT " + "long text " * 40) + record("SAME", "Second", "cat")
    two = record("B", "Nothing here", "bird") + record("C", "cat", "") + record("D", "Frogs", "frog cat frog dog dog")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write([("c/1", WHEN, one), ("c/2", WHEN, two)], "path string, modified_at timestamp, content string", "corpus_files")
    write([("t/1", topic_file([("1", "cat"), ("2", "dog frog"), ("3", "unknown")]))], "path string, content string", "topic_files")
    write([("q", i, line) for i, line in enumerate(["1 0 A 1", "2 0 D 1", "2 0 A 0"])], "path string, line_no long, line string", "qrel_lines")
    return folder


def test_listing_shows_the_fields_of_each_hit(spark, folder):
    rows = search_jobs.list_search_results(spark, folder, model="bm25").orderBy("query_id", "rank").collect()
    plain = search_jobs.bm25_top_k(spark, folder).orderBy("query_id", "rank").collect()
    key = lambda r: (r.query_id, r.rank, r.path, r.record_no, r.doc_name)
    assert list(map(key, rows)) == list(map(key, plain)) and {r.query_id for r in rows} == {"1", "2"}
    titles = {(r.path, r.record_no): r.title for r in rows}
    assert titles["c/1", 1] == "Cats & Dogs" and titles["c/1", 2] == "" and titles["c/1", 3] == "Second"
    summaries = {(r.path, r.record_no): r.summary for r in rows}
    assert summaries["c/1", 1] == "cat dog cat" and summaries["c/1", 2].startswith("Fish and CAT long") and len(summaries["c/1", 2]) <= 200
    only = search_jobs.list_search_results(spark, folder, fields=("body",), model="bm25", k=1)
    assert only.columns[-1] == "body" and {r.rank for r in only.collect()} == {1}
    with pytest.raises(ValueError):
        search_jobs.list_search_results(spark, folder, fields=("author",))


def test_set_lengths(spark, folder):
    scores = lambda df: {(r.query_id, r.path, r.record_no): r.score for r in df.collect()}
    plain = scores(search_jobs.bm25_top_k(spark, folder))
    own = index_jobs.document_lengths(spark, folder).where("dl > 0").select("path", "record_no", F.col("dl").alias("length"))
    assert scores(search_jobs.search_with_set_lengths(spark, folder, own)) == pytest.approx(plain)
    one = own.where("path = 'c/1' and record_no = 1").withColumn("length", F.lit(1000.0))
    held_back = scores(search_jobs.search_with_set_lengths(spark, folder, one))
    changed = {key for key in plain if held_back[key] != pytest.approx(plain[key])}
    assert changed == {key for key in plain if key[1:] == ("c/1", 1)} and changed
    flat = scores(search_jobs.search_with_set_lengths(spark, folder, one, b=0.0))
    assert flat == pytest.approx(scores(search_jobs.bm25_top_k(spark, folder, b=0.0)))


def test_field_statistics(spark, folder):
    rows = {r.field: r for r in index_jobs.field_statistics(spark, folder).collect()}
    common = index_jobs.collection_stats(spark, folder).first()
    assert (rows["body"].n_docs, rows["body"].total_length) == (common.n_docs, common.cl) and rows["body"].avg_length == pytest.approx(common.avg_dl)
    assert (rows["title"].n_docs, rows["title"].n_with_field, rows["title"].total_length) == (6, 5, 7.0)


def test_several_fields_share_an_index(spark, folder):
    vectors = {(r.path, r.record_no): r.vector for r in index_jobs.term_vectors(spark, folder, fields=("body", "title"), stem=False).collect()}
    # The body starts with the title, so words of a title count once for each field.
    assert vectors["c/2", 2] == {"cat": 2} and vectors["c/2", 3] == {"frogs": 2, "frog": 2, "cat": 1, "dog": 2}


def test_ranked_crawl_pages(spark, tmp_path):
    def response(n, url, body, day=1, kind="text/html", status="200 OK"):
        payload = f"HTTP/1.1 {status}\r\nContent-Type: {kind}\r\n\r\n{body}".encode()
        return (f"<urn:{n}>", "w", n, "response", url, datetime.datetime(2024, 1, day), "application/http", bytearray(payload))

    link = lambda *urls: "".join(f'<a href="{u}">x</a>' for u in urls)
    rows = [
        response(1, "http://a.example/", "<title>Old</title>" + link("/b")),
        response(2, "http://a.example/", "<title>New  home</title>" + link("/b", "/b", "/c", "/"), day=2),
        response(3, "http://a.example/b", link("http://a.example/", "http://gone.example/")),
        response(4, "http://a.example/c", "GIF", kind="image/gif"),
    ]
    schema = "record_id string, warc_file string, offset long, record_type string, target_uri string, warc_date timestamp, content_type string, payload binary"
    spark.createDataFrame(rows + rows[:2], schema).write.parquet(f"{tmp_path}/crawl_records.parquet")
    found = {r.url: r for r in graph_jobs.rank_crawled_pages(spark, str(tmp_path)).collect()}
    shown = {url: (r.in_links, r.fetched, r.title) for url, r in found.items()}
    assert shown == {
        "http://a.example/": (1, True, "New home"), "http://a.example/b": (1, True, ""),
        "http://a.example/c": (1, True, None), "http://gone.example/": (1, False, None),
    }
    # The scores are the fixed point of the surfer's walk, scaled to sum to 1.
    rank = dict.fromkeys(found, 0.25)
    links = {"http://a.example/": ["http://a.example/b", "http://a.example/c"], "http://a.example/b": ["http://a.example/", "http://gone.example/"]}
    for _ in range(75):
        rank = {u: 0.15 / 4 + 0.85 * sum(rank[s] / len(to) for s, to in links.items() if u in to) for u in rank}
    assert {u: r.score for u, r in found.items()} == pytest.approx({u: v / sum(rank.values()) for u, v in rank.items()}, abs=1e-8)


def test_scripts_and_comments_hide_only_themselves():
    page = "<title>T</title><script>if (a <!-- b) x()</script><p>Hello</p><!-- <script> --><p>World</p><style><!-- p{} --></style><meta name=A content=B>"
    assert page_text(page) == ("T", "T Hello World") and page_meta(page) == {"a": "b"}
