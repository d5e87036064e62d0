"""Inputs at the edges of the raw formats, and tables stored as folders."""

from __future__ import annotations

from ferret.functions.html import page_text
from ferret.operators.index import build_index
from ferret.functions.text import Analyzer
from ferret.sources.trec import read_topics, read_trec_docs
from ferret.streaming.crawl_links import stream_crawl_links
from sample_files import trec_file


def test_narrative_right_after_the_description_line_is_dropped(spark):
    text = "<top>\n<num> Number: 1\n<title> t\n<desc> Description:\n<narr> Narrative:\nnot this\n</top>\n"
    assert read_topics(spark.createDataFrame([("f", text)], "path string, content string")).first().description == ""


def test_blank_last_line_of_a_record_stays(spark):
    text = "<DOC>\n<DOCNO>a</DOCNO>\nx\n\n</DOC>\n<DOC>\n<DOCNO>b</DOCNO>\ny\n"
    rows = read_trec_docs(spark.createDataFrame([("f", text)], "path string, content string")).rows.collect()
    assert {r.doc_name: r.markup for r in rows} == {"A": "x\n", "B": "y"}


def test_table_and_list_elements_separate_words():
    assert page_text("<th>A</th><th>B</th><dd>C</dd><pre>D</pre><b>E</b>F")[1] == "A B C D EF"


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<a href='/b'>b</a>"
    rows = [(str(i), "response", f"http://h{i}.example/a", bytearray(page)) for i in range(4)]
    crawl = spark.createDataFrame(rows, "record_id string, record_type string, target_uri string, payload binary")
    crawl.repartition(3).write.parquet(f"{tmp_path}/in/crawl_records.parquet")
    edges = stream_crawl_links(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {(r.src, r.dst) for r in edges.collect()} == {(f"http://h{i}.example/a", f"http://h{i}.example/b") for i in range(4)}


def test_postings_of_a_term_in_every_document_spread_over_files(spark, tmp_path):
    files = [(f"f{i}", trec_file([(f"d{i}", "common " * 3 + f"w{i}")])) for i in range(400)]
    table = spark.createDataFrame(files, "path string, content string").repartition(4)
    index, _ = build_index(table, f"{tmp_path}/index", Analyzer.of(None, False))
    written = spark.read.parquet(f"{tmp_path}/index/postings").where("term = 'common'")
    assert written.count() == 400
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index.save(f"{tmp_path}/again")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert spark.read.parquet(f"{tmp_path}/again/postings").where("term = 'common'").selectExpr("input_file_name() f").distinct().count() > 1
