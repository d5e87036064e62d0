"""Parsers of the raw tables on small hand-made inputs with odd rows."""

from __future__ import annotations

import datetime

from ferret.sources.judgments import read_qrels, read_run
from ferret.sources.trec import read_topics, read_trec_docs


def test_trec_records(spark):
    # Made-up collection file: padded name, lower-case tags, a record without a name,
    # a record without an end tag, CRLF line ends and text before the first record.
    content = (
        "junk\n<DOC>\n<DOCNO>  ab-1 </DOCNO>\n<TEXT>\nhello\r\n</TEXT>\n</DOC>\n"
        "<doc>\n<TEXT>\nno name\n</TEXT>\n</doc>\n"
        " <DOC> \n<docno>X2</docno>\nline one\nline two\n"
        "<DOC>\n<DOCNO>X3</DOCNO>\n</DOC>\ntrailing\n"
    )
    df = spark.createDataFrame([("f.sgml", datetime.datetime(2024, 1, 1), content)], "path string, modified_at timestamp, content string")
    parsed = read_trec_docs(df)
    rows = {r["record_no"]: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 3, 4]
    assert rows[1]["doc_name"] == "AB-1" and rows[1]["markup"] == "<TEXT>\nhello\n</TEXT>"
    assert rows[3]["doc_name"] == "X2" and rows[3]["markup"] == "line one\nline two"
    assert rows[4]["markup"] == ""
    assert [(r["path"], r["record_no"]) for r in parsed.rejected.collect()] == [("f.sgml", 2)]


def test_topics_crlf(spark):
    content = "<top>\r\n<num> Number: 7 \r\n<title>  Hello World \r\n\r\n<desc> Description:\r\nfirst line\r\n  second \r\n\r\n<narr> Narrative:\r\nnot this\r\n</top>\r\n"
    t = read_topics(spark.createDataFrame([("t", content)], "path string, content string")).collect()
    assert [(r["query_id"], r["title"], r["description"]) for r in t] == [("7", "Hello World", "first line second")]


def test_qrels(spark):
    lines = ["# comment", "", "1 0 doc-a 0", "1 0 DOC-A -1 ", "1\t0\tdoc-b\t0", "2 0 d", "3 0 z 2"]
    df = spark.createDataFrame([("q", i + 1, l) for i, l in enumerate(lines)], "path string, line_no long, line string")
    p = read_qrels(df)
    got = {(r["query_id"], r["doc_name"]): r["relevant"] for r in p.rows.collect()}
    assert got == {("1", "DOC-A"): True, ("1", "DOC-B"): False, ("3", "Z"): True}
    assert p.rejected.count() == 3


def test_runs(spark):
    lines = ["1 Q0 d1 0 1.5 tag", "1 Q0 d2 x 1.0 tag", "1 Q0 d3 2 y tag", "1 Q0 d4 3 1.0", " 1\tQ0  d5 4 -2 tag "]
    df = spark.createDataFrame([("r", i + 1, l) for i, l in enumerate(lines)], "path string, line_no long, line string")
    p = read_run(df)
    got = [(r["doc_name"], r["rank"], r["score"], r["tag"]) for r in p.rows.orderBy("line_no").collect()]
    assert got == [("D1", 0, 1.5, "tag"), ("D5", 4, -2.0, "tag")]
    assert p.rejected.count() == 3
