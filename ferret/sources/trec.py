"""Collection files and topic files in the SGML-like layout of test collections.

A collection file holds records ``<DOC> <DOCNO>name</DOCNO> ... </DOC>``; a topic
file holds blocks ``<top> <num> <title> <desc> <narr> </top>``.  Both are parsed
inside each file's row, with no shuffle: a file never leaves the task that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferret.context import jtrim
from ferret.sources import Parsed

# A line whose trimmed text is <DOC> (any case) starts a record; the split keeps
# the line end, so every record text starts with its newline.
_DOC_START = r"(?i)(?:^|\n)[\x00-\x09\x0B-\x20]*<doc>[\x00-\x09\x0B-\x20]*(?=\n|\z)"
# From the first line whose trimmed text is </DOC> to the end of the record text.
_DOC_END = r"(?is)\n[\x00-\x09\x0B-\x20]*</doc>[\x00-\x09\x0B-\x20]*(?:\n.*)?\z"
_DOCNO = r"(?is)<docno>(.*?)</docno>"
# Everything after the line that holds </DOCNO>.
_AFTER_DOCNO = r"(?is)</docno>[^\n]*\n(.*)\z"


def read_trec_docs(corpus_files: DataFrame) -> Parsed:
    """Split collection files into records: (path, record_no, doc_name, markup).

    A record starts at a ``<DOC>`` line and ends before the next ``</DOC>`` line,
    the next start or the end of the file.  Records are numbered 1, 2, ... within
    their file, counting every start.  ``doc_name`` is the trimmed, upper-cased
    text of ``<DOCNO>``; ``markup`` holds the original lines after the DOCNO line,
    joined by line feeds.  Records without a DOCNO are set aside in ``rejected``.
    """
    parts = corpus_files.select(
        "path",
        # The line end that closes the file starts no line of the last record.
        F.posexplode(F.split(F.regexp_replace("content", r"\r?\n\z", ""), _DOC_START, -1)).alias("record_no", "text"),
    ).where(F.col("record_no") > 0)
    body = F.regexp_replace(F.col("text"), _DOC_END, "")
    rec = parts.select(
        "path",
        F.col("record_no").cast("int").alias("record_no"),
        body.alias("body"),
    ).select(
        "path",
        "record_no",
        F.when(F.col("body").rlike(r"(?is)<docno>.*?</docno>"), F.upper(jtrim(F.regexp_extract("body", _DOCNO, 1)))).alias("doc_name"),
        F.regexp_replace(F.regexp_extract("body", _AFTER_DOCNO, 1), r"\r(?=\n)|\r\z", "").alias("markup"),
    )
    rows = rec.where(F.col("doc_name").isNotNull())
    rejected = rec.where(F.col("doc_name").isNull()).select(
        "path", "record_no", F.lit("record without DOCNO").alias("reason")
    )
    return Parsed(rows, rejected)


def read_topics(topic_files: DataFrame) -> DataFrame:
    """Parse topic files into (query_id, title, description), one row per topic.

    Line ends may be LF or CRLF.  ``query_id`` is the text after the first colon
    of the ``<num>`` line; ``title`` the rest of the ``<title>`` line; the
    description joins the trimmed, non-empty lines between ``<desc>`` and
    ``<narr>`` with single spaces.  The narrative is dropped; case is kept.
    """
    blocks = topic_files.select(
        F.explode(F.regexp_extract_all(F.regexp_replace("content", r"\r\n?", "\n"), F.lit(r"(?is)<top>(.*?)</top>"), 1)).alias("b")
    )
    num_line = F.regexp_extract("b", r"(?i)<num>([^\n]*)", 1)
    qid = jtrim(F.when(num_line.contains(":"), F.regexp_extract(num_line, r"^[^:]*:(.*)$", 1)).otherwise(num_line))
    title = jtrim(F.regexp_extract("b", r"(?i)<title>([^\n]*)", 1))
    before_narrative = F.regexp_replace("b", r"(?is)\n[^\n]*<narr>.*\z", "")
    desc_text = F.regexp_extract(before_narrative, r"(?is)<desc>[^\n]*\n(.*)\z", 1)
    desc = F.array_join(
        F.filter(F.transform(F.split(desc_text, "\n"), lambda s: jtrim(s)), lambda s: s != ""),
        " ",
    )
    return blocks.where(F.col("b").rlike(r"(?i)<num>")).select(
        qid.alias("query_id"), title.alias("title"), desc.alias("description")
    ).dropDuplicates(["query_id"])
