"""Small collection and topic files for the tests."""

from __future__ import annotations


def trec_file(docs: list[tuple[str, str]]) -> str:
    """A collection file of (name, body text) records."""
    parts = []
    for name, body in docs:
        parts.append(f"<DOC>\n<DOCNO>{name}</DOCNO>\n<TEXT>\n{body}\n</TEXT>\n</DOC>\n")
    return "".join(parts)


def topic_file(topics: list[tuple[str, str]]) -> str:
    return "".join(
        f"<top>\n<num> Number: {q}\n<title> {t}\n\n<desc> Description:\nabout {t}\n\n<narr> Narrative:\nx\n</top>\n\n"
        for q, t in topics
    )
