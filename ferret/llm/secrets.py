"""Find secrets in texts through a trigram index.

Each rule's regular expression implies a Boolean query over trigrams that every match
must contain.  The texts of a batch get an inverted index (trigram to texts) of the
trigrams that the rules ask for; intersecting and uniting its postings leaves the
candidates that the expression itself verifies.  A rule without a mandatory trigram
reads every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferret.context import ship_package


@dataclass(frozen=True)
class Rule:
    """A named pattern; matches whose ``group`` is shorter than ``shortest`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Further kinds of credentials, in the formats that their issuers publish.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("bearer", r"(?i:bearer) [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,15}://[^\s/:@]+:[^\s/:@]{3,}@"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that every match contains: all items must hold, an item holds if one of its sets is contained.

    Letters are lower-cased, as the index is.  Literal runs that an expression must pass through
    are mandatory; a choice between alternatives becomes an item with a set for each.
    """
    items: list[list[frozenset[str]]] = []

    def close(run: str) -> None:
        if len(run) > 2:
            items.append([frozenset(run[i : i + 3] for i in range(len(run) - 2))])

    def walk(nodes, run: str) -> str:
        for kind, value in nodes:
            if kind is op.LITERAL:
                run += chr(value).lower()
            elif kind is op.SUBPATTERN:
                run = walk(value[3], run)
            else:
                close(run)
                run = ""
                if kind is op.BRANCH:
                    choices = [trigrams_of(branch) for branch in value[1]]
                    if all(choices):
                        items.append(choices)
                elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                    close(walk(value[2], ""))
        return run

    def trigrams_of(nodes) -> frozenset[str]:
        literal = "".join(chr(v).lower() if k is op.LITERAL else "\0" for k, v in nodes)
        return frozenset(g for g in (literal[i : i + 3] for i in range(len(literal) - 2)) if "\0" not in g)

    close(walk(parser.parse(pattern, re.ASCII), ""))
    return items


class TrigramIndex:
    """Inverted index of a batch of texts for the given trigrams."""

    def __init__(self, texts: list[str], trigrams: frozenset[str]):
        self.everything = set(range(len(texts)))
        self.postings = {g: set() for g in trigrams}
        for place, text in enumerate(texts):
            folded = text.lower()
            for g in trigrams:
                if g in folded:
                    self.postings[g].add(place)

    def candidates(self, query: list[list[frozenset[str]]]) -> list[int]:
        """Places of the texts that satisfy a trigram query, in order."""
        found = self.everything
        for choices in query:
            found = found & set().union(*(set.intersection(*(self.postings[g] for g in grams)) for grams in choices))
        return sorted(found)


def find_spans(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All secrets of every text: (key, ``spans`` array of kind, start, end), offsets in code points, end exclusive.

    Matches of one rule do not overlap, those of different rules may.  Spans are ordered by
    start, then by the order of the rules.  A null text has none; every row gives one row.
    """
    ship_package(docs.sparkSession)
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = frozenset(g for query in queries for choices in query for grams in choices for g in grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = part.column(1).fill_null("").to_pylist()
                index = TrigramIndex(texts, trigrams)
                spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for order, (rule, query, expression) in enumerate(zip(rules, queries, compiled, strict=True)):
                    for place in index.candidates(query):
                        for match in expression.finditer(texts[place]):
                            if len(match[rule.group]) >= rule.shortest:
                                spans[place].append((match.start(), order, match.end()))
                rows = [[{"kind": rules[o].kind, "start": a, "end": b} for a, o, b in sorted(found)] for found in spans]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, kind)], ["key", "spans"])

    rows = docs.select(docs[key].alias("key"), docs[text])
    schema = f"key {docs.schema[key].dataType.simpleString()}, spans array<struct<kind: string, start: int, end: int>>"
    return rows.mapInArrow(run, schema).select(F.col("key").alias(key), "spans")
