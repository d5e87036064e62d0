"""Byte-level BPE encoding and decoding of whole texts, as recursive SQL over token rows.

Every partition runs its own in-memory DuckDB.  A text is split by the vocabulary's
pattern; each distinct word becomes one row per byte, and a recursive query joins
neighbouring tokens with the merge table and contracts, word by word, the leftmost pair
of the lowest rank until no pair merges.  Decoding joins ids with the vocabulary and
puts the pieces of a text in order.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from base64 import b64decode
from collections.abc import Iterator
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ferret.context import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same splits for texts without rare characters, for the standard library's faster engine.
PLAIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
CACHED_WORDS = 1 << 19  # distinct words whose ids a worker remembers before it starts afresh
WORDS_AT_ONCE = 1 << 15  # distinct words that one recursive query encodes
TEXT_AT_ONCE = 1 << 20  # characters of texts handled together; a longer text is handled alone

# Contracting every occurrence of a word's lowest pair at once equals one contraction after
# another if no merge of the new token ranks before it; such pairs are marked repeatable.
# Of overlapping occurrences (a a a) every second one from the left is contracted.
ENCODE = """
with recursive step(word, pos, token, live) as (
    select word, pos, token, true from bytes_of_words
    union all
    (
        with paired as materialized (
            select word, pos, token, row_number() over tokens as place,
                   case when lead(word) over tokens = word then lead(token) over tokens end as next
            from step where live window tokens as (order by pos)
        ), ranked as materialized (
            select p.word, p.place, m.id, m.repeatable from paired p join merges m on m.first = p.token and m.second = p.next
        ), best as materialized (
            select word, min(id) as id from ranked group by word
        ), lowest as (
            select word, place, id, repeatable, place - row_number() over (order by place) as run from ranked join best using (word, id)
        ), chosen as materialized (
            select place, id from (
                select *, min(place) over (partition by word) as leftmost, min(place) over (partition by run) as start from lowest
            ) where place = leftmost or (repeatable and (place - start) % 2 = 0)
        )
        select p.word, p.pos, coalesce(c.id, p.token), b.id is not null
        from paired p
        left join best b on b.word = p.word
        left join chosen c on c.place = p.place
        where p.place - 1 not in (select place from chosen)
    )
)
select word, list(token order by pos) as ids from step where not live group by word
"""
DECODE = "select piece from ids join vocabulary using (id) order by pos"


def rare_characters() -> frozenset[str]:
    """Characters that the two split patterns treat differently: numerals that are no digits, and
    control characters that only Python counts as white space."""
    return frozenset("\x1c\x1d\x1e\x1f") | {c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No")}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens that merge into ``token``; other lengths mean that no merge forms it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(pairwise(parts)))
        if rank == math.inf:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """The pair of tokens that merges into each token: (first, second, id, repeatable).

    One pair per token is enough: merges inside a token's bytes run in the same order within any
    word as they do alone, so no other pair of the same bytes ever stands side by side.
    """
    pairs = ((last_merge(token, ranks), rank) for token, rank in ranks.items() if len(token) > 1)
    rows = [(ranks[parts[0]], ranks[parts[1]], rank) for parts, rank in pairs if len(parts) == 2]
    first, second, ids = np.array(rows or np.zeros((0, 3)), np.int32).T
    overtaken = np.concatenate([first[ids < first], second[ids < second]])
    return pa.table({"first": first, "second": second, "id": ids, "repeatable": ~np.isin(ids, overtaken)})


class Tokenizer:
    """One vocabulary in a private DuckDB connection."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        self.ranks, self.words, self.rare = ranks, {}, rare_characters()
        self.split, self.split_plain = regex.compile(PATTERN).findall, re.compile(PLAIN_PATTERN).findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": pa.array(ranks, pa.binary())})
        for name, rows in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("rows", rows)
            self.db.execute(f"create table {name} as select * from rows")
            self.db.unregister("rows")
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def learn(self, words: list[str]) -> None:
        """Encode words that are not remembered yet."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE]
            raw = [w.encode() for w in part]
            whole = [self.ranks.get(b) for b in raw]
            self.words.update({w: np.int32(i).tobytes() for w, i in zip(part, whole, strict=True) if i is not None})
            rest = [k for k, i in enumerate(whole) if i is None]
            if not rest:
                continue
            sizes = np.array([len(raw[k]) for k in rest])
            joined = np.frombuffer(b"".join(raw[k] for k in rest), np.uint8)
            self.db.register("bytes_of_words", pa.table({
                "word": np.repeat(np.array(rest, np.int32), sizes), "pos": np.arange(len(joined)), "token": self.byte_ids[joined],
            }))
            found = self.db.sql(ENCODE).to_arrow_table().combine_chunks()
            self.db.unregister("bytes_of_words")
            ids = found["ids"].combine_chunks()
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype(np.int32)
            for k, first, last in zip(found["word"].to_pylist(), ends[:-1], ends[1:], strict=True):
                self.words[part[k]] = flat[first:last].tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [self.split_plain(t) if self.rare.isdisjoint(t) else self.split(t) for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.learn([w for w in set().union(*split) if w not in self.words])
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        ids = np.frombuffer(b"".join(texts), np.int32)
        self.db.register("ids", pa.table({"pos": np.arange(len(ids), dtype=np.int32), "id": ids}))
        pieces = self.db.sql(DECODE).to_arrow_table()["piece"].cast(pa.large_binary()).combine_chunks()
        self.db.unregister("ids")
        # The pieces lie one after another, so a text's bytes are those from its first piece to its last.
        ends = np.cumsum([0, *(len(t) // 4 for t in texts)])
        starts = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset :][ends] if len(ids) else np.zeros_like(ends)
        joined = memoryview(pieces.buffers()[2] or b"")
        return [bytes(joined[first:last]) for first, last in pairwise(starts.tolist())]


_TOKENIZERS: dict[str, Tokenizer] = {}


def tokenize(docs: DataFrame, ranks_path: str, text: str = "text", carry: tuple[str, ...] | None = None) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``row`` (a struct of the ``carry`` columns, by default all, so names never clash), ``ids`` (binary:
    little-endian 32-bit token ids) and ``decoded`` (binary: the bytes the ids stand for).  A null
    text reads as empty and has no ids.  Special tokens are ordinary text.
    """
    ship_package(docs.sparkSession)
    ranks = read_ranks(ranks_path)
    tables = docs.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _TOKENIZERS.get(ranks_path) or _TOKENIZERS.setdefault(ranks_path, Tokenizer(*tables.value))
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            ends = np.cumsum([0, *map(len, texts)])
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + TEXT_AT_ONCE, "right")) - 1)
                ids = tokenizer.encode(texts[first:last])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(ids, pa.binary()), pa.array(tokenizer.decode(ids), pa.binary())],
                    ["row", "ids", "decoded"])
                first = last

    rows = docs.select(F.struct(*carry or docs.columns).alias("row"), docs[text].alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("ids", BinaryType()), StructField("decoded", BinaryType())]))
