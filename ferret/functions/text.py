"""Text analysis: letter tokens, stop words, the token cap and stemming.

The analysis chain is expressed as array column functions, so it runs inside the
JVM's generated code; only stemming crosses into Python, in Arrow batches with a
cache of distinct words.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column

from ferret.context import ship_package
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferret.functions.porter import cached_stem, stem_array
from ferret.functions.slices import list_array, sliced_udf

# A token is a run of Unicode letters; runs longer than this are cut into pieces.
MAX_TOKEN_LENGTH = 255
# Tokens of a field beyond this count are not indexed (None keeps all).
DEFAULT_MAX_TOKENS = 10_000

_LETTER_RUN = r"\p{L}{1,%d}" % MAX_TOKEN_LENGTH


def letter_tokens(col: Column | str) -> Column:
    """Array of lower-cased letter runs of a string column, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(_LETTER_RUN), 0), lambda t: F.lower(t))


@dataclass(frozen=True)
class Analyzer:
    """How text becomes index terms.

    ``stop_words`` are removed (compared lower-cased) without leaving position
    gaps; ``max_tokens`` keeps only the first kept tokens of a field; ``stem``
    applies the Porter stemmer.
    """

    stop_words: tuple[str, ...] = ()
    stem: bool = True
    max_tokens: int | None = DEFAULT_MAX_TOKENS

    @staticmethod
    def of(stop_words=None, stem: bool = True, max_tokens: int | None = DEFAULT_MAX_TOKENS) -> "Analyzer":
        words = tuple(sorted({w.lower() for w in (stop_words or ())}))
        return Analyzer(words, bool(stem), max_tokens)

    def tokens(self, col: Column | str) -> Column:
        """Kept tokens before stemming: letter runs, minus stop words, capped."""
        toks = letter_tokens(col)
        if self.stop_words:
            stops = F.array(*[F.lit(w) for w in self.stop_words])
            toks = F.filter(toks, lambda t: ~F.array_contains(stops, t))
        if self.max_tokens is not None:
            toks = F.slice(toks, 1, int(self.max_tokens))
        return toks

    def terms(self, col: Column | str) -> Column:
        """Index terms of a text column: ``tokens`` then, if enabled, stems."""
        toks = self.tokens(col)
        return stem_array(toks) if self.stem else toks

    def term_of(self, col: Column | str) -> Column:
        """Index term of a single token column."""
        c = F.col(col) if isinstance(col, str) else col
        return stem_array(F.array(c))[0] if self.stem else c

    # Per-row helper used where character offsets are needed.
    def token_offsets(self, text: str | None) -> list[tuple[str, int]]:
        if not text:
            return []
        out: list[tuple[str, int]] = []
        stops = set(self.stop_words)
        for m in regex.finditer(r"\p{L}+", text):
            run, start = m.group(0), m.start()
            for i in range(0, len(run), MAX_TOKEN_LENGTH):
                tok = run[i : i + MAX_TOKEN_LENGTH].lower()
                if tok in stops:
                    continue
                out.append((tok, start + i))
                if self.max_tokens is not None and len(out) >= self.max_tokens:
                    return out
        return out


_OFFSETS_TYPE = T.ArrayType(
    T.StructType([T.StructField("term", T.StringType()), T.StructField("start", T.IntegerType())])
)


def term_offsets(analyzer: Analyzer, col: Column | str) -> Column:
    """Array of struct(term, start): each kept token's term and its first letter's offset."""
    ship_package()

    def offsets(texts: pa.Array) -> pa.Array:
        lengths, terms, starts = [], [], []
        for text in texts.to_pylist():
            found = analyzer.token_offsets(text)
            lengths.append(len(found))
            terms += [cached_stem(token) if analyzer.stem else token for token, _ in found]
            starts += [start for _, start in found]
        return list_array(lengths, pa.StructArray.from_arrays([pa.array(terms, pa.string()), pa.array(starts, pa.int32())], ["term", "start"]))

    return sliced_udf(offsets, _OFFSETS_TYPE)(F.col(col) if isinstance(col, str) else col)


def quantize_length(n: Column) -> Column:
    """Keep the three highest significant bits of a positive count (9 -> 8, 100 -> 96)."""
    bits = F.length(F.bin(n.cast("long"))) - 1
    shift = F.greatest(bits - 2, F.lit(0))
    unit = F.pow(F.lit(2.0), shift)
    return (F.floor(n.cast("double") / unit) * unit).cast("long")


def length_column(n_tokens: Column, lengths: str = "exact") -> Column:
    """Document length as scoring uses it: exact, or quantized with 1 for an empty document."""
    if lengths == "exact":
        return n_tokens.cast("double")
    if lengths == "quantized":
        return F.when(n_tokens <= 0, F.lit(1.0)).otherwise(quantize_length(n_tokens).cast("double"))
    raise ValueError(f"lengths must be 'exact' or 'quantized', not {lengths!r}")


def chunk_text(text: str | None, size: int) -> list[str]:
    """Split text into pieces of about ``size`` characters at white space.

    From the current start: with fewer than ``size`` characters left, the rest is
    the last piece; otherwise the piece ends before the first white space at an
    offset in [size - 1, size + 20), or after ``size`` characters when there is
    none, and the next piece starts after that white space (or at the cut).
    """
    if size < 2:
        raise ValueError("size must be at least 2")
    if not text:
        return []
    out = []
    start = 0
    n = len(text)
    while True:
        if n - start < size:
            out.append(text[start:])
            return out
        cut = None
        for off in range(size - 1, size + 20):
            if start + off >= n:
                break
            if text[start + off].isspace():
                cut = start + off
                break
        if cut is None:
            out.append(text[start : start + size])
            start += size
        else:
            out.append(text[start:cut])
            start = cut + 1
        if start >= n:
            return out


def chunks(col: Column | str, size: int) -> Column:
    """array<string> of :func:`chunk_text` pieces of a text column."""
    ship_package()

    def split(texts: pa.Array) -> pa.Array:
        return pa.array([chunk_text(text, size) for text in texts.to_pylist()], pa.list_(pa.string()))

    return sliced_udf(split, T.ArrayType(T.StringType()))(F.col(col) if isinstance(col, str) else col)
