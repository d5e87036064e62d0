"""Word hashes and word-shingle sets of whole Arrow text columns, computed with numpy.

Words are runs of bytes other than space and U+0009..U+000D, with A-Z lower-cased.
A word's hash is a polynomial over its bytes, taken from running sums over the
column's buffer, so no word is ever cut out as an object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text is hashed on its own.
SLICE = 1 << 21

_rng = np.random.default_rng(20240101)
_odd = lambda n: _rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_HASH, PLACE_HASH = _odd(256), _odd(64)
BASE = int(_odd(1)[0])
CASED_BYTE_HASH = BYTE_HASH.copy()
BYTE_HASH[ord("A") : ord("Z") + 1] = BYTE_HASH[ord("a") : ord("z") + 1]
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_HASH[SPACE] = CASED_BYTE_HASH[SPACE] = 0


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE)
        _POWERS.update(up=_powers(size, BASE), down=_powers(size, pow(BASE, -1, 2**64)))
    return _POWERS["up"][:n], _POWERS["down"][:n]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets within them) of consecutive rows; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, byte_hash: np.ndarray = BYTE_HASH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for every row the number of words before it (one more at the end).

    ``CASED_BYTE_HASH`` tells A-Z from a-z.
    """
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_hash[data] * up, out=sums[1:])
    hashes = mix64((sums[ends] - sums[begins]) * down[begins] if len(begins) else np.zeros(0, np.uint64))
    return hashes, np.searchsorted(begins, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its shingles of ``width`` words.

    A text of fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, rows = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            runs += words[i : i + len(runs)] * PLACE_HASH[i]
        runs = mix64(runs)
        for first, last in zip(rows[:-1], rows[1:], strict=True):
            if last - first >= width:
                yield np.unique(runs[first : last - width + 1])
            elif last > first:
                short = words[first:last] * PLACE_HASH[: last - first]
                yield mix64(np.array([short.sum() + np.uint64(last - first)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
