"""The Porter (1980) suffix-stripping stemmer, as a vectorised Spark function.

Written from M. F. Porter, "An algorithm for suffix stripping", Program 14(3),
1980, with the two departures of the author's later reference version: step 2
maps ``bli`` to ``ble`` (instead of ``abli`` to ``able``) and adds ``logi`` to
``log``.  Words of one or two letters, and words with a letter outside a-z, are
returned unchanged.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ferret.context import ship_package
from ferret.functions.slices import list_array, sliced_udf
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VOWELS = frozenset("aeiou")


def _is_cons(w: str, i: int) -> bool:
    c = w[i]
    if c in _VOWELS:
        return False
    if c == "y":
        return i == 0 or not _is_cons(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    n = 0
    i = 0
    L = len(stem)
    while i < L and _is_cons(stem, i):
        i += 1
    while i < L:
        while i < L and not _is_cons(stem, i):
            i += 1
        if i >= L:
            break
        n += 1
        while i < L and _is_cons(stem, i):
            i += 1
    return n


def _has_vowel(stem: str) -> bool:
    return any(not _is_cons(stem, i) for i in range(len(stem)))


def _ends_double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    """*o: the stem ends cvc, where the last c is not w, x or y."""
    if len(w) < 3:
        return False
    if not (_is_cons(w, len(w) - 3) and not _is_cons(w, len(w) - 2) and _is_cons(w, len(w) - 1)):
        return False
    return w[-1] not in "wxy"


# Step 2 and step 3 suffix rules (suffix, replacement), as in the algorithm's
# published tables, with the reference-version changes bli->ble and logi->log.
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"),
]
_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", ""),
]
# Step 4 suffixes removed when m > 1 (ion only after s or t).
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
    "ism", "ate", "iti", "ous", "ive", "ize",
]


def _replace_longest(w: str, rules: list[tuple[str, str]], min_m: int) -> str:
    best = None
    for suf, rep in rules:
        if w.endswith(suf) and (best is None or len(suf) > len(best[0])):
            best = (suf, rep)
    if best is None:
        return w
    stem = w[: len(w) - len(best[0])]
    return stem + best[1] if _measure(stem) > min_m else w


def stem_word(word: str) -> str:
    """Porter stem of one lower-case word."""
    w = word
    if len(w) <= 2 or any(c < "a" or c > "z" for c in w):
        return w
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    extra = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w = w[:-2]
        extra = True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w = w[:-3]
        extra = True
    if extra:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _ends_double_cons(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _replace_longest(w, _STEP2, 0)
    w = _replace_longest(w, _STEP3, 0)
    # Step 4
    best = None
    for suf in _STEP4:
        if w.endswith(suf) and (best is None or len(suf) > len(best)):
            best = suf
    if best is not None:
        stem = w[: len(w) - len(best)]
        if _measure(stem) > 1 and (best != "ion" or (stem and stem[-1] in "st")):
            w = stem
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _ends_double_cons(w) and w.endswith("l"):
        w = w[:-1]
    return w


def stem_series(words: pd.Series) -> pd.Series:
    """Stem a batch of words, computing each distinct word once."""
    uniq = {w: stem_word(w) for w in pd.unique(words.dropna())}
    return words.map(uniq)


@lru_cache(1 << 16)
def cached_stem(word: str) -> str:
    return stem_word(word)


def _stem_lists(lists: pa.Array) -> pa.Array:
    words = lists.flatten().dictionary_encode()
    stems = pa.array([None if w is None else cached_stem(w) for w in words.dictionary.to_pylist()], pa.string())
    return list_array(pc.list_value_length(lists).to_pylist(), stems.take(words.indices))


_stem_arrays = sliced_udf(_stem_lists, T.ArrayType(T.StringType()))


@F.pandas_udf(T.StringType())
def _stem_strings(words: pd.Series) -> pd.Series:
    return stem_series(words)


def stem(col: Column | str) -> Column:
    """Porter stem of a string column."""
    ship_package()
    return _stem_strings(F.col(col) if isinstance(col, str) else col)


def stem_array(col: Column | str) -> Column:
    """Porter stems of an array<string> column, element by element."""
    ship_package()
    return _stem_arrays(F.col(col) if isinstance(col, str) else col)
