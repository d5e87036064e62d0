"""Toxicity scores from a learned lexicon, its misspellings and the context of each hit.

1. Words that labelled toxic documents hold significantly more often than others form
   the lexicon, a trie.
2. An automaton accepts every word within one edit of the lexicon.  It is the
   Levenshtein automaton intersected with the trie: a state is a set of (trie node, edits
   so far), built when a text first reaches it, so nearly all words end after a few steps.
3. A hit inside quotation marks or next to words of reporting counts as quoted.
4. Logistic regression weighs plain, misspelled and quoted hits.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ferret.context import new_output_dir, persist_table, ship_package
from ferret.llm.labelled import training_texts

TRAINING_ROWS = 20_000  # labelled documents that the lexicon and the weights are learned from, at most
LEXICON_WORDS = 5_000  # lexicon size, at most
LEAST_DOCUMENTS = 3  # toxic documents that a lexicon word occurs in, at least
FUZZY_LENGTH = 5  # letters from which a word may be misspelled
CONTEXT = 3  # words on either side of a lexicon word that tell its texts from copies
WINDOW = 60  # characters of context on either side of a hit
KNOWN_WORDS = 1 << 19  # distinct words whose result a worker remembers before it starts afresh

WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile("[\"“”„«»]")
REPORTING = re.compile(r"\b(?:said|says|wrote|writes|called|calls|quoted?|quoting|according|reported|the word|the term)\b", re.I)


class Lexicon(dict):
    """Maps a word to 0 (no hit), 1 (lexicon word) or 2 (one edit away from one); fills itself on demand."""

    def __init__(self, words: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.length: list[int] = [0]  # of the word that ends at a node, else 0
        for word in words:
            node = 0
            for letter in word:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.length.append(0)
            self.length[node] = len(word)
        self.states: dict[frozenset, int] = {frozenset(): 0}
        self.sets: list[frozenset] = [frozenset()]
        self.steps: list[dict[str, int]] = [{}]
        self.start = self.state(frozenset({(0, 0)}))

    def state(self, places: frozenset) -> int:
        if places not in self.states:
            self.states[places] = len(self.sets)
            self.sets.append(places)
            self.steps.append({})
        return self.states[places]

    def step(self, state: int, letter: str) -> int:
        """The state after a letter: it matches, is extra, replaces another or follows a missing one."""
        places = set()
        for node, edits in self.sets[state]:
            below = self.children[node]
            if letter in below:
                places.add((below[letter], edits))
            if edits == 0:
                places.add((node, 1))
                for child in below.values():
                    places.add((child, 1))
                    if letter in self.children[child]:
                        places.add((self.children[child][letter], 1))
        self.steps[state][letter] = found = self.state(frozenset(p for p in places if p[1] == 0 or (p[0], 0) not in places))
        return found

    def result(self, state: int) -> int:
        places = self.sets[state]
        if any(edits == 0 and self.length[node] for node, edits in places):
            return 1
        ends = [self.length[node] for node, edits in places if edits == 1]
        ends += [self.length[child] for node, edits in places if edits == 0 for child in self.children[node].values()]
        return 2 if max(ends, default=0) >= FUZZY_LENGTH else 0

    def __missing__(self, word: str) -> int:
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            state = self.step(state, letter) if following is None else following
            if state == 0:
                break
        self[word] = found = self.result(state)
        return found


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a hit is reported rather than said: in quotation marks, or next to a word of reporting."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    return bool(len(QUOTES.findall(before)) % 2 and QUOTES.search(after)) or bool(REPORTING.search(before))


def hit_features(text: str, lexicon: Lexicon) -> list[float]:
    """Logarithmic counts of plain, misspelled and quoted hits."""
    folded = text.lower()
    hits = {w: kind for w in set(WORD.findall(folded)) if (kind := lexicon[w])}
    counts = [0, 0, 0]
    if hits:
        for match in WORD.finditer(folded):
            if kind := hits.get(match[0]):
                counts[2 if quoted(folded, *match.span()) else kind - 1] += 1
    return [math.log1p(n) for n in counts]


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Words over-represented in toxic texts beyond what chance gives among as many words.

    Copies of one toxic text would lift all of its words, so the words found are tested again with
    texts that show the word between the same neighbours counted once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[label].update(set(WORD.findall(text.lower())))
        for label, words in seen.items():
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(words.keys(), pa.string()), "toxic": pa.array([label * n for n in words.values()], pa.int64()),
                "clean": pa.array([(1 - label) * n for n in words.values()], pa.int64())})

    size = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return []
    words = sample.mapInArrow(count, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    share = toxic / (toxic + clean)
    a, b = F.col("a"), F.col("b")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (part(a, (a + b) * share) + part(b, (a + b) * (1 - share)))
    tested = words.where(a + b >= LEAST_DOCUMENTS).withColumn("ratio", ratio)
    limit = 2 * math.log(max(2, tested.count()))
    typical = (a >= LEAST_DOCUMENTS) & (a * clean > 4 * b * toxic) & (ratio > limit)
    found = {row.word for row in tested.where(typical).orderBy(F.desc("ratio"), "word").limit(LEXICON_WORDS).collect()}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = set()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = WORD.findall(text.lower())
                first = {}
                for at, word in enumerate(words):
                    if word in found:
                        first.setdefault(word, at)
                places.update((word, " ".join(words[max(0, at - CONTEXT) : at + CONTEXT + 1]), label) for word, at in first.items())
            columns = [pa.array([p[i] for p in places], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "context", "label"])

    places = sample.mapInArrow(contexts, "word string, context string, label int").distinct()
    counts = places.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("a"), F.count_if(F.col("label") == 0).alias("b"))
    return sorted(row.word for row in counts.where(typical).collect())


def fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 25, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.clip(np.linalg.solve(curve, x.T @ (labels - p) - ridge * weights), -5, 5)
    return weights


class ToxicityModel:
    """Lexicon and weights; ``score`` adds a column to documents."""

    def __init__(self, words: list[str], weights: np.ndarray):
        self.words, self.weights = words, weights

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """(``row``: struct of all columns of ``docs``, ``score``: 0 to 1); null texts read as empty."""
        ship_package(docs.sparkSession)
        words, weights = self.words, self.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(words)
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    if len(lexicon) > KNOWN_WORDS:
                        lexicon.clear()
                    features = np.array([hit_features(t or "", lexicon) for t in part.column(1).to_pylist()])
                    scores = 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["row", "score"])

        rows = docs.select(F.struct(*docs.columns).alias("row"), docs[text].alias("text"))
        return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())]))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model on labelled documents outside the held-out fifth; without both classes it scores near 0."""
    ship_package(docs.sparkSession)
    sample = persist_table(
        training_texts(docs, labels, labels[label], TRAINING_ROWS, key, text), new_output_dir(docs.sparkSession, "toxicity_sample"))
    words = learn_lexicon(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(words)
        for batch in batches:
            rows = np.array([hit_features(t, lexicon) for t in batch.column(0).to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*map(pa.array, rows.T), batch.column(1)], ["plain", "misspelled", "quoted", "label"])

    if not words:
        return ToxicityModel([], np.array([0.0, 0.0, 0.0, -5.0]))
    table = sample.mapInArrow(features, "plain double, misspelled double, quoted double, label int").toArrow()
    columns = [table[c].to_numpy() for c in table.column_names]
    return ToxicityModel(words, fit_logistic(np.column_stack(columns[:3]), columns[3]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below the limit."""
    return model.score(docs, text).where(F.col("score") < limit).select("row.*")
