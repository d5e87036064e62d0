"""Document operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import pytest

from ferret.llm import exact_dedup, mixing, near_dedup

BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", "   ", "One", "ONE", "one two", "É", "é", BASE, BASE.upper(), BASE.replace("word7 ", "other "),
    BASE.replace("word7 ", "other ").replace("word30 ", "new "), BASE + " tail", "unlike " * 9, "x" * 50_000, BASE + ". " + "long text. " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    # "keep_id", "size" and "row" clash with columns of the results on purpose.
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, i, "a", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, keep_id long, row string, size double")


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("identifier", [exact_dedup.short_identifier, lambda c: exact_dedup.F.length(c)])
def test_exact_groups_also_with_clashing_identifiers(docs, identifier):
    found = {r.doc_id: r for r in exact_dedup.group_copies(docs, identifier=identifier).collect()}
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if fold(other) == fold(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256(fold(text).encode()).hexdigest()


def test_repeated_rows_leave_one(docs, spark):
    twice = docs.union(docs).union(spark.createDataFrame([(None, "One", None, 0, "b", 0.0)], docs.schema))
    left = exact_dedup.drop_copies(twice)
    assert left.columns == docs.columns and left.count() == len({fold(t) for t in TEXTS})


def test_near_groups_match_brute_force(docs):
    def shingles(text, width=4):
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, width=4).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(TEXTS))}


def test_mix_meets_targets_within_a_document(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 4 == 3 else f"s{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, targets = {}, {}
    for r in mixing.mix(docs.withColumn("name", docs.source), carry=("source",)).collect():
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size
        taken[r.row.source] = taken.get(r.row.source, 0) + r.taken
        targets[r.row.source] = (r.target, r.source_size)
    total = sum(size for _, size in targets.values())
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    level = [t / w for (_, (t, _)), w in zip(sorted(targets.items(), key=lambda x: (x[0] is None, x[0] or "")), (5, 2, 1, 5), strict=True)]
    assert max(level) == pytest.approx(min(level))
    assert all(abs(taken[s] - t) <= 7 for s, (t, _) in targets.items())


def test_mix_corrects_small_sources_with_long_documents(spark):
    # Each source has documents longer than a tenth of its target, and a row that occurs twice.
    rows = [(1000 * s + i, "w " * (4000 if i % 40 == 0 else 20 + i % 90), f"s{s}") for s in range(4) for i in range(200)]
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, carry=("source", "text")).collect()
    taken, targets = {}, {}
    for r in mixed:
        assert r.taken == len(r.finish) * r.size <= 3 * r.size == 3 * len(r.row.text.split())
        taken[r.row.source] = taken.get(r.row.source, 0) + r.taken
        targets[r.row.source] = r.target
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())
    assert {(r.doc_id, r.taken) for r in mixing.mix(docs).collect()} == {(r.doc_id, r.taken) for r in mixed}
    assert mixing.mixed_documents(docs).count() == sum(len(r.finish) for r in mixed)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.group_copies(none).count() == near_dedup.near_duplicates(none).count() == mixing.mix(none).count() == 0
