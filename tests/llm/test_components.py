"""Connected components against a plain search, and the number of rounds that chains take."""

from __future__ import annotations

import random
from contextlib import contextmanager

from ferret.llm import components


def test_random_links(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, 7), (400, 400)]
    lowest = {i: i for pair in links for i in pair}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == lowest and found.count() == len(lowest)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    tables = components.scratch_tables

    @contextmanager
    def counted(session):
        with tables(session) as keep:
            yield lambda df, name: (rounds.append(name), keep(df, name))[1]

    monkeypatch.setattr(components, "scratch_tables", counted)
    chain = spark.createDataFrame([(i, i + 1) for i in range(1000)], "a long, b long")
    assert {r.component for r in components.connected_components(chain).collect()} == {0}
    assert rounds.count("parents") <= 15
