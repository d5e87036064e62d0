"""Python functions on text columns hold a few rows of a batch as Python objects."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from ferret.functions.html import html_text
from ferret.functions.porter import _stem_arrays, stem_array
from ferret.functions.slices import ROWS
from ferret.functions.text import Analyzer, chunks, term_offsets


def test_a_large_batch_is_stemmed_in_slices():
    batch = pa.array([[f"running{i % 50}" if i % 2 else "ponies" for i in range(400)]] * 4_000)
    tracemalloc.start()
    seen = 0
    for part in _stem_arrays.func(iter([batch])):
        assert part[0][0].as_py() == "poni"
        seen += len(part)
        del part
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == len(batch) and peak < 5e6  # the batch as Python lists takes more than 12 MB


def test_rows_keep_their_results_across_slices(spark):
    n = 2 * ROWS + 3
    texts = [None if i % 7 == 0 else "" if i % 7 == 1 else f"<p>Ponies &amp; running {'x' * (i % 5)}</p>" for i in range(n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    body = docs.select("id", "text", html_text("text")["body"].alias("body"))
    found = body.select(
        "id", "body", term_offsets(Analyzer(), "body").alias("o"), chunks("body", 10).alias("chunks"),
        stem_array(F.when(F.col("text").isNotNull(), F.split("body", " "))).alias("stems"),
    ).collect()
    assert len(found) == n
    for r in found:
        if not texts[r.id]:
            assert (r.body, r.o, r.chunks) == ("", [], []) and r.stems == (None if texts[r.id] is None else [""])
            continue
        tail = "x" * (r.id % 5)
        assert r.body == f"Ponies & running {tail}".strip()
        assert [tuple(t) for t in r.o] == [("poni", 0), ("run", 9)] + ([(tail, 17)] if tail else [])
        assert "".join(r.chunks).replace(" ", "") == r.body.replace(" ", "") and r.stems == ["Ponies", "&", "run"] + ([tail] if tail else [])
