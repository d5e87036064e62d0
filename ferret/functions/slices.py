"""Python functions on Arrow columns that hold a few rows as Python objects at a time.

Spark hands a function batches of up to 10,000 rows or 64 MB.  As Python strings and
lists such a batch takes many times that, in every task, so it is worked on in slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS = 128


def sliced_udf(function: Callable[[pa.Array], pa.Array], returns: T.DataType):
    """A column function that applies ``function`` to slices of up to ``ROWS`` rows."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield function(batch.slice(at, ROWS))

    return F.arrow_udf(over_slices, returns)


def list_array(lengths: list[int | None], values: pa.Array) -> pa.Array:
    """Lists of the given lengths (null: no list) cut from ``values`` in order."""
    offsets = [0]
    for n in lengths:
        offsets.append(offsets[-1] + (n or 0))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=pa.array([n is None for n in lengths], pa.bool_()))
