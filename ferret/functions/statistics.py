"""Probabilities of statistical tests, as column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION_STEPS = 300  # of the continued fraction; it needs about the square root of the degrees of freedom


def _beta_fraction(a: Column, b: Column, x: Column) -> Column:
    """The continued fraction of the incomplete beta function, evaluated from the front."""
    def step(state: Column, m: Column) -> Column:
        def extend(state: Column, term: Column) -> Column:
            d = 1 / (1 + term * state["d"])
            c = 1 + term / state["c"]
            return F.struct(c.alias("c"), d.alias("d"), (state["value"] * c * d).alias("value"))

        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return extend(extend(state, even), odd)

    first = 1 / (1 - (a + b) * x / (a + 1))
    start = F.struct(F.lit(1.0).alias("c"), first.alias("d"), first.alias("value"))
    steps = F.transform(F.sequence(F.lit(1), F.lit(FRACTION_STEPS)), lambda m: m.cast("double"))
    return F.aggregate(steps, start, step, lambda s: s["value"])


def two_sided_t(t: Column, degrees: Column) -> Column:
    """Probability that Student's t with whole ``degrees`` of freedom is at least as far from 0 as ``t``."""
    n = degrees.cast("double")
    x = n / (n + t * t)
    # 1 / B(n/2, 1/2), from its value for 1 or 2 degrees in steps of two.
    lower = F.when(degrees % 2 == 1, F.lit(1)).otherwise(F.lit(2))
    between = F.filter(F.sequence(lower.cast("long"), degrees.cast("long"), F.lit(2).cast("long")), lambda k: k < degrees)
    start = F.when(degrees % 2 == 1, F.lit(0.3183098861837907)).otherwise(F.lit(0.5))
    inverse_beta = F.aggregate(between, start, lambda value, k: value * (k + 1) / k)
    power = F.pow(x, n / 2) * F.sqrt(1 - x) * inverse_beta
    half, a = F.lit(0.5), n / 2
    tail = power * _beta_fraction(a, half, x) / a
    centre = 1 - power * _beta_fraction(half, a, 1 - x) / half
    return F.when(t == 0, F.lit(1.0)).when(x < (a + 1) / (a + 2.5), tail).otherwise(centre)
