"""Parsers of the raw input tables and writers of the text outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass
class Parsed:
    """Rows that parsed, and the rows set aside with the reason why."""

    rows: DataFrame
    rejected: DataFrame
