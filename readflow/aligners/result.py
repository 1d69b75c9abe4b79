"""Result type shared by all aligners."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class AlignmentResult:
    """SAM ``records`` (``line_no`` is 0 for each read's primary record) and the ``reports`` to write, keyed by name."""

    records: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
