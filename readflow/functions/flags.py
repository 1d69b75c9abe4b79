"""SAM flag bits and helpers to test and set them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIRED = 0x1
PROPER = 0x2
UNMAPPED = 0x4
MATE_UNMAPPED = 0x8
REVERSE = 0x10
MATE_REVERSE = 0x20
FIRST = 0x40
SECOND = 0x80
SECONDARY = 0x100
FAILED = 0x200
DUPLICATE = 0x400
SUPPLEMENTARY = 0x800


def has_any(mask: int) -> str:
    """Return a SQL predicate that is true if the ``flag`` column has any bit of ``mask`` set."""
    return f"(flag & {mask} != 0)"


def has_none(mask: int) -> str:
    """Return a SQL predicate that is true if the ``flag`` column has no bit of ``mask`` set."""
    return f"(flag & {mask} = 0)"


def compose(conditions: dict[int, str], base_flag: str = "0") -> Column:
    """Return ``base_flag`` with each given bit set where its SQL condition is true, and cleared otherwise."""
    bits_sql = " | ".join(
        f"if({condition}, {bit}, 0)" for bit, condition in conditions.items()
    )
    return F.expr(f"(({base_flag}) & ~{sum(conditions)}) | {bits_sql}")
