"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column_map(**columns: str | Column) -> dict[str, Column]:
    """Build a ``withColumns`` mapping from SQL strings or Columns. Expressions may reference earlier new columns."""
    return {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in columns.items()
    }


def to_aliased_columns(**columns: str | Column) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from SQL strings or Columns."""
    return [column.alias(name) for name, column in to_column_map(**columns).items()]


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name`` in ``body``, evaluating it only once, even if used inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def compare_fraction(value: str, operator: str, ratio: float, total: str) -> str:
    """Return SQL for ``value <operator> ratio * total``, using integer arithmetic so that boundary cases are exact."""
    fraction = Fraction(str(ratio))
    return f"({fraction.denominator}L * ({value}) {operator} {fraction.numerator}L * ({total}))"


def round_sql(value: str) -> str:
    """Return SQL for the rounding rule used by all scores and sizes: add 0.499, then truncate toward zero."""
    return f"int(({value}) + 0.499D)"


def clamp_sql(value: str, low: int, high: int) -> str:
    """Return SQL that clamps ``value`` to ``[low, high]``."""
    return f"least(greatest({value}, {low}), {high})"


def normal_tail_probability(z: str) -> str:
    """Return SQL for the two-tailed probability ``P(|Z| > |z|)`` of a standard normal variable.

    Spark SQL has no erfc, so this approximates its integral using the trapezoidal rule with a pole correction (Matta and
    Reichel, "Uniform computation of the error function and other related functions", 1971). Accurate to 12 digits.
    """
    x, step = f"(abs({z}) / sqrt(2D))", 0.5
    nodes = ((n * step) ** 2 for n in range(1, 12))
    terms = " + ".join(
        f"{math.exp(-node):.17e} / ({node}D + {x} * {x})" for node in nodes
    )
    trapezoid_sum = (
        f"{2 * step}D / pi() * exp(-{x} * {x}) * (0.5D / {x} + {x} * ({terms}))"
    )
    pole_correction = (
        f"if({x} < pi() / {step}D, 2 / expm1(2 * pi() / {step}D * {x}), 0D)"
    )
    return (
        f"if({x} < 1e-4, 1 - 2 / sqrt(pi()) * {x}, {trapezoid_sum} - {pole_correction})"
    )


def period_start(timestamp: str, hours: int) -> Column:
    """Floor a timestamp to the start of its ``hours``-long UTC window, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return F.expr(
        f"timestamp_micros({micros} - pmod({micros}, {hours * 3_600_000_000}L))"
    )
