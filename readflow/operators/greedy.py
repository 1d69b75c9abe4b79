"""Greedy selection within a read: process rows best first and keep those not covered by an already kept row.

The rule is sequential, so it runs in the JVM as a higher-order fold that compares each row with the rows kept so far.
To limit the comparisons, a read's rows are first split into independent islands (the gaps-and-islands pattern).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import compare_fraction, let


def with_islands(
    df: DataFrame, keys: Sequence[str], axis: str, min_overlap: float
) -> DataFrame:
    """Add ``<axis>_island``, an id shared by rows of a group that overlap by ``min_overlap`` of the shorter interval.

    Rows are ordered by start. A row starts a new island if no earlier row extends past its start by at least that
    fraction of the group's shortest interval.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {axis}_start"
    prev_max_end = f"max({axis}_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    min_length = f"min({axis}_end - {axis}_start) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    marked = df.withColumn(
        "opens_island",
        F.expr(
            compare_fraction(
                f"{prev_max_end} - {axis}_start", "<", min_overlap, min_length
            )
        ),
    )
    return marked.withColumn(
        f"{axis}_island", F.expr(f"count_if(opens_island) OVER ({window})")
    ).drop("opens_island")


def with_rank(
    df: DataFrame, name: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number within each group, sorted ascending by the SQL expressions in ``order``."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return df.withColumn(name, F.expr(f"row_number() OVER ({window})"))


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    **folds: str,
) -> DataFrame:
    """Sort each group ascending by the SQL ``order``, then add one column per fold and the 0-based index ``place``.

    A fold is a SQL expression returning one value per element of ``group``, the sorted array of structs that hold
    each row's ``place`` and SQL ``fields``.
    """
    value_columns = [name for name in df.columns if name not in {*keys, "place"}]
    field_names = [field.rpartition(" AS ")[2] for field in fields]
    item = f"struct(struct({', '.join(order)}), struct({', '.join(fields)}) AS seen, {', '.join(value_columns)})"
    group = f"transform(items, (item, place) -> struct(place, {', '.join(f'item.seen.{name}' for name in field_names)}))"
    results = let("group", group, f"arrays_zip(items, {', '.join(folds.values())})")
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"sort_array(collect_list({item})) AS items"))
        .selectExpr(*keys, f"posexplode({results}) AS (place, result)")
        .selectExpr(
            *[*keys, *(f"result.items.{name}" for name in value_columns), "place"],
            *(
                f"result.`{position}` AS {name}"
                for position, name in enumerate(folds, start=1)
            ),
        )
    )


def greedy_filter_sql(cover_condition: str, result_expr: str) -> str:
    """Build a fold that keeps each row ``b`` unless a kept row ``a`` covers it, then evaluates ``result_expr``.

    ``result_expr`` is evaluated for every row ``b`` and may reference the array ``kept``.
    """
    return f"""aggregate(group, slice(group, 1, 0),
        (kept, b) -> if(exists(kept, a -> {cover_condition}), kept, concat(kept, array(b))),
        kept -> transform(group, b -> {result_expr}))"""


def interval_fields(axis: str, min_overlap: float, strict: bool = False) -> list[str]:
    """Return the SQL fields ``has_min_overlap_sql`` needs for an interval on the read (``q``) or contig (``ref``).

    Another interval overlaps the fraction ``min_overlap`` of this one if its start is at most ``latest`` and its end
    is at least ``earliest``. Precomputing these per row leaves only comparisons in the folds' inner loops.
    """
    fraction = Fraction(str(min_overlap))
    rounding = fraction.denominator - (not strict)
    min_bases = f"({fraction.numerator}L * ({axis}_end - {axis}_start) + {rounding}) div {fraction.denominator}"
    return [
        f"bigint({axis}_start) AS {axis}_start",
        f"bigint({axis}_end) AS {axis}_end",
        f"{axis}_end - {min_bases} AS {axis}_latest",
        f"{axis}_start + {min_bases} AS {axis}_earliest",
    ]


def has_min_overlap_sql(axis: str, a: str = "a", b: str = "b") -> str:
    """Return a SQL predicate for two intervals overlapping by the ``interval_fields`` fraction of the shorter one."""

    def covers_fraction_sql(target: str, other: str) -> str:
        return f"{other}.{axis}_start <= {target}.{axis}_latest AND {other}.{axis}_end >= {target}.{axis}_earliest"

    return f"({covers_fraction_sql(a, b)} OR {covers_fraction_sql(b, a)})"
