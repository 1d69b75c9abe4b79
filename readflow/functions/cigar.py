"""Column functions that measure and rewrite CIGAR strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "[0-9]{1,9}"
POSITIVE_NUMBER = f"(?=0*[1-9]){NUMBER}"
# The possessive quantifier avoids regex engine recursion on long reads with thousands of operations.
CIGAR = f"(?:{POSITIVE_NUMBER}[MIDNSH])++"


def total(cigar: Column | str, op_codes: str) -> Column:
    """Sum the lengths of the operations listed in ``op_codes``."""
    lengths = F.regexp_extract_all(cigar, F.lit(f"([0-9]+)[{op_codes}]"), 1).cast(
        "array<bigint>"
    )
    return F.aggregate(lengths, F.expr("0L"), lambda acc, length: acc + length)


def span(cigar: Column | str) -> Column:
    """Return the number of reference bases spanned by the alignment."""
    return total(cigar, "MDN")


def read_length(cigar: Column | str) -> Column:
    """Return the full read length, including hard-clipped bases."""
    return total(cigar, "MISH")


def left_clip(cigar: Column | str) -> Column:
    """Count the leading soft- and hard-clipped bases."""
    return total(F.regexp_extract(cigar, "^(?:[0-9]+[SH])*+", 0), "SH")


def right_clip(cigar: Column | str) -> Column:
    """Count the trailing soft- and hard-clipped bases."""
    return total(F.regexp_extract(cigar, r"[0-9SH]*\z", 0), "SH")


def count(cigar: Column | str, op_codes: str) -> Column:
    """Count the occurrences of the operations listed in ``op_codes``."""
    return F.regexp_count(cigar, F.lit(f"[{op_codes}]"))


def operations(cigar: Column | str) -> Column:
    """Parse the CIGAR into an array of (length, op) structs."""
    return F.arrays_zip(
        F.regexp_extract_all(cigar, F.lit("[0-9]+"), 0)
        .cast("array<bigint>")
        .alias("length"),
        F.regexp_extract_all(cigar, F.lit("[A-Z]"), 0).alias("op"),
    )


def add_clips(
    left: Column, cigar: Column | str, right: Column, clip_op: Column | None = None
) -> Column:
    """Add clips to an unclipped CIGAR, omitting zero-length ones. Clips are soft unless ``clip_op`` is H."""
    clip_op = F.lit("S") if clip_op is None else clip_op
    prefix, suffix = (
        F.when(clip > 0, F.concat(clip.cast("string"), clip_op))
        for clip in (left, right)
    )
    return F.concat_ws("", prefix, cigar, suffix)
