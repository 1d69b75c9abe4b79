"""Column functions for DNA sequences and their base qualities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Complement translation tables: the four bases, plus the IUPAC ambiguity codes that are not self-complementary.
_BASE_COMPLEMENTS = ("ACGTacgt", "TGCAtgca")
_IUPAC_COMPLEMENTS = ("ACGTRYKMBVDHacgtrykmbvdh", "TGCAYRMKVBHDtgcayrmkvbhd")

_QUALITY_CODES = range(ord("!"), ord("~") + 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def upper_bases(seq: Column | str) -> Column:
    """Uppercase a, c, g and t, leaving all other characters unchanged."""
    seq = _to_column(seq)
    return F.when(seq.rlike("[acgt]"), F.translate(seq, "acgt", "ACGT")).otherwise(seq)


def normalize(seq: Column | str) -> Column:
    """Uppercase the four bases and replace all other characters with N."""
    return F.regexp_replace(upper_bases(seq), "[^ACGTN]", "N")


def count_letters(seq: Column | str, letters: str) -> Column:
    """Count the characters of ``seq`` that are in ``letters``."""
    return F.length(F.regexp_replace(seq, f"[^{letters}]+", ""))


def count_ambiguous(seq: Column | str) -> Column:
    """Count the ambiguous bases: any character other than A, C, G or T, ignoring case."""
    return F.length(F.regexp_replace(seq, "[ACGTacgt]+", ""))


def reverse_complement(seq: Column | str, ambiguity_codes: bool = False) -> Column:
    """Return the reverse complement, preserving case. IUPAC codes are complemented only if ``ambiguity_codes`` is set."""
    return F.reverse(
        F.translate(
            seq, *(_IUPAC_COMPLEMENTS if ambiguity_codes else _BASE_COMPLEMENTS)
        )
    )


def orient_sequence(
    seq: Column | str, is_reverse: Column, ambiguity_codes: bool = False
) -> Column:
    """Reverse-complement ``seq`` where ``is_reverse`` is true."""
    return F.when(is_reverse, reverse_complement(seq, ambiguity_codes)).otherwise(
        _to_column(seq)
    )


def orient_qualities(qual: Column | str, is_reverse: Column) -> Column:
    """Reverse ``qual`` where ``is_reverse`` is true."""
    return F.when(is_reverse, F.reverse(qual)).otherwise(_to_column(qual))


def to_phred33(qual: Column | str, quality_offset: Column | str) -> Column:
    """Convert Phred+64 qualities to Phred+33, clamping negative scores to 0. Any other offset is treated as 33."""
    printable = "".join(map(chr, _QUALITY_CODES))
    shifted = "".join(chr(max(code - 64, 0) + 33) for code in _QUALITY_CODES)
    return F.when(
        _to_column(quality_offset) == 64, F.translate(qual, printable, shifted)
    ).otherwise(_to_column(qual))


def decode_kmer(kmer: Column | str, length: int) -> Column:
    """Decode a 2-bit packed k-mer into a string of bases."""
    return F.translate(
        F.lpad(F.conv(_to_column(kmer).cast("string"), 10, 4), length, "0"),
        "0123",
        "ACGT",
    )


def orient_interval(start: str, end: str) -> tuple[str, str]:
    """Return SQL that converts an interval between as-sequenced and oriented read coordinates, in either direction.

    Requires the ``strand`` and ``read_len`` columns.
    """
    return (
        f"if(strand = '+', {start}, read_len - ({end}))",
        f"if(strand = '+', {end}, read_len - ({start}))",
    )
