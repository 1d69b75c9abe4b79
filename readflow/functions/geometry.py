"""SQL expressions for the relative position and orientation of two hits. Hits are passed as struct column names."""

from __future__ import annotations

from readflow.functions.arithmetic import compare_fraction

LOCUS_STRUCT = "struct(contig, strand, ref_start, ref_end)"


def overlaps_on_read(min_fraction: float, a: str, b: str) -> str:
    """Return SQL that checks whether two hits overlap on their read by at least ``min_fraction`` of the shorter hit."""
    overlap = f"least({a}.q_end, {b}.q_end) - greatest({a}.q_start, {b}.q_start)"
    return compare_fraction(
        overlap,
        ">=",
        min_fraction,
        f"least({a}.q_end - {a}.q_start, {b}.q_end - {b}.q_start)",
    )


def five_prime(hit: str) -> str:
    """Return SQL for the contig position of the hit's 5' end (its first sequenced base)."""
    return f"if({hit}.strand = '+', {hit}.ref_start, {hit}.ref_end - 1)"


def opposite_strand(strand: str) -> str:
    return f"if({strand} = '+', '-', '+')"


def distance(a: str, b: str) -> str:
    return f"abs({five_prime(b)} - {five_prime(a)})"


def orientation(a: str, b: str) -> str:
    """Return SQL for the pair orientation.

    If ``b`` is downstream on the strand of ``a``, this is FF (same strand) or FR (opposite strands).
    Otherwise it is RR (same strand) or RF (opposite strands).
    """
    is_downstream = (
        f"if({a}.strand = '+', 1, -1) * ({five_prime(b)} - {five_prime(a)}) > 0"
    )
    return f"if({a}.strand = {b}.strand, if({is_downstream}, 'FF', 'RR'), if({is_downstream}, 'FR', 'RF'))"


def outer_size(a: str, b: str) -> str:
    """Return SQL for the outer distance, from the leftmost start to the rightmost end."""
    return f"(greatest({a}.ref_end, {b}.ref_end) - least({a}.ref_start, {b}.ref_start))"


def template_length(hit: str, mate: str) -> str:
    """Return SQL for the SAM TLEN field: the span between the 5' ends, negative if the mate's comes first."""
    offset = f"({five_prime(mate)} - {five_prime(hit)})"
    return f"if({hit}.contig = {mate}.contig, {offset} + bigint(sign({offset})), 0L)"
