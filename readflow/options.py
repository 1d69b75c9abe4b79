"""Typed configuration for the aligners and related jobs."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace
from math import ceil, log

MAX_BARCODE_LENGTH = 63
MAX_KMER_LENGTH = 31  # Two bits per base in a non-negative BIGINT


@dataclass(frozen=True)
class Scoring:
    """Match score and alignment penalties, all given as positive numbers.

    A gap costs its ``open`` penalty plus its ``extend`` penalty per base. A read end is clipped only if aligning it
    would cost at least ``clip5`` (5' end) or ``clip3`` (3' end).
    """

    match: int = 1
    mismatch: int = 4
    ambiguous: int = 1
    insertion_open: int = 6
    insertion_extend: int = 1
    deletion_open: int = 6
    deletion_extend: int = 1
    clip5: int = 5
    clip3: int = 5

    def __post_init__(self) -> None:
        if (
            min(astuple(self)) < 0
            or min(self.match, self.insertion_extend, self.deletion_extend) < 1
        ):
            raise ValueError(
                f"penalties must not be negative, and match and gap extension must be positive: {self}"
            )

    @classmethod
    def symmetric(
        cls,
        match: int,
        mismatch: int,
        ambiguous: int,
        gap_open: int,
        gap_extend: int,
        clip: int,
    ) -> Scoring:
        """Create a scoring scheme with equal insertion and deletion penalties and equal 5' and 3' clip penalties."""
        return cls(
            match,
            mismatch,
            ambiguous,
            gap_open,
            gap_extend,
            gap_open,
            gap_extend,
            clip,
            clip,
        )

    @property
    def cheapest_gap(self) -> tuple[int, int]:
        """The minimum gap open penalty and the minimum gap extension penalty."""
        return min(self.insertion_open, self.deletion_open), min(
            self.insertion_extend, self.deletion_extend
        )

    @property
    def one_difference(self) -> int:
        """The maximum score reduction from a single mismatch or one-base gap."""
        return max(
            self.match + self.mismatch,
            self.insertion_open + self.insertion_extend,
            self.deletion_open + self.deletion_extend,
        )


@dataclass(frozen=True)
class SearchOptions:
    """Options for seeding, chaining, extension and identifying competing hits."""

    scoring: Scoring = Scoring()
    seed_length: int = 19
    max_occurrences: int = (
        500  # More frequent k-mers are joined to their occurrences only at match endpoints
    )
    band: int = 100  # Maximum distance of an alignment from a seed's diagonal
    score_drop: int = (
        100  # Stop extending once the score falls this far below its maximum
    )
    max_chain_gap: int = 10_000
    min_chain_weight: int = 0
    rescore_seeds: bool = (
        False  # Drop likely spurious long-read seeds; faster, but misses short segments
    )
    drop_weak_chains: bool = (
        False  # Drop chains with few seeds contained in one with many, even as secondary chains
    )
    max_extra_chains: int | None = (
        None  # Limit on overlapping and secondary chains per read; None keeps all
    )
    drop_ratio: float = (
        0.5  # Drop a chain or hit below this fraction of a better overlapping one
    )
    rival_overlap: float = (
        0.5  # Two hits compete if they overlap by this fraction of the shorter read interval
    )
    redundant_overlap: float = 0.95
    min_score: int = 30

    @property
    def seed_score(self) -> int:
        """The score of the shortest seed, which is a lower bound on any hit's score."""
        return self.seed_length * self.scoring.match

    @property
    def max_gap(self) -> int:
        """The maximum gap length between two seeds of an alignment."""
        return 2 * self.band

    def __post_init__(self) -> None:
        if not 1 <= self.seed_length <= MAX_KMER_LENGTH:
            raise ValueError(
                f"seed_length must be from 1 to {MAX_KMER_LENGTH}, not {self.seed_length}"
            )
        if min(self.max_occurrences, self.band, self.min_score) < 1:
            raise ValueError("max_occurrences, band and min_score must be positive")


@dataclass(frozen=True)
class MemOptions(SearchOptions):
    """Options for the default aligner, which extends maximal exact matches into local alignments."""

    unpaired_penalty: int = 17
    max_insert: int = 10_000
    max_rescue_anchors: int = 50
    rescue_mates: bool = True
    pair_hits: bool = True
    alternative_ratio: float = (
        0.8  # Minimum fraction of a SAM record's score for a hit to be listed in XA
    )
    max_alternatives: int = 5
    max_alternatives_with_alt: int = 200
    ignore_alt: bool = False  # Treat ALT contigs as part of the primary assembly
    report_secondary: bool = False
    soft_clip_supplementary: bool = False
    supplementary_as_secondary: bool = False
    carry_comment: bool = False  # Append the FASTQ comment to the SAM record
    tag_contig_comment: bool = False  # Write the contig's FASTA comment to the XR tag

    @classmethod
    def preset(cls, kind: str) -> MemOptions:
        """Return the preset for a kind of long sequence: single_molecule, pore or assembly."""
        lenient = Scoring.symmetric(
            match=1, mismatch=1, ambiguous=1, gap_open=1, gap_extend=1, clip=0
        )
        strict = Scoring.symmetric(
            match=1, mismatch=9, ambiguous=1, gap_open=16, gap_extend=1, clip=5
        )
        presets = {
            "single_molecule": cls(
                scoring=lenient, seed_length=17, min_chain_weight=40
            ),
            "pore": cls(scoring=lenient, seed_length=14, min_chain_weight=20),
            "assembly": cls(scoring=strict),
        }
        if kind not in presets:
            raise ValueError(
                f"unknown preset {kind!r}; choose one of {', '.join(presets)}"
            )
        return presets[kind]

    def scaled(self, factor: int) -> MemOptions:
        """Return a copy with every score, penalty and score threshold multiplied by ``factor``."""
        return replace(
            self,
            scoring=Scoring(*(value * factor for value in astuple(self.scoring))),
            score_drop=self.score_drop * factor,
            min_score=self.min_score * factor,
            unpaired_penalty=self.unpaired_penalty * factor,
        )


@dataclass(frozen=True)
class SwOptions(SearchOptions):
    """Options for the local long-read aligner, which clips without penalty and ignores ALT flags."""

    scoring: Scoring = Scoring.symmetric(
        match=1, mismatch=3, ambiguous=3, gap_open=5, gap_extend=2, clip=0
    )
    band: int = 50
    drop_weak_chains: bool = True
    length_coefficient: float = (
        5.5  # The minimum score also scales with this value times ln(read length)
    )
    max_insert: int = 20_000
    rescue_mates: bool = True
    hard_clip: bool = False
    supplementary_as_secondary: bool = False
    carry_comment: bool = False  # Append the FASTQ comment if it looks like a SAM tag


@dataclass(frozen=True)
class BacktrackOptions:
    """Options for the end-to-end short-read aligner, which allows a bounded number of differences."""

    max_differences: int | None = (
        None  # If None, the bound is derived from the read length
    )
    error_rate: float = 0.02
    missed_fraction: float = (
        0.04  # Fraction of reads allowed to exceed the derived bound
    )
    min_length: int = 17
    seed_length: int = 32
    max_seed_differences: int = 2
    max_gap_length: int = 7
    gap_margin: int = 5  # Aligned bases required on each side of the gap
    mismatch_penalty: int = 3
    gap_open_penalty: int = 7
    gap_extend_penalty: int = 4
    frequent_occurrences: int = (
        500  # More frequent read segments are looked up only if rarer ones are inconclusive
    )
    max_best: int = (
        30  # Omit suboptimal placements if the number of best placements exceeds this
    )
    max_listed: int = 3
    max_listed_discordant: int = 10
    default_max_size: int = (
        500  # Fragment size limit for runs without a valid insert size model
    )
    chimera_prior: float = 1e-5
    rescue_mates: bool = True
    min_rescue_mapq: int = 17
    rescue_scoring: Scoring = Scoring.symmetric(
        match=1, mismatch=3, ambiguous=1, gap_open=5, gap_extend=1, clip=0
    )

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.seed_length) <= self.max_seed_differences
            or self.gap_margin < 1
        ):
            raise ValueError(
                "min_length and seed_length must exceed max_seed_differences; gap_margin must be positive"
            )

    def piece_length(self, reference_length: int) -> int:
        """Return the shortest segment length unlikely to match by chance, capped to fit the shortest read and seed."""
        min_specific_length = max(8, ceil(log(8 * max(reference_length, 1), 4)))
        return min(
            min_specific_length,
            min(self.min_length, self.seed_length) - self.max_seed_differences,
        )


@dataclass(frozen=True)
class ReseedOptions:
    """Thresholds for the second and third seeding passes over a read."""

    split_length: int = (
        28  # Minimum length for a match to be reseeded from its midpoint
    )
    split_occurrences: int = 10  # Maximum occurrence count for a match to be reseeded
    tile_occurrences: int = (
        20  # The third pass extends intervals until their occurrence count is below this
    )


@dataclass(frozen=True)
class MergeOptions:
    """Options for merging overlapping mates into a single read."""

    scoring: Scoring = Scoring.symmetric(
        match=5, mismatch=4, ambiguous=1, gap_open=2, gap_extend=17, clip=0
    )
    min_overlap: int = 10
    ambiguity_ratio: float = (
        0.9  # A pair is ambiguous if a second overlap reaches this fraction of the best score
    )
    max_error_sum: int = 70

    @property
    def min_score(self) -> int:
        return self.min_overlap * self.scoring.match


@dataclass(frozen=True)
class TypingOptions:
    """Thresholds for allele typing."""

    min_exon_overlap: int = 30
    max_contig_errors: int = 5
    min_span: int = 50
    min_span_ratio: float = 0.8
    max_inconsistent_share: float = 0.33
