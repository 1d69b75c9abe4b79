"""Allele typing: call genotypes from alignments of catalogue exons to a donor's contigs.

Alleles are paired per exon, so the catalogue size bounds the number of pairs. A donor's contig count is unbounded,
so contigs are never collected; each contributes to the pair costs through a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions import cigar, flags
from readflow.functions.arithmetic import (
    compare_fraction,
    to_column_map,
    to_aliased_columns,
)
from readflow.functions.bases import normalize
from readflow.kernels import alignment
from readflow.kernels.batches import apply_kernel
from readflow.operators.intervals import covered_length_sql
from readflow.operators.kmers import read_kmers
from readflow.operators.skew import repartition_for_skew_join
from readflow.options import SearchOptions, TypingOptions
from readflow.session import repartition_for_compute
from readflow.sources.storage import materialize

MAX_COST = 255
GENE_KEY = ["donor_id", "gene"]
_EXON_NAME = rf"(?s)^(.*\*.*)_({cigar.NUMBER})\z"
_SLICE_STEP = 1024


def with_exon_parts(df: DataFrame) -> DataFrame:
    """Parse ``exon_name`` into ``allele``, ``gene`` and ``exon_no``, dropping rows with malformed names."""
    return df.where(F.col("exon_name").rlike(_EXON_NAME)).withColumns(
        to_column_map(
            allele=F.regexp_extract("exon_name", _EXON_NAME, 1),
            gene="substring_index(exon_name, '*', 1)",
            exon_no=F.regexp_extract("exon_name", _EXON_NAME, 2).try_cast("int"),
        )
    )


def align_exons(
    allele_exons: DataFrame, sequences: DataFrame, options: SearchOptions
) -> DataFrame:
    """Find the best local alignment for each exon, sequence (long_id, normalized seq) and strand sharing a k-mer.

    Exons are deduplicated by their bases before alignment. Each sequence is split into slices that overlap by more
    than the maximum exon alignment span, so slicing preserves the best alignment at any sequence length.
    """
    k, scoring = options.seed_length, options.scoring
    exons = allele_exons.groupBy(normalize("seq").alias("seq")).agg(
        F.collect_set("exon_name").alias("exon_names")
    )
    exons = materialize(
        exons.withColumn("exon_id", F.monotonically_increasing_id()), "distinct-exons"
    )
    exon_kmers = read_kmers(
        exons.select("exon_id", "seq"), k, "kmer bigint, flipped boolean"
    ).distinct()
    candidates = (
        read_kmers(
            sequences.select("long_id", "seq"), k, "kmer bigint, flipped boolean"
        )
        .join(exon_kmers.withColumnRenamed("flipped", "exon_flipped"), "kmer")
        .selectExpr(
            "long_id", "exon_id", "if(flipped = exon_flipped, '+', '-') AS strand"
        )
        .distinct()
    )
    max_exon_len = exons.agg(F.max(F.length("seq"))).first()[0] or 0
    overlap = max_exon_len + max_exon_len * scoring.match // scoring.deletion_extend
    slices = sequences.selectExpr(
        "long_id",
        "binary(seq) AS bases",
        f"explode(sequence(0L, greatest(length(seq) - {overlap + 1}L, 0), {_SLICE_STEP}L)) AS window_start",
    )
    slice_sql = f"string(substr(bases, int(window_start) + 1, {_SLICE_STEP + overlap})) AS window"
    slices = slices.selectExpr("long_id", "window_start", slice_sql)
    pairs = repartition_for_compute(
        candidates.join(slices, "long_id"), "long_id", "exon_id", "window_start"
    )
    aligned = apply_kernel(
        pairs.join(exons.select("exon_id", "seq"), "exon_id"),
        alignment.align_in_windows,
        alignment.PLACEMENT,
        ["seq", "window"],
        scoring=scoring,
        least=options.min_score,
    )
    best_alignments = aligned.groupBy("long_id", "exon_id", "strand").agg(
        F.expr(
            "min(struct(-score AS shortfall, ref_start, left, right, cigar, nm)) AS best"
        )
    )
    clipped_cigar = cigar.add_clips(
        F.col("best.left"), "best.cigar", F.expr("length(seq) - best.right")
    )
    return best_alignments.join(exons, "exon_id").select(
        "long_id",
        F.explode("exon_names").alias("exon_name"),
        "strand",
        *to_aliased_columns(
            score="-best.shortfall",
            pos="best.ref_start + 1",
            cigar=clipped_cigar,
            nm="best.nm",
        ),
    )


def load_exon_matches(exon_matches: DataFrame) -> DataFrame:
    """Materialize valid exon matches with their ``errors``, ``span`` and clip lengths at each end of the exon.

    ``is_primary`` flags the exons with the most distinct alleles per donor and gene; ``n_primary`` counts them.
    """
    parsed = with_exon_parts(exon_matches)
    gene_window = f"OVER (PARTITION BY {', '.join(GENE_KEY)})"
    exons = (
        parsed.groupBy(*GENE_KEY, "exon_no")
        .agg(F.countDistinct("allele").alias("n_alleles"))
        .withColumn("is_primary", F.expr(f"n_alleles = max(n_alleles) {gene_window}"))
        .withColumn("n_primary", F.expr(f"int(count_if(is_primary) {gene_window})"))
    )
    is_reverse = flags.has_any(flags.REVERSE)
    matches = (
        parsed.where(
            F.expr("contig IS NOT NULL AND pos >= 1")
            & F.col("cigar").rlike(rf"^{cigar.CIGAR}\z")
        )
        .withColumns(
            to_column_map(
                span=cigar.span("cigar"),
                left_clip=cigar.left_clip("cigar"),
                right_clip=cigar.right_clip("cigar"),
                exon_len=cigar.read_length("cigar"),
                beyond="contig_len - (pos - 1 + span)",
            )
        )
        .where("beyond >= 0")
        .selectExpr(
            *[*GENE_KEY, "exon_no", "allele", "contig", "span", "exon_len"],
            "greatest(nm, 0) + least(left_clip, pos - 1) + least(right_clip, beyond) AS errors",
            f"if({is_reverse}, right_clip, left_clip) AS head_clip",
            f"if({is_reverse}, left_clip, right_clip) AS tail_clip",
        )
    )
    return materialize(
        matches.join(exons.drop("n_alleles"), [*GENE_KEY, "exon_no"]), "exon-matches"
    )


def summarize_allele_coverage(matches: DataFrame) -> DataFrame:
    """Count the primary exons fully covered by error-free matches for each donor and allele."""
    covered_len = covered_length_sql(
        "transform(clips, c -> struct(c.head_clip AS start, exon_len - c.tail_clip AS end))"
    )
    return (
        matches.groupBy(*GENE_KEY, "allele", "n_primary", "exon_no", "is_primary")
        .agg(
            *to_aliased_columns(
                exon_len="max(exon_len)",
                clips="collect_set(if(errors = 0, struct(head_clip, tail_clip), NULL))",
            )
        )
        .withColumn(
            "is_covered",
            F.expr(f"is_primary AND size(clips) > 0 AND {covered_len} = exon_len"),
        )
        .groupBy(*GENE_KEY, "allele", "n_primary")
        .agg(
            *to_aliased_columns(
                n_perfect="int(count_if(is_covered))",
                is_perfect="count_if(is_covered) = n_primary",
            )
        )
    )


def classify_contigs(matches: DataFrame, alleles: DataFrame) -> DataFrame:
    """Compute ``weight`` for contigs with primary exons, and flag those a perfect allele matches without error."""
    return (
        matches.where("is_primary")
        .join(alleles.select(*GENE_KEY, "allele", "is_perfect"), [*GENE_KEY, "allele"])
        .groupBy(*GENE_KEY, "contig", "exon_no")
        .agg(
            *to_aliased_columns(
                weight="greatest(max(span - errors), 1)",
                is_consistent="max(is_perfect AND errors = 0)",
            )
        )
        .groupBy(*GENE_KEY, "contig")
        .agg(
            *to_aliased_columns(
                weight="sum(weight)", is_consistent="max(is_consistent)"
            )
        )
    )


def compute_inconsistent_fractions(contigs: DataFrame) -> DataFrame:
    """Compute the weighted fraction of contigs not consistent with any perfect allele, per donor and gene."""
    return contigs.groupBy(*GENE_KEY).agg(
        *to_aliased_columns(
            inconsistent_share="sum(if(is_consistent, 0, weight)) / sum(weight)"
        )
    )


def _build_cost_vectors(
    matches: DataFrame, exon_key: Sequence[str], options: TypingOptions
) -> DataFrame:
    """Build ``costs`` per exon and allele, holding the contig count ``n`` and allele cost for each cost profile."""
    exons = matches.groupBy(*exon_key).agg(
        *to_aliased_columns(
            alleles="sort_array(collect_set(allele))", longest_span="max(span)"
        )
    )
    is_short = f"span < {options.min_span} AND {compare_fraction('span', '<', options.min_span_ratio, 'longest_span')}"
    costs = f"transform(alleles, a -> least(try_element_at(errors, a), {MAX_COST}))"
    errors_by_allele = "map_from_entries(collect_list(struct(allele, errors)))"
    # Group contigs with identical allele costs into one profile; excluded contigs have null costs.
    profiles = (
        matches.groupBy(*exon_key, "contig", "allele")
        .agg(*to_aliased_columns(errors="min(errors)", span="max(span)"))
        .groupBy(*exon_key, "contig")
        .agg(
            *to_aliased_columns(
                fewest="min(errors)", span="max(span)", errors=errors_by_allele
            )
        )
        .join(repartition_for_skew_join(exons), exon_key)
        .withColumn(
            "costs",
            F.expr(
                f"if(fewest > {options.max_contig_errors} OR ({is_short}), NULL, {costs})"
            ),
        )
        .groupBy(*exon_key, "alleles", "costs")
        .agg(F.expr("count(costs) AS n"))
    )
    exon_profiles = profiles.groupBy(*exon_key, "alleles").agg(
        *to_aliased_columns(kinds="collect_list(struct(n, costs)) FILTER (WHERE n > 0)")
    )
    by_allele = exon_profiles.select(
        *exon_key, "kinds", F.posexplode("alleles").alias("place", "allele")
    )
    return by_allele.selectExpr(
        *exon_key,
        "allele",
        "transform(kinds, k -> struct(k.n, k.costs[place] AS cost)) AS costs",
    )


def _pair_cost_sql(first: str, other: str, is_same_allele: str) -> str:
    """Build SQL for an allele pair's cost on one exon. Heterozygous pairs need contig support for both alleles."""
    total_cost = f"aggregate(zip_with({first}, {other}, (x, y) -> x.n * least(x.cost, y.cost)), 0L, (sum, c) -> sum + c)"
    both_supported = f"size(array_distinct(zip_with({first}, {other}, (x, y) -> x.cost < y.cost))) = 2"
    return f"int(if({is_same_allele} OR {both_supported}, least({total_cost}, {MAX_COST}), {MAX_COST}))"


def score_pairs(matches: DataFrame, options: TypingOptions) -> DataFrame:
    """Compute the ``cost`` of each allele pair per exon, over the contigs matching that exon."""
    exon_key = [*GENE_KEY, "exon_no", "is_primary"]
    vectors = _build_cost_vectors(matches, exon_key, options)
    left, right = (
        vectors.withColumnsRenamed({"allele": f"allele{i}", "costs": f"costs{i}"})
        for i in (1, 2)
    )
    cost = _pair_cost_sql(
        "if(is_primary, costs1, costs2)",
        "if(is_primary, costs2, costs1)",
        "allele1 = allele2",
    )
    scores = to_aliased_columns(
        n_contigs="int(aggregate(costs1.n, 0L, (sum, n) -> sum + n))", cost=cost
    )
    return (
        left.join(right, exon_key)
        .where("allele1 <= allele2")
        .select(*exon_key, "allele1", "allele2", *scores)
    )


def _find_min_cost_pairs(
    matches: DataFrame, mode: list[str], options: TypingOptions
) -> DataFrame:
    """Find the allele pairs with minimum ``primary_cost`` per ``mode`` group, with non-primary costs in ``others``.

    Alleles with identical costs on every primary exon form an equivalence class. The self-join and minimum-cost
    aggregate run on classes, and only the lowest-cost class pairs are expanded into allele pairs.
    """
    collect_exons_sql = (
        "sort_array(collect_list(struct(exon_no, costs)) FILTER (WHERE {}))".format
    )
    alleles = (
        _build_cost_vectors(
            matches, [*mode, "exon_no", "is_primary", "n_primary"], options
        )
        .groupBy(*mode, "n_primary", "allele")
        .agg(
            *to_aliased_columns(
                primary=collect_exons_sql("is_primary"),
                others=collect_exons_sql("NOT is_primary"),
            )
        )
        .where("size(primary) = n_primary")
    )
    classes = alleles.groupBy(*mode, "n_primary", "primary")
    classes = classes.agg(
        F.expr("sort_array(collect_list(struct(allele, others))) AS members")
    )
    classes = materialize(
        classes.selectExpr(*mode, "n_primary", "struct(primary, members) AS a"),
        "allele-classes",
    )
    # An allele can pair with itself or with any allele that sorts after it, in any class.
    zygosities = """array_compact(array(if(a.members[0].allele = b.members[0].allele, true, NULL),
        if(a.members[0].allele < element_at(b.members, -1).allele, false, NULL)))"""
    exon_costs = f"zip_with(a.primary, b.primary, (p, q) -> {_pair_cost_sql('p.costs', 'q.costs', 'is_same')})"
    class_ids = to_aliased_columns(
        first="a.members[0].allele", second="b.members[0].allele"
    )
    scored_pairs = materialize(
        classes.join(classes.selectExpr(*mode, "a AS b"), mode)
        .withColumn("is_same", F.explode(F.expr(zygosities)))
        .withColumn(
            "primary_cost",
            F.expr(
                f"least(aggregate({exon_costs}, 0, (sum, c) -> sum + c), {MAX_COST})"
            ),
        )
        .select(*mode, "n_primary", *class_ids, "is_same", "primary_cost"),
        "class-pairs",
    )
    min_costs = scored_pairs.groupBy(*mode).agg(
        F.min("primary_cost").alias("primary_cost")
    )
    first_members, second_members = (
        classes.selectExpr(
            *mode, f"a.members[0].allele AS {name}", f"a.members AS {name}s"
        )
        for name in ("first", "second")
    )
    shared_exons = "filter(two.others, q -> q.exon_no = p.exon_no)"
    non_primary_cost = (
        f"struct(p.exon_no, {_pair_cost_sql('q.costs', 'p.costs', 'is_same')} AS cost)"
    )
    return (
        scored_pairs.join(repartition_for_skew_join(min_costs), [*mode, "primary_cost"])
        .join(first_members, [*mode, "first"])
        .join(second_members, [*mode, "second"])
        .withColumn("one", F.explode("firsts"))
        .withColumn(
            "two",
            F.expr(
                "explode(if(is_same, array(one), filter(seconds, s -> s.allele > one.allele)))"
            ),
        )
        .selectExpr(
            *[
                *mode,
                "n_primary",
                "one.allele AS allele1",
                "two.allele AS allele2",
                "primary_cost",
            ],
            f"flatten(transform(one.others, p -> transform({shared_exons}, q -> {non_primary_cost}))) AS others",
        )
    )


def call_genotypes(matches: DataFrame, options: TypingOptions) -> DataFrame:
    """Return the best allele pairs per donor and gene, ranked by ``call_rank``.

    If most of a gene's contigs are consistent with perfect alleles, it is also typed using only those alleles and
    contigs. That ``perfect_mode`` result is used if its cost is strictly lower. Both modes run in one pass.
    """
    alleles = materialize(summarize_allele_coverage(matches), "alleles")
    contigs = materialize(classify_contigs(matches, alleles), "contigs")
    consistent_genes = compute_inconsistent_fractions(contigs).where(
        f"inconsistent_share < {options.max_inconsistent_share}D"
    )
    perfect_matches = (
        matches.join(alleles.where("is_perfect"), [*GENE_KEY, "allele"], "left_semi")
        .join(contigs.where("NOT is_consistent"), [*GENE_KEY, "contig"], "left_anti")
        .join(consistent_genes, GENE_KEY, "left_semi")
    )
    matches_by_mode = matches.withColumn("perfect_mode", F.lit(False)).unionByName(
        perfect_matches.withColumn("perfect_mode", F.lit(True))
    )

    gene_window, mode_window = (
        f"OVER (PARTITION BY {', '.join(keys)})"
        for keys in (GENE_KEY, [*GENE_KEY, "perfect_mode"])
    )
    candidates = (
        _find_min_cost_pairs(matches_by_mode, [*GENE_KEY, "perfect_mode"], options)
        .withColumn(
            "used",
            F.expr(
                f"flatten(collect_set(filter(others, e -> e.cost < {MAX_COST}).exon_no) {mode_window})"
            ),
        )
        .withColumn(
            "counted", F.expr("filter(others, e -> array_contains(used, e.exon_no))")
        )
        .withColumns(
            to_column_map(
                total_cost=f"least(aggregate(counted, primary_cost, (sum, e) -> sum + e.cost), {MAX_COST})",
                n_exons="n_primary + size(counted)",
            )
        )
    )

    def sum_over_alleles_sql(template: str) -> str:
        return " + ".join(template.format(name) for name in ("allele1", "allele2"))

    # Break ties by preferring expressed alleles (no letter suffix), then lower subtype numbers, which are more common.
    suffix_count = sum_over_alleles_sql(r"int({} RLIKE r'[A-Z]\z')")
    subtype_sum = sum_over_alleles_sql(
        "coalesce(try_cast(regexp_extract({}, '^[^:]*:([0-9]+)', 1) AS bigint), 0)"
    )
    order_by = (
        f"total_cost, n_exons DESC, {suffix_count}, {subtype_sum}, allele1, allele2"
    )
    rank_window = f"PARTITION BY {', '.join(GENE_KEY)} ORDER BY {order_by}"
    return (
        candidates.withColumn(
            "best",
            F.expr(
                f"min(struct(primary_cost, total_cost, perfect_mode)) {gene_window}"
            ),
        )
        .where("perfect_mode = best.perfect_mode AND total_cost <= best.total_cost + 1")
        .withColumn("call_rank", F.expr(f"row_number() OVER ({rank_window})"))
        .select(
            *GENE_KEY,
            "call_rank",
            "allele1",
            "allele2",
            "primary_cost",
            "total_cost",
            "n_exons",
            "perfect_mode",
        )
    )
