"""Check that the chain filter matches the greedy algorithm without being quadratic in the chains per read."""

import random
import time
from collections import namedtuple

import pytest

from readflow.operators import chains
from readflow.options import SearchOptions
from tests.support import assert_same_rows, configured

Chain = namedtuple(
    "Chain",
    "read_id contig strand diagonal ref_start q_start q_end weight claim is_alt",
)


def random_chains(read_id):
    rng = random.Random(read_id)
    for ref_pos in range(rng.choice([1, 2, 7, 14, 60])):
        start = 10 * rng.randrange(40)
        length = rng.choice([19, 20, 40, 41, 90, 200, 450])
        claim = rng.randint(19, length)
        weight = rng.choice([19, claim, claim])
        is_alt = rng.random() < 0.2
        yield Chain(
            read_id,
            "c",
            "+",
            ref_pos,
            ref_pos,
            start,
            start + length,
            weight,
            claim,
            is_alt,
        )


def filter_chains_sequentially(read_chains, options):
    statuses, overlaps_by_chain = {}, {}
    for candidate in sorted(
        read_chains, key=lambda chain: (-chain.weight, -chain.claim, chain.diagonal)
    ):
        status = "clear"
        for retained in statuses:
            overlap = min(retained.q_end, candidate.q_end) - max(
                retained.q_start, candidate.q_start
            )
            min_length = min(
                retained.q_end - retained.q_start, candidate.q_end - candidate.q_start
            )
            if (
                overlap >= options.rival_overlap * min_length
                and min_length < options.max_chain_gap
                and retained.is_alt <= candidate.is_alt
            ):
                overlaps_by_chain.setdefault(retained, []).append(candidate)
                status = "overlapping"
                if (
                    candidate.claim < options.drop_ratio * retained.weight
                    and retained.weight - candidate.claim >= 2 * options.seed_length
                ):
                    break
        else:
            statuses[candidate] = status
    statuses |= {
        overlapping[0]: "runner_up"
        for overlapping in overlaps_by_chain.values()
        if statuses.keys().isdisjoint(overlapping)
    }
    return [
        (chain.read_id, chain.diagonal, status) for chain, status in statuses.items()
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"rival_overlap": 0.75, "drop_ratio": 0.875, "max_chain_gap": 100}]
)
def test_matches_sequential_filter_across_batch_boundaries(spark, settings):
    options = SearchOptions(**settings)
    chains_per_read = [list(random_chains(read_id)) for read_id in range(-50, 250)]
    chains_df = spark.createDataFrame(
        [chain for read_chains in chains_per_read for chain in read_chains]
    ).repartition(4)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = (
            chains.filter_chains(chains_df, options, "claim")
            .select("read_id", "diagonal", "status")
            .collect()
        )
    assert {row.status for row in actual} == {"clear", "overlapping", "runner_up"}
    assert_same_rows(
        actual,
        [
            row
            for read_chains in chains_per_read
            for row in filter_chains_sequentially(read_chains, options)
        ],
    )


def test_scales_to_many_low_weight_chains_adjacent_to_a_high_weight_chain(spark):
    locus_exprs = [
        "1L AS read_id",
        "'c' AS contig",
        "'+' AS strand",
        "false AS is_alt",
        "id AS diagonal",
        "id AS ref_start",
    ]
    interval_exprs = [
        "if(id = 0, 0, 100) AS q_start",
        "if(id = 0, 100, 120) AS q_end",
        "q_end - q_start AS weight",
    ]
    chains_df = spark.range(200_000).selectExpr(*locus_exprs, *interval_exprs)
    start_time = time.monotonic()
    status_counts = (
        chains.filter_chains(chains_df, SearchOptions())
        .groupBy("status")
        .count()
        .collect()
    )
    assert_same_rows(status_counts, [("clear", 2), ("overlapping", 199_998)])
    assert time.monotonic() - start_time < 40
