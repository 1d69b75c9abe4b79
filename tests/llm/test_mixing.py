"""Test source mixing against iterative budget redistribution, and pivotal sampling against its inclusion probabilities."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from readflow.llm.kernels import pivotal
from readflow.llm.mixing import mix, weights_by_source, plan_mix
from readflow.llm.queries import cycling_weights
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    with_conflicting_columns,
    split_words,
)

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"


def brute_force_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def make_corpus():
    rng = random.Random(0)
    doc_counts = {
        "hot": 900,
        "Zeta": 300,
        "alpha": 90,
        "beta": 140,
        "émile": 200,
        "😀": 4,
        "￿": 260,
        "": 60,
        None: 150,
    }
    docs = [
        ("w " * rng.randint(1, 60), source)
        for source, n_docs in doc_counts.items()
        for _ in range(n_docs)
    ]
    docs += [*((text, "hot") for text in EDGE_CASE_TEXTS), (None, "wordless")]
    return [
        *((doc_id, *doc) for doc_id, doc in enumerate(docs)),
        (0, *docs[0]),
        (None, "no id", "beta"),
    ]


@pytest.mark.parametrize("fan_in", [8, 1024])
def test_source_totals_are_within_half_a_document_of_target(spark, fan_in):
    docs = make_corpus()
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    rows = plan_mix(
        with_conflicting_columns(create_df(spark, docs, SOURCED_DOCS_SCHEMA)),
        cycling_weights(),
        fan_in=fan_in,
    ).collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in docs
    )
    for row in rows:
        rows_by_source[row.source].append(row)
        assert (
            row.source_size == sizes[row.source]
            and row.taken == row.copies * row.size
            and 0 <= row.copies <= 3
        )
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    targets = brute_force_targets(sizes)
    assert 2 < sum(targets[name] == 3 * sizes[name] for name in sizes) < len(sizes) - 2
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 30


def test_handles_high_cardinality_source_column(spark):
    rng, sizes = random.Random(2), Counter()
    docs = [
        (
            doc_id,
            "w " * int(rng.paretovariate(1.2)),
            f"host{rng.randrange(3000)}.example",
        )
        for doc_id in range(4000)
    ]
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    plan_df = plan_mix(create_df(spark, docs, SOURCED_DOCS_SCHEMA), cycling_weights())
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        brute_force_targets(sizes)
    )


def test_share_exceeding_all_caps_assigns_max_copies(spark):
    plan_df = plan_mix(
        create_df(
            spark, [(1, "a b", "s"), (2, "c", "t"), (3, "d", None)], SOURCED_DOCS_SCHEMA
        ),
        cycling_weights(),
        share=5,
    )
    assert [row.copies for row in plan_df.collect()] == [3, 3, 3]


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def collect_plan(partitions, seed):
        return Counter(
            plan_mix(
                create_df(spark, make_corpus(), SOURCED_DOCS_SCHEMA, partitions),
                cycling_weights(),
                seed=seed,
            ).collect()
        )

    assert collect_plan(1, 0) == collect_plan(5, 0) != collect_plan(5, 1)


def test_source_totals_stay_near_target_with_very_long_documents(spark):
    rng = random.Random(1)
    docs = [
        (
            doc_id,
            "w " * (3000 if doc_id < 24 else rng.randint(20, 200)),
            f"s{doc_id % 8}",
        )
        for doc_id in range(1600)
    ]
    plan_df = plan_mix(create_df(spark, docs, SOURCED_DOCS_SCHEMA), F.lit(1), share=1.4)
    totals = plan_df.groupBy("source", "target").sum("taken").collect()
    assert len(totals) == 8 and all(
        abs(sampled_words - target) <= 100 for _, target, sampled_words in totals
    )


@pytest.mark.parametrize(
    "fractions", [[0.1, 0.5, 0.75, 0.0, 0.3, 0.9], [0.3, 0.3, 0.3, 0.0, 0.3, 0.3]]
)
def test_rounding_preserves_inclusion_probabilities(fractions):
    sizes = [30, 12, 9, 0, 7, 3]
    n_trials = 20_000
    rng = np.random.default_rng(0)
    columns = {
        "fraction": fractions * n_trials,
        "size": sizes * n_trials,
        "node": np.repeat(np.arange(n_trials), 6),
    }
    batch = pa.record_batch(
        {
            **columns,
            "chance": rng.random(6 * n_trials),
            "pool_chance": rng.random(6 * n_trials),
        }
    )
    batches = pivotal.round_nodes(
        batch.slice(offset, 1000) for offset in range(0, len(batch), 1000)
    )
    rounded = pa.Table.from_batches(batches)["fraction"].to_numpy().reshape(n_trials, 6)
    assert rounded.mean(axis=0) == pytest.approx(fractions, abs=0.012)
    assert (
        np.allclose(rounded @ sizes, np.dot(fractions, sizes))
        and ((rounded % 1 > 0).sum(axis=1) <= 1).all()
    )


def test_mix_preserves_columns_and_emits_planned_copies(spark):
    docs = (
        [(doc_id, f"{doc_id} b c", "big") for doc_id in range(30)]
        + [(30, "a b c", "small")] * 2
        + [(31, "x " * 50_000, None)]
    )
    docs_df = with_conflicting_columns(create_df(spark, docs, SOURCED_DOCS_SCHEMA))
    mixed_df = mix(
        docs_df, weights_by_source({"big": 1, "small": 1}), share=48 / 50_096
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.source for row in mixed_df.collect()) == {"big": 10, "small": 6}


def test_empty_input_and_null_weights(spark):
    assert (
        plan_mix(create_df(spark, [], SOURCED_DOCS_SCHEMA), cycling_weights()).collect()
        == []
    )
    assert [
        row.taken
        for row in plan_mix(
            create_df(spark, [(1, "a", "s")], SOURCED_DOCS_SCHEMA), F.lit(None)
        ).collect()
    ] == [0]
