"""Cluster scalability tests: query plans, data skew, task retries and partitioning independence."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from readflow import session
from readflow.cli import QUERIES
from readflow.operators import (
    alleles,
    chains,
    clusters,
    hits,
    ordering,
    origin,
    reference,
    seeds,
    skew,
)
from readflow.options import MemOptions, SearchOptions, TypingOptions
from readflow.queries import align
from readflow.queries.dataset import Dataset
from readflow.sources import sam
from readflow.sources.storage import materialize
from tests.support import Result, assert_same_rows, configured
from tests.world import write_tables

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
# Scale the thresholds down so that a few thousand rows behave like the billions the defaults are tuned for.
SMALL_CLUSTER_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_queries_run_on_empty_tables_without_broadcasts_cross_joins_or_row_udfs(
    spark, tmp_path, monkeypatch
):
    data_dir, plans = write_tables(tmp_path), []

    def with_plan_capture(write):
        def capture_plan_and_write(writer, path):
            plans.append(get_executed_plan(writer._df))
            write(writer, path)

        return capture_plan_and_write

    def count_rows(query):
        result_df = query(spark, data_dir)
        plans.append(get_executed_plan(result_df))
        return len(result_df.collect())

    for file_format in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            with_plan_capture(getattr(DataFrameWriter, file_format)),
        )
    with configured(spark, NO_BROADCAST_CONF), ThreadPoolExecutor(4) as pool:
        Dataset(spark, data_dir).index()
        row_counts = dict(zip(QUERIES, pool.map(count_rows, QUERIES.values())))
    assert {name: count for name, count in row_counts.items() if count} == {
        "reference_repeat_histogram": 256
    }
    assert not [
        plan
        for plan in plans
        if re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)
    ]


def test_prunes_unused_columns_from_scan_and_shuffle(data):
    plan = get_executed_plan(
        sam.parse_alignments(data["sam_lines"], "mapped").select("line_id", "contig")
    )
    assert "written_at" not in plan and re.findall(r"partial_first\((\w+)", plan) == [
        "contig"
    ]


@pytest.mark.parametrize(
    "query", [align.align_paired_end, align.align_backtrack_paired]
)
def test_alignments_do_not_depend_on_partitions_batches_or_join_strategy(
    spark, run, tables, query
):
    expected = run(query)
    conf = NO_BROADCAST_CONF | {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with configured(spark, conf | {"spark.sql.ansi.enabled": "false"}):
        assert_same_rows(Result.of(query(spark, tables.folder)), expected)


def test_write_task_retry_does_not_duplicate_rows(spark, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the task")

    df = spark.range(0, 100, 1, 3).mapInArrow(fail_first_attempt, "id bigint")
    assert sorted(row.id for row in output.write_table("rows", df).collect()) == list(
        range(100)
    )


def test_partition_count_scales_with_stored_input_size(spark, monkeypatch):
    monkeypatch.setattr(session, "STORED_BYTES_PER_TASK", 50_000)
    small_df, large_df = (
        materialize(spark.range(n).selectExpr("xxhash64(id) AS key"), "keys")
        for n in (100, 100_000)
    )
    dfs = (
        small_df,
        spark.createDataFrame([(1,)], "key bigint"),
        large_df,
        small_df.union(large_df),
    )
    assert [
        session.repartition_for_compute(df, "key").rdd.getNumPartitions() for df in dfs
    ] == [3, 3, 24, 24]


def test_row_numbering_distributes_large_group_across_tasks(spark):
    df = spark.range(0, 6_000_000, 1000).selectExpr("0 AS key", "id")
    with configured(spark, SMALL_CLUSTER_CONF):
        numbered_pdf = (
            ordering.with_row_numbers(df, ["key"], "id", "no")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert (numbered_pdf["no"] * 1000 == numbered_pdf["id"]).all() and numbered_pdf[
        "task"
    ].value_counts().max() < 1500


def test_skew_join_splits_hot_read_kmer_across_tasks(spark, world):
    index = Dataset(spark, world.tables.folder).index()
    kmer = world.contigs["chr1"][100:119]
    reads_df = spark.range(0, 90_000, 1, 6).selectExpr(
        "xxhash64(id) AS read_id", "19 AS read_len", f"'{kmer}' AS seq"
    )
    with configured(spark, SMALL_CLUSTER_CONF):
        run_counts_df = (
            seeds.find_match_runs(reads_df, index, SearchOptions())
            .groupBy("contig", "diagonal")
            .count()
        )
        assert_same_rows(run_counts_df.collect(), [("chr1", 100, 90_000)])
    assert "skew=true" in get_executed_plan(run_counts_df)


def test_deduplicates_hits_before_grouping_by_read(spark, world):
    data = Dataset(spark, world.tables.folder)
    hits_df = hits.get_usable_hits(
        data["candidate_hits"], data["searched_reads"]
    ).select(*data["candidate_hits"].columns)
    duplicates_df = (
        hits_df.orderBy("hit_id")
        .limit(1)
        .withColumn("hit_id", F.expr("explode(sequence(5L, 50004L))"))
    )
    deduplicated_df = hits.get_usable_findings(
        duplicates_df, data["searched_reads"], "n_copies"
    )
    assert [(row.hit_id, row.n_copies) for row in deduplicated_df.collect()] == [
        (5, 50_000)
    ]


@pytest.mark.parametrize(
    ("q_start", "n_primary"), [("id div 2 % 7", 1), ("100 * (id div 2)", 50_000)]
)
def test_processes_read_with_many_distinct_hits_within_time_limit(
    spark, q_start, n_primary
):
    """Every second hit is a near-duplicate of the previous one."""
    read_exprs = [
        "1L read_id",
        "1L run_id",
        "1L template_no",
        "0 AS mate",
        "9999999 AS read_len",
        "0D AS repeat_frac",
    ]
    locus_exprs = [
        "'c' AS contig",
        "'+' AS strand",
        "30 * (id div 2) + id % 2 AS ref_start",
        "ref_start + 90 AS ref_end",
    ]
    score_exprs = [
        f"int({q_start}) AS q_start",
        "q_start + 90 AS q_end",
        "int(90 - id % 2) AS score",
        "0 AS tandem_score",
    ]
    hits_df = spark.range(100_000).selectExpr(
        "id AS hit_id", *read_exprs, *locus_exprs, *score_exprs, "false AS is_alt"
    )
    options = MemOptions()
    start_time = time.monotonic()
    mapq_df = hits.with_roles_and_mapq(
        hits.mark_primary(hits.drop_redundant(hits_df, options), options), options
    )
    assert mapq_df.selectExpr("count(*)", "max(hit_id % 2)", "count(role)").first() == (
        50_000,
        0,
        n_primary,
    )
    assert (
        len(
            origin.build_hit_features(
                hits_df.withColumn("is_origin", F.lit(False)), options
            ).toArrow()
        )
        == 100_000
    )
    assert time.monotonic() - start_time < 120


def test_filters_read_with_many_chains_within_time_limit(spark):
    """Every second chain has a weight low enough to be filtered out."""
    locus_exprs = [
        "1L AS read_id",
        "'c' AS contig",
        "'+' AS strand",
        "false AS is_alt",
        "id AS diagonal",
        "id AS ref_start",
    ]
    chains_df = spark.range(60_000).selectExpr(
        *locus_exprs,
        "0 AS q_start",
        "if(id % 2 = 0, 100, 20) AS q_end",
        "q_end AS weight",
    )
    start_time = time.monotonic()
    actual = (
        chains.filter_chains(chains_df, SearchOptions())
        .groupBy("status")
        .agg(F.count("*"), F.min("diagonal"))
        .collect()
    )
    assert_same_rows(actual, [("clear", 1, 0), ("overlapping", 29_999, 2)])
    assert time.monotonic() - start_time < 40


def test_genotypes_gene_with_thousands_of_alleles_by_equivalence_class(
    spark, monkeypatch
):
    def materialize_spy(df, label):
        row_counts[label] = (materialized_df := materialize(df, label)).count()
        return materialized_df

    row_counts = {}
    nm_expr = "if(id = if(contig = 'one', 7, 1500), 0, 1 + pmod(hash(id, contig), 4))"
    monkeypatch.setattr(alleles, "materialize", materialize_spy)
    exon_matches_df = spark.range(2000).withColumn(
        "contig", F.explode(F.lit(["one", "two"]))
    )
    exon_matches_df = exon_matches_df.selectExpr(
        *[
            "1L AS donor_id",
            "format_string('G*%04d:01_2', id) AS exon_name",
            "0 AS flag",
            "contig",
        ],
        *["300 AS contig_len", "1 AS pos", "'200M' AS cigar", f"int({nm_expr}) AS nm"],
    )
    calls = alleles.call_genotypes(
        alleles.load_exon_matches(exon_matches_df), TypingOptions()
    ).collect()
    assert [(call.allele1, call.allele2, call.total_cost) for call in calls] == [
        ("G*0007:01", "G*1500:01", 0)
    ]
    assert row_counts["class-pairs"] < 500


def test_maps_global_intervals_to_contig_coordinates(spark):
    contig_rows = [("a", 0, 5000), ("empty", 5000, 0), ("b", 5000, 100)]
    contigs_df = spark.createDataFrame(
        contig_rows, ["contig", "global_offset", "n_bases"]
    )
    expected = [
        (4990, 5000, "ok", "a", "+", 4990, 5000),
        (4990, 5001, "bridges_contigs", None, None, None, None),
        (5090, 5110, "bridges_strands", None, None, None, None),
        (5100, 5130, "ok", "b", "-", 70, 100),
        (10_190, 10_200, "ok", "a", "-", 0, 10),
    ]
    intervals_df = spark.createDataFrame(
        [row[:2] for row in expected], ["global_start", "global_end"]
    )
    assert_same_rows(
        reference.locate_intervals(intervals_df, contigs_df, 5100).collect(), expected
    )


def test_skew_join_to_aggregate_splits_hot_key_across_tasks(spark):
    skewed_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 3 = 0, id, -1) AS key", "md5(string(id)) AS text"
    )
    with configured(spark, SMALL_CLUSTER_CONF):
        joined_df = skewed_df.join(
            skew.repartition_for_skew_join(skewed_df.groupBy("key").count()), "key"
        )
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_finds_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path_df = spark.range(1, 3000).selectExpr(
        "md5(string(id)) AS a", "md5(string(id - 1)) AS b"
    )
    star_df = spark.range(3000).selectExpr("'x hub' AS a", "'x' || id AS b")
    edges_df = (
        path_df.union(star_df)
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .repartition(12)
    )
    with configured(spark, SMALL_CLUSTER_CONF):
        component_sizes = (
            clusters.connected_components(edges_df).groupBy("parent").count().collect()
        )
    assert_same_rows(
        component_sizes,
        [(path_df.agg(F.min(F.least("a", "b"))).first()[0], 2999), ("x hub", 3000)],
    )
