"""Test that jobs delete intermediate search tables as soon as the search result is available."""

from readflow.queries import align
from tests.test_portions import scratch_tables


def search_tables(spark):
    labels = "match-runs", "reference-repeats", "candidates", "hits", "rated-hits"
    return {table for label in labels for table in scratch_tables(spark, label)}


def test_place_repeat_reads_cleans_up_seed_and_candidate_tables(spark, tables):
    tables_before = search_tables(spark)
    assert align.place_repeat_reads(spark, tables.folder).count() > 0
    assert search_tables(spark) == tables_before


def test_workflow_cleans_up_candidate_and_hit_tables(spark, tables):
    tables_before = search_tables(spark)
    assert align.map_mark_sort_workflow(spark, tables.folder).count() > 0
    assert search_tables(spark) == tables_before
