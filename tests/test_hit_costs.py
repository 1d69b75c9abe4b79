"""Test that hit selection is exact and fast for reads in repetitive regions.

All hits and sequences are synthetic.
"""

import time

from readflow.operators import hits
from readflow.options import MemOptions


def test_mark_redundant_scales_to_long_tandem_repeat(spark):
    """Adjacent hits overlap by 96%, so they form a single overlap cluster in which every other hit is kept."""
    locus_exprs = [
        "'c' AS contig",
        "'+' AS strand",
        "4 * id AS ref_start",
        "ref_start + 100 AS ref_end",
    ]
    alignment_exprs = ["0 AS q_start", "100 AS q_end", "100 AS score"]
    hits_df = spark.range(40_000).selectExpr(
        "id AS hit_id", "1L AS read_id", *locus_exprs, *alignment_exprs
    )
    start_time = time.monotonic()
    marked_df = hits.mark_redundant(hits_df, MemOptions())
    assert (
        marked_df.where("absorbed_by <=> if(hit_id % 2 = 1, hit_id - 1, NULL)").count()
        == 40_000
    )
    assert time.monotonic() - start_time < 60


def test_mark_primary_scales_to_large_overlap_cluster(spark):
    """Adjacent hits overlap by 50% on the read, so every other hit has the preceding hit as its parent."""
    alignment_exprs = [
        "int(50 * id) AS q_start",
        "q_start + 100 AS q_end",
        "100 AS score",
        "false AS is_alt",
    ]
    hits_df = spark.range(40_000).selectExpr(
        "id AS hit_id", "1L AS read_id", *alignment_exprs
    )
    start_time = time.monotonic()
    marked_df = hits.mark_primary(hits_df, MemOptions())
    parent_condition = "parent_id IS NULL AND sub_score = 100 AND n_close = 1"
    assert (
        marked_df.where(
            f"if(hit_id % 2 = 0, {parent_condition}, parent_id = hit_id - 1)"
        ).count()
        == 40_000
    )
    assert time.monotonic() - start_time < 60
