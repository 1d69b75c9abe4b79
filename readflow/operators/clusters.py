"""Clustering of reference regions linked by multi-mapping reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions import tags
from readflow.functions.arithmetic import to_aliased_columns
from readflow.kernels import graphs
from readflow.operators.skew import repartition_for_skew_join, with_group_summary
from readflow.sources.storage import materialize

_WINDOW_DIGITS = 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (node, parent) edges, return each non-root node with its component's minimum id as ``parent``.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), which converges in few iterations even on long paths. A node's neighbours are aggregated
    to their minimum, never collected, and each iteration first contracts the edges within each partition.
    """
    id_type = edges.schema["node"].dataType.simpleString()
    while True:
        contracted = edges.mapInArrow(
            graphs.contract_edges, f"node {id_type}, parent {id_type}"
        )
        edges = materialize(contracted.distinct(), "component-edges")
        endpoints = edges.selectExpr(
            "posexplode(array(node, parent)) AS (as_parent, node)"
        )
        role_counts = endpoints.groupBy("node").agg(
            F.expr("sum(1 - as_parent) + max(as_parent) AS n_roles")
        )
        if role_counts.where("n_roles > 1").isEmpty():
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return edges.join(
        repartition_for_skew_join(min_neighbours), "parent", "left"
    ).selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    with_min_parent = with_group_summary(
        edges, ["node"], ["parent"], least="min(parent)"
    )
    return with_min_parent.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def cluster_loci(alignments: DataFrame, window_size: int = 1000) -> DataFrame:
    """Cluster reference windows linked by mapped alignments' XA entries, returning one row per linked window."""

    def encode_locus_sql(prefix: str) -> str:
        """Build SQL for a string key that sorts in (contig, window) order."""
        return f"concat({prefix}contig, chr(0), lpad(({prefix}pos - 1) div {window_size}, {_WINDOW_DIGITS}, '0'))"

    def decode_locus_sql(key: str, contig_alias: str, window_alias: str) -> list[str]:
        contig_sql = (
            f"left({key}, length({key}) - {_WINDOW_DIGITS + 1}) AS {contig_alias}"
        )
        return [contig_sql, f"bigint(right({key}, {_WINDOW_DIGITS})) AS {window_alias}"]

    entries = alignments.withColumn("entry", F.explode(tags.parse_xa_hits()))
    endpoints = entries.select(
        *to_aliased_columns(a=encode_locus_sql(""), b=encode_locus_sql("entry."))
    )
    edges = (
        endpoints.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    edges = materialize(edges, "locus-links")
    components = connected_components(edges)
    cluster_sizes = components.groupBy("parent").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    return (
        edges.selectExpr("explode(array(node, parent)) AS node")
        .groupBy("node")
        .agg(F.count("*").alias("n_neighbours"))
        .join(components, "node", "left")
        .withColumn("parent", F.coalesce("parent", "node"))
        .join(repartition_for_skew_join(cluster_sizes), "parent")
        .selectExpr(
            *decode_locus_sql("node", "contig", "window_no"),
            *decode_locus_sql("parent", "cluster_contig", "cluster_window"),
            "cluster_size",
            "n_neighbours",
        )
    )
