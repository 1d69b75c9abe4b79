"""A self-join of documents by the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012), in the variant that verifies the remaining candidates exactly.

1. Identical texts are deduplicated into one *node*, so exact duplicates add no further work.
2. Nodes whose MinHash signatures match in a band share an LSH *bucket*. Candidates match in three bands, so they
   still share a bucket if each skips its two largest ones. Those are the buckets skewed by boilerplate.
3. Within a bucket, signatures are compared a few values at a time. A pair is dropped once the posterior
   probability that it reaches the threshold is below the tolerance. No text has been shuffled at this point.
4. Nodes that are likely to be similar are partitioned into bounded *tiles*. Each text is shuffled once to every
   tile that holds one of its remaining candidates, where the shingle sets are intersected.
5. Links are aggregated within each task, which emits only counts and a spanning forest. The forest's connected
   components are the clusters.

Pairs are never materialized as rows. Counting every link in a large group of near duplicates takes a quadratic number
of comparisons, spread over blocks of bounded size. Deduplication needs only the clusters, so its cost is linear: the
group is first merged into a *precluster* (the ``crowd`` column) via neighbouring tiles, and pairs within it are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.llm.kernels import minhash
from readflow.llm.kernels.minhash import SimilarityConfig
from readflow.llm.text import (
    KEY_COLUMNS,
    document_key,
    wrap_rows_with_key,
    map_texts,
    deduplicate_by_key,
    use_small_batches,
)
from readflow.operators.clusters import connected_components
from readflow.operators.skew import with_group_summary
from readflow.session import repartition_for_compute
from readflow.sources.storage import materialize, scratch_scope

# Average size of one side of a block: signatures during pruning, texts and their shingles during verification.
BUCKET_NODES = 4096
TILE_NODES = 512
TILE_SHINGLES = 400_000
# Up to this many tiles, comparing them all is cheaper than the extra document scan needed for preclustering.
FEW_TILES = 8

# Maps documents and their tiled candidates to links, in the schema returned by ``_verify_candidates``.
LinkSearch = Callable[[DataFrame, DataFrame, SimilarityConfig], DataFrame]


def cluster_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents (doc_id, text) by linking pairs that meet the threshold. Return one row per input row:

    - ``class_id``: the minimum doc_id in its connected component; ``class_size``: the number of rows in that cluster
    - ``n_links``: the number of other rows linked to it, including exact duplicates; ``n_linked_texts``: the number
      of distinct texts in those rows, excluding its own
    - ``best_jaccard``: the highest similarity among its links, or null if it has none

    Every link is verified, and the threshold is inclusive. A text shorter than the shingle size forms one shingle;
    null texts and texts without words have no links; long texts are not truncated. Repeated rows count as exact
    duplicates. A null doc_id is clustered but never chosen as a cluster's id. Empty input returns an empty DataFrame.
    """
    return _cluster_documents(docs, similarity, _find_all_links).drop(
        *KEY_COLUMNS, "leads"
    )


def deduplicate_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row of ``docs`` per cluster: the one with the minimum doc_id."""
    duplicate_keys = (
        _cluster_documents(docs, similarity, _find_spanning_links)
        .where("NOT leads")
        .select(*KEY_COLUMNS)
        .distinct()
    )
    return (
        deduplicate_by_key(wrap_rows_with_key(docs, "text"), *KEY_COLUMNS)
        .join(duplicate_keys, KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, find_links: LinkSearch
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    with scratch_scope(docs.sparkSession) as persist_result:
        signatures = materialize(_compute_signatures(docs, similarity), "signatures")
        nodes = materialize(_distinct_texts(signatures), "texts")
        links = find_links(
            docs, _assign_tiles(_find_candidates(nodes, similarity)), similarity
        )
        clusters = materialize(_build_clusters(nodes, links), "classes")
        columns = to_aliased_columns(
            class_id="coalesce(leader.doc_id, doc_id)",
            class_size="coalesce(class_size, 1)",
            n_links="coalesce(n_links, 0)",
            n_linked_texts="coalesce(n_texts, 0)",
            best_jaccard="best",
            leads="leader IS NULL OR (leader.doc_id <=> doc_id AND leader.digest = digest)",
        )
        return persist_result(
            signatures.join(clusters, "digest", "left").select(
                *KEY_COLUMNS, "doc_id", *columns
            ),
            "similarity-classes",
        )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = map_texts(
        partial(minhash.sign, similarity=similarity),
        "n_shingles bigint, signature binary",
        "text",
    )
    columns = to_aliased_columns(
        doc_id="bigint(doc_id)",
        digest="unhex(left(sha2(coalesce(text, ''), 256), 32))",
        sketch=sketch,
    )
    return docs.select(*document_key("text"), *columns).select(
        *KEY_COLUMNS, "doc_id", "digest", "sketch.*"
    )


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    """Return one node per distinct text with at least one word, along with the key of a row containing that text."""
    aggregates = to_aliased_columns(
        doc_id="min(doc_id)",
        key="min(key)",
        variant="min(variant)",
        copies="count(*)",
        n_shingles="min(n_shingles)",
        signature="first(signature)",
    )
    texts = signatures.where("n_shingles > 0").groupBy("digest").agg(*aggregates)
    return texts.withColumn("node", F.monotonically_increasing_id())


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes that share an LSH bucket, with their ``buckets`` and the minimum node id in them as ``anchor``."""
    band_bytes = similarity.band_size * minhash.VALUE_BYTES
    members = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {similarity.n_bands - 1})) AS band"
    )
    band_values = f"substr(signature, band * {band_bytes} + 1, {band_bytes})"
    members = members.selectExpr(
        "node", "band", f"xxhash64(band, {band_values}) AS bucket"
    )
    aggregates = to_aliased_columns(
        band="min(band)",
        size="count(*)",
        least="min(node)",
        content="bit_xor(xxhash64(node))",
    )
    shared_buckets = members.groupBy("bucket").agg(*aggregates).where("size > 1")
    # Near duplicates produce many buckets with identical members; keep only the one from the first band.
    merge_aggregates = to_aliased_columns(
        bucket="min_by(bucket, band)", bands="sort_array(collect_list(band))"
    )
    buckets = materialize(
        shared_buckets.groupBy("least", "size", "content").agg(*merge_aggregates),
        "buckets",
    )
    # All nodes rank buckets in the same order, so neither candidate in a pair skips their smallest shared bucket.
    max_skipped = similarity.common_bands - 1
    n_unused = f"array_max(filter(sequence(0, {max_skipped}), n -> size(flatten(slice(fullest, 1, n).bands)) <= {max_skipped}))"
    bucket_columns = to_aliased_columns(
        unused_bands="flatten(slice(fullest, 1, n_unused).bands)",
        buckets="slice(fullest, n_unused + 1, size(fullest))",
        anchor="array_min(buckets.least)",
    )
    return (
        members.drop("band")
        .join(buckets, "bucket")
        .groupBy("node")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(size, bucket, bands, least)), false) AS fullest"
            )
        )
        .withColumn("n_unused", F.expr(n_unused))
        .where("n_unused < size(fullest)")
        .select("node", *bucket_columns)
        .join(
            nodes.select("node", *KEY_COLUMNS, "copies", "n_shingles", "signature"),
            "node",
        )
    )


def _tile_count_sql() -> str:
    """Return a SQL aggregate expression for the number of tiles a group of nodes needs."""
    return f"least(count(*), ceil(greatest(count(*) / {TILE_NODES}, sum(n_shingles) / {TILE_SHINGLES})))"


def _tile_id(offset: int = 0) -> Column:
    """Return the id of the tile ``offset`` positions from a node's own, wrapping around its anchor's tiles."""
    return F.expr(f"xxhash64(anchor, pmod(bigint(variant) + {offset}, n_tiles))")


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Add ``tile``. Any assignment gives the same links; colocating an anchor's nodes reduces shuffle volume."""
    with_tile_counts = with_group_summary(
        materialize(candidates, "anchored"),
        ["anchor"],
        ["node"],
        n_tiles=_tile_count_sql(),
    )
    return materialize(with_tile_counts.withColumn("tile", _tile_id()), "candidates")


def _find_all_links(
    docs: DataFrame, tiled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find all links, counting each once."""
    precluster_defaults = to_column_map(
        crowd="bigint(NULL)", in_main="false", main_size="0"
    )
    members = tiled.select("*", F.inline("buckets")).withColumns(precluster_defaults)
    return _verify_candidates(
        docs, tiled.join(_find_partner_tiles(members, similarity), "node"), similarity
    )


def _find_spanning_links(
    docs: DataFrame, tiled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find enough links to produce the same clusters as the full set. The link counts are not meaningful.

    When an anchor's nodes span many tiles, each tile is compared with its two neighbours. Resulting components that
    still span multiple tiles become preclusters. The full search then skips only the pairs within a precluster.
    """
    neighbours = F.array_distinct(F.array(_tile_id(-1), _tile_id(1)))
    ring_candidates = tiled.where(F.col("n_tiles") > FEW_TILES).withColumn(
        "partner_tiles", neighbours
    )
    if ring_candidates.isEmpty():
        return _find_all_links(docs, tiled, similarity)
    initial_links = _verify_candidates(docs, ring_candidates, similarity)
    components = tiled.join(
        _find_component_roots(initial_links), "node", "left"
    ).withColumn("crowd", F.coalesce("parent", "node"))
    with_tile_counts = with_group_summary(
        components.select("node", "crowd", "n_shingles"),
        ["crowd"],
        ["node"],
        n_tiles=_tile_count_sql(),
    )
    preclusters = materialize(
        with_tile_counts.where("n_tiles > 1").select("node", "crowd"), "crowds"
    )
    # Node ids are non-negative, so ~crowd cannot collide with an anchor and each precluster gets its own tiles.
    candidates = tiled.drop("tile", "n_tiles").join(preclusters, "node", "left")
    tiled = _assign_tiles(
        candidates.withColumn("anchor", F.expr("coalesce(~crowd, anchor)"))
    )
    partners = _find_partner_tiles(
        _mark_largest_group(tiled.select("*", F.inline("buckets"))), similarity
    )
    return initial_links.union(
        _verify_candidates(docs, tiled.join(partners, "node"), similarity)
    )


def _mark_largest_group(members: DataFrame) -> DataFrame:
    """Add the size of each bucket's largest precluster (``main_size``) and a flag for its members (``in_main``)."""
    aggregates = to_aliased_columns(
        n_members="sum(count)",
        main="max(struct(count, crowd)) FILTER (WHERE crowd IS NOT NULL)",
    )
    bucket_stats = (
        members.groupBy("bucket", "crowd")
        .count()
        .groupBy("bucket")
        .agg(*aggregates)
        .where("main IS NOT NULL")
    )
    columns = to_column_map(
        size="nvl(n_members, size)",
        in_main="(crowd = main.crowd) IS TRUE",
        main_size="nvl(main.count, 0)",
    )
    return members.join(
        materialize(bucket_stats, "crowded-buckets"), "bucket", "left"
    ).withColumns(columns)


def _find_partner_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each node with candidates left after pruning, return the tiles that contain those candidates.

    Buckets are split into parts and compared pairwise. The last parts (the largest precluster) pair only with the rest.
    """
    part_columns = to_column_map(
        n_loose=f"ceil((size - main_size) / {BUCKET_NODES})",
        n_main=f"ceil(main_size / {BUCKET_NODES})",
        part="if(in_main, n_loose + pmod(hash(node), n_main), pmod(hash(node), n_loose))",
    )
    other_part = F.expr("explode(sequence(0, n_loose + if(in_main, 0, n_main) - 1))")
    replicated = (
        members.where("size > main_size")
        .withColumns(part_columns)
        .withColumn("other_part", other_part)
    )
    node_columns = (
        "tile",
        F.coalesce("crowd", "node").alias("crowd"),
        F.expr("bands[0] AS band"),
        "unused_bands",
    )
    blocks = _partition_into_blocks(
        replicated,
        F.col("part"),
        F.col("other_part"),
        ["bucket"],
        *node_columns,
        "signature",
    )
    partners = blocks.mapInArrow(
        partial(minhash.prune_buckets, similarity=similarity),
        "node bigint, partner_tile bigint",
    )
    return partners.groupBy("node").agg(
        F.collect_set("partner_tile").alias("partner_tiles")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each node against the nodes in its ``partner_tiles`` using exact Jaccard similarity.

    Return one row per node and block, with its verified link statistics and the minimum reachable node as ``parent``.
    """
    nodes = materialize(
        candidates.select(
            "node", *KEY_COLUMNS, "copies", "signature", "tile", "partner_tiles"
        ),
        "survivors",
    )
    texts = deduplicate_by_key(
        docs.select(*document_key("text"), "text").join(nodes, KEY_COLUMNS), "node"
    )
    members = texts.withColumn("other_tile", F.explode("partner_tiles"))
    blocks = _partition_into_blocks(
        members, F.col("tile"), F.col("other_tile"), [], "copies", "signature", "text"
    )
    schema = "node bigint, n_links bigint, n_texts bigint, best double, parent bigint"
    return materialize(
        blocks.mapInArrow(partial(minhash.verify_tiles, similarity=similarity), schema),
        "links",
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component (``parent``), omitting the roots themselves."""
    return connected_components(links.where("node != parent").select("node", "parent"))


def _partition_into_blocks(
    members: DataFrame,
    part: Column,
    other_part: Column,
    group_keys: list[str],
    *columns: Column | str,
) -> DataFrame:
    """Repartition and sort so the nodes of each pair of parts, including self-pairs, are contiguous in one partition."""
    block = F.xxhash64(
        *group_keys, F.least(part, other_part), F.greatest(part, other_part)
    )
    side = F.when(part == other_part, 0).when(part < other_part, 1).otherwise(2)
    rows = members.select(block.alias("block"), side.alias("side"), "node", *columns)
    return repartition_for_compute(rows, "block").sortWithinPartitions(
        "block", "side", "node"
    )


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cluster representative (``leader``) and size for each text with a duplicate or link, keyed by digest."""
    totals = links.groupBy("node").agg(
        *to_aliased_columns(
            n_links="sum(n_links)", n_texts="sum(n_texts)", best="max(best)"
        )
    )
    columns = to_aliased_columns(
        root="coalesce(parent, node)",
        n_links="copies - 1 + coalesce(n_links, 0)",
        n_texts="n_texts",
        best="if(copies > 1, 1D, best)",
    )
    linked_nodes = (
        nodes.join(
            totals.join(_find_component_roots(links), "node", "left"), "node", "left"
        )
        .where("copies > 1 OR n_links > 0")
        .select("digest", "doc_id", "copies", *columns)
    )
    aggregates = {
        "leader": "min(struct(doc_id IS NULL AS unnamed, doc_id, digest))",
        "class_size": "sum(copies)",
    }
    clusters = with_group_summary(
        materialize(linked_nodes, "linked"), ["root"], ["digest"], **aggregates
    )
    return clusters.drop("doc_id", "copies", "root")
