"""Reference tables: a contig catalogue, and the sequence split into fixed-size tiles for joins by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.functions.bases import normalize, upper_bases
from readflow.operators.ordering import block_id, with_prefix_sums
from readflow.operators.skew import repartition_for_skew_join
from readflow.session import repartition_for_compute

TILE_SIZE = 2048
_WORD_EXPANSION = 32  # Exploding stored bases to one k-mer row per position grows the data by at least this factor


def with_alt_marks(df: DataFrame, alt_placements: DataFrame | None) -> DataFrame:
    """Add ``is_alt``, which is true if the row's contig is listed as an ALT contig."""
    if alt_placements is None:
        return df.withColumn("is_alt", F.lit(False))
    alt_contigs = alt_placements.selectExpr(
        "alt_name AS contig", "true AS is_alt"
    ).distinct()
    return df.join(repartition_for_skew_join(alt_contigs), "contig", "left").fillna(
        {"is_alt": False}
    )


def catalogue_contigs(
    records: DataFrame, alt_placements: DataFrame | None
) -> DataFrame:
    """Number the non-ignored FASTA records in reference order and compute their global offsets."""
    valid_records = records.where("ignored IS NULL").withColumnsRenamed(
        {"name": "contig", "n_letters": "n_bases"}
    )
    block_key = F.struct("file_id", block_id("record_no").alias("block"))
    sort_columns = ["file_id", "record_no"]
    contigs = with_prefix_sums(
        valid_records,
        [],
        block_key,
        sort_columns,
        contig_no="1",
        global_offset="n_bases",
    )
    return with_alt_marks(contigs, alt_placements).select(
        "contig_no", "contig", "comment", "n_bases", "global_offset", "is_alt"
    )


def build_tiles(labelled_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Split contig sequences into (contig, tile, seq, letters) rows, regardless of FASTA line width.

    ``seq`` is normalized. ``letters`` preserves the original ambiguity codes and is null for tiles without any.
    """
    contigs = records.where("ignored IS NULL").selectExpr(
        "file_id", "record_no", "name AS contig", "letters_before AS origin"
    )
    chunks = F.posexplode(
        F.regexp_extract_all("letters", F.lit(f"(?s).{{1,{TILE_SIZE}}}"), 0)
    )
    segments = (
        labelled_lines.select(
            "file_id", "record_no", "letters_before", chunks.alias("chunk_no", "chunk")
        )
        .join(contigs, ["file_id", "record_no"])
        .withColumns(
            to_column_map(
                start=f"letters_before - origin + chunk_no * {TILE_SIZE}L",
                end="start + length(chunk)",
            )
        )
        .withColumn("tile", F.explode(_tiles_between("start", "end")))
        .withColumns(
            to_column_map(
                piece=_substring_sql(
                    "chunk", "start", f"tile * {TILE_SIZE}", f"(tile + 1) * {TILE_SIZE}"
                )
            )
        )
    )
    tiles = repartition_for_compute(
        segments.select("contig", "tile", "start", "piece"), "contig", "tile"
    ).groupBy("contig", "tile")
    tiles = tiles.agg(
        *to_aliased_columns(
            text="array_join(sort_array(collect_list(struct(start, piece))).piece, '')"
        )
    )
    letters = F.when(F.col("text").rlike("[^ACGTacgt]"), upper_bases("text"))
    return tiles.select(
        "contig", "tile", *to_aliased_columns(seq=normalize("text"), letters=letters)
    )


def find_holes(tiles: DataFrame) -> DataFrame:
    """Return maximal runs of a single ambiguity code as (contig, ref_start, n_bases, letter)."""
    base_runs = F.regexp_extract_all("letters", F.lit(r"[ACGT]++|([^ACGT])\1*+"), 0)
    preceding_window = (
        Window.partitionBy("contig", "tile")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ambiguous_runs = (
        tiles.where("letters IS NOT NULL")
        .select("contig", "tile", F.posexplode(base_runs).alias("place", "stretch"))
        .selectExpr(
            "contig",
            "tile",
            "place",
            "left(stretch, 1) AS letter",
            "bigint(length(stretch)) AS n_bases",
        )
        .withColumn(
            "ref_start",
            F.col("tile") * TILE_SIZE
            + F.coalesce(F.sum("n_bases").over(preceding_window), F.lit(0)),
        )
        .where("letter NOT IN ('A', 'C', 'G', 'T')")
    )
    # Only runs at a tile boundary can span tiles, so the contig-wide window partition has at most two rows per tile.
    at_tile_boundary = (
        f"ref_start % {TILE_SIZE} = 0 OR (ref_start + n_bases) % {TILE_SIZE} = 0"
    )
    merge_window = Window.partitionBy("contig", "letter", "scope").orderBy("ref_start")
    return (
        ambiguous_runs.withColumn("scope", F.expr(f"if({at_tile_boundary}, -1, tile)"))
        .withColumn(
            "hole",
            F.col("ref_start") + F.col("n_bases") - F.sum("n_bases").over(merge_window),
        )
        .groupBy("contig", "letter", "scope", "hole")
        .agg(*to_aliased_columns(ref_start="min(ref_start)", n_bases="sum(n_bases)"))
        .select("contig", "ref_start", "n_bases", "letter")
    )


def build_overlapping_tiles(tiles: DataFrame, margin: int) -> DataFrame:
    """Extend each tile with up to ``margin`` bases from each neighbour, to cover k-mers that span tile boundaries.

    ``seq`` starts at contig position ``origin``; ``own_start`` and ``own_end`` delimit the original tile within it.
    """
    if margin > TILE_SIZE:
        raise ValueError(
            f"a margin of {margin} bases reaches past the neighbouring tile"
        )
    segments_sql = f"""inline(array(
        named_struct('owner', tile - 1, 'head', '', 'own', '', 'tail', left(seq, {margin})),
        named_struct('owner', tile, 'head', '', 'own', seq, 'tail', ''),
        named_struct('owner', tile + 1, 'head', right(seq, {margin}), 'own', '', 'tail', '')))"""
    return (
        repartition_for_compute(
            tiles.selectExpr("contig", segments_sql),
            "contig",
            "owner",
            expansion=_WORD_EXPANSION,
        )
        .groupBy("contig", "owner")
        .agg(*to_aliased_columns(head="max(head)", own="max(own)", tail="max(tail)"))
        .where("own != ''")
        .selectExpr(
            "contig",
            f"owner * {TILE_SIZE} - length(head) AS origin",
            "length(head) AS own_start",
            "length(head) + length(own) AS own_end",
            "concat(head, own, tail) AS seq",
        )
    )


def fetch_windows(
    df: DataFrame,
    tiles: DataFrame,
    partition_columns: Sequence[str],
    widest: int | None = None,
) -> DataFrame:
    """Add ``window``, the bases of ``contig`` from ``window_start`` (at least 0) to ``window_end`` or the contig end.

    Input rows must be distinct. The result is partitioned by ``partition_columns``, ready for a kernel. The join key
    is (contig, tile), so a hot contig is distributed across its tiles and adaptive execution splits a hot tile.
    Array columns can be as long as the window, so they are kept only on a row's first tile and represented by a
    hash on the others.

    ``widest`` is an upper bound on window length. If it is at most ``TILE_SIZE``, each window is sliced from a
    single overlapping tile instead of being concatenated from several.
    """
    if widest is not None and widest <= TILE_SIZE:
        return repartition_for_compute(
            _slice_windows(df, build_overlapping_tiles(tiles, widest)),
            *partition_columns,
        )
    array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    group_keys = [name for name in df.columns if name not in array_columns] + [
        "arrays_hash"
    ] * bool(array_columns)
    segment_sql = _substring_sql(
        "tile_bytes", f"tile * {TILE_SIZE}", "window_start", "window_end"
    )
    segments = (
        df.withColumn("arrays_hash", F.xxhash64(F.lit(0), *array_columns))
        .withColumn("tile", F.explode(_tiles_between("window_start", "window_end")))
        .withColumns(
            to_column_map(
                **{
                    name: f"if(tile = window_start div {TILE_SIZE}, {name}, NULL)"
                    for name in array_columns
                }
            )
        )
        .join(
            tiles.selectExpr("contig", "tile", "binary(seq) AS tile_bytes"),
            ["contig", "tile"],
            "left",
        )
        .select(
            *group_keys,
            *array_columns,
            F.expr(f"struct(tile, string({segment_sql}) AS piece) AS piece"),
        )
    )
    window_seq = F.expr(
        "array_join(sort_array(collect_list(piece)).piece, '') AS window"
    )
    array_aggs = (F.first(name, ignorenulls=True).alias(name) for name in array_columns)
    return (
        repartition_for_compute(segments, *partition_columns)
        .groupBy(*group_keys)
        .agg(window_seq, *array_aggs)
        .drop("arrays_hash")
    )


def _slice_windows(df: DataFrame, overlapping_tiles: DataFrame) -> DataFrame:
    """Slice each window from the overlapping tile it starts in, using binary slicing to avoid a string scan."""
    tile = f"(origin + own_start) div {TILE_SIZE} AS tile"
    tiles = overlapping_tiles.selectExpr(
        "contig", tile, "origin AS tile_origin", "binary(seq) AS tile_bytes"
    )
    window_seq = "string(substring(tile_bytes, int(window_start - tile_origin) + 1, int(window_end - window_start)))"
    joined = df.withColumn("tile", F.expr(f"window_start div {TILE_SIZE}")).join(
        tiles, ["contig", "tile"], "left"
    )
    return joined.select(
        *df.columns, *to_aliased_columns(window=f"coalesce({window_seq}, '')")
    )


def locate_intervals(
    intervals: DataFrame, contigs: DataFrame, total_bases: int
) -> DataFrame:
    """Map intervals (``global_start``, ``global_end``) of the concatenated two-strand reference to contig coordinates.

    Adds ``status`` (ok, bridges_strands or bridges_contigs) and, if ok, contig, strand, ref_start and ref_end.
    """
    contig_spans = contigs.where("n_bases > 0").selectExpr(
        "contig AS name", "global_offset", "global_offset + n_bases AS global_limit"
    )
    contig_spans = contig_spans.withColumn(
        "contig_tile", F.explode(_tiles_between("global_offset", "global_limit"))
    )
    forward_intervals = intervals.withColumns(
        to_column_map(
            is_reverse=f"global_start >= {total_bases}L",
            start=f"if(is_reverse, {2 * total_bases}L - global_end, global_start)",
            end="start + global_end - global_start",
        )
    )
    contains_start = f"start div {TILE_SIZE} = contig_tile AND start >= global_offset AND start < global_limit"
    mapped_intervals = forward_intervals.join(
        contig_spans, F.expr(contains_start), "left"
    ).withColumns(
        to_column_map(
            status=f"""CASE WHEN NOT is_reverse AND global_end > {total_bases}L THEN 'bridges_strands'
                WHEN end <= global_limit THEN 'ok' ELSE 'bridges_contigs' END""",
            contig="if(status = 'ok', name, NULL)",
            strand="if(status = 'ok', if(is_reverse, '-', '+'), NULL)",
            ref_start="if(status = 'ok', start - global_offset, NULL)",
            ref_end="if(status = 'ok', end - global_offset, NULL)",
        )
    )
    return mapped_intervals.select(
        *intervals.columns, "status", "contig", "strand", "ref_start", "ref_end"
    )


def _tiles_between(start: str, end: str) -> Column:
    return F.expr(
        f"sequence({start} div {TILE_SIZE}, greatest({start}, {end} - 1) div {TILE_SIZE})"
    )


def _substring_sql(text: str, text_start: str, start: str, end: str) -> str:
    """Return SQL for the substring from ``start`` to ``end``, where ``text`` begins at position ``text_start``."""
    offset = f"greatest({start} - {text_start}, 0)"
    return f"substring({text}, int({offset}) + 1, int(least({end} - {text_start}, {TILE_SIZE}) - {offset}))"
