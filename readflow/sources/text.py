"""Parallel text file readers and writers that preserve line order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_aliased_columns
from readflow.operators.ordering import with_scan_numbers
from readflow.session import repartition_for_compute
from readflow.sources.storage import Output, hadoop_path

POSITIONS_PER_PART = 1 << 20
_POSITIONS_PER_PASSAGE = 256
_SHARD = "-shard-"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as (file_path, file_name, line_no, line_text), numbering lines from 0 in each file.

    Large files are read in splits. A line's number is its index within its split plus the line counts of the
    preceding splits, so it is independent of split boundaries. Carriage returns are preserved.
    """
    text = spark.read.text(
        paths if isinstance(paths, str) else list(paths),
        lineSep="\n",
        recursiveFileLookup=True,
    )
    lines = text.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS piece",
        "value AS line_text",
    )
    file_name = "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B')) AS file_name"
    numbered = with_scan_numbers(lines, ["file_path"], "line_no")
    return numbered.selectExpr("file_path", file_name, "line_no", "line_text")


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's line count, UTF-8 size including line feeds, maximum line size and share of total bytes."""
    sizes = lines.selectExpr(
        "file_name", "line_no", "bigint(octet_length(line_text)) AS size"
    ).distinct()
    file_stats = sizes.groupBy("file_name").agg(
        *to_aliased_columns(
            n_lines="count(*)", n_bytes="sum(size + 1)", longest_line="max(size)"
        )
    )
    return file_stats.withColumn(
        "byte_share", F.col("n_bytes") / file_stats.agg(F.sum("n_bytes")).scalar()
    )


def strip_carriage_return(line: str) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.expr(
        f"if(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"
    )


def with_parts(
    df: DataFrame, positions_per_part: int = POSITIONS_PER_PART
) -> DataFrame:
    """Add the output partition ``part`` from fixed ``position`` ranges, so each group can be written in parallel."""
    return df.withColumn(
        "part", F.expr(_zero_pad_sql(f"position div {positions_per_part}"))
    )


def with_limited_parts(
    df: DataFrame, keys: Sequence[str], limits: DataFrame, as_shards: bool
) -> DataFrame:
    """Like ``with_parts``, but cap each group's file count at its ``n_files`` in ``limits``, if positive.

    With ``as_shards``, large files are still written in parallel, as shards that ``write_lines`` concatenates.
    """
    extents = df.groupBy(*keys).agg(
        *to_aliased_columns(
            lowest="min(position)", extent="max(position) - min(position)"
        )
    )
    widths = extents.join(limits.where("n_files > 0"), list(keys))
    widths = widths.selectExpr(*keys, "lowest", "extent div n_files + 1 AS width")
    range_id = _zero_pad_sql(f"position div {POSITIONS_PER_PART}")
    file_id = _zero_pad_sql("(position - lowest) div width")
    part_sql = f"""CASE WHEN width IS NULL THEN {range_id}
        WHEN {as_shards} AND width > {POSITIONS_PER_PART} THEN concat({file_id}, '{_SHARD}', {range_id}) ELSE {file_id} END"""
    return (
        df.join(widths, list(keys), "left")
        .withColumn("part", F.expr(part_sql))
        .drop("lowest", "width")
    )


def can_concatenate(output: Output) -> bool:
    """Return whether the output file system supports native concatenation, as HDFS does without copying data."""
    file_system, jvm_path = _raw_file_system(output.spark, output.folder)
    return file_system.hasPathCapability(jvm_path, "fs.capability.paths.concat")


def file_starts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and first ``part`` of each output file, which is where its header belongs."""
    file_id = F.substring_index("part", _SHARD, 1).alias("file")
    return df.groupBy(*keys, file_id).agg(F.min("part").alias("part")).drop("file")


def concat_sorted_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Concatenate ``line_text`` in order into one row per chunk of consecutive positions.

    Lines are sorted in parallel, so the single task writing a large file only has to sort and append the chunks.
    """
    lines = F.sort_array(
        F.collect_list(F.struct(*dict.fromkeys(["position", *order, "line_text"])))
    )
    grouped = df.groupBy(
        *keys,
        "part",
        F.floor(F.col("position") / _POSITIONS_PER_PASSAGE).alias("passage"),
    )
    chunks = grouped.agg(F.array_join(lines["line_text"], "\n").alias("line_text"))
    return chunks.withColumnRenamed("passage", "position")


def write_lines(
    df: DataFrame, output: Output, name: str, keys: Sequence[str], order: Sequence[str]
) -> str:
    """Publish ``line_text`` as one file per group and ``part``, with paths in line order, and return the directory."""
    with output.publish(name) as folder:
        sorted_df = repartition_for_compute(df, *keys, "part").sortWithinPartitions(
            *keys, "part", *order
        )
        sorted_df.select(*keys, "part", "line_text").write.partitionBy(
            *keys, "part"
        ).text(folder)
        _concat_shards(output.spark, folder, len(keys))
    return folder


def _zero_pad_sql(number: str) -> str:
    return f"format_string('%010d', {number})"


def _raw_file_system(spark: SparkSession, path: str):
    """Like ``hadoop_path``, but bypass the local file system's checksum layer, which does not support concat."""
    file_system, jvm_path = hadoop_path(spark, path)
    is_local = file_system.getUri().getScheme() == "file"
    return (file_system.getRawFileSystem() if is_local else file_system), jvm_path


def _concat_shards(spark: SparkSession, fresh_folder: str, depth: int) -> None:
    """Concatenate the newly written shards in ``fresh_folder``, deleting them once their merged file is complete."""
    file_system, pattern = _raw_file_system(
        spark, f"{fresh_folder}{'/*' * depth}/part=*{_SHARD}*/part-*"
    )
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    shard_paths = sorted(
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    )
    for folder, group in groupby(
        shard_paths, key=lambda shard: shard.rpartition(_SHARD)[0]
    ):
        shards = list(group)
        merged_path = path_class(f"{folder}/part-whole.txt")
        file_system.create(merged_path, False).close()
        # HDFS concat requires all files to be in the same directory.
        sources = spark.sparkContext._gateway.new_array(path_class, len(shards))
        for index, shard in enumerate(shards):
            sources[index] = path_class(f"{folder}/_shard-{index}")
            if not file_system.rename(path_class(shard), sources[index]):
                raise OSError(f"could not move {shard} to {folder}")
        file_system.concat(merged_path, sources)
        for shard, source in zip(shards, sources):
            file_system.delete(source, False)
            file_system.delete(path_class(shard).getParent(), True)
