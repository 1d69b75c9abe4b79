"""Streaming jobs that update mapping totals and duplicate rates as alignment tasks write SAM lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readflow.functions import flags
from readflow.functions.arithmetic import to_aliased_columns
from readflow.operators.duplicates import (
    TEMPLATE_NAME,
    gather_ends,
    with_duplicate_rate,
    with_libraries,
)
from readflow.sources import sam
from readflow.sources.storage import BatchTable, Output, materialize
from readflow.streaming.batches import deduplicate_stream, start

_MOLECULE_KEY = ["library", "signature"]
_LIBRARY_BUCKETS = 128


def hourly_totals_table(output: Output) -> BatchTable:
    """Return the table maintained by ``track_mapping_totals``."""
    return BatchTable(output.child("hourly_totals"), ["run_id", "hour_start"])


def library_counts_table(output: Output) -> BatchTable:
    """Return the table maintained by ``track_duplicate_rates``."""
    return BatchTable(output.child("library_counts"), ["library"])


def track_mapping_totals(
    lines: DataFrame,
    output: Output,
    max_delay: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Count lines per run and UTC hour of ``written_at``, and upsert the windows updated by each micro-batch."""
    is_primary = "kind = 'alignment' AND is_primary"
    totals = (
        deduplicate_stream(sam.parse_lines(lines), ["line_id"], "written_at", max_delay)
        .groupBy("run_id", F.window("written_at", "1 hour"))
        .agg(
            *to_aliased_columns(
                n_headers="count_if(kind = 'header')",
                n_broken="count_if(kind = 'broken')",
                n_alignments="count_if(kind = 'alignment')",
                n_primary=f"count_if({is_primary})",
                n_mapped=f"count_if({is_primary} AND mapped)",
                n_proper=f"count_if({is_primary} AND mapped AND {flags.has_any(flags.PROPER)})",
                n_bases=f"sum(if({is_primary} AND seq != '*', length(seq), 0))",
            )
        )
    )
    totals = totals.select(
        "run_id", F.col("window.start").alias("hour_start"), *totals.columns[2:]
    )

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        hourly_totals_table(output).compact(batch_no)
        hourly_totals_table(output).write(batch, batch_no)

    return start(totals, write_batch, output, "update", interval)


def track_duplicate_rates(
    lines: DataFrame, runs: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Maintain template and distinct molecule counts per library, upserting the libraries that change.

    A template's signature changes when its other mate or an earlier primary alignment arrives. Each batch therefore
    writes changelog entries that retract updated templates from their old molecule and add them to their new one,
    then adjusts the counts for molecules removed or created. Only the changelog rows of the affected templates and
    molecules are aggregated.

    The changelog is periodically compacted and sorted by library bucket, so a batch opens few files and reads only
    the buckets of the affected libraries.
    """
    changelog = BatchTable(output.child("ledger"))
    libraries = library_counts_table(output)

    def compute_net_changes(entries: DataFrame) -> DataFrame:
        sums = entries.groupBy("bucket", *TEMPLATE_NAME, *_MOLECULE_KEY).agg(
            F.sum("change").alias("change")
        )
        return sums.where("change != 0").sortWithinPartitions("bucket")

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        changelog.compact(batch_no, compute_net_changes)
        libraries.compact(batch_no)
        bucket = f"pmod(xxhash64(library), {_LIBRARY_BUCKETS}) AS bucket"
        updates = with_libraries(batch, runs).selectExpr(
            bucket, *TEMPLATE_NAME, *_MOLECULE_KEY, "1L AS change"
        )
        updates = materialize(updates, "changed-templates")
        bucket_filters = [
            F.col("bucket") == row.bucket
            for row in updates.select("bucket").distinct().collect()
        ]
        history = (changelog.read(before=batch_no) or updates.limit(0)).where(
            reduce(or_, bucket_filters, F.lit(False))
        )
        retractions = history.join(updates, TEMPLATE_NAME, "left_semi").withColumn(
            "change", -F.col("change")
        )
        entries = changelog.write(
            compute_net_changes(
                updates.where("signature != ''").unionByName(retractions)
            ),
            batch_no,
        )

        prior_entries = history.join(entries, _MOLECULE_KEY, "left_semi").withColumn(
            "before", F.col("change")
        )
        molecules = (
            entries.withColumn("before", F.expr("0L"))
            .unionByName(prior_entries)
            .groupBy(*_MOLECULE_KEY)
        )
        molecule_delta = "bigint(sum(change) > 0) - bigint(sum(before) > 0)"
        deltas = molecules.agg(
            *to_aliased_columns(
                n_templates="sum(change) - sum(before)", n_molecules=molecule_delta
            )
        ).drop("signature")
        counts = (libraries.read(before=batch_no) or deltas.limit(0)).join(
            entries, "library", "left_semi"
        )
        counts = deltas.unionByName(counts.select(*deltas.columns)).groupBy("library")
        counts = counts.agg(
            *to_aliased_columns(
                n_templates="sum(n_templates)", n_molecules="sum(n_molecules)"
            )
        )
        libraries.write(with_duplicate_rate(counts), batch_no)

    templates = gather_ends(
        sam.parse_lines(lines).where("kind = 'alignment' AND is_primary")
    )
    return start(templates, write_batch, output, "update", interval)
