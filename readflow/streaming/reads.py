"""Streaming jobs that align reads and pair mates as FASTQ records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readflow import aligners
from readflow.operators.mates import filter_by_layout
from readflow.options import MemOptions
from readflow.plans.align import take_in
from readflow.session import run_concurrently
from readflow.sources import fastq, sam
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import BatchTable, Output, materialize
from readflow.streaming.batches import deduplicate_stream, planned_like, start


def align_arriving_reads(
    records: DataFrame,
    runs: DataFrame,
    index: ReferenceIndex,
    output: Output,
    options: MemOptions = MemOptions(),
    max_delay: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Align single-end reads, appending SAM records to ``alignments`` and invalid records to ``quarantine``."""

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        with planned_like(index.spark, batch):
            reads, rejected = take_in(batch, runs, ["single"])
            aligned = aligners.align(reads, index, runs, options, paired=False).records
            columns = [*fastq.RECORD_KEY, "line_no", *sam.FIELDS, "nm", "score", "tags"]
            run_concurrently(
                output.spark,
                lambda: BatchTable(output.child("alignments")).write(
                    aligned.select(*columns), batch_no
                ),
                lambda: BatchTable(output.child("quarantine")).write(
                    rejected, batch_no
                ),
            )

    new_records = deduplicate_stream(
        filter_by_layout(records, runs, "single"),
        fastq.RECORD_KEY,
        "sent_at",
        max_delay,
    )
    return start(new_records, write_batch, output, "append", interval)


def pair_arriving_mates(
    records: DataFrame,
    runs: DataFrame,
    output: Output,
    max_delay: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Join mates and append them to the ``pairs`` table, or to ``quarantine`` if their names differ.

    Unmatched reads stay in the stream-stream join state for up to ``max_delay``, or indefinitely if it is unset.
    """
    reads = fastq.validate_records(filter_by_layout(records, runs, "paired")).where(
        "reason IS NULL"
    )

    def select_mate_stream(mate: int) -> DataFrame:
        deduped = deduplicate_stream(
            reads.where(f"file_no = {mate}"),
            ["run_id", "record_no"],
            "sent_at",
            max_delay,
        )
        columns = {
            "read_name": "name",
            **{
                name: name for name in ("run_id", "record_no", "seq", "qual", "sent_at")
            },
        }
        return deduped.select(
            *(F.col(column).alias(f"{name}{mate}") for column, name in columns.items())
        )

    join_condition = "run_id1 = run_id2 AND record_no1 = record_no2"
    if max_delay is not None:
        delay = f"INTERVAL {max_delay}"
        join_condition += (
            f" AND sent_at2 >= sent_at1 - {delay} AND sent_at2 <= sent_at1 + {delay}"
        )
    joined = select_mate_stream(1).join(select_mate_stream(2), F.expr(join_condition))
    pairs = joined.selectExpr(
        *[
            "run_id1 AS run_id",
            "record_no1 AS record_no",
            "name1",
            "name2",
            "name1 = name2 AS names_match",
        ],
        "timestamp_micros(greatest(unix_micros(sent_at1), unix_micros(sent_at2))) AS paired_at",
        "unix_micros(sent_at2) - unix_micros(sent_at1) AS lag_micros",
        *["seq1", "qual1", "seq2", "qual2"],
    )

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        batch = materialize(batch, "met-mates")
        run_concurrently(
            output.spark,
            lambda: BatchTable(output.child("pairs")).write(
                batch.where("names_match"), batch_no
            ),
            lambda: BatchTable(output.child("quarantine")).write(
                batch.where("NOT names_match"), batch_no
            ),
        )

    return start(pairs, write_batch, output, "append", interval)
