"""Jobs that load, validate, clean, pair and merge reads before alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map
from readflow.operators import mates, merging
from readflow.operators.ordering import with_row_numbers
from readflow.operators.reads import clean_reads
from readflow.options import MergeOptions
from readflow.session import run_concurrently
from readflow.sources import fasta, fastq, text
from readflow.sources.storage import BatchTable, Output, materialize

_MERGE_SELECTIONS = {"merged": "mate = 0", "unmerged": "mate != 0", "both": "true"}


def ingest_fastq(lines: DataFrame, output: Output) -> DataFrame:
    """Load FASTQ lines (see ``text.read_lines``) into the ``reads`` table and return the full table.

    Invalid records are written to ``quarantine``. Reloading a file overwrites its previously loaded reads.
    """
    records = materialize(
        fastq.validate_records(fastq.assemble_records(lines, ["file_name"])), "records"
    )
    reads, quarantine = (
        BatchTable(output.child(name), ["file_name"])
        for name in ("reads", "quarantine")
    )
    keys = ["file_name", "record_no"]
    run_concurrently(
        output.spark,
        lambda: reads.write(
            records.where("reason IS NULL").select(
                *keys, "read_name", "comment", "seq", "qual"
            )
        ),
        lambda: quarantine.write(
            records.where("reason IS NOT NULL").select(
                *keys, "reason", *fastq.RECORD_LINES
            )
        ),
    )
    return reads.read()


def convert_fasta(lines: DataFrame, output: Output) -> DataFrame:
    """Write FASTA records and their numeric quality scores to ``fastq``, with one directory per file.

    Records without usable quality scores are written to ``quarantine``. Returns all records.
    """
    records = materialize(fasta.join_qualities(lines), "records")
    line_text = fastq.record_text("concat_ws(' ', read_name, comment)")
    valid_records = records.where("status = 'ok'").withColumns(
        to_column_map(position="record_no", line_text=line_text)
    )
    run_concurrently(
        output.spark,
        lambda: text.write_lines(
            text.with_parts(valid_records), output, "fastq", ["file_name"], ["position"]
        ),
        lambda: output.write_table("quarantine", records.where("status != 'ok'")),
    )
    return records


def split_invalid_records(source: fastq.FastqInput, output: Output) -> DataFrame:
    """Write valid records to ``good`` and invalid ones to ``rejected``; return the invalid ones with their reason."""
    records = fastq.validate_records(fastq.as_records(output.spark, source))
    records = records.select(*fastq.RECORD_KEY, *fastq.RECORD_LINES, "reason")
    rejected, _ = run_concurrently(
        output.spark,
        lambda: output.write_table(
            "rejected", records.where("reason IS NOT NULL").distinct()
        ),
        lambda: output.write_table(
            "good", records.where("reason IS NULL").drop("reason").distinct()
        ),
    )
    return rejected


def prepare(
    source: fastq.FastqInput,
    runs: DataFrame,
    output: Output,
    barcode_len: int | None = None,
) -> DataFrame:
    """Clean and filter reads using their run's settings, then write them to ``prepared`` and return them."""
    cleaned = clean_reads(
        fastq.valid_reads(fastq.as_records(output.spark, source)), runs, barcode_len
    )
    prepared = cleaned.where("dropped IS NULL").select(
        *fastq.RECORD_KEY, "read_name", "barcode", "full_len", "seq", "qual"
    )
    return output.write_table("prepared", prepared)


def pair_files(source: fastq.FastqInput, runs: DataFrame, output: Output) -> DataFrame:
    """Write each run's numbered ``pairs`` to at most n_splits files, and return them.

    Each file holds a contiguous, ordered range of records. The format is JSON Lines, so even a single output file
    can be sorted and written as shards by parallel tasks. Unpaired records are written to ``quarantine``.
    """
    matched = materialize(
        mates.join_mate_files(fastq.as_records(output.spark, source), runs), "matched"
    )
    pairs = with_row_numbers(
        mates.get_valid_pairs(matched), ["run_id"], "record_no", "pair_no"
    )

    def write_pairs() -> None:
        file_limits = runs.selectExpr("run_id", "n_splits AS n_files")
        use_shards = text.can_concatenate(output)
        lines = pairs.selectExpr(
            "run_id",
            "pair_no AS position",
            "to_json(struct(* EXCEPT (run_id))) AS line_text",
        )
        parts = text.with_limited_parts(lines, ["run_id"], file_limits, use_shards)
        if not use_shards:
            parts = text.concat_sorted_chunks(parts, ["run_id"], ())
        text.write_lines(parts, output, "pairs", ["run_id"], ["position"])

    run_concurrently(
        output.spark,
        write_pairs,
        lambda: output.write_table("quarantine", mates.get_unpaired_records(matched)),
    )
    return pairs


def check_pairing(
    source: fastq.FastqInput, runs: DataFrame, output: Output
) -> DataFrame:
    """Return a pairing summary for each paired run's two files, and write ``mismatches`` with both read names."""
    matched = mates.join_mate_files(fastq.as_records(output.spark, source), runs)
    mismatch_columns = ["run_id", "record_no", "read_name1", "read_name2"]
    matched = materialize(
        matched.select(*mismatch_columns, "file_no1", "file_no2", "outcome"), "matched"
    )
    output.write_table(
        "mismatches",
        matched.where("outcome = 'name_mismatch'").select(*mismatch_columns),
    )
    return mates.summarize_matching(matched, runs)


def interleave_files(
    source: fastq.FastqInput, runs: DataFrame, output: Output
) -> DataFrame:
    """Write each paired run as interleaved ``fastq``, keeping mates in the same file, and return the records."""
    pairs = materialize(
        mates.get_valid_pairs(
            mates.join_mate_files(fastq.as_records(output.spark, source), runs)
        ),
        "pairs",
    )
    records = mates.interleave(pairs)
    lines = records.withColumns(
        to_column_map(position="out_no div 2", line_text="record_text")
    )
    text.write_lines(text.with_parts(lines), output, "fastq", ["run_id"], ["out_no"])
    return records


def merge_overlapping(
    source: fastq.FastqInput,
    runs: DataFrame,
    output: Output,
    options: MergeOptions = MergeOptions(),
    keep: str = "both",
) -> DataFrame:
    """Merge overlapping mates, write the reads selected by ``keep`` to ``fastq``, and return them.

    ``keep`` is "merged", "unmerged" or "both". Also writes ``outcomes`` (counts per outcome code) and ``quarantine``
    (unpaired records).
    """
    if keep not in _MERGE_SELECTIONS:
        raise ValueError(
            f"keep must be one of {', '.join(_MERGE_SELECTIONS)}, not {keep!r}"
        )
    matched = materialize(
        mates.join_mate_files(fastq.as_records(output.spark, source), runs), "matched"
    )
    reads = materialize(
        merging.merge_pairs(mates.get_valid_pairs(matched), runs, options), "merged"
    )
    selected_reads = reads.where(_MERGE_SELECTIONS[keep])
    line_text = fastq.record_text("read_name, if(mate = 0, ' merged', '/' || mate)")
    lines = text.with_parts(
        selected_reads.withColumns(
            to_column_map(position="record_no", line_text=line_text)
        )
    )
    run_concurrently(
        output.spark,
        lambda: text.write_lines(
            lines, output, "fastq", ["run_id"], ["position", "mate"]
        ),
        lambda: output.write_table("outcomes", merging.count_outcomes(reads)),
        lambda: output.write_table("quarantine", mates.get_unpaired_records(matched)),
    )
    return selected_reads
