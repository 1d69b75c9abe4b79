"""Test that streaming results match batch results for any arrival order, including after a crash and restart."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from readflow.queries import align
from readflow.sources.fastq import RECORD_KEY
from readflow.sources.storage import BatchTable, list_children, session_folder
from readflow.sources.tables import read_table, stream_table
from readflow.streaming import alignments, reads
from tests.bruteforce import alignments as slow_sam
from tests.bruteforce import reads as slow_reads
from tests.support import Result, assert_same_rows
from tests.world import START, write_table


@pytest.fixture
def replay(spark, tables, tmp_path, monkeypatch):
    """Replay a table as out-of-order micro-batches with duplicates. The first batch crashes after writing."""

    def crash_after_writing(table, df, batch_no=None, write=BatchTable.write):
        write(table, df, batch_no)
        raise OSError("a made-up crash")

    def replay_table(table_name, start_query, n_batches=3):
        rows = [vars(row) for row in getattr(tables, table_name)]
        rows += rows[::5]
        random.Random(3).shuffle(rows)
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        write_table(input_dir / "0.parquet", table_name, rows[::n_batches])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(BatchTable, "write", crash_after_writing)
            start_query(
                stream_table(spark, str(input_dir), table_name, 1)
            ).awaitTermination()
        for batch_no in range(1, n_batches):
            write_table(
                input_dir / f"{batch_no}.parquet", table_name, rows[batch_no::n_batches]
            )
        start_query(
            stream_table(spark, str(input_dir), table_name, 1)
        ).awaitTermination()

    return replay_table


@pytest.mark.parametrize("max_delay", [None, "30 days"])
def test_mapping_totals(replay, tables, output, max_delay):
    replay(
        "sam_lines", lambda df: alignments.track_mapping_totals(df, output, max_delay)
    )
    assert_same_rows(
        Result.of(alignments.hourly_totals_table(output).read()),
        slow_sam.stream_mapping_totals(tables),
    )


def test_duplicate_rates(spark, replay, tables, data, output):
    scratch_before = list_children(spark, session_folder(spark), ".*")
    replay(
        "sam_lines",
        lambda df: alignments.track_duplicate_rates(df, data["seq_runs"], output),
        n_batches=6,
    )
    assert list_children(spark, session_folder(spark), ".*") == scratch_before
    counts_df = alignments.library_counts_table(output).read().where("n_templates > 0")
    assert_same_rows(Result.of(counts_df), slow_sam.stream_duplicate_rates(tables))


def test_pairing(replay, tables, data, output):
    replay(
        "fastq_records",
        lambda df: reads.pair_arriving_mates(df, data["seq_runs"], output),
    )
    pairs, quarantined = (
        Result.of(BatchTable(output.child(name)).read())
        for name in ("pairs", "quarantine")
    )
    assert_same_rows(
        [row[:7] for row in (*pairs, *quarantined)],
        slow_reads.stream_pair_mates(tables),
    )
    assert_same_rows(
        [row[7:] for row in pairs],
        [(r1.seq, r1.qual, r2.seq, r2.qual) for r1, r2 in tables.pairs],
    )


def test_watermark_bounds_unpaired_mate_state(spark, data, tmp_path, output):
    def make_record(file_no, record_no, days):
        return 1, file_no, record_no, "@r", "A", "+", "I", START + timedelta(days=days)

    rows = [
        make_record(1, 0, 0),
        make_record(2, 0, 1),
        make_record(1, 1, 0),
        make_record(1, 2, 20),
        make_record(2, 2, 20),
    ]
    (tmp_path / "arrivals").mkdir()
    write_table(tmp_path / "arrivals" / "0.parquet", "fastq_records", rows)
    records_df = stream_table(spark, str(tmp_path / "arrivals"), "fastq_records")
    query = reads.pair_arriving_mates(
        records_df, data["seq_runs"], output, max_delay="2 days"
    )
    query.awaitTermination()
    assert sorted(
        row.record_no for row in BatchTable(output.child("pairs")).read().collect()
    ) == [0, 2]
    assert max(state.numRowsTotal for state in query.lastProgress.stateOperators) == 2


def test_alignment(replay, run, data, output):
    replay(
        "fastq_records",
        lambda df: reads.align_arriving_reads(
            df, data["seq_runs"], data.index(), output
        ),
        2,
    )
    primary_df = BatchTable(output.child("alignments")).read().where("line_no = 0")
    assert_same_rows(
        Result.of(primary_df.select(*RECORD_KEY, "read_name", *align.LINE)),
        run(align.align_single_end),
    )


def test_micro_batch_join_uses_shuffle_partitions_of_index_session(
    spark, tables, data, output, tmp_path, monkeypatch
):
    def capture_conf_and_fail(batch_df, *_):
        captured_conf.extend(
            map(
                batch_df.sparkSession.conf.get,
                ["spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"],
            )
        )
        raise OSError("a made-up stop")

    captured_conf = []
    stream_session = spark.newSession()
    input_dir = tmp_path / "arrivals"
    monkeypatch.setattr(reads, "take_in", capture_conf_and_fail)
    stream_session.conf.set("spark.sql.shuffle.partitions", "1")
    input_dir.mkdir()
    write_table(
        input_dir / "0.parquet",
        "fastq_records",
        [vars(row) for row in tables.fastq_records][:10],
    )
    records_df = stream_table(stream_session, str(input_dir), "fastq_records")
    runs_df = read_table(stream_session, tables.folder, "seq_runs")
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        reads.align_arriving_reads(
            records_df, runs_df, data.index(), output
        ).awaitTermination()
    assert captured_conf == [spark.conf.get("spark.sql.shuffle.partitions"), "true"]
