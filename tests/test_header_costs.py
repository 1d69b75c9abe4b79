"""Test that every SAM header lists all contigs without shuffling one row per file and contig.

The genome and all SAM lines are synthetic.
"""

from pathlib import Path

from readflow.sources import sam
from tests.support import disk_meter
from tests.test_repeat_copies import build_index


def test_writes_full_header_to_every_file_with_bounded_shuffle(spark, tmp_path, output):
    contigs = {f"c{i}": "A" * (i % 7 + 1) for i in range(10_500)}
    header = sam.Header(
        "unsorted", build_index(spark, contigs, tmp_path / "index"), ["@CO\tlast"]
    )
    lines_df = spark.range(40).selectExpr(
        "id AS run_id", "0L AS position", "'record' AS line_text"
    )
    with disk_meter(spark) as metrics:
        sam_dir = sam.write_sam(lines_df, header, output)
    sq_lines = "".join(
        f"@SQ\tSN:{name}\tLN:{len(seq)}\n" for name, seq in contigs.items()
    )
    expected = f"@HD\tVN:1.6\tSO:unsorted\n{sq_lines}@CO\tlast\nrecord\n"
    assert [path.read_text() == expected for path in Path(sam_dir).rglob("part-*")] == [
        True
    ] * 40
    assert metrics["shuffled_rows"] < 2 * len(contigs)
