"""Test helpers for comparing results and reading output files."""

import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from readflow.sources.storage import Output, shared_folder
from tests.bruteforce.alignments import parse_sam_line
from tests.bruteforce.basics import Row


@dataclass
class Result:
    rows: list[Row]
    output: Output | None = None

    @classmethod
    def of(cls, df, output=None):
        return cls([Row(**row) for row in df.toArrow().to_pylist()], output)

    def __iter__(self):
        return (tuple(vars(row).values()) for row in self.rows)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to seven significant digits."""

    def count_rows(rows):
        return Counter(
            tuple(
                float(f"{round(v, 9):.7g}") if isinstance(v, float) else v for v in row
            )
            for row in rows
        )

    actual, expected = count_rows(actual), count_rows(expected)
    unexpected, missing = (
        sorted(rows, key=str) for rows in (actual - expected, expected - actual)
    )
    assert (
        not unexpected + missing
    ), f"{len(unexpected)} surplus {unexpected[:4]}\n{len(missing)} missing {missing[:4]}"


def read_output_files(output, name):
    """Return the lines of each text file in a published output, grouped by partition and ordered by file name."""
    root = Path(output.current(name).removeprefix("file:"))
    partitions = {}
    for path in sorted(root.rglob("*")):
        if path.is_file() and not path.name.startswith(("_", ".")):
            lines = path.read_bytes().decode().split("\n")[:-1]
            partitions.setdefault(
                path.relative_to(root).parts[0].partition("=")[2], []
            ).append(lines)
    return partitions


def read_output_lines(output, name):
    return {
        partition: [line for file in files for line in file]
        for partition, files in read_output_files(output, name).items()
    }


def is_header(line):
    return line[:1] == "@" and line[3:4] == "\t" and line[1:3].isupper()


def read_output_alignments(output):
    """Return parsed alignments by partition, asserting that each file has a header followed by valid SAM records."""
    partitions = {}
    for partition, files in read_output_files(output, "sam").items():
        for lines in files:
            header = [line for line in lines if is_header(line)]
            body = lines[
                next(i for i, line in enumerate(lines) if line == header[-1]) + 1 :
            ]
            assert is_header(lines[0]) and header[-1].startswith("@PG\tID:readflow")
            # Add a temporary prefix so that a read name starting with @ is not parsed as a header.
            parsed = [parse_sam_line(f"_{line}") for line in body]
            assert all(parsed), body[parsed.index(None)]
            for line in parsed:
                line.read_name = line.read_name[1:]
            partitions.setdefault(partition, []).extend(parsed)
    return partitions


@contextmanager
def configured(spark, settings):
    """Temporarily override the Spark session configuration."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def disk_meter(spark):
    """Yield a counter of write metrics, populated on exit: ``shuffled_rows`` and ``bytes`` (shuffled or stored)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    metrics["bytes"] = sum(
        path.stat().st_size for path in set(shared_dir.rglob("part-*")) - existing_files
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics.update(
            bytes=stage.shuffleWriteBytes(), shuffled_rows=stage.shuffleWriteRecords()
        )
    assert metrics["shuffled_rows"] > 0


def write_text(path, lines):
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)
