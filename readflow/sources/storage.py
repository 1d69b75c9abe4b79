"""Storage for temporary tables and versioned job outputs.

Outputs are never overwritten or deleted: a job writes to a new version directory and marks it complete, and
readers use the latest complete version. A failed or retried job therefore cannot corrupt, duplicate or partially
overwrite existing data. Cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMPLETE = "_COMPLETE"
_SCOPE_PROPERTY = "readflow.scratch.scope"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_session_folders: dict[str, str] = {}
_session_folders_lock = threading.Lock()


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isFile(jvm_path)


def list_children(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that fully match a regex, or an empty list if the folder is missing."""
    file_system, jvm_path = hadoop_path(spark, folder)
    statuses = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    return sorted(
        filter(
            re.compile(pattern).fullmatch,
            (status.getPath().getName() for status in statuses),
        )
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``, which only a local session may leave unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="readflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def session_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory. It is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _session_folders_lock:
        if app_id not in _session_folders:
            folder = f"{shared_folder(spark).rstrip('/')}/readflow-{uuid.uuid4().hex}"
            file_system, jvm_path = hadoop_path(spark, folder)
            file_system.mkdirs(jvm_path)
            file_system.deleteOnExit(jvm_path)
            _session_folders[app_id] = folder
        return _session_folders[app_id]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path, scoped to the innermost ``scratch_scope`` or, without one, to the session."""
    return _unique_path(
        spark, spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY), label
    )


def _unique_path(spark: SparkSession, scope: str | None, label: str) -> str:
    return "/".join(
        filter(None, (session_folder(spark), scope, f"{label}-{uuid.uuid4().hex[:12]}"))
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action in the block instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory, clean up its shuffle files and read it back."""
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def save_bucketed_table(df: DataFrame, folder: str, key: str, n_buckets: int) -> None:
    """Write ``df`` to a new Parquet directory, bucketed by ``key``. Keep the files but drop the catalog entry."""
    name = f"readflow_{uuid.uuid4().hex}"
    # Parquet v2 encodings bit-pack integers, which reduces file size.
    writer = df.write.option("parquet.writer.version", "v2").bucketBy(n_buckets, key)
    with _shuffle_cleanup(df.sparkSession):
        writer.saveAsTable(name, "parquet", path=_qualify_path(df.sparkSession, folder))
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_bucketed_table(
    spark: SparkSession, folder: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by ``save_bucketed_table``, preserving bucketing so joins on ``key`` do not shuffle it."""
    name = f"readflow_{uuid.uuid4().hex}"
    location = re.sub(r"(['\\])", r"\\\1", _qualify_path(spark, folder))
    storage_clause = f"USING parquet CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    spark.sql(f"CREATE EXTERNAL TABLE {name} ({schema}) {storage_clause}")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the table supports column pruning
    and gives Spark accurate size statistics for choosing broadcast joins.
    """
    return save_table(df, scratch_folder(df.sparkSession, label))


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Clean up the temporary data created within a block.

    Shuffle files are deleted after each action, and temporary tables when the block exits.
    Yields a function like ``materialize`` whose tables belong to the enclosing scope and so outlive the block.
    """
    context = spark.sparkContext
    scope = f"scope-{uuid.uuid4().hex[:12]}"
    parent_scope = context.getLocalProperty(_SCOPE_PROPERTY)
    context.setLocalProperty(_SCOPE_PROPERTY, scope)
    try:
        with _shuffle_cleanup(spark):
            yield lambda df, label: save_table(
                df, _unique_path(spark, parent_scope, label)
            )
    finally:
        context.setLocalProperty(_SCOPE_PROPERTY, parent_scope)
        file_system, jvm_path = hadoop_path(spark, f"{session_folder(spark)}/{scope}")
        file_system.delete(jvm_path, True)


@dataclass(frozen=True)
class Output:
    """A job's output directory. Each dataset is versioned as ``<folder>/<name>/v<number>``."""

    spark: SparkSession
    folder: str

    def child(self, name: str) -> Output:
        return Output(self.spark, f"{self.folder}/{name}")

    def _versions(self, name: str) -> list[str]:
        return list_children(self.spark, f"{self.folder}/{name}", r"v[0-9]{6}")

    def current(self, name: str) -> str | None:
        """Return the path of the dataset's latest complete version, or None if there is none."""
        folders = (
            f"{self.folder}/{name}/{version}"
            for version in reversed(self._versions(name))
        )
        return next(
            (
                folder
                for folder in folders
                if exists(self.spark, f"{folder}/{_COMPLETE}")
            ),
            None,
        )

    @contextmanager
    def publish(self, name: str) -> Iterator[str]:
        """Yield the path for a new version of the dataset, and mark it complete if the block succeeds."""
        latest_version = max(
            (int(version[1:]) for version in self._versions(name)), default=0
        )
        folder = f"{self.folder}/{name}/v{latest_version + 1:06d}"
        yield folder
        file_system, marker = hadoop_path(self.spark, f"{folder}/{_COMPLETE}")
        file_system.create(marker, False).close()

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a Parquet table and read it back."""
        with self.publish(name) as folder:
            return save_table(df, folder)

    def read_table(self, name: str) -> DataFrame:
        folder = self.current(name)
        if folder is None:
            raise FileNotFoundError(f"{self.folder} holds no complete {name!r}")
        return self.spark.read.parquet(folder)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table written in numbered batches. Rewriting a batch replaces it, so retries are idempotent.

    With ``keys``, each batch is an upsert: its rows replace all earlier rows with the same keys.
    """

    output: Output
    keys: Sequence[str] = ()

    def batch_numbers(self) -> list[int]:
        names = list_children(self.output.spark, self.output.folder, r"batch-[0-9]{9}")
        return [int(name.removeprefix("batch-")) for name in names]

    def write(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Write a batch and read it back. ``batch_no`` defaults to the next batch number."""
        if batch_no is None:
            batch_no = max(self.batch_numbers(), default=-1) + 1
        return self._store(f"batch-{batch_no:09d}", df, batch_no)

    def compact(
        self, before: int, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the batches preceding batch ``before`` if they complete a span of 4, 16, 64, ... batches.

        Calling this before each batch keeps both the directories read and the rewrites per row logarithmic in the
        batch count. Earlier batches must be final. ``transform`` may filter or aggregate the rows of a span.
        """
        span = max(_spans_ending_at(before), default=1)
        if span > 1 and (df := self._read(before - span, before)) is not None:
            self._store(f"span-{before:09d}-{span}", transform(df), before - 1)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Return the latest snapshot, or the one preceding batch ``before``; None if it contains no batches."""
        return self._read(
            0, max(self.batch_numbers(), default=-1) + 1 if before is None else before
        )

    def _store(self, name: str, df: DataFrame, batch_no: int) -> DataFrame:
        return self.output.write_table(
            name, df.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        ).drop("batch_no")

    def _read(self, start: int, end: int) -> DataFrame | None:
        folders = []
        while end > start:
            spans = (
                span for span in reversed(_spans_ending_at(end)) if span <= end - start
            )
            compacted = (
                (span, self.output.current(f"span-{end:09d}-{span}")) for span in spans
            )
            span, folder = next((entry for entry in compacted if entry[1]), (1, None))
            folders += filter(
                None, [folder or self.output.current(f"batch-{end - 1:09d}")]
            )
            end -= span
        if not folders:
            return None
        df = self.output.spark.read.parquet(*folders)
        if self.keys and len(folders) > 1:
            latest_batches = df.groupBy(*self.keys).agg(
                F.max("batch_no").alias("batch_no")
            )
            df = df.join(latest_batches, [*self.keys, "batch_no"], "left_semi").select(
                *df.columns
            )
        return df.drop("batch_no")


def _spans_ending_at(end: int) -> list[int]:
    return [4**level for level in range(1, end.bit_length()) if end % 4**level == 0]
