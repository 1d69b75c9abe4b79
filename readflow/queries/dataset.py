"""Access to a directory of input tables, its reference index and its query output locations."""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import Output, hadoop_path, scratch_folder, session_folder
from readflow.sources.tables import read_table

OUTPUT_SETTING = "spark.readflow.output.dir"
INDEX_SETTING = "spark.readflow.index.dir"
_index_lock = threading.Lock()


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def output(self, job_name: str) -> Output:
        root = self.spark.conf.get(OUTPUT_SETTING, None)
        return Output(
            self.spark,
            f"{root}/{job_name}" if root else scratch_folder(self.spark, job_name),
        )

    def index_location(self) -> str:
        """Return the index path. It includes a hash of the input file metadata, so a stale index is never used."""
        digest = hashlib.sha256()
        for table in ("reference_lines", "alt_placements"):
            file_system, table_path = hadoop_path(
                self.spark, f"{self.folder}/{table}.parquet"
            )
            files = file_system.listStatus(table_path)
            metadata = (
                f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}"
                for file in files
            )
            digest.update("\n".join(sorted(metadata)).encode())
        root = self.spark.conf.get(INDEX_SETTING, None) or session_folder(self.spark)
        return f"{root}/reference-{digest.hexdigest()[:16]}"

    def build_index(self, with_kmers: bool = True) -> ReferenceIndex:
        tables = self["reference_lines"], self["alt_placements"]
        build_kwargs = {} if with_kmers else {"seed_lengths": (), "backtrack": None}
        return ReferenceIndex.build(*tables, self.index_location(), **build_kwargs)

    def index(self) -> ReferenceIndex:
        """Load the index, or build it if missing. A session-scoped index builds its k-mer tables lazily."""
        location = self.index_location()
        with _index_lock:
            if ReferenceIndex.is_built(self.spark, location):
                return ReferenceIndex.load(self.spark, location)
            return self.build_index(
                with_kmers=self.spark.conf.get(INDEX_SETTING, None) is not None
            )
