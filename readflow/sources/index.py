"""The reference index, stored as Parquet tables that jobs join against instead of replicating it to every node."""

from __future__ import annotations

import hashlib
import threading
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from readflow.operators import kmers, reference
from readflow.options import BacktrackOptions
from readflow.session import run_concurrently
from readflow.sources import fasta
from readflow.sources.storage import (
    Output,
    exists,
    hadoop_path,
    materialize,
    read_bucketed_table,
    save_bucketed_table,
    save_table,
    session_folder,
)

_SCHEMAS = {
    "contigs": "contig_no bigint, contig string, comment string, n_bases bigint, global_offset bigint, is_alt boolean",
    "tiles": "contig string, tile bigint, seq string, letters string",
    "holes": "contig string, ref_start bigint, n_bases bigint, letter string",
    "ignored_records": "file_id bigint, line_no bigint, name string, reason string",
    "counts": "kmer bigint, n_occ bigint",
    "frequent": "kmer bigint, n_occ bigint",
    "positions": """kmer bigint, is_frequent boolean, contig string, start bigint,
        flipped boolean, before tinyint, after tinyint""",
    "contexts": "kmer bigint, ref_before tinyint, ref_after tinyint, block bigint",
    "places": """kmer bigint, ref_before tinyint, ref_after tinyint, block bigint,
        contig string, start bigint, ref_flipped boolean""",
}
_INDEX_PART = "index"
_MAX_HASHED_ROWS_PER_TASK = 2_000_000
_FEW_BUCKETS, _SMALLEST_BUCKET = 8, 50_000
_PRUNING_GAIN = 8  # Minimum reference-to-query k-mer ratio, since pruning costs an extra pass over the query k-mers.
_kmer_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)


@dataclass(frozen=True)
class KmerTables:
    """Reference k-mer tables: ``counts``, ``positions`` and the ``frequent`` k-mers above the occurrence limit."""

    index: ReferenceIndex
    folder: str
    counts: DataFrame
    frequent: DataFrame
    positions: DataFrame

    def pruned(
        self, table_name: str, query_kmers: DataFrame, n_query_kmers: int
    ) -> DataFrame:
        """Prune "counts" or "positions" for a join with ``query_kmers``, which has about ``n_query_kmers`` k-mers.

        A query with far fewer k-mers than the reference is semi-joined to the bucketed table, so only matching rows
        are shuffled. A larger query gets the full table, which then costs no more to shuffle than its own k-mers.
        """
        if _PRUNING_GAIN * n_query_kmers > self.index.size.n_bases:
            return getattr(self, table_name)
        spark = self.index.spark
        n_buckets = self.index.n_buckets
        bucketed_table = read_bucketed_table(
            spark,
            f"{self.folder}/{table_name}",
            _SCHEMAS[table_name],
            "kmer",
            n_buckets,
        )
        distinct_kmers = (
            query_kmers.select("kmer").distinct().repartition(n_buckets, "kmer")
        )
        return bucketed_table.join(
            distinct_kmers.hint("shuffle_hash"), "kmer", "left_semi"
        )


@dataclass(frozen=True)
class ReferenceIndex:
    """One complete version of a stored index."""

    spark: SparkSession
    folder: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ReferenceIndex:
        """Load the latest complete index in ``folder``."""
        version_folder = Output(spark, folder).current(_INDEX_PART)
        if version_folder is None:
            raise FileNotFoundError(
                f"{folder} holds no complete reference index; build one first"
            )
        return cls(spark, version_folder)

    @staticmethod
    def is_built(spark: SparkSession, folder: str) -> bool:
        return Output(spark, folder).current(_INDEX_PART) is not None

    @classmethod
    def build(
        cls,
        fasta_lines: DataFrame,
        alt_placements: DataFrame | None,
        folder: str,
        seed_lengths: tuple[int, ...] = (19,),
        max_occurrences: int = 500,
        backtrack: BacktrackOptions | None = BacktrackOptions(),
    ) -> ReferenceIndex:
        """Build an index from FASTA lines (file_id, line_no, line_text), replacing any existing index in ``folder``.

        Includes seed tables for each of ``seed_lengths``, plus the bounded-difference aligner's tables if
        ``backtrack`` is set.
        """
        spark = fasta_lines.sparkSession
        lines = fasta.label_lines(fasta_lines, "file_id")
        records = materialize(fasta.list_records(lines, "file_id", []), "fasta-records")
        ignored = records.where("ignored IS NOT NULL").selectExpr(
            "file_id", "line_no", "name", "ignored AS reason"
        )
        with Output(spark, folder).publish(_INDEX_PART) as version_folder:
            tiles, *_ = run_concurrently(
                spark,
                lambda: save_table(
                    reference.build_tiles(lines, records), f"{version_folder}/tiles"
                ),
                lambda: save_table(
                    reference.catalogue_contigs(records, alt_placements),
                    f"{version_folder}/contigs",
                ),
                lambda: save_table(ignored, f"{version_folder}/ignored_records"),
            )
            index = cls(spark, version_folder)

            def write_kmers(k: int, max_occ: int, max_ambiguous: int = 0) -> None:
                index._write_kmers(
                    k,
                    max_occ,
                    max_ambiguous,
                    f"{version_folder}/{_kmer_part(k, max_occ, max_ambiguous)}",
                )

            def write_seed_tables(k: int) -> None:
                write_kmers(k, max_occurrences)
                index._write_contexts(
                    k,
                    max_occurrences,
                    f"{version_folder}/{_context_part(k, max_occurrences)}",
                )

            write_actions = [partial(write_seed_tables, k) for k in set(seed_lengths)]
            if backtrack:
                k = backtrack.piece_length(index.size.n_bases)
                write_actions.append(
                    partial(
                        write_kmers,
                        k,
                        backtrack.frequent_occurrences,
                        backtrack.max_seed_differences,
                    )
                )
            run_concurrently(
                spark,
                lambda: save_table(
                    reference.find_holes(tiles), f"{version_folder}/holes"
                ),
                *write_actions,
            )
        return index

    def _table(self, name: str, folder: str | None = None) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            f"{folder or self.folder}/{name}"
        )

    @cached_property
    def contigs(self) -> DataFrame:
        return self._table("contigs")

    @cached_property
    def tiles(self) -> DataFrame:
        return self._table("tiles")

    @cached_property
    def holes(self) -> DataFrame:
        return self._table("holes")

    @cached_property
    def ignored_records(self) -> DataFrame:
        """FASTA records skipped because of an empty or duplicate name."""
        return self._table("ignored_records")

    def with_alt_marks(self, df: DataFrame, use_alt: bool = True) -> DataFrame:
        """Add ``is_alt`` to flag rows on ALT contigs; it is always false when ``use_alt`` is disabled."""
        if not use_alt:
            return df.withColumn("is_alt", F.lit(False))
        alt_contigs = self.contigs.where("is_alt").select("contig", "is_alt")
        return df.join(alt_contigs, "contig", "left").fillna({"is_alt": False})

    @cached_property
    def size(self) -> Row:
        """``n_contigs`` and ``n_bases`` of the whole reference."""
        return self.contigs.selectExpr(
            "count(*) AS n_contigs", "coalesce(sum(n_bases), 0) AS n_bases"
        ).first()

    @cached_property
    def version(self) -> str:
        """An identifier for this index build, unique even across rebuilds at the same path."""
        file_system, fs_path = hadoop_path(self.spark, f"{self.folder}/contigs")
        file_status = file_system.getFileStatus(fs_path)
        return f"{file_status.getPath().toString()} {file_status.getModificationTime()}"

    @property
    def n_buckets(self) -> int:
        """The number of hash buckets in the k-mer tables."""
        n_bases = max(self.size.n_bases, 1)
        return max(
            min(_FEW_BUCKETS, ceil(n_bases / _SMALLEST_BUCKET)),
            ceil(n_bases / _MAX_HASHED_ROWS_PER_TASK),
        )

    def kmers(self, k: int, max_occurrences: int, max_ambiguous: int = 0) -> KmerTables:
        """Load the k-mer tables, including windows with up to ``max_ambiguous`` ambiguous bases (N replaced by A)."""
        params = k, max_occurrences, max_ambiguous
        folder = self._located(_kmer_part(*params), partial(self._write_kmers, *params))
        return KmerTables(
            self,
            folder,
            *(
                self._table(name, folder)
                for name in ("counts", "frequent", "positions")
            ),
        )

    def repeat_contexts(
        self, k: int, max_occurrences: int
    ) -> tuple[DataFrame, DataFrame]:
        """Load the distinct contexts and all occurrences of frequent k-mers (see ``kmers.list_repeat_occurrences``)."""
        folder = self._located(
            _context_part(k, max_occurrences),
            partial(self._write_contexts, k, max_occurrences),
        )
        return self._table("contexts", folder), self._table("places", folder)

    def _located(self, part: str, write_part: Callable[[str], None]) -> str:
        """Return the folder for ``part``, building it once per session if it was not stored with the index."""
        folder = f"{self.folder}/{part}"
        if exists(self.spark, folder):
            return folder
        version_hash = hashlib.sha256(self.version.encode()).hexdigest()[:16]
        session_cache = Output(
            self.spark, f"{session_folder(self.spark)}/derived-{version_hash}"
        )
        with _kmer_locks[folder]:
            if session_cache.current(part) is None:
                with session_cache.publish(part) as version_folder:
                    write_part(version_folder)
        return session_cache.current(part)

    def _write_kmers(
        self, k: int, max_occurrences: int, max_ambiguous: int, folder: str
    ) -> None:
        occurrences = kmers.reference_kmers(self.tiles, k, max_ambiguous)
        packed = occurrences.selectExpr(
            "kmer", "contig", f"{kmers.pack_occurrence_sql('start')} AS place"
        )
        occurrences = kmers.unpack_occurrence(
            packed.repartition(self.n_buckets, "kmer"), "place", "start"
        )
        counts = occurrences.groupBy("kmer").agg(F.count("*").alias("n_occ"))
        save_bucketed_table(counts, f"{folder}/counts", "kmer", self.n_buckets)
        frequent = (
            self._table("counts", folder)
            .where(F.col("n_occ") > max_occurrences)
            .hint("rebalance")
        )
        positions = kmers.mark_repeat_borders(
            occurrences, save_table(frequent, f"{folder}/frequent"), k
        )
        save_bucketed_table(positions, f"{folder}/positions", "kmer", self.n_buckets)

    def _write_contexts(self, k: int, max_occurrences: int, folder: str) -> None:
        tables = self.kmers(k, max_occurrences)
        occurrences = kmers.list_repeat_occurrences(
            tables.positions, tables.frequent, max_occurrences
        )
        save_table(occurrences, f"{folder}/places").select(
            *kmers.CONTEXT_KEY
        ).distinct().write.parquet(f"{folder}/contexts")

    def as_join_side(self, per_base_df: DataFrame) -> DataFrame:
        """Add a join hint so that a table with about one row per reference base is shuffled, never broadcast.

        Uses a shuffle hash join if the reference is small enough for each partition to fit in memory, and a
        sort-merge join otherwise.
        """
        rows_per_partition = self.size.n_bases / int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return per_base_df.hint(
            "shuffle_hash"
            if rows_per_partition <= _MAX_HASHED_ROWS_PER_TASK
            else "merge"
        )


def _kmer_part(k: int, max_occurrences: int, max_ambiguous: int) -> str:
    return f"kmer-buckets-{k}-{max_occurrences}-{max_ambiguous}"


def _context_part(k: int, max_occurrences: int) -> str:
    return f"repeat-places-{k}-{max_occurrences}"
