"""Python API for aligning a single run's files from a shell or notebook."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Row, SparkSession

from readflow.aligners import DEFAULT_OPTIONS, AlignerOptions
from readflow.options import MAX_BARCODE_LENGTH, MemOptions
from readflow.plans.submission import run_submitted
from readflow.sources.storage import Output
from readflow.sources.tables import SCHEMAS

_RUN_ID = 1


@dataclass(frozen=True)
class Alignment:
    """Immutable builder for an alignment job. Each configuration method returns a new instance.

    >>> Alignment(spark, "/data/index").paired("r1.fastq.gz", "r2.fastq.gz").single_file().run("/data/out")
    """

    spark: SparkSession
    index_folder: str
    files: tuple[str, ...] = ()
    options: AlignerOptions = MemOptions()
    header_lines: tuple[str, ...] = ()
    settings: dict[str, object] = field(default_factory=dict)

    def _set(self, **settings: object) -> Alignment:
        return replace(self, settings=self.settings | settings)

    def single(self, path: str) -> Alignment:
        return replace(self._set(layout="single"), files=(path,))

    def paired(self, r1_path: str, r2_path: str) -> Alignment:
        return replace(self._set(layout="paired"), files=(r1_path, r2_path))

    def interleaved(self, path: str) -> Alignment:
        return replace(self._set(layout="interleaved"), files=(path,))

    def using(self, options: AlignerOptions) -> Alignment:
        """Set the aligner options. Their type determines which aligner runs."""
        return replace(self, options=options)

    def read_group(self, line: str | None) -> Alignment:
        """Set the @RG header line. Tabs may be backslash-escaped."""
        return self._set(read_group=line)

    def header(self, *lines: str) -> Alignment:
        return replace(self, header_lines=self.header_lines + lines)

    def fragment_size(
        self,
        mean: float,
        std: float | None = None,
        high: float | None = None,
        low: float | None = None,
    ) -> Alignment:
        """Set the insert size distribution for the default aligner to use instead of its own estimate."""
        overrides = {
            "insert_mean": mean,
            "insert_std": std,
            "insert_high": high,
            "insert_low": low,
        }
        return self._set(
            **{
                name: float(value)
                for name, value in overrides.items()
                if value is not None
            }
        )

    def qualities(self, offset: int) -> Alignment:
        return self._set(quality_offset=offset)

    def cleaning(
        self, barcode_len: int = 0, trim_quality: int = 0, drop_unchaste: bool = False
    ) -> Alignment:
        """Configure barcode removal, quality trimming and chastity filtering for the short-read aligner."""
        if barcode_len > MAX_BARCODE_LENGTH:
            raise ValueError(
                f"a barcode has at most {MAX_BARCODE_LENGTH} bases, not {barcode_len}"
            )
        return self._set(
            barcode_len=barcode_len,
            trim_quality=trim_quality,
            drop_unchaste=drop_unchaste,
        )

    def splits(self, n_files: int | None) -> Alignment:
        return self._set(n_splits=n_files)

    def single_file(self, enabled: bool = True) -> Alignment:
        return self._set(single_file=enabled)

    def run(self, output_folder: str) -> Row:
        """Run the alignment and return its status row, including counts and ``sam_folder``.

        Alignment is skipped if the folder already has a completed run with the same reads, settings, options and index.
        """
        if not self.files:
            raise ValueError("name the reads with single(), paired() or interleaved()")
        aligner = next(
            name
            for name, default in DEFAULT_OPTIONS.items()
            if type(default) is type(self.options)
        )
        run = {"run_id": _RUN_ID, "aligner": aligner, **self.settings}
        runs = self.spark.createDataFrame(
            [run], f"{SCHEMAS['seq_runs']}, insert_low double, insert_high double"
        )
        output = Output(self.spark, output_folder)
        options = {aligner: self.options}
        statuses = run_submitted(
            {_RUN_ID: self.files},
            runs,
            self.index_folder,
            output,
            options,
            self.header_lines,
        )
        status = statuses.first()
        if status.status != "done":
            raise ValueError(f"the run was refused: {status.status}")
        return status
