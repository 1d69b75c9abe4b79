"""The three aligners, selected by options type. Each converts a DataFrame of reads into SAM records.

Input columns: read_id, run_id, template_no, mate (0 for single-end), read_name, comment, read_group, read_len,
seq (normalized) and qual (Phred+33). The input may mix single-end and paired-end reads from any number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from readflow.aligners import backtrack, mem, sw
from readflow.aligners.result import AlignmentResult
from readflow.options import BacktrackOptions, MemOptions, SwOptions
from readflow.sources.index import ReferenceIndex

AlignerOptions = MemOptions | BacktrackOptions | SwOptions
DEFAULT_OPTIONS: dict[str, AlignerOptions] = {
    "mem": MemOptions(),
    "backtrack": BacktrackOptions(),
    "sw": SwOptions(),
}


def align(
    reads: DataFrame,
    index: ReferenceIndex,
    runs: DataFrame | None,
    options: AlignerOptions,
    paired: bool,
) -> AlignmentResult:
    """Dispatch to the aligner for the type of ``options``. Paired-end steps run only if ``paired`` is true."""
    aligner = {MemOptions: mem, BacktrackOptions: backtrack, SwOptions: sw}[
        type(options)
    ]
    return aligner.align(reads, index, runs, options, paired)
