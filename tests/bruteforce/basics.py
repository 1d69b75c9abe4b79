"""In-memory tables and shared helpers for the brute-force reference implementations."""

import re
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace as Row

import numpy as np
import pyarrow.parquet as pq

NUMBER = "[0-9]{1,9}"
DEFAULT_SCORES = (1, 4, 1, 6, 1)  # match, mismatch, N, gap open, gap extension
SCORE_FLOOR = -(10**8)


def normalize(seq):
    return "".join(base.upper() if base in "ACGTacgt" else "N" for base in seq)


def revcomp(seq):
    return seq.translate(str.maketrans("ACGTacgt", "TGCAtgca"))[::-1]


def orient(seq, strand):
    return seq if strand == "+" else revcomp(seq)


def orient_interval(start, end, length, strand):
    return (start, end) if strand == "+" else (length - end, length - start)


def round_nearest(value):
    return int(value + 0.499)


def overlap_length(start1, end1, start2, end2):
    return min(end1, end2) - max(start1, start2)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_cigar(cigar):
    """Parse a CIGAR string into (length, op) pairs, or return None if it is missing or malformed."""
    if cigar is None or not re.fullmatch(f"({NUMBER}[MIDNSH])+", cigar):
        return None
    operations = [(int(length), op) for length, op in re.findall("([0-9]+)(.)", cigar)]
    return operations if all(length for length, _ in operations) else None


def total(operations, op_codes):
    return sum(length for length, op in operations if op in op_codes)


def clips(operations):
    def sum_leading_clips(ops):
        return (
            ops[0][0] + sum_leading_clips(ops[1:]) if ops and ops[0][1] in "SH" else 0
        )

    return sum_leading_clips(operations), sum_leading_clips(operations[::-1])


def substitution_score(query_base, ref_base, scores=DEFAULT_SCORES):
    return (
        -scores[2]
        if "N" in (query_base, ref_base)
        else scores[0] if query_base == ref_base else -scores[1]
    )


def score_rows(query, target, scores=DEFAULT_SCORES, local=False):
    """Yield each row of the full affine-gap scoring matrix."""
    gap_open, gap_extend = scores[3:]
    target_codes = np.searchsorted(
        list(b"ACGNT"), np.frombuffer(target.encode(), np.uint8)
    )
    profile = {
        base: np.array([substitution_score(base, other, scores) for other in "ACGNT"])[
            target_codes
        ]
        for base in set(query)
    }
    extension_costs = np.arange(len(target) + 1) * gap_extend
    row = (
        0 * extension_costs
        if local
        else np.where(extension_costs > 0, -gap_open - extension_costs, 0)
    )
    insertion_scores = np.full(len(row), SCORE_FLOOR)
    yield row
    for base in query:
        insertion_scores = np.maximum(insertion_scores, row - gap_open) - gap_extend
        row = np.maximum(
            np.append(SCORE_FLOOR, row[:-1] + profile[base]), insertion_scores
        ).clip(0 if local else None)
        row[1:] = np.maximum(
            row[1:],
            np.maximum.accumulate(row + extension_costs)[:-1]
            - extension_costs[1:]
            - gap_open,
        )
        yield row


def local_score(query, target, scores=DEFAULT_SCORES):
    return int(max(row.max() for row in score_rows(query, target, scores, local=True)))


def global_score(query, target, scores=DEFAULT_SCORES):
    *_, last_row = score_rows(query, target, scores)
    return int(last_row[-1])


def replay_alignment(seq, contig, start, operations, scores=DEFAULT_SCORES):
    """Recompute an alignment's total score, best local score, NM, MD and reference end from its CIGAR."""
    query_pos = 0
    ref_pos = start
    step_scores = []
    nm = 0
    md = ""
    match_run = 0
    for op_index, (length, op) in enumerate(operations):
        if op == "M":
            for query_base, ref_base in zip(
                seq[query_pos : query_pos + length],
                contig[ref_pos : ref_pos + length],
                strict=True,
            ):
                step_scores.append(substitution_score(query_base, ref_base, scores))
                if step_scores[-1] > 0:
                    match_run += 1
                else:
                    nm = nm + 1
                    md = f"{md}{match_run}{ref_base}"
                    match_run = 0
        elif op == "I" or (op == "D" and 0 < op_index < len(operations) - 1):
            step_scores.append(-scores[3] - scores[4] * length)
            nm += length
            if op == "D":
                md = f"{md}{match_run}^{contig[ref_pos : ref_pos + length]}"
                match_run = 0
        query_pos += length * (op in "MIS")
        ref_pos += length * (op in "MDN")
    prefix_sums = np.cumsum([0, *step_scores])
    best_score = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
    return Row(
        total=int(prefix_sums[-1]),
        best=int(best_score),
        nm=nm,
        md=f"{md}{match_run}",
        end=ref_pos,
        used=query_pos,
    )


def parse_fasta_records(lines):
    """Parse one FASTA file's lines into records with a name, comment and sequence lines."""
    records = []
    for line in sorted(lines, key=lambda line: line.line_no):
        text = line.line_text.removesuffix("\r")
        if text.startswith(">"):
            name, *rest = re.split("[ \t]", text[1:], maxsplit=1)
            records.append(Row(name=name, comment="".join(rest) or None, lines=[]))
        elif records:
            records[-1].lines.append(text)
    for record in records:
        record.letters = re.sub("[ \t]", "", "".join(record.lines))
    return records


def deduplicate_by_name(records):
    records_by_name = {}
    for record in records:
        if record.name:
            records_by_name.setdefault(record.name, record)
    return records_by_name


def get_validation_error(record):
    if None in (record.id_line, record.seq, record.aux, record.qual):
        return "missing_line"
    if not re.match("@[^ \t]", record.id_line):
        return "bad_header"
    if not record.aux.startswith("+"):
        return "bad_separator"
    if not record.seq:
        return "empty_sequence"
    if len(record.seq) != len(record.qual):
        return "length_mismatch"
    return None if all("!" <= char <= "~" for char in record.qual) else "bad_quality"


def parse_id_line(id_line):
    name, *rest = re.split("[ \t]", id_line[1:], maxsplit=1)
    if len(name) > 2 and name[-2] == "/" and name[-1] in "0123456789":
        name = name[:-2]
    return name, "".join(rest) or None


class Tables:
    """Lazily load a folder's Parquet tables as deduplicated rows, exposed as attributes by table name."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._kmers = {}

    def __getattr__(self, table):
        if table.startswith("_"):
            raise AttributeError(table)
        rows = {
            tuple(row.items())
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        }
        setattr(self, table, [Row(**dict(row)) for row in sorted(rows, key=str)])
        return getattr(self, table)

    @cached_property
    def runs(self):
        default_run = Row(
            **dict.fromkeys(pq.read_schema(f"{self.folder}/seq_runs.parquet").names)
        )
        return defaultdict(
            lambda: default_run, {run.run_id: run for run in self.seq_runs}
        )

    @cached_property
    def reads(self):
        reads = [
            Row(**vars(record))
            for record in self.fastq_records
            if not get_validation_error(record)
        ]
        for read in reads:
            read.key, read.run = (read.run_id, read.file_no, read.record_no), self.runs[
                read.run_id
            ]
            (read.name, read.comment), read.bases = parse_id_line(
                read.id_line
            ), normalize(read.seq)
            read.scores = [
                max(ord(char) - (64 if read.run.quality_offset == 64 else 33), 0)
                for char in read.qual
            ]
        return sorted(reads, key=lambda read: read.key)

    @cached_property
    def pairs(self):
        reads = {read.key: read for read in self.reads if read.run.layout == "paired"}
        mates = (
            (read, reads.get((read.run_id, 2, read.record_no)))
            for read in reads.values()
            if read.file_no == 1
        )
        return [
            (read1, read2)
            for read1, read2 in mates
            if read2 and read1.name == read2.name
        ]

    @cached_property
    def contig_records(self):
        files = group_by(self.reference_lines, lambda line: line.file_id)
        return deduplicate_by_name(
            record
            for file_id in sorted(files)
            for record in parse_fasta_records(files[file_id])
        )

    @cached_property
    def contigs(self):
        return {
            name: normalize(record.letters)
            for name, record in self.contig_records.items()
        }

    @cached_property
    def alt_names(self):
        return {placement.alt_name for placement in self.alt_placements}

    @cached_property
    def long_ones(self):
        return [
            Row(**vars(read), bases=normalize(read.seq))
            for read in self.long_reads
            if read.seq
        ]

    def forward_places(self, kmer):
        """Return the (contig, start) positions of a k-mer on the forward strand."""
        k = len(kmer)
        if k not in self._kmers:
            self._kmers[k] = defaultdict(list)
            for name, seq in self.contigs.items():
                for start in range(len(seq) - k + 1):
                    self._kmers[k][seq[start : start + k]].append((name, start))
        return [] if "N" in kmer else self._kmers[k].get(kmer, [])

    def occurrences(self, bases, k=None):
        """Return (contig, start, strand) for every exact match, using the first ``k`` bases as the seed."""
        return [
            (name, start, strand)
            for strand in "+-"
            for query in [orient(bases, strand)]
            for name, start in self.forward_places(query[:k])
            if "N" not in query and self.contigs[name].startswith(query, start)
        ]
