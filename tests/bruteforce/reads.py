"""Brute-force implementations of read validation, cleaning, pairing and merging."""

import math
import re
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import zip_longest

import numpy as np

from tests.bruteforce.basics import (
    NUMBER,
    Row,
    substitution_score,
    parse_fasta_records,
    get_validation_error,
    deduplicate_by_name,
    group_by,
    parse_id_line,
    round_nearest,
    revcomp,
    score_rows,
)

OVERLAP_SCORES = (5, 4, 1, 2, 17)


def encode_phred33(scores):
    return "".join(chr(score + 33) for score in scores)


def input_size_report(tables):
    files = group_by(tables.upload_lines, lambda line: line.file_name)
    line_sizes = {
        name: [len(line.line_text.encode()) for line in lines]
        for name, lines in files.items()
    }
    total_bytes = sum(sum(sizes) + len(sizes) for sizes in line_sizes.values())
    for name, sizes in line_sizes.items():
        yield name, len(sizes), sum(sizes) + len(sizes), max(sizes), (
            sum(sizes) + len(sizes)
        ) / total_bytes


def fastq_ingest(tables):
    lines = [line for line in tables.upload_lines if line.file_name.endswith(".fastq")]
    for key, record_lines in group_by(
        lines, lambda line: (line.file_name, line.line_no // 4)
    ).items():
        fields = {
            line.line_no % 4: line.line_text.removesuffix("\r") for line in record_lines
        }
        record = Row(
            id_line=fields.get(0),
            seq=fields.get(1),
            aux=fields.get(2),
            qual=fields.get(3),
        )
        if not get_validation_error(record):
            yield *key, *parse_id_line(record.id_line), record.seq, record.qual


def fasta_qual_to_fastq(tables):
    files = group_by(tables.upload_lines, lambda line: line.file_name)
    for file_name in [name for name in files if name.endswith(".fasta")]:
        qualities = deduplicate_by_name(
            parse_fasta_records(files[file_name.removesuffix("fasta") + "qual"])
        )
        for name, record in deduplicate_by_name(
            parse_fasta_records(files[file_name])
        ).items():
            values = (
                re.findall("[^ \t]+", " ".join(qualities[name].lines))
                if name in qualities
                else None
            )
            if values is None:
                status = "no_quality"
            elif not all(
                re.fullmatch(NUMBER, value) and int(value) <= 93 for value in values
            ):
                status = "bad_value"
            else:
                status = (
                    "ok" if len(values) == len(record.letters) else "length_mismatch"
                )
            qual = encode_phred33(map(int, values)) if status == "ok" else None
            yield file_name, name, record.comment, record.letters, qual, status


def fastq_rejects(tables):
    for record in tables.fastq_records:
        if get_validation_error(record):
            lengths = (
                None if line is None else len(line)
                for line in (record.seq, record.qual)
            )
            yield record.run_id, record.file_no, record.record_no, get_validation_error(
                record
            ), *lengths


def clean_read(read):
    """Return the read after barcode removal and quality trimming, or the reason it was dropped."""
    offset = max(read.run.barcode_len or 0, 0)
    threshold = read.run.trim_quality or 0
    if read.run.drop_unchaste and (read.comment or "").partition(":")[2].startswith(
        "Y"
    ):
        return "unchaste"
    if len(read.bases) <= offset:
        return "too_short"
    barcode = "".join(
        base.lower() if score < 13 else base
        for base, score in zip(read.bases[:offset], read.scores)
    )
    bases = read.bases[offset:]
    scores = read.scores[offset:]
    length, running_sum, max_sum = len(bases), 0, 0
    for pos in range(len(bases) - 1, 34, -1) if threshold > 0 else ():
        running_sum += threshold - scores[pos]
        if running_sum < 0:
            break
        if running_sum > max_sum:
            max_sum, length = running_sum, pos
    return Row(
        key=read.key,
        barcode=barcode or None,
        full=bases,
        bases=bases[:length],
        qual=encode_phred33(scores[:length]),
    )


@cache
def cleaned(tables):
    return {
        read.key: result
        for read in tables.reads
        if isinstance(result := clean_read(read), Row)
    }


def prepare_reads(tables):
    for read in tables.reads:
        if trimmed := cleaned(tables).get(read.key):
            yield *read.key, read.name, trimmed.barcode, len(
                trimmed.full
            ), trimmed.bases, trimmed.qual


def trim_report(tables):
    for run_id, reads in group_by(tables.reads, lambda read: read.run_id).items():
        results = [clean_read(read) for read in reads]
        valid_reads = [result for result in results if isinstance(result, Row)]
        n_bases = sum(len(read.full) for read in valid_reads)
        n_retained = sum(len(read.bases) for read in valid_reads)
        counts = (
            len(reads),
            results.count("unchaste"),
            results.count("too_short"),
            len(valid_reads),
        )
        barcodes = {read.barcode.upper() for read in valid_reads if read.barcode}
        yield run_id, *counts, len(barcodes), n_bases, n_bases - n_retained, (
            100 * (n_bases - n_retained) / n_bases if n_bases else None
        )


@cache
def max_diff(length):
    mean = 0.02 * length
    poisson_pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(1000)
    ]
    return next((k for k in range(1, 1000) if 1 - sum(poisson_pmf[: k + 1]) < 0.04), 2)


def min_sw_score(length):
    return max(30, round_nearest(5.5 * math.log(length)))


def ambiguity_screen(tables):
    for read in tables.reads:
        length = len(read.bases)
        n_ambiguous = read.bases.count("N")
        is_rescuable = n_ambiguous < length / 4 and length - n_ambiguous >= 20
        flags = (
            n_ambiguous <= max_diff(length),
            is_rescuable,
            length - n_ambiguous >= min_sw_score(length),
        )
        yield *read.key, length, n_ambiguous, max_diff(length), *flags


def read_group(run):
    """Return the unescaped @RG header line and its ID, or (None, None) if missing or invalid."""
    escapes = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}
    line = re.sub(
        r"\\(.?)",
        lambda match: escapes.get(match[1], ""),
        run.read_group or "",
        flags=re.S,
    )
    id_match = re.search("\tID:([^\t\n]*)", line)
    is_valid = (
        id_match
        and run.read_group.startswith("@RG")
        and len(id_match[1].encode()) <= 255
    )
    return (line, id_match[1]) if is_valid else (None, None)


def read_group_tags(tables):
    for read in tables.reads:
        group_id = read_group(read.run)[1]
        comment = read.comment or ""
        comment_tags = (
            comment if len(comment) >= 6 and comment[2] == comment[4] == ":" else None
        )
        tags = ([] if group_id is None else [f"RG:Z:{group_id}"]) + (
            [comment_tags] if comment_tags else []
        )
        yield *read.key, read.name, group_id, comment_tags, "\t".join(tags) or None


def pair_mates(tables):
    for run_id, pairs in group_by(tables.pairs, lambda pair: pair[0].run_id).items():
        for pair_no, (a, b) in enumerate(pairs):
            yield run_id, a.record_no, pair_no, a.name, a.seq, a.qual, b.seq, b.qual


def interleave_mates(tables):
    for run_id, pairs in group_by(tables.pairs, lambda pair: pair[0].run_id).items():
        for index, read in enumerate(read for pair in pairs for read in pair):
            text = f"@{read.name}/{read.file_no}\n{read.seq}\n+\n{read.qual}"
            yield run_id, index, read.record_no, read.file_no, text


def pair_mates_by_name(tables):
    reads = [read for read in tables.reads if read.run.layout == "paired"]
    for key, group in group_by(reads, lambda read: (read.run_id, read.name)).items():
        record_nos = (
            [read.record_no for read in group if read.file_no == file_no]
            for file_no in (1, 2)
        )
        for copy_no, (r1_no, r2_no) in enumerate(zip_longest(*record_nos), start=1):
            unmatched_status = (
                "only_first"
                if r2_no is None
                else "only_second" if r1_no is None else None
            )
            yield *key, copy_no, r1_no, r2_no, unmatched_status or (
                "in_step" if r1_no == r2_no else "shifted"
            )


def pair_integrity_report(tables):
    files = group_by(
        tables.fastq_records, lambda record: (record.run_id, record.file_no)
    )
    for run in (run for run in tables.seq_runs if run.layout == "paired"):
        r1, r2 = (
            {record.record_no: record for record in files[run.run_id, file_no]}
            for file_no in (1, 2)
        )
        common = r1.keys() & r2.keys()
        valid = [
            i
            for i in common
            if not get_validation_error(r1[i]) and not get_validation_error(r2[i])
        ]
        mismatched = [
            i
            for i in valid
            if parse_id_line(r1[i].id_line)[0] != parse_id_line(r2[i].id_line)[0]
        ]
        counts = (
            len(r1) - len(common),
            len(r2) - len(common),
            len(common) - len(valid),
            len(mismatched),
        )
        shorter_file = None if len(r1) == len(r2) else 1 if len(r1) < len(r2) else 2
        yield run.run_id, len(r1), len(r2), *counts, len(valid) - len(mismatched), min(
            mismatched, default=None
        ), shorter_file


def stream_pair_mates(tables):
    reads = {read.key: read for read in tables.reads if read.run.layout == "paired"}
    for (run_id, file_no, record_no), a in reads.items():
        if file_no == 1 and (b := reads.get((run_id, 2, record_no))):
            lag = (b.sent_at - a.sent_at) // timedelta(microseconds=1)
            yield run_id, record_no, a.name, b.name, a.name == b.name, max(
                a.sent_at, b.sent_at
            ), lag


def interleaved_templates(tables):
    reads = [read for read in tables.reads if read.run.layout == "interleaved"]
    for queue in group_by(reads, lambda read: read.key[:2]).values():
        while queue:
            size = 2 if len(queue) > 1 and queue[0].name == queue[1].name else 1
            yield queue[:size]
            del queue[:size]


def classify_interleaved(tables):
    for template in interleaved_templates(tables):
        if len(template) == 1:
            yield *template[0].key, template[0].name, 0, None
        else:
            yield *template[0].key, template[0].name, 1, template[1].record_no
            yield *template[1].key, template[1].name, 2, template[0].record_no


def assign_batches(tables, batch_bases=10_000):
    template_starts = {
        read.key: template[0].record_no
        for template in interleaved_templates(tables)
        for read in template
    }
    for run_id, reads in group_by(tables.reads, lambda read: read.run_id).items():
        groups = group_by(
            reads, lambda read: template_starts.get(read.key, read.record_no)
        )
        batches = {}
        offset = 0
        for _, group in sorted(groups.items()):
            batches.setdefault(offset // batch_bases, []).extend(group)
            offset += sum(len(read.seq) for read in group)
        for batch_no, batch in batches.items():
            record_nos = [read.record_no for read in batch]
            yield run_id, batch_no, min(record_nos), max(record_nos), len(batch), sum(
                len(read.seq) for read in batch
            )


@cache
def overlap_code(first, second):
    matrix = np.array(list(score_rows(first, second, OVERLAP_SCORES, local=True)))
    score, (end1, end2) = matrix.max(), np.unravel_index(matrix.argmax(), matrix.shape)
    if score < 50:
        return 1, None
    reverse_matrix = np.array(
        list(score_rows(first[:end1][::-1], second[:end2][::-1], OVERLAP_SCORES))
    )
    length1, length2 = np.argwhere(reverse_matrix == score)[0]
    start1, start2 = end1 - length1, end2 - length2
    sub_scores = [
        row.max()
        for i, row in enumerate(matrix)
        if abs(i - end1) > math.ceil(score / 5)
    ]
    overlaps = [
        (
            sum(
                substitution_score(*bases, OVERLAP_SCORES)
                for bases in zip(first[-size:], second)
            ),
            size,
        )
        for size in range(1, min(len(first), len(second)))
    ]
    (m, size), (m2, size2) = sorted(overlaps, key=lambda overlap: -overlap[0])[:2]
    reject_conditions = {
        2: start1 < start2,
        3: len(first) - end1 > len(second) - end2,
        4: 10 * max(sub_scores, default=0) >= 9 * score,
        5: length1 != length2,
        6: m < 50 or len(first) - size != start1 - start2,
        7: (
            m2 >= 50 and 10 * (m2 + 5 * (size - size2)) >= 9 * m
            if size2 < size
            else 10 * m2 >= 9 * m
        ),
    }
    return next(
        ((code, None) for code, applies in reject_conditions.items() if applies),
        (0, size),
    )


def classify_pair_overlaps(tables):
    for a, b in tables.pairs:
        yield a.run_id, a.record_no, *overlap_code(a.bases, revcomp(b.bases))


def merge_overlapping_pairs(tables):
    for a, b in tables.pairs:
        code, size = overlap_code(a.bases, revcomp(b.bases))
        if code == 0:
            first = list(zip(a.bases, a.scores))
            second = list(zip(revcomp(b.bases), b.scores[::-1]))
            consensus, error_sum = [], 0
            for (base1, q1), (base2, q2) in zip(first[-size:], second):
                if "N" in (base1, base2):
                    consensus.append((base2, q2) if base1 == "N" else (base1, q1))
                elif base1 == base2:
                    consensus.append((base1, max(q1, q2)))
                else:
                    consensus.append((base1 if q1 > q2 else base2, abs(q1 - q2)))
                    error_sum += 1 if min(q1, q2) < 3 else 2 * min(q1, q2)
            code = 8 if error_sum // 2 > 70 else 0
        if code == 0:
            bases, scores = zip(*first[:-size], *consensus, *second[size:])
            yield a.run_id, a.record_no, 0, a.name, 0, "".join(bases), encode_phred33(
                scores
            )
        else:
            yield from (
                (a.run_id, a.record_no, read.file_no, a.name, code, read.seq, read.qual)
                for read in (a, b)
            )


def merge_outcome_report(tables):
    outcomes = """merged low_score long_left_end long_right_end large_second_score gapped_overlap inconsistent_overlap
        tandem_overlap high_error_sum""".split()
    counts = Counter(
        (run_id, code)
        for run_id, _, mate, _, code, *_ in merge_overlapping_pairs(tables)
        if mate != 2
    )
    for run in (run for run in tables.seq_runs if run.layout == "paired"):
        yield from (
            (run.run_id, code, name, counts[run.run_id, code])
            for code, name in enumerate(outcomes)
        )


def parse_sequence_records(lines):
    """Yield (line_no, name, bases, qualities, is_valid) for each record in a FASTA, FASTQ or mixed file."""
    lines, i = [line.removesuffix("\r") for line in lines], 0
    while i < len(lines):
        header_idx, i, seq, qual = i, i + 1, "", None
        if not lines[header_idx].startswith((">", "@")):
            continue
        while i < len(lines) and not lines[i].startswith((">", "@", "+")):
            seq, i = seq + lines[i], i + 1
        if i < len(lines) and lines[i].startswith("+"):
            qual, i = "".join(lines[i + 1 : i + 2]), i + 2
            while i < len(lines) and len(qual) < len(seq):
                qual, i = qual + lines[i], i + 1
        name = parse_id_line(lines[header_idx])[0]
        is_qual_valid = qual is None or (
            len(qual) == len(seq) and all("!" <= char <= "~" for char in qual)
        )
        yield header_idx, name, seq, qual, bool(name and seq and is_qual_valid)


def count_kmers(sequences, k=19):
    kmers = (seq[pos : pos + k] for seq in sequences for pos in range(len(seq) - k + 1))
    return Counter(min(kmer, revcomp(kmer)) for kmer in kmers if "N" not in kmer)
