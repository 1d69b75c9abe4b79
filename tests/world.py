"""A small synthetic genome with reads, hits and alignments, designed to cover edge cases.

All data is generated for the tests, including the intentionally malformed records and lines.
"""

import random
import re
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from readflow.sources.tables import SCHEMAS
from tests.bruteforce.basics import orient_interval, normalize, orient, revcomp

START = datetime(2024, 3, 4, 5, 10, tzinfo=UTC)
# Step between record numbers and between line IDs, so that even a few rows span several blocks and output files.
STRIDE = 20_011
_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(path, name, rows):
    """Write rows (tuples, or dicts with a subset of columns) to Parquet using the named table's schema."""
    schema = pa.schema(
        (column, _TYPES[dtype])
        for column, dtype in re.findall(r"(\w+) (\w+)", SCHEMAS[name])
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir, **tables):
    """Write every table to ``output_dir``; omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_table(f"{output_dir}/{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


class SyntheticDataset:
    def __init__(self, seed=7):
        self.random = random.Random(seed)
        self.exons = self._catalogue()
        self.letters = self._genome()
        self.contigs = {
            name: normalize(raw_seq) for name, raw_seq in self.letters.items()
        }

    def write(self, output_dir):
        searched_reads, candidate_hits = self.stored_search()
        tables_with_duplicates = {
            "fastq_records": self.fastq_records(),
            "upload_lines": self.upload_lines(),
            "long_reads": self.long_reads(),
            "gene_exons": self.gene_exons(),
            "candidate_hits": candidate_hits,
            "sam_lines": self.sam_lines(),
            "exon_matches": self.exon_matches(),
        }
        for rows in tables_with_duplicates.values():
            rows += self.random.sample(rows, len(rows) // 15)
            self.random.shuffle(rows)
        return write_tables(
            output_dir,
            **tables_with_duplicates,
            seq_runs=self.seq_runs(),
            reference_lines=self.reference_lines(),
            alt_placements=self.alt_placements(),
            searched_reads=searched_reads,
            allele_exons=[
                (f"{allele}_{exon_no}", seq)
                for (allele, exon_no), seq in self.exons.items()
            ],
        )

    def bases(self, length):
        return "".join(self.random.choices("ACGT", k=length))

    def chance(self, probability):
        return self.random.random() < probability

    def mutate(self, seq, substitution_rate=0.0, indel_rate=0.0):
        mutated = []
        for base in seq:
            if self.chance(indel_rate):
                mutated.append(
                    self.random.choice(
                        ["", base + self.bases(self.random.choice([1, 1, 2, 3]))]
                    )
                )
            else:
                mutated.append(
                    self.random.choice("ACGT".replace(base, ""))
                    if self.chance(substitution_rate)
                    else base
                )
        return "".join(mutated)

    def _catalogue(self):
        exons = {}
        for gene in ("TG-A", "TG-B"):
            consensus_exons = [self.bases(length) for length in (45, 110, 120)]
            for allele in ("01:01", "01:02N", "02:01", "03:10"):
                for exon_no, seq in enumerate(consensus_exons, start=1):
                    if exon_no > 1 or allele != "03:10":
                        exons[f"{gene}*{allele}", exon_no] = self.mutate(
                            seq, 0.03 * (exon_no > 1)
                        )
        self.introns = {
            gene: [self.bases(60) for _ in range(4)] for gene in ("TG-A", "TG-B")
        }
        return exons

    def haplotype(self, allele):
        gene = allele.split("*")[0]
        exons = [
            self.exons.get((allele, exon_no), self.exons[f"{gene}*01:01", exon_no])
            for exon_no in (1, 2, 3)
        ]
        return "".join(
            part for pair in zip(self.introns[gene], [*exons, ""]) for part in pair
        )

    def _genome(self):
        repeat_seq = self.bases(90)
        motif = self.bases(23)
        hairpin = self.bases(20)
        chr1 = (
            self.bases(2040)
            + "N" * 14
            + "nnRÜ"
            + self.bases(1500).lower()
            + "N"
            + self.bases(11_000)
        )
        satellite = "AC" * 330 + "AG" + "AC" * 260
        repeats = "".join(
            self.bases(40) + orient(self.mutate(repeat_seq, 0.02), "+-"[n % 2])
            for n in range(34)
        )
        chr2 = (
            self.bases(500)
            + satellite
            + self.bases(400)
            + motif * 9
            + hairpin
            + revcomp(hairpin)
            + repeats
        )
        return {
            "chr1": chr1,
            "chr2": chr2 + chr1[6000:6400] + self.bases(300),
            "chr10": self.bases(700) + "N" * 4200 + self.bases(300),
            "chrG": self.bases(200)
            + self.haplotype("TG-A*01:01")
            + self.haplotype("TG-B*01:01")
            + self.bases(200),
            "empty": "",
            "tiny": "ACGTTGCA",
            "chr1_alt": self.bases(50)
            + self.mutate(chr1[8000:8300], 0.01)
            + self.bases(10)
            + chr1[8300:8600],
            "chr1_flip": revcomp(
                self.mutate(chr1[9000:9200], 0.02) + chr1[9230:9500] + self.bases(40)
            ),
            "novel_alt": self.bases(400),
            "TG-A*02:01": self.haplotype("TG-A*02:01"),
        }

    def reference_lines(self):
        files = {1: ["stray text before the first header"], 2: ["ACGT"]}
        for index, (name, raw_seq) in enumerate(self.letters.items()):
            lines, width = files[1 + (index > 2)], {"chr2": 10**6, "chrG": 7}.get(
                name, 61
            )
            lines.append(
                f">{name}" + ["", " assembled  v1>v2", "\trévision\r", " "][index % 4]
            )
            lines += [
                raw_seq[pos : pos + width] + "\r" * (index == 2)
                for pos in range(0, len(raw_seq), width)
            ] + [""]
        files[1][5] = files[1][5][:9] + " \t" + files[1][5][9:]
        files[2] += [
            ">chr1 a second record of this name",
            self.bases(70),
            "> nameless",
            self.bases(70),
        ]
        return [
            (file_id, 1000 * i, text)
            for file_id, lines in files.items()
            for i, text in enumerate(lines)
        ]

    def alt_placements(self):
        return [
            (1, "chr1_alt", 0, "chr1", 8001, "50S300M10I300M"),
            (2, "chr1_flip", 16, "chr1", 9001, "200M30D270M40H"),
            (3, "chr1_alt", 2048, "chr2", 101, "60M600H"),
            (4, "novel_alt", 4, None, None, None),
            (5, "TG-A*02:01", 0, "chrG", 201, "515M"),
            (6, "TG-B*09:09", 0, "chrG", 716, "515M"),
            (7, "retired_alt", 0, "chr1", 0, "10M"),
        ]

    def gene_exons(self):
        spans = [(60, 105), (165, 275), (335, 455)]
        loci = [("chrG", 200, "TG-A"), ("chrG", 715, "TG-B"), ("TG-A*02:01", 0, "TG-A")]
        rows = [
            (c, pos + start, pos + end, gene, i + 1)
            for c, pos, gene in loci
            for i, (start, end) in enumerate(spans)
        ]
        for _ in range(40):
            start, gene = self.random.randrange(7000), f"G{self.random.randrange(8)}"
            rows.append(
                (
                    self.random.choice(["chr1", "chr2"]),
                    start,
                    start + self.random.randrange(400),
                    gene,
                    1,
                )
            )
        edge_cases = [
            ("chr1", 4090, 4200, "G1", None),
            ("chr1", 4090, 4200, "G1", 3),
            ("chr1", -5, 900, "G2", 1),
        ]
        return (
            rows
            + edge_cases
            + [
                ("chr1", 0, 9000, None, 1),
                ("CHR1", 0, 900, "G3", 1),
                ("chr2", 3000, 10**15, "HUGE", 1),
            ]
        )

    def seq_runs(self):
        def make_run(run_id, layout, aligner=None, **settings):
            group = {
                "read_group": rf"@RG\tID:g{run_id}\tSM:s",
                "library_name": f"lib{run_id % 3}",
            }
            return (
                dict(
                    run_id=run_id,
                    sample_name=f"s{run_id % 2}",
                    layout=layout,
                    aligner=aligner,
                )
                | group
                | settings
            )

        return [
            make_run(
                1,
                "paired",
                "mem",
                trim_quality=20,
                drop_unchaste=True,
                n_splits=3,
                sort_reads=True,
            ),
            make_run(
                2,
                "single",
                barcode_len=6,
                quality_offset=64,
                trim_quality=15,
                single_file=True,
            ),
            make_run(
                3,
                "interleaved",
                "backtrack",
                drop_unchaste=True,
                read_group="@RG\tSM:é\\\\x\\q\tID:a b\\nrest\\",
            ),
            make_run(
                4,
                "paired",
                "backtrack",
                quality_offset=64,
                drop_unchaste=True,
                barcode_len=-1,
                n_splits=0,
            ),
            make_run(
                5, "paired", "sw", insert_mean=150.0, library_name=None, read_group=None
            ),
            make_run(
                6, "single", "backtrack", trim_quality=0, read_group=r"@RG\tSM:no_id"
            ),
            make_run(7, "single", "MEM"),
            make_run(8, "mate-pair"),
            make_run(9, "paired", n_splits=-1),
            make_run(10, "paired", read_group="@RG\\tID:" + "é" * 128),
            make_run(11, "paired"),
            make_run(
                12, "paired", insert_mean=260.0, insert_std=30.0, library_name=None
            ),
            make_run(13, "paired"),
            make_run(14, "paired"),
        ]

    def fragment(self, size):
        """Sample a (contig, start, sequence) fragment, weighted toward repeats, ALT contigs and genes."""
        weights = {
            "chr1": 9,
            "chr2": 6,
            "chr10": 0.3,
            "chrG": 1,
            "chr1_alt": 1,
            "chr1_flip": 1,
            "novel_alt": 0.4,
        }
        (name,) = self.random.choices([*weights, "TG-A*02:01"], [*weights.values(), 1])
        start = self.random.randrange(max(1, len(self.contigs[name]) - size))
        return name, start, self.contigs[name][start : start + size]

    def sequenced(self, seq):
        seq = self.mutate(
            seq,
            self.random.choice([0, 0, 0.01, 0.02, 0.07]),
            self.random.choice([0, 0, 0, 0.01]),
        )
        if self.chance(0.08):
            seq = seq[: len(seq) // 2] + self.random.choice(
                [self.fragment(45)[2], self.bases(30), "NN" + seq[-20:]]
            )
        return (
            seq.lower()
            if self.chance(0.05)
            else seq.replace("GA", "GY", self.chance(0.05))
        )

    def fastq_records(self):
        rows = []

        def add_record(run_id, file_no, index, header, seq, **fields):
            offset = 59 if run_id in (2, 4) else 33
            quals = [
                self.random.randrange(20 if len(seq) - pos < 15 else 41)
                for pos in range(len(seq or ""))
            ]
            sent_at = START + timedelta(
                minutes=index, hours=self.random.choice([0, 0, 9]) * file_no
            )
            record = (
                dict(
                    id_line=f"@{header}",
                    seq=seq,
                    aux="+",
                    qual="".join(chr(offset + q) for q in quals),
                )
                | fields
            )
            rows.append(
                dict(
                    run_id=run_id,
                    file_no=file_no,
                    record_no=index * STRIDE,
                    sent_at=sent_at,
                )
                | record
            )

        def simulate_pair(size, length):
            insert = orient(
                self.fragment(max(20, int(self.random.gauss(size, size / 10))))[2],
                self.random.choice("+-"),
            )
            mate_seq = (
                self.fragment(length)[2]
                if self.chance(0.05)
                else revcomp(insert)[:length]
            )
            return self.sequenced(insert[:length]), self.sequenced(mate_seq)

        comments = [" 1:N:0:AC"] * 8 + ["", " ", " 1:Y:0", "\tBC:Z:ACGT", " a:b:Y"]
        dup_pair = simulate_pair(280, 80)
        for run_id, n_pairs, size, length in (
            (1, 90, 280, 80),
            (4, 70, 200, 50),
            (5, 60, 140, 100),
        ):
            for index in range(n_pairs):
                for file_no, seq in enumerate(
                    dup_pair if index % 30 == 3 else simulate_pair(size, length),
                    start=1,
                ):
                    add_record(
                        run_id,
                        file_no,
                        index,
                        f"p{index % 85}/{file_no}{self.random.choice(comments)}",
                        seq,
                    )
        for index in range(0, 100, 2):
            name = "streak" if 20 <= index < 34 else f"i{index}"
            for mate, seq in enumerate(
                simulate_pair(250, 76)[: 1 if self.chance(0.2) else 2]
            ):
                add_record(
                    3,
                    1,
                    index + mate,
                    f"{name}/2{self.random.choice(comments)}",
                    seq,
                    aux="+" * (index != 24),
                )
        for run_id, lengths in (
            (2, [106] * 5 + [250, 6, 7]),
            (6, [36] * 4 + [17, 18, 21, 26, 33, 45, 64, 16]),
        ):
            for index in range(80):
                seq = orient(
                    self.fragment(self.random.choice(lengths))[2],
                    self.random.choice("+-"),
                )
                add_record(
                    run_id,
                    1,
                    index,
                    f"s{index}{self.random.choice(comments)}",
                    self.sequenced(seq),
                )

        chr1 = self.contigs["chr1"]
        chr2 = self.contigs["chr2"]
        edge_cases = [
            chr2[470:570],
            chr2[700:760],
            chr2[1130:1230],
            revcomp(chr2[1120:1175]),
            chr2[1640:1720],
        ]
        edge_cases += [
            self.bases(9) + chr1[:70],
            chr1[-60:] + self.bases(3),
            chr1[2000:2100],
            chr1[3520:3590],
            "N" * 40,
        ]
        edge_cases += [
            chr2[2090:2190],
            chr2[2270:2340],
            chr1[500:560] + chr1[590:660],
            chr1[6100:6200],
            self.bases(80),
        ]
        edge_cases += [
            chr1[700:708] + chr1[709:722],
            chr1[800:807] + "TT" + chr1[807:818],
            chr1[900:940] + chr1[942:990],
        ]
        for index, seq in enumerate(edge_cases):
            add_record(
                7,
                1 + index % 2,
                index // 2,
                ["/1", "x/9", "@y", "z/12"][index % 4],
                seq,
            )
        malformed = [
            dict(seq=None),
            dict(id_line="@ x"),
            dict(id_line="x"),
            dict(aux="-"),
            dict(seq="", qual=""),
        ]
        for index, fields in enumerate(
            [*malformed, dict(qual="III"), dict(qual="II é")], start=100
        ):
            add_record(1, 1, index, "broken", **(dict(seq="ACGT") | fields))
            add_record(1, 2, index, "broken", "ACGT")
        for file_no, index, name in (
            (1, 110, "a"),
            (2, 110, "b"),
            (1, 111, "b"),
            (2, 112, "c"),
            (3, 5, "p5"),
        ):
            add_record(1, file_no, index, name, chr1[:50])
        for run_id in (8, 9, 99):
            add_record(run_id, 1, 0, "stray", "ACGTÜ" * 5)
        return rows

    def upload_lines(self):
        records = [
            [f"@u{n % 9}/1 c{n}\r", self.bases(8), "+", "@IIIIIII"[: 8 - (n == 4)]]
            for n in range(12)
        ]
        fasta = [
            "junk",
            ">a one",
            "AC gt",
            "",
            "N",
            ">b",
            "ACG",
            ">a",
            "T",
            ">c",
            "AC",
            ">d",
            "A",
            ">e",
            ">f\r",
            "A",
            ">",
        ]
        quals = [
            ">c",
            "1 94",
            ">b",
            "1 2",
            ">a",
            " 0 93\t7",
            "007 12\r",
            ">e",
            ">f",
            "x",
            ">a",
            "1",
        ]
        files = {
            "lane 1+é.fastq": [line for record in records for line in record][:-1],
            "_hidden.fastq": [*records[0], "", *records[1]],
            "plate.fasta": fasta,
            "plate.qual": quals,
            "lonely.fasta": [">a", "ACGT"],
        }
        return [
            (name, line_no, text)
            for name, lines in files.items()
            for line_no, text in enumerate(lines)
        ]

    def long_reads(self):
        chr1, rows = self.contigs["chr1"], []

        def add_read(read_type, seq, donor=None):
            qual = None if read_type == "assembly" or seq is None else "5" * len(seq)
            rows.append((len(rows) + 1, f"m{len(rows)}", donor, read_type, seq, qual))

        error_rates = {
            "capillary": (0.01, 0.004),
            "single_molecule": (0.02, 0.07),
            "pore": (0.05, 0.05),
            "assembly": (0.002, 0),
        }
        for read_type, rates in error_rates.items():
            for size in (5, 60, 300, 500, 800, 1200):
                add_read(
                    read_type,
                    orient(
                        self.mutate(self.fragment(size)[2], *rates),
                        self.random.choice("+-"),
                    ),
                )
            add_read(
                read_type,
                self.mutate(
                    chr1[4000:4500] + revcomp(chr1[10_000:10_300]) + self.bases(60),
                    *rates,
                ).lower(),
            )
            add_read(read_type, self.mutate(self.contigs["chr2"][300:2400], *rates))
        add_read(
            "assembly",
            chr1[11_000:11_400]
            + revcomp(chr1[11_400:11_600])
            + chr1[11_600:12_000]
            + chr1[12_060:12_400],
        )
        add_read("assembly", chr1[3600:3700] + self.bases(10_200) + chr1[13_900:14_000])
        add_read("pore", "")
        add_read("pore", None)
        self.genotypes = {
            (1, "TG-A"): ("01:01", "02:01"),
            (1, "TG-B"): ("02:01", "02:01"),
            (2, "TG-B"): ("01:02N", "03:10"),
        }
        for (donor, gene), alleles in self.genotypes.items():
            for allele, strand in zip(alleles, "+-"):
                add_read(
                    "assembly",
                    orient(self.haplotype(f"{gene}*{allele}"), strand),
                    donor,
                )
        return rows

    def stored_search(self):
        reads, hits = [], []

        def add_hit(read_id, contig, strand, ref, query, score, is_origin):
            extras = [
                self.random.choice(values)
                for values in ([None] * 6 + [0, 45], [None, 1, 3, 4], [1, 1, 1, 2])
            ]
            hits.append(
                (
                    len(hits) + 1,
                    read_id,
                    contig,
                    strand,
                    *ref,
                    *query,
                    score,
                    *extras,
                    is_origin,
                )
            )

        def add_read(run_id, template_no, mate, contig, start, strand):
            ref_seq = self.contigs[contig][start : start + 80]
            seq = orient(
                self.mutate(ref_seq, 0.02, self.random.choice([0, 0, 0.02])), strand
            )
            read_id = len(reads) + 1
            qual = self.random.choice([("ABCDE" * 30)[: len(seq)]] * 6 + [None, "II"])
            repeat_frac = self.random.choice([0.0] * 4 + [0.25, None, 1.5])
            reads.append(
                (
                    read_id,
                    run_id,
                    template_no,
                    mate,
                    f"t{template_no}",
                    seq.replace("TTG", "tNg"),
                    qual,
                    repeat_frac,
                )
            )
            label = None if template_no % 4 == 1 else True
            length = min(len(seq), len(ref_seq))
            for left, right in self.random.choice(
                [[(0, length)]] * 8 + [[(0, 38), (41, length)], [(9, length)], []]
            ):
                intervals = (start + left, start + right), orient_interval(
                    left, right, len(seq), strand
                )
                score = right - left - self.random.choice([0, 5, 10])
                for penalty in self.random.choice([[0]] * 5 + [[0, 0], [0, 2]]):
                    add_hit(read_id, contig, strand, *intervals, score - penalty, label)
            for _ in range(
                self.random.choice([0] * 9 + [1, 2, 5, 60 * (template_no == 7)])
            ):
                left = self.random.choice([0, 0, 10, 45])
                decoy = self.fragment(80)
                rname, pos = (
                    (contig, max(0, start + self.random.randint(-60, 60)))
                    if self.chance(0.4)
                    else decoy[:2]
                )
                ref = (pos, pos + length - left + self.random.randint(-3, 3))
                score = self.random.randint(19, 80 - left)
                add_hit(
                    read_id,
                    rname,
                    self.random.choice([strand, "+"]),
                    ref,
                    (left, length),
                    score,
                    label and False,
                )

        for run_id, n_pairs, size, strands in (
            (11, 110, 300, "+-"),
            (12, 30, 260, "+-"),
            (13, 40, 400, "-+"),
            (14, 6, 200, "++"),
        ):
            for template_no in range(n_pairs):
                contig, start, insert = self.fragment(int(self.random.gauss(size, 25)))
                ends = [(start, strands[0]), (start + len(insert) - 80, strands[1])][
                    :: self.random.choice([1, -1])
                ]
                for mate, end in zip(
                    self.random.choice([(1, 2)] * 12 + [(0,), (2,)]), ends
                ):
                    add_read(run_id, template_no, mate, contig, *end)
        for read_id, contig, strand, ref, query in (
            (10**6, "chr1", "+", (0, 50), (0, 50)),
            (1, None, "+", (0, 50), (0, 50)),
            (1, "chr1", "?", (0, 50), (0, 50)),
            (2, "chr1", "+", (-1, 50), (0, 50)),
            (2, "chr1", "+", (0, 50), (0, 500)),
            (3, "chr1", "+", (0, 50), (0, None)),
            (3, "nowhere", "+", (0, 50), (0, 50)),
            (4, "tiny", "-", (0, 50), (0, 50)),
            (5, "chr1", "-", (1900, 4300), (0, 50)),
            (6, "tiny", "+", (2, 3), (0, 50)),
        ):
            add_hit(read_id, contig, strand, ref, query, 90, None)
        return reads, hits

    def sam_lines(self):
        rows, ids = [], count(STRIDE, STRIDE)

        def add_line(run_id, shard_no, text, hours=0):
            rows.append(
                (
                    next(ids),
                    run_id,
                    shard_no,
                    text,
                    START + timedelta(hours=hours, minutes=len(rows) % 40),
                )
            )

        def make_line(name, flag, contig, start, cigar="60M", score=None):
            length = sum(map(int, re.findall("([0-9]+)[MIS]", cigar))) or 60
            seq = self.mutate(
                (self.contigs.get(contig, "")[start:] + self.bases(90))[:length], 0.02
            ).replace("AAC", "aRc")
            seq, qual = self.random.choice(
                [(seq, ("ABCDEFG" * 20)[:length])] * 10 + [(seq, "*"), ("*", "*")]
            )
            tags = [
                f"NM:i:{self.random.randrange(4)}",
                f"AS:i:{score or self.random.choice([60, 55, 48, 35])}",
            ]
            tags = self.random.choice(
                [tags] * 8 + [[], ["NM:i:-1", *tags], ["junk", "RG:Z:", tags[1]]]
            )
            tags += self.random.sample(
                ["XS:i:55", "RG:Z:g", "pa:f:0.9", "pa:f:1.0", "pa:f:.5"], 2
            )
            lifted_loci = [
                ("chr1_alt", start - 7950),
                ("chr1", start + 7950),
                ("chrG", start + 200),
                ("TG-A*02:01", start - 200),
            ]
            xa_loci = [locus for locus in lifted_loci if locus[1] >= 0] + [
                self.fragment(60)[:2] for _ in range(2)
            ]
            if self.chance(0.45):
                cigars = ["60M"] * 4 + ["30M2I28M", "5S50M3D5M", "0M"]
                entries = [
                    f"{c},{self.random.choice('+-')}{pos + 1},{self.random.choice(cigars)},2"
                    for c, pos in xa_loci
                ]
                tags.append(
                    "XA:Z:"
                    + ";".join(
                        self.random.sample(
                            entries, self.random.randint(1, len(entries))
                        )
                    )
                    + ";"
                )
            mapq = self.random.choice([60] * 6 + [0, 19, 20])
            return "\t".join(
                map(
                    str,
                    [
                        name,
                        flag,
                        contig,
                        start + 1,
                        mapq,
                        cigar,
                        "=",
                        7,
                        -9,
                        seq,
                        qual,
                        *tags,
                    ],
                )
            )

        cigars = ["60M"] * 8 + ["5S55M", "30M2D25M5S", "3H20M1I39M", "2D30M500N30M1D"]
        for run_id, shard_no, n_templates in (
            (11, 1, 70),
            (11, 0, 60),
            (12, 2, 40),
            (14, 0, 25),
            (77, 0, 8),
        ):
            for header in (
                "@HD\tVN:1.6",
                "@SQ\tSN:chr1\tLN:1",
                f"@RG\tID:g{run_id}",
                f"@PG\tID:shard{shard_no}",
            ):
                add_line(run_id, shard_no, header)
            for index in range(n_templates):
                name, hours = f"q{shard_no}.{index % 55}", self.random.choice(
                    [1] * 8 + [-3, 8, 20]
                )
                contig, start, insert = self.fragment(int(self.random.gauss(250, 20)))
                if index % 9 == 0:
                    contig, start, insert = "chr1", 4050, "N" * 250
                flags = self.random.choice(
                    [(99, 147), (163, 83)] * 5
                    + [(0,), (1040,), (73, 133), (611, 147), (20,)]
                )
                for flag, pos in zip(flags, (start, start + len(insert) - 60)):
                    add_line(
                        run_id,
                        shard_no,
                        make_line(
                            name,
                            flag,
                            contig,
                            pos,
                            "*" if flag & 4 else self.random.choice(cigars),
                        ),
                        hours,
                    )
                    for flag_mask in self.random.choice(
                        [[]] * 6 + [[2048], [2048, 2064], [256] * 2, [272] * 9, [0]]
                    ):
                        locus = (
                            ("chr1_alt", max(0, pos - 7950) % 600)
                            if self.chance(0.3)
                            else self.fragment(60)[:2]
                        )
                        cigar = self.random.choice(["30H30M", "30M30S", "60M", "60M"])
                        add_line(
                            run_id,
                            shard_no,
                            make_line(name, flag & 0xD1 ^ flag_mask, *locus, cigar),
                            hours,
                        )
        valid_fields = make_line("odd", 0, "chr1", 2030).split("\t")[:9] + [
            "A" * 60,
            "*",
        ]
        for pos, value in (
            (1, "65536"),
            (3, "-1"),
            (4, "256"),
            (5, "60="),
            (5, "59M"),
            (8, "+1"),
            (10, "II"),
            (0, ""),
        ):
            add_line(
                12, 3, "\t".join([*valid_fields[:pos], value, *valid_fields[pos + 1 :]])
            )
        for text in (
            "",
            "too\tshort",
            "\t".join(valid_fields),
            "\t".join(valid_fields),
            "u\t4\t*\t0\t0\t*\t=\t0\t0\tACGT\t*",
        ):
            add_line(12, 3, text)
        for contig, start in (
            ("nowhere", 5),
            ("tiny", 0),
            ("chr10", 690),
            ("chr10", 2040),
            ("chr1", 3499),
        ):
            add_line(12, 3, make_line(f"edge-{contig}{start}", 16, contig, start))
        for index, start in enumerate([8100, 8100, 8400, 7000]):
            add_line(12, 3, make_line(f"haplo{index}", 0, "chr1", start) + "\tpa:f:0.8")
            add_line(12, 3, make_line(f"haplo{index}", 2048, "chr1_alt", 160))
            add_line(
                12,
                3,
                make_line(f"haplo{index}", 2048 + 256 * index % 512, "chr1_alt", 450),
            )
        return rows

    def exon_matches(self):
        rows = [
            (1, "spike_control", 0, "u1", 500, 1, "50M", 0),
            (1, "TG-A*01:01_x", 0, "u1", 500, 1, "50M", 0),
        ]
        for donor in range(1, 15):
            genotype = self.random.choices(["01:01", "01:02N", "02:01", "03:10"], k=2)
            for (allele, exon), seq in self.exons.items():
                name, length = f"{allele}_{exon}", len(seq)
                if self.chance(0.05):
                    rows.append((donor, name, 4, None, None, None, None, None))
                    continue
                for contig, contig_allele in enumerate(
                    [*genotype, "related"][: 2 + donor % 2]
                ):
                    nm = (
                        0
                        if allele.endswith(contig_allele) or exon == 1
                        else self.random.choice([None, 1, 2, 3, 9, -1][donor % 3 :])
                    )
                    contig = f"{allele[:4]}u{contig}"
                    if contig_allele == "related":
                        rows += [
                            (donor, name, 0, contig, 600, 90, f"{length - 10}M10S", nm)
                        ] * (exon != 3 or donor > 8)
                        rows += [
                            (
                                donor,
                                name,
                                0,
                                contig + "x",
                                60,
                                1,
                                f"{length - 60}S60M",
                                nm,
                            )
                        ] * (exon == 2)
                    elif exon == 2 and donor % 4 == 0:
                        rows.append(
                            (donor, name, 0, contig, 600, 531, f"70M{length - 70}S", nm)
                        )
                        rows.append(
                            (
                                donor,
                                name,
                                16,
                                contig + "b",
                                45,
                                1,
                                f"45M{length - 45}H",
                                nm,
                            )
                        )
                    else:
                        rows.append(
                            (
                                donor,
                                name,
                                0,
                                contig,
                                600 if self.chance(0.97) else 100,
                                100 * exon,
                                f"{length}M",
                                nm,
                            )
                        )
        return rows
