"""Single-node SQL equivalents (DuckDB dialect) of selected queries, over views named after the input tables."""

_RECORDS = r"""
    records AS (
        SELECT DISTINCT run_id, file_no, record_no, seq, qual, layout,
            CASE WHEN id_line IS NULL OR seq IS NULL OR aux IS NULL OR qual IS NULL THEN 'missing_line'
                 WHEN NOT regexp_matches(id_line, '^@[^ \t]') THEN 'bad_header'
                 WHEN NOT starts_with(aux, '+') THEN 'bad_separator'
                 WHEN seq = '' THEN 'empty_sequence'
                 WHEN length(seq) != length(qual) THEN 'length_mismatch'
                 WHEN regexp_matches(qual, '[^!-~]') THEN 'bad_quality' END AS reason,
            regexp_replace(regexp_extract(id_line, '^@([^ \t]*)', 1), '(.)/[0-9]$', '\1') AS read_name
        FROM fastq_records LEFT JOIN seq_runs USING (run_id)),
    reads AS (SELECT * FROM records WHERE reason IS NULL),
    pairs AS (
        SELECT run_id, record_no, row_number() OVER (PARTITION BY run_id ORDER BY record_no) - 1 AS pair_no, read_name,
            a.seq AS seq1, a.qual AS qual1, b.seq AS seq2, b.qual AS qual2
        FROM reads a JOIN reads b USING (run_id, record_no, read_name)
        WHERE a.layout = 'paired' AND a.file_no = 1 AND b.file_no = 2)"""

_HITS = """
    hits AS (
        SELECT DISTINCT h.*, coalesce(contig IS NOT NULL AND strand IN ('+', '-') AND score > 0 AND q_start >= 0
            AND q_start < q_end AND q_end <= length(seq) AND ref_start >= 0 AND ref_start < ref_end, false) AS usable
        FROM candidate_hits h JOIN searched_reads USING (read_id)),
    findings AS (
        SELECT read_id, score, min(hit_id) AS hit_id, count(*) AS n_copies,
            bool_or(scan_no != 2) AS by_forward, bool_or(scan_no = 2) AS by_backward
        FROM hits WHERE usable GROUP BY read_id, contig, strand, ref_start, ref_end, q_start, q_end, score)"""

INPUT_SIZE_REPORT = """
    SELECT file_name, count(*) AS n_lines, CAST(sum(size + 1) AS BIGINT) AS n_bytes, max(size) AS longest_line,
        CAST(sum(size + 1) AS DOUBLE) / sum(sum(size + 1)) OVER () AS byte_share
    FROM (SELECT DISTINCT file_name, line_no, strlen(line_text) AS size FROM upload_lines) GROUP BY file_name"""

FASTQ_REJECTS = f"""
    WITH {_RECORDS}
    SELECT run_id, file_no, record_no, reason,
        CAST(length(seq) AS INT) AS seq_len, CAST(length(qual) AS INT) AS qual_len
    FROM records WHERE reason IS NOT NULL"""

PAIR_MATES = f"WITH {_RECORDS} SELECT * FROM pairs"

INTERLEAVE_MATES = f"""
    WITH {_RECORDS}
    SELECT run_id, 2 * pair_no + file_no - 1 AS out_no, record_no, file_no,
        concat_ws(chr(10), concat('@', read_name, '/', file_no), seq, '+', qual) AS record_text
    FROM pairs JOIN reads USING (run_id, record_no, read_name) WHERE file_no IN (1, 2)"""

PAIR_MATES_BY_NAME = f"""
    WITH {_RECORDS},
    copies AS (
        SELECT *, CAST(row_number() OVER (PARTITION BY run_id, file_no, read_name ORDER BY record_no) AS INT) AS copy_no
        FROM reads WHERE layout = 'paired')
    SELECT run_id, read_name, copy_no, a.record_no AS record_no1, b.record_no AS record_no2,
        CASE WHEN b.record_no IS NULL THEN 'only_first' WHEN a.record_no IS NULL THEN 'only_second'
             WHEN a.record_no = b.record_no THEN 'in_step' ELSE 'shifted' END AS status
    FROM (SELECT * FROM copies WHERE file_no = 1) a
    FULL JOIN (SELECT * FROM copies WHERE file_no = 2) b USING (run_id, read_name, copy_no)"""

ATTACH_HITS = f"""
    WITH {_HITS},
    counts AS (
        SELECT read_id, read_name, max(score) AS best_score, count(*) FILTER (WHERE place = 1) AS n_best,
            count(*) FILTER (WHERE place > 1) AS n_other, count(*) FILTER (WHERE score >= 30) AS n_reportable
        FROM searched_reads
        LEFT JOIN (SELECT *, rank() OVER (PARTITION BY read_id ORDER BY score DESC) AS place FROM findings)
            USING (read_id)
        GROUP BY read_id, read_name)
    SELECT read_id, read_name, best_score, n_best, n_other,
        CASE n_best WHEN 0 THEN 'N' WHEN 1 THEN 'U' ELSE 'R' END AS hit_type, n_reportable,
        (SELECT count(*) FROM hits WHERE NOT usable AND hits.read_id = counts.read_id) AS n_unusable
    FROM counts"""

SCAN_SUPPORT = f"""
    WITH {_HITS}
    SELECT hit_id, read_id, CAST(n_copies AS INT) AS n_copies,
        CASE WHEN NOT bool_or(by_backward) OVER (PARTITION BY read_id) THEN 0
             ELSE CAST(by_forward AS INT) + 2 * CAST(by_backward AS INT) END AS support
    FROM findings"""

MERGE_SAM_SHARDS = """
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY shard_no, line_id) - 1 AS line_no, line_text
    FROM (SELECT DISTINCT *, min(shard_no) OVER (PARTITION BY run_id) AS first_shard FROM sam_lines)
    WHERE shard_no = first_shard OR NOT starts_with(line_text, '@')"""
