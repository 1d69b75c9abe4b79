"""Round-trip tests for WARC archives, cross-checked with the standard library's gzip module."""

import base64
import gzip
import hashlib
import random
from collections import Counter

from readflow.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def brute_force(pages):
    payloads = [
        (page_id, (html or "").encode()) for page_id, _, html in dict.fromkeys(pages)
    ]
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_target = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_target, payload


def read_warc_records(path):
    data = gzip.decompress(path.read_bytes())
    records = []
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
        records.append((fields, rest[:size]))
        data = rest[size + 4 :]
    return records


def read_resolved_archives(spark, archive_dir):
    return resolve_revisits(read_archives(spark, str(archive_dir)), with_payload=True)


def test_round_trip(spark, tmp_path):
    # Synthetic edge cases: a page that looks like a WARC record and a URL that attempts header injection.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nHTTP/1.1 " * 40
    htmls = [
        *EDGE_CASE_TEXTS,
        "a" * 999,
        "a" * 1000,
        "é" * 500,
        "é" * 499,
        warc_like_html,
    ] * 2 + ["<p>hot</p>" * 200] * 30
    pages = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    pages += [
        pages[-1],
        pages[9],
        (100, None, "a" * 1000),
        (None, "u", "a" * 1000),
        (101, "a b\r\nWARC-Type: x", "é"),
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)),
        str(archive_dir),
    )
    result_df = read_resolved_archives(spark, archive_dir)
    assert_same_rows(result_df.drop("url", "record_id").collect(), brute_force(pages))
    assert {row.url for row in result_df.where("page_id >= 100").collect()} == {
        "about:blank",
        "a%20b%0D%0AWARC-Type:%20x",
    }

    written_records = (
        record
        for path in archive_dir.glob("*.warc.gz")
        for record in read_warc_records(path)
    )
    records = {
        fields["WARC-Record-ID"]: (fields, block) for fields, block in written_records
    }
    type_counts = Counter(fields["WARC-Type"] for fields, _ in records.values())
    assert (
        type_counts["response"] + type_counts["revisit"] == len(set(pages))
        and type_counts["revisit"] > 30
    )
    for fields, block in (
        record for record in records.values() if record[0]["WARC-Type"] == "revisit"
    ):
        original = records[fields["WARC-Refers-To"]][0]
        assert (
            original["WARC-Type"] == "response"
            and original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
        )
        assert (
            len(block) < 100
            and fields["WARC-Block-Digest"] == f"sha1:{hashlib.sha1(block).hexdigest()}"
        )


def test_large_pages_are_written_to_multiple_files(spark, tmp_path):
    pages = [
        (page_id, "u", random.Random(page_id).randbytes(400_000).hex())
        for page_id in range(12)
    ]
    write_archives(
        create_df(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "many"),
        archive_bytes=1 << 20,
    )
    files = [read_warc_records(path) for path in (tmp_path / "many").glob("*.warc.gz")]
    assert len(files) >= 4 and all(
        records[0][0]["WARC-Type"] == "warcinfo" and len(records) <= 4
        for records in files
    )
    assert_same_rows(
        read_resolved_archives(spark, tmp_path / "many")
        .drop("url", "record_id")
        .collect(),
        brute_force(pages),
    )

    huge_page_df = spark.range(1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('0123456789', 1700000) AS html"
    )
    write_archives(huge_page_df, str(tmp_path / "huge"))
    assert [
        row.payload_bytes
        for row in read_resolved_archives(spark, tmp_path / "huge")
        .drop("payload")
        .collect()
    ] == [17_000_000]


def test_reads_third_party_archives(spark, tmp_path):
    def build_record(record_type, record_id, payload, block):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        fields = f"WARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        header = f"WARC/1.0\r\n{fields}content-type: application/http\r\ncontent-length: {len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    http_header = b"HTTP/1.0 200 OK\r\n\r\n"
    response = build_record("response", "a", b"\xff\x00", http_header + b"\xff\x00")
    revisits = build_record("revisit", "b", b"\xff\x00", http_header) + build_record(
        "revisit", "c", b"lost", http_header
    )
    (tmp_path / "plain.warc").write_bytes(revisits)
    # The second gzip member is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(response) + gzip.compress(response)[:60]
    )
    assert (
        read_archives(spark, str(tmp_path)).where("record_type = 'damaged'").count()
        == 1
    )
    payloads = {
        row.record_id: row.payload
        for row in read_resolved_archives(spark, tmp_path).collect()
    }
    assert payloads == {"urn:a": b"\xff\x00", "urn:b": b"\xff\x00", "urn:c": None}


def test_empty_input(spark, tmp_path):
    write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert read_resolved_archives(spark, tmp_path / "archives").collect() == []
