"""Read and write deduplicated WARC 1.1 archives, which store a payload once and its duplicates as revisit records.

Both paths shuffle only *headers* by payload digest and aggregate map-side first, so even a page that makes up a
third of a crawl causes no skew. I/O uses Spark's built-in reader and writer, so archives can live in any storage
that Spark supports, and failed or retried tasks leave no partial or duplicate files.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.llm.kernels import warc
from readflow.llm.text import deduplicate_by_key, use_small_batches
from readflow.sources.storage import (
    list_children,
    hadoop_path,
    materialize,
    scratch_scope,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INFO_FIELDS = "software: readflow\r\nformat: WARC File Format 1.1\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    archive_bytes: int = 32 << 20,
    compression_level: int = 3,
) -> None:
    """Write a record for each (page_id, url, html) into ``.warc.gz`` files in a new ``folder``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest page_id becomes a
    response record and the rest become revisit records that refer to it. Smaller payloads are always stored. All
    headers are generated, using the capture ``date`` (default: now) and page_id as WARC-Page-ID. Each record is a
    separate gzip member. Each file starts with a warcinfo record and is limited to roughly ``archive_bytes``.

    Null html becomes an empty payload, and a null url becomes about:blank. A null page_id is omitted from the header
    and sorts lowest. Spaces and control characters in a url are percent-encoded. Duplicate rows are written once,
    and page_id ties are broken by record id. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    warc_date = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = _build_captures(pages, warc_date)
    use_small_batches(spark)
    with scratch_scope(spark):
        headers = materialize(captures.drop("payload"), "headers").where(
            F.col("payload_bytes") >= min_revisit_bytes
        )
        revisits = materialize(_find_revisits(headers), "revisits")
        records = deduplicate_by_key(captures, "record_id").join(
            revisits, "record_id", "left"
        )
        chunks_per_file = math.ceil(archive_bytes / warc.CHUNK_BYTES)
        compress = partial(
            warc.compress,
            info=_warcinfo_template(warc_date),
            chunks_per_file=chunks_per_file,
            level=compression_level,
        )
        chunks = records.select(
            _serialize_record(warc_date).alias("record")
        ).mapInArrow(compress, "chunk binary")
        # Casting binary to string preserves the raw bytes.
        writer = chunks.select(F.col("chunk").cast("string")).write.option(
            "maxRecordsPerFile", chunks_per_file
        )
        writer.text(folder, compression="none", lineSep="\0")
    for name in list_children(spark, folder, r"part-.*\.txt"):
        file_system, part_path = hadoop_path(spark, f"{folder}/{name}")
        if not file_system.rename(
            part_path,
            hadoop_path(spark, f"{folder}/{name.removesuffix('.txt')}.warc.gz")[1],
        ):
            raise OSError(f"could not give {folder}/{name} its extension")


def read_archives(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``paths``, returning one row per record.

    The columns are archive, record_type, record_id, page_id, url, date, stated_digest (the header's SHA-1 in hex),
    refers_to_id, http_header and payload. Each file is read in full by a single task, so it must be under 2 GB. A
    corrupt file yields the records before the corruption, followed by a row with record_type "damaged".
    """

    def get_field(name: str, value_pattern: str = r"<?(.*?)>?") -> Column:
        return F.nullif(
            F.regexp_extract(
                "header", rf"(?di)\n{name}:[ \t]*{value_pattern}[ \t]*\r?\n", 1
            ),
            F.lit(""),
        )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(list(paths))
    )
    schema = "archive string, header string, http_header string, payload binary"
    fields = to_aliased_columns(
        record_type=F.when(F.col("header").isNull(), "damaged").otherwise(
            get_field("WARC-Type")
        ),
        record_id=get_field("WARC-Record-ID"),
        page_id=get_field("WARC-Page-ID").try_cast("bigint"),
        url=get_field("WARC-Target-URI"),
        date=get_field("WARC-Date").try_cast("timestamp"),
        stated_digest=F.lower(
            get_field("WARC-Payload-Digest", r"sha1:(\p{XDigit}{40})")
        ),
        refers_to_id=get_field("WARC-Refers-To"),
    )
    records = files.select("path", "content").mapInArrow(warc.split_archives, schema)
    return records.select("archive", *fields, "http_header", "payload")


def resolve_revisits(records: DataFrame, with_payload: bool = False) -> DataFrame:
    """Return the response and revisit records from ``read_archives`` with the size and SHA-1 of their full payload.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to (the page_id of a revisit's
    response), url, record_id, and payload if ``with_payload`` is set. A revisit resolves to the record it references
    if that payload matches the stated digest, and otherwise falls back to the response with that digest and the
    largest page_id. Unresolved revisits get nulls. Digests and sizes come from the stored bytes, never from a header.
    """
    payload_cols = ["payload_bytes", "payload_digest", *["payload"] * with_payload]
    enriched = records.withColumns(
        to_column_map(
            payload_bytes="bigint(length(payload))", payload_digest="sha1(payload)"
        )
    )
    header_cols = ["record_type", "url", "record_id"]
    stored = materialize(
        enriched.select(
            "page_id", *header_cols, "stated_digest", "refers_to_id", *payload_cols
        ),
        "records",
    )
    responses, revisits = (
        stored.where(F.col("record_type") == kind) for kind in ("response", "revisit")
    )

    # Index each response under its digest twice: by record id, and by an empty id as the fallback for unknown ids.
    response_lookup = responses.selectExpr(
        "payload_digest AS stated_digest",
        "explode(array(record_id, '')) AS refers_to_id",
        f"struct(page_id, {', '.join(payload_cols)}) AS named",
    )
    revisit_keys = revisits.selectExpr(
        "stated_digest", "explode(array(refers_to_id, '')) AS refers_to_id"
    ).distinct()
    join_keys = ["stated_digest", "refers_to_id"]
    latest = response_lookup.groupBy(*join_keys).agg(F.max("named").alias("named"))
    originals = materialize(
        latest.join(materialize(revisit_keys, "wanted"), join_keys, "left_semi"),
        "originals",
    )
    fallbacks = originals.where("refers_to_id = ''").selectExpr(
        "stated_digest", "named AS stand_in"
    )
    resolved = (
        revisits.drop(*payload_cols)
        .join(originals, join_keys, "left")
        .join(fallbacks, "stated_digest", "left")
        .withColumn("original", F.coalesce("named", "stand_in"))
        .withColumns(
            {"refers_to": F.col("original.page_id")}
            | {name: F.col("original")[name] for name in payload_cols}
        )
    )
    columns = [
        "page_id",
        *payload_cols[:2],
        "record_type",
        "refers_to",
        "url",
        "record_id",
        *payload_cols[2:],
    ]
    return (
        responses.withColumn("refers_to", F.expr("bigint(NULL)"))
        .select(*columns)
        .union(resolved.select(*columns))
    )


def _build_captures(pages: DataFrame, warc_date: str) -> DataFrame:
    unsafe_regex = r"'[\\x00-\\x20\\x7F<>]'"
    encoded_url = f"array_join(transform(split(url, ''), c -> if(c RLIKE {unsafe_regex}, concat('%', hex(c)), c)), '')"
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"coalesce(if(url RLIKE {unsafe_regex}, {encoded_url}, nullif(url, '')), 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    captures = captures.withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.length("payload")}
    )
    record_hash = F.md5(
        F.concat_ws(" ", F.lit(warc_date), "payload_digest", "url", "page_id")
    )
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    # SHA-1 collisions can be constructed, so payloads must also match on a second hash to count as duplicates.
    return captures.withColumns(
        {"record_id": record_id, "second_hash": F.xxhash64("payload")}
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the record_id and ``original`` of each capture to be written as a revisit."""
    payload_keys = ["payload_digest", "second_hash"]
    aggregates = to_aliased_columns(
        original="max(struct(page_id, record_id, url))", n_captures="count(*)"
    )
    originals = materialize(
        headers.groupBy(*payload_keys).agg(*aggregates).where("n_captures > 1"),
        "originals",
    )
    revisits = headers.join(originals, payload_keys).where(
        "record_id != original.record_id"
    )
    return revisits.select("record_id", "original").distinct()


def _serialize_record(warc_date: str) -> Column:
    """Serialize a capture to WARC record bytes, omitting null header fields."""
    is_revisit = F.col("original").isNotNull()
    prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = F.concat(
        F.lit(prefix), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n")
    ).cast("binary")
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(F.lit("<"), "original.record_id", F.lit(">")),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "WARC-Truncated": F.when(is_revisit, "length"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), F.sha1(block)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(warc.RECORD_END), block, F.lit(warc.RECORD_END))


def _warcinfo_template(warc_date: str) -> str:
    """Return a warcinfo record template with an ``{id}`` placeholder for its UUID."""
    return (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{{id}}>\r\nWARC-Date: {warc_date}\r\n"
        f"Content-Type: application/warc-fields\r\nContent-Length: {len(_INFO_FIELDS)}\r\n\r\n{_INFO_FIELDS}\r\n\r\n"
    )
