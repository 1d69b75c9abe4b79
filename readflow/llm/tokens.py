"""Tokenize documents into pieces for sequence packing, and count tokens per field or section.

Tokenizing sections separately gives an incorrect total, because a tokenizer merges characters across section
boundaries. Instead, each document is encoded once in full. Its tokens' character spans are then matched to the
section intervals within the same task, so tokens are never shuffled.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.kernels.batches import apply_kernel
from readflow.llm.kernels import tokens
from readflow.llm.kernels.tokens import Encoder
from readflow.llm.text import bind, use_small_batches

CROSSING_RULES = ("majority", "first", "last")
_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"


def load_encoder(name: str = "byte_bpe_50k.json", folder: str | None = None) -> Encoder:
    """Load a tokenizer from a JSON file in ``folder`` (default: $TOKENIZER_DIR). Only the driver needs the file."""
    return Encoder(
        Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each (doc_id, text), append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (0-based), start (token offset in the document), length, and ``ids`` as
    little-endian uint32 values. Only a document's first piece may be shorter than ``capacity``. Null or empty text
    encodes to just ``end_id``. Duplicate rows and rows with a null id are encoded too. Empty input returns an empty
    DataFrame.
    """
    use_small_batches(docs.sparkSession)
    schema = "piece int, start bigint, length bigint, ids binary"
    kernel_kwargs = {"encoder": encoder, "capacity": capacity, "end_id": end_id}
    return apply_kernel(
        docs.select("doc_id", "text"),
        tokens.cut_pieces,
        schema,
        ["text"],
        **kernel_kwargs,
    )


def count_tokens(
    docs: DataFrame, encoder: Encoder, sections: Column, rule: str = "majority"
) -> DataFrame:
    """Count the tokens of each (doc_id, text) by section.

    ``sections`` is an array of (name, start, end) per row, as 0-based, end-exclusive code point offsets. Every token
    is counted exactly once. If it crosses a boundary, ``rule`` assigns it by the majority of its characters (ties go
    to the earlier position), by its first character, or by its last.

    Returns one row per section: doc_id, section_no (array index), name, start, end, n_tokens, n_crossing (the
    section's tokens that cross a boundary) and doc_tokens (the document total). A row with a null section_no counts
    the tokens outside all sections; it is emitted if there are such tokens or no sections.

    Bounds are clamped to the text, and null bounds default to its start or end. Overlapping characters belong to the
    section that starts first, with ties broken by array order; start and end report the adjusted bounds. Null text
    is treated as empty, and long texts are not truncated. Duplicate rows and rows with a null id are counted too.
    Empty input returns an empty DataFrame.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"rule must be one of {CROSSING_RULES}")
    use_small_batches(docs.sparkSession)
    structs = F.transform(
        sections,
        lambda section: _section_struct(
            section["name"], section["start"], section["end"]
        ),
    )
    schema = """section_no int, name string, start bigint, end bigint,
        n_tokens bigint, n_crossing bigint, doc_tokens bigint"""
    kernel_input = docs.select(
        "doc_id", "text", structs.cast(_SECTIONS_TYPE).alias("sections")
    )
    return apply_kernel(
        kernel_input,
        tokens.attribute,
        schema,
        ["text", "sections"],
        encoder=encoder,
        rule=rule,
    )


def count_field_tokens(
    records: DataFrame,
    encoder: Encoder,
    fields: list[str],
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Run ``count_tokens`` on the concatenated ``fields``, with one section per field. Nulls are treated as empty."""
    values = [F.coalesce(records[name].cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        sections.append(_section_struct(F.lit(name), start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    docs = records.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("fields"),
    )
    return count_tokens(docs, encoder, F.col("fields"), rule)


def split_lead_body_closing(text: Column | str = "text") -> Column:
    """Split text into three contiguous sections: lead (first sentence or line), body, and closing (last line).

    The lead and body include their trailing whitespace. For short texts, the later sections are empty.
    """
    text = F.coalesce(text, F.lit(""))
    lead_end = F.length(
        F.regexp_extract(text, r"(?s)\A\s*+.*?(?:[.!?]\s+|\n\s*|\z)", 0)
    )
    closing_length = F.length(
        F.substring_index(F.rtrim(text, F.lit(" \t\r\n")), "\n", -1)
    )
    closing_start = F.length(F.rtrim(text, F.lit(" \t\r\n"))) - closing_length

    def build_sections(bounds: Column) -> Column:
        body_end = F.when(bounds[1] >= bounds[0], bounds[1]).otherwise(bounds[2])
        spans = {
            "lead": (F.lit(0), bounds[0]),
            "body": (bounds[0], body_end),
            "closing": (body_end, bounds[2]),
        }
        return F.array(
            *(
                _section_struct(F.lit(name), start, end)
                for name, (start, end) in spans.items()
            )
        )

    return bind(F.array(lead_end, closing_start, F.length(text)), build_sections)


def _section_struct(name: Column, start: Column, end: Column) -> Column:
    return F.struct(name.alias("name"), start.alias("start"), end.alias("end"))
