"""Test tokenized pieces and per-section token counts against full-text encoding by the `tokenizers` library."""

import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from readflow.llm import tokens
from readflow.llm.tokens import (
    CROSSING_RULES,
    count_field_tokens,
    count_tokens,
    tokenize_into_pieces,
    split_lead_body_closing,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
SECTIONED_DOCS_SCHEMA = (
    f"{DOCS_SCHEMA}, parts array<struct<name: string, start: int, end: int>>"
)
SPACES = [" ", "  ", "\n", "\t", "\xa0", "\u2003", "\x85", "\x1f"]
FRAGMENTS = [*SPACES, "'s", "'", "the", "é", "漢", "😀", "12", ".", "<|endoftext|>"]

encoder = cache(tokens.load_encoder)


@cache
def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode(text, name=BYTE_LEVEL):
    return library(name).encode(text or "", add_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    column = pa.array(texts, pa.string())
    expected = [encode(text) for text in texts]
    ids, offsets = encoder().ids(column)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]
    text_offsets = np.cumsum([0, *(len(text or "") for text in texts)])
    spans = [
        (offset + start, offset + end)
        for offset, encoding in zip(text_offsets, expected)
        for start, end in encoding.offsets
    ]
    assert list(zip(*encoder().spans(column))) == spans


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_pieces_cover_all_tokens_with_remainder_in_first_piece(spark, name):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, text("long", 20_000)]
    docs = [*enumerate(texts), (3, "one"), (None, "no id")]
    expected = []
    for doc_id, doc_text in docs:
        ids = [*encode(doc_text, name).ids, 0]
        ends = list(range(len(ids), 0, -64))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_df(spark, docs)),
        tokens.load_encoder(name),
        capacity=64,
    )
    assert_same_rows(pieces_df.collect(), expected)


def brute_force(docs, rule, name):
    for doc_id, text, sections in docs:
        n_chars, sections = len(text or ""), sections or []
        section_by_char = [None] * n_chars
        for section_idx in sorted(
            range(len(sections)),
            key=lambda section_idx: min(max(sections[section_idx][1] or 0, 0), n_chars),
        ):
            _, start, end = sections[section_idx]
            for pos in range(
                max(start or 0, 0), n_chars if end is None else min(end, n_chars)
            ):
                section_by_char[pos] = (
                    section_idx
                    if section_by_char[pos] is None
                    else section_by_char[pos]
                )
        interval_by_char = np.cumsum(
            [
                current != previous
                for previous, current in zip([-1, *section_by_char], section_by_char)
            ]
        ).tolist()
        token_counts = Counter()
        crossing_counts = Counter()
        spans = encode(text, name).offsets
        for start, end in spans:
            token_intervals = interval_by_char[start:end]
            interval = {
                "first": token_intervals[0],
                "last": token_intervals[-1],
                "majority": max(token_intervals, key=token_intervals.count),
            }[rule]
            token_counts[section_by_char[start + token_intervals.index(interval)]] += 1
            crossing_counts[
                section_by_char[start + token_intervals.index(interval)]
            ] += (len(set(token_intervals)) > 1)
        for section_idx in [
            *range(len(sections)),
            *[None] * (token_counts[None] > 0 or not sections),
        ]:
            yield doc_id, section_idx, token_counts[section_idx], crossing_counts[
                section_idx
            ], len(spans)


@pytest.mark.parametrize(
    ("rule", "name"),
    [*((rule, BYTE_LEVEL) for rule in CROSSING_RULES), ("majority", WORD_LEVEL)],
)
def test_assigns_each_token_to_one_section(spark, rule, name):
    rng, docs = random.Random(0), []
    for i, doc_text in enumerate(
        [
            *EDGE_CASE_TEXTS * 3,
            *(text(seed, 12) for seed in range(40)),
            text("long", 20_000),
        ]
    ):
        bounds = [
            rng.choice([None, *[rng.randint(-3, len(doc_text or "") + 3)] * 9])
            for _ in range(2 * rng.randint(0, 5))
        ]
        docs.append(
            (i, doc_text, [("part", *span) for span in zip(bounds[::2], bounds[1::2])])
        )
    docs += [
        docs[30],
        (None, "no sections", None),
        (99, "international", [(None, i, i + 1) for i in range(13)]),
    ]
    docs_df = with_conflicting_columns(create_df(spark, docs, SECTIONED_DOCS_SCHEMA))
    counts_df = count_tokens(docs_df, tokens.load_encoder(name), F.col("parts"), rule)
    assert_same_rows(
        counts_df.drop("name", "start", "end").collect(), brute_force(docs, rule, name)
    )


def test_fields_are_concatenated_before_encoding(spark):
    records_df = create_df(
        spark,
        [(1, "Hello", None, "world again")],
        "doc_id int, title string, note string, body string",
    )
    counts_df = count_field_tokens(
        records_df, tokens.load_encoder(), ["title", "body", "note"], separator=" "
    )
    expected = [
        ("title", 0, 5, 1, 0),
        ("body", 6, 17, 2, 1),
        ("note", 18, 18, 0, 0),
        (None, None, None, 1, 0),
    ]
    assert_same_rows(
        counts_df.select("name", "start", "end", "n_tokens", "n_crossing").collect(),
        expected,
    )


def test_lead_body_and_closing_cover_full_text(spark):
    section_texts = [
        ("One. ", "Two.\nThree\n\n", "Four. Five \n"),
        ("Only this", "", ""),
        ("A! ", "b c", ""),
    ]
    section_texts += [("", "", ""), ("\nT\n", "", "u")]
    rows = (
        create_df(spark, enumerate(map("".join, section_texts)))
        .select("text", split_lead_body_closing())
        .collect()
    )
    assert sorted(
        tuple(text[section.start : section.end] for section in sections)
        for text, sections in rows
    ) == sorted(section_texts)


def test_empty_input(spark):
    assert (
        tokenize_into_pieces(create_df(spark, []), tokens.load_encoder()).collect()
        == []
    )
    assert (
        count_tokens(
            create_df(spark, []), tokens.load_encoder(), split_lead_body_closing()
        ).collect()
        == []
    )
