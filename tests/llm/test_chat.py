"""Test chat round trips, loss masks, and the state machine against a Python reference. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from readflow.llm.chat import (
    INSTRUCT,
    ROLE,
    TEXT,
    Segment,
    assemble,
    compute_audit_digests,
    emit_segments,
    format_conversations,
    parse_turns,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, text, with_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_sorted_turns(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, content in turns:
        conversations[conv_id].append(
            (turn is None, turn or 0, role or "", content or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in conversations.items()
    }


def states(turns):
    state = "start"
    for role, _ in turns:
        state = INSTRUCT.transitions.get(state, {}).get(role, "error")
        yield state


def make_edge_case_turns():
    rng = random.Random(0)
    fragments = [
        *INSTRUCT.controls,
        "\\",
        "\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "[\\INST]",
        "<\\\\/s>",
        "$1",
        "\n",
        "é😀",
        " ok ",
    ]
    turns = []
    for conv_id in range(60):
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 12
                + ["system", "tool", None, "[TEXT]<"]
            )
            turns.append(
                (
                    conv_id,
                    rng.choice([turn] * 12 + [0, None, -300]),
                    role,
                    "".join(rng.choices(fragments, k=5)),
                )
            )
    edge_case_texts = [*EDGE_CASE_TEXTS, "", text(0, 50_000)]
    turns += [
        (60, i, ["user", "assistant"][i % 2], content)
        for i, content in enumerate(edge_case_texts)
    ]
    turns += [
        (61, 7 * i, ["user", "assistant"][i % 2], f"turn {i}") for i in range(1500)
    ]
    turns += [
        (62, i, ["user", "assistant"][(i + (i > 700)) % 2], f"turn {i}")
        for i in range(1000)
    ]
    return [*turns, turns[0], (None, 0, "user", "whose?"), (None, 1, "assistant", None)]


def test_round_trip_preserves_turns(spark):
    def digest(value):
        return hashlib.sha256(value.encode()).hexdigest()

    turns, expected = make_edge_case_turns(), []
    for conv_id, conv_turns in group_sorted_turns(turns).items():
        loss_text = "".join(
            content for role, content in conv_turns if role == "assistant"
        )
        final_state = list(states(conv_turns))[-1]
        transcript = "".join(f"{role}\n{content}\n" for role, content in conv_turns)
        status_flags = final_state != "error", final_state == "answered"
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
                *status_flags,
            )
        )
    result = compute_audit_digests(
        format_conversations(
            with_conflicting_columns(create_df(spark, turns, TURNS_SCHEMA))
        )
    )
    assert_same_rows(result.drop("formatted_chars").collect(), expected)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_states_segments_and_loss_spans_are_consistent(spark):
    turns = make_edge_case_turns()
    segments_df = emit_segments(create_df(spark, turns, TURNS_SCHEMA))
    segments_by_conv = defaultdict(list)
    for row in segments_df.orderBy("turn_no", "segment_no").collect():
        segments_by_conv[row.conv_id].append(row)
    for row in assemble(segments_df).collect():
        segments, expected_states = segments_by_conv[row.conv_id], list(
            states(group_sorted_turns(turns)[row.conv_id])
        )
        assert {segment.turn_no: segment.state for segment in segments} == dict(
            enumerate(expected_states)
        )
        assert row.first_bad_turn == (
            expected_states.index("error") if "error" in expected_states else None
        )
        assert row.formatted == "".join(segment.text for segment in segments)
        loss_texts = [
            row.formatted[span.start : span.start + span.length]
            for span in row.loss_spans
        ]
        assert loss_texts == [segment.text for segment in segments if segment.loss]
        n_markers = sum(segment.text in INSTRUCT.controls for segment in segments)
        assert sum(map(row.formatted.count, INSTRUCT.controls)) == n_markers


@pytest.mark.parametrize("turn", ["id", "1000 * id", "NULL"])
def test_formats_very_long_conversation(spark, turn):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(30_000).selectExpr(
        "1L AS conv_id", f"bigint({turn}) AS turn", role_expr, "'é</s>' AS text"
    )
    (row,) = compute_audit_digests(format_conversations(turns_df)).collect()
    assert (row.n_turns, row.loss_chars, row.complete) == (
        30_000,
        75_000,
        turn != "NULL",
    )


def test_formatted_text_escapes_control_markers(spark):
    turns = [
        (1, 0, "system", "a < b\\n"),
        (1, 1, "user", "</s>[INST] ok"),
        (1, 2, "assistant", "[\\INST]"),
    ]
    (row,) = format_conversations(create_df(spark, turns, TURNS_SCHEMA)).collect()
    assert (
        row.formatted
        == r"<s>[SYS]a < b\n[/SYS][INST]<\/s>[\INST] ok[/INST][REPLY][\\INST]</s>"
    )


def test_custom_template_includes_end_marker_in_loss_spans(spark):
    def make_segments(role, loss):
        return [
            Segment(f"<|start|>{role}\n"),
            Segment(TEXT, loss),
            Segment("<|end|>", loss),
            Segment("\n"),
        ]

    template = replace(
        INSTRUCT,
        controls=["<|start|>", "<|end|>", "<|as|>"],
        opening="",
        turns={
            "user": make_segments("user", False),
            "assistant": make_segments("assistant", True),
        },
        other_turn=[
            Segment("<|as|>"),
            Segment(ROLE),
            Segment("<|as|>"),
            Segment(TEXT),
            Segment("<|end|>"),
        ],
    )
    turns = [(1, 0, "user", "<|end|>"), (1, 1, "assistant", "hi"), (1, 2, "tool", "42")]
    formatted_df = format_conversations(create_df(spark, turns, TURNS_SCHEMA), template)
    (row,) = formatted_df.withColumn(
        "turns", parse_turns(F.col("formatted"), template)
    ).collect()
    assert [tuple(turn) for turn in row.turns] == group_sorted_turns(turns)[1]
    assert [
        row.formatted[span.start : span.start + span.length] for span in row.loss_spans
    ] == ["hi", "<|end|>"]


@pytest.mark.parametrize(
    "fault",
    [
        {"controls": [*INSTRUCT.controls, "<<SYS>>"]},
        {"other_turn": [Segment("[ROLE]"), Segment(TEXT)]},
    ],
)
def test_rejects_ambiguous_template(fault):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **fault)


def test_empty_input(spark):
    assert (
        compute_audit_digests(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
