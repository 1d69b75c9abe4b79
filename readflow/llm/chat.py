"""Format conversations for supervised training using a declarative template. Runs entirely in the JVM.

A finite-state machine over the roles validates the turn order. Each turn emits its template's segments, each
flagged with whether it is included in the loss.

The state machine never needs a whole conversation in one place. Turns are bucketed into blocks by turn number,
each block is reduced to a mapping from entry state to exit state, and only these summaries are composed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_aliased_columns
from readflow.llm.text import bind

TEXT, ROLE = "{text}", "{role}"
ERROR = "error"
BLOCK_BITS = 8
_MAX_STATES = 128


class Segment(NamedTuple):
    """Part of a turn: a literal marker, or the placeholder ``TEXT`` or ``ROLE``."""

    content: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template that defines the turn format and the allowed turn order.

    ``turns`` maps each role to its segments, and ``other_turn`` is the fallback for other roles. A control string
    must start each turn and follow its text. ``transitions`` maps a state and a role to the next state; its first
    key is the initial state. Any undefined transition leads to the absorbing "error" state.

    Control strings within text are escaped by inserting a backslash after the first character, even if there are
    backslashes there already. Escaping is lossless and leaves all other text unchanged.
    """

    controls: Sequence[str]
    opening: str
    turns: Mapping[str, Sequence[Segment]]
    other_turn: Sequence[Segment]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]

    def __post_init__(self) -> None:
        reserved_chars = {"\\", *(control[0] for control in self.controls)}
        if any(
            len(control) < 2 or reserved_chars & set(control[1:]) or control[0] == "\\"
            for control in self.controls
        ):
            raise ValueError(
                "no control string may hold a backslash, or the first character of any after its own"
            )
        if len(self.states) > _MAX_STATES:
            raise ValueError(f"a machine has at most {_MAX_STATES} states")
        for segments in (*self.turns.values(), self.other_turn):
            contents = [TEXT, *(segment.content for segment in segments), ""]
            markers = [
                next_content
                for content, next_content in zip(contents, contents[1:])
                if content in (TEXT, ROLE)
            ]
            if contents.count(TEXT) != 2 or not all(
                marker.startswith(tuple(self.controls)) for marker in markers
            ):
                raise ValueError(
                    "a turn has one text, and control strings at its start and after each placeholder"
                )

    @property
    def states(self) -> list[str]:
        target_states = (
            state for edges in self.transitions.values() for state in edges.values()
        )
        return list(dict.fromkeys([*self.transitions, *target_states, ERROR]))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._leads(r"\\*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._leads(r"\\++") + r"\\", "$1")

    def _leads(self, backslashes: str) -> str:
        patterns = (
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(patterns)})"


INSTRUCT = Template(
    controls=[
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ],
    opening="<s>",
    turns={
        "system": [Segment("[SYS]"), Segment(TEXT), Segment("[/SYS]")],
        "user": [Segment("[INST]"), Segment(TEXT), Segment("[/INST]")],
        "assistant": [Segment("[REPLY]"), Segment(TEXT, loss=True), Segment("</s>")],
    },
    other_turn=[
        Segment("[ROLE]"),
        Segment(ROLE),
        Segment("[TEXT]"),
        Segment(TEXT),
        Segment("[/TEXT]"),
    ],
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=["answered"],
)


def emit_segments(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Run the state machine over (conv_id, turn, role, text) rows and return one row per segment.

    The output columns are conv_id, turn_no and segment_no (both zero-based), role, state (after the turn), text
    (escaped), loss, and the block and n_blocks required by ``assemble``. Out-of-order turns are still emitted.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and text. A null text or role is treated as
    empty, duplicate rows count as separate turns, and rows with a null conv_id form one conversation. Text is never
    truncated. Empty input produces empty output.
    """
    block_expr = f"coalesce(shiftright(bigint(turn), {BLOCK_BITS}), {2**63 - 1})"
    bucketed = turns.selectExpr(
        "conv_id",
        "turn",
        "ifnull(role, '') role",
        "ifnull(text, '') text",
        f"{block_expr} AS block",
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    # Each block's summary row sorts before its turns, so a single window propagates it to all of them.
    with_summary = bucketed.unionByName(
        _summarize_blocks(bucketed, template), allowMissingColumns=True
    ).withColumns(
        {
            "summary": F.first("summary").over(block_window),
            "place": F.row_number().over(block_window) - 1,
        }
    )
    turn_no = F.col("summary.turns_before") + F.col("place") - 1
    state = F.lit(template.states)[_state_after(F.col("summary.trace"), F.col("place"))]
    return (
        with_summary.where("role IS NOT NULL")
        .select(
            "conv_id",
            "block",
            "summary.n_blocks",
            "role",
            "text",
            turn_no.alias("turn_no"),
            state.alias("state"),
        )
        .select(
            "*", F.posexplode(_turn_segments(template)).alias("segment_no", "segment")
        )
        .select(
            "conv_id",
            "turn_no",
            "segment_no",
            "role",
            "state",
            "segment.*",
            "block",
            "n_blocks",
        )
    )


def assemble(segments: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Return one row per conversation with conv_id, formatted, loss_spans, valid, complete and first_bad_turn.

    Loss spans are zero-based: (start, length) in code points and (byte_start, byte_length) in UTF-8 bytes. A
    conversation is ``valid`` if the state machine accepted every turn, and ``complete`` if it also ended in a final
    state. Conversations too large for a single row must be kept as segments.
    """
    # Single-block conversations are already co-located, so only multi-block ones need their text reshuffled.
    single_block = segments.where("n_blocks = 1")
    multi_block = segments.where("n_blocks > 1")
    return _concat_segments(single_block, ["conv_id", "block"], template).union(
        _concat_segments(multi_block, ["conv_id"], template)
    )


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Format turns into one row per conversation by running ``emit_segments`` and then ``assemble``."""
    return assemble(emit_segments(turns, template), template)


def parse_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """Parse a formatted conversation back into an array of (role, text) structs."""
    turn_formats = [*template.turns.items(), (None, template.other_turn)]

    def build_pattern(segments: Sequence[Segment], capture: str | None = None) -> str:
        groups = {TEXT: ".*?", ROLE: ".*?", capture: "(.*?)"}
        return "".join(
            groups.get(segment.content, re.escape(segment.content))
            for segment in segments
        )

    def parse_turn(turn: Column) -> Column:
        def extract_value(segments: Sequence[Segment], placeholder: str) -> Column:
            return template.unescape(
                F.regexp_extract(
                    turn, rf"(?s)\A{build_pattern(segments, placeholder)}\z", 1
                )
            )

        def parse_as_role(role: str | None, segments: Sequence[Segment]) -> Column:
            role_col = extract_value(segments, ROLE) if role is None else F.lit(role)
            fields = F.struct(
                role_col.alias("role"), extract_value(segments, TEXT).alias("text")
            )
            return F.when(turn.startswith(segments[0].content), fields)

        return F.coalesce(
            *(parse_as_role(role, segments) for role, segments in turn_formats)
        )

    turn_pattern = "(?s)" + "|".join(
        build_pattern(segments) for _, segments in turn_formats
    )
    return F.transform(
        F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_turn
    )


def loss_texts(
    formatted: Column, loss_spans: Column, template: Template = INSTRUCT
) -> Column:
    """Extract the unescaped text of each loss span."""

    def extract_spans(utf8_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return template.unescape(
                F.substring(
                    utf8_bytes, span["byte_start"] + 1, span["byte_length"]
                ).cast("string")
            )

        return F.transform(loss_spans, extract_span)

    return bind(formatted.cast("binary"), extract_spans)


def compute_audit_digests(
    conversations: DataFrame, template: Template = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations and compute digests for reconciliation against the source data.

    turns_sha256 hashes each turn's role and text, each followed by a line feed; loss_sha256 hashes the unescaped
    text of the loss spans.
    """
    turns = parse_turns(F.col("formatted"), template)
    loss_text = F.array_join(
        loss_texts(F.col("formatted"), F.col("loss_spans"), template), ""
    )
    digests = to_aliased_columns(
        n_turns="bigint(size(turns))",
        turns_sha256=r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256)",
        loss_chars="bigint(length(loss))",
        loss_sha256="sha2(loss, 256)",
        formatted_chars="bigint(length(formatted))",
    )
    return conversations.withColumns({"turns": turns, "loss": loss_text}).select(
        "conv_id", *digests, "valid", "complete"
    )


def _build_transition(template: Template) -> Callable[[Column, Column], Column]:
    """Build the transition function that maps a state index and a role to the next state index."""
    states = template.states
    roles = sorted({role for edges in template.transitions.values() for role in edges})
    edges_by_state = [template.transitions.get(name, {}) for name in states]
    table = F.lit(
        [
            states.index(edges.get(role, ERROR))
            for edges in edges_by_state
            for role in (None, *roles)
        ]
    )
    return lambda state, role: table[
        state * (len(roles) + 1) + F.array_position(F.lit(roles), role).cast("int")
    ]


def _trace_states(
    steps: Column, initial_state: Column, transition: Callable[[Column, Column], Column]
) -> Column:
    """Return the sequence of visited states, encoded as one byte each so that it is cheap to extend and copy."""
    reversed_trace = F.aggregate(
        steps,
        F.char(initial_state),
        lambda trace, step: F.concat(F.char(transition(F.ascii(trace), step)), trace),
    )
    return F.reverse(reversed_trace).cast("binary")


def _state_after(trace: Column, n_steps: Column) -> Column:
    return F.ascii(F.substring(trace, n_steps + 1, 1).cast("string"))


def _summarize_blocks(turns: DataFrame, template: Template) -> DataFrame:
    """Compute each block's ``summary``: its state trace, the number of preceding turns, and n_blocks."""
    transition = _build_transition(template)
    all_states = F.lit(list(range(len(template.states))))
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    blocks = turns.groupBy("conv_id", "block").agg(
        F.expr("sort_array(collect_list(struct(turn, role))).role AS roles")
    )
    block_transition = F.struct(
        "block",
        F.transform(
            all_states, lambda state: F.aggregate("roles", state, transition)
        ).alias("leads_to"),
        F.size("roles").alias("n_turns"),
    )
    entry_states = (
        blocks.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(block_transition)).alias("chain"))
        .withColumn(
            "trace",
            _trace_states(
                F.col("chain.leads_to"),
                F.lit(0),
                lambda state, exit_states: exit_states[state],
            ),
        )
        .selectExpr(
            "conv_id",
            "trace",
            "size(chain) AS n_blocks",
            "posexplode(chain) AS (place, link)",
        )
        .select(
            "conv_id",
            "link.*",
            "n_blocks",
            _state_after(F.col("trace"), F.col("place")).alias("state"),
        )
        .withColumn(
            "turns_before", F.sum("n_turns").over(conv_window) - F.col("n_turns")
        )
        .withColumnsRenamed({"conv_id": "own_id", "block": "own_block"})
    )
    summary = F.struct(
        _trace_states(F.col("roles"), F.col("state"), transition).alias("trace"),
        "turns_before",
        "n_blocks",
    )
    blocks_with_state = blocks.join(
        entry_states, F.expr("conv_id <=> own_id AND block = own_block")
    )
    return blocks_with_state.select("conv_id", "block", summary.alias("summary"))


def _turn_segments(template: Template) -> Column:
    """Build the array of (text, loss) segments for each row's turn."""
    substitutions = {
        TEXT: template.escape(F.col("text")),
        ROLE: template.escape(F.col("role")),
    }

    def render(segments: Sequence[Segment]) -> Column:
        parts = (
            (substitutions.get(content, F.lit(content)), F.lit(loss))
            for content, loss in segments
        )
        return F.array(
            *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
        )

    role_cases = (
        F.when(F.col("role") == role, render(segments))
        for role, segments in template.turns.items()
    )
    opening = F.filter(
        render([Segment(template.opening)]), lambda _: F.col("turn_no") == 0
    )
    return F.concat(opening, F.coalesce(*role_cases, render(template.other_turn)))


def _concat_segments(
    segments: DataFrame, group_keys: list[str], template: Template
) -> DataFrame:
    running_window = Window.partitionBy(*group_keys).orderBy("turn_no", "segment_no")
    n_chars = F.length("text")
    n_bytes = F.octet_length("text")
    span = F.struct(
        (F.sum(n_chars).over(running_window) - n_chars).cast("int").alias("start"),
        n_chars.alias("length"),
        (F.sum(n_bytes).over(running_window) - n_bytes).cast("int").alias("byte_start"),
        n_bytes.alias("byte_length"),
    )
    aggregations = to_aliased_columns(
        formatted="array_join(sort_array(collect_list(struct(turn_no, segment_no, text))).text, '')",
        loss_spans="sort_array(collect_list(span) FILTER (WHERE loss))",
        valid=F.every(F.col("state") != ERROR),
        complete=F.max_by("state", "turn_no").isin(*template.final_states),
        first_bad_turn=F.min(F.when(F.col("state") == ERROR, F.col("turn_no"))),
    )
    return (
        segments.withColumn("span", span)
        .groupBy(*group_keys)
        .agg(*aggregations)
        .drop("block")
    )
