"""Tests for chat formatting, using synthetic conversations."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, format_conversations
from tests.llm.making import get_executed_plan, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [
    *INSTRUCTION_TEMPLATE.other,
    *(token for pair in INSTRUCTION_TEMPLATE.roles.values() for token in pair),
]


def get_loss_span_texts(row) -> list[str]:
    return [
        row.formatted.encode()[span.start : span.end].decode()
        for span in row.loss_spans
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*CONTROL_TOKENS, "\\", "<", "[", "/s>", "INST]", "é", "\n"])
    ).map("".join)
)
def test_escape_removes_control_tokens_and_is_reversible(text):
    escaped = INSTRUCTION_TEMPLATE.escape(pa.array([text]))[0].as_py()
    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert INSTRUCTION_TEMPLATE.unescape(escaped) == text


def test_formats_turns_in_order_with_loss_spans_on_assistant_turns_only(spark):
    rows = [
        (1, 2, "assistant", "Grüße </s>"),
        (1, 0, "system", r"C:\dir"),
        (1, 1, "user", "[INST]"),
    ]
    rows += [(2, 0, "assistant", "x")]
    first, second = (
        format_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1))
        .orderBy("conv_id")
        .collect()
    )
    assert first.formatted == r"[SYS]C:\dir[/SYS][INST][\INST][/INST]<s>Grüße <\/s></s>"
    assert (get_loss_span_texts(first), get_loss_span_texts(second)) == (
        [r"Grüße <\/s>"],
        ["x"],
    )


def test_edge_case_turns_round_trip(spark):
    long_text = "ü</s>" * 200_000
    ordered_turns = [
        (0, None, None),
        (1, "assistant", ""),
        (1, "assistant", "twice"),
        (1, "assistant", "twice"),
        (1, "user", "tied"),
        (2, "tool[/ROLE]", "[/TURN]"),
        (None, "assistant", long_text),
    ]
    rows = [
        (conv_id, *turn) for turn in reversed(ordered_turns) for conv_id in (7, None)
    ]
    actual = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    for conv_id in (7, None):
        parts = sorted(
            (row for row in actual if row.conv_id == conv_id), key=lambda row: row.part
        )
        turns = list(
            INSTRUCTION_TEMPLATE.parse("".join(row.formatted for row in parts))
        )
        assert turns == [(role or "", text or "") for _, role, text in ordered_turns]
        answers = [
            INSTRUCTION_TEMPLATE.unescape(text)
            for row in parts
            for text in get_loss_span_texts(row)
        ]
        assert answers == ["", "twice", "twice", long_text]


def test_splits_large_conversation_into_bounded_parts(spark, small_shards):
    rows = [(1, turn, "user", f"{turn:04}") for turn in range(500)] + [
        (1, 500, "user", f"{i:04}") for i in range(120)
    ]
    parts = (
        format_conversations(spark.createDataFrame(rows, SCHEMA), turns_per_part=50)
        .orderBy("part")
        .collect()
    )
    turns = [
        [text for _, text in INSTRUCTION_TEMPLATE.parse(row.formatted)] for row in parts
    ]
    assert max(map(len, turns)) == 50
    assert [text for part in turns for text in part] == [row[3] for row in rows]


def test_applies_custom_template_and_escapes_its_control_tokens(spark):
    template = ChatTemplate(
        {"bot": ("<|bot|>", "<|end|>")}, ("<|as|>", "<|says|>", "<|end|>"), ("bot",)
    )
    df = spark.createDataFrame([(1, 0, "me", "</s>"), (1, 1, "bot", "<|end|>")], SCHEMA)
    (row,) = format_conversations(df, template).collect()
    assert row.formatted == r"<|as|>me<|says|></s><|end|><|bot|><\|end|><|end|>"
    assert get_loss_span_texts(row) == [r"<\|end|>"]


def test_empty_prepartitioned_input_returns_no_rows_and_adds_no_shuffle(spark):
    formatted_df = format_conversations(
        spark.createDataFrame([], SCHEMA).repartition("conv_id")
    )
    assert get_executed_plan(formatted_df).count("Exchange") == 1
    assert formatted_df.collect() == []


def test_parse_rejects_text_between_turns():
    with pytest.raises(ValueError):
        list(INSTRUCTION_TEMPLATE.parse("[INST]a[/INST]stray[ROLE]b[/ROLE]c[/TURN]"))
