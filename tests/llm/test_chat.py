"""Tests for the role state machine and transcript round trips. All chat turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from storepulse.llm import chat
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import create_df

TAGGED_TEMPLATE = chat.ChatTemplate(
    roles={
        "user": chat.Role("<|start|>user\n", "<|end|>\n"),
        "tool": chat.Role("<|start|>tool\n", "<|end|>\n"),
        "assistant": chat.Role(
            "<|start|>assistant\n", "<|end|>\n", loss=True, closing_loss=True
        ),
    },
    transitions={
        chat.START: ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    },
    final=("assistant",),
    begin="",
    reserved=("<|start|>", "<|end|>"),
)


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows)
    )


def test_builds_segments_with_loss_flags(spark):
    rows = [
        (1, 2, "assistant", "a\\b</s>"),
        (1, 0, "system", None),
        (1, 1, "user", "[/INST]"),
    ]
    transcripts_df = chat.build_transcripts(create_turns_df(spark, rows))
    row = transcripts_df.first()
    assert row.text == r"<s><<SYS>><</SYS>>[INST][\/INST][/INST][ANSWER]a\\b<\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == [r"a\\b<\/s>"]
    assert (row.n_turns, row.valid, row.complete) == (3, True, True)
    assert (
        "Python" not in transcripts_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("template", [chat.INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_round_trip_preserves_adversarial_text(spark, template):
    rng = random.Random(4)
    control_tokens = [*template.markers, *template.reserved]
    fragments = [
        *control_tokens,
        *(token[:3] for token in control_tokens),
        *(token[3:] for token in control_tokens),
        "\\",
        "\n",
        "$1",
        "😀",
        " ",
    ]
    roles = [*template.roles, "", "[SAYS]odd\\"]
    conversations = {
        n: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    }
    conversations[None] = [("user", LONG_TEXT), ("assistant", "\\" * 100_000)]
    rows = [
        (n, 3000 * index, *turn)
        for n, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    transcripts_df = chat.build_transcripts(
        create_turns_df(spark, rng.sample(rows, len(rows))), template
    )
    parsed_df = transcripts_df.select(
        "conv_id",
        chat.parse_transcript(col("text"), template),
        chat.extract_loss_text(col("segments")),
        "segments",
    )
    loss_suffix = (
        template.roles["assistant"].closing * template.roles["assistant"].closing_loss
    )
    for conv_id, parsed_turns, loss_text, segments in parsed_df.collect():
        assert parsed_turns == conversations.pop(conv_id)
        assert loss_text == "".join(
            text + loss_suffix for role, text in parsed_turns if role == "assistant"
        )
        assert not any(
            token in segment.text
            for segment in segments
            if segment.kind == "text"
            for token in control_tokens
        )
    assert not conversations


def test_state_machine_reports_each_error_and_continues(spark):
    turns = [(0, "assistant"), (1, "user"), (5000, "user"), (9000, None)]
    turns += [(9001, "assistant"), (9001, "assistant"), (None, "user")]
    rows = [(1, *turn, "x") for turn in turns] + [(2, 0, "user", "x")]
    formatted_df = chat.format_turns(create_turns_df(spark, rows))
    assert formatted_df.filter("conv_id = 1").orderBy("position").select(
        "state", "fault"
    ).collect() == [
        (chat.START, "unexpected_role"),
        ("assistant", None),
        ("user", "unexpected_role"),
        ("user", "unknown_role"),
        (chat.LOST, None),
        ("assistant", "repeated_turn"),
        ("assistant", "missing_turn"),
    ]
    validation_results = sorted(chat.validate_conversations(formatted_df).collect())
    assert validation_results == [
        (1, 7, False, False, "unexpected_role"),
        (2, 1, True, False, None),
    ]
    assert (
        sorted(
            row[:5]
            for row in chat.build_transcripts(create_turns_df(spark, rows)).collect()
        )
        == validation_results
    )


def test_validates_large_conversation_across_slices(spark):
    role_expr = "IF(id % 2 = 0, 'user', 'assistant') role"
    turns_df = spark.range(50_000).selectExpr(
        "7L conv_id", "id turn", role_expr, "'x' text"
    )
    formatted_df = chat.format_turns(turns_df)
    assert chat.validate_conversations(formatted_df).collect() == [
        (7, 50_000, True, True, None)
    ]
    assert formatted_df.filter("position <> turn").isEmpty()


def test_empty_input_returns_no_transcripts(spark):
    assert not chat.build_transcripts(create_turns_df(spark, [])).collect()


@pytest.mark.parametrize(
    "change",
    [{"begin": "[INST"}, {"begin": "x["}, {"name_end": "\\n"}, {"final": ("tool",)}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(chat.INSTRUCT_TEMPLATE, **change)
