"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rezone.llm.chat import (
    TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.support import count_rows_by, create_df


def create_turns_df(spark, rows):
    return create_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def parse_formatted_chats(formatted_df, template=TEMPLATE):
    text = col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(text, template),
        extract_loss_texts(text, col("loss_spans"), template),
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    }


def test_consecutive_turns_with_same_role_share_markers(spark):
    turns = [
        ("user", "a"),
        ("user", "[INST]"),
        ("assistant", "😀"),
        ("assistant", "d"),
        ("tool", "e"),
    ]
    (row,) = format_conversations(
        create_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1])
    ).collect()
    assert (
        row.text
        == r"<s>[INST]a[NEXT][\INST][/INST][REPLY]😀[NEXT]d</s>[ROLE]tool[TEXT]e[/ROLE]"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "😀",
        "d",
    ]


@pytest.mark.parametrize(
    "template",
    [TEMPLATE, ChatTemplate("<|go|>", {"user": ("<|u|>", "<|/u|>")}, joiner="[+]")],
)
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    controls = template.control_strings
    fragments = [
        *controls,
        *(control[1:] for control in controls),
        *"[[<<\\\\\n $1😀\ufeff",
    ]

    def generate_random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "system", generate_random_string()]),
                generate_random_string(),
            )
            for _ in range(rng.randint(1, 8))
        ]
        for conv_id in range(300)
    }
    conversations[300] = [
        (("user", "assistant")[n % 2], f"turn {n}") for n in range(20_000)
    ] + [("assistant", "é" * 10**6)]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    expected = {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }
    assert (
        parse_formatted_chats(
            format_conversations(create_turns_df(spark, rows), template), template
        )
        == expected
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(None, 1, "assistant", None), (None, 0, None, "who")]
    assert parse_formatted_chats(
        format_conversations(create_turns_df(spark, rows))
    ) == {
        1: ([("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")], []),
        None: ([("", "who"), ("assistant", "")], [""]),
    }


def test_splits_long_conversations_into_parts(spark):
    parts_df = format_conversations(
        create_turns_df(spark, [(1, n, "user", str(n)) for n in range(3)]),
        turns_per_part=2,
    )
    assert set(count_rows_by(parts_df, "part", "text")) == {
        (0, "<s>[INST]0[NEXT]1[/INST]"),
        (1, "<s>[INST]2[/INST]"),
    }


def test_plan_has_no_python_udfs(spark):
    plan = (
        format_conversations(create_turns_df(spark, [(1, 0, "user", "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize("joiner", ["\n", "[INST]", "[a[b]"])
def test_rejects_ambiguous_templates(joiner):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(joiner=joiner)


def test_empty_table(spark):
    assert format_conversations(create_turns_df(spark, [])).count() == 0
