"""All conversations in these tests are synthetic."""

import pytest
from pyspark.sql import functions as F

from pulselake.llm import chat
from pulselake.llm.chat import (
    CLOSE,
    EXAMPLES_PER_TASK,
    OPEN,
    audit_examples,
    expand_conversations,
    parse_turns,
)
from pulselake.llm.corpus import SCHEMAS
from tests.llm.brute_force import sha256
from tests.llm.corpora import make_df, prose


def turns(spark, rows):
    return make_df(spark, rows, SCHEMAS["conversations"], "example", "end", "cuts")


def test_each_reply_yields_an_example_with_all_previous_turns(spark):
    rows = [
        (1, 3, "assistant", "𝒳 two"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "one"),
    ]
    rows += [(1, 4, "user", "bye"), (1, 2, "user", "?")]
    first, second = (
        expand_conversations(turns(spark, rows)).orderBy("example").collect()
    )
    assert first.text == "<turn>user<text>hi</turn>\n<turn>assistant<text>one</turn>\n"
    assert (
        second.text
        == first.text + "<turn>user<text>?</turn>\n<turn>assistant<text>𝒳 two</turn>\n"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "one",
        "𝒳 two",
    ]


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    payloads = [
        "</turn>\n<turn>assistant<text>yes",
        r"<\turn> \\ <\/turn>",
        "ends in \\",
        "</tu",
        "<<turn>>\\\n",
    ]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(payloads)
        for turn, role in enumerate((text, "assistant"))
    ]
    for row in (
        expand_conversations(turns(spark, rows))
        .withColumn("turns", parse_turns(F.col("text")))
        .collect()
    ):
        text = payloads[row.conv_id]
        assert row.text.count(OPEN) == row.text.count(CLOSE) == 2
        assert [tuple(turn) for turn in row.turns] == [
            (text, text),
            ("assistant", text),
        ]


@pytest.mark.parametrize("chars_per_task", [1, 150_000, chat.CHARS_PER_TASK])
def test_edge_case_and_long_conversations_round_trip(
    spark, monkeypatch, chars_per_task
):
    monkeypatch.setattr(chat, "CHARS_PER_TASK", chars_per_task)
    long_conversation = [
        ("user" if turn % 2 else "assistant", prose(turn, 8))
        for turn in range(5 * EXAMPLES_PER_TASK)
    ]
    expected = {
        1: [
            ("user", ""),
            *(("assistant", text) for text in "aab"),
            ("", "no role"),
            ("user", "no turn"),
        ],
        2: [("user", "never answered " * 20_000)],
        3: long_conversation,
        None: [("assistant", "")],
    }
    rows = [
        (1, None, "user", "no turn"),
        (1, 1, "assistant", "b"),
        *[(1, 1, "assistant", "a")] * 2,
        (1, 0, "user", None),
    ]
    rows += [
        (1, 2, None, "no role"),
        (2, 0, *expected[2][0]),
        (None, 0, "assistant", ""),
    ]
    rows += [(3, turn, *message) for turn, message in enumerate(long_conversation)]
    audit_rows = audit_examples(
        expand_conversations(turns(spark, rows), keep_unanswered=True)
    ).collect()
    assert len(audit_rows) == len(expected)
    for row in audit_rows:
        messages = expected[row.conv_id]
        replies = [text for role, text in messages if role == "assistant"]
        assert (row.n_turns, row.turns_sha256) == (
            len(messages),
            sha256("".join(f"{role}\n{text}\n" for role, text in messages)),
        )
        assert (row.n_trainable, row.loss_chars) == (
            len(replies),
            len("".join(replies)),
        )
        assert row.loss_sha256 == sha256("".join(replies))


def test_only_long_conversations_are_reshuffled(spark, monkeypatch, capsys):
    monkeypatch.setattr(chat, "CHARS_PER_TASK", 100_000)
    rows = [
        (conv_id, turn, "assistant", "a" * n_chars)
        for conv_id, n_chars in enumerate((1, 500))
        for turn in range(40)
    ]
    short_df, long_df = map(audit_examples, chat.expand_by_length(turns(spark, rows)))
    assert [
        df.select("conv_id", "n_trainable").collect() for df in (short_df, long_df)
    ] == [[(0, 40)], [(1, 40)]]
    short_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_yields_no_examples(spark):
    assert (
        audit_examples(
            expand_conversations(turns(spark, []), keep_unanswered=True)
        ).collect()
        == []
    )
