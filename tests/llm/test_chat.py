"""Tests for chat formatting, using synthetic conversations."""

import hashlib
import random

from meterbook.llm.chat import (
    CONTROL_STRINGS,
    compute_conversation_digests,
    expand_replies,
    parse_turns,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import with_clashing_columns


def turns(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_digests(conv_id, messages: list[tuple[str, str]]) -> tuple:
    assistant_text = "".join(text for role, text in messages if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    return (
        conv_id,
        len(messages),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )


def collect_digests(turns_df) -> list[tuple]:
    examples = expand_replies(turns_df, keep_unanswered=True)
    return [
        row[:5] for row in collect_sorted_rows(compute_conversation_digests(examples))
    ]


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("system", "S"),
        ("user", "Q"),
        ("assistant", "Ä😀"),
        ("assistant", "B"),
        ("user", "?"),
    ]
    examples = expand_replies(
        turns(spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1])
    )
    first, second = sorted(examples.collect(), key=lambda example: example.n_turns)
    assert (
        first.text
        == "<s>system<|text|>S</s><s>user<|text|>Q</s><s>assistant<|text|>Ä😀</s>"
    )
    assert (
        second.text == first.text + "<s>assistant<|text|>B</s>" and not second.is_whole
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Ä😀",
        "B",
    ]
    assert (
        get_physical_plan(compute_conversation_digests(examples)).count("Exchange") == 1
    )


def test_control_strings_round_trip_without_injecting_turns(spark):
    rng = random.Random(1)
    fragments = [*CONTROL_STRINGS, *"\\\\<>[]|/s\n$", "INST", "text", "😀"]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        n: [
            (rng.choice(["assistant", generate_text()]), generate_text())
            for _ in range(4)
        ]
        for n in range(200)
    }
    turns_df = turns(
        spark,
        [
            (n, i, *turn)
            for n in conversations
            for i, turn in enumerate(conversations[n])
        ],
    )
    complete_df = expand_replies(turns_df, keep_unanswered=True).filter("is_whole")
    for conv_id, text, parsed_turns in complete_df.select(
        "conv_id", "text", parse_turns(complete_df.text)
    ).collect():
        assert [tuple(turn) for turn in parsed_turns] == conversations[conv_id]
        assert [text.count(control) for control in CONTROL_STRINGS] == [4, 4, 4, 0, 0]
    assert set(collect_digests(turns_df)) == {
        compute_expected_digests(*conversation)
        for conversation in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "wörd " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(2, 0, "assistant", "twice")] * 2 + [(None, 0, "assistant", long_text)]
    assert collect_digests(turns(spark, rows)) == [
        compute_expected_digests(
            1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        compute_expected_digests(2, [("assistant", "twice")] * 2),
        compute_expected_digests(None, [("assistant", long_text)]),
    ]


def test_empty_input_returns_no_examples(spark):
    assert collect_digests(turns(spark, [])) == []
