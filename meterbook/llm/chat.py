"""Chat formatting with prefix-target expansion, using only DataFrame functions.

Each turn is formatted as `<s>role<|text|>text</s>`. Within a role or text, backslashes are doubled
and control strings get a backslash after their first character, so `</s>` becomes `<\\/s>`.
This prevents content from opening or closing a turn, and `unescape` restores the exact original.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.text import empty_if_null, positions

TURN_START = "<s>"
TEXT_START = "<|text|>"
TURN_END = "</s>"

# This chat template's delimiters, plus the instruction tokens reserved by common tokenizers.
CONTROL_STRINGS = (TURN_START, TEXT_START, TURN_END, "[INST]", "[/INST]")

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in CONTROL_STRINGS
        ),
    ]
)


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply, with all preceding turns as context.

    `turns` has `conv_id`, `turn`, `role` and `text`. The result has `conv_id`, the example's
    `n_turns`, its formatted `text`, and `is_whole` (true if it covers the full conversation). The
    loss mask is the zero-based code point range [`loss_start`, `loss_end`) of the last reply's text.

    Turns after the last reply contribute no loss and are dropped. With `keep_unanswered` they form
    an extra example with an empty mask, so the output includes every turn.

    Null roles and texts become empty strings. Turns are sorted by `turn` (nulls last), role and
    text. Duplicate rows are kept, and rows with a null `conv_id` form one conversation. Empty input
    yields no examples. Nothing is truncated: the last example spans the conversation, so each
    conversation must fit in one row, while its other examples are generated one at a time.
    """
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def is_reply(index: Column) -> Column:
        return F.col("turns")[index]["role"] == target_role

    def is_last(index: Column) -> Column:
        return index == F.size("turns") - 1

    end_indices = F.filter(
        positions(F.size("turns")),
        lambda i: is_reply(i) | (is_last(i) & F.lit(keep_unanswered)),
    )
    end_index = F.col("place")
    reply = F.when(
        is_reply(end_index), escape(F.col("turns")[end_index]["text"])
    ).otherwise("")
    examples = (
        conversations.withColumn("written", F.transform("turns", _format_turn))
        .withColumn("place", F.explode(end_indices))
        .select(
            "conv_id",
            (end_index + 1).cast("bigint").alias("n_turns"),
            is_last(end_index).alias("is_whole"),
            F.concat_ws("", F.slice("written", 1, end_index + 1)).alias("text"),
            F.length(reply).alias("reply_chars"),
        )
        .withColumn("loss_end", (F.length("text") - len(TURN_END)).cast("bigint"))
    )
    loss_start = (F.col("loss_end") - F.col("reply_chars")).alias("loss_start")
    return examples.select(
        "conv_id", "n_turns", "is_whole", "text", loss_start, "loss_end"
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted example into an array of turns with their original `role` and `text`."""

    def parse_turn(formatted_turn: Column) -> Column:
        role = F.substr(
            F.substring_index(formatted_turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        text = F.substring_index(formatted_turn, TEXT_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted_text, re.escape(TURN_END)), ""), parse_turn
    )


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and hashes of turns and loss spans from the formatted text.

    `n_turns` and `turns_sha256` (role, newline, text, newline per turn) come from the `is_whole`
    example, and are null if there is none. `loss_chars` and `loss_sha256` cover the unescaped text
    of all loss masks, in order. `formatted_chars` is the total length of all `n_examples` examples.
    """
    start = F.col("loss_start")
    end = F.col("loss_end")
    loss_text = F.substr("text", (start + 1).cast("int"), (end - start).cast("int"))
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_df = examples.select(
        "conv_id",
        F.struct("n_turns", unescape(loss_text).alias("text")).alias("trained"),
        F.length("text").alias("chars"),
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
    ).withColumns(
        {
            "count": F.array_size("turns"),
            "digest": F.sha2(F.array_join(serialized_turns, ""), 256),
        }
    )
    totals = parsed_df.groupBy("conv_id").agg(
        F.max("count").cast("bigint").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("trained"))["text"]).alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _format_turn(turn: Column) -> Column:
    role = escape(turn["role"])
    text = escape(turn["text"])
    return F.concat(F.lit(TURN_START), role, F.lit(TEXT_START), text, F.lit(TURN_END))
