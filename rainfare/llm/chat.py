"""Chat formatting by prefix-target expansion: one training example per assistant turn, using built-in expressions.

Each turn is formatted as `<|turn|>role<|text|>text<|end|>`. Control strings inside a role or text are escaped by
inserting a backslash after their first character, in addition to any already there. Escaping is reversible and leaves
all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    first,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from rainfare.llm.columns import text_or_empty

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# The chat template's delimiters, plus strings that common tokenizers treat as special tokens.
CONTROL_STRINGS = (
    TURN,
    TEXT,
    END,
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)


def expand_examples(turns_df: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Expand conversations into training examples, reading only `conv_id`, `turn`, `role` and `text`.

    Each `target_role` turn produces an example whose `text` contains all `n_turns` turns up to and including it. The
    loss mask covers only that reply: code points [`loss_start`, `loss_end`). A conversation that ends with another
    role produces an extra example with `trainable` false, so no turn is lost. `is_whole` marks the longest example.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation. Turns are shuffled once, before
    expansion. Each conversation must fit in a single row, since its last example contains every turn.
    """
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    is_target = col("role") == target_role
    formatted_df = (
        turns_df.withColumn("body", escape(col("text")))
        .withColumn(
            "block", concat(lit(TURN), escape(col("role")), lit(TEXT), "body", lit(END))
        )
        .select(
            "conv_id",
            "block",
            row_number().over(turn_window).cast("long").alias("n_turns"),
            F.sum(length("block"))
            .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("end"),
            when(is_target, length("body")).otherwise(0).alias("masked"),
            is_target.alias("trainable"),
            lead("role").over(turn_window).isNull().alias("is_whole"),
        )
    )
    example_boundary = struct("n_turns", "end", "masked", "trainable", "is_whole")
    conversations_df = formatted_df.groupBy("conv_id").agg(
        _concat_ordered("n_turns", "block").alias("whole"),
        collect_list(when(col("trainable") | col("is_whole"), example_boundary)).alias(
            "cuts"
        ),
    )
    loss_end = col("end") - len(END)
    return conversations_df.select("conv_id", "whole", inline("cuts")).select(
        "conv_id",
        "n_turns",
        left("whole", col("end").cast("int")).alias("text"),
        (loss_end - col("masked")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "trainable",
        "is_whole",
    )


def parse_turns(example: Column) -> Column:
    """Parse a formatted example into an array of structs with each turn's original `role` and `text`."""
    blocks = F.filter(split(example, re.escape(END)), lambda block: block != "")
    return transform(
        blocks,
        lambda block: struct(
            unescape(substring_index(substring_index(block, TEXT, 1), TURN, -1)).alias(
                "role"
            ),
            unescape(substring_index(block, TEXT, -1)).alias("text"),
        ),
    )


def compute_conversation_digests(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests from example texts and loss masks alone, to verify them against the source.

    `turns_sha256` hashes every turn's role and text, each followed by a newline. `loss_sha256` and `loss_chars` cover
    the unescaped text of all loss spans, in order. `formatted_chars` is the total length of all examples.
    """
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    parsed_df = examples_df.select(
        "conv_id",
        "n_turns",
        "trainable",
        length("text").alias("chars"),
        unescape(substring("text", start + 1, end - start)).alias("masked"),
        when(col("is_whole"), parse_turns(col("text"))).alias("turns"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        first("turns", ignorenulls=True).alias("turns"),
        _concat_ordered("n_turns", "masked").alias("masked"),
        F.sum("chars").alias("formatted_chars"),
        count_if("trainable").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, _control_prefix_pattern(), r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _control_prefix_pattern() + r"\\", "$1")


def _control_prefix_pattern() -> str:
    """Build a regex that captures a control string's first character, allowing any number of backslashes after it."""
    return (
        "("
        + "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in CONTROL_STRINGS
        )
        + ")"
    )


def _concat_ordered(order_col: str, text_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
    )
