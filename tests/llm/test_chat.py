"""Tests for chat example formatting and round-trip parsing. All conversations are synthetic."""

import hashlib
import random
import re

from rainfare.llm.chat import (
    CONTROL_STRINGS,
    expand_examples,
    compute_conversation_digests,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import executed_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_creates_one_example_per_reply_with_preceding_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi 🙂"),
        ("assistant", "Héllo"),
        ("user", "Bye"),
        ("assistant", "Ciao"),
    ]
    turns = table(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first, second = sorted(expand_examples(turns).collect())

    assert first.text == "".join(
        f"<|turn|>{role}<|text|>{text}<|end|>" for role, text in messages[:3]
    )
    assert (
        second.text
        == first.text
        + "<|turn|>user<|text|>Bye<|end|><|turn|>assistant<|text|>Ciao<|end|>"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Héllo",
        "Ciao",
    ]
    assert [
        (row.n_turns, row.is_whole) for row in (first, second) if row.trainable
    ] == [(3, False), (5, True)]


def test_preserves_null_and_duplicate_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 1, "assistant", "twice")] * 2 + [
        (None, 0, "user", "alone"),
        (2, 0, "assistant", None),
    ]
    digests = compute_conversation_digests(
        expand_examples(with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)))
    )
    expected_transcript = (
        "\n\nuser\na\nuser\nb\nassistant\ntwice\nassistant\ntwice\nuser\nlast\n"
    )
    assert collect_sorted_rows(digests.drop("formatted_chars")) == [
        (None, 1, sha256_hex("user\nalone\n"), 0, sha256_hex(""), 0),
        (1, 6, sha256_hex(expected_transcript), 10, sha256_hex("twicetwice"), 2),
        (2, 1, sha256_hex("assistant\n\n"), 0, sha256_hex(""), 1),
    ]


def test_control_strings_are_escaped_and_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "|end|>",
        "/s>",
        "INST]",
        "<\\|turn|>",
        "<\\\\s>",
        "$1",
        "\n",
        "é",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["assistant", "user", "<|text|>"]),
            "".join(rng.choices(fragments, k=8)),
        )
        for conv_id in range(60)
        for turn in range(4)
    ]
    rows += [(60, turn, "assistant", "long " * 2000) for turn in range(60)]
    examples = expand_examples(table(spark, rows, TURNS_SCHEMA))
    for row in examples.where("is_whole").collect():
        assert [
            row.text.count(control_string) for control_string in CONTROL_STRINGS
        ] == [row.n_turns] * 3 + [0] * 7
    for row in compute_conversation_digests(examples).collect():
        messages = [turn[2:] for turn in rows if turn[0] == row.conv_id]
        assert row.turns_sha256 == sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        )
        assert row.loss_sha256 == sha256_hex(
            "".join(text for role, text in messages if role == "assistant")
        )


def test_plan_has_single_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = executed_plan(
        compute_conversation_digests(
            expand_examples(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
        )
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert compute_conversation_digests(
        expand_examples(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
