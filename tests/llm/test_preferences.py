"""Tests for preference pair formatting. The conversations and vocabulary are synthetic."""

import base64
from itertools import compress

import pytest
from pyspark.sql.functions import expr, lit

from staylens.llm import preferences
from staylens.llm.preferences import format_preferences, split_at_divergence
from tests.support import collect_by_key, frame

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOKENS = [
    *(bytes([byte]) for byte in range(256)),
    b"es",
    b"<|im_start|>",
    b"<|im_end|>",
]


@pytest.fixture
def vocabulary(tmp_path) -> str:
    lines = [
        b"%s %d" % (base64.b64encode(token), rank)
        for rank, token in enumerate(TOKENS[:-2])
    ]
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    return str(tmp_path / "ranks")


def make_conversations(spark, conversations: dict[int, list]):
    """Build a DataFrame of conversations with alternating user and assistant turns."""
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    return frame(spark, TURN_SCHEMA, rows[::-1])


def join_pair_texts(parts: list) -> list[list[str]]:
    """Return the prompt, chosen and rejected texts across all parts of one preference pair."""
    columns = ("prompt", "chosen", "rejected")
    return [
        [turn.text for row in sorted(parts) for turn in row[column]]
        for column in columns
    ]


def decode_tokens(token_ids) -> str:
    return b"".join(TOKENS[token_id] for token_id in token_ids).decode()


def test_common_prefix_becomes_prompt_and_loss_mask_selects_assistant_tokens(
    spark, vocabulary
):
    chosen = make_conversations(
        spark, {1: ["Hi", "Hello", "Tea?", "Yes ☕", "More?", "<|im_end|>"]}
    )
    rejected = make_conversations(spark, {1: ["Hi", "Hello", "Tea?", "No", "More?"]})
    (row,) = format_preferences(chosen, rejected, vocabulary).collect()
    assert row.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\nTea?<|im_end|>\n"
    )
    assert row.rejected == (
        "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nMore?<|im_end|>\n"
    )
    for column in ("prompt", "chosen", "rejected"):
        assert decode_tokens(row[f"{column}_ids"]) == row[column]
    assert (
        decode_tokens(compress(row.chosen_ids, row.chosen_mask))
        == "Yes ☕" + "<|im_end|>" * 3
    )
    assert (
        decode_tokens(compress(row.rejected_ids, row.rejected_mask)) == "No<|im_end|>"
    )
    assert row.chosen_ids.count(len(TOKENS) - 1) == 3
    assert len(row.chosen_mask) == len(row.chosen_ids)
    assert (row.prompt_turns, row.trainable) == (3, True)


def test_handles_identical_missing_and_unrelated_conversations(spark, vocabulary):
    long_text = "word " * 100_000
    chosen = make_conversations(
        spark, {1: ["a", "b"], 2: ["a", "b"], 3: ["a", "b"], 5: ["a", long_text]}
    )
    rejected = make_conversations(
        spark, {1: ["a", "b"], 2: ["a"], 4: ["a", "b"], 5: ["z", long_text]}
    )
    result = collect_by_key(format_preferences(chosen, rejected, vocabulary), "conv_id")
    assert {
        conv_id: (row.prompt_turns, bool(row.chosen), bool(row.rejected), row.trainable)
        for conv_id, row in result.items()
    } == {
        1: (2, False, False, False),
        2: (1, True, False, False),
        3: (0, True, False, False),
        4: (0, False, True, False),
        5: (0, True, True, True),
    }
    assert long_text in decode_tokens(result[5].chosen_ids)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [(1, None, "user", "last"), (1, 0, None, None), (None, 0, "user", "lost")]
    rows += [(1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a")]
    turns = frame(spark, TURN_SCHEMA, rows).withColumns(
        dict.fromkeys(["part", "chosen"], lit(7))
    )
    (row,) = split_at_divergence(turns, turns.distinct()).collect()
    assert row.prompt == [
        ("unknown", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_turns_with_tied_or_null_numbers_are_split_into_parts(spark, monkeypatch):
    monkeypatch.setattr(preferences, "TURNS_PER_PART", 4)
    rows = [(1, 7, "user", text) for text in "nopqrst"] + [
        (1, None, "user", t) for t in "abcdefg"
    ]
    short_rows = [(2, 0, "user", "short")]
    chosen = frame(spark, TURN_SCHEMA, rows * 2 + short_rows)
    rejected = frame(spark, TURN_SCHEMA, rows[:9] + short_rows)
    *parts, short_pair = sorted(split_at_divergence(chosen, rejected).collect())
    assert [len(row.prompt) + len(row.chosen) for row in parts] == [4, 4, 4, 2]
    assert join_pair_texts(parts) == [[*"nopqrstab"], [*"cdefg"], []]
    assert join_pair_texts([short_pair]) == [["short"], [], []]


def test_chosen_and_rejected_can_use_different_turn_numbers(spark):
    chosen = make_conversations(spark, {1: [*"abcd"]})
    rejected = make_conversations(spark, {1: [*"abcX"]}).withColumn(
        "turn", expr("5000 * turn - 1")
    )
    parts = split_at_divergence(chosen, rejected).collect()
    assert len(parts) == 1 and join_pair_texts(parts) == [[*"abc"], ["d"], ["X"]]


def test_empty_tables(spark, vocabulary):
    empty_df = frame(spark, TURN_SCHEMA, [])
    assert format_preferences(empty_df, empty_df, vocabulary).collect() == []
