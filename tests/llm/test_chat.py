"""Tests for chat formatting and loss masks. All conversations defined here are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, table, with_conflicting_columns
from textpulse.llm.__main__ import main
from textpulse.llm.chat import ChatFormatter, overlap_mask
from textpulse.llm.chat_template import Template
from textpulse.llm.queries import (
    CHAT_TOKENIZER_FILE,
    compute_chat_digests,
    resolve_tokenizer_path,
)

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "\\",
    "<",
    "/s>",
    " ",
    "\n",
    "a",
    "🙂",
]
tricky_text = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
tricky_turns = st.lists(
    st.tuples(st.sampled_from(["user", "assistant"]) | tricky_text, tricky_text)
)


@pytest.fixture(scope="module")
def formatter() -> ChatFormatter:
    return ChatFormatter(resolve_tokenizer_path(CHAT_TOKENIZER_FILE))


def test_encodes_simple_conversation(formatter):
    encoded = formatter.encode([("user", "Hi</s>"), ("assistant", " Hello there")])
    assert (
        encoded["formatted"]
        == r"<s>user<|text|>Hi<\/s></s><s>assistant<|text|> Hello there</s>"
    )
    assert (
        encoded["loss_mask"].tolist()[-4:] == [False, True, True, False]
        and encoded["loss_mask"].sum() == 2
    )


@settings(max_examples=300, deadline=None)
@given(tricky_turns)
def test_escapes_control_strings_and_loss_mask_covers_only_assistant_text(
    formatter, turns
):
    encoded = formatter.encode(turns)
    template = formatter.template
    assert template.parse(encoded["formatted"]) == turns
    assert not any(control in encoded["formatted"] for control in template.reserved)
    special_tokens = formatter.tokenizer.get_added_tokens_decoder()
    assert sum(token in special_tokens for token in encoded["token_ids"]) == 3 * len(
        turns
    )
    loss_tokens = [
        token
        for token, in_loss in zip(
            encoded["token_ids"], encoded["loss_mask"], strict=True
        )
        if in_loss
    ]
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert (
        template.unescape(
            formatter.tokenizer.decode(loss_tokens, skip_special_tokens=False)
        )
        == assistant_text
    )


def test_overlap_mask_marks_tokens_overlapping_any_span():
    offsets = [(0, 3), (3, 4), (3, 4), (4, 8), (8, 12), (12, 13)]
    assert overlap_mask(offsets, [(1, 1), (3, 5), (12, 13)]).tolist() == [
        False,
        True,
        True,
        True,
        False,
        True,
    ]


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="Control strings"):
        Template(opening="<<s>")


def test_handles_edge_case_rows(spark):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]
    rows = [
        (1, turn, "assistant" if turn % 2 else "user", text)
        for turn, text in enumerate(texts)
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, None, "assistant", "last"),
        (2, -1, None, "first"),
    ]
    rows += [(None, 0, "assistant", "again")] * 2
    rows += [(3, 0, "assistant", "long text " * 40_000), (4, 0, "user", "alone")]
    rows += [(5, turn, "assistant", str(turn)) for turn in range(700)]
    expected = []
    for conv_id in (None, 1, 2, 3, 4, 5):
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for i, turn, role, text in rows
            if i == conv_id
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    actual_df = compute_chat_digests(
        with_conflicting_columns(table(spark, rows, TURN_SCHEMA))
    )
    assert_same_rows(actual_df.drop("formatted_chars").collect(), expected)


def test_long_conversation_parts_concatenate_to_full_encoding(spark, formatter):
    turns = [
        ("assistant" if turn % 2 else "user", f" turn {turn} ") for turn in range(50)
    ]
    turns_df = table(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA
    )
    parts = sorted(
        formatter.format(turns_df, section_turns=20, part_chars=100).collect()
    )
    assert {part.section for part in parts} == {0, 1, 2} and len(parts) > 3
    for name, expected in formatter.encode(turns).items():
        assert [item for part in parts for item in part[name]] == list(expected)


def test_cli_writes_every_turn(spark, formatter, sample_dir, path):
    main(
        [
            "formatted_conversations",
            "--data",
            sample_dir,
            "--output",
            path("formatted"),
        ],
        spark,
    )
    stored = spark.read.parquet(path("formatted")).select("formatted").collect()
    turns = (
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
        .select("role", "text")
        .collect()
    )
    assert_same_rows(
        [
            turn
            for (formatted,) in stored
            for turn in formatter.template.parse(formatted)
        ],
        turns,
    )


def test_handles_empty_input(spark):
    assert compute_chat_digests(table(spark, [], TURN_SCHEMA)).collect() == []
