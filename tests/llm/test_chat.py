"""Test chat formatting against string concatenation and with round-trip parsing.

All conversations are synthetic.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from txgate.llm.chat import ChatTemplate, audit_chats, format_chats, unescape

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
CHATML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("<|endoftext|>",))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_are_delimited_and_loss_spans_cover_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "é</s>"), (1, 0, "user", "😀 [INST]\\")]
    (chat,) = format_chats(spark.createDataFrame(rows, TURN_SCHEMA)).collect()
    assert chat.text == r"<s>user<|text|>😀 [\INST]\\</s><s>assistant<|text|>é<\/s></s>"
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [r"é<\/s>"]


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_adversarial_content_round_trips_exactly(spark, template):
    rng = random.Random(6)
    fragments = [*template.controls, *"<[\\\\/s>|\n é😀", "<\\/s>", "INST]"]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(5)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    formatted = format_chats(
        spark.createDataFrame(rows, TURN_SCHEMA), template
    ).collect()
    assert {chat.conv_id: template.parse(chat.text) for chat in formatted} == chats
    for chat in formatted:
        loss_texts = [unescape(chat.text[start:end]) for start, end in chat.loss_spans]
        assert loss_texts == [
            text for role, text in chats[chat.conv_id] if role == "assistant"
        ]
        assert not any(control in chat.text for control in template.reserved)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "assistant", "z"),
        (None, 1, "assistant", "z"),
        (None, None, None, None),
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {"part": F.lit(9), "size": F.lit("x")}
    )
    transcript = "\n\nassistant\nz\nassistant\nz\nuser\na\nuser\nb\n"
    assert collect_sorted_rows(audit_chats(format_chats(turns))) == [
        (None, 5, sha256(transcript), 2, sha256("zz"), 105)
    ]


def test_large_conversation_splits_losslessly_into_bounded_chunks(spark):
    rows = [(1, min(turn, 2000), "assistant", f"turn {turn}") for turn in range(3000)]
    turns = spark.createDataFrame(
        [*rows, (2, 0, "user", "long " * 400_000)], TURN_SCHEMA
    )
    chunked = format_chats(turns, part_turns=100, piece_bytes=2000)
    unchunked = format_chats(turns, part_turns=10**6)
    assert unchunked.count() == 2
    assert chunked.filter("conv_id = 1").agg(F.max(F.length("text"))).first()[0] < 2100
    assert collect_sorted_rows(audit_chats(chunked)) == collect_sorted_rows(
        audit_chats(unchunked)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_chats(format_chats(spark.createDataFrame([], TURN_SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize("control", ["", "#", "<<SYS>>", "<a\\b>"])
def test_rejects_unescapable_control_strings(control):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(control,))
