"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dockpulse.llm.chat import format_conversations, extract_loss_text, parse_turns
from dockpulse.llm.queries import audit_chat_formatting
from tests.helpers import get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "<text>",
    "<next>",
    "</turn>\n",
    "<",
    "\\",
    "turn>",
    "/turn>",
    "$1",
    "😀",
]


def make_edge_case_turns():
    rng = random.Random(1)
    adversarial_texts = (
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=5)) for _ in range(150)
    )
    roles = ["user", "assistant", "assistant", None, "<text>\\"]
    rows = [
        (
            rng.choice([1, 1, 2, 3, None]),
            rng.choice([*range(20), None]),
            rng.choice(roles),
            text,
        )
        for text in [*EDGE_CASE_TEXTS, make_random_text(30_000, 1), *adversarial_texts]
    ]
    return rows + rows[:5]


def get_ordered_turns(rows, conv_id):
    turns = [
        (t is None, t, role or "", text or "")
        for c, t, role, text in rows
        if c == conv_id
    ]
    return [(role, text) for _, _, role, text in sorted(turns)]


def test_formats_conversation_with_loss_spans(frame):
    rows = [
        (1, 2, "assistant", "a </turn>"),
        (1, 1, "user", "there"),
        (1, 0, "user", "Hi"),
    ]
    [row] = format_conversations(
        frame(TURNS_SCHEMA, *rows, (1, 3, "assistant", "b"))
    ).collect()
    assert row.text == (
        "<turn>user<text>Hi<next>there</turn>\n<turn>assistant<text>a <\\/turn><next>b</turn>\n"
    )
    assert row.n_messages == 2
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "a <\\/turn>",
        "b",
    ]


@pytest.mark.usefixtures("at_any_size")
def test_chunked_conversations_round_trip(frame):
    rows = make_edge_case_turns()
    turns_df = frame(TURNS_SCHEMA, *rows).withColumns(
        {"place": F.lit(0), "part": F.lit("in the way")}
    )
    chunks_df = format_conversations(turns_df, turns_per_part=7).sort("part")
    parsed_columns = parse_turns("text"), extract_loss_text("text", "loss_spans")
    actual = chunks_df.select("conv_id", *parsed_columns).collect()
    assert max(len(turns) for _, turns, _ in actual) == 7
    for conv_id in (1, 2, 3, None):
        chunks, expected = [
            row for row in actual if row.conv_id == conv_id
        ], get_ordered_turns(rows, conv_id)
        assert [turn for _, turns, _ in chunks for turn in turns] == expected
        assert "".join(loss_text for *_, loss_text in chunks) == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_audit_computes_digests_without_python_udfs(frame):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = make_edge_case_turns()
    audit_df = audit_chat_formatting(frame(TURNS_SCHEMA, *rows))
    actual = {row.conv_id: row[1:5] for row in audit_df.collect()}
    for conv_id in (1, 2, 3, None):
        turns = get_ordered_turns(rows, conv_id)
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert actual.pop(conv_id) == (
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )
    assert not actual
    assert "Python" not in get_physical_plan(audit_df)


def test_empty_input(frame):
    assert audit_chat_formatting(frame(TURNS_SCHEMA)).collect() == []
