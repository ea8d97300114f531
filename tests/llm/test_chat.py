"""Tests for chat formatting. All turns, including the injection attempts, are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laurel.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.corpus import make_df, generate_text, with_colliding_columns

TURN_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def collect_digests(parts, template: ChatTemplate = ChatTemplate()) -> dict:
    return {
        row[0]: tuple(row[1:5])
        for row in compute_conversation_digests(parts, template).collect()
    }


def test_turns_are_minimally_escaped(spark):
    rows = [
        (1, 0, "user", "a < b & [c]"),
        (1, 1, "assistant", "😀</s>[INST]"),
        (1, 2, "assistant", "&#60;s> <"),
    ]
    part = format_conversations(make_df(spark, rows, TURN_SCHEMA)).first()
    assert part.formatted == (
        "<s>user<|says|>a < b & [c]</s>"
        "<s>assistant<|says|>😀&#60;/s>&#91;INST]</s>"
        "<s>assistant<|says|>&#38;#60;s> &#60;</s>"
    )
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "😀&#60;/s>&#91;INST]",
        "&#38;#60;s> &#60;",
    ]
    assert part.n_escaped == 2


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "\n", "<|im_end|>", ()),
        ChatTemplate("**", "::", "$$", ()),
    ],
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(5)
    fragments = [
        *template.controls,
        *(token[:-1] for token in template.controls),
        "&",
        "#60;",
        "&#38;",
        ">",
        "assistant",
        "é😀",
        "\n",
        "\\",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    rng.shuffle(rows)
    parts = format_conversations(
        make_df(spark, rows, TURN_SCHEMA), template, turns_per_part=4
    )
    assert collect_digests(parts, template) == {
        conv_id: expected_digests(messages)
        for conv_id, messages in conversations.items()
    }


def test_parser_returns_null_for_malformed_input(spark):
    malformed_texts = [
        "",
        "x",
        "<s>user<|says|>open",
        "x<s>a<|says|>b</s>",
        "<s>a<|says|>b</s>x",
        "<s>a<|says|>[INST]</s>",
        "<s>a</s><|says|>",
    ]
    parsed_df = spark.createDataFrame(
        [(text,) for text in malformed_texts], "text string"
    ).select(ChatTemplate().parse(F.col("text")))
    assert [row[0] for row in parsed_df.collect()] == [None] * len(malformed_texts)


def test_handles_nulls_duplicates_and_column_collisions(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -1, None, None),
    ]
    rows += [(None, 0, "assistant", long_text), (None, 1, "assistant", None)]
    assert collect_digests(
        format_conversations(
            with_colliding_columns(make_df(spark, rows, TURN_SCHEMA)).withColumn(
                "part", F.lit("mine")
            )
        )
    ) == {
        1: expected_digests(
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        None: expected_digests([("assistant", long_text), ("assistant", "")]),
    }


def test_long_conversation_is_split_into_parts(spark):
    messages = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(5000)
    ]
    parts = format_conversations(
        make_df(
            spark,
            [(1, turn, *message) for turn, message in enumerate(messages)],
            TURN_SCHEMA,
        )
    )
    assert parts.count() == 20 and collect_digests(parts) == {
        1: expected_digests(messages)
    }


def test_empty_table_and_ambiguous_template(spark):
    assert collect_digests(format_conversations(make_df(spark, [], TURN_SCHEMA))) == {}
    with pytest.raises(ValueError, match="part of another"):
        ChatTemplate(separator="s>")
