"""Chat template rendering for training data, with round-trip validation.

The grammar is ``(opening role separator text closing)*``, where role and text contain no control strings. The parser
needs only the rendered text. Each turn is rendered at the lowest escape level that parses back to the original
turn, so ordinary text is left unchanged and no text can inject a turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.expressions import let, scan

# Level 0 escapes nothing, level 1 control strings, and level 2 "&" and any character that can start a control string.
ESCAPE_LEVELS = (0, 1, 2)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, plus other ``reserved`` strings that a tokenizer would treat as control tokens.

    A control string is escaped by writing its first character as a numeric reference: ``&#60;/s>`` for ``</s>``.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        controls = self.controls
        if any(
            control in other
            for i, control in enumerate(controls)
            for other in controls[:i] + controls[i + 1 :]
        ):
            raise ValueError("No control string may be empty or part of another")
        if set(self.initials) & set("&#;0123456789"):
            raise ValueError(
                "No control string may begin with a character of the escape sequences"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    @property
    def initials(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def render(self, role: Column, text: Column, level: Column) -> Column:
        """Render one turn at the given escape level (see `ESCAPE_LEVELS`)."""
        role = self.escape(role, level)
        text = self.escape(text, level)
        return F.concat(
            F.lit(self.opening), role, F.lit(self.separator), text, F.lit(self.closing)
        )

    def escape(self, content: Column, level: Column) -> Column:
        minimally_escaped = content
        fully_escaped = content
        for control in self.controls:
            minimally_escaped = F.replace(
                minimally_escaped,
                F.lit(control),
                F.lit(_to_character_reference(control[0]) + control[1:]),
            )
        for character in ["&", *self.initials]:
            fully_escaped = F.replace(
                fully_escaped,
                F.lit(character),
                F.lit(_to_character_reference(character)),
            )
        return (
            F.when(level == 0, content)
            .when(level == 1, minimally_escaped)
            .otherwise(fully_escaped)
        )

    def unescape(self, content: Column) -> Column:
        for character in [*self.initials, "&"]:
            content = F.replace(
                content, F.lit(_to_character_reference(character)), F.lit(character)
            )
        return content

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs, or null if it is malformed."""

        def unescape_turn(turn: Column) -> Column:
            return F.struct(
                *[self.unescape(turn[field]).alias(field) for field in ("role", "text")]
            )

        return F.transform(self._escaped_turns(formatted), unescape_turn)

    def text_spans(self, formatted: Column, roles: Sequence[str]) -> Column:
        """Return the text spans of turns by ``roles``, as half-open ``start`` and ``end`` offsets in code points."""
        markers_length = len(self.opening + self.separator + self.closing)

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.closing)
            span = F.struct(
                (end - F.length(turn["text"])).alias("start"), end.alias("end")
            )
            return F.when(self.unescape(turn["role"]).isin(list(roles)), span)

        def build_spans(turns: Column) -> Column:
            offsets = scan(
                turns,
                F.lit(0),
                lambda acc, turn: acc
                + markers_length
                + F.length(turn["role"])
                + F.length(turn["text"]),
            )
            return F.array_compact(
                F.zip_with(turns, F.slice(offsets, 2, F.size(turns)), build_span)
            )

        return let(self._escaped_turns(formatted), build_spans)

    def _escaped_turns(self, formatted: Column) -> Column:
        """Split before each control string. Segments must form triples of role, text and a bare closing marker."""

        def is_valid_segment(segment: Column, index: Column) -> Column:
            is_role = segment.startswith(self.opening)
            is_text = segment.startswith(self.separator)
            return (
                F.when(index % 3 == 0, is_role)
                .when(index % 3 == 1, is_text)
                .otherwise(segment == self.closing)
            )

        def parse_turns(segments: Column) -> Column:
            def parse_turn(start: Column) -> Column:
                role = F.substr(segments[start], F.lit(len(self.opening) + 1))
                text = F.substr(segments[start + 1], F.lit(len(self.separator) + 1))
                return F.struct(role.alias("role"), text.alias("text"))

            well_formed = (F.size(segments) % 3 == 0) & F.array_min(
                F.transform(segments, is_valid_segment)
            )
            return F.when(
                well_formed,
                F.transform(
                    F.sequence(F.lit(0), F.size(segments) - 1, F.lit(3)), parse_turn
                ),
            )

        return let(
            F.split(formatted, f"(?={'|'.join(map(re.escape, self.controls))})"),
            parse_turns,
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text. Other columns are ignored.

    Returns ``conv_id``, ``part``, the ``formatted`` text, ``loss_spans`` (the loss mask over the text of
    ``loss_roles``) and ``n_escaped`` (the number of escaped turns). Each part covers ``turns_per_part`` turn numbers,
    so a very large conversation is distributed across tasks. Concatenating its parts in order gives the full text.

    Null roles and texts are treated as empty, and null ids form one conversation. Turns with a null number sort last,
    in a null part. Ties on turn number are broken by role and text, and duplicate rows are kept as separate turns.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        role,
        text,
    )
    rows = rows.withColumn(
        "rendering", _escape_for_round_trip(template, F.col("role"), F.col("text"))
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text", "rendering"))
    )
    parts = rows.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))

    def validate_round_trip(formatted: Column) -> Column:
        expected = F.transform(
            "turns",
            lambda turn: F.struct(
                turn["role"].alias("role"), turn["text"].alias("text")
            ),
        )
        error_message = F.format_string(
            "Conversation %s does not parse back under this template", "conv_id"
        )
        return F.when(template.parse(formatted) == expected, formatted).otherwise(
            F.raise_error(error_message)
        )

    parts = parts.select(
        "conv_id",
        "part",
        let(F.concat_ws("", "turns.rendering.text"), validate_round_trip).alias(
            "formatted"
        ),
        F.size(F.array_remove("turns.rendering.level", 0))
        .cast("long")
        .alias("n_escaped"),
    )
    return parts.withColumn(
        "loss_spans", template.text_spans(F.col("formatted"), loss_roles)
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract, unescape and concatenate the text covered by a loss mask."""
    texts = F.transform(
        spans,
        lambda span: F.substring(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return F.concat_ws("", F.transform(texts, template.unescape))


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` and compute counts and SHA-256 digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256`` hashes the output
    of `extract_loss_text`. Digests cannot be merged across parts, so this audit collects each conversation into one row.
    """
    turns = template.parse(F.col("formatted"))
    parsed_parts = parts.select(
        "conv_id",
        "part",
        F.transform(
            turns,
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        ).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans"), template).alias(
            "loss"
        ),
        F.length("formatted").alias("formatted_chars"),
        "n_escaped",
    )
    conversations = parsed_parts.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.isnull("part"), "part", "turns", "loss"))
        ).alias("parts"),
        *[F.sum(name).alias(name) for name in ("formatted_chars", "n_escaped")],
    )
    turns = F.flatten("parts.turns")
    loss_text = F.concat_ws("", "parts.loss")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def _escape_for_round_trip(
    template: ChatTemplate, role: Column, text: Column
) -> Column:
    """Render a turn at the lowest escape level that round-trips, returning its ``text`` and ``level``."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))

    def try_render(level: Column) -> Column:
        def check_round_trip(rendered: Column) -> Column:
            return F.when(
                template.parse(rendered) == expected,
                F.struct(rendered.alias("text"), level.alias("level")),
            )

        return let(template.render(role, text, level), check_round_trip)

    initial = F.lit(None).cast("struct<text: string, level: int>")
    return F.aggregate(
        F.lit(list(ESCAPE_LEVELS)),
        initial,
        lambda acc, level: F.coalesce(acc, try_render(level)),
    )


def _to_character_reference(character: str) -> str:
    return f"&#{ord(character)};"
