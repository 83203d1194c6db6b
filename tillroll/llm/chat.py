"""Render conversations as training text with round-trip validation, using only Spark SQL.

The grammar is::

    conversation = { START role NEWLINE content END NEWLINE }

where a role contains no newline, and neither role nor content contains a control string. Both use
HTML-style escapes, e.g. ``&#60;`` for code point 60. Each turn is rendered, parsed and compared
with its source. If the round trip fails, it is rendered again at the next escape level, so text
that needs no escaping is left unchanged.
"""

from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    instr,
    length,
    lit,
    raise_error,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.columns import all_of
from tillroll.llm.corpus import sanitized_text
from tillroll.operators.joins import Lookup
from tillroll.operators.ranking import add_running_totals

TURNS_PER_PART = 512

_TURN_ORDER = ["turn", "role", "text"]


class EscapeLevel(IntEnum):
    """Escape levels, from least to most aggressive. The last is reversible for any text."""

    NONE = 0
    CONTROL_STRINGS = 1
    EVERYTHING = 2


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``start`` and ``end`` turn delimiters, plus other ``reserved`` strings."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        if any(
            control[:1] in "&#;0123456789" or "\n" in control
            for control in self.controls
        ):
            raise ValueError(
                "a control string must be one line that doesn't start like an escape"
            )
        if self.start in self.end or self.end in self.start:
            raise ValueError("neither of start and end may hold the other")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which must not occur within a turn."""
        return self.start, self.end, *self.reserved

    def render(self, role: Column, text: Column, level: EscapeLevel) -> Column:
        """Render a single turn at the given escape level."""
        role = self._escape(role, level)
        text = self._escape(text, level)
        if level == EscapeLevel.EVERYTHING:
            role = _replace_all(role, {"\n": _html_entity("\n")})
        return concat(lit(self.start), role, lit("\n"), text, lit(self.end + "\n"))

    def parse(self, rendered: Column) -> Column:
        """Parse a conversation into ``(role, text)`` structs, with null for malformed input."""

        def parse_turn(segment: Column) -> Column:
            body = substring_index(segment, self.end, 1)
            role = substring_index(body, "\n", 1)
            text = substr(body, length(role) + 2)
            is_terminated = segment == concat(body, lit(self.end + "\n"))
            reserved_checks = [~segment.contains(control) for control in self.reserved]
            turn = struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )
            return when(
                all_of([is_terminated, body.contains("\n"), *reserved_checks]), turn
            )

        start_pattern = "".join(
            rf"\x{{{ord(character):x}}}" for character in self.start
        )
        segments = F.filter(
            split(rendered, start_pattern), lambda _, position: position > 0
        )
        has_valid_start = rendered.startswith(self.start) | (rendered == "")
        return when(has_valid_start, transform(segments, parse_turn))

    def unescape(self, text: Column) -> Column:
        """Restore an escaped role or content to its original text."""
        characters = [*self._openers(), "\n", "&"]
        return _replace_all(
            text, {_html_entity(character): character for character in characters}
        )

    def _escape(self, text: Column, level: EscapeLevel) -> Column:
        replacements = {
            EscapeLevel.NONE: {},
            EscapeLevel.CONTROL_STRINGS: {
                control: _html_entity(control[0]) + control[1:]
                for control in self.controls
            },
            EscapeLevel.EVERYTHING: {
                char: _html_entity(char) for char in ["&", *self._openers()]
            },
        }
        return _replace_all(text, replacements[level])

    def _openers(self) -> list[str]:
        return sorted({control[0] for control in self.controls})


CHATML = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the ``start`` and ``end`` of each
    ``loss_role`` turn's content, as zero-based code point offsets, end exclusive. Conversations
    longer than ``turns_per_part`` turns are split into parts, numbered from 0, so that no task
    collects an unbounded conversation. Each part is parsed again, and the job fails if it differs
    from its source.

    A null role or text is treated as empty, and text is never truncated. Null turn numbers sort
    first. Ties are broken by role, then text, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty
    output.
    """
    source_df = turns_df.select(
        "conv_id", "turn", sanitized_text("role"), sanitized_text("text")
    )
    source_df = _assign_parts(source_df, turns_per_part)
    turn_window = Window.partitionBy("conv_id", "part").orderBy(_TURN_ORDER)
    # Render after repartitioning so that each text is shuffled only once.
    rendered_df = source_df.repartition("conv_id", "part").withColumn(
        "rendered", _render_reversibly(template)
    )
    offsets_df = rendered_df.withColumn(
        "turn_end",
        F.sum(length("rendered")).over(
            turn_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )

    start = F.col("turn_end") - length("rendered") + instr("rendered", "\n")
    end = F.col("turn_end") - len(template.end) - 1
    span = when(
        F.col("role") == loss_role, struct(start.alias("start"), end.alias("end"))
    )
    turn = struct("turn_end", "rendered", xxhash64("role", "text").alias("source"))
    parts_df = offsets_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )

    parts_df = parts_df.withColumn("text", array_join("turns.rendered", ""))
    parsed_hashes = transform(
        template.parse(F.col("text")), lambda t: xxhash64(t.role, t.text)
    )
    error = raise_error(format_string("conversation %s doesn't parse back", "conv_id"))
    validated_text = when(
        parsed_hashes == F.col("turns.source"), F.col("text")
    ).otherwise(error)
    return parts_df.select(
        "conv_id", "part", validated_text.alias("text"), "loss_spans"
    )


def digest_conversations(
    parts_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums to compare with the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per turn),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text under the loss mask) and
    ``formatted_chars``. Partial SHA-256 digests can't be merged, so each conversation must fit in
    a single row.
    """
    turn_texts = transform("turns", lambda t: concat_ws("\n", t.role, t.text, lit("")))
    loss_texts = transform(
        "loss_spans", lambda s: substr("text", s.start + 1, s.end - s.start)
    )
    parsed_df = parts_df.withColumn("turns", template.parse(F.col("text"))).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        length("text").alias("n_chars"),
        array_join(turn_texts, "").alias("said"),
        array_join(
            transform(loss_texts, lambda text: template.unescape(text)), ""
        ).alias("loss"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_chars").alias("formatted_chars"),
        sort_array(collect_list(struct("part", "said", "loss"))).alias("parts"),
    )
    transcript = array_join("parts.said", "")
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(transcript, 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part`` number. Only multi-part conversations need to be ranked."""
    multipart_df = (
        turns_df.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    multipart_ids = Lookup(multipart_df, ["conv_id"], conversations=count("*"))
    unsplit_df = turns_df.selectExpr("*", "0L AS part")
    if not multipart_ids.measured["conversations"]:
        return unsplit_df
    # Identical rows can be in any order, so use the source partition id to spread them over tasks.
    salted_df = multipart_ids.join(turns_df, "left_semi").withColumn(
        "origin", spark_partition_id()
    )
    ranked_df = add_running_totals(
        salted_df, [*_TURN_ORDER, "origin"], {"turns": lit(1)}, by=["conv_id"]
    )
    split_df = ranked_df.selectExpr(
        *turns_df.columns, f"(turns_so_far - 1) div {turns_per_part} AS part"
    )
    return multipart_ids.join(unsplit_df, "left_anti").union(split_df)


def _render_reversibly(template: ChatTemplate) -> Column:
    """Render a turn at the lowest escape level that round-trips. Higher levels aren't evaluated."""
    role, text = F.col("role"), F.col("text")
    candidates = [template.render(role, text, level) for level in EscapeLevel]
    expected = array(struct(role, text))
    return coalesce(*[when(template.parse(col) == expected, col) for col in candidates])


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _html_entity(character: str) -> str:
    return f"&#{ord(character)};"
