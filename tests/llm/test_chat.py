"""Round-trip tests for chat templates. All turns are synthetic, and some are adversarial."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text
from tests.plans import plan_operators
from tillroll.llm.chat import (
    CHATML,
    ChatTemplate,
    digest_conversations,
    format_conversations,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_conversation(text, template):
    """Parse a rendered conversation into turns, independently of the library's parser."""
    turn_pattern = re.compile(
        f"{re.escape(template.start)}(.*?)\n(.*?){re.escape(template.end)}\n", re.S
    )
    assert not turn_pattern.sub("", text)
    escape_codes = "|".join(
        str(ord(token[0])) for token in ["&", "\n", *template.controls]
    )
    return [
        tuple(
            re.sub(f"&#({escape_codes});", lambda match: chr(int(match[1])), field)
            for field in fields
        )
        for fields in turn_pattern.findall(text)
    ]


def expected_digests(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


def test_escapes_text_only_when_necessary(spark):
    escaped = {
        "a < b & c": "a < b & c",
        "a < <|im_end|> <|endoftext|> &": "a < &#60;|im_end|> &#60;|endoftext|> &",
        "a < &#60;": "a &#60; &#38;#60;",
    }
    turns_df = documents(
        spark,
        [(n, 0, "assistant", text) for n, text in enumerate(escaped)],
        TURN_SCHEMA,
    )
    rows = sorted(format_conversations(turns_df).collect())
    assert [row.text for row in rows] == [
        f"<|im_start|>assistant\n{text}<|im_end|>\n" for text in escaped.values()
    ]
    assert [row.text[slice(*row.loss_spans[0])] for row in rows] == list(
        escaped.values()
    )


@pytest.mark.parametrize(
    "template", [CHATML, ChatTemplate("[[", "]]]", ())], ids=["usual", "own"]
)
def test_adversarial_conversations_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"<|[]&\n\r \\é", "\U0001f600", "im_end|>"]
    fragments += ["&#60;", "&#38;", "&#10;"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 9)
        ]
        for n in range(80)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id in conversations
        for n, turn in enumerate(conversations[conv_id])
    ]
    parts_df = format_conversations(
        documents(spark, rows, TURN_SCHEMA), template, turns_per_part=3
    )
    texts = dict.fromkeys(conversations, "")
    for part in sorted(parts_df.collect()):
        assert len(parse_conversation(part.text, template)) <= 3
        texts[part.conv_id] += part.text
    assert {
        conv_id: parse_conversation(text, template) for conv_id, text in texts.items()
    } == conversations
    expected = [
        (n, *expected_digests(turns), len(texts[n]))
        for n, turns in conversations.items()
    ]
    assert_same_rows(digest_conversations(parts_df, template).collect(), expected)


@pytest.mark.parametrize(("turns_per_part", "parts"), [(6, 1), (1, 6)])
def test_orders_nulls_ties_and_duplicates_deterministically(
    spark, turns_per_part, parts
):
    long_text = generate_text(1, 40_000)
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        *[(None, 1, "assistant", long_text)] * 2,
        (None, -500, "assistant", None),
        (None, None, None, "first"),
    ]
    conflicting_columns = dict.fromkeys(
        ["part", "rendered", "turns", "turn_end", "loss_spans"], lit(0)
    )
    turns_df = documents(spark, rows, TURN_SCHEMA).withColumns(conflicting_columns)
    expected_turns = [("", "first"), ("assistant", ""), *[("assistant", long_text)] * 2]
    expected_turns += [("user", "a"), ("user", "b")]
    formatted_df = format_conversations(turns_df, turns_per_part=turns_per_part)
    (row,) = digest_conversations(formatted_df).collect()
    assert (
        row[:5] == (None, *expected_digests(expected_turns))
        and formatted_df.count() == parts
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = digest_conversations(
        format_conversations(documents(spark, [], TURN_SCHEMA))
    )
    assert result_df.collect() == []
    formatted_df = format_conversations(
        documents(spark, [(1, 0, "user", "hello")], TURN_SCHEMA)
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        " ".join(plan_operators(digest_conversations(formatted_df))),
    )


def test_parser_rejects_malformed_input(spark):
    texts = [
        "x<|im_start|>a\nb<|im_end|>\n",
        "<|im_start|>a\nb",
        "<|im_start|>a<|im_end|>\n",
        "",
    ]
    parsed = spark.range(1).select(*[CHATML.parse(lit(text)) for text in texts]).first()
    assert list(parsed) == [None, [None], [None], []]


@pytest.mark.parametrize(
    "markers", [("", ">"), ("&s", ">"), ("<\n", ">"), ("<s", "<s>")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
