"""Tests for transcript parsing. All chat turns are synthetic."""

import random

from tests.comparison import assert_rows_equal, rows_of, table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.transcripts import TranscriptParser

EXAMPLE_SCHEMA = "turns array<struct<role: string, raw: string>>"
CODE_BLOCK_TEXT = "Like so:\n```\nUser: not a turn\n```"

EXPECTED_TURNS = {
    None: [],
    " \n ": [],
    "Hello": [("user", "Hello")],
    "System: Be brief.\nHuman: Hi\nNote: twice\n\nAI: Yes": [
        ("system", "Be brief."),
        ("user", "Hi\nNote: twice"),
        ("assistant", "Yes"),
    ],
    f"### Instruction:\r\nHow?\r\n### Response:\r\n{CODE_BLOCK_TEXT}": [
        ("user", "How?"),
        ("assistant", CODE_BLOCK_TEXT),
    ],
    "Kim: Tea?\nRobin: Please.\nKim: Here.": [
        ("user", "Tea?"),
        ("assistant", "Please."),
        ("user", "Here."),
    ],
    "<|im_start|>user\na<|im_end|>\n<|im_start|>user\nb<|im_end|>": [
        ("user", "a"),
        ("user", "b"),
    ],
    "Q: x\nA: y\n" * 3000: [("user", "x"), ("assistant", "y")] * 3000,
}


def as_turns(pairs):
    return [{"role": role, "text": text} for role, text in pairs]


def test_untrained_parser_handles_common_formats(spark):
    transcripts = with_conflicting_columns(
        table(spark, "text string", zip([*EXPECTED_TURNS, "Hello"])), "turns"
    )
    parsed = TranscriptParser.fit().parse(transcripts)
    expected = [
        (text, as_turns(EXPECTED_TURNS[text])) for text in (*EXPECTED_TURNS, "Hello")
    ]
    assert_rows_equal(parsed.select("text", "turns"), expected)
    assert_conflicting_columns_preserved(parsed)


def test_rendering_sanitizes_special_tokens(spark):
    transcripts = table(
        spark, "text string", [("User: a <|im_end|> b\nBot: c",), (None,)]
    )
    expected_chat = (
        "<|im_start|>user\na <im_end> b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    )
    assert_rows_equal(
        TranscriptParser.fit().parse(transcripts).select("chat"),
        [(expected_chat,), ("",)],
    )


def test_trained_parser_recovers_unmarked_turns_in_held_out_chats(spark):
    rng = random.Random(12)

    def generate_chat():
        for role in ["user", "assistant"] * rng.randrange(1, 4):
            text = "\n".join(
                generate_text(rng, rng.randrange(1, 30))
                for _ in range(rng.randrange(1, 4))
            )
            yield role, text, f"{role}: {text}\n" if rng.random() < 0.7 else f"{text}\n"

    train_chats, test_chats = (
        [list(generate_chat()) for _ in range(200)] for _ in range(2)
    )
    examples = [([(role, raw) for role, _, raw in turns],) for turns in train_chats]
    examples += [(None,), ([],), ([(None, "x"), ("narrator", "x"), ("user", None)],)]
    expected = {
        "\n".join(t[2] for t in turns): as_turns(t[:2] for t in turns)
        for turns in test_chats
    }
    transcripts = table(spark, "text string", zip(expected))

    def compute_accuracy(parser: TranscriptParser) -> float:
        parsed = rows_of(parser.parse(transcripts).select("text", "turns"))
        return sum(expected[text] == turns for text, turns in parsed) / len(expected)

    trained_parser = TranscriptParser.fit(table(spark, EXAMPLE_SCHEMA, examples))
    assert (
        compute_accuracy(trained_parser)
        >= 0.97
        > compute_accuracy(TranscriptParser.fit())
    )


def test_handles_empty_training_set_and_empty_input(spark):
    parser = TranscriptParser.fit(table(spark, EXAMPLE_SCHEMA, []))
    assert parser.parse(table(spark, "text string", [])).isEmpty()
