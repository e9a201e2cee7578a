"""Round-trip tests for conversation formatting and parsing. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from signfold.llm.chat import Template, format_conversations, masked_texts, parse_turns
from tests.llm.corpus import generate_text, with_clashes
from tests.support import make_df, get_physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "<\\/s>",
    "<|says|>",
    "<|again|>",
    "[INST]",
    "[\\\\/INST]",
    "<",
    "s>",
]
FRAGMENTS += ["\\", "$1", "\n", "😀", "a", "{end}", "{\\go}"]


def parse_conversations(formatted, template=Template()):
    """Return the turns and masked texts per conversation, and the maximum turn count per part."""
    text = F.col("formatted")
    parts = formatted.orderBy("part").select(
        "conv_id",
        parse_turns(text, template),
        masked_texts(text, F.col("loss_spans"), template),
    )
    turns = defaultdict(list)
    masked = defaultdict(list)
    max_part_turns = 0
    for conv_id, part_turns, part_masked in parts.collect():
        turns[conv_id] += map(tuple, part_turns)
        masked[conv_id] += part_masked
        max_part_turns = max(max_part_turns, len(part_turns))
    return turns, masked, max_part_turns


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "é </s>"),
        (1, 0, "user", "[INST] hi"),
        (1, 3, "assistant", None),
        (1, 1, "user", "a < b \\ c"),
    ]
    formatted = format_conversations(make_df(spark, rows, TURN_SCHEMA))
    (row,) = formatted.collect()

    assert row.formatted == (
        "<s>user<|says|>[\\INST] hi<|again|>a < b \\ c</s>"
        "<s>assistant<|says|>é <\\/s><|again|></s>"
    )
    assert [tuple(span) for span in row.loss_spans] == [(67, 7), (83, 0)]
    assert "Python" not in get_physical_plan(formatted)


@pytest.mark.parametrize(
    "template", [Template(), Template("{go}", "{is}", "{and}", "{end}", ())]
)
def test_edge_case_rows_and_control_strings_round_trip(spark, template):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, -5000, -1, 2**63 - 1, *range(8)]),
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text()]
            ),
            rng.choice(
                [
                    None,
                    make_adversarial_text(),
                    make_adversarial_text(),
                    make_adversarial_text(),
                ]
            ),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (1, 3, "assistant", generate_text(1, 50_000))]
    formatted = format_conversations(
        with_clashes(make_df(spark, rows, TURN_SCHEMA)), template
    )
    turns, masked, _ = parse_conversations(formatted, template)

    normalized = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized.sort(key=lambda row: (row[1] is not None, row[1] or 0, *row[2:]))
    expected = defaultdict(list)
    for conv_id, _, role, text in normalized:
        expected[conv_id].append((role, text))
    assert turns == expected
    for conv_id, expected_turns in expected.items():
        assert masked[conv_id] == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_splits_long_conversation_into_bounded_parts(spark):
    sequential = [(1, turn, "assistant", f"turn {turn}") for turn in range(200)]
    tied = [(1, 100, "user", f"tie {k}") for k in range(200)] + [
        (None, None, "user", "?")
    ] * 3
    turns, masked, max_part_turns = parse_conversations(
        format_conversations(
            make_df(spark, sequential + tied, TURN_SCHEMA), max_turns=16
        )
    )
    assert masked[1] == [text for *_, text in sequential]
    assert sorted(turns[1][100:301]) == sorted(
        row[2:] for row in [sequential[100], *tied[:200]]
    )
    assert len(turns[None]) == 3
    assert max_part_turns <= 32


def test_empty_input(spark):
    assert format_conversations(make_df(spark, [], TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize("closing", ["x", "<\\e>", "<<e>", "<s>x"])
def test_rejects_ambiguous_templates(closing):
    with pytest.raises(ValueError):
        Template(closing=closing)
