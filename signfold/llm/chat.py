"""Conversation formatting and loss masks for training, using only built-in Spark expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are
merged into one message, and the messages are joined with the markers of a `Template`. The output
can be parsed back losslessly, whatever the texts contain.
"""

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signfold.llm.columns import sanitize_text
from signfold.plans.scratch import materialize_with_count, release

DEFAULT_MAX_TURNS = 1024

_MESSAGES = "array<struct<role: string, texts: array<string>>>"
_SPANS = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class Template:
    """Chat template that renders a message as ``opening role body text [again text]... closing``.

    A control string inside a role or text is escaped with a backslash after its first character,
    in addition to any already there, so ``</s>`` becomes ``<\\/s>``. Nothing else is changed.

    Attributes:
        reserved: Additional model control strings, escaped to prevent injection.
        trained_role: The role whose texts are included in the loss.
    """

    opening: str = "<s>"
    body: str = "<|says|>"
    again: str = "<|again|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string has at least two characters, and no backslash"
            )
        if any(left[0] in right[1:] for left in controls for right in controls) or any(
            left.startswith(right)
            for left, right in itertools.permutations(controls, 2)
        ):
            raise ValueError("control strings that can overlap could not be told apart")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return F.regexp_replace(text, self._first_characters("*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return F.regexp_replace(text, self._first_characters("+") + r"\\", "$1")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.body, self.again, self.closing, *self.reserved)

    def _first_characters(self, quantifier: str) -> str:
        """Build a regex for the first character of a control string, allowing for backslashes."""
        alternatives = []
        for first, controls in itertools.groupby(
            sorted(self._controls), lambda text: text[0]
        ):
            suffixes = "|".join(re.escape(control[1:]) for control in controls)
            alternatives.append(rf"{re.escape(first)}(?=\\{quantifier}(?:{suffixes}))")
        return f"({'|'.join(alternatives)})"


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    max_turns: int = DEFAULT_MAX_TURNS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, formatted, loss_spans)``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each text
    of the trained role. A null role or text is treated as empty, and rows with a null ``conv_id``
    form one conversation. Null turn numbers sort first, ties are broken by role and text, and
    duplicate rows are kept. Other columns are ignored, and empty input gives empty output.

    Args:
        max_turns: A conversation is split into one part per range of this many turn numbers. A
            range with more rows than that is split further, by turn number and then by hash, so no
            task holds an unbounded conversation. Sort by ``part`` and concatenate to reassemble it.
    """
    if max_turns < 1:
        raise ValueError(f"a part holds at least one turn, got {max_turns}")
    sanitized = turns.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        *[sanitize_text(name).alias(name) for name in ("role", "text")],
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (
        _with_parts(sanitized, max_turns)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
        .withColumn(
            "pieces", _pieces(_merge_consecutive_turns(F.col("turns")), template)
        )
        .select(
            "conv_id",
            "part",
            F.array_join(F.col("pieces")["text"], "").alias("formatted"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column, template: Template = Template()) -> Column:
    """Parse a formatted conversation back into its ``(role, text)`` turns."""

    def parse_message(message: Column) -> Column:
        content = F.substr(message, F.lit(len(template.opening) + 1))
        role = template.unescape(F.substring_index(content, template.body, 1)).alias(
            "role"
        )
        texts = F.split(
            F.substring_index(content, template.body, -1), re.escape(template.again)
        )
        unescaped = F.transform(texts, template.unescape)
        return F.transform(unescaped, lambda text: F.struct(role, text.alias("text")))

    messages = F.array_remove(F.split(formatted, re.escape(template.closing)), "")
    return F.flatten(F.transform(messages, parse_message))


def masked_texts(
    formatted: Column, spans: Column, template: Template = Template()
) -> Column:
    """Extract the texts covered by the loss spans, unescaped and in order."""
    return F.transform(
        spans,
        lambda span: template.unescape(
            F.substr(formatted, span["start"] + 1, span["length"])
        ),
    )


def _with_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part``, a key that sorts in turn order and groups at most about ``max_turns`` rows."""
    turn = F.col("turn")
    # Negative and null turn numbers go in the first span to preserve the sort order.
    df = df.withColumn("span", F.greatest(F.expr(f"turn div {max_turns}"), F.lit(0)))
    span_window = Window.partitionBy("conv_id", "span")
    skewed_turns, n_skewed = materialize_with_count(
        df.groupBy("conv_id", "span", "turn")
        .count()
        .withColumn("in_span", F.sum("count").over(span_window))
        .filter(F.col("in_span") > max_turns)
        .select(
            F.struct("conv_id", "turn").alias("number"),
            F.ceil(F.col("count") / max_turns).alias("n_lanes"),
        )
    )
    if n_skewed:
        df = df.join(
            skewed_turns, F.struct("conv_id", "turn") == F.col("number"), "left"
        )
    else:
        release(skewed_turns)
        df = df.withColumn("n_lanes", F.lit(None).cast("bigint"))
    # Include the source partition id in the salt so that even exact duplicates can be split up.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), "role", "text"), F.col("n_lanes"))
    turn_key = F.when(F.col("n_lanes").isNotNull(), turn)
    return df.withColumn(
        "part", F.struct("span", turn_key.alias("turn"), salt.alias("lane"))
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, combining consecutive turns with the same role."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        is_same_role = last["role"].eqNullSafe(turn["role"])
        preceding = F.slice(messages, 1, F.size(messages) - is_same_role.cast("int"))
        text = F.array(turn["text"])
        texts = F.when(is_same_role, F.concat(last["texts"], text)).otherwise(text)
        current = F.struct(turn["role"].alias("role"), texts.alias("texts"))
        return F.concat(preceding, F.array(current))

    return F.aggregate(turns, F.array().cast(_MESSAGES), add_turn)


def _pieces(messages: Column, template: Template) -> Column:
    """Return the markers and escaped texts in order, flagging those included in the loss."""

    def make_piece(text: Column, is_trained: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("is_trained"))

    def render_message(message: Column) -> Column:
        role = message["role"]
        header = F.concat(
            F.lit(template.opening), template.escape(role), F.lit(template.body)
        )

        def render_text(text: Column, index: Column) -> Column:
            marker = F.when(index == 0, header).otherwise(template.again)
            is_trained = role == template.trained_role
            return F.array(
                make_piece(marker), make_piece(template.escape(text), is_trained)
            )

        pieces = F.flatten(F.transform(message["texts"], render_text))
        return F.concat(pieces, F.array(make_piece(F.lit(template.closing))))

    return F.flatten(F.transform(messages, render_message))


def _loss_spans(pieces: Column) -> Column:
    def make_state(end: Column, spans: Column) -> Column:
        return F.struct(end.alias("end"), spans.alias("spans"))

    def add_piece(acc: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        spans = acc["spans"]
        span = F.struct(acc["end"].alias("start"), length.alias("length"))
        new_spans = F.when(
            piece["is_trained"], F.concat(spans, F.array(span))
        ).otherwise(spans)
        return make_state(acc["end"] + length, new_spans)

    initial_state = make_state(F.lit(0), F.array().cast(_SPANS))
    return F.aggregate(pieces, initial_state, add_piece, lambda acc: acc["spans"])
