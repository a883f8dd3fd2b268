"""Formatting pairs of a chosen and a rejected conversation for preference training, with built-in functions only.

The turns that both conversations begin with are rendered once, as the prompt. What remains of each
is its completion, with a mask that marks the characters on which loss is taken.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from leadledger.operators.joins import lookup_join

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening + role + heading_end + text + closing + gap``; by default as in ChatML.

    Loss is taken on the text and the closing of the turns of ``trained_role``. Text is rendered unchanged.
    """

    opening: str = "<|im_start|>"
    heading_end: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """The turns as one text."""
        rendered = transform(
            turns,
            lambda turn: concat(self._heading(turn), self._body(turn), lit(self.gap)),
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """The trained spans of that text, in code points with ends exclusive. Markers in a text cannot move them."""

        def advance(state: Column, turn: Column) -> Column:
            start = state["at"] + length(self._heading(turn))
            end = start + length(self._body(turn))
            longer = array_append(
                state["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, longer).otherwise(
                state["spans"]
            )
            return struct((end + len(self.gap)).alias("at"), spans.alias("spans"))

        nothing = struct(lit(0), array()).cast(
            "struct<at: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, nothing, advance, lambda state: state["spans"])

    def _heading(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.heading_end))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4_096,
) -> DataFrame:
    """Pair two tables of turns ``(conv_id, turn, role, text)`` by ``conv_id`` and format each pair.

    A pair gives one row: ``conv_id``, ``part`` 0, ``prompt_turns``, ``prompt``, the completions
    ``chosen`` and ``rejected``, their ``chosen_mask`` and ``rejected_mask``, and ``usable`` if both
    masks mark something. The prompt followed by a completion is that whole conversation. So that no
    row grows without bound, turn numbers from ``part_turns`` on continue in further parts.

    Within a part, turns are compared by role and text, in the order of their numbers. Those that share
    a number are ordered by role and text, those without one come first, and repeated rows count once.
    A null role is ``unknown``, a null text is empty, and a null id is an id like any other. A conversation
    that one table lacks is empty there; equal conversations are all prompt. Other columns are not read.
    """
    turns = _prepare_turns(chosen, "chosen", part_turns).union(
        _prepare_turns(rejected, "rejected", part_turns)
    )
    own = {side: when(col("side") == side, col("turn")) for side in _SIDES}
    parts = turns.groupBy("pair", "part").agg(
        *(sort_array(collect_set(own[side])).alias(side) for side in _SIDES)
    )

    same = zip_with(
        *_SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    parts = parts.withColumn(
        "first_difference", array_position(same, False).cast("int")
    )
    differing_part = when(col("first_difference") > 0, col("part"))
    if turns.filter("part > 0").isEmpty():
        parts = parts.withColumn("fork", differing_part)
    else:
        parts = lookup_join(
            parts,
            parts.groupBy("pair").agg(F.min(differing_part).alias("fork")),
            ["pair"],
            "left",
        )
    shared = (
        when(col("part") > col("fork"), 0)
        .when(col("part") == col("fork"), col("first_difference") - 1)
        .otherwise(size("chosen"))
    )
    split = parts.withColumn("prompt_turns", shared)

    rests = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in _SIDES
    }
    formatted = split.select(
        *("pair.conv_id", "part", "prompt_turns"),
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *(template.render(rest).alias(side) for side, rest in rests.items()),
        *(template.mask(rest).alias(f"{side}_mask") for side, rest in rests.items()),
    )
    return formatted.withColumn(
        "usable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def _prepare_turns(conversations: DataFrame, side: str, part_turns: int) -> DataFrame:
    number = col("turn").cast("long")
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    return conversations.select(
        # Inside a struct, a null id joins to itself.
        struct("conv_id").alias("pair"),
        floor(greatest(number, lit(0)) / part_turns).alias("part"),
        lit(side).alias("side"),
        struct(number.alias("number"), role.alias("role"), text.alias("text")).alias(
            "turn"
        ),
    )
