"""Chat formatting and loss masking for any template, using incremental black-box rendering.

A template is a function from turns to text. Rendering successive prefixes gives each turn's offsets
and detects whether the template rewrites earlier output. Rendering a turn with two different
placeholder texts locates its text within the surrounding markers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    udf,
    when,
)

from millwatch.llm import chat_markup
from millwatch.llm.frames import prepare_join_side, with_global_position, text_or_empty

Turns = Sequence[tuple[str, str]]
Template = Callable[[Turns], str]

_FORMATTED_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<role: STRING, start: INT, end: INT, text_start: INT, "
    "text_end: INT, has_loss: BOOLEAN>>, rewrites_history BOOLEAN"
)


class Span(NamedTuple):
    """Code point offsets of a turn including its markers, and of its text alone."""

    start: int
    end: int
    text_start: int
    text_end: int


class ChunkableTemplate(NamedTuple):
    """A template declared safe for rendering long conversations in separate parts.

    The template must never change earlier output, and its output for a turn may depend only on the
    first ``context_turns`` turns and the preceding ``context_turns`` turns. A template that numbers
    its turns, or strips reasoning from earlier ones, is not chunkable.
    """

    render: Template
    context_turns: int = 4

    def __call__(self, turns: Turns) -> str:
        return self.render(turns)


def format_conversations(
    turns: DataFrame,
    template: Template = ChunkableTemplate(chat_markup.render),
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 128,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as one row per conversation.

    The result has ``conv_id, part, is_split, text, spans, rewrites_history``. There is one span per
    turn: its ``role``, the `Span` fields, and ``has_loss`` if its text contributes to the loss.

    An arbitrary template receives full prefixes of the conversation, which must fit in one task.
    With a `ChunkableTemplate`, such as the default, conversations longer than ``part_turns`` are
    split into parts of that many turns, one row each; the parts concatenate to the full text. If
    such a template is found to rewrite history, the job fails rather than return incorrect text.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are all rendered.
    A null role or text is treated as empty, texts are never truncated, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty
    output.
    """
    is_chunkable = isinstance(template, ChunkableTemplate)
    if is_chunkable and not 1 <= template.context_turns <= part_turns:
        raise ValueError("context_turns must be from 1 to part_turns")

    @udf(_FORMATTED_SCHEMA, useArrow=True)
    def format_part(rows: list[Row], n_context: int) -> tuple:
        messages = [(row["role"], row["text"]) for row in rows]
        text, spans, rewrites_history = locate_turns(template, messages)
        if rewrites_history and is_chunkable:
            raise ValueError("the template is declared local, but it rewrites history")
        context_chars = spans[n_context].start
        part_spans = [
            (role, *(offset - context_chars for offset in span), role in loss_roles)
            for (role, _), span in zip(messages[n_context:], spans[n_context:])
        ]
        return text[context_chars:], part_spans, rewrites_history

    normalized = turns.select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    parts = (
        _parts(normalized, part_turns, template.context_turns)
        if is_chunkable
        else _group_as_single_part(normalized)
    )
    formatted = parts.withColumn("formatted", format_part("turns", "n_context"))
    return formatted.select("conv_id", "part", "is_split", "formatted.*")


def locate_turns(template: Template, turns: Turns) -> tuple[str, list[Span], bool]:
    """Return the rendered text, each turn's span, and whether the template rewrote history.

    If it did, offsets from earlier renders do not apply to the final one. Each text is then located
    in the full render, and each turn is assumed to end with its text. An omitted turn gets an empty
    span.
    """
    text = ""
    end_offsets = []
    rewrites_history = False
    for n_turns in range(1, len(turns) + 1):
        previous_text = text
        text = template(turns[:n_turns])
        rewrites_history = rewrites_history or not text.startswith(previous_text)
        end_offsets.append(len(text))

    spans, start = [], 0
    for index, (role, _) in enumerate(turns):
        later_turns, end = (
            (turns[index + 1 :], len(text))
            if rewrites_history
            else ((), end_offsets[index])
        )
        rendered_x, rendered_y = (
            template([*turns[:index], (role, probe), *later_turns])[start:]
            for probe in "xy"
        )
        text_start = text_end = start
        if rendered_x != rendered_y:
            text_start = min(start + _common_prefix_length(rendered_x, rendered_y), end)
            text_end = max(
                end - _common_prefix_length(rendered_x[::-1], rendered_y[::-1]),
                text_start,
            )
        spans.append(
            Span(start, text_end if later_turns else end, text_start, text_end)
        )
        start = spans[-1].end
    return text, spans, rewrites_history


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)), True, key=lambda n: not right.startswith(left[: n + 1])
    )


def _collect_sorted_turns() -> Column:
    turn = struct("is_unnumbered", "turn", "role", "text")
    return sort_array(collect_list(turn)).alias("turns")


def _group_as_single_part(turns: DataFrame) -> DataFrame:
    """Group each conversation's turns into a single part."""
    conversations = turns.groupBy("conv_id").agg(_collect_sorted_turns())
    return conversations.selectExpr(
        "*", "0L AS part", "0 AS n_context", "false AS is_split"
    )


def _parts(turns: DataFrame, part_turns: int, context_turns: int) -> DataFrame:
    """Group sorted ``turns`` into parts; the first ``n_context`` in each are from earlier parts."""
    long_conv_ids = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_conv_ids = prepare_join_side(
        long_conv_ids.filter(col("count") > part_turns).select("long_id")
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    unsplit_convs = _group_as_single_part(
        turns.join(long_conv_ids, join_condition, "anti")
    )
    if long_conv_ids.isEmpty():
        return unsplit_convs

    ranked = with_global_position(
        turns.join(long_conv_ids, join_condition, "semi"), *turns.columns
    )
    conv_bounds = ranked.groupBy(col("conv_id").alias("long_id")).agg(
        F.min("position").alias("first"),
        expr(f"(count(*) - 1) DIV {part_turns} AS last_part"),
    )
    index = col("position") - col("first")
    last_part = col("last_part")
    base_part = expr(f"(position - first) DIV {part_turns}")
    last_target_part = (
        when(index < context_turns, last_part)
        .when(
            index % part_turns >= part_turns - context_turns,
            least(base_part + 1, last_part),
        )
        .otherwise(base_part)
    )
    replicated = ranked.join(
        prepare_join_side(conv_bounds, values_per_row=3), join_condition
    )
    replicated = replicated.withColumn(
        "part", explode(sequence(base_part, last_target_part))
    )
    split_convs = replicated.groupBy("conv_id", "part").agg(
        _collect_sorted_turns(),
        count_if(base_part < col("part")).cast("int").alias("n_context"),
    )
    return unsplit_convs.unionByName(split_convs.withColumn("is_split", lit(True)))
