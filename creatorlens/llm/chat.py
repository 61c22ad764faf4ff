"""Chat formatting with a declarative template and a turn-order state machine.

Everything runs as DataFrame expressions. A conversation becomes a list of
text segments, each flagged for whether a model is trained on it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are learned, and which role may follow in which state.

    ``reserved`` names further control strings that texts must not be able to
    forge. ``moves`` lists (state, role, next state); the first state is "start".
    """

    before_role: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    after_text: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    moves: tuple[tuple[str, str, str], ...] = (
        ("start", "system", "briefed"), ("start", "user", "asked"), ("briefed", "user", "asked"),
        ("asked", "assistant", "answered"), ("answered", "user", "asked"))
    final: tuple[str, ...] = ("answered",)

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.before_role, self.after_role, self.after_text, *self.reserved)


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate) -> Column:
    """Break every control string in ``text`` with a backslash after its first character; backslashes double."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in template.controls:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _walk(roles: Column, template: ChatTemplate) -> Column:
    """The state after each role in turn, as (state, turns in order); an unforeseen role leads to "invalid"."""
    moves = F.create_map(*(F.lit(x) for state, role, after in template.moves for x in (f"{state}>{role}", after)))

    def step(at: Column, role: Column) -> Column:
        state = F.coalesce(F.try_element_at(moves, F.concat(at["state"], F.lit(">"), role)), F.lit("invalid"))
        return F.struct(state.alias("state"),
                        (at["turns"] + F.when(state == "invalid", 0).otherwise(1)).alias("turns"))

    return F.aggregate(roles, F.struct(F.lit("start").alias("state"), F.lit(0).alias("turns")), step)


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns conv_id, segments (text, learned), formatted (all segments joined),
    valid (the turn order is allowed and complete) and turns_in_order (turns
    before the first that is out of order). Null roles and texts are empty.
    Turns are ordered by number, then role and text, so ties and repeated rows
    have a defined order; null turn numbers come first. A conversation is one
    output row, so its own length is what one task must hold.
    """
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ))).alias("turns"))

    def segment(text: Column | str, learned: Column | bool) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"),
                        (F.lit(learned) if isinstance(learned, bool) else learned).alias("learned"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.before_role), escape(t["role"], template), F.lit(template.after_role)), False),
        segment(escape(t["text"], template), t["role"].isin(*template.learned)),
        segment(template.after_text, False))))
    state = _walk(F.transform("turns", lambda t: t["role"]), template)
    return rows.select("conv_id", segments.alias("segments"), state.alias("state")).select(
        "conv_id", "segments",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.col("state.state").isin(*template.final).alias("valid"),
        F.col("state.turns").alias("turns_in_order"))


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    turns = F.split(formatted, re.escape(template.after_text), -1)
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def turn(marked: Column) -> Column:
        sides = F.split(F.substr(marked, F.lit(len(template.before_role) + 1)), re.escape(template.after_role), 2)
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(turns, turn)


def learned_text(segments: Column) -> Column:
    """All text that a model is trained on, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Digests of formatted conversations, read back from the output, to compare with the source rows."""
    read = format_chats(turns, template).select(
        "conv_id", "valid", "turns_in_order", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    joined = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "valid", "turns_in_order")
