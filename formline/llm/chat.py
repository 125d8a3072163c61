"""Chat formatting: turns become marked text with a loss flag on every segment.

A template declares the markers, the roles whose texts are learned, and the
turns that may follow each other. The table of turns is a finite-state machine
whose state is the role that spoke last. Control strings inside texts and roles
are escaped reversibly, so the marked text can be read back turn by turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What a formatted conversation looks like and which turn order is valid."""

    start: str = "<|start|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    #: Strings that mean something to a model or tokenizer; a text never holds them bare.
    control: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
    learned: tuple[str, ...] = ("assistant",)
    #: For each role, those that may speak next; the empty role opens a conversation.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


CHAT = Template()


def escaped(text: Column, template: Template = CHAT) -> Column:
    """``text`` with a backslash inside every control string and backslashes doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"([{_firsts(template)}])(?={_rests(template)})", "$1\\\\")


def unescaped(text: Column, template: Template = CHAT) -> Column:
    """The text that :func:`escaped` was given."""
    bare = F.regexp_replace(text, f"([{_firsts(template)}])\\\\(?={_rests(template)})", "$1")
    return F.replace(bare, F.lit("\\\\"), F.lit("\\"))


def _firsts(template: Template) -> str:
    return "".join(sorted({re.escape(c[0]) for c in template.control}))


def _rests(template: Template) -> str:
    return "|".join(re.escape(c[1:]) for c in template.control)


def formatted(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``valid``, ``segments``, ``formatted``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by number, then role and text, and repeated rows
    stay repeated turns. Null roles and texts are empty; null ids form one
    conversation. ``segments`` are (text, loss) in order, and ``formatted`` is
    their text joined. ``valid`` tells whether the roles follow the template's
    order and end on a learned role; conversations out of order are formatted too.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    moves = F.array(*(F.lit(f"{last}>{role}") for last, roles in template.follows.items() for role in roles))
    spoken = F.col("turns.role")
    steps = F.zip_with(
        F.concat(F.array(F.lit("")), F.slice(spoken, 1, F.size(spoken) - 1)), spoken, lambda a, b: F.concat(a, F.lit(">"), b)
    )
    ordered = F.forall(steps, lambda step: F.array_contains(moves, step))
    valid = ordered & F.element_at(spoken, -1).isin(*template.learned)

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.start), escaped(t["role"], template), F.lit(template.text))
        parts = (
            (head, F.lit(False)),
            (escaped(t["text"], template), t["role"].isin(*template.learned)),
            (F.lit(template.end), F.lit(False)),
        )
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return (
        gathered.withColumn("segments", F.flatten(F.transform("turns", segments)))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), valid.alias("valid"), "segments")
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_back(formatted_text: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    ends = F.split(formatted_text, re.escape(template.end))
    turns = F.slice(ends, 1, F.size(ends) - 1)

    def turn(marked: Column) -> Column:
        role, text = (F.split(F.substr(marked, F.lit(len(template.start) + 1)), re.escape(template.text), 2)[i] for i in (0, 1))
        return F.struct(unescaped(role, template).alias("role"), unescaped(text, template).alias("text"))

    return F.transform(turns, turn)


def learned_text(segments: Column, template: Template = CHAT) -> Column:
    """All text under the loss flag, unescaped and joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Digests of every formatted conversation, all read back from the formatted output."""
    spoken = F.transform(read_back(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted(turns, template)
        .withColumn("_learned", learned_text(F.col("segments"), template))
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join(spoken, "").cast("binary"), 256).alias("turns_sha256"),
            F.char_length("_learned").cast("long").alias("loss_chars"),
            F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )
