r"""Formatting conversations as training text with a loss mask.

A block of the template is one speaker's uninterrupted speech::

    <|im_start|>ROLE
    TEXT<|im_next|>TEXT<|im_end|>

Adjacent turns of one role share a block and are kept apart by
``<|im_next|>``. Control strings inside texts and roles are escaped: a ``<``
before ``|`` or ``\`` gets a ``\`` after it, so no text can forge a marker and
``parse_chat`` gives back every turn as it was.

The formatted text is the concatenation of ``segments``, each flagged with
whether a model should learn from it; only assistant texts are flagged.
Everything is a Spark expression that takes one pass over a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``."""
    return F.regexp_replace(text, r"<([|\\])", r"<\\$1")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\([|\\])", "<$1")


def _escaped_role(role: Column) -> Column:
    # The first line break of a block ends its role.
    return F.replace(escaped(role), F.lit("\n"), F.lit(r"<\n"))


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit(r"<\n"), F.lit("\n")))


def format_chat(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    Turns are sorted by number, then role and text, NULL first; repeated turns
    all count. A NULL role or text is formatted as an empty one. Rows with a
    NULL conversation form one conversation. Other columns are ignored.
    """
    said = F.struct(
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(f"`{conversation}`").alias(conversation)).agg(
        F.array_sort(F.collect_list(said)).alias("turns")
    )
    no_role = F.array(F.lit(None).cast("string"))
    roles = F.col("turns")["role"]
    count = F.size("turns")
    beside = sorted_turns.select(
        conversation,
        F.arrays_zip(
            F.col("turns").alias("said"),
            F.concat(no_role, F.slice(roles, 1, count - 1)).alias("before"),
            F.concat(F.slice(roles, 2, count), no_role).alias("after"),
        ).alias("turns"),
    )

    def segments(x: Column) -> Column:
        role, mark = x["said"]["role"], lambda value: F.struct(value.alias("text"), F.lit(False).alias("learned"))
        opening = F.when(x["before"].eqNullSafe(role), F.lit(NEXT)).otherwise(
            F.concat(F.lit(START), _escaped_role(role), F.lit("\n"))
        )
        closing = F.when(x["after"].eqNullSafe(role), F.lit("")).otherwise(F.lit(END + "\n"))
        body = F.struct(escaped(x["said"]["text"]).alias("text"), (role == LEARNED_ROLE).alias("learned"))
        return F.array(mark(opening), body, mark(closing))

    return beside.select(conversation, F.flatten(F.transform("turns", segments)).alias("segments")).select(
        conversation, F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"
    )


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")

    def turns(block: Column) -> Column:
        halves = F.split(block, "\n", 2)
        role = _unescaped_role(F.substring(halves[0], len(START) + 1, 2**31 - 1))
        texts = F.split(halves[1], r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    # After the last end marker comes an empty piece.
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the result.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` the text under the loss mask.
    """
    read_back = format_chat(turns).select(
        "conv_id",
        parse_chat(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
