"""Chat transcripts rebuilt from an event log and rendered as training text.

A log row is one event of one message: ``create`` starts it, ``delta`` appends
streamed text, ``edit`` and ``regenerate`` put a new text in its place.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|text|>", "<|end|>"
#: Strings that chat models read as markers; inside a text they are broken up.
CONTROL_STRINGS = (START, BODY, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")
_ESCAPE = "\\"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and double the text's own backslashes."""
    text = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE * 2))
    for marker in CONTROL_STRINGS:
        text = F.replace(text, F.lit(marker), F.lit(marker[0] + _ESCAPE + marker[1:]))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: one row (conv_id, message, role, text) per message.

    ``events`` has conv_id, message (its place in the conversation), seq, kind, role
    and text.  In order of seq, a message's text is that of its last create, edit or
    regenerate event and of the deltas after it; its role is the last one given.
    Null texts count as empty, null roles as not given.  Equal events with equal seq
    are each applied, ordered by text.
    """
    resets = F.col("kind") != "delta"
    last = F.max(F.when(resets, F.col("seq"))).over(Window.partitionBy("conv_id", "message"))
    parts = F.sort_array(F.collect_list(F.when(F.col("live"), F.struct("seq", "part"))))
    return (events.withColumn("live", F.coalesce(F.col("seq") >= last, F.lit(True)))
            .withColumn("part", F.coalesce("text", F.lit("")))
            .groupBy("conv_id", "message")
            .agg(F.array_join(F.transform(parts, lambda p: p["part"]), "").alias("text"),
                 F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
            .select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), "text"))


def render(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with the spans that the loss covers.

    Returns conv_id, formatted and loss_spans, an array of (start, length) in
    characters of ``formatted``, one for each message of ``learn_role``.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(BODY))
    body = escape(F.col("text"))
    order = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = (messages.select("conv_id", "message", "role", head.alias("head"), body.alias("body"))
             .withColumn("turn", F.concat("head", "body", F.lit(END)))
             .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(order), F.lit(0)) + F.length("head")))
    span = F.when(F.col("role") == learn_role,
                  F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length")))
    collected = F.sort_array(F.collect_list(F.struct("message", "turn", span.alias("span"))))
    return (turns.groupBy("conv_id").agg(collected.alias("turns"))
            .select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                    F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs that a rendered text holds."""
    turns = F.split(formatted, re.escape(END))
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def turn(part: Column) -> Column:
        cut = F.instr(part, BODY)
        role = F.substring(part, F.lit(len(START) + 1), cut - 1 - len(START))
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substring(part, cut + len(BODY), F.length(part))).alias("text"))

    return F.transform(turns, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
