"""Chat transcripts for training, rebuilt from event logs.

A client logs what happens: messages open, text streams in, users edit, answers are
regenerated.  The log of a conversation folds into its final messages, which are
rendered with marks for turns and a loss mask over the assistant's texts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
#: Strings that steer this template or other common ones.
CONTROLS = (TURN, END.strip(), LINE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(control[1:]) for control in CONTROLS)
#: Events that drop the text a message had before.
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, and one more where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", r"$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into ``conv_id``, ``message``, ``role`` and ``text``.

    `events` has ``conv_id``, ``seq`` (the order of events), ``message`` (the order of
    messages), ``kind``, ``role`` and ``text``.  `message` opens a message and may hold
    its text, `delta` adds text, `edit` puts its text in place of all before, and
    `regenerate` starts an answer over.  The last role given counts.  Null text is
    empty; a message without any event that sets its text is empty too.
    """
    reset = F.col("kind").isin(*RESETS)
    part = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    return (events.groupBy("conv_id", "message")
            .agg(F.max(F.when(reset, F.col("seq"))).alias("since"), F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
                 F.array_sort(F.collect_list(part)).alias("parts"))
            .select("conv_id", "message", "role", F.array_join(F.transform(
                F.filter("parts", lambda p: F.col("since").isNull() | (p["seq"] >= F.col("since"))), lambda p: p["text"]), "").alias("text")))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Format each conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    The mask is an array of (begin, size) in code points over `formatted` and covers the
    texts of `learn_from` alone.  Control strings in texts and roles are escaped.  A
    conversation is one string in the end, so its messages meet in one row.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    turns = (messages.select("conv_id", "message", "role", F.concat(F.lit(TURN), role, F.lit("\n")).alias("head"),
                             escape(F.coalesce("text", F.lit(""))).alias("body"))
             .withColumn("turn", F.concat("head", "body", F.lit(END))))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("learn", F.when(F.col("role") == learn_from, F.struct(begin.alias("begin"), F.length("body").alias("size"))))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("message", "turn"))), lambda t: t["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list("learn")).alias("loss_mask"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Add what a formatted conversation says: ``turns``, an array of (role, text), and ``learned``, the texts under the mask."""
    turn = lambda raw: F.struct(
        unescape(F.replace(F.substring_index(F.substring(raw, F.lit(len(TURN) + 1), F.length(raw)), "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(raw, F.instr(raw, "\n") + 1, F.length(raw))).alias("text"))
    raw = F.filter(F.split("formatted", re.escape(END)), lambda t: t != "")
    return formatted.withColumns({
        "turns": F.transform(raw, turn),
        "learned": F.transform("loss_mask", lambda m: unescape(F.substring(F.col("formatted"), m["begin"].cast("int") + 1, m["size"])))})
