"""Chat training text from event logs.

A chat log holds events: a message is opened, grows by streamed deltas, is edited, or is generated anew.
Folding them gives the final messages.  Each is then written with marks for its role, its text and its end;
a conversation's training text is its messages in order.  Control strings that occur inside texts are
escaped, so no text can pass for a mark, and can be restored exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"

# Strings that chat models read as marks all open with < or [ and go on with one of these.  A backslash
# after the opening sign breaks them up; one more is added to backslashes that are already there.
MARK_REST = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
_ESCAPE, _UNESCAPE = rf"([<\[]\\*){MARK_REST}", rf"([<\[]\\*)\\{MARK_REST}"
_MESSAGE = re.compile(rf"{re.escape(ROLE)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: Column) -> Column:
    """Break up control strings inside a text; ``unescape`` restores it."""
    return F.regexp_replace(text, _ESCAPE, r"$1\\")


def unescape(text: str) -> str:
    return re.sub(_UNESCAPE, lambda found: found[1], text)


def read_messages(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every message in a formatted text, as they were before formatting."""
    found = list(_MESSAGE.finditer(formatted))
    if sum(len(m[0]) for m in found) != len(formatted):
        raise ValueError("the text holds something other than whole messages")
    return [(unescape(m[1]), unescape(m[2])) for m in found]


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a chat log: ``conv_id``, ``place``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq`` (order in the conversation), ``message`` (id in the conversation),
    ``kind``, ``role`` and ``text``.  A ``delta`` adds its text to the message.  ``open``, ``edit`` and
    ``regenerate`` put theirs in the place of all before.  A message has the role of its first event that
    names one, and the ``place`` of its first event, also if it is edited after later messages.

    Events that were logged twice count once.  Null texts are empty, and so is the role of a message whose
    events name none.  Null ids and sequence numbers are values of their own, before all others.  Other
    columns are ignored; an empty log gives an empty result.

    Messages are folded one by one, so a conversation may have any number of them.
    """
    message = Window.partitionBy("conv_id", "message")
    seq = F.coalesce(F.col("seq").cast("long"), F.lit(-(1 << 63)))
    text = F.coalesce("text", F.lit(""))
    log = events.select("conv_id", "message", "kind", "role", seq.alias("seq"), text.alias("text"))
    marked = log.select(
        "*", F.min("seq").over(message).alias("place"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(message).alias("named"),
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(message).alias("start"))
    # what came before the last new start is gone before texts are gathered
    live = marked.where("start is null or seq >= start")
    parts = F.array_sort(F.collect_set(F.struct("seq", "text")))
    return live.groupBy("conv_id", "message", "place", "named").agg(parts.alias("parts")).select(
        "conv_id", "place", F.coalesce("named", F.lit("")).alias("role"), F.array_join("parts.text", "").alias("text"))


def format_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Write messages (``conv_id``, ``place``, ``role``, ``text``) as training text.

    Returns ``conv_id``, ``place``, ``formatted``, and ``loss_start`` and ``loss_length``: the code points
    of ``formatted`` to train on, the text of messages by ``trained_role``; both are 0 for others.  A
    conversation's messages, joined in order of ``place``, are its training text.

    Null roles and texts are empty.  Repeated rows are written one by one; other columns are ignored.
    """
    head = F.concat(F.lit(ROLE), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    body = escape(F.coalesce("text", F.lit("")))
    trained = F.coalesce(F.col("role") == trained_role, F.lit(False))
    part = lambda size: F.when(trained, F.char_length(size)).otherwise(0).cast("long")
    return messages.select("conv_id", "place", F.concat(head, body, F.lit(END)).alias("formatted"),
                           part(head).alias("loss_start"), part(body).alias("loss_length"))
