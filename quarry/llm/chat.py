"""Chat formatting from an event log, with a loss mask over what the assistant said.

A log holds one row per event: conversation, seq, message, kind, role, text. Kinds:

* `message` starts a message with a role and the text so far;
* `delta` appends streamed text to it;
* `edit` replaces its text;
* `regenerate` empties it, and the deltas that follow build it anew.

The log is folded into final messages, which are rendered as one string per
conversation. Each turn reads `<s>[INST]role[/INST]text</s>`. Where a role or text
contains one of these marks itself, a backslash after the mark's first character
makes it plain text; `unescape` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN, _MIDDLE, _CLOSE = "<s>[INST]", "[/INST]", "</s>"
_MARK = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Make the template's marks in a text plain text; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*){_MARK}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARK}", r"$1$2$3")


def fold_messages(log: DataFrame) -> DataFrame:
    """Final messages (conversation, first_seq, message, role, text) of an event log.

    Events apply in order of seq. An event delivered twice counts once. Text before the last
    `message`, `edit` or `regenerate` is gone; null texts are empty. The role is that of the first
    event that names one, else empty. Events of other kinds, or without a kind, are ignored.
    """
    events = log.where(F.col("kind").isin("message", "delta", "edit", "regenerate"))
    # Conversations are dealt out once; folding, offsets and rendering all happen where they land.
    events = events.repartition("conversation")
    event = F.struct("seq", F.when(F.col("kind") != "regenerate", F.col("text")).alias("text"))
    per_message = events.groupBy("conversation", "message").agg(
        F.min("seq").alias("first_seq"),
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("restart"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("named"),
        F.array_sort(F.collect_set(event)).alias("events"),
    )
    current = F.filter("events", lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    text = F.array_join(F.transform(current, lambda e: F.coalesce(e["text"], F.lit(""))), "")
    return per_message.select("conversation", "first_seq", "message", F.coalesce("named.role", F.lit("")).alias("role"), text.alias("text"))


def format_conversations(log: DataFrame) -> DataFrame:
    """(conversation, formatted, loss) per conversation of an event log.

    `loss` lists the assistant's texts in `formatted` as (start, length), in characters from 0.
    A conversation's messages stand in the order in which they began. A null conversation is one like any other.
    """
    turns = fold_messages(log).select(
        "conversation", "first_seq", "message",
        (F.col("role") == "assistant").alias("learned"),
        F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(_MIDDLE)).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    length = F.char_length("head") + F.char_length("body") + len(_CLOSE)
    earlier = Window.partitionBy("conversation").orderBy("first_seq", "message").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(length).over(earlier), F.lit(0)) + F.char_length("head"))
    turn = F.struct("start", F.concat("head", "body", F.lit(_CLOSE)).alias("turn"))
    span = F.when(F.col("learned"), F.struct("start", F.char_length("body").cast("long").alias("length")))
    whole = placed.groupBy("conversation").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.array_sort(F.collect_list(span)).alias("loss"))
    return whole.select("conversation", F.array_join("turns.turn", "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.filter(F.split(formatted, _CLOSE), lambda t: t != "")
    part = lambda t, k: unescape(F.regexp_extract(t, r"(?s)^<s>\[INST\](.*?)\[/INST\](.*)$", k))
    return F.transform(turns, lambda t: F.struct(part(t, 1).alias("role"), part(t, 2).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, joined without anything between them."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")
