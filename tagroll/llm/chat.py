"""Chat formatting of event-sourced conversations, with DataFrame functions only.

A log holds events of a conversation in order: a message begins, streamed deltas
add to it, an edit replaces its text, a regeneration starts its text again.
fold_events() gives the final messages, format_conversations() renders them with a
mask of the text to learn from, and read_conversations() parses them back.

A turn reads

    ### role
    text
    </turn>

Inside a role or text, a backslash goes before every `###` and `</turn>`, after
any backslashes that are there already. So no text can open or close a turn, and
taking one backslash away gives the text back. A line break in a role is `%0A` and a
percent sign `%25`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "\n</turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)(\\*+)(###|</turn>)", r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+)(###|</turn>)", "$1$2")


def _replaced(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: columns `conv_id`, `message` (from 1), `role`, `text`.

    `events` has `conv_id`, `seq`, `kind`, `role` and `text`; `kind` is `message`,
    `delta`, `edit` or `regenerate`, and any other kind counts as a delta. Events are
    taken by `seq`, a null one first; equal ones by kind (a message first), role
    and text. A null text adds nothing. Deltas before the first message make a
    message 0 without a role. Repeated rows are events of their own. Other columns
    are not read.
    """
    begins = F.coalesce(F.col("kind") == "message", F.lit(False))
    order = Window.partitionBy("conv_id").orderBy("seq", (~begins).cast("int"), "kind", "role", "text")
    of_message = Window.partitionBy("conv_id", "message")
    placed = events.select("conv_id", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "at", F.row_number().over(order)).withColumn("message", F.sum(begins.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    restart = F.max(F.when(F.col("kind").isin("message", "edit", "regenerate"), F.col("at"))).over(of_message)
    live = placed.withColumn("from", F.coalesce(restart, F.lit(0)))
    parts = F.transform(F.array_sort(F.collect_list(F.when(F.col("at") >= F.col("from"), F.struct("at", "text")))), lambda x: x["text"])
    return live.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("kind") == "message", F.col("role"))).alias("role"), F.array_join(parts, "").alias("text"))


def format_conversations(messages: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: `formatted`, and `loss_spans`, the places (from 1)
    and lengths in characters of the escaped texts of `learned_role`.

    A null role or text is empty.
    """
    head = F.concat(F.lit(OPEN), escape(_replaced(F.coalesce("role", F.lit("")), ("%", "%25"), ("\n", "%0A"))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), body.alias("body"))
    turns = turns.withColumn("size", F.length("head") + F.length("body") + len(CLOSE))
    before = F.sum("size").over(Window.partitionBy("conv_id").orderBy("message")) - F.col("size")
    span = F.struct((before + F.length("head") + 1).cast("int").alias("start"), F.length("body").alias("length"))
    placed = turns.select("conv_id", "message", F.concat("head", "body", F.lit(CLOSE)).alias("turn"),
                          F.when(F.col("role") == learned_role, span).alias("span"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("message", "turn"))), lambda x: x["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The conversations in `formatted` again: adds `turns` (an array of `role` and
    `text`) and `loss_text`, the text under the mask, unescaped."""
    parts = F.split("formatted", r"\n</turn>\n")
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        _replaced(unescape(F.substring_index(t.substr(F.lit(len(OPEN) + 1), F.length(t)), "\n", 1)), ("%0A", "\n"), ("%25", "%")).alias("role"),
        unescape(F.regexp_replace(t, r"\A[^\n]*\n", "")).alias("text")))
    masked = F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr(s["start"], s["length"])))
    return formatted.withColumn("turns", turns).withColumn("loss_text", F.array_join(masked, ""))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations, read them back and return checksums of what was read."""
    read = read_conversations(format_conversations(messages))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
