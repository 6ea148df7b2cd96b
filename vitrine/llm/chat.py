"""Chat logs to training text, with native Spark expressions only.

A log holds events in sequence: pieces of a streamed message, edits that replace what a
message said so far, and regenerations that start it again.  Events are folded into final
messages, and the messages of a conversation are rendered in one template with spans that
say which characters count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Replacements that keep control strings out of texts, undone from last to first.
ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "&#10;"))


def escaped(text: Column, pairs=ESCAPES) -> Column:
    for raw, safe in pairs:
        text = F.replace(text, F.lit(raw), F.lit(safe))
    return text


def unescaped(text: Column, pairs=ESCAPES) -> Column:
    for raw, safe in reversed(pairs):
        text = F.replace(text, F.lit(safe), F.lit(raw))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): the final state of every message.

    ``events`` has conv_id, seq, message, kind, role and text.  A ``delta`` adds its text,
    an ``edit`` replaces the message by its text, a ``regenerate`` begins it again; other
    kinds change nothing.  Events count in order of seq; with equal seq, in order of kind,
    role and text.  Null texts are empty; the last role given is the message's.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    resets = F.filter(F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i)), lambda i: i.isNotNull())
    kept = F.filter(F.col("log"), lambda e, i: (i >= F.coalesce(F.col("since"), F.lit(0))) & F.coalesce(e["kind"].isin("delta", "edit", "regenerate"), F.lit(False)))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return (log.withColumn("since", F.array_max(resets))
            .select("conv_id", "message", F.get(roles, F.size(roles) - 1).alias("role"),
                    F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text")))


def render_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) per conversation.

    Messages (conv_id, message, role, text) stand in order of ``message``; a null role is
    empty.  ``loss_spans`` lists (start, length) in characters of ``formatted`` for the
    texts of the role to learn from.  Control strings inside texts and roles are escaped.
    """
    head = F.concat(F.lit(START), escaped(F.coalesce("role", F.lit("")), ROLE_ESCAPES), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    pieces = messages.select("conv_id", "message", (F.col("role") == learn_from).alias("learn"), head.alias("head"), body.alias("body"))
    whole = F.char_length("head") + F.char_length("body") + len(END) + 1
    order = Window.partitionBy("conv_id").orderBy("message", "head", "body").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("begin", F.coalesce(F.sum(whole).over(order), F.lit(0)) + F.char_length("head"))
    piece = F.struct("begin", "learn", F.char_length("body").alias("length"), F.concat("head", "body", F.lit(END + "\n")).alias("text"))
    spans = F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: F.struct(p["begin"].alias("start"), p["length"].alias("length")))
    return (placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), spans.alias("loss_spans")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: (conv_id, turns, loss_texts, formatted), ``turns`` an
    array of (role, text) and ``loss_texts`` the unescaped texts under the loss spans."""
    pieces = F.split("formatted", r"<\|im_start\|>")
    parts = F.slice(pieces, 2, F.size(pieces))
    turns = F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(p, "\n", 1), ROLE_ESCAPES).alias("role"),
        unescaped(F.substring_index(F.substr(p, F.position(F.lit("\n"), p) + 1), END, 1)).alias("text")))
    loss = F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select("conv_id", turns.alias("turns"), loss.alias("loss_texts"), "formatted")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Per conversation of an event log: what its training text holds, read back from it."""
    back = read_conversations(render_conversations(fold_events(events)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
