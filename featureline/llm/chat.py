"""Chat conversations as training examples, one for each assistant turn.

An example holds the conversation up to and including one reply, and only that
reply is trained on. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The first character of anything that this or another common chat template uses as
# a control string.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|<?/?SYS>>)"


def escape(text: Column) -> Column:
    """Breaks control strings inside a text with a backslash; null becomes empty."""
    doubled = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"\\", r"\\\\")
    return F.regexp_replace(doubled, CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def prefix_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text", target: str = "assistant") -> DataFrame:
    """One row per example: ``conversation``, n_turns, formatted, loss_start, loss_chars.

    The loss covers the code points of ``formatted`` from loss_start on, the last
    reply in its escaped form. Turns after the last reply, or those of a conversation
    without any, come as a last example without loss, so that nothing is lost. Turns
    are ordered by ``turn`` (null first), then role and text; repeated rows are turns
    of their own. Other columns are ignored; an empty table gives no rows.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col(turn), F.lit(-(2**31))).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))))
    whole = turns.groupBy(conversation).agg(ordered.alias("_turns"))
    parts = F.transform("_turns", lambda t: F.concat(
        F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)))
    ends = F.filter(F.sequence(F.lit(1), F.size("_turns")), lambda i: (
        F.element_at("_turns", i)["role"] == target) | (i == F.size("_turns")))
    rows = whole.withColumn("_parts", parts).withColumn("n_turns", F.explode(ends))
    last = F.element_at("_turns", F.col("n_turns"))
    loss = F.when(last["role"] == target, F.length(escape(last["text"]))).otherwise(0)
    return rows.select(conversation, "n_turns", F.array_join(F.slice("_parts", F.lit(1), F.col("n_turns")), "").alias(
        "formatted"), loss.cast("long").alias("loss_chars")).select(
        conversation, "n_turns", "formatted",
        (F.length("formatted") - len(END) - F.col("loss_chars")).cast("long").alias("loss_start"), "loss_chars")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    turns = F.split(F.substring(formatted, len(TURN) + 1, 2**31 - 1), r"<\|turn\|>")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the examples of each conversation say, read back from them: ``conversation``,
    n_turns, a digest of its turns, size and digest of all text under the loss in
    order, and the size of all examples."""
    reply = unescape(F.expr("substring(formatted, loss_start + 1, loss_chars)"))
    told = examples.groupBy(conversation).agg(
        F.max(F.struct("n_turns", "formatted"))["formatted"].alias("_whole"),
        F.array_join(F.array_sort(F.collect_list(F.struct("n_turns", reply.alias("reply"))))["reply"], "").alias("_loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = told.withColumn("_turns", read_turns(F.col("_whole")))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        conversation, F.size("_turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"), "formatted_chars")
