r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all preceding turns are its
context and only that reply is trainable.  Turns that follow the last reply (or
a conversation without one) form one more example with nothing trainable, so
the examples hold every turn.

A turn is written ``<|im_start|>role\ntext<|im_end|>\n``.  Inside roles and
texts a backslash is put into anything that looks like a control string
(``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``), which unescaping takes out
again.  In a role, line breaks and backslashes are escaped as well.

Turns are ordered by turn number, nulls first, then by role and text, so
repeated turn numbers have a fixed order and repeated rows stay repeated.  Null
roles and texts count as empty; rows with a null conversation id form one
conversation.  One conversation is held in one row: its examples repeat its
context by definition.  An empty table gives no examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecascade.llm.tables import sha256_hex

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINABLE_ROLE = "assistant"


def escape_text(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    """Inverse of :func:`escape_text`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line in which no control string is left."""
    return escape_text(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    """Inverse of :func:`escape_role`."""
    return F.replace(F.replace(unescape_text(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training examples of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (from 0), formatted, and the trainable part of
    ``formatted`` as loss_start (code points from 0) and loss_length.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), text.alias("text"),
        F.concat(F.lit(START), escape_role(role), F.lit("\n")).alias("head"),
        escape_text(text).alias("body")).alias("t"))
    whole = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    last = F.size("turns") - 1
    targets = F.filter(F.sequence(F.lit(0), last),
                       lambda i: (F.get("turns", i)["role"] == TRAINABLE_ROLE) | (i == last))
    examples = whole.select("conv_id", "turns", F.posexplode(targets).alias("example", "target"))

    def joined(part: Column) -> Column:
        return F.array_join(F.transform(part, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")

    final = F.get("turns", F.col("target"))
    context = joined(F.slice("turns", F.lit(1), F.col("target")))
    return (examples
            .select("conv_id", "example", context.alias("context"), final.alias("final"))
            .select("conv_id", "example",
                    F.concat("context", "final.head", "final.body", F.lit(END)).alias("formatted"),
                    (F.length("context") + F.length("final.head")).alias("loss_start"),
                    F.when(F.col("final.role") == TRAINABLE_ROLE, F.length("final.body"))
                    .otherwise(0).alias("loss_length")))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(parts, 1, F.size(parts) - 1)

    def parse(turn: Column) -> Column:
        body = F.substring(turn, F.lit(len(START) + 1), F.length(turn))
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape_role(role).alias("role"),
                        unescape_text(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(turns, parse)


def format_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold when read back: turns and trainable text as digests."""
    trainable = unescape_text(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    read = (format_conversations(turns)
            .select("conv_id", "example", "formatted", trainable.alias("trainable"))
            .groupBy("conv_id")
            .agg(F.max(F.struct("example", "formatted"))["formatted"].alias("longest"),
                 F.array_sort(F.collect_list(F.struct("example", "trainable")))["trainable"].alias("trainable"),
                 F.sum(F.length("formatted")).alias("formatted_chars"))
            .select("conv_id", parse_turns(F.col("longest")).alias("turns"),
                    F.array_join("trainable", "").alias("trainable"), "formatted_chars"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       sha256_hex(spoken).alias("turns_sha256"),
                       F.length("trainable").cast("long").alias("loss_chars"),
                       sha256_hex(F.col("trainable")).alias("loss_sha256"),
                       "formatted_chars")
