"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only
that reply is trainable. A conversation that doesn't end with an assistant turn has a last
example that holds all of its turns and trains on nothing.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.textmap import map_texts

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escaped(text: Column) -> Column:
    """A text in which no control string can stand: backslashes are doubled and ``<|`` is split."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: str) -> str:
    """The text before it was escaped."""
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def expand(conversations: DataFrame) -> DataFrame:
    """Training examples of conversations (conv_id, turn, role, text).

    Returns (conv_id, example, text, target_start, target_end, complete): the example's number
    from 1, its formatted text, the characters that are trained on (escaped, end exclusive),
    and whether it holds the whole conversation. Turns go by number, with nulls first; turns of
    equal number by role and text. Null roles and texts count as empty. An example is one row,
    so a conversation has to fit into a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role = lambda t: F.replace(escaped(t.role), F.lit("\n"), F.lit("\\n"))
    parts = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(START), role(t), F.lit("\n"), escaped(t.text), F.lit(END))).alias("parts"),
        F.transform("turns", lambda t: F.length(escaped(t.text))).alias("lengths"),
        F.transform("turns", lambda t: t.role == "assistant").alias("replies"))
    last = F.size("parts")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.get("replies", i - 1) | (i == last))
    rows = parts.select("*", F.posexplode(ends).alias("example", "end"))
    reply = F.get("replies", F.col("end") - 1)
    text = rows.select(
        "conv_id", (F.col("example") + 1).alias("example"), F.concat_ws("", F.slice("parts", F.lit(1), F.col("end"))).alias("text"),
        F.when(reply, F.get("lengths", F.col("end") - 1)).otherwise(0).alias("trained"), reply.alias("reply"), (F.col("end") == last).alias("complete"))
    stop = F.length("text") - F.when(F.col("reply"), len(END)).otherwise(0)
    return text.select("conv_id", "example", "text", (stop - F.col("trained")).alias("target_start"), stop.alias("target_end"), "complete")


def read_back(examples: DataFrame) -> DataFrame:
    """What examples say: their length, the unescaped text they train on and, for complete ones,
    the number of turns and the SHA-256 of role, newline, text, newline per turn."""

    def run(texts, piece):
        columns = [[], [], [], []]
        for raw, a, b, whole in zip(texts, *(piece.column(c).to_pylist() for c in ("target_start", "target_end", "complete"))):
            text = raw.decode("utf-8", errors="replace")
            turns = TURN.findall(text) if whole else []
            said = "".join(f"{unescaped(role)}\n{unescaped(body)}\n" for role, body in turns)
            row = len(text), unescaped(text[a:b]), len(turns) if whole else None, hashlib.sha256(said.encode()).hexdigest() if whole else None
            for column, value in zip(columns, row):
                column.append(value)
        return columns

    return map_texts(examples, lambda: run, "formatted_chars long, trained_text string, n_turns long, turns_sha256 string", drop_text=True)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, as read back from its examples: turns, trained text and total length.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars); the
    trained texts stand in order with nothing between them.
    """
    said = read_back(examples).groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), F.sum("formatted_chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", "trained_text"))).alias("replies"))
    trained = F.concat_ws("", F.col("replies.trained_text"))
    return said.select("conv_id", "n_turns", "turns_sha256", F.length(trained).cast("long").alias("loss_chars"),
                       F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
