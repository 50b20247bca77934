"""Formatting conversations as training text, with a loss mask, and reading them back.

A conversation becomes::

    <|start|>user<|text|>first text<|next|>second text<|end|><|start|>assistant<|text|>...<|end|>

Adjacent turns of one role share a block.  Control strings inside texts and roles
get a backslash after their first character, one more if they had some, so no text
can end its turn and every text can be restored.  Everything is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: Begins a control string of this template or of other common chat templates.
CONTROL = r"(\||/?s>|/?INST\]|<?/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def format_conversations(turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id`` from ``conv_id, turn, role, text``: ``conv_id, text, loss_mask``.

    ``loss_mask`` covers ``text`` from end to end with runs of ``chars`` code points, ``loss``
    telling whether training counts them: control strings and texts in turn.  Turns
    sort by number, null last; ties by role and text, so repeated rows stay, next to
    each other.  Null roles and texts are empty.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def piece(x: Column, i: Column) -> Column:
        """What stands before a turn's text, and the text: a role is named where it changes."""
        same = (i > 0) & (F.get("turns", i - 1)["role"] == x["role"])
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), escape(x["role"]), F.lit(TEXT))
        return F.struct(F.when(same, NEXT).otherwise(opening).alias("before"), escape(x["text"]).alias("text"),
                        x["role"].isin(*loss_roles).alias("loss"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))

    def run(chars: Column, loss: Column) -> Column:
        return F.struct(F.char_length(chars).alias("chars"), loss.alias("loss"))

    marks = F.transform("pieces", lambda p: F.array(run(p["before"], F.lit(False)), run(p["text"], p["loss"])))
    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END)).alias("text"),
        F.concat(F.flatten(marks), F.array(run(F.lit(END), F.lit(False)))).alias("loss_mask"),
    )


def _literal(mark: str) -> str:
    return mark.replace("|", r"\|")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Restore ``conv_id, turns`` (``role, text, loss``) and keep ``text`` from formatted conversations."""
    blocks = F.slice(F.split("text", _literal(START)), F.lit(2), F.greatest(F.size(F.split("text", _literal(START))) - 1, F.lit(0)))

    def turns_of(block: Column) -> Column:
        halves = F.split(F.regexp_replace(block, _literal(END) + "$", ""), _literal(TEXT))
        return F.transform(F.split(halves[1], _literal(NEXT)), lambda t: F.struct(unescape(halves[0]).alias("role"), t.alias("text")))

    # The mask's second, fourth, ... run is that of the first, second, ... text.
    with_loss = F.transform("found", lambda t, i: F.struct(
        t["role"].alias("role"), unescape(t["text"]).alias("text"),
        F.when(F.get("loss_mask", 2 * i + 1)["chars"] == F.char_length(t["text"]), F.get("loss_mask", 2 * i + 1)["loss"])
        .otherwise(F.raise_error(F.lit("the loss mask doesn't fit the text")).cast("boolean")).alias("loss")))
    return formatted.withColumn("found", F.flatten(F.transform(blocks, turns_of))).select(
        "conv_id", "text", with_loss.alias("turns"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up what came through: turns, and text under the loss mask."""
    back = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))
