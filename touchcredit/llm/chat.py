"""Chat examples for supervised training: one per assistant turn.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts
the opening ``<|`` is escaped, so a text that contains such a mark (or marks of
any other template) can't end its turn, and reading back gives the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ESCAPE = "␛"  # the visible sign for "escape", itself escaped where a text has it


def escape(text: Column) -> Column:
    own = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "e"))
    return F.replace(own, F.lit("<|"), F.lit(ESCAPE + "m"))


def unescape(text: Column) -> Column:
    marks = F.replace(text, F.lit(ESCAPE + "m"), F.lit("<|"))
    return F.replace(marks, F.lit(ESCAPE + "e"), F.lit(ESCAPE))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    turns = F.split(F.replace(formatted, F.lit(TURN), F.lit("")), r"<\|end\|>")
    part = lambda turn, i: unescape(F.get(F.split(turn, r"<\|text\|>"), F.lit(i)))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1),
                       lambda t: F.struct(part(t, 0).alias("role"), part(t, 1).alias("text")))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Explode every assistant turn into its own example.

    An example holds all turns up to the reply, and only the reply is trainable:
    ``loss_start`` (from 1) and ``loss_length`` mark its text in ``formatted``. Turns
    after the last reply would be in no example, so a conversation that doesn't
    end with one gets a last example without a trainable part (``reply`` NULL).

    Returns ``conv_id``, ``reply`` (number of the assistant turn, from 0), ``last``
    (the example holds the whole conversation), ``formatted``, ``loss_start``,
    ``loss_length``. Turns are ordered by turn (NULL first), ties by role and text, and repeated rows
    count as turns; NULL roles and texts are empty; other columns are ignored.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    body = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    whole = (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .select("conv_id", F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
                     F.transform("turns", body).alias("bodies"),
                     F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("lengths")))
    reply, last = F.get("replies", F.col("i")), F.col("i") == F.size("bodies") - 1
    formatted = F.array_join(F.slice("bodies", F.lit(1), F.col("i") + 1), "")
    return (whole.select("*", F.explode(F.sequence(F.lit(0), F.size("bodies") - 1)).alias("i"))
            .filter(reply | last)
            .select("conv_id", F.when(reply, F.col("i")).alias("reply"), last.alias("last"),
                    formatted.alias("formatted"),
                    F.when(reply, F.get("lengths", F.col("i"))).otherwise(0).alias("loss_length"))
            .withColumn("loss_start",
                        F.length("formatted") - len(END) - F.col("loss_length") + 1))


def trainable() -> Column:
    """The text under the loss mask of an example, unescaped."""
    return unescape(F.substring("formatted", F.col("loss_start"), F.col("loss_length")))


def round_trip(examples: DataFrame) -> DataFrame:
    """What can be read back from the examples of each conversation, as counts and digests.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) come from
    the example that holds the whole conversation; ``loss_chars`` and ``loss_sha256``
    from all trainable texts in order; ``formatted_chars`` is the size of all examples.
    """
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = examples.select(
        "conv_id", "reply", F.length("formatted").alias("chars"), trainable().alias("loss"),
        F.when(F.col("last"), read_turns(F.col("formatted"))).alias("turns"))
    return (read.select("conv_id", "reply", "chars", "loss", F.size("turns").alias("n"),
                        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("sha"))
            .groupBy("conv_id")
            .agg(F.max("n").cast("bigint").alias("n_turns"), F.max("sha").alias("turns_sha256"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("reply", "loss"))),
                                          lambda x: x["loss"]), "").alias("loss"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256",
                    F.length("loss").cast("bigint").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
