"""Format conversations for supervised training: one example for each assistant turn.

A turn is written as ``<s>role``, a line feed, its text and ``</s>``. A backslash goes into
control strings inside texts, after the opening bracket, so that no text can end its turn or
start another; one more goes into strings that have some already, which makes the change
reversible.

An example is an assistant's reply with all earlier turns as context, and only the reply is
trainable. Contexts are prefixes of the conversation, so examples hold the length of
theirs and the formatted conversation is stored once: examples of a long conversation
take space in proportion to it, not to its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiff.llm.store import stored

START, END = "<s>", "</s>"
#: Strings with a meaning in this template or in common instruction templates.
_CONTROL = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The formatted conversations and their training examples.

    The first table has ``conv_id`` and ``formatted``. The second has a row for each
    assistant turn: ``conv_id``, ``context_chars`` (its context is that many characters from
    the start of ``formatted``) and ``reply`` (the trainable text that follows).

    * A null text or role is empty. Only the role ``assistant`` is trained on.
    * Turns without a number come first. Rows of equal number are all kept, in order of role
      and text.
    * Rows without a conversation id form one conversation without an id.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    ).withColumn("reply", escape(F.col("text"))).withColumn(
        "piece", F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"), "reply", F.lit(END))
    )
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.when(F.col("role") == "assistant", len(f"{START}assistant\n")).otherwise(0)
    placed = stored(
        rows.withColumn("context_chars", (F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + opening).cast("long"))
        .select("conv_id", "role", "context_chars", "piece", "reply"),
        "turns",
    )
    formatted = placed.groupBy("conv_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("context_chars", "piece"))), lambda x: x["piece"]), ""
        ).alias("formatted")
    )
    return formatted, placed.where("role = 'assistant'").select("conv_id", "context_chars", "reply")


def example_texts(formatted: DataFrame, examples: DataFrame) -> DataFrame:
    """Examples as text: ``conv_id``, ``context`` and ``reply``, each context written out in full."""
    named = formatted.withColumnRenamed("conv_id", "_conv_id")
    return examples.join(named, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).select(
        "conv_id", F.expr("substring(formatted, 1, cast(context_chars as int))").alias("context"), "reply"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from what was written, and sum up each one.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed of
    every turn), ``loss_chars`` and ``loss_sha256`` (of all trainable text) and
    ``formatted_chars``. Trainable is what stands in the formatted conversation where the
    context of an example ends.
    """
    formatted, examples = format_conversations(turns)
    formatted = stored(formatted, "conversations")
    pieces = F.split(F.col("formatted"), END)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    said = F.transform(pieces, lambda p: F.concat(unescape(F.substr(p, F.lit(len(START) + 1))), F.lit("\n")))
    whole = formatted.select(
        "conv_id", F.size(pieces).cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.instr("piece", "\n")
    texts = formatted.select("conv_id", F.posexplode(pieces).alias("place", "piece")).select(
        "conv_id", (F.coalesce(F.sum(F.length("piece") + len(END)).over(earlier), F.lit(0)) + opening).alias("start"),
        unescape(F.substr("piece", opening + 1)).alias("text"),
    )
    masks = examples.select(F.col("conv_id").alias("_conv_id"), "context_chars")
    trained = texts.join(masks, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("start") == F.col("context_chars"))).groupBy("_conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "text"))), lambda x: x["text"]), "").alias("trained")
    )
    loss = F.coalesce("trained", F.lit(""))
    return whole.join(trained, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").select(
        "conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
