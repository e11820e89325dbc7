"""Conversations as training text, with built-in expressions only.

A conversation of a user, an assistant and the assistant again becomes

    <|turn user|>question<|end|><|turn assistant|>answer<|next|>more<|end|>

Adjacent turns of one role share a header. Texts can hold control strings of
this or other chat templates, such as `<|end|>` or `[INST]`. Each gets a
backslash after its first bracket (`<\\|end|>`), one more if it has some already,
so that reading back takes exactly one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"  # what follows the first bracket of <| <s> </s> [INST] [/INST] <SYS> </SYS>
NEXT, END = "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text per conversation, with a mask of what the loss counts.

    turns: (conv_id, turn, role, text); other columns are ignored. Turns are
    ordered by `turn`, null first, ties by role and text; repeated rows are
    turns of their own. A null role or text is empty. Returns (conv_id,
    formatted, loss_spans): loss_spans are the byte ranges [lo, hi) of the
    texts with role `learn` in the UTF-8 form of `formatted`, in order.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), escaped(text).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    changes = F.coalesce(F.lag("role").over(order) != F.col("role"), F.lit(True))
    turns = turns.withColumn("place", F.row_number().over(order)).withColumn("changes", changes)
    header = F.concat(F.lit("<|turn "), F.url_encode("role"), F.lit("|>"))
    # Bytes before a turn's text: those of all turns before it, a header where the role changes
    # (with the end of the block before, if any), and else the mark between turns of one role.
    mark = F.when(F.col("changes"), F.octet_length(header) + F.when(F.col("place") > 1, len(END)).otherwise(0)).otherwise(len(NEXT))
    turns = (
        turns.withColumn("mark", mark)
        .withColumn("block", F.sum(F.col("changes").cast("int")).over(order))
        .withColumn("hi", F.sum((F.col("mark") + F.octet_length("text")).cast("long")).over(order))
        .withColumn("lo", F.col("hi") - F.octet_length("text"))
    )
    parts = F.array_sort(F.collect_list(F.struct("place", "text", "lo", "hi")))
    blocks = turns.groupBy("conv_id", "block", "role").agg(parts.alias("parts"))
    blocks = blocks.select(
        "conv_id",
        "block",
        F.concat(header, F.array_join("parts.text", NEXT), F.lit(END)).alias("text"),
        F.when(F.col("role") == learn, F.transform("parts", lambda p: F.struct(p.lo.alias("lo"), p.hi.alias("hi"))))
        .otherwise(F.array().cast("array<struct<lo:long,hi:long>>"))
        .alias("spans"),
    )
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "text", "spans"))).alias("blocks"))
    return whole.select(
        "conv_id", F.array_join("blocks.text", "").alias("formatted"), F.flatten("blocks.spans").alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn, read back from a formatted conversation."""
    blocks = F.slice(F.split(formatted, r"<\|end\|>"), F.lit(1), F.size(F.split(formatted, r"<\|end\|>")) - 1)

    def turns(block: Column) -> Column:
        role = F.url_decode(F.regexp_extract(block, r"^<\|turn ([^|]*)\|>", 1))
        texts = F.split(F.regexp_replace(block, r"^<\|turn [^|]*\|>", ""), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    raw = F.array(formatted.cast("binary"))
    return F.transform(
        raw,
        lambda b: F.transform(spans, lambda s: unescaped(F.decode(F.substring(b, (s.lo + 1).cast("int"), (s.hi - s.lo).cast("int")), "UTF-8"))),
    )[0]
