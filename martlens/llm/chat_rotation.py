"""Dialogues seen from every participant's side, as training text with loss masks.

For each participant the dialogue is rendered with that speaker as the assistant and all
others as users under their names. Only the assistant's own turns count for the loss. System turns
belong to nobody and stay what they are. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns in one training text; longer dialogues continue in further parts.
PART_TURNS = 512
SYSTEM = "system"
UNNAMED = "unknown"
START, END = "<|im_start|>", "<|im_end|>"


def plain(text: Column) -> Column:
    """Text that can't be taken for a turn's marks: a space parts their brackets."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def _render(turns: Column, speaker: Column) -> Column:
    """``turns`` as messages: role, name, content, and the text before and of each."""
    def message(turn: Column) -> Column:
        own, system = turn["speaker"] == speaker, turn["speaker"] == SYSTEM
        role = F.when(system, SYSTEM).when(own, "assistant").otherwise("user")
        name = F.when(~system & ~own, F.regexp_replace(turn["speaker"], r"[\s<>|]+", "_"))
        head = F.concat(F.lit(START), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
        return F.struct(role.alias("role"), name.alias("name"), turn["text"].alias("content"), head.alias("head"),
                        F.concat(turn["text"], F.lit(END)).alias("body"))
    return F.transform(turns, message)


def _masks(messages: Column) -> Column:
    """Where the assistant's turns lie in the joined text: start and length in characters."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(seen: Column, m: Column) -> Column:
        start = seen["at"] + F.length(m["head"])
        span = F.struct(start.alias("start"), F.length(m["body"]).alias("length"))
        return F.struct((start + F.length(m["body"]) + 1).alias("at"),
                        F.when(m["role"] == "assistant", F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))
    return F.aggregate(messages, none, add, lambda seen: seen["spans"])


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per dialogue, participant and part: ``conv_id``, ``speaker``, ``part`` from 0, ``messages``
    (role, name, content), ``text`` and ``loss_spans``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``; other columns are
    ignored. A part holds the turns numbered within ``PART_TURNS``, so a dialogue of any length is
    spread over rows of bounded size. A null or blank role speaks as "unknown", a null text is
    empty, and turns without a number come last, in a part of their own. Turns that share a number
    follow each other by speaker and text. Repeated rows are one turn. A turn without a conv_id is a
    dialogue of its own. A dialogue of system turns alone has no participant and gives no row."""
    speaker = F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit(UNNAMED))
    single = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    last = F.lit(1 << 40).cast("long")
    said = turns.select("conv_id", single.alias("single"), F.col("turn").cast("long").alias("turn"), speaker.alias("speaker"),
                        plain(F.col("text")).alias("text")).distinct()
    keys = [F.coalesce(F.xxhash64("conv_id", "single"), F.lit(0)).alias("key"), "conv_id", "single"]
    said = said.select(*keys, F.coalesce("turn", last).alias("turn"), "speaker", "text")
    parts = (said.groupBy("key", "conv_id", "single", F.floor(F.col("turn") / PART_TURNS).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")))
    sides = said.filter(F.col("speaker") != SYSTEM).select(
        F.col("key").alias("_key"), F.col("conv_id").alias("_conv"), F.col("single").alias("_single"), "speaker").distinct()
    same = ((F.col("key") == F.col("_key")) & F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("single").eqNullSafe(F.col("_single")))
    seen = parts.join(sides, same).withColumn("rendered", _render(F.col("turns"), F.col("speaker")))
    return seen.select(
        "conv_id", "speaker", "part",
        F.transform("rendered", lambda m: F.struct(m["role"].alias("role"), m["name"].alias("name"), m["content"].alias("content"))).alias("messages"),
        F.array_join(F.transform("rendered", lambda m: F.concat(m["head"], m["body"])), "\n").alias("text"),
        _masks(F.col("rendered")).alias("loss_spans"))
