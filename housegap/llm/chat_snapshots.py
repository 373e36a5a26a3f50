"""Rendered chats without the snapshots that a longer log of the same chat repeats.

Chat services often log a conversation anew after every turn. Such a log is a
prefix of the next one. Every turn gets a rolling hash of all turns up to it; a
conversation whose last hash occurs inside a longer conversation is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from housegap.sources.tables import read_table

UNKNOWN_ROLE = "unknown"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) of conversations that no other one continues.

    Turns are placed from 1 in order of turn, then role and text. Of equal
    conversations the one with the smallest conv_id stays. Null roles and texts
    equal only nulls. Turns without a conv_id belong to no conversation and are
    left out; repeated turn rows count as turns.
    """
    in_order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
              .withColumn("place", F.row_number().over(in_order)))
    said = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    so_far = W.partitionBy("conv_id").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    rolled = placed.select(
        "conv_id", "place",
        F.bit_xor(F.xxhash64(*said)).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), *said)).over(so_far).alias("h2"),
        F.lead("place").over(W.partitionBy("conv_id").orderBy("place")).isNull().alias("is_last"))
    keys = ["place", "h1", "h2"]
    whole = rolled.filter("is_last").groupBy(*keys).agg(F.min("conv_id").alias("conv_id"))
    continued = rolled.filter("NOT is_last").select(*keys).distinct()
    kept = whole.join(continued, keys, "left_anti").select("conv_id")
    return placed.join(kept, "conv_id", "left_semi").select("conv_id", "place", "role", "text")


def render_chats(turns: DataFrame) -> DataFrame:
    """One row (conv_id, n_turns, text) per maximal conversation, in ChatML markup.

    A null text is an empty message, a null role becomes ``unknown``. Markup inside a
    role or text gets a space after its ``<``, so that no message can pose as several.
    """
    role, text = (F.regexp_replace(F.coalesce(c, F.lit(empty)), r"<(?=\|im_(?:start|end)\|>)", "< ")
                  for c, empty in (("role", UNKNOWN_ROLE), ("text", "")))
    message = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))
    return (maximal_conversations(turns).groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("place", message.alias("message")))).alias("said"))
            .select("conv_id", "n_turns", F.array_join("said.message", "").alias("text")))


def rendered_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal conversation of the conversations table, rendered."""
    return render_chats(read_table(spark, root, "conversations"))
