"""Chat formatting: logged conversations become training texts, each told once.

Chat services often log a conversation again after every turn, so most logged
conversations are only the beginning of a longer one. Each turn gets a hash that
rolls over all turns up to it. A conversation whose last hash is also the hash of
an earlier turn of another one is its beginning and goes (an anti-join on
hashes); of equal conversations the one with the least id stays. The rest is
rendered in ChatML.

Turns are ordered by number, then role, then text; repeated rows count once. A
NULL role is rendered as ``user`` and a NULL text as an empty one, but both stay
distinct from real values when conversations are compared. Rows without a
conversation id belong to no conversation and are left out. Markup inside a text
is broken up, so a text cannot open or close a turn. Other columns are ignored. No
turns give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import read_table


def _turn_text(turn: Column) -> Column:
    role = F.coalesce(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"]), F.lit("-"))
    return F.concat(role, F.coalesce(F.concat(F.lit("+"), turn["text"]), F.lit("-")))


def _roll(state: Column, turn: Column) -> Column:
    last = F.coalesce(F.try_element_at(state, F.lit(-1)), F.lit(""))
    return F.concat(state, F.array(F.md5(F.concat(last, _turn_text(turn)).cast("binary"))))


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def chatml(turns: Column) -> Column:
    """Sorted turns (``turn``, ``role``, ``text``) as one ChatML text."""

    def block(t: Column) -> Column:
        role = _plain(F.coalesce(t["role"], F.lit("user")))
        text = _plain(F.coalesce(t["text"], F.lit("")))
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))

    return F.array_join(F.transform(turns, block), "")


def maximal_conversations(logged: DataFrame) -> DataFrame:
    """Conversations that begin no longer one: ``conv_id``, sorted ``turns`` and the number of equal ``copies``."""
    turns = F.array_sort(F.array_distinct(F.collect_list(F.struct("turn", "role", "text"))))
    whole = (
        logged.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(turns.alias("turns"))
        .withColumn("hashes", F.aggregate("turns", F.array().cast("array<string>"), _roll))
    )
    ends = whole.groupBy(F.element_at("hashes", -1).alias("hash")).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    earlier = whole.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("hash")).distinct()
    kept = ends.join(earlier, "hash", "left_anti").select("conv_id", "copies")
    return whole.select("conv_id", "turns").join(kept, "conv_id")


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation as a ChatML text."""
    kept = maximal_conversations(read_table(spark, tables_dir, "conversations"))
    return kept.select("conv_id", F.size("turns").alias("n_turns"), "copies", chatml(F.col("turns")).alias("text"))
