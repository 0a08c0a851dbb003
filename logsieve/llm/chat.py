"""Chat texts from conversation logs that hold growing snapshots.

A service that logs a conversation after every exchange leaves each earlier
state behind as a prefix of a later one.  A rolling hash per turn identifies
every prefix; conversations whose whole hash is a proper prefix of another are
dropped by an anti join, equal ones keep the smallest conv_id, and what
remains is rendered.

Everything runs on Spark's own functions.  Conversations are worked on in
segments of turn numbers, so a conversation with very many turns is spread over
tasks and rendered in parts.

Turns are ordered by turn, then role and text; a null turn counts as 0, a null
role reads "unknown", a null text is empty, and repeated rows count once.  Rows
without conv_id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.corpus import stored

#: Turn numbers rendered together.
SEGMENT = 1000


def turns_of(conversations: DataFrame) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    return conversations.where("conv_id is not null").select(
        "conv_id", turn.alias("turn"), F.floor(turn / SEGMENT).alias("segment"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """For each conversation and turn number: n, a, b of the prefix up to it, and `last` for the whole.

    The hash of a prefix is the exclusive or of its turns' 128-bit hashes, which
    include the turn number; n is its number of turns.
    """
    hashed = turns.select("conv_id", "segment", "turn", F.xxhash64("turn", "role", "text").alias("a"),
                          F.xxhash64("text", "role", "turn", F.lit("b")).alias("b")).distinct()
    points = hashed.groupBy("conv_id", "segment", "turn").agg(
        F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    points = stored(points, "chat_turn_hashes")
    so_far = lambda w: (F.sum("n").over(w).alias("n"), F.bit_xor("a").over(w).alias("a"), F.bit_xor("b").over(w).alias("b"))
    within = points.select("conv_id", "segment", "turn", *so_far(Window.partitionBy("conv_id", "segment").orderBy("turn")))
    segments = points.groupBy("conv_id", "segment").agg(
        F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("turn").alias("end"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    n, a, b = so_far(before)
    offsets = segments.select("conv_id", "segment", F.coalesce(n, F.lit(0)).alias("n0"), F.coalesce(a, F.lit(0)).alias("a0"),
                              F.coalesce(b, F.lit(0)).alias("b0"), F.max("end").over(whole).alias("end"))
    return within.join(offsets, ["conv_id", "segment"]).select(
        "conv_id", (F.col("n") + F.col("n0")).alias("n"), F.col("a").bitwiseXOR(F.col("a0")).alias("a"),
        F.col("b").bitwiseXOR(F.col("b0")).alias("b"), (F.col("turn") == F.col("end")).alias("last"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id of the conversations that are no proper prefix of another, one of each set of equals."""
    prefixes = stored(rolling_hashes(turns_of(conversations)), "chat_prefixes")
    whole = prefixes.where("last").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    return whole.join(prefixes.where("not last").select("n", "a", "b").distinct(), ["n", "a", "b"], "left_anti").select("conv_id")


def chat_texts(conversations: DataFrame, before: str = "<|im_start|>", after: str = "<|im_end|>\n") -> DataFrame:
    """Maximal conversations as text: conv_id, part, turns and text.

    Each turn is rendered as `before`, role, a line break, its text and `after`.
    A conversation has one part for each thousand turn numbers; in order they
    make up the whole.
    """
    kept = turns_of(conversations).join(maximal_conversations(conversations), "conv_id", "left_semi")
    parts = kept.groupBy("conv_id", F.col("segment").alias("part")).agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("said"))
    render = lambda t: F.concat(F.lit(before), t["role"], F.lit("\n"), t["text"], F.lit(after))
    return parts.select("conv_id", "part", F.size("said").alias("turns"), F.array_join(F.transform("said", render), "").alias("text"))
