"""Chat formatting: drop snapshots that longer conversations contain, then render the rest.

Chat logs often hold a conversation several times, each time a few turns
longer. Every turn gets the rolling hash of all turns up to it. A conversation
whose final hash is also the hash of an inner turn of another one is a prefix
of that one and is dropped; of equal conversations the smallest id stays.
Turns are dealt out in ranges of (conversation, turn), and each range hands
its hash on to the next, so one endless conversation is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.session import stable

TURNS_PER_PART = 1_000


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """Adds n (position of the turn), h (rolling hash, two longs), turns and whole (count and hash of the conversation)."""
    order = ["conv_id", "turn", "role", "text"]
    salted = lambda seed: F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in order[1:]])
    placed = stable(
        turns.select(*order).distinct().withColumns({"h1": salted(1), "h2": salted(2)})
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    )
    inside = Window.partitionBy("conv_id", "part").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    local = placed.withColumns(
        {"n": F.row_number().over(inside), "r1": F.expr("bit_xor(h1)").over(inside), "r2": F.expr("bit_xor(h2)").over(inside)}
    )
    totals = placed.groupBy("conv_id", "part").agg(
        F.count(F.lit(1)).alias("k"), F.expr("bit_xor(h1)").alias("t1"), F.expr("bit_xor(h2)").alias("t2")
    )
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    carried = totals.select(
        "conv_id", "part",
        zero(F.sum("k").over(before)).alias("b0"),
        zero(F.expr("bit_xor(t1)").over(before)).alias("b1"),
        zero(F.expr("bit_xor(t2)").over(before)).alias("b2"),
        F.sum("k").over(whole).alias("turns"),
        F.struct(F.expr("bit_xor(t1)").over(whole), F.expr("bit_xor(t2)").over(whole)).alias("whole"),
    )
    joined = local.join(carried, ["conv_id", "part"])
    return stable(
        joined.select(
            *order, "turns", "whole", (F.col("b0") + F.col("n") - 1).alias("n"),
            F.struct(F.col("r1").bitwiseXOR(F.col("b1")), F.col("r2").bitwiseXOR(F.col("b2"))).alias("h"),
        )
    )


def format_chats(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per maximal conversation and part: conv_id, part, n_turns and text.

    ``turns`` has conv_id, turn, role and text. Repeated rows count once, rows
    without conv_id are left out, a NULL role is rendered as ``unknown`` and a
    NULL text as empty. A conversation longer than ``turns_per_part`` turns is
    returned in several parts, so no row grows without bound; joined in order,
    they give the whole conversation. ``<|`` inside a text becomes ``< |``, so
    that it can't be taken for a turn mark.
    """
    hashed = rolling_hashes(turns.filter("conv_id is not null"))
    ends = hashed.filter(F.col("n") == F.col("turns") - 1).groupBy("whole").agg(F.min("conv_id").alias("conv_id"))
    inner = hashed.filter(F.col("n") < F.col("turns") - 1).select(F.col("h").alias("whole")).distinct()
    maximal = ends.join(inner, "whole", "left_anti").select("conv_id")
    clean = lambda c, default: F.replace(F.coalesce(F.col(c), F.lit(default)), F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|"), clean("role", "unknown"), F.lit("|>\n"), clean("text", ""), F.lit("<|end|>\n"))
    rendered = hashed.join(maximal, "conv_id", "left_semi").select(
        "conv_id", F.floor(F.col("n") / turns_per_part).alias("part"), F.col("turns").alias("n_turns"), "n", line.alias("line")
    )
    return rendered.groupBy("conv_id", "part", "n_turns").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", "line"))), lambda x: x["line"]), "").alias("text")
    )
