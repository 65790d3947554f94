"""Contiguous shards of nearly equal size.

Rows are put in one global order by the hash of their text, which mixes
sources and places copies side by side. Each range partition sums its own
sizes; the totals, one row per partition, give every partition its offset.
The running sum of bytes is then cut at equal targets. Only ids, hashes and
sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.session import stable

#: A group of equal texts that a cut would divide stays whole if it is at most this part of a shard.
WHOLE_GROUP = 0.01


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, size (UTF-8 bytes plus 1), text_crc32, shard (0 to shards - 1) and slot (0, 1, ... in each shard).

    NULL counts as an empty text. Ties in the order, such as repeated rows,
    are numbered one after the other. No rows give an empty result.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(body) + F.lit(1).cast("long")).alias("size"),
        F.crc32(body.cast("binary")).alias("crc"), F.xxhash64(body).alias("mark"),
    )
    order = ["mark", "crc", "id"]
    # Written once, so that a repeated task can't move a row to another partition after the totals are known.
    placed = stable(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({"own": F.sum("size").over(within), "n": F.row_number().over(within)})
    lined = stable(
        summed.join(F.broadcast(offsets), "part").select(
            "id", "size", "crc", "mark",
            (F.col("bytes_before") + F.col("own") - F.col("size")).alias("start"),
            (F.col("rows_before") + F.col("n") - 1).alias("number"),
        )
    )
    total = lined.agg(F.sum("size")).first()[0] or 0
    cuts = [total * k / shards for k in range(1, shards)]

    # Move each cut to the nearer end of the group it falls in, unless the group is large.
    cut_in = F.lit(False)
    for cut in cuts:
        cut_in = cut_in | ((F.col("start") < cut) & (F.col("start") + F.col("size") > cut))
    divided = [r.mark for r in lined.filter(cut_in).select("mark").distinct().collect()]  # at most one per cut
    groups = lined.filter(F.col("mark").isin(divided)).groupBy("mark").agg(
        F.min("start").alias("first"), F.max(F.col("start") + F.col("size")).alias("last")
    )
    for group in groups.collect():
        if group.last - group.first <= WHOLE_GROUP * total / shards:
            cuts = [
                (group.first if cut - group.first < group.last - cut else group.last) if group.first < cut < group.last else cut
                for cut in cuts
            ]
    shard = sum((F.when(F.col("start") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    sharded = lined.withColumn("shard", shard)
    firsts = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    return sharded.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.col("shard").cast("int"),
        (F.col("number") - F.col("first")).cast("long").alias("slot"),
    )
