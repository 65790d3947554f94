"""Corrections to delivered lines, applied to the document table.

For each line the winning edit is the one with the latest ``edited_at``
(ties: larger ``edit_id``), whatever order edits arrive in, so applying the
same edits again, or in another order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions import strip_spaces

EDITED_COLUMNS = ["doc_id", "file_name", "line_no", "outlet", "arrived_at", "text", "edited"]


def valid_edits(line_edits: DataFrame) -> DataFrame:
    """Distinct edits with action normalized to 'replace' or 'delete' (others dropped)."""
    action = F.lower(strip_spaces(F.col("action")))
    return (
        line_edits.dropDuplicates(["edit_id"])
        .withColumn("action", action)
        .filter(F.col("action").isin("replace", "delete"))
    )


def winning_edits(line_edits: DataFrame) -> DataFrame:
    """file_name, line_no, action, new_text: the edit that wins for each line."""
    win = F.max_by(F.struct("action", "text"), F.struct("edited_at", "edit_id"))
    return (
        valid_edits(line_edits)
        .groupBy("file_name", "line_no")
        .agg(win.alias("_w"))
        .select("file_name", "line_no", F.col("_w.action").alias("action"), F.col("_w.text").alias("new_text"))
    )


def apply_edits(docs: DataFrame, line_edits: DataFrame) -> DataFrame:
    """The document table after corrections: deleted lines removed, replaced texts swapped in."""
    wins = winning_edits(line_edits)
    joined = docs.join(wins, ["file_name", "line_no"], "left")
    replaced = F.col("action") == "replace"
    return joined.filter(F.coalesce(F.col("action"), F.lit("")) != "delete").select(
        "doc_id",
        "file_name",
        "line_no",
        "outlet",
        "arrived_at",
        F.when(replaced, F.coalesce("new_text", F.lit(""))).otherwise(F.col("text")).alias("text"),
        F.coalesce(replaced, F.lit(False)).alias("edited"),
    )


def orphan_edits(docs: DataFrame, line_edits: DataFrame) -> DataFrame:
    """Valid edits naming a line that was never delivered."""
    return valid_edits(line_edits).join(docs.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")


def line_history(docs: DataFrame, line_edits: DataFrame) -> DataFrame:
    """doc_id, version, text, valid_from, valid_to, edit_id: every text that a document has had.

    An edit takes effect when it is made, or when the line arrives if that is
    later. Of changes that take effect at the same instant the last one
    counts. A deletion ends a version without starting one; valid_to is NULL
    for texts that are still valid. Only edited documents are sorted.
    """
    key = ["file_name", "line_no"]
    changed = valid_edits(line_edits).select(*key, "edit_id", "edited_at", "action", F.col("text").alias("new_text"))
    delivered = docs.select("doc_id", *key, "arrived_at", "text")
    untouched = delivered.join(changed, key, "left_anti").select(
        "doc_id", F.lit(1).alias("version"), "text", F.col("arrived_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(None).cast("long").alias("edit_id"),
    )
    edits = delivered.drop("text").join(changed, key).select(
        "doc_id", F.greatest("edited_at", "arrived_at").alias("at"), "edited_at", "edit_id", "action",
        F.coalesce("new_text", F.lit("")).alias("text"),
    )
    first = delivered.join(changed, key, "left_semi").select(
        "doc_id", F.col("arrived_at").alias("at"), F.lit(None).cast("timestamp").alias("edited_at"),
        F.lit(None).cast("long").alias("edit_id"), F.lit("deliver").alias("action"), "text",
    )
    last = F.max_by(F.struct("edit_id", "action", "text"), F.struct(F.col("edit_id").isNotNull(), "edited_at", "edit_id"))
    in_time = Window.partitionBy("doc_id").orderBy("at")
    lasting = F.col("change.action") != "delete"
    versions = (
        edits.unionByName(first)
        .groupBy("doc_id", "at")
        .agg(last.alias("change"))
        .withColumn("valid_to", F.lead("at").over(in_time))
        .withColumn("version", F.count_if(lasting).over(in_time).cast("int"))
        .filter(lasting)
        .select("doc_id", "version", "change.text", F.col("at").alias("valid_from"), "valid_to", "change.edit_id")
    )
    return untouched.unionByName(versions)
