"""The document table: delivered feed lines, deduplicated and numbered.

A document is one distinct ``(file_name, line_no)``; re-delivered copies of a
file are identical rows and count once. Documents are numbered 0..n-1 in
``(file_name, line_no)`` order without a single-task global window: the keys
are range-partitioned, numbered within each partition, and offset by the
sizes of the preceding partitions (a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions import is_blank
from lexirank.session import stable

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

# Text that one task splits into terms, so that its counts fit into memory.
CHARACTERS_PER_TASK = 20_000_000

DOCUMENT_COLUMNS = ["doc_id", "file_name", "line_no", "outlet", "arrived_at", "text", "status"]


def gap_free_ids(
    keys: DataFrame, order_cols: Sequence[str], id_col: str = "doc_id", partitions: int | None = None
) -> DataFrame:
    """Number the distinct rows of ``keys`` 0..n-1 in the order of ``order_cols``.

    One range shuffle of the keys only; the numbered keys are checkpointed so
    the per-partition numbering cannot change if a task is retried. Only the
    per-partition sizes (one row per partition) are broadcast.
    """
    cols = list(order_cols)
    # Without an explicit count, AQE sizes the range partitions from the data;
    # it only merges neighbouring ranges, so partition order is key order.
    spread = keys.repartitionByRange(partitions, *cols) if partitions else keys.repartitionByRange(*cols)
    ranged = (
        spread.sortWithinPartitions(*cols)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", _LOCAL_BITS))
    )
    ranged = stable(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + F.col("_row").bitwiseAND(F.lit(_LOCAL_MASK))).alias(id_col)
    )


def distinct_lines(news_lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; copies collapse map-side before the shuffle."""
    return news_lines.dropDuplicates(["file_name", "line_no"])


def document_ids(news_lines: DataFrame) -> DataFrame:
    """file_name, line_no, doc_id for every distinct line (a materialized table)."""
    return gap_free_ids(news_lines.select("file_name", "line_no").distinct(), ["file_name", "line_no"])


def tasks_for_text(rows: DataFrame) -> int:
    """The number of tasks among which the texts of ``rows`` are dealt to count their terms."""
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(rows.sparkSession.sparkContext.defaultParallelism, 1 + characters // CHARACTERS_PER_TASK)


def documents(news_lines: DataFrame, ids: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """The document table: doc_id, file_name, line_no, outlet, arrived_at, text, status.

    ``text`` is the stored text with NULL as ''; ``status`` is 'empty' when it
    holds nothing but white space. Only the keys are range-shuffled for
    numbering (``ids``, computed when not given); the text is shuffled once,
    by the deduplication, and the ids are joined to it on the same keys. The
    result is lazy: a job that reads only some columns shuffles only those.
    ``tasks`` fixes among how many tasks the documents are dealt.
    """
    ids = document_ids(news_lines) if ids is None else ids
    lines = distinct_lines(news_lines.repartition(tasks, "file_name", "line_no") if tasks else news_lines)
    return lines.join(ids, ["file_name", "line_no"]).select(
        "doc_id",
        "file_name",
        "line_no",
        "outlet",
        "arrived_at",
        F.coalesce("text", F.lit("")).alias("text"),
        F.when(is_blank("text"), F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
        F.col("text").isNull().alias("_null_text"),
    )


def corpus_table(news_lines: DataFrame) -> DataFrame:
    """The document table without helper columns."""
    return documents(news_lines).select(*DOCUMENT_COLUMNS)


def quarantine(docs: DataFrame) -> DataFrame:
    """Empty documents with the reason they were set aside."""
    reason = (
        F.when(F.col("_null_text"), F.lit("null text"))
        .when(F.col("text") == "", F.lit("empty text"))
        .otherwise(F.lit("white space only"))
    )
    return docs.filter(F.col("status") == "empty").select("file_name", "line_no", reason.alias("reason"))


def take_first(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def first_lines(docs: DataFrame, n: int = 2) -> DataFrame:
    """The n documents with the smallest doc_id (a top-n, not a full sort)."""
    return take_first(docs, n, ["doc_id"]).select("doc_id", "file_name", "line_no", "text")


def fetch_judged_lines(docs: DataFrame, judgments: DataFrame) -> DataFrame:
    """Documents named in the judgments with their text and number of judgments."""
    counts = judgments.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n_judgments"))
    return docs.join(counts, ["file_name", "line_no"]).select(
        "doc_id", "file_name", "line_no", "text", "n_judgments"
    )


def fetch_texts(news_lines: DataFrame, keyed_docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, file_name, line_no, text of the documents in ``wanted`` (a few hits).

    The wanted ids (a top-k result, so bounded by k) are broadcast and turned
    into keys, and the delivered lines are filtered by those keys before any
    deduplication: only the wanted lines are shuffled, never the corpus.
    """
    keys = keyed_docs.select("doc_id", "file_name", "line_no").join(
        F.broadcast(wanted.select("doc_id").distinct()), "doc_id"
    )
    lines = news_lines.join(F.broadcast(keys.select("file_name", "line_no")), ["file_name", "line_no"], "left_semi")
    return (
        distinct_lines(lines)
        .join(F.broadcast(keys), ["file_name", "line_no"])
        .select("doc_id", "file_name", "line_no", F.coalesce("text", F.lit("")).alias("text"))
    )


def fetch_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is in ``ids`` (a semi join; text in its original case)."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi")


def exact_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Documents whose text equals another document's text, code point by code point.

    Texts are grouped by a SHA-256 fingerprint and their length, so only 40
    bytes per document are shuffled; group sizes come from a partially
    aggregated count, so one huge group of copies never lands in one task.
    """
    keyed = docs.filter(F.col("status") == "ok").select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("_fp"), F.length("text").alias("_len")
    )
    groups = (
        keyed.groupBy("_fp", "_len")
        .agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    return keyed.join(groups, ["_fp", "_len"]).select("doc_id", "group_id", "group_size")
