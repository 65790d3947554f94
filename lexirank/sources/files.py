"""Readers for plain text and JSON files, and a writer for results.

Text files are read line by line with Spark's text source. A line's number
within its file is exact even when the file is split across tasks: each
split's rows are counted (a table with one row per split), the counts give
each split's offset within its file, and a row's position inside its split
comes from a row id that increases in read order. The numbered rows are
written once, so the numbering cannot change if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexirank.operators.corpus import gap_free_ids
from lexirank.session import stable


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no (0-based within the file), text: one row per physical line.

    Lines are split at ``\\n`` only, so a CRLF file keeps its trailing ``\\r``
    (the lexicon loaders remove it). Blank lines are kept.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("text"),
    )
    raw = stable(raw)
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return raw.join(F.broadcast(offsets), ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first")).alias("line_no"),
        "text",
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Documents from text files, one per line (blank lines included): file_name, line_no, text."""
    return read_lines(spark, path)


def read_indexed_corpus(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, text: lines numbered 0..n-1 in (file, line) order without gaps."""
    lines = read_lines(spark, path)
    ids = gap_free_ids(lines.select("file_name", "line_no"), ["file_name", "line_no"])
    return lines.join(ids, ["file_name", "line_no"]).select("doc_id", "file_name", "line_no", "text")


def _stem(col: F.Column) -> F.Column:
    return F.regexp_extract(col, r"([^/]+?)(\.[^./]*)?$", 1)


def read_stop_files(spark: SparkSession, path: str) -> DataFrame:
    """list_name (file name without extension), line_no, entry: stop-list text files."""
    lines = read_lines(spark, path)
    return lines.select(_stem(F.col("file_name")).alias("list_name"), "line_no", F.col("text").alias("entry"))


def read_lemma_files(spark: SparkSession, path: str) -> DataFrame:
    """dict_name (file name without extension), line_no, line: lemma dictionary text files."""
    lines = read_lines(spark, path)
    return lines.select(_stem(F.col("file_name")).alias("dict_name"), "line_no", F.col("text").alias("line"))


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """file_name, content: whole JSON files, one row per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )


def write_results(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a result table in ``fmt`` (parquet, json, csv, orc or text).

    By default an existing path is an error, never overwritten.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
