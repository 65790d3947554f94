"""Declared schemas of the service's tables and a reader for them.

Tables are read with their schema declared, never inferred, so a scan reads
only the columns a job selects and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # one row per physical line of a delivered feed file
    "news_lines": "file_name STRING, line_no BIGINT, outlet STRING, arrived_at TIMESTAMP, text STRING",
    # one row per search request as logged (retries repeat rows)
    "search_log": (
        "request_id BIGINT, session_id BIGINT, received_at TIMESTAMP, logged_at TIMESTAMP, "
        "client STRING, mode STRING, terms ARRAY<STRING>, query_text STRING, k INT"
    ),
    # graded relevance of a delivered line for a request
    "judgments": (
        "request_id BIGINT, file_name STRING, line_no BIGINT, grade INT, assessor STRING, "
        "judged_at TIMESTAMP"
    ),
    # the same for lines as result lists show them
    "result_judgments": (
        "request_id BIGINT, file_name STRING, line_no BIGINT, grade INT, assessor STRING, "
        "judged_at TIMESTAMP"
    ),
    # append-only log of corrections to delivered lines
    "line_edits": (
        "edit_id BIGINT, file_name STRING, line_no BIGINT, edited_at TIMESTAMP, action STRING, "
        "text STRING"
    ),
    # stop lists as text files, one row per physical line
    "stop_lines": "list_name STRING, line_no BIGINT, entry STRING",
    # stop lists as JSON files, one row per file
    "stop_json": "file_name STRING, content STRING",
    # lemma dictionaries as text files, one row per physical line
    "lemma_lines": "dict_name STRING, line_no BIGINT, line STRING",
    # a general document collection with its own ids
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    # free-text probe queries
    "benchmark": "item_id BIGINT, text STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder at ``path`` with the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
