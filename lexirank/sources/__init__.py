from lexirank.sources.files import (
    read_corpus,
    read_indexed_corpus,
    read_json_files,
    read_lemma_files,
    read_lines,
    read_stop_files,
    write_results,
)
from lexirank.sources.tables import SCHEMAS, read_path, read_table

__all__ = [
    "SCHEMAS",
    "read_corpus",
    "read_indexed_corpus",
    "read_json_files",
    "read_lemma_files",
    "read_lines",
    "read_path",
    "read_stop_files",
    "read_table",
    "write_results",
]
