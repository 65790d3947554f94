"""End-to-end jobs that write their tables and resume after a stop.

Each output is written once (see :mod:`lexirank.outputs`): a rerun finds the
complete outputs and skips them, and redoes the rest in fresh attempt
folders, so nothing is overwritten or deleted. Every output is a
deterministic function of its inputs, so a resumed run gives exactly what an
uninterrupted one would.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.functions import utc_date
from lexirank.operators import corpus, edits, index, lexicon, requests, search
from lexirank.operators.lexicon import Lexicon
from lexirank.outputs import children, complete_attempt, is_complete, read_parts, write_attempt, write_once
from lexirank.session import small_side
from lexirank.sources import read_table

__all__ = ["is_complete", "read_output"]


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """The complete stored table at ``path``."""
    done = complete_attempt(spark, path)
    if done is None:
        raise ValueError(f"no complete output at {path}")
    return spark.read.parquet(done)


# --- corpus ------------------------------------------------------------------------


def ingest_corpus(spark: SparkSession, news_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the document table and the quarantine of empty lines; returns the documents."""
    stored = write_once(spark, corpus.corpus_table(news_lines), f"{out_dir}/documents")
    # Only the few lines without text are looked up again, since the document table has '' for null.
    key = ["file_name", "line_no"]
    nulls = news_lines.filter(F.col("text").isNull()).select(*key, F.lit(True).alias("_null_text")).distinct()
    empty = stored.filter(F.col("status") == "empty").join(nulls, key, "left")
    write_once(spark, corpus.quarantine(empty), f"{out_dir}/quarantine")
    return stored


# --- index -------------------------------------------------------------------------


def _document_terms(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """The term counts of stored documents, whose texts are dealt to tasks so that their far more numerous counts need not be."""
    return index.document_terms(docs.select("doc_id", "text").repartition(corpus.tasks_for_text(docs), "doc_id"), lex)


def build_index(spark: SparkSession, docs: DataFrame, lex: Lexicon, out_dir: str) -> DataFrame:
    """Write counts, postings, vocabulary and norms; returns the postings.

    ``counts`` keeps the counts of every lemma as one row for each document,
    stop-only lemmas included, so later updates can re-derive V.
    """
    counts = write_once(spark, _document_terms(docs, lex), f"{out_dir}/counts")
    return publish_index(spark, counts, lex, out_dir)


def publish_index(spark: SparkSession, counts: DataFrame, lex: Lexicon, out_dir: str, version: str = "0") -> DataFrame:
    stored = write_once(spark, index.postings_of(counts, lex), f"{out_dir}/postings/v={version}")
    write_once(spark, index.vocabulary(stored), f"{out_dir}/vocabulary/v={version}")
    write_once(spark, index.document_norms(stored), f"{out_dir}/norms/v={version}")
    return stored


def batch_order(name: str) -> list[tuple[int, str]]:
    """Sort key of batch names: batch 9 comes before batch 10."""
    return [(int(part), "") if part.isdigit() else (-1, part) for part in re.split(r"([0-9]+)", name) if part]


def update_index(
    spark: SparkSession,
    out_dir: str,
    docs_after: DataFrame,
    changed_ids: DataFrame,
    lex: Lexicon,
    batch: str,
) -> DataFrame:
    """Apply one batch of document changes to a stored index, once.

    Only changed documents are tokenized again: their old counts are
    dropped, counts of their new texts (if they still exist) are added, and
    V, postings and norms are re-derived from the updated counts, since a
    change anywhere can move a stop-word lemma in or out of V. The result is
    stored under the batch name, so a rerun of the same batch changes nothing.
    Batches are applied in the order of their names, numbers in them by value.
    """
    target = f"{out_dir}/counts_after/batch={batch}"
    if not is_complete(spark, target):
        earlier = sorted((p for p in _applied_batches(spark, out_dir) if batch_order(p) < batch_order(batch)), key=batch_order)
        base = f"{out_dir}/counts_after/batch={earlier[-1]}" if earlier else f"{out_dir}/counts"
        current = read_output(spark, base)
        changed, _ = small_side(changed_ids.select("doc_id"))
        keep = current.join(changed, "doc_id", "left_anti")
        fresh = _document_terms(docs_after.join(changed, "doc_id", "left_semi"), lex)
        write_once(spark, keep.unionByName(fresh), target)
    counts = read_output(spark, target)
    return publish_index(spark, counts, lex, out_dir, f"after-{batch}")


def _applied_batches(spark: SparkSession, out_dir: str) -> list[str]:
    root = f"{out_dir}/counts_after"
    names = children(spark, root, "batch=")
    return [n.split("=", 1)[1] for n in names if is_complete(spark, f"{root}/{n}")]


def apply_edit_batch(
    spark: SparkSession, docs: DataFrame, line_edits: DataFrame, out_dir: str, batch: str, lex: Lexicon | None = None
) -> DataFrame:
    """Apply a batch of line edits to the stored documents (and index, if given).

    The edits received so far form a log; the current documents are the
    original ones with the winning edit of each line applied, so applying
    the same edits again, or in another order, gives the same table. Orphan
    edits (naming undelivered lines) are written aside.
    """
    log = write_once(spark, line_edits, f"{out_dir}/edit_log/batch={batch}")
    all_edits = read_parts(spark, f"{out_dir}/edit_log", "batch=").drop("batch")
    current = write_once(spark, edits.apply_edits(docs, all_edits), f"{out_dir}/documents_after/batch={batch}")
    write_once(spark, edits.orphan_edits(docs, log), f"{out_dir}/orphans/batch={batch}")
    if lex is not None:
        touched = edits.valid_edits(log).join(docs.select("doc_id", "file_name", "line_no"), ["file_name", "line_no"])
        update_index(spark, f"{out_dir}/index", current, touched.select("doc_id").distinct(), lex, batch)
    return current


# --- searches ----------------------------------------------------------------------


def search_log_by_month(
    spark: SparkSession, reqs: DataFrame, postings: DataFrame, lex: Lexicon, out_dir: str
) -> DataFrame:
    """Answer every request, one month of requests at a time; finished months are skipped on rerun."""
    month = F.date_format(utc_date(F.col("received_at")), "yyyy-MM")
    keyed = reqs.withColumn("_month", month)
    months = sorted(r["_month"] for r in keyed.select("_month").distinct().collect() if r["_month"])
    for m in months:
        path = f"{out_dir}/hits/month={m}"
        if not is_complete(spark, path):
            write_attempt(search.search_requests(keyed.filter(F.col("_month") == m).drop("_month"), postings, lex), path)
    hits = read_parts(spark, f"{out_dir}/hits", "month=")
    if hits is None:
        return spark.createDataFrame([], "request_id BIGINT, rank BIGINT, doc_id BIGINT, score DOUBLE")
    return hits.drop("month")


def run_news_search(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Ingest, index once and answer the whole search log, writing every stage."""
    docs = ingest_corpus(spark, read_table(spark, folder, "news_lines"), f"{out_dir}/corpus")
    lex = lexicon.build_lexicon(read_table(spark, folder, "stop_lines"), read_table(spark, folder, "lemma_lines"))
    postings = build_index(spark, docs, lex, f"{out_dir}/index")
    reqs = write_once(spark, requests.normalize_requests(read_table(spark, folder, "search_log")), f"{out_dir}/requests")
    return search_log_by_month(spark, reqs, postings, lex, f"{out_dir}/search")
