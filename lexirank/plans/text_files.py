"""Keyword search over plain text files: a corpus, a stop list and a lemma dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators import index, lexicon, search
from lexirank.operators.corpus import tasks_for_text
from lexirank.outputs import write_once
from lexirank.session import stable
from lexirank.sources.files import read_indexed_corpus


def search_text_files(
    spark: SparkSession, corpus: str, stop_words: str, lemmas: str, terms: Sequence[str], out_dir: str, k: int = 10
) -> DataFrame:
    """rank, doc_id, score, text of the ``k`` best documents, written to ``out_dir``.

    Every line of the corpus is a document; doc_id counts lines from 0, on
    across files in name order. The dictionary holds a form and its lemma
    per line, and the last line of a form wins.
    """
    docs = stable(read_indexed_corpus(spark, corpus).select("doc_id", "text"))
    stop = read_indexed_corpus(spark, stop_words).select(F.lit("stop").alias("list_name"), F.col("text").alias("entry"))
    lines = read_indexed_corpus(spark, lemmas).select(
        F.lit("lemmas").alias("dict_name"), F.col("doc_id").alias("line_no"), F.col("text").alias("line")
    )
    lex = lexicon.build_lexicon(stop, lines, ("stop",), ("lemmas",))
    postings, norms = index.build_search_tables(docs.repartition(tasks_for_text(docs), "doc_id"), lex)
    hits = search.keyword_search(postings, terms, k, norms)
    found = search.attach_text(hits, docs, ("text",)).select("rank", "doc_id", "score", "text")
    return write_once(spark, found, out_dir)
