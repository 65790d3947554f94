"""Keyword and free-text search over a general document collection.

The collection table carries its own doc_id. Searches use a small inline
stop list and lemma map suited to its mixed-language text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators import corpus, index, search, stats
from lexirank.operators.lexicon import Lexicon
from lexirank.session import stable
from lexirank.sources import read_table

# Stop words for the mixed English, French, German and Spanish collection.
COLLECTION_STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "de", "la", "que", "el", "en", "y",
    "los", "es", "le", "les", "der", "die", "und", ".", ",", "!", "#", "&",
]
# Lemma map for the collection: form -> lemma.
COLLECTION_LEMMAS = [
    ("is", "be"), ("are", "be"), ("was", "be"), ("las", "el"), ("una", "un"), ("ños", "ño"),
]
# Default keyword query.
COLLECTION_TERMS = ["ción", "mente", "ado", "ño", "amarillo"]


def collection_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def collection_lexicon(spark: SparkSession) -> Lexicon:
    stop = spark.createDataFrame([(w,) for w in COLLECTION_STOP_WORDS], "word STRING")
    lemmas = spark.createDataFrame(COLLECTION_LEMMAS, "form STRING, lemma STRING")
    return Lexicon.build(stop, lemmas)


def collection_index(spark: SparkSession, folder: str) -> tuple[DataFrame, Lexicon, DataFrame, DataFrame]:
    """(documents, lexicon, postings, norms) of the collection, postings materialized."""
    # A small Parquet file may arrive as one partition, and a task must hold the counts of its texts.
    docs = collection_documents(spark, folder)
    docs = docs.repartition(corpus.tasks_for_text(docs), "doc_id")
    lex = collection_lexicon(spark)
    postings, _ = index.build_search_tables(docs, lex)
    postings = stable(postings)
    return docs, lex, postings, index.document_norms(postings)


def documents_term_search(
    spark: SparkSession, folder: str, terms: Sequence[str] = tuple(COLLECTION_TERMS), k: int = 10
) -> DataFrame:
    """rank, doc_id, score, text: the k best documents for a keyword list."""
    docs, _, postings, norms = collection_index(spark, folder)
    hits = search.keyword_search(postings, list(terms), k, norms)
    return search.attach_text(hits, docs, ("text",)).select("rank", "doc_id", "score", "text")


def benchmark_text_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id, score: the k best documents for every benchmark text."""
    _, lex, postings, norms = collection_index(spark, folder)
    items = read_table(spark, folder, "benchmark").select(
        F.col("item_id").alias("qid"), F.coalesce("text", F.lit("")).alias("text")
    )
    limits = items.select("qid", F.lit(k).alias("max_k")).distinct()
    hits = search.best_hits(search.text_query_vector(items, lex), limits, postings, norms=norms)
    return hits.select(F.col("qid").alias("item_id"), "rank", "doc_id", "score")


def documents_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """word, n: raw white-space words over the whole collection."""
    return stats.word_count(read_table(spark, folder, "documents").select("text"))
