"""Jobs over the news service's tables, each a function of (spark, folder).

``folder`` holds the service's tables as ``<name>.parquet``. Every job
returns a lazy DataFrame; the small lexicons, the document numbering and the
search index are checkpointed on the way when later steps read them more
than once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators import (
    corpus,
    duplicates,
    edits,
    endings,
    index,
    learn,
    lexicon,
    originality,
    related,
    relevance,
    requests,
    search,
    spelling,
    stats,
    trends,
)
from lexirank.operators.lexicon import Lexicon
from lexirank.session import checkpoint_dir, stable
from lexirank.sources import read_table

DEFAULT_JSON_STOP_FILE = "lexicon/stop_es.json"


# --- shared inputs ---------------------------------------------------------------


def news_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered document table of the delivered feed lines."""
    return corpus.documents(read_table(spark, folder, "news_lines"))


def documents_to_index(spark: SparkSession, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """The document table, dealt so that each task can count the terms of its texts in memory."""
    lines = read_table(spark, folder, "news_lines")
    return corpus.documents(lines, ids, corpus.tasks_for_text(lines))


def news_lexicon(spark: SparkSession, folder: str, lists: Sequence[str] = lexicon.DEFAULT_STOP_LISTS) -> Lexicon:
    return lexicon.build_lexicon(read_table(spark, folder, "stop_lines"), read_table(spark, folder, "lemma_lines"), lists)


def news_index(spark: SparkSession, folder: str) -> tuple[DataFrame, Lexicon, DataFrame, DataFrame]:
    """(documents, lexicon, postings, norms) for searching.

    postings (doc_id, term, tf) are materialized for repeated reads; norms
    (doc_id, norm2) are one partially aggregated pass over them. The
    document table stays lazy: the numbering is materialized once, the text
    is read by the index build only, and later steps that need a few columns
    (ids, outlet, arrival time) shuffle only those.
    """
    docs = documents_to_index(spark, folder)
    lex = news_lexicon(spark, folder)
    postings, _ = index.build_search_tables(docs, lex)
    postings = stable(postings)
    return docs, lex, postings, index.document_norms(postings)


def news_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.normalize_requests(read_table(spark, folder, "search_log"))


def default_terms(spark: SparkSession, folder: str) -> list[str]:
    return requests.most_frequent_terms(news_requests(spark, folder)) or []


def default_text(spark: SparkSession, folder: str) -> str:
    return requests.most_frequent_text(news_requests(spark, folder)) or ""


# --- corpus ----------------------------------------------------------------------


def corpus_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.corpus_table(read_table(spark, folder, "news_lines"))


def corpus_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.quarantine(news_documents(spark, folder))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return index.tokenize(news_documents(spark, folder))


def first_lines(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return corpus.first_lines(news_documents(spark, folder), n)


def fetch_judged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.fetch_judged_lines(news_documents(spark, folder), read_table(spark, folder, "judgments"))


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.exact_duplicate_lines(news_documents(spark, folder))


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.near_duplicate_pairs(news_documents(spark, folder))


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.near_duplicate_clusters(news_documents(spark, folder))


def text_originality(spark: SparkSession, folder: str, size: int = 8) -> DataFrame:
    """How much of each document is reused from earlier ones, to tell original reporting from copied text."""
    return originality.text_originality(news_documents(spark, folder), size)


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return stats.late_file_report(read_table(spark, folder, "news_lines"))


def corpus_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return stats.corpus_quality_report(read_table(spark, folder, "news_lines"))


def outlet_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return stats.outlet_statistics(stats.line_figures(read_table(spark, folder, "news_lines")))


# --- word statistics (no numbering needed: only distinct lines) --------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.distinct_lines(read_table(spark, folder, "news_lines"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return stats.word_count(_lines(spark, folder))


def word_count_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return stats.word_count_per_document(news_documents(spark, folder))


def distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return stats.distinct_words(read_table(spark, folder, "news_lines"))


def corpus_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    return stats.corpus_word_totals(read_table(spark, folder, "news_lines"))


def collocations(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    return stats.collocations(_lines(spark, folder), min_count)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_distinct_words(read_table(spark, folder, "news_lines"))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return stats.frequent_words(_lines(spark, folder))


def approx_line_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_length_quantiles(stats.line_figures(read_table(spark, folder, "news_lines")))


# --- lexicons ----------------------------------------------------------------------


def load_stop_list(spark: SparkSession, folder: str, lists: Sequence[str] = lexicon.DEFAULT_STOP_LISTS) -> DataFrame:
    return lexicon.stop_list(read_table(spark, folder, "stop_lines"), lists)


def load_stop_list_json(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.stop_list_json(read_table(spark, folder, "stop_json"))


def stop_list_json_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.stop_list_json_rejects(read_table(spark, folder, "stop_json"))


def load_lemma_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.lemma_dictionary(read_table(spark, folder, "lemma_lines"))


def lemma_dictionary_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.lemma_dictionary_rejects(read_table(spark, folder, "lemma_lines"))


def lemma_dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.lemma_dictionary_conflicts(read_table(spark, folder, "lemma_lines"))


def lemma_chains(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.lemma_chains(load_lemma_dictionary(spark, folder))


def stop_list_comparison(
    spark: SparkSession,
    folder: str,
    lists: Sequence[str] = lexicon.DEFAULT_STOP_LISTS,
    json_file: str = DEFAULT_JSON_STOP_FILE,
) -> DataFrame:
    text_list = load_stop_list(spark, folder, lists)
    json_list = load_stop_list_json(spark, folder).filter(F.col("file_name") == F.lit(json_file))
    return lexicon.stop_list_comparison(text_list, json_list)


def stopword_share_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return stats.stopword_share(news_documents(spark, folder), news_lexicon(spark, folder))


def out_of_dictionary_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return stats.out_of_dictionary_tokens(news_documents(spark, folder), news_lexicon(spark, folder))


def lemma_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A lemma for words that the dictionary lacks, for editors who extend it."""
    return endings.suggested_lemmas(out_of_dictionary_tokens(spark, folder), load_lemma_dictionary(spark, folder))


def lemma_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return stats.lemma_coverage(_lines(spark, folder), news_lexicon(spark, folder))


def lemmatized_token_table(spark: SparkSession, folder: str) -> DataFrame:
    return index.lemmatized_tokens(news_documents(spark, folder), news_lexicon(spark, folder))


# --- index -------------------------------------------------------------------------


def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    return index.build_postings(documents_to_index(spark, folder), news_lexicon(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return index.document_frequency(build_search_index(spark, folder))


def related_terms(spark: SparkSession, folder: str, k: int = 10, min_docs: int = 5) -> DataFrame:
    """For each term the terms used most alike, to widen searches."""
    _, _, postings, _ = news_index(spark, folder)
    return related.related_terms(postings, k, min_docs)


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    ids = corpus.document_ids(read_table(spark, folder, "news_lines"))
    postings = index.build_postings(documents_to_index(spark, folder, ids), news_lexicon(spark, folder))
    return index.frequent_document_terms(postings, ids.count())


def running_term_count(spark: SparkSession, folder: str) -> DataFrame:
    return index.running_term_count(documents_to_index(spark, folder), news_lexicon(spark, folder))


def top_terms_per_outlet(spark: SparkSession, folder: str) -> DataFrame:
    return index.top_terms_per_outlet(_lines(spark, folder), news_lexicon(spark, folder))


def vocabulary_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return index.vocabulary_growth_by_day(_lines(spark, folder), news_lexicon(spark, folder))


def trending_terms(spark: SparkSession, folder: str, k: int = 10, min_docs: int = 3) -> DataFrame:
    """The terms that each day's documents use clearly more often than those of the four weeks before."""
    docs, _, postings, _ = news_index(spark, folder)
    return trends.trending_terms(docs, postings, k, min_docs)


def dense_document_vectors(spark: SparkSession, folder: str, dims: Sequence[str] | None = None) -> DataFrame:
    docs, _, postings, norms = news_index(spark, folder)
    wanted = sorted(set(default_terms(spark, folder) if dims is None else dims))
    in_v = [r["term"] for r in postings.filter(F.col("term").isin(wanted)).select("term").distinct().collect()]
    return index.dense_vectors(docs, postings, sorted(in_v))


def term_postings_lookup(spark: SparkSession, folder: str, term: str | None = None) -> DataFrame:
    if term is None:
        terms = default_terms(spark, folder)
        term = terms[0] if terms else ""
    docs, _, postings, norms = news_index(spark, folder)
    return index.term_postings(postings, docs, term)


def incremental_index_update(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index after applying the edit log: only edited documents are re-tokenized."""
    from lexirank.plans import pipelines

    out = f"{checkpoint_dir(spark).rstrip('/')}/incremental-{uuid.uuid4().hex}"
    docs = pipelines.ingest_corpus(spark, read_table(spark, folder, "news_lines"), f"{out}/corpus")
    lex = news_lexicon(spark, folder)
    pipelines.build_index(spark, docs, lex, f"{out}/index")
    pipelines.apply_edit_batch(spark, docs, read_table(spark, folder, "line_edits"), out, "1", lex)
    return pipelines.read_output(spark, f"{out}/index/postings/v=after-1")


# --- search ------------------------------------------------------------------------


def term_list_search(spark: SparkSession, folder: str, terms: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    terms = default_terms(spark, folder) if terms is None else list(terms)
    docs, _, postings, norms = news_index(spark, folder)
    hits = stable(search.keyword_search(postings, terms, k, norms))
    texts = corpus.fetch_texts(read_table(spark, folder, "news_lines"), docs, hits)
    return texts.join(F.broadcast(hits), "doc_id").select("rank", "doc_id", "file_name", "line_no", "score", "text")


def free_text_scoring(spark: SparkSession, folder: str, query_text: str | None = None) -> DataFrame:
    query_text = default_text(spark, folder) if query_text is None else query_text
    docs, lex, postings, norms = news_index(spark, folder)
    return search.score_all_documents(docs, search.text_scores(postings, lex, query_text, norms))


def matrix_and_query_vector_export(spark: SparkSession, folder: str, query_text: str | None = None) -> DataFrame:
    query_text = default_text(spark, folder) if query_text is None else query_text
    _, lex, postings, norms = news_index(spark, folder)
    q = spark.createDataFrame([(0, query_text)], "qid BIGINT, text STRING")
    qvec = search.in_vocabulary(search.text_query_vector(q, lex), postings, len(query_text))
    doc_rows = postings.select(F.lit("doc").alias("kind"), "doc_id", "term", F.col("tf").alias("count"))
    query_rows = qvec.select(
        F.lit("query").alias("kind"), F.lit(None).cast("long").alias("doc_id"), "term", F.col("weight").alias("count")
    )
    return doc_rows.unionByName(query_rows)


def more_like_this(spark: SparkSession, folder: str, doc_id: int = 0, k: int = 10) -> DataFrame:
    _, _, postings, norms = news_index(spark, folder)
    return search.more_like_this(postings, doc_id, k, norms)


def normalize_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return news_requests(spark, folder).select(*requests.REQUEST_COLUMNS)


def _batch(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, Lexicon, DataFrame, DataFrame]:
    docs, lex, postings, norms = news_index(spark, folder)
    reqs = stable(news_requests(spark, folder))
    hits = search.search_requests(reqs, postings, lex, norms=norms)
    return docs, lex, postings, reqs, hits


def search_log_batch(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder)[4]


def zero_hit_requests(spark: SparkSession, folder: str) -> DataFrame:
    _, lex, _, reqs, hits = _batch(spark, folder)
    return requests.zero_hit_requests(reqs, lex, hits)


def outlet_exposure(spark: SparkSession, folder: str) -> DataFrame:
    docs, _, _, _, hits = _batch(spark, folder)
    return requests.outlet_exposure(hits, docs)


def query_terms_outside_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    _, lex, postings, norms = news_index(spark, folder)
    return requests.terms_outside_vocabulary(news_requests(spark, folder), lex, postings)


def query_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The closest vocabulary term for every logged query term that matches nothing."""
    _, lex, postings, _ = news_index(spark, folder)
    unknown = requests.terms_outside_vocabulary(news_requests(spark, folder), lex, postings)
    words = stable(unknown.groupBy("term").agg(F.count_distinct("request_id").alias("requests")))
    return spelling.closest_terms(words, postings.groupBy("term").agg(F.count(F.lit(1)).alias("df")))


def popular_queries(spark: SparkSession, folder: str) -> DataFrame:
    return requests.popular_queries(news_requests(spark, folder))


def next_queries(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Follow-up searches to offer after each query."""
    return requests.next_queries(read_table(spark, folder, "search_log"), k)


def search_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    return requests.search_log_quality(read_table(spark, folder, "search_log"))


def judgment_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return requests.judgment_disagreements(read_table(spark, folder, "judgments"))


def search_quality_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    judgments = read_table(spark, folder, "judgments")
    docs, lex, postings, norms = news_index(spark, folder)
    reqs = stable(
        news_requests(spark, folder).join(judgments.select("request_id").distinct(), "request_id", "left_semi")
    )
    hits = search.search_requests(reqs, postings, lex, norms=norms)
    return requests.evaluate_hits(reqs, judgments, docs, hits)


# --- edits -------------------------------------------------------------------------


def apply_line_edits(spark: SparkSession, folder: str) -> DataFrame:
    return edits.apply_edits(news_documents(spark, folder), read_table(spark, folder, "line_edits"))


def orphan_line_edits(spark: SparkSession, folder: str) -> DataFrame:
    return edits.orphan_edits(news_documents(spark, folder), read_table(spark, folder, "line_edits"))


def line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every document with the time it was valid, to look up the text of a past moment."""
    return edits.line_history(news_documents(spark, folder), read_table(spark, folder, "line_edits"))


# --- models ------------------------------------------------------------------------


def kmeans_line_clusters(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """doc_id, cluster: documents grouped by the direction of their term-count vectors."""
    _, _, postings, norms = news_index(spark, folder)
    return learn.kmeans_clusters(postings, k)


def topic_model_lines(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """doc_id, topic, mixture: each document's LDA topic mixture and its main topic."""
    _, _, postings, norms = news_index(spark, folder)
    return learn.topic_mixtures(postings, k)[0]


def learned_ranking_from_judgments(spark: SparkSession, folder: str) -> DataFrame:
    """request_id, doc_id, rank, score, relevance, new_rank for every logged request's hits.

    A gradient-boosted model learns the assessors' grades from the scoring
    features of the judged pairs, then orders each request's hits by
    predicted relevance (ties keep the cosine order).
    """
    docs, lex, postings, norms = news_index(spark, folder)
    reqs = stable(news_requests(spark, folder))
    hits = stable(search.search_requests(reqs, postings, lex, features=True, norms=norms))
    pairs = stable(relevance.judged_pairs(read_table(spark, folder, "judgments"), reqs, docs))
    if pairs.isEmpty():
        return learn.cosine_order(hits)
    model = learn.train_ranker(relevance.pair_features(pairs, reqs, docs, postings, lex))
    return learn.rerank(model, hits)


def _graded_results(spark: SparkSession, folder: str) -> DataFrame:
    """The graded documents of judged result lists, with their features."""
    docs, lex, postings, _ = news_index(spark, folder)
    reqs = stable(news_requests(spark, folder))
    pairs = stable(relevance.judged_pairs(read_table(spark, folder, "result_judgments"), reqs, docs))
    return stable(relevance.pair_features(pairs, reqs, docs, postings, lex))


def learned_ranking_held_out(spark: SparkSession, folder: str) -> DataFrame:
    """request_id, judged, ndcg_cosine, ndcg_learned for the fifth of judged requests that the model never saw."""
    graded = _graded_results(spark, folder)
    held_out = F.pmod("request_id", F.lit(5)) == 0
    seen, unseen = graded.filter(~held_out), graded.filter(held_out)
    cosine = F.round("score", 6)
    if seen.isEmpty():
        return relevance.order_quality(unseen, {"ndcg_cosine": cosine, "ndcg_learned": cosine})
    scored = learn.train_ranker(seen, relevance.PAIR_FEATURES).transform(unseen)
    return relevance.order_quality(scored, {"ndcg_cosine": cosine, "ndcg_learned": F.col("prediction")})


def idf_weighting_trial(spark: SparkSession, folder: str) -> DataFrame:
    """request_id, judged, ndcg_counts, ndcg_idf: do judged documents rank better if rare terms weigh more?"""
    orders = {"ndcg_counts": F.round("score", 6), "ndcg_idf": F.round("rare_score", 6)}
    return relevance.order_quality(_graded_results(spark, folder), orders)
