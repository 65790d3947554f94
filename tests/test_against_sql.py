"""Jobs compared with independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_rows
from lexirank.plans import collection, collection_sql, news, news_sql

CASES = [
    ("word_count", news.word_count, news_sql.WORD_COUNT_SQL),
    ("corpus_ingest", news.corpus_ingest, news_sql.CORPUS_INGEST_SQL),
    ("build_search_index", news.build_search_index, news_sql.BUILD_SEARCH_INDEX_SQL),
    ("load_lemma_dictionary", news.load_lemma_dictionary, news_sql.LOAD_LEMMA_DICTIONARY_SQL),
    ("load_stop_list", news.load_stop_list, news_sql.LOAD_STOP_LIST_SQL),
    ("normalize_search_requests", news.normalize_search_requests, news_sql.NORMALIZE_SEARCH_REQUESTS_SQL),
    ("term_list_search", news.term_list_search, news_sql.TERM_LIST_SEARCH_SQL),
    ("search_log_batch", news.search_log_batch, news_sql.SEARCH_LOG_BATCH_SQL),
    ("free_text_scoring", news.free_text_scoring, news_sql.FREE_TEXT_SCORING_SQL),
    ("document_frequency", news.document_frequency, news_sql.DOCUMENT_FREQUENCY_SQL),
    ("related_terms", news.related_terms, news_sql.RELATED_TERMS_SQL),
    ("word_count_per_line", news.word_count_per_line, news_sql.WORD_COUNT_PER_LINE_SQL),
    ("distinct_words", news.distinct_words, news_sql.DISTINCT_WORDS_SQL),
    ("corpus_word_totals", news.corpus_word_totals, news_sql.CORPUS_WORD_TOTALS_SQL),
    ("collocations", news.collocations, news_sql.COLLOCATIONS_SQL),
    ("idf_weighting_trial", news.idf_weighting_trial, news_sql.IDF_WEIGHTING_TRIAL_SQL),
    ("first_lines", news.first_lines, news_sql.FIRST_LINES_SQL),
    ("fetch_judged_lines", news.fetch_judged_lines, news_sql.FETCH_JUDGED_LINES_SQL),
    ("judgment_disagreements", news.judgment_disagreements, news_sql.JUDGMENT_DISAGREEMENTS_SQL),
    ("lemma_dictionary_rejects", news.lemma_dictionary_rejects, news_sql.LEMMA_DICTIONARY_REJECTS_SQL),
    ("lemma_chains", news.lemma_chains, news_sql.LEMMA_CHAINS_SQL),
    ("popular_queries", news.popular_queries, news_sql.POPULAR_QUERIES_SQL),
    ("tokenize_lines", news.tokenize_lines, news_sql.TOKENIZE_LINES_SQL),
    ("stopword_share_per_line", news.stopword_share_per_line, news_sql.STOPWORD_SHARE_PER_LINE_SQL),
    ("out_of_dictionary_tokens", news.out_of_dictionary_tokens, news_sql.OUT_OF_DICTIONARY_TOKENS_SQL),
    ("lemma_coverage", news.lemma_coverage, news_sql.LEMMA_COVERAGE_SQL),
    ("outlet_statistics", news.outlet_statistics, news_sql.OUTLET_STATISTICS_SQL),
    ("exact_duplicate_lines", news.exact_duplicate_lines, news_sql.EXACT_DUPLICATE_LINES_SQL),
    ("lemma_dictionary_conflicts", news.lemma_dictionary_conflicts, news_sql.LEMMA_DICTIONARY_CONFLICTS_SQL),
    ("late_file_report", news.late_file_report, news_sql.LATE_FILE_REPORT_SQL),
    ("corpus_quality_report", news.corpus_quality_report, news_sql.CORPUS_QUALITY_REPORT_SQL),
    ("search_log_quality", news.search_log_quality, news_sql.SEARCH_LOG_QUALITY_SQL),
    ("lemmatized_token_table", news.lemmatized_token_table, news_sql.LEMMATIZED_TOKEN_TABLE_SQL),
    ("running_term_count", news.running_term_count, news_sql.RUNNING_TERM_COUNT_SQL),
    ("term_postings_lookup", news.term_postings_lookup, news_sql.TERM_POSTINGS_LOOKUP_SQL),
    ("dense_document_vectors", news.dense_document_vectors, news_sql.DENSE_DOCUMENT_VECTORS_SQL),
    ("query_terms_outside_vocabulary", news.query_terms_outside_vocabulary, news_sql.QUERY_TERMS_OUTSIDE_VOCABULARY_SQL),
    ("zero_hit_requests", news.zero_hit_requests, news_sql.ZERO_HIT_REQUESTS_SQL),
    ("top_terms_per_outlet", news.top_terms_per_outlet, news_sql.TOP_TERMS_PER_OUTLET_SQL),
    ("vocabulary_growth_by_day", news.vocabulary_growth_by_day, news_sql.VOCABULARY_GROWTH_BY_DAY_SQL),
    ("apply_line_edits", news.apply_line_edits, news_sql.APPLY_LINE_EDITS_SQL),
    ("incremental_index_update", news.incremental_index_update, news_sql.INCREMENTAL_INDEX_UPDATE_SQL),
    ("more_like_this", news.more_like_this, news_sql.MORE_LIKE_THIS_SQL),
    ("matrix_and_query_vector_export", news.matrix_and_query_vector_export, news_sql.MATRIX_AND_QUERY_VECTOR_EXPORT_SQL),
    ("load_stop_list_json", news.load_stop_list_json, news_sql.LOAD_STOP_LIST_JSON_SQL),
    ("stop_list_json_rejects", news.stop_list_json_rejects, news_sql.STOP_LIST_JSON_REJECTS_SQL),
    ("stop_list_comparison", news.stop_list_comparison, news_sql.STOP_LIST_COMPARISON_SQL),
    ("corpus_quarantine", news.corpus_quarantine, news_sql.CORPUS_QUARANTINE_SQL),
    ("orphan_line_edits", news.orphan_line_edits, news_sql.ORPHAN_LINE_EDITS_SQL),
    ("outlet_exposure", news.outlet_exposure, news_sql.OUTLET_EXPOSURE_SQL),
    ("search_quality_evaluation", news.search_quality_evaluation, news_sql.SEARCH_QUALITY_EVALUATION_SQL),
    ("text_originality", news.text_originality, news_sql.TEXT_ORIGINALITY_SQL),
    ("lemma_suggestions", news.lemma_suggestions, news_sql.LEMMA_SUGGESTIONS_SQL),
    ("trending_terms", news.trending_terms, news_sql.TRENDING_TERMS_SQL),
    ("next_queries", news.next_queries, news_sql.NEXT_QUERIES_SQL),
    ("line_history", news.line_history, news_sql.LINE_HISTORY_SQL),
    ("benchmark_text_search", collection.benchmark_text_search, collection_sql.BENCHMARK_TEXT_SEARCH_SQL),
    ("documents_word_count", collection.documents_word_count, collection_sql.DOCUMENTS_WORD_COUNT_SQL),
    ("documents_term_search", collection.documents_term_search, collection_sql.DOCUMENTS_TERM_SEARCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    actual = [tuple(r) for r in job(spark, sf001).collect()]
    expected = duckdb_rows(sf001, sql)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_dir, name, job, sql):
    """The same statements over a table set with NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row table set next to the scale folders")
    actual = [tuple(r) for r in job(spark, odd).collect()]
    assert_same_rows(actual, duckdb_rows(odd, sql))
