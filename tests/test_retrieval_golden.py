"""A hand-checked eight-document corpus pinning the retrieval semantics.

Expected postings, norms and scores were derived by hand from the
definitions: stop words are tested on the token before lemmatizing, counts
include stop-word tokens whose lemma is in the vocabulary, keyword lists are
matched verbatim, free text is lower-cased and lemmatized but only split at
white space.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexirank.operators import index, search
from lexirank.operators.lexicon import Lexicon

TEXTS = [
    "El cielo es azul y el mar es azul.",
    "Coches verdes, coche gris.",
    "",
    "de la y",
    "Sois verdes",
    "Naranja",
    "naranja",
    "Las niñas comen",
]
STOP = ["el", "la", "las", "de", "y", "es", "ser", ".", ","]
LEMMAS = [("verdes", "verde"), ("coches", "coche"), ("es", "ser"), ("sois", "ser"), ("niñas", "niña"), ("comen", "comer")]


@pytest.fixture(scope="module")
def golden(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id BIGINT, text STRING").repartition(3)
    lex = Lexicon.build(
        spark.createDataFrame([(w,) for w in STOP], "word STRING"),
        spark.createDataFrame(LEMMAS, "form STRING, lemma STRING"),
    )
    postings = index.build_postings(docs, lex).cache()
    return docs, lex, postings


def test_postings_include_stop_tokens_whose_lemma_is_in_v(golden):
    _, _, postings = golden
    got = {(r.doc_id, r.term): (r.tf, r.norm2) for r in postings.collect()}
    assert got == {
        (0, "azul"): (2, 10), (0, "cielo"): (1, 10), (0, "mar"): (1, 10), (0, "ser"): (2, 10),
        (1, "coche"): (2, 6), (1, "gris"): (1, 6), (1, "verde"): (1, 6),
        (4, "ser"): (1, 2), (4, "verde"): (1, 2),
        (5, "naranja"): (1, 1), (6, "naranja"): (1, 1),
        (7, "comer"): (1, 2), (7, "niña"): (1, 2),
    }


def test_vocabulary(golden):
    _, _, postings = golden
    assert sorted(r.term for r in index.vocabulary(postings).collect()) == [
        "azul", "cielo", "coche", "comer", "gris", "mar", "naranja", "niña", "ser", "verde",
    ]


def test_keyword_search_ranks_and_breaks_ties_by_doc_id(golden):
    _, _, postings = golden
    hits = search.keyword_search(postings, ["violeta", "gris", "verde", "azul", "naranja"]).orderBy("rank").collect()
    assert [r.doc_id for r in hits] == [5, 6, 1, 4, 0]
    assert [round(r.score, 6) for r in hits] == [0.5, 0.5, 0.408248, 0.353553, 0.316228]
    assert [r.rank for r in hits] == [1, 2, 3, 4, 5]


def test_keywords_are_verbatim_and_repeats_add_nothing(golden):
    _, _, postings = golden
    assert search.keyword_search(postings, ["Verde", "verdes"]).count() == 0
    once = search.keyword_search(postings, ["azul", "gris"]).collect()
    twice = search.keyword_search(postings, ["azul", "azul", "gris"]).collect()
    assert once == twice


def test_free_text_is_lemmatized_but_split_only_at_spaces(golden):
    _, lex, postings = golden
    got = {r.doc_id: round(r.score, 6) for r in search.text_scores(postings, lex, "Verdes verde azul spark").collect()}
    assert got == {4: 0.632456, 1: 0.365148, 0: 0.282843}
    assert search.text_scores(postings, lex, "azul,").count() == 0


def test_empty_and_unknown_queries_score_zero(golden):
    docs, lex, postings = golden
    assert search.keyword_search(postings, []).count() == 0
    assert search.keyword_search(postings, ["nada"]).count() == 0
    all_docs = search.score_all_documents(docs, search.text_scores(postings, lex, "")).collect()
    assert len(all_docs) == 8 and all(r.score == 0.0 for r in all_docs)


def test_identical_texts_stay_separate_hits(golden):
    docs, _, postings = golden
    hits = search.attach_text(search.keyword_search(postings, ["naranja"]), docs, ("text",))
    assert sorted(r.text for r in hits.collect()) == ["Naranja", "naranja"]


def test_lemma_lookup_is_one_step_and_case_sensitive(spark):
    lex = Lexicon.build(
        spark.createDataFrame([("zzz",)], "word STRING"),
        spark.createDataFrame([("a", "b"), ("b", "c"), ("X", "y")], "form STRING, lemma STRING"),
    )
    docs = spark.createDataFrame([(0, "a X")], "doc_id BIGINT, text STRING")
    got = sorted((r.token, r.lemma) for r in index.lemmatized_tokens(docs, lex).collect())
    assert got == [("a", "b"), ("x", "x")]


def test_running_count_peaks_at_tf(golden, spark):
    docs, lex, postings = golden
    running = index.running_term_count(docs, lex)
    peaks = running.groupBy("doc_id", "term").agg(F.max("n").alias("n"))
    tf = postings.select("doc_id", "term", F.col("tf").alias("n"))
    assert sorted(peaks.collect()) == sorted(tf.collect())


def test_dense_vectors_expand_to_postings(golden):
    docs, _, postings = golden
    dense = index.dense_vectors(docs, postings, ["azul", "verde"]).collect()
    assert len(dense) == 8
    by_doc = {r.doc_id: r.vector for r in dense}
    assert by_doc[0] == [2, 0] and by_doc[4] == [0, 1] and by_doc[2] == [0, 0]


def test_more_like_this_excludes_the_source(golden):
    _, _, postings = golden
    hits = search.more_like_this(postings, 5).collect()
    assert [(r.doc_id, round(r.score, 6)) for r in hits] == [(6, 1.0)]


def test_building_blocks(golden, spark):
    docs, lex, postings = golden
    assert sorted(r.term for r in index.build_vocabulary(docs, lex).collect()) == sorted(
        r.term for r in index.vocabulary(postings).collect()
    )
    lowered = {r.doc_id: r.text for r in index.lowercase(docs).collect()}
    assert lowered[5] == "naranja" and lowered[7] == "las niñas comen"
    words = {r.doc_id: r.words for r in index.split_words(docs).collect()}
    assert words[1] == ["Coches", "verdes,", "coche", "gris."] and words[2] == []
    occ = index.remove_stopwords(index.token_occurrences(docs), lex)
    assert sorted(r.token for r in occ.filter("doc_id = 0").collect()) == ["azul", "azul", "cielo", "mar"]
    scores = spark.createDataFrame([(1, 0.0), (2, 0.5), (3, 0.2)], "doc_id BIGINT, score DOUBLE")
    assert sorted(r.doc_id for r in search.filter_matches(scores).collect()) == [2, 3]
    assert sorted(r.doc_id for r in search.filter_matches(scores, 0.2).collect()) == [2]
