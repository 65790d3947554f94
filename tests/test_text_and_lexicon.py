"""Tokenizing, white-space words, lexicon loading and their edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexirank.functions import is_blank, lower_full, raw_words, tokens
from lexirank.operators import lexicon


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t STRING").select(expr(F.col("t")).alias("r")).first().r


def test_tokens_split_punctuation_and_keep_inner_joins(spark):
    assert one(spark, tokens, "¿Por qué? 3,5% franco-alemán...") == [
        "¿", "por", "qué", "?", "3,5", "%", "franco-alemán", "...",
    ]


def test_long_hyphen_chain_does_not_overflow(spark):
    assert len(one(spark, tokens, "a-" * 20000)) == 1214


def test_null_and_blank_text(spark):
    assert one(spark, tokens, None) == []
    assert one(spark, raw_words, None) == []
    assert one(spark, raw_words, " \t  \r") == []
    assert one(spark, is_blank, "  \r") is True
    assert one(spark, is_blank, None) is True
    assert one(spark, is_blank, " x ") is False


def test_raw_words_match_python_split(spark):
    text = "  Casa casa, casa CASA\tfin\r\n x\x1cy\x85z "
    assert one(spark, raw_words, text) == text.split()


def test_full_lower_case_matches_unicode_mapping(spark):
    # Python's str.lower applies the full mapping, final sigma included.
    for text in ["İstanbul", "ΟΔΟΣ ΣΟΦΙΑ", "ÉL", "ǅ Ⅳ ﬁnal", "ΑΣ. ΣΑ"]:
        assert one(spark, lower_full, text) == text.lower()


def test_stop_list_strips_one_cr_lower_cases_and_merges(spark):
    # Made-up stop-list file lines with CRLF endings, a blank line and padded entries.
    rows = [("es_base", 0, "El\r"), ("es_base", 1, "el\r"), ("es_base", 2, '"\r'), ("es_base", 3, ",\r"),
            ("es_base", 4, ""), ("es_base", 5, "\r"), ("es_base", 6, " la "), ("otra", 0, "x")]
    df = spark.createDataFrame(rows, "list_name STRING, line_no BIGINT, entry STRING")
    assert sorted(r.word for r in lexicon.stop_list(df).collect()) == sorted(['"', ",", " la ", "el"])


def test_json_stop_lists_and_rejects(spark):
    rows = [
        ("a.json", '[{"El": "El", "el": "el", "\\u00e9l": "\\u00e9l"}]'),
        ("broken.json", '[{"roto": "roto", '),
        ("object.json", '{"x": "x"}'),
    ]
    df = spark.createDataFrame(rows, "file_name STRING, content STRING")
    assert sorted((r.file_name, r.word) for r in lexicon.stop_list_json(df).collect()) == [("a.json", "el"), ("a.json", "él")]
    assert sorted(r.file_name for r in lexicon.stop_list_json_rejects(df).collect()) == ["broken.json", "object.json"]


def test_lemma_dictionary_last_line_and_corrections_win(spark):
    rows = [
        ("es_principal", 0, "comen comida"),
        ("es_principal", 1, ""),
        ("es_principal", 2, "comen\tcomer extra"),
        ("es_principal", 3, "solo"),
        ("es_principal", 4, "Casas casa\r"),
        ("es_correcciones", 0, "fue ser"),
        ("es_principal", 9, "fue ir"),
    ]
    df = spark.createDataFrame(rows, "dict_name STRING, line_no BIGINT, line STRING")
    got = {r.form: r.lemma for r in lexicon.lemma_dictionary(df).collect()}
    assert got == {"comen": "comer", "Casas": "casa", "fue": "ser"}
    rejects = [(r.dict_name, r.line_no, r.line) for r in lexicon.lemma_dictionary_rejects(df).collect()]
    assert rejects == [("es_principal", 3, "solo")]
    conflicts = {r.form: (r.lemmas, r.n_lines, r.winner) for r in lexicon.lemma_dictionary_conflicts(df).collect()}
    assert conflicts == {"comen": (["comer", "comida"], 2, "comer"), "fue": (["ir", "ser"], 2, "ser")}


def test_lemma_chains(spark):
    lemmas = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "c"), ("d", "c")], "form STRING, lemma STRING")
    got = sorted(tuple(r) for r in lexicon.lemma_chains(lemmas).collect())
    assert got == [("a", "b", "c")]
