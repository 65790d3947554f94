"""Suggested terms against a comparison of every word with every term."""

from __future__ import annotations

import random

from lexirank.operators.spelling import closest_terms
from lexirank.plans import news


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(words, vocabulary):
    rows = set()
    for term, requests in words:
        near = [(d, -df, v) for v, df in vocabulary if abs(len(v) - len(term)) <= 2 and (d := edits(term.lower(), v)) <= 2]
        if near:
            distance, df, suggestion = min(near, key=lambda x: (x[0], x[1], x[2].encode()))
            rows.add((term, requests, suggestion, distance, -df))
    return rows


def test_suggestions_equal_brute_force_on_made_up_words(spark):
    chance = random.Random(5)
    word = lambda: "".join(chance.choice("abñ😀") for _ in range(chance.randint(1, 9)))
    vocabulary = [(v, chance.randint(1, 3)) for v in sorted({word() for _ in range(150)})]
    words = [(w, 1) for w in sorted({word() for _ in range(150)} | {"", "ABÑ", "a" * 500})]
    found = closest_terms(
        spark.createDataFrame(words, "term string, requests long"), spark.createDataFrame(vocabulary, "term string, df long")
    )
    assert {tuple(r) for r in found.collect()} == expected(words, vocabulary)


def test_every_logged_term_gets_its_closest_vocabulary_term(spark, sf0001):
    vocabulary = [(r.term, r.df) for r in news.document_frequency(spark, sf0001).collect()]
    asked: dict[str, set] = {}
    for r in news.query_terms_outside_vocabulary(spark, sf0001).collect():
        asked.setdefault(r.term, set()).add(r.request_id)
    rows = [tuple(r) for r in news.query_corrections(spark, sf0001).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected([(t, len(ids)) for t, ids in asked.items()], vocabulary)
