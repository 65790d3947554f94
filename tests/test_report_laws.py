"""Reports over the index and the search log, checked by their laws and by Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lexirank.operators import index as idx
from lexirank.operators import requests as rq
from lexirank.plans import news
from lexirank.sources import read_table


@pytest.fixture(scope="module")
def built(spark, sf0001):
    docs, lex, postings, _ = news.news_index(spark, sf0001)
    return docs, lex, postings


def test_zero_hit_requests_have_no_candidate_in_v(spark, sf0001, built):
    _, _, postings = built
    vocab = {r.term for r in idx.vocabulary(postings).collect()}
    zero = news.zero_hit_requests(spark, sf0001)
    outside = news.query_terms_outside_vocabulary(spark, sf0001)
    out_by_req = defaultdict(set)
    for r in outside.collect():
        out_by_req[r.request_id].add(r.term)
        assert r.term not in vocab
    for r in zero.collect():
        assert len(out_by_req[r.request_id]) == r.n_terms
    hits = {r.request_id for r in news.search_log_batch(spark, sf0001).select("request_id").distinct().collect()}
    assert not hits & {r.request_id for r in zero.collect()}


def test_vocabulary_growth_ends_at_vocabulary_size(spark, sf0001, built):
    _, _, postings = built
    rows = news.vocabulary_growth_by_day(spark, sf0001).orderBy("day").collect()
    assert rows[-1].cumulative_terms == idx.vocabulary(postings).count()
    assert sum(r.new_terms for r in rows) == rows[-1].cumulative_terms


def test_document_frequency_laws(spark, sf0001, built):
    _, _, postings = built
    df = news.document_frequency(spark, sf0001)
    assert df.filter(F.col("cf") < F.col("df")).count() == 0
    assert df.agg(F.sum("cf")).first()[0] == postings.agg(F.sum("tf")).first()[0]
    terms = news.default_terms(spark, sf0001)
    lookup = news.term_postings_lookup(spark, sf0001)
    if terms:
        expected = df.filter(F.col("term") == terms[0]).select("df").first()
        assert lookup.count() == (expected.df if expected else 0)


def test_top_terms_per_outlet_against_python(spark, sf0001, built):
    docs, _, postings = built
    outlet = {r.doc_id: r.outlet for r in docs.select("doc_id", "outlet").collect()}
    totals = defaultdict(lambda: defaultdict(int))
    for r in postings.collect():
        totals[outlet[r.doc_id]][r.term] += r.tf
    expected = set()
    for o, terms in totals.items():
        ranked = sorted(terms.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        expected |= {(o, i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    got = {tuple(r) for r in news.top_terms_per_outlet(spark, sf0001).collect()}
    assert got == expected


def test_shares_sum_to_one(spark, sf0001):
    exposure = news.outlet_exposure(spark, sf0001).collect()
    if exposure:
        assert sum(r.share for r in exposure) == pytest.approx(1.0)
        assert all(r.top3 <= r.hits for r in exposure)
    for r in news.stopword_share_per_line(spark, sf0001).collect():
        assert 0 <= r.stop_tokens <= r.tokens and r.share == pytest.approx(r.stop_tokens / r.tokens)
    for r in news.lemma_coverage(spark, sf0001).collect():
        assert 0 <= r.covered <= r.word_tokens


def test_evaluation_against_python(spark, sf0001):
    judgments = read_table(spark, sf0001, "judgments").collect()
    latest = {}
    for j in judgments:
        if j.grade is None:
            continue
        key = (j.request_id, j.file_name, j.line_no)
        if key not in latest or (j.judged_at, j.grade) > latest[key][0]:
            latest[key] = ((j.judged_at, j.grade), j.grade)
    docs = {(r.file_name, r.line_no): r.doc_id for r in news.news_documents(spark, sf0001).collect()}
    hits = defaultdict(list)
    for h in news.search_log_batch(spark, sf0001).collect():
        hits[h.request_id].append((h.rank, h.doc_id))
    requests = {r.request_id for r in news.normalize_search_requests(spark, sf0001).collect()}
    got = {r.request_id: r for r in news.search_quality_evaluation(spark, sf0001).collect()}
    per_req = defaultdict(dict)
    for (req, f, ln), (_, g) in latest.items():
        if req in requests:
            per_req[req][(f, ln)] = g
    assert set(got) == set(per_req)
    for req, grades in per_req.items():
        by_doc = {docs[k]: g for k, g in grades.items() if k in docs}
        top = sorted(hits[req])
        dcg = sum((2 ** by_doc.get(d, 0) - 1) / math.log2(rank + 1) for rank, d in top if rank <= 10)
        ideal = sorted(grades.values(), reverse=True)[:10]
        idcg = sum((2 ** g - 1) / math.log2(i + 2) for i, g in enumerate(ideal))
        r = got[req]
        assert r.judged == len(grades) and r.relevant == sum(g >= 1 for g in grades.values())
        assert r.hits == len(top)
        assert r.precision_at_10 == pytest.approx(sum(by_doc.get(d, 0) >= 1 for rank, d in top if rank <= 10) / 10)
        assert r.ndcg_at_10 == pytest.approx(dcg / idcg if idcg > 0 else 0.0)


def test_latest_grade_breaks_ties_by_larger_grade(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    rows = [(1, "f", 0, 1, "a", t), (1, "f", 0, 3, "b", t), (1, "f", 0, None, "c", t + dt.timedelta(days=1))]
    j = spark.createDataFrame(rows, "request_id BIGINT, file_name STRING, line_no BIGINT, grade INT, assessor STRING, judged_at TIMESTAMP")
    assert rq.latest_grades(j).first().grade == 3
    d = rq.judgment_disagreements(j).first()
    assert (d.n_judgments, d.min_grade, d.max_grade, d.latest_grade) == (2, 1, 3, 3)
