"""Jobs checked against brute-force Python versions and their stated laws.

Inputs are the small sf0.001 table set (and the odd-row set when present).
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexirank.operators import corpus, edits, stats
from lexirank.plans import news
from lexirank.sources import read_table

SPACE = re.compile(r"[\t-\r\x1c-\x1f\x85\s   -     　]+")


def py_words(text):
    return (text or "").split()


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    rows = read_table(spark, sf0001, "news_lines").collect()
    distinct = {}
    for r in rows:
        distinct[(r.file_name, r.line_no)] = r
    return [distinct[k] for k in sorted(distinct)]


def test_gap_free_ids_over_many_partitions(spark):
    rng = random.Random(5)
    keys = [(f"f{rng.randint(0, 40):03d}", rng.randint(0, 30)) for _ in range(3000)]
    df = spark.createDataFrame(keys, "file_name STRING, line_no BIGINT").repartition(11)
    got = corpus.gap_free_ids(df.distinct(), ["file_name", "line_no"], partitions=7).collect()
    expected = {k: i for i, k in enumerate(sorted(set(keys)))}
    assert {(r.file_name, r.line_no): r.doc_id for r in got} == expected


def test_documents_are_numbered_in_key_order(spark, sf0001, lines):
    docs = news.corpus_ingest(spark, sf0001).orderBy("doc_id").collect()
    assert [(d.file_name, d.line_no) for d in docs] == [(r.file_name, r.line_no) for r in lines]
    assert [d.doc_id for d in docs] == list(range(len(lines)))
    for d, r in zip(docs, lines):
        assert d.text == (r.text or "")
        assert d.status == ("empty" if not py_words(r.text) else "ok")


def test_quarantine_holds_exactly_the_empty_documents(spark, sf0001, lines):
    got = {(r.file_name, r.line_no) for r in news.corpus_quarantine(spark, sf0001).collect()}
    assert got == {(r.file_name, r.line_no) for r in lines if not py_words(r.text)}


def test_word_count_laws(spark, sf0001, lines):
    wc = {r.word: r.n for r in news.word_count(spark, sf0001).collect()}
    assert wc == Counter(w for r in lines for w in py_words(r.text))
    per_line = news.word_count_per_line(spark, sf0001)
    summed = {r.word: r.total for r in stats.grouped_sum(per_line, "word", "n").collect()}
    assert summed == wc
    pairs = news.word_count_per_line(spark, sf0001).select("word", F.lit(1).alias("one"))
    assert {r.word for r in news.distinct_words(spark, sf0001).collect()} == set(wc)
    assert stats.count_rows(news.distinct_words(spark, sf0001)).first().n == len(wc)
    assert pairs.count() == per_line.count()


def test_exact_duplicates(spark, sf0001, lines):
    groups = defaultdict(list)
    for i, r in enumerate(lines):
        if py_words(r.text):
            groups[r.text].append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    got = {r.doc_id: (r.group_id, r.group_size) for r in news.exact_duplicate_lines(spark, sf0001).collect()}
    assert got == expected


def brute_pairs(sets, threshold):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_apply_line_edits(spark, sf0001, lines):
    raw = read_table(spark, sf0001, "line_edits").collect()
    win = {}
    for e in {r.edit_id: r for r in raw}.values():
        action = (e.action or "").strip().lower()
        if action not in ("replace", "delete"):
            continue
        key = (e.file_name, e.line_no)
        if key not in win or (e.edited_at, e.edit_id) > (win[key][0].edited_at, win[key][0].edit_id):
            win[key] = (e, action)
    expected = {}
    for i, r in enumerate(lines):
        w = win.get((r.file_name, r.line_no))
        if w and w[1] == "delete":
            continue
        if w:
            expected[i] = (w[0].text or "", True)
        else:
            expected[i] = (r.text or "", False)
    got = {r.doc_id: (r.text, r.edited) for r in news.apply_line_edits(spark, sf0001).collect()}
    assert got == expected
    docs = news.news_documents(spark, sf0001)
    again = edits.apply_edits(news.apply_line_edits(spark, sf0001).withColumn("status", F.lit("ok")), read_table(spark, sf0001, "line_edits"))
    assert again.count() == len(expected)
    delivered = {(r.file_name, r.line_no) for r in lines}
    orphans = {(r.file_name, r.line_no) for r in edits.orphan_edits(docs, read_table(spark, sf0001, "line_edits")).collect()}
    assert all(k not in delivered for k in orphans)


def test_corpus_quality_report(spark, sf0001):
    raw = read_table(spark, sf0001, "news_lines").collect()
    per_file = defaultdict(list)
    for r in raw:
        per_file[r.file_name].append(r)
    got = {r.file_name: r for r in news.corpus_quality_report(spark, sf0001).collect()}
    assert set(got) == set(per_file)
    for name, rs in per_file.items():
        uniq = {r.line_no: r for r in rs}
        g = got[name]
        assert g.rows == len(rs) and g.lines == len(uniq) and g.redelivered == len(rs) - len(uniq)
        assert g.null_text == sum(r.text is None for r in uniq.values())
        assert g.blank == sum(r.text is not None and not py_words(r.text) for r in uniq.values())
        assert g.trailing_cr == sum((r.text or "").endswith("\r") for r in uniq.values())
        assert g.gap_free == (sorted(uniq) == list(range(len(uniq))))

        def padded(t):
            edge = [c for c in (t[:1], t[-1:]) if c]
            return bool(t.split()) and any(c.isspace() and c != "\r" for c in edge)

        assert g.padded == sum(r.text is not None and padded(r.text) for r in uniq.values())
        assert g.max_chars == max([len(r.text) for r in uniq.values() if r.text is not None], default=0)


def test_late_file_report(spark, sf0001):
    raw = read_table(spark, sf0001, "news_lines").collect()
    expected = set()
    for r in raw:
        part = r.file_name.split("/")[2] if r.file_name.count("/") >= 2 else ""
        try:
            day = dt.datetime.strptime(part, "%Y-%m-%d")
        except ValueError:
            continue
        if (r.arrived_at - day).total_seconds() > 24 * 3600:
            expected.add(r.file_name)
    assert {r.file_name for r in news.late_file_report(spark, sf0001).collect()} == expected


def test_estimates_within_stated_bounds(spark, sf0001, lines):
    by_outlet = defaultdict(set)
    lengths = defaultdict(list)
    for r in lines:
        by_outlet[r.outlet].update(py_words(r.text))
        lengths[r.outlet].append(len(py_words(r.text)))
    for r in news.approx_distinct_words(spark, sf0001).collect():
        exact = len(by_outlet[r.outlet])
        assert abs(r.distinct_words_est - exact) <= max(0.03 * exact, 3)
    for r in news.approx_line_length_quantiles(spark, sf0001).collect():
        ls = lengths[r.outlet]
        m = len(ls)
        assert r.documents == m
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(v < x for v in ls) <= q * m + 0.01 * m
            assert sum(v <= x for v in ls) >= q * m - 0.01 * m
    counts = Counter(w for r in lines for w in py_words(r.text))
    total = sum(counts.values())
    got = {r.word: r.n_est for r in news.approx_top_words(spark, sf0001).collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(n - counts[w]) <= 0.0001 * total for w, n in got.items())


def test_outlet_statistics_laws(spark, sf0001, lines):
    rows = news.outlet_statistics(spark, sf0001).collect()
    assert sum(r.documents for r in rows) == len(lines)
    assert sum(r.words for r in rows) == sum(len(py_words(r.text)) for r in lines)
    assert sum(r.share for r in rows) == pytest.approx(1.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_normalization(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("table set absent")
    raw = read_table(spark, path, "search_log").collect()
    got = {r.request_id: r for r in news.normalize_search_requests(spark, path).collect()}
    assert set(got) == {r.request_id for r in raw}
    for r in raw:
        g = got[r.request_id]
        mode = SPACE.sub(" ", r.mode or "").strip().lower() if r.mode is not None else None
        assert g.mode_norm == (mode if mode in ("terms", "text") else None)
        k = 10 if r.k is None else (0 if r.k <= 0 else r.k)
        assert g.k_eff == k
