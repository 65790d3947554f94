"""The corpus reports and the pipeline over folders of small made-up tables: without rows, and with clashing extra columns."""

from __future__ import annotations

import random

import pytest
from lexirank.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, id long, rank int",
    "labels": "doc_id long, quality int, toxic int, text string",
    "pages": "page_id long, url string, html string, text string",
    "conversations": "conv_id long, turn int, role string, text string, part int",
    "benchmark": "item_id long, text string",
}
DOCUMENT_REPORTS = [
    queries.quality_rule_verdicts, queries.encoded_documents, queries.document_languages, queries.quality_scores,
    queries.document_shards, queries.document_near_duplicates, queries.document_token_alignments, queries.document_token_counts,
]
RNG = random.Random(5)
WORDS = {
    lang: ["".join(RNG.choices(letters, k=RNG.randrange(2, 9))) for _ in range(300)]
    for lang, letters in (("en", "abcdefgh"), ("de", "mnopqrstü"))
}


def write(spark, folder, tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def prose(lang, n):
    return " ".join(RNG.choices(WORDS[lang], k=n)) + "."


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    item = prose("en", 40)
    texts = [(lang, prose(lang, 120)) for lang in WORDS for _ in range(30)]
    texts += [("en", texts[0][1]), ("en", f"{prose('en', 60)} {item} {prose('en', 60)}"), (None, None), ("en", "")]
    tables = {
        "documents": [(i, text, lang, "a", 0, 7, 1) for i, (lang, text) in enumerate(texts)],
        "labels": [(i, int(i % 6 > 0), 0, "x") for i in range(50)],
        "benchmark": [(1, item), (2, None)],
    }
    return write(spark, tmp_path_factory.mktemp("filled"), tables), len(texts)


@pytest.mark.parametrize("report", DOCUMENT_REPORTS, ids=lambda f: f.__name__)
def test_every_document_is_reported_once(spark, filled, report):
    folder, n = filled
    assert sorted(r.doc_id for r in report(spark, folder).select("doc_id").collect()) == list(range(n))
