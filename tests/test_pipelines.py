"""Written pipelines: resumable outputs and the incremental index update."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexirank.operators import corpus, edits, index, lexicon
from lexirank.plans import news, pipelines
from lexirank.sources import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_run_news_search_writes_and_resumes(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    first = rows(pipelines.run_news_search(spark, sf0001, out))
    assert first == rows(news.search_log_batch(spark, sf0001))
    # A rerun finds every output complete and returns the same hits.
    assert rows(pipelines.run_news_search(spark, sf0001, out)) == first
    assert pipelines.is_complete(spark, f"{out}/index/vocabulary/v=0")


def test_incremental_update_equals_rebuild(spark, sf0001, tmp_path):
    out = str(tmp_path / "edits")
    docs = pipelines.ingest_corpus(spark, read_table(spark, sf0001, "news_lines"), f"{out}/corpus")
    lex = news.news_lexicon(spark, sf0001)
    pipelines.build_index(spark, docs, lex, f"{out}/index")
    line_edits = read_table(spark, sf0001, "line_edits")
    after = pipelines.apply_edit_batch(spark, docs, line_edits, out, "1", lex)
    again = pipelines.apply_edit_batch(spark, docs, line_edits, out, "1", lex)
    assert rows(after) == rows(again) == rows(edits.apply_edits(docs, line_edits))
    updated = pipelines.read_output(spark, f"{out}/index/postings/v=after-1")
    assert rows(updated) == rows(index.build_postings(after, lex))


def test_counts_are_stored_as_one_row_for_each_document(spark, tmp_path):
    lex = lexicon.Lexicon.build(
        spark.createDataFrame([("la",), ("una",)], "word STRING"),
        spark.createDataFrame([("casas", "casa"), ("una", "uno")], "form STRING, lemma STRING"),
    )
    texts = ["la casa una casas", "la la", "uno casa", ""]  # made up for the test
    rows = [(i, "f1", i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, file_name STRING, line_no BIGINT, text STRING")
    postings = pipelines.build_index(spark, docs, lex, f"{tmp_path}/index")
    assert sorted(map(tuple, postings.collect())) == [(0, "casa", 2, 5), (0, "uno", 1, 5), (2, "casa", 1, 2), (2, "uno", 1, 2)]
    assert pipelines.read_output(spark, f"{tmp_path}/index/counts").count() == 3

    # "uno" leaves document 2, so nothing but a stop word gives it any more.
    after = docs.withColumn("text", F.when(F.col("doc_id") == 2, F.lit("casa")).otherwise(F.col("text")))
    changed = spark.createDataFrame([(2,)], "doc_id BIGINT")
    updated = pipelines.update_index(spark, f"{tmp_path}/index", after, changed, lex, "1")
    assert sorted(map(tuple, updated.collect())) == [(0, "casa", 2, 4), (2, "casa", 1, 1)]


def test_quarantine_tells_null_from_empty_lines(spark, tmp_path):
    texts = ["casa", None, "", " ", None]  # made up for the test; the last line is delivered twice
    rows_in = [("f1", min(i, 4), "o", text) for i, text in enumerate([*texts, None])]
    lines = spark.createDataFrame(rows_in, "file_name STRING, line_no BIGINT, outlet STRING, text STRING")
    pipelines.ingest_corpus(spark, lines.withColumn("arrived_at", F.lit("2020-01-01").cast("timestamp")), str(tmp_path))
    found = rows(pipelines.read_output(spark, f"{tmp_path}/quarantine"))
    assert found == [("f1", 1, "null text"), ("f1", 2, "empty text"), ("f1", 3, "white space only"), ("f1", 4, "null text")]
