"""Searches, index builds and related terms shuffle documents, not the far more numerous postings or pairs of queries and documents."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lexirank.operators import corpus, index, search
from lexirank.operators.lexicon import Lexicon


def shuffle_keys(df) -> list[set[str]]:
    """The columns of every hash shuffle in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#\d+", keys)) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def small_lexicon(spark) -> Lexicon:
    return Lexicon.build(
        spark.createDataFrame([("la",), ("una",)], "word STRING"),
        spark.createDataFrame([("casas", "casa"), ("una", "uno")], "form STRING, lemma STRING"),
    )


def numbered_documents(spark):
    texts = ["la casa una casas", "la la", "uno casa", None]  # made up for the test
    rows = [("f1", i, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, text STRING")
    lines = lines.withColumn("outlet", F.lit("o")).withColumn("arrived_at", F.lit("2020-01-01").cast("timestamp"))
    return corpus.documents(lines)


def test_terms_are_counted_where_the_document_lies(spark):
    lex, docs = small_lexicon(spark), numbered_documents(spark)
    counts = index.term_counts(docs, lex)
    assert not [k for k in shuffle_keys(counts) if k & {"term", "_term"}]
    postings = index.build_postings(docs, lex)
    assert not [k for k in shuffle_keys(postings) if "doc_id" in k]
    # "una" is a stop word, but "uno" brings its lemma into the vocabulary; "la" stays out.
    assert sorted(map(tuple, postings.collect())) == [(0, "casa", 2, 5), (0, "uno", 1, 5), (2, "casa", 1, 2), (2, "uno", 1, 2)]
    running = index.running_term_count(docs, lex).orderBy("doc_id", "pos").collect()
    assert [tuple(r) for r in running] == [(0, 1, "casa", 1), (0, 2, "uno", 1), (0, 3, "casa", 2), (2, 0, "uno", 1), (2, 1, "casa", 1)]


def test_many_queries_are_scored_without_shuffling_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 50)
    postings = spark.range(200).select(
        F.col("id").alias("doc_id"), F.explode(F.array(F.lit("a"), F.concat(F.lit("t"), F.col("id") % 7))).alias("term"),
        (F.col("id") % 5 + 1).alias("tf"),
    ).withColumn("tf", F.when(F.col("term") == "a", F.col("tf")).otherwise(F.lit(2)))
    norms = index.document_norms(postings)
    wanted = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (2, "t3", 2), (3, "none", 1)], "qid BIGINT, term STRING, weight BIGINT")
    limits = spark.createDataFrame([(1, 3), (2, 150), (3, 5)], "qid BIGINT, max_k INT")
    hits = search.best_hits(wanted, limits, postings, norms=norms)
    assert not [k for k in shuffle_keys(hits) if {"qid", "doc_id"} <= k]
    scores = search.cosine_scores(postings, search.in_vocabulary(wanted, postings), norms=norms)
    plain = search.rank_hits(scores, 150).join(limits, "qid").filter("rank <= max_k")
    columns = ["qid", "rank", "doc_id", F.round("score", 9)]
    assert sorted(map(tuple, hits.select(*columns).collect())) == sorted(map(tuple, plain.select(*columns).collect()))
    assert hits.groupBy("qid").count().orderBy("qid").collect() == [(1, 3), (2, 150)]


def test_long_texts_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(corpus, "CHARACTERS_PER_TASK", 100)
    lines = spark.createDataFrame([("x" * 50,)] * 40, "text STRING")
    assert corpus.tasks_for_text(lines) == 21


def test_more_queries_do_not_mean_more_groups_of_documents(spark, monkeypatch):
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 50)
    monkeypatch.setattr(search, "HITS_AT_ONCE", 20)
    # Few different norms, so that most documents tie; 1 / 128 lies halfway between two rounded scores.
    postings = spark.range(300).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("term"), F.lit(1).alias("tf"),
        F.element_at(F.array(*[F.lit(n) for n in (1, 16383, 16384, 16385)]), (F.col("id") % 4 + 1).cast("int")).cast("long").alias("norm2"),
    )
    queries = spark.range(60).select(F.col("id").alias("qid"), F.lit("a").alias("term"), F.lit(1).alias("weight"))
    limits = queries.select("qid", (F.col("qid") * 4 + 1).cast("int").alias("max_k"))
    hits = search.best_hits(queries, limits, postings)
    tasks = re.findall(r"(\d+)\), REPARTITION_BY_NUM", hits._jdf.queryExecution().executedPlan().toString())
    assert tasks and max(map(int, tasks)) <= 1 + 2 * spark.sparkContext.defaultParallelism
    plain = search.rank_hits(search.cosine_scores(postings, queries).join(limits, "qid"), F.col("max_k"))
    columns = ["qid", "rank", "doc_id", "score"]
    assert sorted(map(tuple, hits.select(*columns).collect())) == sorted(map(tuple, plain.select(*columns).collect()))
