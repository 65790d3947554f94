"""Results do not depend on size limits, and odd JSON stop lists are set aside."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexirank.operators import lexicon, search
from lexirank.plans import news
from lexirank.plans.pipelines import batch_order


def test_large_k_ranks_a_hot_query_like_a_small_one(spark):
    scores = spark.range(20_000).select(
        F.lit(1).alias("qid"), F.col("id").alias("doc_id"), (F.pmod(F.col("id") * 7919, F.lit(5000)) / 5000).alias("score")
    )
    rows = sorted((r.rank, r.doc_id, r.score) for r in search.rank_hits(scores, 5000).collect())
    expected = sorted(((-((i * 7919 % 5000) / 5000), i) for i in range(20_000)))[:5000]
    assert rows == [(n, i, -s) for n, (s, i) in enumerate(expected, 1)]


def test_search_is_the_same_without_broadcasts(spark, sf0001):
    usual = sorted(map(tuple, news.term_list_search(spark, sf0001).collect()))
    spark.conf.set("lexirank.maxBroadcastRows", "1")
    try:
        assert sorted(map(tuple, news.term_list_search(spark, sf0001).collect())) == usual
    finally:
        spark.conf.unset("lexirank.maxBroadcastRows")


def test_json_stop_lists_must_map_strings_to_strings(spark):
    # Deliberately malformed lists, made up for this test.
    bad = ['[{"a":1}]', '[{"a":null}]', '[{"a":{"b":"c"}}]', '["{\\"a\\":\\"a\\"}"]', '[{"a":"a"}] xyz', '{"a":"a"}', '[{"a":"a"', '[{"a":"a"}, 3]', '[{"a":"a"}] ["b"]']
    good = ['[{"a":"a"},{"B":"B"}]', "[]", ' [{"c d":"c d"}]\n']
    files = spark.createDataFrame([(str(i), c) for i, c in enumerate(bad + good)], "file_name string, content string")
    assert {r.file_name for r in lexicon.stop_list_json_rejects(files).collect()} == {str(i) for i in range(len(bad))}
    assert {r.word for r in lexicon.stop_list_json(files).collect()} == {"a", "b", "c d"}


def test_numbered_batches_follow_their_numbers():
    assert sorted(["10", "9", "b-2", "b-11", "b-3"], key=batch_order) == ["b-2", "b-3", "b-11", "9", "10"]
