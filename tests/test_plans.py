"""Physical plans of the search jobs: JVM-only expressions, no Cartesian products."""

from __future__ import annotations

import pytest

from lexirank.plans import collection, news

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [news.term_list_search, news.search_log_batch, news.free_text_scoring, news.build_search_index,
     news.top_terms_per_outlet, collection.documents_term_search, collection.benchmark_text_search],
    ids=lambda f: f.__name__,
)
def test_search_plans_stay_in_the_jvm(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in text, node


def test_per_outlet_top_terms_limit_before_the_shuffle(spark, sf0001):
    df = news.top_terms_per_outlet(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final
