"""The search log: clean requests, their statistics, and evaluation against judgments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions import SPACE_CLASS, lower_full, raw_words, strip_spaces, utc_date
from lexirank.operators.corpus import gap_free_ids
from lexirank.operators.index import with_lemma
from lexirank.operators.lexicon import Lexicon
from lexirank.operators.search import text_pieces
from lexirank.session import small_side

REQUEST_COLUMNS = ["request_id", "received_at", "mode_norm", "terms", "query_text", "k_eff"]
DEFAULT_K = 10


def normalize_requests(search_log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One clean row per request_id: mode_norm, terms, query_text, k_eff and the columns to ``keep``.

    Retries are identical rows and collapse map-side. ``mode_norm`` is the
    trimmed, lower-cased mode when it is 'terms' or 'text', else NULL.
    ``k_eff`` is k, 10 when k is NULL, 0 when k is 0 or negative.
    """
    mode = F.lower(strip_spaces(F.col("mode")))
    mode_norm = F.when(mode.isin("terms", "text"), mode)
    k_eff = (
        F.when(F.col("k").isNull(), F.lit(DEFAULT_K))
        .when(F.col("k") <= 0, F.lit(0))
        .otherwise(F.col("k"))
        .cast("int")
    )
    return (
        search_log.dropDuplicates(["request_id"])
        .withColumn("mode_norm", mode_norm)
        .select(
            "request_id",
            "received_at",
            "mode_norm",
            F.when(
                F.col("mode_norm") == "terms",
                F.filter(F.coalesce("terms", F.array().cast("array<string>")), lambda t: t.isNotNull()),
            ).alias("terms"),
            F.when(F.col("mode_norm") == "text", F.coalesce("query_text", F.lit(""))).alias("query_text"),
            k_eff.alias("k_eff"),
            *keep,
        )
    )


def most_frequent_terms(requests: DataFrame) -> list[str] | None:
    """The keyword list asked by most 'terms' requests (ties: smallest request_id)."""
    row = (
        requests.filter(F.col("mode_norm") == "terms")
        .groupBy("terms")
        .agg(F.count(F.lit(1)).alias("n"), F.min("request_id").alias("first"))
        .orderBy(F.desc("n"), F.asc("first"))
        .select("terms")
        .first()
    )
    return list(row["terms"]) if row else None


def most_frequent_text(requests: DataFrame) -> str | None:
    """The free text asked by most 'text' requests (ties: smallest request_id)."""
    row = (
        requests.filter(F.col("mode_norm") == "text")
        .groupBy("query_text")
        .agg(F.count(F.lit(1)).alias("n"), F.min("request_id").alias("first"))
        .orderBy(F.desc("n"), F.asc("first"))
        .select("query_text")
        .first()
    )
    return row["query_text"] if row else None


def popular_queries(requests: DataFrame, n: int = 100) -> DataFrame:
    """rank, mode_norm, query_key, requests: the ``n`` most asked queries."""
    key = (
        F.when(F.col("mode_norm") == "terms", F.array_join("terms", " "))
        .when(F.col("mode_norm") == "text", F.array_join(raw_words("query_text"), " "))
    )
    counted = (
        requests.filter(F.col("mode_norm").isin("terms", "text"))
        .groupBy("mode_norm", key.alias("query_key"))
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    order = Window.orderBy(F.desc("requests"), F.asc("mode_norm"), F.asc("query_key"))
    return (
        counted.orderBy(F.desc("requests"), F.asc("mode_norm"), F.asc("query_key"))
        .limit(n)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("rank", "mode_norm", "query_key", "requests")
    )


def next_queries(search_log: DataFrame, k: int = 5) -> DataFrame:
    """query, rank, next_query, sessions: what searchers ask next in the same session, the ``k`` most common per query.

    Queries are compared by their lower-cased words. The whole log is numbered
    in session order and every request is joined with the next number, so a
    session with very many requests is spread over all tasks.
    """
    asked = F.when(F.col("mode_norm") == "terms", F.array_join("terms", " ")).otherwise(F.col("query_text"))
    order = ["session_id", "received_at", "request_id", "query"]
    queries = (
        normalize_requests(search_log, keep=["session_id"])
        .filter(F.col("mode_norm").isNotNull())
        .withColumn("query", F.array_join(raw_words(lower_full(asked)), " "))
        .filter("query != ''")
    )
    numbered = gap_free_ids(queries.select(*order), order, "place")
    following = numbered.select("session_id", (F.col("place") - 1).alias("place"), F.col("query").alias("next_query"))
    steps = numbered.join(following, ["place", "session_id"]).filter("query != next_query")
    counted = steps.groupBy("query", "next_query").agg(F.count_distinct("session_id").alias("sessions"))
    most_first = Window.partitionBy("query").orderBy(F.desc("sessions"), "next_query")
    return (
        counted.withColumn("rank", F.row_number().over(most_first))
        .filter(F.col("rank") <= k)
        .select("query", "rank", "next_query", "sessions")
    )


def search_log_quality(search_log: DataFrame) -> DataFrame:
    """Per UTC day of received_at: rows, requests, retries and counts of malformed requests."""
    per_request = search_log.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("received_at").alias("received_at"),
        F.first("logged_at").alias("logged_at"),
        F.first("mode").alias("mode"),
        F.first("terms").alias("terms"),
        F.first("query_text").alias("query_text"),
        F.first("k").alias("k"),
    )
    norm = normalize_requests(per_request.drop("_rows")).select("request_id", "mode_norm", "terms", "query_text")
    r = per_request.drop("terms", "query_text").join(norm, "request_id")
    empty_query = (
        ((F.col("mode_norm") == "terms") & (F.size("terms") == 0))
        | ((F.col("mode_norm") == "text") & ~F.col("query_text").rlike("[^" + SPACE_CLASS + "]"))
    )
    late = F.unix_micros("logged_at") - F.unix_micros("received_at") > F.lit(3_600_000_000)

    def n(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (
        r.groupBy(utc_date(F.col("received_at")).alias("day"))
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("requests"),
            n(F.col("mode_norm").isNull()).alias("bad_mode"),
            n(F.col("mode").isNotNull() & ~F.col("mode").isin("terms", "text")).alias("raw_mode_unclean"),
            n(F.coalesce(empty_query, F.lit(False))).alias("empty_query"),
            n(F.col("k").isNotNull() & ((F.col("k") < 1) | (F.col("k") > 100))).alias("odd_k"),
            n(late).alias("late"),
        )
        .withColumn("retries", F.col("rows") - F.col("requests"))
        .select("day", "rows", "requests", "retries", "bad_mode", "raw_mode_unclean", "empty_query", "odd_k", "late")
    )


def request_candidates(requests: DataFrame, lex: Lexicon) -> DataFrame:
    """request_id, mode_norm, term: the distinct terms each request can match.

    Keyword lists: the distinct keywords, verbatim. Free text: the distinct
    lemmas of the lower-cased white-space pieces.
    """
    kw = requests.filter(F.col("mode_norm") == "terms").select(
        "request_id", "mode_norm", F.explode(F.array_distinct("terms")).alias("term")
    )
    pieces = requests.filter(F.col("mode_norm") == "text").select(
        "request_id", "mode_norm", F.explode(text_pieces(F.col("query_text"))).alias("piece")
    )
    tx = with_lemma(pieces, "piece", lex, "term").select("request_id", "mode_norm", "term")
    return kw.unionByName(tx).distinct()


def terms_outside_vocabulary(requests: DataFrame, lex: Lexicon, postings: DataFrame) -> DataFrame:
    """request_id, mode_norm, term for each candidate term not in V."""
    cand = request_candidates(requests, lex)
    asked, _ = small_side(cand.select("term").distinct())
    matched = postings.select("term").join(asked, "term", "left_semi").distinct()
    return cand.join(matched, "term", "left_anti").select("request_id", "mode_norm", "term")


def zero_hit_requests(requests: DataFrame, lex: Lexicon, hits: DataFrame) -> DataFrame:
    """Requests with a mode and k_eff > 0 that get no hits, with their number of candidates."""
    asked = requests.filter(F.col("mode_norm").isin("terms", "text") & (F.col("k_eff") > 0))
    n_terms = request_candidates(asked, lex).groupBy("request_id").agg(F.count(F.lit(1)).alias("n_terms"))
    return (
        asked.join(hits.select("request_id").distinct(), "request_id", "left_anti")
        .join(n_terms, "request_id", "left")
        .select(
            "request_id",
            "received_at",
            "mode_norm",
            F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
        )
    )


def outlet_exposure(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """outlet, hits, top3, requests, share: how often each outlet's documents are hits."""
    joined = hits.join(docs.select("doc_id", "outlet"), "doc_id")
    per_outlet = joined.groupBy("outlet").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.when(F.col("rank") <= 3, 1).otherwise(0)).cast("long").alias("top3"),
        F.count_distinct("request_id").alias("requests"),
    )
    total = Window.partitionBy()
    return per_outlet.withColumn("share", F.col("hits") / F.sum("hits").over(total))


def latest_grades(judgments: DataFrame) -> DataFrame:
    """request_id, file_name, line_no, grade: the latest non-NULL grade of each pair
    (ties on judged_at: the larger grade)."""
    return (
        judgments.filter(F.col("grade").isNotNull())
        .groupBy("request_id", "file_name", "line_no")
        .agg(F.max_by("grade", F.struct("judged_at", "grade")).alias("grade"))
    )


def judgment_disagreements(judgments: DataFrame) -> DataFrame:
    """Pairs graded differently: n_judgments, min_grade, max_grade, latest_grade."""
    return (
        judgments.filter(F.col("grade").isNotNull())
        .groupBy("request_id", "file_name", "line_no")
        .agg(
            F.count(F.lit(1)).alias("n_judgments"),
            F.min("grade").alias("min_grade"),
            F.max("grade").alias("max_grade"),
            F.max_by("grade", F.struct("judged_at", "grade")).alias("latest_grade"),
            F.count_distinct("grade").alias("_distinct"),
        )
        .filter(F.col("_distinct") >= 2)
        .drop("_distinct")
    )


def evaluate_hits(requests: DataFrame, judgments: DataFrame, docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Per judged request: judged, relevant, hits, precision_at_10, ndcg_at_10."""
    grades = latest_grades(judgments).join(requests.select("request_id"), "request_id", "left_semi")
    per_request = grades.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("judged"),
        F.sum(F.when(F.col("grade") >= 1, 1).otherwise(0)).cast("long").alias("relevant"),
    )
    gain = F.pow(F.lit(2.0), F.col("grade").cast("double")) - F.lit(1.0)
    discount = F.log2(F.col("rank").cast("double") + F.lit(1.0))
    ideal_order = Window.partitionBy("request_id").orderBy(F.desc("grade"))
    ideal = (
        grades.withColumn("rank", F.row_number().over(ideal_order))
        .filter(F.col("rank") <= 10)
        .groupBy("request_id")
        .agg(F.sum(gain / discount).alias("idcg"))
    )
    graded_docs = grades.join(docs.select("doc_id", "file_name", "line_no"), ["file_name", "line_no"]).select(
        "request_id", "doc_id", "grade"
    )
    judged_hits = hits.join(per_request.select("request_id"), "request_id", "left_semi")
    top = judged_hits.join(graded_docs, ["request_id", "doc_id"], "left").withColumn(
        "grade", F.coalesce("grade", F.lit(0))
    )
    hit_stats = top.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.when((F.col("rank") <= 10) & (F.col("grade") >= 1), 1).otherwise(0)).alias("_rel10"),
        F.sum(F.when(F.col("rank") <= 10, gain / discount).otherwise(0.0)).alias("dcg"),
    )
    return (
        per_request.join(ideal, "request_id", "left")
        .join(hit_stats, "request_id", "left")
        .select(
            "request_id",
            "judged",
            "relevant",
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
            (F.coalesce("_rel10", F.lit(0)) / F.lit(10.0)).alias("precision_at_10"),
            F.when(F.col("idcg") > 0, F.coalesce("dcg", F.lit(0.0)) / F.col("idcg"))
            .otherwise(F.lit(0.0))
            .alias("ndcg_at_10"),
        )
    )
