"""Cosine ranking of documents against keyword lists and free-text queries.

::

    q(v)     = 1 for each distinct keyword in V (verbatim)                 keyword lists
             = #pieces p of the white-space split with lemma(lower(p)) = v  free text
    score(d) = sum_v tf(d,v) q(v) / sqrt(norm2(d) * sum_v q(v)^2), 0 when the divisor is 0

Only documents sharing a term with a query get a score row: the postings of
the query terms are joined to the (broadcast, size-checked) query vectors and
summed per (query, document). Ranking is a row_number with a literal bound,
which Spark executes as a partial per-query limit before the shuffle.
Many queries at once are scored by groups of documents, see :func:`best_hits`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions import lower_full, raw_words
from lexirank.operators.index import with_lemma
from lexirank.operators.lexicon import Lexicon
from lexirank.session import max_broadcast_rows, small_side, stable

# Parts in which the hits of one query are ranked before they meet.
RANK_BUCKETS = 32
# Postings times queries that ask for them, for which one more task is worth its start while there are free cores.
MATCHES_PER_TASK = 500_000
# Postings that such a task holds at most. Few large tasks pass on fewer hits than many small ones.
POSTINGS_PER_TASK = 4_000_000
# Hits that such a task gathers before it passes them on.
HITS_AT_ONCE = 200_000


def keyword_query_vector(queries: DataFrame, terms_col: str = "terms") -> DataFrame:
    """qid, term, weight = 1 for each distinct keyword (verbatim, no case change)."""
    return (
        queries.select("qid", F.explode(F.array_distinct(F.col(terms_col))).alias("term"))
        .filter(F.col("term").isNotNull())
        .distinct()
        .withColumn("weight", F.lit(1).cast("long"))
    )


def text_pieces(text: str | F.Column) -> F.Column:
    """Lower-cased white-space pieces of a free-text query (punctuation stays attached)."""
    return F.transform(raw_words(text), lambda p: lower_full(p))


def text_query_vector(queries: DataFrame, lex: Lexicon, text_col: str = "text") -> DataFrame:
    """qid, term, weight = number of pieces whose lemma is the term."""
    pieces = queries.select("qid", F.explode(text_pieces(F.col(text_col))).alias("piece"))
    return (
        with_lemma(pieces, "piece", lex, "term")
        .groupBy("qid", "term")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def _lookup_side(df: DataFrame, known_rows: int | None) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` when its size is known (from the query itself) or checked to be small."""
    if known_rows is not None and known_rows <= max_broadcast_rows(df.sparkSession):
        return F.broadcast(df), True
    return small_side(df)


def in_vocabulary(qvec: DataFrame, postings: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Keep query terms that are in V, i.e. that have at least one posting.

    The distinct query terms are broadcast (their number is known from the
    query, or checked) into a scan of the postings, so the vocabulary itself
    is never shuffled; the matched terms are no more than the query terms.
    """
    needed, small = _lookup_side(qvec.select("term").distinct(), known_rows)
    if small:
        matched = postings.select("term").join(needed, "term", "left_semi").distinct()
        return qvec.join(F.broadcast(matched), "term", "left_semi")
    return qvec.join(postings.select("term").distinct(), "term", "left_semi")


def cosine_scores(
    postings: DataFrame,
    qvec: DataFrame,
    features: bool = False,
    known_rows: int | None = None,
    norms: DataFrame | None = None,
) -> DataFrame:
    """qid, doc_id, score for every (query, document) pair sharing a term.

    ``qvec`` must already be restricted to V (see :func:`in_vocabulary`), so
    terms outside V add nothing to the query norm. With ``features`` the
    rows also carry dot, matched (query terms found), norm2 and qnorm2.
    ``known_rows`` bounds the rows of ``qvec`` when the query is known on
    the driver; otherwise its size is checked before it is broadcast.
    Document norms come from ``postings.norm2`` or, when given, from the
    ``norms`` table (doc_id, norm2), joined only to the scored documents.
    """
    qv, small = _lookup_side(qvec.select("qid", "term", "weight"), known_rows)
    qnorm = qv.groupBy("qid").agg(F.sum(F.col("weight") * F.col("weight")).alias("qnorm2"))
    qnorm = F.broadcast(qnorm) if small else qnorm  # no more rows than the query vectors
    keys = ["qid", "doc_id"] if norms is not None else ["qid", "doc_id", "norm2"]
    dots = (
        postings.join(qv, "term")
        .groupBy(*keys)
        .agg(F.sum(F.col("tf") * F.col("weight")).alias("dot"), F.count(F.lit(1)).alias("matched"))
    )
    if norms is not None:
        dots = dots.join(norms.select("doc_id", "norm2"), "doc_id")
    divisor = F.sqrt(F.col("norm2").cast("double") * F.col("qnorm2").cast("double"))
    score = F.when(divisor > 0, F.col("dot").cast("double") / divisor).otherwise(F.lit(0.0))
    scored = dots.join(qnorm, "qid").withColumn("score", score)
    if features:
        return scored.select("qid", "doc_id", "score", "dot", "matched", "norm2", "qnorm2")
    return scored.select("qid", "doc_id", "score")


def filter_matches(scores: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Scores strictly above ``min_score``."""
    return scores.filter(F.col("score") > F.lit(min_score))


def query_table(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table of queries built from values on the driver (for example one keyword list)."""
    return spark.createDataFrame(list(rows), schema)


def _ranked(scores: DataFrame, k: int | Column, parts: Sequence[str]) -> DataFrame:
    """The ``k`` best rows of each part, with their rank."""
    order = Window.partitionBy(*parts).orderBy(F.desc(F.round("score", 6)), F.asc("doc_id"))
    return scores.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= F.lit(k))


def rank_hits(scores: DataFrame, k: int | Column, keys: Sequence[str] = ("qid",)) -> DataFrame:
    """Keep score > 0 and the ``k`` best per query: score rounded to 6 places
    descending, then doc_id ascending; adds rank from 1.

    The hits of a query are ranked in RANK_BUCKETS parts first, so that one
    task gets at most k of them from each, whatever k is; ``k`` may be a column
    with a number for each query.
    """
    parts = filter_matches(scores).withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_BUCKETS)))
    return _ranked(_ranked(parts, k, (*keys, "_bucket")), k, keys).drop("_bucket")


def keyword_search(postings: DataFrame, terms: Sequence[str], k: int = 10, norms: DataFrame | None = None) -> DataFrame:
    """rank, doc_id, score of the best ``k`` documents for one keyword list."""
    spark = postings.sparkSession
    queries = query_table(spark, [(0, list(terms))], "qid BIGINT, terms ARRAY<STRING>")
    bound = len(terms)
    qvec = in_vocabulary(keyword_query_vector(queries), postings, bound)
    return rank_hits(cosine_scores(postings, qvec, known_rows=bound, norms=norms), k).select("rank", "doc_id", "score")


def text_scores(postings: DataFrame, lex: Lexicon, query_text: str, norms: DataFrame | None = None) -> DataFrame:
    """doc_id, score for the documents sharing a term with one free-text query."""
    spark = postings.sparkSession
    queries = query_table(spark, [(0, query_text)], "qid BIGINT, text STRING")
    bound = len(query_text or "")  # a piece has at least one character
    qvec = in_vocabulary(text_query_vector(queries, lex), postings, bound)
    return cosine_scores(postings, qvec, known_rows=bound, norms=norms).select("doc_id", "score")


def score_all_documents(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """doc_id, score for every document, 0.0 where it shares no term with the query."""
    return docs.select("doc_id").join(scores, "doc_id", "left").select(
        "doc_id", F.coalesce("score", F.lit(0.0)).alias("score")
    )


def attach_text(hits: DataFrame, docs: DataFrame, columns: Sequence[str] = ("file_name", "line_no", "text")) -> DataFrame:
    """Join ranked hits (at most k rows per query, broadcast) to their documents."""
    return docs.select("doc_id", *columns).join(F.broadcast(hits), "doc_id")


def more_like_this(postings: DataFrame, source_doc: int, k: int = 10, norms: DataFrame | None = None) -> DataFrame:
    """rank, doc_id, score of the ``k`` documents closest to a source document.

    The source's terms (one document's worth, size-checked) are broadcast
    into a scan of the postings.
    """
    source = postings.filter(F.col("doc_id") == F.lit(source_doc)).select(
        F.lit(0).cast("long").alias("qid"), "term", F.col("tf").alias("weight")
    )
    scores = cosine_scores(postings, source, norms=norms).filter(F.col("doc_id") != F.lit(source_doc))
    return rank_hits(scores, k).select("rank", "doc_id", "score")


# --- batches of logged requests -------------------------------------------------


def query_keys(requests: DataFrame) -> DataFrame:
    """Add qmode and qkey, a canonical form under which equal queries score alike.

    Keyword lists: the sorted distinct keywords (order and repeats add
    nothing). Free text: the sorted lower-cased pieces (order adds nothing,
    repeats do). Frequent queries are then scored once, however often asked.
    """
    qkey = (
        F.when(F.col("mode_norm") == "terms", F.array_sort(F.array_distinct(F.filter("terms", lambda t: t.isNotNull()))))
        .when(F.col("mode_norm") == "text", F.array_sort(text_pieces(F.col("query_text"))))
    )
    return requests.withColumn("qmode", F.col("mode_norm")).withColumn("qkey", qkey)


def may_rank(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the scores that can be among the ``k`` best once rounded to 6 places; of equal ones the first count.

    Where rounding is a close call, the score is kept in addition.
    """
    if len(scores) <= k:
        return np.arange(len(scores))
    scaled = scores * 1e6
    rounded = np.floor(scaled + 0.5)
    unsure = np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6
    rounded[unsure] = np.inf
    k = min(k + int(unsure.sum()), len(scores))
    last = np.partition(rounded, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(rounded > last)
    return np.concatenate([above, np.flatnonzero(rounded == last)[: k - len(above)]])


def _score_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best hits of every query among the documents of this task; see :func:`best_hits` for the rows that come in."""
    held, asked = [], []
    for batch in batches:
        is_query = batch["qid"].is_valid()
        for part, rows, names in (
            (held, batch.filter(pc.invert(is_query)), ("doc_id", "t", "n", "norm2")),
            (asked, batch.filter(is_query), ("qid", "max_k", "t", "n")),
        ):
            part.append([rows[name].to_numpy() for name in names])
    if not held:
        return
    doc_id, t, tf, norm2 = map(np.concatenate, zip(*held))
    qid, max_k, terms, weights = map(np.concatenate, zip(*asked))
    held.clear()
    docs, place = np.unique(doc_id, return_inverse=True)
    norms = np.zeros(len(docs), np.int64)
    norms[place[norm2 > 0]] = norm2[norm2 > 0]
    order = np.lexsort((place, t))
    t, tf, place = t[order], tf[order], place[order]

    names, found, size = ("qid", "doc_id", "score", "dot", "matched", "norm2", "qnorm2"), [], 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
    by_query = np.argsort(qid, kind="stable")
    terms, weights = terms[by_query], weights[by_query]
    ids, starts = np.unique(qid[by_query], return_index=True)
    first, last = np.searchsorted(t, terms), np.searchsorted(t, terms, "right")
    for query, k, start, end in zip(ids, max_k[by_query][starts], starts, [*starts[1:], len(terms)]):
        spans = [(a, b, w) for a, b, w in zip(first[start:end], last[start:end], weights[start:end]) if a < b]
        if not spans:
            continue
        at = np.concatenate([place[a:b] for a, b, _ in spans])
        dot = np.concatenate([tf[a:b] * w for a, b, w in spans])
        matched = np.ones(len(at), np.int64)
        if len(spans) > 1:
            at, same = np.unique(at, return_inverse=True)
            dot, matched = np.bincount(same, dot).astype(np.int64), np.bincount(same)
        qnorm2 = int((weights[start:end] ** 2).sum())
        score = dot / np.sqrt(norms[at].astype(float) * float(qnorm2))
        best = may_rank(score, k)
        same_for_all = lambda value: np.full(len(best), value, np.int64)
        found.append(
            (same_for_all(query), docs[at[best]], score[best], dot[best], matched[best], norms[at[best]], same_for_all(qnorm2))
        )
        size += len(best)
        if size >= HITS_AT_ONCE:
            yield pack()
            found, size = [], 0
    if found:
        yield pack()


def best_hits(
    wanted: DataFrame, limits: DataFrame, postings: DataFrame, features: bool = False, norms: DataFrame | None = None
) -> DataFrame:
    """qid, doc_id, score, rank (and features): the best hits of many queries, as many of each as ``limits`` (qid, max_k) says.

    ``wanted`` has the terms of the queries (qid, term, weight), in V or not.
    Documents are dealt to tasks with the postings of these terms, and every
    task gets all queries. It looks up one query after the other and passes on
    its best hits. So the pairs of queries and documents, which can be very
    many, are neither shuffled nor held at once. The number of tasks follows
    the number of postings.
    """
    spark = postings.sparkSession
    needed, _ = small_side(wanted.select("term").distinct().withColumn("t", F.monotonically_increasing_id()))
    asked = postings.join(needed, "term")
    found, _ = small_side(asked.groupBy("term", "t").agg(F.count(F.lit(1)).alias("df")))
    limits, _ = small_side(limits.select("qid", "max_k"))
    vectors = stable(
        wanted.join(found, "term").join(limits, "qid").select("qid", "max_k", "t", F.col("weight").cast("long").alias("n"), "df")
    )
    matches = vectors.agg(F.sum("df")).first()[0] or 0
    held = found.agg(F.sum("df")).first()[0] or 0
    tasks = 1 + max(held // POSTINGS_PER_TASK, min(matches // MATCHES_PER_TASK, 2 * spark.sparkContext.defaultParallelism))

    number = lambda value: F.lit(value).cast("long")
    norm2 = "norm2" if norms is None else number(0).alias("norm2")
    rows = asked.select("doc_id", "t", F.col("tf").cast("long").alias("n"), norm2)
    if norms is not None:
        # Norms travel as rows of their documents, under a term that no query has.
        rows = rows.unionByName(norms.select("doc_id", number(-1).alias("t"), number(0).alias("n"), "norm2"))
    rows = rows.withColumn("_task", F.pmod(F.xxhash64("doc_id"), number(tasks)).cast("int"))
    queries = vectors.drop("df").withColumn("_task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    dealt = rows.unionByName(queries, allowMissingColumns=True).repartitionById(tasks, "_task").drop("_task")
    kinds = "qid long, doc_id long, score double, dot long, matched long, norm2 long, qnorm2 long"
    hits = dealt.mapInArrow(_score_documents, kinds)
    if not features:
        hits = hits.select("qid", "doc_id", "score")
    return _ranked(filter_matches(hits).join(limits, "qid"), F.col("max_k"), ["qid"]).drop("max_k")


def search_requests(
    requests: DataFrame, postings: DataFrame, lex: Lexicon, features: bool = False, norms: DataFrame | None = None
) -> DataFrame:
    """request_id, rank, doc_id, score: top-k_eff hits of every normalized request.

    With ``features`` each hit also carries the scoring features of
    :func:`cosine_scores`.
    """
    keyed = query_keys(requests).filter(F.col("qmode").isNotNull() & (F.col("k_eff") > 0))
    distinct = stable(
        keyed.groupBy("qmode", "qkey")
        .agg(F.max("k_eff").alias("max_k"))
        .withColumn("qid", F.monotonically_increasing_id())
    )
    kw = keyword_query_vector(
        distinct.filter(F.col("qmode") == "terms").select("qid", F.col("qkey").alias("terms"))
    )
    tx = text_query_vector(
        distinct.filter(F.col("qmode") == "text").select("qid", F.array_join("qkey", " ").alias("text")),
        lex,
    )
    hits = best_hits(kw.unionByName(tx), distinct, postings, features, norms)
    asked = keyed.join(distinct.select("qmode", "qkey", "qid"), ["qmode", "qkey"]).select(
        "request_id", "qid", "k_eff"
    )
    extra = ["dot", "matched", "norm2", "qnorm2"] if features else []
    return (
        asked.join(hits, "qid")
        .filter(F.col("rank") <= F.col("k_eff"))
        .select("request_id", "rank", "doc_id", "score", *extra)
    )
