"""Tokens, lemmas, the vocabulary V and the sparse term-document matrix.

Retrieval semantics::

    tokens(d) = WORD matches in lower(text(d))
    lemma(t)  = L[t] when t is a form of L, else t         (one step, exact)
    V         = { lemma(t) : t a token of some document, t not in S }
    tf(d, v)  = #{ t in tokens(d) : lemma(t) = v }  for v in V (stop tokens included)
    norm2(d)  = sum over v of tf(d, v)^2

A lemma reached by a non-stop token is in V by definition, so only lemmas
reached exclusively through stop tokens need a vocabulary check, and those
are lemmas of stop words: a set no larger than S. The postings job therefore
never joins the corpus against the (possibly huge) vocabulary; it aggregates
once by (doc_id, term), remembering whether a non-stop token contributed,
writes those counts, and checks the few stop-only terms against a broadcast
set no larger than S.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions import lower_full, raw_words, tokens, utc_date
from lexirank.operators.lexicon import Lexicon
from lexirank.session import stable

POSTINGS_COLUMNS = ["doc_id", "term", "tf", "norm2"]
# Numbered documents lie in the task of their file and line, where their text was read.
PLACE_COLUMNS = ["file_name", "line_no"]


def lowercase(docs: DataFrame) -> DataFrame:
    """The documents with their text lower-cased (full Unicode mapping, accents kept)."""
    return docs.withColumn("text", lower_full(F.coalesce("text", F.lit(""))))


def split_words(docs: DataFrame) -> DataFrame:
    """doc_id, words: maximal runs of non-white-space characters, case and punctuation kept."""
    return docs.select("doc_id", raw_words("text").alias("words"))


def tokenize(docs: DataFrame) -> DataFrame:
    """doc_id, tokens: the lower-cased token sequence of each document."""
    return docs.select("doc_id", tokens("text").alias("tokens"))


def token_occurrences(docs: DataFrame) -> DataFrame:
    """doc_id, pos (0-based, int), token: one row per token occurrence."""
    return docs.select("doc_id", F.posexplode(tokens("text")).alias("pos", "token"))


def with_lemma(df: DataFrame, token_col: str, lex: Lexicon, out_col: str = "lemma") -> DataFrame:
    """Add ``out_col`` = L[token], or the token itself when it is not a form.

    The dictionary is broadcast when its size is proven small; otherwise the
    lookup is a shuffled join, which AQE splits on hot tokens.
    """
    table = lex.lemma_table().select(F.col("form").alias("_form"), F.col("lemma").alias("_lemma"))
    return (
        df.join(table, F.col(token_col) == F.col("_form"), "left")
        .withColumn(out_col, F.coalesce(F.col("_lemma"), F.col(token_col)))
        .drop("_form", "_lemma")
    )


def with_stop_flag(df: DataFrame, token_col: str, lex: Lexicon, out_col: str = "is_stop") -> DataFrame:
    """Add ``out_col``: whether the token is in S (S is broadcast after a size check)."""
    table = lex.stop_table().select(F.col("word").alias("_stop"))
    return (
        df.join(table, F.col(token_col) == F.col("_stop"), "left")
        .withColumn(out_col, F.col("_stop").isNotNull())
        .drop("_stop")
    )


def remove_stopwords(occurrences: DataFrame, lex: Lexicon, token_col: str = "token") -> DataFrame:
    """Token occurrences whose surface form is not in S (repeats of other tokens kept)."""
    return occurrences.join(
        lex.stop_table().select(F.col("word").alias(token_col)), token_col, "left_anti"
    )


def build_vocabulary(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """V: the distinct lemmas of the tokens that are not stop words.

    Each task emits a term once (partial aggregation), so frequent terms do
    not concentrate rows in one task.
    """
    occ = remove_stopwords(docs.select(F.explode(tokens("text")).alias("token")), lex)
    return with_lemma(occ, "token", lex, "term").select("term").distinct()


def lemmatized_tokens(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """doc_id, pos, token, lemma, is_stop for every token occurrence."""
    occ = token_occurrences(docs)
    occ = with_lemma(occ, "token", lex)
    occ = with_stop_flag(occ, "token", lex)
    return occ.select("doc_id", "pos", "token", "lemma", "is_stop")


def _place(docs: DataFrame) -> list[str]:
    """Columns that fix where a document lies; grouping by them too counts its terms there, without a shuffle."""
    return PLACE_COLUMNS if {"doc_id", *PLACE_COLUMNS} <= set(docs.columns) else []


def _placed_counts(docs: DataFrame, lex: Lexicon, keys: Sequence[str]) -> DataFrame:
    """keys, term, tf, has_content: see :func:`term_counts`."""
    occ = docs.select(*keys, F.explode(tokens("text")).alias("token"))
    if lex.lemmas_broadcast:
        occ = occ.withColumn("_c", F.lit(1).cast("long"))
    else:
        # Shrink to distinct tokens of a group before a shuffled lookup.
        occ = occ.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("_c"))
    occ = with_stop_flag(with_lemma(occ, "token", lex, "_term"), "token", lex)
    return occ.groupBy(*keys, F.col("_term").alias("term")).agg(
        F.sum("_c").alias("tf"), F.max(~F.col("is_stop")).alias("has_content")
    )


def term_counts(docs: DataFrame, lex: Lexicon, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """keys, term, tf, has_content for every lemma of every document, or of every group of them with the same ``keys``.

    ``has_content`` is true when some non-stop token of the group gives the
    term. Numbered documents are counted where their text lies; other groups
    take one shuffle, with map-side partial aggregation.
    """
    place = _place(docs) if "doc_id" in keys else []
    return _placed_counts(docs, lex, [*keys, *place]).drop(*place)


def _stop_terms_in_vocabulary(counts: DataFrame, lex: Lexicon) -> DataFrame:
    """term: the lemmas of stop words that some other token brings into V, no more than S has words."""
    return counts.filter("has_content").select("term").join(lex.stop_terms_table(), "term", "left_semi").distinct()


def restrict_to_vocabulary(counts: DataFrame, lex: Lexicon) -> DataFrame:
    """Keep the rows of ``counts`` whose term is in V (needs a has_content column).

    Terms outside V can only be lemmas of stop words; the ones that are in V
    are found from the same rows and broadcast as a set no larger than S.
    ``counts`` is read twice, so callers pass a materialized table.
    """
    in_v = _stop_terms_in_vocabulary(counts, lex).withColumn("_in_v", F.lit(True))
    return (
        counts.join(F.broadcast(in_v), "term", "left")
        .filter(F.col("has_content") | F.col("_in_v").isNotNull())
        .drop("_in_v")
    )


def with_norms(postings: DataFrame) -> DataFrame:
    """Add norm2, the document's sum of squared term counts."""
    per_doc = Window.partitionBy("doc_id")
    return postings.withColumn("norm2", F.sum(F.col("tf") * F.col("tf")).over(per_doc))


def document_terms(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """doc_id, entries, doubtful, norm2: the term counts of each document as one row.

    ``entries`` are in V, and norm2 is the sum of their squares. Terms that
    only stop words of the document give are ``doubtful``, since they need a look at V.
    """
    keys = ["doc_id", *_place(docs)]
    content, entry = F.col("has_content"), F.struct("term", "tf")
    return (
        _placed_counts(docs, lex, keys)
        .groupBy(*keys)
        .agg(
            F.collect_list(F.when(content, entry)).alias("entries"),
            F.collect_list(F.when(~content, entry)).alias("doubtful"),
            F.coalesce(F.sum(F.when(content, F.col("tf") * F.col("tf"))), F.lit(0)).alias("norm2"),
        )
        .select("doc_id", "entries", "doubtful", "norm2")
    )


def postings_of(whole: DataFrame, lex: Lexicon) -> DataFrame:
    """The term-document matrix from a stored table of :func:`document_terms`; no posting is shuffled for it."""
    counts = whole.select(F.explode("entries.term").alias("term"), F.lit(True).alias("has_content"))
    in_v = [r["term"] for r in _stop_terms_in_vocabulary(counts, lex).collect()]  # no more than S has words
    more = F.filter("doubtful", lambda e: e["term"].isin(in_v))
    rows = whole.select("doc_id", "norm2", "entries", more.alias("more"))
    norm2 = F.aggregate("more", F.col("norm2"), lambda total, e: total + e["tf"] * e["tf"])
    return rows.select("doc_id", norm2.alias("norm2"), F.inline(F.concat("entries", "more"))).select(*POSTINGS_COLUMNS)


def build_postings(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """The term-document matrix: doc_id, term, tf, norm2, one row per tf > 0 and term in V.

    The counts of a document are written as one row, so that its norm is
    complete there once V is known.
    """
    return postings_of(stable(document_terms(docs, lex)), lex)


def build_search_tables(docs: DataFrame, lex: Lexicon) -> tuple[DataFrame, DataFrame]:
    """(postings, norms) for scoring: doc_id, term, tf and doc_id, norm2.

    Keeping the norms in their own table avoids shuffling every posting by
    document to attach a per-row norm: the norms come from one partially
    aggregated pass (a few rows per document and task), and a search joins
    them only to the documents it scores.
    """
    counts = stable(term_counts(docs, lex))
    kept = restrict_to_vocabulary(counts, lex).select("doc_id", "term", "tf")
    return kept, document_norms(kept)


def vocabulary(postings: DataFrame) -> DataFrame:
    """V: every term with a posting (each term of V occurs in some document)."""
    return postings.select("term").distinct()


def document_norms(postings: DataFrame) -> DataFrame:
    """doc_id, norm2 for documents with at least one posting."""
    return postings.groupBy("doc_id").agg(F.sum(F.col("tf") * F.col("tf")).alias("norm2"))


def document_frequency(postings: DataFrame) -> DataFrame:
    """term, df (documents containing it), cf (its total count)."""
    return postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf")
    )


def frequent_document_terms(postings: DataFrame, n_docs: int, min_share: float = 0.001) -> DataFrame:
    """term, df_est for the terms found in at least ``min_share`` of the documents.

    The counts are exact (one partially aggregated shuffle of the postings),
    so they are well within any error bound stated for an estimate.
    """
    df = document_frequency(postings)
    return df.filter(F.col("df") >= F.lit(min_share) * F.lit(n_docs)).select(
        "term", F.col("df").alias("df_est")
    )


def term_postings(postings: DataFrame, docs: DataFrame, term: str) -> DataFrame:
    """The inverted list of one term: doc_id, file_name, line_no, tf."""
    hits = postings.filter(F.col("term") == F.lit(term)).select("doc_id", "tf")
    return docs.join(hits, "doc_id").select("doc_id", "file_name", "line_no", "tf")


def dense_vectors(docs: DataFrame, postings: DataFrame, dims: Sequence[str]) -> DataFrame:
    """doc_id, dims, vector: counts of the given dimensions for every document, zeros included."""
    dims = list(dims)
    dim_array = F.array(*[F.lit(d) for d in dims]) if dims else F.array().cast("array<string>")
    counts = (
        postings.filter(F.col("term").isin(dims))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("_m"))
    )
    vector = F.transform(
        dim_array, lambda d: F.coalesce(F.try_element_at(F.col("_m"), d), F.lit(0).cast("long"))
    )
    return docs.select("doc_id").join(counts, "doc_id", "left").select(
        "doc_id", dim_array.alias("dims"), vector.cast("array<bigint>").alias("vector")
    )


def running_term_count(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """doc_id, pos, term, n: occurrences of a V term so far in its document, at each occurrence."""
    place = _place(docs)
    occ = docs.select("doc_id", *place, F.posexplode(tokens("text")).alias("pos", "token"))
    occ = with_stop_flag(with_lemma(occ, "token", lex, "term"), "token", lex)
    so_far = (
        Window.partitionBy("doc_id", *place, "term")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = stable(
        occ.withColumn("n", F.count(F.lit(1)).over(so_far)).select("doc_id", "pos", "term", "n", (~F.col("is_stop")).alias("has_content"))
    )
    kept = restrict_to_vocabulary(counted, lex)
    return kept.select("doc_id", "pos", "term", "n")


def top_terms_per_outlet(docs: DataFrame, lex: Lexicon, n: int = 20) -> DataFrame:
    """outlet, rank, term, n: the ``n`` most frequent V terms of each outlet's documents.

    Terms are counted by outlet at once, without an index of the documents.
    The ranking is a row_number with a literal bound, which Spark turns into
    a partial group limit before the shuffle, so even an outlet with a third
    of the corpus sends at most ``n`` rows per task.
    """
    per_outlet = restrict_to_vocabulary(stable(term_counts(docs, lex, ["outlet"])), lex).withColumnRenamed("tf", "n")
    order = Window.partitionBy("outlet").orderBy(F.desc("n"), F.asc("term"))
    return (
        per_outlet.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select("outlet", F.col("rank").cast("int").alias("rank"), "term", "n")
    )


def vocabulary_growth_by_day(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """day, documents, new_terms, cumulative_terms over the UTC arrival days."""
    dated = docs.withColumn("day", utc_date(F.col("arrived_at")))
    per_day_terms = restrict_to_vocabulary(stable(term_counts(dated, lex, ["day"])), lex)
    first_day = per_day_terms.groupBy("term").agg(F.min("day").alias("day"))
    new_terms = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_terms"))
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("documents"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_day.join(new_terms, "day", "left")
        .select("day", "documents", F.coalesce("new_terms", F.lit(0)).cast("long").alias("new_terms"))
        .withColumn("cumulative_terms", F.sum("new_terms").over(upto).cast("long"))
    )
