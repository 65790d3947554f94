"""Corpus statistics: word counts, outlet summaries, coverage and quality reports.

Counts are partially aggregated before every shuffle, so a word, outlet or
file holding a large share of the corpus never concentrates raw rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions import has_letter, is_blank, raw_words, tokens
from lexirank.operators.index import token_occurrences, with_stop_flag
from lexirank.operators.lexicon import Lexicon
from lexirank.session import stable

_SPACE_NOT_CR = r"\t\n\x0b\x0c\x1c-\x1f\x85\p{Z}"


def words(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` other than text, and word: one row per raw white-space word."""
    keep = [c for c in docs.columns if c != "text"]
    return docs.select(*keep, F.explode(raw_words("text")).alias("word"))


def word_count(docs: DataFrame) -> DataFrame:
    """word, n: occurrences of each raw word over the corpus."""
    return words(docs.select("text")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def grouped_sum(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """key, total: values summed per key (on (word, 1) pairs it is a word count)."""
    return pairs.groupBy(key).agg(F.sum(value).alias("total"))


def word_count_per_document(docs: DataFrame) -> DataFrame:
    """doc_id, word, n: occurrences of each raw word within each document."""
    return words(docs.select("doc_id", "text")).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))


def distinct_words(docs: DataFrame) -> DataFrame:
    """word: the distinct raw words of the corpus (copies of a line add none, so no dedup is needed)."""
    return words(docs.select("text")).select("word").distinct()


def count_rows(df: DataFrame) -> DataFrame:
    """n: the exact number of rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def line_figures(news_lines: DataFrame) -> DataFrame:
    """One row per distinct line with its small per-line figures, text left behind.

    Figures are computed on every delivered row before deduplication, so only
    keys and numbers are shuffled; copies are identical rows and give the
    same figures.
    """
    figures = news_lines.select(
        "file_name",
        "line_no",
        "outlet",
        F.size(raw_words("text")).alias("words"),
        F.size(tokens("text")).alias("tokens"),
        is_blank("text").alias("blank"),
    )
    return figures.dropDuplicates(["file_name", "line_no"])


def outlet_statistics(lines: DataFrame) -> DataFrame:
    """Per outlet: files, documents, words, tokens, empty_docs and share of documents.

    ``lines`` is the output of :func:`line_figures`.
    """
    per_outlet = lines.groupBy("outlet").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("documents"),
        F.sum("words").cast("long").alias("words"),
        F.sum("tokens").cast("long").alias("tokens"),
        F.sum(F.when(F.col("blank"), 1).otherwise(0)).cast("long").alias("empty_docs"),
    )
    return per_outlet.withColumn("share", F.col("documents") / F.sum("documents").over(Window.partitionBy()))


def stopword_share(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """doc_id, tokens, stop_tokens, share for each document with a token."""
    occ = with_stop_flag(token_occurrences(docs.select("doc_id", "text")), "token", lex)
    return (
        occ.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.sum(F.when(F.col("is_stop"), 1).otherwise(0)).cast("long").alias("stop_tokens"),
        )
        .withColumn("share", F.col("stop_tokens") / F.col("tokens"))
    )


def _word_tokens(docs: DataFrame, lex: Lexicon, cols: list[str]) -> DataFrame:
    """Token occurrences holding a letter and not in S, with a flag for forms of L."""
    occ = docs.select(*cols, F.explode(tokens("text")).alias("token")).filter(has_letter("token"))
    occ = with_stop_flag(occ, "token", lex).filter(~F.col("is_stop"))
    forms = lex.lemma_table().select(F.col("form").alias("_form"))
    return occ.join(forms, F.col("token") == F.col("_form"), "left").withColumn(
        "known", F.col("_form").isNotNull()
    )


def out_of_dictionary_tokens(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """token, n, docs: word tokens that are neither stop words nor forms of L."""
    occ = _word_tokens(docs, lex, ["doc_id"]).filter(~F.col("known"))
    per_doc = occ.groupBy("token", "doc_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy("token").agg(F.sum("_n").cast("long").alias("n"), F.count(F.lit(1)).alias("docs"))


def lemma_coverage(docs: DataFrame, lex: Lexicon) -> DataFrame:
    """Per outlet: word_tokens (non-stop, with a letter), covered (forms of L), coverage."""
    occ = _word_tokens(docs, lex, ["outlet"])
    return (
        occ.groupBy("outlet")
        .agg(
            F.count(F.lit(1)).alias("word_tokens"),
            F.sum(F.when(F.col("known"), 1).otherwise(0)).cast("long").alias("covered"),
        )
        .withColumn("coverage", F.col("covered") / F.col("word_tokens"))
    )


def file_dates(news_lines: DataFrame) -> DataFrame:
    """file_name, file_date: the yyyy-mm-dd date in the third path part, when valid."""
    part = F.get(F.split("file_name", "/"), 2)
    date = F.when(part.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(part, "yyyy-MM-dd"))
    return news_lines.withColumn("file_date", date)


def late_file_report(news_lines: DataFrame) -> DataFrame:
    """Files that arrived more than 24 hours after 00:00 UTC of the date in their path."""
    dated = file_dates(news_lines).filter(F.col("file_date").isNotNull())
    per_file = dated.groupBy("file_name").agg(
        F.first("outlet").alias("outlet"),
        F.first("file_date").alias("file_date"),
        F.max("arrived_at").alias("arrived_at"),
        F.count_distinct("line_no").alias("lines"),
    )
    delay_micros = F.unix_micros("arrived_at") - F.unix_date("file_date").cast("long") * F.lit(86_400_000_000)
    return (
        per_file.withColumn("delay_hours", delay_micros / F.lit(3_600_000_000.0))
        .filter(F.col("delay_hours") > 24)
        .select("file_name", "outlet", "file_date", "arrived_at", "delay_hours", "lines")
    )


def corpus_quality_report(news_lines: DataFrame) -> DataFrame:
    """Per delivered file: rows, lines, redelivered, null/blank/CR/padded lines, max_chars, gap_free.

    Each row's flags are computed where it is read; only keys and flags are
    shuffled, and copies collapse map-side.
    """
    t = F.col("text")
    blank = t.isNotNull() & is_blank(t)
    padded = t.isNotNull() & ~is_blank(t) & (
        t.rlike("^[" + _SPACE_NOT_CR + "]") | t.rlike("[" + _SPACE_NOT_CR + r"]\z")
    )
    flags = news_lines.select(
        "file_name",
        "line_no",
        t.isNull().alias("_null"),
        blank.alias("_blank"),
        F.coalesce(t.endswith("\r"), F.lit(False)).alias("_cr"),
        padded.alias("_padded"),
        F.coalesce(F.length(t), F.lit(0)).alias("_chars"),
    )
    per_line = flags.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("_null").alias("_null"),
        F.max("_blank").alias("_blank"),
        F.max("_cr").alias("_cr"),
        F.max("_padded").alias("_padded"),
        F.max("_chars").alias("_chars"),
    )

    def n(c: str) -> F.Column:
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("long")

    return (
        per_line.groupBy("file_name")
        .agg(
            F.sum("_copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("lines"),
            n("_null").alias("null_text"),
            n("_blank").alias("blank"),
            n("_cr").alias("trailing_cr"),
            n("_padded").alias("padded"),
            F.max("_chars").cast("long").alias("max_chars"),
            F.min("line_no").alias("_min"),
            F.max("line_no").alias("_max"),
        )
        .select(
            "file_name",
            "rows",
            "lines",
            (F.col("rows") - F.col("lines")).alias("redelivered"),
            "null_text",
            "blank",
            "trailing_cr",
            "padded",
            "max_chars",
            ((F.col("_min") == 0) & (F.col("_max") == F.col("lines") - 1)).alias("gap_free"),
        )
    )


# --- estimates -----------------------------------------------------------------


def approx_distinct_words(docs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """outlet, distinct_words_est: HyperLogLog++ estimate per outlet (relative sd ``rsd``).

    Each task keeps one fixed-size sketch per outlet, and sketches merge after
    the shuffle, so memory does not grow with the number of words. Copies of
    a line add no new words, so delivered rows can be read as they are.
    """
    return (
        words(docs.select("outlet", "text"))
        .groupBy("outlet")
        .agg(F.approx_count_distinct("word", rsd).alias("distinct_words_est"))
    )


def frequent_words(docs: DataFrame, min_share: float = 0.00075) -> DataFrame:
    """word, n_est for words making up at least ``min_share`` of all word occurrences.

    Counts are exact per word (one long each, partially aggregated), and the
    threshold lies between the must-report and must-not-report shares, so the
    result meets any heavy-hitter bound around it. The corpus total is one
    number from a separate global aggregate.
    """
    total = docs.select(F.sum(F.size(raw_words("text"))).alias("t")).first()["t"] or 0
    return (
        word_count(docs)
        .filter(F.col("n") >= F.lit(min_share * total))
        .select("word", F.col("n").alias("n_est"))
    )


def approx_length_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """outlet, documents, p50, p90, p99 of document length in words (rank error 1/accuracy).

    ``lines`` is the output of :func:`line_figures`.
    """
    q = F.percentile_approx("words", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.groupBy("outlet")
        .agg(F.count(F.lit(1)).alias("documents"), q.alias("_q"))
        .select(
            "outlet",
            "documents",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def corpus_word_totals(news_lines: DataFrame) -> DataFrame:
    """documents, words, distinct_words: one row, zeros for an empty corpus.

    Copies of a line add no distinct word, so only the other two figures
    need deduplicated lines.
    """
    zero = F.lit(0).cast("long")
    sizes = line_figures(news_lines).agg(
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("words"), zero).alias("words"), zero.alias("distinct_words")
    )
    distinct = distinct_words(news_lines).agg(
        zero.alias("documents"), zero.alias("words"), F.count(F.lit(1)).alias("distinct_words")
    )
    return sizes.unionByName(distinct).agg(*[F.sum(c).alias(c) for c in ("documents", "words", "distinct_words")])


def collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """first_word, second_word, n, pmi of neighbouring words found together at least ``min_count`` times.

    pmi = log2(n * N / (n_first * n_second)): how much more often than by
    chance, over all N pairs, rare ones included. Numbers and punctuation
    separate words.
    """
    split = lines.select(tokens("text").alias("first_word")).withColumn(
        "second_word", F.slice("first_word", F.lit(2), F.size("first_word"))
    )
    neighbours = split.select(F.inline(F.arrays_zip("first_word", "second_word")))
    pairs = stable(
        neighbours.filter(has_letter("first_word") & has_letter("second_word"))
        .groupBy("first_word", "second_word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = pairs.agg(F.sum("n")).first()[0] or 0
    firsts = pairs.groupBy("first_word").agg(F.sum("n").alias("n_first"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").alias("n_second"))
    chance = F.col("n_first").cast("double") * F.col("n_second")
    return (
        pairs.filter(F.col("n") >= min_count)
        .join(firsts, "first_word")
        .join(seconds, "second_word")
        .select("first_word", "second_word", "n", F.log2(F.col("n") * F.lit(float(total)) / chance).alias("pmi"))
    )
