"""Terms that are found in a clearly larger share of a day's documents than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions import utc_date

DAYS_BEFORE = 28


def trending_terms(docs: DataFrame, postings: DataFrame, k: int = 10, min_docs: int = 3) -> DataFrame:
    """day, rank, term, docs, docs_before, score: the ``k`` terms of each day whose share of documents rose most clearly.

    The score is that of a two-sample test of shares between the day and the
    DAYS_BEFORE calendar days before it. Days without documents before them
    give no rows, nor do terms in fewer than ``min_docs`` of the day's documents.

    Postings are counted per day and term first; all later steps work on at
    most one row per term and day.
    """
    number = F.unix_date("day")
    before = lambda window: window.orderBy(number).rangeBetween(-DAYS_BEFORE, -1)
    dated = docs.select("doc_id", utc_date(F.col("arrived_at")).alias("day"))
    days = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    # One row per calendar day, so a window over all of them is small.
    days = days.withColumn("m", F.sum("n").over(before(Window.partitionBy()))).filter("m > 0")
    counts = postings.join(dated, "doc_id").groupBy("day", "term").agg(F.count(F.lit(1)).alias("docs"))
    counts = counts.withColumn("docs_before", F.coalesce(F.sum("docs").over(before(Window.partitionBy("term"))), F.lit(0)))
    now, earlier = F.col("docs") / F.col("n"), F.col("docs_before") / F.col("m")
    share = (F.col("docs") + F.col("docs_before")) / (F.col("n") + F.col("m"))
    spread = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / F.col("m")))
    rising = counts.filter(F.col("docs") >= min_docs).join(days, "day").filter(now > earlier)
    best_first = Window.partitionBy("day").orderBy(F.desc(F.round("score", 6)), "term")
    return (
        rising.withColumn("score", F.try_divide(now - earlier, spread))
        .withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "term", "docs", "docs_before", "score")
    )
