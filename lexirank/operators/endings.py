"""Lemmas for words that the dictionary lacks, suggested by the endings of its own entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.session import small_side


def ending_rules(lemmas: DataFrame) -> DataFrame:
    """form_end, lemma_end, support: what follows the common beginning of a form and its lemma, and in how many forms.

    Entries whose form and lemma are equal or start differently give no rule.
    """
    shortest = F.least(F.length("form"), F.length("lemma"))
    shared = F.size(F.filter(F.sequence(F.lit(1), shortest), lambda n: F.left("form", n) == F.left("lemma", n)))
    rest = lambda word: F.substring(word, F.col("shared") + 1, F.length(word))
    return (
        lemmas.filter("form != lemma")
        .withColumn("shared", shared)
        .filter("shared > 0")
        .groupBy(rest("form").alias("form_end"), rest("lemma").alias("lemma_end"))
        .agg(F.count(F.lit(1)).alias("support"))
    )


def suggested_lemmas(unknown: DataFrame, lemmas: DataFrame) -> DataFrame:
    """token, n, suggestion, support for the unknown tokens that a rule turns into a known lemma.

    ``unknown`` has token and n. Of several suggestions that with the most
    support wins, then the first in binary string order.
    """
    known = lemmas.select(F.col("lemma").alias("suggestion")).distinct()
    rules, _ = small_side(ending_rules(lemmas))
    longest = rules.agg(F.max(F.length("form_end"))).first()[0] or 0
    tokens = unknown.join(known.withColumnRenamed("suggestion", "token"), "token", "left_anti")
    size = F.length("token")
    stems = F.sequence(F.greatest(F.lit(1), size - longest), size)  # no rule takes off more
    split = tokens.select("token", "n", F.explode(stems).alias("kept")).withColumn(
        "form_end", F.substring("token", F.col("kept") + 1, size)
    )
    made = split.join(rules, "form_end").withColumn("suggestion", F.concat(F.left("token", F.col("kept")), "lemma_end"))
    best = F.min_by(F.struct("suggestion", "support"), F.struct(-F.col("support"), F.col("suggestion")))
    return (
        made.join(known, "suggestion", "left_semi")
        .groupBy("token", "n")
        .agg(best.alias("best"))
        .select("token", "n", "best.suggestion", "best.support")
    )
