"""Suggestions for words that a search cannot match: the closest term of the vocabulary.

Comparing every word with every term is avoided by cutting each term into
three parts. A word that two edits or fewer turn into the term must hold one of
these parts unchanged, at most two places from where the term has it, so an
equality join on length and part finds all candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.functions.text import lower_full

MAX_EDITS = 2
PARTS = MAX_EDITS + 1


def _cut(length: str, part: Column) -> Column:
    """Where the given part of a term of this length starts, from 0."""
    return F.floor(F.col(length) * part / PARTS).cast("int")


def _numbers(first: int, last: int) -> Column:
    return F.explode(F.array(*[F.lit(i) for i in range(first, last + 1)]))


def closest_terms(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The rows of ``words`` (term, requests) that have a close term, with suggestion, distance and df.

    ``vocabulary`` has term and df. The distance counts insertions, deletions
    and replacements of single characters that turn the lower-cased word into
    the suggestion, two at most. The smallest distance wins, then the largest
    df, then the first term in binary order.
    """
    part = F.col("part")
    size = _cut("length", part + 1) - _cut("length", part)
    pieces = vocabulary.select(F.col("term").alias("suggestion"), "df", F.length("term").alias("length"), _numbers(0, PARTS - 1).alias("part"))
    pieces = pieces.withColumn("piece", F.substr("suggestion", _cut("length", part) + 1, size))

    probes = words.select("term", lower_full("term").alias("word"))
    for name, numbers in (("longer", _numbers(-MAX_EDITS, MAX_EDITS)), ("part", _numbers(0, PARTS - 1)), ("shift", _numbers(-MAX_EDITS, MAX_EDITS))):
        probes = probes.select("*", numbers.alias(name))
    probes = probes.withColumn("length", F.length("word") + F.col("longer")).filter("length > 0")
    probes = probes.withColumn("start", _cut("length", part) + F.col("shift")).filter(
        (F.col("start") >= 0) & (F.col("start") + size <= F.length("word"))
    )
    probes = probes.select("term", "word", "length", "part", F.substr("word", F.col("start") + 1, size).alias("piece"))

    close = probes.join(pieces, ["length", "part", "piece"]).withColumn("distance", F.levenshtein("word", "suggestion", MAX_EDITS))
    best = close.filter("distance >= 0").groupBy("term").agg(
        F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "suggestion")).alias("best")
    )
    return words.join(best, "term").select(
        "term", "requests", "best.suggestion", "best.distance", (-F.col("best.rarity")).alias("df")
    )
