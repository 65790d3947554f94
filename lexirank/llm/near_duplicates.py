"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes its set of distinct word shingles, and a MinHash
   signature of that set. Bands of whole minima find candidates; of each
   minimum only the low bits are kept, packed into a few longs.
2. Texts with equal sets collapse to the smallest id before any pairing.
3. A band bucket links its members to one hub, never all pairs. The packed
   signatures give a collision-corrected estimate of the similarity by bit
   counts, which discards accidental candidates.
4. What remains is confirmed on the full sets. Pairs whose ends are already
   connected need no check. Buckets that still hold several components are
   compared across these components, so that no link is lost.
5. Components of the confirmed links are the groups of near duplicates.

Two sets of similarity 0.8 share a band with probability 1 - 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.llm.byte_words import mix, word_hashes
from lexirank.operators.components import connected_components
from lexirank.session import stable

BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
BITS = 2
PACKED = MINIMA * BITS // 64
#: Candidates whose estimate is this far below the threshold (six standard deviations) are dropped unconfirmed.
MARGIN = 0.25

_rng = np.random.default_rng(2)
_FACTORS = _rng.integers(0, 1 << 63, (MINIMA, 1), dtype=np.uint64) << np.uint64(1) | np.uint64(1)
_TERMS = _rng.integers(0, 1 << 63, (MINIMA, 1), dtype=np.uint64)
_ROW_FACTORS = _rng.integers(0, 1 << 63, ROWS, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
_BAND_TERMS = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(99))


def shingle_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, an empty one none."""
    for _, hashes, starts in word_hashes(texts.tolist()):
        for first, end in zip(starts[:-1], starts[1:]):
            own = hashes[first:end]
            n = min(words, len(own))
            if not n:
                yield own
                continue
            total = np.full(len(own) - n + 1, n, np.uint64)
            for k in range(n):
                total = mix(total + own[k : len(own) - n + 1 + k])
            yield np.unique(total)


def _signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed low bits of the minima, band keys) of a set."""
    minima = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(minima, (shingles[i : i + 4096] * _FACTORS + _TERMS).min(1), out=minima)
    low = mix(minima) & np.uint64((1 << BITS) - 1)
    places = np.arange(MINIMA // PACKED, dtype=np.uint64) * np.uint64(BITS)
    packed = np.bitwise_or.reduce(low.reshape(PACKED, -1) << places, 1)
    keys = mix((minima.reshape(BANDS, ROWS) * _ROW_FACTORS).sum(1) + _BAND_TERMS)
    return packed.view(np.int64), keys.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """id, n (set size), print (fingerprint of the set), low (packed low bits) and bands of each row of id and text."""

    @F.pandas_udf("n long, print array<long>, low array<long>, bands array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for shingles in shingle_sets(texts, words):
                if len(shingles):
                    low, keys = _signature(shingles)
                    marks = np.array([mix(shingles).sum(), mix(shingles + np.uint64(7)).sum()], np.uint64)
                    rows.append((len(shingles), marks.view(np.int64), low, keys))
                else:
                    rows.append((0, [], [], []))
            yield pd.DataFrame(rows, columns=["n", "print", "low", "bands"])

    return docs.select("id", sign("text").alias("s")).select("id", "s.*")


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed signatures, corrected for minima that differ but agree in their low bits."""
    each_first_bit = sum(1 << i for i in range(0, 63, BITS))
    differ = lambda x: F.bit_count((x.bitwiseOR(F.shiftrightunsigned(x, 1))).bitwiseAND(F.lit(each_first_bit)))
    unequal = sum(differ(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(PACKED))
    chance = 2.0**-BITS
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``percent`` hundredths of their union in common."""
    pairs = stable(pairs.select("a", "b"))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    @F.pandas_udf("binary")
    def full_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([s.tobytes() for s in shingle_sets(texts, words)])

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            out = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                out.append(100 * shared >= percent * (len(both) - shared))
            yield pd.Series(out)

    sets = stable(docs.join(ends, "id", "left_semi").select("id", full_set("text").alias("s")))
    side = lambda end: sets.select(F.col("id").alias(end), F.col("s").alias(f"s{end}"))
    return stable(pairs.join(side("b"), "b").join(side("a"), "a").filter(similar("sa", "sb")).select("a", "b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: the id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``words``-word shingles have at
    least ``percent`` hundredths of their union in common; component_id is the
    smallest id that links lead to, and kept marks the document with that id.
    Texts without words have no shingles and link with nothing. Rows that
    share an id count as one document. A row without an id is not compared:
    its component_id is NULL and it is kept.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = stable(signatures(source, words))
    usable = signed.filter("id is not null and n > 0")

    groups = stable(usable.groupBy("print").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    copied = groups.filter("copies > 1")
    singles = usable.join(copied.select("rep", "print"), "print", "left")
    members = singles.select("id", F.coalesce("rep", "id").alias("rep"), "n", "low", "bands")
    sets = stable(members.filter("id = rep").dropDuplicates(["id"]).drop("rep"))

    # One hub per bucket: its member with the smallest id.
    banded = stable(sets.select("id", F.explode("bands").alias("key")))
    hubs = banded.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("_last")).filter("hub < _last")
    stars = stable(banded.join(hubs.select("key", "hub"), "key"))
    side = lambda end: sets.select(F.col("id").alias(end), F.col("n").alias(f"n{end}"), F.col("low").alias(f"low{end}"))
    close = (F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent) & (
        estimate(F.col("lowa"), F.col("lowb")) >= percent / 100 - MARGIN
    )
    pairs = stars.filter("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    near = stable(
        pairs.join(side("b"), "b").join(side("a"), "a").filter(close)
        .select("a", "b", estimate(F.col("lowa"), F.col("lowb")).alias("guess"))
    )

    def apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
        """Pairs whose ends are in different components so far."""
        for end in ("a", "b"):
            own = labels.select(F.col("vertex").alias(end), F.col("label").alias(f"_{end}"))
            pairs = pairs.join(own, end, "left").withColumn(f"_{end}", F.coalesce(f"_{end}", end))
        return pairs.filter("_a != _b")

    # First each document's likeliest link, then the other links to hubs that still join something.
    best = near.groupBy("b").agg(F.max_by("a", F.struct("guess", -F.col("a"))).alias("a"))
    links = _confirmed(best, source, words, percent)
    labels = connected_components(links)
    open_pairs = apart(near.join(best, ["a", "b"], "left_anti"), labels)
    links = links.unionByName(_confirmed(open_pairs, source, words, percent))
    labels = connected_components(links)

    # Buckets with several components: all but the members of the largest one meet every member of another one.
    placed = stars.join(labels.select(F.col("vertex").alias("id"), "label"), "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )
    sizes = placed.groupBy("key", "label").agg(F.count(F.lit(1)).alias("m"))
    homes = sizes.groupBy("key").agg(F.max_by("label", F.struct("m", "label")).alias("home"), F.count(F.lit(1)).alias("parts"))
    mixed = stable(placed.join(homes.filter("parts > 1"), "key").join(sets.select("id", "n", "low"), "id"))
    some = mixed.filter("label != home and id != hub").select(
        "key", F.col("id").alias("a"), F.col("label").alias("_a"), F.col("n").alias("na"), F.col("low").alias("lowa")
    )
    every = mixed.filter("id != hub").select(
        "key", F.col("id").alias("b"), F.col("label").alias("_b"), F.col("n").alias("nb"), F.col("low").alias("lowb")
    )
    across = some.join(every, (some.key == every.key) & (F.col("_a") != F.col("_b")) & close).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    more = _confirmed(across.distinct(), source, words, percent)
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    grouped = members.select("id", "rep").distinct().join(
        labels.select(F.col("vertex").alias("rep"), "label"), "rep", "left"
    )
    smallest = grouped.groupBy("id").agg(F.min(F.coalesce("label", "rep")).alias("component_id"))
    return signed.select("id", "n").join(smallest, "id", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id").isNull() | (F.coalesce("component_id", "id") == F.col("id"))).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of ``docs`` that near_duplicates keeps: one per group, and one per id where ids repeat."""
    verdicts = near_duplicates(docs, id_col, text_col, words, percent)
    kept = verdicts.filter("kept").groupBy(id_col).agg(F.count(F.lit(1)).alias("_rows"))
    once = docs.join(kept.filter("_rows = 1"), id_col, "left_semi")
    repeated = docs.join(kept.filter("_rows > 1"), id_col, "left_semi").dropDuplicates([id_col])
    return once.unionByName(repeated).unionByName(docs.filter(F.col(id_col).isNull()))
