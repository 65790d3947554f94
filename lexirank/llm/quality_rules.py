"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering finds one rule at a time. A rule is a conjunction of
thresholds that describes low-quality texts: it grows by the condition with
the highest information gain, is pruned against rows kept out of growing, and
its rows are then set aside before the next rule is sought. Every step is one
Spark aggregation into a histogram of fixed size (feature x bin), so the
driver only ever sees bin counts. The result is an ordered Spark conditional
expression that people can read and edit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.llm.text_statistics import FEATURES
from lexirank.session import stable

BINS = 20


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # true: value > threshold; false: value <= threshold
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """Texts that meet all conditions are dropped; precision and support were measured on pruning rows."""

    conditions: tuple[Condition, ...]
    precision: float
    support: int

    def column(self) -> Column:
        matched = F.lit(True)
        for condition in self.conditions:
            matched = matched & condition.column()
        return matched

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _binned(rows: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Adds _bins: per feature, its name and the number of edges below its value."""
    below = lambda f, e: sum((F.when(F.col(f) > edge, 1).otherwise(0) for edge in e), F.lit(0))
    return rows.withColumn("_bins", F.array(*[F.struct(F.lit(f).alias("f"), below(f, e).alias("b")) for f, e in edges.items()]))


def _histogram(rows: DataFrame, edges: dict[str, list[float]]) -> dict[str, list[tuple[int, int]]]:
    """Per feature and bin: (bad rows, all rows)."""
    counts = rows.select("bad", F.explode("_bins").alias("_x")).groupBy("_x.f", "_x.b").agg(
        F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")
    )
    table = {f: [(0, 0)] * (len(e) + 1) for f, e in edges.items()}
    for r in counts.collect():  # at most features x bins rows
        table[r.f][r.b] = (r.bad, r.n)
    return table


def _best_condition(table, edges) -> tuple[float, Condition, int, int] | None:
    """The condition with the highest gain: bad rows kept times the rise of their log share."""
    best = None
    for feature, bins in table.items():
        bad, n = (sum(x[i] for x in bins) for i in (0, 1))
        if not bad:
            return None
        low_bad = low_n = 0
        for edge, (b, k) in zip(edges[feature], bins, strict=False):
            low_bad, low_n = low_bad + b, low_n + k
            for above, in_bad, in_n in ((True, bad - low_bad, n - low_n), (False, low_bad, low_n)):
                if in_bad and in_n < n:
                    gain = in_bad * (math.log2((in_bad + 1) / (in_n + 2)) - math.log2((bad + 1) / (n + 2)))
                    if best is None or gain > best[0]:
                        best = (gain, Condition(feature, above, edge), in_bad, in_n)
    return best


def learn_rules(
    labelled: DataFrame,
    features: tuple[str, ...] = FEATURES,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_support: int = 5,
) -> list[Rule]:
    """An ordered list of rules that mark low-quality texts.

    ``labelled`` has the feature columns, doc_id and ``quality`` (1 good, 0
    bad; rows without a label are left out). Rules below ``min_precision``
    or ``min_support`` on the pruning rows end the search, so without labels,
    or with labels of one kind, the list is empty and nothing is dropped.
    """
    rows = stable(
        labelled.filter(F.col("quality").isNotNull()).select(
            *features,
            (F.col("quality") == 0).cast("int").alias("bad"),
            (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("_pruning"),
        )
    )
    # Thresholds lie halfway between the quantiles of good and of bad rows, so that a rule cuts in the gap between them.
    shares = [i / BINS for i in range(BINS + 1)]
    quantiles = rows.groupBy("bad").agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in features]).collect()
    edges = {}
    for f in features:
        seen = sorted({v for row in quantiles for v in row[f] or []})
        edges[f] = [(low + high) / 2 for low, high in zip(seen, seen[1:], strict=False)]
    if not any(edges.values()):
        return []
    rows = stable(_binned(rows, edges))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows
        for rule in rules:
            left = left.filter(~rule.column())
        grown: list[Condition] = []
        inside = left.filter(~F.col("_pruning"))
        while len(grown) < max_conditions:
            best = _best_condition(_histogram(inside, edges), edges)
            if best is None or best[0] <= 0:
                break
            grown.append(best[1])
            inside = inside.filter(best[1].column())
            if best[2] == best[3]:
                break
        if not grown:
            break
        # Pruning: of the rule's beginnings, the one that does best on rows it did not grow from.
        held = left.filter("_pruning")
        met, measures = F.lit(True), []
        for i, condition in enumerate(grown):
            met = met & condition.column()
            measures += [F.count_if(met).alias(f"n{i}"), F.count_if(met & (F.col("bad") == 1)).alias(f"b{i}")]
        counts = held.agg(*measures).first()
        value, size = max(
            ((2 * counts[f"b{i}"] - counts[f"n{i}"]) / max(counts[f"n{i}"], 1), -i) for i in range(len(grown))
        )
        kept = 1 - size
        n, bad = counts[f"n{kept - 1}"], counts[f"b{kept - 1}"]
        if n < min_support or bad < min_precision * n:
            break
        rules.append(Rule(tuple(grown[:kept]), bad / n, n))
    return rules


def matched_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a row meets, else NULL."""
    decision = F.lit(None).cast("string")
    for rule in reversed(rules):
        decision = F.when(rule.column(), F.lit(str(rule))).otherwise(decision)
    return decision
