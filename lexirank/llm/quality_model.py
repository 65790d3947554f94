"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and so have the pairs of
features that explain most of what single features leave over. The tables are
learned by cyclic boosting: in turn, every feature (then every chosen pair)
gets a shallow tree fitted to the current gradient, scaled down and added to
its table. Scoring adds up one table entry per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.llm.text_statistics import FEATURES

MAX_TRAINING_ROWS = 30_000
RATE = 0.15


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)  # fewer edges, for pairs
    pairs: list[tuple[int, int]] = field(default_factory=list)
    grids: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, j])]
        for (a, b), grid in zip(self.pairs, self.grids):
            total += grid[np.searchsorted(self.coarse[a], x[:, a]), np.searchsorted(self.coarse[b], x[:, b])]
        return 1 / (1 + np.exp(-total))


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Best cut of a row of bins by gradient sums g and curvature sums h: (gain, first bin of the right part)."""
    if len(g) < 2:
        return 0.0, 0
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - g.sum() ** 2 / (h.sum() + 1)
    gain[(hl < 1) | (hr < 1)] = 0
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree over ordered bins."""
    gain, at = _split(g, h) if depth else (0.0, 0)
    if gain <= 0:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut along the first feature, then one along the second on either side: (gain, leaf values)."""
    best = (0.0, np.zeros_like(g))
    for at in range(1, len(g)):
        values, gain = np.zeros_like(g), -(g.sum() ** 2) / (h.sum() + 1)
        for part in (slice(None, at), slice(at, None)):
            gs, hs = g[part].sum(0), h[part].sum(0)
            more, _ = _split(gs, hs)
            gain += more + gs.sum() ** 2 / (hs.sum() + 1)
            values[part] = _tree(gs, hs, 1)
        if gain > best[0]:
            best = (gain, values)
    return best


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, max_pairs: int = 4) -> AdditiveModel:
    """Fit lookup tables to features ``x`` and labels ``y`` (0 or 1)."""
    rate = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)

    def quantiles(n: int) -> list[np.ndarray]:
        """Bin edges of each feature, halfway between neighbouring quantiles."""
        seen = [np.unique(np.quantile(column, np.linspace(0, 1, n + 1))) if len(column) else column for column in x.T]
        return [(q[1:] + q[:-1]) / 2 for q in seen]

    model = AdditiveModel(float(np.log(rate / (1 - rate))), quantiles(64), [])
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if len(set(y.tolist())) < 2:
        return model
    bins = [np.searchsorted(e, x[:, j]) for j, e in enumerate(model.edges)]
    total = np.full(len(y), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, b in enumerate(bins):
            g, h = residual()
            n = len(model.tables[j])
            step = RATE * _tree(np.bincount(b, g, n), np.bincount(b, h, n), 2)
            model.tables[j] += step
            total += step[b]

    model.coarse = quantiles(8)
    wide = [np.searchsorted(e, x[:, j]) for j, e in enumerate(model.coarse)]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = (len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)
        flat = wide[a] * shape[1] + wide[b]
        g, h = residual()
        return _pair_tree(*(np.bincount(flat, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -grid(*p)[0])
    model.pairs = ranked[:max_pairs]
    model.grids = [np.zeros((len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds // 2):
        for k, (a, b) in enumerate(model.pairs):
            step = RATE * grid(a, b)[1]
            model.grids[k] += step
            total += step[wide[a], wide[b]]
    return model


def learn_quality(labelled: DataFrame, features: tuple[str, ...] = FEATURES, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit on ``labelled`` (features, doc_id, quality 0 or 1), or on about ``max_rows`` of its rows picked by hash.

    Rows without a label are left out. Without rows the model gives every
    text 0.5; with labels of one kind, the same score.
    """
    rows = labelled.filter(F.col("quality").isNotNull())
    share = min(1.0, max_rows / max(rows.count(), 1))
    picked = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * max_rows)
    sample = picked.select(*features, "quality").toPandas().sort_values([*features, "quality"])
    return fit(sample[list(features)].to_numpy(float), (sample["quality"] == 1).to_numpy(float))


def quality_score(model: AdditiveModel, features: tuple[str, ...] = FEATURES) -> Column:
    """Probability, from 0 to 1, that a text with these features is of good quality."""

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack([c.to_numpy(float) for c in columns])))

    # Spark would move a filter on a repeatable score below the measures and compute them anew for each mention.
    return score.asNondeterministic()(*[F.col(f).cast("double") for f in features])
