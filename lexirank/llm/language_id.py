"""Language identification with a convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a fixed-length window;
the highest response of each filter in the window (max pooling) feeds a
softmax over the languages. The network is trained in numpy on labelled
windows. A text is cut into windows from start to end, all are classified in
batches, and the text gets the language with the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)  # at most four, since positions are looked up as two pairs of bytes
FILTERS = 12
WINDOWS_AT_ONCE = 64
MAX_WINDOWS_PER_LANGUAGE = 1_000
PICK_BUCKETS = 8


@dataclass
class ByteNetwork:
    """Weights: one byte-by-filter table per position of each filter width, then the softmax layer."""

    languages: list[str]
    tables: dict[int, np.ndarray]  # width -> (width, 256, FILTERS)
    dense: np.ndarray  # (widths * FILTERS, languages)
    bias: np.ndarray

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Filter responses of one width at every position of every window."""
        span, table = windows.shape[1] - max(WIDTHS) + 1, self.tables[width]
        return sum(table[k][windows[:, k : k + span]] for k in range(width))

    def byte_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """What the first two bytes of a position, and the next two, add to all filters, for every pair of bytes."""
        parts = [np.concatenate([t[k] if k < w else np.zeros_like(t[0]) for w, t in self.tables.items()], 1) for k in range(4)]
        return tuple((a[:, None] + b[None]).reshape(1 << 16, -1) for a, b in (parts[:2], parts[2:]))

    def probabilities(self, windows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Softmax outputs of each window; the same responses as in training, two bytes looked up at a time."""
        codes = windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]
        span = windows.shape[1] - max(WIDTHS) + 1
        total = pairs[0].take(codes[:, :span], 0)
        total += pairs[1].take(codes[:, 2 : 2 + span], 0)
        return softmax(np.maximum(total.max(1), 0) @ self.dense + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def to_windows(text: bytes) -> np.ndarray:
    """The bytes as rows of WINDOW_BYTES, filled up and followed by zeros."""
    rows = max(1, -(-len(text) // WINDOW_BYTES))
    cut = np.frombuffer(text.ljust(rows * WINDOW_BYTES, b"\0"), np.uint8).reshape(rows, WINDOW_BYTES)
    return np.pad(cut, ((0, 0), (0, max(WIDTHS) - 1)))


def train(texts: list[str], languages: list[str], epochs: int = 8, seed: int = 0) -> ByteNetwork:
    """Fit the network to one window per text by stochastic gradient descent with Adam steps."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    net = ByteNetwork(
        names,
        {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    if len(names) < 2:
        return net
    x = np.concatenate([to_windows(t.encode()[:WINDOW_BYTES]) for t in texts])
    # Short texts must be recognised too: a copy of each window is cut off at a random length.
    short = np.where(np.arange(x.shape[1]) < rng.integers(4, WINDOW_BYTES, (len(x), 1)), x, 0).astype(np.uint8)
    x, y = np.concatenate([x, short]), np.tile([names.index(l) for l in languages], 2)
    weights = [*net.tables.values(), net.dense, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            batch, grads, at, pooled = x[rows], [], [], []
            for w in WIDTHS:
                r = net.responses(batch, w)
                at.append(r.argmax(1))
                pooled.append(np.take_along_axis(r, at[-1][:, None], 1)[:, 0])
            hidden = np.concatenate(pooled, 1)
            active = np.maximum(hidden, 0)
            error = softmax(active @ net.dense + net.bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (hidden > 0)
            for k, w in enumerate(WIDTHS):
                g, part = np.zeros_like(net.tables[w]), back[:, k * FILTERS : (k + 1) * FILTERS]
                for offset in range(w):
                    seen = np.take_along_axis(batch, at[k] + offset, 1)
                    np.add.at(g[offset], (seen, np.arange(FILTERS)[None]), part)
                grads.append(g)
            grads += [active.T @ error, error.sum(0)]
            step += 1
            for weight, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                weight -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, per_language: int = MAX_WINDOWS_PER_LANGUAGE) -> ByteNetwork:
    """Train on text and lang of ``labelled``: at most ``per_language`` windows of each language.

    The texts are picked by hash, and each gives one window from anywhere
    within it; copies of a text count once. They are ranked in PICK_BUCKETS
    parts first, so that one task gets at most PICK_BUCKETS * per_language of a
    language. Rows without text or lang are left out.
    """
    rows = labelled.filter("text is not null and lang is not null").select(
        "lang", "text", F.xxhash64("text").alias("_pick")
    )
    start = F.pmod("_pick", F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1))) + 1
    cut = rows.select("lang", "_pick", F.substring("text", start.cast("int"), F.lit(WINDOW_BYTES)).alias("window"))
    picked = cut.groupBy("lang", "_pick").agg(F.min("window").alias("window"))
    picked = picked.withColumn("_bucket", F.pmod("_pick", F.lit(PICK_BUCKETS)))
    for parts in (("lang", "_bucket"), ("lang",)):
        order = Window.partitionBy(*parts).orderBy("_pick")
        picked = picked.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_language)
    sample = picked.select("lang", "window").toPandas().sort_values(["lang", "window"])
    return train(sample["window"].tolist(), sample["lang"].tolist())


def _classified(net: ByteNetwork, pairs: tuple[np.ndarray, np.ndarray], texts: pd.Series) -> pd.DataFrame:
    """Language and score of each text; windows of many texts share a batch, long texts span several."""
    sums = np.zeros((len(texts), len(net.languages)))
    held: list[np.ndarray] = []
    owners: list[np.ndarray] = []
    waiting = 0

    def flush() -> None:
        nonlocal waiting
        windows, owner = np.concatenate(held), np.concatenate(owners)
        for i in range(0, len(windows), WINDOWS_AT_ONCE):
            part = windows[i : i + WINDOWS_AT_ONCE]
            np.add.at(sums, owner[i : i + WINDOWS_AT_ONCE], net.probabilities(part, pairs) * (part > 0).sum(1, keepdims=True))
        held.clear(), owners.clear()
        waiting = 0

    for i, text in enumerate(texts):
        windows = to_windows(text.encode("utf-8", "replace"))
        held.append(windows)
        owners.append(np.full(len(windows), i))
        waiting += len(windows)
        if waiting >= 64 * WINDOWS_AT_ONCE:
            flush()
    if held:
        flush()
    shares = sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)
    names = np.array(net.languages, dtype=object)
    return pd.DataFrame({"lang": names[shares.argmax(1)], "score": np.clip(shares.max(1), 0, 1)})


def language_of(net: ByteNetwork, text: str = "text") -> Column:
    """Struct of lang and score for each text; ``und`` and 0 for NULL, for texts without a letter and without training."""
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not net.languages:
        return nothing

    @F.pandas_udf("lang string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = net.byte_pairs()
        for texts in batches:
            yield _classified(net, pairs, texts)

    body = F.coalesce(F.col(text), F.lit(""))
    return F.when(body.rlike(r"\p{L}"), classify(body)).otherwise(nothing)
