"""Benchmark decontamination by latent semantic retrieval.

1. Words are hashed to features and weighted by TF-IDF over the whole corpus.
2. A randomised singular value decomposition of passages yields the latent
   axes in one distributed pass: each partition returns its share of (A'A)R for a
   random R, and the sum is a matrix of fixed size. All documents take part.
3. Every passage of every document is compared with the passages of the
   benchmark by cosine in the latent space. The cosine asked for is low, so
   that paraphrases with 60 % of an item's words pass; candidates with too few
   of its rare words to share that much are dropped at once.
4. The candidates are checked on their words: the longest common subsequence
   with the benchmark item must cover most of it, or a good part of it and
   its answer, which catches paraphrases. Items without an answer long enough
   to tell them apart are recognised by their rare words instead.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.byte_words import word_hashes
from lexirank.session import stable

FEATURES = 1 << 13
AXES = 128
PASSAGE = 32  # words
BLOCK = 16  # words; the axes are learned from blocks
STEP = 8  # words from one passage of a document to the next
ITEM_STEP = 4
COSINE = 0.3
COPIED = 0.8
PARAPHRASED = 0.6
RARE_FOUND = 0.3
MIN_ANSWER = 3  # words
ITEMS_AT_ONCE = 2_000
REMEMBERED_WORDS, REMEMBERED_BYTES = 300_000, 60
_PAD = FEATURES
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_MARKS = string.punctuation.encode()
_MARKS = string.punctuation + "¿¡«»“”„‘’…–—"


def _features(texts: list[str]) -> Iterator[np.ndarray]:
    for _, hashes, starts in word_hashes(texts):
        ids = (hashes >> np.uint64(64 - 13)).astype(np.uint16)
        for first, end in zip(starts[:-1], starts[1:]):
            yield ids[first:end]


def hashed_words(docs: DataFrame) -> DataFrame:
    """id and words: the feature of each word of the text, two bytes each."""

    @F.pandas_udf("binary")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([f.tobytes() for f in _features(texts.tolist())])

    return docs.select("id", convert("text").alias("words"))


def _blocks(rows: Iterable[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(blocks of ``size`` features, row of each block); the last block of a row is padded."""
    parts, owners = [], []
    for i, words in enumerate(rows):
        n = -(-len(words) // size)
        parts.append(np.concatenate([words, np.full(n * size - len(words), _PAD, np.uint16)]))
        owners.append(np.full(n, i))
    blocks = np.sort(np.concatenate(parts).reshape(-1, size), 1)
    blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = _PAD  # a word counts once, however often it is repeated
    return blocks, np.concatenate(owners)


def _sums(blocks: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each block, the sum of its features' rows of ``table``."""
    total = table.take(blocks[:, 0], 0)
    for k in range(1, blocks.shape[1]):
        total += table.take(blocks[:, k], 0)
    return total


def word_weights(words: DataFrame) -> np.ndarray:
    """The inverse frequency of each feature over all words of the corpus; the padding feature weighs nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for row in batch["words"]:
                total += np.bincount(np.frombuffer(row, np.uint16), minlength=FEATURES)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"feature": used, "n": total[used]})

    counts = words.select("words").mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    total = np.zeros(FEATURES)
    for r in counts.collect():  # at most FEATURES rows
        total[r.feature] = r.n
    return np.append(np.log((total.sum() + FEATURES) / (total + 1)), 0).astype(np.float32)


def latent_axes(words: DataFrame, weights: np.ndarray, seed: int = 3) -> np.ndarray:
    """Maps features to latent coordinates, scaled so that each axis counts alike."""
    start = np.random.default_rng(seed).normal(size=(FEATURES + 1, AXES)).astype(np.float32)
    weighted, squares = start * weights[:, None], weights[:, None] ** 2
    columns = [f"c{i}" for i in range(AXES)]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, AXES), np.float32)
        for batch in batches:
            blocks, _ = _blocks((np.frombuffer(row, np.uint16) for row in batch["words"]), BLOCK)
            for i in range(0, len(blocks), 4096):
                part = blocks[i : i + 4096]
                sums = _sums(part, weighted) / np.maximum(_sums(part, squares), 1e-9)  # passages of length 1
                order = np.argsort(part, axis=None, kind="stable")
                features = part.ravel()[order]
                firsts = np.flatnonzero(np.diff(features, prepend=-1))
                total[features[firsts]] += np.add.reduceat(sums.take(order // BLOCK, 0), firsts, 0)
        used = np.flatnonzero(total[:FEATURES].any(1))
        yield pd.DataFrame(total[used] * weights[used, None], columns=columns).assign(feature=used)

    # Every task returns a matrix of fixed size, so small input files share a task.
    tasks = 4 * words.sparkSession.sparkContext.defaultParallelism
    partial = words.select("words").coalesce(tasks).mapInPandas(project, ", ".join(f"{c} float" for c in columns) + ", feature int")
    summed = partial.groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()  # at most FEATURES rows
    image = np.zeros((FEATURES, AXES))
    image[summed["feature"].to_numpy(int)] = summed[columns].to_numpy(float)
    # A'A is close to image (R' image)^-1 image', whose eigenvectors and values follow from one small decomposition.
    core = start[:FEATURES].T.astype(float) @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-9 * max(values.max(), 1e-12)
    axes, sizes, _ = np.linalg.svd(image @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    table = axes * weights[:FEATURES, None] / np.maximum(sizes, 1e-9)
    return np.vstack([table, np.zeros((1, table.shape[1]))]).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def item_passages(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(latent vectors of overlapping passages, index of the item of each).

    A short item fills only part of the document passage that holds it, which
    lowers the cosine by the root of that part; its vector is made longer by
    as much, so that one threshold serves all.
    """
    vectors, owners, filled = [], [], []
    for i, words in enumerate(_features(texts)):
        for start in range(0, max(len(words) - PASSAGE, 0) + ITEM_STEP, ITEM_STEP):
            if len(part := words[start : start + PASSAGE]):
                vectors.append(table[np.unique(part)].sum(0))
                owners.append(i)
                filled.append(len(part) / (PASSAGE))
    unit = _unit(np.array(vectors, np.float32).reshape(-1, table.shape[1]))
    return unit / np.sqrt(np.array(filled, np.float32)).reshape(-1, 1), np.array(owners, int)


def _plain(text: str) -> list[str]:
    """The words of a text without case and outer punctuation; their number is that of the hashed words."""
    return [w.strip(_MARKS) for w in _WORD.findall(text.casefold())]


class Item(NamedTuple):
    """A benchmark item as the word check needs it."""

    item_id: int
    words: list[str]
    rare: list[str]  # the rarer half of the words, in order
    proof: list[str]  # what a paraphrase must hold in order: the answer, or else the rare words
    proof_share: float  # the part of it that must be found


def read_item(item_id: int, text: str, answer: str, weights: np.ndarray) -> Item:
    words, reply = _plain(text), _plain(answer)
    features = next(_features([text]))
    rarest = np.argsort(-weights[features], kind="stable")[: (len(words) + 1) // 2]
    rare = [words[i] for i in np.sort(rarest)]
    if len(reply) >= MIN_ANSWER and reply != words:
        return Item(item_id, words, rare, reply, 1.0)
    return Item(item_id, words, rare, rare, RARE_FOUND)


class WordNumbers(dict):
    """The number of each UTF-8 word as it is written, or -1; found by its plain form once and then remembered."""

    def __init__(self, plain: dict[str, int]):
        super().__init__()
        self.plain = plain

    def __missing__(self, word: bytes) -> int:
        # ASCII marks can be taken off the bytes, which is faster; most words need no more.
        bare = word.strip(_ASCII_MARKS)
        plain = bare.lower().decode() if bare.isascii() else bare.decode().casefold().strip(_MARKS)
        number = self.plain.get(plain, -1)
        if len(self) < REMEMBERED_WORDS and len(word) <= REMEMBERED_BYTES:
            self[word] = number
        return number


class RareWords:
    """Tells which candidates have too few of an item's rare words nearby to share PARAPHRASED of all its words."""

    def __init__(self, items: list[Item]):
        owners: dict[str, list[int]] = {}
        for k, item in enumerate(items):
            for word in set(item.rare):
                owners.setdefault(word, []).append(k)
        self.number = WordNumbers({word: i for i, word in enumerate(owners)})
        self.owners = np.array([k for own in owners.values() for k in own], np.int64)
        self.ends = np.cumsum([0, *map(len, owners.values())])
        self.lengths = np.array([len(item.words) for item in items], np.int64)
        # Even if all other words are shared, the rest must come from the rare ones.
        others = self.lengths - [len(item.rare) for item in items]
        self.needed = np.maximum(np.ceil(PARAPHRASED * self.lengths - 1e-9).astype(int) - others, 1)

    def places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(sorted keys item * number of words + place of all rare words, first word of each text and the end)."""
        numbers = [np.array([self.number[w] for w in text.encode().split()], np.int64) for text in texts]
        starts = np.cumsum([0, *map(len, numbers)])
        words = np.concatenate(numbers)
        at = np.flatnonzero(words >= 0)
        first, n = self.ends[words[at]], np.diff(self.ends)[words[at]]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.sort(self.owners[np.repeat(first, n) + within] * starts[-1] + np.repeat(at, n)), starts

    def enough(self, keys: np.ndarray, starts: np.ndarray, rows: np.ndarray, items: np.ndarray, at: np.ndarray) -> np.ndarray:
        reach, base = self.lengths[items], items * starts[-1]
        low = np.maximum(starts[rows] + at - reach, starts[rows])
        high = np.minimum(starts[rows] + at + PASSAGE + reach, starts[rows + 1])
        return np.searchsorted(keys, base + high) - np.searchsorted(keys, base + low) >= self.needed[items]


def candidates(texts: list[str], table: np.ndarray, queries: np.ndarray, owners: np.ndarray, rare: RareWords) -> np.ndarray:
    """Rows (text, item, first word) of the passages whose cosine with a passage of an item is at least COSINE."""
    blocks, rows = _blocks(_features(texts), STEP)
    keys, starts = rare.places(texts)
    firsts, found = np.searchsorted(rows, rows), [np.empty((0, 3), int)]
    more = PASSAGE // STEP - 1
    for i in range(0, len(blocks), 2048):
        own = rows[i : i + 2048 + more]
        sums = _sums(blocks[i : i + 2048 + more], table)
        passages = sums[:2048].copy()
        for k in range(1, more + 1):
            follows = np.flatnonzero(own[k:][:2048] == own[:-k][:2048])
            passages[follows] += sums[follows + k]
        at, query = np.divmod(np.flatnonzero(_unit(passages) @ queries.T >= COSINE), len(queries))
        hits = np.stack([rows[i + at], owners[query], (i + at - firsts[i + at]) * STEP], 1)
        found.append(hits[rare.enough(keys, starts, *hits.T)])
    return np.unique(np.concatenate(found), axis=0)


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one big-number step per word of ``b``."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        matched = row & places.get(word, 0)
        row = (row + matched | row - matched) & full
    return len(a) - row.bit_count()


def leaked_share(text_words: list[str], item: Item, places: Iterable[int]) -> tuple[bool, float, bool]:
    """(whether the item is there, largest part of its words found in order near a place, whether its proof is there too)."""
    best = (False, 0.0, False)
    for place in places:
        near = text_words[max(0, place - len(item.words)) : place + PASSAGE + len(item.words)]
        here = set(near)
        if sum(word in here for word in item.words) < PARAPHRASED * len(item.words):
            continue  # a common subsequence can't be longer than this
        share = common_subsequence(item.words, near) / len(item.words)
        if share >= PARAPHRASED:
            proven = common_subsequence(item.proof, near) >= item.proof_share * len(item.proof)
            best = max(best, (share >= COPIED or proven, share, proven))
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: the id, item_id, share and answer_found.

    ``benchmark`` has item_id and text, and may have an answer; else the last
    sentence of the text stands for it. If that has fewer than MIN_ANSWER words
    or is the whole text, answer_found tells whether RARE_FOUND of the item's
    rare words were found in order. Items are searched in blocks, each against
    all documents. Texts and items that are NULL or without words
    match nothing, and rows without an id are not reported. No documents or no
    items give no rows.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).filter(
        "id is not null"
    )
    words = stable(hashed_words(source))
    weights = word_weights(words)
    table = latent_axes(words, weights)
    answer = F.col("answer") if "answer" in benchmark.columns else F.regexp_extract("text", r"([^.!?]+[.!?]*)\s*$", 1)
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text", answer.alias("answer"))
    found = spark.createDataFrame([], "id long, item_id long, share double, answer_found boolean")
    if not table.shape[1]:
        items = items.limit(0)  # no words, nothing to find
    block: list = []

    def search() -> DataFrame:
        wanted = [read_item(r.item_id, r.text, r.answer or "", weights) for r in block]
        queries, owners = item_passages([r.text for r in block], table)
        rare = RareWords(wanted)

        def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, texts, out = batch["id"].tolist(), batch["text"].tolist(), []
                hits = candidates(texts, table, queries, owners, rare).tolist()
                for row, own in groupby(hits, itemgetter(0)):
                    split = _plain(texts[row])
                    for k, places in groupby(own, itemgetter(1)):
                        leaked, share, proven = leaked_share(split, wanted[k], [at for _, _, at in places])
                        if leaked:
                            out.append((ids[row], wanted[k].item_id, share, proven))
                yield pd.DataFrame(out, columns=["id", "item_id", "share", "answer_found"])

        return source.mapInPandas(check, found.schema)

    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            found = found.unionByName(stable(search()))
            block.clear()
    if block:
        found = found.unionByName(search())
    return found.groupBy(F.col("id").alias(id_col), "item_id").agg(
        F.max("share").alias("share"), F.max("answer_found").alias("answer_found")
    )
