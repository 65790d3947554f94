"""Encoding texts into the pieces of a SentencePiece model, and decoding them.

No piece spans the end of a word, so words can be encoded one by one. The
frequent words of the corpus are encoded once, as tables: all their substrings
up to the longest piece are joined with the piece table, the edges found are
grouped by word, and a fold over the word picks its pieces. That dictionary has
a fixed number of entries and is sent to every task. Rarer words are encoded
where they occur, by the same rule, so no text is shuffled.

The model merges neighbouring pieces by score (byte-pair encoding), so the
fold applies the best merge at each step. Characters outside the model become
bytes, and decoding gives back the text exactly.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A word with the spaces before it, split where letters meet other characters.
_FIGURES = r"\d_²³¹¼½¾⁰-₟"
UNIT = rf"{SPACE}*[^\W{_FIGURES}]+|{SPACE}*(?:[^\w{SPACE}]|[{_FIGURES}])+|{SPACE}+"
DICTIONARY_WORDS = 30_000
DICTIONARY_LENGTH = 24
TEXTS_AT_ONCE = 100
REMEMBERED = 100_000  # words of up to DICTIONARY_LENGTH characters


@dataclass
class Pieces:
    """The pieces of a model in id order, and the score of each piece that merges can give."""

    names: list[str]
    scores: dict[str, float]
    ids: dict[str, int]
    first_byte: int


def read_pieces(model_file: str) -> Pieces:
    """Read a byte-pair model with byte fallback and without text normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    plain = [i for i in range(len(names)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    across = [names[i] for i in plain if len(re.findall(UNIT, names[i])) > 1]
    if across or "<0x00>" not in names:
        raise ValueError(f"pieces span words or bytes are missing: {across[:5]}")
    return Pieces(
        names, {names[i]: model.get_score(i) for i in plain}, {names[i]: i for i in plain}, names.index("<0x00>")
    )


def frequent_words(docs: DataFrame, text: str = "text", limit: int = DICTIONARY_WORDS) -> DataFrame:
    """The ``limit`` most frequent words (column word) of at most DICTIONARY_LENGTH characters."""
    marked = F.concat(F.lit(SPACE), F.replace(F.col(text), F.lit(" "), F.lit(SPACE)))
    words = docs.select(F.explode(F.regexp_extract_all(marked, F.lit(f"{SPACE}*[\\p{{L}}]+"), F.lit(0))).alias("word"))
    counted = words.filter(F.length("word") <= DICTIONARY_LENGTH).groupBy("word").count()
    return counted.orderBy(F.desc("count"), "word").limit(limit).select("word")


def lattice(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Per word, a map from each of its substrings that is a piece to the score of the piece."""
    spark = words.sparkSession
    table = spark.createDataFrame(pd.DataFrame({"piece": list(pieces.scores), "score": list(pieces.scores.values())}))
    longest = max(map(len, pieces.scores), default=1)
    starts = words.distinct().select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("at") + 1))
    edges = starts.select("word", "at", F.explode(lengths).alias("n")).select(
        "word", F.substring("word", F.col("at"), F.col("n")).alias("piece")
    )
    found = edges.distinct().join(F.broadcast(table), "piece")  # the piece table has a fixed size
    return found.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("piece", "score"))).alias("edges"))


def fold_merges(word: str = "word", edges: str = "edges") -> Column:
    """The pieces of a word: of all neighbours that join to a piece, the best-scored, leftmost pair is joined, again and again."""

    def step(parts: Column, _: Column) -> Column:
        joined = F.transform(
            F.slice(parts, F.lit(1), F.size(parts) - 1),
            lambda p, i: F.struct(
                F.try_element_at(F.col(edges), F.concat(p, F.get(parts, i + 1))).alias("score"), (-i).alias("at")
            ),
        )
        best = F.array_max(F.filter(joined, lambda j: j["score"].isNotNull()))
        i = -best["at"]
        merged = F.concat(
            F.slice(parts, F.lit(1), i), F.array(F.concat(F.get(parts, i), F.get(parts, i + 1))),
            F.slice(parts, i + 3, F.size(parts)),
        )
        return F.coalesce(merged, parts)

    return F.aggregate(F.sequence(F.lit(1), F.length(word)), F.split(word, ""), step)


def merge(word: str, scores: dict[str, float]) -> list[str]:
    """The same merges for one word of any length, with a queue of the joins that are possible."""
    parts: list[str | None] = list(word)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue: list[tuple[float, int, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(parts) and (joined := parts[i] + parts[after[i]]) in scores:
            heapq.heappush(queue, (-scores[joined], i, joined))

    for i in range(len(parts) - 1):
        offer(i)
    while queue:
        _, i, joined = heapq.heappop(queue)
        if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != joined:
            continue
        gone = after[i]
        parts[i], parts[gone], after[i] = joined, None, after[gone]
        if after[i] < len(parts):
            before[after[i]] = i
        offer(i)
        offer(before[i])
    return [p for p in parts if p is not None]


def _to_ids(parts: list[str], pieces: Pieces) -> list[int]:
    out: list[int] = []
    for p in parts:
        if p in pieces.ids:
            out.append(pieces.ids[p])
        else:
            out += [pieces.first_byte + b for b in p.encode("utf-8", "replace")]
    return out


def encode_texts(texts: list[str], known: dict[str, list[int]], recent: dict[str, list[int]], pieces: Pieces) -> list[np.ndarray]:
    """The piece ids of each text. ``recent`` remembers short words that ``known`` lacks."""
    units, rows = re.compile(UNIT), []
    for body in texts:
        ids: list[int] = []
        for unit in units.findall(SPACE + body.replace(" ", SPACE)) if body else ():
            own = known.get(unit) or recent.get(unit)
            if own is None:
                own = _to_ids(merge(unit, pieces.scores), pieces)
                if len(unit) <= DICTIONARY_LENGTH:
                    if len(recent) >= REMEMBERED:
                        recent.clear()
                    recent[unit] = own
            ids += own
        rows.append(np.array(ids, np.int32))
    return rows


def piece_bytes(pieces: Pieces) -> list[bytes]:
    """What each piece stands for. Control pieces stand for nothing."""
    names = [b""] * len(pieces.names)
    for name, i in pieces.ids.items():
        names[i] = name.replace(SPACE, " ").encode()
    for b in range(256):
        names[pieces.first_byte + b] = bytes([b])
    return names


def decode_pieces(ids: Iterable[int], names: list[bytes]) -> str:
    """The text of piece ids; ids outside the model give nothing."""
    return b"".join([names[i] for i in ids if 0 <= i < len(names)]).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, pieces (array<int>) and restored (whether they decode to the text) of every row.

    The frequent words of ``docs`` are encoded beforehand. NULL and empty texts give an empty array.
    """
    table = lattice(frequent_words(docs, text_col), pieces).select("word", fold_merges().alias("parts"))
    known = {r.word: _to_ids(r.parts, pieces) for r in table.collect()}  # at most DICTIONARY_WORDS rows
    shared = docs.sparkSession.sparkContext.broadcast((known, pieces))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = shared.value
        recent, names = {}, piece_bytes(pieces)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):  # so that few encoded texts are held at a time
                part = batch.slice(first, TEXTS_AT_ONCE)
                texts = part.column("text").to_pylist()
                rows = encode_texts(texts, known, recent, pieces)
                restored = [decode_pieces(ids.tolist(), names) == text for ids, text in zip(rows, texts)]
                yield pa.RecordBatch.from_pydict(
                    {"id": part.column("id"), "pieces": pa.array(rows, pa.list_(pa.int32())), "restored": restored}
                )

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    encoded = rows.mapInArrow(encode, f"id {dict(rows.dtypes)['id']}, pieces array<int>, restored boolean")
    return encoded.withColumnRenamed("id", id_col)


def decoder(docs: DataFrame, pieces: Pieces):
    """A function from a column of piece ids to the text."""
    shared = docs.sparkSession.sparkContext.broadcast(piece_bytes(pieces))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([decode_pieces(row, shared.value) for row in rows])

    return lambda column: decode(F.coalesce(column, F.array().cast("array<int>")))
