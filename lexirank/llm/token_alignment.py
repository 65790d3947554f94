"""How the tokens of two tokenizers line up over the same texts.

Both token sequences of a text spell the same bytes. Wherever a token of each
ends at the same byte, the two are linked, and the text is cut into groups there.
The work inside a task is Arrow columns: the tokens of many texts are one flat
list with the text of each as parent, running sums of their lengths give the
byte at which each ends, and a hash join on (text, end) finds the links. Each
partition counts its own links by pair of ids, and Spark adds these counts up.

Of two linked tokens, the bytes of one end with those of the other. So the
number of pairs has a bound that depends on the vocabularies alone, which makes
the table of counts small enough to be sent to every task.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
BLOCK_LINKS = 1 << 19
PAIRS = 1 << 20  # above every id, so that a * PAIRS + b stands for the pair (a, b)
END_BITS = 32  # a text has fewer than 2**31 bytes
#: How a byte-level tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 itself, then U+0100 and up for the rest."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Vocabularies(NamedTuple):
    """Both vocabularies, as sent to the tasks: the id of each byte-level token, and a SentencePiece model."""

    byte_level: dict[bytes, int]
    pieces: bytes


def read_vocabularies(byte_level_file: str, piece_file: str) -> Vocabularies:
    """Read a byte-level ``tokenizers`` JSON file and a SentencePiece model."""
    with open(byte_level_file, encoding="utf-8") as file:
        definition = json.load(file)
    model, letters = definition["model"], _byte_letters()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if definition["pre_tokenizer"]["type"] != "ByteLevel" or sorted(merged, key=model["vocab"].get) != merged:
        raise ValueError("not a byte-level tokenizer whose ids follow the order of its merges")
    added = {t["content"] for t in definition["added_tokens"]}  # their strings inside a text are plain text
    tokens = {bytes(letters[c] for c in name): i for name, i in model["vocab"].items() if name not in added}
    with open(piece_file, "rb") as file:
        return Vocabularies(tokens, file.read())


class Side(NamedTuple):
    """The tokens of a block of texts in one flat list: their ids, the text of each, and the byte at which each ends."""

    ids: pa.Array
    texts: pa.Array
    ends: pa.Array


class Encoders:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, vocabularies: Vocabularies):
        self.byte_level = tiktoken.Encoding("", pat_str=SPLIT, mergeable_ranks=vocabularies.byte_level, special_tokens={})
        names = {i: name for name, i in vocabularies.byte_level.items()}
        self.bytes_a = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary())
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
        self.bytes_b = pa.array([self._piece_bytes(i) for i in range(self.pieces.vocab_size())], pa.binary())

    def _piece_bytes(self, i: int) -> bytes:
        name = self.pieces.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()

    def encode_a(self, texts: list[str]) -> pa.Array:
        """The ids of each text with a space before it."""
        return pa.array([self.byte_level.encode_ordinary(" " + text) for text in texts], pa.list_(pa.int32()))

    def encode_b(self, texts: list[str]) -> pa.Array:
        return pa.array(self.pieces.encode(texts, num_threads=1), pa.list_(pa.int32()))


def spelled(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """The joined bytes of each list of ids."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b"")


def side(ids: pa.Array, token_bytes: pa.Array) -> Side:
    """Flattens lists of ids; the running sum of the token lengths starts anew with every text."""
    flat, texts = pc.list_flatten(ids), pc.list_parent_indices(ids)
    running = pc.cumulative_sum(pc.binary_length(token_bytes).take(flat).cast(pa.int64()))
    before = np.concatenate([[0], running])[ids.offsets.to_numpy()[:-1]]  # bytes of all earlier texts
    return Side(flat, texts, pc.subtract(running, pa.array(before, pa.int64()).take(texts)))


def common_ends(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """The places in both flat lists of all tokens that end together, in order."""
    key = lambda s: pc.add(pc.shift_left(s.texts.cast(pa.int64()), END_BITS), s.ends)
    places = lambda s, name: pa.table({"end": key(s), name: np.arange(len(s.ids))})
    met = places(a, "a").join(places(b, "b"), "end", join_type="inner", use_threads=False)
    return np.sort(met["a"].to_numpy()), np.sort(met["b"].to_numpy())  # both rise with the text and the end


def _joined_ids(s: Side, last: np.ndarray) -> pa.Array:
    """The ids of each group as text, with commas; ``last`` holds the place of the last token of each group."""
    offsets = pa.array(np.concatenate([[0], last + 1]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, s.ids.cast(pa.string())), ",")


def align_block(encoders: Encoders, texts: list[str]) -> pa.Table:
    """n_a, n_b, groups and links of each text, see :func:`align_tokens`."""
    ids_a, ids_b = encoders.encode_a(texts), encoders.encode_b(texts)
    whole = pa.array([(" " + text).encode() if text else b"" for text in texts], pa.binary())
    same = pc.and_(pc.equal(spelled(ids_a, encoders.bytes_a), whole), pc.equal(spelled(ids_b, encoders.bytes_b), whole))
    rows = np.flatnonzero(same)
    ids_a, ids_b = ids_a.take(rows), ids_b.take(rows)
    a, b = side(ids_a, encoders.bytes_a), side(ids_b, encoders.bytes_b)
    at_a, at_b = common_ends(a, b)
    # Every text ends with a link, so no group reaches from one text into the next.
    groups = pc.binary_join_element_wise(_joined_ids(a, at_a), _joined_ids(b, at_b), "|")
    links = pc.add(pc.multiply(a.ids.take(at_a).cast(pa.int64()), PAIRS), b.ids.take(at_b))
    ends = np.zeros(len(texts), np.int64)
    ends[rows] = np.bincount(a.texts.take(at_a), minlength=len(rows))
    offsets = pa.array(np.concatenate([[0], np.cumsum(ends)]), pa.int32())
    counts = lambda ids: pa.array(np.bincount(rows, pc.list_value_length(ids), len(texts)).astype(np.int64))
    return pa.table({
        "n_a": counts(ids_a),
        "n_b": counts(ids_b),
        "groups": pc.binary_join(pa.ListArray.from_arrays(offsets, groups), ";"),
        "links": pa.ListArray.from_arrays(offsets, links),
    })


def _blocks(sizes: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of ranges whose sizes add up to at most ``limit``; a larger row stands alone."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, end - first
        first = end


def align_tokens(docs: DataFrame, vocabularies: Vocabularies, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, n_a, n_b, groups and links.

    a is the byte-level tokenizer, given the text with a space before it, and b
    the SentencePiece model, which adds that space itself. groups lists the ids of
    each group, such as ``17,4|301;9|22,7``. links holds the pair of ids that ends
    each group, as a * PAIRS + b. Texts that are NULL or empty, and those whose tokens don't
    spell them exactly (a text with U+2581, for one), have no tokens: zeros, an
    empty string and an empty array. Repeated rows and rows without an id are
    aligned like all others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders(shared.value)
        for batch in batches:
            texts = batch.column("text")
            for block in _blocks(pc.binary_length(texts), BLOCK_BYTES):
                table = align_block(encoders, texts.slice(*block).to_pylist())
                table = table.add_column(0, "id", [batch.column("id").slice(*block)])
                yield from table.combine_chunks().to_batches()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["id"]
    aligned = rows.mapInArrow(align, f"id {kind}, n_a long, n_b long, groups string, links array<long>")
    return aligned.withColumnRenamed("id", id_col)


def _link_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(pc.list_value_length(batch.column("links")), BLOCK_LINKS):
            yield batch.slice(*block)


def count_links(aligned: DataFrame) -> DataFrame:
    """pair and n: how many links of all documents hold each pair of ids."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in _link_blocks(batches):
            pairs = pc.list_flatten(batch.column("links"))
            own = pa.table({"pair": pairs, "n": np.ones(len(pairs), np.int64)})
            summed = pa.concat_tables([total, own]).group_by("pair", use_threads=False).aggregate([("n", "sum")])
            total = summed.select(["pair", "n_sum"]).rename_columns(["pair", "n"])
        yield from total.combine_chunks().to_batches()

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds n_links, n_best and count_sum to aligned documents.

    count_sum adds up the counts of a document's links, and n_best counts the
    links whose pair is the most frequent one of its b token (ties included).
    """
    most = F.max("n").over(Window.partitionBy(F.col("pair") % PAIRS))
    table = counts.select("pair", "n", (F.col("n") == most).cast("long").alias("best")).toArrow()  # bounded by the vocabularies
    shared = aligned.sparkSession.sparkContext.broadcast(table)
    schema = aligned.drop("links").schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _link_blocks(batches):
            lists = batch.column("links")
            own = pa.table({"row": pc.list_parent_indices(lists), "pair": pc.list_flatten(lists)})
            found = own.join(shared.value, "pair", join_type="inner", use_threads=False)
            row = found["row"].to_numpy()
            add = lambda values: pa.array(np.bincount(row, values, len(batch)).astype(np.int64))
            kept = [(name, batch.column(name)) for name in batch.schema.names if name != "links"]
            sums = [("n_links", add(None)), ("n_best", add(found["best"])), ("count_sum", add(found["n"]))]
            yield pa.RecordBatch.from_pydict(dict(kept + sums))

    return aligned.mapInArrow(score, schema)
