"""Token counts of whole texts, without encoding the texts.

For each block of documents the words are counted per document, and every
distinct word is cut into the tokenizer's pre-tokens. Each distinct pre-token of
the block is counted in tokens once; these counts are joined to the
frequencies of every document and summed. No token ids are kept, and nothing is
shuffled: counting a pre-token again in another block is cheaper than sending it
across the cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_BYTES = 1 << 24
WORDS_AT_ONCE = 1_000


class PreTokenCounter:
    """Counts the tokens of many texts with a tokenizer that drops white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        one_by_one = [p for word in ("It's", "(so)") for _, p in self.pre_tokens([word])]
        if [p for _, p in self.pre_tokens(["It's", "(so)"])] != one_by_one or any(len(m.split()) != 1 for m in self.marks):
            raise ValueError("tokens of this tokenizer hold white space; words can't be counted one by one")

    def pre_tokens(self, words: list[str]) -> Iterator[tuple[int, str]]:
        """(index of the word, pre-token) for all pre-tokens of the words, in order."""
        text = " ".join(words)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        lengths = [len(word) + 1 for word in text.split(" ")]
        if len(lengths) > len(words) > 1:  # a word holds white space of another kind, such as a no-break space
            return ((i, part) for i, word in enumerate(words) for _, part in self.pre_tokens([word]))
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        if len(words) == 1:
            return ((0, part) for part, _ in found)
        owners = np.searchsorted(np.cumsum(lengths), [start for _, (start, _) in found], "right")
        return zip(owners.tolist(), (part for part, _ in found))

    def _per_word(self, words: list[str], marked: bool) -> np.ndarray:
        """The number of tokens of each word. Words that hold an added token, such as ``<|endoftext|>``, are encoded whole."""
        model, known = self.tokenizer.model, {}
        out = [0] * len(words)
        for first in range(0, len(words), WORDS_AT_ONCE):
            for i, part in self.pre_tokens(words[first : first + WORDS_AT_ONCE]):
                n = known.get(part)
                if n is None:
                    n = known[part] = len(model.tokenize(part))
                out[first + i] += n
        if marked:
            for i, word in enumerate(words):
                if any(mark in word for mark in self.marks):
                    out[i] = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return np.array(out, np.int64)

    def count(self, texts: list[bytes]) -> np.ndarray:
        """The number of tokens of each UTF-8 text of a block."""
        # bytes.split() cuts at blanks, tabs and line breaks only; all of them are white space to every tokenizer.
        frequencies = [Counter(text.split()) for text in texts]
        number: dict[bytes, int] = {}
        for own in frequencies:
            for word in own:
                number.setdefault(word, len(number))
        marked = any(mark.encode() in text for mark in self.marks for text in texts)
        pieces = self._per_word([word.decode() for word in number], marked)
        places = (np.fromiter(map(number.__getitem__, own), np.int64, len(own)) for own in frequencies)
        times = (np.fromiter(own.values(), np.int64, len(own)) for own in frequencies)
        return np.array([pieces[at] @ n for at, n in zip(places, times)], np.int64)


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Whole texts in order, up to ``limit`` bytes at a time; a longer text stands alone."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, n_bytes (UTF-8) and n_tokens of the whole text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the machine that calls
    this; its content is sent to the tasks. Begin and end tokens aren't added. NULL counts as an empty
    text, which has no tokens. Rows without an id and repeated rows are counted like all others.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PreTokenCounter(definition.value)
        for texts in batches:
            parts = [counter.count(block) for block in blocks(texts.tolist())]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0, np.int64))

    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(
        F.col(id_col), F.octet_length(body).cast("long").alias("n_bytes"), count(body).alias("n_tokens")
    )
