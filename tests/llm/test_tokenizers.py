"""Token counts and alignments against the tokenizer libraries, on small made-up texts, odd ones included."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lexirank.llm import queries, token_alignment, token_counts

TEXTS = [
    "Der Fluss ist breit. Der Fluss ist tief.",
    "Der Fluss ist breit. Der Fluss ist tief.",
    None,
    "",
    " \n\t ",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "<s> </s> <0x0A> <unk>",
    "a block ▁ that looks like a space",
    "don't  'll 12345 ½ Σίσυφος İ é \x1c \x00  no-break　wide",
    "漢字とかな 😀👍🏽 " * 30,
    "x" * 5000,
    "many words " * 3000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Clashing and extra columns, an id twice and one missing."""
    rows = [(i if i != 8 else None, text, "x", i) for i, text in enumerate(TEXTS)] + [(3, "again", "y", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_a long").repartition(3)


def key(row):
    return str(row)


def test_token_counts_equal_the_library(docs):
    tokenizer = Tokenizer.from_file(path(queries.WORD_TOKENIZER))
    expected = []
    for r in docs.collect():
        text = r.text or ""
        expected.append((r.doc_id, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)))
    found = [tuple(r) for r in token_counts.count_tokens(docs, path(queries.WORD_TOKENIZER)).collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_token_counts_do_not_depend_on_the_blocks():
    with open(path(queries.WORD_TOKENIZER), encoding="utf-8") as file:
        counter = token_counts.PreTokenCounter(file.read())
    texts = [(text or "").encode() for text in TEXTS]
    apart = [n for block in token_counts.blocks(texts, 1) for n in counter.count(block)]
    assert apart == counter.count(texts).tolist()


def test_tokenizers_with_white_space_in_tokens_are_refused():
    with open(path(queries.BYTE_TOKENIZER), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="white space"):
            token_counts.PreTokenCounter(file.read())


def groups_by_hand(text, a, b, token_bytes):
    """The groups of ids and the pairs that end them, one text at a time."""
    text = text or ""
    whole = (" " + text).encode()
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    spelled = [[t[i] for i in own] for own, t in zip(ids, token_bytes)]
    if not text or any(b"".join(own) != whole for own in spelled):
        return 0, 0, "", []
    ends = [{end: i + 1 for i, end in enumerate(accumulate(map(len, own)))} for own in spelled]
    groups, links, before = [], [], (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        at = ends[0][end], ends[1][end]
        groups.append("|".join(",".join(map(str, own[i:j])) for own, i, j in zip(ids, before, at)))
        links.append((ids[0][at[0] - 1], ids[1][at[1] - 1]))
        before = at
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def test_alignment_equals_a_walk_over_each_text(docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 200)
    vocabularies = token_alignment.read_vocabularies(path(queries.BYTE_TOKENIZER), path(queries.PIECE_MODEL))
    encoders = token_alignment.Encoders(vocabularies)
    a = Tokenizer.from_file(path(queries.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=path(queries.PIECE_MODEL))
    token_bytes = encoders.bytes_a.to_pylist(), encoders.bytes_b.to_pylist()
    expected = [(r.doc_id, *groups_by_hand(r.text, a, b, token_bytes)) for r in docs.collect()]
    aligned = token_alignment.align_tokens(docs, vocabularies).cache()
    found = [(r.doc_id, r.n_a, r.n_b, r.groups, [divmod(link, token_alignment.PAIRS) for link in r.links]) for r in aligned.collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)
    assert sum(r[1] == 0 for r in found) == 3  # NULL, empty, and the text with a block for a space

    counts = Counter(link for row in expected for link in row[4])
    best = {}
    for (_, piece), n in counts.items():
        best[piece] = max(n, best.get(piece, 0))
    scores = [
        (row[0], len(row[4]), sum(counts[link] == best[link[1]] for link in row[4]), sum(counts[link] for link in row[4]))
        for row in expected
    ]
    scored = token_alignment.score_links(aligned, token_alignment.count_links(aligned))
    found = [(r.doc_id, r.n_links, r.n_best, r.count_sum) for r in scored.collect()]
    assert sorted(found, key=key) == sorted(scores, key=key)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, path(queries.WORD_TOKENIZER)).count() == 0
    vocabularies = token_alignment.read_vocabularies(path(queries.BYTE_TOKENIZER), path(queries.PIECE_MODEL))
    aligned = token_alignment.align_tokens(none, vocabularies)
    assert token_alignment.score_links(aligned, token_alignment.count_links(aligned)).count() == 0
