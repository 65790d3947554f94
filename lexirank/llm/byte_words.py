"""Hashes of the words of many texts at once, computed in numpy over their bytes.

A word is a run of bytes other than blanks, tabs and line breaks (U+0020,
U+0009 to U+000D); A to Z count as a to z. All texts of a batch are joined
into one buffer, and every word's polynomial hash is read off a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BUFFER_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of the first text, hashes of all words, first word of each text and the end) per buffer.

    A buffer holds whole texts, several short ones or one long one.
    """
    forward = backward = np.empty(0, np.uint64)
    held: list[bytes] = []
    start = size = 0
    for i in range(len(texts) + 1):
        if held and (i == len(texts) or size > BUFFER_BYTES):
            ends = np.cumsum([len(t) + 1 for t in held])
            data = np.frombuffer(b"\n".join(held) + b"\n", np.uint8)
            if len(forward) <= len(data):
                forward = _powers(_BASE, len(data) + 1)
                backward = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
            space = _SPACE[data]
            edges = np.flatnonzero(np.diff(space, prepend=True))
            first, last = edges[::2], edges[1::2]
            running = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTE[data] * forward[: len(data)], out=running[1:])
            hashes = mix((running[last] - running[first]) * backward[first])
            yield start, hashes, np.searchsorted(first, np.concatenate([[0], ends]))
            held, size, start = [], 0, i
        if i < len(texts):
            text = (texts[i] or "").encode("utf-8", "replace")
            held.append(text)
            size += len(text)
