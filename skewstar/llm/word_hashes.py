"""Hashes of the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text handled at once, and how many of them two parts of a long text share at least.
PART_BYTES, SHARED_BYTES = 1 << 19, 1 << 13


def _fold() -> np.ndarray:
    """Each byte lower-cased if it belongs to a word, else 0."""
    return np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b >= 128) for b in range(256)], dtype=np.uint64)


class WordHasher:
    """Finds the words of UTF-8 text and their 64-bit hashes, all at once.

    A word's hash is a polynomial of its bytes, read from running sums.
    ``size`` is the most bytes that a text may have.
    """

    def __init__(self, size: int):
        base = 0x9E3779B97F4A7C15
        self.fold = _fold()
        self.powers = np.cumprod(np.full(size, base, dtype=np.uint64))
        self.inverse = np.cumprod(np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64))

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(hashes, starts, ends)`` of the words in order."""
        folded = self.fold[np.frombuffer(text, dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(folded > 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(folded * self.powers[: len(folded)])))
        return (sums[ends] - sums[starts]) * self.inverse[starts], starts, ends


def parts_of(texts: list[bytes | None], part: int, shared: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Texts joined by spaces to parts of at most ``2 * part + shared`` bytes,
    with the row and start of each piece.  Pieces of a long text overlap by
    ``shared`` bytes, so a passage of that length is whole in one."""
    pieces, rows, starts, size = [], [], [], 0
    for row, text in enumerate(texts):
        at, text = 0, text or b""
        while True:
            end = text.rfind(b" ", at + shared, at + part) if len(text) - at > part else len(text)
            end = at + part if end < 0 else end
            pieces.append(text[at:end])
            rows.append(row)
            starts.append(size)
            size += end - at + 1
            if size >= part:
                yield b" ".join(pieces), np.array(rows), np.array(starts)
                pieces, rows, starts, size = [], [], [], 0
            if end == len(text):
                break
            at = max(text.rfind(b" ", at, end - shared), end - 2 * shared, at + 1)
    if pieces:
        yield b" ".join(pieces), np.array(rows), np.array(starts)
