"""Tokens of two tokenizers on the same bytes of texts.

A text is cut only where a space follows another character.  Neither kind of
tokenizer joins characters across such a cut, so the words between cuts are
encoded one by one and remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skewstar.llm.tokens import BYTE_LETTERS, PRINTABLE

LETTER_BYTES = {chr(byte): byte for byte in PRINTABLE} | {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The space before each word, if words are divided by more than single spaces.
CUT = re.compile(r"(?<=\S) (?= *[^ ])")
WIDE_SPACE = re.compile(r"\s |\s\Z")
#: Words remembered before starting afresh, and the longest one remembered.
MOST_WORDS, LONGEST_WORD = 500_000, 100


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers, by an encoder and the bytes
    of its tokens.  Words are encoded with the space before them; None stands
    for one whose tokens don't give back its bytes."""

    def __init__(self, encode: Callable[[str], list[int]], token_bytes: dict[int, bytes]):
        super().__init__()
        self.encode, self.token_bytes = encode, token_bytes
        self.sizes = np.zeros(max(token_bytes) + 1, np.int64)
        self.sizes[list(token_bytes)] = list(map(len, token_bytes.values()))

    def __missing__(self, word: str) -> bytes | None:
        ids = self.encode(word)
        whole = b"".join([self.token_bytes.get(i, b"") for i in ids]) == f" {word}".encode()
        found = np.array(ids, "<i4").tobytes() if whole else None
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = found
        return found


def byte_level_words(path: str) -> WordIds:
    """Words by a byte-level BPE vocabulary, special tokens being plain text."""
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["id"] for token in stored["added_tokens"]}
    tokens = {i: bytes(map(LETTER_BYTES.get, t)) for t, i in stored["model"]["vocab"].items() if i not in special}
    fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})

    def encode(word: str) -> list[int]:
        if len(word) <= LONGEST_WORD:
            return fast.encode_ordinary(f" {word}")
        return whole.encode(f" {word}", add_special_tokens=False).ids  # its time doesn't grow with the square

    return WordIds(encode, tokens)


def piece_words(path: str) -> WordIds:
    """Words by a SentencePiece model that puts a space before a text."""
    model = SentencePieceProcessor(model_file=path)
    names = {i: model.id_to_piece(i) for i in range(model.get_piece_size())}
    tokens = {i: bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in names.items()}
    return WordIds(model.encode, tokens)


def words_of(text: str) -> list[str]:
    """The words of a text; joined by spaces they give it back."""
    return CUT.split(text) if WIDE_SPACE.search(text) or text[0] == " " else text.split(" ")


class PairedTokenizers:
    """Aligns the tokens of a byte-level BPE vocabulary (A) and a SentencePiece
    model (B) on texts that begin with a space."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = byte_level_words(a_path), piece_words(b_path)
        ids = range(max(len(self.a.sizes), len(self.b.sizes)))
        #: Each id as it is written before each mark.
        self.written = [f"{i}{mark}" for i in ids for mark in (",", "|", ";", "")]

    def ids(self, text: str | None) -> tuple[bytes, bytes]:
        """The ids by A and B; none if the text is null or empty, or if the
        tokens of either don't give back all of its bytes."""
        if not text:
            return b"", b""
        words = words_of(text)
        try:
            return b"".join(map(self.a.__getitem__, words)), b"".join(map(self.b.__getitem__, words))
        except TypeError:  # a word is None
            return b"", b""


class Alignment:
    """Where the tokens of several texts overlap.

    The texts' tokens are laid end to end.  The bytes between two neighbouring
    token ends lie in one token of each side: a link.  Where both sides end a
    token, a group ends.
    """

    def __init__(self, tokenizers: PairedTokenizers, texts: list[str | None]):
        found = [tokenizers.ids(text) for text in texts]
        self.written = tokenizers.written
        self.a, self.b = (np.frombuffer(b"".join(side), "<i4").astype(np.int64) for side in zip(*found))
        self.a_stops, self.b_stops = (np.cumsum([len(ids) // 4 for ids in side]) for side in zip(*found))
        self.a_ends, self.b_ends = np.cumsum(tokenizers.a.sizes[self.a]), np.cumsum(tokenizers.b.sizes[self.b])
        ends = np.sort(np.concatenate((self.a_ends, self.b_ends)), kind="stable")
        last = np.diff(ends, append=-1) != 0
        self.groups = ends[np.flatnonzero(~last)]
        self.links = ends[last]
        text_ends = np.concatenate(([0], self.a_ends))[self.a_stops]
        self.group_stops = np.searchsorted(self.groups, text_ends, side="right")
        self.link_stops = np.searchsorted(self.links, text_ends, side="right")

    def linked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The A id, the B id and the text number of every link."""
        a = self.a[np.searchsorted(self.a_ends, self.links)]
        b = self.b[np.searchsorted(self.b_ends, self.links)]
        return a, b, np.searchsorted(self.link_stops, np.arange(len(self.links)), side="right")

    def spelled(self) -> Iterator[str]:
        """Each text's groups in order, as ``a1,a2|b1;a3|b2,b3``."""
        halves = [2 * np.searchsorted(self.groups, ends) for ends in (self.a_ends, self.b_ends)]
        half = np.concatenate((halves[0], halves[1] + 1))
        order = np.argsort(half, kind="stable")
        half, ids = half[order], np.concatenate((self.a, self.b))[order]
        mark = np.where(np.diff(half, append=-1) != 0, 1 + half % 2, 0)
        stops = self.a_stops + self.b_stops
        mark[stops[stops > 0] - 1] = 3
        codes, start = 4 * ids + mark, 0
        for stop in stops.tolist():
            yield "".join(map(self.written.__getitem__, codes[start:stop].tolist()))
            start = stop
