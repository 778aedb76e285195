"""Token ids of whole texts, one word at a time."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

from tokenizers import Tokenizer

#: Marks that are cut from a word's end before it is looked up.
END_MARKS = "!#$%&*,.:;?"
#: Words remembered by a tokenizer before it starts afresh.
MOST_WORDS = 1_000_000
#: Characters split into words at once, which bounds the memory a long text takes.
SPLIT_CHARS = 1 << 20

#: Byte-level vocabularies write printable bytes as their Latin-1 characters
#: and number the others from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


def slices(text: str, size: int = SPLIT_CHARS) -> Iterator[str]:
    """The text in slices of about ``size`` characters, cut only at spaces."""
    at = 0
    while len(text) - at > size:
        cut = text.find(" ", at + size)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:]


class WordTokenizer(dict):
    """Token ids from a vocabulary that lower-cases and drops white space.

    With such a vocabulary no token crosses a space, so a text's ids are those
    of its words in turn.  Each different word is encoded once and remembered,
    several times faster than encoding whole texts.  The ids equal
    ``Tokenizer.encode(text, add_special_tokens=False).ids``.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        size = self.tokenizer.get_vocab_size()
        self.id_bytes = [token_id.to_bytes(4, "little") for token_id in range(size)]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if len(self) > MOST_WORDS:
            self.clear()
        spaced = text.replace("\n", " ")
        return b"".join([b"".join(map(self.__getitem__, part.split(" "))) for part in slices(spaced)])

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(END_MARKS)
        # Marks after a letter start a token of their own, unless the letter's
        # normal form ends in an accent, which they would join.
        if core != word and core.isalpha() and unicodedata.normalize("NFC", core).lower().isalpha():
            ids = self[core] + self[word[len(core) :]]
        elif word.isascii() and word.isalpha():
            lowered = word.lower()
            ids = self[lowered] if lowered != word else self._piece(word)
        elif word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
            ids = self._piece(word.encode().decode("latin-1").translate(BYTE_LETTERS))
        else:
            ids = b"".join(map(self.id_bytes.__getitem__, self.tokenizer.encode(word, add_special_tokens=False).ids))
        self[word] = ids
        return ids

    def _piece(self, letters: str) -> bytes:
        return b"".join([self.id_bytes[token.id] for token in self.model.tokenize(letters)])
