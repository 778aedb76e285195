"""Packing of documents into token sequences of a fixed length.

Whole documents are cut into full windows first.  What remains of each is
packed by minimum bin slack: for one window at a time, starting from the
longest remainder, a subset-sum table kept as the bits of one integer tells
which totals the waiting lengths can reach, and the multiset that comes
closest to the window's capacity is read back from it.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.llm.tokens import WordTokenizer

TOKEN_BYTES = 4
PIECES = (
    "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
)
#: Sequence numbers set aside for each task.
SEQUENCES_PER_TASK = 1 << 36
#: Token bytes handed back to Spark at once.
OUTPUT_BYTES = 16 << 20


def best_fill(counts: dict[int, int], capacity: int) -> Counter:
    """The lengths, with how often each is used, whose total comes closest to
    ``capacity`` without exceeding it.

    Bit ``n`` of ``reach`` is set when some multiset totals ``n``.  A length
    that is there several times enters in groups of 1, 2, 4, ... copies, so
    every number of copies can be formed.
    """
    reach, steps, within = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length], capacity // length)
        copies = 1
        while left and not reach >> capacity & 1:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= reach << (length * copies) & within
            left -= copies
            copies *= 2
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


class Packer:
    """Packs pieces ``(doc_id, start, doc_tokens, tokens)`` as they arrive.

    At most ``most_waiting`` remainders wait for a place; beyond that, windows
    are filled until half of them are left.
    """

    def __init__(self, window: int, most_waiting: int, first_sequence: int):
        self.window, self.most_waiting, self.sequence = window, most_waiting, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.pieces = self.tokens = 0

    def _wait(self, piece: tuple) -> None:
        length = len(piece[3]) // TOKEN_BYTES
        self.waiting[length].append(piece)
        self.pieces += 1
        self.tokens += length

    def _take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.pieces -= 1
        self.tokens -= length
        return piece

    def _sequence(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, tokens in pieces:
            length = len(tokens) // TOKEN_BYTES
            yield doc_id, start, length, tokens, doc_tokens, self.sequence, offset
            offset += length
        self.sequence += 1

    def _fill(self, capacity: int) -> Iterator[tuple]:
        """One sequence of exactly ``capacity`` tokens, which must be waiting."""
        counts = {length: len(pieces) for length, pieces in self.waiting.items()}
        longest = max((n for n in counts if n <= capacity), default=0)
        chosen = Counter()
        if longest:
            counts[longest] -= 1
            chosen = best_fill({n: c for n, c in counts.items() if c}, capacity - longest) + Counter([longest])
        pieces = [self._take(n) for n, copies in chosen.items() for _ in range(copies)]
        slack = capacity - sum(n * copies for n, copies in chosen.items())
        if slack:  # nothing that waits fits, so the shortest piece is cut
            doc_id, start, doc_tokens, tokens = self._take(min(self.waiting))
            cut = slack * TOKEN_BYTES
            pieces.append((doc_id, start, doc_tokens, tokens[:cut]))
            self._wait((doc_id, start + slack, doc_tokens, tokens[cut:]))
        return self._sequence(pieces)

    def add(self, doc_id: int, tokens: bytes) -> Iterator[tuple]:
        """Take a document; yields the pieces of every sequence this completes."""
        total = len(tokens) // TOKEN_BYTES
        for start in range(0, total, self.window):
            piece = (doc_id, start, total, tokens[start * TOKEN_BYTES : (start + self.window) * TOKEN_BYTES])
            if start + self.window <= total:
                yield from self._sequence([piece])
            else:
                self._wait(piece)
        if self.pieces > self.most_waiting:
            while self.pieces > self.most_waiting // 2 and self.tokens >= self.window:
                yield from self._fill(self.window)

    def finish(self) -> Iterator[tuple]:
        """Full windows while they last, then sequences of powers of two."""
        while self.tokens:
            yield from self._fill(min(self.window, 1 << (self.tokens.bit_length() - 1)))


def pack(
    docs: DataFrame,
    encoder: Callable[[], Callable[[str], bytes]],
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 4096,
    end_token: int = 2,
    most_waiting: int = 256,
) -> DataFrame:
    """Pack every document into sequences of ``window`` tokens.

    ``encoder`` is called once in each task and returns a function from a text
    to its ids as little-endian unsigned 32-bit numbers.  Each document's ids
    are followed by ``end_token``; null and empty texts hold that token alone.

    Returns a row for each piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, its ``tokens`` in the encoder's form,
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).
    Every token lies in exactly one piece.  Sequences are full, except that
    the last tokens of a task form sequences whose lengths are powers of two,
    so none needs padding to the next power of two.

    Each task packs the rows it reads, so nothing is shuffled and a lost task
    is simply run again.  A task holds one batch of rows and at most
    ``most_waiting`` pieces shorter than a window.  Rows with a null or
    repeated id are packed like any other; other columns are not read.
    """
    end = end_token.to_bytes(TOKEN_BYTES, "little")
    columns = [field.split()[0] for field in PIECES.split(", ")]

    def pack_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder()
        packer = Packer(window, most_waiting, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                    yield from packer.add(doc_id, (encode(text) if text else b"") + end)
            yield from packer.finish()

        rows, size = [], 0
        for piece in pieces():
            rows.append(piece)
            size += len(piece[3])
            if size >= OUTPUT_BYTES:
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInPandas(pack_rows, PIECES)


def pack_with_vocabulary(docs: DataFrame, vocabulary: str | None = None, window: int = 4096) -> DataFrame:
    """:func:`pack` with the word vocabulary in file ``vocabulary``, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, lambda: WordTokenizer(path).encode, window=window)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document's tokens went, with a checksum of each piece."""
    pieces = pack_with_vocabulary(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
