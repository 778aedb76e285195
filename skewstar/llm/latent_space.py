"""A latent semantic space of a corpus, and search for texts close in it.

Words that occur in like surroundings get like vectors, so a passage is near
another that says the same in partly other words.  The space is spanned by the
leading singular vectors of the passages' TF-IDF matrix.  They come from a
randomised decomposition that reads the corpus once: each task multiplies its
passages with a random matrix and back, and only the sums of these products,
whose size doesn't depend on the corpus, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from skewstar.llm.word_hashes import PART_BYTES, SHARED_BYTES, WordHasher, parts_of

#: Words are told apart by so many bits of their hash.
TERM_BITS = 14
TERMS = 1 << TERM_BITS
DIMENSIONS = 32
#: Words in more than this share of passages say nothing about the content and are passed over.
COMMON = 0.02
#: Words of a passage from which the space is learned.
PASSAGE_WORDS = 16
#: Lengths of the stretches that are compared, and the words from one to the next.
WIDTHS, STEP = (8, 16, 32), 4
#: Terms whose sums travel together, and input partitions that share one set of sums.
BLOCK_TERMS, PARTITIONS_PER_SUM = 256, 16


def terms_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def laid_out(terms: np.ndarray, bounds: np.ndarray, known: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, words, places)``: the known terms of several texts in a row in
    which each text begins at a multiple of ``width``.

    ``bounds`` has the first word of each text and the end.  Gaps hold the
    number ``TERMS``; ``words`` and ``places`` tell which word stands where.
    """
    words = np.flatnonzero(known[terms])
    first = np.searchsorted(words, bounds)
    sizes = np.diff(first)
    room = -(-sizes // width) * width
    places = np.arange(first[0], first[-1]) + np.repeat(np.cumsum(room) - room - first[:-1], sizes)
    row = np.full(room.sum(), TERMS)
    row[places] = terms[words]
    return row, words, places


def sums_of(vectors: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """The sum of the vectors of each ``width`` terms."""
    total = vectors.take(row[::width], axis=0)
    for i in range(1, width):
        total += vectors.take(row[i::width], axis=0)
    return total


def _summed(texts: DataFrame, columns: int, known: np.ndarray, add: Callable[[np.ndarray, np.ndarray], None]) -> np.ndarray:
    """What ``add(sums, row)`` adds up over the passages of all texts, laid out
    in rows: a row for each term, and a last one for gaps."""

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, sums = WordHasher(2 * PART_BYTES + 1), np.zeros((columns, TERMS + BLOCK_TERMS))
        for batch in batches:
            for text, _, piece_starts in parts_of(batch["text"].tolist(), PART_BYTES, 0):
                hashes, starts, _ = hasher(text)
                bounds = np.append(np.searchsorted(starts, piece_starts), len(hashes))
                add(sums[:, : TERMS + 1], laid_out(terms_of(hashes), bounds, known, PASSAGE_WORDS)[0])
        blocks = sums.T.astype("<f4").reshape(-1, BLOCK_TERMS * columns)
        yield pd.DataFrame({"block": range(len(blocks)), "sums": [b.tobytes() for b in blocks]})

    def of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch["block"], batch["sums"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(sums, "<f4").astype("<f8")
        yield pd.DataFrame({"block": list(totals), "sums": [total.tobytes() for total in totals.values()]})

    spark, schema = texts.sparkSession, "block int, sums binary"
    tasks = max(2 * spark.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // PARTITIONS_PER_SUM)
    parts = texts.coalesce(tasks).mapInPandas(of_task, schema)
    # As many rows as there are blocks, whatever the size of the corpus.
    rows = parts.repartition("block").mapInPandas(of_blocks, schema).collect()
    blocks = [np.frombuffer(row["sums"], "<f8").reshape(-1, columns) for row in sorted(rows, key=lambda row: row["block"])]
    return np.concatenate(blocks)[: TERMS + 1] if blocks else np.zeros((TERMS + 1, columns))


def learn_space(texts: DataFrame) -> np.ndarray:
    """The vector of each term, learned from every passage of ``texts``, which
    has one binary column ``text``; common words have zeros.

    The vector of a stretch of text is the sum of its terms' vectors.  All
    directions of the space count alike, so that texts aren't close merely
    because they share a language.  Null and empty texts add nothing; without
    any word all vectors are zero.
    """

    def count(sums: np.ndarray, row: np.ndarray) -> None:
        cells = np.sort(np.arange(len(row)) // PASSAGE_WORDS * (TERMS + 1) + row)
        sums[0] += np.bincount(cells[np.diff(cells, prepend=-1) > 0] % (TERMS + 1), minlength=TERMS + 1)
        sums[1, 0] += len(row) // PASSAGE_WORDS

    counts = _summed(texts, 2, np.ones(TERMS, dtype=bool), count)
    passages, found = counts[0, 1], counts[:TERMS, 0]
    known = (found > 0) & (found <= max(1, COMMON * passages))
    if not known.any():
        return np.zeros((TERMS + 1, DIMENSIONS), np.float32)
    rarity = np.append(np.where(known, np.log((1 + passages) / np.maximum(found, 1)), 0), 0)[:, None]
    random = np.random.default_rng(1).standard_normal((TERMS + 1, DIMENSIONS))
    # The last column gives the squared length of a passage.
    weighted = np.hstack((random * rarity, rarity**2)).astype(np.float32)

    def multiply(sums: np.ndarray, row: np.ndarray) -> None:
        products = sums_of(weighted, row, PASSAGE_WORDS)
        products = products[:, :-1] / np.maximum(products[:, -1:], 1e-9)
        for total, column in zip(sums, products.T):
            total += np.bincount(row, weights=np.repeat(column, PASSAGE_WORDS), minlength=TERMS + 1)

    image = _summed(texts, DIMENSIONS, known, multiply) * rarity
    # The matrix of all passages is known by its image of the random one.
    core = random.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > values[-1] * 1e-6
    directions, sizes, _ = np.linalg.svd(image @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return (directions / np.maximum(sizes, sizes[0] * 1e-6) * rarity).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]


class CloseStretches:
    """Finds where a text is close to one of several given texts.

    Like is compared with like: a text is compared with stretches of about its
    length, and a long one part by part.
    """

    def __init__(self, vectors: np.ndarray, texts: list[np.ndarray], least: float):
        self.vectors, self.least, self.known = vectors, least, vectors[:TERMS].any(axis=1)
        parts: dict[int, list[tuple[int, np.ndarray]]] = {width: [] for width in WIDTHS}
        for number, terms in enumerate(texts):
            terms = terms[self.known[terms]]
            width = max([w for w in WIDTHS if w <= len(terms)], default=WIDTHS[0])
            last = max(0, len(terms) - width)
            for at in sorted({*range(0, last + 1, width), last}) if len(terms) else ():
                parts[width].append((number, vectors[terms[at : at + width]].sum(axis=0)))
        self.targets = {
            width: (np.array([number for number, _ in found]), _unit(np.stack([vector for _, vector in found])))
            for width, found in parts.items()
            if found
        }

    def places(self, terms: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Arrays ``(text, first, last)`` for each width: stretches that begin
        with the words from ``first`` to ``last`` are close to that text.
        ``bounds`` is as for ``laid_out``."""
        row, words, places = laid_out(terms, bounds, self.known, STEP)
        if not len(words):
            return
        sums, covered = sums_of(self.vectors, row, STEP), 1
        for width in WIDTHS:
            while covered * STEP < width:
                sums[:-covered] += sums[covered:].copy()
                covered *= 2
            if width not in self.targets:
                continue
            numbers, targets = self.targets[width]
            stride = max(1, covered // 4)
            place, target = np.nonzero(_unit(sums[::stride]) @ targets.T >= self.least)
            text, place = np.divmod(np.unique(numbers[target] * len(row) + place * stride * STEP), len(row))
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(place, prepend=0) > width // 2))
            ends = np.append(new[1:], len(text))[: len(new)] - 1
            first, last = (words[np.searchsorted(places, place[x]).clip(max=len(words) - 1)] for x in (new, ends))
            yield text[new], first, last
