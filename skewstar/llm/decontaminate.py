"""Documents that hold passages of a benchmark, word for word or rephrased.

A passage counts when most of an item's words stand in it in the same order,
or somewhat fewer along with the item's answer.  Two searches find where to
compare the words:

* Copies and passages with changed words can lack only so many of the item's
  words, so they hold some of its rarest ones close together.  This leaves out
  nothing that the comparison would accept.
* Paraphrases share fewer words.  They are looked for where the text is close
  to the item in a latent semantic space of the corpus, and count with still
  fewer words in order if the answer is there too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.llm.latent_space import CloseStretches, learn_space, terms_of
from skewstar.llm.word_hashes import PART_BYTES, SHARED_BYTES, WordHasher, parts_of

#: A passage has at most so many times the words of the item that it holds.
SPREAD = 2
#: Share of an item's words in order that shows a copy, and that does with the answer.
COPIED, REWORDED = 0.8, 0.6
#: The same with the answer for a passage close in meaning, and the cosine from which it is close.
REPHRASED, CLOSE = 0.25, 0.7
#: Where an item has no answer of its own, its last words stand for it.
ANSWER_WORDS = 5
#: A benchmark is sent to every task, so its text may not exceed this.
MOST_BENCHMARK_BYTES = 64 << 20
#: Bytes of a word: ASCII letters and digits, and any other characters.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


class Item:
    """A benchmark item, prepared for comparing word sequences."""

    def __init__(self, item_id: int, text: bytes, answer: bytes | None, terms: list[int]):
        self.item_id, self.words = item_id, words_of(text)
        self.answer = b" ".join(words_of(answer) if answer else self.words[-ANSWER_WORDS:])
        self.word_places, self.term_places = self._places(self.words), self._places(terms)

    @staticmethod
    def _places(words: list) -> dict:
        places: dict = defaultdict(int)
        for place, word in enumerate(words):
            places[word] |= 1 << place
        return dict(places)

    def shared_in_order(self, words: list, places: dict) -> float:
        """The longest common subsequence with ``words``, as a share of the
        item.  Zero bits of ``open_places`` mark the item's matched places."""
        whole = (1 << len(self.words)) - 1
        open_places = whole
        for word in words:
            if word in places:
                matched = open_places & places[word]
                open_places = (open_places + matched | open_places - matched) & whole
        return 1 - open_places.bit_count() / len(self.words)

    def is_in(self, terms: list[int], text: bytes, least: float) -> tuple[float, bool, bool]:
        """``(share in order, answer found, contaminated)`` for a stretch of
        text and its terms, where ``least`` is the share that does with the
        answer.  Equal words have equal terms, so most stretches are ruled out
        before their words are read."""
        if self.shared_in_order(terms, self.term_places) < least:
            return 0.0, False, False
        words = words_of(text)
        share = self.shared_in_order(words, self.word_places)
        answered = share >= least and b" %b " % self.answer in b" %b " % b" ".join(words)
        return share, answered, share >= COPIED or answered


class WordIndex:
    """Finds the words of items in texts.  ``words`` are numbers below
    ``size``, each with the item that it belongs to."""

    def __init__(self, words: np.ndarray, items: np.ndarray, size: int):
        order = np.argsort(words, kind="stable")
        self.items = items[order]
        self.bounds = np.searchsorted(words[order], np.arange(size + 1))

    def found_in(self, words: np.ndarray) -> np.ndarray:
        """``item * len(words) + place`` of each occurrence, in order."""
        at = np.flatnonzero(words >= 0)
        begin = self.bounds[words[at]]
        n = self.bounds[words[at] + 1] - begin
        item = self.items[np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)]
        return np.sort(item * len(words) + np.repeat(at, n))


class CloseInMeaning:
    """Finds where texts may hold a paraphrase of an item: stretches close to
    it in the latent space ``vectors``, with the longest word of its answer
    near.  ``items`` has the word hashes of each item, and ``answers`` the
    number of that word, or -1."""

    def __init__(self, vectors: np.ndarray, items: list[np.ndarray], answers: np.ndarray, size: int):
        self.sizes = np.array([len(words) for words in items])
        self.close = CloseStretches(vectors, [terms_of(words) for words in items], CLOSE)
        self.answers = WordIndex(answers[answers >= 0], np.flatnonzero(answers >= 0), size)

    def places(self, hashes: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """As ``RareWords.places``; ``bounds`` has the first word of each text and the end."""
        answers = self.answers.found_in(words)
        for item, first, last in self.close.places(terms_of(hashes), bounds) if len(answers) else ():
            start, size = item * len(words), self.sizes[item]
            low, high = start + np.maximum(first - size, 0), start + np.minimum(last + SPREAD * size, len(words))
            near = np.searchsorted(answers, low) < np.searchsorted(answers, high)
            yield from zip(item[near].tolist(), first[near].tolist(), last[near].tolist())


class RareWords:
    """Finds where texts may hold an item, by the rare words of the items.

    ``items`` has the word numbers of each item, and ``counts`` how common
    each word is.  Of an item with ``n`` words a passage may lack ``missing``,
    so of its ``missing + least`` rarest words it has at least ``least``.
    """

    def __init__(self, items: list[np.ndarray], counts: np.ndarray):
        self.sizes = np.array([len(words) for words in items])
        missing = np.floor((1 - REWORDED) * self.sizes + 1e-6).astype(np.int64)
        self.least = np.maximum(1, self.sizes // 5)
        rare = [np.unique(words[np.argsort(counts[words], kind="stable")[:n]]) for words, n in zip(items, missing + self.least)]
        self.index = WordIndex(np.concatenate(rare), np.repeat(np.arange(len(items)), [len(x) for x in rare]), len(counts))

    def places(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(item, first, last)``: the item may be held by a passage whose
        first rare word is at one of the places from ``first`` to ``last``.
        ``words`` has the number of each word, or -1 for those in no item."""
        keys = self.index.found_in(words)
        item, place = np.divmod(keys, max(len(words), 1))
        other = np.arange(len(keys)) + self.least[item] - 1
        inside = other < len(keys)
        item, place, other = item[inside], place[inside], other[inside]
        near = keys[other] - keys[inside] < SPREAD * self.sizes[item]
        near &= keys[other] // max(len(words), 1) == item
        item, place = item[near], place[near]
        # Places close to one another are looked at together.
        group = place // np.maximum(1, self.sizes[item] // 2)
        new = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
        ends = np.append(new[1:], len(item))[: len(new)] - 1
        yield from zip(item[new].tolist(), place[new].tolist(), place[ends].tolist())


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """``(doc_id, item_id, shared, answered)``: a row for each document and each
    benchmark item that it holds.

    ``shared`` is the share of the item's words found in order.  Items may have
    any length, and each text is searched whole; the latent space is learned
    from all texts first.  Null and empty texts hold nothing, and items without
    words or id are skipped; rows of ``docs`` with a null or repeated id are
    compared like any other; other columns are not read.
    """
    spark = docs.sparkSession
    answer = F.col(answer_column).cast("binary") if answer_column else F.lit(None).cast("binary")
    items = benchmark.select(
        F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).cast("binary").alias("text"), answer.alias("answer")
    ).where("item_id is not null and text is not null")
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark exceeds {MOST_BENCHMARK_BYTES} bytes; check it in parts")
    rows = [(row["item_id"], bytes(row["text"]), row["answer"] and bytes(row["answer"])) for row in items.collect()]
    rows = [row for row in rows if words_of(row[1])]
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    sent = spark.sparkContext.broadcast((rows, learn_space(chosen.select("text")) if rows else None))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, vectors = sent.value
        longest = max((len(text) for _, text, _ in rows), default=0)
        shared = max(SHARED_BYTES, 2 * SPREAD * longest)
        part = max(PART_BYTES, 4 * shared)
        hasher = WordHasher(2 * part + shared)
        hashes = [hasher(text)[0] for _, text, _ in rows]
        # An answer of its own has words that may not be in the item.
        answers = [hasher(answer or b"")[0] for _, _, answer in rows]
        vocabulary, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes, *answers]), return_inverse=True)
        words_of_items = np.split(numbers, np.cumsum([len(x) for x in hashes]))[:-1] if rows else []
        known = [Item(*row, words.tolist()) for row, words in zip(rows, words_of_items)]
        longest_words = [hasher(max(one.answer.split(), key=len, default=b""))[0] for one in known]
        telling = np.array([np.searchsorted(vocabulary, word[0]) if len(word) else -1 for word in longest_words], dtype=np.int64)
        rare, close = None, CloseInMeaning(vectors, hashes, telling, len(vocabulary)) if rows else None
        for batch in batches:
            ids, found = batch["doc_id"].astype("Int64"), {}
            for text, owners, piece_starts in parts_of(batch["text"].tolist(), part, shared) if rows else ():
                hashes, starts, ends = hasher(text)
                words = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                words[vocabulary[words] != hashes] = -1
                if rare is None:
                    # How common words are decides only how fast the search is.
                    seen = np.concatenate((numbers, words[words >= 0]))
                    rare = RareWords(words_of_items, np.bincount(seen, minlength=len(vocabulary)))
                bounds = np.append(np.searchsorted(starts, piece_starts), len(words))
                places = [(REWORDED, *place) for place in rare.places(words)]
                places += [(REPHRASED, *place) for place in close.places(hashes, words, bounds)]
                for least, item, first, last in places:
                    one = known[item]
                    # The places may lie in several short texts.
                    low, high = np.searchsorted(bounds, [first, last], side="right").tolist()
                    for piece in range(low - 1, high):
                        owner = owners[piece]
                        if found.get((owner, item), (0,))[0] == 1:
                            continue
                        a = max(first - len(one.words), bounds[piece])
                        b = min(last + SPREAD * len(one.words), bounds[piece + 1])
                        if a < b:
                            share, answered, holds = one.is_in(words[a:b].tolist(), text[starts[a] : ends[b - 1]], least)
                            if holds and share > found.get((owner, item), (0,))[0]:
                                found[owner, item] = (share, answered)
            result = [(ids.iloc[owner], known[item].item_id, *values) for (owner, item), values in found.items()]
            columns = ["doc_id", "item_id", "shared", "answered"]
            yield pd.DataFrame(result, columns=columns).astype({"doc_id": "Int64"})

    return chosen.mapInPandas(search, "doc_id long, item_id long, shared double, answered boolean")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold an item of ``benchmark``, with the item."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
