"""Near-duplicate documents by MinHash.

A document counts as its set of word shingles.  Many universal hash functions
each keep the smallest value over a set, and two sets agree in one of these
minima as often as they share shingles.  Candidates agree in a whole band of
minima; they are linked if enough of all minima agree and if the full sets then
overlap enough.  A group of near duplicates is a connected component of links.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewstar.llm.components import connected_components
from skewstar.operators.skew import join_small
from skewstar.sources.parquet import write_parquet
from skewstar.workspace import checkpoint_root, new_folder

#: 50 bands of 6 minima miss a pair that shares four fifths of its shingles once in four million.
BANDS, BAND_MINIMA = 50, 6
MINIMA = BANDS * BAND_MINIMA
#: Standard errors that the agreement of two signatures may lie below the similarity sought.
MARGIN = 6.5
#: Shingles hashed at once, so that all their hashes stay in the processor's cache.
SHINGLES_AT_ONCE = 256
#: Words remembered by a task before it starts afresh.
MOST_WORDS = 1_000_000
#: About 256 kB of a text, up to the end of a word.
PIECE = re.compile(rb"(?s).{1,262144}[^\x20\x09-\x0d]*")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, size: int, words: WordHashes) -> np.ndarray:
    """The different shingles of a UTF-8 text as sorted 64-bit hashes.

    A-Z are lower-cased and words are separated by ASCII white space.  Fewer
    words than ``size`` make one shingle, no words make none.
    """
    pieces = [piece[0].lower().split() for piece in PIECE.finditer(text or b"")]
    hashes = [np.fromiter(map(words.__getitem__, piece), np.uint64, len(piece)) for piece in pieces]
    sequence = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    if not len(sequence):
        return sequence
    size = min(size, len(sequence))
    shingles = np.full(len(sequence) - size + 1, size, np.uint64)
    for at in range(size):
        shingles = shingles * FACTOR + sequence[at : at + len(shingles)]
    return np.unique(shingles)


def hash_family(count: int = MINIMA, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands of multiply-add-shift hashing, as columns."""
    draw = np.random.default_rng(seed).integers(0, 1 << 64, size=(2, count, 1), dtype=np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def signature(shingles: np.ndarray, factors: np.ndarray, summands: np.ndarray) -> bytes:
    """One byte of the smallest hash under each function."""
    low = np.full((len(factors), 1), np.iinfo(np.uint64).max, np.uint64)
    keys = shingles >> np.uint64(32)
    for at in range(0, len(keys), SHINGLES_AT_ONCE):
        hashes = factors * keys[at : at + SHINGLES_AT_ONCE]
        hashes += summands
        np.minimum(low, hashes.min(axis=1, keepdims=True), out=low)
    return (low >> np.uint64(32)).astype(np.uint8).tobytes()


def sketches(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, signature)`` of every row; documents with
    equal sets have equal keys, and empty ones have neither key nor signature."""
    factors, summands = hash_family()

    @F.pandas_udf("n_shingles long, set_key binary, signature binary")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text, shingle_words, words)
                known = len(found) > 0
                key = xxhash.xxh3_128_digest(found.tobytes()) if known else None
                rows.append((len(found), key, signature(found, factors, summands) if known else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])

    return docs.select(
        F.col(id_column).alias("doc_id"), of_text(F.col(text_column).cast("binary")).alias("sketch")
    ).select("doc_id", "sketch.*")


def _agree(similarity: float) -> Column:
    """Whether signatures ``x`` and ``y`` agree as often as linked sets may."""
    least = similarity - MARGIN * (similarity * (1 - similarity) / MINIMA) ** 0.5

    @F.pandas_udf("boolean")
    def agree(x: pd.Series, y: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, MINIMA) for side in (x, y))
        return pd.Series((left == right).mean(axis=1) >= least)

    return agree("x", "y")


def _sets(shingle_words: int) -> Callable[[bytes], np.ndarray]:
    """The shingle set of a text, which may come many times in a row as the
    centre of a group."""
    words = WordHashes()
    return lru_cache(4)(lambda text: shingle_set(text, shingle_words, words))


def _overlap(shingle_words: int, percent: int) -> Column:
    """Whether the full sets of texts ``x`` and ``y`` share at least ``percent``
    of their union."""

    @F.pandas_udf("boolean")
    def overlap(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        sets = _sets(shingle_words)
        for x, y in batches:
            shared = [
                (len(np.intersect1d(sets(a), sets(b), assume_unique=True)), len(sets(a)) + len(sets(b)))
                for a, b in zip(x, y)
            ]
            yield pd.Series([100 * both >= percent * (total - both) for both, total in shared], dtype=bool)

    return overlap("x", "y")


def _difference(shingle_words: int) -> Column:
    """The size of ``x``'s set, and the shingles that only one of ``x`` and ``y`` has."""

    @F.pandas_udf("size long, only array<long>")
    def difference(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        sets = _sets(shingle_words)
        for x, y in batches:
            rows = [(len(sets(a)), np.setxor1d(sets(a), sets(b), assume_unique=True).view(np.int64)) for a, b in zip(x, y)]
            yield pd.DataFrame(rows, columns=["size", "only"])

    return difference("x", "y")


class Verifier:
    """Compares pairs of nodes ``(a, b)`` by their signatures and their texts."""

    def __init__(self, nodes: DataFrame, texts: DataFrame, shingle_words: int, percent: int):
        self.nodes, self.texts, self.percent = nodes.select("node", "signature"), texts, percent
        self.agree, self.overlap = _agree(percent / 100), _overlap(shingle_words, percent)
        self.difference = _difference(shingle_words)

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs that are near duplicates."""
        likely = self._attach(pairs, self.nodes, "signature").where(self.agree).select("a", "b").checkpoint()
        return self._with_texts(likely).where(self.overlap).select("a", "b").distinct()

    def differences(self, pairs: DataFrame) -> DataFrame:
        """``(a, b, size, only)``: the shingles of ``a``, and those that one of the two lacks."""
        return self._with_texts(pairs).select("a", "b", self.difference.alias("d")).select("a", "b", "d.*")

    def _with_texts(self, pairs: DataFrame) -> DataFrame:
        named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return self._attach(pairs, join_small(self.texts, named, "node", "left_semi"), "text")

    @staticmethod
    def _attach(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
        left = rows.select(F.col("node").alias("a"), F.col(value).alias("x"))
        right = rows.select(F.col("node").alias("b"), F.col(value).alias("y"))
        return pairs.join(left, "a").join(right, "b")


def stars(nodes: DataFrame) -> DataFrame:
    """``(a, b)``: nodes with the centres of the buckets they are in.

    Nodes that agree in a band share a bucket.  Its centre is the node that
    meets the most others in all of its bands: in a group of near copies, the
    one with the fewest changes.
    """
    bands = [
        F.xxhash64(F.lit(i), F.substring("signature", i * BAND_MINIMA + 1, BAND_MINIMA)) for i in range(BANDS)
    ]
    buckets = nodes.select("node", F.explode(F.array(*bands)).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = write_parquet(buckets.join(shared, "bucket"), new_folder(nodes.sparkSession, "minhash_buckets"))
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    centres = members.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("centre"))
    pairs = members.join(centres, "bucket").select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
    return pairs.where("a != b").distinct()


def stray_pairs(around: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` among the members of a star that its centre
    doesn't hold together.

    ``around`` has ``node``, ``centre``, ``part`` (its component so far),
    ``stray`` (whether that isn't the centre's), ``size`` and ``only`` (the
    shingles in which it differs from the centre).  Two members are as far
    apart as these differences are from each other.  As a stray is too far from
    the centre, it can only be close to members that share much of its
    difference.  So they share one of their rarest shingles there: those that
    are left after as many of the commonest as they must share, less one.  A
    shingle that no other member has is rarer still and can't be shared, so
    only the others are ranked, from the commonest down.
    """
    # A and B differ in |A| + |B| - 2 * shared shingles; linked ones in at most this share of their sizes.
    near, far = 100 - percent, 100 + percent
    shingles = around.select("centre", "node", F.explode("only").alias("shingle"))
    common = shingles.groupBy("centre", "shingle").agg(F.count("*").alias("held")).where("held > 1")
    commonest = Window.partitionBy("centre", "node").orderBy(F.desc("held"), F.desc("shingle"))
    ranked = shingles.join(common, ["centre", "shingle"]).withColumn("at", F.row_number().over(commonest)).drop("held")
    members = around.select("centre", "node", "part", "stray", "size", F.size("only").alias("n"))
    ranked = write_parquet(ranked.join(members, ["centre", "node"]), new_folder(around.sparkSession, "minhash_differences"))
    left = ranked.where("stray").select("centre", "shingle", *[F.col(c).alias(f"a_{c}") for c in ("node", "part", "size", "n", "at")])
    right = ranked.where(f"at > n * {percent} div {far}").select(
        "centre", "shingle", *[F.col(c).alias(f"b_{c}") for c in ("node", "part", "size", "n", "at")]
    )
    must_share = f"(((a_n + b_n) * {far} - (a_size + b_size) * {near} + {2 * far - 1}) div {2 * far})"
    pairs = left.join(right, ["centre", "shingle"]).where(
        f"a_part != b_part and a_at >= {must_share} and b_at >= {must_share}"
    )
    return pairs.select(F.greatest("a_node", "b_node").alias("a"), F.least("a_node", "b_node").alias("b")).distinct()


def link_sets(nodes: DataFrame, verify: Verifier) -> DataFrame:
    """``(node, component)`` of the nodes that have a link.

    ``nodes`` has one row ``(node, signature)`` for each different set.  A
    bucket may hold a large group of near copies.  Instead of emitting its
    pairs, each node is first compared with the centres of its buckets.  Where
    this leaves nodes outside their centre's component, :func:`stray_pairs`
    finds the pairs that can still be linked.
    """
    spokes = stars(nodes).checkpoint()
    near = connected_components(verify.links(spokes)).checkpoint()
    parts = (
        spokes.join(near.withColumnRenamed("node", "a").withColumnRenamed("component", "a_part"), "a", "left")
        .join(near.withColumnRenamed("node", "b").withColumnRenamed("component", "b_part"), "b", "left")
        .select("a", "b", F.coalesce("a_part", "a").alias("part"), F.coalesce("b_part", "b").alias("home"))
    )
    strays = parts.where("part != home")
    open_stars = parts.join(strays.select("b").distinct(), "b", "left_semi").checkpoint()
    around = verify.differences(open_stars.select("a", "b")).join(open_stars, ["a", "b"])
    around = around.select(
        *[F.col("a").alias("node"), F.col("b").alias("centre"), "part", F.expr("part != home").alias("stray"), "size", "only"]
    ).checkpoint()
    links = verify.links(stray_pairs(around, verify.percent))
    known = near.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(links.unionByName(known))


def near_duplicate_sets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row for each row of ``docs``.

    Documents are linked if their sets of shingles share at least ``percent``
    of their union.  ``component_id`` is the smallest id that can be reached
    over links, the document's own included, and ``kept`` tells whether that is
    the document itself.

    Texts that are null, empty or without words have no shingles and no links.
    Rows with equal sets are compared once.  Rows that share an id count as one
    document.  A row without an id belongs to the component of its set, which is
    null when no row with an id has that set.  Other columns aren't read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    marked = write_parquet(sketches(docs, id_column, text_column, shingle_words), new_folder(spark, "minhash"))
    full = marked.where("n_shingles > 0")
    nodes = full.where("doc_id is not null").groupBy("set_key").agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    nodes = write_parquet(
        nodes.select("set_key", F.col("first.doc_id").alias("node"), "first.signature"), new_folder(spark, "minhash_sets")
    )
    texts = docs.select(F.col(id_column).alias("node"), F.col(text_column).cast("binary").alias("text"))
    linked = link_sets(nodes, Verifier(nodes, texts, shingle_words, percent))
    components = nodes.join(linked, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    found = full.join(components, "set_key", "left").select("doc_id", "n_shingles", "component_id")
    alone = marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_shingle_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all documents, by sets of four-word shingles."""
    return near_duplicate_sets(spark.read.parquet(f"{base_dir}/documents.parquet"), shingle_words=4)
