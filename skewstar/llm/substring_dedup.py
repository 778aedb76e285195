"""Removal of passages that repeat across documents.

Texts are cut into short chunks where their content says so: a gear hash rolls
over the bytes, and a chunk begins where it is smallest in its surroundings.
The same passage is therefore cut alike wherever it stands, whatever was
inserted before it.  Runs of neighbouring chunks are compared by digest, and
those that an earlier document holds as a whole are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.workspace import checkpoint_root

#: A chunk begins where the hash is smallest among so many bytes to either side.
REACH = 16
#: Bytes hashed at once, which bounds the memory a long text takes.
HASH_BYTES = 1 << 20
#: A random number for each byte value.
GEAR = np.random.default_rng(7).integers(0, 1 << 32, size=256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte.  The hash shifts by four bits a byte, so
    it depends on the last eight; sums over two, four and eight bytes are
    built from one another."""
    hashes = GEAR[data]
    for width in (1, 2, 4):
        hashes[width:] += hashes[:-width] << np.uint32(4 * width)
    return hashes


def lowest_around(values: np.ndarray) -> np.ndarray:
    """Where a value is below the ``REACH`` before it and not above those after it."""
    size, top = len(values), np.iinfo(values.dtype).max
    padded = np.full(size + 2 * REACH, top, dtype=values.dtype)
    padded[REACH : REACH + size] = values
    lowest, width = padded, 1
    while width < REACH:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    return (values < lowest[:size]) & (values <= lowest[REACH + 1 : REACH + 1 + size])


def chunk_starts(text: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text begin, 0 included.  Chunks begin at
    words if there is one near, and never inside a character."""
    starts = [0]
    for at in range(0, len(text), HASH_BYTES):
        begin, end = max(0, at - 64), min(len(text), at + HASH_BYTES + 64)
        data = np.frombuffer(text, dtype=np.uint8, count=end - begin, offset=begin)
        order = np.full(len(data), np.iinfo(np.uint32).max, dtype=np.uint32)
        # The hash up to a byte decides whether the next one begins a chunk.
        order[1:] = gear_hashes(data)[:-1] >> np.uint32(1)
        order[1:] |= (data[:-1] > 0x20).astype(np.uint32) << np.uint32(31)
        order[(data & 0xC0) == 0x80] = np.iinfo(np.uint32).max
        found = np.flatnonzero(lowest_around(order)) + begin
        starts += found[(found >= max(at, 1)) & (found < at + HASH_BYTES)].tolist()
    return starts


def passages(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, digests)`` of the shortest runs of chunks with at least
    ``min_bytes``, from each chunk on and up to each chunk.  A digest has 96
    bits, as two numbers.

    Both are needed to cover a repeated stretch to its last and first chunk.
    """
    bounds = np.array([*chunk_starts(text), len(text)])
    places = np.arange(len(bounds))
    following = np.searchsorted(bounds, bounds + min_bytes)
    preceding = np.searchsorted(bounds, bounds - min_bytes, side="right") - 1
    onward, back = following < len(bounds), preceding >= 0
    runs = np.concatenate((places[onward] * len(bounds) + following[onward], preceding[back] * len(bounds) + places[back]))
    first, last = np.divmod(np.unique(runs), len(bounds))
    starts, ends = bounds[first], bounds[last]
    digests = b"".join([xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())])
    return starts, ends, np.frombuffer(digests, dtype=">i8").astype(np.int64).reshape(-1, 2) >> [0, 32]


def passage_digests(docs: DataFrame, min_bytes: int) -> DataFrame:
    """``(digest, check, doc_id)``, once for each different passage of a row.
    Among all passages of a corpus, only both halves of a digest tell two apart."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(passages(text, min_bytes)[2], axis=0) for text in batch["text"]]
            if found:
                ids = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(x) for x in found])
                digest, check = np.concatenate(found).T
                yield pd.DataFrame({"digest": digest, "check": check, "doc_id": ids})

    return docs.mapInPandas(split, "digest long, check int, doc_id long")


def cut_repeats(text: bytes, repeated: np.ndarray, min_bytes: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without its ``repeated`` passages, given by the first halves of
    their digests, and the ``(start, length)`` in bytes of what was cut.  Passages that overlap or touch are cut as one."""
    starts, ends, digests = passages(text, min_bytes)
    is_repeat = np.isin(digests[:, 0], repeated)
    cuts: list[tuple[int, int]] = []
    for start, end in zip(starts[is_repeat].tolist(), ends[is_repeat].tolist()):
        if cuts and start <= cuts[-1][1]:
            cuts[-1] = (cuts[-1][0], max(end, cuts[-1][1]))
        else:
            cuts.append((start, end))
    kept, at = [], 0
    for start, end in cuts:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), [(start, end - start) for start, end in cuts]


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_bytes: int = 120
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and a column
    ``removed`` that lists their ``start`` and ``length`` in UTF-8 bytes.

    A passage is repeated when a document with a smaller id holds it as a
    whole, so of each passage the first document keeps its copy.  Phrases that
    are common by themselves are no passage.  Repeats shorter than
    ``min_bytes`` stay, and so do up to some 40 bytes at either end of a
    passage, which share a chunk with what surrounds it.  Passages that repeat
    only within one document stay too.

    Null and empty texts, and rows without an id, are returned as they are.
    Rows that share an id count as one document.  Other columns are passed
    through; one called ``removed`` is replaced.

    A passage that many documents share is reduced to its first document within
    each task before digests are shuffled, and only shared passages are joined
    back to their documents.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text")
    ).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes))
    shared = (
        passage_digests(rows, min_bytes)
        .groupBy("digest", "check")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where(F.col("first_id") < F.col("last_id"))
        .select("digest", "check", "first_id")
        .checkpoint()
    )
    repeats = (
        passage_digests(rows, min_bytes)
        .join(shared, ["digest", "check"])
        .where(F.col("doc_id") > F.col("first_id"))
        .groupBy(F.col("doc_id").alias("repeat_id"))
        .agg(F.collect_set("digest").alias("digests"))
    )

    @F.pandas_udf("text string, removed array<struct<start: long, length: long>>")
    def cut(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        results = [
            cut_repeats(text, repeated, min_bytes) if text is not None and repeated is not None else (text, [])
            for text, repeated in zip(texts, digests)
        ]
        return pd.DataFrame(
            {
                "text": [None if text is None else bytes(text).decode("utf-8", "replace") for text, _ in results],
                "removed": [[{"start": a, "length": n} for a, n in spans] for _, spans in results],
            }
        )

    # Marked so that a filter on the result isn't moved below it, which would compute it twice.
    cut = cut.asNondeterministic()
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(
        repeats, F.col(f"doc.`{id_column}`") == F.col("repeat_id"), "left"
    )
    result = joined.withColumn(
        "cut", F.when(F.col("digests").isNotNull(), cut(F.col(f"doc.`{text_column}`").cast("binary"), "digests"))
    )
    text = F.when(F.col("digests").isNull(), F.col(f"doc.`{text_column}`")).otherwise(F.col("cut.text"))
    ordered = {c: F.col(f"doc.`{c}`") for c in docs.columns if c != "removed"} | {text_column: text.alias(text_column)}
    removed = F.coalesce("cut.removed", F.array().cast("array<struct<start: long, length: long>>"))
    return result.select(*ordered.values(), removed.alias("removed"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeats(docs.select("doc_id", "text"))
