"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of the document's word shingles, so texts that share most shingles get
fingerprints that differ in few bits.  Two documents are linked when their
fingerprints differ in at most ``max_distance`` bits, and a group of near
duplicates is a connected component of these links.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.llm.components import connected_components
from skewstar.workspace import checkpoint_root

FINGERPRINT_BITS = 64
HASH_SEED = 42
#: Shingle hashes whose bits are counted at once, which bounds the memory a long text takes.
HASHES_PER_COUNT = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased and words are separated by ASCII white space.  Fewer
    words than a shingle needs make one shingle; a text without words has
    fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = min(shingle_words, len(words)) - 1
    starts, ends = (ends - lengths)[: len(words) - last], ends[last:]
    ones = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for at in range(0, len(starts), HASHES_PER_COUNT):
        spans = zip(starts[at : at + HASHES_PER_COUNT].tolist(), ends[at : at + HASHES_PER_COUNT].tolist())
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4
) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null text counts as empty."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return docs.select(
        F.col(id_column).alias("doc_id"), of_text(F.col(text_column).cast("binary")).alias("fingerprint")
    )


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Masks of signed 64-bit numbers, each keeping ``blocks - max_distance`` blocks.

    ``max_distance`` differing bits touch at most as many blocks, so two
    fingerprints within that distance agree under at least one of the masks.
    """
    bounds = [round(i * FINGERPRINT_BITS / blocks) for i in range(blocks + 1)]
    block = [sum(1 << bit for bit in range(a, b)) for a, b in zip(bounds, bounds[1:])]
    masks = [sum(kept) for kept in combinations(block, blocks - max_distance)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def link_fingerprints(nodes: DataFrame, max_distance: int = 4, blocks: int = 7) -> DataFrame:
    """``(node, component)`` of the nodes whose fingerprints have a link.

    ``nodes`` has one row ``(node, fingerprint)`` for each different
    fingerprint.  Candidates share a bucket, that is all bits under one of
    :func:`block_masks`; every link is verified by its Hamming distance.  More
    ``blocks`` make smaller buckets and more copies of each row.

    A bucket may hold a large group of near copies, all linked to each other.
    Instead of emitting these pairs, every member is first compared with the
    bucket's smallest node.  After the components of those links are known,
    only members outside the component of their bucket's smallest node are
    compared with the rest of the bucket, which finds every remaining link
    between different components.
    """
    if not max_distance < blocks <= FINGERPRINT_BITS:
        raise ValueError("blocks must exceed max_distance and be at most 64")
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")))
        for i, mask in enumerate(block_masks(max_distance, blocks))
    ]
    buckets = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    shared = (
        buckets.groupBy("bucket")
        .agg(F.min(F.struct("node", "fingerprint")).alias("first"), F.max("node").alias("last"))
        .where(F.col("first.node") != F.col("last"))
        .select("bucket", "first")
    )
    members = buckets.join(shared, "bucket").checkpoint()

    def close(a: str, b: str):
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance

    stars = members.where((F.col("node") != F.col("first.node")) & close("fingerprint", "first.fingerprint"))
    near = connected_components(stars.select("node", "first.node").distinct().toDF("a", "b")).checkpoint()

    home = near.select(F.col("node").alias("first_node"), F.col("component").alias("home"))
    placed = (
        members.select("bucket", "node", "fingerprint", F.col("first.node").alias("first_node"))
        .join(near, "node", "left")
        .join(home, "first_node", "left")
        .select(
            "bucket",
            "fingerprint",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("home", "first_node").alias("home"),
        )
    )
    strays = placed.where(F.col("component") != F.col("home")).select(
        "bucket", F.col("fingerprint").alias("stray"), F.col("component").alias("a")
    )
    rest = strays.join(
        placed.withColumnRenamed("component", "b"),
        (strays["bucket"] == placed["bucket"]) & (F.col("a") != F.col("b")) & close("stray", "fingerprint"),
    )
    merged = connected_components(rest.select("a", "b").distinct())
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    known = near.unionByName(
        merged.select(F.col("component").alias("node"), "component").join(near, "node", "left_anti")
    )
    return known.join(merged, "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    blocks: int = 7,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    ``fingerprint`` is a signed long and ``component_id`` the smallest id that
    can be reached over links, the document's own included.  Null and empty
    texts have fingerprint 0 and are linked like any other; repeated ids keep
    all their rows.  A row without an id belongs to the component of its
    fingerprint, which is null when no row with an id shares that fingerprint.
    Other columns of ``docs`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    nodes = (
        marked.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    )
    components = nodes.join(link_fingerprints(nodes, max_distance, blocks), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(components, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the id of its group."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
