"""How the tokens of two tokenizers line up across a corpus.

Two ids are linked where their tokens share bytes of a text.  Every id pair has
an inverted posting for each block of documents: a bitmap of the documents that
hold the pair, and bit planes with how often each does.  Counting a pair means
counting bits.  The corpus-wide counts then return along the postings and add
up to scores of the documents.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewstar.llm.token_pairs import Alignment, PairedTokenizers
from skewstar.operators.skew import join_small
from skewstar.sources.parquet import write_parquet
from skewstar.workspace import checkpoint_root, new_folder

#: Characters of text aligned at once, and those of a block of documents.
ALIGN_CHARS, BLOCK_CHARS = 1 << 19, 1 << 23
#: Documents in a word of a bitmap, and words unpacked at once.
WORD, WORDS_AT_ONCE = 64, 1 << 16

#: Rows of both kinds are written together: documents, with their place
#: (``slot``) in the bitmaps of their block, and postings.  A posting holds the
#: words that have bits, each with its plane and its place in the bitmap.
WRITTEN = (
    "block string, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a int, b int, documents long, links long, plane array<int>, place array<int>, bits array<long>"
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
}
SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def links_of(plane: np.ndarray) -> np.ndarray:
    """How many links a bit of each plane stands for.  Plane 0 has a bit for every
    document that holds the pair, and the planes after it count further links."""
    return np.int64(1) << np.maximum(plane - 1, 0).astype(np.int64)


def postings(pairs: np.ndarray, slots: np.ndarray, times: np.ndarray) -> dict:
    """Postings of the pairs that occur ``times`` in each document of a block."""
    layers = [(0, times > 0)]
    layers += [(k + 1, (times - 1) >> k & 1 == 1) for k in range(int(times.max(initial=1) - 1).bit_length())]
    pair, slot = (np.concatenate([column[held] for _, held in layers]) for column in (pairs, slots))
    plane = np.concatenate([np.full(held.sum(), k) for k, held in layers])
    order = np.lexsort((slot, plane, pair))
    pair, plane, slot = pair[order], plane[order], slot[order]
    place, bits = slot // WORD, np.uint64(1) << (slot % WORD).astype(np.uint64)
    words = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(plane, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    bits = np.bitwise_or.reduceat(bits, words) if len(words) else bits
    pair, plane, place = pair[words], plane[words], place[words]
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    ones = np.bitwise_count(bits).astype(np.int64)
    sums = [np.add.reduceat(x, starts) if len(starts) else x for x in (ones * (plane == 0), ones * links_of(plane))]
    offsets = pa.array(np.append(starts, len(pair)), pa.int32())
    lists = {"plane": plane.astype(np.int32), "place": place.astype(np.int32), "bits": bits.view(np.int64)}
    return {"a": pair[starts] >> 32, "b": pair[starts] & 0xFFFFFFFF, "documents": sums[0], "links": sums[1]} | {
        name: pa.ListArray.from_arrays(offsets, values) for name, values in lists.items()
    }


class Block:
    """Documents whose links are counted together."""

    def __init__(self):
        self.name, self.size, self.chars = uuid.uuid4().hex, 0, 0
        self.counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, ids: list, texts: list, tokenizers: PairedTokenizers) -> dict:
        """Count the links of more documents, and return these documents' rows."""
        found = Alignment(tokenizers, texts)
        a, b, text = found.linked()
        keys = (a << 32) | b
        order = np.lexsort((text, keys))
        keys, text = keys[order], text[order]
        starts = np.flatnonzero((np.diff(keys, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        self.counts.append((keys[starts], text[starts] + self.size, np.diff(starts, append=len(keys))))
        stops = {"n_a": found.a_stops, "n_b": found.b_stops, "n_groups": found.group_stops, "n_links": found.link_stops}
        rows = {"slot": np.arange(self.size, self.size + len(texts)), "doc_id": ids}
        rows |= {name: np.diff(stop, prepend=0) for name, stop in stops.items()}
        rows["groups_sha256"] = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in found.spelled()]
        self.size += len(texts)
        self.chars += sum(len(text or "") for text in texts)
        return rows

    def postings(self) -> dict:
        return postings(*(np.concatenate(column) for column in zip(*self.counts)))


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Rows as in ``WRITTEN`` of ``(doc_id, text)``."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, WRITTEN.split(", "))])

    def rows(block: Block, columns: dict) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        columns["block"] = [block.name] * size
        return pa.record_batch(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema
        )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, block = PairedTokenizers(a_path, b_path), Block()
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // ALIGN_CHARS, append=-1)) + 1
            for start, stop in zip([0, *cuts.tolist()], cuts.tolist()):
                ids, texts = (column.slice(start, stop - start).to_pylist() for column in batch.columns)
                yield rows(block, block.add(ids, texts, tokenizers))
                if block.chars >= BLOCK_CHARS:
                    yield rows(block, block.postings())
                    block = Block()
        if block.size:
            yield rows(block, block.postings())

    return docs.mapInArrow(align, WRITTEN)


def pair_counts(written: DataFrame) -> DataFrame:
    """Every linked id pair ``(a, b)`` with its ``documents`` and ``links`` in the
    corpus, and whether no other A id has more links with the B id (``best``)."""
    counts = written.where("a is not null").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def score_block(table: pa.Table) -> pa.Table:
    """The documents of a block with the counts that its postings brought back."""
    is_posting = pc.is_valid(table["bits"])
    found, documents = table.filter(is_posting), table.filter(pc.invert(is_posting))
    size = pc.max(documents["slot"]).as_py() + 1
    sums, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    words = pc.list_value_length(found["bits"]).to_numpy()
    plane, place, bits = (pc.list_flatten(found[name]).to_numpy() for name in ("plane", "place", "bits"))
    weight = links_of(plane)
    count, is_best = (np.repeat(found[name].to_numpy(), words) for name in ("count", "best"))
    for at in range(0, len(bits), WORDS_AT_ONCE):
        part = slice(at, at + WORDS_AT_ONCE)
        word, bit = np.nonzero(np.unpackbits(bits[part].view(np.uint8), bitorder="little").reshape(-1, WORD))
        slot = place[part][word].astype(np.int64) * WORD + bit
        np.add.at(sums, slot, (count[part] * weight[part])[word])
        np.add.at(best, slot, (is_best[part] * weight[part])[word])
    slots = documents["slot"].to_numpy()
    scores = {"n_best": pa.array(best[slots]), "count_sum": pa.array(sums[slots])}
    names = [field.split()[0] for field in SCORED.split(", ")]
    return pa.table({name: scores.get(name, documents[name] if name not in scores else None) for name in names})


def aligned_tokens(
    docs: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How the tokens of every document line up between a byte-level BPE
    vocabulary (A) and a SentencePiece model (B), one row for each row of ``docs``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between bytes
    where both sides end a token, and ``n_links`` the pairs of tokens that share
    bytes.  ``count_sum`` adds up, over the links, how many links the id pair has
    in the whole corpus; ``n_best`` counts links whose pair has the most of its
    B id.  ``groups_sha256`` digests the groups, written as ``a1,a2|b1;a3|b2``.

    Texts are read after a space, which B adds by itself.  Texts that are null
    or empty, or whose tokens don't give back their bytes, have no tokens.
    Repeated and null ids keep their rows.  Other columns aren't read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    written = write_parquet(align_documents(texts, a_path, b_path), new_folder(spark, "token_alignment"))
    counts = pair_counts(written).select("a", "b", F.col("links").alias("count"), F.col("best").cast("long").alias("best"))
    scored = join_small(written.where("a is not null").select("block", "a", "b", "plane", "place", "bits"), counts, ["a", "b"])
    documents = written.where("a is null").select(*[field.split()[0] for field in WRITTEN.split(", ")[:8]])
    both = documents.unionByName(scored.drop("a", "b"), allowMissingColumns=True)
    return both.groupBy("block").applyInArrow(score_block, SCORED)


def aligned_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of all documents by ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return aligned_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
