"""Aligned tokens against encodings of whole texts, compared byte by byte."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skewstar.llm import token_alignment
from skewstar.llm.token_alignment import aligned_document_tokens, aligned_tokens, links_of, postings
from tests.conftest import data_dir
from tests.llm.test_pairs_and_search import prose

DOCS = "doc_id long, text string, block string, a int, count long"
#: Made-up scraps that tokenizers treat in different ways.
SCRAPS = [
    *[" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "　", "​", "﻿", "\r\n", "\0"],
    *["a", "The", "don't", "'s", "é", "é", "İ", "ﬁ", "日本", "😀", "1", "23", ".", "...", "-", "▁", "</s>"],
    *["<|endoftext|>", "<unk>", "<0x0A>", ";\r", "{"],
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_rows(rows: list[tuple], paths: list[str]) -> list[tuple]:
    a_side, b_side = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    documents = []
    for _, text, *_ in rows:
        whole = f" {text}".encode()
        a = a_side.encode(f" {text}", add_special_tokens=False) if text else None
        # This vocabulary writes a token with one letter for each byte.
        a_sizes = [len(a_side.id_to_token(i)) for i in a.ids] if text else []
        b = b_side.encode(text) if text else []
        b_bytes = [
            bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or sum(a_sizes) != len(whole) or b"".join(b_bytes) != whole:
            documents.append(([], [], [], ""))
            continue
        ends = np.cumsum(a_sizes), np.cumsum(list(map(len, b_bytes)))
        spans = [list(zip([0, *e[:-1]], e, ids)) for e, ids in zip(ends, (a.ids, b))]
        links = [(i, j) for start, end, i in spans[0] for s, e, j in spans[1] if s < end and start < e]
        cuts = sorted({0, *ends[0]} & {0, *ends[1]})
        groups = [
            "|".join(",".join(str(i) for start, _, i in side if low <= start < high) for side in spans)
            for low, high in zip(cuts, cuts[1:])
        ]
        documents.append((a.ids, b, links, ";".join(groups)))
    counts = Counter(link for _, _, links, _ in documents for link in links)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return sorted(
        (
            *(row[0] or -1, len(a), len(b), groups.count(";") + bool(groups), len(links)),
            *(sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links)),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for row, (a, b, links, groups) in zip(rows, documents)
    )


def result(df) -> list[tuple]:
    return sorted((r.doc_id or -1, *r[1:]) for r in df.collect())


def test_counts_match_whole_encodings(spark, paths):
    draw = random.Random(5)
    texts = [None, "", " ", "x", "x" * 3000, "no,space." * 500, prose(1, 800), *[prose(2, 30)] * 80]
    texts += ["".join(draw.choices(SCRAPS, k=draw.randint(1, 14))) for _ in range(500)]
    rows = [(i + 1, text, "n", 1, 2) for i, text in enumerate(texts)] + [(None, "x", "n", 1, 2), (4, "y", "n", 1, 2)]
    table = spark.createDataFrame(rows, DOCS).repartition(3)
    assert result(aligned_tokens(table, *paths)) == plain_rows(rows, paths)
    assert aligned_tokens(table.limit(0), *paths).collect() == []


def test_documents_match_whole_encodings(spark, paths):
    rows = [r for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()]
    short = [tuple(r) for r in rows if len(r.text or "") < 1500]
    found = aligned_tokens(spark.createDataFrame(short, "doc_id long, text string"), *paths)
    assert result(found) == plain_rows(short, paths)
    everything = aligned_document_tokens(spark, data_dir("odd"))
    assert everything.count() == spark.read.parquet(f"{data_dir('odd')}/documents.parquet").count()


def test_postings_count_documents_and_links():
    draw = np.random.default_rng(1)
    cells = np.unique(np.stack((draw.integers(0, 9, 900), draw.integers(0, 700, 900))), axis=1)
    times = draw.integers(1, 40, cells.shape[1])
    found = postings((cells[0] << 32) | 7, cells[1], times)
    for n, a in enumerate(found["a"]):
        mine = cells[0] == a
        assert (found["documents"][n], found["links"][n]) == (mine.sum(), times[mine].sum())
        held = Counter()
        for plane, place, bits in zip(*(found[name][n].as_py() for name in ("plane", "place", "bits"))):
            for bit in range(64):
                held[place * 64 + bit] += (bits >> bit & 1) * int(links_of(np.array([plane]))[0])
        assert {slot: n for slot, n in held.items() if n} == dict(zip(cells[1][mine].tolist(), times[mine].tolist()))


def test_blocks_are_closed_when_they_are_large(spark, paths, monkeypatch):
    rows = [(i, prose(i, 40)) for i in range(60)]
    monkeypatch.setattr(token_alignment, "ALIGN_CHARS", 500)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 2000)
    assert result(aligned_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *paths)) == plain_rows(
        [(i or None, text) for i, text in rows], paths
    )
