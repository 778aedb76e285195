"""Near-duplicate sets against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest
from skewstar.llm.minhash import near_duplicate_sets, near_duplicate_shingle_sets
from tests.conftest import data_dir
from tests.llm.test_pairs_and_search import groups_of, prose

DOCS = "doc_id long, text string, node long, signature string, bucket int"


def plain_set(text: str | None, size: int) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows: list[tuple], size: int, percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {doc: plain_set(text, size) for doc, text, *_ in rows}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    groups = groups_of(links, set(sets))
    return {doc: (len(found), groups[doc]) for doc, found in sets.items()}


def result(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_all_pairs(spark, size):
    draw = random.Random(size)
    texts = [None, "", " \t\x0b", "one", "ONE", "one two", "one  two", "é Ü x y", "a b c d e " * 4000, prose(1, 6000)]
    for seed in range(8):  # copies that lose ever more words, so that only neighbours are linked
        words = prose(seed, 150).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = "changed"
    # Exactly four fifths of the union, and just below.
    start = "".join(f"w{i} " for i in range(83 if size == 4 else 84))
    texts += [start, start + "".join(f"x{i} " for i in range(20)), start + "".join(f"y{i} " for i in range(21))]
    draw.shuffle(texts)
    rows = [(i + 10, text, 1, "s", 2) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, DOCS).repartition(3)
    assert result(near_duplicate_sets(table, shingle_words=size)) == plain_groups(rows, size)


def test_large_group_around_a_common_text(spark):
    """Copies with up to a quarter of their words changed: many are too far from
    the common text, and some of these are close to each other."""
    draw, rows = random.Random(9), []
    for _ in range(130):
        words = prose(4, 140).split()
        for at in draw.sample(range(len(words)), draw.randrange(1, 14)):
            words[at] = f"new{draw.randrange(10**6)}"
        rows.append(" ".join(words))
        if draw.random() < 0.3:
            words[0] = "again"
            rows.append(" ".join(words))
    rows = [(i, text, 1, "s", 2) for i, text in enumerate(rows)]
    expected = plain_groups(rows, 4)
    assert len({group for _, group in expected.values()}) > 20
    assert result(near_duplicate_sets(spark.createDataFrame(rows, DOCS), shingle_words=4)) == expected


def test_many_documents_that_share_most_but_not_enough(spark):
    common = prose(3, 120)
    rows = [(i, f"{common} {prose(100 + i, 25 + i % 9)}", 1, "s", 2) for i in range(120)]
    assert result(near_duplicate_sets(spark.createDataFrame(rows, DOCS))) == plain_groups(rows, 5)


def test_rows_without_ids_repeated_rows_and_empty_tables(spark):
    text = prose(1, 40)
    rows = [(7, text), (7, text), (None, text), (None, "no other text"), (3, text + " more"), (None, None), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_sets(table).select("doc_id", "component_id", "kept").collect()
    expected = [(7, 3, False)] * 2 + [(None, 3, False), (None, None, False), (3, 3, True), (None, None, False), (4, 4, True)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert near_duplicate_sets(table.limit(0)).collect() == []


def test_documents_match_all_pairs(spark):
    base = data_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    found = near_duplicate_shingle_sets(spark, base)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert result(found) == plain_groups(rows, 4)
