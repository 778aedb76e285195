"""Near duplicates, repeated passages, benchmark passages and vector search,
each against a plain computation over small rows made up here."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skewstar.llm.components import connected_components
from skewstar.llm.decontaminate import contaminated
from skewstar.llm.near_dedup import link_fingerprints, near_duplicates, simhash
from skewstar.llm.substring_dedup import chunk_starts, remove_repeats
from skewstar.llm.vector_search import nearest, quantised

DOCS = "doc_id long, text string, node string, digest string, removed int"
WORDS = ["".join(random.Random(i).choices("abcdefghijklmnoprstuvwy", k=3 + i % 6)) for i in range(3000)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def groups_of(links: list[tuple[int, int]], nodes: set[int]) -> dict[int, int]:
    """The smallest member reachable from each node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= (low[a], low[b]) != (least, least)
            low[a] = low[b] = least
    return low


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle():
    for text in (None, "", " \t\n", "One", "a b c d", "A  B\x0bc d E", "é Ü x y z w", prose(1, 500), "a b c d " * 50):
        assert simhash(text.encode() if text else None, 4) % (1 << 64) == plain_simhash(text)


def test_near_duplicates_match_all_pairs(spark):
    base = prose(1, 400)
    texts = [base, base, base.replace(WORDS[5], "changed"), base + " end", prose(2, 400), None, "", " ", "x"]
    texts += [" ".join(base.split()[: 400 - i]) for i in range(1, 12)] + [prose(i, 60) for i in range(3, 20)]
    rows = [(i + 1, text, "n", "d", 1) for i, text in enumerate(texts)]
    prints = {i: plain_simhash(text) for i, text, *_ in rows}
    close = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = groups_of(close, set(prints))
    found = near_duplicates(spark.createDataFrame([*rows, rows[0]], DOCS)).collect()
    assert len(found) == len(rows) + 1
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints


def test_links_between_crowded_buckets_are_found(spark):
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    while len(prints) < 400:  # chains of close fingerprints around a few centres
        start = rng.choice(sorted(prints))
        prints.add(start ^ sum(1 << b for b in rng.sample(range(64), rng.choice((1, 3, 4, 5, 6)))))
    nodes = dict(enumerate(sorted(prints)))
    close = [(a, b) for a, b in combinations(nodes, 2) if (nodes[a] ^ nodes[b]).bit_count() <= 4]
    rows = [(n, p - (1 << 64) if p >> 63 else p) for n, p in nodes.items()]
    found = link_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long")).collect()
    low = groups_of(close, set(nodes))
    linked = {n for pair in close for n in pair}
    assert {r["node"]: r["component"] for r in found} == {n: low[n] for n in linked}


def test_components_of_a_chain_a_ring_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 52), (52, 50), (52, 50), (60, 60), (None, 1)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    expected = {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50, 52: 50}
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def test_chunks_follow_content_after_an_insertion():
    text = prose(5, 4000).encode()
    moved = b"something new " + text
    ends = lambda data: {data[a : a + 24] for a in chunk_starts(data)}
    assert len(ends(text) & ends(moved)) > 0.98 * len(ends(text))


def test_repeated_passages_go_and_the_rest_stays(spark):
    shared = prose(9, 80)
    texts = {i: f"{prose(100 + i, 60)} {shared} {prose(200 + i, 60)}" for i in (3, 5, 8)}
    texts |= {10: prose(300, 200), 11: "größer als zuvor " * 3, 12: "", 13: None}
    rows = [(i, text, "n", "d", 1) for i, text in texts.items()] + [(None, texts[3], "n", "d", 1)]
    found = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for row in found:
        old = texts[3 if row["doc_id"] is None else row["doc_id"]]
        if row["doc_id"] not in (5, 8):
            assert (row["text"], row["removed"]) == (old, [])
            continue
        (start, length), = row["removed"]
        data = old.encode()
        assert row["text"].encode() == data[:start] + data[start + length :]
        assert len(shared) - 90 <= length and data[start : start + length].decode().strip(" ") in f" {old} "
        assert prose(100 + row["doc_id"], 60)[:-50] in row["text"] and prose(200 + row["doc_id"], 60)[50:] in row["text"]


def test_passages_that_no_document_holds_as_a_whole_stay(spark):
    text = prose(70, 100)
    pieces = [text[at : at + 100] for at in range(0, len(text), 20)]
    texts = [*(f"{prose(400 + i, 30)} {piece} {prose(600 + i, 30)}" for i, piece in enumerate(pieces)), text]
    rows = [(i, text, "n", "d", 1) for i, text in enumerate(texts)]
    found = {r["doc_id"]: r["text"] for r in remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == dict(enumerate(texts))


def test_benchmark_passages_exact_and_reworded(spark):
    items = [(i, prose(1000 + i, 30)) for i in range(20)]
    reworded = items[4][1].split()
    reworded[3:6] = ["other", "words"]
    docs = {
        1: f"{prose(1, 300)} {items[2][1].upper()} {prose(2, 300)}",
        2: f"{prose(3, 50)} {' '.join(reworded)} {prose(4, 50)}",
        3: f"{items[0][1]}",
        **{i: prose(i, 200) for i in range(5, 60)},
        60: None,
        61: "",
    }
    rows = [(i, text, "n", "d", 1) for i, text in docs.items()]
    benchmark = spark.createDataFrame([*items, (None, "a b c"), (98, None), (99, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert found == {(1, 2), (2, 4), (3, 0)}
    assert contaminated(spark.createDataFrame(rows, DOCS), benchmark.limit(0)).count() == 0


def test_benchmark_items_of_any_length_are_found(spark):
    sizes = [5, 6, 8, 10, 15, 20, 30, 60, 100, 200, 300, 500] * 3
    items = [(i, prose(5000 + i, size)) for i, size in enumerate(sizes)]
    rows = []
    for i, text in items:
        rng, words = random.Random(i), text.split()
        rows.append((i, f"{prose(i, 150)} {text} {prose(100 + i, 150)}", "n", "d", 1))
        if len(words) >= 20:  # two thirds of the words and the answer, which is the last five
            for at in rng.sample(range(len(words) - 5), len(words) * 7 // 20):
                words[at] = f"other{at}"
            rows.append((1000 + i, f"{prose(200 + i, 150)} {' '.join(words)} {prose(300 + i, 150)}", "n", "d", 1))
    rows += [(i, prose(i, 700), "n", "d", 1) for i in range(2000, 2050)]
    found = contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i % 1000) for i, *_ in rows if i < 2000}


def test_paraphrases_with_the_answer_are_found(spark):
    """Made-up subjects of 24 things with two names each.  A paraphrase gives
    most things their other name and tells the second half first."""
    names = ["".join(random.Random(-i).choices("abcdefghijklmnoprstuvwy", k=7)) for i in range(1, 60 * 24 * 2 + 1)]
    name = lambda subject, thing, which: names[(subject * 24 + thing) * 2 + which]
    items, rows = [], []
    for subject in range(60):
        rng = random.Random(subject)
        about = lambda words: " ".join(name(subject, rng.randrange(24), rng.randrange(2)) for _ in range(words))
        rows += [(1000 + subject * 30 + i, about(60), "n", "d", 1) for i in range(30)]
        things, answer = [(rng.randrange(24), rng.randrange(2)) for _ in range(24)], f"answer{subject} given"
        items.append((subject, " ".join(name(subject, *thing) for thing in things), answer))
        others = [(thing, which if rng.random() < 0.5 else 1 - which) for thing, which in things]
        told = " ".join(name(subject, *thing) for thing in others[16:] + others[:16])
        rows.append((subject, f"{prose(subject, 80)} {told} {answer} {prose(70 + subject, 80)}", "n", "d", 1))
        rows.append((100 + subject, f"{prose(subject, 80)} {answer} {prose(300 + subject, 80)}", "n", "d", 1))
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    found = contaminated(spark.createDataFrame(rows, DOCS), benchmark, answer_column="answer").collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert pairs <= {(i, i) for i in range(60)} and len(pairs) >= 54
    assert sum(r["shared"] < 0.6 for r in found) >= 50  # too few words in order for the search by rare words


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 256]) for i in range(300)]
    odd = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (450, [float("inf")] * 6), (None, rows[0][1])]
    vectors = quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = nearest(vectors, vectors.where("id % 50 = 0"), block_bytes=4 * 48).collect()
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v in rows}
    expected = {
        (q, rank, -score, v)
        for q in range(0, 300, 50)
        for rank, (score, v) in enumerate(sorted((-int(np.dot(whole[q], whole[v])), v) for v in whole if v != q)[:5], 1)
    }
    assert {(r["query_id"], r["rank"], r["score"], r["vec_id"]) for r in found} == expected and len(found) == 30


def test_large_components_and_repeated_queries(spark):
    rows = [(0, [1e8, 0.0]), (0, [1e8, 0.0]), *((i, [i / 256, 0.0]) for i in range(1, 9))]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = nearest(vectors, vectors.where("id = 0")).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 8, 8 * 25_600_000_000)] + [
        (rank, 9 - rank, (9 - rank) * 25_600_000_000) for rank in range(2, 6)
    ]
    other = quantised(spark.createDataFrame([(50, [-1e8, 2.0])], "vec_id long, embedding array<double>"))
    with pytest.raises(Exception, match="exceed 64 bits"):
        nearest(other, vectors.where("id = 0")).collect()


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_searches_over_empty_tables_and_texts(spark):
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    for rows in ([], [(1, None, "n", "d", 1), (2, "", "n", "d", 1), (None, " .", "n", "d", 1)]):
        assert contaminated(spark.createDataFrame(rows, DOCS), benchmark).count() == 0
    vectors = quantised(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>"))
    none = vectors.where("id > 1")
    assert nearest(none, none).count() == nearest(vectors, none).count() == nearest(none, vectors).count() == 0
