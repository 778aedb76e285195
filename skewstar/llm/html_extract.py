"""The main text of web pages, by a graphical model over the page's tree.

Every block element is either content or not.  A block's names and text speak
for one or the other, and potentials between parent and child, one table for
each kind of block, say how far the choice is passed on.  Sum-product messages, first from the leaves up
and then from the root down, give each block's exact probability of being
content.  All potentials are learned by counting labelled pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewstar.llm.html_blocks import Page

#: Different features a model may hold; rarer ones than these are dropped in training.
MOST_FEATURES = 100_000
#: Weight, before any count, of each label of a block under either label of its parent.
STAY = np.array([[1.9, 0.1], [0.1, 1.9]])


def kinds(page: Page) -> list[str]:
    """Each block's tag, with a dot if it has a class, id or role."""
    return [tag + "." * bool(names) for tag, names in zip(page.tags, page.names)]


def features(page: Page) -> list[list[str]]:
    """What is seen of each block: the words of its names, and one feature for
    the amount, linking and ending of the text directly in it."""
    seen = [[f"name {word}" for word in names] for names in page.names]
    sizes, linked, ends = Counter(), Counter(), {}
    for block, text, links in page.blocks():
        sizes[block] += len(text)
        linked[block] += links
        ends[block] = text[-1]
    kind = kinds(page)
    for block, size in sizes.items():
        # A block without text of its own is judged by what it holds.
        amount = "short" if size < 40 else "line" if size < 150 else "long"
        linking = "linked" if linked[block] > size / 2 else "plain"
        ending = "stop" if ends[block] in ".!?" else "open"
        seen[block].append(f"text {kind[block]} {amount} {linking} {ending}")
    return seen


def labels(page: Page) -> list[int]:
    """1 for each block that is content by the nearest ``data-main`` around it."""
    found: list[int] = []
    for parent, mark in zip(page.parents, page.marks):
        found.append(int(mark == "1") if mark is not None else found[parent] if parent >= 0 else 0)
    return found


def train(labelled: DataFrame, html_column: str = "html", smoothing: float = 0.5) -> dict:
    """A model from pages in which ``data-main="1"`` marks what is content and
    ``data-main="0"`` what isn't, each for the element and all inside it.

    The model holds, as logarithms, the probability of each feature under
    either label (``seen``), and for each kind of block the probability of its
    label given its parent's (``pairs``; the empty kind stands for all others).
    Null pages are skipped; without any page nothing is content.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for html in batch["html"].dropna():
                page = Page(html)
                truth = labels(page)
                for parent, label, kind, names in zip(page.parents, truth, kinds(page), features(page)):
                    above = truth[parent] if parent >= 0 else 0
                    counts[f"pair {above} ", label] += 1
                    counts[f"pair {above} {kind}", label] += 1
                    for name in names:
                        counts[name, label] += 1
        rows = [(name, label, n) for (name, label), n in counts.items()]
        yield pd.DataFrame(rows, columns=["name", "label", "n"])

    counted = (
        labelled.select(F.col(html_column).alias("html"))
        .mapInPandas(count, "name string, label int, n long")
        .groupBy("name")
        .agg(*[F.sum(F.when(F.col("label") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in (0, 1)])
        .orderBy(F.desc(F.col("n0") + F.col("n1")), "name")
        .limit(MOST_FEATURES)
        .collect()
    )
    table = {row["name"]: np.array([row["n0"], row["n1"]], dtype=float) for row in counted}
    known = {"", *(name.split(" ")[2] for name in table if name.startswith("pair "))}
    pairs = {
        kind: np.stack([table.get(f"pair {above} {kind}", np.zeros(2)) + smoothing * keep for above, keep in enumerate(STAY)])
        for kind in known
    }
    blocks = {kind: pair.sum(axis=0) for kind, pair in pairs.items()}
    seen = {}
    for name, n in table.items():
        what, value = name.split(" ")[:2]
        if what != "pair":
            # How much text a block holds is judged against blocks of the same kind.
            seen[name] = np.log((n + smoothing) / (blocks[value if what == "text" else ""] + 2 * smoothing))
    return {
        "pairs": {kind: np.log(pair / pair.sum(axis=1, keepdims=True)) for kind, pair in pairs.items()},
        "seen": seen,
    }


def content_probabilities(page: Page, model: dict) -> np.ndarray:
    """Each block's marginal probability of being content."""
    seen = model["seen"]
    pairs = [model["pairs"].get(kind, model["pairs"][""]) for kind in kinds(page)]
    size = len(page.tags)
    own = np.zeros((size, 2))
    for block, names in enumerate(features(page)):
        for name in names:
            if name in seen:
                own[block] += seen[name]
    # Children follow their parents, so one pass backwards sends all messages up.
    upward, sent = own, np.zeros((size, 2))
    for block in range(size - 1, 0, -1):
        sent[block] = np.logaddexp(*(pairs[block] + upward[block]).T)
        upward[page.parents[block]] += sent[block]
    downward = np.zeros((size, 2))
    downward[0] = pairs[0][0]
    for block in range(1, size):
        parent = page.parents[block]
        rest = downward[parent] + upward[parent] - sent[block]
        downward[block] = np.logaddexp(rest[0] + pairs[block][0], rest[1] + pairs[block][1])
    belief = upward + downward
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700)))


def main_text(html: str, model: dict, threshold: float = 0.5) -> str:
    """The text of the blocks that are content, in page order, joined by spaces."""
    page = Page(html)
    likely = content_probabilities(page, model)
    return " ".join([text for block, text, _ in page.blocks() if likely[block] >= threshold])


def extract(
    pages: DataFrame, model: dict, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages``.

    Character references are decoded, white space within a block becomes one
    space, and nothing of a content block is dropped.  A null or empty page
    has an empty text.  Repeated rows and rows without an id are kept; other
    columns are not read.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, sent.value) if page else "" for page in html], dtype=object)

    return pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), text_of(F.col(html_column)).alias("text")
    ).withColumn("n_chars", F.char_length("text").cast("long"))
