"""Licences recognised by the order of their sentences.

A text is read as lower-case words, in which the sentences of known licences
are looked up by name.  A licence is found where its rule, an ordered list of
such names, matches names found in that order and near one another.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.llm.license_texts import OPENINGS, RULES, SENTENCES

#: Known sentences with fewer words than this are plain statements, which count only if they stand by themselves.
STATEMENT_WORDS = 10
#: Most characters between two sentences of one licence, and after the opening of a text of many pages.
GAP, GAP_IN_LONG_TEXT = 2000, 50_000
#: What parts a statement from the words around it.
BREAK = re.compile(r"[.!?:;,()\[\]{}<>|\n]|\s[-\u2013\u2014]+\s")
WORD = re.compile(r"[^\W_]+(?:[.][^\W_]+)*")
MATCHES = "doc_id long, license string, sentences array<string>, start long, length long"


def lowered(text: str) -> str:
    """The text in lower case and of the same length, which only the capital
    I with a dot would change."""
    return text.replace("\u0130", "i").lower()


class LicenseMatcher:
    """Finds licences in one text at a time."""

    def __init__(self, sentences: dict[str, str | tuple[str, ...]], rules: Iterable[tuple[str, tuple[str, ...]]]):
        #: Wordings and their names by first word, longer ones first.
        self.wordings: dict[str, list[tuple[list[str], str]]] = {}
        for name, wordings in sentences.items():
            for wording in (wordings,) if isinstance(wordings, str) else wordings:
                words = WORD.findall(lowered(wording))
                self.wordings.setdefault(words[0], []).append((words, name))
        for known in self.wordings.values():
            known.sort(key=lambda wording: -len(wording[0]))
        #: Rules by their first sentence, longer ones first.
        self.rules_from: dict[str, list[tuple[str, tuple[str, ...]]]] = {}
        for rule in sorted(rules, key=lambda rule: -len(rule[1])):
            self.rules_from.setdefault(rule[1][0], []).append(rule)

    def known_sentences(self, text: str) -> Iterator[tuple[str, int, int]]:
        """``(name, start, end)`` of each known sentence, in text order.

        Words alone are compared, so a sentence is found however its lines are
        wrapped, indented or marked as comments, and whatever stands before it.
        """
        low = lowered(text)
        words, spans, free = WORD.findall(low), [], 0
        for at in [at for at, word in enumerate(words) if word in self.wordings]:
            if at < free:
                continue
            for wording, name in self.wordings[words[at]]:
                end = at + len(wording)
                if words[at + 1 : at + 2] != wording[1:2] or words[at:end] != wording:
                    continue
                spans = spans or [word.span() for word in WORD.finditer(low)]
                before = text[spans[at - 1][1] : spans[at][0]] if at else "\n"
                after = text[spans[end - 1][1] : spans[end][0]] if end < len(words) else "\n"
                if len(wording) >= STATEMENT_WORDS or (BREAK.search(before) and BREAK.search(after)):
                    yield name, spans[at][0], spans[end - 1][1]
                    free = end
                    break

    def licenses(self, text: str) -> list[tuple[str, list[str], int, int]]:
        """``(license, sentence names, start, length)`` of each rule that
        matches, longer rules first; no sentence serves two matches.

        Sentences of other licences may stand between those of a rule, and are
        matched for themselves.
        """
        found, taken, matches = list(self.known_sentences(text)), set(), []
        for at, (name, start, _) in enumerate(found):
            for license_name, rule in self.rules_from.get(name, ()) if at not in taken else ():
                chosen = self._follow(rule, found, at, taken)
                if chosen:
                    taken.update(chosen)
                    matches.append((license_name, list(rule), start, found[chosen[-1]][2] - start))
                    break
        return matches

    @staticmethod
    def _follow(rule: tuple[str, ...], found: list[tuple[str, int, int]], at: int, taken: set[int]) -> list[int]:
        """The places in ``found`` of the rule's sentences, the first of which
        is at ``at``; empty if one is missing or out of order."""
        chosen = [at]
        for place in range(at + 1, len(found)):
            if len(chosen) == len(rule):
                break
            last, (name, start, _) = found[chosen[-1]], found[place]
            if start - last[2] > (GAP_IN_LONG_TEXT if last[0] in OPENINGS else GAP):
                break
            if place not in taken and name in rule:
                if name != rule[len(chosen)]:
                    break
                chosen.append(place)
        return chosen if len(chosen) == len(rule) else []


def find_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sentences: dict[str, str | tuple[str, ...]] = SENTENCES,
    rules: Iterable[tuple[str, tuple[str, ...]]] = RULES,
) -> DataFrame:
    """A row for each licence found: ``doc_id``, ``license``, the names of the
    matched ``sentences``, and ``start`` and ``length`` in characters.

    Each text is read whole and on its own, so nothing is shuffled.  Null and
    empty texts have no licence; repeated rows and rows without an id are
    scanned like any other; other columns are not read.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = LicenseMatcher(sentences, rules)
        for batch in batches:
            rows = [
                (doc_id, *match)
                for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                if text
                for match in matcher.licenses(text)
            ]
            columns = ["doc_id", "license", "sentences", "start", "length"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInPandas(scan, MATCHES)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences named or quoted in every document."""
    return find_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
