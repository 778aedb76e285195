"""Language identification by multinomial naive Bayes on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.llm.tokens import slices

#: Language of a text that is null or has no letter.
UNKNOWN = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
#: Characters whose n-grams are counted at once.
BATCH_CHARS = 1 << 19
#: Bytes of log probabilities looked up at once.
LOOKUP_BYTES = 16 << 20
#: More languages than this are taken for a column that doesn't hold languages.
MOST_LANGUAGES = 1000
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def letter_table() -> np.ndarray:
    """For each Unicode code point, itself if it is a letter, else 0."""
    return np.array([code if chr(code).isalpha() else 0 for code in range(0x110000)], dtype=np.uint32)


def batches_of(texts: list[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Texts in lower case, joined to strings of bounded length, with the row
    and the start of each part.  Long texts are cut at spaces, which no n-gram
    spans."""
    parts, rows, starts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for part in slices(text or "", BATCH_CHARS):
            part = part.lower()  # can make it longer, so before its length counts
            parts.append(part)
            rows.append(row)
            starts.append(size)
            size += len(part) + 1
            if size >= BATCH_CHARS:
                yield " " + " ".join(parts) + " ", np.array(rows), np.array(starts)
                parts, rows, starts, size = [], [], [], 0
    if parts:
        yield " " + " ".join(parts) + " ", np.array(rows), np.array(starts)


def ngrams(text: str, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the places and buckets of the n-grams of a lower-case
    text's words.  A word's first and last n-grams include the gap beside it."""
    codes = letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    is_letter = codes > 0
    for order in ORDERS:
        size = max(0, len(codes) - order + 1)
        mixed = np.full(size, order, dtype=np.uint32)
        inside = np.ones(size, dtype=bool)
        for i in range(order):
            mixed = (mixed ^ codes[i : i + size]) * np.uint32(MULTIPLIERS[i % 3])
            mixed ^= mixed >> np.uint32(15)
            if 0 < i < order - 1 or order == 1:
                inside &= is_letter[i : i + size]
        if order == 2:
            inside &= is_letter[:size] | is_letter[1 : 1 + size]
        places = np.flatnonzero(inside)
        yield places, (mixed[places] >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", smoothing: float = 0.5):
    """``(languages, weights, priors)`` from every row with a text and a language.

    ``weights`` holds the logarithm of each bucket's probability in each
    language (buckets by languages).  Tasks count n-grams of all their texts
    and send one row for each language and bucket, so what reaches the driver
    is bounded by 65,536 rows a language whatever the corpus.
    """
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    sizes = rows.groupBy("lang").count().orderBy("lang").limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MOST_LANGUAGES} values")
    languages = [row["lang"] for row in sizes]
    buckets = 1 << BUCKET_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        totals = np.zeros(len(languages) * buckets, dtype=np.int64)
        for batch in batches:
            base = batch["lang"].map({name: i * buckets for i, name in enumerate(languages)}).to_numpy(np.int64)
            for text, rows, starts in batches_of(batch["text"].tolist()):
                at = base[rows]
                for places, found in ngrams(text, letters):
                    part = np.searchsorted(starts, places, side="right") - 1
                    totals += np.bincount(at[part] + found, minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"cell": seen, "n": totals[seen]})

    counts = np.zeros(len(languages) * buckets)
    if languages:
        summed = rows.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        counts[summed["cell"].to_numpy(np.int64)] = summed["n"].to_numpy(np.float64)
    counts = counts.reshape(len(languages), buckets).T + smoothing
    documents = np.array([row["count"] for row in sizes], dtype=np.float64)
    return languages, np.log(counts / counts.sum(axis=0)), np.log(documents / max(documents.sum(), 1))


def language_of(docs: DataFrame, model, text_column: str = "text") -> Column:
    """A column ``struct<lang_pred, score>`` for rows of ``docs``, computed from
    the whole text alone.

    ``score`` is the posterior probability of the predicted language.  A text
    that is null or has no letter is ``und`` with score 1, and without any
    learned language every text is ``und``, with score 0 if it has letters.
    """
    languages, weights, priors = model
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    most = max(1, LOOKUP_BYTES // (4 * max(1, len(languages))))  # n-grams

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters, table = letter_table(), sent.value
        for batch in texts:
            totals = np.zeros((len(batch), len(languages)))
            has_letters = np.zeros(len(batch), dtype=bool)
            for text, rows, starts in batches_of(batch.tolist()):
                for places, found in (
                    (places[at : at + most], found[at : at + most])
                    for places, found in ngrams(text, letters)
                    for at in range(0, len(places), most)
                ):
                    bounds = np.searchsorted(places, starts)
                    full = np.flatnonzero(np.diff(bounds, append=len(places)))
                    if len(full):
                        has_letters[rows[full]] = True
                        if languages:
                            sums = np.add.reduceat(table[found], bounds[full], axis=0, dtype=np.float64)
                            np.add.at(totals, rows[full], sums)
            result = pd.DataFrame({"lang_pred": UNKNOWN, "score": np.where(has_letters, 0.0, 1.0)}, index=batch.index)
            if languages and len(batch):
                totals += priors
                best = totals.argmax(axis=1)
                share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
                result["lang_pred"] = np.where(has_letters, np.array(languages, dtype=object)[best], UNKNOWN)
                result["score"] = np.where(has_letters, share, 1.0)
            yield result

    # Marked so that a filter on the result isn't moved below it, which would compute it twice.
    return predict.asNondeterministic()(F.col(text_column))


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from training: a fifth of them, by id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(docs, model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
