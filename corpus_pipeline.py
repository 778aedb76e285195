"""Documents to training sequences, in five stages.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame.  ``run``
writes what a stage returns and hands it to the next, so a stage can be
repeated alone and a lost executor costs only its own tasks.  All stages but
the last return the columns of ``documents``.

Ids may be null or repeated, texts null or empty, and the table may be empty or
have further columns, which are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.llm.decontaminate import contaminated
from skewstar.llm.language_id import UNKNOWN, held_out, language_of, train
from skewstar.llm.near_dedup import near_duplicates
from skewstar.llm.packing import pack_with_vocabulary
from skewstar.llm.substring_dedup import remove_repeats
from skewstar.workspace import new_folder


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name.

    Ids may be missing or repeated, so decisions about rows go by this number.
    It follows from a row's place in the stored files: ``docs`` has to be a table
    as it is read, which gives each row the same number every time.
    """
    name = "row_number"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sets ``lang`` to the language predicted from the text, and leaves out
    documents that are null or have no letter, which have none.  If no document
    is labelled, the language of the others stays unknown."""
    found = language_of(docs, train(docs.where(~held_out())))
    others = [c for c in docs.columns if c != "lang"]
    rows = docs.select(F.struct(*others).alias("doc"), found.alias("found"))
    # Only texts without letters are surely of no language.
    kept = rows.where((F.col("found.lang_pred") != UNKNOWN) | (F.col("found.score") < 1))
    return kept.select("doc.*", F.col("found.lang_pred").alias("lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the first row of each group of near duplicates, copies of a row included."""
    rows, number = _numbered(docs)
    groups = near_duplicates(rows, id_column=number).where("doc_id = component_id")
    return rows.join(groups.select(F.col("doc_id").alias(number)), number, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages that an earlier row holds, and leaves out documents of
    which nothing remains."""
    rows, number = _numbered(docs)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    cut = remove_repeats(rows.select(number, "text", others), id_column=number)
    cut = cut.where((F.size("removed") == 0) | (F.trim("text") != ""))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    values = {c: F.col(f"others.`{c}`") for c in docs.columns} | {
        "text": F.col("text"),
        "n_chars": F.when(F.size("removed") > 0, length).otherwise(F.col("others.n_chars")),
    }
    return cut.select(*[values[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    rows, number = _numbered(docs)
    leaks = contaminated(rows, spark.read.parquet(f"{tables}/benchmark.parquet"), id_column=number)
    return rows.join(leaks.select(F.col("doc_id").alias(number)).distinct(), number, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The remaining texts as pieces of token sequences of length 4,096."""
    return pack_with_vocabulary(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each result is a table in the shared folder."""
    folder = new_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
