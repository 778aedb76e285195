"""The sales feed: CSV batch files, stored as one row per line.

``sales_feed`` holds ``(file_name, line_no, line)``.  Ingest rebuilds each
file as a text file of its lines (in line order) in a landing folder, then
reads the folder and keeps every line that is a record.  A record has exactly
six RFC 4180 fields, each id and the piece count is empty or a signed 64-bit
integer, and the date is empty or a valid ``yyyy-MM-dd`` date; an empty
unquoted field is null and ``""`` is empty text.  Line 1 of a file is its
header; blank lines are skipped.

Spark's CSV reader repairs stray quotes instead of rejecting them, and ends a
line at a carriage return.  So files are read line by line, up to the line
feed, and :func:`parse_lines` tests a line's form before it parses it with the
declared schema.  The quarantine (:func:`bad_lines`) makes the same test on
the stored lines: kept records, quarantined lines, blank lines and the header
add up to every line of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewstar.schemas import FEED_RECORD
from skewstar.sources.csv import READ_OPTIONS

CORRUPT_COLUMN = "_corrupt_record"

#: Reads whole lines as one column: the separator and the quote are
#: noncharacters, which no text file holds.  The reader skips each file's header.
LINE_OPTIONS = {"header": "true", "sep": "\uffff", "quote": "\ufffe", "lineSep": "\n", "nullValue": "\uffff"}

RECORD_OPTIONS = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "enforceSchema")} | {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "lineSep": "\n",
}

#: Forms of a field, by its type.  Possessive quantifiers keep a long text from
#: using up the stack.
_FIELD_FORMS = {
    T.LongType(): '(?:[+-]?[0-9]++|"[+-]?[0-9]++"|)',
    T.DateType(): '(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|"[0-9]{4}-[0-9]{2}-[0-9]{2}"|)',
    T.StringType(): '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)',
}
RECORD_FORM = "\\A" + ",".join(_FIELD_FORMS[f.dataType] for f in FEED_RECORD.fields) + "\\z"


def is_blank(line: Column) -> Column:
    """Lines the CSV reader skips: empty or only white space/control characters."""
    return line.rlike("^[\\x00-\\x20]*$")


def write_feed_files(feed: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Rebuild every feed file as one text file under ``folder``.

    Lines of one file go to one task (hash on the file name) and are written
    in ``line_no`` order into the folder ``file_name=<name>``, so a file's
    header stays its first line.  Feed files are small (a few hundred lines),
    so the hash spreads the work evenly.  ``mode="append"`` lands more files
    next to earlier ones.
    """
    (
        feed.select("file_name", "line_no", "line")
        .repartition(F.col("file_name"))
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode(mode)
        .partitionBy("file_name")
        .text(folder)
    )


def _records(line: Column) -> Column:
    """The record that a line holds, as an array of one, or an empty array."""
    fields = [*FEED_RECORD.fields, T.StructField(CORRUPT_COLUMN, T.StringType())]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    text = F.regexp_replace(line, "\r\\z", "")
    record = F.when(text.rlike(RECORD_FORM), F.from_csv(text, schema, RECORD_OPTIONS))
    # The form admits integers beyond 64 bits and days that don't exist, which parsing marks.
    return F.filter(F.array(record), lambda r: r.isNotNull() & r.getField(CORRUPT_COLUMN).isNull())


def parse_lines(lines: DataFrame) -> DataFrame:
    """The records among ``lines``: column ``line`` gives way to the record's
    columns, and other columns stay.  Malformed and blank lines give no row,
    nor does a header, whose names aren't numbers.  A carriage return before
    the line break belongs to the break."""
    others = [c for c in lines.columns if c != "line"]
    return lines.select(*others, F.inline(_records(F.col("line")))).drop(CORRUPT_COLUMN)


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder of feed files: header skipped, declared schema,
    malformed records dropped.  Adds ``file_name`` (from the folder layout of
    :func:`write_feed_files`) so one file's records can be selected with
    partition pruning."""
    return parse_lines(spark.read.schema("line string, file_name string").options(**LINE_OPTIONS).csv(folder))


def as_sales_records(records: DataFrame) -> DataFrame:
    """Feed records in the sales column names (``date`` becomes ``sale_date``)."""
    return records.select(
        "order_id",
        "product_id",
        "seller_id",
        F.col("date").alias("sale_date"),
        "num_pieces_sold",
        "bill_raw_text",
    )


HEADER, BLANK, BAD, RECORD = "header", "blank", "bad", "record"


def classify_lines(feed: DataFrame) -> DataFrame:
    """Add ``kind`` to every feed line: ``header`` (line 1), ``blank``,
    ``bad`` (a malformed record) or ``record`` (a record ingest keeps)."""
    kind = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(is_blank(F.col("line")), F.lit(BLANK))
        .when(F.size(_records(F.col("line"))) == 1, F.lit(RECORD))
        .otherwise(F.lit(BAD))
    )
    return feed.withColumn("kind", kind)


def bad_lines(feed: DataFrame) -> DataFrame:
    """Feed lines that ingest drops as malformed: not the header (line 1), not
    blank, and not a valid record.  Columns as stored."""
    return classify_lines(feed).where(F.col("kind") == BAD).select("file_name", "line_no", "line")


def file_summary(feed: DataFrame) -> DataFrame:
    """Per feed file: its lines, the records ingest keeps, the malformed lines
    and the blank lines (the header is the remaining line)."""
    kinds = classify_lines(feed)

    def n(kind: str):
        return F.count(F.when(F.col("kind") == kind, F.lit(1)))

    return kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(RECORD).alias("n_records"),
        n(BAD).alias("n_bad"),
        n(BLANK).alias("n_blank"),
    )
