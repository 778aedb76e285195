"""Writes small star schemas, made up for the tests, as a folder of tables."""

from __future__ import annotations

import datetime as dt

from skewstar.schemas import FEED_HEADER, TABLES


def day(number: int) -> dt.date:
    return dt.date(2025, 6, number)


def at(number: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 6, number, hour)


def feed_lines(**files: list[str]) -> list[tuple]:
    """Rows of a feed table: a header and the given lines for each file."""
    return [(f"in/{name}.csv", i, line) for name, lines in files.items() for i, line in enumerate([FEED_HEADER, *lines], 1)]


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write the named tables, and the others of a star schema as empty ones."""
    for name, schema in TABLES.items():
        rows = spark.createDataFrame(tables.get(name, []), schema)
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
