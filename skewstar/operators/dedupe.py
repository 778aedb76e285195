"""Deduplication and repeated-key detection.

Neither gathers a key's rows whole into one task before reducing them.  The
latest row per key is a ``row_number() = 1`` filter, which Spark plans with a
partial group limit before the shuffle (each map task keeps only its newest
row per key), so a key repeated millions of times is cut down in every map
task.  Repeated-key detection counts keys from the key column alone first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewstar.operators.skew import join_small


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: a row with the greatest ``version``.

    Rows sharing a key and its greatest version are expected to be copies of
    one another, so which of them is kept does not matter.  Columns keep their
    order and values, nulls included.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return (
        df.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def repeated_keys(
    df: DataFrame, key: str, version_columns: Sequence[str], max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Keys in more than one row: ``cnt`` rows and ``versions`` distinct
    combinations of ``version_columns`` (nulls equal to nulls).

    Repeated keys are found first from the key column alone (a narrow,
    partially aggregated shuffle).  Only the rows of those keys are then
    compared in full: they are picked out by a broadcast semi join when the
    repeated keys number at most ``max_broadcast_rows``, so wide columns of
    the other rows never cross the network.
    """
    repeated = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    )
    rows = join_small(df.select(key, *version_columns), repeated, key, "left_semi", max_broadcast_rows)
    version = F.struct(*[F.col(c) for c in version_columns])
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"), F.count_distinct(version).alias("versions")
    )
