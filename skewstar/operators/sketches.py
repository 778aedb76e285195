"""Bounded-memory summaries: distinct-count estimates, heavy hitters,
approximate quantiles and Bernoulli sampling.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``):
  fixed-size registers per task, merged by taking maxima, so the estimate
  does not depend on how rows are partitioned or repeated.
* Heavy hitters use Misra-Gries summaries.  Each task keeps at most ``m``
  counters (folding Arrow batches into them) and emits them with its number of
  keyed rows; summaries from all tasks are added per key in an ordinary
  shuffled aggregate.  Every estimate undercounts by at most ``N / (m + 1)``,
  with ``N`` the number of keyed rows, so ``m >= 4 / share`` bounds the error
  by ``share * N / 4``.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries per task).
* Sampling keeps a row when a hash of its file and position within the file
  falls below the fraction: independent per row (copies included) and the
  same on every rerun over the same files, whatever the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewstar.functions.arith import unit_interval
from skewstar.workspace import checkpoint_root

DISTINCT_RSD = 0.01


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the distinct non-null values of ``col``."""
    return F.approx_count_distinct(col, rsd)


def _misra_gries(m: int):
    """Per-task Misra-Gries over Arrow batches of one ``key`` column.

    Emits up to ``m`` (key, est) rows, and the number of keyed rows under the
    null key.  Self-contained so Python workers need nothing but pandas.
    """

    def summarise(batches):
        import pandas as pd

        counters, rows = pd.Series(dtype="int64"), 0
        for pdf in batches:
            keys = pdf["key"].dropna().astype("int64")
            rows += len(keys)
            if len(keys) == 0:
                continue
            merged = counters.add(keys.value_counts(), fill_value=0)
            if len(merged) > m:
                cut = merged.nlargest(m + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            counters = merged.astype("int64")
        keys = pd.array([*counters.index, None], dtype="Int64")
        yield pd.DataFrame({"key": keys, "est": [*counters, rows]})

    return summarise


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the non-null ``key`` rows, with
    estimated counts (``key``, ``est_cnt``).

    Guarantees, with ``N`` the number of non-null keyed rows: every key with
    at least ``share * N`` rows is returned; no key with fewer than
    ``share * N / 2`` rows is; each estimate is within ``share * N / 4`` of
    the true count (it never overcounts).

    ``df`` is read once: the merged summaries are checkpointed, and both the
    estimates and ``N`` come from there.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    m = math.ceil(4 / share)
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("est", T.LongType())])
    keys = df.select(F.col(key).cast("long").alias("key"))
    summaries = keys.mapInPandas(_misra_gries(m), schema)
    checkpoint_root(df.sparkSession)
    merged = summaries.groupBy("key").agg(F.sum("est").alias("est")).checkpoint()
    total = merged.where(F.col("key").isNull()).select("est").scalar()
    return merged.where(F.col("key").isNotNull() & (F.col("est") >= F.lit(0.75 * share) * total)).select(
        F.col("key").alias(key), F.col("est").alias("est_cnt")
    )


def quantiles(values: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per ``q`` with the approximate ``q``-quantile of ``col``
    (rank error at most ``1 / accuracy`` of the count); no rows when ``col``
    has no non-null value."""
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    summary = values.agg(F.percentile_approx(col, q_array, accuracy).alias("v"))
    zipped = summary.select(F.explode(F.arrays_zip(q_array.alias("q"), F.col("v").alias(col))).alias("z"))
    return zipped.where(F.col("z").isNotNull()).select(F.col("z.q").alias("q"), F.col(f"z.{col}").alias(col))


def bernoulli_sample(scan: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a file scan independently with probability ``fraction``.

    ``scan`` must come straight from a file reader (it uses the hidden
    ``_metadata`` column).  The draw hashes the seed, the file and the row's
    position in it, so reruns over the same files keep the same rows on any
    number of tasks, and repeated rows are drawn independently.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be in [0, 1]")
    draw = unit_interval(
        F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    )
    return scan.where(draw < F.lit(fraction)).select(*scan.columns)
