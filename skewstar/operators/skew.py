"""Hot-key detection, salting and size-checked broadcasts.

A fact table whose join key is skewed (one key holding a large share of the
rows) sends all of that key's rows to one task of a shuffled join.  Salting
spreads them: each hot fact row gets one salt in ``0..salts-1``, each
dimension row of a hot key is copied once per salt, and the join runs on
``(key, salt)``.  Every fact row still meets each of its dimension rows exactly
once, so the join's rows are those of the plain inner join whatever salts are
drawn.

Design points:

* Hot keys stay a DataFrame (at most ``k`` rows, ties broken on the key so
  both sides see the same set) and reach the fact side as a broadcast hash
  join: the fact table is never shuffled to find out which rows are hot.
* A row's salt is a hash of the columns the caller names (all columns by
  default), so reruns give the same salts whatever the partitioning.
* The salted pair join is a shuffled sort-merge join on ``(key, salt)``; the
  dimension grows by ``k * (salts - 1)`` rows at most.
* A fixed number of salts divides a hot key's rows by that number only; with
  :func:`adaptive_salts` each hot key gets salts in proportion to its row
  count, so salted buckets stay near a chosen size as the data grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewstar import workspace

DEFAULT_HOT_KEYS = 100
DEFAULT_SALTS = 101


def key_counts(fact: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key value (``key``, ``cnt``); partial aggregation
    collapses a hot key inside each map task before the shuffle."""
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))


def hot_keys(fact: DataFrame, key: str, k: int = DEFAULT_HOT_KEYS) -> DataFrame:
    """The ``k`` non-null keys in the most fact rows, with their row counts.

    Ties go to the smaller key so that the set is deterministic; the plan is a
    partial/final count followed by a bounded top-k (``TakeOrderedAndProject``).
    """
    return key_counts(fact, key).orderBy(F.col("cnt").desc(), F.col(key).asc()).limit(k)


def adaptive_salts(hot: DataFrame, rows_per_salt: int) -> DataFrame:
    """Give each hot key (with its ``cnt``) its own number of salts,
    ``n_salts = ceil(cnt / rows_per_salt)``, so every salted bucket holds about
    ``rows_per_salt`` fact rows however large the key grows.  The dimension
    gains at most one row for every ``rows_per_salt`` fact rows."""
    if rows_per_salt < 1:
        raise ValueError("rows_per_salt must be positive")
    n = F.ceil(F.col("cnt") / F.lit(float(rows_per_salt)))
    return hot.withColumn("n_salts", F.greatest(F.lit(1), n).cast("int"))


def _salt_counts(hot: DataFrame, key: str, salts: int) -> DataFrame:
    """(key, n_salts), one row per non-null hot key: the per-key count from
    :func:`adaptive_salts` when present, else ``salts``.  A key listed twice
    is salted once, so a caller's own hot list cannot duplicate rows."""
    if salts < 1:
        raise ValueError("salts must be at least 1")
    n = F.col("n_salts").cast("int") if "n_salts" in hot.columns else F.lit(salts)
    listed = hot.where(F.col(key).isNotNull()).select(F.col(key), n.alias("n_salts"))
    return listed.groupBy(key).agg(F.max("n_salts").alias("n_salts"))


def replicate_keys(hot: DataFrame, key: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Pair every hot key with every one of its salts ``0..n-1`` (``key``,
    ``salt``); ``n`` is ``salts`` unless ``hot`` carries ``n_salts``."""
    counts = _salt_counts(hot, key, salts)
    return counts.select(
        F.col(key), F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
    )


def salt_dimension(
    dim: DataFrame, hot: DataFrame, key: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Copy each dimension row of a hot key once per salt; keep other rows once
    with salt 0.  Repeated dimension rows are copied independently."""
    replicas = F.broadcast(replicate_keys(hot, key, salts))
    joined = dim.join(replicas, on=key, how="left")
    return joined.select(
        *[F.col(c) for c in dim.columns], F.coalesce(F.col("salt"), F.lit(0)).alias("salt")
    )


def salt_fact(
    fact: DataFrame,
    hot: DataFrame,
    key: str,
    salts: int = DEFAULT_SALTS,
    hash_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Give each fact row of a hot key one salt in ``0..n-1`` and every other
    row (null keys included) salt 0.  No row is added or lost.

    The salt is ``pmod(xxhash64(hash_columns), n)``: deterministic, and close
    to uniform as long as the hashed columns vary between rows.  Exact copies
    of a row share a salt.
    """
    cols = list(hash_columns) if hash_columns else list(fact.columns)
    counts = F.broadcast(_salt_counts(hot, key, salts).withColumnRenamed("n_salts", "_n_salts"))
    salt = F.when(
        F.col("_n_salts").isNotNull(),
        F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_n_salts")).cast("int"),
    ).otherwise(F.lit(0))
    joined = fact.join(counts, on=key, how="left")
    return joined.select(*[F.col(c) for c in fact.columns], salt.alias("salt"))


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    k: int = DEFAULT_HOT_KEYS,
    salts: int = DEFAULT_SALTS,
    hash_columns: Sequence[str] | None = None,
    hot: DataFrame | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Inner join of ``fact`` and ``dim`` on ``key`` through salted keys.

    Returns ``key``, ``salt``, the other fact columns and the other dimension
    columns.  With ``rows_per_salt``, each hot key gets as many salts as its
    size needs (:func:`adaptive_salts`) instead of a fixed ``salts``.  Only
    inner joins are offered: an outer join would repeat the unmatched
    dimension copies.  The pair join is hinted as a sort-merge join so the
    salt spreads the hot keys even when the dimension is small enough for
    Spark to broadcast it on its own.
    """
    if hot is None:
        hot = hot_keys(fact, key, k)
    if rows_per_salt:
        hot = adaptive_salts(hot, rows_per_salt)
    salted_fact = salt_fact(fact, hot, key, salts, hash_columns)
    salted_dim = salt_dimension(dim, hot, key, salts)
    return salted_fact.join(salted_dim.hint("merge"), on=[key, "salt"], how="inner")


def fits_in_rows(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    A plain count: each task sends one partial count, and a Parquet scan
    answers it from row-group metadata.  (``limit(n + 1).count()`` would send
    up to ``n`` rows from every partition to a single task.)
    """
    return df.count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after checking
    that it has at most ``max_rows`` rows; beyond that, a shuffled join whose
    skewed partitions adaptive execution splits.

    ``small`` is usually derived from a large table (distinct or repeated
    keys), so it is computed once and checkpointed to the session's shared
    checkpoint folder: the size check and the join both read the written
    rows, and a lost executor does not force the derivation to run again.
    """
    workspace.checkpoint_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)


def join_skewed(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = 1_000_000,
    rows_per_salt: int = 5_000_000,
    hash_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Join a skewed fact table to a dimension with the cheapest safe plan.

    * A dimension of at most ``max_broadcast_rows`` rows (counted) is
      broadcast: the fact table is not shuffled at all.
    * Otherwise an inner join is salted on the keys that need it: every key
      with more than ``rows_per_salt`` rows gets ``ceil(rows / rows_per_salt)``
      salts; all other rows keep salt 0.  There is at most one such key for
      every ``rows_per_salt`` rows.
    * Other join types use a shuffled join, whose skewed partitions adaptive
      execution splits.

    The rows are those of ``fact.join(dim, key, how)``; the salted plan's
    ``salt`` column is dropped.
    """
    if fits_in_rows(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), on=key, how=how)
    if how != "inner":
        return fact.join(dim, on=key, how=how)
    hot = adaptive_salts(key_counts(fact, key).where(F.col("cnt") > rows_per_salt), rows_per_salt)
    return salted_join(fact, dim, key, hash_columns=hash_columns, hot=hot).drop("salt")
