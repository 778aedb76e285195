"""Aggregates over the sales fact table that stay cheap under key skew.

The recurring pattern is *aggregate, then join*: the fact table is reduced
per join key (and per grouping key) before it meets a dimension.  Partial
aggregation folds a hot key inside every map task, so the shuffle carries one
row per key per task instead of the hot key's rows, and the join that
follows sees one row per key.  The results equal those of joining first:

* a fact row meets each of the ``k`` dimension rows of its key, so per-key
  sums are multiplied out over the dimension rows after the join;
* price is constant within a dimension row, so ``sum(price * pieces)`` over
  the pairs is ``price * sum(pieces)`` per dimension row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewstar.functions.arith import safe_ratio


def per_key_pieces(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: rows (``n_rows``), sum of non-null pieces (``pieces``, null
    if none) and number of non-null pieces (``n_pieces``)."""
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("num_pieces_sold").alias("pieces"),
        F.count("num_pieces_sold").alias("n_pieces"),
    )


def priced_pieces(
    sales: DataFrame, products: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregated sales per (product_id, *keys) joined to every catalog row
    of the product: ``n_rows``, ``pieces``, ``n_pieces`` and ``price``.

    Null and unknown product ids drop out, as in an inner join.
    """
    pre = per_key_pieces(sales.where(F.col("product_id").isNotNull()), ["product_id", *keys])
    catalog = products.where(F.col("product_id").isNotNull()).select("product_id", "price")
    return pre.join(catalog, on="product_id", how="inner")


def revenue_totals(priced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Orders (joined pairs), pieces and revenue per ``keys`` from
    :func:`priced_pieces` rows.  Revenue sums ``price * pieces`` over pairs
    where both are non-null, exactly, in 64-bit integers."""
    return priced.groupBy(*keys).agg(
        F.sum("n_rows").alias("orders"),
        F.sum("pieces").alias("pieces"),
        F.sum(F.col("price") * F.col("pieces")).alias("revenue"),
    )


def mean_revenue(priced: DataFrame) -> DataFrame:
    """Mean of ``price * num_pieces_sold`` over joined pairs with both values
    non-null, as one row ``avg_revenue`` (null when there is no such pair)."""
    valid = F.col("price").isNotNull()
    return priced.agg(
        F.try_divide(
            F.sum(F.col("price") * F.col("pieces")).cast("double"),
            F.sum(F.when(valid, F.col("n_pieces"))).cast("double"),
        ).alias("avg_revenue")
    )


def target_share_per_seller(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller matched by at least one sale: the mean over its orders of
    pieces / daily_target (``avg_ratio``), a fraction, null when no order
    has a defined ratio.  Sales are reduced per seller before the join."""
    pre = per_key_pieces(sales.where(F.col("seller_id").isNotNull()), ["seller_id"])
    targets = sellers.where(F.col("seller_id").isNotNull()).select("seller_id", "daily_target")
    joined = pre.join(targets, on="seller_id", how="inner")
    return ratio_mean(joined, ["seller_id"])


def ratio_mean(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of per-order ratios from per-key piece sums joined to targets."""
    defined = F.col("daily_target").isNotNull() & (F.col("daily_target") != 0)
    ratio_sum = F.when(defined, safe_ratio(F.col("pieces"), F.col("daily_target")))
    n_defined = F.when(defined & F.col("pieces").isNotNull(), F.col("n_pieces"))
    return joined.groupBy(*keys).agg(
        F.try_divide(F.sum(ratio_sum), F.sum(n_defined).cast("double")).alias("avg_ratio")
    )


def top_item_per_group(counts: DataFrame, group: str, item: str, cnt: str = "cnt") -> DataFrame:
    """For each group, the item with the largest count, ties to the smaller
    item, as an aggregate (no window, so a group's rows are never gathered in
    one task)."""
    best = F.min(F.struct((-F.col(cnt)).alias("neg"), F.col(item).alias("item")))
    return counts.groupBy(group).agg(best.alias("_best")).select(
        F.col(group), F.col("_best.item").alias(item), (-F.col("_best.neg")).alias(cnt)
    )


def key_skew(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Skew profile of each of ``columns`` in one scan: row count, nulls,
    distinct non-null values, the most frequent value (ties to the smaller)
    and its share of all rows.  An empty table has a row for each column too."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("key")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.key")
    counts = stacked.groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("cnt"))
    none = F.array(*[F.lit(c) for c in columns])
    counts = counts.unionByName(
        df.sparkSession.range(1).select(
            F.explode(none).alias("column_name"),
            F.lit(None).cast(counts.schema["key"].dataType).alias("key"),
            F.lit(0).cast("long").alias("cnt"),
        )
    )
    is_null = F.col("key").isNull()
    top = F.min(F.when(~is_null, F.struct((-F.col("cnt")).alias("neg"), F.col("key").alias("k"))))
    summary = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("n_rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("cnt"))), F.lit(0)).alias("n_null"),
        F.count(F.when(~is_null, F.lit(1))).alias("n_distinct"),
        top.alias("_top"),
    )
    return summary.select(
        "column_name",
        "n_rows",
        "n_null",
        "n_distinct",
        F.col("_top.k").alias("top_key"),
        (-F.col("_top.neg")).alias("top_count"),
        safe_ratio(-F.col("_top.neg"), F.col("n_rows")).alias("top_share"),
    )
