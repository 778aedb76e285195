"""Approximate and sampling jobs over the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.operators import sketches, skew
from skewstar.plans.salting import SALE_SALT_COLUMNS
from skewstar.sources.tables import products, sales_orders

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_products_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct products sold (HyperLogLog++, 1% relative
    standard error)."""
    sales = sales_orders(spark, base_dir)
    return sales.agg(sketches.approx_distinct("product_id").alias("products_sold_est"))


def approx_daily_distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct products sold per sale day (null dates form one group)."""
    sales = sales_orders(spark, base_dir)
    return sales.groupBy("sale_date").agg(
        sketches.approx_distinct("product_id").alias("distinct_products_est")
    )


def approx_hot_products(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter products, those with at least ``share`` of the keyed sale
    rows, with estimated counts from one bounded-memory pass."""
    return sketches.heavy_hitters(sales_orders(spark, base_dir), "product_id", share)


def revenue_quantiles(
    spark: SparkSession, base_dir: str, qs=QUANTILES, accuracy: int = 1_000
) -> DataFrame:
    """Approximate quantiles of order revenue (price * pieces) over the join of
    sales and products.  The join broadcasts a catalog of checked size and
    otherwise salts the products too hot for one task
    (:func:`skewstar.operators.skew.join_skewed`); the quantile sketches are
    built per task and merged in one final task, so ``accuracy`` (rank error
    at most ``1 / accuracy`` of the count) also sets the size of what that
    task merges."""
    sales = sales_orders(spark, base_dir).select(
        "order_id", "loaded_at", "product_id", "num_pieces_sold"
    )
    catalog = products(spark, base_dir).select("product_id", "price")
    pairs = skew.join_skewed(sales, catalog, "product_id", hash_columns=SALE_SALT_COLUMNS)
    values = pairs.select((F.col("price") * F.col("num_pieces_sold")).alias("revenue"))
    return sketches.quantiles(values, "revenue", qs, accuracy)


def sample_sales(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 1999
) -> DataFrame:
    """Each sale row kept independently with probability ``fraction``;
    reproducible for a given seed and set of input files."""
    return sketches.bernoulli_sample(sales_orders(spark, base_dir), fraction, seed)
