"""Salted-join jobs over sales and products.

Hot keys are the ``k`` non-null product ids with the most sale rows (ties to
the smaller id).  Hot sale rows get one salt each, from a hash of the order
id and load time; hot catalog rows are copied once per salt; the join runs on
``(product_id, salt)``.  See :mod:`skewstar.operators.skew`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.operators import skew
from skewstar.sources.tables import products, sales_orders

# A sale row is identified by its order id and load time (rows equal in both
# are copies), so those two columns seed its salt.
SALE_SALT_COLUMNS = ("order_id", "loaded_at")


def hot_product_replicas(
    spark: SparkSession, base_dir: str, k: int = skew.DEFAULT_HOT_KEYS, salts: int = skew.DEFAULT_SALTS
) -> DataFrame:
    """Every hot product id paired with every salt: the catalog copy list."""
    hot = skew.hot_keys(sales_orders(spark, base_dir), "product_id", k)
    return skew.replicate_keys(hot, "product_id", salts)


_HOT_CTE = """
WITH hot AS (
  SELECT product_id FROM sales_orders WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 100)
"""

HOT_PRODUCT_REPLICAS_SQL = (
    _HOT_CTE + "SELECT product_id, CAST(s.salt AS INTEGER) AS salt FROM hot, range(0, 101) s(salt)"
)


def salted_products(
    spark: SparkSession, base_dir: str, k: int = skew.DEFAULT_HOT_KEYS, salts: int = skew.DEFAULT_SALTS
) -> DataFrame:
    """Catalog rows of hot products copied once per salt; others once, salt 0."""
    hot = skew.hot_keys(sales_orders(spark, base_dir), "product_id", k)
    return skew.salt_dimension(products(spark, base_dir), hot, "product_id", salts)


SALTED_PRODUCTS_SQL = (
    _HOT_CTE
    + """
SELECT p.product_id, p.product_name, p.price, CAST(s.salt AS INTEGER) AS salt
FROM products p JOIN hot h ON h.product_id = p.product_id, range(0, 101) s(salt)
UNION ALL
SELECT p.product_id, p.product_name, p.price, 0
FROM products p WHERE p.product_id IS NULL OR p.product_id NOT IN (SELECT product_id FROM hot)
"""
)


def salted_sales(
    spark: SparkSession, base_dir: str, k: int = skew.DEFAULT_HOT_KEYS, salts: int = skew.DEFAULT_SALTS
) -> DataFrame:
    """Every sale row, unchanged, plus a salt: 0 unless the product is hot."""
    sales = sales_orders(spark, base_dir)
    hot = skew.hot_keys(sales, "product_id", k)
    return skew.salt_fact(sales, hot, "product_id", salts, SALE_SALT_COLUMNS)


def _salted_pairs(spark, base_dir, k, salts):
    sales = sales_orders(spark, base_dir).drop("bill_raw_text")
    return skew.salted_join(
        sales, products(spark, base_dir), "product_id", k=k, salts=salts, hash_columns=SALE_SALT_COLUMNS
    )


def salted_join_rows(
    spark: SparkSession, base_dir: str, k: int = skew.DEFAULT_HOT_KEYS, salts: int = skew.DEFAULT_SALTS
) -> DataFrame:
    """The rows of the inner join of sales and products, computed through
    salted keys."""
    return _salted_pairs(spark, base_dir, k, salts).select(
        "order_id",
        "product_id",
        "seller_id",
        "sale_date",
        "num_pieces_sold",
        "loaded_at",
        "product_name",
        "price",
    )


SALTED_JOIN_ROWS_SQL = """
SELECT s.order_id, s.product_id, s.seller_id, s.sale_date, s.num_pieces_sold,
       timezone('UTC', s.loaded_at) AS loaded_at,
       p.product_name, p.price
FROM sales_orders s JOIN products p ON s.product_id = p.product_id
"""


def avg_revenue_salted(
    spark: SparkSession, base_dir: str, k: int = skew.DEFAULT_HOT_KEYS, salts: int = skew.DEFAULT_SALTS
) -> DataFrame:
    """Average order revenue through the salted join: no task receives the
    hot product's rows whole."""
    pairs = _salted_pairs(spark, base_dir, k, salts)
    return pairs.agg(F.avg(F.col("price") * F.col("num_pieces_sold")).alias("avg_revenue"))


def salting_effect(
    spark: SparkSession, base_dir: str, k: int = skew.DEFAULT_HOT_KEYS, salts: int = skew.DEFAULT_SALTS
) -> DataFrame:
    """How well salting spreads the join: for the plain key (``product_id``)
    and the salted key (``product_id``, ``salt``), the number of distinct keys
    and the largest and mean number of sale rows per key.  The largest group
    is the input of the busiest task of a shuffled join on that key."""
    sales = sales_orders(spark, base_dir).where(F.col("product_id").isNotNull())
    hot = skew.hot_keys(sales, "product_id", k)
    salted = skew.salt_fact(sales, hot, "product_id", salts, SALE_SALT_COLUMNS)

    def profile(df: DataFrame, keys: list[str], scheme: str) -> DataFrame:
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        return sizes.agg(
            F.count(F.lit(1)).alias("keys"),
            F.max("rows").alias("max_rows"),
            F.avg("rows").alias("avg_rows"),
        ).select(F.lit(scheme).alias("scheme"), "keys", "max_rows", "avg_rows")

    return profile(sales, ["product_id"], "plain").unionByName(
        profile(salted, ["product_id", "salt"], "salted")
    )
