"""Counts, distinct counts, revenue and sales-target jobs over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewstar.functions.arith import safe_ratio
from skewstar.operators import aggregates as agg
from skewstar.operators import skew
from skewstar.operators.ranking import running_totals
from skewstar.sources.tables import products, sales_orders, sellers

# ---------------------------------------------------------------- counts


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the three tables, everything counted as stored.

    Three independent scalar subqueries; each count reads only Parquet
    metadata-sized column data.
    """
    n_orders = sales_orders(spark, base_dir).select(F.count(F.lit(1))).scalar()
    n_sellers = sellers(spark, base_dir).select(F.count(F.lit(1))).scalar()
    n_products = products(spark, base_dir).select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        n_orders.alias("n_orders"), n_sellers.alias("n_sellers"), n_products.alias("n_products")
    )


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM sales_orders) AS n_orders,
       (SELECT count(*) FROM sellers) AS n_sellers,
       (SELECT count(*) FROM products) AS n_products
"""


def products_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct non-null product ids that were sold at least once."""
    sales = sales_orders(spark, base_dir)
    return sales.agg(F.count_distinct("product_id").alias("products_sold"))


PRODUCTS_SOLD_SQL = "SELECT count(DISTINCT product_id) AS products_sold FROM sales_orders"


def top_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product in the most order rows (not pieces), ties to the smaller id."""
    return skew.hot_keys(sales_orders(spark, base_dir), "product_id", k=1)


TOP_PRODUCT_SQL = """
SELECT product_id, count(*) AS cnt FROM sales_orders WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY cnt DESC, product_id LIMIT 1
"""


def hot_products(spark: SparkSession, base_dir: str, k: int = skew.DEFAULT_HOT_KEYS) -> DataFrame:
    """The ``k`` product ids in the most sale rows (the keys worth salting)."""
    return skew.hot_keys(sales_orders(spark, base_dir), "product_id", k)


HOT_PRODUCTS_SQL = """
SELECT product_id, count(*) AS cnt FROM sales_orders WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY cnt DESC, product_id LIMIT 100
"""


def daily_distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products sold per sale day (null dates form one group),
    highest first."""
    sales = sales_orders(spark, base_dir)
    out = sales.groupBy("sale_date").agg(
        F.count_distinct("product_id").alias("distinct_products_sold")
    )
    return out.orderBy(F.col("distinct_products_sold").desc(), F.col("sale_date").asc_nulls_last())


DAILY_DISTINCT_PRODUCTS_SQL = """
SELECT sale_date, count(DISTINCT product_id) AS distinct_products_sold
FROM sales_orders GROUP BY sale_date
"""


def daily_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct orders and pieces per sale day."""
    sales = sales_orders(spark, base_dir)
    return sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("num_pieces_sold").alias("pieces"),
    )


DAILY_ORDER_COUNTS_SQL = """
SELECT sale_date, count(*) AS n_rows, count(DISTINCT order_id) AS distinct_orders,
       sum(num_pieces_sold) AS pieces
FROM sales_orders GROUP BY sale_date
"""


def product_seller_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sold product: its rows and its number of distinct sellers."""
    sales = sales_orders(spark, base_dir).where(F.col("product_id").isNotNull())
    return sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("seller_id").alias("sellers")
    )


PRODUCT_SELLER_COUNTS_SQL = """
SELECT product_id, count(*) AS orders, count(DISTINCT seller_id) AS sellers
FROM sales_orders WHERE product_id IS NOT NULL GROUP BY product_id
"""


def distinct_products_per_seller(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per non-null seller id (known to the seller table or not): distinct products."""
    sales = sales_orders(spark, base_dir).where(F.col("seller_id").isNotNull())
    return sales.groupBy("seller_id").agg(F.count_distinct("product_id").alias("distinct_products"))


DISTINCT_PRODUCTS_PER_SELLER_SQL = """
SELECT seller_id, count(DISTINCT product_id) AS distinct_products
FROM sales_orders WHERE seller_id IS NOT NULL GROUP BY seller_id
"""


def top_product_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sale day, the product in the most rows that day (ties to the smaller id)."""
    sales = sales_orders(spark, base_dir).where(
        F.col("sale_date").isNotNull() & F.col("product_id").isNotNull()
    )
    counts = sales.groupBy("sale_date", "product_id").agg(F.count(F.lit(1)).alias("cnt"))
    return agg.top_item_per_group(counts, "sale_date", "product_id")


TOP_PRODUCT_PER_DAY_SQL = """
SELECT sale_date, product_id, cnt FROM (
  SELECT sale_date, product_id, count(*) AS cnt,
         row_number() OVER (PARTITION BY sale_date ORDER BY count(*) DESC, product_id) AS rn
  FROM sales_orders WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
  GROUP BY sale_date, product_id) t
WHERE rn = 1
"""


def key_skew_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew profile of the fact table's join keys ``product_id`` and ``seller_id``."""
    return agg.key_skew(sales_orders(spark, base_dir), ["product_id", "seller_id"])


KEY_SKEW_SUMMARY_SQL = """
WITH k AS (
  SELECT 'product_id' AS column_name, product_id AS key FROM sales_orders
  UNION ALL
  SELECT 'seller_id', seller_id FROM sales_orders),
c AS (SELECT column_name, key, count(*) AS cnt FROM k GROUP BY column_name, key),
top AS (
  SELECT column_name, key AS top_key, cnt AS top_count,
         row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, key) AS rn
  FROM c WHERE key IS NOT NULL)
SELECT c.column_name,
       sum(c.cnt)::BIGINT AS n_rows,
       coalesce(sum(CASE WHEN c.key IS NULL THEN c.cnt END), 0)::BIGINT AS n_null,
       count(c.key) AS n_distinct,
       any_value(top.top_key) AS top_key,
       any_value(top.top_count) AS top_count,
       any_value(top.top_count) / sum(c.cnt) AS top_share
FROM c LEFT JOIN top ON top.column_name = c.column_name AND top.rn = 1
GROUP BY c.column_name
"""

# ---------------------------------------------------------------- revenue


def avg_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average order revenue: mean of price * pieces over the inner join of
    sales and products.

    Sales are first reduced per product (partial aggregation folds the hot
    product inside each map task), then joined to the catalog; the mean is
    the exact integer revenue total over the number of joined pairs.
    """
    priced = agg.priced_pieces(sales_orders(spark, base_dir), products(spark, base_dir))
    return agg.mean_revenue(priced)


AVG_REVENUE_SQL = """
SELECT avg(p.price * s.num_pieces_sold) AS avg_revenue
FROM sales_orders s JOIN products p ON s.product_id = p.product_id
"""


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders (joined pairs), pieces and revenue of every product sold."""
    priced = agg.priced_pieces(sales_orders(spark, base_dir), products(spark, base_dir))
    return agg.revenue_totals(priced, ["product_id"])


REVENUE_BY_PRODUCT_SQL = """
SELECT s.product_id, count(*) AS orders, sum(s.num_pieces_sold) AS pieces,
       sum(p.price * s.num_pieces_sold) AS revenue
FROM sales_orders s JOIN products p ON s.product_id = p.product_id
GROUP BY s.product_id
"""


def revenue_by_seller_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, pieces and revenue per (seller_id, sale_date) over the inner join
    of sales and products; nulls in either key form groups of their own."""
    keys = ["seller_id", "sale_date"]
    priced = agg.priced_pieces(sales_orders(spark, base_dir), products(spark, base_dir), keys)
    return agg.revenue_totals(priced, keys)


REVENUE_BY_SELLER_DAY_SQL = """
SELECT s.seller_id, s.sale_date, count(*) AS orders, sum(s.num_pieces_sold) AS pieces,
       sum(p.price * s.num_pieces_sold) AS revenue
FROM sales_orders s JOIN products p ON s.product_id = p.product_id
GROUP BY s.seller_id, s.sale_date
"""


def revenue_by_product_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, pieces and revenue per (sale_date, product_id) over the inner
    join of sales and products, from every row however late it arrived: the
    complete counterpart of the watermarked streaming revenue, against which
    the stream's closed days can be reconciled."""
    keys = ["sale_date", "product_id"]
    priced = agg.priced_pieces(sales_orders(spark, base_dir), products(spark, base_dir), ["sale_date"])
    return agg.revenue_totals(priced, keys)


REVENUE_BY_PRODUCT_DAY_SQL = """
SELECT s.sale_date, s.product_id, count(*) AS orders, sum(s.num_pieces_sold) AS pieces,
       sum(p.price * s.num_pieces_sold) AS revenue
FROM sales_orders s JOIN products p ON s.product_id = p.product_id
GROUP BY s.sale_date, s.product_id
"""


def top_products_by_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, numbered ``rank_no`` 1..k
    (ties to the smaller id)."""
    totals = revenue_by_product(spark, base_dir).where(F.col("revenue").isNotNull())
    top = totals.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    # The numbering window runs over the k rows the bounded top-k leaves.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.alias("rank_no"), "product_id", "revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank_no,
       product_id, revenue
FROM (SELECT s.product_id, sum(p.price * s.num_pieces_sold) AS revenue
      FROM sales_orders s JOIN products p ON s.product_id = p.product_id
      GROUP BY s.product_id) t
WHERE revenue IS NOT NULL
ORDER BY revenue DESC, product_id LIMIT 10
"""


def revenue_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sold product by revenue, highest first (ties to the smaller id),
    with the revenue up to and including it and that sum's share of all
    revenue: how few products bring in most of it."""
    sold = revenue_by_product(spark, base_dir).where(F.col("revenue").isNotNull()).select("product_id", "revenue")
    ranked = running_totals(sold, "revenue", F.col("revenue").desc(), F.col("product_id").asc())
    return ranked.select(
        "rank_no",
        "product_id",
        "revenue",
        F.col("running").alias("cum_revenue"),
        safe_ratio(F.col("running"), F.col("total")).alias("cum_share"),
    )


REVENUE_CONCENTRATION_SQL = """
WITH sold AS (
  SELECT s.product_id, sum(p.price * s.num_pieces_sold) AS revenue
  FROM sales_orders s JOIN products p ON p.product_id = s.product_id
  GROUP BY s.product_id HAVING revenue IS NOT NULL)
SELECT row_number() OVER ranked AS rank_no, product_id, revenue,
       sum(revenue) OVER (ranked ROWS UNBOUNDED PRECEDING) AS cum_revenue,
       CAST(sum(revenue) OVER (ranked ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS cum_share
FROM sold WINDOW ranked AS (ORDER BY revenue DESC, product_id)
"""


def hot_key_revenue_share(
    spark: SparkSession, base_dir: str, k: int = skew.DEFAULT_HOT_KEYS
) -> DataFrame:
    """Orders and revenue of the ``k`` hottest products against all others,
    with each part's share of the total.

    Sales are reduced per product, tagged hot or cold by a broadcast of the
    ``k`` hot ids, and summed for both parts in one aggregate whose single
    row is then split into the two part rows.
    """
    sales = sales_orders(spark, base_dir)
    hot = skew.hot_keys(sales, "product_id", k).select("product_id", F.lit(True).alias("_hot"))
    priced = agg.priced_pieces(sales, products(spark, base_dir))
    tagged = priced.join(F.broadcast(hot), on="product_id", how="left")
    is_hot = F.col("_hot").isNotNull()
    revenue = F.col("price") * F.col("pieces")

    def total(value, part):
        return F.coalesce(F.sum(F.when(part, value)), F.lit(0)).cast("long")

    sums = tagged.agg(
        total(F.col("n_rows"), is_hot).alias("hot_orders"),
        total(F.col("n_rows"), ~is_hot).alias("cold_orders"),
        total(revenue, is_hot).alias("hot_revenue"),
        total(revenue, ~is_hot).alias("cold_revenue"),
    )
    all_orders = F.col("hot_orders") + F.col("cold_orders")
    all_revenue = F.col("hot_revenue") + F.col("cold_revenue")
    parts = F.array(
        *[
            F.struct(
                F.lit(name).alias("part"),
                F.col(f"{name}_orders").alias("orders"),
                F.col(f"{name}_revenue").alias("revenue"),
                safe_ratio(F.col(f"{name}_orders"), all_orders).alias("order_share"),
                safe_ratio(F.col(f"{name}_revenue"), all_revenue).alias("revenue_share"),
            )
            for name in ("hot", "cold")
        ]
    )
    return sums.select(F.explode(parts).alias("p")).select("p.*")


HOT_KEY_REVENUE_SHARE_SQL = """
WITH hot AS (
  SELECT product_id FROM sales_orders WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 100),
pairs AS (
  SELECT CASE WHEN h.product_id IS NOT NULL THEN 'hot' ELSE 'cold' END AS part,
         p.price * s.num_pieces_sold AS revenue
  FROM sales_orders s JOIN products p ON s.product_id = p.product_id
  LEFT JOIN hot h ON h.product_id = s.product_id),
parts AS (
  SELECT t.part, count(pairs.part) AS orders, coalesce(sum(pairs.revenue), 0)::BIGINT AS revenue
  FROM (VALUES ('hot'), ('cold')) t(part) LEFT JOIN pairs ON pairs.part = t.part
  GROUP BY t.part)
SELECT part, orders, revenue,
       CASE WHEN sum(orders) OVER () = 0 THEN NULL ELSE orders / sum(orders) OVER () END AS order_share,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE revenue / sum(revenue) OVER () END AS revenue_share
FROM parts
"""

# ---------------------------------------------------------------- targets


def target_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller, the mean share of its daily target that one order brings.

    Sales are reduced per seller before meeting the seller table, so the hot
    seller's rows never travel to one task.
    """
    return agg.target_share_per_seller(sales_orders(spark, base_dir), sellers(spark, base_dir))


TARGET_SHARE_SQL = """
SELECT s.seller_id,
       avg(CASE WHEN t.daily_target = 0 THEN NULL
                ELSE s.num_pieces_sold / t.daily_target END) AS avg_ratio
FROM sales_orders s JOIN sellers t ON s.seller_id = t.seller_id
GROUP BY s.seller_id
"""


def target_share_broadcast(
    spark: SparkSession, base_dir: str, max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """The per-seller target share with the seller table broadcast to every
    task, so the skewed sales are not redistributed for the join.

    The broadcast happens only after checking that the seller table has at
    most ``max_broadcast_rows`` rows; a larger one is refused, and
    :func:`target_share` gives the same result for it.
    """
    sales = sales_orders(spark, base_dir)
    targets = sellers(spark, base_dir).select("seller_id", "daily_target")
    if not skew.fits_in_rows(targets, max_broadcast_rows):
        raise ValueError(f"sellers has more than {max_broadcast_rows} rows to broadcast; use target_share")
    joined = sales.join(F.broadcast(targets), on="seller_id", how="inner")
    ratio = safe_ratio(F.col("num_pieces_sold"), F.col("daily_target"))
    return joined.groupBy("seller_id").agg(F.avg(ratio).alias("avg_ratio"))


def target_share_salted(
    spark: SparkSession,
    base_dir: str,
    k: int = skew.DEFAULT_HOT_KEYS,
    salts: int = skew.DEFAULT_SALTS,
) -> DataFrame:
    """The per-seller target share through a join salted on the ``k`` hottest
    seller ids, for seller tables too large to broadcast."""
    sales = sales_orders(spark, base_dir).select("order_id", "loaded_at", "seller_id", "num_pieces_sold")
    targets = sellers(spark, base_dir).select("seller_id", "daily_target")
    joined = skew.salted_join(
        sales, targets, "seller_id", k=k, salts=salts, hash_columns=["order_id", "loaded_at"]
    )
    ratio = safe_ratio(F.col("num_pieces_sold"), F.col("daily_target"))
    return joined.groupBy("seller_id").agg(F.avg(ratio).alias("avg_ratio"))


def daily_seller_target_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (seller, sale day): pieces sold and their fraction of the daily target."""
    sales = sales_orders(spark, base_dir).where(F.col("seller_id").isNotNull())
    pieces = sales.groupBy("seller_id", "sale_date").agg(F.sum("num_pieces_sold").alias("pieces"))
    targets = sellers(spark, base_dir).where(F.col("seller_id").isNotNull())
    joined = pieces.join(targets.select("seller_id", "daily_target"), on="seller_id", how="inner")
    return joined.select(
        "seller_id",
        "sale_date",
        "pieces",
        safe_ratio(F.col("pieces"), F.col("daily_target")).alias("target_share"),
    )


DAILY_SELLER_TARGET_SHARE_SQL = """
SELECT s.seller_id, s.sale_date, sum(s.num_pieces_sold) AS pieces,
       CASE WHEN any_value(t.daily_target) = 0 THEN NULL
            ELSE sum(s.num_pieces_sold) / any_value(t.daily_target) END AS target_share
FROM sales_orders s JOIN sellers t ON s.seller_id = t.seller_id
GROUP BY s.seller_id, s.sale_date
"""
