"""Seller totals per product, their dense ranks and the standing labels.

All jobs start from one grouped sum of pieces per (product_id, seller_id);
null ids form groups of their own and a total is null when all of the pair's
pieces are null.  Ranks are dense, ties share a rank and a null total ranks
below every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.operators import ranking
from skewstar.sources.tables import sales_orders


def _totals(spark: SparkSession, base_dir: str, product_id: int | None = None, **kw) -> DataFrame:
    sales = sales_orders(spark, base_dir)
    if product_id is not None:
        sales = sales.where(F.col("product_id") == F.lit(product_id))
    return ranking.group_totals(sales, "product_id", "seller_id", "num_pieces_sold", **kw)


def seller_product_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total pieces and order rows of every seller for every product."""
    return _totals(spark, base_dir, with_count="orders")


SELLER_PRODUCT_PIECES_SQL = """
SELECT product_id, seller_id, sum(num_pieces_sold) AS pieces, count(*) AS orders
FROM sales_orders GROUP BY product_id, seller_id
"""

_TOTALS_CTE = """
WITH t AS (SELECT product_id, seller_id, sum(num_pieces_sold) AS pieces
           FROM sales_orders GROUP BY product_id, seller_id),
r AS (SELECT product_id, seller_id, pieces,
        CAST(dense_rank() OVER (PARTITION BY product_id ORDER BY pieces ASC NULLS FIRST) AS INTEGER) AS rank_asc,
        CAST(dense_rank() OVER (PARTITION BY product_id ORDER BY pieces DESC NULLS LAST) AS INTEGER) AS rank_desc
      FROM t)
"""


def seller_product_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every seller of a product ranked by total pieces from both ends."""
    ranked = ranking.dense_ranks(_totals(spark, base_dir), "product_id", "pieces")
    return ranked.select("product_id", "seller_id", "pieces", "rank_asc", "rank_desc")


SELLER_PRODUCT_RANKS_SQL = _TOTALS_CTE + "SELECT product_id, seller_id, pieces, rank_asc, rank_desc FROM r"


def nth_seller_per_product(
    spark: SparkSession, base_dir: str, n: int = 2, from_top: bool = True
) -> DataFrame:
    """Sellers at the n-th level of total pieces of each product, from the top
    (default) or the bottom, ties included."""
    return ranking.nth_level(_totals(spark, base_dir), "product_id", "pieces", n, from_top).select(
        "product_id", "seller_id", "pieces"
    )


NTH_SELLER_PER_PRODUCT_SQL = _TOTALS_CTE + "SELECT product_id, seller_id, pieces FROM r WHERE rank_desc = 2"


def top_seller_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's best sellers by total pieces, all of them when tied."""
    return nth_seller_per_product(spark, base_dir, n=1, from_top=True)


TOP_SELLER_PER_PRODUCT_SQL = _TOTALS_CTE + "SELECT product_id, seller_id, pieces FROM r WHERE rank_desc = 1"


def seller_standing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-best, least, or only/all-tied sellers of every product."""
    ranked = ranking.dense_ranks(_totals(spark, base_dir), "product_id", "pieces")
    return ranking.standing(ranked, "product_id", "seller_id")


SELLER_STANDING_SQL = (
    _TOTALS_CTE
    + f"""
SELECT product_id, seller_id,
       CASE WHEN rank_asc = 1 AND rank_desc = 1 THEN '{ranking.ONLY}'
            WHEN rank_desc = 2 THEN '{ranking.SECOND}'
            ELSE '{ranking.LEAST}' END AS type
FROM r WHERE (rank_asc = 1 AND rank_desc = 1) OR rank_desc = 2 OR rank_asc = 1
"""
)


def seller_standing_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standing under the literal three-set rule, where a product's middle
    seller level can also be labelled only/tied."""
    ranked = ranking.dense_ranks(_totals(spark, base_dir), "product_id", "pieces")
    return ranking.standing_as_coded(ranked, "product_id", "seller_id")


SELLER_STANDING_AS_CODED_SQL = (
    _TOTALS_CTE
    + f"""
SELECT product_id, seller_id, '{ranking.ONLY}' AS type FROM r WHERE rank_asc = rank_desc
UNION ALL
SELECT product_id, seller_id, '{ranking.SECOND}' FROM r WHERE rank_desc = 2
UNION ALL
SELECT product_id, seller_id, '{ranking.LEAST}' FROM r
WHERE rank_asc = 1 AND rank_asc <> rank_desc AND rank_desc <> 2
"""
)


def product_standing(spark: SparkSession, base_dir: str, product_id: int = 0) -> DataFrame:
    """The seller standing of one product.  The product filter is applied
    before the grouped sum, so it reaches the Parquet scan."""
    ranked = ranking.dense_ranks(_totals(spark, base_dir, product_id), "product_id", "pieces")
    return ranking.standing(ranked, "product_id", "seller_id")


PRODUCT_STANDING_SQL = (
    "SELECT * FROM ("
    + SELLER_STANDING_SQL.replace("FROM sales_orders GROUP BY", "FROM sales_orders WHERE product_id = 0 GROUP BY")
    + ") s"
)
