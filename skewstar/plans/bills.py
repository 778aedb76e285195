"""Bill hashing jobs: per-row hashes of the bill text and the duplicate check.

The conditional hash runs natively in the JVM (see
:mod:`skewstar.functions.hashing`); the UDF job registers the same function
under a SQL name for SQL users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.functions import hashing
from skewstar.sources.tables import sales_orders

BILL_HASH_FUNCTION = "hash_bill"


def bill_a_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of capital ``A`` in every bill: the MD5 rounds an even order gets."""
    sales = sales_orders(spark, base_dir)
    return sales.select("order_id", hashing.count_char(F.col("bill_raw_text"), "A").alias("a_count"))


BILL_A_COUNTS_SQL = """
SELECT order_id,
       CAST(length(bill_raw_text) - length(replace(bill_raw_text, 'A', '')) AS INTEGER) AS a_count
FROM sales_orders
"""


def bill_sha256(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 of every bill, as 64 lowercase hex digits."""
    sales = sales_orders(spark, base_dir)
    return sales.select("order_id", hashing.sha256_hex(F.col("bill_raw_text")).alias("sha256_bill"))


BILL_SHA256_SQL = "SELECT order_id, sha256(bill_raw_text) AS sha256_bill FROM sales_orders"


def iterated_md5_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """MD5 of every bill repeated once per capital ``A``, whatever the parity."""
    sales = sales_orders(spark, base_dir)
    return sales.select("order_id", hashing.md5_chain(F.col("bill_raw_text")).alias("md5_chain"))


_CHAIN_CTE = """
WITH RECURSIVE base AS (
  SELECT row_number() OVER () AS rid, order_id, bill_raw_text AS t FROM sales_orders),
chain(rid, digest, todo) AS (
  SELECT rid, t, length(t) - length(replace(t, 'A', '')) FROM base WHERE t IS NOT NULL
  UNION ALL
  SELECT rid, md5(digest), todo - 1 FROM chain WHERE todo > 0),
chained AS (
  SELECT b.rid, b.order_id, b.t, c.digest
  FROM base b LEFT JOIN chain c ON c.rid = b.rid AND c.todo = 0)
"""

ITERATED_MD5_BILLS_SQL = _CHAIN_CTE + "SELECT order_id, digest AS md5_chain FROM chained"

HASHED_BILLS_SQL = (
    _CHAIN_CTE
    + """
SELECT order_id,
       CASE WHEN t IS NULL OR order_id IS NULL THEN NULL
            WHEN order_id % 2 = 0 THEN digest
            ELSE sha256(t) END AS hashed_bill
FROM chained
"""
)


def with_hashed_bill(sales: DataFrame) -> DataFrame:
    """``order_id`` and the conditional ``hashed_bill`` of every row."""
    return sales.select(
        "order_id", hashing.hashed_bill(F.col("order_id"), F.col("bill_raw_text")).alias("hashed_bill")
    )


def hashed_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its hashed bill: MD5 once per ``A`` for even orders,
    SHA-256 for odd ones."""
    return with_hashed_bill(sales_orders(spark, base_dir))


def register_bill_hash(spark: SparkSession, name: str = BILL_HASH_FUNCTION):
    """Register the conditional hash as a SQL function and return the callable
    for the DataFrame API."""
    return spark.udf.register(name, hashing.make_bill_hash_udf())


def hashed_bills_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hashed bills through the registered Python function, called from
    SQL text for even orders and from the DataFrame API for all others."""
    fn = register_bill_hash(spark)
    sales = sales_orders(spark, base_dir)
    even = spark.sql(
        f"SELECT order_id, {BILL_HASH_FUNCTION}(order_id, bill_raw_text) AS hashed_bill FROM {{sales}} WHERE order_id % 2 = 0",
        sales=sales,
    )
    others = sales.where(F.col("order_id").isNull() | (F.col("order_id") % 2 != 0))
    return even.unionByName(others.select("order_id", fn("order_id", "bill_raw_text").alias("hashed_bill")))


def duplicate_hashes(hashed: DataFrame) -> DataFrame:
    """Non-null hashed bills that occur in more than one row, with ``cnt``."""
    counts = hashed.where(F.col("hashed_bill").isNotNull()).groupBy("hashed_bill").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.where(F.col("cnt") > 1)


def duplicate_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed bills shared by more than one row."""
    return duplicate_hashes(hashed_bills(spark, base_dir))


DUPLICATE_BILLS_SQL = (
    "SELECT hashed_bill, count(*) AS cnt FROM ("
    + HASHED_BILLS_SQL
    + ") h WHERE hashed_bill IS NOT NULL GROUP BY hashed_bill HAVING count(*) > 1"
)
