"""Jobs over successive versions of an order: the load that merges feed files
into the sale orders, its reconciliation, and every order's history.

An order may be sent again, with other values.  Its newest version is its last
record in the feed files: those of ``resent_feed`` after those of
``sales_feed``, then by file name and line.  An order that no feed file holds
has the version of its last loaded row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewstar import workspace
from skewstar.operators.dedupe import latest_per_key
from skewstar.operators.skew import join_small
from skewstar.plans.ingest import INGEST_PARTITIONS, parsed_feed_sql
from skewstar.plans.quality import VERSION_COLUMNS, with_unknown_keys
from skewstar.sources.feed import bad_lines, parse_lines
from skewstar.sources.parquet import write_hashed_by_key, write_parquet
from skewstar.sources.tables import products, resent_feed, sales_feed, sales_orders, sellers

RECORD_COLUMNS = ("order_id", *VERSION_COLUMNS)


def _feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of all feed files; ``feed`` orders the two feeds."""
    sent = sales_feed(spark, base_dir).select(F.lit(1).alias("feed"), "*")
    return sent.unionByName(resent_feed(spark, base_dir).select(F.lit(2).alias("feed"), "*"))


def _version(feed: Column, loaded_at: Column, file_name: Column, line_no: Column) -> Column:
    """A value that is greater for a newer version of an order."""
    return F.struct(
        feed.cast("int").alias("feed"),
        loaded_at.cast("timestamp").alias("loaded_at"),
        file_name.cast("string").alias("file_name"),
        line_no.cast("long").alias("line_no"),
    ).alias("version")


def _feed_versions(lines: DataFrame) -> DataFrame:
    """Every record among feed lines, with its version."""
    records = parse_lines(lines).withColumnRenamed("date", "sale_date")
    return records.select(*RECORD_COLUMNS, _version(F.col("feed"), F.lit(None), F.col("file_name"), F.col("line_no")))


def load_sales_orders(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, partitions: int = INGEST_PARTITIONS
) -> DataFrame:
    """Merge the feed files into the sale orders and store one clean table.

    Each order keeps its newest version whole.  A newest version whose product
    or seller is missing or unknown is rejected, and no older one takes its
    place; neither can a record without an order id be used.  Tables under
    ``out_dir``, each replacing its earlier contents:

    * ``orders``: accepted orders, hashed by product into ``partitions``
      files.  This is the table returned.
    * ``rejected``: rejected orders and records, with ``reasons``, the columns
      at fault, and ``version``, which tells where each came from.
    * ``malformed_lines``: feed lines that are no records.
    * ``newest``: the newest versions before the check, so that merging runs
      once for both results.
    """
    out = out_dir or workspace.new_folder(spark, "load_sales_orders")
    lines = _feed_lines(spark, base_dir)
    write_parquet(bad_lines(lines), f"{out}/malformed_lines")

    loaded = sales_orders(spark, base_dir).select(
        *RECORD_COLUMNS, _version(F.lit(0), F.col("loaded_at"), F.lit(None), F.lit(None))
    )
    versions = loaded.unionByName(_feed_versions(lines))
    # Records without an order id replace nothing: each is a key of its own.
    key = F.struct("order_id", F.when(F.col("order_id").isNull(), F.col("version")).alias("record"))
    newest = latest_per_key(versions.withColumn("_key", key), "_key", "version").drop("_key")
    newest = write_parquet(newest, f"{out}/newest")

    dims = {"product_id": products(spark, base_dir), "seller_id": sellers(spark, base_dir)}
    faults = [F.when(F.col("order_id").isNull(), F.lit("order_id"))]
    faults += [F.when(F.col(c).isNull() | F.col(f"_{c}_unknown"), F.lit(c)) for c in dims]
    checked = with_unknown_keys(newest, dims).withColumn("reasons", F.array_compact(F.array(*faults)))
    rejected = checked.where(F.size("reasons") > 0)
    write_parquet(rejected.select(*RECORD_COLUMNS, "version", "reasons"), f"{out}/rejected")
    accepted = checked.where(F.size("reasons") == 0).select(*RECORD_COLUMNS)
    return write_hashed_by_key(accepted, f"{out}/orders", "product_id", partitions)


_ALL_FEEDS_SQL = """
(SELECT 1 AS feed, file_name, line_no, line FROM sales_feed
 UNION ALL SELECT 2, file_name, line_no, line FROM resent_feed)
"""

_NEWEST_FEED_RECORDS_SQL = parsed_feed_sql(_ALL_FEEDS_SQL) + """,
newest_records AS (
  SELECT order_id, product_id, seller_id, sale_date, num_pieces_sold, bill_raw_text
  FROM records WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed DESC, file_name DESC, line_no DESC) = 1),
newest_rows AS (
  SELECT order_id, product_id, seller_id, sale_date, num_pieces_sold, bill_raw_text
  FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
"""

LOAD_SALES_ORDERS_SQL = _NEWEST_FEED_RECORDS_SQL + """
SELECT n.* FROM (
  SELECT * FROM newest_records
  UNION ALL
  SELECT * FROM newest_rows r WHERE NOT EXISTS (SELECT 1 FROM newest_records f WHERE f.order_id = r.order_id)) n
WHERE EXISTS (SELECT 1 FROM products p WHERE p.product_id = n.product_id)
  AND EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = n.seller_id)
"""


def reconcile_feed_with_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every order in the feed files, whether the sales table holds its
    newest record ``unchanged``, holds the order with other values
    (``changed``) or lacks it (``missing``).

    Values are compared exactly, null equal to null.  Only the sales rows of
    orders in the feed are compared: they are picked out before the wide
    columns are shuffled, by a broadcast if the feed is small enough.
    """
    records = _feed_versions(_feed_lines(spark, base_dir)).where(F.col("order_id").isNotNull())
    sent = latest_per_key(records, "order_id", "version").select("order_id", F.struct(*VERSION_COLUMNS).alias("sent"))
    rows = join_small(sales_orders(spark, base_dir), records.select("order_id").distinct(), "order_id", "left_semi")
    held = latest_per_key(rows, "order_id", "loaded_at").select("order_id", F.struct(*VERSION_COLUMNS).alias("held"))
    status = (
        F.when(F.col("held").isNull(), F.lit("missing"))
        .when(F.col("sent").eqNullSafe(F.col("held")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return sent.join(held, "order_id", "left").select("order_id", status.alias("status"))


RECONCILE_FEED_WITH_SALES_SQL = _NEWEST_FEED_RECORDS_SQL + """
SELECT f.order_id,
       CASE WHEN s.order_id IS NULL THEN 'missing'
            WHEN f.product_id IS NOT DISTINCT FROM s.product_id
             AND f.seller_id IS NOT DISTINCT FROM s.seller_id
             AND f.sale_date IS NOT DISTINCT FROM s.sale_date
             AND f.num_pieces_sold IS NOT DISTINCT FROM s.num_pieces_sold
             AND f.bill_raw_text IS NOT DISTINCT FROM s.bill_raw_text THEN 'unchanged'
            ELSE 'changed' END AS status
FROM newest_records f LEFT JOIN newest_rows s ON s.order_id = f.order_id
"""


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order's successive versions, each with the time it was valid.

    A version begins with a row whose values differ from the order's previous
    load, so an order sent again unchanged adds none and copies of a row count
    once.  ``valid_to`` is null for the newest.  To rerun a report as of time
    ``t``, keep rows with ``valid_from <= t`` and ``valid_to`` null or later.

    One shuffle and one sort by order and load time serve both steps; an
    order's loads stream through its window, which spills when they are many.
    """
    loads = Window.partitionBy("order_id").orderBy("loaded_at")
    values = F.struct(*VERSION_COLUMNS)
    rows = sales_orders(spark, base_dir).withColumn("_same", values.eqNullSafe(F.lag(values).over(loads)))
    return rows.where(~F.col("_same")).select(
        "order_id",
        F.row_number().over(loads).alias("version_no"),
        *VERSION_COLUMNS,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(loads).alias("valid_to"),
    )


ORDER_HISTORY_SQL = """
WITH changes AS (
  SELECT *, row(product_id, seller_id, sale_date, num_pieces_sold, bill_raw_text) AS v,
         lag(v) OVER loads AS before, row_number() OVER loads AS n
  FROM (SELECT DISTINCT * FROM sales_orders)
  WINDOW loads AS (PARTITION BY order_id ORDER BY loaded_at))
SELECT order_id, CAST(row_number() OVER versions AS INTEGER) AS version_no,
       product_id, seller_id, sale_date, num_pieces_sold, bill_raw_text,
       timezone('UTC', loaded_at) AS valid_from,
       timezone('UTC', lead(loaded_at) OVER versions) AS valid_to
FROM changes WHERE n = 1 OR v IS DISTINCT FROM before
WINDOW versions AS (PARTITION BY order_id ORDER BY loaded_at)
"""
