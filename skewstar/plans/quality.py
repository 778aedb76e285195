"""Data-quality jobs: dangling keys, unsold products, repeated orders and the
deduplicated sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar import workspace
from skewstar.operators import dedupe
from skewstar.operators.skew import join_small
from skewstar.sources.parquet import write_parquet
from skewstar.sources.tables import products, sales_orders, sellers

#: Values that a valid row may have, bounds included.
PRICE_RANGE, TARGET_RANGE, PIECES_RANGE = (1, 150), (12_000, 2_500_000), (1, 100)


def _dangling_keys(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(column, key) for every distinct non-null fact key that matches no row
    of its dimension, found for all key columns in one scan of the fact."""
    used = (
        sales.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("key")) for c in dims])
            ).alias("u")
        )
        .select("u.column", "u.key")
        .where(F.col("key").isNotNull())
        .distinct()
    )
    known = None
    for column, dim in dims.items():
        keys = dim.select(F.lit(column).alias("column"), F.col(column).alias("key"))
        known = keys if known is None else known.unionByName(keys)
    return used.join(known.where(F.col("key").isNotNull()), on=["column", "key"], how="left_anti")


def with_unknown_keys(
    sales: DataFrame, dims: dict[str, DataFrame], max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Add ``_<column>_unknown`` for each key column of ``dims``: whether the
    key is set but missing from its dimension.

    The dangling keys of all columns are found in one pass over distinct
    key values (small: one row per key), checkpointed, and, when their number
    is checked to be at most ``max_broadcast_rows``, attached to the sales
    rows by broadcast joins, so the skewed sales table is scanned without
    being shuffled.  Beyond the bound the joins are shuffled.
    """
    workspace.checkpoint_root(sales.sparkSession)
    dangling = _dangling_keys(sales, dims).checkpoint(eager=True)
    small = dangling.count() <= max_broadcast_rows
    for column in dims:
        name = f"_{column}_unknown"
        keys = dangling.where(F.col("column") == column).select(F.col("key").alias(column), F.lit(True).alias(name))
        sales = sales.join(F.broadcast(keys) if small else keys, on=column, how="left")
        sales = sales.withColumn(name, F.coalesce(name, F.lit(False)))
    return sales


def orphan_sales(spark: SparkSession, base_dir: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Sale rows whose product or seller id is missing from its dimension."""
    dims = {"product_id": products(spark, base_dir), "seller_id": sellers(spark, base_dir)}
    flagged = with_unknown_keys(sales_orders(spark, base_dir), dims, max_broadcast_rows)
    product, seller = F.col("_product_id_unknown"), F.col("_seller_id_unknown")
    missing = F.when(product & seller, F.lit("both")).when(product, F.lit("product")).otherwise(F.lit("seller"))
    return flagged.where(product | seller).select(
        "order_id", "product_id", "seller_id", "loaded_at", missing.alias("missing")
    )


ORPHAN_SALES_SQL = """
SELECT order_id, product_id, seller_id, timezone('UTC', loaded_at) AS loaded_at,
       CASE WHEN pm AND sm THEN 'both' WHEN pm THEN 'product' ELSE 'seller' END AS missing
FROM (SELECT s.*,
        (s.product_id IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM products p WHERE p.product_id = s.product_id)) AS pm,
        (s.seller_id IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM sellers t WHERE t.seller_id = s.seller_id)) AS sm
      FROM sales_orders s) x
WHERE pm OR sm
"""


def products_never_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows whose product id appears in no sale row.

    The sales side is reduced to its distinct product ids before the anti
    join, so the hot product is one row, not a tenth of the table.
    """
    sold = sales_orders(spark, base_dir).where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products(spark, base_dir).join(sold, on="product_id", how="left_anti")


PRODUCTS_NEVER_SOLD_SQL = """
SELECT * FROM products p
WHERE NOT EXISTS (SELECT 1 FROM sales_orders s WHERE s.product_id = p.product_id)
"""


def late_sales_by_day(spark: SparkSession, base_dir: str, late_after_days: int = 2) -> DataFrame:
    """Per sale day (null dates form one group): rows, rows loaded at least
    ``late_after_days`` days after their sale date, and the largest delay in
    days.  The delay profile is what a streaming job's lateness allowance has
    to cover.  Days are counted in UTC."""
    sales = sales_orders(spark, base_dir)
    loaded_day = F.floor(F.unix_seconds(F.col("loaded_at")) / 86400)
    delay = (loaded_day - F.unix_date(F.col("sale_date"))).cast("int")
    return sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay >= late_after_days, F.lit(1))).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )


LATE_SALES_BY_DAY_SQL = """
SELECT sale_date, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(floor(epoch(loaded_at) / 86400) AS BIGINT)
                              - date_diff('day', DATE '1970-01-01', sale_date) >= 2) AS late_rows,
       CAST(max(CAST(floor(epoch(loaded_at) / 86400) AS BIGINT)
                - date_diff('day', DATE '1970-01-01', sale_date)) AS INTEGER) AS max_delay_days
FROM sales_orders GROUP BY sale_date
"""

VERSION_COLUMNS = ("product_id", "seller_id", "sale_date", "num_pieces_sold", "bill_raw_text")


def duplicate_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids loaded more than once, with their rows and distinct versions
    (nulls equal to nulls, load time ignored)."""
    sales = sales_orders(spark, base_dir)
    return dedupe.repeated_keys(sales, "order_id", VERSION_COLUMNS)


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS cnt,
       count(DISTINCT {'p': product_id, 's': seller_id, 'd': sale_date,
                       'n': num_pieces_sold, 'b': bill_raw_text}) AS versions
FROM sales_orders GROUP BY order_id HAVING count(*) > 1
"""


def dedupe_sales_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep each order's most recently loaded row and store the result as a
    Parquet table at ``out_dir`` (replacing earlier output there); returns the
    stored table."""
    out = out_dir or workspace.new_folder(spark, "dedupe_sales_orders")
    latest = dedupe.latest_per_key(sales_orders(spark, base_dir), "order_id", "loaded_at")
    return write_parquet(latest, out)


DEDUPE_SALES_ORDERS_SQL = """
SELECT order_id, product_id, seller_id, sale_date, num_pieces_sold, bill_raw_text,
       timezone('UTC', loaded_at) AS loaded_at
FROM sales_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
"""


def _with_repeated_flag(df: DataFrame, key: str) -> DataFrame:
    """Add ``_repeated``: true where another row has the same ``key``, else null."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > 1) & F.col(key).isNotNull())
    return join_small(df, repeated.select(key, F.lit(True).alias("_repeated")), key, "left")


def validate_star_schema(spark: SparkSession, base_dir: str, failed_dir: str | None = None) -> DataFrame:
    """Test a loaded star schema against the rules that its data should keep:
    for every rule, its table's rows and how many of them break it.

    A null in the tested column breaks a rule, and all rows that share a key
    break the key's rule.  Every failing row is written to ``failed_dir``
    (replacing earlier contents) with the rule it breaks, one folder for each
    rule; a row that breaks several is there for each.  Columns of the other
    tables are null.
    """
    catalog, staff, sales = products(spark, base_dir), sellers(spark, base_dir), sales_orders(spark, base_dir)
    unique = F.col("_repeated").isNull()
    checks = {
        "products": (
            _with_repeated_flag(catalog, "product_id"),
            {
                "products_key": F.col("product_id").isNotNull() & unique,
                "products_price": F.col("price").between(*PRICE_RANGE),
            },
        ),
        "sellers": (
            _with_repeated_flag(staff, "seller_id"),
            {
                "sellers_key": F.col("seller_id").isNotNull() & unique,
                "sellers_target": F.col("daily_target").between(*TARGET_RANGE),
            },
        ),
        "sales": (
            _with_repeated_flag(with_unknown_keys(sales, {"product_id": catalog, "seller_id": staff}), "order_id"),
            {
                "sales_key": F.col("order_id").isNotNull() & unique,
                "sales_product": F.col("product_id").isNotNull() & ~F.col("_product_id_unknown"),
                "sales_seller": F.col("seller_id").isNotNull() & ~F.col("_seller_id_unknown"),
                "sales_date": F.col("sale_date").isNotNull(),
                "sales_pieces": F.col("num_pieces_sold").between(*PIECES_RANGE),
                "sales_bill": F.col("bill_raw_text").isNotNull(),
            },
        ),
    }
    failed, sizes = None, None
    for rows, rules in checks.values():
        broken = [F.when(~F.coalesce(passes, F.lit(False)), F.lit(rule)) for rule, passes in rules.items()]
        columns = [c for c in rows.columns if not c.startswith("_")]
        bad = rows.select(F.explode(F.array_compact(F.array(*broken))).alias("rule"), *columns)
        size = rows.select(columns[0]).agg(F.count(F.lit(1)).alias("n_rows"))
        size = size.select(F.explode(F.array(*map(F.lit, rules))).alias("rule"), "n_rows")
        failed = bad if failed is None else failed.unionByName(bad, allowMissingColumns=True)
        sizes = size if sizes is None else sizes.unionByName(size)
    out = failed_dir or workspace.new_folder(spark, "validate_star_schema")
    failed.write.mode("overwrite").partitionBy("rule").parquet(out)
    counts = spark.read.schema(failed.schema).parquet(out).groupBy("rule").agg(F.count(F.lit(1)).alias("n_failed"))
    return sizes.join(F.broadcast(counts), "rule", "left").select(
        "rule", "n_rows", F.coalesce("n_failed", F.lit(0)).alias("n_failed")
    )


VALIDATE_STAR_SCHEMA_SQL = """
WITH p AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM products),
t AS (SELECT *, count(*) OVER (PARTITION BY seller_id) AS n FROM sellers),
s AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM sales_orders)
SELECT 'products_key' AS rule, count(*) AS n_rows,
       count(*) FILTER (WHERE product_id IS NULL OR n > 1) AS n_failed FROM p
UNION ALL SELECT 'products_price', count(*), count(*) FILTER (WHERE price IS NULL OR price NOT BETWEEN 1 AND 150) FROM p
UNION ALL SELECT 'sellers_key', count(*), count(*) FILTER (WHERE seller_id IS NULL OR n > 1) FROM t
UNION ALL SELECT 'sellers_target', count(*),
       count(*) FILTER (WHERE daily_target IS NULL OR daily_target NOT BETWEEN 12000 AND 2500000) FROM t
UNION ALL SELECT 'sales_key', count(*), count(*) FILTER (WHERE order_id IS NULL OR n > 1) FROM s
UNION ALL SELECT 'sales_product', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products q WHERE q.product_id = s.product_id)) FROM s
UNION ALL SELECT 'sales_seller', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sellers q WHERE q.seller_id = s.seller_id)) FROM s
UNION ALL SELECT 'sales_date', count(*), count(*) FILTER (WHERE sale_date IS NULL) FROM s
UNION ALL SELECT 'sales_pieces', count(*),
       count(*) FILTER (WHERE num_pieces_sold IS NULL OR num_pieces_sold NOT BETWEEN 1 AND 100) FROM s
UNION ALL SELECT 'sales_bill', count(*), count(*) FILTER (WHERE bill_raw_text IS NULL) FROM s
"""
