"""Daily product revenue as a stored table that follows the loads.

Each load of sale orders changes the figures of a few sale days.  A load is
applied by its differences: the figures of the orders it brings are added and
those of the versions it replaces are taken back.  Only the folders of the days
that change are rewritten.

Applying takes two steps, so a run may stop anywhere.  The new figures of the
touched days are first written to a folder of the load's own.  From there they
replace the days in the table.  The next run repeats the second step for the
last load written, which changes nothing if it had been completed, and goes on
with the load after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar import workspace
from skewstar.operators.dedupe import latest_per_key
from skewstar.sources.tables import products, sales_orders

#: The stored table.  ``valued`` and ``priced`` count the pairs that have
#: pieces, and those that have a price too; a sum of no pairs is null.
STORED = (
    "sale_date date, product_id bigint, orders bigint, pieces bigint, revenue bigint, valued bigint, priced bigint"
)
_SUMS = ("orders", "pieces", "revenue", "valued", "priced")


def load_days(sales: DataFrame) -> list[dt.date]:
    """The UTC days on which rows were loaded, in order: one per load."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return sorted(row.day for row in sales.select(day.alias("day")).distinct().collect())


def load_changes(sales: DataFrame, catalog: DataFrame, day: dt.date) -> DataFrame:
    """What the load of ``day`` adds to the figures of each sale day and
    product; negative where it takes more back.

    Sums are formed per day and product before the catalog is joined, so a hot
    product is one row there.  Only the narrow columns of earlier loads are
    read, to find the versions replaced.  Both joins are shuffled: a broadcast
    would send the orders of every load and the catalog through the driver,
    again for each load.
    """
    start = F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    end = start + F.expr("INTERVAL 24 HOURS")
    rows = sales.select("order_id", "loaded_at", "sale_date", "product_id", "num_pieces_sold")
    new = latest_per_key(rows.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)), "order_id", "loaded_at")
    earlier = rows.where(F.col("loaded_at") < start).join(new.select("order_id").hint("merge"), "order_id", "left_semi")
    old = latest_per_key(earlier, "order_id", "loaded_at")

    versions = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
    has_pieces = F.col("num_pieces_sold").isNotNull()
    sums = (
        versions.where(F.col("product_id").isNotNull())
        .groupBy("sale_date", "product_id")
        .agg(
            F.sum("sign").alias("orders"),
            F.coalesce(F.sum(F.col("sign") * F.col("num_pieces_sold")), F.lit(0)).alias("pieces"),
            F.coalesce(F.sum(F.when(has_pieces, F.col("sign"))), F.lit(0)).alias("valued"),
        )
        .where((F.col("orders") != 0) | (F.col("pieces") != 0) | (F.col("valued") != 0))
    )
    price = F.col("price")
    return (
        sums.join(catalog.select("product_id", "price").hint("merge"), "product_id")
        .groupBy("sale_date", "product_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("pieces").alias("pieces"),
            F.sum(F.coalesce(price, F.lit(0)) * F.col("pieces")).alias("revenue"),
            F.sum("valued").alias("valued"),
            F.sum(F.when(price.isNotNull(), F.col("valued")).otherwise(0)).alias("priced"),
        )
    )


def _write_load(sales: DataFrame, catalog: DataFrame, day: dt.date, table: str, target: str) -> None:
    """Write the figures of the days that a load touches as they are after it."""
    spark = sales.sparkSession
    changes = load_changes(sales, catalog, day).checkpoint()
    touched = [row.sale_date for row in changes.select("sale_date").distinct().collect()]
    figures = changes
    if workspace.path_exists(spark, table):
        stored = spark.read.schema(STORED).parquet(table)
        in_days = F.col("sale_date").isin([d for d in touched if d is not None])
        if None in touched:
            in_days = in_days | F.col("sale_date").isNull()
        figures = changes.unionByName(stored.where(in_days))
    sums = figures.groupBy("sale_date", "product_id").agg(*[F.sum(c).alias(c) for c in _SUMS])
    sums.write.mode("overwrite").parquet(target)


def _replace_days(spark: SparkSession, written: str, table: str) -> None:
    """Replace the days in the table by those written for a load."""
    figures = spark.read.schema(STORED).parquet(written)
    (
        figures.repartition("sale_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_date")
        .parquet(table)
    )


def daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored figures.  A product whose orders of a day were all taken back
    stays in the table with none, so that its day is rewritten; it is left out
    here."""
    stored = spark.read.schema(STORED).parquet(f"{out_dir}/daily_revenue")
    return stored.where(F.col("orders") > 0).select(
        "sale_date",
        "product_id",
        "orders",
        F.when(F.col("valued") > 0, F.col("pieces")).alias("pieces"),
        F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"),
    )


def refresh_daily_revenue(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_loads: int | None = None
) -> DataFrame:
    """Apply the loads that the stored daily revenue doesn't cover yet, oldest
    first, and return the table.

    A load is all sale orders loaded on one UTC day.  Afterwards the table
    equals the revenue by day and product of every order's newest row; null
    and unknown products drop out, and a product listed twice counts twice.
    Run it with the same ``out_dir`` whenever a load has arrived.
    ``max_loads`` bounds how many are applied now.  Tables under ``out_dir``:
    ``daily_revenue`` by sale day, and ``loads`` with the figures that each
    load wrote.
    """
    out = out_dir or workspace.new_folder(spark, "refresh_daily_revenue")
    workspace.checkpoint_root(spark)
    sales, catalog = sales_orders(spark, base_dir), products(spark, base_dir)
    table = f"{out}/daily_revenue"
    written = [d for d in workspace.list_folder(spark, f"{out}/loads") if workspace.path_exists(spark, f"{out}/loads/{d}/_SUCCESS")]
    if written:
        _replace_days(spark, f"{out}/loads/{written[-1]}", table)
    waiting = [day for day in load_days(sales) if not written or day.isoformat() > written[-1]]
    for day in waiting[:max_loads]:
        _write_load(sales, catalog, day, table, f"{out}/loads/{day.isoformat()}")
        _replace_days(spark, f"{out}/loads/{day.isoformat()}", table)
    if not workspace.path_exists(spark, table):
        spark.createDataFrame([], STORED).write.partitionBy("sale_date").parquet(table)
    return daily_revenue(spark, out)


REFRESH_DAILY_REVENUE_SQL = """
SELECT s.sale_date, s.product_id, count(*) AS orders, sum(s.num_pieces_sold) AS pieces,
       sum(p.price * s.num_pieces_sold) AS revenue
FROM (SELECT * FROM sales_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) s
JOIN products p ON p.product_id = s.product_id
GROUP BY s.sale_date, s.product_id
"""
