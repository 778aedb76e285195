"""Read the star schema's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewstar.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference).

    The scan is lazy: Catalyst prunes columns and pushes filters into the
    Parquet reader, so callers should select and filter on the result rather
    than on a materialised copy.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def sales_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_orders")


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products")


def sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sellers")


def sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_feed")


def resent_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "resent_feed")
