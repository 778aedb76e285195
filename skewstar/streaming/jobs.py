"""Streaming jobs.

Each ``start_*`` function starts one streaming query over a landing folder and
returns its handle; by default it processes everything that has landed and
then stops (``availableNow``), so a scheduler can run it as a restartable
batch, and with ``processing_time`` it keeps running.  Each ``*_result``
function reads the job's current result from its output folder.

Aggregating jobs keep a changelog (see :mod:`skewstar.streaming.sinks`);
run ``sinks.compact(spark, out_dir, keys, schema)`` now and then (with the
job's result keys and schema, e.g. ``["product_id"]`` and
``PRODUCT_COUNT_SCHEMA``) so that reading the result stays cheap.

The sales stream reads Parquet files of sale orders with the declared schema;
files are taken in the order they arrive.  The feed stream reads CSV files
laid out as by :func:`skewstar.sources.feed.write_feed_files`.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skewstar.functions.hashing import hashed_bill
from skewstar.operators.aggregates import ratio_mean
from skewstar.schemas import SALES_ORDERS, SALES_RECORD
from skewstar.sources.feed import LINE_OPTIONS, as_sales_records, parse_lines
from skewstar.streaming.sinks import changelog_writer, read_latest

#: Keeps state on disk and writes only its changes with each micro-batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_sales_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sale-order Parquet files landing in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(SALES_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_feed_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed CSV files landing in ``landing_dir``: header skipped, declared
    schema, malformed records dropped; in sales column names."""
    reader = spark.readStream.schema("line string, file_name string").options(**LINE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_sales_records(parse_lines(reader.csv(landing_dir)))


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB, on disk, because it
    grows with the number of keys; the session's own settings come back
    afterwards.  A stream that is started again keeps the store that its
    checkpoint names."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(writer, checkpoint_dir: str, processing_time: str | None, name: str) -> StreamingQuery:
    # Active queries need distinct names: the checkpoint folder tells two
    # instances of a job apart and stays the same across restarts.
    tag = hashlib.sha1(checkpoint_dir.encode("utf-8")).hexdigest()[:8]
    writer = writer.option("checkpointLocation", checkpoint_dir).queryName(f"{name}_{tag}")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    with _state_on_disk(SparkSession.active()):
        return writer.start()


def _start_changelog(
    aggregated: DataFrame, checkpoint_dir: str, out_dir: str, processing_time: str | None, name: str
) -> StreamingQuery:
    writer = aggregated.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))
    return _start(writer, checkpoint_dir, processing_time, name)


def wait(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed what had landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed") from None


# ------------------------------------------------------------------ ingest


def start_ingest_sales(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    out_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Copy newly landed sale-order files into a Parquet table, exactly once."""
    stream = read_sales_stream(spark, source_dir, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return _start(writer, checkpoint_dir, processing_time, "ingest_sales")


def ingested_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested table (only files the sink committed)."""
    return spark.read.schema(SALES_ORDERS).parquet(out_dir)


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    out_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse feed files as they land (malformed records dropped) and append
    the typed records to a Parquet table, exactly once."""
    stream = read_feed_stream(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return _start(writer, checkpoint_dir, processing_time, "feed_ingest")


def ingested_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The feed records ingested so far (only files the sink committed)."""
    return spark.read.schema(SALES_RECORD).parquet(out_dir)


# ------------------------------------------------------------ aggregations

PAIR_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("cnt", T.LongType()),
    ]
)


def start_daily_distinct_products(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    out_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct products sold per day, kept up to date.

    The stream keeps a row count per (sale_date, product_id) pair; partial
    aggregation folds a hot pair inside each task before the state shuffle.
    Each micro-batch appends the pairs it touched to the changelog, and
    :func:`daily_distinct_products_result` counts the distinct pairs per day.
    """
    stream = read_sales_stream(spark, source_dir, max_files_per_trigger)
    pairs = stream.groupBy("sale_date", "product_id").agg(F.count(F.lit(1)).alias("cnt"))
    return _start_changelog(pairs, checkpoint_dir, out_dir, processing_time, "daily_distinct_products")


def daily_distinct_products_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct products per sale day so far (null dates form one group)."""
    pairs = read_latest(spark, out_dir, ["sale_date", "product_id"], PAIR_COUNT_SCHEMA)
    return pairs.groupBy("sale_date").agg(F.count("product_id").alias("distinct_products_sold"))


PRODUCT_COUNT_SCHEMA = T.StructType(
    [T.StructField("product_id", T.LongType()), T.StructField("cnt", T.LongType())]
)


def _product_counts(stream: DataFrame) -> DataFrame:
    keyed = stream.where(F.col("product_id").isNotNull())
    return keyed.groupBy("product_id").agg(F.count(F.lit(1)).alias("cnt"))


def start_product_order_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    out_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Order rows per product, kept up to date."""
    stream = read_sales_stream(spark, source_dir, max_files_per_trigger)
    return _start_changelog(_product_counts(stream), checkpoint_dir, out_dir, processing_time, "product_order_counts")


def product_order_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Order rows per product so far."""
    return read_latest(spark, out_dir, ["product_id"], PRODUCT_COUNT_SCHEMA)


def start_hot_products(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    out_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-product row counts feeding the hot-key list (see
    :func:`hot_products_result`)."""
    stream = read_sales_stream(spark, source_dir, max_files_per_trigger)
    return _start_changelog(_product_counts(stream), checkpoint_dir, out_dir, processing_time, "hot_products")


def hot_products_result(spark: SparkSession, out_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` products with the most rows so far (ties to the smaller id)."""
    counts = read_latest(spark, out_dir, ["product_id"], PRODUCT_COUNT_SCHEMA)
    return counts.orderBy(F.col("cnt").desc(), F.col("product_id").asc()).limit(k)


TARGET_SHARE_SCHEMA = T.StructType(
    [T.StructField("seller_id", T.LongType()), T.StructField("avg_ratio", T.DoubleType())]
)


def start_seller_target_share(
    spark: SparkSession,
    source_dir: str,
    sellers: DataFrame,
    checkpoint_dir: str,
    out_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Mean target share per order of every seller, kept up to date.

    The stream keeps, per seller, the sum and number of non-null piece counts
    (partial aggregation folds the hot seller in each task); each micro-batch
    joins the sellers it touched to the static seller table and appends their
    new mean ratio to the changelog.
    """
    stream = read_sales_stream(spark, source_dir, max_files_per_trigger)
    keyed = stream.where(F.col("seller_id").isNotNull())
    totals = keyed.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("num_pieces_sold").alias("pieces"),
        F.count("num_pieces_sold").alias("n_pieces"),
    )
    targets = sellers.where(F.col("seller_id").isNotNull()).select("seller_id", "daily_target")

    def write(batch: DataFrame, epoch_id: int) -> None:
        joined = batch.join(targets, on="seller_id", how="inner")
        changelog_writer(out_dir)(ratio_mean(joined, ["seller_id"]), epoch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint_dir, processing_time, "seller_target_share")


def seller_target_share_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Mean target share per order of every seller so far."""
    return read_latest(spark, out_dir, ["seller_id"], TARGET_SHARE_SCHEMA)


DUPLICATE_BILLS_SCHEMA = T.StructType(
    [T.StructField("hashed_bill", T.StringType()), T.StructField("cnt", T.LongType())]
)


def start_duplicate_bills(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    out_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hashed bills seen more than once so far.  State holds a count per
    distinct hash; only hashes whose count passed 1 reach the output."""
    stream = read_sales_stream(spark, source_dir, max_files_per_trigger)
    hashed = stream.select(hashed_bill(F.col("order_id"), F.col("bill_raw_text")).alias("hashed_bill"))
    counts = hashed.where(F.col("hashed_bill").isNotNull()).groupBy("hashed_bill").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    repeated = counts.where(F.col("cnt") > 1)
    return _start_changelog(repeated, checkpoint_dir, out_dir, processing_time, "duplicate_bills")


def duplicate_bills_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hashed bills seen more than once so far, with their counts."""
    return read_latest(spark, out_dir, ["hashed_bill"], DUPLICATE_BILLS_SCHEMA)


DAILY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("pieces", T.LongType()),
        T.StructField("revenue", T.LongType()),
    ]
)


def _priced_days(products: DataFrame):
    catalog = products.where(F.col("product_id").isNotNull()).select("product_id", "price")

    def write_closed_days(batch: DataFrame, epoch_id: int, out_dir: str) -> None:
        priced = batch.join(catalog, on="product_id", how="inner")
        days = priced.groupBy("sale_date", "product_id").agg(
            F.sum("n_rows").alias("orders"),
            F.sum("pieces").alias("pieces"),
            F.sum(F.col("price") * F.col("pieces")).alias("revenue"),
        )
        changelog_writer(out_dir)(days, epoch_id)

    return write_closed_days


def start_watermarked_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    checkpoint_dir: str,
    out_dir: str,
    lateness: str = "2 days",
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily revenue per product by sale date, each day emitted once, after
    the watermark (latest sale date seen minus ``lateness``) has passed the
    day's end; rows arriving after their day closed are dropped.  By default
    all landed files are read together, so how a load is split into files
    doesn't decide which rows are late.

    Sales are summed per (day, product) in the stream's state; each closed
    day is priced against the static catalog when it is emitted (a product
    listed twice counts its sales twice, as in the batch revenue jobs).  Rows
    without a sale date belong to no day and are left out.
    """
    stream = read_sales_stream(spark, source_dir, max_files_per_trigger)
    dated = stream.where(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
    event_time = F.timestamp_seconds(F.unix_date(F.col("sale_date")).cast("long") * 86400)
    timed = dated.select("sale_date", "product_id", "num_pieces_sold", event_time.alias("event_time"))
    daily = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"), "sale_date", "product_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("num_pieces_sold").alias("pieces"))
        .drop("window")
    )
    write = _priced_days(products)
    writer = daily.writeStream.outputMode("append").foreachBatch(lambda df, e: write(df, e, out_dir))
    return _start(writer, checkpoint_dir, processing_time, "watermarked_daily_revenue")


def watermarked_daily_revenue_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue per closed (sale_date, product_id) emitted so far."""
    return read_latest(spark, out_dir, ["sale_date", "product_id"], DAILY_REVENUE_SCHEMA)
