"""Shards of bounded size by extendible hashing.

Rows are spread by the leading bits of a hash.  A bucket whose rows exceed the
byte limit is split on the next bit, and only such buckets are, so the
directory holds prefixes of different depths and each becomes one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.workspace import checkpoint_root

HASH_BITS = 64
#: Bits by which buckets are refined in one pass over the rows.
BITS_PER_PASS = 8
#: The last bits of a hash come from the row's number, so that copies of a row can be parted.
COPY_BITS = 16


def _prefix(bits: Column | str, depth: Column | int) -> Column:
    """The leading ``depth`` bits of a hash; 0 at depth 0."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    shifted = F.call_function("shiftrightunsigned", F.col(bits) if isinstance(bits, str) else bits, F.lit(HASH_BITS) - depth)
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(shifted)


def build_directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """``(depth, prefix, shard_bytes, shard_rows)``, a row for each bucket.

    ``rows`` has a long ``hash`` and ``bytes``.  Sizes are summed within each
    task before they are shuffled.  One pass refines the open buckets by eight
    bits and settles them at the first depth where they fit; only rows of
    buckets that are still too large are read by the next pass.  A bucket
    whose rows share all 64 bits can't be split and is kept whatever its size.
    """
    checkpoint_root(rows.sparkSession)
    settled, depth, open_rows = None, 0, rows
    while True:
        last = min(depth + BITS_PER_PASS, HASH_BITS)
        cells = open_rows.groupBy(_prefix("hash", last).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
        )
        levels = cells.select(
            F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth"), "cell", "bytes", "rows"
        )
        at_level = F.call_function("shiftrightunsigned", F.col("cell"), F.lit(last) - F.col("depth"))
        buckets = (
            levels.groupBy("depth", F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(at_level).alias("prefix"))
            .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
            .checkpoint()
        )
        large = buckets.where(F.col("shard_bytes") > max_bytes)
        left = F.shiftleft("prefix", 1)
        parents = large.where(F.col("depth") < HASH_BITS).select(
            (F.col("depth") + 1).alias("depth"),
            F.explode(F.array(left, left.bitwiseOR(F.lit(1)))).alias("prefix"),
        )
        fits = F.col("shard_bytes") <= max_bytes
        split = buckets.join(parents, ["depth", "prefix"], "left_semi")
        first = buckets.where(F.col("depth") == depth) if depth == 0 else buckets.limit(0)
        done = split.unionByName(first).where(fits | (F.col("depth") == HASH_BITS))
        settled = done if settled is None else settled.unionByName(done)
        still = large.where(F.col("depth") == last).select(F.col("prefix").alias("open"))
        if last == HASH_BITS or still.isEmpty():
            return settled.select("depth", "prefix", "shard_bytes", "shard_rows").checkpoint()
        open_rows = open_rows.join(still, _prefix("hash", last) == F.col("open"), "left_semi")
        depth = last


def assign_shards(
    docs: DataFrame, max_bytes: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, bytes, shard, shard_bytes, shard_rows)`` of every row.

    ``bytes`` is the UTF-8 length of the text, 0 when null.  ``shard`` is the
    bucket's hash prefix written as bits, empty when all rows fit one shard.
    Every shard holds at most ``max_bytes``, except one that consists of a
    single larger text.  Copies of a row are spread like other rows, over up to
    65,536 shards.  An empty table has no shards.  Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_column)
    of_copy = F.lit((1 << COPY_BITS) - 1).cast("long")
    number = F.xxhash64(F.monotonically_increasing_id())
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(F.col(id_column), text)
        .bitwiseAND(F.bitwise_not(of_copy))
        .bitwiseOR(number.bitwiseAND(of_copy))
        .alias("hash"),
    ).checkpoint()
    directory = build_directory(rows, max_bytes)
    depths = [row["depth"] for row in directory.select("depth").distinct().collect()]  # at most 65
    if not depths:
        return rows.select(
            "doc_id", "bytes", F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"), F.lit(0).cast("long").alias("shard_rows")
        )
    places = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix("hash", d).alias("prefix")) for d in depths])
    placed = rows.select("doc_id", "bytes", F.explode(places).alias("at")).select("doc_id", "bytes", "at.*")
    bits = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    return placed.join(directory, ["depth", "prefix"]).select(
        "doc_id", "bytes", bits.alias("shard"), "shard_bytes", "shard_rows"
    )


def document_shards(spark: SparkSession, base_dir: str, max_bytes: int = 64 << 20) -> DataFrame:
    """The shard of every document when no shard may exceed ``max_bytes`` of text."""
    return assign_shards(spark.read.parquet(f"{base_dir}/documents.parquet"), max_bytes)
