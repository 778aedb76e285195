"""Changelog sink for streaming aggregates.

In update mode a micro-batch emits only the keys whose aggregate changed.
:func:`changelog_writer` appends those rows to ``<out>/log``, partitioned by
the batch id (``epoch``).  A micro-batch that is re-run after a failure
recomputes the same rows from the same offsets and state, so a repeated append
only adds identical copies; :func:`read_latest` takes, per key, the row of the
latest batch, which makes the result exactly-once without rewriting or
deleting anything already written.

:func:`compact` writes the current result as a snapshot into a new folder
``<out>/snapshots/upto=<epoch>-<id>``.  Readers start from the newest
complete snapshot and read only the log partitions after it (partition
pruning), so reading the result stays cheap while the log grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skewstar import workspace

EPOCH = "epoch"


def _log(out_dir: str) -> str:
    return f"{out_dir}/log"


def _snapshots(out_dir: str) -> str:
    return f"{out_dir}/snapshots"


def _log_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(EPOCH, LongType())])


def changelog_writer(out_dir: str):
    """A ``foreachBatch`` function appending each batch, tagged, to ``out_dir``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        tagged = batch.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
        tagged.write.mode("append").partitionBy(EPOCH).parquet(_log(out_dir))

    return write


def _newest_snapshot(spark: SparkSession, out_dir: str, upto: int | None = None):
    """(batch id, folder) of the newest committed snapshot, at most ``upto``."""
    found = []
    for name in workspace.list_folder(spark, _snapshots(out_dir)):
        if not name.startswith("upto="):
            continue
        folder = f"{_snapshots(out_dir)}/{name}"
        epoch = int(name[len("upto="):].split("-", 1)[0])
        if (upto is None or epoch <= upto) and workspace.path_exists(spark, f"{folder}/_SUCCESS"):
            found.append((epoch, folder))
    return max(found) if found else None


def _rows(spark: SparkSession, out_dir: str, schema: StructType, upto: int | None = None):
    """Newest snapshot rows (tagged with its batch id) and the log rows after
    it, up to batch ``upto``; None when nothing has been written."""
    parts = []
    newest = _newest_snapshot(spark, out_dir, upto)
    if newest is not None:
        epoch, folder = newest
        parts.append(spark.read.schema(schema).parquet(folder).withColumn(EPOCH, F.lit(epoch).cast("long")))
    if workspace.path_exists(spark, _log(out_dir)):
        log = spark.read.schema(_log_schema(schema)).parquet(_log(out_dir))
        if newest is not None:
            log = log.where(F.col(EPOCH) > newest[0])
        if upto is not None:
            log = log.where(F.col(EPOCH) <= upto)
        parts.append(log)
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _latest(rows: DataFrame, keys: Sequence[str], schema: StructType) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    if not values:
        return rows.select(*keys).distinct()
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(EPOCH)).alias("_v")
    )
    return latest.select(*[F.col(f.name) if f.name in keys else F.col(f"_v.{f.name}") for f in schema.fields])


def read_latest(
    spark: SparkSession, out_dir: str, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """The current result: for each key, the row of the latest batch.

    ``schema`` is the result's schema (keys and values); it is used to read
    the changelog and to return an empty result before the first batch.
    """
    rows = _rows(spark, out_dir, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _latest(rows, keys, schema)


def compact(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: StructType) -> int | None:
    """Write the result as of the last batch known to be complete as a new
    snapshot and return that batch id (None when there is none).

    The newest logged batch may be half written, after a stop or while the
    stream runs, so it stays in the log: a batch is complete once a later one
    exists.  A compaction that stops half-way leaves a folder readers ignore."""
    # Batches are the log's epoch=<n> folders; listing their names avoids
    # opening every log file.
    epochs = [
        int(name.split("=", 1)[1])
        for name in workspace.list_folder(spark, _log(out_dir))
        if name.startswith(f"{EPOCH}=")
    ]
    if len(epochs) < 2:
        return None
    upto = sorted(epochs)[-2]
    newest = _newest_snapshot(spark, out_dir)
    if newest is not None and newest[0] >= upto:
        return upto
    current = _latest(_rows(spark, out_dir, schema, upto), keys, schema)
    current.write.parquet(f"{_snapshots(out_dir)}/upto={upto}-{uuid.uuid4().hex[:12]}")
    return upto
