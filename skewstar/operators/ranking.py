"""Totals per (group, member) and tie-aware ranking within each group.

Ranking runs on aggregated totals, never on raw fact rows: the grouped sum
collapses a hot key in the map tasks, and each window partition then holds at
most one row per member (one per seller of a product), so a skewed product
cannot overload the window's task.

Both dense ranks come from one window sort: with ``L`` distinct totals in a
group (a null total counted as one more value), ``rank_asc = L + 1 -
rank_desc``, and ``L`` is the group's largest ``rank_desc``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewstar import workspace

# Standing labels, exact strings.
ONLY = "Only seller or multiple sellers with the same results"
SECOND = "Second top seller"
LEAST = "Least Seller"


def group_totals(
    df: DataFrame,
    group: str,
    member: str,
    measure: str,
    total: str = "pieces",
    with_count: str | None = None,
) -> DataFrame:
    """Sum of ``measure`` per (group, member); null when all values are null.

    Null group or member values form groups of their own.  With
    ``with_count``, also the number of rows of each pair under that name.
    """
    aggs = [F.sum(measure).alias(total)]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias(with_count))
    return df.groupBy(group, member).agg(*aggs)


def dense_ranks(totals: DataFrame, group: str, total: str) -> DataFrame:
    """Add ``rank_desc`` (1 = largest total) and ``rank_asc`` (1 = smallest).

    Equal totals share a rank, ranks have no gaps and a null total ranks below
    every number (last from the top, first from the bottom).
    """
    by_total = Window.partitionBy(group).orderBy(F.col(total).desc_nulls_last())
    whole_group = Window.partitionBy(group)
    ranked = totals.withColumn("rank_desc", F.dense_rank().over(by_total))
    levels = F.max("rank_desc").over(whole_group)
    return ranked.withColumn("rank_asc", (levels + 1 - F.col("rank_desc")).cast("int"))


def nth_level(
    totals: DataFrame, group: str, total: str, n: int = 2, from_top: bool = True
) -> DataFrame:
    """Members at the n-th distinct total of their group, ties included."""
    if n < 1:
        raise ValueError("n counts from 1")
    order = F.col(total).desc_nulls_last() if from_top else F.col(total).asc_nulls_first()
    rank = F.dense_rank().over(Window.partitionBy(group).orderBy(order))
    return totals.withColumn("_rank", rank).where(F.col("_rank") == n).drop("_rank")


def standing_label(rank_asc: Column, rank_desc: Column) -> Column:
    """Documented standing rule: alone or all tied, else second level from the
    top, else lowest level; null for members with no label."""
    return (
        F.when((rank_asc == 1) & (rank_desc == 1), F.lit(ONLY))
        .when(rank_desc == 2, F.lit(SECOND))
        .when(rank_asc == 1, F.lit(LEAST))
    )


def standing(ranked: DataFrame, group: str, member: str) -> DataFrame:
    """One row per labelled (group, member): ``group``, ``member``, ``type``."""
    label = standing_label(F.col("rank_asc"), F.col("rank_desc"))
    return ranked.select(group, member, label.alias("type")).where(F.col("type").isNotNull())


def standing_as_coded(ranked: DataFrame, group: str, member: str) -> DataFrame:
    """The union, duplicates kept, of three label sets: ``rank_asc =
    rank_desc`` (only/tied, which also matches the middle level of a group
    with an odd number of levels), ``rank_desc = 2`` (second) and ``rank_asc =
    1`` outside both (least).

    Each (group, member) is one row of ``ranked``, so set membership is a test
    on that row's own ranks; the union is one pass that explodes the labels a
    row carries, with no anti joins.
    """
    asc, desc = F.col("rank_asc"), F.col("rank_desc")
    only = asc == desc
    second = desc == 2
    labels = F.array(
        F.when(only, F.lit(ONLY)),
        F.when(second, F.lit(SECOND)),
        F.when((asc == 1) & ~only & ~second, F.lit(LEAST)),
    )
    present = F.filter(labels, lambda x: x.isNotNull())
    return ranked.select(group, member, F.explode(present).alias("type"))


def running_totals(df: DataFrame, value: str, *order: Column) -> DataFrame:
    """Add ``rank_no`` (from 1 in ``order``, which must leave no ties), the sum
    of ``value`` up to each row (``running``) and over all rows (``total``).

    No task holds the whole table: rows are split into ranges of the order,
    each range is ranked and summed by itself, and the counts and sums of the
    ranges before it (one row for each range) are added.  The ranges are
    written to the checkpoint folder first, so that every step sees the same.
    """
    workspace.checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sums.select(
        "_range",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(everything).alias("total"),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges.withColumn("_row", F.row_number().over(within))
        .withColumn("_running", F.sum(value).over(so_far))
        .join(F.broadcast(offsets), "_range")
        .select(
            (F.col("_rows_before") + F.col("_row")).alias("rank_no"),
            *df.columns,
            (F.col("_sum_before") + F.col("_running")).alias("running"),
            "total",
        )
    )
