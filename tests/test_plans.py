"""The physical plans have the intended shape."""

from skewstar.plans import bills, sales, salting, standing
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_hashed_bills_runs_without_python(spark):
    plan = _plan(bills.hashed_bills(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "sha2" in plan and "md5" in plan


def test_udf_version_does_use_python(spark):
    plan = _plan(bills.hashed_bills_udf(spark, data_dir("sf0.01")))
    assert "EvalPython" in plan


def test_seller_standing_scans_sales_once(spark):
    plan = _plan(standing.seller_standing(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan


def test_product_standing_pushes_the_product_filter_into_the_scan(spark):
    plan = _plan(standing.product_standing(spark, data_dir("sf0.01"), product_id=0))
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,0)]" in plan


def test_target_share_broadcast_does_not_shuffle_sales(spark):
    df = sales.target_share_broadcast(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    join_part = plan[plan.index("BroadcastHashJoin"):]
    sales_side = join_part[: join_part.index("BroadcastExchange")]
    assert "Exchange hashpartitioning" not in sales_side
    assert "sales_orders.parquet" in sales_side


def test_avg_revenue_aggregates_sales_before_the_join(spark):
    plan = _plan(sales.avg_revenue(spark, data_dir("sf0.01")))
    join_at = plan.index("Join")
    below = plan[join_at:]
    assert "partial_sum(num_pieces_sold" in below


def test_salted_join_is_a_merge_join_on_key_and_salt(spark):
    plan = _plan(salting.avg_revenue_salted(spark, data_dir("sf0.01")))
    assert "SortMergeJoin [product_id" in plan
    line = next(l for l in plan.splitlines() if "SortMergeJoin" in l)
    assert "salt" in line


def test_dedupe_limits_each_key_before_the_shuffle(spark):
    from skewstar.operators import dedupe
    from skewstar.sources.tables import sales_orders

    latest = dedupe.latest_per_key(sales_orders(spark, data_dir("sf0.01")), "order_id", "loaded_at")
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_revenue_quantiles_broadcasts_a_small_catalog(spark):
    from skewstar.plans import sketches

    plan = _plan(sketches.revenue_quantiles(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "salt" not in plan


def test_approx_hot_products_reads_sales_once(spark):
    from skewstar.operators.sketches import heavy_hitters
    from skewstar.sources.tables import sales_orders

    rows_read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sales = sales_orders(spark, data_dir("sf0.01")).select("product_id")
    heavy_hitters(sales.mapInArrow(count, sales.schema), "product_id").collect()
    assert rows_read.value == sales.count()


def test_revenue_concentration_ranks_products_in_ranges(spark):
    df = sales.revenue_concentration(spark, data_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Only the sums of the ranges, a row each, are summed in one partition.
    ranked = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert ranked and all("[_range" in line for line in ranked)
