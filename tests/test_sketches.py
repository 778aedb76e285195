"""Approximate jobs against exact answers computed in DuckDB."""

import collections
import math

import pytest

from skewstar.plans import sketches
from tests.compare import duckdb_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd", "sf0.1"]


def _within(est, exact):
    if exact <= 20:
        return abs(est - exact) <= 1
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_approx_products_sold(spark, scale):
    base = data_dir(scale)
    est = sketches.approx_products_sold(spark, base).collect()[0][0]
    exact = duckdb_rows(base, "SELECT count(DISTINCT product_id) FROM sales_orders")[1][0][0]
    assert _within(est, exact)
    assert sketches.approx_products_sold(spark, base).collect()[0][0] == est


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_distinct_products(spark, scale):
    base = data_dir(scale)
    got = {r.sale_date: r.distinct_products_est for r in sketches.approx_daily_distinct_products(spark, base).collect()}
    exact = dict(duckdb_rows(base, "SELECT sale_date, count(DISTINCT product_id) FROM sales_orders GROUP BY 1")[1])
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert _within(got[day], n), (day, got[day], n)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("share", [0.01, 0.002])
def test_approx_hot_products(spark, scale, share):
    base = data_dir(scale)
    got = {r.product_id: r.est_cnt for r in sketches.approx_hot_products(spark, base, share).collect()}
    rows = duckdb_rows(base, "SELECT product_id, count(*) FROM sales_orders WHERE product_id IS NOT NULL GROUP BY 1")[1]
    exact = dict(rows)
    n = sum(exact.values())
    for pid, c in exact.items():
        if c >= share * n:
            assert pid in got
        if c < share * n / 2:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= share * n / 4
    assert 0 in got


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_quantiles(spark, scale):
    base = data_dir(scale)
    got = {r.q: r.revenue for r in sketches.revenue_quantiles(spark, base).collect()}
    values = [
        r[0]
        for r in duckdb_rows(
            base,
            "SELECT p.price * s.num_pieces_sold AS v FROM sales_orders s JOIN products p "
            "ON s.product_id = p.product_id WHERE p.price IS NOT NULL AND s.num_pieces_sold IS NOT NULL ORDER BY v",
        )[1]
    ]
    n = len(values)
    assert sorted(got) == list(sketches.QUANTILES)
    for q, v in got.items():
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions, (q, v)
        assert min(abs(i - q * n) for i in positions) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_sales(spark, scale):
    base = data_dir(scale)
    f = 0.05
    sample = sketches.sample_sales(spark, base, fraction=f, seed=7)
    rows = sample.collect()
    n = duckdb_rows(base, "SELECT count(*) FROM sales_orders")[1][0][0]
    assert abs(len(rows) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert sorted(map(tuple, rows), key=repr) == sorted(
        map(tuple, sketches.sample_sales(spark, base, fraction=f, seed=7).collect()), key=repr
    )
    # The same rows come back when the files are split into many more tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = sketches.sample_sales(spark, base, fraction=f, seed=7).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, rows), key=repr)
    assert sample.columns == ["order_id", "product_id", "seller_id", "sale_date", "num_pieces_sold", "bill_raw_text", "loaded_at"]


def _write_tables(spark, folder, sales_rows, product_rows, copies=False):
    import datetime as dt

    from skewstar.schemas import PRODUCTS, SALES_ORDERS

    loaded = dt.datetime(2025, 6, 2, 0, 0, 0)
    sales = [(0 if copies else i, p, 1, dt.date(2025, 6, 1), n, "bill", loaded) for i, (p, n) in enumerate(sales_rows)]
    spark.createDataFrame(sales, SALES_ORDERS).write.parquet(f"{folder}/sales_orders.parquet")
    spark.createDataFrame(product_rows, PRODUCTS).write.parquet(f"{folder}/products.parquet")


def test_revenue_quantiles_on_built_rows(spark, scratch):
    # Made-up sales: a hot product, null pieces, a null product, an unknown
    # product, and a product listed twice with two prices.
    sales_rows = [(0, n % 40 + 1) for n in range(400)] + [(1, 3), (1, None), (None, 5), (99, 7), (2, 10), (2, 20)]
    product_rows = [(0, "p0", 22), (1, "p1", 5), (2, "p2", 7), (2, "p2 again", 9), (3, "p3", None)]
    _write_tables(spark, scratch, sales_rows, product_rows)
    prices = collections.defaultdict(list)
    for pid, _, price in product_rows:
        prices[pid].append(price)
    values = sorted(
        price * n for pid, n in sales_rows if pid is not None and n is not None for price in prices.get(pid, []) if price is not None
    )
    got = {r.q: r.revenue for r in sketches.revenue_quantiles(spark, scratch).collect()}
    n = len(values)
    for q, v in got.items():
        assert v in values
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(i - q * n) for i in positions) <= max(1, 0.01 * n)


def test_copies_are_sampled_independently(spark, scratch):
    # Made-up rows: one sale repeated many times as exact copies.
    _write_tables(spark, scratch, [(5, 2)] * 4000, [(5, "p", 1)], copies=True)
    kept = sketches.sample_sales(spark, scratch, fraction=0.5, seed=3)
    assert kept.distinct().count() == 1
    assert 1800 <= kept.count() <= 2200
