"""Streaming jobs on small inputs built here: restarts, late rows, retries."""

import datetime as dt
import time

from skewstar.schemas import SALES_ORDERS
from skewstar.streaming import jobs, sinks


# Sale rows below are made up for the tests.
def _sale(order_id, product_id, seller_id, day, pieces, bill="bill", loaded=None):
    sale_date = dt.date(2025, 6, day) if day else None
    loaded_at = loaded or dt.datetime(2025, 6, 20, 0, 0, order_id % 60)
    return (order_id, product_id, seller_id, sale_date, pieces, bill, loaded_at)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SALES_ORDERS).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # the stream orders files by modification time


def test_counts_survive_restarts(spark, scratch):
    src, ckpt, out = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/out"
    first = [_sale(1, 0, 0, 1, 5), _sale(2, 0, 1, 1, 5), _sale(3, 7, 1, 2, 1), _sale(4, None, 1, 2, 1)]
    _land(spark, src, first)
    jobs.wait(jobs.start_product_order_counts(spark, src, ckpt, out))
    jobs.wait(jobs.start_product_order_counts(spark, src, ckpt, out))  # nothing new: no change
    second = [_sale(5, 0, 2, 3, 1), _sale(5, 0, 2, 3, 1), _sale(6, 9, 2, None, None)]
    _land(spark, src, second)
    jobs.wait(jobs.start_product_order_counts(spark, src, ckpt, out))
    got = {r.product_id: r.cnt for r in jobs.product_order_counts_result(spark, out).collect()}
    assert got == {0: 4, 7: 1, 9: 1}


def test_daily_distinct_products_counts_each_pair_once(spark, scratch):
    src, ckpt, out = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/out"
    _land(spark, src, [_sale(1, 0, 0, 1, 5), _sale(2, 0, 1, 1, 5), _sale(3, None, 1, 1, 1), _sale(4, 3, 1, None, 1)])
    jobs.wait(jobs.start_daily_distinct_products(spark, src, ckpt, out))
    _land(spark, src, [_sale(5, 0, 0, 1, 5), _sale(6, 4, 0, 1, 5), _sale(7, None, 0, 2, 5)])
    jobs.wait(jobs.start_daily_distinct_products(spark, src, ckpt, out))
    got = {r.sale_date: r.distinct_products_sold for r in jobs.daily_distinct_products_result(spark, out).collect()}
    assert got == {dt.date(2025, 6, 1): 2, dt.date(2025, 6, 2): 0, None: 1}


def test_duplicate_bills_stream(spark, scratch):
    src, ckpt, out = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/out"
    _land(spark, src, [_sale(2, 0, 0, 1, 5, "xAy"), _sale(3, 0, 0, 1, 5, "abc"), _sale(5, 0, 0, 1, 5, None)])
    jobs.wait(jobs.start_duplicate_bills(spark, src, ckpt, out))
    assert jobs.duplicate_bills_result(spark, out).count() == 0
    _land(spark, src, [_sale(4, 0, 0, 1, 5, "xAy"), _sale(7, 0, 0, 1, 5, None), _sale(9, 1, 1, 2, 1, "abc")])
    jobs.wait(jobs.start_duplicate_bills(spark, src, ckpt, out))
    got = {r.hashed_bill: r.cnt for r in jobs.duplicate_bills_result(spark, out).collect()}
    import hashlib

    assert got == {
        hashlib.md5(b"xAy").hexdigest(): 2,
        hashlib.sha256(b"abc").hexdigest(): 2,
    }


def test_watermark_closes_days_and_drops_late_rows(spark, scratch):
    src, ckpt, out = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/out"
    catalog = spark.createDataFrame([(0, "p0", 10), (1, "p1", 3), (1, "p1 again", 4)], "product_id long, product_name string, price long")

    def run():
        jobs.wait(jobs.start_watermarked_daily_revenue(spark, src, catalog, ckpt, out, lateness="2 days"))

    _land(spark, src, [_sale(1, 0, 0, 1, 2), _sale(2, 1, 0, 1, 1), _sale(3, 0, 0, 2, 5)])
    run()
    assert jobs.watermarked_daily_revenue_result(spark, out).count() == 0
    _land(spark, src, [_sale(4, 0, 0, 5, 1)])
    run()
    _land(spark, src, [_sale(5, 0, 0, 1, 100), _sale(6, 0, 0, 6, 1)])
    run()
    got = {(r.sale_date.day, r.product_id): (r.orders, r.pieces, r.revenue)
           for r in jobs.watermarked_daily_revenue_result(spark, out).collect()}
    # Day 5 moved the watermark to day 3, closing days 1 and 2; the day-1 row
    # arriving after that is dropped; days 5 and 6 are still open.  Product 1
    # is listed twice in the catalog, so its sale counts twice.
    assert got == {(1, 0): (1, 2, 20), (1, 1): (2, 2, 7), (2, 0): (1, 5, 50)}


def test_changelog_keeps_latest_and_ignores_repeated_batches(spark, scratch):
    out = f"{scratch}/log"
    write = sinks.changelog_writer(out)
    schema = spark.createDataFrame([], "k long, v long").schema

    def batch(rows, epoch):
        write(spark.createDataFrame(rows, schema), epoch)

    def latest():
        return sorted(map(tuple, sinks.read_latest(spark, out, ["k"], schema).collect()))

    assert sinks.read_latest(spark, out, ["k"], schema).count() == 0
    assert sinks.compact(spark, out, ["k"], schema) is None
    batch([(1, 1), (2, 5)], 0)
    batch([(1, 3)], 1)
    batch([(1, 3)], 1)  # the same batch run again
    assert latest() == [(1, 3), (2, 5)]
    assert sinks.compact(spark, out, ["k"], schema) == 0
    assert latest() == [(1, 3), (2, 5)]
    batch([(2, 6), (3, 1)], 2)
    assert latest() == [(1, 3), (2, 6), (3, 1)]
    assert sinks.compact(spark, out, ["k"], schema) == 1
    batch([(3, 4)], 3)
    assert latest() == [(1, 3), (2, 6), (3, 4)]
    assert sinks.compact(spark, out, ["k"], schema) == 2
    assert sinks.compact(spark, out, ["k"], schema) == 2
    assert latest() == [(1, 3), (2, 6), (3, 4)]


def test_compaction_leaves_a_half_written_batch_in_the_log(spark, scratch):
    out = f"{scratch}/log"
    write = sinks.changelog_writer(out)
    schema = spark.createDataFrame([], "k long, v long").schema
    write(spark.createDataFrame([(1, 1), (2, 5)], schema), 0)
    write(spark.createDataFrame([(1, 5)], schema), 1)  # stopped before the rows of keys 2 and 3
    assert sinks.compact(spark, out, ["k"], schema) == 0
    write(spark.createDataFrame([(1, 5), (2, 9), (3, 1)], schema), 1)
    assert sorted(map(tuple, sinks.read_latest(spark, out, ["k"], schema).collect())) == [(1, 5), (2, 9), (3, 1)]


def test_splitting_a_load_into_files_closes_the_same_days(spark, scratch):
    catalog = spark.createDataFrame([(0, "p0", 10)], "product_id long, product_name string, price long")
    rows, closed = [_sale(i, 0, 0, day, 1) for i, day in enumerate((10, 1, 9, 2))], []
    for name, loads in (("one", [rows]), ("four", [[row] for row in rows])):
        src, out = f"{scratch}/{name}/src", f"{scratch}/{name}/out"
        for load in [*loads]:
            _land(spark, src, load)
        jobs.wait(jobs.start_watermarked_daily_revenue(spark, src, catalog, f"{scratch}/{name}/ckpt", out))
        closed.append(sorted((r.sale_date.day, r.orders) for r in jobs.watermarked_daily_revenue_result(spark, out).collect()))
    assert closed[0] == closed[1] == [(1, 1), (2, 1)]


def test_state_is_kept_on_disk_and_the_session_keeps_its_settings(spark, scratch):
    before = {key: spark.conf.get(key, None) for key in jobs.STATE_SETTINGS}
    _land(spark, f"{scratch}/src", [_sale(1, 0, 0, 1, 5)])
    query = jobs.start_product_order_counts(spark, f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/out")
    jobs.wait(query)
    state = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in state)
    assert {key: spark.conf.get(key, None) for key in jobs.STATE_SETTINGS} == before
