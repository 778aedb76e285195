"""Jobs over order versions and stored results, on rows written out by hand."""

from skewstar.plans import orders, quality, refresh, sales
from skewstar.sources.tables import products, sales_orders
from tests.small_tables import at, day, feed_lines, write_tables

PRODUCTS = [(1, "one", 10), (2, "two", 3), (2, "two again", 4), (3, "free", None)]
SELLERS = [(7, "seven", 20_000), (8, "eight", None)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_load_keeps_the_newest_version_and_sets_the_rest_aside(spark, scratch):
    base = write_tables(
        spark,
        f"{scratch}/in",
        products=PRODUCTS,
        sellers=SELLERS,
        sales_orders=[
            (1, 1, 7, day(1), 5, "old", at(1)),
            (1, 1, 7, day(1), 6, "new", at(2)),
            (2, 1, 7, day(1), 5, "replaced by the feed", at(1)),
            (3, 99, 7, day(1), 5, "unknown product", at(1)),
            (4, 1, 7, day(1), 5, "good, but sent again without a seller", at(1)),
        ],
        sales_feed=feed_lines(
            b=["2,2,8,2025-06-03,1,first", "2,2,8,,,\"\"", ",1,7,2025-06-03,1,no id", ",1,7,2025-06-03,1,no id"],
            a=["2,1,7,2025-06-03,1,an earlier file", "5,1,7,2025-06-03,1,only here", "x,1,7,2025-06-03,1,not a number"],
        ),
        resent_feed=feed_lines(a=["4,1,,2025-06-03,1,resent", "6,1,7,2025-06-04,2,resent", "6,1,7"]),
    )
    out = f"{scratch}/out"
    for _ in range(2):  # the second run replaces what the first one wrote
        accepted = orders.load_sales_orders(spark, base, out, partitions=4)
        assert _rows(accepted) == [
            (1, 1, 7, day(1), 6, "new"),
            (2, 2, 8, None, None, ""),
            (5, 1, 7, day(3), 1, "only here"),
            (6, 1, 7, day(4), 2, "resent"),
        ]
        rejected = spark.read.parquet(f"{out}/rejected").select("order_id", "reasons")
        assert _rows(rejected) == [
            (3, ["product_id"]),
            (4, ["seller_id"]),
            (None, ["order_id"]),
            (None, ["order_id"]),
        ]
        malformed = spark.read.parquet(f"{out}/malformed_lines").select("line_no", "line")
        assert _rows(malformed) == [(4, "6,1,7"), (4, "x,1,7,2025-06-03,1,not a number")]


def test_reconcile_tells_unchanged_changed_and_missing_orders(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        sales_orders=[
            (1, None, 7, day(1), 5, "same", at(3)),
            (1, 1, 7, day(1), 5, "older", at(1)),
            (2, 1, 7, day(1), 5, "Same but for case", at(1)),
            (3, 1, 7, day(1), 5, None, at(1)),
            (4, 1, 7, day(1), 5, "not in the feed", at(1)),
        ],
        sales_feed=feed_lines(a=["1,1,7,2025-06-01,5,older", "2,1,7,2025-06-01,5,same but for case", '3,1,7,2025-06-01,5,""']),
        resent_feed=feed_lines(a=["1,,7,2025-06-01,5,same", "9,1,7,2025-06-01,5,x", ",1,7,2025-06-01,5,x"]),
    )
    found = orders.reconcile_feed_with_sales(spark, base)
    assert _rows(found) == [(1, "unchanged"), (2, "changed"), (3, "changed"), (9, "missing")]


def test_order_history_begins_a_version_with_every_change(spark, scratch):
    rows = [
        (1, 1, 7, day(1), 5, None, at(1)),
        (1, 1, 7, day(1), 5, None, at(1)),
        (1, 1, 7, day(1), 5, None, at(2)),
        (1, 1, 7, day(1), 5, "", at(3)),
        (1, 1, 7, day(1), 5, None, at(4)),
        (1, 1, 7, day(1), 5, None, at(5)),
        (2, 1, 7, None, 5, "once", at(4)),
    ]
    base = write_tables(spark, scratch, sales_orders=rows)
    history = orders.order_history(spark, base)
    values = history.select("order_id", "version_no", "bill_raw_text", "valid_from", "valid_to")
    assert _rows(values) == [
        (1, 1, None, at(1), at(3)),
        (1, 2, "", at(3), at(4)),
        (1, 3, None, at(4), None),
        (2, 1, "once", at(4), None),
    ]


def test_refresh_takes_back_replaced_orders_and_rewrites_only_touched_days(spark, scratch):
    load_1 = [(1, 1, 7, day(1), 5, "", at(2)), (2, 2, 7, day(2), 1, "", at(2)), (3, 3, 7, day(3), 2, "", at(2))]
    load_2 = [
        (1, 1, 7, day(4), 7, "", at(3)),  # the only order of its day moves to another
        (3, 3, 7, day(3), 2, "", at(3)),  # sent again unchanged
        (4, 1, 7, None, None, "", at(3, 0)),
        (5, 99, 7, day(2), 1, "", at(3, 23)),
    ]
    load_3 = [(4, None, 7, day(2), 1, "", at(5)), (2, 2, 7, day(2), 2, "", at(5)), (2, 2, 7, day(2), 2, "", at(5))]
    base = write_tables(spark, f"{scratch}/in", products=PRODUCTS, sales_orders=load_1 + load_2 + load_3)
    out = f"{scratch}/out"

    def files():
        stored = spark.read.parquet(f"{out}/daily_revenue").inputFiles()
        return {f.split("sale_date=")[1].split("/")[0]: f for f in stored}

    after_1 = [(day(1), 1, 1, 5, 50), (day(2), 2, 2, 2, 7), (day(3), 3, 1, 2, None)]
    assert _rows(refresh.refresh_daily_revenue(spark, base, out, max_loads=1)) == after_1
    first = files()
    after_2 = [(day(2), 2, 2, 2, 7), (day(3), 3, 1, 2, None), (day(4), 1, 1, 7, 70), (None, 1, 1, None, None)]
    after_2.sort(key=repr)
    # A run that stops after it wrote the load's figures, before they are in the table:
    tables = refresh.sales_orders(spark, base), refresh.products(spark, base)
    refresh._write_load(*tables, day(3), f"{out}/daily_revenue", f"{out}/loads/{day(3)}")
    assert _rows(refresh.daily_revenue(spark, out)) == after_1
    assert _rows(refresh.refresh_daily_revenue(spark, base, out, max_loads=0)) == after_2
    second = files()
    assert {d for d in first if first[d] == second[d]} == {"2025-06-02", "2025-06-03"}

    final = [(day(2), 2, 2, 4, 14), (day(3), 3, 1, 2, None), (day(4), 1, 1, 7, 70)]
    assert _rows(refresh.refresh_daily_revenue(spark, base, out)) == final
    assert _rows(refresh.refresh_daily_revenue(spark, base, out)) == final


def test_refresh_of_no_orders_is_an_empty_table(spark, scratch):
    assert _rows(refresh.refresh_daily_revenue(spark, write_tables(spark, f"{scratch}/in"), f"{scratch}/out")) == []


def test_revenue_concentration_ranks_without_ties_or_gaps(spark, scratch):
    sold = [(i, p, 7, day(1), n, "", at(1)) for i, (p, n) in enumerate([(1, 3), (1, 2), (2, 10), (3, 5), (4, 1), (5, 50), (6, 0)])]
    catalog = [*PRODUCTS, (5, "five", 1), (6, "six", 9)]
    base = write_tables(spark, scratch, products=catalog, sales_orders=sold)
    found = sales.revenue_concentration(spark, base)
    # Two is listed at 3 and at 4, three has no price, and four isn't listed.
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 70, 70, 70 / 170),
        (2, 1, 50, 120, 120 / 170),
        (3, 5, 50, 170, 1.0),
        (4, 6, 0, 170, 1.0),
    ]
    worthless = write_tables(spark, scratch, products=catalog, sales_orders=sold[-1:])
    assert _rows(sales.revenue_concentration(spark, worthless)) == [(1, 6, 0, 0, None)]
    assert _rows(sales.revenue_concentration(spark, write_tables(spark, scratch))) == []


def test_validation_sets_failing_rows_aside_with_their_rule(spark, scratch):
    base = write_tables(
        spark,
        f"{scratch}/in",
        products=[*PRODUCTS, (4, "dear", 151)],
        sellers=SELLERS,
        sales_orders=[
            (1, 1, 7, day(1), 100, "", at(1)),
            (2, 99, 7, None, 0, None, at(1)),
            (2, 99, 7, None, 0, None, at(1)),
            (3, None, None, day(1), 101, "", at(1)),
        ],
    )
    out = f"{scratch}/out"
    found = {r.rule: (r.n_rows, r.n_failed) for r in quality.validate_star_schema(spark, base, out).collect()}
    assert found == {
        "products_key": (5, 2),
        "products_price": (5, 2),
        "sellers_key": (2, 0),
        "sellers_target": (2, 1),
        "sales_key": (4, 2),
        "sales_product": (4, 3),
        "sales_seller": (4, 1),
        "sales_date": (4, 2),
        "sales_pieces": (4, 3),
        "sales_bill": (4, 2),
    }
    aside = spark.read.parquet(out).where("rule = 'sales_pieces'").select("order_id", "num_pieces_sold", "product_name")
    assert _rows(aside) == [(2, 0, None), (2, 0, None), (3, 101, None)]
    empty = quality.validate_star_schema(spark, write_tables(spark, f"{scratch}/in"), out)
    assert {(r.n_rows, r.n_failed) for r in empty.collect()} == {(0, 0)} and empty.count() == 10


def test_a_load_is_applied_without_broadcasts(spark, scratch):
    base = write_tables(spark, f"{scratch}/in")
    changes = refresh.load_changes(sales_orders(spark, base), products(spark, base), day(1))
    plan = changes._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
