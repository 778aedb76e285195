"""Sales, standing and quality jobs on nine sales made up here, with their
results worked out by hand."""

import pytest

from skewstar.operators import ranking
from skewstar.plans import quality, sales, standing
from tests.small_tables import at, day, write_tables

PRODUCTS = [(0, "zero", 10), (1, "one", 3), (2, "two", 5), (9, "unsold", 1)]
SELLERS = [(7, "seven", 20), (8, "eight", 10)]
SALES = [
    (1, 0, 7, day(1), 5, "a", at(1)),
    (2, 0, 7, day(1), 10, "a", at(1)),
    (3, 0, 8, day(2), 4, "a", at(5)),
    (4, 1, 7, day(1), 2, "a", at(2)),
    (5, 1, 8, day(2), 2, "a", at(2)),
    (6, 2, 8, day(2), None, "a", at(2)),
    (6, 2, 8, day(2), 6, "a", at(3)),
    (7, 99, 7, day(1), 1, "a", at(1)),
    (8, None, 5, None, 3, "a", at(4)),
]
SHARES = [(7, 0.225), (8, 0.4)]

EXPECTED = {
    sales.table_counts: [(9, 2, 4)],
    sales.products_sold: [(4,)],
    sales.top_product: [(0, 3)],
    sales.hot_products: [(0, 3), (1, 2), (2, 2), (99, 1)],
    sales.daily_distinct_products: [(day(1), 3), (day(2), 3), (None, 0)],
    sales.daily_order_counts: [(day(1), 4, 4, 18), (day(2), 4, 3, 12), (None, 1, 1, 3)],
    sales.product_seller_counts: [(0, 3, 2), (1, 2, 2), (2, 2, 1), (99, 1, 1)],
    sales.distinct_products_per_seller: [(5, 0), (7, 3), (8, 3)],
    sales.top_product_per_day: [(day(1), 0, 2), (day(2), 2, 2)],
    sales.key_skew_summary: [("product_id", 9, 1, 4, 0, 3, 3 / 9), ("seller_id", 9, 0, 3, 7, 4, 4 / 9)],
    sales.avg_revenue: [(232 / 6,)],
    sales.revenue_by_product: [(0, 3, 19, 190), (1, 2, 4, 12), (2, 2, 6, 30)],
    sales.revenue_by_seller_day: [(7, day(1), 3, 17, 156), (8, day(2), 4, 12, 76)],
    sales.revenue_by_product_day: [
        (day(1), 0, 2, 15, 150),
        (day(1), 1, 1, 2, 6),
        (day(2), 0, 1, 4, 40),
        (day(2), 1, 1, 2, 6),
        (day(2), 2, 2, 6, 30),
    ],
    sales.top_products_by_revenue: [(1, 0, 190), (2, 2, 30), (3, 1, 12)],
    sales.target_share: SHARES,
    sales.target_share_broadcast: SHARES,
    sales.target_share_salted: SHARES,
    sales.daily_seller_target_share: [(7, day(1), 18, 0.9), (8, day(2), 12, 1.2)],
    standing.seller_product_pieces: [
        (0, 7, 15, 2),
        (0, 8, 4, 1),
        (1, 7, 2, 1),
        (1, 8, 2, 1),
        (2, 8, 6, 2),
        (99, 7, 1, 1),
        (None, 5, 3, 1),
    ],
    standing.product_standing: [(0, 8, ranking.SECOND)],
    quality.orphan_sales: [(7, 99, 7, at(1), "product"), (8, None, 5, at(4), "seller")],
    quality.products_never_sold: [(9, "unsold", 1)],
    quality.late_sales_by_day: [(day(1), 4, 0, 1), (day(2), 4, 1, 3), (None, 1, 0, None)],
    quality.duplicate_order_ids: [(6, 2, 2)],
    quality.dedupe_sales_orders: [row for row in SALES if row[4] is not None],
}


def plain(rows) -> list[tuple]:
    """Rows in a fixed order, with floats rounded."""
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=repr)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("sales")), products=PRODUCTS, sellers=SELLERS, sales_orders=SALES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_the_rows_worked_out_by_hand(spark, tables, job):
    assert plain(job(spark, tables).collect()) == plain(EXPECTED[job])


def test_share_of_the_hottest_product(spark, tables):
    found = sales.hot_key_revenue_share(spark, tables, k=1).collect()
    assert plain(found) == plain([("hot", 3, 190, 3 / 7, 190 / 232), ("cold", 4, 42, 4 / 7, 42 / 232)])


def test_standing_of_sellers(spark, tables):
    found = standing.seller_standing(spark, tables).where("product_id is not null").collect()
    only = [(1, 7, ranking.ONLY), (1, 8, ranking.ONLY), (2, 8, ranking.ONLY), (99, 7, ranking.ONLY)]
    assert plain(found) == plain([(0, 8, ranking.SECOND), *only])
