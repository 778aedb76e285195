"""Counts, revenue and target-share jobs against their SQL statements."""

import pytest

from skewstar.plans import sales
from tests.compare import assert_same_rows

CASES = [
    (sales.table_counts, sales.TABLE_COUNTS_SQL),
    (sales.products_sold, sales.PRODUCTS_SOLD_SQL),
    (sales.top_product, sales.TOP_PRODUCT_SQL),
    (sales.hot_products, sales.HOT_PRODUCTS_SQL),
    (sales.daily_distinct_products, sales.DAILY_DISTINCT_PRODUCTS_SQL),
    (sales.daily_order_counts, sales.DAILY_ORDER_COUNTS_SQL),
    (sales.product_seller_counts, sales.PRODUCT_SELLER_COUNTS_SQL),
    (sales.distinct_products_per_seller, sales.DISTINCT_PRODUCTS_PER_SELLER_SQL),
    (sales.top_product_per_day, sales.TOP_PRODUCT_PER_DAY_SQL),
    (sales.key_skew_summary, sales.KEY_SKEW_SUMMARY_SQL),
    (sales.avg_revenue, sales.AVG_REVENUE_SQL),
    (sales.revenue_by_product, sales.REVENUE_BY_PRODUCT_SQL),
    (sales.revenue_by_seller_day, sales.REVENUE_BY_SELLER_DAY_SQL),
    (sales.revenue_by_product_day, sales.REVENUE_BY_PRODUCT_DAY_SQL),
    (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.hot_key_revenue_share, sales.HOT_KEY_REVENUE_SHARE_SQL),
    (sales.target_share, sales.TARGET_SHARE_SQL),
    (sales.target_share_broadcast, sales.TARGET_SHARE_SQL),
    (sales.target_share_salted, sales.TARGET_SHARE_SQL),
    (sales.daily_seller_target_share, sales.DAILY_SELLER_TARGET_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    assert_same_rows(query(spark, base), base, sql)
