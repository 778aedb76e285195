"""Standing, hashing, salting, quality and ingest jobs against their SQL."""

import pytest

from skewstar.plans import orders, quality, sales, salting, standing
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_salted_sales_keeps_every_row(spark, scale):
    from collections import Counter

    from pyspark.sql import functions as F

    from skewstar.plans import sales
    from skewstar.sources.tables import sales_orders

    base = data_dir(scale)
    salted = salting.salted_sales(spark, base)
    table = sales_orders(spark, base)
    assert salted.columns == table.columns + ["salt"]
    assert Counter(map(tuple, salted.drop("salt").collect())) == Counter(map(tuple, table.collect()))
    hot = {r.product_id for r in sales.hot_products(spark, base).collect()}
    by_hot = salted.select(F.col("product_id").isin(list(hot)).alias("hot"), "salt").collect()
    assert all(0 <= r.salt <= 100 for r in by_hot if r.hot)
    assert all(r.salt == 0 for r in by_hot if not r.hot)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(
        map(tuple, salting.salted_sales(spark, base).collect()), key=repr
    )


def test_sample_is_a_sub_multiset(spark):
    from collections import Counter

    from skewstar.plans import sketches
    from skewstar.sources.tables import sales_orders

    base = data_dir("odd")
    sample = Counter(map(tuple, sketches.sample_sales(spark, base, fraction=0.3, seed=11).collect()))
    table = Counter(map(tuple, sales_orders(spark, base).collect()))
    assert sample and not (sample - table)
