"""Operators on small hand-built inputs, odd rows included."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from skewstar.functions import hashing
from skewstar.operators import aggregates, ranking, skew

ONLY, SECOND, LEAST = ranking.ONLY, ranking.SECOND, ranking.LEAST


def _standing(spark, totals, rule):
    rows = [(1, i + 1, t) for i, t in enumerate(totals)]
    df = spark.createDataFrame(rows, "product_id long, seller_id long, pieces long")
    ranked = ranking.dense_ranks(df, "product_id", "pieces")
    out = rule(ranked, "product_id", "seller_id")
    return sorted((r.seller_id, r.type) for r in out.collect())


@pytest.mark.parametrize(
    "totals,expected",
    [
        ([5], [(1, ONLY)]),
        ([5, 5], [(1, ONLY), (2, ONLY)]),
        ([9, 5], [(2, SECOND)]),
        ([9, 9, 5], [(3, SECOND)]),
        ([9, 7, 5], [(2, SECOND), (3, LEAST)]),
        ([9, 7, 5, 3, 3], [(2, SECOND), (4, LEAST), (5, LEAST)]),
        ([9, 7, 5, 3, 1], [(2, SECOND), (5, LEAST)]),
        ([None, 4], [(1, SECOND)]),
        ([None, None], [(1, ONLY), (2, ONLY)]),
    ],
)
def test_documented_standing(spark, totals, expected):
    assert _standing(spark, totals, ranking.standing) == sorted(expected)


@pytest.mark.parametrize(
    "totals,expected",
    [
        ([5], [(1, ONLY)]),
        ([5, 5], [(1, ONLY), (2, ONLY)]),
        ([9, 5], [(2, SECOND)]),
        ([9, 9, 5], [(3, SECOND)]),
        ([9, 7, 5], [(2, ONLY), (2, SECOND), (3, LEAST)]),
        ([9, 7, 5, 3, 3], [(2, SECOND), (4, LEAST), (5, LEAST)]),
        ([9, 7, 5, 3, 1], [(2, SECOND), (3, ONLY), (5, LEAST)]),
    ],
)
def test_standing_as_coded(spark, totals, expected):
    assert _standing(spark, totals, ranking.standing_as_coded) == sorted(expected)


def test_ranks_law_and_nulls(spark):
    rows = [(1, 1, 10), (1, 2, None), (1, 3, 10), (1, 4, 3), (None, 5, 1), (None, 6, 2), (2, None, 7)]
    df = spark.createDataFrame(rows, "product_id long, seller_id long, pieces long")
    ranked = {(r.product_id, r.seller_id): (r.rank_asc, r.rank_desc) for r in ranking.dense_ranks(df, "product_id", "pieces").collect()}
    assert ranked[(1, 1)] == (3, 1) and ranked[(1, 3)] == (3, 1)
    assert ranked[(1, 4)] == (2, 2)
    assert ranked[(1, 2)] == (1, 3)
    assert ranked[(None, 6)] == (2, 1) and ranked[(None, 5)] == (1, 2)
    assert ranked[(2, None)] == (1, 1)
    top = ranking.nth_level(df, "product_id", "pieces", 1)
    assert sorted((r.product_id or -1, r.seller_id or -1) for r in top.collect()) == [(-1, 6), (1, 1), (1, 3), (2, -1)]
    bottom2 = ranking.nth_level(df, "product_id", "pieces", 2, from_top=False)
    assert sorted(r.seller_id for r in bottom2.collect() if r.product_id == 1) == [4]


def _py_hash(order_id, text):
    if order_id is None or text is None:
        return None
    if order_id % 2 == 0:
        h = text
        for _ in range(text.count("A")):
            h = hashlib.md5(h.encode("utf-8")).hexdigest()
        return h
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


# Made-up bills for the test, with odd characters.
BILLS = ["nbAAnllA", "plain", "", None, "ÅÄäaA A\tA ", "A" * 40, "ßAé"]


def test_bill_hash_examples(spark):
    rows = [(2, "nbAAnllA"), (1, "nbAAnllA"), (-3, "nbAAnllA"), (2, "plain"), (2, ""), (None, "x"), (4, None)]
    df = spark.createDataFrame(rows, "order_id long, bill_raw_text string")
    got = [r.h for r in df.select(hashing.hashed_bill(F.col("order_id"), F.col("bill_raw_text")).alias("h")).collect()]
    assert got == [
        "cc824dc2e60b3a8cd8c6e0a4df296c0a",
        "8cc87de0a5ebe8c6711e816887b1b2787098ad3b54b9db29180f40800a4da126",
        "8cc87de0a5ebe8c6711e816887b1b2787098ad3b54b9db29180f40800a4da126",
        "plain",
        "",
        None,
        None,
    ]


def test_native_hash_equals_python_and_udf(spark):
    rows = [(oid, b) for oid, b in itertools.product([0, 1, 2, -3, 7_000_000_000_000_000_002], BILLS)]
    df = spark.createDataFrame(rows, "order_id long, bill_raw_text string")
    udf = hashing.make_bill_hash_udf()
    out = df.select(
        "order_id",
        "bill_raw_text",
        hashing.hashed_bill(F.col("order_id"), F.col("bill_raw_text")).alias("native"),
        udf(F.col("order_id"), F.col("bill_raw_text")).alias("udf"),
        hashing.count_char(F.col("bill_raw_text")).alias("a"),
    ).collect()
    for r in out:
        expected = _py_hash(r.order_id, r.bill_raw_text)
        assert r.native == expected and r.udf == expected
        assert r.a == (None if r.bill_raw_text is None else r.bill_raw_text.count("A"))


def _plain_and_salted(fact, dim, key, k, salts):
    plain = fact.join(dim, key, "inner")
    salted = skew.salted_join(fact, dim, key, k=k, salts=salts).drop("salt")
    cols = sorted(plain.columns)

    def rows(df):
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    return rows(plain), rows(salted)


@pytest.mark.parametrize(
    "fact_keys,dim_keys,k,salts",
    [
        ([1, 2, 3, 3, 3], [1, 2, 3], 1, 5),                     # one hot key
        ([1, 2, 3, 3, 3], [1, 2, 3], 100, 7),                   # every key hot
        ([9, 9, 9, 1], [1, 2], 1, 4),                           # hot key missing from the dimension
        ([1, 1, 1, 2], [1, 1, 2, 2, 2], 1, 3),                  # repeated dimension keys
        ([None, None, 1, 1, 2], [None, 1, 2], 2, 3),            # null keys
        ([1, 1, 2, 2, 3], [1, 2, 3], 1, 4),                     # tie at the hot-key cutoff
        ([1, 1, 1, 2], [1, 2], 1, 1),                           # one salt
        ([], [1, 2], 1, 3),                                     # empty fact table
    ],
)
def test_salted_join_equals_plain_join(spark, fact_keys, dim_keys, k, salts):
    fact = spark.createDataFrame([(i, key, i * 10) for i, key in enumerate(fact_keys)], "order_id long, key long, amount long")
    dim = spark.createDataFrame([(key, f"name-{j}") for j, key in enumerate(dim_keys)], "key long, name string")
    plain, salted = _plain_and_salted(fact, dim, "key", k, salts)
    assert plain == salted


def test_salted_join_with_string_keys(spark):
    fact = spark.createDataFrame([(i, "7") for i in range(20)] + [(99, "7-3")], "order_id long, key string")
    dim = spark.createDataFrame([("7", "hot"), ("7-3", "cold")], "key string, name string")
    plain, salted = _plain_and_salted(fact, dim, "key", 1, 5)
    assert plain == salted


def test_salt_fact_keeps_rows_and_spreads_hot_keys(spark):
    n = 30_300
    fact = spark.range(n).select(F.col("id").alias("order_id"), F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id")).alias("key"))
    hot = skew.hot_keys(fact, "key", 1)
    salted = skew.salt_fact(fact, hot, "key", 101, ["order_id"])
    assert salted.count() == n
    per_salt = salted.where("key = 5").groupBy("salt").count().collect()
    c = n // 3
    assert len(per_salt) == 101
    assert all(0.5 * c / 101 <= r["count"] <= 1.5 * c / 101 for r in per_salt)
    assert salted.where("key != 5 AND salt != 0").count() == 0
    again = skew.salt_fact(fact, hot, "key", 101, ["order_id"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, salted.collect()))


def test_replicas_and_salted_dimension(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (None, "n")], "key long, name string")
    hot = spark.createDataFrame([(1, 10)], "key long, cnt long")
    reps = skew.replicate_keys(hot, "key", 4).collect()
    assert sorted((r.key, r.salt) for r in reps) == [(1, s) for s in range(4)]
    salted = skew.salt_dimension(dim, hot, "key", 4)
    assert salted.count() == 2 * 4 + 2
    assert salted.where("key = 2").collect()[0].salt == 0
    assert salted.where("key IS NULL").collect()[0].salt == 0


def test_join_small_falls_back_beyond_the_bound(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(0, 100, 7).withColumnRenamed("id", "k")
    a = skew.join_small(big, small, "k", "inner", max_rows=5)
    b = skew.join_small(big, small, "k", "inner", max_rows=1000)
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect()) == list(range(0, 100, 7))
    assert "BroadcastHashJoin" in b._jdf.queryExecution().sparkPlan().toString()


def test_salting_effect_matches_a_direct_count(spark):
    from tests.conftest import data_dir
    from skewstar.plans import salting
    from skewstar.sources.tables import sales_orders

    base = data_dir("sf0.01")
    got = {r.scheme: r for r in salting.salting_effect(spark, base).collect()}
    rows = sales_orders(spark, base).where("product_id IS NOT NULL")
    per_key = [r["count"] for r in rows.groupBy("product_id").count().collect()]
    assert got["plain"].keys == len(per_key)
    assert got["plain"].max_rows == max(per_key)
    salted = salting.salted_sales(spark, base)
    per_pair = [r["count"] for r in salted.where("product_id IS NOT NULL").groupBy("product_id", "salt").count().collect()]
    assert got["salted"].keys == len(per_pair)
    assert got["salted"].max_rows == max(per_pair)
    assert got["salted"].max_rows < got["plain"].max_rows / 10


def test_adaptive_salts_bound_bucket_sizes(spark):
    n = 20_000
    fact = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 5 == 0, 2).otherwise(F.col("id")).alias("key"),
    )
    dim = spark.range(n).select(F.col("id").alias("key"), (F.col("id") * 3).alias("v"))
    dim = dim.union(spark.createDataFrame([(1, -1)], "key long, v long"))  # a repeated dimension key
    hot = skew.adaptive_salts(skew.hot_keys(fact, "key", 3), rows_per_salt=500)
    plan = {r.key: (r.cnt, r.n_salts) for r in hot.collect()}
    assert all(n_salts == -(-cnt // 500) for cnt, n_salts in plan.values())
    assert plan[1][1] > 1 and plan[2][1] > 1
    salted = skew.salt_fact(fact, hot, "key", hash_columns=["order_id"])
    sizes = salted.groupBy("key", "salt").count()
    assert sizes.agg(F.max("count")).collect()[0][0] <= 2 * 500
    plain_rows = sorted(map(tuple, fact.join(dim, "key").select("order_id", "key", "v").collect()))
    salted_rows = sorted(
        map(tuple, skew.salted_join(fact, dim, "key", k=3, rows_per_salt=500, hash_columns=["order_id"])
            .select("order_id", "key", "v").collect())
    )
    assert plain_rows == salted_rows


def test_join_skewed_equals_the_plain_join_in_every_regime(spark):
    n = 6000
    fact = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 50).alias("key"),
    )
    dim = spark.createDataFrame([(k, k * 10) for k in range(0, 40)] + [(1, -1)], "key long, v long")

    def rows(df):
        return sorted(map(tuple, df.select("order_id", "key", "v").collect()), key=repr)

    plain = rows(fact.join(dim, "key"))
    broadcast = skew.join_skewed(fact, dim, "key", max_broadcast_rows=100)
    salted = skew.join_skewed(fact, dim, "key", max_broadcast_rows=10, rows_per_salt=200, hash_columns=["order_id"])
    assert rows(broadcast) == plain
    assert rows(salted) == plain
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().sparkPlan().toString()
    salted_plan = salted._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in salted_plan and "salt" in salted_plan
    left = skew.join_skewed(fact, dim, "key", how="left", max_broadcast_rows=10)
    assert rows(left) == sorted(map(tuple, fact.join(dim, "key", "left").select("order_id", "key", "v").collect()), key=repr)


def test_caller_hot_lists_with_repeats_and_nulls(spark):
    fact = spark.createDataFrame([(i, i % 3 if i % 5 else None) for i in range(60)], "order_id long, key long")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "key long, name string")
    hot = spark.createDataFrame([(1,), (1,), (None,), (2,)], "key long")
    salted = skew.salted_join(fact, dim, "key", salts=4, hot=hot).select("order_id", "key", "name")
    plain = fact.join(dim, "key").select("order_id", "key", "name")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert skew.salt_fact(fact, hot, "key", 4).count() == 60


def test_every_oversized_key_is_salted(spark):
    fact = spark.range(150 * 30).select((F.col("id") % 150).alias("key"), F.col("id").alias("order_id"))
    dim = spark.range(200).select(F.col("id").alias("key"), F.col("id").alias("name"))
    hot = skew.adaptive_salts(skew.key_counts(fact, "key").where("cnt > 10"), 10)
    assert [tuple(r) for r in hot.groupBy("n_salts").count().collect()] == [(3, 150)]
    joined = skew.join_skewed(fact, dim, "key", max_broadcast_rows=10, rows_per_salt=10, hash_columns=["order_id"])
    assert joined.count() == 150 * 30 and joined.where("key != name").count() == 0


def test_key_skew_of_an_empty_table_has_a_row_for_each_column(spark):
    empty = spark.createDataFrame([], "a long, b long")
    rows = aggregates.key_skew(empty, ["a", "b"]).collect()
    assert sorted((r.column_name, r.n_rows, r.n_null, r.n_distinct, r.top_key) for r in rows) == [("a", 0, 0, 0, None), ("b", 0, 0, 0, None)]
