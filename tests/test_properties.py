"""Randomised checks against brute-force Python versions on small inputs."""

import collections
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skewstar.operators import ranking, sketches, skew

# A fixed example sequence by default; PROPERTY_EXAMPLES widens a run.
SETTINGS = settings(
    max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "12")),
    derandomize="PROPERTY_EXAMPLES" not in os.environ,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))


def _dense(values, reverse):
    levels = sorted({v for v in values if v is not None}, reverse=reverse)
    if None in values:
        levels = levels + [None] if reverse else [None] + levels
    return {v: i + 1 for i, v in enumerate(levels)}


def _brute_standing(rows, as_coded):
    by_product = collections.defaultdict(list)
    for p, s, t in rows:
        by_product[p].append((s, t))
    out = []
    for p, members in by_product.items():
        totals = [t for _, t in members]
        desc, asc = _dense(totals, True), _dense(totals, False)
        for s, t in members:
            a, d = asc[t], desc[t]
            if as_coded:
                if a == d:
                    out.append((p, s, ranking.ONLY))
                if d == 2:
                    out.append((p, s, ranking.SECOND))
                if a == 1 and a != d and d != 2:
                    out.append((p, s, ranking.LEAST))
            elif a == 1 and d == 1:
                out.append((p, s, ranking.ONLY))
            elif d == 2:
                out.append((p, s, ranking.SECOND))
            elif a == 1:
                out.append((p, s, ranking.LEAST))
    return sorted(out, key=repr)


totals = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 9), st.one_of(st.none(), st.integers(0, 5))),
    max_size=25,
    unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(rows=totals)
def test_standing_rules_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "product_id long, seller_id long, pieces long")
    ranked = ranking.dense_ranks(df, "product_id", "pieces")
    for rule, coded in ((ranking.standing, False), (ranking.standing_as_coded, True)):
        got = sorted((tuple(r) for r in rule(ranked, "product_id", "seller_id").collect()), key=repr)
        assert got == _brute_standing(rows, coded)


@SETTINGS
@given(
    fact=st.lists(keys, max_size=40),
    dim=st.lists(keys, max_size=10),
    k=st.integers(1, 4),
    salts=st.integers(1, 6),
)
def test_salted_join_matches_plain_join(spark, fact, dim, k, salts):
    f = spark.createDataFrame([(i, key) for i, key in enumerate(fact)], "order_id long, key long")
    d = spark.createDataFrame([(key, j) for j, key in enumerate(dim)], "key long, row long")
    salted = skew.salted_join(f, d, "key", k=k, salts=salts).select("order_id", "key", "row").collect()
    expected = [(i, a, j) for i, a in enumerate(fact) for j, b in enumerate(dim) if a is not None and a == b]
    assert sorted(map(tuple, salted)) == sorted(expected)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 30), st.just(7)), max_size=300), share=st.sampled_from([0.05, 0.1, 0.3]))
def test_heavy_hitters_guarantees(spark, values, share):
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(3)
    got = {r.k: r.est_cnt for r in sketches.heavy_hitters(df, "k", share).collect()}
    counts = collections.Counter(v for v in values if v is not None)
    n = sum(counts.values())
    for key, c in counts.items():
        if c >= share * n:
            assert key in got
        if c < share * n / 2:
            assert key not in got
    for key, est in got.items():
        assert est <= counts[key] and counts[key] - est <= share * n / 4


# Made-up feed lines built from fragments that exercise quoting and typing.
FIELDS = st.sampled_from(["1", "-7", "+3", "", "x", "2025-06-01", "2025-02-30", '"a,b"', '"q""t"', '"', "1e3", " 5", "99999999999999999999"])
LINES = st.lists(FIELDS, min_size=4, max_size=8).map(",".join)


@SETTINGS
@given(lines=st.lists(st.one_of(LINES, st.just(""), st.just("  ")), min_size=1, max_size=30))
def test_file_reader_and_line_parser_agree(spark, tmp_path_factory, lines):
    from skewstar.schemas import FEED_HEADER, SALES_FEED
    from skewstar.sources import feed as feedio

    rows = [("f.csv", 1, FEED_HEADER)] + [("f.csv", i + 2, line) for i, line in enumerate(lines)]
    feed = spark.createDataFrame(rows, SALES_FEED)
    landing = str(tmp_path_factory.mktemp("landing"))
    feedio.write_feed_files(feed, landing)
    kept = feedio.as_sales_records(feedio.read_feed_folder(spark, landing))
    kinds = feedio.classify_lines(feed)
    records = feed.join(kinds.where("kind = 'record'").select("line_no"), "line_no")
    landing2 = str(tmp_path_factory.mktemp("landing"))
    feedio.write_feed_files(
        records.unionByName(feed.where("line_no = 1")), landing2
    )
    again = feedio.as_sales_records(feedio.read_feed_folder(spark, landing2))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    summary = feedio.file_summary(feed).collect()[0]
    # Count collected rows: a bare count() of a CSV read parses no column and
    # so cannot see malformed records.
    assert summary.n_records == len(kept.collect())
    assert summary.n_records + summary.n_bad + summary.n_blank + 1 == len(rows)
