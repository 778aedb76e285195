"""CSV, feed and Parquet sinks on small inputs built here."""

import datetime as dt
import os

import pytest
from skewstar.schemas import FEED_HEADER, SALES_FEED
from skewstar.sources import feed as feedio

HEADER = FEED_HEADER

# Made-up feed lines, each with the outcome the parser must reach.
LINES = [
    (HEADER, "header"),
    ("1,10,3,2025-06-01,5,plain", "record"),
    ('2,10,3,2025-06-02,5,"with, comma"', "record"),
    ('3,10,3,2025-06-02,5,"say ""hi"""', "record"),
    ("", "blank"),
    ("4,,3,,,", "record"),
    ("5,10,3,2025-06-02,5", "bad"),
    ("6,10,3,2025-06-02,5,x,extra", "bad"),
    ("7,10,3,2025-06-02,n/a,x", "bad"),
    ("8,10,3,2025-06-02,3.5,x", "bad"),
    ("9,10,3,2025-06-02,1e3,x", "bad"),
    ("99999999999999999999,10,3,2025-06-02,5,x", "bad"),
    ("10,10,3,2025-02-30,5,x", "bad"),
    ("11,10,3,06/05/2025,5,x", "bad"),
    ("12,10,3,2025-6-5,5,x", "bad"),
    (HEADER, "bad"),
    ("13,-10,+3,2025-06-03,0, spaced\ttext ", "record"),
    ('14,10,3,2025-06-03,5,""', "record"),
    ("   ", "blank"),
    ("15,10,3,2025-06-03,5,Åäß", "record"),
    ('16,10,3,2025-06-03,5,a"b', "bad"),
    ('17,10,3,2025-06-03,5,"abc', "bad"),
    ('18,10,3,2025-06-03,5,"abc"d', "bad"),
    ("19,10,3,2025-06-03,5,ab\rcd", "record"),
    ('"20",10,3,"2025-06-03",5,"x"', "record"),
    ("21,10,3,2025-06-03,\u0665,x", "bad"),
    ("22,10,3,2025-06-03,5,end of a line with two break characters\r", "record"),
    ("23,10,3,2025-06-03,5,\"" + 60_000 * '""' + '"', "record"),
]


def _feed(spark, names=("in/b.csv", "in/a.csv")):
    rows = []
    for name in names:
        rows += [(name, i + 1, line) for i, (line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, SALES_FEED)


def test_feed_parse_and_quarantine(spark, scratch):
    feed = _feed(spark)
    landing = f"{scratch}/landing"
    feedio.write_feed_files(feed, landing)
    kept = feedio.as_sales_records(feedio.read_feed_folder(spark, landing)).collect()
    expected_ids = sorted(2 * [int(line.split(",")[0].strip('"')) for line, kind in LINES if kind == "record"])
    assert sorted(r.order_id for r in kept) == expected_ids
    by_id = {r.order_id: r for r in kept}
    assert by_id[2].bill_raw_text == "with, comma"
    assert by_id[3].bill_raw_text == 'say "hi"'
    assert by_id[4].product_id is None and by_id[4].sale_date is None and by_id[4].bill_raw_text is None
    assert by_id[13].product_id == -10 and by_id[13].seller_id == 3 and by_id[13].bill_raw_text == " spaced\ttext "
    assert by_id[14].bill_raw_text == ""
    assert by_id[15].bill_raw_text == "Åäß"
    assert by_id[1].sale_date == by_id[20].sale_date - dt.timedelta(2) == dt.date(2025, 6, 1)
    assert by_id[19].bill_raw_text == "ab\rcd"
    assert by_id[22].bill_raw_text == "end of a line with two break characters"
    assert by_id[23].bill_raw_text == 60_000 * '"'
    bad = feedio.bad_lines(feed).collect()
    assert sorted((r.file_name, r.line_no) for r in bad) == sorted(
        (name, i + 1) for name in ("in/a.csv", "in/b.csv") for i, (_, kind) in enumerate(LINES) if kind == "bad"
    )
    summary = {r.file_name: r for r in feedio.file_summary(feed).collect()}
    for r in summary.values():
        assert r.n_lines == len(LINES)
        assert r.n_records + r.n_bad + r.n_blank + 1 == r.n_lines
        assert r.n_records == sum(kind == "record" for _, kind in LINES)


def test_feed_files_keep_line_order(spark, scratch):
    import glob
    import random

    rows = [(f"in/f{f}.csv", i, f"line {i:05d} of {f}") for f in range(3) for i in range(1, 5001)]
    random.Random(1).shuffle(rows)
    feed = spark.createDataFrame(rows, SALES_FEED).repartition(7)
    feedio.write_feed_files(feed, f"{scratch}/landing")
    for f in range(3):
        files = glob.glob(f"{scratch}/landing/file_name=in%2Ff{f}.csv/*.txt")
        assert len(files) == 1
        with open(files[0]) as fh:
            assert fh.read().splitlines() == [f"line {i:05d} of {f}" for i in range(1, 5001)]
