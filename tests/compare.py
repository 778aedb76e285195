"""Compare a Spark DataFrame with the rows of a SQL statement run in DuckDB
over the same Parquet tables (as a multiset, floats within a tolerance)."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLE_NAMES = ("products", "sellers", "sales_orders", "sales_feed", "resent_feed")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if v is None:
        return ("0", "")
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("n", float(v))
    return ("s", str(v))


def _key(row):
    return tuple((t, round(x, 6) if t == "n" and not math.isnan(x) else x) for t, x in map(_norm, row))


def _close(a, b, rel=1e-9, abs_tol=1e-12):
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_tol)
    return na == nb


def assert_same_rows(df, base_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Assert the DataFrame's rows equal the SQL's rows as a multiset, with the
    same column names in the same order."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            assert _close(a, b, rel=rel), f"row {g} != {e}"
