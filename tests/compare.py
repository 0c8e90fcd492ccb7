"""Row comparison between a Spark result and a DuckDB query over the same tables."""

from __future__ import annotations

import calendar
import datetime as dt
import math

import duckdb

TABLE_NAMES = ["forum_posts", "forum_comments", "trend_series", "trend_daily", "trend_overall", "market_prices"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return calendar.timegm(v.utctimetuple())
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _split(row: tuple) -> tuple[tuple, tuple]:
    key = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b))


def same_rows(got_rows, want_rows, rel: float = 1e-9) -> str | None:
    """None when both row lists hold the same rows (floats compared with a tolerance)."""
    got: dict[tuple, list] = {}
    want: dict[tuple, list] = {}
    for rows, into in ((normalise(got_rows), got), (normalise(want_rows), want)):
        for row in rows:
            key, floats = _split(row)
            into.setdefault(key, []).append(floats)
    missing = [k for k in want if len(want[k]) > len(got.get(k, []))]
    extra = [k for k in got if len(got[k]) > len(want.get(k, []))]
    if missing or extra:
        return f"{len(missing)} keys missing, e.g. {missing[:3]}; {len(extra)} extra, e.g. {extra[:3]}"
    for key, floats in want.items():
        mine = sorted(got[key], key=lambda t: tuple((x is None, x or 0.0) for x in t))
        theirs = sorted(floats, key=lambda t: tuple((x is None, x or 0.0) for x in t))
        for a, b in zip(mine, theirs):
            if [x is None for x in a] != [x is None for x in b] or not _close(
                tuple(x for x in a if x is not None), tuple(x for x in b if x is not None), rel
            ):
                return f"values differ for {key}: {a} vs {b}"
    return None


def assert_same_rows(spark_df, root: str, sql: str, rel: float = 1e-9) -> None:
    problem = same_rows([tuple(r) for r in spark_df.collect()], duck_rows(root, sql), rel)
    assert problem is None, problem
