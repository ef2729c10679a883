"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

TABLES = ["statuses", "feed_lines", "compact_archive", "wide_archive", "lexicon", "lexicon_revision", "topics",
          "trend_responses", "followed_accounts", "search_requests"]


def normalize(v):
    """Make values from either engine comparable: rounded floats, naive UTC times, tuples."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return normalize(v.tolist())
    return v


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def bag(rows) -> Counter:
    return Counter(tuple(normalize(x) for x in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = bag(spark_rows), bag(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
