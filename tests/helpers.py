"""Comparison of Spark results with DuckDB results over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb


def duck(sf_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("arr", tuple(norm(x) for x in v))
    return ("str", str(v))


def rows_equal(df, duck_cols, duck_rows, ordered=False):
    assert [c.lower() for c in df.columns] == [c.lower() for c in duck_cols]
    a = [tuple(norm(v) for v in r) for r in df.collect()]
    b = [tuple(norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a), sorted(b)
    assert len(a) == len(b)
    assert a == b
