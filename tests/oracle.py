"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TOLERANCE_REL = 1e-9
TOLERANCE_ABS = 1e-9


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v if v != v.to_integral_value() else int(v)
    return v


def _same(a, b, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=TOLERANCE_REL, abs_tol=max(abs_tol, TOLERANCE_ABS))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(df, data_dir: str, sql: str, loose: dict[str, float] | None = None) -> list[str]:
    """Returns a list of differences (empty when the results agree).

    ``loose`` maps column names to an absolute tolerance, for values rounded
    to a fixed number of decimals where engines may round a midpoint apart.
    """
    loose = loose or {}
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    ocols, want = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in ocols] != [c.lower() for c in cols]:
        idx = {c.lower(): i for i, c in enumerate(ocols)}
        missing = [c for c in cols if c.lower() not in idx]
        if missing:
            return [f"columns differ: spark {cols} vs sql {ocols}"]
        want = [tuple(r[idx[c.lower()]] for c in cols) for r in want]
    want = [tuple(_norm(v) for v in r) for r in want]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    tols = [loose.get(c, 0.0) for c in cols]
    for g, w in zip(got, want):
        for c, a, b, t in zip(cols, g, w, tols):
            if not _same(a, b, t):
                problems.append(f"{c}: {a!r} vs {b!r} in {g}")
                break
        if len(problems) > 5:
            break
    return problems
