"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("payment_messages", "scored_merchant", "scored_location", "forest_models",
          "forest_nodes", "sequence_weights")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("o", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((kind, "nan" if v != v else round(v, 6)))
        else:
            out.append((kind, repr(v)))
    return tuple(out)


def _close(a, b, tol):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        x, y = a[1], b[1]
        if x != x or y != y:
            return x != x and y != y
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, tol) for p, q in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-9):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: {len(a)} columns vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, tol), f"row {i} column {j}: {x!r} != {y!r}\n{a}\n{b}"
