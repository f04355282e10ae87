"""Row-set comparison of a Spark result with a DuckDB result over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "sale_file_rows", "fact_sales", "dim_customer", "dim_seller", "dim_product", "dim_store",
    "dim_supplier", "dim_date",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v), v)
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v), decimal.Decimal(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", [_norm(x) for x in v])
    if isinstance(v, dict):
        return ("l", [_norm(x) for x in v.values()])
    return ("s", v)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v)[:2])) for v in row)


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] != nb[0]:
        return False
    if na[0] == "n":
        if na[2] is not None and nb[2] is not None:
            return na[2] == nb[2]
        x, y = na[1], nb[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return na[1:] == nb[1:]


def compare(spark_cols, spark_rows, duck_cols, duck_rows, rel: float = 1e-9) -> list[str]:
    """Differences between two results as a multiset of rows; empty when equal."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}")
    a = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    for ra, rb in zip(a, b):
        if not all(_equal(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {ra} vs {rb}")
            if len(problems) > 5:
                break
    return problems
