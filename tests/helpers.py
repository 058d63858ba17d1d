"""Comparison helpers for Spark results and DuckDB SQL results."""

from __future__ import annotations

import datetime as dt
import importlib
import math
import pkgutil

import duckdb

TABLES = ["patients", "admissions", "diagnoses", "discharge_notes", "manual_files", "filing_exports",
          "case_sources", "review_artifacts", "review_state", "review_events", "model_outputs", "trace_spans"]


def plan_function(name: str):
    """The plan function of a query name, searched in ``tomekit.plans`` modules."""
    import tomekit.plans as plans
    for mod in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tomekit.plans.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row: tuple) -> str:
    def coarse(v):
        if isinstance(v, float):
            return round(v, 4)
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return v
    return repr(tuple(coarse(v) for v in row))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)


def same(a, b) -> bool:
    """Equal values, with floats equal within 1e-9 relative or 1e-12 absolute."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def diff(a: list[tuple], b: list[tuple], limit: int = 3) -> str:
    pairs = [(x, y) for x, y in zip(a, b) if not same(x, y)][:limit]
    return f"first differing rows (spark, sql): {pairs}"
