"""Comparison helpers for tests."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

RAW_TABLES = ("bus_stops", "rail_stations", "admin_zones", "bus_ridership", "living_population", "api_pages", "scenario_weights")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, decimal.Decimal):
        return (1, float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, v)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (4, str(v))


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> None:
    """Assert two row multisets are equal, floats within a relative tolerance."""
    a = sorted(left, key=lambda r: [_norm(v) for v in r])
    b = sorted(right, key=lambda r: [_norm(v) for v in r])
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            na, nb = _norm(va), _norm(vb)
            if na[0] == 1 and nb[0] == 1:
                assert math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert na == nb, (ra, rb)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
