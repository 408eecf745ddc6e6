"""Run expected-result SQL in DuckDB over a folder of Parquet tables and compare row sets."""

from __future__ import annotations

import math

import duckdb

TABLES = ("tows", "catches", "specimens", "strata", "taxa", "landings_summary", "sub_trips",
          "trip_catches", "catch_records", "code_maps", "commercial_codes", "unit_areas",
          "climate_readings", "fleet_trips", "saved_shares", "saved_sites")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(got, expected, rel=1e-6, abs_tol=1e-9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, "ok"
