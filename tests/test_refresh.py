"""Yearly partition refresh: only changed years are rewritten."""

from __future__ import annotations

import glob
import os
import tempfile

from shelfwatch.sources.refresh import refresh_partitions


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{path}/year=*/*.parquet")}


def test_only_changed_years_are_rewritten(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    first = spark.createDataFrame([(2000, "a", 1.0), (2000, "b", 2.0), (2001, "a", 3.0), (2002, "a", None)],
                                  "year int, k string, v double")
    rep = {r.year: r.status for r in refresh_partitions(spark, first, path).collect()}
    assert rep == {2000: "added", 2001: "added", 2002: "added"}
    before = _files(path)
    # same 2000 rows in another order, 2001 changed, 2002 gone, 2003 new
    second = spark.createDataFrame([(2000, "b", 2.0), (2000, "a", 1.0), (2001, "a", 3.5), (2003, "a", 1.0)],
                                   "year int, k string, v double")
    rep = {r.year: r.status for r in refresh_partitions(spark, second, path).collect()}
    assert rep == {2000: "unchanged", 2001: "rebuilt", 2002: "absent", 2003: "added"}
    after = _files(path)
    kept = [p for p in before if "year=2000" in p or "year=2002" in p]
    assert kept and all(after.get(p) == before[p] for p in kept)
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("year", "k", "v").collect())
    assert (2001, "a", 3.5) in rows and (2001, "a", 3.0) not in rows and (2003, "a", 1.0) in rows
