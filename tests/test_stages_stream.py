"""Stage helpers, and the landing-record stream surviving a stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.landings import record_era
from shelfwatch.sources.schemas import CATCH_RECORDS, CODE_MAPS
from shelfwatch.sources.stages import order_output, read_stage, select_series, to_long
from shelfwatch.streaming.record_stream import run_record_stream, running_totals


def test_to_long_keeps_nulls_and_select_series(spark):
    df = spark.createDataFrame([("4X", 2000, 1.0, None), ("4W", 2001, 2.0, 3.0)],
                               "area string, year int, a double, b double")
    long = to_long(df, ["area", "year"])
    assert long.count() == 4 and long.filter(F.col("value").isNull()).count() == 1
    s = select_series(long, where={"area": ["4X"], "indicator": "a"}, years=(1999, 2000),
                      columns={"year": "YEAR", "value": "A"})
    assert [tuple(r) for r in s.collect()] == [(2000, 1.0)]
    o = order_output(df.union(spark.createDataFrame([(None, 1999, 0.0, 0.0)], df.schema)), ["area"])
    assert [r.area for r in o.collect()] == ["4W", "4X", None]


def test_read_stage_prunes_years(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s"
    spark.createDataFrame([(y, float(y)) for y in range(2000, 2010)], "year int, v double") \
        .write.partitionBy("year").parquet(path)
    got = read_stage(spark, path, (2003, 2004))
    assert sorted(r.year for r in got.collect()) == [2003, 2004]


def _records(spark):
    # Made-up landing records: three entry batches, one record repeated as an exact copy,
    # one late record, one OTHER category and one outside the divisions.
    ts = lambda y, m: dt.datetime(y, m, 1, 12, 0, 0)
    rows = [
        (1, 2005, dt.date(2005, 3, 1), ts(2005, 3), "4X", "4XM", 100, 1234.5678, "MAIN"),
        (2, 2005, dt.date(2005, 4, 1), ts(2005, 4), "4w", "4WD", 100, 140.0, "BYCATCH"),
        (3, 2005, dt.date(2005, 5, 1), ts(2005, 5), "4X", "4XM", 200, 10.0, "OTHER"),
        (4, 2006, dt.date(2006, 1, 1), ts(2006, 2), "5Z", "5ZE", 100, 99.0, "MAIN"),
        (5, 2006, dt.date(2006, 6, 1), ts(2006, 6), "4V", "4VSA", 200, 0.4, "Main"),
        (5, 2006, dt.date(2006, 6, 1), ts(2006, 6), "4V", "4VSA", 200, 0.4, "Main"),
        (6, 2005, dt.date(2005, 12, 1), ts(2009, 1), "4X", "4XM", 100, 2000.0, "MAIN"),
    ]
    return spark.createDataFrame(rows, CATCH_RECORDS)


def test_stream_totals_survive_restart(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = _records(spark)
    for i, (lo, hi) in enumerate([(2005, 2005), (2006, 2006), (2009, 2009)]):
        (recs.filter(F.year("entered_at").between(lo, hi)).coalesce(1)
         .write.parquet(f"{scratch}/source/part_{i}"))
    codes = spark.createDataFrame([("record", 100, 10), ("record", 200, 20)], CODE_MAPS)
    state = f"{scratch}/state"
    run_record_stream(spark, f"{scratch}/source/*", codes, state, files_per_batch=1, max_batches=1)
    run_record_stream(spark, f"{scratch}/source/*", codes, state, files_per_batch=1)
    got = {(r.year, r.unit, r.code): r.catch_t for r in running_totals(spark, state).collect()}
    exp = {(r.year, r.unit, r.code): r.catch_t for r in record_era(recs, codes).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
