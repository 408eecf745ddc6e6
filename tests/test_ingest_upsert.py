"""Typed ingest with quarantine, keyed upsert, and late-record checks on built and odd rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from shelfwatch.operators import lengths, records
from shelfwatch.plans import jobs
from shelfwatch.sources import ingest, refresh, upsert
from shelfwatch.sources.schemas import CATCH_RECORDS


def _records(spark):
    # Made-up landing records, including an exact repeat, a NULL weight, a negative weight,
    # a year that disagrees with the landing date, and an entry before landing.
    ts = dt.datetime
    rows = [
        (1, 2004, dt.date(2004, 5, 1), ts(2004, 5, 2), "4X", "4XM", 10, 100.0, "MAIN"),
        (1, 2004, dt.date(2004, 5, 1), ts(2004, 5, 2), "4X", "4XM", 10, 100.0, "MAIN"),
        (2, 2004, dt.date(2004, 6, 1), ts(2004, 6, 2), "4W", "4WD", 10, None, "MAIN"),
        (3, 2004, dt.date(2004, 6, 1), ts(2004, 6, 2), "4W", "4WD", 10, -1.0, "MAIN"),
        (4, 2005, dt.date(2004, 6, 1), ts(2004, 6, 2), None, None, 10, 5.0, None),
        (5, 2004, dt.date(2004, 6, 2), ts(2004, 6, 1), "4W", "4WD", 10, 5.0, "MAIN"),
        (6, 2006, dt.date(2006, 1, 1), ts(2006, 1, 1), None, "4VSA", 99, 0.0, None),
    ]
    return spark.createDataFrame(rows, CATCH_RECORDS)


def test_ingest_splits_clean_and_quarantine(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _records(spark).write.mode("overwrite").parquet(f"{src}/catch_records.parquet")
    out = f"{src}/ingested"
    clean = ingest.ingest_catch_records(spark, f"{src}/catch_records.parquet", out)
    assert sorted(r.record_id for r in clean.collect()) == [1, 6]
    q = spark.read.parquet(f"{out}/status=quarantine")
    reasons = {r.record_id: r.reason for r in q.collect()}
    assert reasons == {2: "missing_weight", 3: "negative_weight", 4: "year_mismatch", 5: "entered_before_landing"}
    years = {r.year_part for r in spark.read.parquet(f"{out}/status=clean").select("year_part").collect()}
    assert years == {2004, 2006}


def test_upsert_is_idempotent_and_keeps_latest(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    recs = _records(spark).filter(F.col("record_id") != 2)
    upsert.merge_batch(spark, target, recs)
    first = sorted(tuple(r) for r in upsert.read_current(spark, target).select(*recs.columns).collect())
    upsert.merge_batch(spark, target, recs)
    again = sorted(tuple(r) for r in upsert.read_current(spark, target).select(*recs.columns).collect())
    assert first == again and len(first) == 5
    newer = spark.createDataFrame([(1, 2004, dt.date(2004, 5, 1), dt.datetime(2007, 1, 1), "4X", "4XM", 10, 200.0,
                                    "MAIN")], CATCH_RECORDS)
    upsert.merge_batch(spark, target, newer)
    cur = {r.record_id: r.round_weight_kg for r in upsert.read_current(spark, target).collect()}
    assert cur[1] == 200.0 and len(cur) == 5

    # An older batch that comes again changes nothing.
    upsert.merge_batch(spark, target, recs)
    assert {r.record_id: r.round_weight_kg for r in upsert.read_current(spark, target).collect()} == cur


def test_upsert_leaves_other_years_alone(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    recs = _records(spark)
    upsert.merge_batch(spark, target, recs)
    files = lambda year: {p: os.path.getmtime(p) for p in glob.glob(f"{target}/home_year={year}/*.parquet")}
    before = {y: files(y) for y in (2004, 2005, 2006)}
    assert all(before.values())
    # A correction moves record 4 to 2004: it still has one row, and only its first year is written anew.
    moved = spark.createDataFrame([(4, 2004, dt.date(2004, 6, 1), dt.datetime(2008, 1, 1), None, None, 10, 6.0, None)],
                                  CATCH_RECORDS)
    upsert.merge_batch(spark, target, moved)
    rows = {r.record_id: r for r in upsert.read_current(spark, target).collect()}
    assert upsert.read_current(spark, target).count() == len(rows) == 6
    assert (rows[4].year, rows[4].round_weight_kg) == (2004, 6.0)
    assert [files(y) == before[y] for y in (2004, 2005, 2006)] == [True, False, True]
    upsert.merge_batch(spark, target, moved.limit(0))
    assert upsert.read_current(spark, target).count() == 6


def test_dates_are_utc_in_any_session(spark):
    """Entered at 01:00 UTC on the landing day, which is the evening before in Halifax."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("""SELECT 1L AS record_id, 2004 AS year, DATE'2004-05-01' AS landed_date,
                      TIMESTAMP'2004-05-01T01:00:00Z' AS entered_at, 5D AS round_weight_kg,
                      'MAIN' AS category, '4X' AS division, '4XM' AS unit, 10 AS source_code""")
    late = spark.sql("SELECT 1L AS record_id, 2004 AS year, TIMESTAMP'2005-06-01T01:00:00Z' AS entered_at")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Halifax")
        assert ingest.check_catch_records(df).first().reason is None
        assert records.late_records(late).first().days_late == 152
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_null_fish_number_counts_once(spark):
    rows = [("NED2004001", 1, 10, None), ("NED2004001", 1, 10, None), ("NED2004001", 1, 10, 7)]
    fish = spark.createDataFrame(rows, "mission string, set_no long, species int, fish_no long")
    tows = fish.select("mission", "set_no").distinct()
    assert lengths.eligible_species(fish, tows, more_than=0).first().n_fish == 2


def test_fingerprints_ignore_the_last_bits_of_sums(spark):
    a, b = ([(2004, x, "a")] for x in (0.1 + 0.2, 0.3))
    one, two = (refresh.fingerprints(spark.createDataFrame(x, "year int, v double, k string")).first() for x in (a, b))
    assert one == two
    assert refresh.fingerprints(spark.createDataFrame([(2004, 0.3001, "a")], "year int, v double, k string")).first() != one


def test_jobs_report_to_the_given_end_year(spark, small_dir):
    years = {r.year for r in jobs.stratum_totals(spark, small_dir, end_year=2010).select("year").distinct().collect()}
    assert max(years) <= 2010
    fits = jobs.length_weight_fits(spark, small_dir, end_year=2024)
    assert fits.agg({"year": "max"}).first()[0] == 2024
