"""Dense tables grow from few rows: the work is dealt over many tasks, and no cell is lost or made twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwatch.operators import lengths as ln
from shelfwatch.operators import outliers as ol
from shelfwatch.operators import survey as sv
from shelfwatch.operators import survey_tables as st
from shelfwatch.sources.tables import Tables


def _tasks(rows) -> int:
    return rows.select(F.spark_partition_id()).distinct().count()


def test_length_grid_is_made_by_many_tasks(spark):
    tows = spark.createDataFrame([("NED2004001", n, 2004 + n % 2) for n in range(200)], "mission string, set_no long, year int")
    longest = spark.createDataFrame([(10, 2004, 30), (11, 2004, 600), (10, 2005, 0)], "species int, year int, longest int")
    grid = ln.length_grid(tows, longest)
    assert grid.count() == grid.distinct().count() == 100 * (31 + 500) + 100 * 1
    assert _tasks(grid) > 1


def test_set_totals_are_made_by_many_tasks(spark):
    tow, cell = "mission string, set_no long, year int, stratum int", [1.0, 2.0, 3.0, 4.0]
    valid = spark.createDataFrame([("NED2004001", n, 2004 + n % 2, 440, None if n == 3 else 0.0 if n == 5 else 1.7) for n in range(200)],
                                  f"{tow}, tow_dist double")
    measures = ", ".join(f"{m} double" for m in st.MEASURES)
    rows = [("NED2004001", n, 2004 + n % 2, 440, species, *cell) for n, species in ((0, 10), (1, 10), (1, 11), (5, 12))]
    observed = spark.createDataFrame(rows, f"{tow}, species int, {measures}")
    table = st.set_totals(observed.withColumn("source", F.lit("recorded")), observed, valid)
    found = {(r.set_no, r.species): r.biomass for r in table.collect()}
    usable = [n for n in range(200) if n != 5]
    assert set(found) == {(n, s) for n in usable for s in ((10, 11, 12) if n % 2 else (10,))} and table.count() == len(found)
    assert {k for k, v in found.items() if v} == {(0, 10), (1, 10), (1, 11)}
    assert _tasks(table) > 1


def test_zero_rows_are_made_by_many_tasks(spark):
    tow, cell = "mission string, set_no long, year int, stratum int", [1.0, 2.0, None, 4.0]
    tows = [("NED2004001", n, 2004 + n % 3, 440, None if n == 3 else 0.0 if n == 6 else 1.7) for n in range(201)]
    valid = spark.createDataFrame([*tows, (None, 900, 2004, 440, 1.7)], f"{tow}, tow_dist double")
    measures = ", ".join(f"{m} double" for m in sv.MEASURES)
    corrected = spark.createDataFrame([(*tows[n][:4], species, *cell) for n, species in ((0, 10), (3, 11), (3, 12), (1, 10))],
                                      f"{tow}, species int, {measures}")
    table = sv.zero_filled_set_catch(corrected, valid)
    found = {(r.set_no, r.species): tuple(r[-4:]) for r in table.collect()}
    # Nothing was caught in 2006, tow 6 has no length, and tow 900 has no mission.
    usable = [n for n in [*range(201), 900] if n != 6]
    assert set(found) == {(n, s) for n in usable for s in {0: (10, 11, 12), 1: (10,), 2: ()}[n % 3]} and table.count() == len(found)
    assert {k: v for k, v in found.items() if any(v)} == dict.fromkeys([(0, 10), (3, 11), (3, 12), (1, 10)], (1.0, 2.0, 0.0, 4.0))
    assert _tasks(table.where("biomass = 0")) > 1


def _moves(rows) -> int:
    """How often rows are dealt anew by key, if no table is small enough to be sent to every task."""
    limit = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return rows.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        rows.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_specimens_are_moved_once(spark, small_dir):
    t = Tables(spark, small_dir)
    tows = ln.summer_unit_tows(t.tows, t.strata)
    tows = spark.createDataFrame(tows.collect(), tows.schema)
    # Specimens, catches and tows: each is dealt by tow once.
    assert _moves(ln.numbers_at_length(ln.length_tows(tows), t.catches, t.specimens)) == 3
    assert _moves(ln.summary_of_tows(t.specimens, tows, t.catches)) == 3
    # Specimens and tows by tow, and one count per task and species.
    assert _moves(ln.measured_fish(t.specimens, tows, ["species"])) == 3


def test_catches_are_moved_once(spark):
    valid = spark.createDataFrame([("NED2004001", 1, 2004, 440, 1.75)], "mission string, set_no long, year int, stratum int, tow_dist double")
    catches = spark.createDataFrame([("NED2004001", 1, 10, 2.0, 1.0), ("NED2004001", 1, 10, 3.0, None), ("NED2004001", 2, 10, 9.0, 9.0)],
                                    "mission string, set_no long, species int, total_number double, total_weight double")
    rows = sv.standardized_set_catch(valid, catches)
    assert [(r.species, r.abundance, r.biomass) for r in rows.collect()] == [(10, 5.0, 1.0)]
    assert _moves(rows) == 2


def test_weighed_fish_are_moved_once(spark):
    fish = spark.createDataFrame([("NED2004001", 1, 10, n % 5, 20, 80.0) for n in range(10)],
                                 "mission string, set_no long, species int, fish_no long, length_cm int, weight_g double")
    tows = spark.createDataFrame([("NED2004001", 1, 2004)], "mission string, set_no long, year int")
    fits = spark.createDataFrame([(10, 2004, -4.5, 3.0)], "species int, year int, a double, b double")
    rows = ol.weight_residuals(fish, tows, fits)
    assert rows.count() == 5
    # Fish by tow; tows once to drop copies and once by tow.
    assert _moves(rows) <= 3


def test_tasks_grow_with_the_fish(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(200 * cores).selectExpr(
        "'NED2004001' as mission", "id % 50 as set_no", "10 as species", "id as fish_no", "20 as length_cm", "80D as weight_g", "1D as count",
        "1 as sex").write.parquet(f"{tmp_path}/specimens.parquet")
    t = Tables(spark, str(tmp_path))
    assert t.tasks("specimens") is None
    assert t.tasks("specimens", 100) == 2 * cores
    summary = ln.specimen_summary(t.specimens, t.tasks("specimens", 100))
    assert summary.rdd.getNumPartitions() == 2 * cores
    assert sorted((r.set_no, r.c) for r in summary.collect()) == [(n, 4.0 * cores) for n in range(50)]
