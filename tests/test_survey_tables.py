"""Survey tables: the sparse plan against dense brute force, and the area laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import survey as sv
from shelfwatch.operators import survey_tables as st
from shelfwatch.plans import jobs
from shelfwatch.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def parts(request, spark, data_root):
    t = Tables(spark, f"{data_root}/{request.param}")
    valid, observed, lengths, sparse = jobs._set_parts(t)
    table = st.survey_table(sparse, lengths, valid, sv.trawlable_units(t.strata)).cache()
    return t, valid, observed, lengths, sparse, table


def test_set_level_equals_dense_mean(parts):
    t, valid, observed, lengths, sparse, table = parts
    dense = st.set_totals(sparse, observed, valid).filter(F.col("year") >= 1970)
    units = sv.trawlable_units(t.strata)
    means = dense.groupBy("year", "stratum", "species").agg(
        F.avg("biomass").alias("b"), F.avg("q_biomass").alias("qb"), F.avg("abundance").alias("a"))
    tot = means.join(units, ["stratum", "year"]).select(
        "year", "stratum", "species", (F.col("b") * F.col("units")).alias("b"),
        (F.col("qb") * F.col("units")).alias("qb"), (F.col("a") * F.col("units")).alias("a"))
    nafo = sv.areas_from_strata(tot.filter(F.col("b") != 0), ("nafo",)) \
        .groupBy("area", "year", "species").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    mine = table.filter((F.col("variant") == "raw") & ~F.col("by_length") & (F.col("scale") == "nafo"))
    exp = {(r.area, r.year, r.species): (r.b, r.a) for r in nafo.collect()}
    got = {(r.area, r.year, r.species): (r.biomass, r.abundance) for r in mine.collect()}
    assert set(exp) == set(got)
    for k, (b, a) in exp.items():
        assert got[k][0] == pytest.approx(b, rel=1e-9) and got[k][1] == pytest.approx(a, rel=1e-9)


def test_areas_add_up(parts):
    table = parts[-1]
    sums = (table.groupBy("variant", "by_length", "scale", "year", "species", "length")
            .agg(F.sum("biomass").alias("b")))
    shelf = {tuple(r[:-1]): r.b for r in sums.filter(F.col("scale") == "shelf").drop("scale").collect()}
    for scale in ("nafo", "esswss"):
        other = {tuple(r[:-1]): r.b for r in sums.filter(F.col("scale") == scale).drop("scale").collect()}
        assert set(other) == set(shelf)
        for k, v in shelf.items():
            assert other[k] == pytest.approx(v, rel=1e-9)


def test_length_rows_are_positive_and_placeholders_marked(parts):
    table = parts[-1]
    by_len = table.filter(F.col("by_length"))
    assert by_len.filter(F.col("biomass") <= 0).count() == 0
    assert by_len.filter(F.col("length").isNull()).count() == 0
    assert table.filter(~F.col("by_length") & F.col("length").isNotNull()).count() == 0


def test_overlay_replaces_recorded_catch_for_modelled_species(parts):
    _, valid, observed, lengths, sparse, _ = parts
    modelled = st.modelled_pairs(lengths)
    measurable = valid.filter(F.col("tow_dist").isNotNull()).select("mission", "set_no")
    recorded_left = (sparse.filter(F.col("source") == "recorded")
                     .join(modelled, ["year", "species"], "left_semi")
                     .join(measurable, ["mission", "set_no"], "left_semi"))
    assert recorded_left.count() == 0
    assert sparse.groupBy(*st.SET_KEYS).count().filter(F.col("count") > 1).count() == 0
