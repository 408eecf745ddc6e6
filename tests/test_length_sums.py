"""Length estimates stay where their tows lie, and may be summed over tows before they are estimated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import lengths as ln
from shelfwatch.operators import survey_tables as st
from tests.test_spread import _moves

TOW = "mission string, set_no long"


@pytest.fixture(scope="module")
def basis(spark):
    """Numbers at length of two vessels, gated species, taxa (constant and logistic catchability) and fits."""
    numbers = spark.createDataFrame(
        [(m, n, 2004, 440 + n % 2, species, length, 1.5 + n) for m in ("NED2004001", "ATC2004001") for n in range(6)
         for species in (10, 40, 50) for length in (20, 28, 35)],
        f"{TOW}, year int, stratum int, species int, length int, abundance double")
    eligible = spark.createDataFrame([(10,), (40,)], "species int")
    taxa = spark.createDataFrame([(10, None, 0.5, None), (40, "cod", 0.0, 1.0), (50, None, 0.5, None)],
                                 "species int, fun_group string, q double, len_corr double")
    fits = spark.createDataFrame([(10, 2004, -4.5, 3.0), (40, 2004, None, None)], "species int, year int, a double, b double")
    return numbers, eligible, taxa, fits


def test_estimates_at_length_move_no_rows(basis):
    numbers, eligible, taxa, fits = basis
    assert _moves(st.set_length_estimates(numbers, eligible, F.broadcast(taxa), fits)) == 0


def test_sums_equal_summed_estimates(basis):
    keys = ["year", "stratum", "species", "length"]
    rows = st.vessel_corrected_length_rows(st.set_length_estimates(*basis))
    want = {tuple(r[:4]): r[4:] for r in rows.groupBy(*keys).agg(*[F.sum(m) for m in st.MEASURES]).collect()}
    got = {tuple(r[:4]): r[4:] for r in st.length_sums(*basis).select(*keys, *st.MEASURES).collect()}
    assert set(got) == set(want) and {k[2] for k in got} == {10, 40}
    for key, measures in want.items():
        # Without a fit there are numbers, but no biomass.
        assert [m is None for m in got[key]] == [m is None for m in measures] == [False, key[2] == 40] * 2
        assert [m or 0 for m in got[key]] == pytest.approx([m or 0 for m in measures], rel=1e-12)


def test_gate_counts_fish_of_rare_species_only_once(spark):
    rows = [("NED2004001", n, 10, 1) for n in range(200)]                 # in many tows
    rows += [("NED2004001", 1, 11, n) for n in range(31)]                 # in one tow, enough fish
    rows += [("NED2004001", 1, 12, n) for n in range(30)] * 2             # too few fish, each listed twice
    rows += [("NED2004001", 999, 13, n) for n in range(90)]               # not in a tow of the unit
    specimens = spark.createDataFrame(rows, f"{TOW}, species int, fish_no long")
    tows = spark.createDataFrame([("NED2004001", n) for n in range(200)], TOW)
    summary = specimens.join(tows, ["mission", "set_no"], "left_semi").select("mission", "set_no", "species").distinct()
    found = sorted(r.species for r in ln.gated_species(summary, specimens, tows).collect())
    assert found == [10, 11] == sorted(r.species for r in ln.eligible_species(specimens, tows).collect())


def test_length_totals_are_compiled(spark, basis, tmp_path):
    """Java leaves methods of over 8,000 bytes uncompiled."""
    for k, table in enumerate(basis):
        table.write.parquet(f"{tmp_path}/{k}")
    numbers, eligible, taxa, fits = (spark.read.parquet(f"{tmp_path}/{k}") for k in range(4))
    rows = st.vessel_corrected_length_rows(st.set_length_estimates(numbers, eligible, F.broadcast(taxa), fits)).drop("q")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = st.length_totals(rows)._jdf.queryExecution().debug().codegenToSeq()
        sizes = [parts.apply(k)._3().maxMethodCodeSize() for k in range(parts.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 0 < max(sizes) < 8000


def test_survey_table_makes_length_totals_once(spark, basis):
    """Species without length rows get a placeholder; finding them takes the recorded catch only."""
    measures = ", ".join(f"{m} double" for m in st.MEASURES)
    observed = spark.createDataFrame([("NED2004001", n, 2004, 440 + n % 2, species, 1.0, 2.0, 3.0, 4.0) for n in range(6) for species in (10, 40, 60)],
                                     f"{TOW}, year int, stratum int, species int, {measures}")
    valid = spark.createDataFrame([("NED2004001", n, 2004, 440 + n % 2, 1.7 if n else None) for n in range(6)],
                                  f"{TOW}, year int, stratum int, tow_dist double")
    units = spark.createDataFrame([(440, 2004, 10.0), (441, 2004, 20.0)], "stratum int, year int, units double")
    lengths, pairs = st.vessel_corrected_length_rows(st.set_length_estimates(*basis)), st.estimated_pairs(*basis)
    sparse = st.overlay_length_totals(observed, valid, lengths, pairs)
    table = st.survey_table(sparse, lengths, valid, units, scales=("shelf",), sums=st.length_sums(*basis), pairs=pairs)
    rows = {(r.by_length, r.species, r.length): r.biomass for r in table.where("variant = 'raw'").collect()}
    assert {key[:2] for key in rows} == {(False, 10), (False, 40), (False, 60), (True, 10), (True, 60)}
    assert rows[True, 60, st.PLACEHOLDER_LENGTH] == rows[False, 60, None] == pytest.approx(2.0 * 30)
    assert table._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [mission") == 1
