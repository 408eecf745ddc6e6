"""Properties: results do not depend on input partitioning or row order."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import indicators as ind
from shelfwatch.operators import landings as ld
from shelfwatch.operators import lengths as ln
from shelfwatch.operators import survey as sv
from shelfwatch.sources.tables import Tables


def _rows(df):
    # Sums in another order differ in the last bits: compare to 9 significant digits.
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=repr)


@pytest.mark.parametrize("parts", [1, 13])
def test_stratified_survey_ignores_partitioning(spark, odd_dir, parts):
    t = Tables(spark, odd_dir)
    shuffle = lambda df: df.repartition(parts, F.rand(seed=parts))

    def run(tows, catches):
        valid = sv.valid_tows(tows, t.strata)
        means = sv.stratum_means(sv.corrected_set_catch(valid, catches, t.taxa), valid)
        return sv.stratified_by_area(sv.stratum_totals(means, sv.trawlable_units(t.strata)))
    assert _rows(run(shuffle(t.tows), shuffle(t.catches))) == _rows(run(t.tows, t.catches))


def test_summary_path_equals_row_path(spark, odd_dir):
    t = Tables(spark, odd_dir)
    unit = ln.summer_unit_tows(t.tows, t.strata)
    summary = ln.specimen_summary(t.specimens.repartition(7, F.rand(seed=3)))
    fish = {(r.species, r.mission, r.set_no, r.fish_no) for r in t.specimens.join(unit, ["mission", "set_no"]).collect()}
    counts = Counter(species for species, *_ in fish)
    assert dict(map(tuple, ln.eligible_species(t.specimens, unit).collect())) == {k: n for k, n in counts.items() if n > 30}
    lt = ln.length_tows(unit)
    assert _rows(ln.numbers_from_summary(lt, t.catches, summary)) == \
        _rows(ln.numbers_at_length(lt, t.catches, t.specimens))
    fits_a = ln.length_weight_fits(ln.moments_from_summary(summary, unit))
    fits_b = ln.length_weight_fits(ln.weight_basis(t.specimens, unit))
    assert _rows(fits_a) == _rows(fits_b)


def test_landings_conserve_catch_through_shares(spark, odd_dir):
    t = Tables(spark, odd_dir)
    h = ld.harmonize([ld.record_era(t.catch_records, t.code_maps)], None)
    full_share = (t.taxa.filter(F.col("land_code").isNotNull()).groupBy("land_code")
                  .agg(F.sum("land_share").alias("s")).filter(F.abs(F.col("s") - 1) < 1e-9)
                  .select(F.col("land_code").alias("code")))
    hh = h.join(full_share, "code", "left_semi")
    apportioned = ld.apportion_species(hh, t.taxa)
    a = hh.agg(F.sum("catch_t")).first()[0] or 0.0
    b = apportioned.agg(F.sum("catch_t")).first()[0] or 0.0
    assert b == pytest.approx(a, rel=1e-9)


def test_shannon_ignores_species_labels(spark):
    rows = [("4X", 2000, 1, 50.0), ("4X", 2000, 2, 50.0), ("4X", 2001, 1, 10.0), ("4X", 2001, 3, 30.0)]
    df = spark.createDataFrame(rows, "area string, year int, species int, abundance double")
    relabelled = df.withColumn("species", F.col("species") * 7 + 100)
    a = {r.year: r.h for r in ind.shannon_diversity(df).collect()}
    b = {r.year: r.h for r in ind.shannon_diversity(relabelled).collect()}
    assert a == pytest.approx(b) and a[2000] == pytest.approx(0.6931471805599453)
