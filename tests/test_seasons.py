"""Estimates that follow new seasons equal those of a full run, and only years that can change are computed."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import jobs, seasons
from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.yearly_store import YearlyStore

KEYS = ["scale", "area", "year", "species", "variant", "by_length", "length"]


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    digits = lambda v: float(f"{v:.8g}") if isinstance(v, float) else v
    return sorted((tuple(map(digits, r)) for r in df.select(*KEYS, "biomass", "abundance").collect()), key=str)


def _copy(spark, source, without=None, change=None):
    """The tables of a folder, without the tows of some years."""
    t, folder = Tables(spark, source), _folder()
    for name in ("tows", "catches", "specimens", "strata", "taxa"):
        rows = t.read(name)
        if name == "tows" and without:
            rows = rows.where(~F.year("tow_date").isin(without))
        rows = change(name, rows) if change else rows
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_refresh_equals_a_full_run_and_leaves_other_years_alone(spark, small_dir):
    last = Tables(spark, small_dir).tows.agg(F.max(F.year("tow_date"))).first()[0]
    before, saved = _copy(spark, small_dir, [last]), _folder()
    first = seasons.refresh_survey(spark, before, saved)
    assert last not in first and set(first.values()) == {"added"}
    assert _rows(YearlyStore(spark, saved).read("survey")) == _rows(jobs.survey_table(spark, before))
    assert seasons.refresh_survey(spark, before, saved) == {}
    files = {p: os.path.getmtime(p) for p in glob.glob(f"{saved}/**/*.parquet", recursive=True)}
    done = seasons.refresh_survey(spark, small_dir, saved)
    assert done[last] == "added" and set(done) < set(first) | {last}
    assert _rows(YearlyStore(spark, saved).read("survey")) == _rows(jobs.survey_table(spark, small_dir))
    assert all(os.path.getmtime(p) == at for p, at in files.items())
    written = glob.glob(f"{saved}/survey/version=2-*/year=*")
    assert {int(p.rsplit("=", 1)[1]) for p in written} <= set(done)
    # The state before can still be read.
    assert _rows(YearlyStore(spark, saved, run=1).read("survey")) == _rows(jobs.survey_table(spark, before))


def test_a_season_without_specimens_revises_nothing(spark, small_dir):
    t = Tables(spark, small_dir)
    last = t.tows.agg(F.max(F.year("tow_date"))).first()[0]
    own = t.tows.where(F.year("tow_date") == last).select("mission", "set_no")
    folder = _copy(spark, small_dir, change=lambda name, rows: rows.join(own, ["mission", "set_no"], "left_anti")
                   .select(*SCHEMAS[name].names) if name == "specimens" else rows)
    assert seasons.season_revisions(spark, folder).count() == 0


def test_revisions_equal_two_full_runs(spark, small_dir):
    last = Tables(spark, small_dir).tows.agg(F.max(F.year("tow_date"))).first()[0]

    def estimates(folder):
        rows = jobs.survey_table(spark, folder).where("variant = 'q' and scale = 'nafo' and not by_length")
        return {(r.area, r.year, r.species): r.biomass for r in rows.collect() if r.year < last}
    old, new = estimates(_copy(spark, small_dir, [last])), estimates(small_dir)
    expected = {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys() if k not in old or k not in new
                or abs(old[k] - new[k]) > 1e-8 * max(abs(old[k]), abs(new[k]))}
    found = {(r.area, r.year, r.species): (r.biomass_before, r.biomass_after)
             for r in seasons.season_revisions(spark, small_dir).collect()}
    assert found.keys() == expected.keys() and expected
    assert all(found[k] == pytest.approx(expected[k], rel=1e-9) for k in found)


def test_changed_lookups_are_refused(spark, small_dir):
    saved = _folder()
    seasons.season_revisions(spark, small_dir, saved)
    other = _copy(spark, small_dir, change=lambda name, rows: rows.where("species <> 11") if name == "taxa" else rows)
    with pytest.raises(ValueError, match="taxa"):
        seasons.refresh_survey(spark, other, saved)
