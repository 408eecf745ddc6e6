"""Survey estimates that follow new seasons and compute only the years that can change.

What a year adds by itself (its tows, catch, numbers at length, and sums for length-weight fits) is saved once. A new
season changes an earlier year in two ways only: a fit borrows fish of other years, or a species has
enough measured fish now. Both follow from the saved sums, so the years to compute again are known before any is
computed, and records of old seasons are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import constants as K
from shelfwatch.operators import landings as ld
from shelfwatch.operators import lengths as ln
from shelfwatch.operators import survey as sv
from shelfwatch.operators import survey_tables as st
from shelfwatch.session import run_dir, shared_dir
from shelfwatch.sources.refresh import fingerprints, refresh_partitions
from shelfwatch.sources.stages import materialize
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.yearly_store import YearlyStore

_KEYS = ["mission", "set_no"]
_MIN_FISH = 30


def _season_parts(t: Tables, tows: DataFrame) -> dict[str, DataFrame]:
    """What `tows` add by themselves, each table with a year."""
    own = tows.select(*_KEYS).distinct()
    specimens, catches, tasks = t.specimens, t.catches, {}
    # A season's tows go to every task, so that records of other seasons aren't moved. Those of all seasons may be many.
    if own.count() <= t.lookup_max_rows:
        specimens, catches = (rows.join(F.broadcast(own), _KEYS, "left_semi") for rows in (specimens, catches))
    else:
        tasks = {name: t.tasks(name) for name in ("specimens", "catches")}
    unit = materialize(t.spark, ln.summer_unit_tows(tows, t.strata), run_dir(t.spark, "season_tows"))
    ratios = materialize(t.spark, ln.with_ratios(unit, catches, tasks.get("catches")), run_dir(t.spark, "season_ratios"))
    summary = materialize(t.spark, ln.summary_of_tows(specimens, ratios, tasks=tasks.get("specimens")),
                          run_dir(t.spark, "season_specimens"))
    valid, numbers = sv.valid_tows(tows, t.strata), ln.numbers_of_tows(summary)
    by = ["species", "year"]
    sums = (ln.measured_fish(specimens, unit, by, tasks.get("specimens")).join(ln.moments_of_tows(summary), by, "left")
            .join(numbers.groupBy(*by).agg(F.count("*").alias("n_lengths")), by, "left"))
    corrected = sv.corrected_set_catch(valid, catches, t.taxa, tasks=tasks.get("catches"))
    return {"tows": valid, "observed": st.observed_set_catch(corrected),
            "numbers": numbers, "sums": sums}


def _eligible(sums: DataFrame) -> DataFrame:
    return sums.groupBy("species").agg(F.sum("n_fish").alias("n_fish")).where(F.col("n_fish") > _MIN_FISH)


def _fits(sums: DataFrame, end_year: int) -> DataFrame:
    return ln.length_weight_fits(sums.where("n > 0").drop("n_fish", "n_lengths"), end_year=end_year)


def _recipes(sums: DataFrame, eligible: DataFrame, fits: DataFrame) -> DataFrame:
    """(year, species, recipe): the fit that turns a year's numbers at length of a species into biomass.

    Only species that may be estimated at length have one. Ten digits tell fits apart whatever the order of adding up.
    """
    digits = [F.coalesce(F.format_string("%.9e", c), F.lit("none")) for c in ("a", "b")]
    return (sums.where("n_lengths > 0").select("year", "species").join(eligible, "species", "left_semi")
            .join(fits, ["year", "species"], "left")
            .select("year", "species", F.concat_ws(" ", *digits).alias("recipe")))


def _revised_years(before: DataFrame, after: DataFrame) -> set[int]:
    """Years in which some species has another recipe than before."""
    both = before.withColumnRenamed("recipe", "old").join(after, ["year", "species"], "full")
    return {r.year for r in both.where(~F.col("old").eqNullSafe(F.col("recipe"))).select("year").distinct().collect()}


def add_seasons(t: Tables, store: YearlyStore, tows: DataFrame, years: list[int], scales=K.AREA_SCALES,
                dense: bool = False) -> dict[int, str]:
    """Save the survey of `years` and bring all estimates in `store` up to date.

    `tows` holds all tows of `years`; their catches and specimens are taken from `t`. A year that was saved before is
    replaced. Returns what was computed: each year with 'added', 'replaced', or 'revised' for an earlier one
    whose estimates depend on the new fish. Estimates are those of the survey table, per year, in table `survey`;
    `dense` also saves `set_totals`. All seasons of a store must use the same strata and taxa.
    """
    shared_dir(t.spark)
    lookups = fingerprints(t.strata.select(F.lit(0).alias("year"), "*")).unionByName(
        fingerprints(t.taxa.select(F.lit(1).alias("year"), "*"))).select("year", "rows", "h1", "h2")
    known = store.years("survey")
    if known:
        if lookups.exceptAll(store.read("lookups")).count():
            raise ValueError("strata or taxa have changed since the first season was saved: start a new store")
        old = store.read("sums")
        before = _recipes(old, _eligible(old), _fits(old, t.end_year)).checkpoint()
    else:
        store.write("lookups", lookups, [0, 1])
    for name, rows in _season_parts(t, tows).items():
        store.write(name, rows, years)
    sums = store.read("sums")
    # These tell which years are revised, and serve the estimates below.
    eligible = materialize(t.spark, _eligible(sums), run_dir(t.spark, "season_species"))
    fits = materialize(t.spark, _fits(sums, t.end_year), run_dir(t.spark, "season_fits"))
    revised = _revised_years(before, _recipes(sums, eligible, fits)) & known - set(years) if known else set()
    wanted = revised | set(years)
    valid, observed, numbers = (store.read(name, wanted) for name in ("tows", "observed", "numbers"))
    basis = (numbers, eligible, t.taxa, fits)
    lengths = st.vessel_corrected_length_rows(st.set_length_estimates(*basis))
    pairs = st.estimated_pairs(*basis)
    sparse = st.overlay_length_totals(observed, valid, lengths, pairs)
    if dense:
        # The survey table and the set totals both start from these.
        sparse = materialize(t.spark, sparse, run_dir(t.spark, "season_overlay"))
    units = sv.trawlable_units(t.strata, end_year=t.end_year)
    table = st.survey_table(sparse, lengths, valid, units, scales=scales, sums=st.length_sums(*basis), pairs=pairs)
    store.write("survey", table, sorted(wanted))
    if dense:
        store.write("set_totals", st.set_totals(sparse, observed, valid), sorted(wanted), placed=True)
    store.commit()
    return {y: "revised" if y in revised else "replaced" if y in known else "added" for y in sorted(wanted)}


def season_fingerprints(t: Tables) -> DataFrame:
    """Per year, a digest of all its tows, catches and specimens; rows are reduced to one per tow before any join."""
    dated = t.tows.select(*_KEYS, F.year("tow_date").alias("year"))
    digest = None
    for salt, rows in enumerate((t.tows, t.catches, t.specimens)):
        own = rows.select(*_KEYS, F.xxhash64(F.lit(salt), *sorted(rows.columns)).cast("decimal(38,0)").alias("h")) \
            .groupBy(*_KEYS).agg(F.sum("h").alias("h"), F.count("*").alias("rows"))
        digest = own if digest is None else digest.unionByName(own)
    return (digest.join(dated.distinct(), _KEYS).groupBy("year")
            .agg(F.sum("rows").alias("rows"), F.sum("h").cast("string").alias("digest")))


def refresh_survey(spark: SparkSession, data_dir: str, saved_dir: str, end_year: int = 2022,
                   scales=K.AREA_SCALES, dense: bool = False) -> dict[int, str]:
    """Bring the estimates saved in `saved_dir` up to date with the records in `data_dir`.

    Years whose records are as they were are neither read nor computed, unless a fit or the choice of species that
    they depend on has changed. Returns what was computed, as `add_seasons` does; nothing if no record is new.
    """
    t, store = Tables(spark, data_dir, end_year=end_year), YearlyStore(spark, saved_dir)
    shared_dir(spark)
    now = season_fingerprints(t).checkpoint()
    digests = {r.year: r.digest for r in now.collect()}
    saved = {r.year: r.digest for r in store.read("digests").collect()} if store.years("digests") else {}
    changed = sorted(y for y in digests.keys() | saved.keys() if digests.get(y) != saved.get(y))
    if not changed:
        return {}
    store.write("digests", now.where(F.col("year").isin(changed)), changed)
    return add_seasons(t, store, t.tows.where(F.year("tow_date").isin(changed)), changed, scales, dense)


def revised_estimates(before: YearlyStore, after: YearlyStore, variant: str = "q", scale: str = "nafo",
                      tolerance: float = 1e-8) -> DataFrame:
    """(area, year, species, biomass_before, biomass_after) of set-based estimates that differ between two states.

    Only years that were computed again in between are compared.
    """
    years = {year for name, year in before.current if name == "survey"
             and before.current[name, year] != after.current[name, year]}
    old, new = (s.read("survey", years).where(f"variant = '{variant}' and scale = '{scale}' and not by_length")
                .select("area", "year", "species", F.col("biomass").alias(c))
                for s, c in ((before, "biomass_before"), (after, "biomass_after")))
    x, y = F.col("biomass_before"), F.col("biomass_after")
    same = F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y))
    return old.join(new, ["area", "year", "species"], "full").where(~F.coalesce(same, F.lit(False)))


def season_revisions(spark: SparkSession, data_dir: str, saved_dir: str | None = None, end_year: int = 2022) -> DataFrame:
    """Earlier biomass estimates per division that the latest season revised, as they were and as they are.

    Estimates are saved in `saved_dir`, which is new or holds those of all seasons but the latest.
    """
    t = Tables(spark, data_dir, end_year=end_year)
    path = saved_dir or run_dir(spark, "season_revisions")
    year = F.year("tow_date")
    years = sorted(r[0] for r in t.tows.select(year).distinct().collect())
    store = YearlyStore(spark, path)
    if not store.years("survey"):
        add_seasons(t, store, t.tows.where(year < (years or [0])[-1]), years[:-1], ("nafo",))
    earlier = YearlyStore(spark, path)
    add_seasons(t, store, t.tows.where(year == (years or [0])[-1]), years[-1:], ("nafo",))
    return revised_estimates(earlier, store)


def refresh_yearly_outputs(spark: SparkSession, data_dir: str, saved_dir: str, end_year: int = 2022) -> DataFrame:
    """Bring saved set totals, survey estimates and record-era landings up to date, year by year.

    `saved_dir` holds the tables from an earlier run (created if absent). Returns (table, year, status, rows) for every
    year of both tables: 'unchanged' years keep their files, and for the survey they are not computed either.
    """
    saved = saved_dir.rstrip("/")
    done = refresh_survey(spark, data_dir, f"{saved}/survey", end_year, dense=True)
    store = YearlyStore(spark, f"{saved}/survey")
    status = spark.createDataFrame([(y, done.get(y, "unchanged")) for y in sorted(store.years("set_totals"))],
                                   "year int, status string")
    rows = store.read("set_totals").groupBy("year").agg(F.count("*").alias("rows"))
    survey = status.join(rows, "year", "left").select("year", "status", F.coalesce("rows", F.lit(0)).alias("rows"))
    t = Tables(spark, data_dir, end_year=end_year)
    landings = refresh_partitions(spark, ld.record_era(t.catch_records, t.code_maps, end_year), f"{saved}/record_landings")
    return survey.select(F.lit("set_totals").alias("table"), "*").unionByName(
        landings.select(F.lit("record_landings").alias("table"), "year", "status", "rows"))
