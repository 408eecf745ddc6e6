"""One job per output table: read the raw tables in `data_dir`, run the operators.

Every job takes (spark, data_dir) plus keyword parameters with the survey's
defaults and returns a DataFrame; jobs whose output must be kept also write
it under the session's shared folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.functions import constants as K
from shelfwatch.functions.columns import safe_div
from shelfwatch.operators import climate as cl
from shelfwatch.operators import density as dn
from shelfwatch.operators import fleets as fl
from shelfwatch.operators import indicators as ind
from shelfwatch.operators import landings as ld
from shelfwatch.operators import lengths as ln
from shelfwatch.operators import outliers as ol
from shelfwatch.operators import records as rec
from shelfwatch.operators import series as se
from shelfwatch.operators import survey as sv
from shelfwatch.operators import survey_tables as st
from shelfwatch.session import run_dir
from shelfwatch.sources import ingest, upsert
from shelfwatch.sources.stages import materialize, write_csv, write_stage
from shelfwatch.sources.tables import Tables


# ---------------------------------------------------------------- stages

def staged(t: Tables, name: str, build) -> DataFrame:
    """Build an intermediate table once per job, write it under the shared folder, read it back.

    Survey jobs use the tow frame, corrected catch, length-weight fits and
    length estimates several times each; writing them once keeps the large
    raw tables (specimens above all) to one scan per job, cuts the lineage,
    and lets later reads prune columns and push filters into the stage.
    """
    key = f"stage:{name}"
    if key not in t._seen:
        t._seen[key] = materialize(t.spark, build(), run_dir(t.spark, name))
    return t._seen[key]


def _valid(t: Tables) -> DataFrame:
    return staged(t, "valid_tows", lambda: sv.valid_tows(t.tows, t.strata))


# ---------------------------------------------------------------- survey frame

def valid_tows(spark: SparkSession, data_dir: str, s_strat: int = K.STRATUM_MIN,
               e_strat: int = K.STRATUM_MAX) -> DataFrame:
    t = Tables(spark, data_dir)
    return sv.valid_tows(t.tows, t.strata, s_strat, e_strat)


def tows_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.tows_by_area(valid_tows(spark, data_dir))


def trawlable_units(spark: SparkSession, data_dir: str, start_year: int = K.FIRST_SERIES_YEAR,
                    end_year: int = 2022) -> DataFrame:
    return sv.trawlable_units(Tables(spark, data_dir, end_year=end_year).strata, start_year, end_year)


def standardized_set_catch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sv.standardized_set_catch(sv.valid_tows(t.tows, t.strata), t.catches)


def corrected_set_catch(spark: SparkSession, data_dir: str, repair_years=K.REPAIR_YEARS,
                        write_rejects: bool = True) -> DataFrame:
    """Corrected set catch; rejected rows are written to `<run>/rejects`."""
    t = Tables(spark, data_dir)
    rows = sv.corrected_set_catch_with_rejects(sv.valid_tows(t.tows, t.strata), t.catches,
                                               t.taxa, repair_years=repair_years)
    if not write_rejects:
        return rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    out = run_dir(spark, "corrected_set_catch")
    status = F.when(F.col("reject_reason").isNull(), "clean").otherwise("rejected")
    saved = materialize(spark, rows.withColumn("status", status), out, ["status"])
    return saved.filter(F.col("status") == "clean").drop("status", "reject_reason")


def _corrected(t: Tables, valid: DataFrame | None = None) -> DataFrame:
    return staged(t, "corrected_set_catch",
                  lambda: sv.corrected_set_catch(_valid(t) if valid is None else valid, t.catches, t.taxa,
                                                 tasks=t.tasks("catches")))


def zero_filled_set_catch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    valid = _valid(t)
    return sv.zero_filled_set_catch(_corrected(t, valid), valid)


def stratum_means(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    valid = _valid(t)
    return sv.stratum_means(_corrected(t, valid), valid)


def stratum_totals(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    valid = _valid(t)
    means = sv.stratum_means(_corrected(t, valid), valid)
    return sv.stratum_totals(means, sv.trawlable_units(t.strata, end_year=end_year))


def stratified_biomass_by_area(spark: SparkSession, data_dir: str,
                               scales=K.AREA_SCALES, end_year: int = 2022) -> DataFrame:
    return sv.stratified_by_area(stratum_totals(spark, data_dir, end_year), scales)


# -------------------------------------------------------------------- landings

def summary_era_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.summary_era(Tables(spark, data_dir).landings_summary)


def trip_era_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ld.trip_era(t.sub_trips, t.trip_catches, t.code_maps)


def record_era_landings(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    return ld.record_era(t.catch_records, t.code_maps, end_year)


def _harmonized(t: Tables, end_year: int | None = None) -> DataFrame:
    eras = [ld.summary_era(t.landings_summary),
            ld.trip_era(t.sub_trips, t.trip_catches, t.code_maps),
            ld.record_era(t.catch_records, t.code_maps, end_year or t.end_year)]
    return ld.harmonize(eras, t.commercial_codes)


def harmonized_landings(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return _harmonized(Tables(spark, data_dir, end_year=end_year), end_year)


def apportioned_landings(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    return ld.apportion_species(_harmonized(t, end_year), t.taxa)


def _landings_table(t: Tables, end_year: int | None = None) -> DataFrame:
    return ld.landings_by_area(ld.apportion_species(_harmonized(t, end_year), t.taxa), t.unit_areas)


def landings_table(spark: SparkSession, data_dir: str, end_year: int = 2022,
                   write: bool = True) -> DataFrame:
    """Landings per scale, area, year and species; saved partitioned by scale."""
    df = _landings_table(Tables(spark, data_dir, end_year=end_year), end_year)
    if not write:
        return df
    return materialize(spark, df, run_dir(spark, "landings_table"), ["scale"]) \
        .select("scale", "area", "year", "species", "catch_t")


def landings_by_group(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    return ld.landings_by_commercial_group(_harmonized(t, end_year), t.unit_areas)


# ------------------------------------------------------------------ indicators

def _survey_nafo(t: Tables) -> DataFrame:
    def build():
        valid = _valid(t)
        means = sv.stratum_means(_corrected(t, valid), valid)
        totals = sv.stratum_totals(means, sv.trawlable_units(t.strata, end_year=t.end_year))
        return sv.stratified_by_area(totals, scales=("nafo",)).drop("scale")
    return staged(t, "survey_nafo", build)


def _landings_nafo(t: Tables) -> DataFrame:
    def build():
        apportioned = ld.apportion_species(_harmonized(t), t.taxa)
        return ld.landings_by_area(apportioned, t.unit_areas, scales=("nafo",)).drop("scale")
    return staged(t, "landings_nafo", build)


def _group_biomass(t: Tables) -> DataFrame:
    return ind.group_biomass(_survey_nafo(t), t.taxa)


def _group_landings(t: Tables) -> DataFrame:
    return ind.group_landings(_landings_nafo(t), t.taxa)


def group_biomass(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return _group_biomass(Tables(spark, data_dir, end_year=end_year))


def group_landings(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return _group_landings(Tables(spark, data_dir, end_year=end_year))


def fishing_pressure(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    return ind.fishing_pressure(_group_landings(t), _group_biomass(t))


def shannon_diversity(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return ind.shannon_diversity(_survey_nafo(Tables(spark, data_dir, end_year=end_year)))


def margalef_richness(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return ind.margalef_richness(_survey_nafo(Tables(spark, data_dir, end_year=end_year)))


def heip_evenness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.heip_evenness(shannon_diversity(spark, data_dir))


def community_trophic_level(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    return ind.community_trait_means(_survey_nafo(t), t.taxa)


def landings_trophic_level(spark: SparkSession, data_dir: str, min_tl: float = 3.25,
                           end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    return ind.landings_trophic_level(_landings_nafo(t), t.taxa, min_tl)


def biomass_ratio(spark: SparkSession, data_dir: str, num: str = "invertebrate",
                  den: str = "groundfish", end_year: int = 2022) -> DataFrame:
    return ind.biomass_ratio(_group_biomass(Tables(spark, data_dir, end_year=end_year)), num, den)


def target_species_count(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return ind.target_species_count(_landings_nafo(Tables(spark, data_dir, end_year=end_year)))


def long_term_means(spark: SparkSession, data_dir: str, strict: bool = False,
                    end_year: int = 2022) -> DataFrame:
    return ind.long_term_means(_group_biomass(Tables(spark, data_dir, end_year=end_year)), strict=strict)


# ---------------------------------------------------------------------- series

def _totals(t: Tables) -> DataFrame:
    return se.area_totals(_survey_nafo(t))


def biomass_cv(spark: SparkSession, data_dir: str, width: int = 5, end_year: int = 2022) -> DataFrame:
    return se.moving_cv(_totals(Tables(spark, data_dir, end_year=end_year)), width)


def running_mean(spark: SparkSession, data_dir: str, width: int = 5, end_year: int = 2022) -> DataFrame:
    return se.running_mean(_totals(Tables(spark, data_dir, end_year=end_year)), width)


def linear_trend(spark: SparkSession, data_dir: str, per: float = 10.0,
                 end_year: int = 2022) -> DataFrame:
    return se.linear_trend(_totals(Tables(spark, data_dir, end_year=end_year)), per)


def anomalies(spark: SparkSession, data_dir: str, base_start: int = 1991,
              base_end: int = 2020, end_year: int = 2022) -> DataFrame:
    return se.anomalies(_totals(Tables(spark, data_dir, end_year=end_year)), base_start, base_end)


def box_summary(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return se.box_summary(_totals(Tables(spark, data_dir, end_year=end_year)))


def shifted_series(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return se.shifted(_totals(Tables(spark, data_dir, end_year=end_year)))


def recent_status(spark: SparkSession, data_dir: str, last: int = 5, end_year: int = 2022) -> DataFrame:
    return se.recent_status(_group_biomass(Tables(spark, data_dir, end_year=end_year)), last=last)


def record_years(spark: SparkSession, data_dir: str, k: int = 3, end_year: int = 2022) -> DataFrame:
    return se.record_years(_group_biomass(Tables(spark, data_dir, end_year=end_year)), k)


def series_correlations(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return se.series_correlations(_group_biomass(Tables(spark, data_dir, end_year=end_year)))


def regime_shifts(spark: SparkSession, data_dir: str, cutoff: int = 10, p: float = 0.05,
                  end_year: int = 2022) -> DataFrame:
    return se.regime_shifts(_totals(Tables(spark, data_dir, end_year=end_year)), cutoff=cutoff, p=p)


# --------------------------------------------------------------------- lengths

def _summary(t: Tables) -> DataFrame:
    """Specimens of summer tows in the unit, reduced once per job to (tow, species, length) numbers and weight moments."""
    ratios = staged(t, "tow_ratios", lambda: ln.with_ratios(_unit_tows(t), t.catches, t.tasks("catches")))
    return staged(t, "specimen_summary", lambda: ln.summary_of_tows(t.specimens, ratios, tasks=t.tasks("specimens")))


def _unit_tows(t: Tables) -> DataFrame:
    return staged(t, "unit_tows", lambda: ln.summer_unit_tows(t.tows, t.strata))


def eligible_species(spark: SparkSession, data_dir: str, more_than: int = 30) -> DataFrame:
    t = Tables(spark, data_dir)
    return ln.eligible_species(t.specimens, _unit_tows(t), more_than, t.tasks("specimens"))


def _numbers(t: Tables) -> DataFrame:
    """Numbers at length for jobs that read specimens for nothing else: no summary is saved."""
    return ln.numbers_at_length(ln.length_tows(_unit_tows(t)), t.catches, t.specimens, tasks=t.tasks("specimens"))


def numbers_at_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _numbers(Tables(spark, data_dir))


def length_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ln.length_grid(ln.length_tows(_unit_tows(t)), ln.longest_from_summary(t.specimens, t.tows))


def catchability_at_length(spark: SparkSession, data_dir: str, write_report: bool = True) -> DataFrame:
    """Catchability at length; species whose coefficients match no rule are written to a report."""
    t = Tables(spark, data_dir)
    if write_report:
        ln.catchability_without_rule(t.taxa).write.parquet(run_dir(spark, "catchability_without_rule"))
    return ln.apply_catchability(_numbers(t), t.taxa) \
        .select("mission", "set_no", "species", "length", "abundance", "q", "q_abundance")


def _fits(t: Tables) -> DataFrame:
    return staged(t, "length_weight_fits",
                  lambda: ln.length_weight_fits(ln.moments_of_tows(_summary(t)),
                                                end_year=t.end_year))


def length_weight_fits(spark: SparkSession, data_dir: str, min_n: int = 100, window: int = 5,
                       end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    return ln.length_weight_fits(ln.moments_of_tows(_summary(t)), min_n=min_n, window=window,
                                 end_year=t.end_year)


def weight_outliers(spark: SparkSession, data_dir: str, reach: float = 1.5, end_year: int = 2022) -> DataFrame:
    """Fish too light or too heavy for their length, to be looked at before fits are used."""
    t = Tables(spark, data_dir, end_year=end_year)
    residuals = staged(t, "weight_residuals", lambda: ol.weight_residuals(t.specimens, _unit_tows(t), _fits(t)))
    return ol.weight_outliers(residuals, reach)


def length_weight_curve(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    # Weighed fish are read three times below (fits, their years, the points): stage them once.
    basis = staged(t, "weight_basis", lambda: ln.weight_basis(t.specimens, _unit_tows(t)))
    return ln.length_weight_curve(ln.length_weight_fits(basis, end_year=t.end_year), basis)


def _biomass_at_length(t: Tables) -> DataFrame:
    return ln.biomass_at_length(ln.apply_catchability(ln.numbers_of_tows(_summary(t)), t.taxa), _fits(t))


def biomass_at_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _biomass_at_length(Tables(spark, data_dir)).select(
        "mission", "set_no", "species", "length", "abundance", "q_abundance", "biomass", "q_biomass")


def _vessel_corrected(t: Tables) -> DataFrame:
    return ln.vessel_correct(_biomass_at_length(t))


def vessel_corrected_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vessel_corrected(Tables(spark, data_dir)).select(
        "mission", "set_no", "species", "length", "factor", "abundance", "q_abundance",
        "biomass", "q_biomass")


def unmeasured_species_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    valid = _valid(t)
    return ln.unmeasured_species_rows(_corrected(t, valid), _vessel_corrected(t))


def length_weight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ln.length_weight_observations(t.specimens, t.tows)


# ------------------------------------------------------------- ingest, records

def ingest_tows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tows (written partitioned by year) with quarantined tows beside them."""
    return ingest.ingest_tows(spark, f"{data_dir.rstrip('/')}/tows.parquet", run_dir(spark, "ingest_tows"))


def ingest_catch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landing records (written partitioned by year) with rejects beside them."""
    return ingest.ingest_catch_records(spark, f"{data_dir.rstrip('/')}/catch_records.parquet",
                                       run_dir(spark, "ingest_catch_records"))


def late_landing_records(spark: SparkSession, data_dir: str, grace_days: int = 90) -> DataFrame:
    return rec.late_records(Tables(spark, data_dir).catch_records, grace_days)


def catch_record_upsert(spark: SparkSession, data_dir: str, cutoff: str = "2015-01-01 00:00:00") -> DataFrame:
    """Merge landing records into a keyed table in two batches split at `cutoff` (by entry time)."""
    records = Tables(spark, data_dir).catch_records
    target = f"{run_dir(spark, 'catch_record_upsert')}/records"
    at = F.to_timestamp(F.lit(cutoff))
    for batch in (records.filter(F.col("entered_at") <= at), records.filter(F.col("entered_at") > at)):
        upsert.merge_batch(spark, target, batch)
    return upsert.read_current(spark, target).select(*records.columns)


# -------------------------------------------------------------------- density

def kernel_density(spark: SparkSession, data_dir: str, quartiles: str = "exact") -> DataFrame:
    d = dn.tow_depths(Tables(spark, data_dir).tows)
    return dn.kernel_density(d, ["stratum"], "x", quartiles=quartiles) \
        .select("stratum", F.col("idx").cast("int").alias("idx"), "x", "density", "bw")


def whitened_density(spark: SparkSession, data_dir: str, lam: float = 0.9) -> DataFrame:
    return dn.whiten(kernel_density(spark, data_dir), ["stratum"], lam) \
        .select("stratum", "idx", "x", "whitened")


def normalized_density(spark: SparkSession, data_dir: str, integral: float = 1.0) -> DataFrame:
    return dn.normalize_density(kernel_density(spark, data_dir), ["stratum"], integral) \
        .select("stratum", "idx", "x", "density_area1", "density_mean1")


# ------------------------------------------------------------ survey tables

def _length_basis(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What length estimates are made from: numbers at length, gated species, taxa and fits."""
    gated = staged(t, "gated_species", lambda: ln.gated_species(_summary(t), t.specimens, _unit_tows(t)))
    return ln.numbers_of_tows(_summary(t)), gated, t.taxa, _fits(t)


def _length_rows(t: Tables) -> DataFrame:
    """Vessel-corrected length estimates of gated species; they are made anew from the summary, which is smaller."""
    return st.vessel_corrected_length_rows(st.set_length_estimates(*_length_basis(t))).drop("q")


def set_length_estimates(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    """Numbers and biomass at length (raw and q-adjusted) per tow, species and length."""
    return st.set_length_estimates(*_length_basis(Tables(spark, data_dir, end_year=end_year)))


def _set_parts(t: Tables):
    valid = _valid(t)
    observed = st.observed_set_catch(_corrected(t, valid))
    lengths = _length_rows(t)
    return valid, observed, lengths, st.overlay_length_totals(
        observed, valid, lengths, st.estimated_pairs(*_length_basis(t)))


def overlay_length_totals(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    """Sparse set totals with length-derived totals in place of recorded catch where modelled."""
    return _set_parts(Tables(spark, data_dir, end_year=end_year))[3]


def set_totals(spark: SparkSession, data_dir: str, write: bool = True, end_year: int = 2022) -> DataFrame:
    """Dense set totals, saved partitioned by year under the shared folder and read back."""
    valid, observed, _, sparse = _set_parts(Tables(spark, data_dir, end_year=end_year))
    df = st.set_totals(sparse, observed, valid)
    if not write:
        return df
    return materialize(spark, df, run_dir(spark, "set_totals"), ["year"], placed=True).select(*df.columns)


def _survey_table(t: Tables, scales=K.AREA_SCALES, parts=None) -> DataFrame:
    valid, _, lengths, sparse = parts or _set_parts(t)
    basis = _length_basis(t)
    return st.survey_table(sparse, lengths, valid, sv.trawlable_units(t.strata, end_year=t.end_year), scales=scales,
                           sums=st.length_sums(*basis), pairs=st.estimated_pairs(*basis))


def survey_table(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    """Stratified survey table in four variants (raw/q x set/length) at every scale."""
    return _survey_table(Tables(spark, data_dir, end_year=end_year))


def _by_length_nafo(t: Tables, variant: str = "raw") -> DataFrame:
    s = _survey_table(t, scales=("nafo",))
    return s.filter((F.col("variant") == variant) & F.col("by_length")) \
        .select("area", "year", "species", "length", "biomass", "abundance")


def mean_length(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return ind.mean_length(_by_length_nafo(Tables(spark, data_dir, end_year=end_year)))


def large_fish_indicator(spark: SparkSession, data_dir: str, cutoff: int = 60,
                         end_year: int = 2022) -> DataFrame:
    return ind.large_fish_indicator(_by_length_nafo(Tables(spark, data_dir, end_year=end_year)), cutoff)


def community_condition(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    return ind.community_condition(_by_length_nafo(t), _fits(t), t.taxa)


def ecosystem_indicators(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    """All indicators per scale, area and year, from survey rows corrected for catchability; saved by scale.

    No area bears the name of another scale's, so (area, year) is the key throughout.
    """
    t, keys = Tables(spark, data_dir, end_year=end_year), ["area", "year"]
    scales = ("nafo", "esswss", "shelf")
    survey = staged(t, "adjusted_survey", lambda: _survey_table(t, scales).filter("variant = 'q' and not by_length")
                    .select("scale", "area", "year", "species", "biomass", "abundance"))
    landings = staged(t, "landings_rows", lambda: _landings_table(t).filter("catch_t is not null"))
    shannon = ind.shannon_diversity(survey)
    rows = survey.groupBy("scale", *keys).agg(F.sum("biomass").alias("biomass"))
    for part in (landings.groupBy(*keys).agg(F.sum("catch_t").alias("landings")),
                 shannon.select(*keys, "h"), ind.margalef_richness(survey), ind.heip_evenness(shannon),
                 ind.community_trait_means(survey, t.taxa),
                 ind.biomass_ratio(ind.group_biomass(survey, t.taxa)).withColumnRenamed("ratio", "invertebrate_ratio"),
                 ind.landings_trophic_level(landings, t.taxa),
                 ind.target_species_count(landings).withColumnRenamed("n_species", "n_target_species")):
        rows = rows.join(part, keys, "left")
    out = rows.withColumn("pressure", safe_div(F.col("landings") * 1000.0, "biomass")).select(
        "scale", *keys, "biomass", "landings", "pressure", "h", "richness", "evenness", "trophic_level", "lifespan",
        "invertebrate_ratio", "mtl", "mtl_325", "n_target_species")
    return materialize(spark, out, run_dir(spark, "ecosystem_indicators"), ["scale"]).select(*out.columns)


def biomass_standard_errors(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    valid = _valid(t)
    return sv.biomass_standard_errors(_corrected(t, valid), valid, sv.trawlable_units(t.strata, end_year=end_year))


def distribution_shift(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    t = Tables(spark, data_dir, end_year=end_year)
    valid = _valid(t)
    return ind.distribution_shift(_corrected(t, valid), sv.sets_per_stratum(valid),
                                  sv.trawlable_units(t.strata, end_year=end_year), t.tows)


# ---------------------------------------------------------------------- fleets

def discard_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.discard_diversity(Tables(spark, data_dir).fleet_trips)


def observed_vessel_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.observed_vessel_percent(fl.observer_coverage(Tables(spark, data_dir).fleet_trips))


def climate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.climate_anomalies(Tables(spark, data_dir).climate_readings)


# ----------------------------------------------------------- outputs, refresh

SURVEY_PARTS = ("variant", "scale")


def _survey_for_export(t: Tables, parts=None) -> DataFrame:
    """Survey table with one folder label per variant: set_raw, set_q, length_raw, length_q."""
    s = _survey_table(t, parts=parts)
    label = F.concat_ws("_", F.when(F.col("by_length"), "length").otherwise("set"), F.col("variant"))
    return s.withColumn("variant", label).drop("by_length")


def _observations(t: Tables) -> DataFrame:
    return staged(t, "length_weight_observations", lambda: ln.distinct_observations(t.specimens, t.tows, tasks=t.tasks("specimens")))


def _outputs(t: Tables, end_year: int, parts=None):
    return {"survey": (_survey_for_export(t, parts), SURVEY_PARTS),
            "length_weight": (ln.observations_by_scale(_observations(t)), ("scale",)),
            "landings": (_landings_table(t, end_year), ("scale",))}


def _write_observations(t: Tables, write, path: str) -> None:
    """Length-weight observations, one folder per scale: each is written from the saved distinct rows, which stay in place."""
    for scale in K.AREA_SCALES:
        write(ln.observations_by_scale(_observations(t), (scale,)).drop("scale"), f"{path}/scale={scale}")


def _manifest(frames: dict[str, DataFrame], parts: dict[str, tuple]) -> DataFrame:
    out = None
    for name, df in frames.items():
        p = parts[name]
        variant = F.col("variant") if "variant" in p else F.lit(None).cast("string")
        m = df.groupBy(variant.alias("variant"), "scale").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table"), "variant", "scale", "rows")
        out = m if out is None else out.unionByName(m)
    return out


def compile_survey_outputs(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    """All output tables in one run: Parquet and CSV per scale and variant, plus yearly set totals.

    Each table is computed once and written as Parquet; the CSV copy is
    written from that Parquet, whose rows lie by folder already. Returns rows per (table, variant, scale) read
    back from the written Parquet.
    """
    t = Tables(spark, data_dir, end_year=end_year)
    out = run_dir(spark, "compile_survey_outputs")
    valid, observed, lengths, sparse = _set_parts(t)
    # The survey table and the set totals both start from these.
    sparse = materialize(spark, sparse, run_dir(spark, "overlay_length_totals"))
    frames, parts = {}, {}
    for name, (df, by) in _outputs(t, end_year, (valid, observed, lengths, sparse)).items():
        if name == "length_weight":
            _write_observations(t, write_stage, f"{out}/parquet/{name}")
            _write_observations(t, write_csv, f"{out}/csv/{name}")
            saved = spark.read.parquet(f"{out}/parquet/{name}")
        else:
            saved = materialize(spark, df, f"{out}/parquet/{name}", list(by))
            write_csv(saved, f"{out}/csv/{name}", list(by), placed=True)
        frames[name], parts[name] = saved, by
    st.set_totals(sparse, observed, valid).write.partitionBy("year").parquet(f"{out}/parquet/set_totals")
    return _manifest(frames, parts)


def survey_export_csv(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    """Headered CSV of the survey, length-weight and landings outputs, one folder per scale and variant.

    Returns rows per (table, variant, scale) read back from the CSV files.
    """
    t = Tables(spark, data_dir, end_year=end_year)
    out = run_dir(spark, "survey_export_csv")
    frames, parts = {}, {}
    for name, (df, by) in _outputs(t, end_year).items():
        if name == "length_weight":
            _write_observations(t, write_csv, f"{out}/{name}")
        else:
            write_csv(df, f"{out}/{name}", list(by))
        # The written columns are known: read back with them rather than inferring from the header.
        data_cols = StructType([f for f in df.schema.fields if f.name not in by])
        frames[name] = spark.read.schema(data_cols).option("header", True).csv(f"{out}/{name}")
        parts[name] = by
    return _manifest(frames, parts)
