"""Each job against SQL stating its expected result, run by DuckDB over the same Parquet tables.

The SQL is written in the dense, row-by-row form of the original method, so
it checks the sparse rewrites (no zero rows, moments instead of refits).
Runs on the smallest scale and on the folder of odd rows (NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from shelfwatch.operators import climate as cl
from shelfwatch.operators import fleets as fl
from shelfwatch.operators import indicators as ind
from shelfwatch.operators import landings as ld
from shelfwatch.operators import lengths as ln
from shelfwatch.operators import outliers as ol
from shelfwatch.operators import records as rec
from shelfwatch.operators import saved_forests as sf
from shelfwatch.operators import series as se
from shelfwatch.operators import survey as sv
from shelfwatch.plans import forest_jobs as fj
from shelfwatch.plans import jobs
from shelfwatch.sources import ingest, upsert
from tests.duck import connect, same_rows

CASES = [
    ("valid_tows", jobs.valid_tows, sv.VALID_TOWS_SQL),
    ("tows_by_area", jobs.tows_by_area, sv.TOWS_BY_AREA_SQL),
    ("trawlable_units", jobs.trawlable_units, sv.TRAWLABLE_UNITS_SQL),
    ("standardized_set_catch", jobs.standardized_set_catch, sv.STANDARDIZED_SET_CATCH_SQL),
    ("corrected_set_catch", jobs.corrected_set_catch, sv.CORRECTED_SET_CATCH_SQL),
    ("zero_filled_set_catch", jobs.zero_filled_set_catch, sv.ZERO_FILLED_SET_CATCH_SQL),
    ("stratum_means", jobs.stratum_means, sv.STRATUM_MEANS_SQL),
    ("stratum_totals", jobs.stratum_totals, sv.STRATUM_TOTALS_SQL),
    ("stratified_biomass_by_area", jobs.stratified_biomass_by_area, sv.STRATIFIED_BIOMASS_BY_AREA_SQL),
    ("summary_era_landings", jobs.summary_era_landings, ld.SUMMARY_ERA_LANDINGS_SQL),
    ("trip_era_landings", jobs.trip_era_landings, ld.TRIP_ERA_LANDINGS_SQL),
    ("record_era_landings", jobs.record_era_landings, ld.RECORD_ERA_LANDINGS_SQL),
    ("harmonized_landings", jobs.harmonized_landings, ld.HARMONIZED_LANDINGS_SQL),
    ("apportioned_landings", jobs.apportioned_landings, ld.APPORTIONED_LANDINGS_SQL),
    ("landings_table", jobs.landings_table, ld.LANDINGS_TABLE_SQL),
    ("landings_by_group", jobs.landings_by_group, ld.LANDINGS_BY_GROUP_SQL),
    ("group_biomass", jobs.group_biomass, ind.GROUP_BIOMASS_SQL),
    ("group_landings", jobs.group_landings, ind.GROUP_LANDINGS_SQL),
    ("fishing_pressure", jobs.fishing_pressure, ind.FISHING_PRESSURE_SQL),
    ("shannon_diversity", jobs.shannon_diversity, ind.SHANNON_DIVERSITY_SQL),
    ("margalef_richness", jobs.margalef_richness, ind.MARGALEF_RICHNESS_SQL),
    ("heip_evenness", jobs.heip_evenness, ind.HEIP_EVENNESS_SQL),
    ("community_trophic_level", jobs.community_trophic_level, ind.COMMUNITY_TROPHIC_LEVEL_SQL),
    ("landings_trophic_level", jobs.landings_trophic_level, ind.LANDINGS_TROPHIC_LEVEL_SQL),
    ("biomass_ratio", jobs.biomass_ratio, ind.BIOMASS_RATIO_SQL),
    ("target_species_count", jobs.target_species_count, ind.TARGET_SPECIES_COUNT_SQL),
    ("long_term_means", jobs.long_term_means, ind.LONG_TERM_MEANS_SQL),
    ("biomass_cv", jobs.biomass_cv, se.BIOMASS_CV_SQL),
    ("running_mean", jobs.running_mean, se.RUNNING_MEAN_SQL),
    ("linear_trend", jobs.linear_trend, se.LINEAR_TREND_SQL),
    ("anomalies", jobs.anomalies, se.ANOMALIES_SQL),
    ("box_summary", jobs.box_summary, se.BOX_SUMMARY_SQL),
    ("shifted_series", jobs.shifted_series, se.SHIFTED_SERIES_SQL),
    ("recent_status", jobs.recent_status, se.RECENT_STATUS_SQL),
    ("record_years", jobs.record_years, se.RECORD_YEARS_SQL),
    ("eligible_species", jobs.eligible_species, ln.ELIGIBLE_SPECIES_SQL),
    ("numbers_at_length", jobs.numbers_at_length, ln.NUMBERS_AT_LENGTH_SQL),
    ("length_grid", jobs.length_grid, ln.LENGTH_GRID_SQL),
    ("catchability_at_length", jobs.catchability_at_length, ln.CATCHABILITY_AT_LENGTH_SQL),
    ("length_weight_fits", jobs.length_weight_fits, ln.LENGTH_WEIGHT_FITS_SQL),
    ("length_weight_curve", jobs.length_weight_curve, ln.LENGTH_WEIGHT_CURVE_SQL),
    ("biomass_at_length", jobs.biomass_at_length, ln.BIOMASS_AT_LENGTH_SQL),
    ("vessel_corrected_lengths", jobs.vessel_corrected_lengths, ln.VESSEL_CORRECTED_LENGTHS_SQL),
    ("unmeasured_species_rows", jobs.unmeasured_species_rows, ln.UNMEASURED_SPECIES_ROWS_SQL),
    ("length_weight_table", jobs.length_weight_table, ln.LENGTH_WEIGHT_TABLE_SQL),
    ("ingest_tows", jobs.ingest_tows, ingest.INGEST_TOWS_SQL),
    ("ingest_catch_records", jobs.ingest_catch_records, ingest.INGEST_CATCH_RECORDS_SQL),
    ("late_landing_records", jobs.late_landing_records, rec.LATE_LANDING_RECORDS_SQL),
    ("biomass_standard_errors", jobs.biomass_standard_errors, sv.BIOMASS_STANDARD_ERRORS_SQL),
    ("distribution_shift", jobs.distribution_shift, ind.DISTRIBUTION_SHIFT_SQL),
    ("discard_diversity", jobs.discard_diversity, fl.DISCARD_DIVERSITY_SQL),
    ("observed_vessel_percent", jobs.observed_vessel_percent, fl.OBSERVED_VESSEL_PERCENT_SQL),
    ("climate_threshold_design", fj.climate_threshold_design, fj.CLIMATE_THRESHOLD_DESIGN_SQL),
    ("saved_forest_curves", fj.saved_forest_curves, sf.SAVED_FOREST_CURVES_SQL),
    ("merged_pressures", fj.merged_pressures, fj.MERGED_PRESSURES_SQL),
    ("expected_community_change", fj.expected_community_change, sf.EXPECTED_COMMUNITY_CHANGE_SQL),
    ("climate_anomalies", jobs.climate_anomalies, cl.CLIMATE_ANOMALIES_SQL),
    ("weight_outliers", jobs.weight_outliers, ol.WEIGHT_OUTLIERS_SQL),
    ("catch_record_upsert", jobs.catch_record_upsert, upsert.CATCH_RECORD_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    got = [tuple(r) for r in df.collect()]
    con = connect(path)
    expected = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    ok, msg = same_rows(got, expected)
    assert ok, f"{name} on {folder}: {msg}"
