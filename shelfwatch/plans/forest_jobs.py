"""Threshold analysis jobs: design table, forests, importances, curves and densities.

The design holds one row per (division, year): fishing and climate
pressures (predictors) against community indicators (responses). One model
is fitted per division and period. Two designs are offered:

* `design_table`: landings of all three reporting eras, grouped through the
  commercial-code lookup;
* the forest jobs' default design: record-era landings only (2003 on, the
  era with individual landing records), so they read the survey tables and
  landing records alone.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions import constants as K
from shelfwatch.functions.columns import safe_div
from shelfwatch.operators import forest as fr
from shelfwatch.operators import indicators as ind
from shelfwatch.operators import landings as ld
from shelfwatch.operators import model_store as ms
from shelfwatch.operators import saved_forests as sf
from shelfwatch.operators import series as se
from shelfwatch.operators import survey as sv
from shelfwatch.operators import tall_forests as tf
from shelfwatch.operators.permutation import permutation_shares
from shelfwatch.plans import jobs
from shelfwatch.session import run_dir, shared_dir
from shelfwatch.sources.stages import materialize
from shelfwatch.sources.tables import Tables

PREDICTORS = ["bottom_temp", "landings_all", "pressure_all"]
RESPONSES = ["h", "richness", "trophic_level"]
LENGTH_RESPONSES = ["mean_length", "lfi"]
# The threshold runs also use landings composition as fishing pressures and two more community responses.
EXTRA_PREDICTORS = ["landings_tl", "landings_mti", "target_species"]
EXTRA_RESPONSES = ["evenness", "lifespan"]
RECENT_FROM = 1999
# Climate series that cover all years, and those that begin with the recent period.
CLIMATE = ["air_temperature", "amo", "cil_volume", "ice_volume", "nao_winter", "salinity", "stratification"]
RECENT_CLIMATE = ["nitrate", "chlorophyll", "zooplankton_biomass", "bloom_start"]


def _bottom_temp(t: Tables) -> DataFrame:
    valid = jobs._valid(t)
    temps = t.tows.dropDuplicates(["mission", "set_no"]).select("mission", "set_no", "bottom_temp")
    areas = sv.tows_by_area(valid, ("nafo",)).filter(F.col("area").isNotNull())
    return (areas.join(temps, ["mission", "set_no"])
            .groupBy("area", "year").agg(F.avg("bottom_temp").alias("bottom_temp")))


def _record_landings_nafo(t: Tables) -> DataFrame:
    """Record-era landings, codes cleaned, apportioned to species, per division (staged once per job)."""
    def build():
        cleaned = ld.harmonize([ld.record_era(t.catch_records, t.code_maps, t.end_year)], None)
        return (ld.landings_by_area(ld.apportion_species(cleaned, t.taxa), t.unit_areas, scales=("nafo",))
                .drop("scale"))
    return jobs.staged(t, "record_landings_nafo", build)


def build_design(t: Tables, landings: str = "all_eras", period: str = "all",
                 length_responses: bool = False, extended: bool = False) -> DataFrame:
    """Predictors and responses per (area, year) for years with a diversity value.

    `extended` adds the landings-weighted trophic level (all species, and
    those at trophic level 3.25 or more), the number of species landed,
    Heip evenness and biomass-weighted lifespan.
    """
    survey = jobs._survey_nafo(t)
    shannon = ind.shannon_diversity(survey)
    richness = ind.margalef_richness(survey)
    traits = ind.community_trait_means(survey, t.taxa)
    land_nafo = jobs._landings_nafo(t) if landings == "all_eras" else _record_landings_nafo(t)
    g_land = ind.group_landings(land_nafo, t.taxa).filter(F.col("grp") == ind.ALL)
    g_bio = ind.group_biomass(survey, t.taxa).filter(F.col("grp") == ind.ALL)
    press = ind.fishing_pressure(g_land, g_bio)
    keys = ["area", "year"]
    d = (shannon.select(*keys, "h")
         .join(_bottom_temp(t), keys, "left")
         .join(g_land.select(*keys, F.col("catch_t").alias("landings_all")), keys, "left")
         .join(press.select(*keys, F.col("pressure").alias("pressure_all")), keys, "left")
         .join(richness.select(*keys, "richness"), keys, "left")
         .join(traits.select(*keys, "trophic_level"), keys, "left"))
    cols = [*keys, *PREDICTORS, *RESPONSES]
    if extended:
        ltl = ind.landings_trophic_level(land_nafo, t.taxa)
        d = (d.join(ltl.select(*keys, F.col("mtl").alias("landings_tl"), F.col("mtl_325").alias("landings_mti")),
                    keys, "left")
             .join(ind.target_species_count(land_nafo).select(*keys, F.col("n_species").cast("double")
                                                              .alias("target_species")), keys, "left")
             .join(ind.heip_evenness(shannon), keys, "left")
             .join(traits.select(*keys, "lifespan"), keys, "left"))
        cols += [*EXTRA_PREDICTORS, *EXTRA_RESPONSES]
    if length_responses:
        by_len = jobs._by_length_nafo(t)
        d = (d.join(ind.mean_length(by_len), keys, "left")
             .join(ind.large_fish_indicator(by_len), keys, "left"))
        cols += LENGTH_RESPONSES
    if period == "recent":
        d = d.filter(F.col("year") >= RECENT_FROM)
    return d.select(*cols)


def design_table(spark: SparkSession, data_dir: str, period: str = "all", end_year: int = 2022) -> DataFrame:
    """Design per (area, year) with landings of all three eras."""
    return build_design(Tables(spark, data_dir, end_year=end_year), "all_eras", period)


def with_climate(design: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the yearly mean of each climate series to an (area, year) table.

    Readings without an area hold for every area. A repeated reading_id counts once.
    """
    names = CLIMATE + RECENT_CLIMATE
    series = F.lower(F.trim("series"))
    sums = [f(F.when(series == c, F.col("value"))).alias(f"{c}_{kind}")
            for c in names for kind, f in (("sum", F.sum), ("n", F.count))]
    yearly = readings.dropDuplicates(["reading_id"]).groupBy("area", "year").agg(*sums)
    everywhere = yearly.filter("area is null").drop("area")
    everywhere = everywhere.select("year", *[F.col(c).alias(f"all_{c}") for c in everywhere.columns if c != "year"])
    both = design.join(yearly, ["area", "year"], "left").join(everywhere, "year", "left")
    total = lambda c: F.coalesce(c, F.lit(0)) + F.coalesce(f"all_{c}", F.lit(0))
    return both.select(*design.columns, *[safe_div(total(f"{c}_sum"), total(f"{c}_n")).alias(c) for c in names])


def climate_means(readings: DataFrame, areas: list[str]) -> DataFrame:
    """Yearly mean of each climate series in each of `areas`; readings without an area count in all of them."""
    series, own = F.lower(F.trim("series")), F.array(F.col("area"))
    everywhere = F.when(F.col("area").isNull(), F.array(*map(F.lit, areas))).otherwise(own)
    return (readings.dropDuplicates(["reading_id"]).select("year", "value", series.alias("series"), F.explode(everywhere).alias("area"))
            .filter(F.col("area").isin(areas)).groupBy("area", "year")
            .agg(*[F.avg(F.when(F.col("series") == c, F.col("value"))).alias(c) for c in CLIMATE + RECENT_CLIMATE]))


def merged_pressures(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    """Every fishing and climate pressure per division and year that any source covers."""
    t, keys, areas = Tables(spark, data_dir, end_year=end_year), ["area", "year"], list(K.DIVISION_REGION)
    land = jobs._landings_nafo(t)
    by_species, by_code = jobs._group_landings(t), ld.landings_by_commercial_group(jobs._harmonized(t), t.unit_areas)
    pressure = ind.fishing_pressure(by_species, jobs._group_biomass(t))

    def of(rows: DataFrame, value: str, **columns: str) -> DataFrame:
        """One column per group of a table by group; only years in which one of them has a row."""
        return rows.filter(F.col("grp").isin(*columns.values())).groupBy(*keys).agg(
            *[F.max(F.when(F.col("grp") == g, F.col(value))).alias(c) for c, g in columns.items()])

    parts = [climate_means(t.climate_readings, areas), _bottom_temp(t), of(by_species, "catch_t", landings_all=ind.ALL),
             of(by_code, "catch_t", landings_skates="skates", landings_flatfish="flatfish",
                landings_large_pelagics="large_pelagics"),
             of(pressure, "pressure", pressure_all=ind.ALL, pressure_invertebrates="invertebrate"),
             ind.landings_trophic_level(land, t.taxa).select(*keys, "mtl", "mtl_325"),
             ind.target_species_count(land).select(*keys, F.col("n_species").alias("n_target_species"))]
    return se.merge_series(parts, keys).filter(F.col("area").isin(areas))


def climate_threshold_design(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    """Design rows with climate series, once for all years and once from 1999 on, when more series exist.

    `complete` marks rows that have every predictor of their period.
    """
    t = Tables(spark, data_dir, end_year=end_year)
    rows = with_climate(build_design(t), t.climate_readings).withColumn("period", F.explode(
        F.when(F.col("year") >= RECENT_FROM, F.array(F.lit("all"), F.lit("recent"))).otherwise(F.array(F.lit("all")))))
    recent = F.col("period") == "recent"
    rows = rows.withColumns({c: F.when(recent, F.col(c)) for c in RECENT_CLIMATE})
    has = lambda names: reduce(and_, [F.col(c).isNotNull() for c in names])
    return rows.select("period", "area", "year", *PREDICTORS, *CLIMATE, *RECENT_CLIMATE, *RESPONSES,
                       (has(PREDICTORS + CLIMATE) & (~recent | has(RECENT_CLIMATE))).alias("complete"))


def threshold_model_store(spark: SparkSession, data_dir: str, store: str | None = None,
                          n_trees: int = 1500, end_year: int = 2022) -> DataFrame:
    """Fit and save a forest per period, division and indicator, on fishing and climate pressures.

    Models whose training rows are as they were when saved in `store` are loaded, not trained again.
    Without `store`, models are kept in the session's shared folder. Returns one row per model.
    """
    store = store or f"{shared_dir(spark)}/shelfwatch/threshold_models"
    of_all = PREDICTORS + CLIMATE
    rows = (climate_threshold_design(spark, data_dir, end_year=end_year).where("complete")
            .select("period", "area", F.col("year").alias("row_id"),
                    F.when(F.col("period") == "recent", F.array(*of_all, *RECENT_CLIMATE))
                    .otherwise(F.array(*of_all)).alias("x"),
                    F.explode(F.array(*[F.struct(F.lit(r).alias("response"), F.col(r).alias("y")) for r in RESPONSES]))
                    .alias("_r"))
            .select("period", "area", "_r.response", "row_id", "x", "_r.y").where("y is not null"))
    return ms.train_changed(rows, ["period", "area", "response"], store.rstrip("/"), n_trees).select(
        "period", "area", "response", F.col("n_rows").alias("n_years"), F.col("first_row").alias("first_year"),
        F.col("last_row").alias("last_year"), "max_level", "r2")


def saved_forest_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sf.saved_forest_curves(t.saved_shares, t.saved_sites)


def saved_forest_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sf.saved_forest_densities(t.saved_shares, t.saved_sites)


def expected_community_change(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sf.expected_change(t.saved_shares, t.saved_sites)


FISH_PREDICTORS = ["length_cm", "depth_m", "bottom_temp", "year"]


def _fish_weight_forests(t: Tables, folder: str, least_fish: int, rows_per_task: int) -> tuple[DataFrame, DataFrame]:
    """The forest of each species with enough fish, and its fish in held-out tows: every fifth set."""
    keys = ["mission", "set_no"]
    tows = t.tows.dropDuplicates(keys).select(*keys, "depth_m", "bottom_temp", F.year("tow_date").alias("year"))
    x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(-1e6)) for c in FISH_PREDICTORS])
    # Fish of a tow are brought together once, to drop copies and to join the tow.
    measured = t.specimens.filter("length_cm > 0 and weight_g > 0").select(*keys, "species", "fish_no", "length_cm", "weight_g")
    fish = materialize(t.spark, measured.repartition(*keys).dropDuplicates([*keys, "species", "fish_no"])
                       .join(tows, keys).select(*keys, "species", "fish_no", x.alias("x"), F.log("weight_g").alias("y")), f"{folder}/fish")
    kept_out = F.col("set_no") % 5 == 0
    enough = F.broadcast(fish.filter(~kept_out).groupBy("species").count().filter(F.col("count") >= least_fish).select("species"))
    trees = tf.train_forests(fish.filter(~kept_out).join(enough, "species", "left_semi"), "species", folder, rows_per_task=rows_per_task)
    return trees, fish.filter(kept_out).join(enough, "species", "left_semi")


def fish_weight_forest(spark: SparkSession, data_dir: str, least_fish: int = 100, rows_per_task: int = 200_000) -> DataFrame:
    """Weight of fish in held-out tows as a forest per species expects it from length, depth, temperature and year.

    Saves every split (`splits`) and each predictor's part in the explained variance (`shares`) per species. A missing
    depth or temperature stands below all others, where a tree can set it apart.
    """
    folder = run_dir(spark, "fish_weight_forest")
    trees, held_out = _fish_weight_forests(Tables(spark, data_dir), folder, least_fish, rows_per_task)
    splits = materialize(spark, tf.split_table(trees, "species", FISH_PREDICTORS), f"{folder}/splits")
    tf.explained_shares(splits, "species", FISH_PREDICTORS).write.parquet(f"{folder}/shares")
    return tf.predict(trees, held_out, "species").select(
        "mission", "set_no", "species", "fish_no", F.col("y").alias("ln_weight"), "predicted")


def fish_weight_drivers(spark: SparkSession, data_dir: str, least_fish: int = 100, rows_per_task: int = 200_000) -> DataFrame:
    """How much of the differences in fish weight length, depth, temperature and year explain, per species.

    Measured on fish of tows that the forests never saw: R-squared, shared among the predictors.
    """
    folder = run_dir(spark, "fish_weight_drivers")
    trees, held_out = _fish_weight_forests(Tables(spark, data_dir), folder, least_fish, rows_per_task)
    return permutation_shares(trees, held_out, "species", FISH_PREDICTORS, f"{folder}/exchanged")


def forest_max_level(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    d = design_table(spark, data_dir, end_year=end_year).dropna(subset=PREDICTORS)
    return d.groupBy("area").agg(F.count(F.lit(1)).alias("n")) \
        .select("area", "n", fr.max_level(F.col("n")).alias("max_level"))


class Forest:
    """The tables of one forest run, built lazily from one design.

    Forests are kept in `store`, by default in the session's shared folder: those whose rows and settings
    are as they were when saved are loaded, not trained again.
    """

    def __init__(self, design: DataFrame, predictors=PREDICTORS, responses=RESPONSES,
                 n_trees: int = 1500, seed: int = 627, store: str | None = None):
        # The design is small (one row per model row) but costly to derive and
        # read several times: materialise it once in the shared folder.
        store = store or f"{shared_dir(design.sparkSession)}/shelfwatch/gradient_forests"
        self.design = design = design.checkpoint()
        self.predictors, self.responses = list(predictors), list(responses)
        self.long = fr.long_design(design, ["area"], "year", self.predictors, self.responses)
        self.obs = fr.observations(design, ["area"], "year", self.predictors)
        self.raw = ms.trained_once(self.long, self.predictors, store, f"{n_trees} trees, seed {seed}",
                                   lambda rows: fr.train(rows, self.predictors, n_trees=n_trees, seed=seed))
        self.fit = fr.fit(self.raw, self.long)
        self.importance = fr.importance(self.raw, self.fit)
        self.splits = fr.splits(self.raw, self.importance)


def _forest(spark: SparkSession, data_dir: str, landings: str = "record", period: str = "all",
            n_trees: int = 1500, length_responses: bool = False, end_year: int = 2022) -> Forest:
    t = Tables(spark, data_dir, end_year=end_year)
    design = build_design(t, landings, period, length_responses, extended=True)
    predictors = PREDICTORS + EXTRA_PREDICTORS
    responses = RESPONSES + EXTRA_RESPONSES + (LENGTH_RESPONSES if length_responses else [])
    return Forest(design, predictors, responses, n_trees)


def fit_forests(spark: SparkSession, data_dir: str, n_trees: int = 1500, end_year: int = 2022) -> DataFrame:
    """Every split of every tree, with the response's out-of-bag R-squared (all-era design)."""
    f = _forest(spark, data_dir, end_year=end_year, landings="all_eras", n_trees=n_trees)
    s = f.raw.filter(F.col("kind") == "split").select("model", "response", "tree", "predictor", "split", "gain")
    return s.join(f.fit.select("model", "response", "r2"), ["model", "response"], "left")


def partition_r2(spark: SparkSession, data_dir: str, n_trees: int = 1500, end_year: int = 2022) -> DataFrame:
    """Per (model, response, predictor): R-squared, permutation importance, share, and gain scale."""
    f = _forest(spark, data_dir, end_year=end_year, landings="all_eras", n_trees=n_trees)
    gains = f.splits.groupBy("model", "response", "predictor").agg(
        F.sum("gain").alias("gain"), F.sum("gain_norm").alias("gain_norm"))
    return f.importance.join(gains, ["model", "response", "predictor"], "left")


def predictor_importance(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return fr.predictor_importance(f.importance, f.fit)


def _fc():
    from shelfwatch.operators import forest_curves as fc
    return fc


def _weighted(f: Forest) -> DataFrame:
    return fr.weighted_importance(f.importance, f.fit)


def _curves(f: Forest, standardize: bool = False) -> DataFrame:
    fc = _fc()
    dens = fc.data_density_raw(f.obs).select("model", "predictor", "idx", "x", "density") if standardize else None
    return fc.cumulative_importance(f.splits, f.fit, dens)


def importance_summary(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return _fc().importance_summary(_forest(spark, data_dir, end_year=end_year).importance)


def rank_predictors(spark: SparkSession, data_dir: str, k: int | None = None, end_year: int = 2022) -> DataFrame:
    return _fc().rank_predictors(_weighted(_forest(spark, data_dir, end_year=end_year)), k)


def cumulative_importance(spark: SparkSession, data_dir: str, standardize: bool = False, end_year: int = 2022) -> DataFrame:
    return _curves(_forest(spark, data_dir, end_year=end_year), standardize)


def top_responses(spark: SparkSession, data_dir: str, k: int = 6, end_year: int = 2022) -> DataFrame:
    return _fc().top_responses(_curves(_forest(spark, data_dir, end_year=end_year)), k)


def curve_increments(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return _fc().curve_increments(_curves(_forest(spark, data_dir, end_year=end_year)))


def thin_curve(spark: SparkSession, data_dir: str, n: int = 500, end_year: int = 2022) -> DataFrame:
    return _fc().thin_curve(_curves(_forest(spark, data_dir, end_year=end_year)), n)


def importance_histogram(spark: SparkSession, data_dir: str, nbin: int = 101, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().importance_histogram(_curves(f), _weighted(f), nbin)


def split_density(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().split_density(f.splits, f.obs, _weighted(f))


def data_density(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().data_density(f.obs, _weighted(f))


def density_ratio(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().density_ratio(f.splits, f.obs, _weighted(f))


def interpolated_curves(spark: SparkSession, data_dir: str, n: int = 101, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().interpolated_curves(_curves(f), f.obs, n)


def pooled_forests(spark: SparkSession, data_dir: str, n: int = 101, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().pooled_forests(f.obs, f.importance, f.fit, n)


def pooled_density(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().pooled_density(f.obs, f.fit)


def combination_weights(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().combination_weights(f.obs, f.importance, f.fit)


def combined_curves(spark: SparkSession, data_dir: str, method: int = 2, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().combined_curves(_curves(f), f.obs, f.importance, f.fit, method)


def _transformed(f: Forest, extrapolate: bool = True) -> DataFrame:
    return _fc().transformed_predictors(f.obs, _curves(f), extrapolate)


def transformed_predictors(spark: SparkSession, data_dir: str, extrapolate: bool = True, end_year: int = 2022) -> DataFrame:
    return _transformed(_forest(spark, data_dir, end_year=end_year), extrapolate)


def principal_components(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return _fc().principal_components(_transformed(_forest(spark, data_dir, end_year=end_year)))


def biplot_table(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    return _fc().biplot_table(_fc().principal_components(_transformed(_forest(spark, data_dir, end_year=end_year))))


def forest_summary(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().forest_summary(f.obs, f.fit)


def model_performance(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    f = _forest(spark, data_dir, end_year=end_year)
    return _fc().model_performance(f.obs, f.fit)


def with_lags(design: DataFrame, column: str, years: int) -> DataFrame:
    """Add `column` as it was 1 to `years` years before, NULL where the table has no such year."""
    before = lambda k: Window.partitionBy("area").orderBy("year").rangeBetween(-k, -k)
    return design.withColumns({f"{column}_lag{k}": F.max(column).over(before(k)) for k in range(1, years + 1)})


def threshold_curves(f: Forest) -> DataFrame:
    """Per (model, predictor) on one grid: cumulative importance, densities and their ratio.

    `is_threshold` marks the place where the ratio peaks. Densities and ratio are NULL for
    predictors without importance; predictors that no tree splits on have no rows.
    """
    fc, keys = _fc(), ["model", "predictor"]
    weighted = _weighted(f)
    ratio = fc.density_ratio(f.splits, f.obs, weighted).checkpoint()
    overall = _curves(f).filter(F.col("response").isNull()).select(*keys, "x", "y")
    curve = fc.interpolate(overall, ratio.select(*keys, "idx", "x"), keys)
    peak = fc.thresholds(ratio, weighted).select(*keys, "importance", "threshold")
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    return (ratio.join(curve.select(*keys, "idx", "y"), [*keys, "idx"], "left").join(peak, keys)
            .select(*keys, "importance", "idx", "x", F.coalesce("y", F.lit(0.0)).alias("cumulative_importance"),
                    number("d_split").alias("split_density"), F.col("d_data").alias("data_density"),
                    number("ratio_norm").alias("ratio"), number("level").alias("level"),
                    (number("ratio_norm").isNotNull() & (F.col("x") == F.col("threshold"))).alias("is_threshold")))


def gradient_forest_thresholds(spark: SparkSession, data_dir: str, n_trees: int = 1500,
                               pressures: DataFrame | None = None, end_year: int = 2022) -> DataFrame:
    """Forests per division and period, with length-based responses too, down to thresholds.

    The period `all` has the predictors that cover every survey year: bottom temperature and its
    values one and two years before. `recent`, from 1999 on, has those and the pressures of landing records.
    `pressures` (area, year, one column per series) adds outside series to both. Returns the columns of
    `threshold_curves`, with the model as area and period.
    """
    t = Tables(spark, data_dir, end_year=end_year)
    design = with_lags(build_design(t, "record", length_responses=True, extended=True), "bottom_temp", 2)
    long = ["bottom_temp", "bottom_temp_lag1", "bottom_temp_lag2"]
    if pressures is not None:
        design = design.join(pressures, ["area", "year"], "left")
        long += [c for c in pressures.columns if c not in ("area", "year")]
    shared_dir(spark)
    design = design.checkpoint()
    recent = long + [p for p in PREDICTORS + EXTRA_PREDICTORS if p not in long]
    responses = RESPONSES + EXTRA_RESPONSES + LENGTH_RESPONSES
    parts = [threshold_curves(Forest(rows, predictors, responses, n_trees)).withColumn("period", F.lit(period))
             for period, rows, predictors in (("all", design, long),
                                              ("recent", design.filter(F.col("year") >= RECENT_FROM), recent))]
    both = parts[0].unionByName(parts[1])
    return both.select(F.col("model").alias("area"), "period", *[c for c in both.columns if c not in ("model", "period")])


def indicator_status_report(spark: SparkSession, data_dir: str, end_year: int = 2022) -> DataFrame:
    """Every indicator series per division with its mean, recent flag, status, anomaly and trend.

    Series: survey biomass per guild and in total, diversity, richness,
    evenness, biomass-weighted trophic level and lifespan, mean length, the
    large-fish share, record-era landings, their mean trophic level and the
    fishing pressure they imply.
    """
    t = Tables(spark, data_dir, end_year=end_year)
    survey = jobs._survey_nafo(t)
    keys = ["area", "year"]

    def series(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.select(*keys, F.lit(name).alias("indicator"), F.col(col).cast("double").alias("value"))

    g_bio = ind.group_biomass(survey, t.taxa)
    shannon = ind.shannon_diversity(survey)
    traits = ind.community_trait_means(survey, t.taxa)
    by_len = jobs._by_length_nafo(t)
    land = _record_landings_nafo(t)
    g_land = ind.group_landings(land, t.taxa).filter(F.col("grp") == ind.ALL)
    press = ind.fishing_pressure(g_land, g_bio.filter(F.col("grp") == ind.ALL))
    ltl = ind.landings_trophic_level(land, t.taxa)
    parts = [
        g_bio.select(*keys, F.concat(F.lit("biomass_"), F.lower("grp")).alias("indicator"),
                     F.col("biomass").alias("value")),
        series(shannon, "h", "shannon"),
        series(ind.margalef_richness(survey), "richness", "margalef"),
        series(ind.heip_evenness(shannon), "evenness", "heip"),
        series(traits, "trophic_level", "trophic_level"),
        series(traits, "lifespan", "lifespan"),
        series(ind.mean_length(by_len), "mean_length", "mean_length"),
        series(ind.large_fish_indicator(by_len), "lfi", "large_fish"),
        series(g_land, "catch_t", "landings_all"),
        series(ltl, "mtl", "landings_tl"),
        series(press, "pressure", "fishing_pressure"),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return se.status_report(long)


DESIGN_TABLE_SQL = f"""
WITH a AS (SELECT * FROM ({sv.TOWS_BY_AREA_SQL}) WHERE scale = 'nafo' AND area IS NOT NULL),
t AS (SELECT DISTINCT ON (mission, set_no) mission, set_no, bottom_temp FROM tows),
bt AS (SELECT a.area, a.year, AVG(t.bottom_temp) AS bottom_temp
       FROM a JOIN t ON t.mission = a.mission AND t.set_no = a.set_no GROUP BY a.area, a.year),
s AS ({ind.SHANNON_DIVERSITY_SQL}), r AS ({ind.MARGALEF_RICHNESS_SQL}),
tl AS ({ind.COMMUNITY_TROPHIC_LEVEL_SQL}),
gl AS (SELECT * FROM ({ind.GROUP_LANDINGS_SQL}) WHERE grp = 'ALL'),
fp AS (SELECT * FROM ({ind.FISHING_PRESSURE_SQL}) WHERE grp = 'ALL')
SELECT s.area, s.year, bt.bottom_temp, gl.catch_t AS landings_all, fp.pressure AS pressure_all,
       s.h, r.richness, tl.trophic_level
FROM s LEFT JOIN bt ON bt.area = s.area AND bt.year = s.year
LEFT JOIN gl ON gl.area = s.area AND gl.year = s.year
LEFT JOIN fp ON fp.area = s.area AND fp.year = s.year
LEFT JOIN r ON r.area = s.area AND r.year = s.year
LEFT JOIN tl ON tl.area = s.area AND tl.year = s.year
"""

FOREST_MAX_LEVEL_SQL = f"""
SELECT area, COUNT(*) AS n,
       CASE WHEN COUNT(*) * 0.368 / 2 >= 1 THEN CAST(floor(log2(COUNT(*) * 0.368 / 2)) AS INTEGER) END AS max_level
FROM ({DESIGN_TABLE_SQL})
WHERE bottom_temp IS NOT NULL AND landings_all IS NOT NULL AND pressure_all IS NOT NULL
GROUP BY area
"""

CLIMATE_THRESHOLD_DESIGN_SQL = f"""
WITH d AS ({DESIGN_TABLE_SQL}),
r AS (SELECT DISTINCT ON (reading_id) lower(trim(series)) AS series, area, year, value FROM climate_readings),
c AS (SELECT d.area, d.year, r.series, AVG(r.value) AS v
      FROM d JOIN r ON r.year = d.year AND (r.area = d.area OR r.area IS NULL) GROUP BY d.area, d.year, r.series),
w AS (SELECT area, year, {", ".join(f"MAX(v) FILTER (series = '{c}') AS {c}" for c in CLIMATE + RECENT_CLIMATE)}
      FROM c GROUP BY area, year),
p AS (SELECT 'all' AS period, * FROM d UNION ALL SELECT 'recent', * FROM d WHERE year >= 1999),
j AS (SELECT p.*, {", ".join(f"w.{c}" for c in CLIMATE)},
             {", ".join(f"CASE WHEN p.period = 'recent' THEN w.{c} END AS {c}" for c in RECENT_CLIMATE)}
      FROM p LEFT JOIN w ON w.area = p.area AND w.year = p.year)
SELECT period, area, year, {", ".join(PREDICTORS + CLIMATE + RECENT_CLIMATE + RESPONSES)},
       {" AND ".join(f"{c} IS NOT NULL" for c in PREDICTORS + CLIMATE)}
       AND (period = 'all' OR {" AND ".join(f"{c} IS NOT NULL" for c in RECENT_CLIMATE)}) AS complete
FROM j
"""

_CLIMATE_COLUMNS = ", ".join(f"AVG(value) FILTER (series = '{c}') AS {c}" for c in CLIMATE + RECENT_CLIMATE)

MERGED_PRESSURES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) lower(trim(series)) AS series, area, year, value FROM climate_readings),
n AS (SELECT unnest(['4VN', '4VS', '4W', '4X']) AS area),
c AS (SELECT n.area, r.year, {_CLIMATE_COLUMNS} FROM n JOIN r ON r.area = n.area OR r.area IS NULL GROUP BY n.area, r.year),
a AS (SELECT * FROM ({sv.TOWS_BY_AREA_SQL}) WHERE scale = 'nafo' AND area IS NOT NULL),
t AS (SELECT DISTINCT ON (mission, set_no) mission, set_no, bottom_temp FROM tows),
bt AS (SELECT a.area, a.year, AVG(t.bottom_temp) AS bottom_temp
       FROM a JOIN t ON t.mission = a.mission AND t.set_no = a.set_no GROUP BY a.area, a.year),
gl AS (SELECT area, year, catch_t FROM ({ind.GROUP_LANDINGS_SQL}) WHERE grp = 'ALL'),
cg AS ({ld.LANDINGS_BY_GROUP_SQL}), fp AS ({ind.FISHING_PRESSURE_SQL}),
tl AS ({ind.LANDINGS_TROPHIC_LEVEL_SQL}), ts AS ({ind.TARGET_SPECIES_COUNT_SQL}),
k AS (SELECT area, year FROM c UNION SELECT area, year FROM bt UNION SELECT area, year FROM gl
      UNION SELECT area, year FROM cg WHERE grp IN ('skates', 'flatfish', 'large_pelagics')
      UNION SELECT area, year FROM fp WHERE grp IN ('ALL', 'invertebrate')
      UNION SELECT area, year FROM tl UNION SELECT area, year FROM ts)
SELECT k.area, k.year, {", ".join(f"c.{x}" for x in CLIMATE + RECENT_CLIMATE)}, bt.bottom_temp, gl.catch_t AS landings_all,
       g1.catch_t AS landings_skates, g2.catch_t AS landings_flatfish, g3.catch_t AS landings_large_pelagics,
       p1.pressure AS pressure_all, p2.pressure AS pressure_invertebrates, tl.mtl, tl.mtl_325, ts.n_species AS n_target_species
FROM k LEFT JOIN c ON c.area = k.area AND c.year = k.year LEFT JOIN bt ON bt.area = k.area AND bt.year = k.year
LEFT JOIN gl ON gl.area = k.area AND gl.year = k.year
LEFT JOIN cg g1 ON g1.area = k.area AND g1.year = k.year AND g1.grp = 'skates'
LEFT JOIN cg g2 ON g2.area = k.area AND g2.year = k.year AND g2.grp = 'flatfish'
LEFT JOIN cg g3 ON g3.area = k.area AND g3.year = k.year AND g3.grp = 'large_pelagics'
LEFT JOIN fp p1 ON p1.area = k.area AND p1.year = k.year AND p1.grp = 'ALL'
LEFT JOIN fp p2 ON p2.area = k.area AND p2.year = k.year AND p2.grp = 'invertebrate'
LEFT JOIN tl ON tl.area = k.area AND tl.year = k.year LEFT JOIN ts ON ts.area = k.area AND ts.year = k.year
WHERE k.area IN ('4VN', '4VS', '4W', '4X')
"""
