"""Set totals and stratified survey tables in their four variants.

The survey's set-level table is, in principle, dense: every valid tow times
every species caught that year, with recorded catch overlaid by
length-derived totals for species modelled at length. Stratified means only
need the non-zero cells of that table plus the number of tows per stratum,
so the survey table is built from a sparse form:

* observed set catch (corrected, vessel-scaled), except where a modelled
  species' length totals replace it;
* length totals of modelled species, in tows of species seen that year.

The dense form (`set_totals`) is the sparse form left-joined onto the tow x
species grid, for consumers that want the zero rows written out.

All four variants (raw or catchability-adjusted measures, by set or by
length) are computed in one plan: each row carries both measure pairs, which
are summed per stratum together and exploded into variants after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import constants as K
from shelfwatch.functions.columns import vessel_factor
from shelfwatch.operators import lengths as ln
from shelfwatch.operators import survey as sv
from shelfwatch.sources.stages import spread

MEASURES = ("abundance", "biomass", "q_abundance", "q_biomass")
SET_KEYS = ["mission", "set_no", "year", "stratum", "species"]
PLACEHOLDER_LENGTH = -99


def set_length_estimates(numbers: DataFrame, eligible: DataFrame, taxa: DataFrame,
                         fits: DataFrame) -> DataFrame:
    """Numbers and biomass at length, raw and catchability-adjusted, for gated species.

    Biomass is NULL where the species has no length-weight fit for the year. `numbers` are those of single tows, or
    summed over tows.
    """
    gated = numbers.join(F.broadcast(eligible.select("species")), "species", "left_semi")
    with_q = ln.apply_catchability(gated, taxa)
    return ln.biomass_at_length(with_q, fits).select(*[c for c in numbers.columns if c != "abundance"], "q", *MEASURES)


def length_sums(numbers: DataFrame, eligible: DataFrame, taxa: DataFrame, fits: DataFrame,
                factors=K.VESSEL_FACTORS) -> DataFrame:
    """Vessel-corrected length estimates, summed per year, stratum, species and length.

    Catchability and weight are the same for all tows of a year, species and length, so numbers are summed before they are
    turned into estimates, and only numbers are moved. All strata of a year, species and length lie together.
    """
    factor = vessel_factor(F.col("mission"), F.col("species"), F.col("length"), factors)
    keys = ["year", "stratum", "species", "length"]
    sums = numbers.select(*keys, (F.col("abundance") * factor).alias("abundance")).repartition("year", "species", "length") \
        .groupBy(*keys).agg(F.sum("abundance").alias("abundance"))
    return set_length_estimates(sums, eligible, taxa, fits).drop("q")


def vessel_corrected_length_rows(estimates: DataFrame, factors=K.VESSEL_FACTORS) -> DataFrame:
    """Length estimates scaled by the vessel factor, which may depend on length."""
    return ln.vessel_correct(estimates, factors, with_length=True).drop("factor")


def estimated_pairs(numbers: DataFrame, eligible: DataFrame, taxa: DataFrame, fits: DataFrame) -> DataFrame:
    """One fish of each (year, species, length): tells which years and species have length rows and a fit, at little cost."""
    return set_length_estimates(numbers.select("year", "species", "length").distinct().withColumn("abundance", F.lit(1.0)),
                                eligible, taxa, fits)


def _with_fit(length_rows: DataFrame) -> DataFrame:
    return length_rows.filter(F.col("biomass").isNotNull() & F.col("q_biomass").isNotNull())


def modelled_pairs(length_rows: DataFrame) -> DataFrame:
    """(year, species) pairs whose length rows carry a length-weight fit."""
    return _with_fit(length_rows).select("year", "species").distinct()


def length_totals(length_rows: DataFrame) -> DataFrame:
    """Length rows with a fit, summed over length per (tow, species)."""
    return (_with_fit(length_rows).groupBy(*SET_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES]))


def overlay_length_totals(observed: DataFrame, valid: DataFrame, length_rows: DataFrame,
                          pairs: DataFrame | None = None) -> DataFrame:
    """Sparse set totals: recorded catch, replaced by length totals for modelled species.

    For a modelled (year, species) in a tow with a usable distance, the set
    value is the length total, or 0 when no fish of it was measured there
    (the recorded catch is not used). Elsewhere the recorded catch stands.
    Length totals of tows where the species was not recorded are added when
    the species was caught somewhere that year. Rows carry `source`
    ('recorded' or 'length'); zero cells are not produced. `pairs` are the
    `estimated_pairs` of the length rows, which spare estimating them all to find the modelled species.
    """
    modelled = modelled_pairs(length_rows if pairs is None else pairs).withColumn("_mod", F.lit(True))
    dist = valid.select("mission", "set_no", F.col("tow_dist").isNotNull().alias("_measurable"))
    kept = (observed.join(F.broadcast(modelled), ["year", "species"], "left")
            .join(dist, ["mission", "set_no"], "left")
            .filter(F.col("_mod").isNull() | ~F.coalesce(F.col("_measurable"), F.lit(False)))
            .select(*SET_KEYS, *MEASURES, F.lit("recorded").alias("source")))
    seen = F.broadcast(observed.select("year", "species").distinct())
    tows = valid.select("mission", "set_no", "year", "stratum")
    from_length = (length_totals(length_rows)
                   .join(seen, ["year", "species"], "left_semi")
                   .join(tows, ["mission", "set_no", "year", "stratum"], "left_semi")
                   .select(*SET_KEYS, *MEASURES, F.lit("length").alias("source")))
    return kept.unionByName(from_length)


def set_totals(sparse: DataFrame, observed: DataFrame, valid: DataFrame) -> DataFrame:
    """Dense set totals: every usable valid tow x species caught that year, zeros filled.

    Size is tows x species per year; stratified tables do not need it. Only the sparse rows are joined: each tow gets
    its own as an array, and the zeros are added where the tow lies, by many tasks. Rows come sorted by year
    within a task, so they can be saved per year as they are.
    """
    tow = SET_KEYS[:-1]
    tows = valid.filter(F.col("tow_dist").isNull() | (F.col("tow_dist") != 0)).select(*tow)
    seen = F.broadcast(observed.select("year", "species").distinct())
    caught = F.broadcast(seen.groupBy("year").agg(F.collect_set("species").alias("_caught")))
    cell = F.struct("species", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES])
    own = (sparse.join(seen, ["year", "species"], "left_semi")
           .groupBy(*tow).agg(F.collect_list(cell).alias("_own"), F.collect_set("species").alias("_found")))
    zero = F.transform(F.array_except("_caught", F.coalesce("_found", F.array().cast("array<int>"))),
                       lambda s: F.struct(s.alias("species"), *[F.lit(0.0).alias(m) for m in MEASURES]))
    cells = F.when(F.col("_own").isNull(), zero).otherwise(F.concat("_own", zero))
    grown = spread(tows.join(own, tow, "left"), "year", F.pmod(F.xxhash64("mission", "set_no"), F.lit(4))) \
        .join(caught, "year").sortWithinPartitions("year")
    return grown.select(*tow, F.inline(cells))


def observed_set_catch(corrected: DataFrame, factors=K.VESSEL_FACTORS) -> DataFrame:
    """Corrected set catch scaled by vessel factors that do not depend on length."""
    return ln.vessel_correct(corrected, factors, with_length=False).drop("factor") \
        .select(*SET_KEYS, *MEASURES)


def _variants(df: DataFrame, keys: list[str]) -> DataFrame:
    pairs = F.array(
        F.struct(F.lit("raw").alias("variant"), F.col("abundance").alias("a"), F.col("biomass").alias("b")),
        F.struct(F.lit("q").alias("variant"), F.col("q_abundance").alias("a"), F.col("q_biomass").alias("b")))
    return (df.select(*keys, F.explode(pairs).alias("_v"))
            .select(*keys, "_v.variant", F.col("_v.a").alias("abundance"), F.col("_v.b").alias("biomass")))


def survey_table(sparse: DataFrame, length_rows: DataFrame, valid: DataFrame, units: DataFrame,
                 first_year: int = K.FIRST_SERIES_YEAR, scales=K.AREA_SCALES, sums: DataFrame | None = None,
                 pairs: DataFrame | None = None) -> DataFrame:
    """Stratified biomass and abundance per variant, scale, area, year, species (and length).

    by_length = false: set-level rows; mean = sum over tows / usable valid tows
    in the stratum; totals kept where biomass != 0.
    by_length = true: length rows with a fit plus placeholder rows (-99) of
    species without length rows; the divisor is the number of tows with a
    usable distance (the tows sampled at length), or the usable valid tows
    for placeholder rows; totals kept where biomass > 0.

    `sums` are the length rows as `length_sums` adds them up, which moves less than adding them up here;
    `pairs` are their `estimated_pairs`.
    """
    add_up = [F.sum(m).alias(m) for m in MEASURES]
    if sums is None:
        sums = _with_fit(length_rows).groupBy("year", "stratum", "species", "length").agg(*add_up)

    def caught(rows: DataFrame) -> DataFrame:
        # Rows are moved once: all strata of a year and species lie together, for the sums per stratum and per area.
        return rows.select("year", "stratum", "species", *MEASURES).repartition("year", "species") \
            .groupBy("year", "stratum", "species").agg(*add_up)

    # Species without length rows have recorded catch only, so length totals aren't made a second time to find them.
    recorded = sparse.filter("source = 'recorded'")
    measured = F.broadcast((length_rows if pairs is None else pairs).select("year", "species").distinct())
    usable = valid.filter(F.col("tow_dist").isNull() | (F.col("tow_dist") != 0))
    frame = F.broadcast(usable.filter(F.col("year") >= first_year).groupBy("year", "stratum").agg(
        F.count(F.lit(1)).alias("n_all"), F.count("tow_dist").alias("n_len"))
        .join(F.broadcast(units.select("stratum", "year", "units")), ["stratum", "year"]))

    def areas(rows: DataFrame, by_length: bool, length: F.Column, n: str) -> DataFrame:
        keys = ["by_length", "year", "stratum", "species", "length"]
        rows = rows.withColumns({"by_length": F.lit(by_length), "length": length.cast("int")})
        totals = _variants(rows, keys).join(frame, ["year", "stratum"]).select(
            "variant", *keys, (F.col("biomass") / F.col(n) * F.col("units")).alias("total_biomass"),
            (F.col("abundance") / F.col(n) * F.col("units")).alias("total_abundance"))
        return sv.stratified_by_area(totals.filter("total_biomass > 0" if by_length else "total_biomass != 0"), scales,
                                     by=["variant", "by_length", "length"])

    parts = (areas(caught(sparse), False, F.lit(None), "n_all"),
             areas(caught(recorded).join(measured, ["year", "species"], "left_anti"), True, F.lit(PLACEHOLDER_LENGTH), "n_all"),
             areas(_with_fit(sums), True, F.col("length"), "n_len"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "variant", "by_length", "scale", "area", "year", "species", "length", "biomass", "abundance")
