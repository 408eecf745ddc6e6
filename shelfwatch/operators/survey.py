"""Stratified survey estimates: sampling frame, set catch, corrections, strata, areas.

The stratified mean of a species in a stratum is the sum of its set catches
divided by the number of valid sets there. Sets without the species add zero
to the sum, so no zero rows are materialised: the number of sets comes from
the tows table directly. The dense zero-filled form is still available as
`zero_filled_set_catch` for consumers that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import constants as K
from shelfwatch.functions.columns import (ieee_div, is_finite, scale_areas,
                                          trimmed_stratum_int)
from shelfwatch.sources.stages import deal, spread

MEASURES = ("abundance", "biomass", "q_abundance", "q_biomass")


def valid_tows(tows: DataFrame, strata: DataFrame, s_strat: int = K.STRATUM_MIN,
               e_strat: int = K.STRATUM_MAX, months=K.SUMMER_MONTHS,
               set_type: int = 1) -> DataFrame:
    """Standard summer tows in registered strata: the frame for stratified estimates.

    One row per (mission, set_no) with the tow's year, its stratum as an
    integer and the recorded tow distance (which may be NULL or 0).
    """
    if s_strat < K.STRATUM_MIN or e_strat > K.STRATUM_MAX or s_strat > e_strat:
        raise ValueError(f"stratum bounds must lie within {K.STRATUM_MIN}-{K.STRATUM_MAX}")
    registered = strata.select(F.col("stratum").alias("_reg")).distinct()
    t = (tows.filter((F.col("set_type") == set_type) & F.month("tow_date").isin(*months))
         .select("mission", "set_no", "tow_date", F.trim("stratum").alias("_st"), "tow_dist")
         .withColumn("stratum", trimmed_stratum_int("_st"))
         .filter(F.col("stratum").between(s_strat, e_strat)))
    t = t.join(registered, t["_st"] == registered["_reg"], "left_semi")
    return (t.select("mission", "set_no", F.year("tow_date").alias("year"), "stratum", "tow_dist")
            .dropDuplicates(["mission", "set_no"]))


VALID_TOWS_SQL = """
SELECT DISTINCT t.mission, t.set_no, CAST(year(t.tow_date) AS INTEGER) AS year,
       TRY_CAST(trim(t.stratum) AS INTEGER) AS stratum, t.tow_dist
FROM tows t
WHERE month(t.tow_date) IN (6, 7, 8) AND t.set_type = 1
  AND trim(t.stratum) IN (SELECT stratum FROM strata)
  AND TRY_CAST(trim(t.stratum) AS INTEGER) BETWEEN 440 AND 495
"""


def _set_catch_sums(valid: DataFrame, catches: DataFrame,
                    non_animal: int = K.NON_ANIMAL_SPECIES, tasks: int | None = None) -> DataFrame:
    """Raw number and weight summed per valid tow and species (every catch row counts).

    Catches are moved once, by tow, and summed before they meet their tow, which a task looks up in a hash table.
    """
    c = (catches.filter(F.col("species") < non_animal)
         .select("mission", "set_no", "species",
                 F.coalesce("total_number", F.lit(0.0)).alias("n"),
                 F.coalesce("total_weight", F.lit(0.0)).alias("w")))
    c = deal(c, tasks, "mission", "set_no").groupBy("mission", "set_no", "species") \
        .agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    return c.join(valid.hint("shuffle_hash"), ["mission", "set_no"]) \
        .select("mission", "set_no", "year", "stratum", "tow_dist", "species", "n", "w")


def _standardize(sums: DataFrame, tow: float) -> DataFrame:
    scale = F.lit(tow) / F.col("tow_dist")
    return sums.select("mission", "set_no", "year", "stratum", "species",
                       (F.col("n") * scale).alias("abundance"),
                       (F.col("w") * scale).alias("biomass"))


def standardized_set_catch(valid: DataFrame, catches: DataFrame,
                           tow: float = K.STANDARD_TOW_NM) -> DataFrame:
    """Catch per valid tow and species, scaled to a standard tow length.

    Tows of zero length are left out; a NULL length gives NULL measures.
    """
    sums = _set_catch_sums(valid.filter(F.col("tow_dist").isNull() | (F.col("tow_dist") != 0)),
                           catches)
    return _standardize(sums, tow)


STANDARDIZED_SET_CATCH_SQL = f"""
WITH v AS ({VALID_TOWS_SQL})
SELECT v.mission, v.set_no, v.year, v.stratum, c.species,
       SUM(COALESCE(c.total_number, 0) * 1.75 / v.tow_dist) AS abundance,
       SUM(COALESCE(c.total_weight, 0) * 1.75 / v.tow_dist) AS biomass
FROM v JOIN catches c ON c.mission = v.mission AND c.set_no = v.set_no
WHERE c.species < 9000 AND (v.tow_dist IS NULL OR v.tow_dist <> 0)
GROUP BY v.mission, v.set_no, v.year, v.stratum, c.species
"""


def correct_set_catch(std: DataFrame, taxa: DataFrame, limit: float = K.OUTLIER_KG,
                      exempt=K.OUTLIER_EXEMPT_SPECIES,
                      default_weight: float = K.DEFAULT_MEAN_WEIGHT_KG,
                      repair_years=K.REPAIR_YEARS) -> DataFrame:
    """Apply the set-catch corrections in order; returns rows with a `reject_reason`.

    1. biomass above `limit` becomes 0 unless the species is exempt;
    2. NULL measures become 0;
    3. zero abundance becomes biomass / mean weight, then zero biomass becomes
       abundance x mean weight (mean weight defaults to `default_weight`);
    4. in `repair_years`, non-finite abundance becomes 1;
    5. rows still non-finite are marked rejected;
    6. zero biomass is floored at 0.01 kg and zero abundance at 1 fish.
    """
    w = F.coalesce(F.col("_mw"), F.lit(default_weight))
    b1 = F.when((F.col("biomass") > limit) & ~F.col("species").isin(*exempt), F.lit(0.0)) \
        .otherwise(F.col("biomass"))
    df = (std.join(taxa.select("species", F.col("mean_weight_kg").alias("_mw")), "species", "left")
          .withColumn("_b", F.coalesce(b1, F.lit(0.0)))
          .withColumn("_a", F.coalesce(F.col("abundance"), F.lit(0.0)))
          .withColumn("_a", F.when(F.col("_a") == 0, ieee_div("_b", w)).otherwise(F.col("_a")))
          .withColumn("_b", F.when(F.col("_b") == 0, F.col("_a") * w).otherwise(F.col("_b")))
          .withColumn("_a", F.when(F.col("year").isin(*repair_years) & ~is_finite("_a"),
                                   F.lit(1.0)).otherwise(F.col("_a"))))
    ok = is_finite("_a") & is_finite("_b")
    a = F.when(F.col("_a") == 0, F.lit(1.0)).otherwise(F.col("_a"))
    b = F.when(F.col("_b") == 0, F.lit(0.01)).otherwise(F.col("_b"))
    return df.select("mission", "set_no", "year", "stratum", "species",
                     a.alias("abundance"), b.alias("biomass"),
                     a.alias("q_abundance"), b.alias("q_biomass"),
                     F.when(~ok, F.lit("non_finite_measure")).alias("reject_reason"))


def corrected_set_catch_with_rejects(valid: DataFrame, catches: DataFrame, taxa: DataFrame,
                                     tow: float = K.STANDARD_TOW_NM, tasks: int | None = None, **kw) -> DataFrame:
    """Corrected set catch plus rejected rows, told apart by `reject_reason`.

    Rejected rows are those still non-finite after the repairs and every
    (tow, species) of a tow recorded with zero distance.
    """
    sums = _set_catch_sums(valid, catches, tasks=tasks)
    zero = F.col("tow_dist") == 0
    kept = correct_set_catch(_standardize(sums.filter(~zero | F.col("tow_dist").isNull()), tow),
                             taxa, **kw)
    no_rate = F.lit(None).cast("double")
    zero_rows = sums.filter(zero).select(
        "mission", "set_no", "year", "stratum", "species",
        *[no_rate.alias(m) for m in MEASURES], F.lit("zero_tow_dist").alias("reject_reason"))
    return kept.unionByName(zero_rows)


def corrected_set_catch(valid: DataFrame, catches: DataFrame, taxa: DataFrame, **kw) -> DataFrame:
    """Corrected set catch without the rejects."""
    return (corrected_set_catch_with_rejects(valid, catches, taxa, **kw)
            .filter(F.col("reject_reason").isNull()).drop("reject_reason"))


CORRECTED_SET_CATCH_SQL = f"""
WITH s AS ({STANDARDIZED_SET_CATCH_SQL}),
a AS (
  SELECT s.*, COALESCE(t.mean_weight_kg, 0.5) AS w,
         COALESCE(CASE WHEN s.biomass > 8000 AND s.species <> 220 THEN 0.0 ELSE s.biomass END, 0.0) AS b2,
         COALESCE(s.abundance, 0.0) AS a2
  FROM s LEFT JOIN taxa t ON t.species = s.species),
b AS (
  SELECT *, CASE WHEN a2 = 0 THEN
              CASE WHEN w <> 0 THEN b2 / w WHEN b2 > 0 THEN 'inf'::DOUBLE
                   WHEN b2 < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END
            ELSE a2 END AS a3
  FROM a),
c AS (SELECT *, CASE WHEN b2 = 0 THEN a3 * w ELSE b2 END AS b3 FROM b),
d AS (SELECT *, CASE WHEN year = 2012 AND NOT isfinite(a3) THEN 1.0 ELSE a3 END AS a4 FROM c)
SELECT mission, set_no, year, stratum, species,
       CASE WHEN a4 = 0 THEN 1.0 ELSE a4 END AS abundance,
       CASE WHEN b3 = 0 THEN 0.01 ELSE b3 END AS biomass,
       CASE WHEN a4 = 0 THEN 1.0 ELSE a4 END AS q_abundance,
       CASE WHEN b3 = 0 THEN 0.01 ELSE b3 END AS q_biomass
FROM d WHERE isfinite(a4) AND isfinite(b3)
"""


def zero_filled_set_catch(corrected: DataFrame, valid: DataFrame) -> DataFrame:
    """Corrected set catch plus a zero row for every valid tow x species caught that year.

    `corrected` must come from the tows of `valid`. Output size is tows x species per year, so use this only
    where the dense form is needed; stratified means do not need it. Zero rows are made from each tow's list of
    species, once tows are dealt over many tasks, and are never moved; the lists of a year are as short as its species.
    """
    tow = ["mission", "set_no", "year", "stratum"]
    caught = corrected.groupBy("year").agg(F.collect_set("species").alias("_caught"))
    found = corrected.groupBy("mission", "set_no").agg(F.collect_set("species").alias("_found"))
    tows = valid.filter(F.col("tow_dist").isNull() | (F.col("tow_dist") != 0)).select(*tow)
    missing = F.array_except("_caught", F.coalesce("_found", F.array().cast("array<int>")))
    zeros = (spread(tows.join(found, ["mission", "set_no"], "left"), "mission", "set_no")
             .join(F.broadcast(caught), "year")
             .select(*tow, F.explode(missing).alias("species"), *[F.lit(0.0).alias(m) for m in MEASURES]))
    observed = corrected.select(*tow, "species", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES])
    return observed.unionByName(zeros)


def tows_by_area(valid: DataFrame, scales=K.AREA_SCALES) -> DataFrame:
    """Each valid tow labelled with its area at each spatial scale (NULL if unassigned)."""
    return (valid.select("mission", "set_no", "year", "stratum",
                         F.explode(scale_areas(F.col("stratum"), scales)).alias("_sa"))
            .select("mission", "set_no", "year", "stratum", "_sa.scale", "_sa.area"))


def trawlable_units(strata: DataFrame, start_year: int = K.FIRST_SERIES_YEAR,
                    end_year: int = 2022, tow: float = K.STANDARD_TOW_NM) -> DataFrame:
    """Standard tows that would cover each stratum, per year, for the net width in use."""
    width = F.when(F.col("year") < K.NET_CHANGE_YEAR, F.lit(K.NET_WIDTH_FT_OLD)) \
        .otherwise(F.lit(K.NET_WIDTH_FT_NEW))
    return (strata.select(trimmed_stratum_int("stratum").alias("stratum"), "surface_nm2")
            .filter(F.col("stratum").isNotNull() & F.col("surface_nm2").isNotNull())
            .select("stratum", "surface_nm2",
                    F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year"))
            .select("stratum", "year",
                    (F.col("surface_nm2") / ((width / K.FEET_PER_NM) * tow)).alias("units")))


def sets_per_stratum(valid: DataFrame) -> DataFrame:
    """Number of usable valid tows per (year, stratum): the divisor of stratified means."""
    return (valid.filter(F.col("tow_dist").isNull() | (F.col("tow_dist") != 0))
            .groupBy("year", "stratum").agg(F.count(F.lit(1)).alias("n_sets")))


def stratum_means(corrected: DataFrame, valid: DataFrame, first_year: int = K.FIRST_SERIES_YEAR,
                  measures=("abundance", "biomass"), by=()) -> DataFrame:
    """Mean catch per tow by year, stratum and species, counting tows without the species.

    `by` adds keys such as length; the divisor is still the stratum's tow count.
    """
    keys = ["year", "stratum", "species", *by]
    sums = (corrected.filter(F.col("year") >= first_year)
            .groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]))
    return (sums.join(sets_per_stratum(valid), ["year", "stratum"])
            .select(*keys, "n_sets",
                    *[(F.col(m) / F.col("n_sets")).alias(f"mean_{m}") for m in measures]))


STRATUM_MEANS_SQL = f"""
WITH v AS ({VALID_TOWS_SQL}),
z AS ({CORRECTED_SET_CATCH_SQL}),
n AS (SELECT year, stratum, COUNT(*) AS n_sets FROM v
      WHERE tow_dist IS NULL OR tow_dist <> 0 GROUP BY year, stratum)
SELECT z.year, z.stratum, z.species, n.n_sets,
       SUM(z.abundance) / n.n_sets AS mean_abundance,
       SUM(z.biomass) / n.n_sets AS mean_biomass
FROM z JOIN n ON n.year = z.year AND n.stratum = z.stratum
WHERE z.year >= 1970
GROUP BY z.year, z.stratum, z.species, n.n_sets
"""


def stratum_totals(means: DataFrame, units: DataFrame, measures=("abundance", "biomass"),
                   by=(), keep="nonzero") -> DataFrame:
    """Mean catch per tow expanded by trawlable units; keep biomass != 0 (or > 0)."""
    keys = ["year", "stratum", "species", *by]
    out = (means.join(units, ["stratum", "year"])
           .select(*keys, *[(F.col(f"mean_{m}") * F.col("units")).alias(f"total_{m}")
                            for m in measures]))
    bio = F.col("total_biomass") if "biomass" in measures else F.col(f"total_{measures[-1]}")
    return out.filter(bio > 0 if keep == "positive" else bio != 0)


STRATUM_TOTALS_SQL = f"""
WITH m AS ({STRATUM_MEANS_SQL}),
u AS (SELECT TRY_CAST(trim(stratum) AS INTEGER) AS stratum, y.year::INTEGER AS year,
             surface_nm2 / (((CASE WHEN y.year < 1982 THEN 35.0 ELSE 41.0 END) / 6080.2) * 1.75) AS units
      FROM strata, range(1970, 2023) y(year)
      WHERE TRY_CAST(trim(stratum) AS INTEGER) IS NOT NULL AND surface_nm2 IS NOT NULL)
SELECT m.year, m.stratum, m.species, m.mean_abundance * u.units AS total_abundance,
       m.mean_biomass * u.units AS total_biomass
FROM m JOIN u ON u.stratum = m.stratum AND u.year = m.year
WHERE m.mean_biomass * u.units <> 0
"""

TRAWLABLE_UNITS_SQL = """
SELECT TRY_CAST(trim(stratum) AS INTEGER) AS stratum, y.year::INTEGER AS year,
       surface_nm2 / (((CASE WHEN y.year < 1982 THEN 35.0 ELSE 41.0 END) / 6080.2) * 1.75) AS units
FROM strata, range(1970, 2023) y(year)
WHERE TRY_CAST(trim(stratum) AS INTEGER) IS NOT NULL AND surface_nm2 IS NOT NULL
"""


def areas_from_strata(df: DataFrame, scales=K.AREA_SCALES) -> DataFrame:
    """Add (scale, area) by exploding each row over the scales; rows with no area drop."""
    return (df.withColumn("_sa", F.explode(scale_areas(F.col("stratum"), scales)))
            .select("*", "_sa.scale", "_sa.area").drop("_sa")
            .filter(F.col("area").isNotNull()))


def stratified_by_area(totals: DataFrame, scales=K.AREA_SCALES, by=(),
                       measures=("biomass", "abundance")) -> DataFrame:
    """Sum stratum totals per (scale, area, year, species[, by]); unassigned strata add nothing."""
    keys = ["scale", "area", "year", "species", *by]
    return (areas_from_strata(totals, scales).groupBy(*keys)
            .agg(*[F.sum(f"total_{m}").alias(m) for m in measures]))


def biomass_standard_errors(corrected: DataFrame, valid: DataFrame, units: DataFrame, scale: str = "nafo",
                            first_year: int = K.FIRST_SERIES_YEAR) -> DataFrame:
    """Stratified biomass per area, year and species with its standard error.

    Tows without the species count as 0 but aren't written out: a stratum's squared deviations follow
    from the mean and variance of the tows that have it. A stratum with a single tow (n_single)
    adds to the biomass, not to the error.
    """
    sampled = sets_per_stratum(valid).filter(F.col("year") >= first_year).join(units, ["stratum", "year"])
    strata = areas_from_strata(sampled, (scale,)).groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("n_strata"), F.count_if(F.col("n_sets") == 1).alias("n_single"))
    caught = corrected.groupBy("year", "stratum", "species").agg(
        F.count("biomass").alias("_k"), F.avg("biomass").alias("_m"), F.var_pop("biomass").alias("_v"))
    n, k, m = F.col("n_sets"), F.col("_k"), F.col("_m")
    squares = k * F.col("_v") + k * (n - k) / n * m * m
    parts = caught.join(sampled, ["year", "stratum"]).select(
        "year", "stratum", "species", (F.col("units") * k * m / n).alias("biomass"),
        F.when(n >= 2, F.col("units") * F.col("units") * squares / (F.greatest(n - 1, F.lit(1)) * n)).alias("_var"))
    sums = areas_from_strata(parts, (scale,)).groupBy("area", "year", "species").agg(
        F.sum("biomass").alias("biomass"), F.sum("_var").alias("_var")).filter("biomass <> 0")
    se = F.when(F.col("n_strata") > F.col("n_single"), F.sqrt(F.coalesce("_var", F.lit(0.0))))
    return sums.join(strata, ["area", "year"]).select(
        "area", "year", "species", "biomass", se.alias("se"), (se / F.col("biomass")).alias("cv"), "n_strata", "n_single")


_NAFO_CASE = """CASE WHEN stratum BETWEEN 440 AND 442 THEN '4VN'
  WHEN stratum BETWEEN 443 AND 452 THEN '4VS' WHEN stratum BETWEEN 453 AND 466 THEN '4W'
  WHEN stratum BETWEEN 470 AND 478 OR stratum BETWEEN 480 AND 485 OR stratum BETWEEN 490 AND 495
  THEN '4X' END"""

STRATIFIED_BIOMASS_BY_AREA_SQL = f"""
WITH t AS ({STRATUM_TOTALS_SQL}),
l AS (SELECT *, {_NAFO_CASE} AS nafo FROM t),
s AS (
  SELECT 'strat' AS scale, CAST(stratum AS VARCHAR) AS area, year, species, total_biomass, total_abundance FROM l
  UNION ALL SELECT 'nafo', nafo, year, species, total_biomass, total_abundance FROM l
  UNION ALL SELECT 'esswss', CASE WHEN nafo = '4X' THEN 'WSS' WHEN nafo IS NOT NULL THEN 'ESS' END,
                   year, species, total_biomass, total_abundance FROM l
  UNION ALL SELECT 'shelf', CASE WHEN nafo IS NOT NULL THEN 'SHELF' END, year, species,
                   total_biomass, total_abundance FROM l)
SELECT scale, area, year, species, SUM(total_biomass) AS biomass, SUM(total_abundance) AS abundance
FROM s WHERE area IS NOT NULL GROUP BY scale, area, year, species
"""

TOWS_BY_AREA_SQL = f"""
WITH v AS ({VALID_TOWS_SQL}), l AS (SELECT *, {_NAFO_CASE} AS nafo FROM v)
SELECT mission, set_no, year, stratum, 'strat' AS scale, CAST(stratum AS VARCHAR) AS area FROM l
UNION ALL SELECT mission, set_no, year, stratum, 'nafo', nafo FROM l
UNION ALL SELECT mission, set_no, year, stratum, 'esswss',
                 CASE WHEN nafo = '4X' THEN 'WSS' WHEN nafo IS NOT NULL THEN 'ESS' END FROM l
UNION ALL SELECT mission, set_no, year, stratum, 'shelf', CASE WHEN nafo IS NOT NULL THEN 'SHELF' END FROM l
"""

ZERO_FILLED_SET_CATCH_SQL = f"""
WITH v AS ({VALID_TOWS_SQL}), z AS ({CORRECTED_SET_CATCH_SQL}),
sy AS (SELECT DISTINCT year, species FROM z),
g AS (SELECT v.mission, v.set_no, v.year, v.stratum, sy.species FROM v JOIN sy ON sy.year = v.year
      WHERE v.tow_dist IS NULL OR v.tow_dist <> 0)
SELECT g.*, COALESCE(z.abundance, 0.0) AS abundance, COALESCE(z.biomass, 0.0) AS biomass,
       COALESCE(z.q_abundance, 0.0) AS q_abundance, COALESCE(z.q_biomass, 0.0) AS q_biomass
FROM g LEFT JOIN z ON z.mission = g.mission AND z.set_no = g.set_no AND z.species = g.species
"""

BIOMASS_STANDARD_ERRORS_SQL = f"""
WITH z AS ({ZERO_FILLED_SET_CATCH_SQL}), u AS ({TRAWLABLE_UNITS_SQL}),
s AS (SELECT z.year, z.stratum, z.species, u.units, COUNT(*) AS n, AVG(z.biomass) AS m, var_samp(z.biomass) AS v
      FROM z JOIN u ON u.year = z.year AND u.stratum = z.stratum WHERE z.year >= 1970
      GROUP BY z.year, z.stratum, z.species, u.units),
l AS (SELECT *, {_NAFO_CASE} AS area FROM s),
e AS (SELECT area, year, species, SUM(units * m) AS biomass, sqrt(SUM(units * units * v / n) FILTER (n >= 2)) AS se,
             COUNT(*) AS n_strata, COUNT(*) FILTER (n = 1) AS n_single
      FROM l WHERE area IS NOT NULL GROUP BY area, year, species)
SELECT area, year, species, biomass, se, se / biomass AS cv, n_strata, n_single FROM e WHERE biomass <> 0
"""
