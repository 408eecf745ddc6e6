"""Ecosystem indicators per (area, year) from stratified survey and landings tables.

Inputs are already aggregated to (area, year, species), so every indicator is
a single grouped aggregate after a broadcast join to the species lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import constants as K
from shelfwatch.functions.columns import safe_div
from shelfwatch.operators.landings import LANDINGS_TABLE_SQL
from shelfwatch.operators.survey import (CORRECTED_SET_CATCH_SQL, STRATIFIED_BIOMASS_BY_AREA_SQL, STRATUM_MEANS_SQL,
                                         TRAWLABLE_UNITS_SQL)

ALL = "ALL"


def _by_group(df: DataFrame, taxa: DataFrame, value: str, out: str) -> DataFrame:
    guild = taxa.select("species", "guild")
    return (df.join(guild, "species", "left")
            .select("area", "year", value, F.explode(F.array(F.lit(ALL), F.col("guild"))).alias("grp"))
            .filter(F.col("grp").isNotNull())
            .groupBy("area", "year", "grp").agg(F.sum(value).alias(out)))


def group_biomass(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """Survey biomass per (area, year, guild), plus ALL species."""
    return _by_group(survey, taxa, "biomass", "biomass")


def group_landings(landings: DataFrame, taxa: DataFrame) -> DataFrame:
    """Landings (t) per (area, year, guild), plus ALL species."""
    return _by_group(landings, taxa, "catch_t", "catch_t")


def fishing_pressure(group_land: DataFrame, group_bio: DataFrame, kg_per_t: float = 1000.0) -> DataFrame:
    """Landings over survey biomass per (area, year, group), both in kilograms."""
    return (group_land.join(group_bio, ["area", "year", "grp"])
            .select("area", "year", "grp",
                    safe_div(F.col("catch_t") * kg_per_t, F.col("biomass")).alias("pressure")))


def _diversity_moments(species_rows: DataFrame, by=("area", "year"), weight: str = "abundance") -> DataFrame:
    pos = species_rows.filter(F.col(weight) > 0)
    return pos.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_species"),
        F.sum(weight).alias("_n"),
        F.sum(F.col(weight) * F.log(F.col(weight))).alias("_nlogn"))


def shannon_diversity(species_rows: DataFrame, by=("area", "year"), weight: str = "abundance") -> DataFrame:
    """H = -sum p ln p over species with `weight` > 0, as ln N - sum(n ln n) / N, per `by`."""
    m = _diversity_moments(species_rows, by, weight)
    return m.select(*by, "n_species",
                    (F.log("_n") - F.col("_nlogn") / F.col("_n")).alias("h"))


def margalef_richness(survey: DataFrame) -> DataFrame:
    """(S - 1) / ln N over species with abundance > 0; NULL when N <= 1."""
    m = _diversity_moments(survey)
    return m.select("area", "year",
                    F.when(F.col("_n") > 1, (F.col("n_species") - 1) / F.log("_n")).alias("richness"))


def heip_evenness(shannon: DataFrame) -> DataFrame:
    """(exp(H) - 1) / (S - 1); NULL with fewer than two species."""
    return shannon.select("area", "year",
                          F.when(F.col("n_species") >= 2,
                                 (F.exp("h") - 1) / (F.col("n_species") - 1)).alias("evenness"))


def _weighted_mean(value: str, weight: str, cond=None) -> F.Column:
    ok = F.col(value).isNotNull() & F.col(weight).isNotNull()
    if cond is not None:
        ok = ok & cond
    num = F.sum(F.when(ok, F.col(weight) * F.col(value)))
    den = F.sum(F.when(ok, F.col(weight)))
    return safe_div(num, den)


def community_trait_means(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """Biomass-weighted mean trophic level and lifespan per (area, year)."""
    traits = taxa.select("species", "trophic_level", "lifespan_yr")
    return (survey.join(traits, "species", "left").groupBy("area", "year")
            .agg(_weighted_mean("trophic_level", "biomass").alias("trophic_level"),
                 _weighted_mean("lifespan_yr", "biomass").alias("lifespan")))


def landings_trophic_level(landings: DataFrame, taxa: DataFrame, min_tl: float = 3.25) -> DataFrame:
    """Landings-weighted mean trophic level, over all species and over TL >= min_tl."""
    traits = taxa.select("species", "trophic_level")
    rows = landings.join(traits, "species").filter(
        F.col("catch_t").isNotNull() & F.col("trophic_level").isNotNull())
    return rows.groupBy("area", "year").agg(
        _weighted_mean("trophic_level", "catch_t").alias("mtl"),
        _weighted_mean("trophic_level", "catch_t", F.col("trophic_level") >= min_tl).alias("mtl_325"))


def biomass_ratio(group_bio: DataFrame, num: str = "invertebrate", den: str = "groundfish") -> DataFrame:
    """Ratio of two groups' biomass per (area, year) where both exist; NULL for a zero denominator."""
    a = group_bio.filter(F.col("grp") == num).select("area", "year", F.col("biomass").alias("_num"))
    b = group_bio.filter(F.col("grp") == den).select("area", "year", F.col("biomass").alias("_den"))
    return a.join(b, ["area", "year"]).select("area", "year", safe_div("_num", "_den").alias("ratio"))


def target_species_count(landings: DataFrame) -> DataFrame:
    """Distinct species with positive landings per (area, year)."""
    return landings.groupBy("area", "year").agg(
        F.count_distinct(F.when(F.col("catch_t") > 0, F.col("species"))).alias("n_species"))


def long_term_means(series: DataFrame, value: str = "biomass", key: str = "grp",
                    strict: bool = False) -> DataFrame:
    """Mean of each (area, key) series over its years; strict gives NULL if a year is missing."""
    out = series.groupBy("area", key).agg(F.count(F.lit(1)).alias("n_years"),
                                          F.avg(value).alias("mean"))
    if not strict:
        return out
    span = series.groupBy("area").agg((F.max("year") - F.min("year") + 1).alias("_span"))
    return (out.join(span, "area")
            .select("area", key, "n_years",
                    F.when(F.col("n_years") == F.col("_span"), F.col("mean")).alias("mean")))


def distribution_shift(corrected: DataFrame, sets: DataFrame, units: DataFrame, tows: DataFrame,
                       first_year: int = K.FIRST_SERIES_YEAR) -> DataFrame:
    """Change per decade of each species' biomass-weighted position, depth and temperature.

    A tow weighs as much as the biomass that it stands for in its stratum: its catch times the
    stratum's trawlable units, over the number of `sets` there. Strata without units are left out.
    """
    columns = {"lat": "lat", "lon": "lon", "depth_m": "depth", "bottom_temp": "temp"}
    places = tows.dropDuplicates(["mission", "set_no"]).select("mission", "set_no", *columns)
    rows = (corrected.filter(F.col("year") >= first_year)
            .select("mission", "set_no", "year", "stratum", "species", "biomass")
            .join(sets.join(units, ["year", "stratum"]), ["year", "stratum"])
            .withColumn("_w", F.col("biomass") * F.col("units") / F.col("n_sets"))
            .join(places, ["mission", "set_no"]))
    yearly = rows.groupBy("species", "year").agg(*[_weighted_mean(c, "_w").alias(c) for c in columns])
    return yearly.groupBy("species").agg(
        F.count(F.lit(1)).alias("n_years"),
        *[(F.regr_slope(F.col(c), F.col("year").cast("double")) * 10).alias(f"{name}_per_decade")
          for c, name in columns.items()])


def large_fish_indicator(by_length: DataFrame, cutoff: int = 60) -> DataFrame:
    """Share of biomass in fish longer than `cutoff` cm; placeholder lengths (-99) excluded."""
    rows = by_length.filter(F.col("length") > 0)
    return rows.groupBy("area", "year").agg(
        safe_div(F.sum(F.when(F.col("length") > cutoff, F.col("biomass")).otherwise(0.0)),
                 F.sum("biomass")).alias("lfi"))


def mean_length(by_length: DataFrame) -> DataFrame:
    """Abundance-weighted mean length; placeholder lengths (-99) excluded."""
    rows = by_length.filter(F.col("length") > 0)
    return rows.groupBy("area", "year").agg(_weighted_mean("length", "abundance").alias("mean_length"))


def community_condition(by_length: DataFrame, lw_fits: DataFrame, taxa: DataFrame) -> DataFrame:
    """Abundance-weighted Fulton condition K = 100 W / L^3 per guild, area and year.

    W (g) at length comes from the species' length-weight fit for that year.
    """
    fits = lw_fits.filter(F.col("a").isNotNull() & F.col("b").isNotNull()) \
        .select("species", "year", "a", "b")
    guild = taxa.select("species", "guild")
    rows = (by_length.filter(F.col("length") > 0).join(fits, ["species", "year"])
            .join(guild, "species").filter(F.col("guild").isNotNull())
            .withColumn("k", 100.0 * F.exp(F.col("a") + (F.col("b") - 3.0) * F.log("length"))))
    return rows.groupBy("area", "year", F.col("guild").alias("grp")).agg(
        _weighted_mean("k", "abundance").alias("condition"))



SURVEY_NAFO_SQL = f"SELECT * FROM ({STRATIFIED_BIOMASS_BY_AREA_SQL}) WHERE scale = 'nafo'"
LANDINGS_NAFO_SQL = f"SELECT * FROM ({LANDINGS_TABLE_SQL}) WHERE scale = 'nafo'"

GROUP_BIOMASS_SQL = f"""
WITH j AS (SELECT s.area, s.year, s.biomass, t.guild FROM ({SURVEY_NAFO_SQL}) s
           LEFT JOIN taxa t ON t.species = s.species)
SELECT area, year, 'ALL' AS grp, SUM(biomass) AS biomass FROM j GROUP BY area, year
UNION ALL
SELECT area, year, guild, SUM(biomass) FROM j WHERE guild IS NOT NULL GROUP BY area, year, guild
"""

GROUP_LANDINGS_SQL = f"""
WITH j AS (SELECT s.area, s.year, s.catch_t, t.guild FROM ({LANDINGS_NAFO_SQL}) s
           LEFT JOIN taxa t ON t.species = s.species)
SELECT area, year, 'ALL' AS grp, SUM(catch_t) AS catch_t FROM j GROUP BY area, year
UNION ALL
SELECT area, year, guild, SUM(catch_t) FROM j WHERE guild IS NOT NULL GROUP BY area, year, guild
"""

FISHING_PRESSURE_SQL = f"""
SELECT l.area, l.year, l.grp,
       CASE WHEN b.biomass <> 0 THEN l.catch_t * 1000 / b.biomass END AS pressure
FROM ({GROUP_LANDINGS_SQL}) l JOIN ({GROUP_BIOMASS_SQL}) b
  ON b.area = l.area AND b.year = l.year AND b.grp = l.grp
"""

SHANNON_DIVERSITY_SQL = f"""
WITH s AS (SELECT area, year, species, abundance,
                  abundance / SUM(abundance) OVER (PARTITION BY area, year) AS p
           FROM ({SURVEY_NAFO_SQL}) WHERE abundance > 0)
SELECT area, year, COUNT(*) AS n_species, -SUM(p * ln(p)) AS h FROM s GROUP BY area, year
"""

MARGALEF_RICHNESS_SQL = f"""
SELECT area, year,
       CASE WHEN SUM(abundance) > 1 THEN (COUNT(*) - 1) / ln(SUM(abundance)) END AS richness
FROM ({SURVEY_NAFO_SQL}) WHERE abundance > 0 GROUP BY area, year
"""

HEIP_EVENNESS_SQL = f"""
SELECT area, year, CASE WHEN n_species >= 2 THEN (exp(h) - 1) / (n_species - 1) END AS evenness
FROM ({SHANNON_DIVERSITY_SQL})
"""

COMMUNITY_TROPHIC_LEVEL_SQL = f"""
SELECT s.area, s.year,
  CASE WHEN SUM(CASE WHEN t.trophic_level IS NOT NULL THEN s.biomass END) <> 0 THEN
    SUM(CASE WHEN t.trophic_level IS NOT NULL THEN s.biomass * t.trophic_level END)
    / SUM(CASE WHEN t.trophic_level IS NOT NULL THEN s.biomass END) END AS trophic_level,
  CASE WHEN SUM(CASE WHEN t.lifespan_yr IS NOT NULL THEN s.biomass END) <> 0 THEN
    SUM(CASE WHEN t.lifespan_yr IS NOT NULL THEN s.biomass * t.lifespan_yr END)
    / SUM(CASE WHEN t.lifespan_yr IS NOT NULL THEN s.biomass END) END AS lifespan
FROM ({SURVEY_NAFO_SQL}) s LEFT JOIN taxa t ON t.species = s.species
GROUP BY s.area, s.year
"""

LANDINGS_TROPHIC_LEVEL_SQL = f"""
SELECT l.area, l.year,
  CASE WHEN SUM(l.catch_t) <> 0 THEN SUM(l.catch_t * t.trophic_level) / SUM(l.catch_t) END AS mtl,
  CASE WHEN SUM(CASE WHEN t.trophic_level >= 3.25 THEN l.catch_t END) <> 0 THEN
    SUM(CASE WHEN t.trophic_level >= 3.25 THEN l.catch_t * t.trophic_level END)
    / SUM(CASE WHEN t.trophic_level >= 3.25 THEN l.catch_t END) END AS mtl_325
FROM ({LANDINGS_NAFO_SQL}) l JOIN taxa t ON t.species = l.species
WHERE l.catch_t IS NOT NULL AND t.trophic_level IS NOT NULL
GROUP BY l.area, l.year
"""

BIOMASS_RATIO_SQL = f"""
WITH g AS ({GROUP_BIOMASS_SQL})
SELECT a.area, a.year, CASE WHEN b.biomass <> 0 THEN a.biomass / b.biomass END AS ratio
FROM g a JOIN g b ON b.area = a.area AND b.year = a.year
WHERE a.grp = 'invertebrate' AND b.grp = 'groundfish'
"""

TARGET_SPECIES_COUNT_SQL = f"""
SELECT area, year, COUNT(DISTINCT CASE WHEN catch_t > 0 THEN species END) AS n_species
FROM ({LANDINGS_NAFO_SQL}) GROUP BY area, year
"""

LONG_TERM_MEANS_SQL = f"""
SELECT area, grp, COUNT(*) AS n_years, AVG(biomass) AS mean FROM ({GROUP_BIOMASS_SQL})
GROUP BY area, grp
"""

DISTRIBUTION_SHIFT_SQL = f"""
WITH z AS ({CORRECTED_SET_CATCH_SQL}), u AS ({TRAWLABLE_UNITS_SQL}),
m AS (SELECT DISTINCT year, stratum, n_sets FROM ({STRATUM_MEANS_SQL})),
t AS (SELECT DISTINCT ON (mission, set_no) mission, set_no, lat, lon, depth_m, bottom_temp FROM tows),
w AS (SELECT z.species, z.year, z.biomass * u.units / m.n_sets AS w, t.lat, t.lon, t.depth_m, t.bottom_temp
      FROM z JOIN m ON m.year = z.year AND m.stratum = z.stratum JOIN u ON u.year = z.year AND u.stratum = z.stratum
      JOIN t ON t.mission = z.mission AND t.set_no = z.set_no WHERE z.year >= 1970),
y AS (SELECT species, year,
             SUM(w * lat) / NULLIF(SUM(w) FILTER (lat IS NOT NULL), 0) AS lat,
             SUM(w * lon) / NULLIF(SUM(w) FILTER (lon IS NOT NULL), 0) AS lon,
             SUM(w * depth_m) / NULLIF(SUM(w) FILTER (depth_m IS NOT NULL), 0) AS depth,
             SUM(w * bottom_temp) / NULLIF(SUM(w) FILTER (bottom_temp IS NOT NULL), 0) AS temp
      FROM w GROUP BY species, year)
SELECT species, COUNT(*) AS n_years, CASE WHEN COUNT(lat) > 1 THEN regr_slope(lat, year) * 10 END AS lat_per_decade,
       CASE WHEN COUNT(lon) > 1 THEN regr_slope(lon, year) * 10 END AS lon_per_decade,
       CASE WHEN COUNT(depth) > 1 THEN regr_slope(depth, year) * 10 END AS depth_per_decade,
       CASE WHEN COUNT(temp) > 1 THEN regr_slope(temp, year) * 10 END AS temp_per_decade
FROM y GROUP BY species
"""
