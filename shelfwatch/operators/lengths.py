"""Length-based survey estimates: numbers, catchability, weights and biomass at length.

Numbers at length are kept sparse (only lengths that were measured). The
dense tow x length grid is available as `length_grid` for consumers that need
it, but the stratified means divide sparse sums by tow counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import constants as K
from shelfwatch.functions.columns import (logistic_coefficients, logistic_q, scale_areas, signif,
                                          trimmed_stratum_int, vessel_factor)
from shelfwatch.operators.survey import CORRECTED_SET_CATCH_SQL
from shelfwatch.sources.stages import deal, spread

MAX_LENGTH = 500
TOW = ["mission", "set_no"]


def summer_unit_tows(tows: DataFrame, strata: DataFrame, unit: str = K.SURVEY_UNIT,
                     months=K.SUMMER_MONTHS) -> DataFrame:
    """Distinct summer tows in strata of the management unit, any set type or year."""
    reg = strata.filter(F.col("unit") == unit).select(F.col("stratum").alias("_reg")).distinct()
    t = (tows.filter(F.month("tow_date").isin(*months))
         .select("mission", "set_no", "tow_date", "set_type", "tow_dist", F.trim("stratum").alias("_st")))
    return (t.join(reg, t["_st"] == reg["_reg"], "left_semi")
            .select("mission", "set_no", F.year("tow_date").alias("year"), "set_type", "tow_dist",
                    trimmed_stratum_int("_st").alias("stratum"))
            .dropDuplicates(["mission", "set_no"]))


def measured_fish(specimens: DataFrame, unit_tows: DataFrame, by: list[str], tasks: int | None = None) -> DataFrame:
    """Number of distinct measured fish per `by` (species, or species and year)."""
    # Fish of a tow stay together, so that tows are joined and copies dropped where they lie.
    fish = deal(specimens.select(*TOW, "species", "fish_no"), tasks, *TOW) \
        .join(unit_tows.select(*TOW, *[c for c in by if c != "species"]).hint("shuffle_hash"), TOW).distinct()
    return fish.groupBy(*by).agg(F.count(F.lit(1)).alias("n_fish"))


def eligible_species(specimens: DataFrame, unit_tows: DataFrame, more_than: int = 30, tasks: int | None = None) -> DataFrame:
    """Species with more than `more_than` distinct measured fish over all years."""
    return measured_fish(specimens, unit_tows, ["species"], tasks).filter(F.col("n_fish") > more_than)


def gated_species(summary: DataFrame, specimens: DataFrame, unit_tows: DataFrame, more_than: int = 30) -> DataFrame:
    """The species of `eligible_species`, without moving the fish of common ones.

    A species measured in more than `more_than` tows of `summary_of_tows` has at least as many fish. Tows are told apart by
    a short hash, which can only lower their number. Fish are counted for the other species alone.
    """
    tow = F.pmod(F.xxhash64(*TOW), F.lit(32 * (more_than + 1))).alias("_tow")
    common = (summary.select("species", tow).distinct().groupBy("species").agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > more_than).select("species"))
    rare = specimens.join(F.broadcast(common), "species", "left_anti")
    return common.unionByName(eligible_species(rare, unit_tows, more_than).select("species"))


ELIGIBLE_SPECIES_SQL = """
WITH t AS (SELECT DISTINCT mission, set_no FROM tows
           WHERE month(tow_date) IN (6, 7, 8)
             AND trim(stratum) IN (SELECT stratum FROM strata WHERE unit = '4VWX'))
SELECT s.species, COUNT(DISTINCT (s.mission, s.set_no, s.fish_no)) AS n_fish
FROM specimens s JOIN t ON t.mission = s.mission AND t.set_no = s.set_no
GROUP BY s.species HAVING COUNT(DISTINCT (s.mission, s.set_no, s.fish_no)) > 30
"""


def length_tows(unit_tows: DataFrame) -> DataFrame:
    """Standard summer tows with a usable distance: the tows of numbers at length."""
    return unit_tows.filter((F.col("set_type") == 1) & F.col("tow_dist").isNotNull()
                            & (F.col("tow_dist") != 0))


def subsample_ratio(catches: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sum over distinct (total, sample) weight pairs of total / sample (1 when unusable)."""
    pairs = deal(catches.select("mission", "set_no", "species", "total_weight", "sample_weight"), tasks, *TOW).distinct()
    ok = (F.col("total_weight").isNotNull() & F.col("sample_weight").isNotNull()
          & (F.col("total_weight") != 0) & (F.col("sample_weight") != 0))
    r = F.when(ok, F.col("total_weight") / F.col("sample_weight")).otherwise(F.lit(1.0))
    return pairs.groupBy("mission", "set_no", "species").agg(F.sum(r).alias("ratio"))


def with_ratios(tows: DataFrame, catches: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add `ratios` to tows: the subsample ratio of each species caught, so that one join by tow brings them all.

    Tows are few beside their fish: a task keeps its tows in a hash table and needn't sort the fish.
    """
    ratios = subsample_ratio(catches, tasks).filter("species is not null").groupBy(*TOW) \
        .agg(F.map_from_entries(F.collect_list(F.struct("species", "ratio"))).alias("ratios"))
    return tows.join(ratios, TOW, "left").hint("shuffle_hash")


def _standardized(rows: DataFrame, count: str, tow: float) -> DataFrame:
    """Numbers at length from rows with the tow's distance and `ratios`, and a count of fish per species and length."""
    ratio = F.coalesce(F.col("ratios")[F.col("species")], F.lit(1.0))
    return rows.select("mission", "set_no", "year", "stratum", "species", "length",
                       (F.col(count) * F.lit(tow) / F.col("tow_dist") * ratio).alias("abundance")).filter("abundance > 0")


def numbers_at_length(tows: DataFrame, catches: DataFrame, specimens: DataFrame, tow: float = K.STANDARD_TOW_NM,
                      max_length: int = MAX_LENGTH, tasks: int | None = None) -> DataFrame:
    """Standardised numbers per tow, species and 1 cm length, expanded by the subsample ratio.

    Specimens are moved once, by tow: counting them and joining tows and catches need no other shuffle of them.
    """
    fish = specimens.filter(F.col("length_cm").between(1, max_length)) \
        .select(*TOW, "species", F.col("length_cm").alias("length"), "count")
    counts = (deal(fish, tasks, *TOW)
              .groupBy(*TOW, "species", "length").agg(F.sum(F.coalesce("count", F.lit(0.0))).alias("_c")))
    t = with_ratios(tows.select(*TOW, "year", "stratum", "tow_dist"), catches, tasks)
    return _standardized(counts.join(t, TOW), "_c", tow)


_LENGTH_TOWS_SQL = """
SELECT DISTINCT mission, set_no, CAST(year(tow_date) AS INTEGER) AS year,
       TRY_CAST(trim(stratum) AS INTEGER) AS stratum, tow_dist FROM tows
WHERE month(tow_date) IN (6, 7, 8) AND set_type = 1 AND tow_dist IS NOT NULL AND tow_dist <> 0
  AND trim(stratum) IN (SELECT stratum FROM strata WHERE unit = '4VWX')
"""

NUMBERS_AT_LENGTH_SQL = f"""
WITH t AS ({_LENGTH_TOWS_SQL}),
c AS (SELECT mission, set_no, species, length_cm AS length, SUM(COALESCE(count, 0)) AS c
      FROM specimens WHERE length_cm BETWEEN 1 AND 500 GROUP BY ALL),
r AS (SELECT mission, set_no, species,
             SUM(CASE WHEN total_weight IS NULL OR sample_weight IS NULL OR total_weight = 0
                       OR sample_weight = 0 THEN 1.0 ELSE total_weight / sample_weight END) AS ratio
      FROM (SELECT DISTINCT mission, set_no, species, total_weight, sample_weight FROM catches)
      GROUP BY ALL),
a AS (SELECT t.mission, t.set_no, t.year, t.stratum, c.species, c.length,
             c.c * 1.75 / t.tow_dist * COALESCE(r.ratio, 1.0) AS abundance
      FROM c JOIN t ON t.mission = c.mission AND t.set_no = c.set_no
      LEFT JOIN r ON r.mission = c.mission AND r.set_no = c.set_no AND r.species = c.species)
SELECT * FROM a WHERE abundance > 0
"""


def length_grid(tows_for_lengths: DataFrame, longest: DataFrame, cap: int = MAX_LENGTH) -> DataFrame:
    """Every tow x lengths 1..min(cap, longest + 1) for each species seen that year.

    This is the dense form: its size is tows x species x lengths per year. Each tow makes thousands of rows, so
    tows are dealt over all tasks and never moved after; `longest` holds one row per species and year.
    """
    top = F.least(F.col("longest") + 1, F.lit(cap))
    return (spread(tows_for_lengths.select("mission", "set_no", "year"))
            .join(F.broadcast(longest.filter(F.col("longest") >= 0)), "year")
            .select("mission", "set_no", "year", "species",
                    F.explode(F.sequence(F.lit(1), top)).alias("length")))


LENGTH_GRID_SQL = f"""
WITH t AS ({_LENGTH_TOWS_SQL}),
m AS (SELECT s.species, CAST(year(w.tow_date) AS INTEGER) AS year, MAX(s.length_cm) AS longest
      FROM specimens s JOIN (SELECT DISTINCT mission, set_no, tow_date FROM tows
                             WHERE month(tow_date) IN (6, 7, 8) AND set_type = 1) w
        ON w.mission = s.mission AND w.set_no = s.set_no
      WHERE s.length_cm IS NOT NULL GROUP BY ALL)
SELECT t.mission, t.set_no, t.year, m.species, g.length::INTEGER AS length
FROM t JOIN m ON m.year = t.year, range(1, LEAST(m.longest + 1, 500) + 1) g(length)
WHERE m.longest >= 0
"""


def catchability_rules(taxa: DataFrame, groups=None) -> DataFrame:
    """Classify each species' catchability row: constant, logistic group, or no rule."""
    groups = groups or K.CATCHABILITY_GROUPS
    no_group = F.col("fun_group").isNull() | (F.col("fun_group") == "NULL")
    rule = (F.when(no_group & (F.col("q") > 0), "constant")
            .when(~no_group & (F.col("q") == 0) & F.col("fun_group").isin(*groups), "logistic")
            .otherwise("no_rule"))
    return taxa.filter(F.col("q").isNotNull()).select("species", "fun_group", "q", "len_corr",
                                                      rule.alias("rule"))


def apply_catchability(at_length: DataFrame, taxa: DataFrame, groups=None) -> DataFrame:
    """Catchability q per row and q_abundance = abundance / q; species without a rule drop.

    A group's coefficients are looked up once per species, so that a row at length takes one short formula: Java
    doesn't compile the code that Spark makes for a stage if it grows too long, and then runs it many times slower.
    """
    names = ["_a", "_b", "_g"]
    rules = catchability_rules(taxa, groups).filter(F.col("rule") != "no_rule").select(
        "species", F.when(F.col("rule") == "constant", F.col("q")).alias("_q0"), F.coalesce("len_corr", F.lit(1.0)).alias("_corr"),
        *[c.alias(name) for name, c in zip(names, logistic_coefficients(F.col("fun_group"), groups))])
    logistic = logistic_q(*map(F.col, names), F.col("length").cast("double"), F.col("_corr"))
    return (at_length.join(rules, "species")
            .withColumn("q", F.coalesce("_q0", logistic))
            .withColumn("q_abundance", F.col("abundance") / F.col("q"))
            .drop("_q0", "_corr", *names))


def catchability_without_rule(taxa: DataFrame, groups=None) -> DataFrame:
    """Species whose catchability row matches no rule (reported, not estimated)."""
    return catchability_rules(taxa, groups).filter(F.col("rule") == "no_rule").drop("rule")


_Q_CASE = " ".join(
    f"WHEN t.fun_group = '{g}' THEN {gg} / (1 + exp(-({a} + {b} * n.length * COALESCE(t.len_corr, 1))))"
    for g, (a, b, gg) in K.CATCHABILITY_GROUPS.items())

CATCHABILITY_AT_LENGTH_SQL = f"""
WITH n AS ({NUMBERS_AT_LENGTH_SQL}),
j AS (SELECT n.mission, n.set_no, n.species, n.length, n.abundance,
             CASE WHEN (t.fun_group IS NULL OR t.fun_group = 'NULL') AND t.q > 0 THEN t.q
                  WHEN t.fun_group IS NOT NULL AND t.fun_group <> 'NULL' AND t.q = 0 THEN
                       CASE {_Q_CASE} END END AS q
      FROM n JOIN taxa t ON t.species = n.species WHERE t.q IS NOT NULL)
SELECT mission, set_no, species, length, abundance, q, abundance / q AS q_abundance
FROM j WHERE q IS NOT NULL
"""


def weight_basis(specimens: DataFrame, unit_tows: DataFrame) -> DataFrame:
    """Weighed fish of summer tows in the unit (any set type); every row counts."""
    return (specimens.filter(F.col("weight_g").isNotNull())
            .select("mission", "set_no", "species", "length_cm", "weight_g")
            .join(unit_tows.select("mission", "set_no", "year"), ["mission", "set_no"]))


def _positive_pair() -> F.Column:
    return (F.col("length_cm") > 0) & (F.col("weight_g") > 0)


def weight_moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Moments of (ln length, ln weight) per key: rows n, positive pairs k, sums, length range."""
    x, y = F.log(F.col("length_cm").cast("double")), F.log(F.col("weight_g"))
    pos = _positive_pair()
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(pos, 1).otherwise(0)).cast("long").alias("k"),
        F.sum(F.when(pos, x)).alias("sx"), F.sum(F.when(pos, y)).alias("sy"),
        F.sum(F.when(pos, x * x)).alias("sxx"), F.sum(F.when(pos, x * y)).alias("sxy"),
        F.min(F.when(pos, F.col("length_cm"))).alias("lmin"),
        F.max(F.when(pos, F.col("length_cm"))).alias("lmax"))


def length_weight_fits(basis: DataFrame, start_year: int = K.FIRST_SERIES_YEAR, end_year: int = 2022,
                       min_n: int = 100, window: int = 5) -> DataFrame:
    """Least squares ln(weight) = a + b ln(length) per species and year, from summed moments.

    `basis` is either weighed-fish rows (species, year, length_cm, weight_g)
    or their moments per (species, year) from `moments_from_summary`.

    Tier 'year' uses that year's fish if there are at least `min_n`;
    otherwise 'window' uses years y-window..y+window if they hold `min_n`;
    otherwise 'all' uses every year. Moments per (species, year) are summed
    over a range window, so each fish is read once whatever the tier.
    """
    m = basis if "sxy" in basis.columns else weight_moments(basis, ["species", "year"])
    grid = (m.select("species").distinct()
            .select("species", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year")))
    full = grid.join(m, ["species", "year"], "full")
    win = Window.partitionBy("species").orderBy("year").rangeBetween(-window, window)
    every = Window.partitionBy("species")
    stats = ["n", "k", "sx", "sy", "sxx", "sxy"]
    cols = [F.coalesce(F.col("n"), F.lit(0)).alias("n_year")]
    for w_name, w in (("w", win), ("a", every)):
        cols += [F.sum(s).over(w).alias(f"{w_name}_{s}") for s in stats]
        cols += [F.min("lmin").over(w).alias(f"{w_name}_lmin"), F.max("lmax").over(w).alias(f"{w_name}_lmax")]
    rolled = full.select("species", "year", *[F.col(s).alias(f"y_{s}") for s in stats],
                         F.col("lmin").alias("y_lmin"), F.col("lmax").alias("y_lmax"), *cols)
    rolled = rolled.filter(F.col("year").between(start_year, end_year))
    tier = (F.when(F.col("n_year") >= min_n, "year")
            .when(F.coalesce(F.col("w_n"), F.lit(0)) >= min_n, "window").otherwise("all"))
    rolled = rolled.withColumn("tier", tier)

    def pick(stat):
        return (F.when(F.col("tier") == "year", F.col(f"y_{stat}"))
                .when(F.col("tier") == "window", F.col(f"w_{stat}")).otherwise(F.col(f"a_{stat}")))

    k, sx, sy, sxx, sxy = (pick(s) for s in ("k", "sx", "sy", "sxx", "sxy"))
    spread = pick("lmax") > pick("lmin")
    b = (k * sxy - sx * sy) / (k * sxx - sx * sx)
    out = rolled.select("species", "year", "tier", F.col("n_year").cast("long").alias("n"),
                        F.coalesce(k, F.lit(0)).cast("long").alias("n_used"),
                        F.when(spread, b).alias("b"), k.alias("_k"), sx.alias("_sx"), sy.alias("_sy"))
    a = F.when(F.col("b").isNotNull(), (F.col("_sy") - F.col("b") * F.col("_sx")) / F.col("_k"))
    return out.select("species", "year", "tier", "n", "n_used", a.alias("a"), "b")


_BASIS_SQL = """
SELECT s.species, t.year, s.length_cm, s.weight_g
FROM specimens s JOIN (SELECT DISTINCT mission, set_no, CAST(year(tow_date) AS INTEGER) AS year FROM tows
                       WHERE month(tow_date) IN (6, 7, 8)
                         AND trim(stratum) IN (SELECT stratum FROM strata WHERE unit = '4VWX')) t
  ON t.mission = s.mission AND t.set_no = s.set_no
WHERE s.weight_g IS NOT NULL
"""

_TIER_SQL = f"""
WITH b AS ({_BASIS_SQL}),
g AS (SELECT DISTINCT b.species, y.year::INTEGER AS year FROM b, range(1970, 2023) y(year)),
n AS (SELECT g.species, g.year,
        (SELECT COUNT(*) FROM b WHERE b.species = g.species AND b.year = g.year) AS n,
        (SELECT COUNT(*) FROM b WHERE b.species = g.species AND b.year BETWEEN g.year - 5 AND g.year + 5) AS nw
      FROM g)
SELECT species, year, n, CASE WHEN n >= 100 THEN 'year' WHEN nw >= 100 THEN 'window' ELSE 'all' END AS tier
FROM n
"""

LENGTH_WEIGHT_FITS_SQL = f"""
WITH b AS ({_BASIS_SQL}), t AS ({_TIER_SQL}),
u AS (SELECT t.species, t.year, t.tier, t.n, b.length_cm, b.weight_g
      FROM t JOIN b ON b.species = t.species
       AND (t.tier = 'all' OR (t.tier = 'year' AND b.year = t.year)
            OR (t.tier = 'window' AND b.year BETWEEN t.year - 5 AND t.year + 5))
      WHERE b.length_cm > 0 AND b.weight_g > 0)
SELECT t.species, t.year, t.tier, t.n, COUNT(u.length_cm) AS n_used,
       CASE WHEN COUNT(DISTINCT u.length_cm) >= 2
            THEN regr_intercept(ln(u.weight_g), ln(u.length_cm)) END AS a,
       CASE WHEN COUNT(DISTINCT u.length_cm) >= 2
            THEN regr_slope(ln(u.weight_g), ln(u.length_cm)) END AS b
FROM t LEFT JOIN u ON u.species = t.species AND u.year = t.year
GROUP BY t.species, t.year, t.tier, t.n
"""


def length_weight_curve(fits: DataFrame, basis: DataFrame, window: int = 5) -> DataFrame:
    """Observed and fitted weight at length behind each fit, with a and b to 3 significant digits.

    Each fit row is expanded to the basis years its tier used, then joined
    to the fish of those years on (species, year): an equi-join, not a range join.
    """
    years = basis.select("species", "year").distinct() \
        .groupBy("species").agg(F.collect_list("year").alias("_years"))
    f = fits.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).join(years, "species")
    cover = (F.when(F.col("tier") == "year", F.array(F.col("year")))
             .when(F.col("tier") == "window", F.sequence(F.col("year") - window, F.col("year") + window))
             .otherwise(F.col("_years")))
    f = f.select("species", "year", F.explode(cover).alias("basis_year"),
                 signif("a", 3).alias("a3"), signif("b", 3).alias("b3"))
    fish = basis.filter((F.col("length_cm") > 0) & (F.col("weight_g") > 0)) \
        .select("species", F.col("year").alias("basis_year"), "length_cm", "weight_g")
    return (f.join(fish, ["species", "basis_year"])
            .select("species", "year", "length_cm", "weight_g", "a3", "b3",
                    F.exp(F.col("a3") + F.col("b3") * F.log(F.col("length_cm").cast("double"))).alias("fitted")))


def biomass_at_length(with_q: DataFrame, fits: DataFrame) -> DataFrame:
    """Biomass at length: abundance x exp(a + b ln length) / 1000 kg; NULL without a fit.

    Fits hold one row per species and year and go to every task, so that rows at length stay where they are.
    """
    f = F.broadcast(fits.select("species", "year", "a", "b"))
    w = F.exp(F.col("a") + F.col("b") * F.log(F.col("length").cast("double")))
    return (with_q.join(f, ["species", "year"], "left")
            .withColumn("biomass", F.col("abundance") * w / 1000.0)
            .withColumn("q_biomass", F.col("q_abundance") * w / 1000.0)
            .drop("a", "b"))


def vessel_correct(df: DataFrame, factors=K.VESSEL_FACTORS, with_length: bool = True) -> DataFrame:
    """Scale the four measures by the fishing-power factor of the tow's vessel."""
    f = vessel_factor(F.col("mission"), F.col("species"), F.col("length") if with_length else None, factors)
    out = df.withColumn("factor", f)
    for m in ("abundance", "q_abundance", "biomass", "q_biomass"):
        out = out.withColumn(m, F.col(m) * F.col("factor"))
    return out


def unmeasured_species_rows(set_rows: DataFrame, length_rows: DataFrame, placeholder: int = -99) -> DataFrame:
    """Set rows whose (year, species) has no length rows, at the placeholder length."""
    measured = length_rows.select("year", "species").distinct()
    return (set_rows.join(measured, ["year", "species"], "left_anti")
            .select("mission", "set_no", "year", "stratum", "species", F.lit(placeholder).alias("length"),
                    "abundance", "biomass", "q_abundance", "q_biomass"))


def distinct_observations(specimens: DataFrame, tows: DataFrame, s_strat: int = K.STRATUM_MIN,
                          e_strat: int = K.STRATUM_MAX, months=K.SUMMER_MONTHS, tasks: int | None = None) -> DataFrame:
    """Distinct (year, stratum, species, length, weight) of summer tows.

    Tows are looked up in a hash table, so that fish needn't be sorted.
    """
    t = (tows.filter(F.month("tow_date").isin(*months))
         .select("mission", "set_no", F.year("tow_date").alias("year"),
                 trimmed_stratum_int("stratum").alias("stratum"))
         .filter(F.col("stratum").between(s_strat, e_strat)))
    fish = specimens.filter(F.col("length_cm").isNotNull() & F.col("weight_g").isNotNull()) \
        .select(*TOW, "species", "length_cm", "weight_g")
    return (deal(fish, tasks, *TOW).join(t.hint("shuffle_hash"), TOW)
            .select("year", "stratum", "species", F.col("length_cm").alias("length"),
                    F.col("weight_g").alias("weight")).distinct())


def observations_by_scale(observations: DataFrame, scales=K.AREA_SCALES) -> DataFrame:
    """Distinct observations labelled with their area at each scale.

    Strata outside every division keep their rows with a NULL area (except at
    the stratum scale); the stratum itself is not output.
    """
    return (observations.select("year", "species", "length", "weight",
                                F.explode(scale_areas(F.col("stratum"), scales)).alias("_sa"))
            .select(F.col("_sa.scale").alias("scale"), F.col("_sa.area").alias("area"),
                    "year", "species", "length", "weight"))


def length_weight_observations(specimens: DataFrame, tows: DataFrame, scales=K.AREA_SCALES, **kw) -> DataFrame:
    """Distinct (year, stratum, species, length, weight) of summer tows, labelled at each scale."""
    return observations_by_scale(distinct_observations(specimens, tows, **kw), scales)


LENGTH_WEIGHT_TABLE_SQL = """
WITH o AS (
  SELECT DISTINCT CAST(year(t.tow_date) AS INTEGER) AS year, TRY_CAST(trim(t.stratum) AS INTEGER) AS stratum,
         s.species, s.length_cm AS length, s.weight_g AS weight
  FROM specimens s JOIN tows t ON t.mission = s.mission AND t.set_no = s.set_no
  WHERE month(t.tow_date) IN (6, 7, 8) AND TRY_CAST(trim(t.stratum) AS INTEGER) BETWEEN 440 AND 495
    AND s.length_cm IS NOT NULL AND s.weight_g IS NOT NULL),
l AS (SELECT *, CASE WHEN stratum BETWEEN 440 AND 442 THEN '4VN' WHEN stratum BETWEEN 443 AND 452 THEN '4VS'
                     WHEN stratum BETWEEN 453 AND 466 THEN '4W'
                     WHEN stratum BETWEEN 470 AND 478 OR stratum BETWEEN 480 AND 485
                          OR stratum BETWEEN 490 AND 495 THEN '4X' END AS nafo FROM o)
SELECT 'strat' AS scale, CAST(stratum AS VARCHAR) AS area, year, species, length, weight FROM l
UNION ALL SELECT 'nafo', nafo, year, species, length, weight FROM l
UNION ALL SELECT 'esswss', CASE WHEN nafo = '4X' THEN 'WSS' WHEN nafo IS NOT NULL THEN 'ESS' END,
                 year, species, length, weight FROM l
UNION ALL SELECT 'shelf', CASE WHEN nafo IS NOT NULL THEN 'SHELF' END, year, species, length, weight FROM l
"""

LENGTH_WEIGHT_CURVE_SQL = f"""
WITH b AS ({_BASIS_SQL}), f AS ({LENGTH_WEIGHT_FITS_SQL}),
g AS (SELECT species, year, tier,
             CASE WHEN a = 0 THEN 0 ELSE round(a, 2 - CAST(floor(log10(abs(a))) AS INTEGER)) END AS a3,
             CASE WHEN b = 0 THEN 0 ELSE round(b, 2 - CAST(floor(log10(abs(b))) AS INTEGER)) END AS b3
      FROM f WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT g.species, g.year, b.length_cm, b.weight_g, g.a3, g.b3, exp(g.a3 + g.b3 * ln(b.length_cm)) AS fitted
FROM g JOIN b ON b.species = g.species
 AND (g.tier = 'all' OR (g.tier = 'year' AND b.year = g.year)
      OR (g.tier = 'window' AND b.year BETWEEN g.year - 5 AND g.year + 5))
WHERE b.length_cm > 0 AND b.weight_g > 0
"""

BIOMASS_AT_LENGTH_SQL = f"""
WITH n AS ({NUMBERS_AT_LENGTH_SQL}),
q AS (SELECT c.*, n.year FROM ({CATCHABILITY_AT_LENGTH_SQL}) c
      JOIN n ON n.mission = c.mission AND n.set_no = c.set_no AND n.species = c.species AND n.length = c.length),
f AS ({LENGTH_WEIGHT_FITS_SQL})
SELECT q.mission, q.set_no, q.species, q.length, q.abundance, q.q_abundance,
       q.abundance * exp(f.a + f.b * ln(q.length)) / 1000 AS biomass,
       q.q_abundance * exp(f.a + f.b * ln(q.length)) / 1000 AS q_biomass
FROM q LEFT JOIN f ON f.species = q.species AND f.year = q.year
"""

VESSEL_FACTOR_SQL_CASE = """CAST(CASE
  WHEN substr(mission, 1, 3) IN ('HAM', 'ATC') AND species IN (10, 41, 42) THEN 0.8
  WHEN substr(mission, 1, 3) = 'ATC' AND species = 11 THEN 1.2
  WHEN substr(mission, 1, 3) = 'ATC' AND species = 40 AND length <= 28 THEN 0.7
  ELSE 1.0 END AS DOUBLE)"""

VESSEL_CORRECTED_LENGTHS_SQL = f"""
WITH b AS ({BIOMASS_AT_LENGTH_SQL}), f AS (SELECT *, {VESSEL_FACTOR_SQL_CASE} AS factor FROM b)
SELECT mission, set_no, species, length, factor, abundance * factor AS abundance,
       q_abundance * factor AS q_abundance, biomass * factor AS biomass, q_biomass * factor AS q_biomass
FROM f
"""

UNMEASURED_SPECIES_ROWS_SQL = """
WITH z AS ({corrected}), n AS ({numbers}), v AS ({vessel}),
m AS (SELECT DISTINCT n.year, v.species FROM v
      JOIN n ON n.mission = v.mission AND n.set_no = v.set_no AND n.species = v.species AND n.length = v.length)
SELECT z.mission, z.set_no, z.year, z.stratum, z.species, -99 AS length,
       z.abundance, z.biomass, z.q_abundance, z.q_biomass
FROM z WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.year = z.year AND m.species = z.species)
""".format(corrected=CORRECTED_SET_CATCH_SQL, numbers=NUMBERS_AT_LENGTH_SQL,
           vessel=VESSEL_CORRECTED_LENGTHS_SQL)


# ------------------------------------------------ one pass over the specimens

def specimen_summary(specimens: DataFrame, tasks: int | None = None) -> DataFrame:
    """Specimens reduced to one row per (tow, species, length) in a single scan.

    Carries what every length-based estimate needs: the summed fish count
    (NULL counts as 0) and, for length-weight fits, the number of weighed fish and
    the sum of their log weights (every weighed row counts, copies included, as in
    the row-level fits). The other moments follow from these and the length.
    """
    weighed = F.col("weight_g").isNotNull()
    pos = weighed & _positive_pair()
    fish = deal(specimens.select(*TOW, "species", "length_cm", "weight_g", "count"), tasks, *TOW)
    return (fish.groupBy("mission", "set_no", "species", "length_cm").agg(
        F.sum(F.coalesce("count", F.lit(0.0))).alias("c"),
        F.sum(F.when(weighed, 1).otherwise(0)).cast("long").alias("n"),
        F.sum(F.when(pos, 1).otherwise(0)).cast("long").alias("k"),
        F.sum(F.when(pos, F.log("weight_g"))).alias("sy")))


def numbers_from_summary(tows: DataFrame, catches: DataFrame, summary: DataFrame,
                         tow: float = K.STANDARD_TOW_NM, max_length: int = MAX_LENGTH) -> DataFrame:
    """`numbers_at_length` from the specimen summary."""
    t = with_ratios(tows.select(*TOW, "year", "stratum", "tow_dist"), catches)
    counts = summary.filter(F.col("length_cm").between(1, max_length)).withColumnRenamed("length_cm", "length")
    return _standardized(counts.join(t, TOW), "c", tow)


def summary_of_tows(specimens: DataFrame, unit_tows: DataFrame, catches: DataFrame | None = None,
                    tow: float = K.STANDARD_TOW_NM, max_length: int = MAX_LENGTH, tasks: int | None = None) -> DataFrame:
    """The specimen summary of `unit_tows`, each row with its tow's year and stratum and its numbers at length.

    `abundance` is NULL where a tow or length has no part in numbers at length. Saved, this serves both numbers at
    length and length-weight fits, and neither moves specimens or their summary again. Without `catches`, tows come from `with_ratios`.
    """
    tows = unit_tows if catches is None else with_ratios(unit_tows, catches, tasks)
    ratio = F.coalesce(F.col("ratios")[F.col("species")], F.lit(1.0))
    counted = (F.col("set_type") == 1) & (F.col("tow_dist") != 0) & F.col("length_cm").between(1, max_length)
    return (specimen_summary(specimens, tasks).join(tows.hint("shuffle_hash"), TOW)
            .withColumn("abundance", F.when(counted, F.col("c") * F.lit(tow) / F.col("tow_dist") * ratio))
            .drop("c", "set_type", "tow_dist", "ratios"))


def numbers_of_tows(summary: DataFrame) -> DataFrame:
    """`numbers_at_length` from `summary_of_tows`."""
    return summary.filter("abundance > 0").select(*TOW, "year", "stratum", "species", F.col("length_cm").alias("length"), "abundance")


def longest_from_summary(summary: DataFrame, tows: DataFrame, months=K.SUMMER_MONTHS) -> DataFrame:
    """Longest fish per (species, year) in standard summer tows of any stratum, from specimens or their summary."""
    t = (tows.filter((F.col("set_type") == 1) & F.month("tow_date").isin(*months))
         .select("mission", "set_no", F.year("tow_date").alias("year")).dropDuplicates(["mission", "set_no"]))
    return (summary.filter(F.col("length_cm").isNotNull()).select("mission", "set_no", "species", "length_cm")
            .join(t, ["mission", "set_no"]).groupBy("species", "year").agg(F.max("length_cm").alias("longest")))


def moments_from_summary(summary: DataFrame, unit_tows: DataFrame) -> DataFrame:
    """Length-weight fit moments per (species, year) from the specimen summary."""
    return moments_of_tows(summary.join(unit_tows.select("mission", "set_no", "year"), ["mission", "set_no"]))


def moments_of_tows(summary: DataFrame) -> DataFrame:
    """Length-weight fit moments per (species, year) from `summary_of_tows`."""
    lens = F.when(F.col("k") > 0, F.col("length_cm"))
    x = F.log(lens.cast("double"))
    moments = {"n": F.col("n"), "k": F.col("k"), "sx": F.col("k") * x, "sy": F.col("sy"), "sxx": F.col("k") * x * x, "sxy": x * F.col("sy")}
    sums = [F.sum(value).alias(name) for name, value in moments.items()]
    return (summary.filter(F.col("n") > 0)
            .groupBy("species", "year").agg(*sums, F.min(lens).alias("lmin"), F.max(lens).alias("lmax")))
