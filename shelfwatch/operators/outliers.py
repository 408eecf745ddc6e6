"""Measured fish whose weight doesn't fit their length: likely errors of measuring or typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.lengths import LENGTH_WEIGHT_FITS_SQL
from shelfwatch.operators.ranks import exact_quantiles

FISH = ["mission", "set_no", "species", "fish_no"]
# Residuals closer than this to a limit lie on it; a weight in grams can't show less.
_ON_THE_LIMIT = 1e-9


def weight_residuals(specimens: DataFrame, unit_tows: DataFrame, fits: DataFrame) -> DataFrame:
    """Each fish once, with the weight that its species' fit of that year expects and the log ratio to it.

    Fish without a positive length and weight, or of a species and year without a fit, are left out.
    """
    fish = (specimens.filter("length_cm > 0 and weight_g > 0").select(*FISH, "length_cm", "weight_g")
            .repartition("mission", "set_no").dropDuplicates(FISH)
            .join(unit_tows.select("mission", "set_no", "year").distinct().hint("shuffle_hash"), ["mission", "set_no"]))
    log_weight = F.col("a") + F.col("b") * F.log(F.col("length_cm").cast("double"))
    # One row per species and year: sent to every task, so that fish stay where they are.
    known = F.broadcast(fits.filter("a is not null and b is not null").select("species", "year", "a", "b"))
    return (fish.join(known, ["species", "year"])
            .select(*FISH, "year", "length_cm", "weight_g", F.exp(log_weight).alias("expected_g"),
                    (F.log("weight_g") - log_weight).alias("residual")))


def weight_outliers(residuals: DataFrame, reach: float = 1.5) -> DataFrame:
    """Fish whose residual lies more than `reach` quartile ranges outside the quartiles of their species.

    `residuals` is read twice, so it should be a saved table. The quartiles are exact for species of any size.
    """
    limits = exact_quantiles(residuals, ["species"], "residual")
    margin = reach * (F.col("q75") - F.col("q25")) + _ON_THE_LIMIT
    side = (F.when(F.col("residual") < F.col("q25") - margin, "light")
            .when(F.col("residual") > F.col("q75") + margin, "heavy"))
    return (residuals.join(F.broadcast(limits), "species").withColumn("side", side).filter("side is not null")
            .select(*residuals.columns, "side"))


WEIGHT_OUTLIERS_SQL = f"""
WITH f AS ({LENGTH_WEIGHT_FITS_SQL}),
t AS (SELECT DISTINCT mission, set_no, CAST(year(tow_date) AS INTEGER) AS year FROM tows
      WHERE month(tow_date) IN (6, 7, 8) AND trim(stratum) IN (SELECT stratum FROM strata WHERE unit = '4VWX')),
s AS (SELECT DISTINCT ON (mission, set_no, species, fish_no) * FROM specimens WHERE length_cm > 0 AND weight_g > 0),
e AS (SELECT s.mission, s.set_no, s.species, s.fish_no, t.year, s.length_cm, s.weight_g,
             exp(f.a + f.b * ln(s.length_cm)) AS expected_g
      FROM s JOIN t ON t.mission = s.mission AND t.set_no = s.set_no
      JOIN f ON f.species = s.species AND f.year = t.year WHERE f.a IS NOT NULL AND f.b IS NOT NULL),
r AS (SELECT *, ln(weight_g / expected_g) AS residual FROM e),
q AS (SELECT species, quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.75) AS q3 FROM r GROUP BY species)
SELECT r.*, CASE WHEN residual < q1 THEN 'light' ELSE 'heavy' END AS side
FROM r JOIN q ON q.species = r.species
WHERE residual < q1 - 1.5 * (q3 - q1) - 1e-9 OR residual > q3 + 1.5 * (q3 - q1) + 1e-9
"""
