"""Curves and densities of threshold models that were fitted and saved earlier.

A saved model lists, per response and predictor, the splits of its trees with their gains, and the
part of the response's R-squared that falls to the predictor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import safe_div
from shelfwatch.operators import density as dn
from shelfwatch.operators.forest_curves import interpolate, read_off, refuse_unknown

KEYS = ["forest_id", "predictor"]


def _gain(split: Column) -> Column:
    """The gain of a split that counts: it has a place, and a gain above 0."""
    return F.when(split.split_value.isNotNull() & (split.gain > 0), split.gain).otherwise(0.0)


def scaled_splits(shares: DataFrame) -> DataFrame:
    """One row (forest_id, predictor, x, weight, counts) per split that has a place.

    The weights of a response and predictor sum to the predictor's share of R-squared. Splits without
    a gain don't count and weigh 0.
    """
    own = F.aggregate("splits", F.lit(0.0), lambda total, split: total + _gain(split))
    total = F.sum(own).over(Window.partitionBy("forest_id", "response", "predictor"))
    return (shares.withColumn("_total", total)
            .select(*KEYS, "share_r2", "_total", F.explode("splits").alias("_s"))
            .filter(F.col("_s.split_value").isNotNull())
            .select(*KEYS, F.col("_s.split_value").alias("x"), (_gain(F.col("_s")) > 0).alias("counts"),
                    F.coalesce(safe_div(_gain(F.col("_s")) * F.col("share_r2"), F.col("_total")), F.lit(0.0))
                    .alias("weight")))


def importance_curves(shares: DataFrame) -> DataFrame:
    """Cumulative importance (forest_id, predictor, x, y) at every place where a model splits, averaged over its responses."""
    responses = shares.groupBy("forest_id").agg(F.count_distinct("response").alias("n"))
    upto = Window.partitionBy(*KEYS).orderBy("x")
    return (scaled_splits(shares).filter("counts").groupBy(*KEYS, "x").agg(F.sum("weight").alias("weight"))
            .join(responses, "forest_id")
            .select(*KEYS, "x", (F.sum("weight").over(upto) / F.col("n")).alias("y")))


def expected_change(shares: DataFrame, sites: DataFrame) -> DataFrame:
    """How much community change each model expects from one year of its data to the next.

    Every pressure is mapped through its importance curve, which turns it into units of community change; the
    change is the distance between two years over the pressures that both have. Pressures that a model
    doesn't know are refused.
    """
    refuse_unknown(sites, shares.select(*KEYS).distinct(), KEYS)
    mapped = read_off(importance_curves(shares), sites.filter("value is not null").select(
        *KEYS, "year", F.col("value").alias("x")), KEYS)
    years = sites.select("forest_id", "year").distinct().withColumn(
        "previous_year", F.lag("year").over(Window.partitionBy("forest_id").orderBy("year"))).filter("previous_year is not null")
    now = mapped.select(*KEYS, "year", "y")
    before = mapped.select(*KEYS, F.col("year").alias("previous_year"), F.col("y").alias("_y"))
    moved = (years.join(now, ["forest_id", "year"]).join(before, [*KEYS, "previous_year"])
             .groupBy("forest_id", "year").agg(F.count("*").alias("n"), F.sum((F.col("y") - F.col("_y")) ** 2).alias("squares")))
    return years.join(moved, ["forest_id", "year"], "left").select(
        "forest_id", "year", "previous_year", F.coalesce("n", F.lit(0)).alias("n_predictors"), F.sqrt("squares").alias("change"))


def saved_forest_curves(shares: DataFrame, sites: DataFrame, steps: int = 100) -> DataFrame:
    """Cumulative importance of each model along each predictor, at `steps` + 1 places shared by all models."""
    curves = importance_curves(shares)
    span = sites.filter(F.col("value").isNotNull()).groupBy("predictor") \
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    grid = (curves.select(*KEYS).distinct().join(span, "predictor")
            .select(*KEYS, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("idx"))
            .select(*KEYS, "idx", (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("idx") / steps).alias("x")))
    return interpolate(curves, grid, KEYS).select(*KEYS, F.col("idx").alias("point"), "x", F.col("y").alias("importance"))


def saved_forest_densities(shares: DataFrame, sites: DataFrame, lam: float = 0.9) -> DataFrame:
    """Density of splits against density of data per model and predictor; a ratio above 1 suggests a threshold.

    Both are evaluated over the range of the model's data. Bandwidths are at least a fiftieth of that range.
    """
    splits = scaled_splits(shares)
    values = sites.filter(F.col("value").isNotNull()).select(*KEYS, F.col("value").alias("x"))
    weighed = splits.filter("weight > 0").select(*KEYS).distinct()
    span = (values.groupBy(*KEYS).agg(F.min("x").alias("lo"), F.max("x").alias("hi")).filter("hi > lo")
            .join(weighed, KEYS, "left_semi"))

    def stats(points: DataFrame) -> DataFrame:
        rule = dn.density_stats(points, KEYS, "x", bw_floor=False).select(*KEYS, "bw")
        return span.join(rule, KEYS, "left").withColumn(
            "bw", F.greatest(F.coalesce("bw", F.lit(0.0)), (F.col("hi") - F.col("lo")) / 50))

    of_splits = dn.kernel_density(splits, KEYS, "x", weight="weight", stats=stats(splits), beyond=True)
    of_data = dn.whiten(dn.kernel_density(values, KEYS, "x", stats=stats(values)), KEYS, lam)
    return (of_splits.select(*KEYS, "idx", "x", F.col("density").alias("split_density"))
            .join(of_data.select(*KEYS, "idx", F.col("whitened").alias("data_density")), [*KEYS, "idx"])
            .withColumn("ratio", F.col("split_density") / F.col("data_density")))


SAVED_FOREST_CURVES_SQL = """
WITH e AS (SELECT forest_id, response, predictor, share_r2, unnest(splits) AS s FROM saved_shares),
g AS (SELECT forest_id, response, predictor, s.split_value AS x,
             s.gain * share_r2 / SUM(s.gain) OVER (PARTITION BY forest_id, response, predictor) AS w
      FROM e WHERE s.split_value IS NOT NULL AND s.gain > 0),
n AS (SELECT forest_id, COUNT(DISTINCT response) AS n FROM saved_shares GROUP BY forest_id),
r AS (SELECT predictor, MIN(value) AS lo, MAX(value) AS hi FROM saved_sites WHERE value IS NOT NULL GROUP BY predictor),
c AS (SELECT DISTINCT g.forest_id, g.predictor, x,
             SUM(w) OVER (PARTITION BY g.forest_id, g.predictor ORDER BY x) / n.n AS y
      FROM g JOIN n ON n.forest_id = g.forest_id),
q AS (SELECT k.forest_id, k.predictor, i.i::INTEGER AS point, lo + (hi - lo) * i.i / 100 AS x
      FROM (SELECT DISTINCT forest_id, predictor FROM c) k JOIN r ON r.predictor = k.predictor, range(0, 101) i(i)),
b AS (SELECT q.forest_id, q.predictor, q.point, q.x,
             MAX(c.x) FILTER (c.x <= q.x) AS x0, arg_max(c.y, c.x) FILTER (c.x <= q.x) AS y0,
             MIN(c.x) FILTER (c.x >= q.x) AS x1, arg_min(c.y, c.x) FILTER (c.x >= q.x) AS y1, COUNT(*) AS points
      FROM q JOIN c ON c.forest_id = q.forest_id AND c.predictor = q.predictor
      GROUP BY q.forest_id, q.predictor, q.point, q.x)
SELECT forest_id, predictor, point, x,
       CASE WHEN x0 IS NULL THEN CASE WHEN points = 1 THEN 0 ELSE y1 END WHEN x1 IS NULL OR x1 = x0 THEN y0
            ELSE y0 + (x - x0) * (y1 - y0) / (x1 - x0) END AS importance
FROM b
"""

EXPECTED_COMMUNITY_CHANGE_SQL = """
WITH e AS (SELECT forest_id, response, predictor, share_r2, unnest(splits) AS s FROM saved_shares),
g AS (SELECT forest_id, response, predictor, s.split_value AS x,
             s.gain * share_r2 / SUM(s.gain) OVER (PARTITION BY forest_id, response, predictor) AS w
      FROM e WHERE s.split_value IS NOT NULL AND s.gain > 0),
n AS (SELECT forest_id, COUNT(DISTINCT response) AS n FROM saved_shares GROUP BY forest_id),
c AS (SELECT DISTINCT g.forest_id, g.predictor, x,
             SUM(w) OVER (PARTITION BY g.forest_id, g.predictor ORDER BY x) / n.n AS y
      FROM g JOIN n ON n.forest_id = g.forest_id),
b AS (SELECT s.forest_id, s.predictor, s.year, s.value AS v, COUNT(c.x) AS points,
             MIN(c.x) AS lo, MAX(c.x) AS hi, arg_min(c.y, c.x) AS first, arg_max(c.y, c.x) AS last,
             MAX(c.x) FILTER (c.x <= s.value) AS x0, arg_max(c.y, c.x) FILTER (c.x <= s.value) AS y0,
             MIN(c.x) FILTER (c.x > s.value) AS x1, arg_min(c.y, c.x) FILTER (c.x > s.value) AS y1
      FROM saved_sites s LEFT JOIN c ON c.forest_id = s.forest_id AND c.predictor = s.predictor
      WHERE s.value IS NOT NULL GROUP BY ALL),
m AS (SELECT forest_id, predictor, year,
             CASE WHEN points = 0 THEN 0 WHEN points = 1 THEN CASE WHEN v < lo THEN 0 ELSE last END
                  WHEN v < lo THEN first + (v - lo) * (last - first) / (hi - lo)
                  WHEN v >= hi THEN last + (v - hi) * (last - first) / (hi - lo)
                  ELSE y0 + (v - x0) * (y1 - y0) / (x1 - x0) END AS y
      FROM b),
p AS (SELECT * FROM (SELECT forest_id, year, lag(year) OVER (PARTITION BY forest_id ORDER BY year) AS previous_year
                     FROM (SELECT DISTINCT forest_id, year FROM saved_sites)) WHERE previous_year IS NOT NULL)
SELECT p.forest_id, p.year, p.previous_year, COUNT(k.y) AS n_predictors, sqrt(SUM(pow(m.y - k.y, 2))) AS change
FROM p LEFT JOIN m ON m.forest_id = p.forest_id AND m.year = p.year
LEFT JOIN m k ON k.forest_id = p.forest_id AND k.year = p.previous_year AND k.predictor = m.predictor
GROUP BY p.forest_id, p.year, p.previous_year
"""
