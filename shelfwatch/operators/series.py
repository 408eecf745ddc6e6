"""Yearly series operations: moving windows, trends, anomalies, ranks, shifts, box numbers.

Series are small after aggregation (areas x years), but every operation is
still a keyed window or grouped aggregate, so any number of series runs in
parallel, one partition per series key.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from shelfwatch.functions.columns import safe_div
from shelfwatch.operators.indicators import GROUP_BIOMASS_SQL, SURVEY_NAFO_SQL


def area_totals(survey_nafo: DataFrame, value: str = "biomass") -> DataFrame:
    """Total of `value` over species per (area, year)."""
    return survey_nafo.groupBy("area", "year").agg(F.sum(value).alias("total"))


def moving_cv(series: DataFrame, width: int = 5, key=("area",), value: str = "total") -> DataFrame:
    """CV (sample SD / mean) over the trailing `width` years; only full windows."""
    w = Window.partitionBy(*key).orderBy("year").rangeBetween(-(width - 1), 0)
    return (series.select(*key, "year", F.count(value).over(w).alias("_n"),
                          F.stddev_samp(value).over(w).alias("_sd"), F.avg(value).over(w).alias("_m"))
            .filter(F.col("_n") == width)
            .select(*key, "year", safe_div("_sd", "_m").alias("cv")))


def merge_series(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Tables with one row per `keys` side by side: every key that any of them has, NULL where one has none.

    All parts are stacked and put together in a single aggregate, however many there are and in whatever order.
    Parts that bring the same column are refused.
    """
    names = [c.lower() for part in parts for c in part.columns if c not in keys]
    if repeated := sorted({n for n in names if names.count(n) > 1}):
        raise ValueError(f"several series have the columns {', '.join(repeated)}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in stacked.columns if c not in keys])


def running_mean(series: DataFrame, width: int = 5, key=("area",), value: str = "total") -> DataFrame:
    """Centred running mean over `width` years; only years with a full window."""
    half = width // 2
    w = Window.partitionBy(*key).orderBy("year").rangeBetween(-half, half)
    return (series.select(*key, "year", F.count(value).over(w).alias("_n"),
                          F.avg(value).over(w).alias("mean5"))
            .filter(F.col("_n") == width).select(*key, "year", "mean5"))


def linear_trend(series: DataFrame, per: float = 10.0, key=("area",), value: str = "total") -> DataFrame:
    """Least-squares slope of value on year, times `per`, for series with >= 2 years."""
    return (series.groupBy(*key).agg(
        F.count_distinct("year").alias("n_years"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.covar_pop(F.col(value), F.col("year").cast("double"))
         / F.var_pop(F.col("year").cast("double"))).alias("_slope"))
        .filter(F.col("n_years") >= 2)
        .select(*key, "n_years", "first_year", "last_year", (F.col("_slope") * per).alias("per_decade")))


def anomalies(series: DataFrame, base_start: int = 1991, base_end: int = 2020, key=("area",),
              value: str = "total", band: float = 0.5) -> DataFrame:
    """Departure from the base-period mean, raw and in SDs, classed high/normal/low."""
    base = (series.filter(F.col("year").between(base_start, base_end)).groupBy(*key)
            .agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_sd")))
    z = safe_div(F.col("anomaly"), F.col("_sd"))
    return (series.join(base, list(key), "left")
            .withColumn("anomaly", F.col(value) - F.col("_m"))
            .withColumn("z", z)
            .select(*key, "year", "anomaly", "z",
                    F.when(F.col("z") > band, "high").when(F.col("z") < -band, "low")
                    .when(F.col("z").isNotNull(), "normal").alias("class")))


def shifted(series: DataFrame, offsets=(1, -1), key=("area",), value: str = "total") -> DataFrame:
    """Add one column per offset: positive offsets lead, negative lag, by row order."""
    w = Window.partitionBy(*key).orderBy("year")
    cols = []
    for k in offsets:
        name = f"lead_{k}" if k > 0 else f"lag_{-k}"
        cols.append((F.lead(value, k) if k > 0 else F.lag(value, -k)).over(w).alias(name))
    return series.select(*key, "year", value, *cols)


def recent_status(series: DataFrame, key=("area", "grp"), value: str = "biomass",
                  last: int = 5) -> DataFrame:
    """Each value with its long-term mean, a flag for the `last` latest years, and above/below."""
    by = Window.partitionBy(*key)
    recent = Window.partitionBy(*key).orderBy(F.col("year").desc())
    return (series.select(*key, "year", value, F.avg(value).over(by).alias("mean"),
                          (F.dense_rank().over(recent) <= last).alias("recent"))
            .withColumn("status", F.when(F.col(value) > F.col("mean"), "above")
                        .when(F.col(value) < F.col("mean"), "below")
                        .when(F.col(value) == F.col("mean"), "at")))


def record_years(series: DataFrame, k: int = 3, key=("area", "grp"), value: str = "biomass") -> DataFrame:
    """Top and bottom `k` years of each series by value; ties share a rank and all are kept."""
    hi = Window.partitionBy(*key).orderBy(F.col(value).desc())
    lo = Window.partitionBy(*key).orderBy(F.col(value).asc())
    ranked = series.select(*key, "year", value, F.rank().over(hi).alias("_hi"),
                           F.rank().over(lo).alias("_lo"))
    both = F.array(F.struct(F.lit("high").alias("kind"), F.col("_hi").alias("rnk")),
                   F.struct(F.lit("low").alias("kind"), F.col("_lo").alias("rnk")))
    return (ranked.select(*key, "year", value, F.explode(both).alias("_r"))
            .filter(F.col("_r.rnk") <= k)
            .select(*key, F.col("_r.kind").alias("kind"), F.col("_r.rnk").cast("int").alias("rnk"),
                    "year", value))


def box_summary(series: DataFrame, key=("area",), value: str = "total") -> DataFrame:
    """Tukey five-number summary with whiskers and outlier counts per series.

    Hinges are medians of the lower and upper halves (each includes the
    median when n is odd); whiskers are the most extreme values within 1.5
    hinge spreads. Positions come from ranks, so no series is collected.
    """
    w = Window.partitionBy(*key).orderBy(value)
    ranked = series.select(*key, value, F.row_number().over(w).alias("_rn"),
                           F.count(F.lit(1)).over(Window.partitionBy(*key)).alias("_n"))
    n = F.col("_n")
    n4 = F.floor((n + 3) / 2) / 2

    def at(pos):
        return F.avg(F.when((F.col("_rn") == F.floor(pos)) | (F.col("_rn") == F.ceil(pos)), F.col(value)))

    five = ranked.groupBy(*key).agg(F.max("_n").alias("n"), at(n4).alias("hinge_low"),
                                    at((n + 1) / 2).alias("median"), at(n + 1 - n4).alias("hinge_high"))
    spread = F.col("hinge_high") - F.col("hinge_low")
    lo_fence, hi_fence = F.col("hinge_low") - 1.5 * spread, F.col("hinge_high") + 1.5 * spread
    x = F.col(value)
    whisk = (series.join(five, list(key)).groupBy(*key, "n", "hinge_low", "median", "hinge_high")
             .agg(F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
                  F.max(F.when(x <= hi_fence, x)).alias("whisker_high"),
                  F.sum(F.when((x < lo_fence) | (x > hi_fence), 1).otherwise(0)).cast("long").alias("n_out")))
    return whisk.select(*key, F.col("n").cast("long").alias("n"), "whisker_low", "hinge_low",
                        "median", "hinge_high", "whisker_high", "n_out")


def t_two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided p-value of Student's t for whole degrees of freedom.

    With angle = atan(t / sqrt(df)) the probability of a smaller |t| is a finite sum of powers of its
    cosine: even powers for even df, odd powers and the angle itself for odd df.
    """
    t, df = np.abs(np.asarray(t, dtype=float)), np.asarray(df, dtype=int)
    angle = np.arctan2(t, np.sqrt(df))
    cos = np.cos(angle)
    odd = df % 2 == 1
    term, total = np.where(odd, cos, 1.0), np.zeros_like(t)
    for k in range(int(df.max(initial=0)) // 2):
        total += np.where(k < df // 2, term, 0.0)
        term = term * cos ** 2 * np.where(odd, (2 * k + 2) / (2 * k + 3), (2 * k + 1) / (2 * k + 2))
    inside = np.where(odd, 2 / np.pi * (angle + np.sin(angle) * total), np.sin(angle) * total)
    return np.clip(1.0 - inside, 0.0, 1.0)


def _t_pvalue_batch(t: pd.Series, df: pd.Series) -> pd.Series:
    out = np.full(len(t), np.nan)
    ok = t.notna().to_numpy() & df.notna().to_numpy()
    if ok.any():
        out[ok] = t_two_sided_p(np.abs(t.to_numpy()[ok]), df.to_numpy()[ok])
    return pd.Series(out).where(ok, None)


def _t_pvalue(t, df):
    return pandas_udf(_t_pvalue_batch, "double")(t, df)


def series_correlations(series: DataFrame, key: str = "grp", value: str = "biomass",
                        by=("area",), min_n: int = 3) -> DataFrame:
    """|Pearson r|, two-sided p and stars for each pair of series within an area.

    Pairs come from a self-join on (area, year), so the work is one row per
    year per pair of groups; the group list is a small lookup. The p-value is
    the only Python step, batched through Arrow.
    """
    a = series.select(*by, "year", F.col(key).alias("g1"), F.col(value).alias("x"))
    b = series.select(*by, "year", F.col(key).alias("g2"), F.col(value).alias("y"))
    pairs = a.join(b, [*by, "year"]).filter(F.col("g1") < F.col("g2"))
    m = pairs.groupBy(*by, "g1", "g2").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("_c"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    ok = (F.col("n") >= min_n) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.when(ok, F.least(F.abs(F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy"))), F.lit(1.0)))
    out = m.select(*by, "g1", "g2", "n", r.alias("r"))
    t = F.when(F.col("r") < 1, F.col("r") * F.sqrt(F.col("n") - 2.0) / F.sqrt(1 - F.col("r") ** 2))
    p = F.when(F.col("r") >= 1, F.lit(0.0)).when(F.col("r").isNotNull(),
                                                 _t_pvalue(t, (F.col("n") - 2).cast("double")))
    out = out.withColumn("p", p)
    stars = (F.when(F.col("p").isNull(), "").when(F.col("p") < 0.001, "***")
             .when(F.col("p") < 0.01, "**").when(F.col("p") < 0.05, "*")
             .when(F.col("p") < 0.1, ".").otherwise(""))
    return out.withColumn("stars", stars)


def regime_shifts(series: DataFrame, key=("area",), value: str = "total", cutoff: int = 10,
                  p: float = 0.05) -> DataFrame:
    """Sequential t-test regime shifts (Rodionov 2004), run forwards and backwards.

    Each series goes to one pandas call (a series is one value per year, so
    its size is bounded by the number of years). Output: one row per detected
    shift with its direction and the regime means either side.
    """
    from shelfwatch.operators.regimes import detect_shifts_frame, SHIFT_SCHEMA
    keys = list(key)
    return (series.select(*keys, "year", F.col(value).alias("value"))
            .groupBy(*keys).applyInPandas(
                lambda pdf: detect_shifts_frame(pdf, keys, cutoff, p),
                schema=", ".join(f"{k} string" for k in keys) + ", " + SHIFT_SCHEMA))


AREA_TOTALS_SQL = f"SELECT area, year, SUM(biomass) AS total FROM ({SURVEY_NAFO_SQL}) GROUP BY area, year"

BIOMASS_CV_SQL = f"""
WITH w AS (
  SELECT area, year, COUNT(total) OVER w5 AS n, stddev_samp(total) OVER w5 AS sd, avg(total) OVER w5 AS m
  FROM ({AREA_TOTALS_SQL})
  WINDOW w5 AS (PARTITION BY area ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT area, year, CASE WHEN m <> 0 THEN sd / m END AS cv FROM w WHERE n = 5
"""

RUNNING_MEAN_SQL = f"""
WITH w AS (
  SELECT area, year, COUNT(total) OVER w5 AS n, avg(total) OVER w5 AS mean5
  FROM ({AREA_TOTALS_SQL})
  WINDOW w5 AS (PARTITION BY area ORDER BY year RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING))
SELECT area, year, mean5 FROM w WHERE n = 5
"""

LINEAR_TREND_SQL = f"""
SELECT area, COUNT(DISTINCT year) AS n_years, MIN(year) AS first_year, MAX(year) AS last_year,
       regr_slope(total, year) * 10 AS per_decade
FROM ({AREA_TOTALS_SQL}) GROUP BY area HAVING COUNT(DISTINCT year) >= 2
"""

ANOMALIES_SQL = f"""
WITH t AS ({AREA_TOTALS_SQL}),
b AS (SELECT area, avg(total) AS m, stddev_samp(total) AS sd FROM t
      WHERE year BETWEEN 1991 AND 2020 GROUP BY area),
a AS (SELECT t.area, t.year, t.total - b.m AS anomaly,
             CASE WHEN b.sd <> 0 THEN (t.total - b.m) / b.sd END AS z
      FROM t LEFT JOIN b ON b.area = t.area)
SELECT area, year, anomaly, z,
       CASE WHEN z > 0.5 THEN 'high' WHEN z < -0.5 THEN 'low' WHEN z IS NOT NULL THEN 'normal' END AS class
FROM a
"""

SHIFTED_SERIES_SQL = f"""
SELECT area, year, total, lead(total, 1) OVER w AS lead_1, lag(total, 1) OVER w AS lag_1
FROM ({AREA_TOTALS_SQL}) WINDOW w AS (PARTITION BY area ORDER BY year)
"""

BOX_SUMMARY_SQL = f"""
WITH t AS ({AREA_TOTALS_SQL}),
r AS (SELECT area, total, row_number() OVER (PARTITION BY area ORDER BY total) AS rn,
             COUNT(*) OVER (PARTITION BY area) AS n FROM t),
p AS (SELECT *, floor((n + 3) / 2) / 2 AS n4 FROM r),
h AS (SELECT area, MAX(n) AS n,
        avg(CASE WHEN rn = floor(n4) OR rn = ceil(n4) THEN total END) AS hl,
        avg(CASE WHEN rn = floor((n + 1) / 2) OR rn = ceil((n + 1) / 2) THEN total END) AS med,
        avg(CASE WHEN rn = floor(n + 1 - n4) OR rn = ceil(n + 1 - n4) THEN total END) AS hh
      FROM p GROUP BY area)
SELECT h.area, h.n,
       MIN(CASE WHEN t.total >= h.hl - 1.5 * (h.hh - h.hl) THEN t.total END) AS whisker_low,
       h.hl AS hinge_low, h.med AS median, h.hh AS hinge_high,
       MAX(CASE WHEN t.total <= h.hh + 1.5 * (h.hh - h.hl) THEN t.total END) AS whisker_high,
       SUM(CASE WHEN t.total < h.hl - 1.5 * (h.hh - h.hl) OR t.total > h.hh + 1.5 * (h.hh - h.hl)
                THEN 1 ELSE 0 END)::BIGINT AS n_out
FROM h JOIN t ON t.area = h.area GROUP BY h.area, h.n, h.hl, h.med, h.hh
"""

RECENT_STATUS_SQL = f"""
WITH g AS ({GROUP_BIOMASS_SQL}),
s AS (SELECT area, grp, year, biomass, avg(biomass) OVER (PARTITION BY area, grp) AS mean,
             dense_rank() OVER (PARTITION BY area, grp ORDER BY year DESC) <= 5 AS recent FROM g)
SELECT *, CASE WHEN biomass > mean THEN 'above' WHEN biomass < mean THEN 'below'
               WHEN biomass = mean THEN 'at' END AS status FROM s
"""

RECORD_YEARS_SQL = f"""
WITH g AS ({GROUP_BIOMASS_SQL}),
r AS (SELECT area, grp, year, biomass,
             rank() OVER (PARTITION BY area, grp ORDER BY biomass DESC) AS hi,
             rank() OVER (PARTITION BY area, grp ORDER BY biomass ASC) AS lo FROM g)
SELECT area, grp, 'high' AS kind, CAST(hi AS INTEGER) AS rnk, year, biomass FROM r WHERE hi <= 3
UNION ALL
SELECT area, grp, 'low', CAST(lo AS INTEGER), year, biomass FROM r WHERE lo <= 3
"""


def status_report(long: DataFrame, key=("area", "indicator"), last: int = 5, base_start: int = 1991,
                  base_end: int = 2020, band: float = 0.5, per: float = 10.0) -> DataFrame:
    """One status table over many series (key, year, value).

    Per row: the series' long-term mean, whether the year is among the
    latest `last` years with data, above/below the mean, the anomaly from
    the base-period mean (raw and in base SDs, classed at +-band SD), and
    the series' least-squares trend per `per` years. All windows partition
    by the series key, so every series is handled in parallel.
    """
    k = list(key)
    s = long.filter(F.col("value").isNotNull())
    by = Window.partitionBy(*k)
    recent = Window.partitionBy(*k).orderBy(F.col("year").desc())
    in_base = F.col("year").between(base_start, base_end)
    yr = F.col("year").cast("double")
    out = s.select(
        *k, "year", "value",
        F.avg("value").over(by).alias("mean"),
        (F.dense_rank().over(recent) <= last).alias("recent"),
        F.avg(F.when(in_base, F.col("value"))).over(by).alias("_bm"),
        F.stddev_samp(F.when(in_base, F.col("value"))).over(by).alias("_bsd"),
        safe_div(F.covar_pop(F.col("value"), yr).over(by), F.var_pop(yr).over(by)).alias("_slope"))
    z = safe_div(F.col("anomaly"), F.col("_bsd"))
    return (out.withColumn("status", F.when(F.col("value") > F.col("mean"), "above")
                           .when(F.col("value") < F.col("mean"), "below").otherwise("at"))
            .withColumn("anomaly", F.col("value") - F.col("_bm"))
            .withColumn("z", z)
            .withColumn("class", F.when(F.col("z") > band, "high").when(F.col("z") < -band, "low")
                        .when(F.col("z").isNotNull(), "normal"))
            .select(*k, "year", "value", "mean", "recent", "status", "anomaly", "z", "class",
                    (F.col("_slope") * per).alias("trend")))


def observed_vessel_percent(coverage: DataFrame, fill_fleet: str = "fixed") -> DataFrame:
    """Percent of vessels carrying observers per (fleet, year): 100 x observed / total.

    `coverage` has fleet, year, observed and total. A missing or undefined
    percentage becomes 0 for `fill_fleet` only; other fleets keep NULL.
    """
    pct = safe_div(100.0 * F.col("observed"), F.col("total"))
    return coverage.select("fleet", "year", F.when(F.col("fleet") == fill_fleet, F.coalesce(pct, F.lit(0.0)))
                           .otherwise(pct).alias("percent"))
