"""Gaussian kernel densities on a fixed grid, computed per group at any data size.

Values are first binned linearly onto the grid (each value splits its weight
between the two nearest grid points), then each occupied bin spreads its
weight to the grid points within `reach` bandwidths. The work per group is
at most grid x grid, whatever the number of rows, and there is no join of
data against data. Bandwidth follows Silverman's rule of thumb:
0.9 min(sd, IQR / 1.34) n^(-1/5), with range / 50 when that is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import normal_pdf
from shelfwatch.operators.ranks import exact_quantiles
from shelfwatch.session import shared_dir

GRID = 512


def density_stats(df: DataFrame, keys: list[str], x: str = "x", quartiles: str = "exact",
                  bw_floor: bool = True) -> DataFrame:
    """Per group: n, min, max and bandwidth of the non-NULL values of `x`.

    `quartiles="exact"` interpolates linearly between order statistics, which no
    single task has to put in order (`exact_quantiles`); `"approx"` uses a
    bounded-memory sketch in a single pass.
    NaN counts as missing, like NULL.
    """
    v = F.col(x)
    ok = df.filter(v.isNotNull() & ~F.isnan(v))
    st = ok.groupBy(*keys).agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
                               F.stddev_samp(v).alias("sd"))
    if quartiles == "exact":
        qs = exact_quantiles(ok, keys, x, (0.25, 0.75))
    else:
        qs = ok.groupBy(*keys).agg(F.percentile_approx(v, 0.25, 100000).alias("q25"),
                                   F.percentile_approx(v, 0.75, 100000).alias("q75"))
    st = st.join(qs, keys, "left").withColumn("iqr", F.col("q75") - F.col("q25"))
    rule = 0.9 * F.least(F.col("sd"), F.col("iqr") / 1.34) * F.pow(F.col("n").cast("double"), -0.2)
    bw = F.when(rule > 0, rule).otherwise((F.col("hi") - F.col("lo")) / 50.0) if bw_floor else rule
    return (st.filter((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
            .select(*keys, "n", "lo", "hi", bw.alias("bw")))


def kernel_density(df: DataFrame, keys: list[str], x: str = "x", weight: str | None = None,
                   grid: int = GRID, reach: float = 6.0, stats: DataFrame | None = None,
                   quartiles: str = "exact", beyond: bool = False) -> DataFrame:
    """Density of `x` per group on `grid` points from min to max (idx 1..grid).

    With `weight`, each value counts in proportion to its weight (weights are
    normalised per group); the bandwidth stays unweighted. `stats` may supply
    (keys, n, lo, hi, bw) to evaluate over another range or bandwidth. Values outside
    that range are left out; with `beyond` they count, and reach into it.
    """
    # One row per group, read three times below: materialise it once.
    shared_dir(df.sparkSession)
    st = (stats if stats is not None else density_stats(df, keys, x, quartiles)).checkpoint()
    step = (F.col("hi") - F.col("lo")) / (grid - 1)
    w = F.col(weight) if weight else F.lit(1.0)
    pts = (df.filter(F.col(x).isNotNull() & ~F.isnan(F.col(x)) & w.isNotNull()).select(*keys, F.col(x).alias("_x"), w.alias("_w"))
           .join(st, keys)
           .withColumn("_p", (F.col("_x") - F.col("lo")) / step))
    inside = F.col("_x").between(F.col("lo"), F.col("hi"))
    if beyond:
        # From more than a grid's width away nothing reaches the grid.
        pts = pts.withColumn("_p", F.greatest(F.least("_p", F.lit(3.0 * grid)), F.lit(-2.0 * grid)))
        k = F.when(inside, F.least(F.floor("_p"), F.lit(grid - 2))).otherwise(F.floor("_p")).cast("int")
    else:
        pts = pts.filter(inside)
        k = F.least(F.floor("_p"), F.lit(grid - 2)).cast("int")
    frac = F.col("_p") - k
    binned = (pts.select(*keys, F.explode(F.array(
        F.struct(k.alias("k"), (F.col("_w") * (1 - frac)).alias("w")),
        F.struct((k + 1).alias("k"), (F.col("_w") * frac).alias("w")))).alias("_b"))
        .groupBy(*keys, F.col("_b.k").alias("k")).agg(F.sum("_b.w").alias("w")))
    total = Window.partitionBy(*keys)
    binned = binned.withColumn("w", F.col("w") / F.sum("w").over(total))
    span = F.least(F.ceil(F.lit(reach) * F.col("bw") / step), F.lit(grid - 1)).cast("int")
    spread = (binned.join(st, keys).filter((F.col("k") + span >= 0) & (F.col("k") - span <= grid - 1))
              .select(*keys, "k", "w", "bw", "lo", "hi",
                      F.explode(F.sequence(F.greatest(F.col("k") - span, F.lit(0)),
                                           F.least(F.col("k") + span, F.lit(grid - 1)))).alias("j"))
              .select(*keys, "j", (F.col("w") * normal_pdf((F.col("j") - F.col("k")) * step / F.col("bw"))
                                   / F.col("bw")).alias("d")))
    zeros = st.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("j"), F.lit(0.0).alias("d"))
    dens = spread.unionByName(zeros).groupBy(*keys, "j").agg(F.sum("d").alias("density"))
    return (dens.join(st, keys)
            .select(*keys, (F.col("j") + 1).alias("idx"),
                    (F.col("lo") + F.col("j") * step).alias("x"), "density", "bw"))


def whiten(dens: DataFrame, keys: list[str], lam: float = 0.9, value: str = "density",
           out: str = "whitened") -> DataFrame:
    """Mix a density with the uniform density over its grid range: lam y + (1 - lam) / range."""
    g = Window.partitionBy(*keys)
    rng = F.max("x").over(g) - F.min("x").over(g)
    return dens.withColumn(out, lam * F.col(value) + (1 - lam) / rng)


def normalize_density(dens: DataFrame, keys: list[str], integral: float = 1.0,
                      value: str = "density") -> DataFrame:
    """Scale so the trapezoid area under the curve is `integral`; also scale to mean 1."""
    g = Window.partitionBy(*keys)
    o = Window.partitionBy(*keys).orderBy("x")
    seg = (F.col(value) + F.lag(value).over(o)) / 2 * (F.col("x") - F.lag("x").over(o))
    with_seg = dens.withColumn("_seg", seg)
    area = F.sum("_seg").over(g)
    return with_seg.select("*", (F.col(value) * integral / area).alias(f"{value}_area1"),
                           (F.col(value) / F.avg(value).over(g)).alias(f"{value}_mean1")).drop("_seg")


def tow_depths(tows: DataFrame) -> DataFrame:
    """Distinct tows with trimmed stratum text and depth."""
    return (tows.dropDuplicates(["mission", "set_no"])
            .select(F.trim("stratum").alias("stratum"), F.col("depth_m").alias("x")))


KERNEL_DENSITY_SQL = """
WITH t AS (SELECT trim(stratum) AS stratum, depth_m AS x
           FROM (SELECT DISTINCT ON (mission, set_no) * FROM tows) WHERE depth_m IS NOT NULL),
s AS (SELECT stratum, COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi, stddev_samp(x) AS sd,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
      FROM t GROUP BY stratum HAVING COUNT(*) >= 2 AND MAX(x) > MIN(x)),
b AS (SELECT *, CASE WHEN 0.9 * LEAST(sd, iqr / 1.34) * pow(n, -0.2) > 0
                     THEN 0.9 * LEAST(sd, iqr / 1.34) * pow(n, -0.2) ELSE (hi - lo) / 50 END AS bw FROM s),
g AS (SELECT b.*, i.idx::INTEGER AS idx, lo + (i.idx - 1) * (hi - lo) / 511 AS gx
      FROM b, range(1, 513) i(idx))
SELECT g.stratum, g.idx, g.gx AS x,
       SUM(exp(-0.5 * pow((g.gx - t.x) / g.bw, 2)) / sqrt(2 * pi())) / (g.n * g.bw) AS density, g.bw
FROM g JOIN t ON t.stratum = g.stratum GROUP BY g.stratum, g.idx, g.gx, g.n, g.bw
"""

WHITENED_DENSITY_SQL = f"""
WITH k AS ({KERNEL_DENSITY_SQL})
SELECT stratum, idx, x, 0.9 * density + 0.1 / (MAX(x) OVER (PARTITION BY stratum)
                                               - MIN(x) OVER (PARTITION BY stratum)) AS whitened
FROM k
"""

NORMALIZED_DENSITY_SQL = f"""
WITH k AS ({KERNEL_DENSITY_SQL}),
s AS (SELECT *, (density + lag(density) OVER w) / 2 * (x - lag(x) OVER w) AS seg FROM k
      WINDOW w AS (PARTITION BY stratum ORDER BY idx))
SELECT stratum, idx, x, density / SUM(seg) OVER (PARTITION BY stratum) AS density_area1,
       density / AVG(density) OVER (PARTITION BY stratum) AS density_mean1
FROM s
"""
