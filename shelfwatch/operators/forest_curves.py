"""Tables derived from fitted gradient forests: ranks, curves, densities, pools, PCA.

Inputs are the long forest tables of `shelfwatch.operators.forest`
(observations, fit, importance, splits). Every operator works on all models
and predictors at once, keyed by (model, predictor). Curves and densities
are long tables (keys, x, y); densities live on uniform grids, so reading a
density at an arbitrary x is an equi-join on the grid cell, never a range
join. Only the p x p eigen-decomposition of the PCA runs in Python, one
small matrix per model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import safe_div, signif
from shelfwatch.operators import density as dn
from shelfwatch.operators.series import box_summary
from shelfwatch.session import shared_dir

GRID = 512
NBIN = 101
SCHEMES = ("uniform", "species", "rsq.total", "rsq.mean", "site", "site.species",
           "site.rsq.total", "site.rsq.mean")


# ------------------------------------------------------------ importances

def importance_summary(imp: DataFrame, digits: int = 2) -> DataFrame:
    """Mean, min and max share per predictor (PRESSURE) and per response (INDICATOR)."""
    def summ(level: str, name: str) -> DataFrame:
        return (imp.groupBy("model", F.col(name).alias("name"))
                .agg(F.avg("r2_share").alias("m"), F.min("r2_share").alias("lo"),
                     F.max("r2_share").alias("hi"))
                .select("model", F.lit(level).alias("level"), "name", signif("m", digits).alias("mean"),
                        signif("lo", digits).alias("min"), signif("hi", digits).alias("max")))
    return summ("PRESSURE", "predictor").unionByName(summ("INDICATOR", "response"))


def rank_predictors(weighted: DataFrame, k: int | None = None) -> DataFrame:
    """Predictors by weighted importance per model (ties by name); above 0, or the top k."""
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("predictor"))
    ranked = weighted.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = F.col("importance") > 0 if k is None else F.col("rank") <= k
    return ranked.filter(keep).select("model", "rank", "predictor", "importance")


# ----------------------------------------------------------------- curves

def cumulative_importance(splits: DataFrame, fits: DataFrame, density: DataFrame | None = None) -> DataFrame:
    """Running total of normalised split gain along each predictor.

    Per response (response set) and overall (response NULL: summed over
    responses and divided by the model's number of responses with
    R-squared > 0, so it ends at the weighted importance). With `density`
    (gridded data density per model and predictor), each increment is
    divided by the density at its split and the increments are rescaled to
    the same total.
    """
    n = fits.filter(F.col("r2") > 0).groupBy("model").agg(F.count(F.lit(1)).alias("_nr"))
    per = splits.groupBy("model", "response", "predictor", F.col("split").alias("x")) \
        .agg(F.sum("gain_norm").alias("inc"))
    overall = (splits.groupBy("model", "predictor", F.col("split").alias("x"))
               .agg(F.sum("gain_norm").alias("inc")).join(n, "model")
               .select("model", F.lit(None).cast("string").alias("response"), "predictor", "x",
                       (F.col("inc") / F.col("_nr")).alias("inc")))
    inc = per.unionByName(overall)
    keys = ["model", "response", "predictor"]
    if density is not None:
        d = read_density_at(inc, density, "x", ["model", "predictor"])
        std = F.col("inc") / F.col("_d")
        total = Window.partitionBy(*keys)
        inc = (d.withColumn("_s", std)
               .withColumn("inc", F.when(F.sum("_s").over(total) > 0,
                                         F.col("_s") * F.sum("inc").over(total) / F.sum("_s").over(total))
                           .otherwise(F.col("inc")))
               .select(*keys, "x", "inc"))
    run = Window.partitionBy(*keys).orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    return inc.select(*keys, "x", F.sum("inc").over(run).alias("y"))


def read_density_at(df: DataFrame, density: DataFrame, x: str, keys: list[str]) -> DataFrame:
    """Add `_d`: the gridded density linearly interpolated at `x` (equi-join on the grid cell)."""
    g = density.groupBy(*keys).agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"),
                                   F.count(F.lit(1)).alias("_m"))
    step = (F.col("_hi") - F.col("_lo")) / (F.col("_m") - 1)
    pos = F.least(F.greatest((F.col(x) - F.col("_lo")) / step, F.lit(0.0)), F.col("_m") - 1.0)
    k = F.least(F.floor(pos), F.col("_m") - 2).cast("int")
    with_k = (df.join(g, keys).withColumn("_pos", pos).withColumn("_k", k + 1)
              .withColumn("_f", F.col("_pos") - F.col("_k") + 1))
    lo = density.select(*keys, F.col("idx").alias("_k"), F.col("density").alias("_d0"))
    hi = density.select(*keys, (F.col("idx") - 1).alias("_k"), F.col("density").alias("_d1"))
    out = with_k.join(lo, [*keys, "_k"], "left").join(hi, [*keys, "_k"], "left")
    return (out.withColumn("_d", F.col("_d0") + (F.coalesce("_d1", "_d0") - F.col("_d0")) * F.col("_f"))
            .drop("_lo", "_hi", "_m", "_pos", "_k", "_f", "_d0", "_d1"))


def top_responses(curves: DataFrame, k: int = 6) -> DataFrame:
    """Responses with the highest curve maximum per (model, predictor)."""
    m = (curves.filter(F.col("response").isNotNull())
         .groupBy("model", "predictor", "response").agg(F.max("y").alias("max_y")))
    w = Window.partitionBy("model", "predictor").orderBy(F.col("max_y").desc(), "response")
    return (m.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("model", "predictor", "rank", "response", "max_y"))


def curve_increments(curves: DataFrame, keys=("model", "response", "predictor")) -> DataFrame:
    """First differences of each curve, the first one taken from 0."""
    w = Window.partitionBy(*keys).orderBy("x")
    return curves.select(*keys, "x", "y", (F.col("y") - F.lag("y", 1, 0.0).over(w)).alias("dy"))


def thin_curve(curves: DataFrame, n: int = 500, keys=("model", "response", "predictor")) -> DataFrame:
    """At most `n` evenly spaced points of each curve (positions truncated), ends kept."""
    w = Window.partitionBy(*keys).orderBy("x")
    ranked = curves.select(*keys, "x", "y", F.row_number().over(w).alias("_rn"),
                           F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_cnt"))
    short = ranked.filter(F.col("_cnt") <= n)
    pos = F.expr(f"array_distinct(transform(sequence(0, {n - 1}), "
                 f"i -> CAST(floor(1 + i * (_cnt - 1) / {n - 1}) AS INT)))")
    keep = (ranked.filter(F.col("_cnt") > n).select(*keys, "_cnt").distinct()
            .select(*keys, F.explode(pos).alias("_rn")))
    long = ranked.filter(F.col("_cnt") > n).join(keep, [*keys, "_rn"], "left_semi")
    return short.unionByName(long).select(*keys, "x", "y")


def importance_histogram(curves: DataFrame, weighted: DataFrame, nbin: int = NBIN) -> DataFrame:
    """Overall-curve increments summed into nbin-1 right-closed bins, area scaled to the importance."""
    inc = curve_increments(curves.filter(F.col("response").isNull()), ("model", "predictor"))
    rng = inc.groupBy("model", "predictor").agg(F.min("x").alias("lo"), F.max("x").alias("hi")) \
        .filter(F.col("hi") > F.col("lo"))
    width = (F.col("hi") - F.col("lo")) / (nbin - 1)
    b = F.greatest(F.ceil((F.col("x") - F.col("lo")) / width), F.lit(1)).cast("int")
    binned = (inc.join(rng, ["model", "predictor"]).withColumn("bin", F.least(b, F.lit(nbin - 1)))
              .groupBy("model", "predictor", "bin").agg(F.sum("dy").alias("y")))
    spine = rng.select("model", "predictor", "lo", "hi",
                       F.explode(F.sequence(F.lit(1), F.lit(nbin - 1))).alias("bin"))
    full = (spine.join(binned, ["model", "predictor", "bin"], "left")
            .select("model", "predictor", "bin", (F.col("lo") + (F.col("bin") - 0.5) * width).alias("x"),
                    F.coalesce("y", F.lit(0.0)).alias("y"), width.alias("_dx")))
    area = F.sum(F.col("y") * F.col("_dx")).over(Window.partitionBy("model", "predictor"))
    return (full.join(weighted, ["model", "predictor"])
            .select("model", "predictor", "bin", "x",
                    F.when(area != 0, F.col("y") / area * F.col("importance")).alias("y")))


# -------------------------------------------------------------- densities

def _floored_stats(values: DataFrame, keys: list[str], x: str, floor_div: float | None = 50.0,
                   extend: float = 0.0, range_from: DataFrame | None = None) -> DataFrame:
    """Bandwidth by Silverman's rule on `values`; range from `range_from` (default the values).

    With `floor_div`, the bandwidth is at least range / floor_div. With
    `extend`, the range is widened by that many bandwidths on each side.
    """
    st = dn.density_stats(values, keys, x, bw_floor=False).select(*keys, "n", "lo", "hi", "bw")
    if range_from is not None:
        r = range_from.groupBy(*keys).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        st = st.drop("lo", "hi").join(r, keys).filter(F.col("hi") > F.col("lo"))
    bw = F.coalesce(F.col("bw"), F.lit(0.0))
    if floor_div:
        bw = F.greatest(bw, (F.col("hi") - F.col("lo")) / floor_div)
    st = st.withColumn("bw", bw).filter(F.col("bw") > 0)
    if extend:
        st = st.withColumn("lo", F.col("lo") - extend * F.col("bw")) \
            .withColumn("hi", F.col("hi") + extend * F.col("bw"))
    return st


def _normalize_to(dens: DataFrame, keys: list[str], value: str, integral: str, out: str) -> DataFrame:
    o = Window.partitionBy(*keys).orderBy("x")
    seg = (F.col(value) + F.lag(value).over(o)) / 2 * (F.col("x") - F.lag("x").over(o))
    area = F.sum("_seg").over(Window.partitionBy(*keys))
    return (dens.withColumn("_seg", seg)
            .withColumn(out, F.when(area > 0, F.col(value) / area * F.col(integral)))
            .drop("_seg"))


def split_density_raw(splits: DataFrame, obs: DataFrame) -> DataFrame:
    """Density of split points weighted by max(gain_norm, 0), over the data range."""
    keys = ["model", "predictor"]
    pts = splits.select(*keys, F.col("split").alias("x"),
                        F.greatest(F.col("gain_norm"), F.lit(0.0)).alias("w"))
    st = _floored_stats(pts, keys, "x", 50.0, range_from=obs)
    return dn.kernel_density(pts.filter(F.col("w") > 0), keys, "x", weight="w", grid=GRID, stats=st)


def data_density_raw(obs: DataFrame, lam: float = 0.9) -> DataFrame:
    """Whitened density of observed predictor values over their range (bandwidth floored)."""
    keys = ["model", "predictor"]
    st = _floored_stats(obs, keys, "x", 50.0)
    d = dn.kernel_density(obs, keys, "x", grid=GRID, stats=st)
    return dn.whiten(d, keys, lam).drop("density").withColumnRenamed("whitened", "density")


def split_density(splits: DataFrame, obs: DataFrame, weighted: DataFrame) -> DataFrame:
    keys = ["model", "predictor"]
    d = split_density_raw(splits, obs).join(weighted, keys)
    return _normalize_to(d, keys, "density", "importance", "density_norm") \
        .select(*keys, "idx", "x", "density", "density_norm")


def data_density(obs: DataFrame, weighted: DataFrame) -> DataFrame:
    keys = ["model", "predictor"]
    d = data_density_raw(obs).join(weighted, keys)
    return _normalize_to(d, keys, "density", "importance", "density_norm") \
        .select(*keys, "idx", "x", "density", "density_norm")


def density_ratio(splits: DataFrame, obs: DataFrame, weighted: DataFrame) -> DataFrame:
    """Split density / whitened data density on the shared grid, normalised to the importance.

    `level` is where the raw ratio equals one after the same normalisation.
    """
    keys = ["model", "predictor"]
    s = split_density_raw(splits, obs).select(*keys, "idx", "x", F.col("density").alias("d_split"))
    o = data_density_raw(obs).select(*keys, "idx", F.col("density").alias("d_data"))
    r = s.join(o, [*keys, "idx"]).withColumn("ratio", F.col("d_split") / F.col("d_data")) \
        .join(weighted, keys)
    r = _normalize_to(r, keys, "ratio", "importance", "ratio_norm")
    g = Window.partitionBy(*keys)
    return r.select(*keys, "idx", "x", "d_split", "d_data", "ratio", "ratio_norm",
                    safe_div(F.avg("ratio_norm").over(g), F.avg("ratio").over(g)).alias("level"))


# ---------------------------------------------------------- interpolation

def interpolate(points: DataFrame, grid: DataFrame, keys: list[str], outside: str = "clamp") -> DataFrame:
    """Read (keys, x, y) curves at (keys, idx, x) grid points by linear interpolation.

    outside='clamp': end values beyond the range; a one-point curve is a step
    from 0. outside='zero': 0 beyond the range. outside='extrapolate': the
    end-to-end slope is followed beyond the range.
    """
    p = points.select(*keys, "x", "y", F.lit(None).cast("int").alias("idx"), F.lit(0).alias("_g"))
    g = grid.select(*keys, "x", F.lit(None).cast("double").alias("y"), "idx", F.lit(1).alias("_g"))
    pt = F.when(F.col("_g") == 0, F.struct("x", "y"))
    before = Window.partitionBy(*keys).orderBy("x", "_g").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy("x", "_g").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(*keys)
    u = (p.unionByName(g)
         .select("*", F.last(pt, ignorenulls=True).over(before).alias("_a"),
                 F.first(pt, ignorenulls=True).over(after).alias("_b"),
                 F.first(pt, ignorenulls=True).over(whole.orderBy("x", "_g").rowsBetween(
                     Window.unboundedPreceding, Window.unboundedFollowing)).alias("_lo"),
                 F.last(pt, ignorenulls=True).over(whole.orderBy("x", "_g").rowsBetween(
                     Window.unboundedPreceding, Window.unboundedFollowing)).alias("_hi"))
         .filter(F.col("_g") == 1))
    a, b, lo, hi = F.col("_a"), F.col("_b"), F.col("_lo"), F.col("_hi")
    lin = F.when(b.x == a.x, a.y).otherwise(a.y + (F.col("x") - a.x) * (b.y - a.y) / (b.x - a.x))
    if outside == "zero":
        left, right = F.lit(0.0), F.lit(0.0)
    elif outside == "extrapolate":
        slope = F.when(hi.x > lo.x, (hi.y - lo.y) / (hi.x - lo.x)).otherwise(F.lit(0.0))
        left = lo.y + (F.col("x") - lo.x) * slope
        right = hi.y + (F.col("x") - hi.x) * slope
    else:
        single = lo.x == hi.x
        left = F.when(single, F.lit(0.0)).otherwise(lo.y)
        right = hi.y
    # The last point of a grid may miss the end of the range by a rounding error.
    at_end = F.col("x") - hi.x <= 1e-9 * (hi.x - lo.x)
    y = (F.when(a.isNotNull() & b.isNotNull(), lin)
         .when(a.isNull() & b.isNotNull(), left)
         .when(b.isNull() & at_end, hi.y).when(b.isNull() & a.isNotNull(), right))
    return u.select(*keys, "idx", "x", y.alias("y"))


def common_grid(obs: DataFrame, keys: list[str], n: int = NBIN) -> DataFrame:
    """n evenly spaced points from min to max of x per key."""
    r = obs.groupBy(*keys).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    step = (F.col("hi") - F.col("lo")) / (n - 1)
    return r.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("idx"), "lo", "hi") \
        .select(*keys, "idx", (F.col("lo") + (F.col("idx") - 1) * step).alias("x"))


def interpolated_curves(curves: DataFrame, obs: DataFrame, n: int = NBIN) -> DataFrame:
    """Overall curves (clamped) and data densities (zero outside) on each model's common grid."""
    keys = ["model", "predictor"]
    grid = common_grid(obs, keys, n)
    cu = interpolate(curves.filter(F.col("response").isNull()).select(*keys, "x", "y"), grid, keys, "clamp")
    dens = interpolate(data_density_raw(obs).select(*keys, "x", F.col("density").alias("y")), grid, keys,
                       "zero")
    cu = cu.withColumn("y", F.coalesce("y", F.lit(0.0)))
    return (cu.withColumnRenamed("y", "cumulative_importance")
            .join(dens.withColumnRenamed("y", "density").drop("x"), [*keys, "idx"]))


# ---------------------------------------------------------------- pooling

def pooled_forests(obs: DataFrame, imp: DataFrame, fits: DataFrame, n: int = NBIN) -> DataFrame:
    """Per predictor over all models: the models that have it, response counts, shares and grid."""
    nresp = fits.filter(F.col("r2") > 0).groupBy("model").agg(F.count(F.lit(1)).alias("n_responses"))
    members = (obs.select("model", "predictor").distinct().join(nresp, "model", "left")
               .groupBy("predictor").agg(F.sort_array(F.collect_set("model")).alias("models"),
                                         F.sum(F.coalesce("n_responses", F.lit(0))).alias("n_responses")))
    shares = imp.groupBy("predictor").agg(F.sum("r2_share").alias("r2_share_total"))
    pairs = obs.select("model", "predictor").distinct()
    rsq = (fits.filter(F.col("r2") > 0).join(pairs, "model")
           .groupBy("predictor").agg(F.sum("r2").alias("r2_total")))
    grid = common_grid(obs, ["predictor"], n)
    return (grid.join(members, "predictor").join(shares, "predictor", "left").join(rsq, "predictor", "left")
            .select("predictor", "models", "n_responses", "r2_share_total", "r2_total", "idx", "x"))


def pooled_density(obs: DataFrame, fits: DataFrame, lam: float = 0.95) -> DataFrame:
    """Density of all models' values per predictor, each value weighted by its model's response count.

    No bandwidth floor; the range is widened by three bandwidths; whitened.
    """
    nresp = fits.filter(F.col("r2") > 0).groupBy("model").agg(F.count(F.lit(1)).cast("double").alias("w"))
    pts = obs.join(nresp, "model").select("predictor", "x", "w")
    st = _floored_stats(pts, ["predictor"], "x", None, extend=3.0)
    d = dn.kernel_density(pts, ["predictor"], "x", weight="w", grid=GRID, stats=st)
    return dn.whiten(d, ["predictor"], lam).select("predictor", "idx", "x", "density", "whitened")


def combination_weights(obs: DataFrame, imp: DataFrame, fits: DataFrame) -> DataFrame:
    """Eight weights per (predictor, model): 1, responses, summed share, mean share, each also x rows."""
    nresp = fits.filter(F.col("r2") > 0).groupBy("model").agg(F.count(F.lit(1)).cast("double").alias("ns"))
    rows = obs.groupBy("model").agg(F.count_distinct("row_id").cast("double").alias("nsite"))
    tot = imp.groupBy("model", "predictor").agg(F.sum("r2_share").alias("rt"))
    base = (obs.select("model", "predictor").distinct().join(nresp, "model").join(rows, "model")
            .join(tot, ["model", "predictor"], "left").fillna(0.0, ["rt"]))
    ws = {"uniform": F.lit(1.0), "species": F.col("ns"), "rsq.total": F.col("rt"),
          "rsq.mean": F.col("rt") / F.col("ns"), "site": F.col("nsite"),
          "site.species": F.col("nsite") * F.col("ns"), "site.rsq.total": F.col("nsite") * F.col("rt"),
          "site.rsq.mean": F.col("nsite") * F.col("rt") / F.col("ns")}
    arr = F.array(*[F.struct(F.lit(k).alias("scheme"), v.alias("weight")) for k, v in ws.items()])
    return base.select("predictor", "model", F.explode(arr).alias("_w")) \
        .select("predictor", "model", "_w.scheme", "_w.weight")


def combined_curves(curves: DataFrame, obs: DataFrame, imp: DataFrame, fits: DataFrame,
                    method: int = 2, n: int = NBIN) -> DataFrame:
    """Models' gridded curves merged per predictor under each weighting scheme.

    Method 2: increments averaged with weight x model density at each grid
    point, then accumulated. Method 1: the same, rescaled to end at the
    pooled importance (mean share of the predictor over all responses).
    """
    grid = common_grid(obs, ["predictor"], n)
    models = obs.select("model", "predictor").distinct()
    mgrid = grid.join(models, "predictor")
    keys = ["model", "predictor"]
    cu = interpolate(curves.filter(F.col("response").isNull()).select(*keys, "x", "y"), mgrid, keys, "clamp")
    w = Window.partitionBy(*keys).orderBy("idx")
    inc = cu.select(*keys, "idx", "x", (F.col("y") - F.lag("y", 1, 0.0).over(w)).alias("dy"))
    dens = interpolate(data_density_raw(obs).select(*keys, "x", F.col("density").alias("y")), mgrid, keys,
                       "zero").select(*keys, "idx", F.col("y").alias("d"))
    weights = combination_weights(obs, imp, fits)
    j = inc.join(dens, [*keys, "idx"]).join(weights, keys)
    agg = (j.groupBy("predictor", "scheme", "idx", "x")
           .agg(F.sum(F.col("weight") * F.col("d") * F.col("dy")).alias("_num"),
                F.sum(F.col("weight") * F.col("d")).alias("_den")))
    step = F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).otherwise(F.lit(0.0))
    run = Window.partitionBy("predictor", "scheme").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    out = agg.select("predictor", "scheme", "idx", "x", step.alias("dy")) \
        .withColumn("y", F.sum("dy").over(run))
    if method == 1:
        nr = (fits.filter(F.col("r2") > 0).join(models, "model")
              .groupBy("predictor").agg(F.count(F.lit(1)).alias("_nr")))
        pooled = (imp.groupBy("predictor").agg(F.sum("r2_share").alias("_s")).join(nr, "predictor")
                  .select("predictor", (F.col("_s") / F.col("_nr")).alias("_imp")))
        end = F.last("y").over(Window.partitionBy("predictor", "scheme").orderBy("idx")
                               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        out = (out.join(pooled, "predictor").withColumn("_f", F.when(end != 0, F.col("_imp") / end))
               .select("predictor", "scheme", "idx", "x", (F.col("dy") * F.col("_f")).alias("dy"),
                       (F.col("y") * F.col("_f")).alias("y")))
    return out


# ----------------------------------------------------------- transforms

def refuse_unknown(values: DataFrame, known: DataFrame, keys: list[str]) -> None:
    """Raise an error if `values` has predictors that aren't among the `known` ones of their model."""
    unknown = values.select(*keys).distinct().join(known, keys, "left_anti").take(5)
    if unknown:
        raise ValueError("predictors unknown to their model: " + ", ".join(" ".join(map(str, r)) for r in unknown))


def read_off(curves: DataFrame, values: DataFrame, keys: list[str], extrapolate: bool = True, buckets: int = 256) -> DataFrame:
    """Add `y` to `values` (keys, x, ...), read off the curve (keys, x, y) of the same keys; 0 where there is none.

    Between its points a curve is linear; beyond them the straight line through its first and last point goes on,
    or the end value is kept. A curve of one point is 0 below it and its value from there on. The range of
    each curve is cut into buckets, and a value meets only the segments that touch its bucket: the rows of a much-used
    predictor spread over its buckets, or stay where they are if the segments are small enough to be broadcast.
    """
    points = curves.select(*keys, F.col("x").alias("x0"), F.col("y").alias("y0"))
    ends = points.groupBy(*keys).agg(F.min("x0").alias("_lo"), F.max("x0").alias("_hi"), F.min_by("y0", "x0").alias("_first"),
                                     F.max_by("y0", "x0").alias("_last"))
    bucket = lambda x: F.least(F.floor((x - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * buckets), F.lit(buckets - 1))
    along = Window.partitionBy(*keys).orderBy("x0")
    segments = (points.withColumns({"x1": F.lead("x0").over(along), "y1": F.lead("y0").over(along)})
                .filter("x1 is not null").join(ends, keys)
                .select(*keys, "x0", "y0", "x1", "y1", F.explode(F.sequence(bucket(F.col("x0")), bucket(F.col("x1")))).alias("_bucket")))
    x = F.col("x")
    placed = values.join(ends, keys, "left").withColumn(
        "_bucket", F.when((F.col("_hi") > F.col("_lo")) & x.between(F.col("_lo"), F.col("_hi")), bucket(x)))
    # A value on the border of two segments belongs to the later one, the last value to the last segment.
    inside = (x >= F.col("x0")) & ((x < F.col("x1")) | ((x == F.col("x1")) & (x == F.col("_hi"))))
    own = [*keys, "_bucket"]
    segments = segments.withColumnsRenamed({k: f"_{k}" for k in own})
    met = placed.join(segments, [*[F.col(k) == F.col(f"_{k}") for k in own], inside], "left")
    slope = (F.col("_last") - F.col("_first")) / (F.col("_hi") - F.col("_lo")) if extrapolate else F.lit(0.0)
    y = (F.when(F.col("_lo").isNull(), 0.0)
         .when(F.col("_lo") == F.col("_hi"), F.when(x < F.col("_lo"), 0.0).otherwise(F.col("_last")))
         .when(x < F.col("_lo"), F.col("_first") + (x - F.col("_lo")) * slope)
         .when(x > F.col("_hi"), F.col("_last") + (x - F.col("_hi")) * slope)
         .otherwise(F.col("y0") + (x - F.col("x0")) * (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0"))))
    return met.select(*values.columns, y.alias("y"))


def transformed_predictors(obs: DataFrame, curves: DataFrame, extrapolate: bool = True,
                           known: DataFrame | None = None) -> DataFrame:
    """Each value mapped through its model's overall cumulative-importance curve, as `read_off` does.

    A predictor that no tree splits on maps to 0. For rows that the models weren't trained on, give the
    (model, predictor) pairs that they were trained on as `known`: others are refused.
    """
    keys = ["model", "predictor"]
    if known is not None:
        refuse_unknown(obs, known, keys)
    overall = curves.filter(F.col("response").isNull()).select(*keys, "x", "y")
    return read_off(overall, obs.select(*keys, "row_id", "x").dropDuplicates([*keys, "row_id"]), keys, extrapolate)


PCA_SCHEMA = "model string, component int, predictor string, loading double, variance double"


def _eigen(pdf: pd.DataFrame) -> pd.DataFrame:
    names = sorted(set(pdf["p"]) | set(pdf["q"]))
    ix = {n: i for i, n in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for p, q, c in zip(pdf["p"], pdf["q"], pdf["c"]):
        m[ix[p], ix[q]] = m[ix[q], ix[p]] = 0.0 if c is None or np.isnan(c) else c
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1]
    rows = []
    for comp, k in enumerate(order, start=1):
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        for name, i in ix.items():
            rows.append((pdf["model"].iloc[0], comp, name, float(v[i]), float(max(vals[k], 0.0))))
    return pd.DataFrame(rows, columns=["model", "component", "predictor", "loading", "variance"])


def principal_components(transformed: DataFrame) -> DataFrame:
    """Centred, unscaled PCA per model: scores per row, loadings, and percent variance.

    The covariance matrix comes from pairwise `covar_samp` aggregates; only
    the p x p eigen-decomposition runs in Python, one task per model. Each
    component's largest loading is made positive.
    """
    v = transformed.select("model", "row_id", "predictor", F.col("y").alias("v"))
    a, b = v.alias("a"), v.alias("b")
    pairs = (a.join(b, ["model", "row_id"]).filter(F.col("a.predictor") <= F.col("b.predictor"))
             .groupBy("model", F.col("a.predictor").alias("p"), F.col("b.predictor").alias("q"))
             .agg(F.covar_samp("a.v", "b.v").alias("c")))
    eig = pairs.groupBy("model").applyInPandas(_eigen, schema=PCA_SCHEMA)
    means = v.groupBy("model", "predictor").agg(F.avg("v").alias("_m"))
    scores = (v.join(means, ["model", "predictor"]).join(eig.select("model", "predictor", "component", "loading"),
                                                          ["model", "predictor"])
              .groupBy("model", "row_id", "component")
              .agg(F.sum((F.col("v") - F.col("_m")) * F.col("loading")).alias("value")))
    comp = eig.select("model", "component", "variance").distinct()
    pct = comp.select("model", "component",
                      safe_div(100 * F.col("variance"), F.sum("variance").over(Window.partitionBy("model")))
                      .alias("value"))
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    return (scores.select("model", F.lit("score").alias("part"), "component", "row_id",
                          null_s.alias("predictor"), "value")
            .unionByName(eig.select("model", F.lit("loading").alias("part"), "component",
                                    null_i.alias("row_id"), "predictor", F.col("loading").alias("value")))
            .unionByName(pct.select("model", F.lit("variance").alias("part"), "component",
                                    null_i.alias("row_id"), null_s.alias("predictor"), "value")))


def biplot_table(pca: DataFrame, scale: float = 0.7) -> DataFrame:
    """Scores on the first two components, and loading arrows scaled to the score range."""
    shared_dir(pca.sparkSession)
    pca = pca.filter(F.col("component").isin(1, 2)).checkpoint()
    def wide(part: str, label: str) -> DataFrame:
        return (pca.filter((F.col("part") == part) & F.col("component").isin(1, 2))
                .groupBy("model", F.col(label).cast("string").alias("label"))
                .pivot("component", [1, 2]).agg(F.first("value"))
                .select("model", "label", F.col("1").alias("pc1"), F.col("2").alias("pc2")))
    s, lo = wide("score", "row_id"), wide("loading", "predictor")
    sr = s.groupBy("model").agg((F.max("pc1") - F.min("pc1")).alias("s1"), (F.max("pc2") - F.min("pc2")).alias("s2"))
    lr = lo.groupBy("model").agg((F.max("pc1") - F.min("pc1")).alias("l1"),
                                 (F.max("pc2") - F.min("pc2")).alias("l2"))
    mult = F.least(F.when(F.col("l1") > 0, F.col("s1") / F.col("l1")),
                   F.when(F.col("l2") > 0, F.col("s2") / F.col("l2")))
    m = sr.join(lr, "model").select("model", mult.alias("mult"))
    arrows = lo.join(m, "model").select("model", F.lit("arrow").alias("kind"), "label",
                                        (F.col("pc1") * scale * F.col("mult")).alias("pc1"),
                                        (F.col("pc2") * scale * F.col("mult")).alias("pc2"))
    return s.select("model", F.lit("score").alias("kind"), "label", "pc1", "pc2").unionByName(arrows)


# -------------------------------------------------------------- summaries

def forest_summary(obs: DataFrame, fits: DataFrame) -> DataFrame:
    """Per model: rows, responses with R-squared > 0, and sorted predictor names."""
    nresp = fits.groupBy("model").agg(F.count(F.when(F.col("r2") > 0, 1)).alias("n_responses"),
                                      F.count(F.lit(1)).alias("n_fitted"))
    preds = obs.groupBy("model").agg(F.count_distinct("row_id").alias("n_rows"),
                                     F.array_join(F.sort_array(F.collect_set("predictor")), ",")
                                     .alias("predictors"))
    return preds.join(nresp, "model", "left").select("model", "n_rows", "n_fitted", "n_responses", "predictors")


def model_performance(obs: DataFrame, fits: DataFrame) -> DataFrame:
    """Box-plot numbers of R-squared across models, and of each predictor's values per model."""
    # Keys derived from the data (not literals), so the box-number joins stay keyed equi-joins.
    known = F.col("r2").isNotNull()
    r2 = box_summary(fits.filter(known).select(F.when(known, "r2").alias("what"), F.when(known, "all").alias("model"),
                                               F.when(known, "r2").alias("name"), "r2"),
                     key=("what", "model", "name"), value="r2")
    ranges = box_summary(obs.select(F.lit("predictor").alias("what"), "model",
                                    F.col("predictor").alias("name"), F.col("x").alias("r2")),
                         key=("what", "model", "name"), value="r2")
    return r2.unionByName(ranges)


def thresholds(ratio: DataFrame, weighted: DataFrame) -> DataFrame:
    """Per (model, predictor): importance and the grid point where the density ratio peaks."""
    w = Window.partitionBy("model", "predictor").orderBy(F.col("ratio_norm").desc(), "idx")
    peak = (ratio.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("model", "predictor", F.col("x").alias("threshold"),
                    F.col("ratio_norm").alias("peak_ratio"), "level"))
    return (weighted.join(peak, ["model", "predictor"], "left")
            .select("model", "predictor", "importance", "threshold", "peak_ratio", "level",
                    (F.col("peak_ratio") > F.col("level")).alias("above_level")))
