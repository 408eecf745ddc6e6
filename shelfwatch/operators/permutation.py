"""Which predictors a forest's accuracy rests on, measured on rows it never saw, for models of any number of rows.

A predictor's values are exchanged between rows, and the forest predicts again: the more its error grows, the more it
needs that predictor. Values are only exchanged between rows that are alike in the predictors correlated with it, so
that one doesn't get credit for what another explains.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.tall_forests import predict
from shelfwatch.sources.stages import materialize

# Rows that exchange values among themselves; they are put in order by one task.
_HANDFUL = 100_000


def exchanged(rows: DataFrame, keys: list[str], value: str, order: Column, folder: str) -> DataFrame:
    """Add `other`, the `value` of the next row of the same `keys` by `order`; the last row gets that of the first.

    With a random order this deals the values of each group anew, each exactly once. A group of more than `_HANDFUL`
    rows is divided at random into parts that exchange among themselves, so groups of any size are spread and
    rows are moved once. The sizes of the groups are saved in `folder`.
    """
    sizes = materialize(rows.sparkSession, rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / _HANDFUL).alias("_parts")), folder)
    parts = rows.join(F.broadcast(sizes), keys).withColumns(
        {"_part": F.floor(F.rand(2) * F.col("_parts")), "_order": order, "_tie": F.rand(1)})
    group = Window.partitionBy(*keys, "_part")
    line = group.orderBy("_order", "_tie")
    first = F.first(value).over(line.rowsBetween(Window.unboundedPreceding, 0))
    last = F.row_number().over(line) == F.count(F.lit(1)).over(group)
    return parts.withColumn("other", F.when(last, first).otherwise(F.lead(value).over(line))) \
        .drop("_parts", "_part", "_order", "_tie")


def _cells(n: int, least_correlation: float, bins: int) -> list[Column]:
    """Per predictor, the number of a row's cell in the grid of the predictors correlated with it.

    The columns read `_corr` and `_cuts`, which `_alike` adds to the rows of a model.
    """
    pairs = {pair: at for at, pair in enumerate(combinations(range(n), 2))}
    cells = []
    for j in range(n):
        cell = F.lit(0).cast("long")
        for z in (z for z in range(n) if z != j):
            bin_of = sum((F.col("x")[z] > F.col("_cuts")[z][k]).cast("int") for k in range(bins - 1))
            tied = F.abs(F.col("_corr")[pairs[min(j, z), max(j, z)]]) > least_correlation
            cell = cell * bins + F.when(tied, bin_of).otherwise(0)
        cells.append(cell)
    return cells


def _alike(rows: DataFrame, model: str, n: int, bins: int, missing: float) -> DataFrame:
    """Per model, the correlation of each pair of predictors and the values that cut each into `bins` equal parts."""
    def correlation(a: int, b: int) -> Column:
        """NULL where one of the two never changes."""
        both = (F.col("x")[a] != missing) & (F.col("x")[b] != missing)
        u, v = F.when(both, F.col("x")[a]), F.when(both, F.col("x")[b])
        return F.try_divide(F.covar_pop(u, v), F.stddev_pop(u) * F.stddev_pop(v))

    corr = [correlation(a, b) for a, b in combinations(range(n), 2)]
    cuts = [F.percentile_approx(F.col("x")[j], [k / bins for k in range(1, bins)]) for j in range(n)]
    return rows.groupBy(model).agg(F.array(*corr).alias("_corr"), F.array(*cuts).alias("_cuts"))


def permutation_shares(trees: DataFrame, rows: DataFrame, model: str, predictors: list[str], folder: str,
                       least_correlation: float = 0.5, bins: int = 4, missing: float = -1e6, seed: int = 17) -> DataFrame:
    """(model, predictor, n, r2, rise, r2_share): each forest's R-squared on `rows` shared among its predictors.

    `rows` (model, x, y) should be rows that the forests weren't trained on. `rise` is how much the mean squared error
    grows without the predictor, and the shares of a model add up to its R-squared. Models that explain nothing
    (R-squared of 0 or less, or y that never changes) are left out. `missing` marks values that were filled in.
    Further columns, such as an id, tell rows with equal values apart, so that these can be exchanged with others too.
    """
    n = len(predictors)
    rows = rows.select(model, "x", "y", F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]).alias("row"))
    each = F.explode(F.array(*[F.struct(F.lit(j).alias("j"), cell.alias("cell"), F.col("x")[j].alias("own"))
                               for j, cell in enumerate(_cells(n, least_correlation, bins))])).alias("e")
    stacked = rows.join(_alike(rows, model, n, bins, missing), model).select(model, "x", "y", "row", each).select(model, "x", "y", "row", "e.*")
    dealt = exchanged(stacked, [model, "j", "cell"], "own", F.xxhash64("j", "row"), f"{folder}/places")
    changed = F.transform("x", lambda v, at: F.when(at == F.col("j"), F.col("other")).otherwise(v))
    both = dealt.select(model, "j", changed.alias("x"), "y").unionByName(rows.drop("row").withColumn("j", F.lit(-1)))
    errors = predict(trees, both, model).groupBy(model, "j").agg(
        F.avg((F.col("y") - F.col("predicted")) ** 2).alias("mse"), F.var_pop("y").alias("var"), F.count("*").alias("n"))
    whole = Window.partitionBy(model)
    base = F.max(F.when(F.col("j") == -1, F.col("mse"))).over(whole)
    rises = errors.withColumn("rise", F.col("mse") - base).withColumn("r2", F.when(F.col("var") > 0, 1 - base / F.col("var"))) \
        .filter("j >= 0 and r2 > 0")
    gain = F.greatest("rise", F.lit(0.0))
    total = F.sum(gain).over(whole)
    return rises.select(model, F.get(F.array(*map(F.lit, predictors)), F.col("j")).alias("predictor"), "n", "r2", "rise",
                        F.when(total > 0, gain / total * F.col("r2")).otherwise(0.0).alias("r2_share"))
