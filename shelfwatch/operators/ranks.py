"""Running totals and exact quantiles of groups of any size.

Rows are put in order over all tasks at once, so a group that holds most of the rows is spread over many of them.
Each task then only needs to know what the tasks before it add up to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import shared_dir


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add `out`, the sum of `value` over the rows of the same `keys` up to this one, in `order`.

    Rows that are equal in `order` should be summed up first, as they would all go to one task.
    """
    shared_dir(df.sparkSession)
    by = [*keys, *order]
    # Which task a row goes to is decided once and written down: it may differ when computed again.
    placed = df.repartitionByRange(*by).withColumn("_task", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("_task", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("_task", *keys).agg(F.sum(value).alias("_sum")) \
        .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    return _join(placed, tasks, ["_task", *keys]).withColumn(out, F.sum(value).over(own) + F.col("_before")) \
        .drop("_task", "_before")


def _join(rows: DataFrame, few: DataFrame, keys: list[str]) -> DataFrame:
    """Join on `keys`, where NULL is a value like any other."""
    renamed = few.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in few.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return rows.join(renamed, same).drop(*[f"_key_{k}" for k in keys])


def exact_quantiles(df: DataFrame, keys: list[str], x: str, probs=(0.25, 0.75)) -> DataFrame:
    """Per group, the quantiles of `x` by linear interpolation between order statistics.

    Equal values are counted before anything is put in order, and a running count then tells
    which value holds each rank. Returns keys plus one column `q<p>` per probability (for
    example q25). NULL and NaN are left out.
    """
    value = F.col(x)
    counts = df.filter(value.isNotNull() & ~F.isnan(value)).groupBy(*keys, value.alias("_x")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(counts, keys, ["_x"], "_c", "_upto").withColumn("_from", F.col("_upto") - F.col("_c"))
    sizes = ranked.groupBy(*keys).agg(F.max("_upto").alias("_n"))

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("_from") <= rank) & (F.col("_upto") > rank), F.col("_x")))

    out = []
    for p in probs:
        place = (F.col("_n") - 1) * F.lit(float(p))
        low, high = at(F.floor(place)), at(F.ceil(place))
        out.append((low + F.max(place - F.floor(place)) * (high - low)).alias(f"q{int(round(p * 100))}"))
    return _join(ranked, sizes, keys).groupBy(*keys).agg(*out)
