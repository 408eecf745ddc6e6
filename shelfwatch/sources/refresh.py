"""Refresh saved yearly partitions: rewrite only the years whose content changed.

A partition's content is fingerprinted by its row count and two
order-independent sums of 64-bit row hashes. New results are fingerprinted
the same way; only partitions whose fingerprints differ (or are new) are
written, with dynamic partition overwrite, so every other partition's files
stay exactly as they were. The new results are checkpointed first so they
are computed once and the write never reads the partitions it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import shared_dir
from shelfwatch.sources.upsert import _exists


def fingerprints(df: DataFrame, by: str = "year") -> DataFrame:
    """Per partition value: rows and two sums of row hashes (order does not matter).

    Doubles are taken to nine significant digits: the last bits of a sum depend on the
    order in which Spark adds up, and would make equal results look changed.
    """
    cols = [F.format_string("%.8e", c) if t == "double" else F.col(c)
            for c, t in sorted(df.dtypes) if c != by]
    h = F.xxhash64(*cols)
    h2 = F.xxhash64(F.lit("salt"), *cols)
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                              F.sum(h.cast("decimal(38,0)")).alias("h1"),
                              F.sum(h2.cast("decimal(38,0)")).alias("h2"))


def refresh_partitions(spark: SparkSession, df: DataFrame, path: str, by: str = "year") -> DataFrame:
    """Write the partitions of `df` that differ from those saved at `path`.

    Returns one row per partition value: status 'added', 'rebuilt',
    'unchanged', or 'absent' (saved, but no longer produced; left in place).
    """
    shared_dir(spark)
    new = df.checkpoint()
    fp_new = fingerprints(new, by)
    if not _exists(spark, path):
        new.write.partitionBy(by).parquet(path)
        return fp_new.select(by, F.lit("added").alias("status"), "rows")
    old = spark.read.parquet(path)
    fp_old = fingerprints(old.select(*new.columns), by) \
        .select(by, F.col("rows").alias("_r0"), F.col("h1").alias("_h1"), F.col("h2").alias("_h2"))
    cmp = fp_new.join(fp_old, by, "full")
    status = (F.when(F.col("rows").isNull(), "absent").when(F.col("_r0").isNull(), "added")
              .when((F.col("rows") == F.col("_r0")) & (F.col("h1") == F.col("_h1"))
                    & (F.col("h2") == F.col("_h2")), "unchanged").otherwise("rebuilt"))
    report = cmp.select(by, status.alias("status"), F.coalesce("rows", "_r0").alias("rows")).checkpoint()
    changed = report.filter(F.col("status").isin("added", "rebuilt")).select(by)
    (new.join(F.broadcast(changed), by, "left_semi").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path))
    return report
