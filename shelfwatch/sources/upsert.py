"""Keyed upsert of landing records into a Parquet table, one current row per key.

The table is partitioned by the year under which a key was first merged, its home (0 if
it has no year), and a key stays in its home even if a correction changes the year. A
merge therefore rewrites only the homes that its batch touches (dynamic partition
overwrite): a batch of new landings leaves the files of all earlier years as they are. Of
the rows of a key the one entered last is kept, so an old batch that comes again changes
nothing. The merged rows are checkpointed first, so the write never reads the partitions
it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import shared_dir

HOME = "home_year"


def _latest_per_key(batch: DataFrame, key: str, order: str) -> DataFrame:
    cols = [c for c in batch.columns if c != key]
    return (batch.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _write(df: DataFrame, target: str) -> None:
    (df.hint("rebalance", HOME).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(HOME).parquet(target))


def merge_batch(spark: SparkSession, target: str, batch: DataFrame, key: str = "record_id",
                order: str = "entered_at", year: str = "year") -> None:
    """Insert or update `batch` rows into the keyed table at `target`.

    Looking up the homes of a batch reads only the keys of the table.
    """
    shared_dir(spark)
    columns = batch.columns
    new = _latest_per_key(batch, key, order)
    if not _exists(spark, target):
        _write(new.withColumn(HOME, F.coalesce(year, F.lit(0))), target)
        return
    current = spark.read.parquet(target)
    placed = (new.join(current.select(key, HOME), key, "left")
              .select(*columns, F.coalesce(HOME, year, F.lit(0)).alias(HOME)).checkpoint())
    # One value per year, so that the scan below lists no other partitions.
    touched = [r[0] for r in placed.select(HOME).distinct().collect()]
    if not touched:
        return
    both = current.where(F.col(HOME).isin(touched)).select(*columns, HOME).unionByName(placed)
    _write(_latest_per_key(both, key, order).checkpoint(), target)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop(HOME)


CATCH_RECORD_UPSERT_SQL = "SELECT DISTINCT ON (record_id) * FROM catch_records"
