"""Saved stages: write a table once, read it back, and refresh only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread(df: DataFrame, *by) -> DataFrame:
    """Deal rows over all tasks, also where they take few bytes.

    For rows that each grow into thousands: sized by their bytes, one task would get them all.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *by)


def deal(df: DataFrame, tasks: int | None, *by) -> DataFrame:
    """Move rows by key to `tasks` tasks, as counted by `Tables.tasks`, or to as many as Spark finds fit.

    Spark sizes tasks by compressed bytes. Survey records compress so well that a hash table of them then outgrows a
    task's memory and is spilled.
    """
    return df.repartition(tasks, *by) if tasks else df.repartition(*by)


def write_stage(df: DataFrame, path: str, partition_by=(), mode: str = "errorifexists", placed: bool = False) -> None:
    """Write a table as Parquet, optionally partitioned (for example by year or scale).

    A partitioned write is rebalanced on its partition columns first:
    adaptive execution then splits large partition values across tasks and
    merges small ones, so each folder gets a few well-sized files instead of
    one small file per task. Rows that are `placed` already stay in their tasks.
    """
    if partition_by and not placed:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str, partition_by=(), placed: bool = False) -> DataFrame:
    """Write `df` to a fresh path and return a DataFrame reading it back.

    Used when one computation feeds several outputs (clean rows and rejects):
    the work runs once, and the lineage is cut at the written table.
    """
    write_stage(df, path, partition_by, placed=placed)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by=(), mode: str = "errorifexists", placed: bool = False) -> None:
    """Headered CSV export without row names, one folder per partition value; see `write_stage` for `placed`."""
    if partition_by and not placed:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_stage(spark: SparkSession, path: str, years: tuple[int, int] | None = None,
               year_col: str = "year") -> DataFrame:
    """Read a saved stage; with `years`, only the partitions of that inclusive range are listed."""
    df = spark.read.parquet(path)
    if years is not None:
        df = df.filter(F.col(year_col).between(*years))
    return df


def order_output(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order rows for export by `keys`, NULLs last (only where a file must be ordered)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def to_long(df: DataFrame, keys: list[str], cols: list[str] | None = None, name: str = "indicator",
            value: str = "value") -> DataFrame:
    """Wide to long: one row per key and column, NULL values kept."""
    cols = cols or [c for c in df.columns if c not in keys]
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot(keys, cols, name, value)


def select_series(df: DataFrame, where: dict | None = None, years: tuple[int, int] | None = None,
                  columns: dict[str, str] | None = None) -> DataFrame:
    """Filter by column values (each a value or a list) and a year range; select and rename columns."""
    for c, v in (where or {}).items():
        df = df.filter(F.col(c).isin(*v) if isinstance(v, (list, tuple, set)) else F.col(c) == v)
    if years is not None:
        df = df.filter(F.col("year").between(*years))
    if columns:
        df = df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df
