"""Files with changing columns, and lines that don't fit. All lines are made up for the tests."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from shelfwatch.operators.ranks import running_total
from shelfwatch.operators.series import merge_series

SCHEMA = StructType().add("year", IntegerType()).add("trip", LongType()).add("region", StringType()).add("weight", DoubleType())


def _files(**texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as out:
            out.write(text)
    return folder


def test_merged_series(spark):
    a = spark.createDataFrame([("4X", 2000, 1.0), ("4X", 2001, None)], "area string, year int, a double")
    b = spark.createDataFrame([("4X", 2001, 5, 1.5), ("4W", 1990, 6, None)], "area string, year int, b int, c double")
    expected = {("4X", 2000, 1.0, None, None), ("4X", 2001, None, 5, 1.5), ("4W", 1990, None, 6, None)}
    for parts in ([a, b], [b, a]):
        assert set(map(tuple, merge_series(parts, ["area", "year"]).select("area", "year", "a", "b", "c").collect())) == expected
    with pytest.raises(ValueError, match="b"):
        merge_series([a, b, b.select("area", "year", F.col("b").alias("B"))], ["area", "year"])


def test_running_total_of_a_group_that_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, F.lit("hot")).alias("g"), F.xxhash64("id").alias("x"), F.lit(2).alias("n"))
    # Small partitions would be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_total(rows, ["g"], ["x"], "n", "total").withColumn("task", F.spark_partition_id()).toPandas().sort_values("x")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for _, own in got.groupby("g", dropna=False):
        assert (own.total.to_numpy() == 2 * np.arange(1, len(own) + 1)).all()
    assert len(got) == 20_000 and got[got.g == "hot"].task.nunique() > 1
