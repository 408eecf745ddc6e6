"""Rows that lie by folder already are exported where they are."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from shelfwatch.sources.stages import materialize, write_csv


def test_placed_rows_are_exported_without_moving(spark, tmp_path):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, "nafo").otherwise("shelf").alias("scale"))
    saved = materialize(spark, rows, f"{tmp_path}/parquet", ["scale"])
    write_csv(saved, f"{tmp_path}/csv", ["scale"], placed=True)
    back = spark.read.schema("id long").option("header", True).csv(f"{tmp_path}/csv")
    assert {r["scale"]: r["count"] for r in back.groupBy("scale").count().collect()} == {"nafo": 2000, "shelf": 1000}
    assert len(glob.glob(f"{tmp_path}/csv/*/part-*")) <= len(glob.glob(f"{tmp_path}/parquet/*/part-*"))
